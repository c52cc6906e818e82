"""Main text of web pages by wrappers inferred for each host.

A page is read as a stream of text slots, each named by the path of block elements
around it.  Text that nearly all pages of a host repeat in the same block is part of
the template, and its slots are named by the text as well.  The streams of one host's pages are aligned one after another into
a union-free regular expression: a slot that only some pages have becomes
optional, and slots that follow one another in the same order again become a
repeated group.  The expression tells which slots hold the article and where the template's own
text stands; every page is then read through its host's wrapper.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import reduce
from hashlib import blake2b
from html import unescape
from json import dumps, loads
from os.path import commonprefix

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.arrays import slices
from candlewick.llm.staging import staged

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|iframe|svg)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+)>|<[!?/][^>]*>""", re.S | re.I)
# elements that run on within a line of text, and those that never hold any
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp small span strike "
                   "strong sub sup time tt u var wbr rt rp".split())
EMPTY = frozenset("area base col embed hr img input link meta param source track".split())
# elements that are a piece of an article, never all of it
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote ul ol li dl dt dd table thead tbody tr td th figure figcaption".split())
# elements, and whole names in a class, id or role, of what surrounds an article
CHROME_TAGS = frozenset("head nav header footer aside form button select dialog menu object".split())
CHROME = (r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|notification|alert|popup|modal|overlay|newsletter|"
          r"subscribe|subscription|signup|login|comments?|replies|respond|disqus|sidebar|widget|related|recommended|share|sharing|social|"
          r"menu|nav|navbar|navigation|breadcrumbs?|pagination|pager|toolbar|masthead|site-header|page-header|footer|copyright|complementary|contentinfo|search)")
BESIDE = r"(?:main|site|page|global|top|bottom|left|right|primary|secondary|area|bar|box|buttons?|form|icons?|items?|links?|list|posts?|section|\d+)"
INLINE_CHROME = re.compile(r"(?:[a-z]+[-_])?(?:ads?|advert\w*|sponsored|promo\w*|share|sharing|social)(?:[-_](?:buttons?|icons?|links?|bar|box))?")
CHROME_NAME = re.compile(rf"(?:{BESIDE}[-_]+)*{CHROME}(?:[-_]+(?:{CHROME}|{BESIDE}))*")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
ARTICLE = re.compile(r"(?:^|/)(?:article|main)(?=[./]|$)")
LONGEST_GROUP = 8


def names_of(attributes: str) -> str:
    """Words of an element's class, id and role."""
    return " ".join(x.strip("\"'") for x in NAMES.findall(attributes)).lower()


def text_slots(html: str) -> list[tuple[str, str]]:
    """Path and text of every block with text, in page order; ``!`` marks a path inside page furniture.

    What holds the ``main`` element is no furniture, nor is what holds an
    ``article`` when the page has none elsewhere.
    """
    found: list[tuple[int, str]] = []
    blocks: list[tuple[int, str, bool]] = [(0, "", False)]  # parent, name and whether it is furniture
    stack: list[tuple[str, int]] = []  # open blocks: tag and number
    articles: list[tuple[str, list[int]]] = []  # tag and the numbers of the blocks around it
    words: list[str] = []
    at, hidden, depth = 0, "", 0  # the advert or share link inside a line that is open

    def flush() -> None:
        if text := " ".join("".join(words).split()):
            found.append((stack[-1][1] if stack else 0, text))
        words.clear()

    def leave(tags: tuple[str, ...], within: tuple[str, ...] = ()) -> None:
        for k in range(len(stack) - 1, -1, -1):
            if stack[k][0] in tags:
                del stack[k:]
                return
            if stack[k][0] in within:
                return

    for m in TAG.finditer(html):
        if m.start() > at and not hidden:
            words.append(unescape(html[at:m.start()]))
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if hidden == tag:
                depth += -1 if m[2] else 1
                hidden = hidden if depth else ""
            elif not hidden and not m[2] and any(map(INLINE_CHROME.fullmatch, names_of(m[4]).split())):
                hidden, depth = tag, 1
            continue
        hidden = ""  # at the latest a new block ends it
        if tag == "br":
            words.append(" ")
            continue
        flush()
        if m[2]:
            leave((tag,))
        elif tag not in EMPTY:
            leave(("p",), ("td", "th", "li", "button", "object"))
            if tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
                leave({"dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th")}.get(tag, (tag,)),
                      ("ul", "ol", "dl", "table", "select"))
            names = names_of(m[4])
            chrome = tag in CHROME_TAGS or (tag not in ("body", "html") and any(map(CHROME_NAME.fullmatch, names.split())))
            if tag in ("article", "main"):
                articles.append((tag, [number for _, number in stack]))
            kind = ".".join([tag, *sorted(set(re.findall(r"[a-z][a-z-]*", names)))])
            blocks.append((stack[-1][1] if stack else 0, kind, chrome))
            stack.append((tag, len(blocks) - 1))
    if at < len(html) and not hidden:
        words.append(unescape(html[at:]))
    flush()
    around = [within for tag, within in articles if tag == "main"]
    if not around and all(any(blocks[k][2] for k in within) for _, within in articles):
        around = [within for _, within in articles]
    layout = {k for within in around for k in within}
    paths = [""]
    for k, (parent, kind, chrome) in enumerate(blocks[1:], 1):
        paths.append(f"{paths[parent]}/{kind}{'!' if chrome and k not in layout else ''}")
    return [(paths[k], text) for k, text in found]


def text_key(path: str, text: str) -> int:
    return int.from_bytes(blake2b(f"{path}\n{text}".encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def page_slots(paths: list[str], keys: list[int], common: set[int]) -> list[list]:
    """The slots of one page, each with its place in the page; ``=`` and the text's key follow the path of template text."""
    return fold([[f"{path}={key}" if key in common else path, False, False, 1, [k]] for k, (path, key) in enumerate(zip(paths, keys))])


# A wrapper is a list of slots [path, optional, repeated, number of pages that have it]; those of one page also list their places.
def fold(slots: list[list]) -> list[list]:
    """Turn groups of slots that follow one another again into one repeated group."""
    out: list[list] = []
    for slot in slots:
        out.append(list(slot))
        for k in range(1, min(LONGEST_GROUP, len(out) // 2) + 1):
            if all(out[-i][0] == out[-i - k][0] for i in range(1, k + 1)):
                for old, new in zip(out[-2 * k:-k], out[-k:]):
                    old[1:] = [old[1] and new[1], True, max(old[3], new[3]), *(x + y for x, y in zip(old[4:], new[4:]))]
                del out[-k:]
                break
    return out


def align(one: list[list], other: list[list]) -> list[list]:
    """The wrapper that reads what either reads: slots without a partner become optional."""
    out: list[list] = []
    same = SequenceMatcher(None, [s[0] for s in one], [s[0] for s in other], autojunk=False).get_opcodes()
    for what, a, b, c, d in same:
        if what == "equal":
            out += [[s[0], s[1] or t[1], s[2] or t[2], s[3] + t[3]] for s, t in zip(one[a:b], other[c:d])]
        else:
            out += [[s[0], True, s[2], s[3]] for s in one[a:b] + other[c:d]]
    return fold(out)


def article_paths(wrapper: list[list], pages: int) -> list[str]:
    """Paths of the slots that hold the article.

    They are the slots outside page furniture under ``article`` or ``main``
    elements, or else those under the innermost element that holds every slot
    of changing text which a fifth of the ``pages`` have.
    """
    seen: dict[str, int] = {}
    for path, _, _, count in wrapper:
        if "=" not in path:
            seen[path] = seen.get(path, 0) + count
    paths = list(dict.fromkeys(slot[0].partition("=")[0] for slot in wrapper))
    if marked := [path for path in paths if ARTICLE.search(path)]:
        return marked
    usual = [path.split("/") for path, count in seen.items() if 5 * count >= pages] or [path.split("/") for path in paths]
    around = commonprefix(usual)
    while around and around[-1].split(".")[0] in TEXT_TAGS:
        around.pop()
    root = "/".join(around)
    return [path for path in paths if path == root or path.startswith(f"{root}/") or not root]


def article_text(found: list[tuple[str, str]], rule: str | None) -> str:
    """The article of a page with the slots ``found``, read through its host's wrapper.

    It reaches from the first to the last slot whose text is the page's own;
    template text between them, such as the headings of a recipe, belongs to it.
    Two pages that share most of their article are copies of one another, so
    what they share is no template; nor is it when a page has nothing else.
    """
    count, wrapper, paths = loads(rule) if rule else (0, [], [])
    if not any(path in paths for path, _ in found):
        paths = article_paths([[path, False, False, 1] for path, _ in found], 1)
    fixed = {int(name.partition("=")[2]) for name in wrapper if "=" in name}
    keys = [text_key(*slot) for slot in found] if fixed else []
    article = [k for k, (path, _) in enumerate(found) if path in paths]
    own = article
    if not fixed.isdisjoint(keys):
        page = page_slots([path for path, _ in found], keys, fixed)
        blocks = SequenceMatcher(None, wrapper, [slot[0] for slot in page], autojunk=False).get_matching_blocks()
        template = {k for block in blocks for slot in page[block.b:block.b + block.size] if "=" in slot[0] for k in slot[4]}
        own = [k for k in article if k not in template]
        if not own or (count == 2 and 2 * sum(len(found[k][1]) for k in own) < sum(len(found[k][1]) for k in article)):
            own = article
        own = [k for k in article if own[0] <= k <= own[-1]] if own else own
    return "\n\n".join(found[k][1] for k in own)


def outside_furniture(html: str | None) -> list[tuple[str, str]]:
    return [slot for slot in text_slots(html or "") if "!" not in slot[0]]


def infer(pages: DataFrame) -> DataFrame:
    """``host`` and its ``rule``: the number of pages, the wrapper's slots and the paths of the article.

    Tasks align the pages they read before the shuffle, so that even the
    largest host brings one small wrapper per task.
    """

    def outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(host, found) for host, html in zip(batch.column("host").to_pylist(), batch.column("html")) if (found := outside_furniture(html.as_py()))]
            yield pa.RecordBatch.from_arrays([
                pa.array([host for host, _ in rows], pa.string()), pa.array([[path for path, _ in found] for _, found in rows], pa.list_(pa.string())),
                pa.array([[text_key(*slot) for slot in found] for _, found in rows], pa.list_(pa.int64()))], names=["host", "paths", "keys"])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, tuple[int, list[list]]] = {}

        def drained() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_arrays([pa.array(list(wrappers), pa.string()), pa.array([dumps(w) for w in wrappers.values()], pa.string())],
                                              names=["host", "wrapper"])
            wrappers.clear()
            return rows

        for batch in batches:
            for host, paths, keys, common in zip(*(batch.column(name).to_pylist() for name in ("host", "paths", "keys", "common"))):
                page = [slot[:4] for slot in page_slots(paths, keys, set(common or ()))]
                count, known = wrappers.get(host, (0, page))
                wrappers[host] = count + 1, align(known, page) if count else page
            if len(wrappers) > 10_000:
                yield drained()
        yield drained()

    def whole(rows: pd.DataFrame) -> pd.DataFrame:
        counts, parts = zip(*map(loads, sorted(rows["wrapper"])))
        wrapper = reduce(align, parts)
        rule = [sum(counts), [slot[0] for slot in wrapper], article_paths(wrapper, sum(counts))]
        return pd.DataFrame({"host": rows["host"][:1], "rule": [dumps(rule)]})

    outline = staged(pages.select("host", "html").mapInArrow(outlines, "host string, paths array<string>, keys array<long>"))
    counts = outline.groupBy("host").agg(F.count("*").alias("pages"))
    seen = outline.select("host", F.explode(F.array_distinct("keys")).alias("key")).groupBy("host", "key").agg(F.count("*").alias("n")).where("n > 1")
    common = seen.join(counts, "host").where("5 * n >= 4 * pages").groupBy("host").agg(F.collect_list("key").alias("common"))
    return outline.join(common, "host", "left").select("host", "paths", "keys", "common").mapInArrow(
        partial, "host string, wrapper string").groupBy("host").applyInPandas(whole, "host string, rule string")


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the article ``text`` of every row of ``pages``.

    Blocks are joined by an empty line; character references are decoded, and white
    space within a block becomes one space.  A page that is null or has no
    article text gives an empty text.  Pages without a url share one wrapper.
    A page with none of its host's article slots is read by a wrapper of its own.
    Text that four fifths of a host's pages repeat in the same block is left out
    before and after the page's own text, not within it.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = [article_text(outside_furniture(html), rule) for html, rule in zip(part.column("html").to_pylist(), part.column("rule").to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                                                 names=["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.join(infer(pages), "host", "left").select("page_id", "url", "html", "rule").mapInArrow(
        run, f"page_id {kind}, url string, text string")
