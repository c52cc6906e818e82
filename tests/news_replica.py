"""Plain-Python statement of the news rules, used as a brute-force second opinion in tests."""

from __future__ import annotations

import datetime as dt
import json
import math

import regex

WORD = r"[\p{L}\p{N}]"
POSITIVE = "surges gains rallies jumps climbs beats upgrade record profit growth strong soars".split()
NEGATIVE = "falls slumps drops plunges slides misses downgrade loss probe weak default cuts".split()
UTC = dt.timezone.utc


def _ts(value: dt.datetime | None):
    if value is None:
        return None
    if value.tzinfo is not None:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return value if 1970 <= value.year <= 9999 else None


def _raw(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def published(feed, raw):
    if raw is None:
        return None
    try:
        if feed == "results":
            return _ts(dt.datetime.strptime(raw, "%Y-%m-%d %H:%M:%S"))
        if feed == "articles":
            return _ts(dt.datetime.strptime(raw, "%Y-%m-%dT%H:%M:%SZ"))
        if regex.fullmatch(r"-?[0-9]{1,12}", raw.strip()):
            return _ts(dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(raw.strip())))
    except (ValueError, OverflowError):
        return None
    return None


def parse(payload_rows):
    """payload_rows: dicts of news_payloads.  Returns headline dicts."""
    out = []
    for p in payload_rows:
        if p["http_status"] != 200 or p["payload"] is None:
            continue
        try:
            doc = json.loads(p["payload"])
        except ValueError:
            continue
        feed = p["feed"]
        if feed == "company":
            items, tkey, pkey = (doc if isinstance(doc, list) else None), "headline", "datetime"
        elif feed in ("results", "articles") and isinstance(doc, dict):
            items = doc.get(feed)
            tkey, pkey = "title", ("pubDate" if feed == "results" else "publishedAt")
            items = items if isinstance(items, list) else None
        else:
            items = None
        if items is None:
            continue
        for pos, item in enumerate(items):
            item = item if isinstance(item, dict) else {}
            title = _raw(item.get(tkey))
            out.append({"run_id": p["run_id"], "request_seq": p["request_seq"], "pos": pos, "feed": feed,
                        "fetched_at": _ts(p["fetched_at"]), "title": "" if title is None else title,
                        "published": published(feed, _raw(item.get(pkey)))})
    return out


def dedup(rows, cap=50):
    kept = [r for r in rows if r["feed"] != "articles" or r["pos"] < cap]
    first = {}
    for r in sorted(kept, key=lambda r: (r["run_id"], r["request_seq"], r["pos"])):
        first.setdefault((r["run_id"], r["title"]), r)
    return list(first.values())


def recent(rows, payload_rows):
    now = {}
    for p in payload_rows:
        f = _ts(p["fetched_at"])
        now[p["run_id"]] = max(now.get(p["run_id"], f), f)
    out = []
    for r in rows:
        n = now[r["run_id"]]
        start = dt.datetime.combine(n.date() - dt.timedelta(days=1), dt.time())
        if r["published"] is not None and start <= r["published"] <= n:
            out.append(r)
    return out


def count_words(title, words):
    pattern = rf"(?<!{WORD})(?:{'|'.join(map(regex.escape, words))})(?!{WORD})"
    return len(regex.findall(pattern, title.lower()))


def score(title):
    logits = [count_words(title, NEGATIVE), 0, count_words(title, POSITIVE)]
    top = max(logits)
    exps = [math.exp(x - top) for x in logits]
    probs = [e / sum(exps) for e in exps]
    i = logits.index(top)
    p = round(probs[i], 3)
    return ("Negative", "Neutral", "Positive")[i], (-p if i == 0 else (0.0 if i == 1 else p))


def mentions(title, name):
    return regex.search(rf"(?<!{WORD}){regex.escape(name.lower())}(?!{WORD})", title.lower()) is not None


def update_news(stored_rows, payload_rows):
    table = {}
    for r in stored_rows:
        table.setdefault(r["combined_titles"], r)
    added = {}
    for run in sorted({p["run_id"] for p in payload_rows}):
        run_payloads = [p for p in payload_rows if p["run_id"] == run]
        rows = recent(dedup(parse(run_payloads)), run_payloads)
        n = 0
        for r in rows:
            if r["title"] not in table:
                table[r["title"]] = {"date_text": r["published"].strftime("%d-%m-%Y") + " 00:00:00 ",
                                     "finbert_sentiment": score(r["title"])[1], "combined_titles": r["title"]}
                n += 1
        added[run] = n
    return table, added
