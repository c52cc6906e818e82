"""Empty tables, repeated rows and columns with clashing names, and plain versions of the chunk, notice and dialogue operators.

All texts, chat turns and web pages here are made up for the tests.
"""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from candlewick.llm import byte_pairs, chunks, dialogue, language, licenses, vectors, wrappers
from candlewick.llm.queries import vocabulary


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert licenses.find_notices(docs, licenses.notices(spark)).count() == 0
    assert byte_pairs.digests(docs, vocabulary()).count() == 0
    assert language.identify(docs).count() == 0
    assert wrappers.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert dialogue.perspectives(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
    assert vectors.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_repeated_rows_and_clashing_names(spark):
    notice = "Some words. Released under the MIT License"
    docs = spark.createDataFrame([(1, notice, "x", 0)] * 2 + [(2, "none", "y", 1)], "doc_id long, text string, license string, word int")
    assert [tuple(r)[:3] for r in licenses.find_notices(docs, licenses.notices(spark)).collect()] == [(1, "MIT", 100)]

    page = "<body><article><p>One story</p></article></body>"
    pages = spark.createDataFrame([(1, "http://a.example/1", page, "t", "h", "r")] * 2, "page_id long, url string, html string, text string, host string, rule string")
    assert [tuple(r) for r in wrappers.main_text(pages).collect()] == [(1, "http://a.example/1", "One story")] * 2

    rows = [(1, 0, "ann", "Hi", "s", "m", True), (1, 0, "ann", "Hi", "s", "m", True), (1, 1, "bo", "Yes", "s", "m", False)]
    views = dialogue.perspectives(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, speaker string, mask string, own boolean"))
    assert sorted((r.speaker, r.n_turns) for r in views.collect()) == [("ann", 2), ("bo", 2)]

    near = [(1, [1.0, 0.0], 5, "c"), (1, [1.0, 0.0], 5, "c"), (2, [1.0, 0.1], 5, "c"), (3, [0.0, 1.0], 5, "c"), (None, [0.0, 1.0], 5, "c")]
    found = vectors.near_duplicates(spark.createDataFrame(near, "vec_id long, embedding array<double>, size int, code string")).collect()
    assert sorted((tuple(r) for r in found), key=repr) == sorted(
        [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 1, 3, True), (None, 1, 3, False)], key=repr)


def plain_chunks(raw: bytes) -> list[bytes]:
    """Chunks by one step of the rolling hash after another."""
    cuts, h = {0}, 0
    for at, byte in enumerate(raw[:-1], 1):
        h = (2 * h + int(chunks.GEAR[byte])) & 0xFFFF
        if h < 1 << (16 - chunks.CUT_BITS):
            while at < len(raw) and raw[at] & 0xC0 == 0x80:
                at += 1
            cuts.add(at)
    edges = sorted(cuts | {len(raw)})
    return [raw[a:b] for a, b in zip(edges, edges[1:])]


def test_chunk_dedup_equals_a_plain_version_in_several_scripts(spark):
    pick = random.Random(2)
    def prose(n):
        script = pick.choice(["abcdefgh ", "бвгдежз ", "中文字符測試 ", "😀😁é€a "])
        return "".join(pick.choices(script, k=n))
    shared = [prose(300) for _ in range(6)]
    texts = [prose(pick.randrange(200)) + "".join(pick.sample(shared, 2)) + prose(pick.randrange(200)) for _ in range(40)] + [shared[0] * 3, "é", "é", ""]
    owner: dict[bytes, int] = {}
    want = {}
    for doc, text in enumerate(texts):
        parts, seen = plain_chunks(text.encode()), set()
        repeat = []
        for part in parts:
            repeat.append(owner.setdefault(part, doc) < doc or part in seen)
            seen.add(part)
        left, k = b"", 0
        while k < len(parts):
            end = k
            while end < len(parts) and repeat[end] == repeat[k]:
                end += 1
            run = b"".join(parts[k:end])
            if not (repeat[k] and (len(run) >= 100 or all(repeat))):
                left += run
            k = end
        want[doc] = (left.decode(), len(text.encode()) - len(left))
    found = chunks.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in found} == want
    assert sum(n for _, n in want.values()) > 10_000


def test_notices_equal_a_plain_count_of_their_shingles(spark):
    pick = random.Random(4)
    def words(n, kind):
        return [f"{kind}{pick.randrange(10**6)}" for _ in range(n)]
    notices = {f"L{k}": words(pick.randrange(8, 60), f"n{k}x") for k in range(8)}
    def shingles(w):
        return {tuple(w[i:i + 5]) for i in range(len(w) - 4)}
    rows, want = [], {}
    for doc in range(120):
        name = pick.choice(list(notices))
        copy = list(notices[name])
        for _ in range(pick.randrange(3)):
            copy[pick.randrange(len(copy))] = "changed"
        text = words(pick.randrange(100), "a") + copy + words(pick.randrange(100), "a")
        rows.append((doc, " ".join(text)))
        own = shingles(notices[name])
        percent = 100 * len(own & shingles(text)) // len(own)
        if percent >= 80:
            want[doc] = (name, percent)
    templates = spark.createDataFrame([(k, " ".join(v)) for k, v in notices.items()], "license string, text string")
    found = {r.doc_id: (r.license, r.percent) for r in licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string"), templates).collect()}
    assert found.items() <= want.items() and len(found) >= 0.98 * len(want) > 50


def test_views_equal_a_plain_rendering(spark):
    pick = random.Random(6)
    rows = [(conv, turn, pick.choice(["system", "ann", "bo", "cy d"]), "".join(pick.choices("ab😀 <|", k=pick.randrange(12))))
            for conv in range(20) for turn in range(pick.randrange(1, 12))]
    talks = defaultdict(list)
    for conv, _, role, text in rows:
        talks[conv].append((role, text.replace("<|", "< |")))
    want = {}
    for conv, talk in talks.items():
        for speaker in {role for role, _ in talk} - {"system"}:
            out, mask = "", []
            for role, text in talk:
                head = "<|assistant|>" if role == speaker else "<|system|>" if role == "system" else f"<|user name={role.replace(' ', '_')}|>"
                if role == speaker:
                    mask.append((len(out + head), len(out + head + text) + len("<|end|>")))
                out += f"{head}{text}<|end|>\n"
            want[conv, speaker] = (out, mask)
    found = dialogue.perspectives(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert {(r.conv_id, r.speaker): (r.text, [tuple(m) for m in r.mask]) for r in found} == want


def test_vectors_of_odd_length_and_scale(spark):
    pick = np.random.default_rng(8)
    base = pick.standard_normal((30, 7))
    rows = np.concatenate([base, base * 1e150 + pick.standard_normal((30, 7)) * 1e148])
    found = vectors.near_duplicates(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")).collect()
    unit = rows / np.abs(rows).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    want = ((unit @ unit.T) >= 0.9).sum(axis=1) - 1
    got = {r.vec_id: r.n_links for r in found}
    assert all(got[i] <= want[i] for i in got) and sum(got.values()) >= 0.97 * want.sum() > 50
