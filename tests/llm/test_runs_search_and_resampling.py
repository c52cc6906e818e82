"""Periodic runs, nearest vectors and resampling against plain versions, on small made-up rows that include odd ones."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.llm import chunks, language, periodic, resampling, space_curves

ODD = [None, "", " \n ", "one", "a a a a a a", "A a A a A a A a", "ab cd ab cd", "x" * 5000, "ha " * 3000]


def plain_runs(words: list[str], copies: int, min_words: int) -> list[tuple[int, int, int]]:
    found = {}
    for lag in range(1, len(words) // copies + 1):
        start = 0
        while start + lag < len(words):
            end = start
            while end + lag < len(words) and words[end] == words[end + lag]:
                end += 1
            if end + lag - start >= max(min_words, copies * lag):
                found.setdefault((start, end + lag), lag)
            start = end + 1
    return sorted(((a, b - a, lag) for (a, b), lag in found.items()), key=lambda r: (r[0], r[2]))


def periodic_texts() -> list[str | None]:
    pick, out = random.Random(8), list(ODD)
    for _ in range(300):
        words: list[str] = []
        while len(words) < pick.randint(5, 90):
            words += [pick.choice("abcdeé"[:pick.randint(1, 6)]) for _ in range(pick.randint(1, 8))] * pick.randint(1, 7)
        out.append(pick.choice([" ", "\t\n", "  "]).join(words))
    return out


@pytest.mark.parametrize("copies", [3, 4])
def test_runs_equal_a_comparison_at_every_lag(spark, copies):
    texts = periodic_texts()
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = {r.doc_id: r for r in periodic.collapse_runs(rows, copies).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words, copies, 6)
        assert [tuple(r) for r in found[i].runs] == runs
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_run_report_names_the_strongest_run(spark):
    text = "x b c b c b c b c y " + "k " * 7 + "m " * 7
    rows = {r.doc_id: r for r in periodic.report(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect()}
    assert tuple(rows[1])[1:6] == (3, 10, 7, 1, 7000)
    assert rows[1].runs_sha256 == hashlib.sha256(b"1,8,2\n10,7,1\n17,7,1\n").hexdigest()
    assert tuple(rows[2])[1:6] == (0, None, None, None, None) and rows[2].collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def test_runs_and_neighbours_of_empty_tables(spark):
    assert periodic.report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert space_curves.neighbours(empty, F.lit(True)).count() == 0
    texts = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(texts, texts).count() == 0


def test_hilbert_keys_visit_every_cell_by_single_steps():
    cells = np.stack(np.meshgrid(*[range(8)] * 3), -1).reshape(-1, 3)
    keys = space_curves.hilbert_keys(cells, 3)
    walk = cells[np.argsort(keys)]
    assert sorted(keys) == list(range(512)) and (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def plain_neighbours(rows, query, k):
    others = [(float(np.sqrt(((np.array(e, float) - np.array(query[1], float))**2).sum())), i)
              for r, (i, e) in enumerate(rows) if r != query[2] and len(e) == len(query[1])]
    return sorted(others)[:k]


def test_neighbours_of_a_small_table_are_exact(spark):
    make = np.random.default_rng(4)
    rows = [(i, make.standard_normal(12).round(1).tolist()) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(40)] + [(400, rows[3][1]), (400, rows[4][1])]  # copies, and a repeated id
    rows += [(500, [1.0, 2.0, 3.0]), (510, [1.0, 2.0, 4.0])]  # vectors of another length
    odd = [(600, None), (610, []), (620, [0.0] * 12), (630, [math.nan] * 12), (640, [None] * 12), (650, [math.inf] * 12), (None, rows[0][1])]
    table = spark.createDataFrame([(i, e, "x") for i, e in rows + odd], "vec_id long, embedding array<double>, score string")
    found: dict = {}
    for r in space_curves.neighbours(table, F.col("vec_id") % 10 == 0).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.score, r.vec_id))
    assert set(found) == {i for i, _ in rows if i % 10 == 0}
    for at, (i, e) in enumerate(rows):
        if i % 10 == 0 and i != 400:
            want = plain_neighbours(rows, (i, e, at), 10)
            got = sorted(found[i])
            assert [v for _, _, v in got] == [v for _, v in want] and np.allclose([s for _, s, _ in got], [s for s, _ in want], rtol=1e-12)


def test_windows_find_nine_in_ten_neighbours(spark, monkeypatch):
    """Random directions have no structure that a curve could follow: the hardest case for the windows."""
    monkeypatch.setattr(space_curves, "NARROWEST", 1)
    monkeypatch.setattr(space_curves, "BLOCK", 256)
    make = np.random.default_rng(5)
    vectors = make.standard_normal((3000, 32))
    rows = list(enumerate(vectors.tolist()))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in space_curves.neighbours(table, F.col("vec_id") % 20 == 0).collect()}
    want = {(q, i) for q in range(0, 3000, 20) for i in np.argsort(((vectors - vectors[q])**2).sum(axis=1))[1:11].tolist()}
    assert 0.9 * len(want) <= len(found & want) < len(want)


WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_buckets(text: str | None) -> list[int]:
    words = WORD.findall((text or "").translate(FOLD))
    return [zlib.crc32(w.encode()) % 10000 for w in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def test_resampling_equals_a_plain_count(spark):
    pick = random.Random(9)
    words = ["".join(pick.choices("abcdEFé", k=pick.randint(1, 9))) for _ in range(300)]
    docs = list(enumerate(ODD + [" ".join(pick.choices(words, k=pick.randint(1, 200))) for _ in range(300)] + [" ".join(words) * 40]))
    docs += [(None, docs[20][1]), docs[21], docs[21]]
    target = [(i, ", ".join(pick.choices(words[:60], k=50))) for i in range(20)]
    s, t = (Counter(b for _, text in rows for b in plain_buckets(text)) for rows in (docs, target))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000)))) for b in range(10000)]
    want = []
    for i, text in docs:
        buckets = plain_buckets(text)
        weight = sum(gain[b] for b in buckets) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        want.append((i, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    rows = resampling.resample(spark.createDataFrame([(i, x, "x") for i, x in docs], "doc_id long, text string, weight string"),
                               spark.createDataFrame(target, "item_id long, text string")).collect()
    assert sorted((tuple(r)[:4] for r in rows), key=repr) == sorted(want, key=repr)
    fit = sorted((r for r in want if r[1] >= 39), key=lambda r: (-r[3], r[0] is None, r[0]))  # 20 words make 39 features
    assert [tuple(r)[:4] for r in sorted((r for r in rows if r.rank), key=lambda r: r.rank)] == fit[:len(fit) // 4]


def test_chunk_dedup_never_splits_a_character(spark):
    """Made-up passages in several scripts that repeat across texts."""
    pick = random.Random(11)
    signs = ["的一是不了在人有我他这", "абвгдежзийклмн", "éèêëüöäß ", "😀😁🚀", "abcdefg "]
    def passage(n):
        return "".join(pick.choice(pick.choice(signs)) for _ in range(n))
    shared = [passage(300) for _ in range(5)]
    texts = {i: passage(pick.randint(0, 200)) + pick.choice(shared) + passage(pick.randint(0, 200)) for i in range(60)}
    rows = chunks.remove_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert sum(r.n_removed > 0 for r in rows) > 40
    for row in rows:
        letters = iter(texts[row.doc_id])
        assert all(c in letters for c in row.text)  # what is left stands in the source in this order
        assert len(row.text.encode()) == row.n_bytes - row.n_removed


def test_texts_of_unlabelled_tables_are_kept(spark):
    docs = spark.createDataFrame([(1, "some words", None, "a"), (2, None, None, "b"), (3, "12 - 3", None, "c"), (4, "слово", None, "d")],
                                 "doc_id long, text string, lang string, score string")
    kept = language.drop_unknown(docs, language.fit(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 4]
    known = language.fit(docs.withColumn("lang", F.when(F.col("doc_id") == 4, "ru").otherwise("en")))
    assert sorted(map(tuple, language.drop_unknown(docs, known).collect())) == [(1, "some words", None, "a"), (4, "слово", None, "d")]
