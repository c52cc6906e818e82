"""Operators on texts against plain versions, on small made-up rows that include odd ones."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest
import tiktoken

from candlewick.llm import byte_pairs, chunks, decontaminate, language, licenses, near_text, repeats
from candlewick.llm.queries import vocabulary

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts(seed: int = 5) -> list[tuple]:
    """Random words with near copies, shared passages, repeated rows, repeated and missing ids, and odd texts."""
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdeé", k=pick.randint(1, 7))) for _ in range(400)]
    def prose(n):
        return " ".join(pick.choices(words, k=n))
    shared, base = prose(120), prose(200)
    rows = [(i, prose(pick.randint(1, 300))) for i in range(40)]
    rows += [(100 + i, f"{prose(30)}\n{shared} {prose(30)}") for i in range(6)]
    rows += [(200 + i, base.replace(pick.choice(words), "Changed", i)) for i in range(6)]
    rows += [(300, base), (300, base), (301, base.upper()), (302, None), (303, ""), (304, " \n "), (305, "one"), (306, "One"),
             (307, "a" * 3000), (308, "ab " * 500), (None, base), (None, None), (309, "😀 12½ don't  stop " + prose(2000)), (300, prose(50))]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with a further column whose name clashes with results."""
    return spark.createDataFrame([(i, t, "x") for i, t in made_up_texts()], "doc_id long, text string, n_words string")


def table(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_tokens_equal_the_reference_encoder_and_decode_back(docs):
    tokens = vocabulary()
    plain = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    rows = byte_pairs.decode(byte_pairs.encode(docs, tokens), tokens).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert list(row.token_ids) == plain.encode_ordinary(row.text or "") and bytes(row.decoded).decode() == (row.text or "")


def test_perfect_hash_fills_every_slot_once():
    tokens = vocabulary()
    whole = byte_pairs.PerfectHash.of(tokens)
    assert sorted(whole.slot) == list(range(len(tokens))) and all(whole.candidate(t) == i for i, t in enumerate(tokens))


def test_near_duplicates_equal_all_pairs(docs):
    rows = [tuple(r)[:2] for r in docs.collect()]
    words = [re.findall("[^\x20\x09-\x0D]+", (t or "").translate(FOLD)) for _, t in rows]
    sets = [{tuple(w[i:i + 4]) for i in range(max(len(w) - 3, 1))} if w else set() for w in words]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                label = [label[i] if x == label[j] else x for x in label]
    expected = []
    for k, (doc, _) in enumerate(rows):
        ids = [rows[m][0] for m in range(len(rows)) if label[m] == label[k] and rows[m][0] is not None]
        low = min(ids, default=None)
        expected.append((doc, len(sets[k]), low, doc == low))
    found = near_text.near_duplicates(docs, shingle_words=4).drop("text_key")
    assert table(found) == sorted(expected, key=repr)
    assert near_text.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    a, b, c = (" ".join(f"{x}{k}" for k in range(60)) for x in "abc")
    rows = [(1, a), (1, a), (2, f"{a} more"), (None, b), (None, b), (None, f"{b} more"), (None, c), (3, c), (4, None), (5, " ")]
    kept = near_text.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text or "")[:1] for r in kept) == ["", " ", "a", "b", "c"]
    assert {r.doc_id for r in kept} == {1, None, 3, 4, 5}


def test_repeated_strings_equal_a_count_of_all_windows(docs):
    rows = [(i, (t or "").encode()) for i, t, _ in docs.collect()]
    count = Counter(b[k:k + 400] for _, b in rows for k in range(len(b) - 399))
    expected = []
    for doc, b in rows:
        gone = bytearray(len(b))
        for k in range(len(b) - 399):
            if count[b[k:k + 400]] > 1:
                gone[k:k + 400] = b"\1" * 400
        left = bytes(x for x, g in zip(b, gone) if not g)
        spans = sum(1 for k, g in enumerate(gone) if g and (k == 0 or not gone[k - 1]))
        expected.append((doc, len(b), sum(gone), spans, hashlib.sha256(left).hexdigest()))
    assert table(repeats.report(docs)) == sorted(expected, key=repr)
    assert repeats.report(docs.limit(0)).count() == 0


def test_chunk_dedup_keeps_the_first_copy_of_a_passage(docs):
    before = {tuple(r)[0]: tuple(r)[1] for r in docs.collect()}
    after = {r.doc_id: r for r in chunks.remove_repeats(docs).collect()}
    assert after[100].text == before[100] and after[0].text == before[0]
    for doc in range(101, 106):
        assert 400 < after[doc].n_removed <= after[doc].n_bytes and len(after[doc].text) < len(before[doc])
    assert after[302].text is None and after[303].text == ""
    assert chunks.remove_repeats(docs.limit(0)).count() == 0


def test_chunk_dedup_empties_short_copies(spark):
    short = "A short note."
    rows = [(1, short), (2, short), (3, f"{short} And quite another one follows it here."), (4, "Unlike the others")]
    found = {r.doc_id: (r.text, r.n_removed) for r in chunks.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (short, 0), 2: ("", len(short)), 3: (rows[2][1], 0), 4: (rows[3][1], 0)}


def test_benchmark_windows_equal_a_search_of_every_place(spark, docs):
    texts = {i: t for i, t, _ in docs.collect() if t}
    items = [(1, " ".join(texts[3].split()[:14])), (2, texts[101][-60:]), (3, "one"), (4, None), (5, ""), (6, "never seen here"), (None, texts[5][:80])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows: dict[tuple, set] = {}
    for item, text in items:
        w = word.findall((text or "").translate(FOLD))
        for k in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(item)
    expected = []
    for doc, text, _ in docs.collect():
        w, hit, found = word.findall((text or "").translate(FOLD)), set(), set()
        for window, owners in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= owners - {None}
        expected.append((doc, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest(), bool(hit)))
    assert table(decontaminate.report(docs, benchmark)) == sorted(expected, key=repr)
    assert not any(r.contaminated for r in decontaminate.report(docs, benchmark.limit(0)).collect())


def test_license_notices_are_found_whole_and_told_apart(spark):
    filler = "some other words stand around it " * 40
    rows = [(1, f"{filler} Licensed under the Apache License, Version 2.0. {filler}"),
            (2, f"This work is licensed under the GNU General Public License,\nversion 3. {filler}"),
            (3, filler), (4, None), (5, ""), (6, "Released under the MIT License")]
    found = licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string"), licenses.notices(spark))
    assert {(r.doc_id, r.license, r.percent) for r in found.collect()} == {(1, "Apache-2.0", 100), (2, "GPL-3.0", 100), (6, "MIT", 100)}


def test_standard_headers_name_their_own_license(spark):
    def header(name, version):
        return (f"This program is free software; you can redistribute it and/or\n * modify it under the terms of the GNU {name}\n * as published by "
                f"the Free Software Foundation; either version {version}\n * of the License, or (at your option) any later version.")
    texts = {"GPL-2.0-or-later": header("General Public License", 2), "GPL-3.0-or-later": header("General Public License", 3),
             "LGPL-2.1-or-later": header("Lesser General Public License", 2.1), "AGPL-3.0-or-later": header("Affero General Public License", 3),
             **{name: text for name, text in licenses.NOTICES if name in ("BSD-2-Clause", "ISC", "EPL-2.0", "Unlicense")},
             "BSD-3-Clause": licenses.BSD_TERMS + licenses.BSD_NAMES + licenses.BSD_DISCLAIMER}
    filler = "some other words stand around it " * 20
    rows = [(k, f"{filler} {text} {filler}") for k, text in enumerate(texts.values())]
    found = licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string"), licenses.notices(spark)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == list(enumerate(texts))


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = language.identify(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null").collect()
    assert len(rows) > 100 and sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)


def test_texts_without_letters_have_no_language(docs):
    model = language.fit(docs.selectExpr("text", "if(doc_id % 2 = 0, 'a', 'b') as lang"))
    rows = {r.doc_id: (r.lang_pred, r.score) for r in language.predict(docs, model).where("doc_id > 301").collect()}
    assert rows[302] == rows[303] == rows[304] == ("und", 0.0) and rows[305][0] in "ab"
    assert language.fit(docs.selectExpr("text", "string(null) as lang")).languages == []


def test_vocabulary_folder_is_a_parameter():
    assert vocabulary(os.environ["TOKENIZER_DIR"]) == vocabulary()
