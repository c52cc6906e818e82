"""Large groups of near copies and many repeated pieces, on made-up texts."""

from __future__ import annotations

import random

import pytest

from candlewick.llm import near_text, repeats


def component_sets(texts: dict[int, str]) -> set[frozenset]:
    """Components under links of 80 percent similar sets of five-word shingles, by comparing all pairs."""
    sets = {i: {tuple(w[k:k + 5]) for k in range(len(w) - 4)} for i, w in ((i, t.split()) for i, t in texts.items())}
    label = {i: i for i in texts}
    for i in texts:
        for j in texts:
            if i < j and label[i] != label[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old = label[j]
                label = {k: label[i] if v == old else v for k, v in label.items()}
    return {frozenset(k for k, v in label.items() if v == name) for name in set(label.values())}


@pytest.mark.parametrize("tile", [256, 5])
def test_blocks_lose_no_link(spark, monkeypatch, tile):
    monkeypatch.setattr(near_text, "TILE", tile)
    pick = random.Random(11)
    base = [f"w{pick.randrange(5000)}" for _ in range(150)]
    texts = {}
    for k in range(30):  # copies with one word changed: all are like each other
        texts[k] = " ".join([*base[:5 * k], "changed", *base[5 * k + 1:]])
    drift = [f"v{pick.randrange(5000)}" for _ in range(150)]
    for k in range(40):  # each differs a little from the one before, the last ones have nothing of the first
        texts[100 + k] = " ".join(drift)
        drift[4 * k % 150:4 * k % 150 + 4] = [f"n{k}", f"m{k}", f"l{k}", f"k{k}"]
    for k in range(10):
        texts[200 + k] = " ".join(f"u{pick.randrange(5000)}" for _ in range(60))
    rows = near_text.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    found: dict[int, set] = {}
    for r in rows:
        found.setdefault(r.component_id, set()).add(r.doc_id)
    assert {frozenset(v) for v in found.values()} == component_sets(texts)
    assert all(min(v) == name for name, v in found.items())


def test_near_copies_are_written_once_and_again_only_if_left_over(spark, monkeypatch):
    monkeypatch.setattr(near_text, "TILE", 10)
    met = spark.createDataFrame([(0, k) for k in range(200)], "hub long, text_key long")
    dealt = near_text.blocks_with_hub(met)
    assert dealt.where("text_key > 0").count() == 199 and dealt.where("text_key = 0").count() == 20
    links = spark.createDataFrame([(0, k) for k in range(1, 200) if k != 77], "a long, b long")
    rest = near_text.left_over(dealt, links)
    meets = {r.tile for r in rest.where("text_key = 77").collect()}
    others = [r.text_key for r in rest.where("text_key <> 77").collect()]
    assert sorted(others) == [k for k in range(1, 200) if k != 77] and {r.tile for r in rest.where("text_key <> 77").collect()} <= meets
    assert near_text.left_over(dealt, links.union(spark.createDataFrame([(0, 77)], "a long, b long"))).isEmpty()


def test_corpus_is_not_read_again_for_texts_left_over(spark, monkeypatch, scratch):
    monkeypatch.setattr(near_text, "TILE", 5)
    pick = random.Random(3)
    words = [f"w{pick.randrange(5000)}" for _ in range(150)]
    texts = []
    for k in range(40):  # each differs a little from the one before, so some are not linked with the hub
        texts.append((k, " ".join(words)))
        words[4 * k % 150:4 * k % 150 + 4] = [f"n{k}", f"m{k}", f"l{k}", f"k{k}"]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{scratch}/corpus")
    read, verified = [], near_text.verified
    monkeypatch.setattr(near_text, "verified", lambda tiled, *options: read.append(tiled.inputFiles()) or verified(tiled, *options))
    near_text.near_duplicates(spark.read.parquet(f"{scratch}/corpus"))
    assert len(read) == 2 and not any(f"{scratch}/corpus" in file for file in read[1])


def test_many_repeated_pieces_let_few_single_ones_through(spark):
    pieces = spark.range(2_000_000).selectExpr("xxhash64(id div 2) as core", "xxhash64(id, 1) as whole")
    pick = random.Random(7)
    texts = spark.createDataFrame([(" ".join(f"w{pick.randrange(10**9)}" for _ in range(2000)),) for _ in range(40)], "text string")
    runs = repeats.elected_runs(texts, 400).count()
    assert runs > 5000
    assert repeats.blocks(texts, 400, repeats.repeated(pieces)).select("core").count() < 0.1 * runs
