"""What each stage of the corpus pipeline keeps, on made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from candlewick.llm.queries import vocabulary

COLUMNS = "doc_id long, lang string, source string, text string, n_chars long"


def prose(pick: random.Random, n: int, letters: str = "abcdefghij") -> str:
    return " ".join("".join(pick.choices(letters, k=pick.randrange(3, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Two languages, near copies, a shared passage, a benchmark item and texts without letters."""
    pick = random.Random(9)
    item, passage, near = prose(pick, 12), prose(pick, 90), prose(pick, 100)
    texts = {k: prose(pick, 60, "abcdefghij" if k % 2 else "pqrstuvwxyz") for k in range(80)}
    texts |= {100: near, 101: f"{near} more", 102: near, 110: f"{prose(pick, 80)} {passage}", 111: f"{passage} {prose(pick, 80)}",
              120: f"{prose(pick, 40)} {item} {prose(pick, 40)}", 130: None, 131: "", 132: "12 34 ..."}
    rows = [(k, None if k % 5 == 0 else "one" if k % 2 else "two", "made up", t, len(t or "")) for k, t in texts.items() if k < 80]
    rows += [(k, None, "made up", t, len(t or "")) for k, t in texts.items() if k >= 80]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def ids(df) -> set:
    return {r.doc_id for r in df.select("doc_id").collect()}


def test_language_stage_keeps_texts_with_letters(spark, corpus):
    folder, texts = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.known_language(spark, docs, folder)
    assert kept.columns == docs.columns and ids(kept) == texts.keys() - {130, 131, 132}
    unlabelled = docs.selectExpr("doc_id", "string(null) as lang", "source", "text", "n_chars")
    assert ids(corpus_pipeline.known_language(spark, unlabelled, folder)) == texts.keys() - {130, 131, 132}


def test_language_stage_hands_each_text_over_once(spark, corpus, capsys):
    folder, _ = corpus
    kept = corpus_pipeline.known_language(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    capsys.readouterr()
    kept.explain()
    plan = capsys.readouterr().out
    assert plan.count("MapInArrow") == 1 and "struct(" not in plan


def test_benchmark_stage_drops_only_documents_that_hold_an_item(spark, corpus):
    folder, texts = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.without_benchmarks(spark, docs.union(docs), folder)
    assert kept.columns == docs.columns and kept.count() == 2 * (len(texts) - 1) and 120 not in ids(kept)


def test_token_stage_gives_back_every_text(spark, corpus):
    folder, texts = corpus
    tokens = vocabulary()
    for r in corpus_pipeline.tokenized(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder).collect():
        assert r.text == (texts[r.doc_id] or "") == b"".join(tokens[t] for t in r.token_ids).decode() and r.n_tokens == len(r.token_ids)


def test_the_pipeline_keeps_clean_documents_whole(spark, corpus):
    folder, texts = corpus
    found = {r.doc_id: r.text for r in corpus_pipeline.run(spark, folder).collect()}
    assert found.keys() == texts.keys() - {101, 102, 120, 130, 131, 132}
    assert {k for k in found if found[k] != texts[k]} == {111} and len(found[111]) < len(texts[111]) - 300
