"""News plans against a plain-Python statement of the rules, plus hand-made feed responses."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.operators import news as news_ops
from candlewick.plans import news
from candlewick.sources.news_feeds import parse_news_feeds
from candlewick.sources.tables import read_table
from tests import news_replica as replica


@pytest.fixture(scope="module")
def payload_rows(spark, sf001):
    return [r.asDict() for r in read_table(spark, sf001, "news_payloads").collect()]


def _key(r):
    return (r["run_id"], r["request_seq"], r["pos"])


def test_parse_matches_replica(spark, sf001, payload_rows):
    got = {_key(r): r.asDict() for r in news.parse_news_feeds(spark, sf001).collect()}
    want = {_key(r): r for r in replica.parse(payload_rows)}
    assert got.keys() == want.keys()
    for k, w in want.items():
        assert got[k]["title"] == w["title"] and got[k]["published"] == w["published"], (got[k], w)


def test_recent_dedup_matches_replica(spark, sf001, payload_rows):
    got = {(r["run_id"], r["title"]): r["pos"] for r in news.recent_articles(spark, sf001).collect()}
    want = {(r["run_id"], r["title"]): r["pos"]
            for r in replica.recent(replica.dedup(replica.parse(payload_rows)), payload_rows)}
    assert got == want


def test_update_news_and_rows_added_match_replica(spark, sf001, payload_rows):
    stored = [r.asDict() for r in read_table(spark, sf001, "sentiment_history").collect()]
    table, added = replica.update_news(stored, payload_rows)
    got = {r["combined_titles"]: r.asDict() for r in news.update_news(spark, sf001).collect()}
    assert got.keys() == table.keys()
    for t, w in table.items():
        assert got[t]["date_text"] == w["date_text"]
        assert got[t]["finbert_sentiment"] == pytest.approx(w["finbert_sentiment"])
    per_run = {r["run_id"]: r["rows_added"] for r in news.news_rows_added(spark, sf001).collect()}
    assert per_run == added


def test_signed_sentiment_matches_replica(spark, sf001):
    for r in news.signed_sentiment(spark, sf001).collect():
        label, score = replica.score(r["title"])
        assert (r["sentiment"], r["score"]) == (label, pytest.approx(score)), r


def test_tag_entities_matches_brute_force(spark, sf001):
    universe = read_table(spark, sf001, "universe").collect()
    titles = [r["title"] for r in news.distinct_titles(spark, sf001).collect()]
    want = {(t, u["symbol"]) for t in titles for u in universe
            if any(replica.mentions(t, n) for n in [u["symbol"], u["company"], *(u["aliases"] or [])])}
    got = {(r["title"], r["symbol"]) for r in news.tag_entities(spark, sf001).collect()}
    assert got == want


def test_hand_made_feed_responses(spark):
    # made-up feed responses, including malformed ones
    t0 = dt.datetime(2024, 1, 3, 2, 30)
    rows = [
        (1, 0, "results", None, t0, 200, '{"results": [{"title": "Alpha gains", "pubDate": "2024-01-02 10:00:00"},'
                                          ' {"title": null, "pubDate": "bad"}, {"pubDate": "2024-01-02 11:00:00"}]}'),
        (1, 1, "company", "A.NS", t0, 200, '[{"headline": "Beta falls", "datetime": 1704189600},'
                                           ' {"headline": "Gamma", "datetime": 1704189600000}, {"headline": "Zero", "datetime": 0}]'),
        (1, 2, "articles", None, t0, 200, '{"articles": [{"title": "Delta", "publishedAt": "2024-01-02T09:00:00Z"}'),
        (1, 3, "company", "B.NS", t0, 200, '{"error": "limit"}'),
        (1, 4, "results", None, t0, 500, '{"results": [{"title": "never"}]}'),
        (1, 5, "articles", None, t0, 200, '{}'),
    ]
    df = spark.createDataFrame(rows, schemas.NEWS_PAYLOADS)
    got = [(r["request_seq"], r["pos"], r["title"], r["published"])
           for r in parse_news_feeds(df).orderBy("request_seq", "pos").collect()]
    assert got == [
        (0, 0, "Alpha gains", dt.datetime(2024, 1, 2, 10)),
        (0, 1, "", None),
        (0, 2, "", dt.datetime(2024, 1, 2, 11)),
        (1, 0, "Beta falls", dt.datetime(2024, 1, 2, 10)),
        (1, 1, "Gamma", None),
        (1, 2, "Zero", dt.datetime(1970, 1, 1)),
    ]


def test_neutral_logits_give_negative_third(spark):
    df = spark.createDataFrame([("nothing here",)], "title string")
    row = news_ops.signed_sentiment(df).first()
    assert (row["sentiment"], row["score"]) == ("Negative", -0.333)


def test_topic_filter_whole_words(spark):
    df = spark.createDataFrame([("Tariff talks",), ("tariffs rise",), ("The Rupee slides",), ("xinflation",)],
                               "title string")
    kept = {r["title"] for r in news_ops.topic_filter(df).collect()}
    assert kept == {"Tariff talks", "The Rupee slides"}


def test_append_keeps_stored_and_earliest_run(spark):
    stored = spark.createDataFrame([("01-01-2024 00:00:00 ", 0.5, "Same"), ("02-01-2024 00:00:00 ", 0.1, "Same")],
                                   "date_text string, finbert_sentiment double, combined_titles string")
    cand = spark.createDataFrame([(2, "05-01-2024 00:00:00 ", 0.9, "Same"), (3, "06-01-2024 00:00:00 ", 0.2, "New"),
                                  (2, "04-01-2024 00:00:00 ", 0.3, "New")],
                                 "run_id bigint, date_text string, finbert_sentiment double, combined_titles string")
    rows = {r["combined_titles"]: r["date_text"] for r in news_ops.append_news(stored, cand).collect()}
    assert rows["New"] == "04-01-2024 00:00:00 " and rows["Same"] in ("01-01-2024 00:00:00 ", "02-01-2024 00:00:00 ")
    assert len(rows) == 2 and news_ops.append_news(stored, cand).count() == 2


def _length_scorer():
    """A made-up scorer for the test: logits from title length, not a model."""
    def score(titles):
        return [[0.0, 1.0, float(len(t))] for t in titles]
    return score


def test_score_headlines_with_a_model_factory(spark):
    df = spark.createDataFrame([("ab",), ("abcd",)], "title string")
    got = {r["title"]: r["logits"] for r in news_ops.score_headlines(df, _length_scorer).collect()}
    assert got == {"ab": [0.0, 1.0, 2.0], "abcd": [0.0, 1.0, 4.0]}
    stand_in = news_ops.score_headlines(spark.createDataFrame([("Profit surges, loss",)], "title string")).first()
    assert stand_in["logits"] == [1.0, 0.0, 2.0]


def test_append_to_a_unique_table_skips_nothing(spark):
    stored = spark.createDataFrame([("01-01-2024 00:00:00 ", 0.5, "Old")],
                                   "date_text string, finbert_sentiment double, combined_titles string")
    cand = spark.createDataFrame([(1, "02-01-2024 00:00:00 ", 0.1, "Old"), (1, "02-01-2024 00:00:00 ", 0.2, "New")],
                                 "run_id bigint, date_text string, finbert_sentiment double, combined_titles string")
    a = sorted(map(tuple, news_ops.append_news(stored, cand).collect()))
    b = sorted(map(tuple, news_ops.append_news(stored, cand, stored_unique=True).collect()))
    assert a == b == [("01-01-2024 00:00:00 ", 0.5, "Old"), ("02-01-2024 00:00:00 ", 0.2, "New")]
