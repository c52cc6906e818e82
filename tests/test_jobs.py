"""Jobs that write: outputs equal the plans, reruns change nothing, archives unpack."""

from __future__ import annotations

import os

from candlewick.plans import news, options, prices
from candlewick.sources.store import read_latest


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_price_refresh_writes_whole_tables(spark, sf001, scratch):
    report = prices.run_price_refresh(spark, sf001, scratch)
    added = {r["symbol"]: r["bars_added"] for r in report.collect()}
    assert added and all(n > 0 for n in added.values())
    assert _rows(read_latest(spark, f"{scratch}/price_features")) == _rows(prices.update_prices(spark, sf001))
    quarantine = spark.read.parquet(f"{scratch}/quote_quarantine")
    assert quarantine.filter("reason is null").count() == 0 and quarantine.count() > 0


def test_pcr_refresh_writes_the_whole_table(spark, sf001, scratch):
    assert options.run_pcr_refresh(spark, sf001, scratch).count() > 0
    staged = options.staged_legs(spark, f"{scratch}/staged_legs")
    assert _rows(staged) == _rows(options.staged_option_legs(spark, sf001))
    health = spark.read.parquet(f"{scratch}/chain_health").first()
    snaps = spark.read.parquet(f"{sf001}/chain_snapshots.parquet")
    assert health["responses_200"] == snaps.filter("http_status = 200").count()
    failures = options.chain_parse_failures(spark, sf001).filter("reason != 'http status' and reason != 'empty data'")
    assert health["unusable"] == (failures.groupBy().sum("count").first()[0] or 0)
    written = read_latest(spark, f"{scratch}/pcr_history")
    expected = options.update_pcr(spark, sf001)
    assert _rows(written.select(*expected.columns)) == _rows(expected)


def test_news_refresh_versions_are_idempotent(spark, sf001, scratch):
    assert sum(r["rows_added"] for r in news.run_news_refresh(spark, sf001, scratch, "1").collect()) > 0
    assert sum(r["rows_added"] for r in news.run_news_refresh(spark, sf001, scratch, "1").collect()) == 0
    table = read_latest(spark, f"{scratch}/sentiment_history")
    assert table.count() == table.select("combined_titles").distinct().count()
    assert _rows(table) == _rows(news.update_news(spark, sf001))
    health = spark.read.parquet(f"{scratch}/feed_health/version=1").first().asDict()
    payloads = spark.read.parquet(f"{sf001}/news_payloads.parquet")
    assert sum(v for k, v in health.items() if k.endswith("_responses")) == payloads.count()
    failures = spark.read.parquet(f"{scratch}/feed_failures/version=1").groupBy().sum("count").first()[0]
    assert sum(v for k, v in health.items() if k.endswith("_unusable")) == failures


def test_bar_upsert_writes_a_version(spark, sf001, scratch):
    path = prices.run_bar_upsert(spark, sf001, scratch, "1")
    assert _rows(spark.read.parquet(path)) == _rows(prices.upsert_bars(spark, sf001))


def test_expiry_backfill_upserts_versions(spark, sf001, scratch):
    skipped = options.run_expiry_backfill(spark, sf001, scratch, "1")
    assert skipped.count() >= 0
    first = read_latest(spark, f"{scratch}/pcr_expiry")
    options.run_expiry_backfill(spark, sf001, scratch, "2")
    second = read_latest(spark, f"{scratch}/pcr_expiry")
    assert _rows(first) == _rows(second)
    assert second.count() == options.backfill_pcr_expiry(spark, sf001).count()


def test_daily_refresh_continues_past_failures(spark, sf001, scratch):
    from candlewick.plans.daily import daily_refresh
    # a data folder holding only the price tables: the news and options refreshes must fail alone
    for table in ("bar_history", "quotes", "universe"):
        os.symlink(f"{sf001}/{table}.parquet", f"{scratch}/{table}.parquet")
    status = {r["job"]: r for r in daily_refresh(spark, scratch).collect()}
    assert status["prices"]["ok"] and status["prices"]["result_rows"] > 0
    assert not status["news"]["ok"] and not status["options"]["ok"]
    assert status["news"]["error"]
