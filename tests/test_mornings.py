"""Two refreshes in a row, each with its own landed data, end where one over everything ends."""

from __future__ import annotations

import os

import pytest

from candlewick.plans import news, options, prices
from candlewick.sources.store import read_latest


def _rows(df):
    return sorted(map(tuple, df.select(*sorted(df.columns)).collect()), key=repr)


@pytest.fixture()
def mornings(spark, sf001, scratch):
    """Build two data folders that share all tables but one, whose rows are split by a condition."""
    def split(table: str, condition: str) -> list[str]:
        folders = []
        for part in (condition, f"not ({condition})"):
            folder = f"{scratch}/landed{len(folders)}"
            os.makedirs(folder)
            for name in os.listdir(sf001):
                if name != f"{table}.parquet":
                    os.symlink(f"{sf001}/{name}", f"{folder}/{name}")
            spark.read.parquet(f"{sf001}/{table}.parquet").where(part).write.parquet(f"{folder}/{table}.parquet")
            folders.append(folder)
        return folders
    return split


def test_price_refreshes_build_on_each_other(spark, sf001, scratch, mornings):
    for folder in mornings("quotes", "trade_date <= '2024-06-25'"):
        prices.run_price_refresh(spark, folder, f"{scratch}/out")
    assert _rows(read_latest(spark, f"{scratch}/out/bar_history")) == _rows(prices.merged_bars(spark, sf001))
    assert _rows(read_latest(spark, f"{scratch}/out/price_features")) == _rows(prices.update_prices(spark, sf001))


def test_options_refreshes_build_on_each_other(spark, sf001, scratch, mornings):
    for folder in mornings("chain_snapshots", "snapshot_date <= '2024-06-21'"):
        options.run_pcr_refresh(spark, folder, f"{scratch}/out")
    assert _rows(read_latest(spark, f"{scratch}/out/pcr_history")) == _rows(options.update_pcr(spark, sf001))


def test_news_refreshes_score_only_new_titles_once(spark, sf001, scratch, mornings):
    seen = f"{scratch}/seen"
    os.makedirs(seen)

    def counting_scorer():
        def score(titles):
            with open(f"{seen}/{os.getpid()}", "a") as log:
                log.writelines(f"{title!r}\n" for title in titles)
            return [[0.0, 1.0, 0.0] for _ in titles]
        return score

    runs = [r[0] for r in spark.read.parquet(f"{sf001}/news_payloads.parquet").select("run_id").distinct().orderBy("run_id").collect()]
    for folder in mornings("news_payloads", f"run_id <= {runs[len(runs) // 2]}"):
        news.run_news_refresh(spark, folder, f"{scratch}/out", "same", counting_scorer)
    table = read_latest(spark, f"{scratch}/out/sentiment_history")
    expected = news.update_news(spark, sf001)
    assert _rows(table.select("combined_titles", "date_text")) == _rows(expected.select("combined_titles", "date_text"))
    stored = {repr(r[0]) for r in spark.read.parquet(f"{sf001}/sentiment_history.parquet").select("combined_titles").collect()}
    scored = [line.rstrip("\n") for name in os.listdir(seen) for line in open(f"{seen}/{name}")]
    assert len(scored) == len(set(scored)) == expected.count() - len(stored) and not stored & set(scored)


def test_news_times_do_not_depend_on_the_session_zone(spark, sf001):
    expected = _rows(news.update_news(spark, sf001))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert _rows(news.update_news(spark, sf001)) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_backfill_rerun_under_one_label_keeps_every_row(spark, sf001, scratch, adaptive):
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        options.run_expiry_backfill(spark, sf001, scratch, "1")
        first = _rows(read_latest(spark, f"{scratch}/pcr_expiry"))
        options.run_expiry_backfill(spark, sf001, scratch, "1")
        assert first and _rows(read_latest(spark, f"{scratch}/pcr_expiry")) == first
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
