"""Results ignore input order and partitioning, and reruns are idempotent."""

from __future__ import annotations

from pyspark.sql import functions as F
from candlewick.operators import news as news_ops
from candlewick.operators import pcr as pcr_ops
from candlewick.sources import eod_files
from candlewick.sources.news_feeds import parse_news_feeds
from candlewick.sources.tables import read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _shuffled(df, n=7):
    return df.orderBy(F.rand(3)).repartition(n)


def test_strike_ratios_ignore_partitioning(spark, sf001):
    eod, universe = read_table(spark, sf001, "eod_options"), read_table(spark, sf001, "universe")

    def ratios(rows):
        legs = eod_files.tracked_rows(rows, universe).withColumn("expiry", F.try_to_date("expiry", "yyyy-MM-dd"))
        return pcr_ops.pcr_by_strike(legs, "open_interest")

    assert _rows(ratios(eod)) == _rows(ratios(_shuffled(eod)))


def test_headline_dedup_ignores_partitioning(spark, sf001):
    payloads = read_table(spark, sf001, "news_payloads")
    a = news_ops.dedup_headlines(parse_news_feeds(payloads))
    b = news_ops.dedup_headlines(parse_news_feeds(_shuffled(payloads, 5)))
    assert _rows(a) == _rows(b)
