"""Approximate aggregates against exact counts, and the batch-by-batch price rule against a replay."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F
from candlewick.plans import news, options
from candlewick.sources.tables import read_table


def test_approx_distinct_headlines_close_to_exact(spark, sf001):
    exact = (news.parse_news_feeds(spark, sf001).filter(F.col("published").isNotNull())
             .groupBy(F.to_date("published").alias("day")).agg(F.count_distinct("title").alias("n")))
    got = {r["day"]: r["distinct_titles"] for r in news.approx_distinct_headlines(spark, sf001).collect()}
    want = {r["day"]: r["n"] for r in exact.collect()}
    assert got.keys() == want.keys()
    for day, n in want.items():
        assert got[day] == n if n < 100 else abs(got[day] - n) <= 0.05 * n


def test_hll_sketch_within_five_percent_on_many_titles(spark):
    # made-up titles: 20,000 distinct strings on one day
    df = spark.range(20000).select(F.concat(F.lit("headline "), F.col("id").cast("string")).alias("title"))
    est = df.agg(F.hll_sketch_estimate(F.hll_sketch_agg("title", 14))).first()[0]
    assert abs(est - 20000) <= 0.05 * 20000


def test_approx_quantiles_rank_within_one_percent(spark, sf001):
    rows = read_table(spark, sf001, "pcr_history").filter(F.col("pcr_ratio").isNotNull()).collect()
    by_company = {}
    for r in rows:
        by_company.setdefault(r["company"], []).append(r["pcr_ratio"])
    for r in options.approx_pcr_quantiles(spark, sf001).collect():
        values = sorted(by_company[r["company"]])
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            slack = max(1, math.ceil(0.01 * n))
            assert lo - slack <= q * n <= hi + slack
