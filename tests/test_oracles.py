"""Each plan with a SQL statement of its result matches DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from candlewick.plans import news, options, prices
from candlewick.plans.sql import oracle_queries
from tests.compare import assert_same_rows

PLANS = {**{n: getattr(prices, n) for n in dir(prices)}, **{n: getattr(options, n) for n in dir(options)},
         **{n: getattr(news, n) for n in dir(news)}}
PLANS["ingest_quotes"] = prices.ingest_quotes_bars
TABLES = ("universe", "bar_history", "quotes", "eod_options", "chain_snapshots", "pcr_history", "news_payloads",
          "sentiment_history")


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_plan_matches_sql(spark, data_dir, folder, name):
    root = str(data_dir / folder)
    expected = duck(root).execute(oracle_queries()[name]).df()
    actual = PLANS[name](spark, root).toPandas()
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected)
