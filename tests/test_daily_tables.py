"""Daily sentiment and the daily snapshot against plain versions built from their inputs."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import duckdb
import pytest

from candlewick.plans import news
from candlewick.plans.snapshot import symbol_daily_snapshot
from candlewick.plans.sql import oracle_queries
from candlewick.sources.tables import read_table
from tests import news_replica as replica


@pytest.fixture(scope="module")
def sentiment(spark, sf001) -> dict:
    """(symbol, day) to the scores of the stored headlines that name the symbol."""
    names = {u.symbol: [n for n in (u.symbol, u.company, *(u.aliases or [])) if n] for u in read_table(spark, sf001, "universe").collect()}
    scores = defaultdict(list)
    for r in news.update_news(spark, sf001).collect():
        for symbol, known in names.items():
            if any(replica.mentions(r.combined_titles, n) for n in known):
                scores[symbol, dt.datetime.strptime(r.date_text[:10], "%d-%m-%Y").date()].append(r.finbert_sentiment)
    return scores


def test_daily_sentiment_is_the_mean_of_the_headlines_naming_a_symbol(spark, sf001, sentiment):
    got = {(r.symbol, r.day): (r.avg_sentiment, r.headlines) for r in news.daily_sentiment(spark, sf001).collect()}
    assert got.keys() == sentiment.keys() and max(n for _, n in got.values()) > 1
    for key, scores in sentiment.items():
        assert got[key] == (pytest.approx(sum(scores) / len(scores)), len(scores))


def test_snapshot_joins_each_bar_with_its_own_day(spark, sf001, sentiment):
    con = duckdb.connect()
    for table in ("universe", "eod_options"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{sf001}/{table}.parquet')")
    ratios = {(r[0], r[1]): r[2] for r in con.execute(f"SELECT symbol, trade_date, oi_pcr FROM ({oracle_queries()['daily_pcr_summary']})").fetchall()}
    got = {(r.symbol, r.trade_date): r for r in symbol_daily_snapshot(spark, sf001).collect()}
    series = defaultdict(list)
    for r in read_table(spark, sf001, "bar_history").orderBy("trade_date").collect():
        series[r.symbol].append(r)
    assert len(got) == sum(map(len, series.values()))
    for symbol, bars in series.items():
        up = down = 0.0
        for i, bar in enumerate(bars):
            row, change = got[symbol, bar.trade_date], bar.close - bars[i - 1].close if i else 0.0
            up, down = (x / 14 + y * 13 / 14 for x, y in ((max(change, 0), up), (max(-change, 0), down)))
            rsi = None if i < 13 else 100 - 100 / (1 + up / down) if down else 100.0
            scores = sentiment.get((symbol, bar.trade_date), [])
            assert (row.close, row.headlines) == (bar.close, len(scores))
            assert row.daily_return == (pytest.approx(change / bars[i - 1].close) if i else None)
            assert row.rsi == (None if rsi is None else pytest.approx(rsi))
            assert row.label == ("SELL" if rsi and rsi > 70 else "BUY" if rsi is not None and rsi < 30 else "HOLD")
            assert row.avg_sentiment == (pytest.approx(sum(scores) / len(scores)) if scores else None)
            ratio = ratios.get((symbol, bar.trade_date))
            assert row.oi_pcr == (None if ratio is None else pytest.approx(ratio))
    assert any(r.oi_pcr for r in got.values()) and any(r.headlines for r in got.values())
