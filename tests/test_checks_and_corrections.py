"""Late price corrections, checks against the exchange's files and implied volatility, against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import tempfile
from collections import defaultdict
from pathlib import Path
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from candlewick.operators import pcr, peers, volatility
from candlewick.operators import price_features as pf
from candlewick.plans import options, prices
from candlewick.sources.store import read_latest
from candlewick.sources.tables import read_table


def by_key(df, n: int = 2) -> dict:
    rows = [tuple(r) for r in df.collect()]
    table = {r[:n]: r[n:] for r in rows}
    assert len(table) == len(rows)
    return table


@pytest.fixture(scope="module")
def corrected(spark, data_dir) -> str:
    """Folder of the price tables with made-up late quotes: some revise stored bars, some fall on a Saturday."""
    source, folder = str(data_dir / "sf0.01"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    universe, bars, quotes = (read_table(spark, source, t) for t in ("universe", "bar_history", "quotes"))
    day = F.col("trade_date")
    late = bars.join(universe.select("symbol", F.col("vendor_ticker").alias("ticker")), "symbol").where(
        day.isin(dt.date(2024, 3, 8), dt.date(2024, 4, 10)) & (F.col("symbol") > "L")).withColumns({
            "trade_date": F.when(F.month(day) == 3, F.date_add(day, 1)).otherwise(day), "close": F.col("close") * 1.01,
            "batch_id": F.lit(10**6).cast("long"), "landed_at": F.lit("2024-06-28").cast("timestamp")})
    for name, table in {"universe": universe, "bar_history": bars, "quotes": quotes.union(late.select(quotes.columns))}.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def files_under(folder: str) -> dict:
    return {p: p.read_bytes() for p in Path(folder).rglob("*.parquet")}


def test_restated_rows_equal_a_plain_merge(spark, corrected):
    stored = by_key(prices.normalize_history(spark, corrected).select("symbol", "trade_date", "open", "high", "low", "close", "volume"))
    last = defaultdict(lambda: None)
    for symbol, day in stored:
        last[symbol] = max(day, last[symbol] or day)
    late = {}
    for r in prices.ingest_quotes_bars(spark, corrected).orderBy("batch_id").collect():
        if last[r.symbol] and r.trade_date <= last[r.symbol]:
            late[r.symbol, r.trade_date] = (r.open, r.high, r.low, r.close, r.volume)
    since = {s: min(d for t, d in late if t == s) for s, _ in late}
    merged = {k: v for k, v in (stored | late).items() if k[0] in since}
    table = spark.createDataFrame([(s, d, *v) for (s, d), v in merged.items()], prices.normalize_history(spark, corrected).schema)
    new = by_key(pf.price_features(table).select("symbol", "trade_date", "close", "rsi", "label"))
    old = by_key(prices.price_features(spark, corrected).select("symbol", "trade_date", "close", "rsi", "label"))
    want = {k: (None if k not in late or late[k] == stored.get(k) else "REVISED" if k in stored else "ADDED", *v, *old.get(k, (None,) * 3))
            for k, v in new.items() if k[1] >= since[k[0]]}
    got = by_key(prices.restate_prices(spark, corrected))
    assert got == want and {"REVISED", "ADDED", None} == {v[0] for v in got.values()}


def test_restating_replaces_corrected_symbols_once(spark, corrected, scratch):
    changed = by_key(prices.run_price_restatement(spark, corrected, scratch, "first"))
    assert changed == by_key(prices.restate_prices(spark, corrected))
    bars = by_key(read_latest(spark, f"{scratch}/bar_history").select("symbol", "trade_date", "close"))
    assert all(bars[k] == (v[1],) for k, v in changed.items())
    assert bars.keys() >= by_key(prices.normalize_history(spark, corrected).select("symbol", "trade_date")).keys()
    features = by_key(read_latest(spark, f"{scratch}/price_features").select("symbol", "trade_date", "close", "rsi"))
    assert all(features[k] == v[1:3] for k, v in changed.items())
    written = files_under(scratch)
    again = prices.run_price_restatement(spark, corrected, scratch, "second").collect()
    assert again and all(r.change is None and r.close == r.old_close for r in again)
    assert written.items() <= files_under(scratch).items()  # files of the first run stay as they are


def plain_reconciliation(stored, exchange):
    sides = []
    for rows in (stored, exchange):
        days = defaultdict(dict)
        for company, day, strike, puts, calls in rows:
            if strike is not None:
                days[company, day][strike] = (puts, calls)
        sides.append(days)
    ours, theirs = sides
    out = {}
    for company, day in ours.keys() | theirs.keys():
        a, b = ours.get((company, day), {}), theirs.get((company, day), {})
        common = a.keys() & b.keys()
        ratios = []
        for side in (a, b):
            puts, calls = sum(side[k][0] for k in common), sum(side[k][1] for k in common)
            ratios.append(puts / calls if calls else None)
        before = max((d for c, d in ours if c == company and d < day), default=None)
        out[company, day] = (len(a), len(b), len(common), sum(a[k] == b[k] for k in common), *ratios,
                             (before is not None and ours[company, before] == a) if a else None)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reconciliation_equals_a_plain_comparison(spark, data_dir, folder):
    root, columns = str(data_dir / folder), ["company", "trade_date", "strike_pr", "put_contracts", "call_contracts"]
    stored, exchange = options.append_pcr(spark, root), options.pcr_by_strike_oi(spark, root)
    want = plain_reconciliation(*(map(tuple, t.select(*columns).collect()) for t in (stored, exchange)))
    assert want and by_key(options.reconcile_pcr(spark, root)) == want


def test_stale_days_repeat_the_previous_stored_day(spark):
    # made-up days: a repeat after a gap, a strike less, one more, other contracts, and a day the exchange alone has
    days = {1: {10: (1, 2), 20: (3, 4)}, 5: {10: (1, 2), 20: (3, 4)}, 6: {10: (1, 2)}, 7: {10: (1, 2), 20: (3, 4)}, 8: {10: (1, 2), 20: (3, 5)}, 10: {10: (1, 2), 20: (3, 5)}}
    rows = [("A", d, float(k), p, c) for d, strikes in days.items() for k, (p, c) in strikes.items()]
    schema = "company string, day int, strike_pr double, put_contracts long, call_contracts long"
    tables = [spark.createDataFrame(r, schema).withColumn("trade_date", F.date_add(F.lit("2024-01-01").cast("date"), F.col("day") - 1))
              for r in (rows, [("A", 9, 10.0, 1, 0)])]
    got = {r.trade_date.day: r for r in pcr.reconcile(*tables).collect()}
    assert {d: r.stale for d, r in got.items()} == {1: False, 5: True, 6: False, 7: False, 8: False, 9: None, 10: True}
    assert got[9].exchange_pcr is None and got[9].stored_strikes == 0


def test_peers_equal_a_correlation_of_every_pair(spark):
    # made-up returns with a common part, gaps, a suspended stock and one with few days
    rng, start = np.random.default_rng(4), dt.date(2023, 1, 2)
    market = rng.normal(0, 0.01, 400)
    table = pd.DataFrame({f"S{i:02}": market * rng.uniform(-1, 2) + rng.normal(0, 0.01, 400) for i in range(30)})
    table = table.mask(rng.random(table.shape) < 0.1)
    table["S03"] = 0.0
    table.loc[240:, "S04"] = np.nan
    rows = [(s, start + dt.timedelta(days=int(d)), None if np.isnan(v) else float(v)) for s in table for d, v in table[s].items()]
    returns = spark.createDataFrame(rows, "symbol string, trade_date date, daily_return double")
    close = table.corr(min_periods=250)
    common = table.notna().astype(int).T @ table.notna().astype(int)
    for block in (512, 7):
        got = {(r.symbol, r["rank"]): r for r in peers.closest_peers(returns, block=block).collect()}
        want = {(s, k + 1): p for s in close for k, p in enumerate(close[s].drop(s).dropna().sort_values(ascending=False).index[:10])}
        assert {k: r.peer for k, r in got.items()} == want and len(got) == 280
        assert all(r.correlation == pytest.approx(close.loc[r.symbol, r.peer]) and r.sessions == common.loc[r.symbol, r.peer] for r in got.values())
    assert peers.closest_peers(returns.limit(0)).count() == 0


def worth(side, spot, strike, years, v):
    normal, w = NormalDist().cdf, v * math.sqrt(years)
    ahead = math.log(spot / strike) / w + w / 2
    return spot * normal(ahead) - strike * normal(ahead - w) if side == "CE" else strike * normal(w - ahead) - spot * normal(-ahead)


def test_implied_volatility_gives_the_price_back(spark):
    cases = [(side, 1000.0, strike, days, v) for side in ("CE", "PE") for strike in (400.0, 900.0, 1000.0, 1001.0, 1500.0)
             for days in (1, 30, 400) for v in (0.05, 0.3, 2.5, 9.0)]
    rows = [(side, worth(side, s, k, d / 365, v), s, k, d, v) for side, s, k, d, v in cases]
    rows = [r for r in rows if r[1] > max(0, (r[2] - r[3]) * (1 if r[0] == "CE" else -1)) + 0.01]
    odd = [("CE", 100.0, 1000.0, 900.0, 30), ("CE", 1000.0, 1000.0, 900.0, 30), ("PE", 900.0, 1000.0, 900.0, 30), ("XX", 50.0, 1000.0, 1000.0, 30),
           (None, 50.0, 1000.0, 1000.0, 30), ("PE", math.nan, 1000.0, 1000.0, 30), ("PE", 50.0, None, 1000.0, 30), ("PE", 50.0, 1000.0, 0.0, 30),
           ("PE", 50.0, 1000.0, 1000.0, 0), ("PE", 50.0, 1000.0, 1000.0, None), ("CE", 50.0, math.inf, 1000.0, 30)]
    table = spark.createDataFrame([*rows, *((*r, None) for r in odd)], "side string, price double, spot double, strike double, days int, v double")
    got = table.select("v", volatility.implied_volatility(*map(F.col, ("price", "spot", "strike", "days", "side"))).alias("found")).collect()
    assert len(rows) > 60
    for r in got:
        assert r.found is None if r.v is None else r.found == pytest.approx(r.v, rel=1e-6)


def test_every_listed_option_is_priced(spark, sf001):
    got = options.implied_volatility(spark, sf001)
    assert got.count() == options.tracked_stock_options(spark, sf001).count()
    assert got.where("implied_volatility > 0").count() > 0 and got.where("implied_volatility <= 0 OR isnan(implied_volatility)").count() == 0
