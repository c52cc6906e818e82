"""Hand-computed cases of the price indicators, on small bar tables built here (made-up prices)."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from candlewick import schemas
from candlewick.operators import price_features as pf
from candlewick.operators import recurrences as rec


def bars(spark, rows):
    """rows: (symbol, day offset, open, high, low, close, volume)."""
    start = dt.date(2024, 1, 1)
    data = [(s, start + dt.timedelta(days=d), o, h, lo, c, v) for s, d, o, h, lo, c, v in rows]
    return spark.createDataFrame(data, schemas.BARS)


def by_date(df):
    return df.orderBy("symbol", "trade_date").toPandas()


def test_floor_fibonacci_camarilla_levels(spark):
    df = bars(spark, [("A", 0, 9.0, 12.0, 6.0, 9.0, 1)])
    floor = by_date(pf.levels_table(df, "floor")).iloc[0]
    assert [floor[c] for c in ("pivot", "r1", "s1", "r2", "s2", "r3", "s3")] == [9, 12, 6, 15, 3, 18, 0]
    fib = by_date(pf.levels_table(df, "fibonacci")).iloc[0]
    assert fib["fib_r1"] == pytest.approx(10.416)
    cam = by_date(pf.levels_table(df, "camarilla")).iloc[0]
    assert cam["cam_r1"] == pytest.approx(9.55)


def test_rolling_mean_and_sample_std(spark):
    df = bars(spark, [("A", i, c, c, c, c, 1) for i, c in enumerate([1.0, 2.0, 3.0, 4.0, 5.0])])
    out = by_date(pf.rolling_close_table(df))
    assert out["rolling_mean_5"].iloc[:4].isna().all()
    assert out["rolling_mean_5"].iloc[4] == pytest.approx(3.0)
    assert out["rolling_std_5"].iloc[4] == pytest.approx(1.581139, rel=1e-6)


def test_flat_series_gives_rsi_100_and_equal_bands(spark):
    df = bars(spark, [("A", i, 50.0, 50.0, 50.0, 50.0, 0) for i in range(40)])
    out = by_date(pf.price_features(df))
    assert out["rsi"].iloc[:13].isna().all()
    assert (out["rsi"].iloc[13:] == 100).all()
    assert (out["label"].iloc[13:] == "SELL").all()
    assert (out["boll_upper"].iloc[19:] == 50).all() and (out["boll_lower"].iloc[19:] == 50).all()


def test_short_series_warm_up_values(spark):
    df = bars(spark, [("A", i, 10.0 + i, 11.0 + i, 9.0 + i, 10.5 + i, 5) for i in range(10)])
    out = by_date(pf.price_features(df))
    assert out["ema20"].isna().all() and out["rsi"].isna().all()
    assert (out["atr"] == 0).all() and (out["adx"] == 0).all()
    assert (out["label"] == "HOLD").all()
    assert list(out.columns) == [*schemas.BAR_COLUMNS, *schemas.PRICE_FEATURE_COLUMNS]


def test_rsi_thresholds_are_exclusive(spark):
    from pyspark.sql import functions as F

    from candlewick.functions.signals import rsi_flag
    df = spark.createDataFrame([(70.0,), (30.0,), (70.1,), (29.9,), (None,)], "rsi double")
    flags = [r[0] for r in df.select(rsi_flag(F.col("rsi"))).collect()]
    assert flags == [0, 0, 1, -1, 0]


def plain_ema(x, a):
    y, out = None, []
    for v in x:
        y = v if y is None else a * v + (1 - a) * y
        out.append(y)
    return out


def plain_adx(high, low, close, n=14):
    """Running Wilder sums, bar by bar."""
    ranges, ups, downs, index, out = [], [], [], [], [0.0] * len(close)
    for i in range(1, len(close)):
        ranges.append(max(high[i] - low[i], abs(high[i] - close[i - 1]), abs(low[i] - close[i - 1])))
        up, down = high[i] - high[i - 1], low[i - 1] - low[i]
        ups.append(up if up > down and up > 0 else 0.0)
        downs.append(down if down > up and down > 0 else 0.0)
        if i == n:
            total = [sum(ranges), sum(ups), sum(downs)]
        elif i > n:
            total = [t - t / n + x[-1] for t, x in zip(total, (ranges, ups, downs))]
        if i >= n:
            plus, minus = (total[1] / total[0], total[2] / total[0]) if total[0] else (0, 0)
            index.append(100 * abs(plus - minus) / (plus + minus) if plus + minus else 0.0)
        if len(index) == n:
            out[i] = sum(index) / n
        elif len(index) > n:
            out[i] = ((n - 1) * out[i - 1] + index[-1]) / n
    return out


@pytest.mark.parametrize("bars_held", [1, 13, 14, 27, 28, 34, 120])
@pytest.mark.parametrize("flat_from", [0, 60, 200])
def test_recurrences_match_plain_loops(bars_held, flat_from):
    # made-up random walk that stands still from one bar on
    rng = np.random.default_rng(7)
    close = np.round(100 + np.cumsum(rng.normal(0, 1, bars_held)), 2)
    high, low = close + np.abs(rng.normal(0, 1, bars_held)), close - np.abs(rng.normal(0, 1, bars_held))
    for x in (close, high, low):
        x[flat_from:] = 100.0

    def same(ours, plain, shown):
        assert np.isnan(ours[:shown]).all()
        assert np.allclose(ours[shown:], plain[shown:], rtol=1e-9, atol=1e-9)

    same(rec.ema20(close), plain_ema(close, 2 / 21), 19)
    line, signal, hist = rec.macd(close)
    plain_line = [a - b for a, b in zip(plain_ema(close, 2 / 13), plain_ema(close, 2 / 27))]
    plain_signal = [0.0] * 25 + plain_ema(plain_line[25:], 0.2)
    same(line, plain_line, 25)
    same(signal, plain_signal, 33)
    same(hist, [a - b for a, b in zip(plain_line, plain_signal)], 33)
    change = [0.0, *(b - a for a, b in zip(close, close[1:]))]
    ups, downs = plain_ema([max(c, 0) for c in change], 1 / 14), plain_ema([max(-c, 0) for c in change], 1 / 14)
    same(rec.rsi(close), [100 - 100 / (1 + u / d) if d else 100.0 for u, d in zip(ups, downs)], 13)
    ranges = [max(h - lo, abs(h - c), abs(lo - c)) for h, lo, c in zip(high, low, [close[0], *close])]
    ranges[0] = high[0] - low[0]
    average = [0.0] * 13 + plain_ema([sum(ranges[:14]) / 14, *ranges[14:]], 1 / 14) if bars_held >= 14 else [0.0] * bars_held
    same(rec.atr(high, low, close), average, 0)
    same(rec.adx(high, low, close), plain_adx(high, low, close), 0)


def test_trend_and_distance_follow_their_indicator(spark):
    """Change and five-row mean of the ADX, and of the gap between close and SAR, from made-up bars."""
    rows = [("A", i, 10.0, 12.0 + i % 5, 8.0 - i % 3, 10.0 + i % 7, 1) for i in range(45)]
    out = by_date(pf.price_features(bars(spark, rows)))
    index, gap = out["adx"].tolist(), (out["close"] - out["sar"]).tolist()
    assert math.isnan(out["adx_change"][0]) and len(set(index)) > 10
    assert out["adx_change"].tolist()[1:] == pytest.approx([b - a for a, b in zip(index, index[1:])])
    assert out["sar_diff"].tolist() == pytest.approx(gap)
    for name, values in (("rolling_adx_5", index), ("rolling_sar_5", gap)):
        assert out[name].iloc[:4].isna().all()
        assert out[name].tolist()[4:] == pytest.approx([sum(values[i - 4:i + 1]) / 5 for i in range(4, 45)])
    trend, distance = by_date(pf.adx_trend_table(bars(spark, rows))), by_date(pf.sar_distance_table(bars(spark, rows)))
    pd.testing.assert_frame_equal(trend, out[list(trend.columns)].assign(trade_date=trend["trade_date"], symbol=trend["symbol"]))
    pd.testing.assert_frame_equal(distance, out[list(distance.columns)].assign(trade_date=distance["trade_date"], symbol=distance["symbol"]))


def test_parabolic_sar_follows_a_reversal():
    high = [10, 11, 12, 13, 14, 12, 10, 9]
    low = [9, 10, 11, 12, 13, 10, 8, 7]
    close = [9.5, 10.5, 11.5, 12.5, 13.5, 10.5, 8.5, 7.5]
    sar = rec.parabolic_sar([float(x) for x in high], [float(x) for x in low], [float(x) for x in close])
    assert sar[:2] == [9.5, 10.5]
    # uptrend: sar rises but stays under the lows two and one rows back
    assert sar[2] <= 10 and sar[3] <= 11
    # the drop below the sar flips to a downtrend at the previous extreme high
    assert max(sar[5:]) == 14


def test_result_ignores_input_order(spark):
    rows = [("A", i, 10.0 + (i % 7), 12.0 + (i % 5), 8.0, 10.0 + (i % 3), 1) for i in range(60)]
    a = by_date(pf.price_features(bars(spark, rows)))
    b = by_date(pf.price_features(bars(spark, list(reversed(rows))).repartition(3)))
    pd.testing.assert_frame_equal(a, b)


def test_nan_and_null_price_bars_are_dropped(spark):
    rows = [("A", i, 10.0, 11.0, 9.0, 10.0 + i, 1) for i in range(5)]
    rows.append(("A", 5, 10.0, 11.0, 9.0, float("nan"), 1))
    out = by_date(pf.price_features(bars(spark, rows)))
    assert len(out) == 5
