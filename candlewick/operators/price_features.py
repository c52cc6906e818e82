"""Technical indicators and signals of daily bars, all symbols in one plan.

The recurrences (and the rolling features built on them) come from one
grouped pass per symbol (:mod:`candlewick.operators.recurrences`); every
other feature is a native window or column expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.functions import levels, signals
from candlewick.operators import windows
from candlewick.operators.bars import normalize_bars, usable_bars
from candlewick.operators.recurrences import CLOSE_ONLY, with_recurrences

KEY = ("symbol", "trade_date")


def _w():
    return windows.series_window("symbol", "trade_date")


def recurrence_table(bars: DataFrame, which: tuple[str, ...]) -> DataFrame:
    ranges = () if set(which) <= set(CLOSE_ONLY) else ("high", "low")
    return with_recurrences(bars.select("symbol", "trade_date", *ranges, "close"), which)


def ema20_table(bars: DataFrame) -> DataFrame:
    return recurrence_table(bars, ("ema20",)).select(*KEY, "ema20")


def macd_table(bars: DataFrame) -> DataFrame:
    return recurrence_table(bars, ("macd",)).select(*KEY, "macd", "macd_signal", "macd_hist")


def rsi_table(bars: DataFrame) -> DataFrame:
    return recurrence_table(bars, ("rsi",)).select(*KEY, "rsi")


def atr_table(bars: DataFrame) -> DataFrame:
    return recurrence_table(bars, ("atr",)).select(*KEY, "atr")


def adx_table(bars: DataFrame) -> DataFrame:
    return recurrence_table(bars, ("adx",)).select(*KEY, "adx")


def sar_table(bars: DataFrame) -> DataFrame:
    return recurrence_table(bars, ("sar",)).select(*KEY, "sar")


def adx_trend_table(bars: DataFrame) -> DataFrame:
    """Change of the ADX against the previous row and its five-row mean."""
    return recurrence_table(bars, ("adx_trend",)).select(*KEY, "adx_change", "rolling_adx_5")


def sar_distance_table(bars: DataFrame) -> DataFrame:
    """Close minus the SAR and the five-row mean of that distance."""
    return recurrence_table(bars, ("sar_distance",)).select(*KEY, "sar_diff", "rolling_sar_5")


def bollinger_table(bars: DataFrame) -> DataFrame:
    return bars.select(*KEY, *[c.alias(n) for n, c in windows.bollinger(F.col("close"), _w()).items()])


def returns_table(bars: DataFrame) -> DataFrame:
    return bars.select(*KEY, *[c.alias(n) for n, c in windows.daily_returns(F.col("close"), _w()).items()])


def rolling_close_table(bars: DataFrame) -> DataFrame:
    return bars.select(*KEY, *[c.alias(n) for n, c in windows.rolling_close_stats(F.col("close"), _w()).items()])


def momentum_table(bars: DataFrame) -> DataFrame:
    return bars.select(*KEY, windows.momentum(F.col("close"), _w(), 5).alias("momentum_5"))


def volatility_table(bars: DataFrame) -> DataFrame:
    w = _w()
    return (bars.withColumn("daily_return", windows.daily_returns(F.col("close"), w)["daily_return"])
            .select(*KEY, windows.full(F.stddev_samp, "daily_return", 5, w).alias("volatility_5")))


def lags_table(bars: DataFrame) -> DataFrame:
    return bars.select(*KEY, *[c.alias(n) for n, c in windows.close_lags(F.col("close"), _w()).items()])


def levels_table(bars: DataFrame, kind: str) -> DataFrame:
    h, lo, c = F.col("high"), F.col("low"), F.col("close")
    make = {"floor": levels.floor_pivots, "fibonacci": levels.fibonacci_levels,
            "camarilla": levels.camarilla_levels}[kind]
    return bars.select(*KEY, *[col.alias(n) for n, col in make(h, lo, c).items()])


def rsi_signal_columns(rsi_col: str = "rsi") -> dict:
    flag = signals.rsi_flag(F.col(rsi_col))
    return {"rsi_1": F.col(rsi_col), "rsi_flag": flag, **signals.rsi_reading(flag)}


def rsi_signals_table(bars: DataFrame) -> DataFrame:
    df = rsi_table(bars).withColumns(rsi_signal_columns())
    return df.select(*KEY, "rsi", "rsi_1", "rsi_flag", "meaning", "market_mood", "possible_action", "label")


def price_features(bars: DataFrame) -> DataFrame:
    """All 51 indicator and signal columns for every usable bar of every symbol.

    Bars with a missing date or a NULL or NaN price are dropped first.  The
    output has one fixed schema: the seven bar columns, then the features in
    :data:`candlewick.schemas.PRICE_FEATURE_COLUMNS` order.
    """
    clean = usable_bars(normalize_bars(bars))
    w = _w()
    close = F.col("close")
    # Native windows first: their shuffle on symbol also serves the grouped
    # recurrence pass that follows, whose output Spark cannot know is still
    # partitioned by symbol; so the plan shuffles the bars once.
    df = clean.withColumns({
        **windows.bollinger(close, w),
        **windows.daily_returns(close, w),
        **windows.rolling_close_stats(close, w),
        "momentum_5": windows.momentum(close, w, 5),
        **windows.close_lags(close, w),
    }).withColumn("volatility_5", windows.full(F.stddev_samp, "daily_return", 5, w))
    df = with_recurrences(df, ("ema20", "macd", "rsi", "atr", "adx", "sar", "adx_trend", "sar_distance"))
    # the price levels need only their own row, so they do not travel through the recurrence pass
    df = df.withColumns({**levels.bar_levels(), **rsi_signal_columns()})
    return df.select(*schemas.BAR_COLUMNS, *schemas.PRICE_FEATURE_COLUMNS)
