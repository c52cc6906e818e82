"""Per-symbol daily snapshot joining price signal, options positioning and news sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import price_features as pf
from candlewick.operators import windows
from candlewick.operators.recurrences import with_recurrences
from candlewick.plans import news, options
from candlewick.sources.tables import read_table


def symbol_daily_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """One row per stored bar with its return, RSI signal, put/call ratio and news sentiment."""
    bars = read_table(spark, root, "bar_history")
    # the return window's shuffle on symbol also serves the grouped RSI pass after it
    returns = windows.daily_returns(F.col("close"), windows.series_window())["daily_return"]
    prices = (with_recurrences(bars.select("symbol", "trade_date", "close")
                               .withColumn("daily_return", returns), ("rsi",))
              .withColumns(pf.rsi_signal_columns()))
    pcr = options.daily_pcr_summary(spark, root).select("symbol", "trade_date", "oi_pcr")
    sentiment = news.daily_sentiment(spark, root).select(
        "symbol", F.col("day").alias("trade_date"), "avg_sentiment", "headlines")
    key = ["symbol", "trade_date"]
    return (prices.select("symbol", "trade_date", "close", "daily_return", "rsi", "label")
            .join(pcr, key, "left").join(sentiment, key, "left")
            .select("symbol", "trade_date", "close", "daily_return", "rsi", "label", "oi_pcr", "avg_sentiment",
                    F.coalesce("headlines", F.lit(0).cast("bigint")).alias("headlines")))
