"""Price-side plans: bar validation, increments, upserts and indicator tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick import config, schemas
from candlewick.operators import bars as bar_ops
from candlewick.operators import price_features as pf
from candlewick.session import materialize
from candlewick.sources.quotes import ingest_quotes
from candlewick.sources.store import Refresh, read_latest, replace_groups, write_version
from candlewick.sources.tables import read_table


def _history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bar_history")


def _usable_quotes(spark: SparkSession, root: str) -> DataFrame:
    return ingest_quotes(read_table(spark, root, "quotes"), read_table(spark, root, "universe")).bars


def normalize_history(spark: SparkSession, root: str) -> DataFrame:
    """Stored bars as the seven canonical columns with fixed types."""
    return bar_ops.normalize_bars(_history(spark, root))


def vendor_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Each price symbol's derived vendor ticker against the stored override."""
    return bar_ops.vendor_tickers(read_table(spark, root, "universe"))


def high_water_marks(spark: SparkSession, root: str, as_of: dt.date = config.RUN_DATE) -> DataFrame:
    """Last stored date per symbol, the next date to fetch and whether it is up to date."""
    return bar_ops.high_water_marks(_history(spark, root), as_of)


def ingest_quotes_bars(spark: SparkSession, root: str) -> DataFrame:
    """Usable landed quotes as canonical bars tagged with the exchange symbol."""
    return _usable_quotes(spark, root)


def quote_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Landed quotes that cannot become bars, with the reason."""
    return ingest_quotes(read_table(spark, root, "quotes"), read_table(spark, root, "universe")).quarantine


def new_bars(spark: SparkSession, root: str, as_of: dt.date = config.RUN_DATE) -> DataFrame:
    """Landed bars after each symbol's last stored date, up to the run date."""
    return bar_ops.new_bars(_history(spark, root), _usable_quotes(spark, root), as_of)


def upsert_bars(spark: SparkSession, root: str) -> DataFrame:
    """Stored history with every usable landed bar merged in, latest landing winning."""
    return bar_ops.upsert_bars(_history(spark, root), _usable_quotes(spark, root))


def bars_to_refetch(spark: SparkSession, root: str) -> DataFrame:
    """Holes in the stored histories that no landed quote fills, with the ticker to request them by."""
    tickers = read_table(spark, root, "universe").groupBy("symbol").agg(F.min("vendor_ticker").alias("vendor_ticker"))
    return bar_ops.session_gaps(upsert_bars(spark, root)).join(tickers, "symbol", "left").select(
        "symbol", "vendor_ticker", "gap_start", "gap_end", "missing_sessions")


def price_features(spark: SparkSession, root: str) -> DataFrame:
    """All indicator and signal columns for every stored bar."""
    return pf.price_features(_history(spark, root))


def ema20(spark: SparkSession, root: str) -> DataFrame:
    """Twenty-row exponential moving average of the close (NULL before row 19)."""
    return pf.ema20_table(_history(spark, root))


def macd(spark: SparkSession, root: str) -> DataFrame:
    """MACD line (EMA12 - EMA26), its nine-row signal and their gap."""
    return pf.macd_table(_history(spark, root))


def rsi14(spark: SparkSession, root: str) -> DataFrame:
    """Fourteen-row relative strength index of the close (NULL before row 13)."""
    return pf.rsi_table(_history(spark, root))


def bollinger_bands(spark: SparkSession, root: str) -> DataFrame:
    """Twenty-row mean plus and minus two population standard deviations of the close."""
    return pf.bollinger_table(_history(spark, root))


def average_true_range(spark: SparkSession, root: str) -> DataFrame:
    """Fourteen-row Wilder average true range (0 during warm-up)."""
    return pf.atr_table(_history(spark, root))


def adx14(spark: SparkSession, root: str) -> DataFrame:
    """Fourteen-row Wilder average directional index (0 during warm-up)."""
    return pf.adx_table(_history(spark, root))


def parabolic_sar(spark: SparkSession, root: str) -> DataFrame:
    """Parabolic stop and reverse (step 0.02, maximum 0.2)."""
    return pf.sar_table(_history(spark, root))


def adx_trend(spark: SparkSession, root: str) -> DataFrame:
    """Row-over-row change of the ADX and its five-row mean."""
    return pf.adx_trend_table(_history(spark, root))


def sar_distance(spark: SparkSession, root: str) -> DataFrame:
    """Close minus the parabolic SAR and its five-row mean."""
    return pf.sar_distance_table(_history(spark, root))


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Simple and log return against the previous stored row."""
    return pf.returns_table(_history(spark, root))


def rolling_close_stats(spark: SparkSession, root: str) -> DataFrame:
    """Five-row mean and sample standard deviation of the close."""
    return pf.rolling_close_table(_history(spark, root))


def momentum_5(spark: SparkSession, root: str) -> DataFrame:
    """Close minus the close five stored rows earlier."""
    return pf.momentum_table(_history(spark, root))


def return_volatility_5(spark: SparkSession, root: str) -> DataFrame:
    """Five-row sample standard deviation of daily returns, not annualised."""
    return pf.volatility_table(_history(spark, root))


def close_lags(spark: SparkSession, root: str) -> DataFrame:
    """Close one, three, five and ten stored rows earlier."""
    return pf.lags_table(_history(spark, root))


def floor_pivots(spark: SparkSession, root: str) -> DataFrame:
    """Floor-trader pivot and three resistance and support levels of each bar."""
    return pf.levels_table(_history(spark, root), "floor")


def fibonacci_levels(spark: SparkSession, root: str) -> DataFrame:
    """Fibonacci resistance and support levels around each bar's close."""
    return pf.levels_table(_history(spark, root), "fibonacci")


def camarilla_levels(spark: SparkSession, root: str) -> DataFrame:
    """Camarilla resistance and support levels around each bar's close."""
    return pf.levels_table(_history(spark, root), "camarilla")


def rsi_signals(spark: SparkSession, root: str) -> DataFrame:
    """RSI overbought/oversold flag, its reading and the BUY/SELL/HOLD label."""
    return pf.rsi_signals_table(_history(spark, root))


def merged_bars(spark: SparkSession, root: str, as_of: dt.date = config.RUN_DATE) -> DataFrame:
    """Stored bars plus the landed bars due for this run (latest landing per session)."""
    history = _history(spark, root)
    return bar_ops.upsert_bars(history, bar_ops.new_bars(history, _usable_quotes(spark, root), as_of))


def update_prices(spark: SparkSession, root: str, as_of: dt.date = config.RUN_DATE) -> DataFrame:
    """Daily price refresh: add due landed bars, then recompute every indicator over full history."""
    return pf.price_features(merged_bars(spark, root, as_of))


def prepare_price_refresh(seed: DataFrame, quotes: DataFrame, universe: DataFrame, out_dir: str, as_of: dt.date,
                          version: str | None = None, choose: Callable[..., DataFrame] = bar_ops.new_bars) -> Refresh:
    """Bars that ``quotes`` add to the table the last refresh left in ``out_dir``, or to ``seed`` on the first one.

    Bars and features are replaced only for symbols that received bars; those
    of the others, and their files, stay.  The features are written first: a
    refresh stopped between the two finds the same bars missing again.
    ``choose`` picks the bars to add from the usable ones.
    """
    out, version, spark = out_dir.rstrip("/"), version or as_of.isoformat(), seed.sparkSession
    earlier = read_latest(spark, f"{out}/bar_history")
    history = (seed if earlier is None else earlier).select(*schemas.BAR_COLUMNS)
    ingested = ingest_quotes(quotes, universe)
    added = materialize(choose(history, ingested.bars, as_of))
    report = added.groupBy("symbol").agg(F.count_distinct("trade_date").alias("bars_added"))

    def write() -> None:
        touched = history if earlier is None else history.join(report.select("symbol"), "symbol", "left_semi")
        bars = materialize(bar_ops.upsert_bars(touched, added))
        replace_groups(pf.price_features(bars), f"{out}/price_features", version, "symbol")
        replace_groups(bars, f"{out}/bar_history", version, "symbol")
        ingested.quarantine.write.mode("overwrite").parquet(f"{out}/quote_quarantine")

    return Refresh(report, "bars_added", write)


def run_price_refresh(spark: SparkSession, root: str, out_dir: str, as_of: dt.date = config.RUN_DATE
                      ) -> DataFrame:
    """Write the merged bars, their feature table and the quote quarantine; return bars added per symbol."""
    refresh = prepare_price_refresh(_history(spark, root), read_table(spark, root, "quotes"), read_table(spark, root, "universe"), out_dir, as_of)
    refresh.write()
    return refresh.report


class Restatement(NamedTuple):
    """Bars and features of the corrected symbols, and what changed from their earliest correction on."""

    bars: DataFrame
    features: DataFrame
    changes: DataFrame


def restatement(history: DataFrame, incoming: DataFrame) -> Restatement:
    """Stored bars with late corrections applied, for the symbols that received any.

    Only these symbols' bars are read into the indicators, once as stored and once as corrected.
    """
    key = ["symbol", "trade_date"]
    late = materialize(bar_ops.late_bars(history, incoming))
    since = late.groupBy("symbol").agg(F.min("trade_date").alias("since"))
    stored = history.select(*schemas.BAR_COLUMNS).join(since.select("symbol"), "symbol", "left_semi")
    bars = bar_ops.upsert_bars(stored, late)
    features = pf.price_features(bars)
    before = pf.price_features(stored).select(*key, *[F.col(c).alias(f"old_{c}") for c in ("close", "rsi", "label")])
    changes = (features.join(since, "symbol").where("trade_date >= since")
               .join(bar_ops.revisions(stored, late), key, "left").join(before, key, "left")
               .select(*key, "change", "close", "rsi", "label", "old_close", "old_rsi", "old_label"))
    return Restatement(bars, features, changes)


def restate_prices(spark: SparkSession, root: str) -> DataFrame:
    """Close, RSI and label of the bars from each symbol's earliest late correction on, before and after it."""
    return restatement(_history(spark, root), _usable_quotes(spark, root)).changes


def run_price_restatement(spark: SparkSession, root: str, out_dir: str, version: str) -> DataFrame:
    """Apply late corrections to the tables the last refresh left in ``out_dir``; return what changed.

    Bars and features are replaced only for corrected symbols.  Each table
    switches to its new version once that is written whole, the bars last: a
    run that stops between the two leaves restated features beside the old
    bars, and the next one finds the same corrections.  Without stored tables the bar history of ``root`` is stored first.
    """
    out = out_dir.rstrip("/")
    history = read_latest(spark, f"{out}/bar_history")
    if history is None:
        replace_groups(price_features(spark, root), f"{out}/price_features", f"{version}-stored", "symbol")
        replace_groups(normalize_history(spark, root), f"{out}/bar_history", f"{version}-stored", "symbol")
        history = read_latest(spark, f"{out}/bar_history")
    result = restatement(history, _usable_quotes(spark, root))
    bars, changes = materialize(result.bars), materialize(result.changes)
    replace_groups(result.features, f"{out}/price_features", version, "symbol")
    replace_groups(bars, f"{out}/bar_history", version, "symbol")
    return changes


def run_bar_upsert(spark: SparkSession, root: str, out_dir: str, version: str) -> str:
    """Write stored bars with all usable landed bars merged in as version ``version`` of the bar history."""
    return write_version(upsert_bars(spark, root), f"{out_dir.rstrip('/')}/bar_history", version)
