"""Put/call ratios: aggregates over option legs and rolling anomaly features.

Aggregates are conditional sums in one ``groupBy`` (partial aggregation
map-side, then a shuffle of one row per group and task), never a join of a
put table with a call table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick import config
from candlewick.functions import signals
from candlewick.operators import rolling
from candlewick.operators.windows import full

# Spread below which a standard deviation counts as zero.
TINY_SPREAD = 1e-12


def _zero() -> Column:
    return F.lit(0).cast("bigint")


def _side_sum(measure: Column, side: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col("option_type") == side, F.coalesce(measure, _zero()))), _zero())


def pcr_by_strike(legs: DataFrame, measure: str, key: tuple[str, str] = ("symbol", "trade_date"),
                  require_both_sides: bool = False, expiry_from: str = "first_leg") -> DataFrame:
    """Put and call totals of ``measure`` per (symbol, day, strike), summed over expiries.

    ``legs`` holds ``option_type`` (CE/PE), ``strike``, ``expiry``, ``line_no``
    (listing order) and ``measure``.  The ratio is NULL when calls are 0.
    ``expiry_from`` picks the expiry reported on every strike of a symbol-day:
    ``first_leg`` is that of the first listed leg, ``first_call`` that of the
    first listed call.  With ``require_both_sides``, symbol-days listing no
    call or no put give no rows.
    """
    sym, day = key
    sides = legs.filter(F.col("option_type").isin("CE", "PE"))
    m = F.col(measure)
    is_call = F.col("option_type") == "CE"
    order = F.col("line_no") if expiry_from == "first_leg" else F.when(is_call, F.col("line_no"))
    # min_by keeps fixed-width buffers, so the aggregation stays hash-based
    per_strike = sides.groupBy(sym, day, "strike").agg(
        _side_sum(m, "PE").alias("put_contracts"),
        _side_sum(m, "CE").alias("call_contracts"),
        F.min_by("expiry", order).alias("_first_expiry"),
        F.min(order).alias("_first_line"),
        F.max(is_call.cast("int")).alias("_has_call"),
        F.max((~is_call).cast("int")).alias("_has_put"),
    )
    w = Window.partitionBy(sym, day)
    out = per_strike.withColumn("expiry_date", F.min_by("_first_expiry", "_first_line").over(w))
    if require_both_sides:
        both = (F.max("_has_call").over(w) == 1) & (F.max("_has_put").over(w) == 1)
        out = out.withColumn("_both", both).filter(F.col("_both"))
    return out.select(
        F.col(sym).alias("company"), F.col(day).alias("trade_date"), F.col("strike").alias("strike_pr"),
        "put_contracts", "call_contracts",
        F.try_divide(F.col("put_contracts").cast("double"), F.col("call_contracts")).alias("pcr_ratio"),
        "expiry_date")


def pcr_by_expiry(legs: DataFrame, zero_calls: float = 1e-6, digits: int = 4) -> DataFrame:
    """Traded-volume ratio per (symbol, day, expiry) for expiries listing both sides.

    Zero calls are replaced by ``zero_calls``; the ratio is rounded.
    """
    sides = legs.filter(F.col("option_type").isin("CE", "PE"))
    agg = sides.groupBy("symbol", "trade_date", "expiry").agg(
        _side_sum(F.col("traded_volume"), "PE").alias("put_contracts"),
        _side_sum(F.col("traded_volume"), "CE").alias("call_contracts"),
        F.count(F.when(F.col("option_type") == "PE", 1)).alias("_puts"),
        F.count(F.when(F.col("option_type") == "CE", 1)).alias("_calls"),
    ).filter((F.col("_puts") > 0) & (F.col("_calls") > 0))
    calls = F.when(F.col("call_contracts") == 0, F.lit(zero_calls)).otherwise(F.col("call_contracts"))
    return agg.select(
        F.col("symbol").alias("company"), "trade_date", F.col("expiry").alias("expiry_date"),
        "put_contracts", "call_contracts",
        F.round(F.col("put_contracts") / calls, digits).alias("pcr_ratio"))


def daily_pcr_summary(legs: DataFrame) -> DataFrame:
    """Whole-chain open-interest and traded-volume ratios per symbol and day."""
    agg = legs.groupBy("symbol", "trade_date").agg(
        _side_sum(F.col("open_interest"), "PE").alias("put_oi"),
        _side_sum(F.col("open_interest"), "CE").alias("call_oi"),
        _side_sum(F.col("traded_volume"), "PE").alias("put_volume"),
        _side_sum(F.col("traded_volume"), "CE").alias("call_volume"),
    )
    return agg.select(
        "symbol", "trade_date", "put_oi", "call_oi",
        F.try_divide(F.col("put_oi").cast("double"), F.col("call_oi")).alias("oi_pcr"),
        "put_volume", "call_volume",
        F.try_divide(F.col("put_volume").cast("double"), F.col("call_volume")).alias("volume_pcr"))


def anomaly_columns(ratio: Column, w, n: int = config.PCR_WINDOW) -> dict[str, Column]:
    """Rolling mean and signed deviation of the ratio (first stage)."""
    mean = full(F.avg, ratio, n, w)
    return {"pcr_5day_avg": mean, "pcr_deviation": ratio - mean}


def anomaly_signals(w, n: int = config.PCR_WINDOW, z_threshold: float = config.PCR_SPIKE_Z,
                    high: float = config.PCR_HIGH, low: float = config.PCR_LOW) -> dict[str, Column]:
    """z-score of the deviation against the rolling spread of deviations, signal and level flag.

    A zero spread gives a NULL z-score and a signal from the deviation's sign.
    """
    dev = F.col("pcr_deviation")
    spread = full(F.stddev_samp, dev, n, w)
    z = F.when(spread >= TINY_SPREAD, dev / spread)
    flat = spread.isNotNull() & (spread < TINY_SPREAD)
    signal = (F.when(z > z_threshold, F.lit("SPIKE"))
              .when(z < -z_threshold, F.lit("DIP"))
              .when(z.isNull() & flat & (dev > 0), F.lit("SPIKE"))
              .when(z.isNull() & flat & (dev < 0), F.lit("DIP"))
              .otherwise(F.lit("NORMAL")))
    return {"pcr_zscore": z, "pcr_spike_dip_signal": signal,
            "pcr_flag": signals.pcr_level_flag(F.col("pcr_ratio"), high, low)}


def pcr_anomaly_features(pcr: DataFrame, block_rows: int = 1 << 17) -> DataFrame:
    """Rolling five-row features over each company's ratios in (date, strike) order."""
    n = config.PCR_WINDOW
    blocked = rolling.blocked_series(pcr, "company", "trade_date", ["strike_pr"], halo=2 * (n - 1),
                                     block_rows=block_rows)
    w = rolling.block_window("company")
    out = blocked.withColumns(anomaly_columns(F.col("pcr_ratio"), w)).withColumns(anomaly_signals(w))
    return rolling.finish(out)


def pcr_rolling_zscore(pcr: DataFrame, block_rows: int = 1 << 17) -> DataFrame:
    """z-score of each ratio against its own five-row mean and sample spread."""
    n = config.PCR_WINDOW
    blocked = rolling.blocked_series(pcr, "company", "trade_date", ["strike_pr"], halo=n - 1,
                                     block_rows=block_rows)
    w = rolling.block_window("company")
    ratio = F.col("pcr_ratio")
    mean, spread = full(F.avg, ratio, n, w), full(F.stddev_samp, ratio, n, w)
    z = F.when(spread >= TINY_SPREAD, (ratio - mean) / spread)
    out = blocked.withColumn("pcr_zscore", z).withColumn(
        "pcr_spike_dip_signal", signals.spike_dip(F.col("pcr_zscore"), config.PCR_SPIKE_Z))
    return rolling.finish(out)


def pcr_band_signals(pcr: DataFrame, block_rows: int = 1 << 17) -> DataFrame:
    """Band flag of each ratio against its five-row mean and the trade label on it."""
    n = config.PCR_WINDOW
    blocked = rolling.blocked_series(pcr, "company", "trade_date", ["strike_pr"], halo=n - 1,
                                     block_rows=block_rows)
    w = rolling.block_window("company")
    out = (blocked.withColumn("pcr_5day_avg", full(F.avg, "pcr_ratio", n, w))
           .withColumn("band_flag", signals.band_flag(F.col("pcr_ratio"), F.col("pcr_5day_avg")))
           .withColumn("label", signals.trade_label(F.col("pcr_ratio"), F.col("band_flag"))))
    return rolling.finish(out)


def pcr_global_zscore(pcr: DataFrame, threshold: float = config.PCR_GLOBAL_SPIKE_Z,
                      calendar_bounded: bool = False) -> DataFrame:
    """z-score of each ratio against its company's whole-history mean and sample spread.

    The per-company statistics are one aggregate row per company joined
    back, so a company's rows never meet in one task.  For series bounded by
    the calendar (``calendar_bounded``) a per-company window avoids reading
    the input twice.
    """
    if calendar_bounded:
        w = Window.partitionBy("company")
        stats = pcr.withColumn("_m", F.avg("pcr_ratio").over(w)).withColumn("_s", F.stddev_samp("pcr_ratio").over(w))
    else:
        agg = pcr.groupBy("company").agg(F.avg("pcr_ratio").alias("_m"), F.stddev_samp("pcr_ratio").alias("_s"))
        stats = pcr.join(agg, "company", "left")
    z = F.when(F.col("_s") != 0, F.round((F.col("pcr_ratio") - F.col("_m")) / F.col("_s"), 4))
    return (stats
            .withColumn("pcr_zscore", z)
            .withColumn("pcr_spike_dip_signal",
                        signals.spike_dip(F.col("pcr_zscore"), threshold, ("Spike", "Dip", "Normal")))
            .drop("_m", "_s"))


def pcr_vs_average(expiry_rows: DataFrame) -> DataFrame:
    """Expiry-level ratio against its five-row mean: signed and absolute gap, rounded to 4 places.

    A company's expiry-level series holds one row per listed expiry and day,
    a handful per session, so it is bounded by the calendar and one
    per-company window suffices.
    """
    n = config.PCR_WINDOW
    frame = Window.partitionBy("company").orderBy("trade_date", "expiry_date").rowsBetween(-(n - 1), 0)
    mean = F.when(F.count(F.lit(1)).over(frame) == n, F.avg("pcr_ratio").over(frame))
    return (expiry_rows.withColumn("_mean", mean)
            .withColumn("pcr_5day_avg", F.round("_mean", 4))
            .withColumn("pcr_vs_5day_avg", F.round(F.col("pcr_ratio") - F.col("_mean"), 4))
            .withColumn("pcr_deviation", F.round(F.abs(F.col("pcr_vs_5day_avg")), 4))
            .drop("_mean"))


def history_tail(pcr: DataFrame, k: int = config.PCR_CONTEXT_ROWS) -> DataFrame:
    """Last ``k`` rows per company in (date, strike) order.

    ``row_number() <= k`` lets Spark keep only k rows per company in each task
    before the shuffle, so even a company holding most rows moves little data.
    """
    w = Window.partitionBy("company").orderBy(F.desc("trade_date"), F.desc("strike_pr"))
    return pcr.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).drop("_r")


def pcr_strike_daily_features(pcr: DataFrame) -> DataFrame:
    """Rolling features of each strike's own daily series: the last five stored days of that strike.

    Unlike the row-based window (mostly neighbouring strikes of one day),
    this follows one (company, strike) through time; such a series holds
    one row per session, so it is bounded by the calendar.
    """
    w = Window.partitionBy("company", "strike_pr").orderBy("trade_date")
    return pcr.withColumns(anomaly_columns(F.col("pcr_ratio"), w)).withColumns(anomaly_signals(w))


def reconcile(stored: DataFrame, exchange: DataFrame) -> DataFrame:
    """Stored strike ratios of each (company, day) against those of the exchange's own files.

    Strikes are matched one by one.  A day is ``stale`` if it repeats the company's
    previous stored day: as many strikes, each last stored on that day with
    the same contracts.
    """
    day, strike = ["company", "trade_date"], ["company", "trade_date", "strike_pr"]

    def side(rows: DataFrame, name: str) -> DataFrame:
        contracts = F.struct(F.col("put_contracts").alias("puts"), F.col("call_contracts").alias("calls"))
        return rows.where(F.col("strike_pr").isNotNull()).select(*strike, contracts.alias(name)).dropDuplicates(strike)

    series = Window.partitionBy("company", "strike_pr").orderBy("trade_date")
    ours = side(stored, "ours").withColumns({
        "_before": F.lag("trade_date").over(series), "_same": F.col("ours").eqNullSafe(F.lag("ours").over(series))})
    common = F.col("ours").isNotNull() & F.col("theirs").isNotNull()

    def ratio(name: str) -> Column:
        puts, calls = (F.sum(F.when(common, F.col(f"{name}.{c}"))) for c in ("puts", "calls"))
        return F.try_divide(puts.cast("double"), calls)

    days = ours.join(side(exchange, "theirs"), strike, "full").groupBy(*day).agg(
        F.count("ours").alias("stored_strikes"), F.count("theirs").alias("exchange_strikes"),
        F.count_if(common).alias("common_strikes"), F.count_if(common & (F.col("ours") == F.col("theirs"))).alias("equal_strikes"),
        ratio("ours").alias("stored_pcr"), ratio("theirs").alias("exchange_pcr"),
        F.min("_before").alias("_before"), F.bool_and("_same").alias("_same"))
    earlier = Window.partitionBy("company").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, -1)
    held = F.when(F.col("stored_strikes") > 0, F.struct("trade_date", "stored_strikes"))
    last = F.last(held, ignorenulls=True).over(earlier)
    repeats = F.col("_same") & (F.col("_last.trade_date") == F.col("_before")) & (F.col("_last.stored_strikes") == F.col("stored_strikes"))
    return days.withColumn("_last", last).select(
        *day, "stored_strikes", "exchange_strikes", "common_strikes", "equal_strikes", "stored_pcr", "exchange_pcr",
        F.when(F.col("stored_strikes") > 0, F.coalesce(repeats, F.lit(False))).alias("stale"))


def max_pain(legs: DataFrame, tie: float = 1e-9) -> DataFrame:
    """Strike at which the open options of each (symbol, day, expiry) would pay their holders least.

    With the strikes in order, the payout of all calls grows from one strike to
    the next by the gap times the calls listed below, and that of the puts
    likewise from the other end.  Two running sums from each end therefore give every
    strike's payout, and only growing sums are added up, so nothing cancels
    out.  Payouts within a relative ``tie`` are equal; the lowest strike wins.
    """
    known = F.col("expiry").isNotNull() & F.col("strike").isNotNull() & ~F.isnan("strike") & F.col("option_type").isin("CE", "PE")
    key = ["symbol", "trade_date", "expiry"]
    strikes = legs.where(known).groupBy(*key, "strike").agg(
        _side_sum(F.col("open_interest"), "CE").alias("_calls"), _side_sum(F.col("open_interest"), "PE").alias("_puts"))
    whole = Window.partitionBy(*key)
    for side, order in (("_calls", F.asc("strike")), ("_puts", F.desc("strike"))):
        w = whole.orderBy(order)
        before = F.coalesce(F.sum(side).over(w.rowsBetween(Window.unboundedPreceding, -1)), _zero())
        step = F.abs(F.col("strike") - F.lag("strike").over(w))
        strikes = strikes.withColumn("_step", F.coalesce(before * step, F.lit(0.0))).withColumn(
            f"{side}_pay", F.sum("_step").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    paid = strikes.withColumn("payout", F.col("_calls_pay") + F.col("_puts_pay"))
    least = paid.withColumn("_near", F.col("payout") <= F.min("payout").over(whole) * (1 + tie))
    near = F.when(F.col("_near"), F.col("strike"))
    return least.groupBy(*key).agg(
        F.min(near).alias("max_pain_strike"), F.min_by("payout", near).alias("payout"), F.count(F.lit(1)).alias("strikes"))
