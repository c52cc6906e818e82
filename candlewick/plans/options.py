"""Options-side plans: exchange files, chain responses, put/call ratios and their features."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from candlewick import config, schemas
from candlewick.functions import signals
from candlewick.operators import pcr as pcr_ops
from candlewick.operators import pcr_update
from candlewick.operators.volatility import with_implied_volatility
from candlewick.sources import eod_archives, eod_files, option_chain
from candlewick.session import checkpoint_dir, materialize
from candlewick.sources.store import Refresh, read_latest, replace_groups, replace_partitions, write_version
from candlewick.sources.tables import read_history, read_table


EXPIRY_KEY = ["company", "trade_date", "expiry_date"]


def _eod(spark, root):
    return read_table(spark, root, "eod_options"), read_table(spark, root, "universe")


def stock_option_legs(spark: SparkSession, root: str) -> DataFrame:
    eod, universe = _eod(spark, root)
    return eod_files.tracked_rows(eod, universe).withColumn(
        "expiry", F.try_to_date("expiry", "yyyy-MM-dd"))


def tracked_stock_options(spark: SparkSession, root: str) -> DataFrame:
    """Stock option rows of tracked symbols from the exchange files, with the trade date."""
    return eod_files.tracked_stock_options(*_eod(spark, root))


def ingest_eod_archives(spark: SparkSession, root: str) -> DataFrame:
    """Every landed exchange file's rows for tracked symbols, futures included."""
    return eod_files.ingest_eod_archives(*_eod(spark, root))


def skipped_eod_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed exchange files skipped for a name without a valid trade date."""
    return eod_files.bad_files(read_table(spark, root, "eod_options"))


def pcr_by_strike_oi(spark: SparkSession, root: str) -> DataFrame:
    """Open-interest put/call ratio per symbol, day and strike, summed across expiries."""
    return pcr_ops.pcr_by_strike(stock_option_legs(spark, root), "open_interest")


def pcr_by_strike_volume(spark: SparkSession, root: str) -> DataFrame:
    """Traded-volume put/call ratio per strike for symbol-days listing both sides."""
    return pcr_ops.pcr_by_strike(stock_option_legs(spark, root), "traded_volume",
                                 require_both_sides=True, expiry_from="first_call")


def pcr_by_expiry(spark: SparkSession, root: str) -> DataFrame:
    """Traded-volume put/call ratio per symbol, day and expiry listing both sides."""
    return pcr_ops.pcr_by_expiry(stock_option_legs(spark, root))


def daily_pcr_summary(spark: SparkSession, root: str) -> DataFrame:
    """Whole-chain open-interest and volume ratios per symbol and day."""
    return pcr_ops.daily_pcr_summary(tracked_stock_options(spark, root))


def max_pain_strikes(spark: SparkSession, root: str) -> DataFrame:
    """Strike at which each expiry's open options would pay their holders least, per symbol and day."""
    return pcr_ops.max_pain(tracked_stock_options(spark, root))


def implied_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Volatility that the closing price of each tracked stock option implies."""
    eod, universe = _eod(spark, root)
    legs = eod_files.tracked_rows(eod, universe, columns=[*eod_files.LEG_COLUMNS, "close_price", "underlying_price"])
    return with_implied_volatility(legs.withColumn("expiry", F.try_to_date("expiry", "yyyy-MM-dd"))).select(
        "file_name", "line_no", "symbol", "trade_date", "expiry", "strike", "option_type", "implied_volatility")


def pcr_vs_average(spark: SparkSession, root: str) -> DataFrame:
    """Expiry-level ratio against its five-row mean, signed and absolute."""
    return pcr_ops.pcr_vs_average(pcr_by_expiry(spark, root)).select(
        "company", "trade_date", "expiry_date", "pcr_ratio", "pcr_5day_avg", "pcr_vs_5day_avg", "pcr_deviation")


def backfill_pcr_expiry(spark: SparkSession, root: str) -> DataFrame:
    """Expiry-level features over all landed files: gaps, whole-history z-scores, bands, labels."""
    rows = pcr_ops.pcr_vs_average(pcr_by_expiry(spark, root))
    return expiry_signals(rows)


def expiry_signals(rows: DataFrame) -> DataFrame:
    """Whole-history z-score, band flag and trade label of expiry-level ratio rows."""
    scored = pcr_ops.pcr_global_zscore(rows, calendar_bounded=True)
    flag = signals.band_flag(F.col("pcr_ratio"), F.col("pcr_5day_avg"))
    return (scored.withColumn("pcr_flag", flag)
            .withColumn("label", signals.trade_label(F.col("pcr_ratio"), F.col("pcr_flag")))
            .select("trade_date", "expiry_date", "company", "put_contracts", "call_contracts", "pcr_ratio",
                    "pcr_5day_avg", "pcr_vs_5day_avg", "pcr_zscore", "pcr_spike_dip_signal", "pcr_deviation",
                    "pcr_flag", "label"))


def upsert_latest(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """Union two loads; per key the row of ``new`` wins.

    The old load is only filtered by the new load's keys, so a small
    increment never regroups a large table.
    """
    kept = old.join(new.select(*key), key, "left_anti").select(*old.columns)
    return kept.unionByName(new.select(*old.columns))


def read_eod_archives(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the landed zip archives for tracked symbols; corrupt archives give none."""
    return eod_archives.archive_rows(read_table(spark, root, "eod_archives"), read_table(spark, root, "universe"))


def skipped_eod_archives(spark: SparkSession, root: str) -> DataFrame:
    """Landed zip archives that give no rows, with the reason."""
    return eod_archives.skipped_archives(read_table(spark, root, "eod_archives"))


def archive_expiry_rows(archives: DataFrame, universe: DataFrame) -> DataFrame:
    """Expiry-level features of the archives' own rows; of archives with one name the first usable one counts."""
    rows = eod_archives.archive_rows(eod_archives.first_usable(archives), universe)
    return expiry_signals(pcr_ops.pcr_vs_average(pcr_ops.pcr_by_expiry(eod_archives.archive_legs(rows))))


def archive_pcr_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Stored expiry-level table with the days of the landed zip archives filled in."""
    new = archive_expiry_rows(read_table(spark, root, "eod_archives"), read_table(spark, root, "universe"))
    return upsert_latest(backfill_pcr_expiry(spark, root), new, EXPIRY_KEY)


def run_archive_backfill(spark: SparkSession, root: str, out_dir: str, version: str, landing: str | None = None) -> DataFrame:
    """Fill the stored expiry table under ``out_dir`` from zip archives; returns the archives that gave no rows.

    The archives are the ``eod_archives`` table of ``root``, or the zip files
    under ``landing``.  The stored table is the current one under
    ``out_dir/pcr_expiry``, on the first run that of the exchange rows of
    ``root``.  Readers see the new table once all of it is written, so a run
    that fails changes nothing and a repeated one ends at the same table.
    """
    archives = read_table(spark, root, "eod_archives") if landing is None else eod_archives.landed_archives(spark, landing)
    base = f"{out_dir.rstrip('/')}/pcr_expiry"
    stored = read_latest(spark, base)
    new = materialize(archive_expiry_rows(archives, read_table(spark, root, "universe")))
    write_version(upsert_latest(backfill_pcr_expiry(spark, root) if stored is None else stored, new, EXPIRY_KEY), base, version)
    skipped = f"{out_dir.rstrip('/')}/skipped_eod_archives/version={version}"
    eod_archives.skipped_archives(archives).write.mode("overwrite").parquet(skipped)
    return spark.read.parquet(skipped)


def _chain(spark, root):
    return read_table(spark, root, "chain_snapshots")


def flatten_option_chain(spark: SparkSession, root: str) -> DataFrame:
    """One row per non-empty call or put leg of every chain response."""
    return option_chain.flatten_option_chain(_chain(spark, root))


def chain_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Chain responses that gave no legs, counted per symbol, date and reason."""
    return option_chain.chain_parse_failures(_chain(spark, root))


def first_expiry(spark: SparkSession, root: str) -> DataFrame:
    """Expiry of the first listed leg of each chain response."""
    return option_chain.first_expiry(flatten_option_chain(spark, root)).select(
        "symbol", "fetched_at", "snapshot_date", "expiry_date")


def pcr_front_month(spark: SparkSession, root: str) -> DataFrame:
    """Front-expiry open-interest ratio per chain response, volumes as contract counts."""
    fm = option_chain.front_month(_chain(spark, root))
    ce = F.when(F.col("ce_oi") == 0, F.lit(1e-8)).otherwise(F.col("ce_oi"))
    return fm.select(F.col("symbol").alias("company"), "fetched_at", F.col("snapshot_date").alias("trade_date"),
                     F.col("front").alias("expiry_date"), F.col("pe_volume").alias("put_contracts"),
                     F.col("ce_volume").alias("call_contracts"),
                     F.round(F.col("pe_oi") / ce, 2).alias("pcr_ratio"))


def chain_strike_ratios(snapshots: DataFrame, universe: DataFrame) -> DataFrame:
    """Open-interest ratio per company, snapshot date and strike from chain responses."""
    return strike_ratios_from_legs(option_chain.flatten_option_chain(snapshots), universe)


def strike_ratios_from_legs(legs: DataFrame, universe: DataFrame) -> DataFrame:
    """Open-interest ratio per company, snapshot date and strike from flattened chain legs.

    Per symbol and date only the latest response that yields legs is used;
    its first leg's expiry is reported on every strike.  One aggregation per
    (response, strike) carries both the sums and the response's first leg;
    the choice of response is a window over those aggregated rows, whose
    partitions hold one symbol-day's strikes.
    """
    legs = legs.join(eod_files.tracked_symbols(universe), "symbol", "left_semi")
    zero = F.lit(0).cast("bigint")
    has_strike = F.col("strike").isNotNull()

    def side(name):
        return F.sum(F.when(has_strike & (F.col("option_type") == name), F.coalesce("contracts", zero)))

    per_strike = (legs.groupBy("symbol", "snapshot_date", "fetched_at", "strike")
                  .agg(F.coalesce(side("PE"), zero).alias("put_contracts"),
                       F.coalesce(side("CE"), zero).alias("call_contracts"),
                       F.min_by("expiry", "seq").alias("_first_expiry"),
                       F.min("seq").alias("_first_seq")))
    fetch = Window.partitionBy("symbol", "snapshot_date", "fetched_at")
    day = Window.partitionBy("symbol", "snapshot_date")
    chosen = (per_strike.withColumn("expiry_date", F.min_by("_first_expiry", "_first_seq").over(fetch))
              .withColumn("_latest", F.max("fetched_at").over(day)))
    return (chosen.filter((F.col("fetched_at") == F.col("_latest")) & F.col("strike").isNotNull())
            .select(F.col("symbol").alias("company"), F.col("snapshot_date").alias("trade_date"),
                    F.col("strike").alias("strike_pr"), "put_contracts", "call_contracts",
                    F.try_divide(F.col("put_contracts").cast("double"), F.col("call_contracts")).alias("pcr_ratio"),
                    "expiry_date"))


def pcr_by_strike_chain(spark: SparkSession, root: str) -> DataFrame:
    """Open-interest ratio per company, snapshot date and strike from live chain responses."""
    return chain_strike_ratios(_chain(spark, root), read_table(spark, root, "universe"))


def _pcr_history(spark, root):
    return read_table(spark, root, "pcr_history").select(*schemas.PCR_COLUMNS)


def append_pcr(spark: SparkSession, root: str) -> DataFrame:
    """Stored ratios with new chain ratios appended; a stored (date, strike) row wins."""
    stored = _pcr_history(spark, root)
    new = pcr_by_strike_chain(spark, root)
    return stored.unionByName(pcr_update.append_keep_stored(stored, new))


def reconcile_pcr(spark: SparkSession, root: str) -> DataFrame:
    """Stored strike ratios of each company and day checked against the exchange's own files."""
    return pcr_ops.reconcile(append_pcr(spark, root), pcr_by_strike_oi(spark, root))


def pcr_history_tail(spark: SparkSession, root: str) -> DataFrame:
    """Last four stored rows per company: the rolling context of the next run."""
    return pcr_ops.history_tail(_pcr_history(spark, root))


def pcr_anomaly_features(spark: SparkSession, root: str) -> DataFrame:
    """Rolling mean, deviation, z-score, spike/dip signal and level flag over stored ratios."""
    return pcr_ops.pcr_anomaly_features(_pcr_history(spark, root)).select(
        *schemas.PCR_COLUMNS, *schemas.PCR_FEATURE_COLUMNS)


def pcr_rolling_zscore(spark: SparkSession, root: str) -> DataFrame:
    """z-score of each stored ratio against its own five-row mean and spread."""
    return pcr_ops.pcr_rolling_zscore(_pcr_history(spark, root)).select(
        "company", "trade_date", "strike_pr", "pcr_ratio", "pcr_zscore", "pcr_spike_dip_signal")


def pcr_global_zscore(spark: SparkSession, root: str) -> DataFrame:
    """z-score of each stored ratio against its company's whole history."""
    return pcr_ops.pcr_global_zscore(_pcr_history(spark, root)).select(
        "company", "trade_date", "strike_pr", "pcr_ratio", "pcr_zscore", "pcr_spike_dip_signal")


def pcr_band_signals(spark: SparkSession, root: str) -> DataFrame:
    """Band flag against the five-row mean and the buy/sell/hold label."""
    return pcr_ops.pcr_band_signals(_pcr_history(spark, root)).select(
        "company", "trade_date", "strike_pr", "pcr_ratio", "pcr_5day_avg", "band_flag", "label")


def approx_pcr_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of each company's stored ratios."""
    q = F.percentile_approx("pcr_ratio", [0.5, 0.9], accuracy)
    return (_pcr_history(spark, root).filter(F.col("pcr_ratio").isNotNull())
            .groupBy("company").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("company", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def pending_sessions(spark: SparkSession, root: str, as_of: dt.date = config.RUN_DATE,
                     empty_history_date: dt.date = config.EMPTY_PCR_HISTORY_DATE) -> DataFrame:
    """Weekdays after the last stored ratio date, up to ``as_of``, whose exchange file has not landed."""
    last = _pcr_history(spark, root).agg(F.max("trade_date").alias("last"))
    last = last.select(F.coalesce("last", F.lit(empty_history_date)).alias("last"))
    days = (last.filter(F.col("last") < F.lit(as_of))
            .select(F.explode(F.sequence(F.date_add("last", 1), F.lit(as_of))).alias("session_date")))
    weekdays = days.filter(~F.dayofweek("session_date").isin(1, 7))
    landed = (read_table(spark, root, "eod_options").select("file_name").distinct()
              .select(eod_files.file_trade_date(F.col("file_name")).alias("session_date"))
              .filter(F.col("session_date").isNotNull()))
    return weekdays.join(landed, "session_date", "left_anti")


def unseen_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """HTTP-200 chain responses of known companies for dates without stored ratios yet."""
    snaps = _chain(spark, root).filter(F.col("http_status") == 200).select("symbol", "snapshot_date", "fetched_at")
    hist = _pcr_history(spark, root)
    known = hist.select(F.col("company").alias("symbol")).distinct()
    stored_days = hist.select(F.col("company").alias("symbol"), F.col("trade_date").alias("snapshot_date")).distinct()
    return (snaps.join(known, "symbol", "left_semi")
            .join(stored_days, ["symbol", "snapshot_date"], "left_anti"))


def update_pcr(spark: SparkSession, root: str) -> DataFrame:
    """Daily options refresh over every chain snapshot date, in date order."""
    new = materialize(chain_strike_ratios(_chain(spark, root), read_table(spark, root, "universe")))
    return pcr_update.update_pcr(_pcr_history(spark, root), new)


def stage_legs(parsed: DataFrame, universe: DataFrame, folder: str) -> None:
    """Write the legs of each symbol and date's latest usable response to the dated table in ``folder``.

    ``parsed`` are parsed responses of tracked and other symbols.  Dates with
    legs are replaced whole; the legs of all other dates stay as they are.
    """
    legs = option_chain.legs_of(parsed).join(eod_files.tracked_symbols(universe), "symbol", "left_semi")
    day = Window.partitionBy("symbol", "snapshot_date")  # one symbol-day's chains
    latest = legs.withColumn("_latest", F.max("fetched_at").over(day)).where("fetched_at = _latest").drop("_latest")
    replace_partitions(latest.dropDuplicates(["symbol", "snapshot_date", "seq"]), folder, "snapshot_date")


def staged_legs(spark: SparkSession, folder: str) -> DataFrame:
    """The dated table of legs, of all dates staged so far."""
    legs = read_history(spark, folder, option_chain.STAGED_LEGS_SCHEMA)
    return legs.select("symbol", "snapshot_date", "seq", "fetched_at", "instrument", "option_type", "strike", "expiry", "contracts")


def staged_option_legs(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Stage the legs of all landed responses in ``folder`` (a new one by default) and read the table back."""
    folder = folder or f"{checkpoint_dir(spark).rstrip('/')}/staged-legs-{uuid.uuid4().hex}"
    stage_legs(option_chain.parsed_chain(_chain(spark, root)), read_table(spark, root, "universe"), folder)
    return staged_legs(spark, folder)


def prepare_pcr_refresh(seed: DataFrame, snaps: DataFrame, universe: DataFrame, out_dir: str, version: str = "refresh") -> Refresh:
    """Strike ratios that chain responses add to the table the last refresh left in ``out_dir``, or to ``seed`` on the first one.

    The responses are parsed once, to stage their legs; the ratios come from the
    staged legs of their dates alone.  Responses that do not parse are skipped
    and counted in ``chain_health`` (``chain_parse_failures`` lists them by symbol
    and date).  Only the companies with new ratios are replaced in the stored table.
    """
    out, spark = out_dir.rstrip("/"), seed.sparkSession
    health = Observation("chain_health")
    checked = option_chain.parsed_chain(snaps).observe(
        health, F.count(F.lit(1)).alias("responses_200"),
        F.count(F.when(~F.col("payload_ok") | F.col("chain.records.data").isNull(), 1)).alias("unusable"))
    stage_legs(checked, universe, f"{out}/staged_legs")
    spark.createDataFrame([health.get]).write.mode("overwrite").parquet(f"{out}/chain_health")
    days = [r[0] for r in snaps.select("snapshot_date").distinct().collect()]  # read as partitions
    new = materialize(strike_ratios_from_legs(staged_legs(spark, f"{out}/staged_legs").where(F.col("snapshot_date").isin(days)), universe))
    earlier = read_latest(spark, f"{out}/pcr_history")
    stored = pcr_update.with_unset_features(seed if earlier is None else earlier)
    touched = stored if earlier is None else stored.join(new.select("company").distinct(), "company", "left_semi")
    report = materialize(pcr_update.append_keep_stored(touched, new).groupBy("company").agg(F.count(F.lit(1)).alias("rows_appended")))
    return Refresh(report, "rows_appended", lambda: replace_groups(
        pcr_update.update_pcr(touched, new), f"{out}/pcr_history", version, "company"))


def run_pcr_refresh(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Daily options refresh with its writes; returns rows appended per company."""
    refresh = prepare_pcr_refresh(_pcr_history(spark, root), _chain(spark, root), read_table(spark, root, "universe"), out_dir)
    refresh.write()
    return refresh.report


def run_expiry_backfill(spark: SparkSession, root: str, out_dir: str, version: str) -> DataFrame:
    """Backfill expiry-level features into the stored expiry table; later rows win per key.

    The stored table is the current version under ``out_dir/pcr_expiry``
    (empty on the first run); the upserted table is written as ``version``.
    Files skipped for a name without a trade date are listed beside it.
    Returns the skipped files.
    """
    base = f"{out_dir.rstrip('/')}/pcr_expiry"
    rows = backfill_pcr_expiry(spark, root)
    stored = read_latest(spark, base)
    merged = rows if stored is None else upsert_latest(stored.select(*rows.columns), rows, EXPIRY_KEY)
    write_version(merged, base, version)
    skipped = skipped_eod_files(spark, root)
    skipped.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/skipped_eod_files/version={version}")
    return skipped


def pcr_strike_5day(spark: SparkSession, root: str) -> DataFrame:
    """Five-session mean, deviation, z-score and flags of each strike's own stored ratios."""
    return pcr_ops.pcr_strike_daily_features(_pcr_history(spark, root)).select(
        *schemas.PCR_COLUMNS, *schemas.PCR_FEATURE_COLUMNS)
