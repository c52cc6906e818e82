"""Options refreshes over landed files: chain responses by date, exchange files by row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.operators import pcr as pcr_ops
from candlewick.operators import pcr_update
from candlewick.plans.options import prepare_pcr_refresh
from candlewick.sources import eod_files, store
from candlewick.streaming.common import replace_units, run_file_stream, run_unit_stream


def refresh_pcr_stream(spark: SparkSession, stored: DataFrame, universe: DataFrame, landing: str, store_dir: str,
                       checkpoint: str, files_per_batch: int = 100, all_landed: bool = True) -> DataFrame:
    """Apply the chain responses of every date that has landed whole, in date order, and return the stored ratios.

    Dates that are complete at the same time are applied by one plan, in which each
    date's features see the rows of the dates before it.  ``dates`` has a row for each
    date taken up, the progress of the stream date by date.
    """
    def apply_dates(rows: DataFrame, last: dt.date) -> None:
        refresh = prepare_pcr_refresh(stored, rows, universe, store_dir, last.isoformat())
        replace_units(rows, f"{store_dir}/dates", "snapshot_date")
        refresh.write()

    run_unit_stream(spark, landing, schemas.CHAIN_SNAPSHOTS, store_dir, checkpoint, "snapshot_date", f"{store_dir}/pcr_history",
                    apply_dates, files_per_batch, all_landed)
    table = store.read_latest(spark, f"{store_dir}/pcr_history")
    return pcr_update.with_unset_features(stored) if table is None else table


def eod_pcr_summary_stream(spark: SparkSession, universe: DataFrame, landing: str, store_dir: str,
                           checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Keep whole-chain daily put/call ratios current as exchange rows land.

    Each batch keeps only (file_name, line_no) rows not seen in earlier
    batches, so a file landed twice counts once; the summary is an aggregate
    over the deduplicated rows of all batches.
    """
    rows_dir = f"{store_dir.rstrip('/')}/rows"

    def apply_batch(batch: DataFrame, epoch: int) -> None:
        last = store.newest(spark, rows_dir)
        if last.label is not None and int(last.label) >= epoch:  # added before the stream stopped
            return
        path = store.stage_rows(eod_files.tracked_stock_options(batch, universe).sortWithinPartitions("trade_date"), rows_dir, epoch)
        if last.parts:
            fresh, earlier = spark.read.parquet(path), store.read_latest(spark, rows_dir)
            # a repeated file repeats its trade date: only earlier rows of the dates landing now are
            # looked up, a filter the Parquet reader applies to row-group statistics
            days = [r[0] for r in fresh.select("trade_date").distinct().collect()]
            seen = earlier.filter(F.col("trade_date").isin(days)).select("file_name", "line_no").join(
                fresh.select("file_name", "line_no"), ["file_name", "line_no"], "left_semi")
            if not seen.isEmpty():  # else the staged rows are added as they are
                path = store.stage_rows(fresh.join(seen, ["file_name", "line_no"], "left_anti").sortWithinPartitions("trade_date"), rows_dir, epoch)
        store.append_staged(spark, path, rows_dir, epoch, last)

    run_file_stream(spark, landing, schemas.EOD_OPTIONS, checkpoint, apply_batch, files_per_batch)
    rows = store.read_latest(spark, rows_dir)
    if rows is None:
        rows = eod_files.tracked_stock_options(spark.createDataFrame([], schemas.EOD_OPTIONS), universe)
    return pcr_ops.daily_pcr_summary(rows)
