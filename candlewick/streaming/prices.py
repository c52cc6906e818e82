"""Price refresh over landed quote batches, in the order of the batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from candlewick import config, schemas
from candlewick.operators.bars import new_bars_by_batch
from candlewick.operators.price_features import price_features
from candlewick.plans.prices import prepare_price_refresh
from candlewick.sources import store
from candlewick.streaming.common import replace_units, run_unit_stream


def refresh_prices_stream(spark: SparkSession, history: DataFrame, universe: DataFrame, landing: str, store_dir: str,
                          checkpoint: str, as_of: dt.date = config.RUN_DATE, files_per_batch: int = 100, all_landed: bool = True) -> DataFrame:
    """Apply every quote batch that has landed whole and return all bars with their features.

    A batch adds the usable bars newer than the last date of their symbol after
    all earlier batches; bars stored already are never revised.  Batches that are
    complete at the same time are applied by one plan, so that the indicators of a symbol are computed once
    for all of them.  ``batches`` has a row for each batch taken up, the progress of the stream batch by batch.
    """
    def apply_batches(rows: DataFrame, last: int) -> None:
        refresh = prepare_price_refresh(history, rows, universe, store_dir, as_of, str(last), new_bars_by_batch)
        replace_units(rows, f"{store_dir}/batches", "batch_id")
        refresh.write()

    run_unit_stream(spark, landing, schemas.QUOTES, store_dir, checkpoint, "batch_id", f"{store_dir}/bar_history",
                    apply_batches, files_per_batch, all_landed)
    table = store.read_latest(spark, f"{store_dir}/price_features")
    return price_features(history) if table is None else table
