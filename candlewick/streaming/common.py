"""Shared runners of the file-stream refreshes."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.sources import store


def run_file_stream(spark: SparkSession, landing: str, schema, checkpoint: str,
                    apply_batch: Callable[[DataFrame, int], None], files_per_batch: int = 1) -> None:
    """Process every file landed under ``landing`` (parquet) and stop.

    Files are taken oldest first, ``files_per_batch`` per micro-batch; the
    query stops once everything landed so far is processed, so a scheduler
    can run it each morning and a restart resumes where it stopped.
    """
    stream = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing))
    (stream.writeStream.foreachBatch(apply_batch)
     .option("checkpointLocation", checkpoint)
     .trigger(availableNow=True)
     .start().awaitTermination())


def append_once(rows: DataFrame, base: str, epoch: int) -> None:
    """Add a micro-batch to the dataset at ``base``, unless it was added before the stream stopped."""
    last = store.current_version(rows.sparkSession, base)
    if last is None or int(last) < epoch:
        store.append_rows(rows, base, epoch)


def replace_units(rows: DataFrame, folder: str, unit: str) -> None:
    """Note in ``folder`` which units ``rows`` hold and how many rows each has; a unit noted before is replaced."""
    store.replace_partitions(rows.groupBy(unit).agg(F.count(F.lit(1)).alias("rows_landed")), folder, unit)


def run_unit_stream(spark: SparkSession, landing: str, schema, store_dir: str, checkpoint: str, unit: str, table: str,
                    apply_units: Callable[[DataFrame, Any], None], files_per_batch: int = 100, all_landed: bool = True) -> None:
    """Apply landed rows in units (a date, a run or a batch), each once all of it has landed.

    Units land one after another, each in any number of files.  Rows wait in a
    table of arrivals until a row of a later unit has landed; the last unit is applied
    at the end when the caller says that ``all_landed``, else by a later call.
    ``apply_units`` gets the rows of all units that are complete at once, with the last one's name, and applies
    them in order.  It writes them into ``table``, whose version has that name, so a restarted stream neither repeats nor skips one.
    """
    arrivals = f"{store_dir.rstrip('/')}/arrivals"
    kind = next(f.dataType for f in schema.fields if f.name == unit)

    def apply_complete(with_last: bool) -> None:
        waiting, done = store.read_latest(spark, arrivals), store.current_version(spark, table)
        if waiting is None:
            return
        if done is not None:
            waiting = waiting.where(F.col(unit) > F.lit(done).try_cast(kind))
        units = [r[0] for r in waiting.select(unit).distinct().where(F.col(unit).isNotNull()).orderBy(unit).collect()]
        complete = units if with_last else units[:-1]
        if complete:
            apply_units(waiting.where(F.col(unit) <= F.lit(complete[-1])), complete[-1])

    latest = None

    def apply_batch(batch: DataFrame, epoch: int) -> None:
        nonlocal latest
        append_once(batch.sortWithinPartitions(unit), arrivals, epoch)  # sorted, so that readers skip units applied already
        last = batch.agg(F.max(unit)).first()[0]
        if last is not None and (latest is None or last > latest):  # only a later unit completes others
            apply_complete(with_last=False)
            latest = last

    run_file_stream(spark, landing, schema, checkpoint, apply_batch, files_per_batch)
    if all_landed:
        apply_complete(with_last=True)
