"""News refresh over landed feed responses, each run once it has landed whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick import schemas
from candlewick.operators import news as news_ops
from candlewick.plans.news import prepare_news_refresh
from candlewick.sources import store
from candlewick.streaming.common import run_unit_stream


def refresh_news_stream(spark: SparkSession, stored: DataFrame, landing: str, store_dir: str, checkpoint: str,
                        files_per_batch: int = 100, all_landed: bool = True) -> DataFrame:
    """Apply every run whose responses have all landed, in order, and return the headline table.

    Runs that are complete at the same time are applied by one plan, in which a
    title belongs to the earliest run that has it.  The rows that each of them
    added are kept in ``runs``, the progress of the stream run by run.
    """
    stored = stored.select(*schemas.NEWS_COLUMNS)

    def apply_runs(rows: DataFrame, last: int) -> None:
        refresh = prepare_news_refresh(stored, rows, store_dir, str(last))
        refresh.report.write.mode("overwrite").parquet(f"{store_dir}/runs/last_run={last}")
        refresh.write()

    run_unit_stream(spark, landing, schemas.NEWS_PAYLOADS, store_dir, checkpoint, "run_id", f"{store_dir}/sentiment_history",
                    apply_runs, files_per_batch, all_landed)
    table = store.read_latest(spark, f"{store_dir}/sentiment_history")
    return news_ops.stored_titles_once(stored) if table is None else table
