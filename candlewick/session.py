"""Spark session defaults for the jobs and a checkpoint-folder lookup."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time, adaptive execution (runtime
# re-planning, partition coalescing, skew-join splitting) and Arrow batches.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "candlewick",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the job defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder the cluster names for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``; jobs that need to cut lineage or stage
    a table write under it.  Raises when a cluster names none, because a
    machine-local folder would not survive the loss of an executor.  A session
    that runs on this machine alone gets a fresh temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.split("[")[0] == "local":
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    return path


def ship_by_value(module_name: str) -> None:
    """Serialize the functions of ``module_name`` by value when sent to Python workers.

    Grouped-map and vectorized functions then run on executors where this
    package is not installed; installing it on every node works as well.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def materialize(df):
    """Compute ``df`` once for a plan that reads it several times.

    With a checkpoint folder the rows are written there and the lineage is
    cut, so a lost executor does not force recomputing the input; without
    one the rows are cached in memory and on disk (recomputed if lost).
    """
    from pyspark import StorageLevel

    spark = df.sparkSession
    if spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    cached.count()
    return cached
