"""Read the stored and landed tables of a data folder with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of folder ``root`` with its declared schema.

    Column selection and filters applied later are pushed into the Parquet
    scan by the optimizer, so callers select only what they use.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def read_history(spark: SparkSession, path: str | None, schema) -> DataFrame:
    """Read a stored dataset, or an empty typed table when there is none yet."""
    if path is None:
        return spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # missing store: start from an empty table
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
