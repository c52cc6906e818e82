"""Table writers: versioned snapshots, partition-level replacement and append-only deltas.

Parquet has no MERGE, so a job never rewrites its own input in place: it
writes new folders for what changed, and readers switch to the list of
folders that makes up the new version.  Every write here overwrites exactly the folder it names, so
a retried task or a replayed stream batch produces the same files again.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.session import materialize
from candlewick.sources.tables import read_history

RECORD = "number bigint, version string, path string, level int, bucket int, buckets int"
BUCKETS = 64
MERGE_AT = 8


class Part(NamedTuple):
    """One folder of a version: an addition has a level, a bucket its number and the number of all buckets."""

    path: str
    level: int | None = None
    bucket: int | None = None
    buckets: int | None = None


class Version(NamedTuple):
    """What a dataset consists of: the number and label of a version, and its folders."""

    number: int
    label: str | None
    parts: list[Part]


class Refresh(NamedTuple):
    """A refresh worked out but not written yet: what it adds by group, the column with the counts, and the step that writes it."""

    report: DataFrame
    added: str
    write: Callable[[], None]


def write_version(df: DataFrame, base: str, version: int | str) -> str:
    """Write ``df`` as the current version of the dataset at ``base``; returns its folder.

    Every call fills a new folder, also when a label is used again, and only
    then adds a record that names it.  A job may therefore read the current
    version while it writes the next, and one that fails changes nothing.
    """
    path = _new_folder(base, version)
    df.write.parquet(path)
    _switch(df.sparkSession, base, version, _current(df.sparkSession, base).number, [Part(path)])
    return path


def replace_groups(changed: DataFrame, base: str, version: int | str, key: str, buckets: int = BUCKETS) -> None:
    """Make ``changed`` the rows of all ``key`` values it holds; every other row stays as it is.

    The dataset lies in buckets by a hash of ``key``.  Only buckets that hold a
    changed value are read and written; the new version lists the files of the
    others where they are.  The first write fixes the number of buckets.
    Without rows the version gets its label and nothing else changes.
    """
    spark = changed.sparkSession
    number, _, parts = _current(spark, base)
    buckets = next((p.buckets for p in parts if p.buckets), buckets)
    place = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    changed = materialize(changed)  # read for its keys, its buckets and its rows
    touched = {r[0] for r in changed.select(place).distinct().collect()}
    if not touched:
        if parts:
            _switch(spark, base, version, number, parts)
        else:
            write_version(changed, base, version)
        return
    stale = [p for p in parts if p.bucket is None or p.bucket in touched]
    if stale:
        old = spark.read.parquet(*(p.path for p in stale))
        changed = old.join(changed.select(key).distinct(), key, "left_anti").select(*changed.columns).unionByName(changed)
        if any(p.bucket is None for p in stale):  # written whole so far: all of it moves to buckets
            touched = {r[0] for r in changed.select(place).distinct().collect()}
    path = _new_folder(base, version)
    changed.withColumn("_bucket", place).hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(path)
    _switch(spark, base, version, number, [p for p in parts if p not in stale]
            + [Part(f"{path}/_bucket={b}", bucket=b, buckets=buckets) for b in sorted(touched)])


def append_rows(new: DataFrame, base: str, version: int | str, merge_at: int = MERGE_AT) -> None:
    """Add ``new`` to the dataset, whose first version was written whole.

    An addition is a folder of its own.  As soon as ``merge_at`` additions of one
    level would lie side by side they become one of the next level, so readers open
    a few folders however many additions there were, and a row is rewritten once for each level.
    """
    spark = new.sparkSession
    append_staged(spark, stage_rows(new, base, version), base, version, _current(spark, base), merge_at)


def stage_rows(new: DataFrame, base: str, version: int | str) -> str:
    """Write ``new`` into a folder that no version names yet; returns the folder."""
    path = _new_folder(base, version)
    new.write.parquet(path)
    return path


def append_staged(spark: SparkSession, path: str, base: str, version: int | str, last: Version, merge_at: int = MERGE_AT) -> Version:
    """Add the staged rows in ``path`` to the version ``last`` of the dataset, which must be its newest; returns the new one."""
    level, merged = 0, []
    while len(same := [p for p in last.parts if p.level == level]) >= merge_at - 1:
        merged, level = merged + same, level + 1
    if merged:
        path = stage_rows(spark.read.parquet(*(p.path for p in merged), path), base, version)
    return _switch(spark, base, version, last.number, [p for p in last.parts if p not in merged] + [Part(path, level=level)])


def read_latest(spark: SparkSession, base: str) -> DataFrame | None:
    """The current version of a dataset, or None when nothing has been written yet."""
    parts = _current(spark, base).parts
    return spark.read.parquet(*(p.path for p in parts)) if parts else None


def newest(spark: SparkSession, base: str) -> Version:
    """The newest version; number 0 without folders when nothing has been written yet."""
    return _current(spark, base)


def current_version(spark: SparkSession, base: str) -> str | None:
    """Label of the current version, or None when nothing has been written yet."""
    return _current(spark, base).label


def small_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A few rows that travel inside the plan, so that writing them is one short task."""
    return spark.range(1, numPartitions=1).select(F.inline(F.from_json(F.lit(json.dumps(rows, default=str)), f"array<struct<{schema}>>")))


def _new_folder(base: str, version: int | str) -> str:
    return f"{base.rstrip('/')}/data/{version}-{uuid.uuid4().hex}"


def _switch(spark: SparkSession, base: str, version: int | str, last: int, parts: list[Part]) -> Version:
    """Add the record that makes ``parts`` the version after number ``last``; it is one file."""
    rows = [{"number": last + 1, "version": str(version), **part._asdict()} for part in parts]
    small_table(spark, rows, RECORD).write.mode("append").parquet(f"{base.rstrip('/')}/versions")
    return Version(last + 1, str(version), parts)


def _current(spark: SparkSession, base: str) -> Version:
    """The newest version, from its record instead of a listing of the data."""
    records = read_history(spark, f"{base.rstrip('/')}/versions", RECORD)
    newest = (records.groupBy("number", "version").agg(F.collect_list(F.struct(*Part._fields)).alias("parts"))
              .orderBy(F.desc("number")).first())
    return Version(newest["number"], newest["version"], [Part(*p) for p in newest["parts"]]) if newest else Version(0, None, [])


def replace_partitions(df: DataFrame, base: str, column: str) -> None:
    """Overwrite only the ``column`` partitions present in ``df``; others stay untouched."""
    # rows of one partition meet in few tasks first, so that it gets few files
    (df.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(base))
