"""Row-count rolling windows over long ordered series, split into bounded blocks.

A rolling frame over the last n rows of a series ordered by (day, ...) needs
every row of the series in order.  Partitioning a window by the series key
alone would put a whole series - for example every strike of every day of
one company - into a single task, and that grows without bound.  Instead each
row gets its global position in the series and the series is cut into
blocks of ``block_rows`` positions; the last ``halo`` rows of each block are
copied into the next block as read-only context.  A window partitioned by
(key, block) and ordered by position then sees exactly the rows a frame
reaching ``halo`` rows back needs, with every task bounded by
``block_rows + halo`` rows.

Positions come from per-day row counts (one row per key and day, bounded by
the calendar) and a rank within each day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

POS, BLOCK, HALO = "_pos", "_block", "_halo"


def blocked_series(df: DataFrame, key: str, day: str, within_day: list[str | Column],
                   halo: int, block_rows: int = 1 << 17) -> DataFrame:
    """Add position, block and halo columns for blocked rolling windows.

    ``df`` must be unique on (key, day, within_day).  The result holds every
    input row once with ``_halo`` false, plus copies of each block's last
    ``halo`` rows in the next block with ``_halo`` true.
    """
    if block_rows <= halo:
        raise ValueError("block_rows must exceed halo")
    per_day = df.groupBy(key, day).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(key, day, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    rank = F.row_number().over(Window.partitionBy(key, day).orderBy(*within_day)) - 1
    positioned = (df.withColumn("_rank", rank)
                  .join(offsets, [key, day])
                  .withColumn(POS, F.col("_offset") + F.col("_rank"))
                  .drop("_offset", "_rank"))
    block = F.floor(F.col(POS) / block_rows).cast("bigint")
    tail_of_block = (F.col(POS) % block_rows) >= (block_rows - halo)
    copies = F.when(tail_of_block, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    return (positioned.withColumn(HALO, F.explode(copies))
            .withColumn(BLOCK, block + F.col(HALO).cast("bigint")))


def block_window(key: str) -> WindowSpec:
    """Window over a blocked series in position order."""
    return Window.partitionBy(key, BLOCK).orderBy(POS)


def finish(df: DataFrame) -> DataFrame:
    """Drop halo copies and the helper columns."""
    return df.filter(~F.col(HALO)).drop(POS, BLOCK, HALO)
