"""Row numbers over a whole table without bringing it into one task."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.staging import staged


def numbered(rows: DataFrame, *order: Column | str) -> DataFrame:
    """``rows`` with ``position``, their number from 0 in the given order.

    The rows are sorted by ranges and written; each range then needs only the
    number of rows before it, so one count for each range reaches the driver.
    """
    part = F.shiftright("position", 33)
    done = staged(rows.orderBy(*order).withColumn("position", F.monotonically_increasing_id()))
    sizes = sorted(map(tuple, done.groupBy(part.alias("part")).count().collect()))
    before = [0, *accumulate(n for _, n in sizes)]
    offsets = done.sparkSession.createDataFrame([(p, b) for (p, _), b in zip(sizes, before)], "part long, before long")
    return done.join(F.broadcast(offsets), part == F.col("part")).withColumn(
        "position", F.col("position") - F.shiftleft("part", 33) + F.col("before")).drop("part", "before")
