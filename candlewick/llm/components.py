"""Connected components of a table of links, found by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of the links ``a``, ``b``.

    Each round points the larger neighbours of every node at its smallest
    one, then does the same among the smaller neighbours.  When a round
    changes nothing, every link leads from a node to its component.  Links
    and intermediate results stay in tables; only a checksum reaches the driver.
    """
    stars = staged(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
                   .where("node <> low").distinct())
    before = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        both = stars.union(stars.selectExpr("low", "node"))
        least = both.groupBy("node").agg(F.min("low").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        larger = both.join(least, "node").where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low")).distinct()
        lowest = larger.groupBy("node").agg(F.min("low").alias("least"))
        smaller = larger.join(lowest, "node").where("low <> least").select(F.col("low").alias("node"), F.col("least").alias("low"))
        stars = staged(smaller.union(lowest).distinct())
    roots = stars.select("low").distinct()
    return stars.withColumnRenamed("low", "component").union(roots.select("low", "low"))
