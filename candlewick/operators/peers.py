"""Stocks whose daily returns move together: every symbol against every other, in blocks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.session import ship_by_value

ship_by_value(__name__)

PAIR = "symbol string, peer string, correlation double, sessions long"


def correlations(x: np.ndarray, y: np.ndarray, in_x: np.ndarray, in_y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Correlation of each row of ``x`` with each of ``y`` over the days both have, and the number of these days.

    Values are 0 on days a row lacks.  A correlation is NaN where one side does not vary.
    """
    days = in_x @ in_y.T
    sum_x, sum_y, square_x, square_y = x @ in_y.T, in_x @ y.T, x**2 @ in_y.T, in_x @ (y**2).T
    with np.errstate(all="ignore"):
        spread_x, spread_y = square_x - sum_x**2 / days, square_y - sum_y**2 / days
        found = (x @ y.T - sum_x * sum_y / days) / np.sqrt(spread_x * spread_y)
    varies = (spread_x > 1e-12 * square_x) & (spread_y > 1e-12 * square_y)  # what is left of equal values is rounding
    return np.where(varies, np.clip(found, -1, 1), np.nan), days


def best_of_blocks(pdf: pd.DataFrame, peers: int, min_sessions: int) -> pd.DataFrame:
    """Each symbol's closest peers in the other of two blocks, or in its own where both are one."""
    pdf = pdf.sort_values("symbol")
    begin = min(d.min() for d in pdf["days"])
    returns = np.zeros((len(pdf), max(d.max() for d in pdf["days"]) - begin + 1))
    held = np.zeros_like(returns)
    for row, (days, values) in enumerate(zip(pdf["days"], pdf["returns"])):
        returns[row, days - begin], held[row, days - begin] = values - values.mean(), 1
    one, two = ((pdf["block"] == pdf[side]).to_numpy() for side in ("low", "high"))
    found, days = correlations(returns[one], returns[two], held[one], held[two])
    found[~(days >= min_sessions)] = np.nan
    names = pdf["symbol"].to_numpy()
    sides = [(names[one], names[two], found, days), (names[two], names[one], found.T, days.T)]
    if (one & two).any():
        upper = np.triu(np.ones_like(found), 1) > 0
        sides = [(names, names, np.where(upper, found, np.where(upper.T, found.T, np.nan)), days)]
    out = []
    for own, other, close, common in sides:
        order = np.argsort(-close, axis=1, kind="stable")[:, :peers]  # NaN comes last
        row = np.repeat(np.arange(len(own)), order.shape[1])
        column = order.ravel()
        out.append(pd.DataFrame({"symbol": own[row], "peer": other[column], "correlation": close[row, column], "sessions": common[row, column].astype("int64")}))
    return pd.concat(out).dropna(subset="correlation")


def closest_peers(returns: DataFrame, peers: int = 10, min_sessions: int = 250, block: int = 512) -> DataFrame:
    """The ``peers`` symbols whose ``daily_return`` correlates most with each symbol's, best first.

    Pairs count from ``min_sessions`` common dates on.  Each symbol is one row
    holding its series, as long as the calendar.  Blocks of about ``block``
    symbols meet pairwise, and each pair of blocks passes on only a symbol's best peers.
    """
    days = F.unix_date("trade_date")
    series = returns.where(F.col("daily_return").isNotNull()).groupBy("symbol").agg(
        F.collect_list(F.struct(days.alias("day"), "daily_return")).alias("s")).select(
        "symbol", F.col("s.day").alias("days"), F.col("s.daily_return").alias("returns"))
    blocks = returns.agg(F.count_distinct("symbol")).first()[0] // block + 1
    meetings = series.withColumn("block", F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return best_of_blocks(pdf, peers, min_sessions)

    best = meetings.groupBy("low", "high").applyInPandas(run, PAIR)
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("correlation"), "peer"))
    return best.withColumn("rank", rank).where(F.col("rank") <= peers).select("symbol", "peer", "rank", "correlation", "sessions")
