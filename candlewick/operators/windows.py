"""Row-based window features of a per-symbol daily series.

Frames count stored rows, not calendar days.  A rolling aggregate over ``n``
rows is NULL unless all ``n`` rows exist and are non-null, which is how a
fixed-length rolling window behaves; Spark's own frames would instead
aggregate a partial frame.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def series_window(key: str = "symbol", order: str = "trade_date") -> WindowSpec:
    return Window.partitionBy(key).orderBy(order)


def full(agg, col: Column | str, n: int, w: WindowSpec) -> Column:
    """``agg(col)`` over the last ``n`` rows, NULL unless all ``n`` are non-null."""
    frame = w.rowsBetween(-(n - 1), 0)
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.count(c).over(frame) == n, agg(c).over(frame))


def daily_returns(close: Column, w: WindowSpec) -> dict[str, Column]:
    """Simple and log return against the previous stored row."""
    prev = F.lag(close, 1).over(w)
    ratio = F.try_divide(close, prev)
    return {"daily_return": ratio - 1, "log_return": F.when(ratio > 0, F.log(ratio))}


def rolling_close_stats(close: Column, w: WindowSpec, n: int = 5) -> dict[str, Column]:
    """Rolling mean and sample standard deviation of the close."""
    return {f"rolling_mean_{n}": full(F.avg, close, n, w), f"rolling_std_{n}": full(F.stddev_samp, close, n, w)}


def momentum(close: Column, w: WindowSpec, n: int = 5) -> Column:
    """Close minus the close ``n`` stored rows earlier."""
    return close - F.lag(close, n).over(w)


def close_lags(close: Column, w: WindowSpec, lags=(1, 3, 5, 10)) -> dict[str, Column]:
    """Close ``k`` stored rows earlier for each ``k``."""
    return {f"lag_{k}d": F.lag(close, k).over(w) for k in lags}


def bollinger(close: Column, w: WindowSpec, n: int = 20, k: float = 2.0) -> dict[str, Column]:
    """Mean plus and minus ``k`` population standard deviations over ``n`` rows."""
    mean = full(F.avg, close, n, w)
    spread = full(F.stddev_pop, close, n, w)
    return {"boll_upper": mean + k * spread, "boll_lower": mean - k * spread}

