"""Volatility that option prices imply, solved for whole columns at once."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.session import ship_by_value

ship_by_value(__name__)

STEP, REACH = 1 / 64, 40  # spacing and ends of the tabled normal distribution
TABLE = np.array([math.erfc(-k * STEP / math.sqrt(2)) / 2 for k in range(-REACH * 64, REACH * 64 + 1)])


def density(x: np.ndarray) -> np.ndarray:
    return np.exp(-x * x / 2) / math.sqrt(2 * math.pi)


def normal(x: np.ndarray) -> np.ndarray:
    """Standard normal distribution function: the nearest tabled value and five terms of its Taylor series."""
    x = np.clip(x, -REACH, REACH)
    place = np.rint(x / STEP)
    at = place * STEP
    h = x - at
    series = 1 - at * h / 2 + (at**2 - 1) * h**2 / 6 - (at**3 - 3 * at) * h**3 / 24 + (at**4 - 6 * at**2 + 3) * h**4 / 120
    return TABLE[place.astype(int) + REACH * 64] + density(at) * h * series


def implied_deviation(time_value: np.ndarray, low: np.ndarray, high: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Deviation of the log price until expiry at which an option has this time value.

    Without interest, calls and puts of one strike have the same time value, and so
    have options with spot and strike exchanged; so ``low`` and ``high`` are the
    smaller and the larger of the two.  The value is convex in the deviation up to
    sqrt(2 ln(high / low)) and concave beyond it, so Newton's steps
    from there never pass the solution.
    """
    gap = np.log(high / low)
    w = np.maximum(np.sqrt(2 * gap), 1e-6)
    for _ in range(rounds):
        ahead = w / 2 - gap / w
        step = (low * normal(ahead) - high * normal(ahead - w) - time_value) / (low * density(ahead))
        w = w - step
        if not (np.abs(step) > 1e-13 * w).any():
            break
    return np.where(w > 0, w, np.nan)


@F.pandas_udf(T.DoubleType())
def deviation(time_value: pd.Series, low: pd.Series, high: pd.Series) -> pd.Series:
    values = [c.to_numpy("float64", na_value=np.nan) for c in (time_value, low, high)]
    solvable = (values[0] > 0) & (values[0] < values[1]) & np.isfinite(values[2])
    out = np.full(len(time_value), np.nan)
    with np.errstate(all="ignore"):
        out[solvable] = implied_deviation(*(v[solvable] for v in values))
    return pd.Series(out)


def implied_volatility(price: Column, spot: Column, strike: Column, days: Column, option_type: Column) -> Column:
    """Yearly volatility at which a European option is worth ``price``, without interest and dividends.

    NULL where no volatility gives the price, or an input is missing, NaN or not above 0.
    """
    above = F.when(option_type == "CE", spot - strike).when(option_type == "PE", strike - spot)
    time_value = price - F.greatest(above, F.lit(0.0))
    known = above.isNotNull() & (days > 0)
    for value in (price, spot, strike):
        known = known & (value > 0) & ~F.isnan(value)
    found = deviation(F.when(known, time_value), F.least(spot, strike), F.greatest(spot, strike))
    return F.nullif(found, F.lit(float("nan"))) / F.sqrt(days / 365)


def with_implied_volatility(legs: DataFrame) -> DataFrame:
    """``legs`` with ``implied_volatility``, from their closing and underlying price, strike and dates."""
    return legs.withColumn("implied_volatility", implied_volatility(
        F.col("close_price"), F.col("underlying_price"), F.col("strike"), F.date_diff("expiry", "trade_date"), F.col("option_type")))
