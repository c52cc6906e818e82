"""Sequential indicator recurrences, one grouped pass per symbol.

EMA, MACD, RSI, Wilder ATR, Wilder ADX and the parabolic SAR are
recurrences: each row depends on the previous row's state, which no window
frame expresses without quadratic cost.  They run in one Arrow-batched
``groupBy("symbol").applyInPandas`` pass that sorts a symbol's bars once.  All
but the SAR are exponential averages of whole columns; the SAR's next step
depends on the side it is on, so it walks the bars in date order.  A symbol holds one bar per session, so a group
is bounded by the length of its history (about 250 rows a year), never by
the size of the table; parallelism grows with the number of symbols.

Row numbers are 0-based within a symbol and count stored rows, not days.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from candlewick.session import ship_by_value

ship_by_value(__name__)

# Output columns of each recurrence, in a fixed order.
RECURRENCE_COLUMNS = {
    "ema20": ("ema20",),
    "macd": ("macd", "macd_signal", "macd_hist"),
    "rsi": ("rsi",),
    "atr": ("atr",),
    "adx": ("adx",),
    "sar": ("sar",),
    "adx_trend": ("adx_change", "rolling_adx_5"),
    "sar_distance": ("sar_diff", "rolling_sar_5"),
}

CLOSE_ONLY = ("ema20", "macd", "rsi")  # need neither high nor low


def smooth(x: np.ndarray, alpha: float) -> np.ndarray:
    """y_0 = x_0; y_i = alpha*x_i + (1-alpha)*y_{i-1}."""
    return pd.Series(x, dtype="float64").ewm(alpha=alpha, adjust=False).mean().to_numpy(copy=True)


def shown_from(x: np.ndarray, row: int) -> np.ndarray:
    """``x`` with NaN before ``row``."""
    return np.where(np.arange(len(x)) >= row, x, np.nan)


def ema20(close: np.ndarray) -> np.ndarray:
    return shown_from(smooth(close, 2 / 21), 19)


def macd(close: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """MACD line from row 25, its 9-row EMA seeded at row 25 shown from row 33, and their gap."""
    line = shown_from(smooth(close, 2 / 13) - smooth(close, 2 / 27), 25)
    signal = shown_from(np.concatenate([line[:25], smooth(line[25:], 2 / 10)]), 33)
    return line, signal, line - signal


def rsi(close: np.ndarray, n: int = 14) -> np.ndarray:
    """Relative strength index with Wilder-style smoothing of gains and losses; 100 without any loss."""
    change = np.diff(close, prepend=close[:1])
    up, down = smooth(np.maximum(change, 0), 1 / n), smooth(np.maximum(-change, 0), 1 / n)
    ratio = np.divide(up, down, out=np.full(len(up), np.inf), where=down != 0)
    return shown_from(100 - 100 / (1 + ratio), n - 1)


def true_range(high: np.ndarray, low: np.ndarray, close: np.ndarray) -> np.ndarray:
    """Range of each bar, stretched to the close before it."""
    before = close[:-1]
    return np.concatenate([high[:1] - low[:1], np.maximum(high[1:], before) - np.minimum(low[1:], before)])


def wilder_mean(x: np.ndarray, n: int, begin: int = 0) -> np.ndarray:
    """Wilder average seeded with the mean of the ``n`` rows from ``begin`` on; 0 before the seed's last row."""
    out = np.zeros(len(x))
    seed = begin + n - 1
    if len(x) > seed:
        out[seed:] = smooth(np.concatenate([[x[begin:seed + 1].mean()], x[seed + 1:]]), 1 / n)
    return out


def atr(high: np.ndarray, low: np.ndarray, close: np.ndarray, n: int = 14) -> np.ndarray:
    """Wilder average true range: 0 before row n-1."""
    return wilder_mean(true_range(high, low, close), n)


def adx(high: np.ndarray, low: np.ndarray, close: np.ndarray, n: int = 14) -> np.ndarray:
    """Wilder average directional index: 0 before row 2n-1 and on shorter series."""
    up, down = np.diff(high, prepend=high[:1]), -np.diff(low, prepend=low[:1])
    span = wilder_mean(true_range(high, low, close), n, 1)

    def share(move: np.ndarray) -> np.ndarray:
        return np.divide(100 * wilder_mean(move, n, 1), span, out=np.zeros(len(span)), where=span != 0)

    plus, minus = share(np.where((up > down) & (up > 0), up, 0)), share(np.where((down > up) & (down > 0), down, 0))
    index = np.divide(100 * np.abs(plus - minus), plus + minus, out=np.zeros(len(span)), where=plus + minus != 0)
    return wilder_mean(index, n, n)


def parabolic_sar(high: list[float], low: list[float], close: list[float],
                  step: float = 0.02, max_step: float = 0.2) -> list[float]:
    """Parabolic stop and reverse; rows 0 and 1 equal the close."""
    size = len(close)
    sar = list(close)
    if size < 3:
        return sar
    up_trend = True
    af = step
    extreme = high[0]
    for i in range(2, size):
        prev = sar[i - 1]
        s = prev + af * (extreme - prev)
        if up_trend:
            if low[i] < s:
                up_trend, s, extreme, af = False, extreme, low[i], step
            else:
                if high[i] > extreme:
                    extreme, af = high[i], min(af + step, max_step)
                if low[i - 2] < s:
                    s = low[i - 2]
                elif low[i - 1] < s:
                    s = low[i - 1]
        else:
            if high[i] > s:
                up_trend, s, extreme, af = True, extreme, high[i], step
            else:
                if low[i] < extreme:
                    extreme, af = low[i], min(af + step, max_step)
                if high[i - 2] > s:
                    s = high[i - 2]
                elif high[i - 1] > s:
                    s = high[i - 1]
        sar[i] = s
    return sar


def trailing_mean(x: np.ndarray, n: int = 5) -> np.ndarray:
    """Mean of rows i-n+1..i, summed in row order like a SQL row frame; NaN before row n-1."""
    out = np.full(len(x), np.nan)
    if len(x) >= n:
        out[n - 1:] = sum(x[k:len(x) - n + 1 + k] for k in range(n)) / n
    return out


def recurrence_frame(pdf: pd.DataFrame, which: tuple[str, ...]) -> pd.DataFrame:
    """Compute the requested recurrences over one symbol's bars (any row order).

    ``adx_trend`` (change and five-row mean of the ADX) and ``sar_distance``
    (close minus SAR and its five-row mean) are computed here too, so the
    features built on a recurrence need no second shuffle.
    """
    pdf = pdf.sort_values("trade_date", kind="stable").reset_index(drop=True)
    close = pdf["close"].to_numpy("float64")
    high, low = (pdf[c].to_numpy("float64") if c in pdf else close for c in ("high", "low"))
    out = {}
    if "ema20" in which:
        out["ema20"] = ema20(close)
    if "macd" in which:
        out["macd"], out["macd_signal"], out["macd_hist"] = macd(close)
    if "rsi" in which:
        out["rsi"] = rsi(close)
    if "atr" in which:
        out["atr"] = atr(high, low, close)
    if "adx" in which or "adx_trend" in which:
        index = adx(high, low, close)
        if "adx" in which:
            out["adx"] = index
        if "adx_trend" in which:
            out["adx_change"] = shown_from(np.diff(index, prepend=index[:1]), 1)
            out["rolling_adx_5"] = trailing_mean(index)
    if "sar" in which or "sar_distance" in which:
        sar = np.array(parabolic_sar(high.tolist(), low.tolist(), close.tolist()))
        if "sar" in which:
            out["sar"] = sar
        if "sar_distance" in which:
            out["sar_diff"], out["rolling_sar_5"] = close - sar, trailing_mean(close - sar)
    for name, values in out.items():
        pdf[name] = np.where(np.isfinite(values), values, np.nan)  # NaN arrives in Spark as NULL
    return pdf


def with_recurrences(bars: DataFrame, which=tuple(RECURRENCE_COLUMNS), key: str = "symbol") -> DataFrame:
    """Append recurrence columns to every bar, one grouped pass per ``key``.

    ``bars`` must hold ``key``, ``trade_date`` and ``close``, and for all but
    :data:`CLOSE_ONLY` also ``high`` and ``low``; every other column passes through.  Select only the columns the
    caller needs before calling, since all of them cross into Python.
    """
    which = tuple(w for w in RECURRENCE_COLUMNS if w in which)
    added = [c for w in which for c in RECURRENCE_COLUMNS[w]]
    schema = T.StructType(list(bars.schema.fields)
                          + [T.StructField(name, T.DoubleType(), True) for name in added])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return recurrence_frame(pdf, which)[schema.fieldNames()]

    return bars.groupBy(key).applyInPandas(run, schema)
