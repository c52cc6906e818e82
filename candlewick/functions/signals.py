"""Rule-based signal columns over indicators and put/call ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlewick import config

# Reading of each RSI flag: (meaning, market mood, possible action, trade label).
RSI_READINGS = {
    0: ("Neutral", "Balanced", "No Signal", "HOLD"),
    1: ("Overbought", "Too Many", "Sell", "SELL"),
    -1: ("Oversold", "Too Many", "Buy", "BUY"),
}


def rsi_flag(rsi: Column, overbought: float = config.RSI_OVERBOUGHT,
             oversold: float = config.RSI_OVERSOLD) -> Column:
    """1 above the overbought level, -1 below the oversold level, else 0 (NULL too)."""
    return (F.when(rsi > overbought, F.lit(1))
            .when(rsi < oversold, F.lit(-1))
            .otherwise(F.lit(0))).cast("int")


def rsi_reading(flag: Column) -> dict[str, Column]:
    """Meaning, market mood, possible action and label of an RSI flag."""
    names = ("meaning", "market_mood", "possible_action", "label")
    out = {}
    for i, name in enumerate(names):
        expr = F.lit(RSI_READINGS[0][i])
        for value in (1, -1):
            expr = F.when(flag == value, F.lit(RSI_READINGS[value][i])).otherwise(expr)
        out[name] = expr
    return out


def pcr_level_flag(ratio: Column, high: float = config.PCR_HIGH, low: float = config.PCR_LOW) -> Column:
    """HIGH_PCR above ``high``, LOW_PCR below ``low``, else NEUTRAL (NULL too)."""
    return (F.when(ratio > high, F.lit("HIGH_PCR"))
            .when(ratio < low, F.lit("LOW_PCR"))
            .otherwise(F.lit("NEUTRAL")))


def spike_dip(z: Column, threshold: float, labels=("SPIKE", "DIP", "NORMAL")) -> Column:
    """Spike above +threshold, dip below -threshold, normal otherwise (NULL too)."""
    spike, dip, normal = labels
    return (F.when(z > threshold, F.lit(spike))
            .when(z < -threshold, F.lit(dip))
            .otherwise(F.lit(normal)))


def band_flag(ratio: Column, mean: Column, band: float = config.PCR_BAND) -> Column:
    """'1' above mean + band, '-1' below mean - band, else '0' (NULL mean or ratio too)."""
    return (F.when(ratio > mean + band, F.lit("1"))
            .when(ratio < mean - band, F.lit("-1"))
            .otherwise(F.lit("0")))


def trade_label(ratio: Column, flag: Column, sell_above: float = config.PCR_SELL_ABOVE,
                buy_below: float = config.PCR_BUY_BELOW) -> Column:
    """sell when the ratio is high and above its band, buy when low and below, else hold."""
    return (F.when((ratio > sell_above) & (flag == "1"), F.lit("sell"))
            .when((ratio < buy_below) & (flag == "-1"), F.lit("buy"))
            .otherwise(F.lit("hold")))
