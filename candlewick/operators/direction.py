"""Forecast of the next session's direction by a logistic regression on scale-free features."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIMIT = 10.0


def _features() -> dict:
    """Inputs that mean the same for a share of any price: returns, gaps in relation to the close, and levels."""
    close = F.nullif("close", F.lit(0.0))
    relative = {f"{c}_gap": F.col(c) / close for c in ("macd_hist", "momentum_5", "rolling_std_5", "sar_diff", "atr")}
    relative |= {f"{c}_gap": F.col(c) / close - 1 for c in ("ema20", "boll_upper", "boll_lower", "lag_10d", "pivot")}
    plain = {c: F.col(c) for c in ("daily_return", "volatility_5", "avg_sentiment")}
    return relative | plain | {"rsi_level": F.col("rsi") / 100 - 0.5, "adx_level": F.col("adx") / 100, "oi_pcr_level": F.log1p("oi_pcr"),
                               "headline_count": F.log1p("headlines")}


def inputs(rows: DataFrame) -> DataFrame:
    """Keys, outcome and features of each row; a feature that is missing or not a number is 0 and says so beside it."""
    out = []
    for name, value in _features().items():
        known = value.isNotNull() & ~F.isnan(value)
        out += [F.when(known, F.greatest(F.least(value, F.lit(LIMIT)), F.lit(-LIMIT))).otherwise(0.0).alias(f"x_{name}"),
                F.coalesce(known, F.lit(False)).cast("double").alias(f"x_has_{name}")]
    return rows.select("symbol", "trade_date", "next_date", "went_up", *out)


def fit(known: DataFrame) -> PipelineModel:
    """Learn from rows with an outcome.

    Two rows without any input, one for each outcome, are added, so that too few
    rows, or rows that all went one way, still give a probability between 0 and 1.
    """
    columns = [c for c in known.columns if c.startswith("x_")]
    rows = known.where("went_up is not null").select(*columns, F.col("went_up").cast("double").alias("label"))
    neutral = known.sparkSession.createDataFrame([(1.0,), (0.0,)], "label double").select(*(F.lit(0.0).alias(c) for c in columns), "label")
    stages = [VectorAssembler(inputCols=columns, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features"),
              LogisticRegression(regParam=0.05, maxIter=50, standardization=False)]
    return Pipeline(stages=stages).fit(rows.unionByName(neutral))


def predict(rows: DataFrame, folder: str) -> DataFrame:
    """``probability_up`` of each row by the model saved in ``folder``."""
    scored = PipelineModel.load(folder).transform(rows)
    return scored.select("symbol", "trade_date", vector_to_array("probability")[1].alias("probability_up"), "went_up")


def report(scored: DataFrame) -> DataFrame:
    """Log loss and accuracy over the known outcomes, beside those of always saying one half."""
    p = F.greatest(F.least("probability_up", F.lit(1 - 1e-15)), F.lit(1e-15))
    loss = -F.log(F.when(F.col("went_up"), p).otherwise(1 - p))
    up = F.avg(F.col("went_up").cast("int"))
    return scored.where("went_up is not null").agg(
        F.count(F.lit(1)).alias("outcomes"), F.avg(loss).alias("log_loss"), (-F.log(F.lit(0.5))).alias("constant_log_loss"),
        F.avg(((F.col("probability_up") > 0.5) == F.col("went_up")).cast("int")).alias("accuracy"), F.greatest(up, 1 - up).alias("constant_accuracy"))
