"""Incremental put/call refresh: strike ratios appended per run date with rolling features.

Each run date D takes the last ``k`` stored rows of every company with new
ratios as context, appends D's new strike ratios (stored rows win on a clash)
and computes the rolling anomaly features over context-then-new rows ordered by
(trade_date, strike_pr), context first on ties.  A row's features are set
by the first run that sees it and never change afterwards; companies without
new ratios stay as they are.

Rather than looping over run dates, the plan derives each run's context
directly: the tail of the table before run D is the top ``k`` of the stored
tail plus the top ``k`` rows of each of the (at most ``k``) latest dates
appended before D.  Every step is an equi-join or a window over one
company's dates or one company-day's strikes, so no task ever holds a whole
company's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick import config, schemas
from candlewick.operators import pcr as pcr_ops

KEY = ["company", "trade_date", "strike_pr"]
FEATURE_TYPES = {"pcr_5day_avg": "double", "pcr_deviation": "double", "pcr_zscore": "double",
                 "pcr_spike_dip_signal": "string", "pcr_flag": "string"}


def with_unset_features(pcr: DataFrame) -> DataFrame:
    """History rows with every feature column present (NULL = not set yet)."""
    missing = {c: F.lit(None).cast(t) for c, t in FEATURE_TYPES.items() if c not in pcr.columns}
    return pcr.withColumns(missing).select(*schemas.PCR_COLUMNS, *FEATURE_TYPES)


def _top_k_per(df: DataFrame, part: list[str], k: int) -> DataFrame:
    w = Window.partitionBy(*part).orderBy(F.desc("trade_date"), F.desc("strike_pr"))
    return df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).drop("_r")


def _top_k_keys(stored: DataFrame, k: int) -> DataFrame:
    """Each company's last ``k`` keys in (date, strike) order, once each.

    ``dense_rank`` gives copies of one key the same rank, and lets Spark keep
    only the top ranks per company in each task before the shuffle.
    """
    w = Window.partitionBy("company").orderBy(F.desc("trade_date"), F.desc("strike_pr"))
    return stored.withColumn("_r", F.dense_rank().over(w)).filter(F.col("_r") <= k).drop("_r").dropDuplicates(KEY)


def append_keep_stored(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of ``new`` whose (company, trade_date, strike_pr) is not stored yet.

    Only the stored keys that also occur in ``new`` are looked up, a
    semi-join whose small side is the increment.
    """
    clash = stored.select(*KEY).join(new.select(*KEY), KEY, "left_semi")
    return new.join(clash, KEY, "left_anti")


def update_pcr(stored: DataFrame, new: DataFrame, k: int = config.PCR_CONTEXT_ROWS) -> DataFrame:
    """Apply the strike ratios ``new`` to the stored history, run date by run date.

    ``stored``: put/call history, with or without feature columns (a row
    whose ``pcr_flag`` is set keeps its features).  ``new``: strike ratios from
    the chains of one or more run dates, ``trade_date`` equal to their run date.
    Returns the final table (history columns plus the five features).
    """
    stored = with_unset_features(stored)
    new = new.select(*schemas.PCR_COLUMNS)
    appended = append_keep_stored(stored, new)
    runs = new.select("company", F.col("trade_date").alias("run_date")).distinct()

    # Ordinal of each appended date within its company, and per run the number
    # of appended dates strictly before it.
    adates = appended.select("company", "trade_date").distinct()
    adates = adates.withColumn("_j", F.row_number().over(Window.partitionBy("company").orderBy("trade_date")))
    marks = (runs.select("company", F.col("run_date").alias("d"), F.lit(0).alias("_is_a"))
             .unionByName(adates.select("company", F.col("trade_date").alias("d"), F.lit(1).alias("_is_a"))))
    running = Window.partitionBy("company").orderBy("d", "_is_a").rowsBetween(Window.unboundedPreceding, 0)
    before = (marks.withColumn("_cnt", F.sum("_is_a").over(running)).filter(F.col("_is_a") == 0)
              .select("company", F.col("d").alias("run_date"), "_cnt"))
    wanted = (before.withColumn("_j", F.explode(F.sequence(F.greatest(F.col("_cnt") - k + 1, F.lit(1)),
                                                           F.col("_cnt"))))
              .filter(F.col("_cnt") > 0)
              .join(adates, ["company", "_j"])
              .select("company", "run_date", "trade_date"))
    appended_top = _top_k_per(appended, ["company", "trade_date"], k)
    from_appended = wanted.join(appended_top, ["company", "trade_date"])
    from_stored = runs.join(_top_k_keys(stored, k), "company")
    cols = ["company", "run_date", *schemas.PCR_COLUMNS[1:]]
    context = _top_k_per(from_appended.select(*cols).unionByName(from_stored.select(*cols)),
                         ["company", "run_date"], k)

    sequence = (context.withColumn("_is_new", F.lit(False))
                .unionByName(new.withColumn("run_date", F.col("trade_date")).select(*cols)
                             .withColumn("_is_new", F.lit(True))))
    w = Window.partitionBy("company", "run_date").orderBy("trade_date", "strike_pr", "_is_new")
    feats = (sequence.withColumn("_pos", F.row_number().over(w))
             .withColumns(pcr_ops.anomaly_columns(F.col("pcr_ratio"), w))
             .withColumns(pcr_ops.anomaly_signals(w)))
    first_seen = (feats.groupBy(*KEY).agg(F.min_by(F.struct(*FEATURE_TYPES), F.struct("run_date", "_pos"))
                                          .alias("_f"))
                  .select(*KEY, *[F.col(f"_f.{c}").alias(f"_new_{c}") for c in FEATURE_TYPES]))

    is_set = F.col("pcr_flag").isNotNull()
    features = [F.when(is_set, F.col(c)).otherwise(F.col(f"_new_{c}")).alias(c) for c in FEATURE_TYPES]
    table = stored.unionByName(with_unset_features(appended))
    return table.join(first_seen, KEY, "left").select(*schemas.PCR_COLUMNS, *features)
