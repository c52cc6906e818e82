"""Sentiment model of headlines: a multinomial logistic regression on their words, learnt from stored scores.

The model is a small table of words, each with a weight for the three classes,
so it can be saved as Parquet and run wherever headlines are scored.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.session import ship_by_value

ship_by_value(__name__)

VOCABULARY = 20_000  # most frequent words that get weights: bounds the table
WORD = "[0-9a-z\u0080-\U0010ffff]+"
MODEL = "word string, weights array<double>, class_scores array<double>"


def words(title: Column) -> Column:
    """Distinct words of a title: runs of letters, digits and characters beyond ASCII, in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(title), F.lit(WORD), F.lit(0)))


def fit(scored: DataFrame, strength: float = 0.002) -> DataFrame:
    """Table of the model learnt from ``title`` and ``stored_score``.

    A score below, at or above zero is a negative, neutral or positive example.
    The row without a word holds the weights of an empty title and the mean score of each class.
    One empty example for each class keeps the model defined when a class is missing.
    """
    spark = scored.sparkSession
    kind = F.signum("stored_score") + 1
    known = scored.where("stored_score is not null and not isnan(stored_score)")
    rows = known.select(words(F.coalesce("title", F.lit(""))).alias("words"), kind.alias("label"))
    means = {r[0]: r[1] for r in known.groupBy(kind).agg(F.avg("stored_score")).collect()}
    class_scores = [float(means.get(float(k), 0.0)) for k in range(3)]
    bags = CountVectorizer(inputCol="words", outputCol="features", vocabSize=VOCABULARY, binary=True)
    if not means or not rows.where("size(words) > 0").head(1):
        return spark.createDataFrame([(None, [0.0, 0.0, 0.0], class_scores)], MODEL)
    examples = rows.unionByName(spark.createDataFrame([([], float(k)) for k in range(3)], rows.schema))
    bag = bags.fit(examples)
    model = LogisticRegression(family="multinomial", regParam=strength, maxIter=60).fit(bag.transform(examples))
    weights = model.coefficientMatrix.toArray().T.tolist()
    table = [(None, model.interceptVector.toArray().tolist(), class_scores), *((w, x, None) for w, x in zip(bag.vocabulary, weights))]
    return spark.createDataFrame(table, MODEL)


def scorer(spark: SparkSession, folder: str) -> Callable:
    """Factory of the scorer saved in ``folder``, in the form that the news refresh takes."""
    rows = spark.read.schema(MODEL).parquet(folder).collect()
    weights = {r.word: list(r.weights) for r in rows}

    def build() -> Callable:
        pattern, start = re.compile(WORD), weights[None]

        def score(titles: list[str]) -> list[list[float]]:
            found = [[weights[w] for w in set(pattern.findall((t or "").lower())) if w in weights] for t in titles]
            return [[sum(x) for x in zip(start, *own)] for own in found]

        return score

    return build


def expected_score(spark: SparkSession, folder: str) -> Column:
    """``score`` from the column ``logits``: the class scores weighed by their probabilities."""
    row = spark.read.schema(MODEL).parquet(folder).where("word is null").first()
    top = F.array_max("logits")
    shares = [F.exp(F.col("logits")[k] - top) for k in range(3)]
    return (sum(s * v for s, v in zip(shares, row.class_scores)) / sum(shares)).alias("score")


def errors(scored: DataFrame, earlier: DataFrame) -> DataFrame:
    """Mean squared error of the scores, beside that of always answering the earlier mean."""
    mean = earlier.agg(F.coalesce(F.avg("stored_score"), F.lit(0.0))).scalar()
    return scored.agg(
        F.count(F.lit(1)).alias("headlines"), F.avg((F.col("score") - F.col("stored_score"))**2).alias("squared_error"),
        F.avg((mean - F.col("stored_score"))**2).alias("constant_squared_error"))
