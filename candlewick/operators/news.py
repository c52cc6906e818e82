"""Headline operators: per-request caps, in-run dedup, recency, tagging, scoring, appends.

Headlines are compared exactly: case, spaces and Unicode forms all count,
so variants are distinct titles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick import config, schemas
from candlewick.functions import text
from candlewick.functions.dates import utc_date, utc_midnight
from candlewick.session import ship_by_value
from candlewick.sources.news_feeds import HEADLINE_COLUMNS, parse_news_feeds

ship_by_value(__name__)


def cap_feed(headlines: DataFrame, k: int = config.ARTICLES_PER_REQUEST, feed: str = "articles") -> DataFrame:
    """Keep the first ``k`` items of each ``feed`` response; other feeds pass unchanged."""
    return headlines.filter((F.col("feed") != feed) | (F.col("pos") < k))


def dedup_headlines(headlines: DataFrame) -> DataFrame:
    """First row of each exact title within a run, in (request_seq, pos) order.

    A struct minimum per (run, title) picks the first copy; repeated copies
    combine map-side, so a title repeated everywhere moves one row per task.
    """
    first = F.min(F.struct("request_seq", "pos", "feed", "fetched_at", "published"))
    return (headlines.groupBy("run_id", "title").agg(first.alias("f"))
            .select("run_id", "f.request_seq", "f.pos", "f.feed", "f.fetched_at", "title", "f.published")
            .select(*HEADLINE_COLUMNS))


def run_times(payloads: DataFrame) -> DataFrame:
    """Time of each run: the latest fetch among its responses."""
    return payloads.groupBy("run_id").agg(F.max("fetched_at").alias("now"))


def recent_articles(headlines: DataFrame, runs: DataFrame) -> DataFrame:
    """Headlines published from the day before the run's date (midnight UTC) through the run time."""
    start = utc_midnight(F.date_sub(utc_date(F.col("now")), 1))
    return (headlines.join(runs, "run_id")
            .filter(F.col("published").isNotNull() & (F.col("published") >= start)
                    & (F.col("published") <= F.col("now")))
            .select(*HEADLINE_COLUMNS))


def topic_filter(headlines: DataFrame, terms=config.TOPIC_TERMS) -> DataFrame:
    """Headlines mentioning any topic phrase as a whole word, case-insensitively."""
    return headlines.filter(text.mentions_any(F.col("title"), terms))


def signed_sentiment(titles: DataFrame, title_col: str = "title") -> DataFrame:
    """Stand-in sentiment label and signed score of each title (cue-word logits, softmax)."""
    label, score = text.signed_score(text.lexicon_logits(F.col(title_col)))
    return titles.withColumn("sentiment", label).withColumn("score", score)


def score_headlines(titles: DataFrame, scorer_factory: Callable | None = None, title_col: str = "title"
                    ) -> DataFrame:
    """Three class logits (negative, neutral, positive) per title.

    ``scorer_factory`` builds a scorer once per Python worker: a callable
    taking a list of titles and returning one 3-item logit list per title,
    typically a pretrained financial sentiment classifier.  Titles reach it
    in Arrow batches.  Without a factory the JVM-side cue-word stand-in is
    used, which is not a trained model.
    """
    if scorer_factory is None:
        return titles.withColumn("logits", text.lexicon_logits(F.col(title_col)))

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def logits(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = scorer_factory()
        for batch in batches:
            yield pd.Series([list(map(float, x)) for x in scorer(batch.tolist())])

    return titles.withColumn("logits", logits(F.col(title_col)))


def date_text(ts: F.Column) -> F.Column:
    """Stored day text: dd-MM-yyyy followed by ' 00:00:00 ' (one trailing space)."""
    return F.concat(F.date_format(utc_date(ts), "dd-MM-yyyy"), F.lit(" 00:00:00 "))


def format_news(kept: DataFrame) -> DataFrame:
    """Kept headlines in the stored layout, scored with the stand-in, whole-row distinct."""
    scored = signed_sentiment(kept)
    return (scored.select(date_text(F.col("published")).alias("date_text"),
                          F.col("score").alias("finbert_sentiment"), F.col("title").alias("combined_titles"))
            .distinct())


def stored_titles_once(stored: DataFrame) -> DataFrame:
    """The stored table with one row per title (any copy of a repeated title)."""
    return stored.select(*schemas.NEWS_COLUMNS).dropDuplicates(["combined_titles"])


def first_new_rows(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Per title not stored yet, the candidate row of the earliest run.

    ``candidates`` holds ``run_id`` and the three stored columns.  Only stored
    titles that also occur among the candidates are looked up (a semi-join
    whose small side is the increment).
    """
    earliest = (candidates.groupBy("combined_titles")
                .agg(F.min_by(F.struct("run_id", "date_text", "finbert_sentiment"), F.col("run_id")).alias("f"))
                .select("combined_titles", "f.run_id", "f.date_text", "f.finbert_sentiment"))
    seen = stored.select("combined_titles").join(earliest.select("combined_titles"), "combined_titles",
                                                 "left_semi")
    return earliest.join(seen, "combined_titles", "left_anti")


def append_news(stored: DataFrame, candidates: DataFrame, stored_unique: bool = False) -> DataFrame:
    """Stored headlines plus titles never stored before; stored rows and earlier runs win.

    A stored table that may repeat a title is made unique first (a grouping
    of the stored titles); pass ``stored_unique`` for a table this job wrote,
    which already is, so the run only looks up the increment's titles.
    """
    new = first_new_rows(candidates, stored).select(*schemas.NEWS_COLUMNS)
    base = stored.select(*schemas.NEWS_COLUMNS) if stored_unique else stored_titles_once(stored)
    return base.unionByName(new)


def unscored_candidates(payloads: DataFrame, observation=None) -> DataFrame:
    """The recent headlines of each run in the stored layout with their ``run_id``, not scored yet."""
    headlines = dedup_headlines(cap_feed(parse_news_feeds(payloads, observation)))
    kept = recent_articles(headlines, run_times(payloads))
    return kept.select("run_id", date_text(F.col("published")).alias("date_text"),
                       F.lit(None).cast("double").alias("finbert_sentiment"), F.col("title").alias("combined_titles"))


def new_headlines(payloads: DataFrame, stored: DataFrame, observation=None) -> DataFrame:
    """Rows to append, not scored yet: one per title never stored, from the earliest run that has it."""
    return first_new_rows(unscored_candidates(payloads, observation), stored)


def scored_rows(new: DataFrame, scorer_factory: Callable | None = None) -> DataFrame:
    """New headlines in the stored layout, scored by the model (the cue-word stand-in without one)."""
    score = text.signed_score(F.col("logits"))[1]
    return (score_headlines(new, scorer_factory, "combined_titles").withColumn("finbert_sentiment", score)
            .select(*schemas.NEWS_COLUMNS))


def run_candidates(payloads: DataFrame, observation=None) -> DataFrame:
    """Formatted candidate rows of every run in ``payloads``, tagged with ``run_id``.

    Parse, cap the articles feed, keep each run's first copy of a title,
    keep the recent ones, score them and shape them like the stored table.
    """
    headlines = dedup_headlines(cap_feed(parse_news_feeds(payloads, observation)))
    kept = signed_sentiment(recent_articles(headlines, run_times(payloads)))
    return kept.select("run_id", date_text(F.col("published")).alias("date_text"),
                       F.col("score").alias("finbert_sentiment"), F.col("title").alias("combined_titles"))


def name_table(universe: DataFrame) -> DataFrame:
    """Names of each symbol (symbol, company, aliases), spaced for whole-word search, with their first word."""
    names = universe.select("symbol", F.explode(F.array_union(F.array("symbol", "company"),
                                                              F.coalesce("aliases", F.array()))).alias("name"))
    return (names.filter(F.col("name").isNotNull())
            .select("symbol", F.lower("name").alias("name"))
            .withColumns({"token": text.first_alnum_token(F.col("name")), "name": text.spaced(F.col("name"))})
            .filter(F.length("token") > 0)
            .distinct())


def tag_rows(rows: DataFrame, universe: DataFrame, title_col: str = "title") -> DataFrame:
    """Each row once per tracked symbol its title names as a whole word, case-insensitively.

    Candidate pairs come from an equi-join of the title's words with each
    name's first word (a whole-word match always contains it as a whole
    word), then the exact whole-word test runs on the candidates only.  The
    name table is small, one row per symbol and spelling.  Rows that name
    nothing are dropped; a row naming a symbol through several spellings
    appears once for it.
    """
    words = rows.withColumn("_spaced", text.spaced(F.col(title_col))).withColumn(
        "_token", F.explode(text.alnum_tokens(F.col(title_col))))
    pairs = words.join(name_table(universe).withColumnRenamed("token", "_token"), "_token")
    return (pairs.filter(F.contains("_spaced", "name"))
            .drop("_spaced", "_token", "name").distinct())


def tag_entities(titles: DataFrame, universe: DataFrame, title_col: str = "title") -> DataFrame:
    """(title, symbol) for every distinct title naming a tracked symbol."""
    distinct_titles = titles.select(F.col(title_col).alias("title")).distinct()
    return tag_rows(distinct_titles, universe).select("title", "symbol")
