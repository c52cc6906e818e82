"""News-side plans: feed parsing, dedup, recency, sentiment and the stored headline table."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from candlewick import config, schemas
from candlewick.functions.dates import utc_date
from candlewick.operators import news as news_ops
from candlewick.session import materialize
from candlewick.sources import news_feeds
from candlewick.sources.store import (Refresh, append_rows, append_staged, newest, read_latest, replace_partitions,
                                      stage_rows, write_version)
from candlewick.sources.tables import read_history, read_table

CANDIDATES = "run_id bigint, date_text string, finbert_sentiment double, combined_titles string"


def _payloads(spark, root):
    return read_table(spark, root, "news_payloads")


def _stored(spark, root):
    return read_table(spark, root, "sentiment_history").select(*schemas.NEWS_COLUMNS)


def parse_news_feeds(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per headline of every feed response."""
    return news_feeds.parse_news_feeds(_payloads(spark, root))


def feed_failures(spark: SparkSession, root: str) -> DataFrame:
    """Unusable feed responses counted per run, feed and reason."""
    return news_feeds.feed_failures(_payloads(spark, root))


def bad_headline_times(spark: SparkSession, root: str) -> DataFrame:
    """Headline rows per run and feed whose publication time could not be read."""
    return news_feeds.bad_timestamps(parse_news_feeds(spark, root))


def cap_feed(spark: SparkSession, root: str, k: int = config.ARTICLES_PER_REQUEST) -> DataFrame:
    """Headlines with the articles feed capped at ``k`` items per request."""
    return news_ops.cap_feed(parse_news_feeds(spark, root), k)


def dedup_headlines(spark: SparkSession, root: str) -> DataFrame:
    """First occurrence of each exact headline within a run."""
    return news_ops.dedup_headlines(cap_feed(spark, root))


def recent_articles(spark: SparkSession, root: str) -> DataFrame:
    """A run's deduplicated headlines published from yesterday midnight through the run time."""
    return news_ops.recent_articles(dedup_headlines(spark, root), news_ops.run_times(_payloads(spark, root)))


def topic_filter(spark: SparkSession, root: str, terms=config.TOPIC_TERMS) -> DataFrame:
    """Headlines mentioning any topic phrase as a whole word."""
    return news_ops.topic_filter(parse_news_feeds(spark, root), terms)


def distinct_titles(spark: SparkSession, root: str) -> DataFrame:
    return parse_news_feeds(spark, root).select("title").distinct()


def signed_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in signed sentiment of each distinct headline."""
    return news_ops.signed_sentiment(distinct_titles(spark, root)).select("title", "sentiment", "score")


def score_headlines(spark: SparkSession, root: str) -> DataFrame:
    """Three-class logits of each distinct headline (stand-in scorer unless a model is supplied)."""
    return news_ops.score_headlines(distinct_titles(spark, root)).select("title", "logits")


def format_news(spark: SparkSession, root: str) -> DataFrame:
    """Kept headlines of every run in the stored sentiment layout."""
    return news_ops.format_news(recent_articles(spark, root))


def run_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Formatted rows of each run, tagged with ``run_id``."""
    return news_ops.run_candidates(_payloads(spark, root))


def update_news(spark: SparkSession, root: str) -> DataFrame:
    """Stored headline table after every run: titles never stored before appended, earliest run first."""
    stored = _stored(spark, root)
    return news_ops.stored_titles_once(stored).unionByName(news_ops.scored_rows(news_ops.new_headlines(_payloads(spark, root), stored)))


def append_news(spark: SparkSession, root: str) -> DataFrame:
    """Stored headlines with every run's new titles appended; stored rows and earlier runs win."""
    return update_news(spark, root)


def distinct_news(spark: SparkSession, root: str) -> DataFrame:
    """Whole-row distinct of the stored headline table."""
    return _stored(spark, root).distinct()


def news_rows_added(spark: SparkSession, root: str) -> DataFrame:
    """Rows each run adds to the stored headline table and the table size after it."""
    stored = _stored(spark, root)
    return rows_added(_payloads(spark, root), stored, news_ops.new_headlines(_payloads(spark, root), stored))


def rows_added(payloads: DataFrame, stored: DataFrame, new: DataFrame) -> DataFrame:
    """Per run of ``payloads`` the rows of ``new`` it brought, and the size of the stored table after it."""
    added = new.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows_added"))
    runs = payloads.select("run_id").distinct()
    base = stored.agg(F.count_distinct("combined_titles").alias("n"))
    # One row per run: the running total is a window over runs, a calendar-sized list.
    running = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, 0)
    per_run = runs.join(added, "run_id", "left").fillna(0, ["rows_added"])
    return per_run.select("run_id", F.col("rows_added").cast("bigint").alias("rows_added"),
                          (base.scalar() + F.sum("rows_added").over(running)).cast("bigint").alias("rows_after"))


def tag_entities(spark: SparkSession, root: str) -> DataFrame:
    """Distinct headlines tagged with every tracked company they name."""
    return news_ops.tag_entities(distinct_titles(spark, root), read_table(spark, root, "universe"))


def daily_sentiment_of(table: DataFrame, universe: DataFrame) -> DataFrame:
    """Mean sentiment and headline count per symbol and day of a stored headline table."""
    tagged = news_ops.tag_rows(table.select(*schemas.NEWS_COLUMNS), universe, "combined_titles")
    day = F.to_date(F.substring("date_text", 1, 10), "dd-MM-yyyy")
    return (tagged.groupBy("symbol", day.alias("day"))
            .agg(F.avg("finbert_sentiment").alias("avg_sentiment"), F.count(F.lit(1)).alias("headlines")))


def daily_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Mean headline sentiment and headline count per company and day after the news refresh."""
    return daily_sentiment_of(update_news(spark, root), read_table(spark, root, "universe"))


def approx_distinct_headlines(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct headlines per publication day, from mergeable HLL sketches.

    Titles are prefixed with one character before sketching because the
    sketch ignores empty strings, and '' is a title like any other.
    """
    rows = parse_news_feeds(spark, root).filter(F.col("published").isNotNull())
    keyed = F.concat(F.lit("t"), F.col("title"))
    return (rows.groupBy(utc_date(F.col("published")).alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(keyed, lg_k)).alias("distinct_titles")))


def prepare_news_refresh(seed: DataFrame, payloads: DataFrame, out_dir: str, version: str,
                         scorer_factory: Callable | None = None) -> Refresh:
    """Headlines that feed responses add to the table the last refresh left in ``out_dir``, or to ``seed`` on the first one.

    Only titles never stored are scored, each once, by the model that
    ``scorer_factory`` builds.  Later refreshes write their additions only.
    Beside the table go the response counts per feed, observed while the
    headlines were parsed.
    """
    out, spark = out_dir.rstrip("/"), seed.sparkSession
    earlier = read_latest(spark, f"{out}/sentiment_history")
    stored = news_ops.stored_titles_once(seed) if earlier is None else earlier.select(*schemas.NEWS_COLUMNS)
    health = Observation("feed_health")
    new = materialize(news_ops.new_headlines(payloads, stored, health))

    def write() -> None:
        if earlier is None:
            write_version(stored, f"{out}/sentiment_history", "stored")
        append_rows(news_ops.scored_rows(new, scorer_factory), f"{out}/sentiment_history", version)
        spark.createDataFrame([health.get]).write.mode("overwrite").parquet(f"{out}/feed_health/version={version}")

    return Refresh(rows_added(payloads, stored, new), "rows_added", write)


def daily_news_refresh(seed: DataFrame, payloads: DataFrame, runs: DataFrame, out_dir: str, scorer_factory: Callable | None = None
                       ) -> Callable[[dt.date], tuple[int, Callable[[], None]]]:
    """Refreshes of the headline table in ``out_dir`` for many days in a row, ``runs`` giving the ``day`` of each ``run_id``.

    The responses of all days are parsed once, into one folder for each day.  The
    returned function compares a day's headlines with the table that the
    day before left, scores and writes those never stored, and returns their
    number and the step that adds them to the table.  No other job may write the table meanwhile.
    """
    out, spark = out_dir.rstrip("/"), seed.sparkSession
    table, landed = f"{out}/sentiment_history", f"{out}/landed_headlines/{uuid.uuid4().hex}"
    runs = F.broadcast(runs)  # a list as long as the calendar
    news_ops.unscored_candidates(payloads).join(runs, "run_id").hint("rebalance", "day").write.partitionBy("day").parquet(landed)
    replace_partitions(news_feeds.feed_health_by(payloads.join(runs, "run_id").withColumnRenamed("day", "version"), "version"),
                       f"{out}/feed_health", "version")
    if not newest(spark, table).parts:
        write_version(news_ops.stored_titles_once(seed), table, "stored")
    last = newest(spark, table)

    def prepare(day: dt.date) -> tuple[int, Callable[[], None]]:
        stored = spark.read.schema(schemas.SENTIMENT_HISTORY).parquet(*(p.path for p in last.parts))
        new = news_ops.first_new_rows(read_history(spark, f"{landed}/day={day}", CANDIDATES), stored)
        added = stage_rows(news_ops.scored_rows(new, scorer_factory), table, day.isoformat())

        def switch() -> None:
            nonlocal last
            last = append_staged(spark, added, table, day.isoformat(), last)

        return spark.read.schema(schemas.SENTIMENT_HISTORY).parquet(added).count(), switch

    return prepare


def list_news_failures(payloads: DataFrame, out_dir: str, version: str) -> None:
    """Write the unusable responses and the unreadable headline times of the payloads, counted by run and feed."""
    out = out_dir.rstrip("/")
    news_feeds.feed_failures(payloads).write.mode("overwrite").parquet(f"{out}/feed_failures/version={version}")
    news_feeds.bad_timestamps(news_feeds.parse_news_feeds(payloads)).write.mode("overwrite").parquet(
        f"{out}/bad_headline_times/version={version}")


def run_news_refresh(spark: SparkSession, root: str, out_dir: str, version: str,
                     scorer_factory: Callable | None = None) -> DataFrame:
    """Daily news refresh with its writes; returns rows added per run."""
    refresh = prepare_news_refresh(_stored(spark, root), _payloads(spark, root), out_dir, version, scorer_factory)
    refresh.write()
    list_news_failures(_payloads(spark, root), out_dir, version)
    return refresh.report
