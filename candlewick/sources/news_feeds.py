"""Raw headline feed responses to one typed row per headline.

Three feeds, each with its own shape and time format:

- ``results``: ``{"results": [{"title", "pubDate": "yyyy-MM-dd HH:mm:ss"}]}``
- ``company``: a top-level array ``[{"headline", "datetime": epoch seconds}]``
- ``articles``: ``{"articles": [{"title", "publishedAt": "yyyy-MM-ddTHH:mm:ssZ"}]}``

Only HTTP-200 responses whose payload parses as its feed's shape give rows;
the rest are counted per feed and run, never raised.  Times are read as UTC
and are NULL when missing, unparseable or outside years 1970-9999.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.functions.dates import epoch_seconds, parse_timestamp

HEADLINE_COLUMNS = ("run_id", "request_seq", "pos", "feed", "fetched_at", "title", "published")


FEEDS = {
    # feed: (payload schema, items field or None for a top-level array, title key, time key)
    "results": (schemas.RESULTS_FEED, "results", "title", "pubDate"),
    "company": (schemas.COMPANY_FEED, None, "headline", "datetime"),
    "articles": (schemas.ARTICLES_FEED, "articles", "title", "publishedAt"),
}


def _feed_items(payloads: DataFrame, feed: str) -> DataFrame:
    """One feed's responses with ``items`` (title / published-text structs) and ``parsed``.

    Each payload is parsed once, with its own feed's schema.
    """
    schema, field, title, published = FEEDS[feed]
    rows = payloads.filter(F.col("feed") == feed)
    if field is None:
        doc = F.from_json("payload", schema)
        arr = F.when(F.json_array_length("payload").isNotNull(), doc)
    else:
        doc = F.from_json("payload", schema, schemas.PERMISSIVE)
        arr = F.when(doc["_corrupt_record"].isNull(), doc[field])
    items = F.transform(arr, lambda x: F.struct(x[title].alias("title"), x[published].alias("published_text")))
    return (rows.withColumn("items", F.when(F.col("http_status") == 200, items))
            .withColumn("parsed", F.col("items").isNotNull()))


def _with_items(payloads: DataFrame) -> DataFrame:
    parts = [_feed_items(payloads, feed) for feed in FEEDS]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def published_time(feed: Column, text: Column) -> Column:
    """Publication time from a feed's own time format."""
    return (F.when(feed == "results", parse_timestamp(text, "yyyy-MM-dd HH:mm:ss"))
            .when(feed == "company", epoch_seconds(text))
            .when(feed == "articles", parse_timestamp(text, "yyyy-MM-dd'T'HH:mm:ssX")))


def _response_counts() -> list[Column]:
    metrics = []
    for feed in FEEDS:
        is_feed = F.col("feed") == feed
        metrics.append(F.count(F.when(is_feed, 1)).alias(f"{feed}_responses"))
        metrics.append(F.count(F.when(is_feed & ~F.col("parsed"), 1)).alias(f"{feed}_unusable"))
    return metrics


def feed_health(observation: Observation, checked: DataFrame) -> DataFrame:
    """Attach response counts per feed (all, unusable) to ``checked``, filled in by the job's own pass."""
    return checked.observe(observation, *_response_counts())


def feed_health_by(payloads: DataFrame, key: str) -> DataFrame:
    """Response counts per feed (all, unusable) for each value of ``key``."""
    return _with_items(payloads).groupBy(key).agg(*_response_counts())


def parse_news_feeds(payloads: DataFrame, observation: Observation | None = None) -> DataFrame:
    """One row per headline item, keyed by (run_id, request_seq, pos).

    An absent or null title becomes ''; titles are kept byte for byte.  With
    an ``observation`` the responses and unusable responses per feed are
    counted during the same pass (read them after the job's action).
    """
    checked = _with_items(payloads)
    if observation is not None:
        checked = feed_health(observation, checked)
    rows = (checked.filter("parsed")
            .select("run_id", "request_seq", "feed", "fetched_at",
                    F.posexplode("items").alias("pos", "item")))
    return rows.select(
        "run_id", "request_seq", F.col("pos").cast("int").alias("pos"), "feed", "fetched_at",
        F.coalesce(F.col("item.title"), F.lit("")).alias("title"),
        published_time(F.col("feed"), F.col("item.published_text")).alias("published"))


def feed_failures(payloads: DataFrame) -> DataFrame:
    """Responses per run and feed that gave no rows: non-200 or not the feed's shape."""
    checked = _with_items(payloads)
    reason = (F.when(F.col("http_status") != 200, F.lit("http status"))
              .when(~F.col("parsed"), F.lit("unparseable payload")))
    return (checked.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .groupBy("run_id", "feed", "reason").count())


def bad_timestamps(headlines: DataFrame) -> DataFrame:
    """Headline rows per run and feed whose publication time could not be read."""
    return (headlines.filter(F.col("published").isNull())
            .groupBy("run_id", "feed").agg(F.count(F.lit(1)).alias("count")))
