"""Option chain responses to one row per call or put leg.

A response is ``{"records": {"expiryDates": [..], "data": [{"strikePrice",
"expiryDate", "CE": {leg}, "PE": {leg}}, ..]}}``.  Legs are read as maps of
raw JSON text so that an absent key (0 contracts), an explicit null (NULL
contracts) and an empty object (no leg) stay distinguishable.  Responses
that are not HTTP 200 or do not parse give no rows and are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick import schemas

EXPIRY_FORMAT = "dd-MMM-yyyy"


def parsed_chain(snapshots: DataFrame) -> DataFrame:
    """HTTP-200 responses with the payload parsed into ``chain``.

    ``payload_ok`` is true when the payload is a well-formed JSON object.
    """
    chain = F.from_json("payload", schemas.CHAIN_PAYLOAD, schemas.PERMISSIVE)
    return (snapshots.filter(F.col("http_status") == 200)
            .withColumn("chain", chain)
            .withColumn("payload_ok", F.col("chain").isNotNull() & F.col("chain._corrupt_record").isNull()))


def flatten_option_chain(snapshots: DataFrame) -> DataFrame:
    """One row per present, non-empty CE or PE leg, in response order.

    ``seq`` is 2p for the call and 2p+1 for the put of entry p; ``contracts``
    is the leg's open interest, 0 when the key is absent and NULL when it
    is JSON null.
    """
    return legs_of(parsed_chain(snapshots))


def legs_of(parsed: DataFrame) -> DataFrame:
    """Legs of already parsed responses (output of :func:`parsed_chain`)."""
    entries = (parsed.filter(F.col("payload_ok"))
               .select("symbol", "snapshot_date", "fetched_at",
                       F.posexplode("chain.records.data").alias("p", "entry")))
    sides = F.array(
        F.struct(F.lit("CE").alias("option_type"), (2 * F.col("p")).alias("seq"),
                 F.col("entry.CE").alias("leg")),
        F.struct(F.lit("PE").alias("option_type"), (2 * F.col("p") + 1).alias("seq"),
                 F.col("entry.PE").alias("leg")),
    )
    legs = (entries.select("symbol", "snapshot_date", "fetched_at", F.inline(sides))
            .filter(F.col("leg").isNotNull() & (F.size("leg") > 0)))
    leg = F.col("leg")
    contracts = F.when(F.map_contains_key(leg, "openInterest"),
                       leg.getItem("openInterest").try_cast("bigint")).otherwise(F.lit(0).cast("bigint"))
    return legs.select(
        "symbol", "snapshot_date", "fetched_at", F.col("seq").cast("bigint").alias("seq"),
        F.lit("OPTSTK").alias("instrument"), "option_type",
        leg.getItem("strikePrice").try_cast("double").alias("strike"),
        F.try_to_date(leg.getItem("expiryDate"), EXPIRY_FORMAT).alias("expiry"),
        contracts.alias("contracts"),
    )


def chain_parse_failures(snapshots: DataFrame) -> DataFrame:
    """Responses per symbol and date that yield no data: non-200, unparseable or empty."""
    parsed = snapshots.withColumn("chain", F.when(F.col("http_status") == 200, F.from_json(
        "payload", schemas.CHAIN_PAYLOAD, schemas.PERMISSIVE)))
    reason = (F.when(F.col("http_status") != 200, F.lit("http status"))
              .when(F.col("chain").isNull() | F.col("chain._corrupt_record").isNotNull(),
                    F.lit("malformed JSON"))
              .when(F.col("chain.records.data").isNull(), F.lit("no data array"))
              .when(F.size("chain.records.data") == 0, F.lit("empty data")))
    return (parsed.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .groupBy("symbol", "snapshot_date", "reason").count())


def first_expiry(legs: DataFrame) -> DataFrame:
    """Expiry of each response's first leg (smallest ``seq``), the snapshot's expiry."""
    return (legs.groupBy("symbol", "fetched_at", "snapshot_date")
            .agg(F.min_by("expiry", "seq").alias("expiry_date")))


def front_month(snapshots: DataFrame) -> DataFrame:
    """Front-expiry open interest and volume per response, by side.

    The front expiry is the first of ``records.expiryDates``, kept as text.
    Entries whose ``expiryDate`` equals it add each present side's
    ``openInterest`` and ``totalTradedVolume``, absent or null counting 0.
    """
    parsed = parsed_chain(snapshots).filter(F.col("payload_ok"))
    front = F.try_element_at(F.col("chain.records.expiryDates"), F.lit(1))
    entries = F.filter(F.coalesce(F.col("chain.records.data"), F.array()),
                       lambda e: e["expiryDate"] == F.col("front"))

    def side_total(side: str, key: str) -> Column:
        return F.aggregate(entries, F.lit(0).cast("bigint"),
                           lambda acc, e: acc + F.coalesce(e[side].getItem(key).try_cast("bigint"),
                                                           F.lit(0).cast("bigint")))

    return (parsed.withColumn("front", front)
            .select("symbol", "fetched_at", "snapshot_date", "front",
                    side_total("PE", "openInterest").alias("pe_oi"),
                    side_total("CE", "openInterest").alias("ce_oi"),
                    side_total("PE", "totalTradedVolume").alias("pe_volume"),
                    side_total("CE", "totalTradedVolume").alias("ce_volume")))


# Columns of the dated table that option legs are staged in
STAGED_LEGS_SCHEMA = ("symbol string, snapshot_date date, fetched_at timestamp, seq bigint, instrument string, "
                      "option_type string, strike double, expiry date, contracts bigint")
