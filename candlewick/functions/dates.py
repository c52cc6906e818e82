"""Date parsing helpers for landed file names and feed timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_trade_date(file_name: Column, token: int = 7) -> Column:
    """Trade date from the ``token``-th '_'-separated part of a file name, as yyyyMMdd.

    NULL when the part is not an eight-digit valid date.
    """
    part = F.get(F.split(file_name, "_"), token - 1)
    return F.when(part.rlike("^[0-9]{8}$"), F.try_to_date(part, "yyyyMMdd"))


def bounded_timestamp(ts: Column) -> Column:
    """NULL for timestamps outside years 1970-9999."""
    return F.when(F.year(ts).between(1970, 9999), ts)


def epoch_seconds(raw: Column) -> Column:
    """Timestamp from raw epoch-seconds text; NULL when not an integer in range."""
    secs = F.when(F.trim(raw).rlike("^-?[0-9]{1,12}$"), F.trim(raw).cast("bigint"))
    return bounded_timestamp(F.timestamp_seconds(secs))


def parse_timestamp(raw: Column, pattern: str) -> Column:
    """Timestamp from text in ``pattern``, in UTC unless it carries a zone (``X``); NULL when unparseable or out of range."""
    if not pattern.endswith("X"):
        raw, pattern = F.concat(raw, F.lit(" +0000")), f"{pattern} xx"
    return bounded_timestamp(F.try_to_timestamp(raw, F.lit(pattern)))


def utc_date(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def utc_midnight(day: Column) -> Column:
    """The moment a calendar day begins in UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86_400)
