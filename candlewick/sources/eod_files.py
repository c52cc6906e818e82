"""Exchange end-of-day derivative rows: dating, deduplication and the tracked subset.

Each landed file is one trading day; its date is the seventh
'_'-separated token of the file name, as yyyyMMdd.  Files whose token is not
a valid date are skipped and listed, never raised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.dates import file_trade_date

ROW_KEY = ("file_name", "line_no")


def file_dates(eod: DataFrame) -> DataFrame:
    """One row per landed file with the trade date its name carries (NULL when none).

    Parsing once per file instead of once per row: the table has one row
    per landed file, and files are one per trading day (a repeat landing
    reuses the name), so its size is bounded by the calendar, not by the
    rows, and it is broadcast back to the rows.
    """
    return (eod.select("file_name").distinct()
            .withColumn("trade_date", file_trade_date(F.col("file_name"))))


def dated_rows(eod: DataFrame, columns: list[str] | None = None, files: DataFrame | None = None) -> DataFrame:
    """Rows of validly named files, one per (file_name, line_no), with ``trade_date``.

    ``files`` has the names of at least the files in ``eod``, which is read for them by default.

    A file landed twice repeats its rows exactly, so the copies are whole-row
    duplicates of the selected columns and a hash ``distinct`` drops them,
    combining copies map-side before the shuffle on all selected columns.
    """
    rows = eod if columns is None else eod.select(*dict.fromkeys([*ROW_KEY, *columns]))
    dates = file_dates(eod if files is None else files)
    # Keep validly dated files by exploding an empty array for the others; a
    # plain not-null filter would be copied onto every row of the big side.
    valid = dates.select("file_name", F.explode(F.when(F.col("trade_date").isNotNull(), F.array("trade_date"))
                                                .otherwise(F.array().cast("array<date>"))).alias("trade_date"))
    return rows.join(F.broadcast(valid), "file_name").distinct()


def bad_files(eod: DataFrame) -> DataFrame:
    """Landed files skipped because their name carries no valid trade date."""
    return (file_dates(eod).filter(F.col("trade_date").isNull()).select("file_name")
            .withColumn("reason", F.lit("no trade date in file name")))


def tracked_symbols(universe: DataFrame) -> DataFrame:
    """Symbols the options jobs cover (one row per tracked symbol)."""
    return universe.filter(F.col("in_options")).select("symbol").distinct()


LEG_COLUMNS = ["instrument", "symbol", "expiry", "strike", "option_type", "open_interest", "traded_volume"]


def tracked_rows(eod: DataFrame, universe: DataFrame, instruments: tuple[str, ...] | None = ("OPTSTK",),
                 columns: list[str] = LEG_COLUMNS) -> DataFrame:
    """Dated, deduplicated rows of tracked symbols, optionally of some instruments only.

    The instrument and symbol filters run before the deduplication, so only
    rows that count are shuffled.  The file names are read without the filters, from their column alone.
    """
    files = eod
    if instruments is not None:
        eod = eod.filter(F.col("instrument").isin(*instruments))
    eod = eod.join(tracked_symbols(universe), "symbol", "left_semi")
    return dated_rows(eod, columns, files)


def ingest_eod_archives(eod: DataFrame, universe: DataFrame) -> DataFrame:
    """Typed rows of every landed file for tracked symbols, futures included."""
    return tracked_rows(eod, universe, None).select(
        "file_name", "line_no", "trade_date", "instrument", F.col("symbol").alias("company"),
        "option_type", F.try_to_date("expiry", "yyyy-MM-dd").alias("expiry_date"),
        "strike", "open_interest", "traded_volume")


def tracked_stock_options(eod: DataFrame, universe: DataFrame) -> DataFrame:
    """Stock option rows (OPTSTK) of tracked symbols with their trade date."""
    return tracked_rows(eod, universe).select(
        "file_name", "line_no", "trade_date", "symbol",
        F.try_to_date("expiry", "yyyy-MM-dd").alias("expiry"),
        "strike", "option_type", "open_interest", "traded_volume")
