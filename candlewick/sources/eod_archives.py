"""Zipped exchange end-of-day files to rows.

An archive holds one or more CSV files and counts as a whole: when it is cut
off, or any member cannot be read to its end or lacks a column, none of its rows
are used and the archive is listed with the reason.  Each archive is therefore
read twice inside its task, first to check it and then to hand on its rows, in
batches of bounded size whatever a member holds.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.csv as csv
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.functions.dates import file_trade_date
from candlewick.session import ship_by_value
from candlewick.sources.eod_files import tracked_symbols

ship_by_value(__name__)

# Columns that every archive member must have, as the exchange names them, and the names used here
CSV_COLUMNS = {"TckrSymb": "company", "OptnTp": "option_type", "XpryDt": "expiry_date", "StrkPric": "strike",
               "OpnIntrst": "open_interest", "TtlTradgVol": "traded_volume"}
TEXT_COLUMNS = ", ".join(f"{name} string" for name in CSV_COLUMNS.values())
SMALL_MEMBER = 1 << 20


def members(content: bytes) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Name and rows of every CSV in an archive, in batches; raises where something cannot be read."""
    wanted = csv.ConvertOptions(include_columns=list(CSV_COLUMNS), column_types=dict.fromkeys(CSV_COLUMNS, pa.string()))
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        for member in archive.infolist():
            if member.is_dir():
                continue
            # the line end after a lone header line may be missing
            source = io.BytesIO(archive.read(member) + b"\n") if member.file_size < SMALL_MEMBER else archive.open(member)
            with csv.open_csv(source, convert_options=wanted, parse_options=csv.ParseOptions(newlines_in_values=True)) as batches:
                for batch in batches:
                    yield member.filename, batch


def problem(content: bytes | None) -> str | None:
    """Why an archive cannot be used, or None when all of it can be read."""
    if content is None:
        return "no content"
    try:
        for _ in members(content):
            pass
    except Exception as error:  # whatever a damaged archive makes the readers raise
        return f"{type(error).__name__}: {error}"[:200]
    return None


def checked_archives(archives: DataFrame) -> DataFrame:
    """``archive_id``, ``file_name``, ``trade_date`` and ``reason`` of every landed archive; the reason is null for usable ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reasons = pa.array([problem(c.as_py()) for c in batch.column("content")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("archive_id"), batch.column("file_name"), reasons],
                                             names=["archive_id", "file_name", "reason"])

    found = archives.select("archive_id", "file_name", "content").mapInArrow(run, "archive_id long, file_name string, reason string")
    day = file_trade_date(F.col("file_name"))
    undated = F.when(F.col("trade_date").isNull(), F.lit("no trade date in file name"))
    return found.withColumn("trade_date", day).select("archive_id", "file_name", "trade_date", F.coalesce("reason", undated).alias("reason"))


def skipped_archives(archives: DataFrame) -> DataFrame:
    """Landed archives that give no rows, with the reason."""
    return checked_archives(archives).where("reason is not null").select("archive_id", "file_name", "reason")


def first_usable(archives: DataFrame) -> DataFrame:
    """Of the archives that landed under one file name, the usable one with the lowest ``archive_id``."""
    usable = checked_archives(archives).where("reason is null")
    return archives.join(usable.groupBy("file_name").agg(F.min("archive_id").alias("archive_id")), ["file_name", "archive_id"], "left_semi")


def archive_rows(archives: DataFrame, universe: DataFrame) -> DataFrame:
    """Rows of tracked symbols from every usable archive, futures included, with their place in it.

    An archive that landed twice gives its rows under each ``archive_id``.  Empty
    fields, and numbers and dates that cannot be read, are NULL.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive_id, file_name, content in zip(*(batch.column(c) for c in ("archive_id", "file_name", "content"))):
                content = content.as_py()
                if problem(content):
                    continue
                now, line = None, 0
                for member, rows in members(content):
                    now, line = member, line if member == now else 0
                    same = [pa.repeat(x, rows.num_rows) for x in (archive_id, file_name, pa.scalar(member))]
                    yield pa.RecordBatch.from_arrays([*same, pa.array(range(line + 1, line + rows.num_rows + 1), pa.int64()), *rows.columns],
                                                     names=["archive_id", "file_name", "member", "line_no", *CSV_COLUMNS.values()])
                    line += rows.num_rows

    def whole(name: str) -> Column:
        return F.coalesce(F.col(name).try_cast("bigint"), F.col(name).try_cast("double").try_cast("bigint")).alias(name)

    dated = archives.where(file_trade_date(F.col("file_name")).isNotNull()).select("archive_id", "file_name", "content")
    rows = dated.mapInArrow(run, f"archive_id long, file_name string, member string, line_no long, {TEXT_COLUMNS}")
    tracked = tracked_symbols(universe).withColumnRenamed("symbol", "company")
    return rows.join(tracked, "company", "left_semi").select(
        "archive_id", "member", "line_no", "file_name", file_trade_date(F.col("file_name")).alias("trade_date"), "company",
        F.nullif("option_type", F.lit("")).alias("option_type"), F.try_to_date("expiry_date", "yyyy-MM-dd").alias("expiry_date"),
        F.col("strike").try_cast("double").alias("strike"), whole("open_interest"), whole("traded_volume"))


def archive_legs(rows: DataFrame) -> DataFrame:
    """Option rows of archives in the form that the ratios by expiry take."""
    return rows.where(F.col("option_type").isin("CE", "PE")).select(
        F.col("company").alias("symbol"), "trade_date", F.col("expiry_date").alias("expiry"), "option_type", "traded_volume")


def landed_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Zip files of a landing folder as a table of archives, numbered in the order in which they landed."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").option("recursiveFileLookup", "true").load(folder)
    # one short row for each file; the contents are not part of the numbering
    order = Window.orderBy("modificationTime", "path")
    numbers = files.select("path", "modificationTime").withColumn("archive_id", F.row_number().over(order).cast("long")).drop("modificationTime")
    return files.join(numbers, "path").select(
        "archive_id", F.element_at(F.split("path", "/"), -1).alias("file_name"), F.col("modificationTime").alias("landed_at"), "content")
