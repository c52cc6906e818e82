"""Find benchmark passages in documents by a prefix-filtered set join.

Every benchmark item is cut into windows of ten words, and each window into
three-word shingles.  A document contains a window only if it holds all of its
shingles, so the rarest one, counted over all documents, is the necessary
prefix: only places with that shingle are joined.  Its position in the window
then tells where the window would begin and end in the document, and the words
there are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.arrays import slices, split_words, window_hashes
from candlewick.llm.staging import staged

# words are made of small letters, digits and everything beyond ASCII
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[48:58] = WORD_BYTES[97:123] = WORD_BYTES[128:] = True
FILTER_BITS = 22  # places of the shingle filter, a fixed 4 MB however many items there are


def shingle_sizes(window: int) -> list[int]:
    """Shingles have three words; a window of fewer words is one shingle."""
    return list(range(1, min(3, window) + 1))


def item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Windows of every item: ``item_id``, their words, and the hashes of their shingles in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = split_words(part.column("text"), WORD_BYTES)
                ids, words, shingles = [], [], []
                for item, start, end in zip(part.column("item_id").to_pylist(), found.bounds[:-1], found.bounds[1:]):
                    size = min(window, end - start)
                    for first in range(start, end - size + 1) if size else ():
                        last = first + size
                        ids.append(item)
                        words.append([found.data[a:b].tobytes().decode("utf-8", "replace")
                                      for a, b in zip(found.starts[first:last], found.ends[first:last])])
                        shingles.append(window_hashes(found.hashes[first:last], min(3, size)).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.string()), pa.array(words, pa.list_(pa.string())), pa.array(shingles, pa.list_(pa.int64()))],
                    names=["item_id", "words", "shingles"])

    return benchmark.select(F.col("item_id").cast("string"), "text").mapInArrow(
        run, "item_id string, words array<string>, shingles array<long>")


def filter_of(shingles: DataFrame) -> np.ndarray:
    """Which of the filter's places hold a value of column ``shingle``; places, not values, reach the driver."""
    places = shingles.select(F.shiftrightunsigned("shingle", 64 - FILTER_BITS).cast("int").alias("place")).distinct().toArrow()
    table = np.zeros(1 << FILTER_BITS, bool)
    table[places["place"].to_numpy()] = True
    return table


def matching_places(hashes: np.ndarray, bounds: np.ndarray, table: np.ndarray, sizes: list[int]):
    """Word positions, sizes and hashes of the shingles that the filter lets through."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    for size in sizes:
        shingle = window_hashes(hashes, size)
        place = np.flatnonzero(table[(shingle >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
        place = place[place + size <= ends[place]]
        yield place, size, shingle[place]


def shingle_counts(docs: DataFrame, table: np.ndarray, sizes: list[int]) -> DataFrame:
    """How often each shingle of the filter occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = split_words(part.column("text"), WORD_BYTES)
                hits = [h for _, _, h in matching_places(found.hashes, found.bounds, shared.value, sizes)]
                shingle, n = np.unique(np.concatenate(hits), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(shingle.view(np.int64)), pa.array(n)], names=["shingle", "n"])

    return docs.select("text").mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))


def candidate_places(docs: DataFrame, table: np.ndarray, sizes: list[int], window: int) -> DataFrame:
    """``docs`` without its text but with ``n_words`` and the places that hold a prefix shingle.

    A place carries the words that any window over it could cover, so that
    the comparison needs no second look at the text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)
    kept = [c for c in docs.columns if c != "text"]
    place_type = pa.struct([("shingle", pa.int64()), ("position", pa.int64()), ("before", pa.int32()), ("words", pa.list_(pa.string()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = split_words(part.column("text"), WORD_BYTES)
                places: list[list[dict]] = [[] for _ in range(part.num_rows)]
                for place, _, shingle in matching_places(found.hashes, found.bounds, shared.value, sizes):
                    rows = np.searchsorted(found.bounds, place, side="right") - 1
                    for row, at, value in zip(rows.tolist(), place.tolist(), shingle.view(np.int64).tolist()):
                        first, last = max(at - window + 1, found.bounds[row]), min(at + window, found.bounds[row + 1])
                        places[row].append({
                            "shingle": value, "position": at - found.bounds[row], "before": at - first,
                            "words": [found.data[a:b].tobytes().decode("utf-8", "replace")
                                      for a, b in zip(found.starts[first:last], found.ends[first:last])]})
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), pa.array(np.diff(found.bounds)), pa.array(places, pa.list_(place_type))],
                    names=[*kept, "n_words", "places"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(kept).schema)
    return docs.mapInArrow(run, f"{fields}{', ' if kept else ''}n_words long, places "
                                "array<struct<shingle: long, position: long, before: int, words: array<string>>>")


def find_items(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, the covered ``spans`` and the ``item_ids`` found.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; further columns are not looked at.  Words are compared with
    ASCII capitals folded.  A null text has no words.  An item shorter than
    the window is one window, an item without words is never found, and one
    without an id counts for the spans but is not listed.  Rows that repeat an
    id or a whole row are judged and returned each by itself.
    """
    sizes = shingle_sizes(window)
    windows = staged(item_windows(benchmark, window))
    shingles = windows.select("item_id", "words", F.posexplode("shingles").alias("at", "shingle"))
    counts = shingle_counts(docs, filter_of(shingles), sizes)
    prefixes = staged(
        shingles.join(counts, "shingle", "left").groupBy("item_id", "words")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "at")).alias("rarest"))
        .select("item_id", "words", "rarest.shingle", "rarest.at"))
    found = staged(candidate_places(docs.select("doc_id", "text"), filter_of(prefixes), sizes, window)
                   .withColumn("row", F.monotonically_increasing_id()))
    places = found.select("row", F.explode("places").alias("p")).select("row", "p.*")
    first, size = F.col("before") - F.col("at"), F.size("item_words")
    hits = (
        places.join(prefixes.withColumnRenamed("words", "item_words"), "shingle")
        .where((first >= 0) & (first + size <= F.size("words")))
        .where(F.slice("words", F.greatest(first, F.lit(0)) + 1, size) == F.col("item_words"))
        .groupBy("row")
        .agg(F.collect_set(F.struct((F.col("position") - F.col("at")).alias("start"), size.alias("size"))).alias("spans"),
             F.collect_set("item_id").alias("item_ids")))
    return found.select("row", "doc_id", "n_words").join(hits, "row", "left").select(
        "doc_id", "n_words",
        F.coalesce("spans", F.array().cast("array<struct<start: bigint, size: int>>")).alias("spans"),
        F.array_sort(F.coalesce("item_ids", F.array().cast("array<string>"))).alias("item_ids"))


def report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words of each document, those inside a benchmark window, and the items found."""
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["size"] - 1))))
    return find_items(docs, benchmark).select(
        "doc_id", "n_words", F.size(covered).cast("long").alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a window of a benchmark item; the others stay as they are."""
    key = F.xxhash64("text")
    hit = find_items(docs.select(key.alias("doc_id"), "text"), benchmark).where(F.size("spans") > 0)
    return docs.join(hit.select(F.col("doc_id").alias("hit_key")).distinct(), key == F.col("hit_key"), "left_anti")
