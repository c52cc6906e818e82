"""Near-duplicate documents by MinHash with tensored banding.

A document's set of word shingles is sketched by two small collections of hash
groups.  Table (i, j) is keyed by group i of the first collection and group j
of the second, so 2 * 8 groups give 64 tables.  Documents that meet in a table
are compared on their full sets, and verified links are joined to components.

With groups of two values, two sets of similarity 0.8 meet in some table with
probability 0.9994, and more similar ones more surely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.arrays import STEP, Words, mix, runs, slices, split_words, window_hashes
from candlewick.llm.components import components
from candlewick.llm.staging import staged

# words are parted by white space only
WORD_BYTES = np.ones(256, bool)
WORD_BYTES[32] = WORD_BYTES[9:14] = False
GROUPS, GROUP_SIZE = 8, 2
TILE = 256  # texts of a group that are compared in one go


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; one of fewer words has its whole sequence, if any."""
    hashes = window_hashes(words.hashes, size)
    return [np.unique(hashes[a:b - size + 1]) if b - a >= size else
            window_hashes(words.hashes[a:b], b - a) if b > a else hashes[:0]
            for a, b in zip(words.bounds[:-1], words.bounds[1:])]


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles`` and the hash groups of both collections."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = mix(np.arange(1, 2 * GROUPS * GROUP_SIZE + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(split_words(part.column("text"), WORD_BYTES), size)
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                groups = np.zeros((len(sets), 2 * GROUPS), np.uint64)
                if len(full):
                    shingles = np.concatenate(sets)
                    starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                    least = []
                    for factor in factors:
                        value = shingles * factor
                        value ^= value >> np.uint64(32)
                        least.append(np.minimum.reduceat(value * factor, starts))
                    groups[full] = np.stack([sum((x * STEP ** np.uint64(k) for k, x in enumerate(least[g::2 * GROUPS])), np.uint64(0))
                                             for g in range(2 * GROUPS)], axis=1)
                values = pa.array(mix(groups).view(np.int64).ravel())
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * 2 * GROUPS), values)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text_key"), pa.array(sizes), lists],
                                                 names=["doc_id", "text_key", "n_shingles", "groups"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        run, "doc_id long, text_key long, n_shingles long, groups array<long>")


def shared_groups(texts: DataFrame) -> DataFrame:
    """``text_key`` and the ``number`` and ``value`` of its hash groups that another text has, too.

    Texts that meet in table (i, j) share group i and group j, so all other
    groups can go before the tables are formed.
    """
    single = texts.select("text_key", F.posexplode("groups").alias("number", "value"))
    shared = single.groupBy("number", "value").agg(F.min("text_key").alias("least"), F.max("text_key").alias("most"))
    met = single.join(shared.where("least <> most").select("number", "value"), ["number", "value"])
    return met.groupBy("text_key").agg(F.collect_set(F.struct("number", "value")).alias("groups"))


def table_keys(texts: DataFrame) -> DataFrame:
    """``key`` and ``text_key`` in each of the tables that the pairs of groups form."""
    first = F.filter("groups", lambda x: x.number < GROUPS)
    second = F.filter("groups", lambda x: x.number >= GROUPS)
    pairs = F.flatten(F.transform(first, lambda x: F.transform(second, lambda y: F.xxhash64(x, y))))
    return texts.select("text_key", F.explode(pairs).alias("key"))


def tile_components(sets: list[np.ndarray], sides: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first one that links between similar sets connect it with.

    Each set is intersected with all later ones in one pass over their
    numbered shingles; sets that are connected already are left out.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    values, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    marked, label = np.zeros(len(values), np.int32), np.arange(len(sets))
    for i in range(len(sets) - 1):
        rest = slice(i + 1, None)
        wanted = (label[rest] != label[i]) & ((sides[rest] != sides[i]) | (sides[i] < 0))
        wanted &= 100 * np.minimum(sizes[rest], sizes[i]) >= percent * np.maximum(sizes[rest], sizes[i])
        if not wanted.any():
            continue
        own = numbers[starts[i]:starts[i + 1]]
        marked[own] = 1
        common = np.add.reduceat(marked[numbers[starts[i + 1]:]], starts[i + 1:-1] - starts[i + 1])
        marked[own] = 0
        for j in np.flatnonzero(wanted & (100 * common >= percent * (sizes[rest] + sizes[i] - common))) + i + 1:
            low, high = sorted((label[i], label[j]))
            label[label == high] = low
    return label


def verified(tiled: DataFrame, size: int, percent: int) -> DataFrame:
    """Links within each tile, confirmed on full shingle sets: ``b`` is connected with ``a``, the first text of its component there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in runs(batches, "tile"):
            keys = tile.column("text_key").to_numpy()
            sets = [s for batch in tile.select(["text"]).to_batches() for part in slices(batch, "text")
                    for s in shingle_sets(split_words(part.column("text"), WORD_BYTES), size)]
            first = tile_components(sets, tile.column("side").to_numpy(), percent)
            tied = first != np.arange(len(first))
            yield pa.RecordBatch.from_arrays([pa.array(keys[first[tied]]), pa.array(keys[tied])], names=["a", "b"])

    return tiled.repartition("tile").sortWithinPartitions("tile", F.col("text_key") != F.col("hub")).mapInArrow(run, "a long, b long")


def blocks_with_hub(met: DataFrame) -> DataFrame:
    """Each group cut into blocks of about ``TILE`` texts, with the group's hub in all of them."""
    sizes = met.groupBy("hub").agg(F.ceil(F.count("*") / TILE).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("text_key", F.lit(1)), F.col("blocks")).cast("int").alias("block")
    others = met.where("text_key <> hub").join(sizes, "hub").select("hub", "text_key", "blocks", block)
    hubs = sizes.select("hub", F.col("hub").alias("text_key"), "blocks", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    return others.union(hubs).withColumn("tile", F.xxhash64("hub", "block")).withColumn("side", F.lit(-1))


def left_over(dealt: DataFrame, links: DataFrame) -> DataFrame:
    """Tiles in which texts that their block did not connect with the hub meet all others of a group of several blocks.

    Two texts that are both connected with the hub need no comparison.  So a
    group of near copies is written once, and again only for the texts left over.
    """
    joined = links.select(F.col("a").alias("hub"), F.col("b").alias("text_key"), F.lit(False).alias("rest")).distinct()
    texts = dealt.where("blocks > 1 and text_key <> hub").select("hub", "text_key").join(joined, ["hub", "text_key"], "left").fillna(True, ["rest"])
    sizes = texts.groupBy("hub").agg(F.ceil(F.count_if("rest") / TILE).cast("int").alias("rest_blocks"),
                                     F.ceil(F.count_if(~F.col("rest")) / TILE).cast("int").alias("other_blocks")).where("rest_blocks > 0")
    place = F.xxhash64("text_key", F.lit(2))
    block = F.when(F.col("rest"), F.pmod(place, F.col("rest_blocks"))).otherwise(F.col("rest_blocks") + F.pmod(place, F.col("other_blocks"))).cast("int")
    partners = F.sequence(F.lit(0), F.when(F.col("rest"), F.col("rest_blocks") + F.col("other_blocks")).otherwise(F.col("rest_blocks")) - 1)
    met = texts.join(sizes, "hub").withColumn("block", block).withColumn("partner", F.explode(partners))
    low, high = F.least("block", "partner"), F.greatest("block", "partner")
    return met.select("hub", "text_key", F.xxhash64("hub", low, high, F.lit("rest")).alias("tile"),
                      F.when(low == high, -1).otherwise((F.col("block") == high).cast("int")).alias("side"))


def grouped(docs: DataFrame, shingle_words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The sketches of all rows; and ``text_key``, smallest ``doc_id`` and ``component`` of each distinct text with words."""
    rows = staged(sketches(docs, shingle_words))
    texts = rows.where("n_shingles > 0").groupBy("text_key").agg(F.min("doc_id").alias("doc_id"))
    keys = table_keys(staged(shared_groups(rows.join(texts.withColumnsRenamed({"doc_id": "first_id", "text_key": "first_key"}),
                                                     F.expr("text_key = first_key and doc_id <=> first_id")))))
    hubs = keys.groupBy("key").agg(F.min("text_key").alias("hub"), F.max("text_key").alias("last")).where("hub <> last").drop("last")
    met = keys.join(hubs, "key").select("hub", "text_key").distinct()
    whole = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    first = texts.withColumnRenamed("doc_id", "first_id")

    # all texts that share a table key are in the group of its hub
    dealt = staged(blocks_with_hub(met))
    # the texts to compare grow with the corpus, so they are merged by key at every size and never broadcast;
    # they are taken from the corpus once, as it is much larger than all groups together
    compared = staged(whole.join(dealt.join(first, "text_key").hint("merge"), ["text_key"]).where("doc_id <=> first_id")
                      .select("tile", "side", "hub", "text_key", "blocks", "text"))
    links = staged(verified(compared.drop("blocks"), shingle_words, percent))
    rest = staged(left_over(dealt, links))
    if not rest.isEmpty():
        known = compared.where("blocks > 1 and text_key <> hub").select("hub", "text_key", "text")
        links = links.union(staged(verified(known.join(rest, ["hub", "text_key"]), shingle_words, percent)))
    parts = staged(components(links))
    member = texts.join(parts, texts.text_key == parts.node, "left").select(
        "text_key", "doc_id", F.coalesce("component", "text_key").alias("component"))
    return rows, member


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and a hash of the text for every row of ``docs``.

    Documents are linked when their sets of ``shingle_words``-word shingles
    (ASCII capitals folded) have at least ``percent`` Jaccard similarity.  The
    component is the smallest ``doc_id`` reachable by links, and only that
    document is kept.  A null text or one without words is linked with nothing.
    Equal texts stand for one another, however many there are.  A row without
    an id takes part by its text; rows that repeat an id share its component.
    """
    rows, member = grouped(docs, shingle_words, percent)
    smallest = member.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = member.join(smallest, "component").select("text_key", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return rows.join(named, "text_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"), "text_key")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs`` from each component of ``near_duplicates``, and all rows without words.

    The row with the smallest ``doc_id`` stays, of those the one with the
    smallest hash of its text, and any one of rows that agree in both.  Rows
    without an id come last.
    """
    _, member = grouped(docs, shingle_words, percent)
    first = member.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first"))
    keys = first.select(F.col("first.text_key").alias("text_key"), F.xxhash64("first.doc_id", "first.text_key").alias("row_key"))
    worded = F.coalesce(F.col("text").rlike(r"[^\x09-\x0D\x20]"), F.lit(False))
    keyed = docs.where(worded).withColumn("text_key", F.xxhash64("text")).withColumn("row_key", F.xxhash64(F.col("doc_id").cast("long"), "text_key"))
    kept = keyed.join(keys, ["text_key", "row_key"]).dropDuplicates(["text_key", "row_key"])
    return kept.select(docs.columns).union(docs.where(~worded))
