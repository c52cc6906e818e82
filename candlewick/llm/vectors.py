"""Near-duplicate vectors by binary codes of randomly rotated coordinates.

The signs of a vector's rotated coordinates are its code, stored with the factor
that makes inner products estimated from a code unbiased.  Slices of the code
key hash tables.  Only codes, factors and coordinates rounded to four bits go
through the tables; the estimates and their confidence bounds decide which
vectors have a pair left open, and those alone are fetched whole and computed exactly.
The number of tables follows from the number of vectors, so that buckets stay small
and a pair at the threshold is met with probability 0.99.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.arrays import runs, tiles
from candlewick.llm.components import components
from candlewick.llm.staging import staged

RECALL = 0.99
BUCKET, TILE = 32, 512
ROTATIONS = 4  # as many of a code's rotations serve the estimates, if it has them
DEVIATIONS = 4.0  # width of the confidence bound: one estimate in 30,000 misses it


def rotation(size: int, number: int) -> np.ndarray:
    """A random orthogonal matrix, the same for every task."""
    q, r = np.linalg.qr(np.random.default_rng([size, number]).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def matrix(rows: pa.ListArray) -> np.ndarray:
    """Vectors of one length as unit rows in double precision."""
    flat = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)  # squares of very large or small values stay finite
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def by_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each batch, those of one vector length at a time."""
    for batch in batches:
        for size in pa.compute.unique(batch.column("size")):
            yield batch.filter(pa.compute.equal(batch.column("size"), size))


def coded(vectors: DataFrame, tables: int, bits: int) -> DataFrame:
    """The code of each vector and the key it has in each table.

    ``code`` holds the packed signs, ``factor`` the inner product of the vector
    and its code, and ``levels`` the coordinates after the first rotation in
    steps of ``2 / 15`` of the largest one, ``scale``.  They are rounded up or down at
    random, so that their errors cancel out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns: dict[int, list[np.ndarray]] = {}
        weight = 1 << np.arange(bits, dtype=np.int64)
        for group in by_size(batches):
            size = group.column("size")[0].as_py()
            if size not in turns:
                turns = {size: [rotation(size, k) for k in range(-(-tables * bits // size))]}
            unit = matrix(group.column("embedding"))
            turned = np.concatenate([unit @ r for r in turns[size]], axis=1)
            signs = turned > 0
            keys = signs[:, :tables * bits].reshape(-1, tables, bits) @ weight
            keys += (np.arange(tables) << (bits + 1)) + (size << 40)
            used = size * min(len(turns[size]), ROTATIONS)
            factor = np.abs(turned[:, :used]).sum(axis=1) * math.sqrt(size) / used
            scale = np.abs(turned[:, :size]).max(axis=1)
            level = np.zeros((len(unit), size + size % 2), np.uint8)
            level[:, :size] = np.minimum((turned[:, :size] / scale[:, None] + 1) * 7.5 + np.random.default_rng(size).random((len(unit), size)), 15)
            yield pa.RecordBatch.from_arrays(
                [group.column("vec_key"), group.column("copies"), group.column("size"),
                 pa.array([x.tobytes() for x in np.packbits(signs, axis=1)], pa.binary()), pa.array(factor),
                 pa.array([x.tobytes() for x in level[:, ::2] << 4 | level[:, 1::2]], pa.binary()), pa.array(scale),
                 pa.array(list(keys), pa.list_(pa.int64()))],
                names=["vec_key", "copies", "size", "code", "factor", "levels", "scale", "keys"])

    return vectors.select("vec_key", "copies", "size", "embedding").mapInArrow(
        run, "vec_key long, copies long, size int, code binary, factor double, levels binary, scale double, keys array<long>")


def packed(column: pa.ChunkedArray) -> np.ndarray:
    """Byte strings of one length as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def first_met(tile: pa.Table, pairs: np.ndarray, tables: int, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of the marked pairs that a tile is to compare, and that meet in no earlier table."""
    side = tile.column("side").to_numpy()
    pairs = np.triu(pairs, 1)
    if side[0] >= 0:
        pairs &= side[:, None] != side[None, :]
    left, right = np.nonzero(pairs)
    signs = np.unpackbits(packed(tile.column("code")), axis=1)[:, :tables * bits]
    earlier = (signs.reshape(-1, tables, bits) @ (1 << np.arange(bits, dtype=np.int64)))[:, :tile.column("table")[0].as_py()]
    for start in range(0, len(left), 1 << 15):
        i, j = left[start:start + (1 << 15)], right[start:start + (1 << 15)]
        new = ~(earlier[i] == earlier[j]).any(axis=1)
        yield i[new], j[new]


def estimated(tile: pa.Table, turn: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs may reach ``threshold`` by the estimates from either one's code.

    ``turn`` takes coordinates after the first rotation to those after each one that is used.
    An estimate misses by the part of a vector that is at right angles to the
    other, which is small for a pair at the threshold, and by the rounding.
    """
    size, used = turn.shape
    level, scale, factor = packed(tile.column("levels")), tile.column("scale").to_numpy(), tile.column("factor").to_numpy()
    level = np.stack([level >> 4, level & 15], axis=2).reshape(len(level), -1)[:, :size]
    signs = np.unpackbits(packed(tile.column("code")), axis=1)[:, :used] * np.float32(2) - 1
    estimate = ((level / 7.5 - 1) * scale[:, None]).astype(np.float32) @ turn @ signs.T * (math.sqrt(size) / used) / factor
    spread = (1 - threshold**2) * np.maximum(1 - factor**2, 0) * size / max(size - 1, 1) / used + (scale[:, None] / 15) ** 2
    may = estimate + DEVIATIONS * np.sqrt(spread) / factor >= threshold
    return may & may.T


def left_open(tiled: DataFrame, tables: int, bits: int, threshold: float) -> DataFrame:
    """The members of each tile that have a pair there which the estimates leave open."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns: dict[int, np.ndarray] = {}
        for tile in runs(batches, "tile"):
            if tile.num_rows < 2:
                continue
            size = tile.column("size")[0].as_py()
            if size not in turns:
                count = min(-(-tables * bits // size), ROTATIONS)
                turns = {size: np.concatenate([rotation(size, 0).T @ rotation(size, k) for k in range(count)], axis=1).astype(np.float32)}
            wanted = np.zeros(tile.num_rows, bool)
            for i, j in first_met(tile, estimated(tile, turns[size], threshold), tables, bits):
                wanted[i] = wanted[j] = True
            yield from tile.select(["tile", "side", "table", "vec_key"]).filter(pa.array(wanted)).to_batches()

    return tiled.repartition("tile").sortWithinPartitions("tile").mapInArrow(run, "tile long, side int, table int, vec_key long")


def compared(tiled: DataFrame, tables: int, bits: int, threshold: float) -> DataFrame:
    """For each vector of a tile with links: how many rows they lead to, and the smallest key it is connected with."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in runs(batches, "tile"):
            unit, keys, copies = matrix(tile.column("embedding").combine_chunks()), tile.column("vec_key").to_numpy(), tile.column("copies").to_numpy()
            met = list(first_met(tile, unit @ unit.T >= threshold, tables, bits))
            if not met:
                continue
            i, j = (np.concatenate(x) for x in zip(*met))
            n = np.bincount(i, copies[j], len(keys)) + np.bincount(j, copies[i], len(keys))
            low, before = keys.copy(), None
            while before is None or (low != before).any():
                before = low.copy()
                np.minimum.at(low, i, before[j])
                np.minimum.at(low, j, before[i])
            used = n > 0
            yield pa.RecordBatch.from_arrays([pa.array(keys[used]), pa.array(n[used].astype(np.int64)), pa.array(low[used])],
                                             names=["vec_key", "n", "low"])

    return tiled.repartition("tile").sortWithinPartitions("tile").mapInArrow(run, "vec_key long, n long, low long")


def near_duplicates(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors``.

    Rows are linked when the cosine of their ``embedding`` is at least
    ``threshold``.  Vectors that are null, empty, zero, or hold null or
    non-finite values link with nothing, nor do vectors of different length.
    Equal vectors are compared once and count with all their rows.  Components
    carry their smallest ``vec_id``; a row without an id takes part but names none.
    """
    value = F.col("embedding")
    fit = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    keyed = vectors.select("vec_id", "embedding", F.when(fit, F.xxhash64("embedding")).alias("vec_key"))
    rows = staged(keyed.select("vec_id", "vec_key"))
    distinct = staged(keyed.where("vec_key is not null").groupBy("vec_key").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("vec_id"), F.first("embedding").alias("embedding"))
        .withColumn("size", F.size("embedding")))
    n = distinct.count()
    bits = max(4, round(math.log2(max(n, 1) / BUCKET)))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    tables = math.ceil(math.log(1 - RECALL) / math.log(1 - agree))
    codes = staged(coded(distinct, tables, bits))
    buckets = codes.select("vec_key", F.posexplode("keys").alias("table", "key"))
    tiled = tiles(buckets, "key", "vec_key", TILE).join(codes.drop("keys"), "vec_key")
    unsure = staged(left_open(tiled, tables, bits, threshold))
    whole = codes.select("vec_key", "copies", "code").join(distinct.select("vec_key", "embedding"), "vec_key")
    found = staged(compared(unsure.join(whole, "vec_key"), tables, bits, threshold))
    parts = components(found.selectExpr("vec_key as a", "low as b"))
    counts = found.groupBy("vec_key").agg(F.sum("n").alias("n"))
    member = distinct.select("vec_key", "vec_id", "copies").join(counts, "vec_key", "left").join(
        parts.withColumnRenamed("node", "vec_key"), "vec_key", "left").withColumn("component", F.coalesce("component", "vec_key"))
    lowest = member.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    named = member.join(lowest, "component").select(
        "vec_key", "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.when(F.col("vec_key").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return rows.join(named, "vec_key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, component.isNull()).alias("kept"))
