"""Nearest neighbours along several shifted Hilbert curves.

Each curve projects the vectors on a few random directions, shifts them by a random
step and orders the grid cells along a Hilbert curve.  Vectors close in space are mostly
close on at least one curve, so a query is compared with the rows in a window around its
place on every curve, in double precision.  How wide the windows must be depends on the
vectors: the places of the true neighbours of a bounded sample of queries, found by one
pass over all rows, tell it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.arrays import runs
from candlewick.llm.ordering import numbered
from candlewick.llm.staging import staged
from candlewick.llm.vectors import rotation

AXES, KEY_BITS = 8, 56
SCALE_SAMPLE, QUERY_SAMPLE = 2048, 200  # rows that set the grid's extent, and queries that set the windows' width
BLOCK = 8192  # places on a curve compared by one step of a task
NARROWEST = 1024


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of grid coordinates, each below ``2**bits``."""
    x = cells.T.astype(np.uint64)
    for bit in range(bits - 1, 0, -1):
        low = np.uint64((1 << bit) - 1)
        for axis in x:
            upper = (axis >> np.uint64(bit) & np.uint64(1)).astype(bool)
            swap = np.where(upper, np.uint64(0), (x[0] ^ axis) & low)
            x[0] ^= np.where(upper, low, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turned = np.zeros(len(cells), np.uint64)
    for bit in range(1, bits):
        turned ^= np.where(x[-1] >> np.uint64(bit) & np.uint64(1), np.uint64((1 << bit) - 1), np.uint64(0))
    x ^= turned
    key = np.zeros(len(cells), np.uint64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << np.uint64(1) | (axis >> np.uint64(bit) & np.uint64(1))
    return key.astype(np.int64)


def by_size(rows: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each vector length: the length, which rows have it, and their vectors in double precision."""
    sizes = rows.column("size").to_numpy()
    for size in np.unique(sizes).tolist():
        at = np.flatnonzero(sizes == size)
        flat = rows.column("embedding").take(pa.array(at)).combine_chunks().flatten()
        yield size, at, flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(at), size)


def curve_keys(rows: DataFrame, curves: int, extent: dict[int, float]) -> DataFrame:
    """``row``, ``vec_id``, ``size``, ``same`` (a hash of the vector) and ``keys``, the place on each curve."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            keys = np.zeros((batch.num_rows, curves), np.int64)
            for size, at, vectors in by_size(pa.Table.from_batches([batch])):
                axes = min(AXES, size)
                bits = min(KEY_BITS // axes, 30)
                if size not in turns:
                    turns = {size: [rotation(size, k)[:, :axes] for k in range(curves)]}
                for k, turn in enumerate(turns[size]):
                    shift = np.random.default_rng([k, size]).random(axes)
                    inside = np.clip((vectors @ turn) / extent.get(size, 1.0), -1, 1) / 2 + 0.5
                    keys[at, k] = hilbert_keys(np.minimum((inside + shift) * 2 ** (bits - 1), 2**bits - 1), bits)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("row", "vec_id", "size", "same")), pa.array(list(keys), pa.list_(pa.int64()))],
                names=["row", "vec_id", "size", "same", "keys"])

    return rows.select("row", "vec_id", "size", F.xxhash64("embedding").alias("same"), "embedding").mapInArrow(
        run, "row long, vec_id long, size int, same long, keys array<long>")


def nearest(queries: pa.Table, rows: pa.Table, k: int, reach: int | None = None) -> pa.RecordBatch:
    """The ``k`` nearest of ``rows`` for each query, itself excluded, at most ``reach`` places away where that is given."""
    found = []
    others = {size: (at, vectors) for size, at, vectors in by_size(rows)}
    ask_row, row, vec_id = (t.column(c).to_numpy() for t, c in ((queries, "row"), (rows, "row"), (rows, "vec_id")))
    for size, ask, left in by_size(queries):
        if size not in others:
            continue
        at, right = others[size]
        norms = (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1)[None, :]
        squares = norms - 2 * left @ right.T
        barred = ask_row[ask][:, None] == row[at][None, :]
        if reach is not None:
            places = [t.column("position").to_numpy()[x] for t, x in ((queries, ask), (rows, at))]
            barred |= np.abs(places[0][:, None] - places[1][None, :]) > reach
        squares[barred] = np.inf
        last = np.partition(squares, min(k, len(at)) - 1, axis=1)[:, min(k, len(at)) - 1]
        # rounding may swap near ties here, so all within its reach are measured exactly
        i, j = np.nonzero((squares <= last[:, None] + 1e-12 * norms) & ~barred)
        exact = np.sqrt(np.concatenate([((left[i[s:s + 65536]] - right[j[s:s + 65536]])**2).sum(axis=1) for s in range(0, max(len(i), 1), 65536)]))
        order = np.lexsort((row[at[j]], vec_id[at[j]], exact, i))
        i, j, exact = i[order], j[order], exact[order]
        top = np.arange(len(i)) - np.searchsorted(i, i) < k
        found.append((ask[i[top]], at[j[top]], exact[top]))
    ask, at, exact = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    return pa.RecordBatch.from_arrays(
        [pa.array(ask_row[ask]), queries.column("vec_id").combine_chunks().take(pa.array(ask)), pa.array(row[at]), pa.array(vec_id[at]), pa.array(exact)],
        names=["ask_row", "query_id", "row", "vec_id", "score"])


FOUND = "ask_row long, query_id long, row long, vec_id long, score double"


def best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest found for each query, with their ``rank``."""
    order = Window.partitionBy("ask_row").orderBy("score", "vec_id", "row")
    return found.dropDuplicates(["ask_row", "row"]).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def window_reach(rows: DataFrame, placed: DataFrame, k: int, recall: float) -> int:
    """Places on a curve within which the wanted share of true neighbours lies, by a sample of the queries."""
    sample = rows.where("asks").orderBy(F.xxhash64("row")).limit(QUERY_SAMPLE).select("row", "vec_id", "size", "embedding").toArrow()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, out = None, None
        for batch in batches:
            now = pa.Table.from_batches([batch])
            kept = now if kept is None else pa.concat_tables([kept, now])
            out = nearest(sample, kept, k)
            kept = kept.filter(pc.is_in(kept.column("row"), out.column("row")))
        if out is not None:
            yield out

    pairs = best(rows.select("row", "vec_id", "size", "embedding").mapInArrow(run, FOUND), k).select("ask_row", "row").toArrow()
    ask, row = (pairs.column(c).to_numpy() for c in ("ask_row", "row"))
    if not len(row):
        return NARROWEST
    wanted = placed.sparkSession.createDataFrame([(x,) for x in np.unique(np.concatenate([ask, row])).tolist()], "row long")
    places: dict[int, dict[int, int]] = {}
    for found in placed.join(F.broadcast(wanted), "row").select("row", "curve", "position").distinct().collect():
        places.setdefault(found.row, {}).setdefault(found.curve, found.position)
    gaps = [min(abs(places[a][c] - places[b][c]) for c in places[a]) for a, b in zip(ask.tolist(), row.tolist()) if a in places and b in places]
    return max(NARROWEST, int(np.quantile(gaps, recall, method="higher")) + 1) if gaps else NARROWEST


def neighbours(vectors: DataFrame, asks: Column, k: int = 10, recall: float = 0.95, curves: int = 4) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` rows nearest to each row that ``asks`` selects.

    ``score`` is the Euclidean distance of the original ``embedding`` vectors;
    equal ones go by the smaller ``vec_id``.  About the share ``recall`` of the true
    neighbours is found.  A row is no neighbour of itself, but other rows with its
    id are.  Rows without an id, and vectors that are null, empty, zero or hold
    null or non-finite values, take no part; vectors of different length are not
    compared.  A query with fewer than ``k`` others gets all of them.

    Of equal vectors only the ``k + 1`` smallest ids can be among the nearest, so
    only those are placed on the curves, however many copies there are.
    """
    value = F.col("embedding")
    fit = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = staged(vectors.where(fit & F.col("vec_id").isNotNull()).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), F.coalesce(asks, F.lit(False)).alias("asks"),
        F.size("embedding").alias("size"), "embedding"))
    sample = rows.orderBy(F.xxhash64("row")).limit(SCALE_SAMPLE).select("size", "embedding").toArrow()
    extent = {size: float(np.quantile(np.abs(x @ rotation(size, 0)), 0.999)) or 1.0 for size, _, x in by_size(sample)} if sample.num_rows else {}
    keyed = staged(curve_keys(rows, curves, extent))
    copy = F.row_number().over(Window.partitionBy("size", "same").orderBy("vec_id", "row"))
    held = keyed.withColumn("copy", copy).where(F.col("copy") <= k + 1).select("row", "vec_id", "size", "keys", F.lit(False).alias("asking"))
    asking = keyed.join(rows.where("asks").select("row"), "row", "left_semi").select("row", "vec_id", "size", "keys", F.lit(True).alias("asking"))
    placed = numbered(held.union(asking).select("row", "vec_id", "size", "asking", F.posexplode("keys").alias("curve", "key")),
                      "curve", "size", "key", "vec_id", "row", "asking")
    reach = window_reach(rows, placed, k, recall)

    length = placed.where("curve = 0").count()  # every curve has as many places
    windows = F.expr(f"sequence(greatest(position - {reach}L, curve * {length}L) div {BLOCK}, "
                     f"least(position + {reach}L, (curve + 1) * {length}L - 1) div {BLOCK})")
    own = F.expr(f"position div {BLOCK}")
    full = placed.join(rows.select("row", "embedding"), "row")
    dealt = full.where("not asking").withColumn("block", own).withColumn("turn", F.lit(0).cast("long")).union(
        full.where("asking").withColumn("block", F.explode(windows)).withColumn("turn", own + 1))
    dealt = dealt.withColumn("cell", F.col("block") * 2**31 + F.col("turn")).withColumn(
        "position", F.col("position") + F.col("curve") * (reach + 1))  # curves lie apart, so no window leads to the next one

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = -1, None
        for group in runs(batches, "cell"):
            here, turn = divmod(group.column("cell")[0].as_py(), 2**31)
            if turn == 0:
                block, held = here, group
            elif here == block:
                yield nearest(group, held, k, reach)

    found = dealt.select("row", "vec_id", "size", "embedding", "position", "block", "cell").repartition("block").sortWithinPartitions("cell").mapInArrow(run, FOUND)
    return best(found, k).select("query_id", "rank", "vec_id", "score")
