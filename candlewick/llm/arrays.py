"""Array code shared by the text operators: one pass over the bytes of many texts at once.

The texts of an Arrow column lie in one buffer, so words, their hashes and
the hashes of word windows are computed for half a megabyte of text together
instead of text by text.  Memory follows the slice size, or the longest
single text where that is larger.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 19
_RANDOM = np.random.default_rng(20240601)
BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
STEP = np.uint64(0x9E3779B97F4A7C15)
# ASCII capitals folded to small letters, every other byte as it is
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32


class Words(NamedTuple):
    """Words of several texts: 64-bit hashes, byte ranges in the folded buffer, first word of each text."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES):
    """Cut a batch into runs of rows with at most ``max_bytes`` of text (a longer text comes alone)."""
    sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, start = np.cumsum(sizes), 0
    while start < len(sizes):
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + max_bytes, side="right")))
        yield batch.slice(start, end - start)
        start = end


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a row, and where each begins; a null text is empty."""
    array = pa.compute.fill_null(texts.cast(pa.large_binary()), b"")
    bounds = np.frombuffer(array.buffers()[1], np.int64)[array.offset:array.offset + len(array) + 1]
    if not len(array) or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(array) + 1, np.int64)
    data = np.frombuffer(array.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int, base: np.uint64 = STEP) -> np.ndarray:
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Words of each text: maximal runs of bytes marked in ``word_bytes``, after case folding."""
    raw, text_bounds = flatten(texts)
    data = FOLD[raw]
    n = len(data)
    inside = np.zeros(n + 1, bool)
    inside[:n] = word_bytes[data]
    first = inside[:n].copy()
    first[1:] &= ~inside[:n - 1]
    edges = text_bounds[:-1]
    edges = edges[edges < n]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    last = inside[:n] & ~inside[1:]
    edges = text_bounds[(text_bounds > 0)] - 1
    last[edges] = inside[edges]
    ends = np.flatnonzero(last) + 1
    bounds = np.searchsorted(starts, text_bounds)
    if not len(starts):
        return Words(data, np.zeros(0, np.uint64), starts, ends, bounds)
    codes = np.where(inside[:n], BYTE_CODES[data], np.uint64(0))
    offset = np.arange(starts[0], n) - np.repeat(starts, np.diff(np.append(starts, n)))
    codes = codes[starts[0]:]
    longest = int((ends - starts).max())
    codes *= powers(longest + 1)[np.minimum(offset, longest)]
    return Words(data, mix(np.add.reduceat(codes, starts - starts[0])), starts, ends, bounds)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Order-sensitive hash of each ``width`` consecutive values (entry i covers i .. i + width - 1)."""
    count = max(len(hashes) - width + 1, 0)
    out = np.zeros(count, np.uint64)
    for k in range(width):
        out = out * STEP + hashes[k:k + count]
    return mix(out + np.uint64(width))


def runs(batches, key: str):
    """Tables of consecutive rows with one value of ``key``, joined across batches; the input is sorted by it."""
    open_run: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        if open_run and open_run[-1].column(key)[-1].as_py() != values[0]:
            yield pa.Table.from_batches(open_run)
            open_run = []
        for start, end in zip(cuts[:-1], cuts[1:]):
            open_run.append(batch.slice(start, end - start))
            if end < len(values):
                yield pa.Table.from_batches(open_run)
                open_run = []
    if open_run:
        yield pa.Table.from_batches(open_run)


def tiles(members: DataFrame, group: str, item: str, most: int) -> DataFrame:
    """Deal the items of each group out so that any two of them meet in one tile of at most about 2 * ``most``.

    A group of up to ``most`` items is one tile.  A larger one is cut into
    blocks, and a tile is a pair of blocks: no task holds a whole large group.
    Adds ``tile`` (a number for the group and pair) and ``side`` (0 or 1; items
    of a pair of different blocks need comparing across sides only; -1 for
    items of one block, which are compared with each other).
    """
    sizes = members.groupBy(group).agg(F.ceil(F.count("*") / most).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64(item, F.lit(1)), F.col("blocks")).cast("int")
    pair = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least("block", other).alias("low"), F.greatest("block", other).alias("high"))))
    dealt = members.join(sizes, group).withColumn("block", block).withColumn("pair", pair)
    side = F.when(F.col("pair.low") == F.col("pair.high"), -1).otherwise((F.col("block") == F.col("pair.high")).cast("int"))
    return dealt.withColumn("side", side).withColumn("tile", F.xxhash64(group, "pair")).drop("blocks", "block", "pair")
