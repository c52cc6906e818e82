"""Removal of every long byte string that occurs more than once, by a depth-limited radix sort.

The suffixes of all texts are ordered only through their first ``length``
bytes, in passes from coarse to fine; groups that are equal after the last pass
are exactly the repeated windows.  No pass writes a row for every suffix:

1. Neighbouring windows elect the same half-length piece (the one of smallest
   hash in them) and go through the first pass as one run.  Pieces met once end there.
2. Runs of a repeated piece that differ around it are cut into blocks of up to
   64 windows, ordered by the bytes that all of them share.
3. Only blocks that still differ are ordered on their bytes, equal blocks only
   once: by parts of eight windows, then, where parts differ too, window by window.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.arrays import BYTE_CODES, STEP, flatten, mix, powers, slices
from candlewick.llm.staging import staged

BLOCK = 64
FILTER_BITS = 26  # a filter of repeated pieces has 2^26 places of one bit, whatever the input


class Runs(NamedTuple):
    """Windows (by their first byte) that elected one piece: first, last, the piece's place and hash."""

    first: np.ndarray
    last: np.ndarray
    piece: np.ndarray
    hash: np.ndarray


class Hashes:
    """Hash of any byte range of a buffer, from sums over its beginning."""

    def __init__(self, data: np.ndarray):
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_CODES[data] * powers(len(data)), dtype=np.uint64)])
        self.back = powers(len(data) + 1, np.uint64(pow(int(STEP), -1, 2**64)))

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))


def elect(bounds: np.ndarray, hashes: Hashes, length: int) -> Runs:
    """Runs of consecutive windows of each text, by the piece that has the smallest hash in the window."""
    half = length // 2
    n, span = len(hashes.sums) - 1, length - half + 1  # pieces in a window
    begin = np.arange(max(n - half + 1, 0))
    valid = np.zeros(n + 1, bool)
    for a, b in zip(bounds[:-1], bounds[1:]):
        valid[a:max(b - length + 1, a)] = True
    window = np.flatnonzero(valid)
    if not len(window):
        return Runs(window, window, window, np.zeros(0, np.uint64))
    value = hashes(begin, begin + half)
    bits = np.uint64(max(24, n.bit_length()))
    key = (value >> bits << bits) | begin.astype(np.uint64)  # of equal pieces the leftmost
    padded = np.full(-(-len(key) // span) * span, np.uint64(2**64 - 1))
    padded[:len(key)] = key
    rows = padded.reshape(-1, span)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[window], ahead[window + span - 1])
    piece = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (piece[1:] != piece[:-1]) | (window[1:] != window[:-1] + 1)]))
    last = np.append(new[1:], len(window)) - 1
    return Runs(window[new], window[last], piece[new], value[piece[new]])


def marked(places: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which ``values`` a filter lets through; it holds one bit for each place, 64 to a number."""
    place = values >> np.uint64(64 - FILTER_BITS)
    return (places[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def repeated(pieces: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Filters of the values of ``core`` met more than once: with equal ``whole`` everywhere, and with differing ones.

    The bits are put together by the executors, so the driver gets a filter of
    fixed size; a value let through by mistake is found to be single in a later pass.
    """
    met = pieces.groupBy("core").agg(F.count("*").alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high")).where("n > 1")
    bits = met.select(F.shiftrightunsigned("core", 70 - FILTER_BITS).cast("int").alias("number"), (F.col("low") == F.col("high")).alias("alike"),
                      F.expr(f"shiftleft(1L, cast(shiftrightunsigned(core, {64 - FILTER_BITS}) & 63 as int))").alias("bit"))
    found = bits.groupBy("number").agg(*(F.bit_or(F.when(which, F.col("bit")).otherwise(0)).alias(name)
                                         for name, which in (("same", F.col("alike")), ("differing", ~F.col("alike"))))).toArrow()
    same, differing = np.zeros(1 << FILTER_BITS - 6, np.uint64), np.zeros(1 << FILTER_BITS - 6, np.uint64)
    same[found["number"].to_numpy()] = found["same"].to_numpy().view(np.uint64)
    differing[found["number"].to_numpy()] = found["differing"].to_numpy().view(np.uint64)
    return same, differing


def elected_runs(docs: DataFrame, length: int) -> DataFrame:
    """Hash of the elected piece (``core``) and of all bytes (``whole``) of each run of windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, bounds = flatten(part.column("text"))
                hashes = Hashes(data)
                runs = elect(bounds, hashes, length)
                yield pa.RecordBatch.from_arrays([pa.array(runs.hash.view(np.int64)), pa.array(hashes(runs.first, runs.last + length).view(np.int64))],
                                                 names=["core", "whole"])

    return docs.select("text").mapInArrow(run, "core long, whole long")


def blocks(docs: DataFrame, length: int, runs_met: tuple[np.ndarray, np.ndarray],
           blocks_met: tuple[np.ndarray, np.ndarray] | None = None) -> DataFrame:
    """Rows to order next: whole runs of the first filter, blocks of windows of the second.

    With the filters ``blocks_met`` only rows that they let through are given.
    ``core`` hashes the bytes that all windows of the row share, ``whole`` all its
    bytes; ``left`` and ``right`` are those around a core met with differing ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast((runs_met, blocks_met))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (same, differing), met = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                data, bounds = flatten(part.column("text"))
                hashes = Hashes(data)
                runs = elect(bounds, hashes, length)
                cut = marked(differing, runs.hash)
                whole = marked(same, runs.hash) & ~cut
                # blocks are counted from the piece, so that copies are cut alike
                low, high = (runs.piece[cut] - runs.last[cut]) // BLOCK, (runs.piece[cut] - runs.first[cut]) // BLOCK
                times = high - low + 1
                owner = np.repeat(np.arange(len(times)), times)
                number = np.arange(len(owner)) - np.repeat(np.cumsum(times) - times, times) + low[owner]
                core = runs.piece[cut][owner] - BLOCK * number
                first = np.maximum(runs.first[cut][owner], core - BLOCK + 1)
                last = np.minimum(runs.last[cut][owner], core)
                core_end = core + length - BLOCK + 1
                firsts, lasts = np.concatenate([first, runs.first[whole]]), np.concatenate([last, runs.last[whole]])
                cores = np.concatenate([hashes(core, core_end), runs.hash[whole]])
                # among equal blocks the same windows are present
                wholes = hashes(firsts, lasts + length) + np.concatenate([core - first, np.zeros(int(whole.sum()), np.int64)]).astype(np.uint64) * STEP
                left = right = np.full(len(cores), None)
                if met:
                    unlike = marked(met[1], cores)
                    kept = np.flatnonzero(marked(met[0], cores) | unlike)
                    around = (unlike & (np.arange(len(cores)) < len(core)))[kept].tolist()
                    raw, core, core_end = data.tobytes(), np.append(core, 0), np.append(core_end, 0)
                    inner = np.minimum(kept, len(core) - 1)
                    firsts, lasts, cores, wholes = firsts[kept], lasts[kept], cores[kept], wholes[kept]
                    left = [raw[a:b] if w else None for w, a, b in zip(around, firsts.tolist(), core[inner].tolist())]
                    right = [raw[a:b + length] if w else None for w, a, b in zip(around, core_end[inner].tolist(), lasts.tolist())]
                row = np.searchsorted(bounds, firsts, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [part.column("text_key").take(pa.array(row)), pa.array(firsts - bounds[row]), pa.array(lasts - bounds[row]),
                     pa.array(cores.view(np.int64)), pa.array(wholes.view(np.int64)), pa.array(left, pa.binary()), pa.array(right, pa.binary())],
                    names=["text_key", "first", "last", "core", "whole", "left", "right"])

    return docs.select("text", F.xxhash64("text").alias("text_key")).mapInArrow(
        run, "text_key long, first long, last long, core long, whole long, left binary, right binary")


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """``text_key``, ``first`` and ``last`` of runs of windows that occur more than once in all texts."""
    runs_met = repeated(elected_runs(docs, length))
    rows = staged(blocks(docs, length, runs_met, repeated(blocks(docs, length, runs_met).select("core", "whole"))))
    cores = rows.groupBy("core").agg(F.count("*").alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high")).where("n > 1")
    # one pass tells the repeated rows from the single ones; all later steps read only the repeated ones
    met = staged(rows.join(cores.selectExpr("core", "low = high as alike"), "core"))
    alike = met.where("alike").select("text_key", "first", "last")
    differing = met.where("not alike")
    kinds = differing.groupBy("core", "whole").agg(F.count("*").alias("n"), F.max("left").alias("left"), F.max("right").alias("right"))
    # windows of one block overlap, so the first and last repeated ones bound what they cover
    covered = repeated_places(kinds).groupBy("core", "whole").agg(F.min("at").alias("low"), F.max("until").alias("high"))
    return alike.union(differing.join(covered, ["core", "whole"]).select(
        "text_key", (F.col("first") + F.col("low")).alias("first"), (F.col("first") + F.col("high")).alias("last"))).distinct()


def parts(kinds: DataFrame, width: int) -> DataFrame:
    """Each row's windows in parts of up to ``width``, with the bytes around those that a whole part shares.

    Windows are numbered by their first byte from the start of the shared bytes
    (``shared``) down: a row of ``wide`` windows has numbers from 1 - wide to 0,
    and ``left`` and ``right`` hold what those present need beyond the shared bytes.
    """
    bounds = {"first": "-length(left)", "last": "length(right) - wide + 1"}
    ranges = {"low": f"greatest(part * {width}, 1 - wide)", "high": f"least(part * {width} + {width - 1}, 0)"}
    rows = kinds.withColumns({c: F.expr(e).cast("int") for c, e in bounds.items()}).withColumn(
        "part", F.expr(f"explode(sequence(cast(floor(first / {width}) as int), cast(floor(last / {width}) as int)))"))
    rows = rows.withColumns({c: F.expr(e) for c, e in ranges.items()}).withColumns(
        {"start": F.greatest("low", "first"), "end": F.least("high", "last")})
    return rows.selectExpr(
        "core", "whole", "n", "at + start - first as at", "at + end - first as until",
        "xxhash64(shared, substring(left, high - first + 1), substring(right, 1, low + wide - 1), part) as shared",
        "substring(left, start - first + 1, high - start) as left", "substring(right, low + wide, end - low) as right",
        "high - low + 1 as wide")


def repeated_places(kinds: DataFrame) -> DataFrame:
    """Ranges ``at`` to ``until`` of repeated windows in differing blocks, in two passes.

    Parts of eight windows whose shared bytes are met once end in the first
    pass, and those equal wherever they are met are repeated as a whole; only
    the others are ordered window by window.
    """
    left, found = kinds.selectExpr("core", "whole", "n", "left", "right", "core as shared", f"{BLOCK} as wide", "0 as at"), []
    for width in (8, 1):
        rows = staged(parts(left, width))
        around = F.xxhash64("left", "right", F.length("left"))
        met = rows.groupBy("shared").agg(F.sum("n").alias("times"), F.min(around).alias("least"), F.max(around).alias("most")).where("times > 1")
        rows = rows.join(met.selectExpr("shared", "least = most as alike"), "shared")
        found.append(rows.where("alike").select("core", "whole", "at", "until"))
        left = rows.where("not alike").drop("alike", "until")
    return found[0].union(found[1])


def remove_repeated(docs: DataFrame, length: int = 400) -> DataFrame:
    """``docs`` with ``kept``, the bytes of ``text`` outside all repeated strings, and ``removed``, the ranges cut out.

    A byte goes if it lies in a string of ``length`` bytes that also starts
    anywhere else, in another row or the same one; repeated rows are copies of
    one another.  A null text is empty.  ``text`` is left out of the result;
    rows and other columns stay.
    """
    if length < 2 * BLOCK:
        raise ValueError(f"strings of at least {2 * BLOCK} bytes can be looked for")
    docs = docs.drop("kept", "removed", "text_key", "windows")
    spans = repeated_windows(docs, length).groupBy(F.col("text_key").alias("span_key")).agg(
        F.collect_list(F.struct("first", "last")).alias("windows"))
    others = [c for c in docs.columns if c != "text"]
    schema = docs.select(*others, F.lit(b"").alias("kept"), F.expr("array(struct(0L as start, 0L as end)) as removed")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                kept, removed = [], []
                for text, windows in zip(part.column("text"), part.column("windows")):
                    raw = text.as_py().encode() if text.is_valid else b""
                    cuts: list[dict] = []
                    if windows.is_valid:
                        first, last = (f.to_numpy() for f in windows.values.flatten())
                        order = np.argsort(first)
                        start, end = first[order], np.maximum.accumulate(last[order] + length)
                        new = np.flatnonzero(np.concatenate([[True], start[1:] > end[:-1]]))
                        cuts = [{"start": int(a), "end": int(b)} for a, b in zip(start[new], end[np.append(new[1:], len(end)) - 1])]
                    edges = [0, *(x for c in cuts for x in (c["start"], c["end"])), len(raw)]
                    kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
                    removed.append(cuts)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in others), pa.array(kept, pa.binary()),
                     pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], names=schema.names)

    return docs.join(spans, F.xxhash64("text") == F.col("span_key"), "left").drop("span_key").mapInArrow(run, schema)


def report(docs: DataFrame, length: int = 400) -> DataFrame:
    """Bytes, removed bytes and spans of each document, and the digest of what is left."""
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return remove_repeated(docs.select("doc_id", "text"), length).select(
        "doc_id", (F.length("kept") + gone).alias("n_bytes"), gone.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
