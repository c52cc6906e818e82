"""Substring deduplication with content-defined chunks.

A gear rolling hash over the last sixteen bytes decides where a text is cut, so
a repeated passage is cut alike wherever it stands and whatever was inserted
before it.  A chunk that an earlier document (by ``doc_id``), or an earlier
place of the same one, holds already is a repeat; long enough runs of repeats are
taken out of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.llm.arrays import BYTE_CODES, flatten, mix, powers, slices

GEAR = (BYTE_CODES >> np.uint64(40)).astype(np.uint16)
CUT_BITS = 5  # a cut after one byte in 32 on average


def cut_points(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where chunks begin: after each byte whose gear hash has its top bits clear, and at every text.

    The hash ``h = 2 * h + gear[byte]`` of 16 bits forgets a byte after sixteen
    steps; sums over 1, 2, 4, 8 and 16 bytes give it for all places at once.
    A place near its text's start would see the text before it, so bytes are
    hashed from the text's own start there.  A cut inside a character moves to the next one.
    """
    n = len(data)
    h = GEAR[data]
    age = np.arange(n, dtype=np.int64) - np.repeat(bounds[:-1], np.diff(bounds))
    for width in (1, 2, 4, 8):
        older = np.zeros(n, np.uint16)
        older[width:] = h[:-width] << np.uint16(width)
        older[age < width] = 0
        h = h + older
    cut = np.zeros(n, bool)
    cut[1:] = h[:-1] < 1 << (16 - CUT_BITS)
    cut[bounds[:-1][bounds[:-1] < n]] = True
    inside = np.append(data & 0xC0 == 0x80, False)  # second to fourth bytes of UTF-8 characters
    starts = np.flatnonzero(cut)
    for _ in range(3):
        starts = starts + inside[starts]
    return np.unique(starts[starts < n])


def chunk_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte offset and digest of every chunk of all texts in a row, and the first chunk of each text."""
    data, bounds = flatten(texts)
    starts = cut_points(data, bounds)
    if not len(starts):
        return starts, np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    lengths = np.diff(np.append(starts, len(data)))
    codes = BYTE_CODES[data] * powers(int(lengths.max()))[np.arange(len(data)) - np.repeat(starts, lengths)]
    return starts, mix(np.add.reduceat(codes, starts) + lengths.astype(np.uint64)), np.searchsorted(starts, bounds)


def document_chunks(docs: DataFrame) -> DataFrame:
    """``digest`` and ``doc_id`` of each distinct chunk of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                _, digests, first = chunk_hashes(part.column("text"))
                own = [np.unique(digests[a:b]) for a, b in zip(first[:-1], first[1:])]
                rows = np.repeat(np.arange(len(own)), [len(x) for x in own])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(own).view(np.int64)), part.column("doc_id").take(pa.array(rows))], names=["digest", "doc_id"])

    return docs.select("doc_id", "text").mapInArrow(run, "digest long, doc_id long")


def remove_repeats(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``, and the columns ``n_bytes`` and ``n_removed``.

    The document with the smallest ``doc_id`` keeps a passage, at its first
    place.  Within a text only runs of repeated chunks of at least ``min_bytes``
    go, so short common phrases stay.  All rows and other columns stay; a null text
    stays null, and a text that repeats as a whole becomes empty, however short.  Rows that share an
    id, and likewise all rows without one, count as parts of one document:
    what repeats between them stays.
    """
    docs = docs.drop("n_bytes", "n_removed", "repeats")
    chunks = document_chunks(docs.select(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_id"), "text"))
    shared = chunks.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    repeats = (chunks.join(shared.select("digest", "first"), "digest").where("doc_id > first")
               .groupBy(F.col("doc_id").alias("repeat_id")).agg(F.collect_list("digest").alias("repeats")))
    schema = T.StructType([*docs.schema.fields, T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                starts, digests, first = chunk_hashes(part.column("text"))
                texts, sizes, removed = [], [], []
                for row, (text, known) in enumerate(zip(part.column("text"), part.column("repeats"))):
                    raw = text.as_py().encode() if text.is_valid else b""
                    own = slice(first[row], first[row + 1])
                    keep = kept_ranges(starts[own] - starts[first[row]] if raw else starts[:0], digests[own], len(raw),
                                       known.values.to_numpy().view(np.uint64) if known.is_valid else digests[:0], min_bytes)
                    left = b"".join(raw[a:b] for a, b in keep)
                    texts.append(left.decode() if text.is_valid else None)
                    sizes.append(len(raw))
                    removed.append(len(raw) - len(left))
                columns = [pa.array(texts, pa.string()) if c == "text" else part.column(c) for c in schema.names[:-2]]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())], names=schema.names)

    return docs.join(repeats, F.coalesce("doc_id", F.lit(2**63 - 1)) == F.col("repeat_id"), "left").drop("repeat_id").mapInArrow(run, schema)


def kept_ranges(starts: np.ndarray, digests: np.ndarray, size: int, known: np.ndarray, min_bytes: int) -> list[tuple[int, int]]:
    """Byte ranges of a text that stay: all but long runs of chunks in ``known`` or met earlier in the text.

    Nothing stays when one run covers the whole text.
    """
    repeat = np.ones(len(digests), bool)
    repeat[np.unique(digests, return_index=True)[1]] = False
    if len(known):
        repeat |= np.isin(digests, known)
    if repeat.all():
        return []
    edge = np.flatnonzero(np.diff(np.concatenate([[0], repeat, [0]])))
    ends = np.append(starts, size)
    keep, at = [], 0
    for a, b in zip(ends[edge[::2]].tolist(), ends[edge[1::2]].tolist()):
        if b - a >= min_bytes:
            keep.append((at, a))
            at = b
    return [*keep, (at, size)]
