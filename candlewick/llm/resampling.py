"""Draw documents that resemble a target corpus, by importance weights over hashed word features.

Words and pairs of words are hashed to buckets.  A bucket's gain is the logarithm of
how much more common it is in the target corpus than in the documents, as a whole
number, and a document's weight is the mean gain of its features.  Weights come from
bit planes: plane k of a document has one bit for each bucket, bit k of its count, and
the gains are split likewise, by sign.  The set bits that two planes share, times the
power of two of both, add up to the exact sum of count times gain.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.arrays import slices, split_words
from candlewick.llm.decontaminate import WORD_BYTES
from candlewick.llm.ordering import numbered
from candlewick.llm.staging import staged

BUCKETS = 10_000
ROWS = 128  # documents whose counts are held densely at once
LONG_WORD = 64


def crc_steps() -> tuple[np.ndarray, np.ndarray]:
    """CRC-32 register after one byte, and after 1, 2, 4 ... 2**31 zero bytes for each value of each register byte."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = (step >> np.uint32(1)) ^ np.where(step & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    at = np.arange(256, dtype=np.uint32)[None, :] << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    skips = [step[at & 255] ^ (at >> np.uint32(8))]
    for _ in range(31):
        skips.append(skip(skips[-1], skips[-1]))
    return step, np.stack(skips)


def skip(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][(crc >> 8) & 255] ^ table[2][(crc >> 16) & 255] ^ table[3][crc >> 24]


STEP, SKIPS = crc_steps()


def word_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each word's bytes; all words take their next byte together, long ones go one by one."""
    sizes = ends - starts
    crc = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    rest = np.flatnonzero(sizes <= LONG_WORD)
    for at in range(int(sizes[rest].max(initial=0))):
        rest = rest[sizes[rest] > at]
        crc[rest] = STEP[(crc[rest] ^ data[starts[rest] + at]) & 255] ^ (crc[rest] >> 8)
    crc = ~crc
    for i in np.flatnonzero(sizes > LONG_WORD):
        crc[i] = zlib.crc32(data[starts[i]:ends[i]])
    return crc


def pair_crcs(crcs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC-32 of each word, a space and the next word, from the checksums of the words."""
    spaced = ~crcs[:-1]
    spaced = ~(STEP[(spaced ^ 32) & 255] ^ (spaced >> 8))
    for bit in range(int(sizes.max(initial=0)).bit_length()):
        longer = np.flatnonzero(sizes[1:] >> bit & 1)
        spaced[longer] = skip(spaced[longer], SKIPS[bit])
    return spaced ^ crcs[1:]


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and bucket of every word and word pair of the texts, and the number of words of each text."""
    found = split_words(texts, WORD_BYTES)
    n_words = np.diff(found.bounds)
    row = np.repeat(np.arange(len(n_words)), n_words)
    crcs = word_crcs(found.data, found.starts, found.ends)
    if len(row) < 2:
        return row, crcs % BUCKETS, n_words
    inside = row[1:] == row[:-1]
    pairs = pair_crcs(crcs, found.ends - found.starts)[inside]
    return np.concatenate([row, row[1:][inside]]), np.concatenate([crcs, pairs]) % BUCKETS, n_words


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Features in each bucket over all rows; one count for each bucket leaves a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                total += np.bincount(features(part.column("text"))[1], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], names=["bucket", "n"])

    sums = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(BUCKETS, np.int64)
    out[sums.column("bucket").to_numpy()] = sums.column("n").to_numpy()
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target and the source, rounded down."""
    up, down = (target + 1.0) * (source.sum() + float(BUCKETS)), (source + 1.0) * (target.sum() + float(BUCKETS))
    return np.floor(1000 * np.log(up / down)).astype(np.int64)


def plane(values: np.ndarray, bit: int) -> np.ndarray:
    """Bit ``bit`` of each row's values, 64 buckets to a word."""
    packed = np.packbits((values >> bit & 1).astype(bool), axis=-1)
    return np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)]).view(np.uint64)


def signed_planes(gain: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Planes of the gains above and below zero, each with its signed power of two."""
    out = []
    for sign in (1, -1):
        size = np.maximum(sign * gain, 0)
        out += [(sign << bit, plane(size, bit)) for bit in range(int(size.max()).bit_length())]
    return out


def weighted_sums(counts: np.ndarray, gain_planes: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """Exact sum of count times gain for each row of ``counts``."""
    total, most = np.zeros(len(counts), np.int64), counts.max(axis=1)
    for bit in range(int(most.max(initial=0)).bit_length()):
        rows = np.flatnonzero(most >> bit)
        bits = plane(counts[rows], bit)
        for power, ones in gain_planes:
            total[rows] += (power << bit) * np.bitwise_count(bits & ones).sum(axis=1, dtype=np.int64)
    return total


def weights(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the mean gain of the features rounded down, for each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = signed_planes(gain)
        for batch in batches:
            for part in slices(batch, "text"):
                row, bucket, n_words = features(part.column("text"))
                order = np.argsort(row, kind="stable")
                row, bucket, total = row[order], bucket[order], np.zeros(part.num_rows, np.int64)
                for first in range(0, part.num_rows, ROWS):
                    own, size = slice(*np.searchsorted(row, [first, first + ROWS])), min(ROWS, part.num_rows - first)
                    dense = np.bincount((row[own] - first) * BUCKETS + bucket[own], minlength=size * BUCKETS)
                    total[first:first + size] = weighted_sums(dense.reshape(size, BUCKETS), planes)
                n = np.maximum(2 * n_words - 1, 0)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n_words), pa.array(n), pa.array(total // np.maximum(n, 1))],
                    names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``docs``.

    Words are runs of letters, digits and characters beyond ASCII, with A to Z in
    lower case.  Of the documents with ``min_words`` words or more, ``percent``
    percent are drawn, rounded down: those with the highest ``score``, the weight
    plus Gumbel noise that depends on ``seed`` and the id alone.  That draws
    without replacement in proportion to the exponential of the weight.  ``rank``
    counts the drawn from 1 and is null for all others.  Equal scores go by the
    smaller id; rows that repeat are drawn one by one.  A null or empty text has
    no features and weighs 0; a row without an id gets the noise of an empty one.
    An empty target makes no feature count more than by its rarity.
    """
    weighed = weights(docs, gains(bucket_counts(docs), bucket_counts(target)))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share)))).withColumn("fit", F.col("n_words") >= min_words)
    ordered = numbered(staged(scored), F.desc("fit"), F.desc("score"), F.asc_nulls_last("doc_id"))
    drawn = percent * ordered.where("fit").count() // 100
    return ordered.select("doc_id", "n_features", "weight", "score", F.when(F.col("position") < drawn, F.col("position") + 1).alias("rank"))
