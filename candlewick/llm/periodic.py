"""Find stretches of text that repeat with a period, and collapse each to one period.

A word of a run with at least ``copies`` periods occurs at least that often in it.
Words that occur more rarely in their segment therefore split it; the pieces are
counted anew until nothing splits.  Only the segments left over are scanned, lag by
lag.  A run holds whole aligned blocks of one lag that are equal in a row, so a lag
costs one comparison for each block; a lag with equal blocks is then compared word
by word, which gives exact runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.llm.arrays import mix, powers, slices

RUN = T.ArrayType(T.StructType([T.StructField(n, T.LongType(), False) for n in ("start", "length", "period")]), False)


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in a row (split at ASCII white space), and the first word of each text."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, bounds = parts.flatten(), parts.offsets.to_numpy() - parts.offsets[0].as_py()
    full = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    return words.filter(pa.array(full)), np.concatenate([[0], np.cumsum(full)])[bounds]


def candidate_segments(codes: np.ndarray, bounds: np.ndarray, copies: int, min_words: int) -> list[tuple[int, int]]:
    """Word ranges in which every word occurs at least ``copies`` times, ``min_words`` or more long."""
    at = np.arange(len(codes))
    segment = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    width = int(codes.max()) + 1 if len(codes) else 1
    while len(at):
        _, inverse, counts = np.unique(segment * width + codes[at], return_inverse=True, return_counts=True)
        often = counts[inverse] >= copies
        kept, group = at[often], segment[often]
        new = np.ones(len(kept), bool)
        new[1:] = (np.diff(kept) > 1) | (np.diff(group) != 0)
        segment = np.cumsum(new) - 1
        long = np.bincount(segment, minlength=1)[segment] >= min_words
        stable = len(kept) == len(at) and long.all()
        at, segment = kept[long], segment[long]
        if stable:
            break
    edges = np.flatnonzero(np.diff(segment, prepend=-1))
    return list(zip(at[edges].tolist(), (at[np.append(edges[1:], len(at)) - 1] + 1).tolist())) if len(at) else []


def scan_lags(words: np.ndarray, copies: int, min_words: int) -> list[tuple[int, int, int]]:
    """Every run of a segment as (start, length, smallest period)."""
    n, found = len(words), {}
    factor = powers(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(mix(words.astype(np.uint64) + np.uint64(1)) * factor, out=sums[1:])
    owner, periods = np.full(n, -1), np.zeros(0, np.int64)
    for lag in range(1, n // copies + 1):
        blocks = np.diff(sums[::lag])
        equal = blocks[1:] == blocks[:-1] * (factor[lag] if lag < n else np.uint64(0))
        for _ in range(copies - 3):  # ``copies`` periods hold copies - 1 whole blocks, so copies - 2 equal neighbours
            equal = equal[1:] & equal[:-1]
        first = np.flatnonzero(equal) * lag
        if not len(first):
            continue
        run = owner[first]  # blocks inside a run whose period divides the lag are known already
        known = (run >= 0) & (run == owner[first + (copies - 1) * lag - 1])
        if len(periods):
            known &= lag % periods[run] == 0
        if known.all():
            continue
        differ = np.flatnonzero(words[lag:] != words[:-lag])
        starts, ends = np.append(0, differ + 1), np.append(differ, n - lag) + lag
        enough = ends - starts >= max(min_words, copies * lag)
        for span in zip(starts[enough].tolist(), ends[enough].tolist()):
            if span not in found:  # else a divisor of the lag is the period
                found[span] = lag
                owner[slice(*span)] = len(periods)
                periods = np.append(periods, lag)
    return [(start, end - start, period) for (start, end), period in found.items()]


def collapse_runs(docs: DataFrame, copies: int = 4, min_words: int = 6) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``.

    Words are separated by ASCII white space and compared as they are.  A run is a
    stretch that repeats with its smallest ``period`` at least ``copies`` (3 or
    more) times and over ``min_words`` words, and that cannot be extended; ``runs``
    lists all of them with the number of the first word, by start, then period.
    ``collapsed`` has the first period of each run and all words outside of runs,
    joined by one space.  A null or empty text has no runs and collapses to the
    empty text.  All rows and other columns stay; columns of the added names are replaced.
    """
    if copies < 3:
        raise ValueError("a run needs three copies at least")
    docs = docs.drop("runs", "collapsed")
    schema = T.StructType([*docs.schema.fields, T.StructField("runs", RUN, False), T.StructField("collapsed", T.StringType(), False)])
    run_type = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, bounds = words_of(part.column("text"))
                codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
                runs = [[] for _ in range(part.num_rows)]
                change = np.zeros(len(codes) + 1, np.int64)
                for a, b in candidate_segments(codes, bounds, copies, min_words):
                    row = int(np.searchsorted(bounds, a, side="right")) - 1
                    for start, length, period in scan_lags(np.unique(codes[a:b], return_inverse=True)[1], copies, min_words):
                        runs[row].append((a + start - int(bounds[row]), length, period))
                        change[a + start + period] += 1
                        change[a + start + length] -= 1
                kept = np.cumsum(change[:-1]) == 0
                left = np.concatenate([[0], np.cumsum(kept)])[bounds]
                lists = pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept)))
                ordered = [[dict(zip(("start", "length", "period"), r)) for r in sorted(x, key=lambda r: (r[0], r[2]))] for x in runs]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(ordered, run_type), pc.binary_join(lists, " ")], names=schema.names)

    return docs.mapInArrow(run, schema)


def report(docs: DataFrame) -> DataFrame:
    """Number of runs of each document, its strongest run, and digests of all runs and of the collapsed text.

    The strongest run has the most copies of its period; ties go to the earliest start, then the shortest period.
    """
    ranked = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("copies"), (-r["start"]).alias("before"), (-r["period"]).alias("short"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    start, period = -F.col("best.before"), -F.col("best.short")
    return collapse_runs(docs.select("doc_id", "text")).withColumn("best", ranked).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), F.col("best.length").alias("length"), period.alias("period"),
        F.expr("1000 * best.length div -best.short").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
