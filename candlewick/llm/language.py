"""Language identification by sparse multinomial logistic regression.

Features are character n-grams (one to three letters) weighted by term
frequency and inverse document frequency.  The model is trained with
follow-the-regularised-leader under L1 and L2 penalties and its probabilities
are calibrated by a temperature fitted on sample rows kept out of training.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.arrays import slices

BUCKETS = 1 << 16
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """Classes, their weights per n-gram bucket (inverse document frequency included), bias and temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def letter_table() -> np.ndarray:
    """For each code point: itself if it is a letter, else a space."""
    return np.fromiter((c if chr(c).isalpha() else 32 for c in range(0x110000)), np.uint32, 0x110000)


def grams(texts: list[str | None], letters: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Buckets of the 1-, 2- and 3-grams at every position of all texts in a row.

    Runs of other characters count as one space.  Returns the bucket arrays
    (``BUCKETS`` at the gaps between texts), where each text begins, and the
    number of letters of each text.
    """
    joined = "\0\0".join([t.lower() if t else "" for t in texts] + [""])
    raw = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    gap = raw == 0
    code = letters[raw]
    code[gap] = 0
    keep = code != 32
    keep[1:] |= code[:-1] != 32
    # a text holding NUL characters would shift the gaps: find them by length
    sizes = np.array([len(t.lower()) + 2 if t else 2 for t in texts], np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    kept = np.concatenate([[0], np.cumsum(keep)])
    bounds = kept[starts]
    code = code[keep]
    is_letter = np.concatenate([[0], np.cumsum(code > 32)])
    ahead = np.concatenate([code, np.zeros(2, np.uint32)]).astype(np.uint64)
    out, value = [], np.zeros(len(code), np.uint64)
    for n in range(3):
        value = value * np.uint64(0x110001) + ahead[n:n + len(code)] + np.uint64(1)
        bucket = ((value * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)
        bucket[code == 0] = BUCKETS
        out.append(bucket)
    return out, bounds, is_letter[bounds[1:]] - is_letter[bounds[:-1]]


def document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts, and of texts holding each n-gram bucket, over all rows of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, found, seen, n = letter_table(), np.zeros(BUCKETS + 1, np.int64), np.zeros(BUCKETS + 1, bool), 0
        for batch in batches:
            for part in slices(batch, "text"):
                per_size, bounds, _ = grams(part.column("text").to_pylist(), letters)
                for start, end in zip(bounds[:-1], bounds[1:]):
                    for bucket in per_size:
                        seen[bucket[start:end]] = True
                    found += seen
                    for bucket in per_size:
                        seen[bucket[start:end]] = False
                n += part.num_rows
        found[BUCKETS] = n
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], names=["bucket", "n"])

    # one row for each bucket at most: the result has a fixed size
    counts = docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(BUCKETS + 1, np.int64)
    out[counts["bucket"].to_numpy(np.int64)] = counts["n"].to_numpy(np.int64)
    return int(out[BUCKETS]), out[:BUCKETS]


def sample_vectors(docs: DataFrame) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """Language, bucket numbers and term frequencies of each row (a bounded sample)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for batch in batches:
            for part in slices(batch, "text"):
                per_size, bounds, _ = grams(part.column("text").to_pylist(), letters)
                buckets, shares = [], []
                for start, end in zip(bounds[:-1], bounds[1:]):
                    used, n = np.unique(np.concatenate([b[start:end] for b in per_size]), return_counts=True)
                    inside = used < BUCKETS
                    buckets.append(used[inside].astype(np.int32).tobytes())
                    shares.append((n[inside] / max(end - start - 2, 1)).astype(np.float32).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column("lang"), pa.array(buckets, pa.binary()), pa.array(shares, pa.binary())],
                    names=["lang", "buckets", "shares"])

    rows = docs.select("lang", "text").mapInArrow(run, "lang string, buckets binary, shares binary").where("length(buckets) > 0").collect()
    return [(r.lang, np.frombuffer(r.buckets, np.int32), np.frombuffer(r.shares, np.float32)) for r in rows]


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(rows: list[tuple[str, np.ndarray, np.ndarray]], idf: np.ndarray, epochs: int = 3, alpha: float = 0.5,
          beta: float = 1.0, l1: float = 1e-3, l2: float = 1e-3, seed: int = 7) -> LanguageModel:
    """Fit the weights online, one row after another, and the temperature on every fifth row."""
    languages = sorted({row[0] for row in rows})
    target = np.eye(len(languages))
    data = [(languages.index(lang), b, x * idf[b]) for lang, b, x in rows]
    held, data = data[::5] if len(data) >= 50 else data, [r for i, r in enumerate(data) if i % 5 or len(data) < 50]
    z, n = np.zeros((BUCKETS + 1, len(languages))), np.zeros((BUCKETS + 1, len(languages)))
    order = np.random.default_rng(seed)

    def weights(zi: np.ndarray, ni: np.ndarray) -> np.ndarray:
        return np.where(np.abs(zi) <= l1, 0.0, (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(ni)) / alpha + l2))

    for _ in range(epochs):
        for k in order.permutation(len(data)):
            label, buckets, x = data[k]
            buckets, x = np.append(buckets, BUCKETS), np.append(x, 1.0)  # the last one is the bias
            zi, ni = z[buckets], n[buckets]
            w = weights(zi, ni)
            gradient = x[:, None] * (softmax(x @ w) - target[label])
            grown = ni + gradient**2
            z[buckets] = zi + gradient - (np.sqrt(grown) - np.sqrt(ni)) / alpha * w
            n[buckets] = grown
    w = weights(z, n)
    scores = np.array([x @ w[b] + w[BUCKETS] for _, b, x in held])
    truth = np.array([label for label, _, _ in held])
    options = np.geomspace(0.05, 20, 120)
    loss = [-np.log(softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in options]
    table = np.vstack([w[:BUCKETS] * idf[:, None], np.zeros(len(languages))]).astype(np.float32)
    return LanguageModel(languages, table, w[BUCKETS], float(options[int(np.argmin(loss))]))


def fit(labelled: DataFrame, sample_rows: int = 4000) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of ``labelled``; rows lacking either are left out.

    Document frequencies count every row.  The weights are fitted on about
    ``sample_rows`` rows, picked by a hash of the text, so that what reaches
    the one process that trains stays bounded.  Without rows the model knows
    no language.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    total, found = document_frequencies(labelled)
    share = sample_rows / max(total, 1)
    sample = labelled if share >= 1 else labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = sorted(sample_vectors(sample), key=lambda r: (r[0], len(r[1]), r[1].tobytes(), r[2].tobytes()))
    if not rows:
        return LanguageModel([], np.zeros((BUCKETS + 1, 0), np.float32), np.zeros(0), 1.0)
    return train(rows, np.log((1 + total) / (1 + found)) + 1)


def guesses(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of ``batches``, each with the language of every ``text`` and its calibrated probability."""
    languages, weights, bias, temperature = model
    names, letters = np.array([*languages, UNKNOWN], object), letter_table()
    for batch in batches:
        for part in slices(batch, "text"):
            per_size, bounds, n_letters = grams(part.column("text").to_pylist(), letters)
            best, score = np.full(part.num_rows, len(languages)), np.zeros(part.num_rows)
            if languages:
                sums = sum(np.add.reduceat(weights[b], bounds[:-1], axis=0, dtype=np.float64) for b in per_size)
                p = softmax((sums / np.maximum(np.diff(bounds) - 2, 1)[:, None] + bias) / temperature)
                known = n_letters > 0
                best[known], score[known] = p.argmax(axis=1)[known], p.max(axis=1)[known]
            yield part, names[best], score


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and its calibrated probability ``score``, replacing columns of those names.

    A text that is null or holds no letter gets the language ``und`` with
    score 0.  Every whole text counts; all rows and other columns stay.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    schema = docs.selectExpr("*", "string(null) as lang_pred", "double(0) as score").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found, score in guesses(batches, shared.value):
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.string()), pa.array(score)], names=schema.names)

    return docs.mapInArrow(run, schema)


def drop_unknown(docs: DataFrame, model: LanguageModel, min_score: float = 0.3) -> DataFrame:
    """``docs`` without texts that are null, have no letter, or fit no language with probability ``min_score``.

    A model that knows no language, because no text was labelled, tells nothing
    of a text: all texts with letters stay then.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found, score in guesses(batches, shared.value):
            yield part.filter(pa.array((found != UNKNOWN) & (score >= min_score), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: str = "doc_id"):
    """True for the quarter of documents that the model is not fitted on, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify(docs: DataFrame) -> DataFrame:
    """Predict every document's language with a model fitted on those that are not held out."""
    model = fit(docs.where(~held_out()))
    return predict(docs.select("doc_id", "text", held_out().alias("held_out")), model).drop("text")
