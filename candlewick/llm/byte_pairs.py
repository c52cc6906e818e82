"""Byte-level byte-pair encoding and decoding of whole texts.

Each text is split into pre-tokens by the vocabulary's pattern.  A pre-token
is encoded in two tiers: a minimal perfect hash over the vocabulary answers
for those that are one token as a whole, and the others are merged pair by
pair, lowest rank first, with a heap over the linked bytes.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from heapq import heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.llm.arrays import slices

# Split pattern of the vocabularies, and the same pattern spelled out for texts
# that hold only ASCII and Latin letters, where plain classes match faster.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
LATIN_PATTERN = rf"""'(?:[stmd]|re|ve|ll)| ?[{LATIN}]+| ?[0-9]+| ?[^\s{LATIN}0-9]+|\s+(?!\S)|\s+"""
NOT_LATIN = rf"[^\x00-\x1b\x20-\x7f{LATIN}]"
MEMO_TOKENS = 1_000_000
DECODED_ROWS = 256  # rows decoded at a time


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file (base64 token and rank a line) in rank order."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class PerfectHash:
    """Minimal perfect hash of a fixed set of tokens: as many slots as tokens, one look each.

    Tokens fall into buckets; each bucket, largest first, gets the first
    displacement that sends its tokens to free slots, and buckets of one
    token are given a free slot outright.
    """

    def __init__(self, shift: list[int], slot: list[int]):
        self.shift, self.slot, self.size = shift, slot, len(slot)

    @classmethod
    def of(cls, tokens: list[bytes]) -> PerfectHash:
        n = len(tokens)
        made = cls([0] * n, [-1] * n)
        groups: dict[int, list[tuple[int, int]]] = {}
        for rank, token in enumerate(tokens):
            h = xxhash.xxh3_128_intdigest(token)
            groups.setdefault((h >> 64) % n, []).append((h & (2**64 - 1), rank))
        single = [(bucket, members[0][1]) for bucket, members in groups.items() if len(members) == 1]
        for bucket, members in sorted(groups.items(), key=lambda x: -len(x[1]))[:len(groups) - len(single)]:
            d = 1
            while True:
                spots = [made._spot(h, d) for h, _ in members]
                if len(set(spots)) == len(members) and all(made.slot[s] < 0 for s in spots):
                    break
                d += 1
            made.shift[bucket] = d
            for spot, (_, rank) in zip(spots, members):
                made.slot[spot] = rank
        free = [spot for spot in range(n) if made.slot[spot] < 0]
        for spot, (bucket, rank) in zip(free, single):
            made.shift[bucket], made.slot[spot] = -spot - 1, rank
        return made

    def _spot(self, h: int, d: int) -> int:
        return ((h ^ (d * 0x9E3779B97F4A7C15)) * 0xBF58476D1CE4E5B9 % 2**64 >> 20) % self.size

    def candidate(self, token: bytes) -> int:
        """Rank of the only vocabulary token that can equal ``token``."""
        h = xxhash.xxh3_128_intdigest(token)
        d = self.shift[(h >> 64) % self.size]
        return self.slot[-d - 1 if d < 0 else self._spot(h & (2**64 - 1), d)]


class PairEncoder(dict):
    """Encodes texts by token ranks; also the memo of pre-tokens met so far, as packed 32-bit ids."""

    def __init__(self, tokens: list[bytes], whole: PerfectHash):
        super().__init__()
        self.tokens = tokens
        self.whole = whole
        rank = {token: rank for rank, token in enumerate(tokens)}
        self.byte = [rank[bytes([b])] for b in range(256)]
        # joins of two tokens that give a token, by both ids
        self.pair = {left << 32 | right: joined for token, joined in rank.items() for k in range(1, len(token))
                     if (left := rank.get(token[:k])) is not None and (right := rank.get(token[k:])) is not None}.get
        self.split = regex.compile(PATTERN).findall
        self.split_latin = re.compile(LATIN_PATTERN).findall
        self.not_latin = re.compile(NOT_LATIN).search

    def merge(self, piece: bytes) -> list[int]:
        """Join the neighbours of lowest rank, leftmost first, until no pair is a token."""
        pair, ids = self.pair, list(map(self.byte.__getitem__, piece))
        n = len(ids)
        joined = [pair(a << 32 | b, -1) for a, b in zip(ids, ids[1:])]  # what each part and the next one make
        joined.append(-1)
        after, before = list(range(1, n + 1)), list(range(-1, n))
        heap = sorted([r << 32 | i for i, r in enumerate(joined) if r >= 0])
        while heap:
            least = heappop(heap)
            i, r = least & 0xFFFFFFFF, least >> 32
            if joined[i] != r:  # one of the two has been merged since
                continue
            j = after[i]
            ids[i], ids[j], joined[j] = r, -1, -1
            after[i] = end = after[j]
            if end < n:
                before[end] = i
                joined[i] = made = pair(r << 32 | ids[end], -1)
                if made >= 0:
                    heappush(heap, made << 32 | i)
            else:
                joined[i] = -1
            p = before[i]
            if p >= 0:
                joined[p] = made = pair(ids[p] << 32 | r, -1)
                if made >= 0:
                    heappush(heap, made << 32 | p)
        return [i for i in ids if i >= 0]

    def __missing__(self, piece: str) -> bytes:
        token = piece.encode()
        found = self.whole.candidate(token)
        packed = pack("i", found) if self.tokens[found] == token else array("i", self.merge(token)).tobytes()
        if len(self) >= MEMO_TOKENS:
            self.clear()
        if len(piece) < 100:
            self[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        split = self.split if self.not_latin(text) else self.split_latin
        return b"".join(map(self.__getitem__, split(text)))


def encode(docs: DataFrame, tokens: list[bytes], text: str = "text", out: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` in a new array column ``out``, replacing one of that name.

    A null or empty text has no ids.  Rows, their order and all other columns
    stay as they are.  ``tokens`` is the vocabulary in rank order (of fixed
    size, so it travels with the tasks); all 256 single bytes must be in it.
    """
    docs, whole = docs.drop(out), PerfectHash.of(tokens)
    shared = docs.sparkSession.sparkContext.broadcast({"tokens": tokens, "shift": whole.shift, "slot": whole.slot})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = shared.value  # stays with the worker process, and so does the memo
        if "encoder" not in state:
            state["encoder"] = PairEncoder(state["tokens"], PerfectHash(state["shift"], state["slot"]))
        encoder = state["encoder"]
        for batch in batches:
            for part in slices(batch, text):
                packed = [encoder.encode(t) if t else b"" for t in part.column(text).to_pylist()]
                bounds = np.cumsum([0, *map(len, packed)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns, ids], names=[*part.schema.names, out])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(out, T.ArrayType(T.IntegerType()))]))


def decode(rows: DataFrame, tokens: list[bytes], ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """``rows`` with the bytes that ``ids`` stand for in a new binary column ``out``; null ids give no bytes."""
    rows = rows.drop(out)
    shared = rows.sparkSession.sparkContext.broadcast(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in batches:
            for part in (batch.slice(start, DECODED_ROWS) for start in range(0, batch.num_rows, DECODED_ROWS)):
                texts = [b"".join(map(token, row.values.to_numpy())) if row.is_valid else b"" for row in part.column(ids)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], names=[*part.schema.names, out])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField(out, T.BinaryType())]))


def digests(docs: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of every document."""
    decoded = decode(encode(docs.select("doc_id", "text"), tokens).drop("text"), tokens)
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
