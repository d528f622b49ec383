"""Byte-level byte-pair encoding and decoding as a tree reduction.

A byte string is halved until the parts are short, the parts are encoded on their own, and
neighbouring results are joined on the way up. Tokens are a valid encoding exactly when every
adjacent pair is: when the two tokens' bytes, encoded alone, give the same two tokens. So a join
re-encodes a window around the boundary and widens it until the tokens at its edges form valid
pairs with the tokens outside; those then cannot change any more.

The split pattern cuts a text into pieces that are encoded separately, and pieces repeat, so each
task keeps the ids of the pieces it has met.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from elrwatch.llm.packing import tokenizer_file
from elrwatch.llm.text import CACHE_ENTRIES, table

# Contractions, letters, digits and other characters with one space before, and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LEAF = 16
# Longer pieces are rare and seldom repeat, so their ids are not kept.
KEPT_PIECE = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, one base64 token and number a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class BytePairEncoder(dict):
    """Ids of each piece of text, as little-endian 32-bit bytes."""

    def __init__(self, path: str):
        import regex

        self.ranks = read_ranks(path)
        self.pieces = regex.compile(PATTERN).findall
        self.pairs: dict[tuple[bytes, bytes], bool] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = np.array([self.ranks[token] for token in self.encode(piece.encode())], "<i4").tobytes()
        if len(piece) <= KEPT_PIECE:
            self[piece] = ids
        return ids

    def of(self, text: str | None) -> bytes:
        if len(self) + len(self.pairs) > CACHE_ENTRIES:
            self.clear()
            self.pairs.clear()
        return b"".join(map(self.__getitem__, self.pieces(text))) if text else b""

    def encode(self, piece: bytes) -> list[bytes]:
        if piece in self.ranks:
            return [piece]
        if len(piece) <= LEAF:
            return self.merge(piece)
        # Halving at a power of two keeps runs of one character aligned with their tokens.
        half = 1 << (len(piece) - 1).bit_length() - 1
        return self.join(self.encode(piece[:half]), self.encode(piece[half:]))

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        before = after = 0
        window: list[bytes] = []
        while True:
            sound_left = before == len(left) or self.valid(left[-before - 1], (window or right)[0])
            sound_right = after == len(right) or self.valid((window or left)[-1], right[after])
            if sound_left and sound_right:
                return left[: len(left) - before] + window + right[after:]
            before = before if window and sound_left else min(len(left), 2 * before + 1)
            after = after if window and sound_right else min(len(right), 2 * after + 1)
            window = self.merge(b"".join(left[len(left) - before :] + right[:after]))

    def valid(self, left: bytes, right: bytes) -> bool:
        pair = (left, right)
        if pair not in self.pairs:
            self.pairs[pair] = self.merge(left + right) == [left, right]
        return self.pairs[pair]

    def merge(self, piece: bytes) -> list[bytes]:
        """Join the adjacent parts with the lowest rank, leftmost first, until none can be joined."""
        ranks, end = self.ranks, len(piece)
        following = list(range(1, end + 1))  # where the part starting here ends; 0 once joined away
        previous = list(range(-1, end))
        queue = [(rank, i, i + 2) for i in range(end - 1) if (rank := ranks.get(piece[i : i + 2])) is not None]
        heapq.heapify(queue)
        while queue:
            _, start, stop = heapq.heappop(queue)
            middle = following[start]
            if not middle or middle >= end or following[middle] != stop:
                continue
            following[start], following[middle] = stop, 0
            previous[stop] = start
            if stop < end and (rank := ranks.get(piece[start : following[stop]])) is not None:
                heapq.heappush(queue, (rank, start, following[stop]))
            if start and (rank := ranks.get(piece[previous[start] : stop])) is not None:
                heapq.heappush(queue, (rank, previous[start], stop))
        parts, start = [], 0
        while start < end:
            parts.append(piece[start : following[start]])
            start = following[start]
        return parts


def encode(docs: DataFrame, rank_path: str) -> DataFrame:
    """``doc_id`` and token ``ids`` of every text; a null or empty text has no ids.

    Special tokens in a text are ordinary characters. Rows stay where they are, repeated ones too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairEncoder(rank_path)
        for batch in batches:
            ids = [encoder.of(text.as_py()) for text in batch.column(1)]
            ends = np.cumsum([0, *map(len, ids)]) // 4
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, rank_path: str) -> DataFrame:
    """``encoded`` (columns doc_id, ids) with ``decoded``, the bytes that the ids stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in read_ranks(rank_path).items()}
        for batch in batches:
            texts = [b"".join(map(tokens.__getitem__, ids.values.to_numpy().tolist())) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"]
            )

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids array<int>, decoded binary")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    return decode(encode(table(spark, root, "documents"), path), path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
