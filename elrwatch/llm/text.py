"""Helpers shared by the text operators: reading a table, words, and their hashes."""

from __future__ import annotations

import contextlib
import gc
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from elrwatch.session import cut_lineage

# Entries a per-task word cache may hold before it is emptied; bounds a worker's memory.
CACHE_ENTRIES = 1_000_000
# Rows of a few numbers each that may be broadcast: some tens of megabytes at most.
BROADCAST_ROWS = 1_000_000
# Neighbours that one part of an array holds where a column function walks over it.
PART = 64


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS, entries: Column | None = None) -> DataFrame:
    """``df``, materialised and marked for broadcast if it has at most ``rows`` rows of a few numbers.

    ``entries`` is how many such rows an array in a row stands for. Joined with a table of texts, a
    small ``df`` leaves the texts where they are; a larger one is joined by a shuffle of both sides.
    """
    df = cut_lineage(df)
    size = df.agg(F.sum(F.lit(1) if entries is None else entries)).first()[0] or 0
    return F.broadcast(df) if size <= rows else df


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished jobs now.

    It does so once the driver's garbage collection finds them unused, which a driver with memory to
    spare puts off until the executors' disks hold the files of many jobs.
    """
    gc.collect()
    spark._jvm.System.gc()


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A plain column that ``body`` uses inside a lambda may be computed again for every element once
    the optimiser has merged the steps or moved a filter; a bound one never is.
    """
    return F.transform(F.array(value), body)[0]


def parts_of(items: Column) -> Column:
    """``items`` cut into arrays of at most ``PART`` neighbours."""

    def cut(items: Column) -> Column:
        numbers = F.sequence(F.lit(0), ((F.size(items) - 1) / PART).cast("int"))
        return F.transform(numbers, lambda number: F.slice(items, number * PART + 1, F.lit(PART)))

    return bind(items, cut)


def walk(items: Column, kept: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """What ``step`` keeps (values of type ``kept``) on a walk over ``items`` with a running number.

    ``step(at, item)`` returns the next number and the value to keep, or null for none. An array is
    copied whenever it grows, so each part of the walk fills one of its own.
    """

    def one(total: Column, item: Column) -> Column:
        at, value = step(total["at"], item)
        return F.struct(at.alias("at"), F.concat(total["kept"], F.array(value)).alias("kept"))

    def part(total: Column, items: Column) -> Column:
        start = F.struct(total["at"].alias("at"), F.array().cast(f"array<{kept}>").alias("kept"))
        return bind(
            F.aggregate(items, start, one),
            lambda own: F.struct(own["at"].alias("at"), F.concat(total["kept"], F.array(own["kept"])).alias("kept")),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{kept}>>").alias("kept"))
    return F.array_compact(F.flatten(F.aggregate(parts_of(items), start, part, lambda total: total["kept"])))


def words_of(text: str | None) -> list[bytes]:
    """White-space separated words with A-Z lower-cased, as UTF-8; no other character changes.

    ``bytes.split`` cuts at exactly the six ASCII white-space characters.
    """
    return text.encode("utf-8").lower().split() if text else []


class WordHashes(dict):
    """64-bit hash of each word (as bytes), computed once per task; ``entries`` bounds how many are kept."""

    def __init__(self, entries: int = CACHE_ENTRIES):
        super().__init__()
        self.entries = entries

    def __missing__(self, word: bytes) -> bytes:
        value = self[word] = xxhash.xxh3_64_digest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > self.entries:
            self.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.uint64)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """The same hash of each word without keeping any, for texts of mostly different words."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the whole range (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; a shorter text is one run, an empty one none."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    value = np.full(count, size, np.uint64)
    for offset in range(size):
        value = value * np.uint64(0x9E3779B97F4A7C15) + words[offset : offset + count]
    return mix(value)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so a worker never holds the results of many texts."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


@contextlib.contextmanager
def rows_per_batch(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs that run in this block hand Python workers at most ``rows`` rows at a time.

    Spark builds a whole batch in memory before it sends it, so for long texts both sides need less.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    if not 0 < int(before) <= rows:
        spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def text_slices(texts: list[str | None], characters: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` whose total length stays near ``characters`` (one text at least)."""
    start = total = 0
    for position, text in enumerate(texts):
        total += len(text or "")
        if total >= characters:
            yield start, position + 1
            start, total = position + 1, 0
    if start < len(texts):
        yield start, len(texts)
