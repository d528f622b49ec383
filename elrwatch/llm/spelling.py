"""Spelling variants: words one letter apart, grouped under the form that the corpus prefers.

Pairs of near words are found without comparing all words. Letter pairs (grams) are ordered from rare to
common. Each word is indexed under its rarest grams, its prefix, and looks others up by two of them that
share no letter, its pivots. One edit leaves at least one pivot whole, and of two near words, the one
whose prefix ends earlier in the order finds its whole pivot in the other's prefix. The edit lies after the
first pivot or before the second, so the word up to the first or from the second on is the same in both
words: that part and the length make the lookup key. An edit distance confirms every pair.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from elrwatch.llm.text import CACHE_ENTRIES
from elrwatch.session import cut_lineage

# Unaccented letters and those of Latin-1.
WORD = "[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 5
LEAST_COUNT = 3
# A word's form must be this many times as frequent.
FORM_FACTOR = 2
# Grams are counted in a table of this size, whatever the alphabet; grams that share a place count as one.
GRAM_PLACES = 65_536
# A prefix of three grams always holds two without a common letter.
PREFIX_GRAMS = 3


def word_counts(docs: DataFrame, pattern: str = WORD, letters: int = LEAST_LETTERS, count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n`` for all words of ``text`` (A-Z lower-cased) with enough letters and occurrences."""
    find = re.compile(pattern)

    def rows(counts: Counter) -> pa.RecordBatch:
        kept = [(word, n) for word, n in counts.items() if len(word) >= letters]
        words, numbers = zip(*kept) if kept else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(numbers, pa.int64())], ["word", "n"])

    def tally(batches):
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    counts.update(find.findall(text.as_py().encode().lower().decode()))
                if len(counts) > CACHE_ENTRIES:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    tallied = docs.select("text").mapInArrow(tally, "word string, n bigint")
    return tallied.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= count)


def gram_places(word: str) -> list[int]:
    """Place in the table of each of the word's letter pairs."""
    return [zlib.crc32(word[i : i + 2].encode()) % GRAM_PLACES for i in range(len(word) - 1)]


def gram_counts(words: DataFrame) -> np.ndarray:
    """How often the grams of each place occur in ``words``."""

    def count(batches):
        counts = np.zeros(GRAM_PLACES, np.int64)
        for batch in batches:
            for word in batch.column(0).to_pylist():
                np.add.at(counts, gram_places(word), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["place", "n"])

    found = words.select("word").mapInArrow(count, "place bigint, n bigint").groupBy("place").agg(F.sum("n")).collect()
    counts = np.zeros(GRAM_PLACES, np.int64)
    for place, n in found:
        counts[place] = n
    return counts


def pivots(prefix: list[int], first: list[int], second: list[int]) -> tuple[int, int]:
    """The cheapest two positions of ``prefix`` (ascending) whose grams share no letter.

    ``first`` and ``second`` are the costs of each position as first or second pivot. ``best`` is the
    cheapest first pivot that ends before the present gram.
    """
    best, chosen, behind = None, None, 0
    for at, position in enumerate(prefix):
        while prefix[behind] <= position - 2:
            if best is None or first[behind] < first[best]:
                best = behind
            behind += 1
        if best is not None and (chosen is None or first[best] + second[at] < first[chosen[0]] + second[chosen[1]]):
            chosen = best, at
    return prefix[chosen[0]], prefix[chosen[1]]


def beginning_key(word: str, position: int, length: int) -> int:
    """Stands for words of ``length`` that begin like ``word`` up to the gram at ``position``."""
    return xxhash.xxh3_64_intdigest(f"{length}<{word[: position + 2]}") - 2**63


def ending_key(word: str, position: int, length: int) -> int:
    """Stands for words of ``length`` that end like ``word`` from the gram at ``position`` on."""
    return xxhash.xxh3_64_intdigest(f"{length}>{word[position:]}") - 2**63


def lookup_keys(word: str, counts: np.ndarray, ranks: np.ndarray) -> tuple[int, int, list[int], list[int]]:
    """The word's letters as bits, the rank of its prefix's last gram, the keys it is indexed under, and those
    it looks up.

    A pivot costs as much as its gram is common; each letter that is equal too makes it four times cheaper.
    """
    places, size = gram_places(word), len(word)
    order = ranks[places].tolist()
    last = sorted(order)[PREFIX_GRAMS - 1]
    prefix = [position for position, rank in enumerate(order) if rank <= last]
    common = counts[places].tolist()
    first = [common[position] / 4 ** min(position, 30) for position in prefix]
    second = [common[position] / 4 ** min(size - 2 - position, 30) for position in prefix]
    one, other = pivots(prefix, first, second)
    indexed = [key(word, position, size) for position in prefix for key in (beginning_key, ending_key)]
    lengths = (size - 1, size, size + 1)
    looked_up = [beginning_key(word, one, length) for length in lengths] + [ending_key(word, other, length) for length in lengths]
    letters = 0
    for letter in set(word):
        letters |= 1 << ord(letter) % 63
    return letters, last, indexed, looked_up


def near_words(words: DataFrame) -> DataFrame:
    """``word`` and ``near`` with its count ``near_n``, for all pairs one letter apart, in both directions.

    ``words`` (word, n) are different and have four letters or more.
    """
    counts = gram_counts(words)
    ranks = np.empty(GRAM_PLACES, np.int64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(GRAM_PLACES)

    names = ["word", "n", "letters", "last", "indexed", "looked_up"]
    schema = "word string, n bigint, letters bigint, last bigint, indexed array<bigint>, looked_up array<bigint>"

    def keyed(batches):
        for batch in batches:
            rows = [lookup_keys(word, counts, ranks) for word in batch.column(0).to_pylist()]
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            made = [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [()] * 4, kinds)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], names)

    keys = cut_lineage(words.select("word", "n").mapInArrow(keyed, schema))
    asking = keys.select(F.explode("looked_up").alias("key"), "word", "n", "letters", "last")
    answering = keys.select(F.explode("indexed").alias("key"), *[F.col(name).alias(f"near_{name}") for name in names[:4]])
    answering = answering.withColumnRenamed("near_word", "near")
    # One edit changes two letters at most; the cheap tests come first.
    alike = F.bit_count(F.col("letters").bitwiseXOR(F.col("near_letters"))) <= 2
    one_apart = (F.col("last") <= F.col("near_last")) & alike & (F.levenshtein("word", "near", 1) == 1)
    found = asking.join(answering, "key").where(one_apart)
    pairs = found.select("word", "n", "near", "near_n")
    turned = found.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.unionByName(turned).distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: the last form reached from the word by going from form to form.

    ``forms`` (word, form) has no circles. Each round doubles the steps done, so their number grows with the
    logarithm of the longest chain.
    """
    current = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = current.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(current.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        current = moved.select("word", "root")
        if moved.where("next IS NOT NULL").isEmpty():
            return current


def group_variants(words: DataFrame, factor: int = FORM_FACTOR) -> DataFrame:
    """Every row of ``words`` (word, n) with its preferred spelling.

    ``form`` is the most frequent word one letter away (ties: the first in code-point order), if it is at least
    ``factor`` times as frequent; else null, like its count ``form_n``. ``root`` is the last word reached from form to
    form, the word itself if it has none. ``n_near`` counts all words one letter away.
    """
    if factor < 2:
        raise ValueError("forms must be more frequent than their variants, at least twice")
    words = cut_lineage(words.select("word", "n"))
    nearest = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    grouped = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), nearest.alias("best"))
    joined = words.join(grouped, "word", "left")
    preferred = -F.col("best.n") >= factor * F.col("n")
    judged = cut_lineage(
        joined.select(
            "word",
            F.when(preferred, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(preferred, -F.col("best.n")).alias("form_n"),
        )
    )
    roots = follow_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_variants(docs: DataFrame) -> DataFrame:
    """``group_variants`` of all words in ``text``.

    Null texts have no words. Repeated rows count each time; other columns are ignored.
    """
    return group_variants(word_counts(docs))
