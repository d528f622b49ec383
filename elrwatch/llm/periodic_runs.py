"""Stretches of a text that repeat the same words over and over, found and collapsed.

A run is a longest stretch with a given smallest period: words one period apart are equal. Every run
contains a word sequence that is smaller than all its own endings, either in dictionary order or with
larger words first (a Lyndon root), as the longest such sequence from its first word on. So the root
candidates are, for every place and both orders, the words up to the next smaller suffix. Suffix trees of
the words and of their reversal tell how far each candidate's period goes on to both sides.

Trees are only built where a run can lie: within a run, every ``window`` words in a row occur again one
period away, so stretches without a repeated window hold none. That test compares hashes and can only
let too much through.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from elrwatch.llm.suffix_tree import SuffixTree
from elrwatch.llm.text import WordHashes, mix, text_slices

LEAST_WORDS = 24
LEAST_PERIODS = 3
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def next_smaller(ranks: list[int]) -> list[int]:
    """For each suffix but the last (empty) one, the next suffix that comes before it in order."""
    found, waiting = [0] * (len(ranks) - 1), [len(ranks) - 1]
    for place in range(len(ranks) - 2, -1, -1):
        while ranks[waiting[-1]] > ranks[place]:
            waiting.pop()
        found[place] = waiting[-1]
        waiting.append(place)
    return found


def runs_of(words: list[bytes], least: int = LEAST_WORDS, periods: int = LEAST_PERIODS) -> np.ndarray:
    """(start, length, period) of every run of ``least`` words and ``periods`` periods or more (at least 2),
    by start and period."""
    numbers: dict[bytes, int] = {}
    symbols = [numbers.setdefault(word, len(numbers) + 1) for word in words]
    tree, size = SuffixTree(symbols), len(symbols)
    place = np.arange(size)
    after = np.concatenate([next_smaller(tree.ranks()), next_smaller(tree.ranks(reverse=True))]).astype(np.int64)
    roots = np.unique(np.column_stack((np.tile(place, 2), after)), axis=0)
    roots = roots[(roots[:, 1] - roots[:, 0]) * periods <= size]
    if not len(roots):
        return np.zeros((0, 3), np.int64)
    first, after = roots.T
    right = tree.common(first, after)
    left = SuffixTree(symbols[::-1]).common(size - first, size - after)
    period = after - first
    length = period + left + right
    found = np.column_stack((first - left, length, period))
    found = np.unique(found[(length >= least) & (length >= periods * period)], axis=0)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def repeated_stretches(hashes: np.ndarray, texts: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Longest ranges in which every word lies in a run of ``window`` words that its text holds twice.

    ``hashes`` are those of all words of many texts and ``texts`` the ascending number of each word's text.
    """
    count = len(hashes) - window + 1
    if count < 1:
        return []
    value = texts[:count].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    for offset in range(window):
        value = value * np.uint64(0x9E3779B97F4A7C15) + hashes[offset : offset + count]
    places = np.flatnonzero(texts[:count] == texts[window - 1 :])
    value = mix(value[places])
    order = np.argsort(value)
    same = value[order[1:]] == value[order[:-1]]
    places = places[order[np.append(same, False) | np.append(False, same)]] if len(places) else places
    change = np.bincount(places, minlength=len(hashes) + 1) - np.bincount(places + window, minlength=len(hashes) + 1)
    covered = np.cumsum(change)[:-1] > 0
    edge = np.diff(np.where(covered, texts, -1), prepend=-1, append=-1) != 0
    cuts = np.flatnonzero(edge)
    return [(a, b) for a, b in zip(cuts.tolist(), cuts[1:].tolist()) if covered[a]]


def find_runs(texts: list[list[bytes]], hashes: WordHashes, least: int, periods: int) -> list[np.ndarray]:
    """``runs_of`` for each of many texts."""
    ends = np.cumsum([len(words) for words in texts])
    everything = [word for words in texts for word in words]
    numbers = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    found: list[list[np.ndarray]] = [[] for _ in texts]
    for start, end in repeated_stretches(hashes.of(everything), numbers, least - least // periods):
        if end - start >= least:
            text = numbers[start]
            before = ends[text - 1] if text else 0
            found[text].append(runs_of(everything[start:end], least, periods) + np.array([start - before, 0, 0]))
    return [np.concatenate([np.zeros((0, 3), np.int64), *own]) for own in found]


def without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words in one line, each run cut down to its first period."""
    if not len(runs):
        return b" ".join(words)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0)])


def collapse_runs(docs: DataFrame, least: int = LEAST_WORDS, periods: int = LEAST_PERIODS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its ``runs`` and its ``text`` without their repeats.

    Runs have at least ``least`` words and ``periods`` periods and are sorted by start and period; places count
    the text's words, cut at ASCII white space, from 0. Of each run the first period stays; ``text`` has one space
    between words. A null or empty text has no runs and an empty ``text``. Repeated rows stay repeated.
    """
    if not 2 <= periods <= least:
        raise ValueError(f"a run needs 2 periods or more and a word in each: {periods} periods, {least} words")

    def collapse(batches):
        hashes = WordHashes()
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, end in text_slices(texts):
                words = [(text or "").encode().split() for text in texts[start:end]]
                found = find_runs(words, hashes, least, periods)
                cuts = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                fields = [pa.array(column) for column in np.concatenate(found).T.copy()]
                runs = pa.ListArray.from_arrays(cuts, pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
                left = pa.array([without_repeats(own, runs) for own, runs in zip(words, found)], pa.binary())
                ids = batch.column(0).slice(start, end - start)
                yield pa.RecordBatch.from_arrays([ids, runs, left.cast(pa.string())], ["doc_id", "runs", "text"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        collapse, f"doc_id bigint, runs {RUNS}, text string"
    )


def run_summary(collapsed: DataFrame) -> DataFrame:
    """Per text of ``collapse_runs``: number of runs, the run with the most periods (ties: the first start, then
    the shortest period), and digests of all runs and of the remaining text."""
    best = F.array_max(
        F.transform(
            "runs",
            lambda r: F.struct(
                (r["length"] / r["period"]).alias("periods"),
                (-r["start"]).alias("start"),
                (-r["period"]).alias("period"),
                r["length"].alias("length"),
            ),
        )
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = collapsed.select("doc_id", "runs", "text", best.alias("best")).select(
        "*", (-F.col("best.start")).alias("start"), "best.length", (-F.col("best.period")).alias("period")
    )
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "start",
        "length",
        "period",
        F.floor(1000 * F.col("length") / F.col("period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
