"""Periodic runs: equal to trying every period at every place."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from elrwatch.llm import periodic_runs
from elrwatch.llm.suffix_tree import SuffixTree
from elrwatch.llm.text import WordHashes


def plain_runs(words, least, periods):
    found, size = [], len(words)
    for period in range(1, size // periods + 1):
        equal = [words[i] == words[i + period] for i in range(size - period)] + [False]
        start = None
        for place, same in enumerate(equal):
            if same and start is None:
                start = place
            elif not same and start is not None:
                length = place - start + period
                own = words[start : start + length]
                smallest = not any(own[k:] == own[:-k] for k in range(1, period))
                if length >= max(least, periods * period) and smallest:
                    found.append((start, length, period))
                start = None
    return sorted(found, key=lambda run: (run[0], run[2]))


@given(
    st.lists(st.tuples(st.lists(st.sampled_from([b"a", b"b", b"c"]), min_size=1, max_size=7), st.integers(1, 8)), max_size=6),
    st.sampled_from([(24, 3), (4, 2), (6, 3), (2, 2), (5, 2), (8, 4)]),
)
@settings(max_examples=400, deadline=None)
def test_runs_equal_the_plain_search(pieces, sizes):
    words = [word for piece, times in pieces for word in piece * times]
    expected = plain_runs(words, *sizes)
    # A second text of the same words must not mix with the first.
    for found in periodic_runs.find_runs([words, words], WordHashes(), *sizes):
        assert list(map(tuple, found.tolist())) == expected
    if words:
        assert list(map(tuple, periodic_runs.runs_of(words, *sizes).tolist())) == expected


def test_common_prefixes_of_a_long_text():
    rng = np.random.default_rng(1)
    text = np.tile(rng.integers(1, 4, 300), 5)
    text[rng.integers(0, len(text), 10)] = 4
    one, other = rng.integers(0, len(text), (2, 2000))
    one, other = one[one != other], other[one != other]
    expected = []
    for a, b in zip(one, other):
        shared = min(len(text) - a, len(text) - b)
        differ = np.flatnonzero(text[a : a + shared] != text[b : b + shared])
        expected.append(differ[0] if len(differ) else shared)
    assert SuffixTree(text.tolist()).common(one, other).tolist() == expected


def test_collapsed_texts_and_odd_rows(spark):
    cycle = [f"w{i}" for i in range(900)]
    rows = [
        (1, "start " + "a b c " * 10 + "end\tof  text", 0),
        (2, None, 0),
        (3, " \n ", 0),
        (4, "x " * 30_000, 0),
        (5, " ".join(cycle * 4), 0),
        (5, " ".join(cycle * 4), 0),
        (6, "no repeats here", 0),
        (7, "a " * 24 + "b " * 24, 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id int, text string, period int")
    collapsed = periodic_runs.collapse_runs(docs)
    got = {row.doc_id: ([tuple(run) for run in row.runs], row.text) for row in collapsed.collect()}
    assert got == {
        1: ([(1, 30, 3)], "start a b c end of text"),
        2: ([], ""),
        3: ([], ""),
        4: ([(0, 30_000, 1)], "x"),
        5: ([(0, 3600, 900)], " ".join(cycle)),
        6: ([], "no repeats here"),
        7: ([(0, 24, 1), (24, 24, 1)], "a b"),
    }
    summary = {row.doc_id: row for row in periodic_runs.run_summary(collapsed).collect()}
    assert summary[7][1:6] == (2, 0, 24, 1, 24_000) and summary[2][1:6] == (0, None, None, None, None)
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0
