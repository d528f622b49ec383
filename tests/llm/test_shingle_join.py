"""The shingle join and connected components against brute force on small tables."""

from __future__ import annotations

import re
import tracemalloc

import numpy as np
import pytest

from elrwatch.llm import shingle_join
from elrwatch.llm.components import connected_components


def roots(nodes, edges):
    """Smallest member of each node's component."""
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def plain_join(docs, size, percent):
    sets = {}
    for doc, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}
        sets[doc] = runs or ({tuple(words)} if words else set())
    pairs = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    root = roots(sets, pairs)
    return {(doc, len(own), root[doc]) for doc, own in sets.items()}


def edited_copies(seed):
    """Made-up texts in groups whose members differ by a few words each, around the threshold."""
    rng = np.random.default_rng(seed)
    vocabulary = np.array([f"w{i}" for i in range(4000)])
    texts = []
    for _ in range(12):
        base = rng.choice(vocabulary, int(rng.choice([1, 2, 3, 5, 12, 40, 90, 300, 1500])))
        for _ in range(int(rng.integers(2, 25))):
            copy = base.copy()
            for place in rng.integers(0, len(copy), int(len(copy) * rng.uniform(0, 0.03))):
                copy[place] = rng.choice(vocabulary)
            texts.append(" ".join(copy[: len(copy) - int(rng.integers(0, 2 + len(copy) // 50))]))
    return texts


@pytest.mark.parametrize("seed, size, percent", [(1, 3, 90), (2, 5, 80)])
def test_same_classes_as_comparing_all_pairs(spark, monkeypatch, seed, size, percent):
    monkeypatch.setattr(shingle_join, "BLOCK", 7)
    texts = edited_copies(seed) + [None, "", " \n", "One", "one", "ONE two", "É x", "é x", "same text here"] + ["a b c d"] * 40
    docs = [(i * 3 + 1, text) for i, text in enumerate(texts)]
    frame = spark.createDataFrame([(d, t, 5, "x") for d, t in docs], "doc_id long, text string, component long, keys string")
    got = shingle_join.link_documents(frame.repartition(5), size, percent).collect()
    assert len(got) == len(docs)
    assert set(map(tuple, got)) == plain_join(docs, size, percent)


def test_near_copies_leave_one_document(spark):
    rows = [(5, "a b c d e f", 1), (3, "A b c d e f", 2), (None, "a b c d e f", 3), (8, None, 4), (9, "", 5), (7, "other words", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int")
    kept = shingle_join.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {row.n_chars for row in kept.collect()} == {2, 4, 5, 6}
    assert shingle_join.drop_near_copies(docs.limit(0)).count() == 0


def test_repeated_rows_and_rows_without_an_id_leave_one(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (1, "another text under this id"), (None, "no id here"), (None, "no id here")]
    kept = shingle_join.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(row.text for row in kept.collect()) == ["a b c d e f", "another text under this id", "no id here"]


def test_components_match_union_find(spark):
    rng = np.random.default_rng(4)
    edges = [(i, i + 1) for i in range(200, 300)] + [(1000, i) for i in range(400, 500)] + [(7, 7), (200, 300)]
    edges += [tuple(map(int, pair)) for pair in rng.integers(2000, 2400, (250, 2))]
    frame = spark.createDataFrame([*edges, (None, 3), *edges[:50]], "src long, dst long")
    nodes = {n for a, b in edges if a != b for n in (a, b)}
    expected = roots(nodes, [e for e in edges if e[0] != e[1]])
    assert {row.node: row.component for row in connected_components(frame).collect()} == expected
    assert connected_components(frame.limit(0)).count() == 0


def test_a_short_set_does_not_hide_that_long_ones_differ():
    rng = np.random.default_rng(4)
    draw = lambda size: np.sort(rng.integers(0, 2**64, size, np.uint64))
    long = [draw(size) for size in (900, 1000, 1030, 40_000, 41_000)]
    near = np.sort(np.concatenate((long[1][:950], draw(50))))
    sets = [draw(3), *long, near]
    got = shingle_join.may_link([shingle_join.parity_sketch(s) for s in sets], np.array([len(s) for s in sets]), 80)
    expected = np.eye(7, dtype=bool)
    expected[2, 6] = expected[6, 2] = True
    assert (got == expected).all()


def test_comparing_sketches_holds_no_matrix_of_large_numbers():
    rng = np.random.default_rng(2)
    sketches = [shingle_join.parity_sketch(rng.integers(0, 2**64, 20, np.uint64)) for _ in range(1000)]
    tracemalloc.start()
    linked = shingle_join.may_link(sketches, np.full(1000, 20), 80)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert linked.diagonal().all()
    assert peak < 14 * linked.size
