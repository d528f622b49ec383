"""Top-k search against comparing each query with every vector."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from elrwatch.llm import metric_search


def plain_top_k(rows, k):
    usable = {i: [math.floor(1024 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    result = set()
    for query in (i for i in usable if i % 10 == 0):
        scored = sorted((-sum(a * b for a, b in zip(usable[query], v)), i) for i, v in usable.items() if i != query)
        result |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)}
    return result


@pytest.mark.parametrize("spread, count", [(0.05, 900), (1.0, 700), (0.0, 60), (1.0, 5)])
def test_same_result_as_brute_force(spark, monkeypatch, spread, count):
    monkeypatch.setattr(metric_search, "PAGE", 40)
    monkeypatch.setattr(metric_search, "QUERY_BLOCK", 30)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 8))
    values = (centres[rng.integers(0, 12, count)] + spread * rng.normal(size=(count, 8))).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    rows += [(2000, None), (2010, [1.0, None]), (2020, [float("nan")] * 8), (2030, [float("inf")] * 8), (2040, [0.0] * 8)]
    frame = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], "vec_id long, embedding array<float>, node int, page int")
    got = metric_search.top_k(frame, F.col("vec_id") % 10 == 0, 10).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == plain_top_k(rows, 10)


def test_empty_table(spark):
    frame = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert metric_search.top_k(frame, F.col("vec_id") % 10 == 0, 10).collect() == []


def test_repeated_rows_count_once(spark):
    rng = np.random.default_rng(7)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(60, 4)).astype(np.float32))]
    frame = spark.createDataFrame(rows * 3, "vec_id long, embedding array<float>")
    got = metric_search.top_k(frame, F.col("vec_id") % 10 == 0, 10).collect()
    assert len(got) == 60
    assert set(map(tuple, got)) == plain_top_k(rows, 10)

    # Both vectors of id 0 ask and answer.
    several = [(0, [1.0, 0.0]), (0, [0.0, 1.0]), (1, [3.0, 0.0]), (2, [0.0, 2.0]), (3, [-1.0, -1.0])]
    frame = spark.createDataFrame(several, "vec_id long, embedding array<float>")
    got = metric_search.top_k(frame, F.col("vec_id").isin(0, 1), 2).collect()
    unit = 1024 * 1024
    assert set(map(tuple, got)) == {(0, 1, 1, 3 * unit), (0, 2, 2, 2 * unit), (1, 1, 0, 3 * unit), (1, 2, 2, 0)}
