"""Connected components of a graph given as a table of edges.

Alternates two steps until nothing changes: every node points its larger neighbours at its
smallest neighbour, then its smaller ones. Both keep the components, shrink every path, and hold
no more rows than there are edges; the number of rounds grows with the logarithm of the longest
path. The edges are checkpointed each round, so a lost executor does not repeat earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from elrwatch.session import cut_lineage


def _distinct(edges: DataFrame) -> DataFrame:
    """Edges from a larger node ``a`` to a smaller node ``b``, each once."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _point_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _point_smaller(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    others = edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return others.unionByName(lowest.select("a", F.col("low").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that has an edge to another.

    The first two columns of ``edges`` are the ends; edges with a null end or from a node to itself
    say nothing and are ignored, as are repeats.
    """
    current = cut_lineage(_distinct(edges.toDF(*"ab", *edges.columns[2:]).select("a", "b").dropna()))
    mark = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    seen = current.agg(mark).first()[0]
    while seen is not None:
        current = cut_lineage(_distinct(_point_smaller(_distinct(_point_larger(current)))))
        before, seen = seen, current.agg(mark).first()[0]
        if seen == before:
            break
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
