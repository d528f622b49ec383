"""Exact top-k inner-product search with a metric tree of pages.

One more component, chosen so that all stored vectors get the same length, turns the largest inner
product into the smallest Euclidean distance, where the triangle inequality holds.

The root has a fixed number of routing vectors. Each stored vector belongs to its nearest one and
keeps the distance to it; a routing vector keeps the smallest and largest such distance, and its
vectors lie in pages of bounded size. A query first searches the pages of its own routing vector.
The k-th best score found there bounds the rest: routing vectors whose ring cannot reach that close
are skipped, and inside a page only vectors whose stored distance allows it are compared.

Scores are inner products of whole numbers, so they are exact; the bounds have a margin for
rounding and never drop a vector that could tie.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from elrwatch.llm.text import table
from elrwatch.session import cut_lineage

SCALE = 1024
ROUTING_VECTORS = 64
PAGE = 2000
QUERY_BLOCK = 4000


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (floor of ``SCALE`` times each component) of the usable rows.

    Rows without an id or a vector, and vectors with a null or non-finite component, are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return embeddings.where(F.col("vec_id").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("vector"),
    )


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        values = vector.values.to_numpy()
        row[: len(values)] = values
    return rows


class Root:
    """The routing vectors and the length that all stored vectors are raised to."""

    def __init__(self, vectors: DataFrame):
        square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
        width, longest = vectors.agg(F.max(F.size("vector")), F.max(square)).first()
        self.width, self.longest = width or 0, longest or 0.0
        chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(ROUTING_VECTORS).select("vector").collect()
        self.vectors = np.zeros((len(chosen), self.width))
        for own, row in zip(self.vectors, chosen):
            own[: len(row.vector)] = row.vector
        self.raised = self.raise_to(self.vectors)

    def raise_to(self, rows: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.longest - (rows * rows).sum(axis=1), 0))

    def stored_distances(self, rows: np.ndarray) -> np.ndarray:
        products = rows @ self.vectors.T + np.outer(self.raise_to(rows), self.raised)
        return np.sqrt(np.maximum(2 * (self.longest - products), 0))

    def query_distances(self, rows: np.ndarray) -> np.ndarray:
        squares = (rows * rows).sum(axis=1)[:, None]
        return np.sqrt(np.maximum(squares + self.longest - 2 * rows @ self.vectors.T, 0))


def inner_products(left: np.ndarray, right: np.ndarray, longest: float) -> np.ndarray:
    """Exact as floating-point numbers while no product can pass 2**53; beyond, as integers."""
    if longest < 2**53:
        return (left @ right.T).astype(np.int64)
    return left.astype(np.int64) @ right.astype(np.int64).T


def assign(vectors: DataFrame, root: Root) -> DataFrame:
    """Each vector with its nearest routing vector (``node``) and the ``distance`` to it."""

    def run(batches):
        for batch in batches:
            distances = root.stored_distances(matrix(batch.column(1), root.width))
            node = distances.argmin(axis=1)
            columns = [*batch.columns, pa.array(node), pa.array(distances[np.arange(len(node)), node])]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "node", "distance"])

    return vectors.mapInArrow(run, "vec_id bigint, vector array<double>, node bigint, distance double")


def visit(queries: DataFrame, leaves: DataFrame, root: Root, k: int) -> DataFrame:
    """The best ``k`` of every page for the queries sent to it (node, page, block, query_id, ...)."""
    keys = ["node", "page", "block"]

    def search(sent: pa.Table, page: pa.Table) -> pa.Table:
        found = [np.empty((3, 0), np.int64)]
        if len(sent) and len(page):
            page = page.sort_by("distance")
            stored, ids = page["distance"].to_numpy(), page["vec_id"].to_numpy()
            repeats = len(np.unique(ids)) < len(ids)
            rows, asked = matrix(page["vector"], root.width), matrix(sent["vector"], root.width)
            node = int(page["node"][0].as_py())
            distance = root.query_distances(asked)[:, node]
            within = sent["within"].to_numpy() + 1e-6 * (1 + np.sqrt(root.longest))
            starts = np.searchsorted(stored, distance - within, "left")
            ends = np.searchsorted(stored, distance + within, "right")
            for query, vector, start, end in zip(sent["query_id"].to_numpy(), asked, starts, ends):
                other = start + np.flatnonzero(ids[start:end] != query)
                scores = inner_products(vector[None, :], rows[other], root.longest)[0]
                best = np.lexsort((ids[other], -scores))
                if repeats:
                    best = best[np.sort(np.unique(ids[other][best], return_index=True)[1])]
                best = best[:k]
                found.append(np.stack([np.full(len(best), query), ids[other][best], scores[best]]))
        return pa.table(dict(zip(["query_id", "vec_id", "score"], np.concatenate(found, axis=1))))

    return (
        queries.groupBy(keys)
        .cogroup(leaves.groupBy(keys))
        .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    )


def best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query, every ``vec_id`` once with its largest score."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(embeddings: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` largest inner products of each query.

    Candidates are all usable rows with another ``vec_id``; ties go to the smaller one. With fewer
    candidates than ``k``, all are returned. A shorter vector counts as filled up with zeros.
    Repeated rows count once; if an id has several vectors, its best pair with the other id counts.
    """
    vectors = whole_vectors(embeddings)
    root = Root(vectors)
    assigned = cut_lineage(assign(vectors, root))
    rings = assigned.groupBy("node").agg(F.count("*"), F.min("distance"), F.max("distance")).collect()
    nodes = {node: (-(-count // PAGE), low, high) for node, count, low, high in rings}
    # The last entry is never looked up; it gives the map a type when there are no vectors.
    pages = F.create_map(*[F.lit(x) for node, ring in [*nodes.items(), (-1, (1,))] for x in (node, ring[0])])

    queries = assigned.where(is_query).dropDuplicates(["vec_id", "vector"]).withColumnRenamed("vec_id", "query_id")
    blocks = -(-queries.count() // QUERY_BLOCK) or 1
    leaves = assigned.withColumn("page", F.pmod(F.xxhash64("vec_id"), pages[F.col("node")])).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    )
    all_pages = F.explode(F.sequence(F.lit(0).cast("long"), pages[F.col("node")].cast("long") - 1))
    block = F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")
    queries = queries.withColumn("block", block).drop("distance")
    own = queries.withColumns({"page": all_pages, "within": F.lit(float("inf"))})
    first = cut_lineage(best(visit(own, leaves, root, k), k).select("query_id", "vec_id", "score", "rank"))
    bound = first.where(F.col("rank") == k).select("query_id", F.col("score").alias("bound"))

    def route(batches):
        """Send each query to the other routing vectors whose ring may hold a better vector."""
        low = np.array([nodes.get(n, (0, np.inf, -np.inf))[1] for n in range(len(root.vectors))])
        high = np.array([nodes.get(n, (0, np.inf, -np.inf))[2] for n in range(len(root.vectors))])
        for batch in batches:
            rows = matrix(batch.column(1), root.width)
            least = batch.column(4).to_numpy(zero_copy_only=False).astype(float)
            squares = (rows * rows).sum(axis=1)
            within = np.sqrt(np.maximum(squares + root.longest - 2 * np.where(np.isnan(least), -np.inf, least), 0))
            distance = root.query_distances(rows)
            reach = within[:, None] + 1e-6 * (1 + np.sqrt(root.longest))
            open_ = (distance - high <= reach) & (low - distance <= reach)
            open_[np.arange(len(rows)), batch.column(2).to_numpy()] = False
            query, node = np.nonzero(open_)
            taken = batch.take(pa.array(query))
            yield pa.RecordBatch.from_arrays(
                [taken.column(0), taken.column(1), pa.array(node), taken.column(3), pa.array(within[query])],
                ["query_id", "vector", "node", "block", "within"],
            )

    others = (
        queries.select("query_id", "vector", "node", "block")
        .join(bound, "query_id", "left")
        .mapInArrow(route, "query_id bigint, vector array<double>, node bigint, block int, within double")
        .withColumn("page", all_pages)
    )
    found = first.drop("rank").unionByName(visit(others, leaves, root, k))
    return best(found, k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest inner products for every hundredth vector, against all vectors."""
    return top_k(table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0, 10)
