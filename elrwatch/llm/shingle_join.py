"""Exact Jaccard join of documents on word shingles, by vertical partitioning.

Shingles are ordered by a fixed hash, and that order is cut into fragments.

1. Two sets that reach the threshold differ in so few shingles that, with more fragments than
   that, some fragment is the same in both. Each distinct set sends one key per fragment; sets
   that share a key are candidates, and chains of them form clusters. No link leaves a cluster.
2. Sketches that are never further apart than their sets split the clusters further, so that few
   documents are read again.
3. Inside a cluster the partial overlaps of every fragment are counted separately, as products of
   small membership matrices, and summed per pair. Clusters are dealt out in blocks of bounded
   size, one task per pair of blocks, and a task returns only enough links to connect its sets.

Exact copies count as one set throughout, however many there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from elrwatch.llm.components import connected_components
from elrwatch.llm.text import (
    broadcast_if_small,
    distinct,
    mix,
    release_shuffles,
    shingle_hashes,
    small_batches,
    table,
    word_hashes,
    words_of,
)
from elrwatch.session import cut_lineage

# Sets per block; a task holds two blocks.
BLOCK = 1000
# Set sizes fall into classes that grow by this factor; a class shares its number of fragments.
CLASS_GROWTH = 1.35


def fragment_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """One key per fragment, for the set's own size class and the next if it can match there.

    Empty fragments look alike in all sets. There are a few more fragments than the bound asks for,
    so nearly every set can leave out its empty ones: enough others must then agree with a partner.
    """
    size = len(shingles)
    own = int(np.log(size) / np.log(CLASS_GROWTH) + 1e-9)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(shingles, dtype=np.uint64)))
    keys = []
    for klass in (own, own + 1):
        if klass > own and 100 * size < percent * int(CLASS_GROWTH**klass):
            continue
        # Two sets that reach the threshold differ in at most this share of their summed sizes.
        share = (100 - percent) / (100 + percent)
        least, most = CLASS_GROWTH**klass, CLASS_GROWTH ** (klass + 1)
        fragments = int(2 * most * share) + 1
        fragments += 2 + int(1.5 * fragments * np.exp(-least / fragments))
        edges = (np.arange(1, fragments, dtype=np.float64) * (2.0**64 / fragments)).astype(np.uint64)
        cuts = np.concatenate(([0], np.searchsorted(shingles, edges), [size]))
        content = sums[cuts[1:]] - sums[cuts[:-1]]
        key = mix(content + mix(np.arange(fragments, dtype=np.uint64) + np.uint64(klass << 32)))
        filled = cuts[1:] > cuts[:-1]
        differences = int((size + min(100 * size / percent, most)) * share + 1e-6)
        keys.append(key[filled] if fragments - differences > fragments - filled.sum() else key)
    return np.concatenate(keys).view(np.int64)


def parity_sketch(shingles: np.ndarray) -> bytes:
    """Whether each of at least 2n equal parts of the hash range holds an odd number of shingles.

    Every part in which two sketches differ holds a shingle that only one of the sets has.
    """
    bits = max(6, (2 * len(shingles) - 1).bit_length())
    parts = np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.packbits((parts & 1).astype(bool)).tobytes()


def shingle_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (null for an empty set), fragment ``keys``, ``sketch``.

    The last two are null where the same task has already returned the same set.
    """

    def run(batches):
        seen = set()
        for batch in small_batches(batches):
            sizes, ids, keys, sketches = [], [], [], []
            for text in batch.column(1):
                shingles = distinct(shingle_hashes(word_hashes(words_of(text.as_py())), words))
                key = int(mix(shingles).sum(dtype=np.uint64).view(np.int64)) if len(shingles) else None
                fresh = key is not None and key not in seen
                sizes.append(len(shingles))
                ids.append(key)
                keys.append(fragment_keys(shingles, percent) if fresh else None)
                sketches.append(parity_sketch(shingles) if fresh else None)
                if fresh:
                    seen.add(key)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64())]
            columns += [pa.array(keys, pa.list_(pa.int64())), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "keys", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id bigint, n_shingles bigint, set_key bigint, keys array<bigint>, sketch binary"
    )


def candidate_clusters(sets: DataFrame) -> DataFrame:
    """``node`` (a set key) and ``component`` for the sets that share a fragment with another.

    A set that several tasks return sends its keys once per task, which costs less than moving all keys to
    find such sets.
    """
    keyed = sets.select("set_key", "keys").where("keys IS NOT NULL")
    lowest = F.min("set_key").over(Window.partitionBy("key"))
    shared = keyed.select("set_key", F.explode("keys").alias("key")).select("set_key", lowest.alias("lowest"))
    return connected_components(shared.where("set_key <> lowest"))


def connect(linked: np.ndarray) -> list[tuple[int, int]]:
    """Edges that connect what the symmetric matrix ``linked`` connects, one fewer than the nodes."""
    edges, waiting = [], np.ones(len(linked), bool)
    for first in range(len(linked)):
        stack = [first] if waiting[first] else []
        waiting[first] = False
        while stack:
            node = stack.pop()
            reached = np.flatnonzero(linked[node] & waiting)
            waiting[reached] = False
            edges += [(first, int(other)) for other in reached]
            stack += reached.tolist()
    return edges


def overlaps(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """Size of every pair's intersection, summed over fragments of ``width`` shared shingles."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[place] > 1
    owner, place = owner[shared], (np.cumsum(count > 1) - 1)[place[shared]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    edges = np.searchsorted(place, np.arange(0, int(place[-1]) + width + 1 if len(place) else 0, width))
    for start, end in zip(edges, edges[1:]):
        member = np.zeros((len(sets), width), np.float32)
        member[owner[start:end], place[start:end] % width] = 1
        total += member @ member.T
    return total


def linked_pairs(group: pa.Table, percent: int) -> np.ndarray:
    """Which rows' sets reach ``percent``, as a symmetric matrix."""
    sets = [np.frombuffer(s.as_py(), np.uint64) for s in group["shingles"]]
    common = overlaps(sets)
    size = np.array([len(s) for s in sets])
    linked = np.empty(common.shape, bool)
    # Row by row, whole matrices of large integers are never held.
    for row, own in enumerate(common):
        own = own.astype(np.int64)
        linked[row] = 100 * own >= percent * (size[row] + size - own)
    return linked


def in_blocks(members: DataFrame, clusters: DataFrame, together: int = 1) -> GroupedData:
    """``members`` (node, component, ...) grouped so that any two of a cluster meet in some group.

    A cluster is dealt into blocks of about ``BLOCK`` members and every pair of blocks is a group.
    Clusters of one block may share a group, of about ``together`` members, which spares the cost
    of many tiny groups; sets of different clusters never link, so comparing them changes nothing.
    """
    bins = F.lit(clusters.count() // together + 1)
    shared = F.pmod(F.xxhash64("component"), bins) if together > 1 else F.col("component")
    blocks = F.ceil(F.count("*") / F.lit(BLOCK)).cast("int")
    sizes = clusters.groupBy("component").agg(blocks.alias("blocks"))
    return (
        members.join(sizes, "component")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .withColumn("component", F.when(F.col("blocks") > 1, F.col("component")).otherwise(shared))
        .drop("blocks", "block", "other")
        .groupBy("component", "low", "high")
    )


def may_link(sketches: list[bytes], size: np.ndarray, percent: int) -> np.ndarray:
    """Which sets' sizes and parity sketches allow a link, as a symmetric matrix.

    Two sketches are compared in as many parts as the coarser one has. If one is more than twice as
    fine as the other, the sizes alone keep the sets apart.
    """
    bits = [np.unpackbits(np.frombuffer(sketch, np.uint8)) for sketch in sketches]
    widths = np.array([len(own) for own in bits])
    linked = np.zeros((len(size), len(size)), bool)
    for row, own in enumerate(size):
        linked[row] = (100 + percent) * np.abs(size - own) <= (100 - percent) * (size + own)
    for width in np.unique(widths):
        near = np.flatnonzero((widths == width) | (widths == 2 * width))
        # Parts of a finer sketch add up to those of a coarser one.
        odd = np.array([bits[i].reshape(width, -1).sum(axis=1) & 1 for i in near], np.uint8)
        both = np.zeros((len(near), len(near)), np.float32)
        for start in range(0, width, 4096):
            part = odd[:, start : start + 4096].astype(np.float32)
            both += part @ part.T
        ones = both.diagonal()
        for row, shared, own in zip(near, both, ones):
            apart = own + ones - 2 * shared
            linked[row, near] &= (100 + percent) * apart <= (100 - percent) * (size[row] + size[near])
    return linked


def possible_links(sets: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Pairs of set keys that connect all sets whose sizes and sketches allow a link."""

    def verify(group: pa.Table) -> pa.Table:
        keys, size = group["node"].to_numpy(), group["n_shingles"].to_numpy()
        linked = may_link(group["sketch"].to_pylist(), size, percent)
        edges = np.array(connect(linked), np.int64).reshape(-1, 2)
        return pa.table({"a": keys[edges[:, 0]], "b": keys[edges[:, 1]]})

    sketched = sets.where("sketch IS NOT NULL").select(F.col("set_key").alias("node"), "n_shingles", "sketch")
    members = clusters.join(sketched, "node").dropDuplicates(["node"])
    return in_blocks(members, clusters).applyInArrow(verify, "a bigint, b bigint")


def verified_links(docs: DataFrame, sets: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs of set keys that connect all sets linked at ``percent``, checked on whole sets."""
    filled = sets.where("set_key IS NOT NULL")
    holders = filled.groupBy(F.col("set_key").alias("node")).agg(F.min("doc_id").alias("doc_id"))

    def gather(batches):
        for batch in small_batches(batches):
            sets = [distinct(shingle_hashes(word_hashes(words_of(text.as_py())), words)) for text in batch.column(2)]
            columns = [*batch.columns[:2], pa.array([s.tobytes() for s in sets], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["node", "component", "shingles"])

    def verify(group: pa.Table) -> pa.Table:
        keys = group["node"].to_numpy()
        edges = np.array(connect(linked_pairs(group, percent)), np.int64).reshape(-1, 2)
        return pa.table({"a": keys[edges[:, 0]], "b": keys[edges[:, 1]]})

    wanted = broadcast_if_small(clusters.join(holders, "node"))
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id")
    members = texts.select("node", "component", "text").mapInArrow(
        gather, "node bigint, component bigint, shingles binary"
    )
    return in_blocks(members, clusters, together=50).applyInArrow(verify, "a bigint, b bigint")


def link_documents(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable over links.

    Two documents link when 100 * intersection >= ``percent`` * union of their sets of ``words``-word
    shingles. A text with fewer words is one shingle; a null text or one without words has none and
    links to nothing. Every row of ``docs`` (columns doc_id, text) comes back, repeated ones too. A
    row without an id shares the component of its exact copies, or has a null one.
    """
    release_shuffles(docs.sparkSession)
    sets = cut_lineage(shingle_sets(docs, words, percent))
    clusters = cut_lineage(candidate_clusters(sets))
    # The fragment keys are the largest shuffle, and no later step reads them.
    release_shuffles(docs.sparkSession)
    clusters = cut_lineage(connected_components(possible_links(sets, clusters, percent)))
    components = connected_components(verified_links(docs, sets, clusters, words, percent))
    keyed = (
        sets.select("set_key", "doc_id")
        .where("set_key IS NOT NULL")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("smallest"))
        .join(components.withColumnRenamed("node", "set_key"), "set_key", "left")
        .withColumn("component", F.coalesce("component", "set_key"))
    )
    # Few sets have a link, so a component's smallest id is joined to sets, not to documents.
    smallest = keyed.groupBy("component").agg(F.min("smallest").alias("component_id"))
    by_set = keyed.join(smallest, "component").select("set_key", "component_id")
    return sets.join(by_set, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents whose sets of three-word shingles are at least 90% alike."""
    return link_documents(table(spark, root, "documents"), words=3, percent=90)


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each class of near copies, one with the smallest id; columns unchanged.

    Rows without an id come last in their class. Of rows that repeat both id and text any one may
    stay. Rows without words all stay.
    """
    rows = docs.select(F.struct("*").alias("_row")).withColumn("_key", F.xxhash64("_row.doc_id", "_row.text"))
    # The key stands for the id, which can be missing or shared by different texts.
    linked = cut_lineage(
        link_documents(rows.select(F.col("_key").alias("doc_id"), "_row.text"), words, percent)
        .where("n_shingles > 0")
        .groupBy(F.col("doc_id").alias("_key"), "component_id")
        .count()
    )
    classes = linked.groupBy("component_id").agg(F.sum("count").alias("rows")).where("rows > 1")
    copies = broadcast_if_small(linked.join(classes, "component_id").select("_key", "component_id"))
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_key")
    kept = (
        rows.select("_key", "_row.doc_id")
        .join(copies, "_key")
        .groupBy("component_id")
        .agg(F.min(order).alias("first"))
        .select("first._key")
    )
    one_each = rows.join(broadcast_if_small(kept), "_key", "left_semi").dropDuplicates(["_key"])
    return rows.join(copies, "_key", "left_anti").unionByName(one_each).select("_row.*")
