"""Every file below a folder, hidden names included, listed and read by tasks.

Spark's own file sources leave out names that start with '_' or '.'. Here a tree is listed level by level:
each round deals the folders found by the last one out to all tasks, so neither the driver nor a single task
walks it, however unevenly it grows. Only a single folder's entries are listed in one place.

Folders are absolute paths or uris of a file system that pyarrow knows (local, HDFS, S3, ...), and must be
the same from all executors.
"""

from __future__ import annotations

import functools

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from elrwatch.session import cut_lineage

LISTING = "path string, modified_at timestamp, length bigint"
# Content read into memory at a time, and by one task.
BATCH_BYTES = 32 * 2**20
TASK_BYTES = 256 * 2**20


def list_folders(folders: DataFrame, root: str) -> DataFrame:
    """The entries of each folder (``path``): path, time, length, and whether it is a folder itself."""

    def entries(batches):
        found, _ = fs.FileSystem.from_uri(root)
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                own = found.get_file_info(fs.FileSelector(folder))
                columns = [
                    pa.array([entry.path for entry in own], pa.string()),
                    pa.array([entry.mtime for entry in own], pa.timestamp("us", "UTC")),
                    pa.array([entry.size for entry in own], pa.int64()),
                    pa.array([entry.type == fs.FileType.Directory for entry in own], pa.bool_()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["path", "modified_at", "length", "is_folder"])

    tasks = folders.sparkSession.sparkContext.defaultParallelism
    return folders.select("path").repartition(tasks).mapInArrow(entries, f"{LISTING}, is_folder boolean")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """``path``, ``modified_at`` and ``length`` of every file at any depth below ``root``; paths have no scheme."""
    _, top = fs.FileSystem.from_uri(root)
    folders, levels = spark.createDataFrame([(top,)], "path string"), []
    while not folders.isEmpty():
        listed = cut_lineage(list_folders(folders, root))
        levels.append(listed.where("NOT is_folder").drop("is_folder"))
        folders = listed.where("is_folder")
    return functools.reduce(DataFrame.unionByName, levels)


def read_contents(listing: DataFrame, root: str) -> DataFrame:
    """``listing`` with the ``content`` of each file, in the layout of a file drop."""

    def read(batches):
        found, _ = fs.FileSystem.from_uri(root)
        for batch in batches:
            start = held = 0
            contents = []
            for place, path in enumerate(batch.column(0).to_pylist(), 1):
                with found.open_input_stream(path) as file:
                    contents.append(file.read())
                held += len(contents[-1])
                if held >= BATCH_BYTES or place == len(batch):
                    rows = batch.slice(start, place - start)
                    yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(contents, pa.binary())], names)
                    start, held, contents = place, 0, []

    names = ["path", "modified_at", "length", "content"]
    total = listing.agg(F.sum("length")).first()[0] or 0
    tasks = max(listing.sparkSession.sparkContext.defaultParallelism, total // TASK_BYTES)
    return listing.select(*names[:3]).repartition(int(tasks)).mapInArrow(read, f"{LISTING}, content binary")
