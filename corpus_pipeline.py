"""Preparing a corpus for language-model training: good documents, no copies, no personal data.

Each stage takes the documents that the one before kept and returns them with its decisions
applied; the last returns the packed token sequences. Stages write Parquet, so no stage repeats the
work of an earlier one, and a run that stopped can go on after its last finished stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from elrwatch.llm import line_dedup, packing, personal_data, quality, shingle_join
from elrwatch.session import new_work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_good(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    # A document goes only if nothing is left of it; what is new in a copy stays, however short.
    return line_dedup.without_repeated_lines(docs, least_words=1)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return shingle_join.drop_near_copies(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return personal_data.without_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_copies", keep_one_of_near_copies),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def finished_output(spark: SparkSession, folder: str, name: str) -> str | None:
    """Where a stage has written its whole result under ``folder``, if it has."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}-*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return found[0].getPath().getParent().toString() if found else None


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``; returns the packed pieces.

    Stages write under ``folder``, a new one in the shared work folder unless given. A run with the
    folder of one that stopped skips the stages finished there.
    """
    folder = folder or new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        output = finished_output(spark, folder, name)
        if output is None:
            output = f"{folder}/{name}-{uuid.uuid4().hex[:12]}"
            stage(spark, docs, sf_dir).write.parquet(output)
        docs = spark.read.parquet(output)
    return docs
