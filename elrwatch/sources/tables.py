"""Reading the stored tables and the facility lookup.

A *table folder* holds one Parquet dataset per table, named ``<table>.parquet``. Every reader
takes the folder as an argument and applies the fixed schema, so a reader never infers types
from data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from elrwatch.schema import (
    FACILITY_SCHEMA,
    FILE_SCHEMA,
    MANIFEST_SCHEMA,
    MESSAGE_COLUMNS,
    RULE_SCHEMA,
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_message_table(spark: SparkSession, root: str, name: str = "lab_messages") -> DataFrame:
    """The stored message table: sixteen strings and the nested observations."""
    return read_table(spark, root, name).select(*MESSAGE_COLUMNS)


def read_named_messages(spark: SparkSession, name: str) -> DataFrame:
    """The message table registered in the session's catalog as ``name``."""
    return spark.table(name).select(*MESSAGE_COLUMNS)


def read_legacy_messages(spark: SparkSession, root: str) -> DataFrame:
    """The archive in the old wide layout (fixed fields, then OBX_n_3/5/14)."""
    return read_table(spark, root, "legacy_messages")


def read_message_files(spark: SparkSession, root: str) -> DataFrame:
    """The raw file drop stored as a binary file listing (path, modified_at, length, content)."""
    return spark.read.schema(FILE_SCHEMA).parquet(table_path(root, "message_files"))


def read_file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """What senders say they sent (path, sender, sent_at, byte_count)."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(table_path(root, "file_manifest"))


def read_facility_table(spark: SparkSession, root: str) -> DataFrame:
    """The facility lookup as stored (uncleaned); see ``clean_facility_list``."""
    return spark.read.schema(FACILITY_SCHEMA).parquet(table_path(root, "facility_list"))


def read_condition_rules(spark: SparkSession, root: str) -> DataFrame:
    """Reportable-condition rules (condition, test_pattern, result_pattern)."""
    return spark.read.schema(RULE_SCHEMA).parquet(table_path(root, "condition_rules"))


def read_facility_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a facility list CSV with a header, every value as a string, then clean it."""
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return clean_facility_list(raw.select("facility_name", "CLIA", "clean_facility_name"))


def clean_missing(value):
    """Trim leading and trailing spaces; '' and the literal 'NA' become NULL."""
    trimmed = F.trim(value)
    return F.when(trimmed.isin("", "NA"), F.lit(None).cast("string")).otherwise(trimmed)


def clean_facility_list(facilities: DataFrame) -> DataFrame:
    """The facility lookup as the reports read it: values trimmed, '' and 'NA' as NULL.

    Every row is kept, repeats included; case and inner spaces are untouched.
    """
    return facilities.select(
        *[clean_missing(F.col(c)).alias(c) for c in ("facility_name", "CLIA", "clean_facility_name")]
    )
