"""The raw file drop: listing, time window, path exclusion, quarantine and manifest checks.

A file drop is a DataFrame with the columns of Spark's ``binaryFile`` source
(``path, modified_at, length, content``). It can come from a folder tree
(``read_file_drop``) or from a stored listing (``read_message_files``); everything after
the read is the same.
"""

from __future__ import annotations

import datetime as dt

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from elrwatch.functions.text import decode_text, is_valid_text
from elrwatch.sources.folder import list_files

MANUAL_UPLOADS = "Manual Uploads"
DAMAGED = "content is not valid UTF-8; loaded with replacement characters"


def as_utc(moment: dt.datetime) -> dt.datetime:
    """``moment`` with a time zone; one without is taken as UTC, never as the machine's zone."""
    return moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)


def read_file_drop(
    spark: SparkSession, root: str, modified_after: dt.datetime | None = None
) -> DataFrame:
    """Read every file under ``root`` whole, whatever its extension or folder depth.

    ``modified_after`` prunes the listing before any bytes are read; Spark's option is strict,
    so it is moved one second earlier and the exact cut is left to ``filter_recent_files``.
    Spark's listing skips names that start with '_' or '.'; ``skipped_files`` names them.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if modified_after is not None:
        earlier = as_utc(modified_after).astimezone(dt.timezone.utc) - dt.timedelta(seconds=1)
        reader = reader.option("modifiedAfter", earlier.strftime("%Y-%m-%dT%H:%M:%S")).option("timeZone", "UTC")
    files = reader.load(root)
    return files.select(
        "path", F.col("modificationTime").alias("modified_at"), "length", "content"
    )


def skipped_files(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine rows (file_path, error_message) for files under ``root`` that Spark does not list
    because their name, or that of a folder above them, starts with '_' or '.'.

    ``elrwatch.sources.folder`` reads such files too; see ``load_folder``.
    """
    return list_files(spark, root).where(path_below(root).rlike("/[_.]")).select(
        F.col("path").alias("file_path"),
        F.lit("name starts with '_' or '.', which Spark does not list; not loaded").alias("error_message"),
    )


def path_below(root: str) -> Column:
    """The part of ``path`` below the folder ``root``, with a leading slash."""
    _, top = fs.FileSystem.from_uri(root)
    return F.substring("path", len(top.rstrip("/")) + 1, 2**31 - 1)


def scan_message_files(files: DataFrame) -> DataFrame:
    """One row per file with its content decoded as normalised text.

    Invalid UTF-8 becomes U+FFFD and CRLF or lone CR become LF; nothing else changes.
    """
    return files.select("path", "modified_at", "length", decode_text(F.col("content")).alias("text"))


def filter_recent_files(
    files: DataFrame, as_of: dt.datetime, hours: float = 24
) -> DataFrame:
    """Keep files modified at or after ``as_of - hours``; later files stay too."""
    cutoff = as_utc(as_of) - dt.timedelta(hours=hours)
    return files.where(F.col("modified_at") >= F.lit(cutoff))


def exclude_paths(files: DataFrame, contains: str = MANUAL_UPLOADS) -> DataFrame:
    """Drop files whose path holds ``contains`` (case-sensitive)."""
    return files.where(~F.col("path").contains(contains))


def recent_files(
    files: DataFrame, as_of: dt.datetime, hours: float = 24, exclude: str | None = MANUAL_UPLOADS
) -> DataFrame:
    """Files in the look-back window, manual uploads excluded: (path, modified_at)."""
    kept = filter_recent_files(files, as_of, hours)
    if exclude:
        kept = exclude_paths(kept, exclude)
    return kept.select("path", "modified_at")


def latest_modification(files: DataFrame) -> dt.datetime | None:
    """The newest ``modified_at`` in the drop, used as the default clock of a daily load."""
    micros = files.agg(F.unix_micros(F.max("modified_at"))).first()[0]
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return None if micros is None else epoch + dt.timedelta(microseconds=micros)


def undecodable_files(files: DataFrame) -> DataFrame:
    """(file_path, error_message) for each file whose bytes are not valid UTF-8."""
    return files.where(~is_valid_text(F.col("content"))).select(
        F.col("path").alias("file_path"),
        F.lit(DAMAGED).alias("error_message"),
    )


def ingest_errors(files: DataFrame, manifest: DataFrame | None = None) -> DataFrame:
    """Quarantine list: one row per problem file, whatever its number of problems.

    A file is a problem when its content is not valid UTF-8 (it is still loaded), when the
    manifest lists it but it never arrived, or when it arrived shorter than announced.
    Messages of all problems of one file are joined with '; '.
    """
    problems = files.select(
        F.col("path").alias("file_path"),
        F.when(~is_valid_text(F.col("content")), F.lit("content is not valid UTF-8")).alias(
            "bad_text"
        ),
        F.col("length"),
    )
    if manifest is None:
        return problems.where(F.col("bad_text").isNotNull()).select(
            "file_path", F.col("bad_text").alias("error_message")
        )
    announced = manifest.select(F.col("path").alias("file_path"), "byte_count")
    joined = problems.join(announced, "file_path", "full")
    missing = F.when(F.col("length").isNull(), F.lit("listed in the manifest but never arrived"))
    short = F.when(
        F.col("length") < F.col("byte_count"),
        F.concat(
            F.lit("truncated: "),
            F.col("length").cast("string"),
            F.lit(" of "),
            F.col("byte_count").cast("string"),
            F.lit(" bytes arrived"),
        ),
    )
    message = F.concat_ws("; ", F.col("bad_text"), missing, short)
    return joined.select("file_path", message.alias("error_message")).where(
        F.col("error_message") != ""
    )


def manifest_reconciliation(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Announced files against arrived files, one row per path in either.

    status is 'missing' (only announced), 'unlisted' (only arrived), 'truncated' (arrived
    shorter), 'oversize' (arrived longer) or 'ok'.
    """
    arrived = files.select("path", "length")
    announced = manifest.select("path", "byte_count")
    joined = announced.join(arrived, "path", "full")
    status = (
        F.when(F.col("length").isNull(), "missing")
        .when(F.col("byte_count").isNull(), "unlisted")
        .when(F.col("length") < F.col("byte_count"), "truncated")
        .when(F.col("length") > F.col("byte_count"), "oversize")
        .otherwise("ok")
    )
    return joined.select("path", status.alias("status"), "byte_count", "length")
