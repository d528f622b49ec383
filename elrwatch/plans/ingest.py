"""Loading message files into the stored message table.

A daily load takes the files modified in the last ``hours`` before ``as_of`` (no upper limit),
leaves out manual uploads, quarantines files whose bytes are not valid UTF-8 (they are still
loaded, with U+FFFD), shreds every message and appends the ones not stored yet. Running it
again with the same inputs changes nothing. A backfill is the same load without the time
window, for a lost day or a restart.

The scan, decode, split and projection of a file drop are one narrow stage; only keeping each
message once shuffles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from elrwatch.functions.text import is_valid_text
from elrwatch.operators import legacy, shred
from elrwatch.schema import MESSAGE_COLUMNS, MESSAGE_SCHEMA
from elrwatch.sources import files as fsrc
from elrwatch.sources import folder
from elrwatch.sources.store import MessageStore


def spread_files(files: DataFrame) -> DataFrame:
    """Spread a file listing over the cluster when it arrives in fewer partitions than there
    are cores (a listing stored as one Parquet row group, say); a large drop read from many
    files is left as it is, since moving the bytes would cost more than it saves."""
    cores = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < cores:
        return files.repartition(cores)
    return files


def eligible_files(
    files: DataFrame,
    as_of: dt.datetime | None = None,
    hours: float | None = 24,
    exclude: str | None = fsrc.MANUAL_UPLOADS,
) -> DataFrame:
    """Files of one load. ``hours=None`` takes every file (a backfill); ``as_of`` defaults to
    the newest modification time in the drop."""
    kept = files
    if hours is not None:
        if as_of is None:
            as_of = fsrc.latest_modification(files)
        if as_of is None:
            return files.limit(0)
        kept = fsrc.filter_recent_files(kept, as_of, hours)
    if exclude:
        kept = fsrc.exclude_paths(kept, exclude)
    return kept


def shred_to_messages(files: DataFrame) -> DataFrame:
    """Every message of the files in the stored layout (no path, no deduplication)."""
    return shred.shred_files(spread_files(files)).select(*MESSAGE_COLUMNS)


def load_files(
    store: MessageStore,
    files: DataFrame,
    as_of: dt.datetime | None = None,
    hours: float | None = 24,
    exclude: str | None = fsrc.MANUAL_UPLOADS,
    history: DataFrame | None = None,
) -> DataFrame:
    """Run one load into ``store`` and return the stored table after it.

    When ``history`` (an existing message table) is given and the table has not taken it in yet,
    the table is built from the distinct rows of the history and the files' messages together;
    otherwise the messages not stored yet are appended.
    """
    batch = eligible_files(files, as_of, hours, exclude)
    store.append_errors(fsrc.undecodable_files(batch))
    store.merge(shred_to_messages(batch), history)
    return store.read()


def ingest_message_files(
    store: MessageStore,
    files: DataFrame,
    history: DataFrame | None = None,
    as_of: dt.datetime | None = None,
    hours: float = 24,
) -> DataFrame:
    """Daily load. When the store does not exist yet it is first built from ``history``
    (an existing message table) with repeats removed."""
    return load_files(store, files, as_of, hours, history=history)


def backfill_message_files(
    store: MessageStore, files: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Load every file of the drop, whatever its age."""
    return load_files(store, files, hours=None, history=history)


def load_folder(store: MessageStore, root: str, work: str, exclude: str | None = fsrc.MANUAL_UPLOADS) -> DataFrame:
    """Load every file below the folder ``root`` into ``store`` and account for each of them.

    Returns, per file: ``path`` below the root, ``length`` in bytes, ``messages`` found in it, and ``status``:
    'excluded' (the path holds ``exclude``; not read), 'no message', 'damaged' (not valid UTF-8; loaded with
    replacement characters and quarantined) or 'loaded'. Files are read once: their messages are staged in the new
    folder ``work``, which the account and the table are then made from.
    """
    spark = store.spark
    listing = folder.list_files(spark, root)
    below = fsrc.path_below(root)
    excluded = below.contains(exclude) if exclude else F.lit(False)
    read = folder.read_contents(listing.where(~excluded), root)
    texts = read.select(below.alias("path"), "length", is_valid_text(F.col("content")).alias("valid"), shred.message_texts(F.col("content")).alias("texts"))
    texts.withColumn("messages", F.size("texts").cast("long")).write.parquet(work)
    staged = spark.read.parquet(work)

    damaged = staged.where("NOT valid").select(F.col("path").alias("file_path"), F.lit(fsrc.DAMAGED).alias("error_message"))
    store.append_errors(damaged)
    split = staged.select("path", F.posexplode("texts").alias("message_no", "message"))
    store.append_new(shred.select_fixed_fields(split))
    status = F.when(F.col("messages") == 0, "no message").when(~F.col("valid"), "damaged").otherwise("loaded")
    left_out = listing.where(excluded).select(
        below.alias("path"), "length", F.lit(0).cast("long").alias("messages"), F.lit("excluded").alias("status")
    )
    return staged.select("path", "length", "messages", status.alias("status")).unionByName(left_out)


def load_by_day(
    store: MessageStore, files: DataFrame, history: DataFrame, work: str, exclude: str | None = fsrc.MANUAL_UPLOADS
) -> DataFrame:
    """Replay the loads of a file drop into ``store``, one per UTC day of ``modified_at``, in order.

    The table first takes in ``history``. Returns one row per day from the first to the last with files: files and
    messages of that day, rows the load appended, and rows stored after it. The drop is shredded once, into the new
    folder ``work`` by day, and compared with the table once: a message belongs to the first load that brings it.
    """
    spark = store.spark
    kept = fsrc.exclude_paths(files, exclude) if exclude else files
    day = F.date_from_unix_date(F.floor(F.unix_seconds("modified_at") / 86_400).cast("int")).alias("load_date")
    found = {row.load_date: row.files for row in kept.groupBy(day).agg(F.count(F.lit(1)).alias("files")).collect()}
    store.build_from(history)
    store.append_errors(fsrc.undecodable_files(kept))
    shredded = shred.shred_files(spread_files(kept.select(day, "content")), keep=["load_date"])
    shredded.select("load_date", *MESSAGE_COLUMNS).write.partitionBy("load_date").parquet(f"{work}/messages")
    date_field = T.StructField("load_date", T.DateType())
    staged = spark.read.schema(T.StructType([*MESSAGE_SCHEMA, date_field])).parquet(f"{work}/messages")
    messages = {row.load_date: row["count"] for row in staged.groupBy("load_date").count().collect()}

    unseen = store.unseen_by_load(staged, "load_date").hint("rebalance", "load_date")
    unseen.write.partitionBy("load_date").parquet(f"{work}/unseen")
    unseen = spark.read.schema(T.StructType([*store.schema, date_field])).parquet(f"{work}/unseen")

    stored, rows = store.read().count(), []
    for number in range((max(found) - min(found)).days + 1 if found else 0):
        date = min(found) + dt.timedelta(days=number)
        appended = store.append_unseen(unseen.where(F.col("load_date") == F.lit(date))) if date in messages else 0
        stored += appended
        rows.append((date, found.get(date, 0), messages.get(date, 0), appended, stored))
    return spark.createDataFrame(rows, "load_date date, files bigint, messages bigint, appended bigint, stored bigint")


def migrate_legacy_messages(
    store: MessageStore, wide: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Convert the wide archive and merge it into the store; rows already stored add
    nothing, so a rerun adds nothing."""
    store.merge(legacy.convert_legacy(wide), history)
    return store.read()


def legacy_already_migrated(wide: DataFrame, stored: DataFrame) -> DataFrame:
    """Converted archive messages equal in every column to a stored row, with how many
    archive rows and stored rows each has."""
    archived = legacy.convert_legacy(wide).select(*MESSAGE_COLUMNS, F.lit(True).alias("_archived"))
    both = archived.unionByName(stored.select(*MESSAGE_COLUMNS, F.lit(False).alias("_archived")))
    counted = both.groupBy(*MESSAGE_COLUMNS).agg(
        F.count_if("_archived").alias("legacy_rows"), F.count_if(~F.col("_archived")).alias("stored_rows")
    )
    return counted.where("legacy_rows > 0 AND stored_rows > 0").select(
        "MSH_1_9", "MSH_1_3", "MSH_1_6", "legacy_rows", "stored_rows"
    )
