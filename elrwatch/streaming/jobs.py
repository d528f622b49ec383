"""Structured Streaming versions of the load and the daily counts.

Every query keeps its progress in a checkpoint folder, so a stopped query resumes where it
left off and each file or row is processed once. Sinks are chosen to make replays harmless:

* the message load runs ``foreachBatch`` into ``MessageStore.append_new``, which appends only
  rows not stored yet, so a replayed batch adds nothing;
* the quarantine stream appends to a Parquet file sink, which is exactly-once through its
  own commit log;
* the facility count stream remembers a digest of each message through the same kind of store and
  writes the counts of the messages a batch newly brings, so its state lives on storage, not in memory,
  and a batch costs what its own rows cost;
* the condition count stream keeps one state row per day (a late message updates its day
  without limit) and writes the new totals of the days each batch changed;
* both write one folder per batch, which a replay writes again, and combine them when reading.

The model itself (EWMA, bounds, alerts) is recomputed in batch from the daily counts: its
standard deviation covers the whole series, so every new day restates every earlier bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from elrwatch.functions.dates import hl7_date
from elrwatch.functions.rules import COVID_RULE, Rule, any_observation_matches
from elrwatch.functions.text import is_valid_text
from elrwatch.operators import facilities
from elrwatch.plans.ingest import shred_to_messages
from elrwatch.schema import ERROR_SCHEMA, FILE_SCHEMA, MESSAGE_SCHEMA
from elrwatch.session import cut_lineage
from elrwatch.sources import files as fsrc
from elrwatch.sources.store import MessageStore, is_finished, mark_finished, path_exists


def read_file_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A stream of a stored file listing (Parquet with path, modified_at, length, content)."""
    reader = spark.readStream.schema(FILE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def read_drop_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """A stream of new files arriving under a folder tree, oldest first."""
    reader = (
        spark.readStream.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("latestFirst", False)
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(root).select(
        "path", F.col("modificationTime").alias("modified_at"), "length", "content"
    )


def read_message_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A stream of rows appended to a message table stored as Parquet."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_message_ingest(
    stream: DataFrame, store: MessageStore, checkpoint: str, exclude: str | None = fsrc.MANUAL_UPLOADS
) -> DataFrame:
    """Shred each new file once and append its messages not stored yet; manual uploads are
    skipped and loaded files that are not valid UTF-8 are quarantined beside the table, as in
    the batch load. Returns the stored table after the stream caught up."""

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        kept = fsrc.exclude_paths(batch, exclude) if exclude else batch
        store.append_errors(fsrc.undecodable_files(kept))
        store.append_new(shred_to_messages(kept))

    _run(stream.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint))
    return store.read()


def stream_ingest_errors(stream: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Append (file_path, error_message) for every streamed file that is not valid UTF-8."""
    errors = stream.where(~is_valid_text(F.col("content"))).select(
        F.col("path").alias("file_path"),
        F.lit("content is not valid UTF-8; loaded with replacement characters").alias(
            "error_message"
        ),
    )
    _run(
        errors.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    spark = stream.sparkSession
    if not path_exists(spark, sink):
        return spark.createDataFrame([], ERROR_SCHEMA)
    return spark.read.schema(ERROR_SCHEMA).parquet(sink)


COUNT_SCHEMA = "clean_facility_name string, date date, count bigint"


def batch_folder(path: str, batch_id: int) -> str:
    """Where a batch keeps its result. A batch only ever writes its own folder, so a stop at any
    moment leaves the results of earlier batches as they are."""
    return f"{path.rstrip('/')}/batch={batch_id}"


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The results of all batches, with the ``batch`` that wrote each row."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], f"{schema}, batch bigint")
    return spark.read.schema(f"{schema}, batch bigint").parquet(path)


def stream_daily_counts(
    stream: DataFrame, lookup: DataFrame, store: MessageStore, counts_path: str, checkpoint: str
) -> DataFrame:
    """Current distinct messages per clean facility name and day.

    Repeats are removed by the message store rather than by streaming state. Each batch:

    1. finds its distinct rows that are not stored yet, comparing with the stored day
       partitions it touches;
    2. writes the counts of those rows per facility and day to a folder of its own and records
       that they are complete (a replay of a batch that got this far keeps them, so rows stored
       by an attempt that failed later are still counted, once);
    3. appends the rows to ``store``, of which digests are enough (``digests_only``).

    The current counts are the sums over all batches. The work of a batch grows with the batch
    (plus the stored days it touches), not with the history, and a message weeks late updates its
    own day. Counts cover the messages stored through this stream.
    """
    spark = stream.sparkSession
    table = lookup.select("facility_name", "CLIA", "clean_facility_name").where(
        F.col("clean_facility_name").isNotNull()
    ).distinct()

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        compared = store.exists()
        new = store.unseen_rows(batch)
        if new is None:
            return
        if compared:
            # The rows come from a comparison with stored days and feed both the counts and
            # the append, so they are materialised once (the batch itself already is).
            new = cut_lineage(new)
        counted = batch_folder(checkpoint.rstrip("/") + "_counted", batch_id)
        if not is_finished(spark, counted):
            counts = (
                facilities.join_known_facilities(facilities.with_facility_keys(new), table)
                .withColumn("date", hl7_date(F.col("MSH_1_6")))
                .where(F.col("date").isNotNull())
                .groupBy("clean_facility_name", "date")
                .agg(F.count(F.lit(1)).alias("count"))
            )
            counts.write.mode("overwrite").parquet(batch_folder(counts_path, batch_id))
            mark_finished(spark, counted)
        store.append_unseen(new)

    _run(stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint))
    counts = read_batches(spark, counts_path, COUNT_SCHEMA)
    return counts.groupBy("clean_facility_name", "date").agg(F.sum("count").alias("count"))


def stream_condition_counts(
    stream: DataFrame, sink: str, checkpoint: str, rule: Rule = COVID_RULE
) -> DataFrame:
    """Current count of rows meeting the rule per message day; repeats count each time.

    The streaming state holds one running count per day, so a row arriving weeks late updates
    its own day. Each batch writes the new totals of the days it changed to a folder of its own;
    a day's current count is the one from its latest batch.
    """
    counts = (
        stream.where(any_observation_matches(F.col("observations"), [rule]))
        .select(hl7_date(F.col("MSH_1_6")).alias("date"))
        .where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("count"))
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(sink, batch_id))

    _run(
        counts.writeStream.outputMode("update").foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    )
    written = read_batches(stream.sparkSession, sink, "date date, count bigint")
    return written.groupBy("date").agg(F.max_by("count", "batch").alias("count"))
