"""The stored message table and its quarantine table.

The message table is clustered by time: one folder per month of the message time, and inside it rows
sorted by message day (``msg_day``, the first eight characters of MSH_1_6 when they are a date, else
``none``), so a reader that wants some days skips other months by their folder and other days by the
statistics in the files. Each row carries a digest of the whole message. Equal rows share MSH_1_6 and
therefore a day, so an append compares the digests of its rows with those of the days it touches: it
reads one narrow column of a few days, not messages and not the whole history. An append of rows already
stored adds nothing, which makes every load safe to rerun. The table has a single writer at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from elrwatch.functions.dates import hl7_date
from elrwatch.functions.text import row_digest
from elrwatch.schema import ERROR_SCHEMA, MESSAGE_COLUMNS, MESSAGE_SCHEMA
from elrwatch.session import cut_lineage

PARTITION = "msg_part"
DAY = "msg_day"
DIGEST = "digest"

# Characters of the message time that name its partition, per granularity.
GRANULARITY_DIGITS = {"day": 8, "month": 6}


def message_partition(value: Column, granularity: str = "day") -> Column:
    """Partition value of a message time: its day as ``yyyyMMdd`` (or month as ``yyyyMM``), else
    ``none``, so garbage times do not make folders of their own."""
    head = F.substring(value, 1, GRANULARITY_DIGITS[granularity])
    return F.when(hl7_date(value).isNotNull(), head).otherwise(F.lit("none"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet folder exists at ``path`` (resolving a read checks the path)."""
    try:
        spark.read.schema("probe string").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def mark_finished(spark: SparkSession, marker: str) -> None:
    """Record at ``marker`` that the write it stands for is complete. The record is a row of
    its own, since clusters may turn off the marker files that Spark's jobs leave."""
    spark.range(1).coalesce(1).write.mode("overwrite").parquet(marker)


def is_finished(spark: SparkSession, marker: str) -> bool:
    """True when ``mark_finished`` completed; a folder without the row does not count."""
    return path_exists(spark, marker) and not spark.read.schema("id bigint").parquet(marker).isEmpty()


class MessageStore:
    """A deduplicated message table at ``path`` with its quarantine table beside it.

    With ``name`` the table is also registered in the session's catalog, written and read by that name.
    ``granularity`` names the folders: ``"month"`` (the default) or ``"day"``, which suits feeds whose days
    fill many files each. Open an existing table with the granularity it was created with. A store of
    ``digests_only`` remembers which messages it has taken without keeping them.
    """

    def __init__(
        self, spark: SparkSession, path: str, granularity: str = "month", name: str | None = None, digests_only: bool = False
    ):
        if granularity not in GRANULARITY_DIGITS:
            raise ValueError(f"unknown granularity {granularity!r}; use 'day' or 'month'")
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = name
        self.errors_path = self.path + "_errors"
        self.built_path = self.path + "_built"
        self.granularity = granularity
        own = [] if digests_only else list(MESSAGE_SCHEMA.fields)
        marks = [T.StructField(DAY, T.StringType()), T.StructField(DIGEST, T.BinaryType())]
        self.schema = T.StructType([*own, *marks, T.StructField(PARTITION, T.StringType())])

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name) if self.name else path_exists(self.spark, self.path)

    def _stored(self) -> DataFrame:
        return self.spark.table(self.name) if self.name else self.spark.read.schema(self.schema).parquet(self.path)

    def read(self) -> DataFrame:
        """All stored messages."""
        if not self.exists():
            return self.spark.createDataFrame([], MESSAGE_SCHEMA)
        return self._stored().select(*MESSAGE_COLUMNS)

    def stored_digests(self, touched: list[tuple[str, str]]) -> DataFrame:
        """Digests of the messages stored in the given (partition, day) pairs; nothing else is read."""
        parts, days = (sorted(set(values)) for values in zip(*touched))
        return self._stored().where(F.col(PARTITION).isin(parts) & F.col(DAY).isin(days)).select(DIGEST)

    def _marked(self, messages: DataFrame) -> DataFrame:
        """Distinct messages with their day, digest and partition."""
        return messages.select(*MESSAGE_COLUMNS).distinct().select(
            *MESSAGE_COLUMNS,
            message_partition(F.col("MSH_1_6"), "day").alias(DAY),
            row_digest(MESSAGE_COLUMNS).alias(DIGEST),
            message_partition(F.col("MSH_1_6"), self.granularity).alias(PARTITION),
        )

    def _write(self, rows: DataFrame, mode: str) -> int:
        """Write rows into their partitions, sorted by day; returns their number. The rebalance hint lets
        adaptive execution cut each partition into tasks of the advisory size (splitting a busy month, merging
        quiet ones), so each task writes few, full files instead of many small ones."""
        written = Observation()
        placed = rows.select(*self.schema.names).hint("rebalance", PARTITION).sortWithinPartitions(PARTITION, DAY)
        writer = placed.observe(written, F.count(F.lit(1)).alias("rows")).write.mode(mode).partitionBy(PARTITION)
        if self.name:
            writer.format("parquet").option("path", self.path).saveAsTable(self.name)
        else:
            writer.parquet(self.path)
        return written.get["rows"]

    def rewrite_from(self, messages: DataFrame) -> DataFrame:
        """Create the table from ``messages`` with every repeated row kept once."""
        self._write(self._marked(messages), "overwrite")
        mark_finished(self.spark, self.built_path)
        return self.read()

    def build_from(self, history: DataFrame) -> None:
        """Take in ``history`` unless an earlier run finished doing so."""
        if not is_finished(self.spark, self.built_path):
            self.merge(history.limit(0), history)

    def merge(self, messages: DataFrame, history: DataFrame | None = None) -> None:
        """Append the messages not stored yet, to a table that first takes in ``history``.

        A new table is built in one pass from both. A table whose build was stopped half-way
        has no completion record; it gets whatever is missing of both, and keeps what it has.
        """
        if history is None or is_finished(self.spark, self.built_path):
            self.append_new(messages)
            return
        everything = history.select(*MESSAGE_COLUMNS).unionByName(messages.select(*MESSAGE_COLUMNS))
        if self.exists():
            self.append_new(everything)
            mark_finished(self.spark, self.built_path)
        else:
            self.rewrite_from(everything)

    def unseen_rows(self, messages: DataFrame) -> DataFrame | None:
        """The distinct rows of ``messages`` not stored yet, as the table holds them; None without any messages.

        The batch is cut from its lineage first, so the comparison and what follows read it
        once even if an executor is lost. The comparison reads only the touched days.
        """
        batch = cut_lineage(self._marked(messages))
        touched = [tuple(row) for row in batch.select(PARTITION, DAY).distinct().collect()]
        if not touched:
            return None
        return batch.join(self.stored_digests(touched), DIGEST, "left_anti") if self.exists() else batch

    def unseen_by_load(self, messages: DataFrame, load: str) -> DataFrame:
        """Each message not stored yet once, with the first value of the column ``load`` that it has.

        Loads that follow one another so compare with the table once, not once each.
        """
        touched = [
            tuple(row)
            for row in messages.select(
                message_partition(F.col("MSH_1_6"), self.granularity), message_partition(F.col("MSH_1_6"), "day")
            ).distinct().collect()
        ]
        marked = messages.select(
            load,
            *MESSAGE_COLUMNS,
            message_partition(F.col("MSH_1_6"), "day").alias(DAY),
            row_digest(MESSAGE_COLUMNS).alias(DIGEST),
            message_partition(F.col("MSH_1_6"), self.granularity).alias(PARTITION),
        )
        whole = F.struct(load, *MESSAGE_COLUMNS, DAY, PARTITION)
        first = marked.groupBy(DIGEST).agg(F.min(whole).alias("first")).select(DIGEST, "first.*")
        return first.join(self.stored_digests(touched), DIGEST, "left_anti") if touched and self.exists() else first

    def append_unseen(self, new: DataFrame) -> int:
        """Append rows found by ``unseen_rows`` or one load of ``unseen_by_load`` against the table as it is now; returns their number."""
        return self._write(new, "append")

    def append_new(self, messages: DataFrame) -> int:
        """Append the distinct rows of ``messages`` that are not stored yet; returns their number."""
        new = self.unseen_rows(messages)
        return 0 if new is None else self.append_unseen(new)

    def read_errors(self) -> DataFrame:
        if not path_exists(self.spark, self.errors_path):
            return self.spark.createDataFrame([], ERROR_SCHEMA)
        return self.spark.read.schema(ERROR_SCHEMA).parquet(self.errors_path)

    def append_errors(self, errors: DataFrame) -> None:
        """Add quarantine rows for files not quarantined yet (by file_path)."""
        fresh = errors.select("file_path", "error_message").dropDuplicates(["file_path"])
        if path_exists(self.spark, self.errors_path):
            known = self.read_errors().select("file_path")
            fresh = fresh.join(known, "file_path", "left_anti")
        fresh.write.mode("append").parquet(self.errors_path)
