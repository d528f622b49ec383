"""Message-level operators: repeats, dates, lags and observations of the stored table.

Row equality always means equality in every stored column, observations compared element by
element, with NULL equal to NULL and different from ''. Spark's grouping and ``distinct``
give exactly that. Grouping by whole rows hash-partitions on all columns, so the work spreads
evenly even when one sender or one control ID holds a large share of the rows, and partial
aggregation collapses repeats inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from elrwatch.functions.dates import hl7_date, hl7_timestamp, lag_hours, lag_hours_exact
from elrwatch.functions.rules import COVID_RULE, Rule, pair_matches
from elrwatch.schema import MESSAGE_COLUMNS


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """One copy of each set of rows equal in every stored column."""
    return messages.select(*MESSAGE_COLUMNS).distinct()


def row_copies(messages: DataFrame) -> DataFrame:
    """Distinct rows with ``copies``, the number of times each was stored."""
    return messages.groupBy(*MESSAGE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_groups(messages: DataFrame) -> DataFrame:
    """Rows stored more than once: control ID, sender, message time and copies."""
    return (
        row_copies(messages)
        .where(F.col("copies") > 1)
        .select("MSH_1_9", "MSH_1_3", "MSH_1_6", "copies")
    )


def control_id_conflicts(messages: DataFrame) -> DataFrame:
    """(sender, control ID) pairs used for at least two different messages.

    versions counts distinct rows and rows counts all stored rows; empty control IDs form
    their own group.
    """
    return (
        row_copies(messages)
        .groupBy("MSH_1_3", "MSH_1_9")
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("rows"))
        .where(F.col("versions") >= 2)
    )


def first_observation(observations, number: int = 1):
    """The observation numbered ``number`` (NULL when there is none)."""
    return F.get(F.filter(observations, lambda o: o["obx_num"] == number), 0)


def with_message_date(messages: DataFrame, column: str = "MSH_1_6", name: str = "date") -> DataFrame:
    """Add the message day: the first eight characters as yyyyMMdd, NULL when invalid."""
    return messages.withColumn(name, hl7_date(F.col(column)))


def message_dates(messages: DataFrame) -> DataFrame:
    """(MSH_1_9, MSH_1_6, date) for every stored row."""
    return messages.select("MSH_1_9", "MSH_1_6", hl7_date(F.col("MSH_1_6")).alias("date"))


def with_message_timestamps(messages: DataFrame) -> DataFrame:
    """Add message_time, date, test_time and test_date.

    Both times are the first fourteen characters as yyyyMMddHHmmss (NULL when shorter or
    invalid); the test time comes from the observation numbered 1.
    """
    # The first observation's time is looked up once per row in its own column; written
    # inline, each use of it would search the observation array again.
    test_at = first_observation(F.col("observations"))["observed_at"]
    return (
        messages.withColumn("_test_at", test_at)
        .withColumn("message_time", hl7_timestamp(F.col("MSH_1_6")))
        .withColumn("test_time", hl7_timestamp(F.col("_test_at")))
        .drop("_test_at")
        .withColumn("date", F.to_date("message_time"))
        .withColumn("test_date", F.to_date("test_time"))
    )


def message_timestamps(messages: DataFrame) -> DataFrame:
    return with_message_timestamps(messages).select(
        "MSH_1_9", "message_time", "date", "test_time", "test_date"
    )


def with_reporting_lag(messages: DataFrame, resolution: str = "day") -> DataFrame:
    """Add lag_hours from test to message.

    ``resolution="day"`` takes the difference of the two calendar days (a multiple of 24
    hours); ``"second"`` the difference of the two times. Missing lags are 0 and negative
    lags stay.
    """
    stamped = with_message_timestamps(messages)
    if resolution == "day":
        lag = lag_hours(F.col("date"), F.col("test_date"))
    elif resolution == "second":
        lag = lag_hours_exact(F.col("message_time"), F.col("test_time"))
    else:
        raise ValueError(f"unknown resolution {resolution!r}; use 'day' or 'second'")
    return stamped.withColumn("lag_hours", lag)


def reporting_lag(messages: DataFrame, resolution: str = "day") -> DataFrame:
    return with_reporting_lag(messages, resolution).select("MSH_1_9", "lag_hours")


def extract_observations(messages: DataFrame) -> DataFrame:
    """One row per observation with a test: message keys and the observation as stored."""
    return messages.select(
        "MSH_1_9", "MSH_1_6", "MSH_1_3", F.inline("observations")
    ).where(F.col("test").isNotNull())


RESULT_KEY = ["MSH_1_3", "OBR_1_3", "obx_num", "test"]


def current_results(observations: DataFrame) -> DataFrame:
    """Per lab result (sender, accession number, observation number and test): its first and its latest version, how
    many there are, and when the latest appeared.

    ``observations`` has the key, the ``result`` text (NULL is a version too) and ``seen``, an orderable struct that
    starts with ``modified_at``. A version dates from its first appearance, so an old file sent again does not undo a
    correction. Versions are grouped first, which combines in every task however often one result is sent.
    """
    versions = observations.groupBy(*RESULT_KEY, "result").agg(F.min("seen").alias("seen"))
    return versions.groupBy(*RESULT_KEY).agg(
        F.min_by("result", "seen").alias("first_result"),
        F.max_by("result", "seen").alias("result"),
        F.count(F.lit(1)).alias("versions"),
        F.max("seen")["modified_at"].alias("changed_at"),
    )


def observation_signature_counts(messages: DataFrame) -> DataFrame:
    """Rows per (whole observation list, message day); repeats are counted."""
    return (
        messages.select("observations", hl7_date(F.col("MSH_1_6")).alias("date"))
        .groupBy("observations", "date")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def match_observations(messages: DataFrame, rule: Rule = COVID_RULE) -> DataFrame:
    """Every observation element with ``matched``: its own test and result meet the rule."""
    return messages.select("MSH_1_9", F.inline("observations")).select(
        "MSH_1_9",
        "obx_num",
        "test",
        "result",
        pair_matches(F.col("test"), F.col("result"), rule).alias("matched"),
    )


def result_value_profile(messages: DataFrame, rule: Rule = COVID_RULE) -> DataFrame:
    """Per (test, result) as stored: observations, distinct messages holding the pair, and
    whether the pair meets the rule.

    The stored rows are grouped once with their copy counts; each distinct row then lists each
    of its pairs once for the message count and every element, weighted by copies, for the
    observation count, so both counts come from one aggregation.
    """
    rows = row_copies(messages).select("observations", "copies")
    pairs = rows.select(
        "copies",
        F.transform("observations", lambda o: F.struct(o["test"].alias("test"), o["result"].alias("result"))).alias("pairs"),
    )
    per_row = pairs.select(
        "copies",
        F.posexplode("pairs").alias("pos", "pair"),
        "pairs",
    ).select(
        "copies",
        F.col("pair.test").alias("test"),
        F.col("pair.result").alias("result"),
        (F.array_position("pairs", F.col("pair")) == F.col("pos") + 1).alias("first_in_row"),
    )
    return per_row.groupBy("test", "result").agg(
        F.sum("copies").alias("observations"),
        F.count_if("first_in_row").alias("messages"),
    ).select(
        "test",
        "result",
        "observations",
        "messages",
        pair_matches(F.col("test"), F.col("result"), rule).alias("matched"),
    )
