"""Daily series: counting, calendars and gap filling.

After counting, a series table has one row per key and day, so its size depends on the number
of facilities (or conditions) and days, not on the number of messages. Grids are generated
with ``explode(sequence(...))`` per key rather than joined, so no cross join is planned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from elrwatch.functions.dates import as_date, calendar_week, day_range
from elrwatch.operators.facilities import maybe_broadcast


def daily_counts(df: DataFrame, keys: list[str], date: str = "date") -> DataFrame:
    """Rows per key and day; NULL keys and dates form their own groups."""
    return df.groupBy(*keys, date).agg(F.count(F.lit(1)).alias("count"))


def series_keys(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct keys seen in a count table (any date, NULL dates included)."""
    return counts.select(*keys).distinct()


def date_spine(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One row per day from start to end, both included."""
    return spark.range(1).select(F.explode(day_range(start, end)).alias("date"))


def filter_date_range(df: DataFrame, start: str | dt.date, end: str | dt.date, date: str = "date") -> DataFrame:
    """Keep start <= date <= end; NULL dates drop out."""
    return df.where(F.col(date).between(F.lit(as_date(start)), F.lit(as_date(end))))


def sent_between(messages: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Messages whose time may fall on a day from ``start`` to ``end``, by comparing its text
    (``yyyyMMdd...``). Scans can skip by that, which they cannot by a parsed date; what is kept
    still needs the exact filter."""
    after = as_date(end) + dt.timedelta(days=1)
    time = F.col("MSH_1_6")
    return messages.where((time >= f"{as_date(start):%Y%m%d}") & (time < f"{after:%Y%m%d}"))


def sent_on(messages: DataFrame, days: list[dt.date]) -> DataFrame:
    """``sent_between`` for each stretch of ``days``, so that scans skip what lies between them."""
    stretches: list[list[dt.date]] = []
    for day in sorted(set(days)):
        if stretches and (day - stretches[-1][1]).days == 1:
            stretches[-1][1] = day
        else:
            stretches.append([day, day])
    time, wanted = F.col("MSH_1_6"), F.lit(False)
    for first, last in stretches:
        wanted = wanted | ((time >= f"{first:%Y%m%d}") & (time < f"{last + dt.timedelta(days=1):%Y%m%d}"))
    return messages.where(wanted)


def interval_join(
    points: DataFrame, intervals: DataFrame, keys: list[str], point: str, start: str, end: str, bucket_days: int = 7
) -> DataFrame:
    """Each row of ``points`` with each interval of the same ``keys`` whose days include its ``point``.

    Intervals are listed once per bucket of ``bucket_days`` they touch, and both sides meet on keys and
    bucket: no row is compared with all intervals of its key, and a busy key is spread over its buckets.
    Intervals within the size limit for lookups are broadcast instead, which leaves the points in place.
    """
    bucket = lambda day: F.floor(F.unix_date(day) / bucket_days)
    dealt = intervals.withColumn("_bucket", F.explode(F.sequence(bucket(F.col(start)), bucket(F.col(end)))))
    joined = points.withColumn("_bucket", bucket(F.col(point))).join(maybe_broadcast(dealt), [*keys, "_bucket"])
    return joined.where(F.col(point).between(F.col(start), F.col(end))).drop("_bucket")


def zero_fill(
    counts: DataFrame,
    keys: list[str],
    start: str | dt.date,
    end: str | dt.date,
    date: str = "date",
    step_days: int = 1,
) -> DataFrame:
    """Dense key x period grid from ``start`` to ``end`` with 0 where a key has no count.

    Periods are every ``step_days``-th day from ``start`` (days by default; 7 for weeks
    labelled by their first day). Every key present in ``counts`` (whatever its dates) gets
    every period, including periods before its first row; dates outside the range add
    nothing.
    """
    spine = day_range(start, end, step_days)
    grid = series_keys(counts, keys).select(*keys, F.explode(spine).alias(date))
    in_range = filter_date_range(counts, start, end, date).select(*keys, date, "count")
    joined = grid.join(in_range, [*keys, date], "left")
    return joined.select(*keys, date, F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def keyed_zero_fill(
    counts: DataFrame, keys_df: DataFrame, keys: list[str], start: str | dt.date, end: str | dt.date
) -> DataFrame:
    """As ``zero_fill``, with the series keys given explicitly (for example every condition of
    a rule table, whether or not it matched anything)."""
    grid = keys_df.select(*keys).distinct().select(*keys, F.explode(day_range(start, end)).alias("date"))
    in_range = filter_date_range(counts, start, end).select(*keys, "date", "count")
    joined = grid.join(in_range, [*keys, "date"], "left")
    return joined.select(*keys, "date", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def with_calendar(df: DataFrame, date: str = "date") -> DataFrame:
    """Add ``week`` (1-7 January is week 1) and ``year``."""
    return df.withColumn("week", calendar_week(F.col(date))).withColumn(
        "year", F.year(F.col(date)).cast("int")
    )


def silent_streaks(filled: DataFrame, keys: list[str], end: str | dt.date, date: str = "date") -> DataFrame:
    """Maximal runs of consecutive zero-count days per key in a zero-filled daily series:
    (keys..., first_day, last_day, days, ongoing), where ``ongoing`` says the run reaches
    ``end``.

    Consecutive days share ``date - (row number among the key's zero days)``, so each run is
    one group; the row numbers come from a window partitioned by the key, whose size is the
    number of days in the series, not the number of messages.
    """
    zeros = filled.where(F.col("count") == 0).select(*keys, date)
    order = Window.partitionBy(*keys).orderBy(date)
    runs = zeros.withColumn("_run", F.date_sub(F.col(date), F.row_number().over(order).cast("int")))
    return runs.groupBy(*keys, "_run").agg(
        F.min(date).alias("first_day"),
        F.max(date).alias("last_day"),
        F.count(F.lit(1)).alias("days"),
    ).select(
        *keys,
        "first_day",
        "last_day",
        "days",
        (F.col("last_day") == F.lit(as_date(end))).alias("ongoing"),
    )
