"""Looking behind the reports: what a facility's silence held back, which tests made a spike, and how
reporting delays develop.

All work on distinct messages of known facilities, reduced to a digest, the day and what is asked of their
observations before anything is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from elrwatch.functions.dates import hl7_date, hl7_timestamp
from elrwatch.functions.rules import Rule, any_observation_matches
from elrwatch.operators import facilities, series
from elrwatch.operators.long_series import long_ewma
from elrwatch.operators.messages import with_message_timestamps
from elrwatch.plans.reports import DEFAULT_END, DEFAULT_START, FACILITY
from elrwatch.session import cut_lineage

# Days before a spike that show what is usual.
USUAL_DAYS = 7
# Messages that the average reporting lag looks back on.
TREND_MESSAGES = 100
# Results that the average of excess positives looks back on.
DRIFT_RESULTS = 100


def reporting_lag_trend(messages: DataFrame, lookup: DataFrame, n: int = TREND_MESSAGES) -> DataFrame:
    """How late each known facility reports, message by message: hours from the first observation to the message, and
    their moving average over about the last ``n`` messages (NULL for the first ones).

    Each distinct message with both times (to the second) counts once. A facility's series has as many points as it has
    messages, so it is averaged in parts rather than in one task.
    """
    stamped = with_message_timestamps(messages)
    hours = F.timestamp_diff("SECOND", F.col("test_time"), F.col("message_time")) / F.lit(3600.0)
    timed = facilities.distinct_message_digests(stamped, lookup, F.col("message_time"), hours.alias("lag_hours"))
    timed = timed.where(F.col("lag_hours").isNotNull()).drop("date")
    trend = long_ewma(timed, FACILITY, ["message_time", "message_digest"], "lag_hours", n, "lag_trend")
    return trend.select(*FACILITY, "message_time", F.hex("message_digest").alias("message"), "lag_hours", "lag_trend")


def positivity_drift(messages: DataFrame, lookup: DataFrame, rules: list[Rule], n: int = DRIFT_RESULTS) -> DataFrame:
    """How far each known facility's share of positives lies above that of all facilities, per test code and day.

    Each result counts as 1 if it meets one of ``rules``, else 0, less the mean over all facilities' results of the test
    and day. ``drift`` is the moving average of that over the facility's results by time, ``highest`` its greatest value
    of the day; both are NULL before ``n`` results. A large laboratory's results are averaged in parts.
    """
    result = lambda o: F.struct(
        observation_code(o["test"]).alias("test_code"),
        hl7_timestamp(o["observed_at"]).alias("time"),
        any_observation_matches(F.array(o), rules).cast("int").alias("positive"),
    )
    given = F.filter("observations", lambda o: o["result"] != "")
    found = F.filter(F.transform(given, result), lambda r: (r["test_code"] != "") & r["time"].isNotNull())
    known = facilities.distinct_message_digests(messages, lookup, found.alias("found"))
    results = cut_lineage(known.select(*FACILITY, F.inline("found")).withColumn("date", F.to_date("time")))

    # A day's results are counted before they are compared, so a busy test is no large group.
    daily = results.groupBy("test_code", "date").agg(F.avg("positive").alias("usual"))
    excess = results.join(facilities.maybe_broadcast(daily), ["test_code", "date"]).withColumn("excess", F.col("positive") - F.col("usual"))
    drifting = long_ewma(excess, [*FACILITY, "test_code"], ["time", "positive"], "excess", n, "drift", number="place")
    rounded = F.when(F.abs("drift") <= 1e-9, 0.0).otherwise(F.col("drift"))
    return drifting.withColumn("drift", rounded).groupBy(*FACILITY, "test_code", "date").agg(
        F.count(F.lit(1)).alias("results"),
        F.sum("positive").alias("positives"),
        F.max_by("drift", "place").alias("drift"),
        F.max("drift").alias("highest"),
    )


def report_revisions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Facilities and days of the ``new`` volume report whose count or alert differs from the ``old`` one, or that it lacks."""
    before = old.select(*FACILITY, "date", F.col("count").alias("old_count"), F.col("alert").alias("old_alert"))
    after = new.select(*FACILITY, "date", F.col("count").alias("new_count"), F.col("alert").alias("new_alert"))
    same = F.col("old_count").eqNullSafe(F.col("new_count")) & F.col("old_alert").eqNullSafe(F.col("new_alert"))
    joined = after.join(before, [*FACILITY, "date"], "left").where(~same)
    return joined.select(*FACILITY, "date", "old_count", "new_count", "old_alert", "new_alert")


def observation_code(test: Column) -> Column:
    """The part of a test before its first '^', without outer spaces and in upper case."""
    return F.trim(F.upper(F.substring_index(test, "^", 1)))


def outages(days: DataFrame) -> DataFrame:
    """(facility, first_day, last_day, days) of each stretch without messages between two message days.

    ``days`` has one row per facility and day with messages, so the window sorts days, not messages.
    """
    following = F.lead("date").over(Window.partitionBy(*FACILITY).orderBy("date"))
    gaps = days.withColumn("next", following).where(F.datediff("next", "date") > 1)
    return gaps.select(
        *FACILITY,
        F.date_add("date", 1).alias("first_day"),
        F.date_sub("next", 1).alias("last_day"),
        (F.datediff("next", "date") - 1).alias("days"),
    )


def outage_delayed_reports(
    messages: DataFrame,
    lookup: DataFrame,
    rules: list[Rule],
    start: str | dt.date = DEFAULT_START,
    end: str | dt.date = DEFAULT_END,
) -> DataFrame:
    """Per outage of a known facility, the messages that came later with an observation made during it.

    ``delayed`` counts such messages, ``delayed_positive`` those where such an observation meets one of ``rules``, and
    ``longest_delay`` is the most days from one to its message. Outages without any are listed too.
    """
    late = F.filter(
        F.transform(
            "observations",
            lambda o: F.struct(
                hl7_date(o["observed_at"]).alias("observed"), any_observation_matches(F.array(o), rules).alias("positive")
            ),
        ),
        lambda o: o["observed"] < hl7_date(F.col("MSH_1_6")),
    )
    known = facilities.distinct_message_digests(
        series.sent_between(messages, start, end), lookup, F.array_distinct(late).alias("late")
    )
    known = cut_lineage(series.filter_date_range(known, start, end))
    silent = cut_lineage(outages(known.select(*FACILITY, "date").distinct()))

    observed = known.select(*FACILITY, "date", "message_digest", F.inline("late"))
    # An outage ends before the facility's next message day, so a later message is later than all of it.
    held = series.interval_join(observed, silent, FACILITY, "observed", "first_day", "last_day")
    by_message = held.groupBy(*FACILITY, "first_day", "message_digest").agg(
        F.bool_or("positive").alias("positive"), F.max(F.datediff("date", "observed")).alias("delay")
    )
    counted = by_message.groupBy(*FACILITY, "first_day").agg(
        F.count(F.lit(1)).alias("delayed"), F.count_if("positive").alias("delayed_positive"), F.max("delay").alias("longest_delay")
    )
    joined = silent.join(counted, [*FACILITY, "first_day"], "left")
    return joined.fillna(0, ["delayed", "delayed_positive"]).select(
        *FACILITY, "first_day", "last_day", "days", "delayed", "delayed_positive", "longest_delay"
    )


def spike_drivers(messages: DataFrame, lookup: DataFrame, report: DataFrame) -> DataFrame:
    """For each spike of ``report`` (alert 2) and test code of that day: the day's messages with the test, their daily
    mean over the seven days before (days without any count as 0), and the excess of the one over the other.

    Scans skip all days but those. Days without a test have no row; the mean is taken over a range of days rather
    than over rows, so none need be made up.
    """
    spikes = cut_lineage(report.where("alert = 2").select(*FACILITY, "date"))
    wanted = spikes.select(
        *FACILITY, F.explode(F.sequence(F.date_sub("date", USUAL_DAYS), "date")).alias("date")
    ).distinct()
    # The days of a report, whatever the number of messages.
    days = [row.date for row in wanted.select("date").distinct().collect()]

    codes = F.transform("observations", lambda o: observation_code(o["test"]))
    codes = F.array_distinct(F.filter(codes, lambda code: code != ""))
    known = facilities.distinct_message_digests(series.sent_on(messages, days), lookup, codes.alias("codes"))
    tests = known.select(*FACILITY, "date", F.explode("codes").alias("test_code")).groupBy(*FACILITY, "date", "test_code").count()

    before = Window.partitionBy(*FACILITY, "test_code").orderBy(F.unix_date("date")).rangeBetween(-USUAL_DAYS, -1)
    usual = F.coalesce(F.sum("count").over(before), F.lit(0)) / USUAL_DAYS
    compared = tests.join(facilities.maybe_broadcast(wanted), [*FACILITY, "date"]).withColumn("usual", usual)
    found = compared.join(facilities.maybe_broadcast(spikes), [*FACILITY, "date"])
    return found.select(*FACILITY, "date", "test_code", "count", "usual", (F.col("count") - F.col("usual")).alias("excess"))
