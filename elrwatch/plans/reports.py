"""The monitoring reports, composed from the operators.

Each function takes DataFrames and parameters and returns a lazy DataFrame; nothing here reads
the clock, collects messages or writes. The functions in ``elrwatch.plans.catalog`` bind them
to a table folder.

Facility volume (spikes and outages per facility)::

    messages -> split sender -> broadcast join lookup -> distinct (message, clean name)
             -> count per facility and day -> per facility: day-to-count map, dense series
                expanded and EWMA folded in one aggregation -> rounded statistics, bound and
                alert

Data quality (blank fields and lag per facility and day)::

    messages -> parse times, lag -> split sender -> broadcast left join lookup
             -> one aggregation of twelve blank rates and mean lag -> unpivot -> alert

Condition volume (positive results per day over all senders)::

    messages -> exists(observation meets rule) -> count per day -> every day filled
             -> EWMA (grouped map) -> unrounded statistics, bound, alert, day-over-day change
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from elrwatch.functions.dates import as_date, day_range, full_weeks, hl7_date, week_start
from elrwatch.functions.rules import COVID_RULE, Rule, any_observation_matches
from elrwatch.operators import anomaly, conditions, facilities, messages as msg, quality, series

# The monitored season of the stored feed, October to June.
DEFAULT_START = "2023-10-01"
DEFAULT_END = "2024-06-30"

FACILITY = ["clean_facility_name"]

FACILITY_REPORT_COLUMNS = [
    "clean_facility_name",
    "date",
    "count",
    "ewma_pred",
    "difference",
    "percent_difference",
    "standard_deviation",
    "upper_bound",
    "alert",
]

WEEKLY_REPORT_COLUMNS = ["clean_facility_name", "week_start", *FACILITY_REPORT_COLUMNS[2:]]

CONDITION_REPORT_COLUMNS = [
    "condition",
    "date",
    "week",
    "year",
    "count",
    "ewma_pred",
    "difference",
    "standard_deviation",
    "upper_bound",
    "alert",
    "percent_difference",
]

QUALITY_REPORT_COLUMNS = [
    "clean_facility_name",
    "date",
    "message_lag_hours",
    "segment",
    "percent_blank",
    "blank_alert",
]


# Facility volume --------------------------------------------------------------------------


def known_messages(
    messages: DataFrame, lookup: DataFrame, drop_unnamed: bool = True, distinct_input: bool = False
) -> DataFrame:
    """Distinct (message, clean name) rows of listed senders, with facility keys and date.
    ``distinct_input`` says the message rows are already unique (a deduplicated store)."""
    distinct = facilities.known_distinct_messages(
        messages, lookup, drop_unnamed=drop_unnamed, distinct_input=distinct_input
    )
    return distinct.withColumn("date", hl7_date(F.col("MSH_1_6")))


def facility_daily_counts(
    messages: DataFrame, lookup: DataFrame, distinct_input: bool = False
) -> DataFrame:
    """Distinct messages per clean facility name and day (NULL days form a group)."""
    if distinct_input:
        return series.daily_counts(known_messages(messages, lookup, distinct_input=True), FACILITY)
    return series.daily_counts(facilities.distinct_message_days(messages, lookup), FACILITY)


def counts_between(
    messages: DataFrame,
    lookup: DataFrame,
    start: str | dt.date,
    end: str | dt.date,
    distinct_input: bool = False,
) -> DataFrame:
    """``facility_daily_counts`` of the messages sent from ``start`` to ``end``, with a row of its
    own (no day, count 0) for every facility with a message of any date. Other years' messages
    are skipped by the scan, but for their sender."""
    counts = facility_daily_counts(series.sent_between(messages, start, end), lookup, distinct_input)
    names = facilities.known_names(messages, lookup)
    return counts.unionByName(
        names.select(*FACILITY, F.lit(None).cast("date").alias("date"), F.lit(0).cast("long").alias("count"))
    )


def active_facilities(counts: DataFrame) -> DataFrame:
    """Clean names with at least one joined message, any date."""
    return series.series_keys(counts, FACILITY)


def zero_filled_daily_counts(
    counts: DataFrame, start: str | dt.date = DEFAULT_START, end: str | dt.date = DEFAULT_END
) -> DataFrame:
    return series.zero_fill(counts, FACILITY, start, end)


def ewma_method(start: str | dt.date, end: str | dt.date) -> str:
    """The JVM fold for series up to a year long, the grouped map beyond."""
    days = (as_date(end) - as_date(start)).days + 1
    return "fold" if days <= anomaly.FOLD_MAX_LENGTH else "pandas"


def facility_ewma(
    filled: DataFrame, n: int = 10, start: str | dt.date = DEFAULT_START, end: str | dt.date = DEFAULT_END
) -> DataFrame:
    """Unrounded EWMA of each facility's zero-filled series over ``start``..``end``."""
    return anomaly.ewma(filled, FACILITY, n=n, method=ewma_method(start, end))


def modelled_series(
    counts: DataFrame,
    start: str | dt.date,
    end: str | dt.date,
    n: int = 10,
    date: str = "date",
    step_days: int = 1,
) -> DataFrame:
    """Zero-filled facility series with their unrounded EWMA. Up to ``FOLD_MAX_LENGTH``
    periods the series is expanded and folded inside one aggregation per facility; longer
    ranges use the generated grid and the grouped map."""
    periods = (as_date(end) - as_date(start)).days // step_days + 1
    if periods <= anomaly.FOLD_MAX_LENGTH:
        return anomaly.zero_filled_ewma(counts, FACILITY, start, end, n=n, date=date, step_days=step_days)
    filled = series.zero_fill(counts, FACILITY, start, end, date=date, step_days=step_days)
    return anomaly.ewma(filled, FACILITY, order=date, n=n, method="pandas")


def facility_volume_report(
    messages: DataFrame,
    lookup: DataFrame,
    start: str | dt.date = DEFAULT_START,
    end: str | dt.date = DEFAULT_END,
    n: int = 10,
    z: float = anomaly.REPORT_Z,
    digits: int | None = 3,
    distinct_input: bool = False,
) -> DataFrame:
    """Per facility and day: count, EWMA, deviation, upper bound and alert (2 spike, 1 silent).

    ``distinct_input`` skips the whole-row deduplication when the messages come from a table
    that already keeps each message once."""
    counts = counts_between(messages, lookup, start, end, distinct_input)
    modelled = modelled_series(counts, start, end, n=n)
    report = anomaly.volume_statistics(modelled, FACILITY, digits=digits, z=z)
    return report.select(*FACILITY_REPORT_COLUMNS)


def facility_weekly_counts(
    messages: DataFrame, lookup: DataFrame, distinct_input: bool = False
) -> DataFrame:
    """Distinct messages per clean facility name and Monday-to-Sunday week (NULL weeks form a
    group)."""
    daily = facility_daily_counts(messages, lookup, distinct_input)
    weekly = daily.groupBy(*FACILITY, week_start(F.col("date")).alias("week_start"))
    return weekly.agg(F.sum("count").alias("count"))


def facility_volume_report_by_week(
    messages: DataFrame,
    lookup: DataFrame,
    start: str | dt.date = DEFAULT_START,
    end: str | dt.date = DEFAULT_END,
    n: int = 10,
    z: float = anomaly.REPORT_Z,
    digits: int | None = 3,
    distinct_input: bool = False,
) -> DataFrame:
    """The facility volume report on weekly counts, for senders that batch their files by
    week, where daily counts swing between zero and a week's worth.

    Weeks run Monday to Sunday and are labelled by their Monday; only weeks lying wholly
    inside ``start``..``end`` are reported, so every count covers seven days. The model is the
    daily report's: EWMA over ``n`` weeks, rounded statistics, bound and alert (2 spike,
    1 silent week).
    """
    first, last = full_weeks(start, end)
    counts = facility_weekly_counts(messages, lookup, distinct_input=distinct_input)
    modelled = modelled_series(counts, first, last, n=n, date="week_start", step_days=7)
    report = anomaly.volume_statistics(modelled, FACILITY, digits=digits, z=z)
    return report.select(*WEEKLY_REPORT_COLUMNS)


def facility_silent_streaks(
    counts: DataFrame,
    start: str | dt.date = DEFAULT_START,
    end: str | dt.date = DEFAULT_END,
    min_days: int = 1,
) -> DataFrame:
    """Runs of consecutive days on which a known facility sent nothing, at least ``min_days``
    long: first and last day, length, and whether the run is still going at ``end``. The
    volume report marks each such day as silent; this lists the outages themselves."""
    filled = zero_filled_daily_counts(counts, start, end)
    streaks = series.silent_streaks(filled, FACILITY, end)
    return streaks.where(F.col("days") >= min_days)


def facility_day_over_day(filled: DataFrame) -> DataFrame:
    return filled.select(
        *FACILITY, "date", "count", anomaly.day_over_day_change(F.col("count"), FACILITY).alias("change")
    )


def facility_alert_summary(report: DataFrame) -> DataFrame:
    """Days per facility marked as spike (2), silent (1) and normal (0), and the last spike."""
    alert = F.col("alert")
    return report.groupBy(*FACILITY).agg(
        F.count_if(alert == 2).alias("spike_days"),
        F.count_if(alert == 1).alias("silent_days"),
        F.count_if(alert == 0).alias("normal_days"),
        F.max(F.when(alert == 2, F.col("date"))).alias("last_spike"),
    )


def latest_day_alerts(report: DataFrame, day: str | dt.date = DEFAULT_END) -> DataFrame:
    """The report's alerting rows (1 or 2) on ``day``."""
    return report.where((F.col("date") == F.lit(as_date(day))) & F.col("alert").isin(1, 2)).select(
        *FACILITY, "date", "count", "ewma_pred", "upper_bound", "alert"
    )


def facility_lag_percentiles(
    messages: DataFrame,
    lookup: DataFrame,
    distinct_input: bool = False,
    accuracy: int = 10_000,
) -> DataFrame:
    """Timeliness per known facility and Monday-to-Sunday week of the message day (the first
    eight characters of the message time): messages, how many carry both a full message time
    and a full first-observation time (to the second), and the median, 90th percentile and
    largest lag in hours between the two among those.

    Unlike the quality report's mean, a missing time is not counted as a zero lag; it only
    lowers ``timed``. Percentiles come from ``percentile_approx``, a mergeable sketch of fixed
    size, so a busy facility is combined per task before the shuffle; it returns a lag that
    occurs in the data, within 1/``accuracy`` of the exact rank (exact when a group has fewer
    values than ``accuracy``).
    """
    known = known_messages(messages, lookup, distinct_input=distinct_input).withColumnRenamed("date", "day")
    stamped = msg.with_message_timestamps(known)
    seconds = F.timestamp_diff("SECOND", F.col("test_time"), F.col("message_time"))
    lagged = stamped.where(F.col("day").isNotNull()).select(
        *FACILITY,
        week_start(F.col("day")).alias("week_start"),
        (seconds.cast("double") / 3600.0).alias("lag_hours"),
    )
    quantiles = F.percentile_approx("lag_hours", [0.5, 0.9], accuracy)
    return lagged.groupBy(*FACILITY, "week_start").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("lag_hours").alias("timed"),
        quantiles.alias("_q"),
        F.max("lag_hours").alias("max_lag_hours"),
    ).select(
        *FACILITY,
        "week_start",
        "messages",
        "timed",
        F.col("_q")[0].alias("median_lag_hours"),
        F.col("_q")[1].alias("p90_lag_hours"),
        "max_lag_hours",
    )


# Data quality -----------------------------------------------------------------------------


def quality_rows(messages: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every message with date, lag and clean name; unknown senders keep a NULL name and
    repeated lookup rows repeat the message."""
    lagged = msg.with_reporting_lag(messages)
    keyed = facilities.with_facility_keys(lagged)
    return facilities.join_all_facilities(keyed, lookup)


def blank_rates(messages: DataFrame, lookup: DataFrame, blank: str = "null_or_empty") -> DataFrame:
    return quality.blank_rates(quality_rows(messages, lookup), FACILITY + ["date"], blank)


def mean_reporting_lag(messages: DataFrame, lookup: DataFrame) -> DataFrame:
    return quality.mean_reporting_lag(quality_rows(messages, lookup), FACILITY + ["date"])


def data_quality_report(
    messages: DataFrame,
    lookup: DataFrame,
    blank: str = "null_or_empty",
    threshold: float = quality.BLANK_THRESHOLD,
) -> DataFrame:
    """Twelve rows per facility and day: percent blank of each checked field, the day's mean
    lag, and 'alert' when the blank rate reaches ``threshold``.

    ``blank="null"`` with ``threshold=0.2`` reproduces the report as first written, which
    counted only NULL as blank and compared a 0-100 rate with 0.2.
    """
    keys = FACILITY + ["date"]
    rates = quality.quality_aggregate(quality_rows(messages, lookup), keys, blank)
    long = quality.unpivot_blank_rates(rates, keys)
    return quality.blank_alerts(long, threshold).select(*QUALITY_REPORT_COLUMNS)


# Condition volume -------------------------------------------------------------------------


def _condition_grid(counts: DataFrame, labels: list[str], start, end) -> DataFrame:
    spark = counts.sparkSession
    grid = spark.range(1).select(
        F.explode(F.array(*[F.lit(label) for label in labels])).alias("condition"),
    ).select("condition", F.explode(day_range(start, end)).alias("date"))
    in_range = series.filter_date_range(counts, start, end)
    joined = grid.join(in_range, ["condition", "date"], "left")
    return joined.select(
        "condition", "date", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )


def condition_daily_counts(
    messages: DataFrame,
    rules: list[Rule] | None = None,
    start: str | dt.date = DEFAULT_START,
    end: str | dt.date = DEFAULT_END,
) -> DataFrame:
    """(condition, date, week, year, count) for every condition and every day in range."""
    rules = [COVID_RULE] if rules is None else rules
    labels = sorted({r.condition for r in rules})
    dated = conditions.condition_dates(series.sent_between(messages, start, end), rules)
    counts = series.daily_counts(dated, ["condition"])
    filled = _condition_grid(counts, labels, start, end)
    return series.with_calendar(filled).select("condition", "date", "week", "year", "count")


def facility_positive_counts(
    messages: DataFrame, lookup: DataFrame, rule: Rule = COVID_RULE, distinct_input: bool = False
) -> DataFrame:
    """Per known facility and message day (NULL days left out): distinct messages, those with
    one observation meeting ``rule``, and that share in percent.

    The condition report counts positives over all senders; this splits the same count by
    sender, so a spike can be traced to the facilities behind it. One aggregation with partial
    combining, after the same (message, clean name) deduplication as the volume report.
    """
    known = known_messages(messages, lookup, distinct_input=distinct_input).where(
        F.col("date").isNotNull()
    )
    positive = any_observation_matches(F.col("observations"), [rule])
    counts = known.groupBy(*FACILITY, "date").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(positive).alias("positives")
    )
    return counts.select(
        *FACILITY,
        "date",
        "messages",
        "positives",
        (F.col("positives") / F.col("messages") * 100).alias("percent_positive"),
    )


def condition_weekly_counts(daily: DataFrame) -> DataFrame:
    """Daily condition counts summed per calendar week; days counts the dates in the week."""
    return daily.groupBy("condition", "year", "week").agg(
        F.sum("count").cast("long").alias("count"), F.count(F.lit(1)).alias("days")
    )


def condition_model(
    daily: DataFrame, n: int = 10, z: float = anomaly.REPORT_Z, method: str = "pandas"
) -> DataFrame:
    """EWMA, differences, bound and alert per condition series, unrounded, with the change
    from the previous row as percent_difference."""
    modelled = anomaly.ewma(daily, ["condition"], n=n, method=method)
    report = anomaly.volume_statistics(
        modelled, ["condition"], digits=None, z=z, percent_vs="previous"
    )
    return report.select(*CONDITION_REPORT_COLUMNS)


def condition_volume_report(
    messages: DataFrame,
    rules: list[Rule] | None = None,
    start: str | dt.date = DEFAULT_START,
    end: str | dt.date = DEFAULT_END,
    fill: str = "all_days",
    n: int = 10,
    z: float = anomaly.REPORT_Z,
) -> DataFrame:
    """Daily positive messages per condition with EWMA, bound, alert and day-over-day change.

    ``fill="all_days"`` gives every day in range, 0 where nothing was positive.
    ``fill="silent_days"`` reproduces the first version of the report: only days with no
    message of any kind get a 0, and days that had messages but no positive one are absent,
    so the model skips them. That mode takes one rule label.
    """
    rules = [COVID_RULE] if rules is None else rules
    if fill == "all_days":
        daily = condition_daily_counts(messages, rules, start, end)
    elif fill == "silent_days":
        daily = silent_day_counts(messages, rules, start, end)
    else:
        raise ValueError(f"unknown fill {fill!r}; use 'all_days' or 'silent_days'")
    return condition_model(daily, n=n, z=z, method=ewma_method(start, end))


def silent_day_counts(
    messages: DataFrame, rules: list[Rule], start: str | dt.date, end: str | dt.date
) -> DataFrame:
    """Day set of the literal fill mode for one condition label."""
    labels = sorted({r.condition for r in rules})
    if len(labels) != 1:
        raise ValueError("silent_days fill works on one condition label")
    label = labels[0]
    per_day = (
        series.sent_between(messages, start, end).select(
            hl7_date(F.col("MSH_1_6")).alias("date"),
            any_observation_matches(F.col("observations"), rules).alias("positive"),
        )
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("messages"), F.count_if("positive").alias("positives"))
    )
    spark = messages.sparkSession
    spine = spark.range(1).select(F.explode(day_range(start, end)).alias("date"))
    joined = spine.join(series.filter_date_range(per_day, start, end), "date", "left")
    kept = joined.where(F.col("messages").isNull() | (F.col("positives") > 0))
    daily = kept.select(
        F.lit(label).alias("condition"),
        "date",
        F.coalesce(F.col("positives"), F.lit(0)).cast("long").alias("count"),
    )
    return series.with_calendar(daily).select("condition", "date", "week", "year", "count")

