"""Date and time expressions for HL7 time stamps (``yyyyMMddHHmmss[+/-zzzz]``).

Message times are the sender's local wall clock, so they are parsed to dates or to
``timestamp_ntz`` and never shifted by a session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def hl7_date(value: Column) -> Column:
    """Calendar day from the first eight characters read as ``yyyyMMdd``; NULL when those are
    not a valid date. A zone offset, missing seconds or a bare date do not matter."""
    return F.try_to_date(F.substring(value, 1, 8), "yyyyMMdd")


def hl7_timestamp(value: Column) -> Column:
    """Wall-clock ``timestamp_ntz`` from the first fourteen characters read as
    ``yyyyMMddHHmmss``; NULL when there are fewer digits or the value is not a valid time
    (so a time without seconds is NULL)."""
    head = F.substring(value, 1, 14)

    def part(start: int, length: int) -> Column:
        return F.substring(head, start, length).cast("int")

    stamp = F.try_make_timestamp_ntz(
        part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), part(13, 2)
    )
    return F.when(head.rlike(r"^[0-9]{14}$") & (F.substring(head, 13, 2) < F.lit("60")), stamp)


def lag_hours(later_date: Column, earlier_date: Column) -> Column:
    """Hours between two calendar days (a multiple of 24); 0 when either is NULL."""
    return F.coalesce(F.datediff(later_date, earlier_date).cast("double") * 24.0, F.lit(0.0))


def lag_hours_exact(later: Column, earlier: Column) -> Column:
    """Hours between two wall-clock times to the second; 0 when either is NULL."""
    seconds = F.timestamp_diff("SECOND", earlier, later)
    return F.coalesce(seconds.cast("double") / 3600.0, F.lit(0.0))


def calendar_week(day: Column) -> Column:
    """Week of the year where 1-7 January is week 1 and 30-31 December fall in week 53."""
    return (F.floor((F.dayofyear(day) - 1) / 7) + 1).cast("int")


def as_date(value: str | dt.date) -> dt.date:
    """Accept ISO strings or dates for range parameters."""
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def day_range(start: str | dt.date, end: str | dt.date, step_days: int = 1) -> Column:
    """Array of every ``step_days``-th day from start up to end, both included."""
    first, last = as_date(start), as_date(end)
    if last < first:
        raise ValueError(f"date range ends before it starts: {first} > {last}")
    return F.sequence(F.lit(first), F.lit(last), F.expr(f"interval {int(step_days)} day"))


def week_start(day: Column) -> Column:
    """The Monday that starts the day's Monday-to-Sunday week."""
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def full_weeks(start: str | dt.date, end: str | dt.date) -> tuple[dt.date, dt.date]:
    """Mondays starting the first and the last Monday-to-Sunday week lying wholly inside
    start..end, so that every weekly count covers seven days."""
    first, last = as_date(start), as_date(end)
    first_monday = first + dt.timedelta(days=(7 - first.weekday()) % 7)
    last_monday = last - dt.timedelta(days=(last.weekday() + 1) % 7 + 6)
    if last_monday < first_monday:
        raise ValueError(f"no whole week between {first} and {last}")
    return first_monday, last_monday
