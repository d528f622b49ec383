"""People behind the messages: disease cases, and details known from their other messages.

A person is a last name, a first name (both without outer spaces and in upper case) and a birth date.
Messages lacking one of the three can't be told apart by person.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from elrwatch.functions.dates import hl7_date
from elrwatch.functions.rules import Rule
from elrwatch.operators.conditions import matched_conditions
from elrwatch.operators.quality import is_blank
from elrwatch.schema import FIXED_FIELDS, MESSAGE_COLUMNS

PERSON = ["last_name", "first_name", "birth_date"]

# Positives up to this many days after a case's first one belong to it.
CASE_DAYS = 90

# Details that a person's other messages may fill, in the order they are reported.
DETAILS = ["PID_1_22", "PID_1_10", "PID_1_8", "PID_1_11", "PID_1_13"]


def with_person(messages: DataFrame) -> DataFrame:
    """Add last_name, first_name and birth_date; what is missing or invalid is NULL."""
    name = F.split("PID_1_5", r"\^")

    def part(number: int) -> Column:
        return F.nullif(F.upper(F.trim(F.get(name, number))), F.lit(""))

    return messages.withColumns({"last_name": part(0), "first_name": part(1), "birth_date": hl7_date(F.col("PID_1_7"))})


def is_identified() -> Column:
    """True for rows of ``with_person`` that have all three parts."""
    return F.col("last_name").isNotNull() & F.col("first_name").isNotNull() & F.col("birth_date").isNotNull()


def positive_messages(messages: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per message and condition it is positive for, with its person and ``date``."""
    positives = messages.withColumn("condition", F.explode(matched_conditions(F.col("observations"), rules)))
    return with_person(positives).withColumn("date", hl7_date(F.col("MSH_1_6")))


def is_assignable() -> Column:
    """True for positives that can belong to a case: of a known person and on a valid day."""
    return is_identified() & F.col("date").isNotNull()


def condition_cases(positives: DataFrame, days: int = CASE_DAYS) -> DataFrame:
    """One row per case: condition, person, first_date, last_date and positive_days (different dates).

    A person's earliest positive opens a case, which takes the positives up to ``days`` days after it; the next one
    opens another. So where a case ends depends on where it began, not on the gap between two positives. Repeats fold
    before anything is shuffled, and a person's dates are at most as many as the calendar has.
    """
    dates = positives.where(is_assignable()).groupBy("condition", *PERSON).agg(F.sort_array(F.collect_set("date")).alias("dates"))

    def add_opening(openings: Column, date: Column) -> Column:
        belongs = date <= F.date_add(F.get(openings, F.size(openings) - 1), days)
        return F.when((F.size(openings) > 0) & belongs, openings).otherwise(F.concat(openings, F.array(date)))

    def case(dates: Column, opening: Column) -> Column:
        own = F.filter(dates, lambda date: date.between(opening, F.date_add(opening, days)))
        return F.struct(
            opening.alias("first_date"), F.array_max(own).alias("last_date"), F.size(own).cast("long").alias("positive_days")
        )

    openings = F.aggregate("dates", F.array().cast("array<date>"), add_opening)
    opened = dates.withColumn("openings", openings)
    cases = F.transform("openings", lambda opening: case(F.col("dates"), opening))
    return opened.select("condition", *PERSON, F.inline(cases))


def known_details(messages: DataFrame) -> DataFrame:
    """Per person, the value of each detail found in most of their messages (ties: the first by code point).

    Messages equal in all text columns count once. All details go through one aggregation, as rows of their own.
    """
    people = with_person(messages.select(*FIXED_FIELDS).distinct()).where(is_identified())
    values = F.array(*[F.struct(F.lit(name).alias("detail"), F.col(name).alias("value")) for name in DETAILS])
    counted = (
        people.select(*PERSON, F.inline(values)).where(~is_blank(F.col("value"))).groupBy(*PERSON, "detail", "value").count()
    )
    order = F.struct(-F.col("count"), "value")
    return counted.groupBy(*PERSON).agg(
        *[F.min_by(F.when(F.col("detail") == name, F.col("value")), F.when(F.col("detail") == name, order)).alias(f"known_{name}") for name in DETAILS]
    )


def fill_patient_details(messages: DataFrame, sources: DataFrame) -> DataFrame:
    """``messages`` with blank details filled from the same person's messages in ``sources``, and ``filled``, the
    names of the columns filled. Rows stay as they are otherwise, repeats included.

    Only rows that lack something and name a person are joined; the others stay where they are.
    """
    people = with_person(messages.select(*MESSAGE_COLUMNS))
    lacking = F.exists(F.array(*DETAILS), lambda value: is_blank(value))
    wanting = F.coalesce(is_identified() & lacking, F.lit(False))
    joined = people.where(wanting).join(known_details(sources), PERSON, "left")
    fills = {name: is_blank(F.col(name)) & F.col(f"known_{name}").isNotNull() for name in DETAILS}
    columns = [F.when(fills[name], F.col(f"known_{name}")).otherwise(F.col(name)).alias(name) if name in fills else F.col(name) for name in MESSAGE_COLUMNS]
    filled = F.array_compact(F.array(*[F.when(fills[name], F.lit(name)) for name in DETAILS]))
    rest = people.where(~wanting).select(*MESSAGE_COLUMNS, F.array().cast("array<string>").alias("filled"))
    return joined.select(*columns, filled.alias("filled")).unionByName(rest)
