"""Classifying messages by reportable condition and counting them per day.

A rule matches a message when one and the same observation has a test matching the rule's
test pattern and a result matching its result pattern. Rule tables are small reference data:
they are read once and each rule becomes a literal regular expression
inside an ``exists`` over the observation array, which keeps matching in the JVM instead of
pairing every message with every rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from elrwatch.functions.dates import hl7_date
from elrwatch.functions.rules import (
    COVID_RULE,
    OTHER_LABEL,
    Rule,
    any_observation_matches,
    pair_matches,
)


def load_rules(rules: DataFrame) -> list[Rule]:
    """Rules of a rule table in a stable order; labels are kept exactly (spaces included)."""
    rows = rules.select("condition", "test_pattern", "result_pattern").distinct().collect()
    return [Rule(*row) for row in sorted(map(tuple, rows))]


def rules_by_condition(rules: list[Rule]) -> dict[str, list[Rule]]:
    grouped: dict[str, list[Rule]] = {}
    for rule in rules:
        grouped.setdefault(rule.condition, []).append(rule)
    return dict(sorted(grouped.items()))


def matched_conditions(observations: Column, rules: list[Rule]) -> Column:
    """Array of the condition labels the message meets (each once)."""
    grouped = rules_by_condition(rules)
    if not grouped:
        return F.array().cast("array<string>")
    hits = [
        F.when(any_observation_matches(observations, group), F.lit(label))
        for label, group in grouped.items()
    ]
    return F.array_compact(F.array(*hits))


def classify_messages(messages: DataFrame, rule: Rule = COVID_RULE) -> DataFrame:
    """(MSH_1_9, date, condition): the rule's label when one observation matches, else
    'other'. Every stored row is kept, repeats included."""
    label = F.when(any_observation_matches(F.col("observations"), [rule]), F.lit(rule.condition))
    return messages.select(
        "MSH_1_9",
        hl7_date(F.col("MSH_1_6")).alias("date"),
        F.coalesce(label, F.lit(OTHER_LABEL)).alias("condition"),
    )


def classify_by_rules(messages: DataFrame, rules: list[Rule]) -> DataFrame:
    """(MSH_1_9, date, condition): one row per condition the message meets, or one 'other'
    row when it meets none."""
    labels = matched_conditions(F.col("observations"), rules)
    labels = F.when(F.size(labels) > 0, labels).otherwise(F.array(F.lit(OTHER_LABEL)))
    return messages.select(
        "MSH_1_9",
        hl7_date(F.col("MSH_1_6")).alias("date"),
        F.explode(labels).alias("condition"),
    )


def positive_dates(messages: DataFrame, rule: Rule = COVID_RULE) -> DataFrame:
    """(date) of every row meeting the rule, repeats kept."""
    return messages.where(any_observation_matches(F.col("observations"), [rule])).select(
        hl7_date(F.col("MSH_1_6")).alias("date")
    )


def condition_dates(messages: DataFrame, rules: list[Rule]) -> DataFrame:
    """(condition, date) for every row and condition it meets, repeats kept."""
    labels = matched_conditions(F.col("observations"), rules)
    return messages.select(
        F.explode(labels).alias("condition"), hl7_date(F.col("MSH_1_6")).alias("date")
    )


def observation_flags(observations: Column, rule: Rule = COVID_RULE) -> Column:
    """Per observation, whether it meets the rule."""
    return F.transform(observations, lambda o: pair_matches(o["test"], o["result"], rule))
