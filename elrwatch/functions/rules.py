"""Condition rules: a test pattern and a result pattern that must both match one observation.

Patterns are Java regular expressions searched anywhere in the text (``rlike``); ``(?i)`` makes
them ignore case. A NULL test or result never matches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The default COVID-positive rule. The test pattern finds SARS-CoV-2 test names; the result
# pattern accepts results that start with a positive word or contain "positive" anywhere.
# Because "^" anchors the first alternatives, coded results such as "260373001^Detected^SCT"
# are missed, while "SARS-CoV-2 not detected" and "Gram positive" match; the rule is kept as
# published so counts stay comparable over time.
COVID_LABEL = "COVID positive"
COVID_TEST_PATTERN = "(?i)cov|sars coronavirus|sars-related coronavirus"
COVID_RESULT_PATTERN = "(?i)^(detected|identified|sars-cov-2|covid 19 detected)|positive"

OTHER_LABEL = "other"


@dataclass(frozen=True)
class Rule:
    condition: str
    test_pattern: str
    result_pattern: str


COVID_RULE = Rule(COVID_LABEL, COVID_TEST_PATTERN, COVID_RESULT_PATTERN)


def pair_matches(test: Column, result: Column, rule: Rule) -> Column:
    """True when the test and the result both match the rule; False (never NULL) otherwise."""
    return F.coalesce(
        test.rlike(rule.test_pattern) & result.rlike(rule.result_pattern), F.lit(False)
    )


def any_observation_matches(observations: Column, rules: list[Rule]) -> Column:
    """True when a single observation meets one of the rules."""
    if not rules:
        return F.lit(False)

    def hit(o: Column) -> Column:
        cond = pair_matches(o["test"], o["result"], rules[0])
        for rule in rules[1:]:
            cond = cond | pair_matches(o["test"], o["result"], rule)
        return cond

    return F.coalesce(F.exists(observations, hit), F.lit(False))
