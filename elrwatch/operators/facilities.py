"""Matching senders to the facility lookup.

The sending facility (MSH-4, stored as ``MSH_1_3``) is ``name^CLIA^id type``. Messages are
matched to the cleaned lookup on (facility_name, CLIA), case-sensitive, with NULL matching
NULL. The lookup is a fixed-size reference table, so it is broadcast after its size is
checked; a lookup beyond the limit falls back to a shuffled join, which AQE can still turn
into a broadcast or split on a skewed sender.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from elrwatch.functions.dates import hl7_date
from elrwatch.functions.text import row_digest
from elrwatch.schema import MESSAGE_COLUMNS

# Largest lookup (rows) that is broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000

KEYS = ("facility_name", "CLIA")


def facility_parts(value):
    """(facility_name, CLIA, identifier) from ``name^CLIA^id type``; missing parts are NULL
    and parts after the third are ignored."""
    parts = F.split(value, r"\^")
    return F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)


def split_facility_components(df: DataFrame, column: str = "MSH_1_3", drop: bool = False) -> DataFrame:
    """Add facility_name, CLIA and identifier split from ``column``; no trimming, case kept."""
    name, clia, ident = facility_parts(F.col(column))
    out = df.withColumns({"facility_name": name, "CLIA": clia, "identifier": ident})
    return out.drop(column) if drop else out


def with_facility_keys(df: DataFrame, column: str = "MSH_1_3") -> DataFrame:
    """Add only the two join keys."""
    name, clia, _ = facility_parts(F.col(column))
    return df.withColumns({"facility_name": name, "CLIA": clia})


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most max_rows + 1 of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint only for a side whose row count is checked to be within the limit."""
    return F.broadcast(df) if is_small(df, max_rows) else df


def _join(messages: DataFrame, facilities: DataFrame, how: str, max_rows: int) -> DataFrame:
    lookup = facilities.select(
        F.col("facility_name").alias("_fn"), F.col("CLIA").alias("_clia"), "clean_facility_name"
    )
    lookup = maybe_broadcast(lookup, max_rows)
    cond = messages["facility_name"].eqNullSafe(lookup["_fn"]) & messages["CLIA"].eqNullSafe(
        lookup["_clia"]
    )
    return messages.join(lookup, cond, how).drop("_fn", "_clia")


def join_known_facilities(
    messages: DataFrame, facilities: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Inner join: listed senders get their clean name(s); unknown senders drop out.

    ``messages`` needs facility_name and CLIA (see ``with_facility_keys``); ``facilities`` is
    the cleaned lookup. A message matching k lookup rows appears k times.
    """
    return _join(messages, facilities, "inner", max_rows)


def join_all_facilities(
    messages: DataFrame, facilities: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Left join: every message is kept; unknown senders get a NULL clean name and repeated
    lookup rows repeat the message."""
    return _join(messages, facilities, "left", max_rows)


def known_distinct_messages(
    messages: DataFrame,
    facilities: DataFrame,
    extra: list[str] | None = None,
    drop_unnamed: bool = True,
    distinct_input: bool = False,
) -> DataFrame:
    """Distinct (message, clean name) pairs of listed senders; NULL clean names are dropped
    unless ``drop_unnamed`` is False.

    This equals an inner join followed by a distinct over all message columns and the clean
    name. The lookup is made distinct first (it is small), so the join cannot fan a message
    out into identical rows; the message rows are then made distinct by one shuffle over all
    their columns, which spreads evenly however hot one sender is and collapses repeats
    within each task before the shuffle. With ``distinct_input`` (rows already unique, as in a
    table kept by ``MessageStore``) that shuffle is skipped: a distinct lookup cannot produce
    two equal (message, clean name) rows from one message.
    """
    extra = extra or []
    lookup = facilities.distinct()
    if drop_unnamed:
        lookup = lookup.where(F.col("clean_facility_name").isNotNull())
    keyed = with_facility_keys(messages.select(*MESSAGE_COLUMNS, *extra))
    joined = join_known_facilities(keyed, lookup)
    if distinct_input:
        return joined
    # The keys follow from the message; grouping by them too spares sorting whole rows.
    return joined.dropDuplicates([*MESSAGE_COLUMNS, *KEYS, "clean_facility_name", *extra])


def distinct_message_days(messages: DataFrame, facilities: DataFrame) -> DataFrame:
    """(clean_facility_name, date) once for every distinct message of a listed sender."""
    return distinct_message_digests(messages, facilities).drop("message_digest")


def distinct_message_digests(messages: DataFrame, facilities: DataFrame, *derived: Column) -> DataFrame:
    """(clean_facility_name, date, message_digest) and columns derived from a message, once for every distinct
    message of a listed sender.

    Equal to those columns of ``known_distinct_messages``: only the name, the day, a SHA-256 digest of the
    message and what is derived from it are shuffled, not its text.
    """
    lookup = facilities.where(F.col("clean_facility_name").isNotNull()).distinct()
    joined = join_known_facilities(with_facility_keys(messages), lookup)
    day, digest = hl7_date(F.col("MSH_1_6")).alias("date"), row_digest(MESSAGE_COLUMNS).alias("message_digest")
    return joined.select("clean_facility_name", day, digest, *derived).distinct()


def known_names(messages: DataFrame, facilities: DataFrame) -> DataFrame:
    """Clean names of the listed senders with a message of any date; reads the sender only."""
    lookup = facilities.where(F.col("clean_facility_name").isNotNull()).distinct()
    senders = with_facility_keys(messages.select("MSH_1_3").distinct())
    return join_known_facilities(senders, lookup).select("clean_facility_name").distinct()


def unknown_senders(messages: DataFrame, facilities: DataFrame) -> DataFrame:
    """(facility_name, CLIA) pairs with messages but no lookup row, with message counts.

    Counting first shrinks the messages to one row per sender pair (a partial aggregate
    handles a hot sender), so the anti-join runs on a small table.
    """
    pairs = with_facility_keys(messages).groupBy("facility_name", "CLIA").agg(
        F.count(F.lit(1)).alias("messages")
    )
    lookup = maybe_broadcast(facilities.select("facility_name", "CLIA").distinct())
    cond = pairs["facility_name"].eqNullSafe(lookup["facility_name"]) & pairs["CLIA"].eqNullSafe(
        lookup["CLIA"]
    )
    return pairs.join(lookup, cond, "left_anti")


def facility_alias_map(messages: DataFrame, facilities: DataFrame) -> DataFrame:
    """Per clean name, each raw (facility_name, CLIA) pair that merges into it, with the
    number of distinct messages it contributed."""
    distinct = known_distinct_messages(messages, facilities)
    return distinct.groupBy("clean_facility_name", "facility_name", "CLIA").agg(
        F.count(F.lit(1)).alias("messages")
    )
