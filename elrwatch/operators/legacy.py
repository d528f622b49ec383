"""Converting between the nested message layout and the old wide layout.

The wide layout spreads observations over numbered columns ``OBX_n_3`` (test), ``OBX_n_5``
(result) and ``OBX_n_14`` (time). Both directions are per-row projections: no shuffle, except
the one aggregate that finds how many numbered columns a wide export needs.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from elrwatch.schema import FIXED_FIELDS, MESSAGE_COLUMNS

_TEST_COLUMN = re.compile(r"^OBX_(\d{1,2})_3$")


def numbered_slots(columns: list[str]) -> list[int]:
    """Observation numbers n that have a test column OBX_n_3, in ascending order."""
    return sorted(int(m.group(1)) for c in columns if (m := _TEST_COLUMN.match(c)))


def observations_from_wide(wide: DataFrame):
    """Array of (n, OBX_n_3, OBX_n_5, OBX_n_14) for each slot whose test is not NULL.

    A slot with a test column but no result (or time) column pairs with NULL.
    """
    cols = set(wide.columns)
    entries = []
    for n in numbered_slots(wide.columns):
        def field(k: int):
            name = f"OBX_{n}_{k}"
            return F.col(name) if name in cols else F.lit(None).cast("string")

        entries.append(
            F.struct(
                F.lit(n).cast("int").alias("obx_num"),
                field(3).alias("test"),
                field(5).alias("result"),
                field(14).alias("observed_at"),
            )
        )
    if not entries:
        return F.array().cast("array<struct<obx_num:int,test:string,result:string,observed_at:string>>")
    return F.filter(F.array(*entries), lambda o: o["test"].isNotNull())


def convert_legacy(wide: DataFrame) -> DataFrame:
    """Wide archive rows to the nested message layout; fixed fields unchanged, '' kept."""
    return wide.select(*FIXED_FIELDS, observations_from_wide(wide).alias("observations"))


def pair_observations(wide: DataFrame) -> DataFrame:
    """One row per numbered observation with a test: message keys and the pair as stored."""
    return wide.select(
        "MSH_1_9", "MSH_1_6", "MSH_1_3", F.inline(observations_from_wide(wide))
    )


def max_observation_number(messages: DataFrame) -> int:
    """Largest obx_num in the table (0 when there are no observations)."""
    top = messages.select(F.max(F.array_max(F.transform("observations", lambda o: o["obx_num"])))).first()[0]
    return int(top or 0)


def widen_observations(messages: DataFrame, slots: int | None = None) -> DataFrame:
    """Stored messages to the wide layout with OBX_n_3, OBX_n_5, OBX_n_14 for n = 1..slots.

    ``slots`` defaults to the largest obx_num in the table. Slot n holds the observation whose
    obx_num is n, NULL when there is none.
    """
    if slots is None:
        slots = max_observation_number(messages)
    def numbered(n: int):
        return lambda o: o["obx_num"] == n

    columns = []
    for n in range(1, slots + 1):
        hit = F.get(F.filter("observations", numbered(n)), 0)
        columns += [
            hit["test"].alias(f"OBX_{n}_3"),
            hit["result"].alias(f"OBX_{n}_5"),
            hit["observed_at"].alias(f"OBX_{n}_14"),
        ]
    return messages.select(*FIXED_FIELDS, *columns)


def union_message_sources(*frames: DataFrame) -> DataFrame:
    """Stack message tables by column name, keeping every row; missing columns are NULL."""
    out = frames[0].select(*MESSAGE_COLUMNS)
    for frame in frames[1:]:
        present = [c for c in MESSAGE_COLUMNS if c in frame.columns]
        out = out.unionByName(frame.select(*present), allowMissingColumns=True)
    return out
