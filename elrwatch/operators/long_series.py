"""The moving average of ``elrwatch.operators.anomaly`` for series too long for one task.

Each step of the average is a map e -> keep * e + alpha * x, and such maps compose: a whole stretch of a series
acts on the average before it as one factor and one sum. So the series are cut into ranges of their order, the
stretches are summed up in parallel, one pass over those sums gives the average at the start of every stretch, and
the stretches are then averaged in parallel from there. The first ``n`` values, whose plain mean starts the
average, fit the same form with keep = 1 and alpha = 1 / n.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from elrwatch.operators.facilities import maybe_broadcast
from elrwatch.session import cut_lineage

# monotonically_increasing_id counts rows within a partition in its lowest bits.
ROW_BITS = 33


def _with_stretch(rows: DataFrame, stretches: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the columns of their stretch. Keys may be NULL, which an ordinary join would drop."""
    own = {name: f"_own_{name}" for name in (*keys, "_part")}
    same = F.lit(True)
    for name, renamed in own.items():
        same = same & F.col(name).eqNullSafe(F.col(renamed))
    return rows.join(maybe_broadcast(stretches.withColumnsRenamed(own)), same).drop(*own.values())


def long_ewma(
    df: DataFrame, keys: list[str], order: list[str], value: str, n: int = 10, output: str = "ewma_pred", parts: int | None = None,
    number: str | None = None,
) -> DataFrame:
    """Add ``output``, the EWMA of ``value`` per series ``keys`` in ``order``, equal to ``anomaly.ewma`` but for rounding.

    Values must not be NULL. Rows that tie in ``order`` follow each other in any order. ``parts`` is how many ranges
    the rows are cut into, by default the session's shuffle partitions. ``keys`` may be empty for a single series.
    ``number`` names a column to add that rises with the order taken.
    """
    keep = 1 - 2 / (n + 1)
    parts = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *keys, *order).sortWithinPartitions(*keys, *order)
    # The numbers come from where a row lies, so they are fixed before anything uses them.
    placed = cut_lineage(ranged.withColumn("_row", F.monotonically_increasing_id()))
    placed = placed.withColumn("_part", F.shiftright("_row", ROW_BITS))
    if number:
        placed = placed.withColumn(number, F.col("_row"))

    stretch = [*keys, "_part"]
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(*stretch).agg(F.count(F.lit(1)).alias("_size"), F.min("_row").alias("_first"))
    sizes = cut_lineage(sizes.withColumn("_before", F.coalesce(F.sum("_size").over(before), F.lit(0))))

    # Place of a row in its series, and how many steps after the first n values follow it in its stretch.
    place = F.col("_before") + F.col("_row") - F.col("_first") + 1
    later = F.col("_before") + F.col("_size") - F.greatest(place, F.lit(n))
    weight = F.when(place <= n, F.lit(1 / n)).otherwise(F.lit(1 - keep)) * F.pow(F.lit(keep), F.greatest(later, F.lit(0)))
    sums = _with_stretch(placed, sizes, keys).groupBy(*stretch, "_before", "_size").agg(F.sum(weight * F.col(value)).alias("_sum"))

    def carry(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("_part")
        average, start = 0.0, []
        for first, size, total in zip(own["_before"], own["_size"], own["_sum"]):
            start.append(average)
            average = average * keep ** max(0, min(size, first + size - n)) + total
        return own.assign(_start=start)

    starts = sums.groupBy(*keys).applyInPandas(carry, T.StructType([*sums.schema, T.StructField("_start", T.DoubleType())]))
    names = [*df.columns, *([number] if number else [])]

    def average(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("_row")
        place, last, found = int(own["_before"].iloc[0]), float(own["_start"].iloc[0]), np.full(len(own), np.nan)
        for i, x in enumerate(own[value].to_numpy("float64")):
            place += 1
            last = last + x / n if place <= n else last * keep + x * (1 - keep)
            if place >= n:
                found[i] = last
        own[output] = pd.array(np.where(np.isnan(found), None, found), dtype="Float64")
        return own[[*names, output]]

    schema = T.StructType([*placed.select(*names).schema, T.StructField(output, T.DoubleType())])
    joined = _with_stretch(placed, cut_lineage(starts.select(*stretch, "_before", "_start")), keys)
    return joined.groupBy(*stretch).applyInPandas(average, schema)
