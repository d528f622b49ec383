"""Volume model: exponentially weighted moving average, residual spread, bound and alerts.

The EWMA is recursive (each value feeds the next), so no window frame expresses it. It runs as
a grouped map per series with ``applyInPandas``: one group is one series of days between the
report's start and end, so a group's size is fixed by the date range, not by data volume.
Everything after the average (differences, the whole-series standard deviation, bounds,
alerts, day-over-day change) is built-in column and window expressions, partitioned by the
same series key, so it reuses the grouped map's partitioning.

Definition, for n = 10 and a = 2 / (n + 1), over a series in date order:
    E[1..n-1] = NULL, E[n] = mean(x[1..n]), E[t] = a * x[t] + (1 - a) * E[t-1] for t > n,
and a series shorter than n is NULL throughout.
"""

from __future__ import annotations

import datetime as dt
import statistics

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from elrwatch.functions.dates import as_date, day_range

# Two-sided 95% normal quantile, to six decimals, used by the published reports.
REPORT_Z = 1.959964


def z_for(confidence: float) -> float:
    """Normal quantile at (1 + confidence) / 2."""
    return statistics.NormalDist().inv_cdf((1 + confidence) / 2)


def ewma_kernel(n: int = 10):
    """A function computing the EWMA of one series of values (NaN where undefined).

    It is built as a closure that uses only numpy, so a grouped map ships it to the Python
    workers by value and they need nothing of this package installed."""
    alpha = 2.0 / (n + 1)
    keep = 1.0 - alpha

    def values(x):
        out = np.full(len(x), np.nan)
        if len(x) < n:
            return out
        prev = float(np.sum(x[:n])) / n
        out[n - 1] = prev
        for i in range(n, len(x)):
            prev = x[i] * alpha + prev * keep
            out[i] = prev
        return out

    return values


def ewma_values(x: np.ndarray, n: int = 10) -> np.ndarray:
    """The EWMA of one series (NaN where undefined)."""
    return ewma_kernel(n)(x)


# Longest series the JVM fold handles; longer ones use the grouped map, whose cost grows
# linearly with the series instead of quadratically.
FOLD_MAX_LENGTH = 366


def ewma(
    df: DataFrame,
    keys: list[str],
    order: str = "date",
    value: str = "count",
    n: int = 10,
    output: str = "ewma_pred",
    method: str = "pandas",
) -> DataFrame:
    """Add ``output``, the EWMA of ``value`` per series ``keys`` in ``order``.

    ``method="fold"`` folds each series' sorted values with ``aggregate`` inside the JVM (no
    Python); each step copies the growing result array, so use it for series of at most
    ``FOLD_MAX_LENGTH`` rows, such as a season of days. ``method="pandas"`` runs the same
    recursion per series in a grouped map and suits long series. Both give the same values.
    """
    if method == "fold":
        return _ewma_fold(df, keys, order, value, n, output)
    if method != "pandas":
        raise ValueError(f"unknown method {method!r}; use 'fold' or 'pandas'")
    schema = T.StructType(list(df.schema.fields) + [T.StructField(output, T.DoubleType())])
    names = df.columns
    kernel = ewma_kernel(n)

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="stable")
        values = kernel(pdf[value].to_numpy(dtype="float64"))
        pdf[output] = pd.array(np.where(np.isnan(values), None, values).tolist(), dtype="Float64")
        return pdf[names + [output]]

    return df.groupBy(*keys).applyInPandas(per_series, schema)


def _ewma_array(values: Column, n: int) -> Column:
    """The EWMA of an array of doubles in series order, as an array of the same length, folded
    with ``aggregate`` inside the JVM. Each step appends to the result array, so the cost grows
    with the square of the length; callers keep series to ``FOLD_MAX_LENGTH``."""
    alpha = 2.0 / (n + 1)
    keep = 1.0 - alpha
    start = F.struct(
        F.lit(0).alias("i"),
        F.lit(0.0).alias("s"),
        F.lit(None).cast("double").alias("e"),
        F.array().cast("array<double>").alias("out"),
    )

    def step(acc, x):
        i = acc["i"] + 1
        s = acc["s"] + F.when(i <= n, x).otherwise(F.lit(0.0))
        e = F.when(i < n, F.lit(None).cast("double")).when(i == n, s / n).otherwise(x * alpha + acc["e"] * keep)
        return F.struct(i.alias("i"), s.alias("s"), e.alias("e"), F.concat(acc["out"], F.array(e)).alias("out"))

    return F.aggregate(values, start, step)["out"]


def _ewma_fold(df: DataFrame, keys: list[str], order: str, value: str, n: int, output: str) -> DataFrame:
    others = [c for c in df.columns if c not in keys]
    rows = F.sort_array(F.collect_list(F.struct(F.col(order).alias("_order"), *[F.col(c) for c in others])))
    folded = df.groupBy(*keys).agg(rows.alias("_rows"))
    folded = folded.select(
        *keys,
        "_rows",
        _ewma_array(F.transform("_rows", lambda r: r[value].cast("double")), n).alias("_ewma"),
    )
    zipped = folded.select(*keys, F.inline(F.arrays_zip("_rows", "_ewma")))
    return zipped.select(
        *keys, *[F.col(f"_rows.{c}").alias(c) for c in others], F.col("_ewma").alias(output)
    ).select(*df.columns, output)


def zero_filled_ewma(
    counts: DataFrame,
    keys: list[str],
    start: str | dt.date,
    end: str | dt.date,
    n: int = 10,
    date: str = "date",
    step_days: int = 1,
    output: str = "ewma_pred",
) -> DataFrame:
    """(keys..., date, count, ewma_pred): every key of ``counts`` over every period from
    ``start`` to ``end`` (0 where it has no count, as ``series.zero_fill`` gives) with the EWMA
    of that dense series, in one aggregation per key.

    Each key's in-range counts become a small date-to-count map; the dense series is expanded
    from the period list inside the row and folded in the JVM, so no key x period grid is
    generated, shuffled or joined. Meant for ranges of at most ``FOLD_MAX_LENGTH`` periods.
    """
    first, last = as_date(start), as_date(end)
    in_range = F.when(
        F.col(date).between(F.lit(first), F.lit(last)),
        F.struct(F.col(date).alias("d"), F.col("count").cast("long").alias("c")),
    )
    per_key = counts.groupBy(*keys).agg(F.map_from_entries(F.collect_list(in_range)).alias("_m"))
    periods = per_key.select(*keys, "_m", day_range(first, last, step_days).alias("_days"))
    dense = periods.select(
        *keys,
        "_days",
        F.transform("_days", lambda d: F.coalesce(F.try_element_at(F.col("_m"), d), F.lit(0).cast("long"))).alias(
            "_counts"
        ),
    )
    folded = dense.select(
        *keys, "_days", "_counts", _ewma_array(F.transform("_counts", lambda c: c.cast("double")), n).alias("_ewma")
    )
    return folded.select(*keys, F.inline(F.arrays_zip("_days", "_counts", "_ewma"))).select(
        *keys,
        F.col("_days").alias(date),
        F.col("_counts").alias("count"),
        F.col("_ewma").alias(output),
    )


def round_half_away(value: Column, digits: int | None) -> Column:
    """Round to ``digits`` decimals, halves away from zero on the scaled value; None keeps
    the value as it is."""
    if digits is None:
        return value
    scale = float(10**digits)
    return F.round(value * scale) / scale


def residuals(
    df: DataFrame, value: str = "count", pred: str = "ewma_pred", digits: int | None = None
) -> DataFrame:
    """Add ``difference`` = value - prediction."""
    return df.withColumn("difference", round_half_away(F.col(value) - F.col(pred), digits))


def percent_deviation(df: DataFrame, pred: str = "ewma_pred", digits: int | None = None) -> DataFrame:
    """Add ``percent_difference`` = difference / prediction * 100; NULL when the prediction
    is 0 or NULL."""
    ratio = F.try_divide(F.col("difference"), F.col(pred)) * 100
    return df.withColumn("percent_difference", round_half_away(ratio, digits))


def residual_stddev(df: DataFrame, keys: list[str], digits: int | None = None) -> DataFrame:
    """Add ``standard_deviation``: the sample deviation of the series' non-NULL differences
    over the whole series, repeated on every row (a window partitioned by the series key,
    with no order, so it needs no sort beyond the partitioning)."""
    spread = F.stddev_samp("difference").over(Window.partitionBy(*keys))
    return df.withColumn("standard_deviation", round_half_away(spread, digits))


def upper_bound(
    df: DataFrame, z: float = REPORT_Z, pred: str = "ewma_pred", digits: int | None = None
) -> DataFrame:
    """Add ``upper_bound`` = prediction + z * standard_deviation (there is no lower bound;
    ``z_for(confidence)`` gives z for another confidence level)."""
    bound = F.col(pred) + F.lit(z) * F.col("standard_deviation")
    return df.withColumn("upper_bound", round_half_away(bound, digits))


def volume_alerts(df: DataFrame, value: str = "count") -> DataFrame:
    """Add ``alert``: 2 when the count exceeds the bound, else 1 when the count is 0, else 0;
    a NULL bound falls through to the count test."""
    return df.withColumn("alert", volume_alert(F.col(value), F.col("upper_bound")))


def day_over_day(
    df: DataFrame, keys: list[str], value: str = "count", order: str = "date", name: str = "change"
) -> DataFrame:
    """Add ``name`` = (value - previous) / previous * 100 within each series; NULL on the
    first row and when the previous value is 0."""
    return df.withColumn(name, day_over_day_change(F.col(value), keys, order))


def volume_statistics(
    df: DataFrame,
    keys: list[str],
    digits: int | None = 3,
    z: float = REPORT_Z,
    value: str = "count",
    pred: str = "ewma_pred",
    percent_vs: str = "prediction",
    order: str = "date",
) -> DataFrame:
    """Add difference, percent_difference, standard_deviation, upper_bound and alert.

    With ``digits`` set, each statistic is rounded and the rounded value feeds the next one.
    ``percent_vs="prediction"`` gives the distance from the EWMA in percent;
    ``"previous"`` gives the change from the previous row of the series. Division by zero
    gives NULL. alert is 2 when the count exceeds the bound, else 1 when the count is 0,
    else 0; a NULL bound falls through to the count test.
    """
    out = df.withColumn(pred, round_half_away(F.col(pred), digits)).transform(
        residuals, value=value, pred=pred, digits=digits
    )
    if percent_vs == "prediction":
        out = out.transform(percent_deviation, pred=pred, digits=digits)
    out = (
        out.transform(residual_stddev, keys, digits=digits)
        .transform(upper_bound, z=z, pred=pred, digits=digits)
        .transform(volume_alerts, value=value)
    )
    if percent_vs == "previous":
        out = out.transform(day_over_day, keys, value=value, order=order, name="percent_difference")
    return out


def volume_alert(count: Column, upper_bound: Column) -> Column:
    return F.when(count > upper_bound, 2).when(count == 0, 1).otherwise(0).cast("int")


def day_over_day_change(value: Column, keys: list[str], order: str = "date") -> Column:
    """(value - previous) / previous * 100 within the series; NULL on the first row and when
    the previous value is 0."""
    previous = F.lag(value).over(Window.partitionBy(*keys).orderBy(order))
    return F.try_divide(value - previous, previous) * 100


def error_metrics(report: DataFrame, difference: str = "difference") -> DataFrame:
    """Pooled mae, mse and rmse of the differences; NULL differences are skipped."""
    d = F.col(difference)
    return report.agg(
        F.avg(F.abs(d)).alias("mae"), F.avg(d * d).alias("mse")
    ).select("mae", "mse", F.sqrt("mse").alias("rmse"))
