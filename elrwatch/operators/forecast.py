"""A regression forecast of daily volumes, as an alternative to the moving average.

Per series, ordinary least squares fits the daily count on a linear trend and the day of the
week (senders batch by weekday, and volumes drift over a season) using the days up to
``train_end``; the fitted line then forecasts every day of the series, so the days after
``train_end`` measure held-out accuracy. Each series is one grouped-map group whose size is the
number of days in the report range.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from elrwatch.functions.dates import as_date


def forecast_kernel():
    """A function fitting one series: ``fit(dates, counts, train, origin)`` returns the
    least-squares forecast for every date (NaN when the training days cannot fix the model),
    floored at 0 since a count cannot be negative.

    The design has an intercept, days since ``origin`` and one indicator per weekday but
    Monday. The closure uses only numpy and pandas, so a grouped map ships it to the Python
    workers by value."""

    def design(dates, origin):
        stamps = pd.to_datetime(dates)
        days = (stamps - pd.Timestamp(origin)).dt.days.to_numpy(dtype="float64")
        weekday = stamps.dt.weekday.to_numpy()
        dummies = np.stack([(weekday == d).astype("float64") for d in range(1, 7)], axis=1)
        return np.column_stack([np.ones(len(days)), days, dummies])

    def fit(dates, counts, train, origin):
        x = design(dates, origin)
        if train.sum() < x.shape[1]:
            return np.full(len(counts), np.nan)
        coef, *_ = np.linalg.lstsq(x[train], counts[train], rcond=None)
        return np.maximum(x @ coef, 0.0)

    return fit


def weekday_trend_forecast(
    series: DataFrame,
    keys: list[str],
    train_end: str | dt.date,
    date: str = "date",
    value: str = "count",
) -> DataFrame:
    """Add ``forecast``, ``error`` (count - forecast) and ``split`` ('train' up to
    ``train_end``, 'test' after it) to a dense daily series table."""
    cutoff = as_date(train_end)
    schema = T.StructType(
        list(series.schema.fields)
        + [
            T.StructField("forecast", T.DoubleType()),
            T.StructField("error", T.DoubleType()),
            T.StructField("split", T.StringType()),
        ]
    )
    names = series.columns
    fit_forecast = forecast_kernel()

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(date, kind="stable").reset_index(drop=True)
        dates = pd.to_datetime(pdf[date])
        train = (dates <= pd.Timestamp(cutoff)).to_numpy()
        origin = dates.iloc[0].date() if len(dates) else cutoff
        counts = pdf[value].to_numpy(dtype="float64")
        predicted = fit_forecast(pdf[date], counts, train, origin)
        out = pdf[names].copy()
        out["forecast"] = pd.array(np.where(np.isnan(predicted), None, predicted).tolist(), dtype="Float64")
        out["error"] = pd.array(
            np.where(np.isnan(predicted), None, counts - predicted).tolist(), dtype="Float64"
        )
        out["split"] = np.where(train, "train", "test")
        return out

    return series.groupBy(*keys).applyInPandas(per_series, schema)
