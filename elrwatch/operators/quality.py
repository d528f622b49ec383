"""Data completeness: how often key fields are blank, and how late messages arrive.

All rates of one facility and day come from a single aggregation, which Spark computes
partially in every task before the shuffle, so a very large sender costs no more than a small
one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The twelve checked fields: report label, stored column, wide column name.
QUALITY_FIELDS = [
    ("Msg ID", "MSH_1_9", "msg_id"),
    ("Ethnicity", "PID_1_22", "ethnicity"),
    ("Race", "PID_1_10", "race"),
    ("Patient Name", "PID_1_5", "patient_name"),
    ("DOB", "PID_1_7", "dob"),
    ("Sex", "PID_1_8", "sex"),
    ("Address", "PID_1_11", "address"),
    ("Phone", "PID_1_13", "phone"),
    ("Patient Class", "PV1_1_2", "patient_class"),
    ("Patient Location", "PV1_1_3", "patient_location"),
    ("ORC Accession ID", "ORC_1_3", "orc_accession_id"),
    ("OBR Accession ID", "OBR_1_3", "obr_accession_id"),
]

BLANK_THRESHOLD = 20.0


def is_blank(value: Column, blank: str = "null_or_empty") -> Column:
    """``"null_or_empty"``: NULL or ''; ``"null"``: NULL only. Spaces are not blank."""
    if blank == "null_or_empty":
        return value.isNull() | (value == "")
    if blank == "null":
        return value.isNull()
    raise ValueError(f"unknown blank test {blank!r}; use 'null_or_empty' or 'null'")


def blank_rate_columns(blank: str = "null_or_empty", label: str = "wide") -> list[Column]:
    """One percent-blank aggregate (0-100) per checked field."""
    out = []
    for report_label, column, wide in QUALITY_FIELDS:
        share = F.count_if(is_blank(F.col(column), blank)) / F.count(F.lit(1)) * 100
        out.append(share.cast("double").alias(wide if label == "wide" else report_label))
    return out


def blank_rates(df: DataFrame, keys: list[str], blank: str = "null_or_empty") -> DataFrame:
    """Wide percent-blank table per group; NULL keys form their own groups."""
    return df.groupBy(*keys).agg(*blank_rate_columns(blank))


def quality_aggregate(
    df: DataFrame, keys: list[str], blank: str = "null_or_empty", lag: str = "lag_hours"
) -> DataFrame:
    """Percent blank of every checked field (report labels) and mean lag, per group."""
    return df.groupBy(*keys).agg(
        *blank_rate_columns(blank, label="report"),
        F.avg(lag).alias("message_lag_hours"),
    )


def mean_reporting_lag(df: DataFrame, keys: list[str], lag: str = "lag_hours") -> DataFrame:
    """Mean lag (missing lags counted as 0) and number of rows per group."""
    return df.groupBy(*keys).agg(
        F.avg(lag).alias("message_lag_hours"), F.count(F.lit(1)).alias("messages")
    )


def unpivot_blank_rates(df: DataFrame, keys: list[str]) -> DataFrame:
    """Report-labelled rate columns to (segment, percent_blank) rows; the lag repeats."""
    labels = [label for label, _, _ in QUALITY_FIELDS]
    return df.unpivot(
        [*keys, "message_lag_hours"], labels, "segment", "percent_blank"
    )


def blank_alerts(df: DataFrame, threshold: float = BLANK_THRESHOLD) -> DataFrame:
    """blank_alert is 'alert' when percent_blank reaches ``threshold``, else 'expected'."""
    return df.withColumn(
        "blank_alert",
        F.when(F.col("percent_blank") >= threshold, "alert").otherwise("expected"),
    )
