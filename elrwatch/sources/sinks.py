"""Writing reports for the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_report_csv(df: DataFrame, path: str, null_value: str = "NA") -> str:
    """Overwrite ``path`` with ``df`` as CSV with a header; NULL is written as ``null_value``
    and an empty string as ``""``, so the two stay apart.

    Dates are written ISO (yyyy-MM-dd) and text exactly as it is (no trimming), a quote inside
    it doubled. The rows keep
    the order of ``df``, so an ordered report stays ordered across the output's part files.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", null_value)
        .option("escape", '"')
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def read_report_csv(spark, path: str, schema: str | T.StructType, null_value: str = "NA") -> DataFrame:
    """Read a report written by ``write_report_csv`` back with its schema."""
    return (
        spark.read.option("header", True)
        .option("nullValue", null_value)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(schema)
        .csv(path)
    )


def written_rows(spark, report: str, path: str) -> DataFrame:
    """(report, path, rows) counted from the CSV files at ``path``, header lines excluded."""
    lines = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)
    return lines.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(report).alias("report"), F.lit(path).alias("path"), "rows"
    )
