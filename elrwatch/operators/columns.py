"""Column-name hygiene before a table is stored."""

from __future__ import annotations

from pyspark.sql import DataFrame

from elrwatch.functions.text import sanitize_name


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename columns so each holds only letters, digits and underscores (others become '_').

    Two names that would become equal raise an error rather than silently merging.
    """
    names = [sanitize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, clean in zip(df.columns, names):
        if clean in seen:
            raise ValueError(f"columns {seen[clean]!r} and {original!r} both become {clean!r}")
        seen[clean] = original
    return df.toDF(*names)
