"""Comparing a Spark result with DuckDB's answer to the same question, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = [
    "lab_messages",
    "legacy_messages",
    "message_files",
    "file_manifest",
    "facility_list",
    "condition_rules",
]


def duckdb_answer(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """(column names, rows) of ``sql`` over the tables of ``root``, as Python values."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def _canon(value):
    """A hashable, engine-neutral form of one cell."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6) + 0.0
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple((k, _canon(v)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return tuple((k, _canon(v)) for k, v in value.asDict().items())
    if isinstance(value, (list, tuple)) or hasattr(value, "tolist"):
        items = value.tolist() if hasattr(value, "tolist") else value
        return tuple(_canon(v) for v in items)
    if value is pd.NaT:
        return None
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(value, "item"):
        return _canon(value.item())
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return float(value)
    return value


def rows_of(records: list[tuple]) -> list[tuple]:
    return sorted((tuple(_canon(v) for v in record) for record in records), key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    columns = df.columns
    records = [tuple(_canon(v) for v in row) for row in df.collect()]
    return columns, sorted(records, key=repr)


def assert_same_rows(df, expected: tuple[list[str], list[tuple]]) -> None:
    columns, got = spark_rows(df)
    assert expected[0] == columns, (expected[0], columns)
    want = rows_of(expected[1])
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:5]
