"""DuckDB SQL stating what many of the jobs return, over the stored tables as views.

Each ``sql/<job>.sql`` is a query over views named like the tables (lab_messages,
legacy_messages, message_files, file_manifest, facility_list, condition_rules); the test suite
runs it with DuckDB and compares its rows with the Spark job's.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLE_SQL: dict[str, str] = load_sql()
