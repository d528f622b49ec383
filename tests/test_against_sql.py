"""Every job that has DuckDB SQL must return the same rows as that SQL, on the regular tables
and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_answer
from conftest import data_root
from elrwatch.plans import catalog
from elrwatch.plans.oracle import load_sql

SQL = load_sql()
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, name, folder):
    root = f"{data_root()}/{folder}"
    job = getattr(catalog, name)
    assert_same_rows(job(spark, root), duckdb_answer(root, SQL[name]))
