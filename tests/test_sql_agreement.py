"""Each job with a plain SQL statement gives the same rows as DuckDB running it.

The statements are run over the same Parquet tables, registered as views
under their table names.  Both the smallest data folder and the odd one
(nulls, repeated records, repeated keys) are checked.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from conftest import assert_same_rows
from gaugeflow.plans import jobs, reference_sql

FOLDERS = ["sf0.001", "odd"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(reference_sql.BY_QUERY))
def test_job_matches_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    got = getattr(jobs, name)(spark, root)
    expected = duck(root).execute(reference_sql.BY_QUERY[name]).fetchall()
    assert_same_rows([tuple(r) for r in got.collect()], expected)
