"""Jobs whose result plain SQL can state agree with DuckDB, row for row."""

import os

import pytest

from walletflow.plans import duckdb_checks, jobs
from tests.helpers import bag, diff, duck


@pytest.mark.parametrize("name", sorted(duckdb_checks.DUCKDB_SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_duckdb(spark, data_root, name, folder):
    tables_dir = os.path.join(data_root, folder)
    if not os.path.isdir(tables_dir):
        tables_dir = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    got = getattr(jobs, name)(spark, tables_dir)
    ours = [tuple(r) for r in got.collect()]
    con = duck(tables_dir)
    cur = con.execute(duckdb_checks.DUCKDB_SQL[name])
    theirs = cur.fetchall()
    assert [c.lower() for c in got.columns] == [d[0].lower() for d in cur.description]
    assert bag(ours) == bag(theirs), diff(ours, theirs)
