"""Every job with a DuckDB restatement returns the same rows."""

from __future__ import annotations

import os

import pytest

from chainsift.plans import jobs
from chainsift.plans.duckdb_sql import DUCKDB_SQL
from tests.compare import duckdb_rows, normalise


@pytest.mark.parametrize("name", sorted(n for n in DUCKDB_SQL if hasattr(jobs, n)))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_duckdb(spark, data_dir, name, scale):
    root = os.path.join(data_dir, scale)
    got = getattr(jobs, name)(spark, root).collect()
    want = duckdb_rows(root, DUCKDB_SQL[name])
    assert normalise(got) == normalise(want)
