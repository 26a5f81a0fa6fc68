"""Every job with a DuckDB statement returns the same rows as DuckDB on the
small and the odd test tables."""

from __future__ import annotations

import pytest

from compare import diff, duckdb_rows
from conftest import data_dir
from tiffin.plans import jobs
from tiffin.plans.sql import all_statements

STATEMENTS = all_statements()
BATCH = sorted(n for n in STATEMENTS if hasattr(jobs, n))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", BATCH)
def test_job_matches_duckdb(spark, name, folder):
    root = data_dir(folder)
    df = getattr(jobs, name)(spark, root)
    cols, expected = duckdb_rows(root, STATEMENTS[name])
    assert df.columns == cols
    d = diff([tuple(r) for r in df.collect()], expected)
    assert not d, d
