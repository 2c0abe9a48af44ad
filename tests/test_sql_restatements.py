"""Every job with a SQL restatement returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir, duck_connection
from vaultline.plans import oracle
from vaultline.plans.registry import JOBS

CASES = sorted(oracle.STATEMENTS)
FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module")
def connections():
    return {name: duck_connection(data_dir(name)) for name in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", CASES)
def test_job_matches_sql(spark, connections, name, folder):
    df = JOBS[name](spark, data_dir(folder))
    rows = connections[folder].sql(oracle.STATEMENTS[name]).fetchall()
    assert_same_rows(df, rows)
