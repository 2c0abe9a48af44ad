"""Shared fixtures: a local Spark session, the test-table folders and a result comparator."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest

from vaultline.session import build_session

TABLES = ("tax_code", "tax_officer", "taxpayer", "taxpayer_owner", "monthly_declaration", "annual_declaration",
          "tax_payment", "etl_watermark", "etl_batch_log", "etl_step_log", "etl_error_log")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="vaultline-test-")
    session = build_session(
        "local[8]", app_name="vaultline-tests",
        extra={"spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false",
               "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")},
        checkpoint_dir=os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="vaultline-case-")


def duck_connection(folder: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime") and not isinstance(v, dt.date):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat(sep=" ")
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_cell(x) for x in v.tolist())
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_cell(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, duck_rows, columns=None):
    """Spark rows and DuckDB rows hold the same multiset of tuples (values normalised)."""
    left = normalise([tuple(r) for r in spark_df.collect()])
    right = normalise(duck_rows)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    diffs = [(a, b) for a, b in zip(left, right) if a != b]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
