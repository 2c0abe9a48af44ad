"""Payments find their declaration alike in star and raw vault; failing rules stand alone."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir
from vaultline.plans import checks, reports


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_star_and_raw_vault_give_the_same_trends(spark, folder):
    star = reports.revenue_trends(spark, data_dir(folder))
    raw = reports.revenue_trends_raw_vault(spark, data_dir(folder))
    assert_same_rows(star, [tuple(r) for r in raw.select(*star.columns).collect()])


def test_a_rule_that_fails_at_run_time_stops_no_other(spark):
    table = spark.createDataFrame([("1",), ("x",), (None,)], "v string")
    rules = [("cast", "t", "CAST(v AS INT) > 0", 0, "High"), ("zero", "t", "1 / (length(v) - 1) > 0", 0, "High"),
             ("column", "t", "missing = 1", 0, "Low"), ("table", "u", "true", 0, "Low"), ("good", "t", "v IS NOT NULL", 1, "Low")]
    found = {r["rule_name"]: (r["actual"], r["passed"]) for r in checks.evaluate_rules({"t": table}, rules).collect()}
    assert found == {"cast": (None, False), "zero": (None, False), "column": (None, False), "table": (None, False),
                     "good": (1, True)}
