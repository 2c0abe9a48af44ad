"""The gate of the full load, and subtotals of a stored star."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from conftest import data_dir
from vaultline.plans import gated_load, reports, revenue_cube
from vaultline.sources.schemas import SCHEMAS, SOURCE_TABLES
from vaultline.sources.store import TableStore, time_part
from vaultline.sources.tables import Sources


def feeds(spark, **rows):
    """Made-up source tables: each row gives some columns, the others are null."""
    moment = dt.datetime(2023, 1, 1)
    return {t: spark.createDataFrame([tuple(({"updated_date": moment, "landed_at": moment} | r).get(c) for c in SCHEMAS[t].names)
                                      for r in rows.get(t, [])], SCHEMAS[t]) for t in SOURCE_TABLES}


def test_a_held_parent_holds_all_that_depends_on_it(spark, scratch_dir):
    def month(key, taxpayer, **given):
        return {"declaration_id": key, "taxpayer_id": taxpayer, "declaration_month": 1, "declaration_year": 2023, "status": "Filed"} | given

    rows = {"tax_code": [{"code_kind": " category", "code_id": 1}, {"code_kind": "STRUCTURE", "code_id": 2}],
            "taxpayer": [{"taxpayer_id": 1, "category_id": 1}, {"taxpayer_id": 2, "category_id": 2}, {"taxpayer_id": 3}],
            "monthly_declaration": [month(10, 1), month(20, 2), month(30, 3, status=None), month(30, 3, status=None), month(40, 3, officer_id=9)],
            "tax_payment": [{"payment_id": 100, "taxpayer_id": 1, "declaration_id": 10}, {"payment_id": 200, "taxpayer_id": 1, "declaration_id": 20},
                            {"payment_id": 300, "declaration_id": 30, "annual_declaration_id": 1}, {"payment_id": 400}]}
    store = TableStore(spark, os.path.join(scratch_dir, "gate"))
    accepted = gated_load.gate(store, feeds(spark, **rows))
    held = sorted((r["table_name"], r["record_id"], *r["reasons"]) for r in store.read("quarantine").collect())
    # Category 2 isn't known (2 is a structure), so taxpayer 2 goes with its declaration and that one's payment.
    assert held == [
        ("monthly_declaration", 20, "missing_parent"), ("monthly_declaration", 30, "missing_status"),
        ("monthly_declaration", 30, "missing_status"), ("monthly_declaration", 40, "missing_parent"),
        ("tax_payment", 200, "missing_parent"), ("tax_payment", 300, "missing_parent", "payment_two_kinds"),
        ("taxpayer", 2, "missing_parent")]
    assert [r[0] for r in accepted["tax_payment"].select("payment_id").orderBy("payment_id").collect()] == [100, 400]
    rows["tax_code"].append({"code_kind": "CATEGORY", "code_id": 2})
    gated_load.gate(store, feeds(spark, **rows))
    assert store.read("quarantine").where("table_name = 'taxpayer' or record_id in (20, 200)").isEmpty()


def test_gated_load_and_cube(spark, scratch_dir):
    warehouse, source = os.path.join(scratch_dir, "warehouse"), Sources(spark, data_dir("odd"))
    held = gated_load.gated_full_load(spark, data_dir("odd"), warehouse=warehouse)
    store = TableStore(spark, warehouse)
    counts = {r["table_name"]: r["count"] for r in held.groupBy("table_name").count().collect()}
    for table in SOURCE_TABLES:
        assert store.read(f"stage_full_extract.{table}").count() + counts.get(table, 0) == source[table].count()
    assert store.read("etl_error_log").where("error_severity = 'Low'").count() == len(counts)
    assert store.read("load_verdict").first()["verdict"] == "SUCCESS WITH WARNINGS"
    steps = store.read("etl_step_log").count()
    again = gated_load.gated_full_load(spark, data_dir("odd"), warehouse=warehouse)
    assert sorted(again.collect(), key=str) == sorted(held.collect(), key=str)
    assert store.read("etl_step_log").count() == steps  # all steps were done before

    cube = revenue_cube.revenue_cube(spark, data_dir("odd"), warehouse=warehouse).cache()
    by_month = cube.where("grouped_by = 'declaration_year,declaration_month'").select(
        "declaration_year", "declaration_month", "declarations", "taxpayers", "gross_revenue", "tax_amount", "paid")
    trends = reports.revenue_trends(spark, data_dir("odd"), warehouse=warehouse).select(*by_month.columns)
    assert sorted(by_month.collect(), key=str) == sorted(trends.collect(), key=str)
    totals = cube.groupBy("grouped_by").agg(*[F.sum(c) for c in ("declarations", "gross_revenue", "tax_amount", "paid")])
    assert totals.count() == 16 and totals.drop("grouped_by").distinct().count() == 1


def test_subtotals_shuffle_no_taxpayer_once_per_subset(spark, scratch_dir):
    store, snapshot = TableStore(spark, os.path.join(scratch_dir, "star")), "2024-01-01 00:00:00"
    store.write("dim_category", spark.createDataFrame([(1, 10)], "category_sk int, category_id int"))
    store.write("dim_status", spark.createDataFrame([(1, "FILED"), (2, "PAID")], "status_sk int, status_code string"))
    store.write("dim_taxpayer", spark.createDataFrame([(1, "A"), (2, "A"), (3, "B")], "taxpayer_sk int, tax_id string"))
    part = F.lit(time_part(snapshot))
    store.write("fact_monthly_declaration", spark.createDataFrame(
        [(1, 2023, 1, 1, 1, 1, Decimal(5), Decimal(1)), (2, 2023, 2, 2, 1, 2, Decimal(7), None), (3, 2023, 2, 3, None, 1, Decimal(9), None)],
        "declaration_id long, declaration_year int, declaration_month int, taxpayer_sk int, category_sk int, status_sk int, "
        "gross_revenue decimal(18,2), tax_amount decimal(18,2)"), part)
    store.write("fact_payment", spark.createDataFrame([(1, Decimal(2)), (1, Decimal(3)), (None, Decimal(4))],
                                                      "declaration_id long, payment_amount decimal(18,2)"), part)
    cube = revenue_cube.cube_frame(store, snapshot)
    rows = {tuple(r)[:5]: tuple(r)[5:] for r in cube.collect()}
    assert rows["", None, None, None, None] == (3, 2, 21, 1, 5)  # both members of taxpayer A are one taxpayer
    assert rows["declaration_month", None, 2, None, None] == (2, 2, 16, None, 0)
    assert rows["category_id", None, None, None, None] == (1, 1, 9, None, 0)
    assert rows["category_id", None, None, 10, None] == (2, 1, 12, 1, 5)
    assert rows["declaration_year,status_code", 2023, None, None, "FILED"] == (2, 2, 14, 1, 5)
    shuffles = [line for line in cube._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line]
    assert any("spark_grouping_id" in line for line in shuffles)
    assert not any("spark_grouping_id" in line and "tax_id" in line for line in shuffles)
