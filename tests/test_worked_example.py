"""Dimensions, facts, scores and reports over a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from vaultline.plans import business_vault, checks, reports, score_history, star
from vaultline.plans.model import Vault
from vaultline.sources.schemas import SCHEMAS, SOURCE_TABLES
from vaultline.sources.store import TableStore


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


@pytest.fixture(scope="module")
def folder(spark):
    """Two taxpayers: TX1 renamed once, filing late once; TX2 on time and without payments."""
    def row(table, changed, **given):
        moment = dt.datetime.fromisoformat(changed)
        values = dict.fromkeys(SCHEMAS[table].names) | {
            "is_active": True, "created_date": moment, "updated_date": moment, "landed_at": moment} | given
        return tuple(values[c] for c in SCHEMAS[table].names)

    def declaration(key, taxpayer, month, amounts, filed, due, status="Approved"):
        names = ("gross_revenue", "taxable_revenue", "tax_amount", "penalty_amount", "interest_amount", "total_amount")
        return row("monthly_declaration", filed, declaration_id=key, taxpayer_id=taxpayer, declaration_month=month,
                   declaration_year=2022, declaration_date=day(filed), due_date=day(due), status=status, officer_id=5,
                   **dict(zip(names, amounts)))

    def payment(key, declaration_id, amount, paid, method):
        return row("tax_payment", paid, payment_id=key, taxpayer_id=1, declaration_id=declaration_id, payment_amount=amount,
                   payment_date=day(paid), payment_method=method, status="Completed")

    tables = {t: [] for t in SOURCE_TABLES} | {
        "tax_code": [row("tax_code", "2020-01-01", code_kind=kind, code_id=code, code_name=name) for kind, code, name in (
            ("CATEGORY", 1, "Large"), ("CATEGORY", 2, "Small"), ("STRUCTURE", 1, "Company"), ("ACTIVITY", 1, "Trade"))]
        + [row("tax_code", "2021-01-01", code_kind="CATEGORY", code_id=2, code_name="Tiny")],
        "tax_officer": [row("tax_officer", "2020-01-01", officer_id=5, officer_code="of5", first_name="A", last_name="B")],
        "taxpayer": [row("taxpayer", changed, taxpayer_id=i, tax_id=key, legal_business_name=name, category_id=category)
                     for i, key, name, category, changed in ((1, "TX1", "Old", 1, "2021-01-01"), (1, " tx1 ", "New", 1, "2022-06-01"),
                                                             (2, "TX2", "Two", 2, "2021-01-01"))],
        "taxpayer_owner": [row("taxpayer_owner", "2021-02-01", owner_id=11, taxpayer_id=1, owner_name="O", owner_type="Trust",
                               ownership_percentage=60)],
        "monthly_declaration": [declaration(1, 1, 1, (1000, 900, 90, 0, 0, 90), "2022-02-10", "2022-02-15"),
                                declaration(2, 1, 2, (2000, 1800, 180, 20, 0, 200), "2022-03-20", "2022-03-15", " rejected"),
                                declaration(3, 2, 1, (500, 500, 50, 0, 0, 50), "2022-02-01", "2022-02-15")],
        "tax_payment": [payment(21, 1, 90, "2022-02-12", "Cash"), payment(22, 2, 100, "2022-03-30", "check"),
                        payment(23, None, 30, "2022-04-01", "Cash")]}
    out = tempfile.mkdtemp(prefix="vaultline-case-")
    for name, rows in tables.items():
        typed = spark.createDataFrame(rows, SCHEMAS[name]) if not rows or not _has_money(name) else spark.createDataFrame(
            [tuple(_money(v, f) for v, f in zip(r, SCHEMAS[name].fields)) for r in rows], SCHEMAS[name])
        typed.write.parquet(f"{out}/{name}.parquet")
    return out


def _has_money(table):
    return any(f.dataType.typeName() == "decimal" for f in SCHEMAS[table].fields)


def _money(value, field):
    from decimal import Decimal
    return Decimal(value) if field.dataType.typeName() == "decimal" and value is not None else value


def rows(frame, *columns):
    found = [tuple(float(x) if hasattr(x, "as_tuple") else x for x in r) for r in frame.select(*columns).collect()]
    return sorted(found, key=str)


def test_dimensions(spark, folder):
    start, renamed = dt.datetime(2021, 1, 1), dt.datetime(2022, 6, 1)
    assert rows(star.dim_taxpayer(spark, folder), "taxpayer_sk", "tax_id", "legal_business_name", "effective_date", "expiry_date",
                "is_current") == [(1, "TX1", "Old", start, renamed, False), (2, "TX2", "Two", start, None, True),
                                  (3, "TX1", "New", renamed, None, True)]
    assert rows(star.dim_officer(spark, folder), "officer_sk", "officer_code", "is_current") == [(1, "OF5", True)]
    assert rows(star.dim_category(spark, folder), "category_sk", "category_id", "category_name") == [(1, 1, "Large"), (2, 2, "Tiny")]
    assert rows(star.dim_structure(spark, folder), "structure_sk", "structure_name") == [(1, "Company")]
    assert rows(star.dim_activity(spark, folder), "activity_sk", "activity_name") == [(1, "Trade")]
    assert rows(star.dim_status(spark, folder), "status_sk", "status_code") == [(1, "APPROVED"), (2, "COMPLETED"), (3, "REJECTED")]
    assert rows(star.dim_payment_method(spark, folder), "payment_method_sk", "payment_method") == [(1, "CASH"), (2, "CHECK")]
    assert rows(star.taxpayer_dimension_history(spark, folder), "tax_id", "version_no") == [("TX1", 1), ("TX1", 2)]


def test_facts(spark, folder):
    assert rows(star.fact_monthly_declaration(spark, folder), "declaration_id", "taxpayer_sk", "category_sk", "status_sk",
                "gross_revenue") == [(1, 3, 1, 1, 1000), (2, 3, 1, 3, 2000), (3, 2, 2, 1, 500)]
    assert rows(star.fact_payment(spark, folder), "payment_id", "taxpayer_sk", "payment_method_sk", "status_sk",
                "payment_amount") == [(21, 3, 1, 2, 90), (22, 3, 2, 2, 100), (23, None, 1, 2, 30)]
    assert rows(star.fact_monthly_snapshot(spark, folder), "taxpayer_sk", "metric_month", "total_gross_revenue", "total_payments",
                "payment_coverage_rate") == [(2, 1, 500, 0, 0), (3, 1, 1000, 1, 100), (3, 2, 2000, 1, 50)]
    assert rows(star.fact_declaration_lifecycle(spark, folder), "declaration_id", "status_sk", "lifecycle_event") == [
        (1, 1, "Approved"), (2, 3, " rejected"), (3, 1, "Approved")]


def test_scores_and_metrics(spark, folder):
    assert rows(business_vault.compliance_score(spark, folder), "tax_id", "filing_rate", "payment_rate", "penalty_count", "score") == [
        ("TX1", 50, 50, 1, 50), ("TX2", 100, None, 0, None)]
    assert rows(business_vault.compliance_score_report(spark, folder), "tax_id", "legal_business_name", "score", "risk_band") == [
        ("TX1", "New", 50, "MEDIUM"), ("TX2", "Two", None, "HIGH")]
    assert rows(business_vault.monthly_metrics(spark, folder), "tax_id", "declaration_month", "total_due", "payment_count", "total_paid",
                "coverage_rate") == [("TX1", 1, 90, 1, 90, 100), ("TX1", 2, 200, 1, 100, 50), ("TX2", 1, 50, 0, 0, 0)]
    assert rows(business_vault.bridge_taxpayer_owner(spark, folder), "tax_id", "owner_id", "owner_name", "ownership_percentage") == [
        ("TX1", 11, "O", 60)]
    assert rows(business_vault.pit_payment(spark, folder, "2022-03-30 00:00:00"), "sat_load_date") == [
        (dt.datetime(2022, 2, 12),), (dt.datetime(2022, 3, 30),)]


def test_reports(spark, folder):
    assert rows(reports.revenue_trends(spark, folder), "declaration_month", "declarations", "taxpayers", "gross_revenue", "paid") == [
        (1, 2, 2, 1500, 90), (2, 1, 1, 2000, 100)]
    assert rows(reports.declaration_dashboard(spark, folder, "tx1"), "declaration_id", "status_code", "period", "total_paid",
                "coverage_pct") == [(1, "APPROVED", "1/2022", 90, 100), (2, "REJECTED", "2/2022", 100, 50)]
    assert rows(reports.taxpayer_executive_summary(spark, folder), "tax_id", "risk_band", "total_declarations", "total_revenue") == [
        ("TX1", "MEDIUM", 2, 3000), ("TX2", "HIGH", 1, 500)]


def test_checks_pass_on_clean_rows(spark, folder):
    for check in (checks.hub_staging_reconciliation, checks.satellite_hub_reconciliation, checks.dimension_hub_reconciliation):
        found = check(spark, folder).collect()
        assert found and {r["result"] for r in found} == {"PASS"}, check.__name__


def test_band_moves(spark, folder):
    snapshots = ["2022-03-01 00:00:00", "2022-02-11 00:00:00", "2022-05-01 00:00:00", "2022-03-01 00:00:00"]
    # TX1: one declaration on time, then paid on time as well, then the late one. TX2 never gets a score.
    assert rows(score_history.risk_band_migration(spark, folder, snapshots), "snapshot_date", "from_band", "to_band", "taxpayers",
                "newly_scored", "mean_before", "mean_after") == [
        (dt.datetime(2022, 3, 1), "HIGH", "HIGH", 1, 0, None, None), (dt.datetime(2022, 3, 1), "HIGH", "LOW", 1, 1, None, 100),
        (dt.datetime(2022, 5, 1), "HIGH", "HIGH", 1, 0, None, None), (dt.datetime(2022, 5, 1), "LOW", "MEDIUM", 1, 0, 100, 50)]


def test_series_of_scores_equals_single_snapshots(spark, scratch_dir):
    warehouse, snapshots = os.path.join(scratch_dir, "scores"), ["2021-10-01 00:00:00", "2023-01-01 00:00:00"]
    score_history.risk_band_migration(spark, data_dir("odd"), snapshots, warehouse).collect()
    stored = TableStore(spark, warehouse).read("compliance_score")
    columns = ["tax_id", "filing_rate", "payment_rate", "penalty_count", "score"]
    for snapshot in snapshots:
        alone = business_vault.compliance_score(spark, data_dir("odd"), snapshot)
        assert rows(stored.where(F.col("snapshot_date") == F.lit(snapshot).cast("timestamp")), *columns) == rows(alone, *columns)


def test_kept_satellites_are_read_back_with_the_same_hashes(spark, folder):
    kept, built = (Vault(spark, folder, keep=keep).sat("declaration") for keep in (True, False))
    plans = [sat._jdf.queryExecution().executedPlan().toString() for sat in (kept, built)]
    assert "Exchange" not in plans[0] and "Exchange" in plans[1]
    found = [rows(sat, "hk", "load_date", "end_date", "hash_diff", "total_amount") for sat in (kept, built)]
    assert len(found[0]) == 3 and found[0] == found[1]


@pytest.mark.parametrize("fact, count", [("fact_monthly_declaration", 3), ("fact_payment", 3), ("fact_declaration_lifecycle", 3)])
def test_facts_are_the_same_by_source_ids_and_by_hashes(spark, folder, fact, count):
    frames = [getattr(star.Star(Vault(spark, folder, keep=keep)), fact)("2024-01-01 00:00:00") for keep in (True, False)]
    found = [rows(frame, *frame.columns) for frame in frames]
    assert len(found[0]) == count and found[0] == found[1]
