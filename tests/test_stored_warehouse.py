"""Reports from a stored star, and the audit of a stored vault, on one small full load."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from vaultline.plans import business_vault, loads, reports, stored_audit
from vaultline.sources.store import TableStore


@pytest.fixture(scope="module")
def warehouse(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="vaultline-case-"), "warehouse")
    assert loads.run_full_load(spark, data_dir("odd"), folder).status == "Success"
    return folder


@pytest.mark.parametrize("report", [reports.revenue_trends, reports.revenue_trends_raw_vault, reports.declaration_dashboard,
                                    reports.taxpayer_executive_summary,
                                    business_vault.compliance_score_report])
def test_stored_tables_give_the_same_reports(spark, warehouse, report):
    stored = sorted(map(str, report(spark, "/nowhere", warehouse=warehouse).collect()))
    assert stored and stored == sorted(map(str, report(spark, data_dir("odd")).collect()))


def test_intact_vault_passes(spark, warehouse):
    found = stored_audit.stored_vault_audit(spark, data_dir("odd"), warehouse).collect()
    assert len(found) == 6 and {r["result"] for r in found} == {"PASS"}


def test_every_kind_of_damage_is_found(spark, warehouse):
    store = TableStore(spark, warehouse)
    hub, officers, owners, payments = (store.read(n) for n in (
        "load_hub_taxpayer", "load_sat_officer", "load_sat_owner", "load_sat_payment"))
    one = hub.orderBy("hk").limit(1)
    store.write("load_hub_taxpayer", hub.join(one, "hk", "left_anti").union(one.withColumn("hk", F.lit("unknown")).select(hub.columns)))
    store.append("load_sat_officer", officers.orderBy("hk", "load_date").limit(1))
    last = owners.agg(F.max("hk")).first()[0]
    store.write("load_sat_owner", owners.where(F.col("hk") != last))
    first = payments.agg(F.min("hk")).first()[0]
    store.write("load_sat_payment", payments.withColumn("hash_diff", F.when(F.col("hk") == first, "x").otherwise(F.col("hash_diff"))))
    found = {r["entity"]: tuple(r)[1:] for r in stored_audit.stored_vault_audit(spark, data_dir("odd"), warehouse).collect()}
    versions = {n: frame.where(F.col("hk") == key).count() for n, frame, key in (("owner", owners, last), ("payment", payments, first))}
    assert found == {"taxpayer": (1, 1, 0, 0, 0, 0, "FAIL"), "officer": (0, 0, 0, 0, 0, 1, "FAIL"),
                     "owner": (0, 0, versions["owner"], 0, 0, 0, "FAIL"), "payment": (0, 0, 0, 0, versions["payment"], 0, "FAIL"),
                     "declaration": (0, 0, 0, 0, 0, 0, "PASS"), "annual_declaration": (0, 0, 0, 0, 0, 0, "PASS")}


def test_vault_behind_its_sources(spark):
    behind = stored_audit.stored_vault_audit(spark, data_dir("odd")).collect()
    assert sum(r["missing_keys"] for r in behind) > 0 and sum(r["surplus_keys"] + r["repeated_rows"] for r in behind) == 0
