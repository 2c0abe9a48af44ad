"""Full loads: a failed step stops its dependants, a rerun completes the load, and further loads keep earlier snapshots."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import data_dir
from vaultline.plans import loads
from vaultline.plans.business_vault import metrics_frame
from vaultline.plans.model import Vault
from vaultline.sources.store import TableStore


def test_failed_step_blocks_dependants_and_rerun_completes(spark, scratch_dir, monkeypatch):
    whole = Vault.sat

    def failing(self, name):
        if name == "taxpayer":
            raise RuntimeError("made to fail for this test")
        return whole(self, name)

    wh = os.path.join(scratch_dir, "warehouse")
    monkeypatch.setattr(Vault, "sat", failing)
    first = loads.run_full_load(spark, data_dir("odd"), wh)
    monkeypatch.undo()
    assert (first.status, first.verdict, first.failed) == ("Failed", "FAILED", ["load_sat_taxpayer"])
    assert {"pit_taxpayer", "dim_taxpayer"} <= set(first.skipped)
    store = TableStore(spark, wh)
    assert store.has("load_hub_taxpayer") and not store.has("dim_taxpayer")

    second = loads.run_full_load(spark, data_dir("odd"), wh)
    assert second.status == "Success" and second.verdict.startswith("SUCCESS") and not second.failed and not second.skipped
    assert store.has("dim_taxpayer") and store.has("fact_monthly_declaration")
    assert len(store._entries("load_hub_taxpayer")) == 1  # not loaded again
    sat = store.read("load_sat_taxpayer")
    assert sat.count() == sat.dropDuplicates(["hk", "load_date"]).count() > 0
    assert [r["verdict"] for r in store.read("load_verdict").orderBy("batch_id").collect()] == [first.verdict, second.verdict]


def test_later_loads_keep_earlier_snapshots_and_keys(spark, scratch_dir):
    wh, folder = os.path.join(scratch_dir, "series"), data_dir("odd")
    snapshots = ["2022-01-01 00:00:00", "2024-01-01 00:00:00"]
    loads.snapshot_load_series(spark, folder, snapshots[:1], warehouse=wh)
    store = TableStore(spark, wh)
    members = {tuple(r) for r in store.read("dim_taxpayer").select("taxpayer_sk", "tax_id", "effective_date").collect()}
    early = sorted(map(tuple, store.read("monthly_metrics").collect()), key=str)
    found = {(str(r["snapshot_date"]), r["table_name"]): (r["row_count"], r["amount"])
             for r in loads.snapshot_load_series(spark, folder, snapshots, warehouse=wh).collect()}
    assert len(found) == 20
    kept = store.read("monthly_metrics").where(F.col("snapshot_date") == F.lit(snapshots[0]).cast("timestamp"))
    assert early and sorted(map(tuple, kept.collect()), key=str) == early
    later = {tuple(r) for r in store.read("dim_taxpayer").select("taxpayer_sk", "tax_id", "effective_date").collect()}
    assert members < later
    for snapshot in snapshots:
        source = Vault(spark, folder)
        landed = {t: source.table(t).where(F.col("landed_at") <= F.lit(snapshot).cast("timestamp"))
                  for t in ("taxpayer", "monthly_declaration", "tax_payment")}
        alone = metrics_frame(Vault(spark, None, sources=landed), snapshot).agg(F.count("*"), F.sum("total_gross")).first()
        assert found[snapshot, "monthly_metrics"] == tuple(alone)
