"""Step recovery, watermark registration, gated loads, category history and the change audit, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os

from conftest import data_dir
from vaultline.plans import business_vault, gated_load, load_log, raw_vault
from vaultline.sources import watermarks
from vaultline.sources.store import TableStore


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour)


def test_failed_steps_find_their_next_success(spark):
    batches = spark.createDataFrame([(1, "nightly"), (2, "nightly"), (3, "weekly")], "batch_id long, process_name string")
    steps = spark.createDataFrame([
        (1, 1, "hub.a", "Failed", at(1)), (2, 1, "hub.a", "Failed", at(1, 2)),
        (3, 3, "hub.a", "Success", at(1, 3)),  # another process
        (5, 2, "hub.a", "Success", at(2)), (4, 2, "hub.a", "Success", at(2)),  # a tie: the lower id counts
        (6, 2, "hub.a", "Failed", at(2)), (7, 2, "hub.a", "Failed", at(3)),  # never recovered
        (8, 9, "hub.a", "Failed", at(1)),  # its batch isn't logged
        (9, 1, "hub.b", "Failed", None)],
        "step_log_id long, batch_id long, step_name string, step_status string, step_start_time timestamp")
    found = {r["step_log_id"]: (r["recovered_batch_id"], r["recovered_at"], r["outage_seconds"], r["further_failures"])
             for r in load_log.step_recovery_frame(batches, steps).collect()}
    assert found == {1: (2, at(2), 86400, 1), 2: (2, at(2), 79200, 0), 6: (None, None, None, 1), 7: (None, None, None, 0),
                     8: (None, None, None, 0), 9: (None, None, None, 0)}


def test_registering_watermarks_keeps_marks_and_repeats_nothing(spark):
    columns = ("watermark_id long, process_name string, table_name string, column_name string, last_value string, "
               "last_load_date timestamp, is_active boolean, created_date timestamp, updated_date timestamp")
    old = [(4, "weekly", "a", "updated_date", "x", at(1), True, at(1), at(1)),
           (7, "weekly", "b", "updated_date", "x", at(1), False, at(1), at(1))]
    marks = spark.createDataFrame(old, columns)
    state = watermarks.register_marks(marks, ["c", "a", "b", "c"], "weekly", "2024-02-01 00:00:00")
    rows = sorted(tuple(r) for r in state.collect())
    assert rows[:2] == old
    assert [(r[0], r[2], r[4], r[6]) for r in rows[2:]] == [(8, "c", None, True), (9, "b", None, True)]
    again = watermarks.register_marks(state, ["c", "a", "b"], "weekly", "2024-03-01 00:00:00")
    assert sorted(tuple(r) for r in again.collect()) == rows


def test_outcomes_follow_held_and_accepted_rows(spark):
    rows = spark.createDataFrame([
        (1, at(1), at(1), []),
        (2, at(1), at(1), ["missing_status"]), (2, at(1), at(1), ["missing_status"]),
        (3, at(1), at(1), ["year_range"]), (3, at(2), at(2), []),
        (4, at(1), at(1), []), (4, at(2), at(2), ["year_range"]), (4, at(2), at(2), ["month_range", "year_range"]),
    ], "declaration_id long, updated_date timestamp, landed_at timestamp, reasons array<string>")
    found = sorted(tuple(r) for r in gated_load.declaration_outcomes(rows).collect())
    assert found == [(1, 1, 0, at(1), [], "loaded"), (2, 2, 2, None, ["missing_status"], "held"),
                     (3, 2, 1, at(2), [], "recovered"), (4, 3, 2, at(1), ["month_range", "year_range"], "outdated")]


def test_gated_load_stores_exactly_the_accepted_declarations(spark, scratch_dir):
    warehouse = os.path.join(scratch_dir, "gated")
    out = gated_load.gated_declaration_load(spark, data_dir("odd"), warehouse=warehouse)
    store = TableStore(spark, warehouse)
    rows = out.agg({"rows_in": "sum", "rows_held": "sum"}).select("sum(rows_in)", "sum(rows_held)").first()
    assert rows[1] == store.read("quarantine.monthly_declaration").count() > 0
    assert rows[0] - rows[1] == store.read("staging.monthly_declaration").count() > 0
    assert store.read("load_hub_declaration").count() == out.where("outcome <> 'held' and declaration_id is not null").count()
    assert store.read("etl_error_log").count() == 1


def test_revenue_is_split_by_the_category_held_when_filing(spark):
    declarations = spark.createDataFrame(
        [("d1", 2023, dt.date(2024, 1, 2), 10, 1, None), ("d2", 2023, dt.date(2024, 1, 9), 20, 2, None),
         ("d3", 2023, None, 5, None, None), ("d2", 2023, dt.date(2024, 1, 9), 99, 9, at(9))],
        "hk string, declaration_year int, declaration_date date, gross_revenue int, tax_amount int, end_date timestamp")
    links = spark.createDataFrame([("d1", "t"), ("d2", "t"), ("d3", "t")], "declaration_hk string, taxpayer_hk string")
    taxpayers = spark.createDataFrame([("t", at(3), 1), ("t", at(5), 2)], "hk string, load_date timestamp, category_id int")
    rows = sorted(tuple(int(x) for x in r) for r in gated_load.revenue_by_category(declarations, links, taxpayers).collect())
    assert rows == [(2023, 1, 2, 15, 1, 0, 0, 0), (2023, 2, 1, 20, 2, 3, 35, 3)]


def test_snapshot_series_replaces_only_its_own_snapshots(spark, scratch_dir):
    table = os.path.join(scratch_dir, "pit")
    both = ["2022-01-01 00:00:00", "2023-01-01 00:00:00"]
    first = business_vault.pit_declaration_series(spark, data_dir("odd"), both, table)
    expected = sorted(tuple(r) for s in both for r in business_vault.pit_declaration(
        spark, data_dir("odd"), s).drop("batch_id").collect())
    assert expected and sorted(map(tuple, first.collect())) == expected
    business_vault.pit_declaration_series(spark, data_dir("odd"), both[1:], table)
    assert spark.read.parquet(table).count() == len(expected)


def test_changes_lead_from_the_first_version_to_the_last(spark):
    audit = raw_vault.field_change_audit(spark, data_dir("odd")).where("entity = 'taxpayer'").orderBy("changed_at").collect()
    versions = raw_vault.load_sat_taxpayer(spark, data_dir("odd")).join(
        raw_vault.load_hub_taxpayer(spark, data_dir("odd")).select("hk", "business_key"), "hk").orderBy("load_date").collect()
    names: dict[str, list] = {}
    for r in versions:
        names.setdefault(r["business_key"], []).append(r["legal_business_name"])
    state = {key: found[0] for key, found in names.items()}
    changes = [r for r in audit if r["attribute"] == "legal_business_name"]
    assert changes
    for r in changes:
        assert (state[r["business_key"]] or "") == (r["old_value"] or "") != (r["new_value"] or "")
        state[r["business_key"]] = r["new_value"]
    assert {k: v or "" for k, v in state.items()} == {k: found[-1] or "" for k, found in names.items()}
