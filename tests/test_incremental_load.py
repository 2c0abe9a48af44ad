"""Increments end with the tables of one load over all rows landed so far, wherever they are cut and whatever fails."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from vaultline.plans import increments
from vaultline.plans.model import HUBS, LINKS, Vault
from vaultline.plans.star import Star
from vaultline.sources.schemas import SCHEMAS, SOURCE_TABLES
from vaultline.sources.store import TableStore
from vaultline.sources.tables import Sources


def rows_of(frame, columns):
    return sorted(map(tuple, frame.select(*columns).collect()), key=str)


def assert_equals_one_load(spark, store, source, high):
    """Every stored vault table and type 2 dimension holds what one load over all landed rows gives."""
    whole = Vault(spark, None, sources={t: source[t].where(F.col("landed_at") <= F.lit(high).cast("timestamp"))
                                        for t in SOURCE_TABLES})
    for name in HUBS:
        assert rows_of(store.read(f"load_hub_{name}"), ["hk", "business_key"]) == rows_of(whole.hub(name), ["hk", "business_key"])
    for name, link in LINKS.items():
        columns = ["link_hk", f"{link.left_hub}_hk", f"{link.right_hub}_hk"]
        assert rows_of(store.read(f"load_link_{name}"), columns) == rows_of(whole.link(name), columns)
    for name in increments.SATELLITE_NAMES:
        columns = [*(["hub"] if name == "codes" else []), "hk", "load_date", "end_date", "hash_diff"]
        assert rows_of(store.read(f"load_sat_{name}"), columns) == rows_of(whole.sat(name), columns)
    star = Star(whole)
    for name, expected in (("taxpayer", star.dim_taxpayer()), ("officer", star.dim_officer())):
        stored = store.read(f"dim_{name}")
        columns = [c for c in stored.columns if not c.endswith("_sk")]
        assert rows_of(stored, columns) == rows_of(expected, columns)
        assert stored.select(f"{name}_sk").distinct().count() == stored.count()


def test_series_ends_like_one_load_after_a_failure(spark, scratch_dir, monkeypatch):
    folder, warehouse = data_dir("odd"), os.path.join(scratch_dir, "series")
    highs = ["2021-03-01 00:00:00", "2022-10-15 12:00:00", "2025-01-01 00:00:00"]
    whole = increments.Increment.add_links

    def failing(self, name):
        if name == "taxpayer_owner" and str(self.highs["taxpayer"]) == highs[1]:
            raise RuntimeError("made to fail for this test")
        return whole(self, name)

    monkeypatch.setattr(increments.Increment, "add_links", failing)
    with pytest.raises(RuntimeError):
        increments.incremental_load_series(spark, folder, highs, warehouse=warehouse)
    monkeypatch.undo()
    found = increments.incremental_load_series(spark, folder, highs, warehouse=warehouse)
    ledger = rows_of(found, found.columns)
    store = TableStore(spark, warehouse)
    assert_equals_one_load(spark, store, Sources(spark, folder), highs[-1])
    assert len(ledger) == 3 * 21
    last = {r[1]: (r[2], r[3]) for r in ledger if r[0] == dt.datetime(2025, 1, 1)}
    for name, (rows, keys) in last.items():
        table = store.read(name)
        own = [c for c in ("hub", "link_hk", "hk") if c in table.columns][:2]
        assert (rows, keys) == (table.count(), table.select(*own).distinct().count())
    assert rows_of(store.read("etl_batch_log"), ["batch_id", "batch_status"]) == [
        (1, "Success"), (2, "Failed"), (3, "Success"), (4, "Success")]
    again = increments.incremental_load_series(spark, folder, highs, warehouse=warehouse)
    assert rows_of(again, again.columns) == ledger and store.read("etl_batch_log").count() == 4


def test_children_that_land_before_their_parents(spark, scratch_dir):
    """Rows made up for this test: late parents, an id that comes to stand for a second key, and a child without a parent."""
    def at(day):
        return dt.datetime(2024, 1, day)

    def row(table, **given):
        values = dict.fromkeys(SCHEMAS[table].names) | {"is_active": True, "created_date": at(1)} | given
        return tuple(values[c] for c in SCHEMAS[table].names)

    tables = {t: [] for t in SOURCE_TABLES}
    tables["taxpayer"] = [row("taxpayer", taxpayer_id=i, tax_id=key, updated_date=at(1), landed_at=at(day))
                          for i, key, day in ((1, "TX1", 1), (2, "TX2", 3), (1, "TX9", 3), (1, " tx1", 3))]
    tables["taxpayer_owner"] = [row("taxpayer_owner", owner_id=10 * i + 1, taxpayer_id=i, updated_date=at(1), landed_at=at(2))
                                for i in (1, 2, 3)]
    tables["tax_officer"] = [row("tax_officer", officer_id=5, officer_code="OF5", updated_date=at(4), landed_at=at(4))]
    tables["monthly_declaration"] = [row("monthly_declaration", declaration_id=7, taxpayer_id=2, officer_id=5,
                                         updated_date=at(2), landed_at=at(2))]
    source = {t: spark.createDataFrame(rows, SCHEMAS[t]) for t, rows in tables.items()}
    store = TableStore(spark, os.path.join(scratch_dir, "late"))
    links = []
    for day in (1, 2, 3, 4):
        assert increments.load_increment(store, source, at(day))
        links.append([store.read(f"load_link_{n}").count() for n in ("taxpayer_owner", "taxpayer_declaration", "taxpayer_officer")])
    assert_equals_one_load(spark, store, source, at(4))
    assert links == [[0, 0, 0], [1, 0, 0], [3, 1, 0], [3, 1, 1]]
    assert [tuple(r) for r in store.read("state.waiting.taxpayer_owner").collect()] == [(3, 31)]
    assert not increments.load_increment(store, source, at(4))


def test_nightly_load_starts_from_the_watermarks(spark, scratch_dir):
    folder, high = data_dir("sf0.001"), "2024-07-01 00:00:00"
    warehouse = os.path.join(scratch_dir, "nightly")
    ledger = {r["table_name"]: r["row_count"] for r in increments.incremental_load_run(spark, folder, high, warehouse=warehouse).collect()}
    store = TableStore(spark, warehouse)
    assert_equals_one_load(spark, store, Sources(spark, folder), high)
    assert ledger["fact_monthly_declaration"] == store.read("fact_monthly_declaration").count() > 0
    assert store.read("etl_batch_log").count() == 2
