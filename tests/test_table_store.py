"""Layered tables: additions, replaced parts, empty parts, failed writes and merging."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from vaultline.plans.loads import run_full_load
from vaultline.sources import store as stores
from vaultline.sources.store import TableStore


def content(frame):
    return sorted(tuple(r) for r in frame.collect())


def test_layers_make_up_the_table(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(stores, "MOST_LAYERS", 4)
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    frame = lambda *rows: spark.createDataFrame(list(rows), "k int, v string")
    part = F.col("k") % 3
    assert not store.has("t")
    store.replace_parts("t", frame((1, "a"), (2, "b"), (4, "c")), part, [1, 2])
    assert content(store.replace_parts("t", frame((5, "d")), part, [2])) == [(5, "d")]
    assert content(store.read("t")) == [(1, "a"), (4, "c"), (5, "d")]
    store.append("t", frame((3, "e"), (5, "d")), part)
    assert content(store.read("t")) == [(1, "a"), (3, "e"), (4, "c"), (5, "d"), (5, "d")]
    assert content(store.replace_parts("t", frame(), part, [1])) == []  # an empty part replaces what was there
    assert content(store.read("t")) == [(3, "e"), (5, "d"), (5, "d")]
    store.replace_parts("t", frame((7, "f")), part, [1])  # merges the layers
    assert content(store.read("t")) == [(3, "e"), (5, "d"), (5, "d"), (7, "f")] and len(store._layers("t")) == 1
    assert content(store.read("t", [0, 1])) == [(3, "e"), (7, "f")]


def test_failed_write_leaves_the_table_as_it_was(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    store.write("t", spark.range(3))
    with pytest.raises(Exception):
        store.write("t", spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).alias("id")))
    assert store.read("t").count() == 3
    assert store.write("t", store.read("t").where("id > 0")).count() == 2 == store.read("t").count()
    assert store.append("t", spark.range(0)).count() == 2 and store.last_written("t").count() == 0


def test_only_replaced_layers_of_the_same_object_are_removed(spark, scratch_dir):
    def rows(version: int):
        return spark.range(6).select("id", (F.col("id") % 3).alias("p"), F.lit(version).alias("version"))

    part = F.col("p")
    TableStore(spark, scratch_dir).write("layers", rows(1), part)
    store = TableStore(spark, scratch_dir)
    store.replace_parts("layers", rows(2).where("p < 2"), part, [0, 1])
    store.replace_parts("layers", rows(3).where("p = 0"), part, [0])
    store.drop_replaced("layers")
    assert {tuple(r) for r in store.read("layers").select("p", "version").collect()} == {(0, 3), (1, 2), (2, 1)}
    assert store._parts_of("layers/v=1-whole") == {"0", "1", "2"} and store._parts_of("layers/v=2-parts") == {"1"}
    store.write("layers", rows(4))
    store.drop_replaced("layers")
    assert store.list_dir("layers") == ["v=1-whole", "v=4-whole"] and store.read("layers").count() == 6


def test_loads_that_share_a_store_keep_one_copy_of_a_replaced_table(spark, scratch_dir):
    store, t = TableStore(spark, scratch_dir), dt.datetime(2021, 1, 1)
    rows = spark.createDataFrame([(1, "TX1", t, t), (2, "TX2", t, t)], "taxpayer_id long, tax_id string, updated_date timestamp, landed_at timestamp")
    for snapshot in ("2022-01-01 00:00:00", "2023-01-01 00:00:00"):
        done = run_full_load(spark, None, scratch_dir, snapshot=snapshot, tables={"load_hub_taxpayer"},
                             sources={"taxpayer": rows}, store=store)
        assert done.status == "Success"
    assert [len(store.list_dir(t)) for t in ("stage_full_extract.taxpayer", "load_hub_taxpayer")] == [1, 1]
