"""Hash keys are made after the shuffles, and stored tables don't take more than the hashes' own bytes."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from vaultline.functions.hashing import hash_key, packed
from vaultline.operators import business
from vaultline.operators.satellites import SatelliteSpec, build_satellite
from vaultline.session import written_once

SPEC = SatelliteSpec("item", "item_id", ("name", "price"))


def items(spark):
    rows = spark.range(400).select((F.col("id") % 100).alias("item_id"), F.concat(F.lit("n"), F.col("id") % 3).alias("name"),
                                   F.col("id").cast("decimal(10,2)").alias("price"))
    day = F.timestamp_seconds((F.col("price") / 100).cast("long") * 86400)
    return rows.select("*", day.alias("updated_date"), day.alias("landed_at"))


def test_satellites_shuffle_no_hashes_and_sort_into_versions(spark):
    versions = build_satellite(items(spark), SPEC)
    lines = versions._jdf.queryExecution().optimizedPlan().toString().splitlines()
    shuffle = next(i for i, line in enumerate(lines) if "RepartitionByExpression" in line)
    assert any("sha2" in line for line in lines[:shuffle]) and not any("sha2" in line for line in lines[shuffle:])
    assert versions.count() == 400 and versions.where("end_date is null").count() == 100


def test_points_in_time_need_no_shuffle_of_their_own(spark):
    versions = written_once(build_satellite(items(spark), SPEC))
    pit = business.build_pit(versions, "1970-01-02 12:00:00")
    assert "Exchange" not in pit._jdf.queryExecution().executedPlan().toString()
    assert {r["sat_load_date"].day for r in pit.collect()} == {2} and pit.count() == 100


def test_hashes_are_stored_and_joined_in_few_bytes(spark):
    hashes = spark.range(50_000).select(hash_key("id").alias("hk"))
    paths = [p.removeprefix("file:") for p in written_once(hashes.coalesce(1)).inputFiles()]
    assert sum(map(os.path.getsize, paths)) < 50_000 * 40  # the text alone has 64 characters
    assert hashes.select(F.max(F.length(packed("hk")))).first()[0] == 16
    assert hashes.select(packed("hk")).distinct().count() == 50_000
