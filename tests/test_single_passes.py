"""Landed rows are shuffled once, and what several plans need is built once."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from vaultline.operators.satellites import SatelliteSpec, build_satellite
from vaultline.plans import stored_audit
from vaultline.plans.checks import FACT_KEYS, fact_key_checks_frame
from vaultline.sources.store import TableStore


def plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_a_satellite_shuffles_each_landed_row_once(spark):
    day = F.timestamp_seconds(F.col("id") * 86400)
    rows = spark.range(90).select((F.col("id") % 30).alias("item_id"), (F.col("id") % 2).alias("price"),
                                  day.alias("updated_date"), day.alias("landed_at"))
    versions = build_satellite(rows.union(rows), SatelliteSpec("item", "item_id", ("price",)))
    assert plan(versions).count("Exchange") == 1
    assert versions.count() == 30 and versions.where("end_date is null").count() == 30


def test_key_columns_of_a_fact_are_counted_in_one_pass(spark):
    facts = {name: spark.range(5).select(*[F.when(F.col("id") > i, F.col("id")).alias(k) for i, k in enumerate(keys)])
             for name, keys in FACT_KEYS}
    checks = fact_key_checks_frame(facts)
    assert checks._jdf.queryExecution().optimizedPlan().toString().count("Range (") == len(FACT_KEYS)
    assert [(r["key_column"], r["fact_rows"], r["null_keys"]) for r in checks.where("fact = 'fact_payment'").collect()] == [
        ("taxpayer_sk", 5, 1), ("payment_method_sk", 5, 2), ("status_sk", 5, 3)]


def test_audits_compare_short_digests(spark):
    versions = spark.sql("select sha2('a', 256) hk, sha2('b', 256) hash_diff, timestamp'2024-01-01' load_date, timestamp(null) end_date")
    row = stored_audit.vault_rows({"payment": versions}, {"payment": versions}).where("load_date is not null").first()
    assert len(row["hk"]) == 16 and isinstance(row["content"], int)
    other = stored_audit.vault_rows({}, {"payment": versions.withColumn("hash_diff", F.concat(F.substring("hash_diff", 1, 63), F.lit("x")))})
    assert other.first()["content"] != row["content"]


def test_few_parts_are_written_without_a_shuffle(spark, scratch_dir):
    store, rows = TableStore(spark, scratch_dir), spark.range(0, 40, 1, 4)
    part = F.when(F.col("id") % 4 < 3, "accepted").otherwise("held")
    assert store.write("judged", rows, part, together=True).count() == 40
    folder = os.path.join(scratch_dir, store._layers("judged")[0][0], "_part=accepted")
    assert sum(name.endswith(".parquet") for name in os.listdir(folder)) == 4  # one for each task that held the rows
    assert store.read("judged", ["held"]).count() == 10
