"""Surrogate keys run from 1 to n, each once, in the given order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vaultline.operators.surrogate import append_with_keys, assign_surrogate_keys


@pytest.mark.parametrize("partitions", [1, 7, 16])
def test_every_key_once_and_in_order(spark, partitions):
    n = 100_000
    rows = spark.range(n).select(F.sha2(F.col("id").cast("string"), 256).alias("name"))
    keyed = assign_surrogate_keys(rows, ["name"], "sk", num_partitions=partitions)
    found = [r["name"] for r in keyed.orderBy("sk").collect()]
    assert found == sorted(found)
    assert keyed.agg(F.min("sk"), F.max("sk"), F.countDistinct("sk")).first()[:] == (1, n, n)


def test_new_rows_follow_the_greatest_key(spark):
    old = spark.createDataFrame([("b", 1), ("d", 5)], "name string, sk int")
    new = spark.createDataFrame([("c",), ("a",)], "name string")
    assert {(r["name"], r["sk"]) for r in append_with_keys(new, old, ["name"], "sk").collect()} == {("a", 6), ("c", 7)}
    assert append_with_keys(new.limit(0), None, ["name"], "sk").count() == 0
