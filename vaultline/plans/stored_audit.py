"""Comparing a stored raw vault with what its sources say it should hold."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.columns import ts
from vaultline.plans.model import HUBS, SATELLITE_TABLES, Vault
from vaultline.session import run_dir
from vaultline.sources.store import TableStore

#: Groups of hash keys whose fingerprints are compared before any rows are.
BUCKETS = 256
COUNTS = ("missing_keys", "surplus_keys", "missing_versions", "surplus_versions", "changed_versions", "repeated_rows")


def vault_rows(hubs: dict[str, DataFrame], satellites: dict[str, DataFrame]) -> DataFrame:
    """All hub keys and satellite versions in one form; ``content`` is null for hub keys.

    Keys are digests of 128 bits and contents of 64, which take a fraction of the hashes' text where rows are compared.
    """
    def row(entity: str, version: Column, content: Column) -> list[Column]:
        return [F.lit(entity).alias("entity"), F.unhex(F.md5(F.col("hk").cast("binary"))).alias("hk"),
                version.cast("timestamp").alias("load_date"), content.cast("long").alias("content"),
                F.pmod(F.xxhash64("hk"), F.lit(BUCKETS)).alias("bucket")]

    held = F.xxhash64("hash_diff", "end_date")
    return reduce(DataFrame.unionByName, [
        *[rows.select(*row(name, F.lit(None), F.lit(None))) for name, rows in hubs.items()],
        *[rows.select(*row(name, F.col("load_date"), held)) for name, rows in satellites.items()]])


def differing_buckets(expected: DataFrame, stored: DataFrame) -> list[tuple[str, int]]:
    """Buckets whose rows aren't the same on both sides, by number, sum and exclusive-or of the rows' hashes."""
    digest = F.xxhash64("hk", "load_date", "content")

    def prints(rows: DataFrame, side: int) -> DataFrame:
        return rows.groupBy("entity", "bucket").agg(
            F.struct(F.count(F.lit(1)), F.sum(digest.bitwiseAND(F.lit((1 << 31) - 1))), F.bit_xor(digest)).alias("print")
        ).withColumn("side", F.lit(side))

    both = prints(expected, 0).unionByName(prints(stored, 1)).groupBy("entity", "bucket").agg(
        F.count(F.lit(1)).alias("sides"), F.count_distinct("print").alias("prints"))
    return [(r["entity"], r["bucket"]) for r in both.where("sides < 2 or prints > 1").collect()]


def compare_vaults(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """What a stored vault lacks, has too much or has wrong, one row an entity; both sides as ``vault_rows`` gives them.

    A version is changed if any stored row of its key differs from the expected one.
    """
    spark, differing = expected.sparkSession, differing_buckets(expected, stored)
    suspect = reduce(lambda a, b: a | b, [
        (F.col("entity") == entity) & F.col("bucket").isin([b for e, b in differing if e == entity])
        for entity in {e for e, _ in differing}], F.lit(False))
    both = expected.withColumn("stored", F.lit(False)).unionByName(stored.withColumn("stored", F.lit(True))).where(suspect)
    kept = F.when(F.col("stored"), F.col("content"))
    keys = both.groupBy("entity", "hk", "load_date").agg(
        F.count_if(~F.col("stored")).alias("e"), F.count_if(F.col("stored")).alias("s"),
        F.max(F.when(~F.col("stored"), F.col("content"))).alias("right"), F.min(kept).alias("low"), F.max(kept).alias("high"))
    version, missing, surplus = F.col("load_date").isNotNull(), F.col("s") == 0, F.col("e") == 0
    wrong = ~F.col("right").eqNullSafe(F.col("low")) | ~F.col("right").eqNullSafe(F.col("high"))
    found = keys.groupBy("entity").agg(*[c.alias(name) for name, c in zip(COUNTS, (
        F.count_if(~version & missing), F.count_if(~version & surplus), F.count_if(version & missing),
        F.count_if(version & surplus), F.count_if(version & ~missing & ~surplus & wrong),
        F.sum(F.greatest(F.col("s") - 1, F.lit(0)))))])
    out = spark.createDataFrame([(name,) for name in HUBS], "entity string").join(found, "entity", "left").select(
        "entity", *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS])
    return out.withColumn("result", F.when(sum(F.col(c) for c in COUNTS) == 0, "PASS").otherwise("FAIL"))


def stored_vault_audit(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                       loaded_at="2024-01-01 00:00:00") -> DataFrame:
    """Compare the hubs and satellites stored in ``warehouse``, content against content, with all source rows.

    Any warehouse that a full load or increments wrote will do; it is only read. Without one, the audit checks a new one,
    loaded from what had landed by ``loaded_at``, and so tells how far such a vault is behind. An intact vault costs one
    pass over each side; rows are compared only where fingerprints differ.
    """
    source = Vault(spark, source_dir, keep=True)
    store = TableStore(spark, warehouse or run_dir(spark, "stored_vault_audit", source_dir, uuid.uuid4()))
    if warehouse is None:
        landed = Vault(spark, None, sources={
            t: source.table(t).where(F.col("landed_at") <= ts(loaded_at)) for t in {SATELLITE_TABLES[n] for n in HUBS}})
        for name in HUBS:
            store.write(f"load_hub_{name}", landed.hub(name))
            store.write(f"load_sat_{name}", landed.sat(name))
    return compare_vaults(vault_rows({n: source.hub(n) for n in HUBS}, {n: source.sat(n) for n in HUBS}),
                          vault_rows({n: store.read(f"load_hub_{n}") for n in HUBS}, {n: store.read(f"load_sat_{n}") for n in HUBS}))
