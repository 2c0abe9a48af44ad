"""Compliance scores over a series of snapshots in one pass, and how taxpayers move between risk bands.

A version counts from the first snapshot at or after its load date to the last one before its end. So each version adds its
figures at one snapshot and takes them back at another, and running sums give the figures of every snapshot.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.functions.columns import RISK_LOW_MIN, RISK_MEDIUM_MIN, percent, ts
from vaultline.functions.hashing import packed
from vaultline.plans.model import Vault
from vaultline.session import run_dir
from vaultline.sources.store import TableStore, time_part

QUARTERS = tuple(f"{year}-{month:02d}-01 00:00:00" for year in (2021, 2022, 2023) for month in (1, 4, 7, 10)) + ("2024-01-01 00:00:00",)
_FIGURES = ("declarations", "filed_on_time", "penalty_count", "payments", "paid_on_time")


def exact_band(on_time: Column, declarations: Column, paid: Column, payments: Column) -> Column:
    """The risk band of a score, found in whole numbers: a score on a limit is never rounded to the other side."""
    whole = [c.cast("decimal(18,0)") for c in (on_time, declarations, paid, payments)]
    score, unit = 50 * (whole[0] * whole[3] + whole[2] * whole[1]), whole[1] * whole[3]
    return (F.when(unit == 0, "HIGH").when(score >= RISK_LOW_MIN * unit, "LOW")
            .when(score >= RISK_MEDIUM_MIN * unit, "MEDIUM").otherwise("HIGH"))


def score_series(v: Vault, snapshots: list[str]) -> DataFrame:
    """The compliance score and exact risk band of every taxpayer at each of the ascending ``snapshots``."""
    times = F.array(*[ts(s) for s in snapshots])

    def first_at(moment: str) -> Column:
        """The number of the first snapshot at or after a moment; null lies after all of them."""
        return F.when(F.col(moment).isNull(), len(snapshots)).otherwise(F.size(F.filter(times, lambda s: s < F.col(moment))))

    def on_time(day: str) -> Column:
        return F.coalesce(F.col(day) <= F.col("due_date"), F.lit(False)).cast("long")

    span = [first_at("load_date").alias("low"), first_at("end_date").alias("high")]
    declared = v.link("taxpayer_declaration").select(*[packed(c).alias(c) for c in ("taxpayer_hk", "declaration_hk")]).join(
        v.sat("declaration").select(packed("hk").alias("declaration_hk"), "declaration_date", "due_date", "penalty_amount", *span)
        .where("low < high"), "declaration_hk")
    paid = v.link("declaration_payment").select(*[packed(c).alias(c) for c in ("declaration_hk", "payment_hk")]).join(
        v.sat("payment").select(packed("hk").alias("payment_hk"), "payment_date", *span).where("low < high")
        .withColumnsRenamed({"low": "_low", "high": "_high"}), "payment_hk")
    # A payment counts while its version and one of its declaration are in force together.
    paid = (declared.select("taxpayer_hk", "declaration_hk", "due_date", "low", "high").join(paid, "declaration_hk")
            .select("taxpayer_hk", F.greatest("low", "_low").alias("low"), F.least("high", "_high").alias("high"),
                    *[F.lit(0).cast("long").alias(c) for c in _FIGURES[:3]], F.lit(1).cast("long").alias("payments"),
                    on_time("payment_date").alias("paid_on_time")).where("low < high"))
    declared = declared.select("taxpayer_hk", "low", "high", F.lit(1).cast("long").alias("declarations"),
                               on_time("declaration_date").alias("filed_on_time"),
                               F.coalesce(F.col("penalty_amount") > 0, F.lit(False)).cast("long").alias("penalty_count"),
                               *[F.lit(0).cast("long").alias(c) for c in _FIGURES[3:]])
    ends = F.explode(F.array(F.struct(F.col("low").alias("at"), F.lit(1).alias("sign")),
                             F.struct(F.col("high").alias("at"), F.lit(-1).alias("sign")))).alias("end")
    changes = (declared.unionByName(paid).select("*", ends).groupBy("taxpayer_hk", F.col("end.at").alias("at"))
               .agg(*[F.sum(F.col(c) * F.col("end.sign")).alias(c) for c in _FIGURES]))
    every = v.hub("taxpayer").select(packed("hk").alias("taxpayer_hk"), F.col("business_key").alias("tax_id"),
                                     F.explode(F.sequence(F.lit(0), F.lit(len(snapshots) - 1))).alias("at"))
    so_far = Window.partitionBy("taxpayer_hk").orderBy("at")
    known = every.join(changes, ["taxpayer_hk", "at"], "left").select(
        "tax_id", "at", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in _FIGURES])
    filing, paying = (percent(F.col(a), F.col(b)) for a, b in (("filed_on_time", "declarations"), ("paid_on_time", "payments")))
    return known.select(
        "tax_id", F.element_at(times, F.col("at") + 1).alias("snapshot_date"), filing.alias("filing_rate"),
        paying.alias("payment_rate"), "penalty_count", (F.lit(0.5) * filing + F.lit(0.5) * paying).alias("score"),
        exact_band(*map(F.col, ("filed_on_time", "declarations", "paid_on_time", "payments"))).alias("band"))


def risk_band_migration(spark: SparkSession, source_dir: str, snapshots=QUARTERS, warehouse: str | None = None) -> DataFrame:
    """How many taxpayers moved from one risk band to another (or stayed) between each snapshot and the one before.

    The scores of all snapshots are stored as those of ``compliance_score`` in ``warehouse``, by default a new folder.
    """
    chosen = sorted({str(s) for s in snapshots})
    store = TableStore(spark, warehouse or run_dir(spark, "risk_band_migration", source_dir, uuid.uuid4()))
    parts = [time_part(s) for s in chosen]
    series = score_series(Vault(spark, source_dir), chosen)
    part = F.date_format("snapshot_date", "yyyyMMdd'T'HHmmss")
    bands = store.replace_parts("state.risk_bands", series, part, parts)
    store.replace_parts("compliance_score", bands.drop("band"), part, parts)
    before = Window.partitionBy("tax_id").orderBy("snapshot_date")
    moves = bands.select("snapshot_date", "score", F.col("band").alias("to_band"), F.lag("band").over(before).alias("from_band"),
                         F.lag("score").over(before).alias("earlier")).where("from_band is not null")
    return moves.groupBy("snapshot_date", "from_band", "to_band").agg(
        F.count(F.lit(1)).alias("taxpayers"),
        F.count_if(F.col("earlier").isNull() & F.col("score").isNotNull()).alias("newly_scored"),
        F.avg("earlier").alias("mean_before"), F.avg("score").alias("mean_after"))
