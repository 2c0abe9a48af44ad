"""Business-vault operators: point-in-time tables, bridges and derived business metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultline.functions.columns import percent, ts
from vaultline.functions.hashing import packed
from vaultline.operators.satellites import in_force_at


def build_pit(sat: DataFrame, snapshot, batch_id: int | None = None) -> DataFrame:
    """Per hash key, the load date of the satellite version in force at ``snapshot``.

    A version knows when it ends, so this is a filter, not a lookup; keys whose first version is later are absent.
    """
    pit = in_force_at(sat, snapshot).select("hk", ts(snapshot).alias("snapshot_date"), F.col("load_date").alias("sat_load_date"))
    if batch_id is not None:
        pit = pit.withColumn("batch_id", F.lit(batch_id).cast(T.LongType()))
    return pit


def build_pit_series(sat: DataFrame, snapshots: list) -> DataFrame:
    """PIT rows for many snapshots in one pass.

    Each version ``[load_date, end_date)`` covers the snapshots inside it; the snapshot list is a
    parameter (its size is the caller's), carried as one array literal and filtered per version in
    generated code, then exploded - no join, no shuffle beyond the satellite's own.
    """
    distinct = sorted({str(s) for s in snapshots})
    arr = F.array(*[ts(s) for s in distinct]) if distinct else F.array().cast("array<timestamp>")
    covered = F.filter(arr, lambda s: (s >= F.col("load_date"))
                       & (F.col("end_date").isNull() | (s < F.col("end_date"))))
    return (sat.select("hk", "load_date", F.explode(covered).alias("snapshot_date"))
            .select("hk", "snapshot_date", F.col("load_date").alias("sat_load_date")))


def build_bridge(link: DataFrame, left_hub: DataFrame, right_hub: DataFrame, right_sat: DataFrame,
                 snapshot, left_hk: str, right_hk: str, attrs: list[str]) -> DataFrame:
    """Link rows whose right-hand entity has a satellite version in force at ``snapshot``, with the
    two business keys and that version's attributes."""
    t = ts(snapshot)
    sat_at = in_force_at(right_sat, snapshot).select(F.col("hk").alias(right_hk), *attrs)
    lh = left_hub.select(F.col("hk").alias(left_hk), F.col("business_key").alias("_left_bk"))
    rh = right_hub.select(F.col("hk").alias(right_hk), F.col("business_key").alias("_right_bk"))
    return (link.select("link_hk", left_hk, right_hk)
            .join(sat_at, right_hk, "inner")
            .join(lh, left_hk, "inner")
            .join(rh, right_hk, "inner")
            .withColumn("snapshot_date", t))


def linked_in_force(link: DataFrame, child_hk: str, sat: DataFrame, snapshot, cols: list[str]) -> DataFrame:
    """Link rows joined to the child's satellite version in force at ``snapshot``.

    ``link`` has only hash keys; they come out packed.
    """
    at = in_force_at(sat, snapshot).select(packed("hk").alias(child_hk), *cols)
    return link.select(*[packed(c).alias(c) for c in link.columns]).join(at, child_hk, "inner")


def compliance_rates(declarations: DataFrame, payments: DataFrame, taxpayers: DataFrame) -> DataFrame:
    """Filing and payment on-time rates, penalty count and the 50/50 score per taxpayer.

    ``declarations``: (taxpayer_hk, declaration_hk, declaration_date, due_date, penalty_amount);
    ``payments``: (taxpayer_hk, payment_date, due_date) - one row per (declaration link, payment);
    ``taxpayers``: every taxpayer hub key (hk). The keys of the first two are packed. Both inputs are pre-aggregated per taxpayer before
    the join, so a taxpayer holding a large share of the rows only ever contributes partial sums.
    """
    d = declarations.groupBy("taxpayer_hk").agg(
        F.count(F.lit(1)).alias("_decls"),
        F.count_if(F.coalesce(F.col("declaration_date") <= F.col("due_date"), F.lit(False))).alias("_on_time"),
        F.count_if(F.col("penalty_amount") > 0).alias("penalty_count"))
    p = payments.groupBy("taxpayer_hk").agg(
        F.count(F.lit(1)).alias("_pays"),
        F.count_if(F.coalesce(F.col("payment_date") <= F.col("due_date"), F.lit(False))).alias("_paid_on_time"))
    out = (taxpayers.select(packed("hk").alias("taxpayer_hk"), "business_key")
           .join(d, "taxpayer_hk", "left").join(p, "taxpayer_hk", "left"))
    filing = percent(F.col("_on_time"), F.col("_decls"))
    paying = percent(F.col("_paid_on_time"), F.col("_pays"))
    return out.select(
        "business_key",
        filing.alias("filing_rate"), paying.alias("payment_rate"),
        F.coalesce(F.col("penalty_count"), F.lit(0)).cast("bigint").alias("penalty_count"),
        (F.lit(0.5) * filing + F.lit(0.5) * paying).alias("score"))


def monthly_metrics(declarations: DataFrame, payments: DataFrame, taxpayers: DataFrame) -> DataFrame:
    """Declared amounts and payments per taxpayer and declaration month.

    ``declarations``: one row per (taxpayer, declaration) with year, month and amounts;
    ``payments``: one row per (declaration, payment) with the amount; ``taxpayers``: the taxpayer hub, which
    names the taxpayers of the summed rows. The keys of the first two are packed. Declarations and payments are
    aggregated separately per group and then joined, and each payment counts once per group, so a
    declaration with many instalments never multiplies its amounts.
    """
    dec28 = T.DecimalType(28, 2)
    group = ["taxpayer_hk", "declaration_year", "declaration_month"]
    d = declarations.groupBy(*group).agg(
        F.count(F.lit(1)).alias("declaration_count"),
        F.sum("gross_revenue").cast(dec28).alias("total_gross"),
        F.sum("tax_amount").cast(dec28).alias("total_tax"),
        F.sum("total_amount").cast(dec28).alias("total_due"))
    per_group = (payments.join(declarations.select("declaration_hk", *group), "declaration_hk", "inner")
                 .select(*group, "payment_hk", "payment_amount").distinct())
    p = per_group.groupBy(*group).agg(F.count(F.lit(1)).alias("payment_count"),
                                      F.sum("payment_amount").alias("_paid"))
    named = taxpayers.select(packed("hk").alias("taxpayer_hk"), "business_key")
    m = d.join(p, group, "left").join(named, "taxpayer_hk").select(
        "business_key", *group[1:], "declaration_count", "total_gross", "total_tax", "total_due",
        F.coalesce(F.col("payment_count"), F.lit(0)).cast("bigint").alias("payment_count"),
        F.when(F.col("payment_count").isNull(), F.lit(0).cast(dec28))
        .otherwise(F.col("_paid").cast(dec28)).alias("total_paid"))
    coverage = F.when(F.col("total_due") != 0,
                      F.round(F.lit(100.0) * F.col("total_paid").cast("double") / F.col("total_due").cast("double"), 2))
    return m.withColumn("coverage_rate", coverage)
