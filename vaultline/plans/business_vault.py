"""Business-vault jobs: PIT tables, the taxpayer-owner bridge, compliance score and monthly metrics."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultline.functions.columns import risk_band, round_half_up_1, ts
from vaultline.operators import business as biz
from vaultline.operators.satellites import in_force_at
from vaultline.plans.model import DEFAULT_BATCH_ID, DEFAULT_SNAPSHOT, Vault
from vaultline.session import COMPRESSION, run_dir, written_once
from vaultline.sources.store import TableStore, time_part


def _pit(spark, source_dir, sat_name, snapshot, batch_id):
    return biz.build_pit(Vault(spark, source_dir).sat(sat_name), snapshot, batch_id)


def pit_taxpayer(spark: SparkSession, source_dir: str, snapshot=DEFAULT_SNAPSHOT,
                 batch_id: int = DEFAULT_BATCH_ID) -> DataFrame:
    """Taxpayer PIT rows at ``snapshot``: per hub key the load date of the version then in force."""
    return _pit(spark, source_dir, "taxpayer", snapshot, batch_id)


def pit_declaration(spark: SparkSession, source_dir: str, snapshot=DEFAULT_SNAPSHOT,
                    batch_id: int = DEFAULT_BATCH_ID) -> DataFrame:
    """Monthly declaration PIT rows at ``snapshot``."""
    return _pit(spark, source_dir, "declaration", snapshot, batch_id)


def pit_payment(spark: SparkSession, source_dir: str, snapshot=DEFAULT_SNAPSHOT,
                batch_id: int = DEFAULT_BATCH_ID) -> DataFrame:
    """Payment PIT rows at ``snapshot``."""
    return _pit(spark, source_dir, "payment", snapshot, batch_id)


def month_ends(first: str = "2019-07-31", last: str = "2024-06-30") -> list[str]:
    """Last day of every month from ``first`` to ``last`` at 23:59:59 (a snapshot calendar)."""
    import datetime as dt
    y, m = int(first[:4]), int(first[5:7])
    end = dt.date.fromisoformat(last)
    out = []
    while True:
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        day = nxt - dt.timedelta(days=1)
        if day > end:
            break
        out.append(f"{day.isoformat()} 23:59:59")
        y, m = nxt.year, nxt.month
    return out


def pit_taxpayer_series(spark: SparkSession, source_dir: str, snapshots: list | None = None) -> DataFrame:
    """Taxpayer PIT rows for a whole series of snapshots (default: every month end of the span)."""
    return biz.build_pit_series(Vault(spark, source_dir).sat("taxpayer"), snapshots or month_ends())


def month_starts(first: str = "2020-02", last: str = "2024-07") -> list[str]:
    """Midnight on the first day of every month from ``first`` to ``last``."""
    months = range(int(first[:4]) * 12 + int(first[5:]) - 1, int(last[:4]) * 12 + int(last[5:]))
    return [f"{m // 12}-{m % 12 + 1:02d}-01 00:00:00" for m in months]


def pit_declaration_series(spark: SparkSession, source_dir: str, snapshots: list | None = None,
                           table: str | None = None) -> DataFrame:
    """Monthly declaration PIT rows for a series of snapshots (default: every month's first day).

    The rows are written to the folder ``table``, one partition a snapshot, and replace those of the same
    snapshots only. By default that is a folder of this job in the shared folder.
    """
    chosen = snapshots or month_starts()
    table = table or f"{run_dir(spark, 'pit_declaration_series', source_dir)}/pit"
    versions = written_once(Vault(spark, source_dir).sat("declaration").select("hk", "load_date", "end_date"))

    def write(snapshot) -> None:
        """The rows of one snapshot are a filter of the versions, so no row is shuffled."""
        (biz.build_pit(versions, snapshot).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("compression", COMPRESSION).partitionBy("snapshot_date").parquet(table))

    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(write, sorted({str(s) for s in chosen})))
    return biz.build_pit_series(versions, chosen)


def bridge_taxpayer_owner(spark: SparkSession, source_dir: str, snapshot=DEFAULT_SNAPSHOT) -> DataFrame:
    """Taxpayer-owner pairs with the owner details in force at ``snapshot``."""
    return bridge_frame(Vault(spark, source_dir), snapshot)


def _linked_facts(v: Vault, snapshot) -> tuple[DataFrame, DataFrame]:
    """Declarations linked to taxpayers and payments linked to those declarations, both with their
    satellite versions in force at ``snapshot``."""
    decls = biz.linked_in_force(
        v.link("taxpayer_declaration").select("taxpayer_hk", "declaration_hk"), "declaration_hk",
        v.sat("declaration"), snapshot,
        ["declaration_year", "declaration_month", "declaration_date", "due_date", "penalty_amount",
         "gross_revenue", "tax_amount", "total_amount"])
    pays = biz.linked_in_force(
        v.link("declaration_payment").select("declaration_hk", "payment_hk"), "payment_hk",
        v.sat("payment"), snapshot, ["payment_date", "payment_amount"])
    return decls, pays


def compliance_scores(v: Vault, snapshot) -> DataFrame:
    decls, pays = _linked_facts(v, snapshot)
    pay_due = pays.join(decls.select("declaration_hk", "taxpayer_hk", "due_date"), "declaration_hk", "inner")
    return biz.compliance_rates(decls, pay_due, v.hub("taxpayer"))


def compliance_score(spark: SparkSession, source_dir: str, snapshot=DEFAULT_SNAPSHOT) -> DataFrame:
    """Per taxpayer at ``snapshot``: filing and payment on-time rates, penalty count and the
    score 0.5 x filing rate + 0.5 x payment rate (NULL when either rate is undefined)."""
    return compliance_frame(Vault(spark, source_dir), snapshot)


def rated(scores: DataFrame) -> DataFrame:
    """Scores as reports show them: rates and score with one decimal, and the risk band of the exact score."""
    return scores.select(
        "tax_id", *[round_half_up_1(F.col(c)).alias(c) for c in ("filing_rate", "payment_rate", "score")],
        "penalty_count", risk_band(F.col("score")).alias("risk_band"))


def _named(scores: DataFrame, versions: DataFrame, hub: DataFrame) -> DataFrame:
    """The score report from scores and the taxpayer versions in force then."""
    names = versions.select("hk", "legal_business_name").join(hub.select("hk", F.col("business_key").alias("tax_id")), "hk")
    return rated(scores).join(names, "tax_id", "left").select(
        "tax_id", "legal_business_name", "filing_rate", "payment_rate", "score", "penalty_count", "risk_band")


def compliance_score_report(spark: SparkSession, source_dir: str, snapshot=DEFAULT_SNAPSHOT,
                            warehouse: str | None = None) -> DataFrame:
    """The compliance officers' list: score per taxpayer, current name and risk band.

    With a ``warehouse`` that a load wrote for ``snapshot``, its tables are read instead of the feeds, and the
    point-in-time table leads to the names.
    """
    if not warehouse:
        v = Vault(spark, source_dir)
        return _named(compliance_frame(v, snapshot), in_force_at(v.sat("taxpayer"), snapshot), v.hub("taxpayer"))
    store, parts = TableStore(spark, warehouse), [time_part(snapshot)]
    then = store.read("pit_taxpayer", parts).select("hk", F.col("sat_load_date").alias("load_date"))
    return _named(store.read("compliance_score", parts), store.read("load_sat_taxpayer").join(then, ["hk", "load_date"]),
                  store.read("load_hub_taxpayer"))


def monthly_metrics_frame(v: Vault, snapshot) -> DataFrame:
    return biz.monthly_metrics(*_linked_facts(v, snapshot), v.hub("taxpayer"))


def monthly_metrics(spark: SparkSession, source_dir: str, snapshot=DEFAULT_SNAPSHOT) -> DataFrame:
    """Per taxpayer and declaration month at ``snapshot``: declared revenue, tax and amount due,
    payments received and coverage (paid as a percentage of due)."""
    return metrics_frame(Vault(spark, source_dir), snapshot)


# Frames over an existing vault, used by the end-to-end loads.

def build_pit_for(v: Vault, sat_name: str, snapshot, batch_id: int) -> DataFrame:
    return biz.build_pit(v.sat(sat_name), snapshot, batch_id)


def bridge_frame(v: Vault, snapshot) -> DataFrame:
    br = biz.build_bridge(v.link("taxpayer_owner"), v.hub("taxpayer"), v.hub("owner"), v.sat("owner"),
                          snapshot, "taxpayer_hk", "owner_hk", ["owner_name", "owner_type", "ownership_percentage"])
    return br.select("link_hk", "snapshot_date", F.col("_left_bk").alias("tax_id"),
                     F.col("_right_bk").cast(T.LongType()).alias("owner_id"),
                     "owner_name", "owner_type", "ownership_percentage")


def compliance_frame(v: Vault, snapshot) -> DataFrame:
    return compliance_scores(v, snapshot).select(
        F.col("business_key").alias("tax_id"), ts(snapshot).alias("snapshot_date"),
        "filing_rate", "payment_rate", "penalty_count", "score")


def metrics_frame(v: Vault, snapshot) -> DataFrame:
    m = monthly_metrics_frame(v, snapshot)
    return m.select(F.col("business_key").alias("tax_id"), "declaration_year", "declaration_month",
                    ts(snapshot).alias("snapshot_date"), "declaration_count", "total_gross", "total_tax",
                    "total_due", "payment_count", "total_paid", "coverage_rate")
