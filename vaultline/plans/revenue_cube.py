"""Declared revenue, tax and payments with every subtotal, answered from a stored star."""

from __future__ import annotations

import uuid
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.plans.loads import run_full_load
from vaultline.plans.model import DEFAULT_SNAPSHOT
from vaultline.session import run_dir
from vaultline.sources.store import TableStore, time_part

AXES = ("declaration_year", "declaration_month", "category_id", "status_code")
TABLES = {"fact_monthly_declaration", "fact_payment", "dim_taxpayer", "dim_category", "dim_status"}
_MONEY = "decimal(28,2)"


def _taxpayers_by_subset(rows: DataFrame) -> DataFrame:
    """How many taxpayers have declarations in each cell of the cube.

    The distinct cells of one taxpayer come together once; the cells of all subsets then follow from them in place.
    """
    seen = rows.where("tax_id is not null").groupBy("tax_id").agg(F.collect_set(F.struct(*AXES)).alias("seen"))

    def cells(subset: tuple[str, ...]):
        return F.array_distinct(F.transform("seen", lambda row: F.struct(
            *[F.when(F.lit(c in subset), row[c]).alias(c) for c in AXES], F.lit(",".join(subset)).alias("grouped_by"))))

    subsets = [s for n in range(len(AXES) + 1) for s in combinations(AXES, n)]
    return (seen.select(F.explode(F.concat(*[cells(s) for s in subsets])).alias("cell")).select("cell.*")
            .groupBy("grouped_by", *AXES).agg(F.count(F.lit(1)).alias("taxpayers")))


def cube_frame(store: TableStore, snapshot) -> DataFrame:
    """Totals by each subset of the axes, from the facts stored for ``snapshot``.

    Sums shuffle only partial totals. Taxpayers must be told apart and are counted by themselves.
    """
    def fact(name: str) -> DataFrame:
        return store.read(name, [time_part(snapshot)])

    declared = (fact("fact_monthly_declaration")
                .join(store.read("dim_category").select("category_sk", "category_id"), "category_sk", "left")
                .join(store.read("dim_status").select("status_sk", "status_code"), "status_sk", "left"))
    paid = fact("fact_payment").where("declaration_id is not null").groupBy("declaration_id").agg(F.sum("payment_amount").alias("paid"))
    subset = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in AXES])
    money = ("gross_revenue", "tax_amount", "paid")
    sums = declared.join(paid, "declaration_id", "left").cube(*AXES).agg(
        subset.alias("grouped_by"), F.count(F.lit(1)).alias("declarations"), *[F.sum(c).cast(_MONEY).alias(c) for c in money])
    taxpayers = _taxpayers_by_subset(declared.join(store.read("dim_taxpayer").select("taxpayer_sk", "tax_id"), "taxpayer_sk"))
    # Each cell has one row of sums and one of taxpayers at most; grouping brings them together, nulls included.
    cube = sums.unionByName(taxpayers, allowMissingColumns=True).groupBy("grouped_by", *AXES).agg(
        *[F.max(c).alias(c) for c in ("declarations", "taxpayers", *money)])
    return cube.where("declarations > 0").select(
        "grouped_by", *AXES, "declarations", F.coalesce("taxpayers", F.lit(0)).cast("bigint").alias("taxpayers"), "gross_revenue",
        "tax_amount", F.coalesce("paid", F.lit(0).cast(_MONEY)).alias("paid"))


def revenue_cube(spark: SparkSession, source_dir: str, snapshot=DEFAULT_SNAPSHOT, warehouse: str | None = None) -> DataFrame:
    """Revenue, tax and payments by year, month, category and status, with all subtotals and the grand total.

    ``grouped_by`` names the columns that a row is grouped by; the others are null. ``warehouse`` is a folder that a load
    wrote for ``snapshot``; without one, the tables needed are loaded into a new folder first.
    """
    store = TableStore(spark, warehouse or run_dir(spark, "revenue_cube", source_dir, uuid.uuid4()))
    if warehouse is None:
        done = run_full_load(spark, source_dir, store.root, snapshot=snapshot, tables=TABLES)
        if done.failed:
            raise RuntimeError(f"the load failed in {', '.join(done.failed)}; the error log in {store.root} tells why")
    return cube_frame(store, snapshot)
