"""Analytical reports: the star-schema dashboards, raw-vault walks and source distributions.

Shares of a whole are computed against a one-row total that is cross-joined in (a broadcast of
exactly one row), so no report gathers its groups into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultline.functions.columns import percent, trimmed_upper, ts
from vaultline.functions.hashing import canon, hash_key, packed
from vaultline.operators.current import RECORD_KEYS
from vaultline.plans import business_vault as bv
from vaultline.plans.model import DEFAULT_SNAPSHOT, Vault
from vaultline.plans.star import Star
from vaultline.plans.stored import StoredStar, stored_vault
from vaultline.sources.store import TableStore

DEC28 = T.DecimalType(28, 2)
DEFAULT_TAX_ID = "TX00000100000"


def with_share(grouped: DataFrame, count_col: str, whole: DataFrame, whole_col: str, out: str = "share_pct") -> DataFrame:
    """Add ``out`` = 100 x count / whole, the whole coming from a one-row frame."""
    return (grouped.crossJoin(F.broadcast(whole.select(F.col(whole_col).alias("_whole"))))
            .withColumn(out, percent(F.col(count_col), F.col("_whole"))).drop("_whole"))


def _star(spark: SparkSession, source_dir: str, warehouse: str | None) -> Star:
    """The star stored in ``warehouse``, or one built from the feeds."""
    return StoredStar(TableStore(spark, warehouse)) if warehouse else Star(Vault(spark, source_dir, keep=True))


# -- star-schema dashboards ---------------------------------------------------------------------

def dashboard_frame(star: Star, tax_id: str, snapshot) -> DataFrame:
    members = star.dim_taxpayer().where(F.col("tax_id") == canon(F.lit(tax_id))).select("taxpayer_sk")
    facts = star.fact_monthly_declaration(snapshot).join(members, "taxpayer_sk", "left_semi")
    paid = (star.fact_payment(snapshot).where(F.col("declaration_id").isNotNull())
            .groupBy("declaration_id").agg(F.sum("payment_amount").alias("_paid")))
    f = (facts.join(star.dim_status(), "status_sk", "left")
         .join(paid, "declaration_id", "left")
         .withColumn("total_paid", F.coalesce(F.col("_paid"), F.lit(0)).cast(DEC28)))
    coverage = (F.when(F.col("total_amount").isNull(), F.lit(None).cast("double"))
                .when(F.col("total_amount") == 0, F.lit(0.0))
                .otherwise(F.round(F.lit(100.0) * F.col("total_paid").cast("double")
                                   / F.col("total_amount").cast("double"), 2)))
    return (f.select("declaration_id", "status_code",
                     F.concat(F.col("declaration_month").cast("string"), F.lit("/"),
                              F.col("declaration_year").cast("string")).alias("period"),
                     "declaration_year", "declaration_month", "gross_revenue", "tax_amount", "total_amount",
                     "total_paid", coverage.alias("coverage_pct"))
            .orderBy("declaration_year", "declaration_month", "declaration_id").limit(12))


def declaration_dashboard(spark: SparkSession, source_dir: str, tax_id: str = DEFAULT_TAX_ID,
                          snapshot=DEFAULT_SNAPSHOT, warehouse: str | None = None) -> DataFrame:
    """First twelve declaration periods of one taxpayer with status, amounts, paid and coverage.

    With a ``warehouse`` that a load wrote for ``snapshot``, its star is read instead of the feeds.
    """
    return dashboard_frame(_star(spark, source_dir, warehouse), tax_id, snapshot)


def executive_summary_frame(star: Star, snapshot) -> DataFrame:
    dim = star.dim_taxpayer()
    current = dim.where("is_current").select("tax_id", "legal_business_name")
    scores = bv.rated(star.scores(snapshot))
    facts = (star.fact_monthly_declaration(snapshot).join(dim.select("taxpayer_sk", "tax_id"), "taxpayer_sk", "inner")
             .groupBy("tax_id").agg(F.countDistinct("declaration_id").alias("total_declarations"),
                                    F.sum("gross_revenue").cast(DEC28).alias("total_revenue"),
                                    F.sum("tax_amount").cast(DEC28).alias("total_tax")))
    out = current.join(scores, "tax_id", "left").join(facts, "tax_id", "left")
    return out.select("tax_id", "legal_business_name", "score", "filing_rate", "payment_rate", "penalty_count",
                      F.coalesce(F.col("risk_band"), F.lit("HIGH")).alias("risk_band"),
                      F.coalesce(F.col("total_declarations"), F.lit(0)).cast("bigint").alias("total_declarations"),
                      "total_revenue", "total_tax")


def taxpayer_executive_summary(spark: SparkSession, source_dir: str, snapshot=DEFAULT_SNAPSHOT,
                               warehouse: str | None = None) -> DataFrame:
    """One line per current taxpayer: score, risk band, declaration count, revenue and tax.

    With a ``warehouse`` that a load wrote for ``snapshot``, its star is read instead of the feeds.
    """
    return executive_summary_frame(_star(spark, source_dir, warehouse), snapshot)


def revenue_trends_frame(star: Star, snapshot) -> DataFrame:
    """Per declaration period from the star: declarations, taxpayers, gross, tax and payments."""
    md = star.fact_monthly_declaration(snapshot)
    paid = (star.fact_payment(snapshot).where(F.col("declaration_id").isNotNull())
            .groupBy("declaration_id").agg(F.sum("payment_amount").alias("_paid")))
    f = md.join(paid, "declaration_id", "left")
    return f.groupBy("declaration_year", "declaration_month").agg(
        F.count(F.lit(1)).alias("declarations"), F.countDistinct("taxpayer_sk").alias("taxpayers"),
        F.sum("gross_revenue").cast(DEC28).alias("gross_revenue"), F.sum("tax_amount").cast(DEC28).alias("tax_amount"),
        F.coalesce(F.sum("_paid"), F.lit(0)).cast(DEC28).alias("paid"))


def revenue_trends_raw_frame(v: Vault, star: Star) -> DataFrame:
    """The same answer walked through the raw vault: current satellites joined over the links."""
    decl = v.current_sat("declaration").select(packed("hk").alias("declaration_hk"), "declaration_year",
                                               "declaration_month", "gross_revenue", "tax_amount")
    owner = star.declaration_taxpayer().withColumnRenamed("declaration_key", "declaration_hk").drop("declaration_id")
    # A payment counts once, for the declaration that its newest row names.
    newest = star.payment_references().where("declaration_id is not null").select(
        F.col("payment_key").alias("payment_hk"), packed(hash_key("declaration_id")).alias("declaration_hk"))
    pays = (v.link("declaration_payment").select(*[packed(c).alias(c) for c in ("declaration_hk", "payment_hk")])
            .join(newest, ["payment_hk", "declaration_hk"])
            .join(v.current_sat("payment").select(packed("hk").alias("payment_hk"), "payment_amount"), "payment_hk")
            .groupBy("declaration_hk").agg(F.sum("payment_amount").alias("_paid")))
    f = decl.join(owner, "declaration_hk", "inner").join(pays, "declaration_hk", "left")
    return f.groupBy("declaration_year", "declaration_month").agg(
        F.count(F.lit(1)).alias("declarations"), F.countDistinct("tax_id").alias("taxpayers"),
        F.sum("gross_revenue").cast(DEC28).alias("gross_revenue"), F.sum("tax_amount").cast(DEC28).alias("tax_amount"),
        F.coalesce(F.sum("_paid"), F.lit(0)).cast(DEC28).alias("paid"))


def revenue_trends(spark: SparkSession, source_dir: str, snapshot=DEFAULT_SNAPSHOT, warehouse: str | None = None) -> DataFrame:
    """Declared gross revenue, tax and payments per year and month across all taxpayers (star).

    With a ``warehouse`` that a load wrote for ``snapshot``, its star is read instead of the feeds.
    """
    return revenue_trends_frame(_star(spark, source_dir, warehouse), snapshot)


def revenue_trends_raw_vault(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Revenue trends answered from the raw vault (links and current satellites) instead of the star."""
    v = stored_vault(TableStore(spark, warehouse)) if warehouse else Vault(spark, source_dir)
    return revenue_trends_raw_frame(v, Star(v))


def raw_vault_entity_counts(spark: SparkSession, source_dir: str, tax_id: str = DEFAULT_TAX_ID) -> DataFrame:
    """For one taxpayer, linked declarations, owners, annual declarations and payments."""
    v = Vault(spark, source_dir)
    me = hash_key(F.lit(tax_id))
    decls = v.link("taxpayer_declaration").where(F.col("taxpayer_hk") == me).select("declaration_hk").distinct()
    counts = [
        ("declaration", decls),
        ("owner", v.link("taxpayer_owner").where(F.col("taxpayer_hk") == me).select("owner_hk")),
        ("annual_declaration", v.link("taxpayer_annual_declaration").where(F.col("taxpayer_hk") == me)
         .select("annual_declaration_hk")),
        ("payment", v.link("declaration_payment").join(decls, "declaration_hk", "left_semi").select("payment_hk")),
    ]
    out = None
    for entity, df in counts:
        one = df.agg(F.countDistinct(df.columns[0]).alias("linked_count")).select(
            F.lit(entity).alias("entity"), F.col("linked_count").cast("bigint"))
        out = one if out is None else out.unionByName(one)
    return out


# -- source distributions -----------------------------------------------------------------------

def category_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current taxpayers per category with share and estimated revenue statistics."""
    v = Vault(spark, source_dir)
    tp = v.current_source("taxpayer", "category_id", "estimated_annual_revenue")
    cats = (v.current_source("tax_code", "code_name").where(trimmed_upper("code_kind") == "CATEGORY")
            .select(F.col("code_id").alias("_cid"), F.col("code_name").alias("category_name")))
    g = (tp.join(cats, tp["category_id"] == cats["_cid"], "left").groupBy("category_name")
         .agg(F.count(F.lit(1)).alias("taxpayer_count"),
              F.avg(F.col("estimated_annual_revenue").cast("double")).alias("avg_revenue"),
              F.min("estimated_annual_revenue").alias("min_revenue"),
              F.max("estimated_annual_revenue").alias("max_revenue")))
    whole = tp.agg(F.count(F.lit(1)).alias("n"))
    return with_share(g, "taxpayer_count", whole, "n").select(
        "category_name", "taxpayer_count", "share_pct", "avg_revenue", "min_revenue", "max_revenue")


def yearly_declaration_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per declaration year: declarations, taxpayers, share of the taxpayer population, amount."""
    v = Vault(spark, source_dir)
    md = v.current_source("monthly_declaration", "declaration_year", "taxpayer_id", "total_amount")
    g = md.groupBy("declaration_year").agg(
        F.count(F.lit(1)).alias("declarations"), F.countDistinct("taxpayer_id").alias("taxpayers"),
        F.sum("total_amount").cast(DEC28).alias("total_amount"))
    whole = v.current_source("taxpayer", "taxpayer_id").agg(F.countDistinct("taxpayer_id").alias("n"))
    return with_share(g, "taxpayers", whole, "n", "coverage_pct").select(
        "declaration_year", "declarations", "taxpayers", "coverage_pct", "total_amount")


def monthly_declaration_distribution(spark: SparkSession, source_dir: str, year: int = 2023) -> DataFrame:
    """Within one year, declarations, taxpayers, total amount and average tax per month."""
    md = Vault(spark, source_dir).current_source("monthly_declaration", "declaration_year", "declaration_month", "taxpayer_id",
                                                 "total_amount", "tax_amount").where(F.col("declaration_year") == year)
    return md.groupBy("declaration_month").agg(
        F.count(F.lit(1)).alias("declarations"), F.countDistinct("taxpayer_id").alias("taxpayers"),
        F.sum("total_amount").cast(DEC28).alias("total_amount"),
        F.avg(F.col("tax_amount").cast("double")).alias("avg_tax"))


def payment_method_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current payments per canonical payment method with share, total and average amount."""
    pay = Vault(spark, source_dir).current_source("tax_payment")
    g = pay.groupBy(trimmed_upper("payment_method").alias("payment_method")).agg(
        F.count(F.lit(1)).alias("payment_count"), F.sum("payment_amount").cast(DEC28).alias("total_amount"),
        F.avg(F.col("payment_amount").cast("double")).alias("avg_amount"))
    whole = pay.agg(F.count(F.lit(1)).alias("n"))
    return with_share(g, "payment_count", whole, "n").select(
        "payment_method", "payment_count", "share_pct", "total_amount", "avg_amount")


def declaration_status_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current monthly declarations per canonical status with share."""
    md = Vault(spark, source_dir).current_source("monthly_declaration", "status")
    g = md.groupBy(trimmed_upper("status").alias("status")).agg(F.count(F.lit(1)).alias("declaration_count"))
    whole = md.agg(F.count(F.lit(1)).alias("n"))
    return with_share(g, "declaration_count", whole, "n")


# Estimated-revenue bands: upper bounds (exclusive) and labels; NULL revenue falls in the last band.
REVENUE_BANDS = ((50000, "< $50K"), (200000, "$50K - $200K"), (500000, "$200K - $500K"),
                 (1000000, "$500K - $1M"))
TOP_BAND = "> $1M"


def revenue_band(c) -> F.Column:
    expr = None
    for bound, label in REVENUE_BANDS:
        expr = (F.when(c < bound, F.lit(label)) if expr is None else expr.when(c < bound, F.lit(label)))
    return expr.otherwise(F.lit(TOP_BAND))


def revenue_band_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current taxpayers per estimated-revenue band with share and the band's lowest value."""
    tp = Vault(spark, source_dir).current_source("taxpayer", "estimated_annual_revenue")
    g = tp.groupBy(revenue_band(F.col("estimated_annual_revenue")).alias("revenue_band")).agg(
        F.count(F.lit(1)).alias("taxpayer_count"), F.min("estimated_annual_revenue").alias("min_revenue"))
    whole = tp.agg(F.count(F.lit(1)).alias("n"))
    return with_share(g, "taxpayer_count", whole, "n").select("revenue_band", "taxpayer_count", "share_pct", "min_revenue")


def source_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row of headline figures over the current source rows."""
    v = Vault(spark, source_dir)
    md = v.current_source("monthly_declaration", "declaration_year", "declaration_month", "total_amount")
    ad, pay = v.current_source("annual_declaration", "total_amount"), v.current_source("tax_payment", "status", "payment_amount")

    def n(table, alias):
        return v.current_source(table, *RECORD_KEYS[table]).agg(F.count(F.lit(1)).alias(alias))
    declared = (md.select("total_amount").unionByName(ad.select("total_amount"))
                .agg(F.sum("total_amount").cast(DEC28).alias("total_declared")))
    paid = (pay.where(trimmed_upper("status") == "COMPLETED")
            .agg(F.sum("payment_amount").cast(DEC28).alias("total_paid")))
    period = F.col("declaration_year") * 100 + F.col("declaration_month")
    periods = md.agg(F.min(period).alias("first_period"), F.max(period).alias("last_period"))
    parts = [n("taxpayer", "taxpayers"), n("taxpayer_owner", "owners"), n("tax_officer", "officers"),
             n("monthly_declaration", "monthly_declarations"), n("annual_declaration", "annual_declarations"),
             n("tax_payment", "payments"), declared, paid, periods]
    out = parts[0]
    for p in parts[1:]:
        out = out.crossJoin(p)
    return out


ENTITY_TABLES = (("Taxpayer", "taxpayer"), ("Officer", "tax_officer"), ("MonthlyDeclaration", "monthly_declaration"),
                 ("AnnualDeclaration", "annual_declaration"), ("Payment", "tax_payment"))


def entity_activity_overview(spark: SparkSession, source_dir: str, as_of="2024-06-30 00:00:00") -> DataFrame:
    """Per entity as of ``as_of``: current rows, active rows and rows changed in the last 7 days."""
    from vaultline.operators.current import current_rows
    v = Vault(spark, source_dir)
    t = ts(as_of)
    week = t - F.expr("INTERVAL 7 DAYS")
    out = None
    for entity, table in ENTITY_TABLES:
        cur = current_rows(v.table(table).where(F.col("updated_date") <= t), table)
        one = cur.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("is_active")).alias("active"),
                      F.count_if(F.col("updated_date") > week).alias("recent")).select(
            F.lit(entity).alias("entity"), "total", "active", "recent")
        out = one if out is None else out.unionByName(one)
    return out
