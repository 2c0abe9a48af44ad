"""Star-schema jobs: dimensions and facts built from the raw vault.

Dimension lookups join on small keys; adaptive execution turns them into broadcast joins when the
measured dimension size is under the broadcast threshold, and keeps shuffled joins otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultline.functions.columns import trimmed_upper, ts
from vaultline.functions.hashing import canon, hash_key, packed
from vaultline.operators import dimensions as dims
from vaultline.plans import business_vault as bv
from vaultline.plans.model import DEFAULT_BATCH_ID, DEFAULT_SNAPSHOT, Vault
from vaultline.sources.store import TableStore

TAXPAYER_TRACKED = ["legal_business_name", "trading_name", "registration_date", "estimated_annual_revenue", "is_active"]
OFFICER_TRACKED = ["first_name", "last_name", "department", "is_active"]


def _missing_member(col: str, what: str):
    return F.when(F.col(col).isNull(), F.raise_error(F.lit(f"missing {what} dimension member"))).otherwise(F.col(col))


class Star:
    """Dimensions and facts of one load, memoised within a job.

    With a ``store``, dimensions continue the ones stored there, so that surrogate keys keep naming the same member.
    """

    def __init__(self, vault: Vault, batch_id: int = DEFAULT_BATCH_ID, store: TableStore | None = None):
        self.v = vault
        self.batch_id = batch_id
        self.store = store
        self._cache: dict[str, DataFrame] = {}

    def _stored(self, name: str) -> DataFrame | None:
        return self.store.read(name) if self.store and self.store.has(name) else None

    def _memo(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    # -- type 1 code dimensions --------------------------------------------------------------
    def code_dimension(self, kind: str) -> DataFrame:
        def build():
            hub = self.v.code_hubs().where(F.col("hub") == kind).select("hk", "business_key")
            cur = (self.v.current_sat("codes").where(F.col("hub") == kind)
                   .select("hk", "code_name", "code_description", "is_active"))
            src = hub.join(cur, "hk", "left").select(
                F.col("business_key").cast(T.IntegerType()).alias(f"{kind}_id"), "hk",
                F.col("code_name").alias(f"{kind}_name"),
                F.col("code_description").alias(f"{kind}_description"), "is_active")
            attrs = ["hk", f"{kind}_name", f"{kind}_description", "is_active"]
            out = dims.scd1_merge(src, self._stored(f"dim_{kind}"), f"{kind}_id", attrs, f"{kind}_sk", self.batch_id)
            return out.select(f"{kind}_sk", f"{kind}_id", *attrs, "batch_id")
        return self._memo(f"dim:{kind}", build)

    # -- type 2 dimensions ---------------------------------------------------------------------
    def dim_taxpayer(self) -> DataFrame:
        def build():
            hub = self.v.hub("taxpayer").select("hk", F.col("business_key").alias("tax_id"))
            sat = self.v.sat("taxpayer").join(hub, "hk", "inner")
            rows = dims.scd2_rows(sat, ["tax_id"], TAXPAYER_TRACKED)
            out = dims.scd2_merge(rows, self._stored("dim_taxpayer"), "tax_id", "taxpayer_sk")
            return out.select("taxpayer_sk", "tax_id", "hk", *TAXPAYER_TRACKED,
                              "effective_date", "expiry_date", "is_current")
        return self._memo("dim:taxpayer", build)

    def dim_officer(self) -> DataFrame:
        def build():
            hub = self.v.hub("officer").select("hk", F.col("business_key").alias("officer_code"))
            sat = self.v.sat("officer").join(hub, "hk", "inner")
            rows = dims.scd2_rows(sat, ["officer_code"], OFFICER_TRACKED)
            out = dims.scd2_merge(rows, self._stored("dim_officer"), "officer_code", "officer_sk")
            return out.select("officer_sk", "officer_code", "hk", *OFFICER_TRACKED,
                              "effective_date", "expiry_date", "is_current")
        return self._memo("dim:officer", build)

    # -- distinct-value dimensions ---------------------------------------------------------------
    def dim_payment_method(self) -> DataFrame:
        def build():
            vals = self.v.current_sat("payment").select(trimmed_upper("payment_method").alias("payment_method"))
            return dims.value_dimension(vals, self._stored("dim_payment_method"), "payment_method", "payment_method_sk")
        return self._memo("dim:payment_method", build)

    def dim_status(self) -> DataFrame:
        def build():
            vals = (self.v.current_sat("declaration").select(trimmed_upper("status").alias("status_code"))
                    .unionByName(self.v.current_sat("annual_declaration").select(trimmed_upper("status").alias("status_code")))
                    .unionByName(self.v.current_sat("payment").select(trimmed_upper("status").alias("status_code"))))
            return dims.value_dimension(vals, self._stored("dim_status"), "status_code", "status_sk")
        return self._memo("dim:status", build)

    # -- lookups ------------------------------------------------------------------------------------
    def current_taxpayer_member(self) -> DataFrame:
        """(tax_id, taxpayer_sk) of the current dimension row per taxpayer."""
        return self.dim_taxpayer().where("is_current").select("tax_id", "taxpayer_sk")

    def _key(self, column: str) -> Column:
        """What facts are joined by: the source id itself, or its packed hash if satellites are stored without it."""
        return F.col(column) if self.v.keep else packed(hash_key(column))

    def _versions(self, name: str) -> DataFrame:
        """Satellite versions of declarations or payments with their ``{name}_key``."""
        if self.v.keep:
            return self.v.versions(name).withColumn(f"{name}_key", F.col("business_key").cast(T.LongType()))
        return self.v.sat(name).withColumn(f"{name}_key", packed("hk"))

    def declaration_taxpayer(self) -> DataFrame:
        """One linked taxpayer per monthly declaration: the one its most recent source row names.

        Every (declaration, taxpayer) pair is a link; when a declaration was moved between
        taxpayers, the facts follow the pair asserted last (greatest updated_date, then landed_at).
        """
        def build():
            rows = (self.v.table("monthly_declaration")
                    .where(F.col("declaration_id").isNotNull() & F.col("taxpayer_id").isNotNull())
                    .groupBy("declaration_id", "taxpayer_id")
                    .agg(F.max(F.struct("updated_date", "landed_at")).alias("_seen")))
            resolved = rows.join(self.v.taxpayer_key_map(), rows["taxpayer_id"] == F.col("_id"), "inner")
            # Pairs asserted at the same time are told apart by hash, made where they have come together.
            pairs = resolved.select(self._key("declaration_id").alias("declaration_key"), "declaration_id", "_seen",
                                    F.col("_bk").alias("tax_id")).repartition("declaration_key")
            last = F.struct("_seen", packed(hash_key("tax_id")), "tax_id")
            return (pairs.groupBy("declaration_key").agg(F.max("declaration_id").alias("declaration_id"), F.max(last).alias("_last"))
                    .select("declaration_key", "declaration_id", "_last.tax_id"))
        return self._memo("map:declaration_taxpayer", build)

    def payment_references(self) -> DataFrame:
        """Per payment, what its newest source row refers to, and the declaration it was linked to last."""
        def build():
            seen = F.struct("updated_date", "landed_at", "declaration_id", "annual_declaration_id")
            linked = F.col("declaration_id").isNotNull()
            rows = (self.v.table("tax_payment").where(canon("payment_id").isNotNull()).groupBy(self._key("payment_id").alias("payment_key"))
                    .agg(F.max("payment_id").alias("payment_id"), F.max(seen).alias("_new"), F.max(F.when(linked, seen)).alias("_linked")))
            return rows.select(
                "payment_key", "payment_id", F.col("_new.declaration_id").alias("declaration_id"),
                F.col("_new.annual_declaration_id").alias("annual_declaration_id"),
                F.col("_linked.declaration_id").alias("_did")).withColumn("declaration_key", self._key("_did")).drop("_did")
        return self._memo("map:payment_references", build)

    def scores(self, snapshot) -> DataFrame:
        """Compliance score of every taxpayer at ``snapshot``."""
        return bv.compliance_frame(self.v, snapshot)

    def metrics(self, snapshot) -> DataFrame:
        """Monthly metrics of every taxpayer at ``snapshot``; a load that has stored them reads them back."""
        return self._memo(f"metrics:{snapshot}", lambda: bv.metrics_frame(self.v, snapshot))

    # -- facts --------------------------------------------------------------------------------------
    def fact_monthly_declaration(self, snapshot) -> DataFrame:
        cur = self._versions("declaration").where("end_date is null")
        categories = self.v.current_sat("taxpayer").select("hk", "category_id")
        members = self.dim_taxpayer().where("is_current").join(categories, "hk", "left").select("tax_id", "taxpayer_sk", "category_id")
        cat = self.code_dimension("category").select("category_id", "category_sk")
        status = self.dim_status()
        f = (cur.join(self.declaration_taxpayer(), "declaration_key", "inner")
             .join(members, "tax_id", "left")
             .join(cat, "category_id", "left")
             .join(status, trimmed_upper(F.col("status")) == F.col("status_code"), "left"))
        return f.select(
            "declaration_id", ts(snapshot).alias("snapshot_date"),
            _missing_member("taxpayer_sk", "taxpayer").alias("taxpayer_sk"),
            "category_sk", "status_sk", "declaration_month", "declaration_year", "gross_revenue",
            "taxable_revenue", "tax_amount", "penalty_amount", "interest_amount", "total_amount",
            F.lit(self.batch_id).cast(T.LongType()).alias("batch_id"))

    def fact_payment(self, snapshot) -> DataFrame:
        cur = self._versions("payment").where("end_date is null")
        owners = self.declaration_taxpayer().drop("declaration_id")
        f = (cur.join(self.payment_references(), "payment_key", "inner")
             .join(owners, "declaration_key", "left")
             .join(self.current_taxpayer_member(), "tax_id", "left"))
        pm = self.dim_payment_method().withColumnRenamed("payment_method", "_pm")
        st = self.dim_status()
        f = (f.join(pm, trimmed_upper(F.col("payment_method")) == F.col("_pm"), "left")
             .join(st, trimmed_upper(F.col("status")) == F.col("status_code"), "left"))
        return f.select(
            "payment_id", ts(snapshot).alias("snapshot_date"), "taxpayer_sk", "payment_method_sk", "status_sk",
            "declaration_id", "annual_declaration_id", "payment_amount", "payment_date",
            F.lit(self.batch_id).cast(T.LongType()).alias("batch_id"))

    def fact_monthly_snapshot(self, snapshot) -> DataFrame:
        members = self.dim_taxpayer().where("is_current").select("tax_id", "taxpayer_sk")
        f = self.metrics(snapshot).join(members, "tax_id", "left")
        return f.select(
            _missing_member("taxpayer_sk", "taxpayer").alias("taxpayer_sk"),
            F.col("declaration_year").alias("metric_year"), F.col("declaration_month").alias("metric_month"),
            F.date_trunc("day", ts(snapshot)).alias("snapshot_date"),
            F.col("declaration_count").alias("total_declarations"),
            F.col("total_gross").alias("total_gross_revenue"), F.col("total_tax").alias("total_tax_amount"),
            F.col("payment_count").alias("total_payments"), F.col("total_paid").alias("total_payment_amount"),
            F.col("coverage_rate").alias("payment_coverage_rate"),
            F.lit(self.batch_id).cast(T.LongType()).alias("batch_id"))

    def fact_declaration_lifecycle(self, snapshot) -> DataFrame:
        versions = self._versions("declaration").select("declaration_key", "load_date", "status")
        f = (versions.join(self.declaration_taxpayer(), "declaration_key", "inner")
             .join(self.current_taxpayer_member(), "tax_id", "left")
             .join(self.dim_status(), trimmed_upper(F.col("status")) == F.col("status_code"), "left"))
        return f.select(
            "declaration_id", F.col("load_date").alias("event_date"), ts(snapshot).alias("snapshot_date"),
            _missing_member("taxpayer_sk", "taxpayer").alias("taxpayer_sk"), "status_sk",
            F.col("status").alias("lifecycle_event"),
            F.lit(self.batch_id).cast(T.LongType()).alias("batch_id"))


def _star(spark, source_dir, batch_id=DEFAULT_BATCH_ID, keep=False) -> Star:
    """The star over the feeds. Facts ``keep`` the satellites, which their dimensions read too."""
    return Star(Vault(spark, source_dir, keep=keep), batch_id)


def dim_category(spark: SparkSession, source_dir: str, batch_id: int = DEFAULT_BATCH_ID) -> DataFrame:
    """Category dimension (type 1) from the category codes."""
    return _star(spark, source_dir, batch_id).code_dimension("category")


def dim_structure(spark: SparkSession, source_dir: str, batch_id: int = DEFAULT_BATCH_ID) -> DataFrame:
    """Structure dimension (type 1) from the structure codes."""
    return _star(spark, source_dir, batch_id).code_dimension("structure")


def dim_activity(spark: SparkSession, source_dir: str, batch_id: int = DEFAULT_BATCH_ID) -> DataFrame:
    """Activity dimension (type 1) from the activity codes."""
    return _star(spark, source_dir, batch_id).code_dimension("activity")


def dim_taxpayer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Taxpayer dimension (type 2) over names, registration, revenue estimate and active flag."""
    return _star(spark, source_dir).dim_taxpayer()


def dim_officer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Officer dimension (type 2) over names, department and active flag."""
    return _star(spark, source_dir).dim_officer()


def dim_payment_method(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment methods of current payments, canonical text."""
    return _star(spark, source_dir).dim_payment_method()


def dim_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statuses of current declarations, annual declarations and payments, canonical text."""
    return _star(spark, source_dir).dim_status()


def fact_monthly_declaration(spark: SparkSession, source_dir: str, snapshot=DEFAULT_SNAPSHOT,
                             batch_id: int = DEFAULT_BATCH_ID) -> DataFrame:
    """Amounts of every current monthly declaration with taxpayer, category and status keys."""
    return _star(spark, source_dir, batch_id, keep=True).fact_monthly_declaration(snapshot)


def fact_payment(spark: SparkSession, source_dir: str, snapshot=DEFAULT_SNAPSHOT,
                 batch_id: int = DEFAULT_BATCH_ID) -> DataFrame:
    """Every current payment with taxpayer (through its monthly declaration), method and status keys."""
    return _star(spark, source_dir, batch_id, keep=True).fact_payment(snapshot)


def fact_monthly_snapshot(spark: SparkSession, source_dir: str, snapshot=DEFAULT_SNAPSHOT,
                          batch_id: int = DEFAULT_BATCH_ID) -> DataFrame:
    """Monthly metrics of the snapshot day keyed by the taxpayer surrogate key."""
    return _star(spark, source_dir, batch_id, keep=True).fact_monthly_snapshot(snapshot)


def fact_declaration_lifecycle(spark: SparkSession, source_dir: str, snapshot=DEFAULT_SNAPSHOT,
                               batch_id: int = DEFAULT_BATCH_ID) -> DataFrame:
    """Every status version of every monthly declaration as a dated event."""
    return _star(spark, source_dir, batch_id, keep=True).fact_declaration_lifecycle(snapshot)


def taxpayer_dimension_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every type 2 version of taxpayers that have more than one."""
    d = _star(spark, source_dir).dim_taxpayer()
    multi = d.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("tax_id"))).where(F.col("_n") >= 2)
    w = Window.partitionBy("tax_id").orderBy("effective_date")
    return multi.select("tax_id", F.row_number().over(w).cast("int").alias("version_no"), "taxpayer_sk",
                        "legal_business_name", "effective_date", "expiry_date", "is_current")
