"""Raw-vault jobs: hubs, links and satellites loaded from the source feeds.

Each job takes ``(spark, source_dir, ...)`` and returns the loaded table as a DataFrame. Loads are
insert-only: run against an existing table (``existing``) they return only the rows to append,
so a rerun over the same sources returns nothing new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.operators import hubs as hub_ops
from vaultline.operators import links as link_ops
from vaultline.operators import satellites as sat_ops
from vaultline.operators.current import newest_per_key
from vaultline.functions.hashing import canon, hash_diff, hash_key, text_form
from vaultline.functions.columns import ts
from vaultline.plans.model import DEFAULT_LOAD_TS, HUBS, SATELLITES, Vault

SAT_COLUMNS_ORDER = ("hk", "load_date", "end_date", "hash_diff")


def _hub(spark, source_dir, name, load_ts, existing):
    v = Vault(spark, source_dir, load_ts)
    return hub_ops.new_hub_rows(v.hub(name), existing)


def load_hub_taxpayer(spark: SparkSession, source_dir: str, load_ts=DEFAULT_LOAD_TS,
                      existing: DataFrame | None = None) -> DataFrame:
    """Taxpayer hub keyed by the tax identifier (canonical ``tax_id``)."""
    return _hub(spark, source_dir, "taxpayer", load_ts, existing)


def load_hub_officer(spark: SparkSession, source_dir: str, load_ts=DEFAULT_LOAD_TS,
                     existing: DataFrame | None = None) -> DataFrame:
    """Officer hub keyed by canonical ``officer_code``."""
    return _hub(spark, source_dir, "officer", load_ts, existing)


def load_hub_owner(spark: SparkSession, source_dir: str, load_ts=DEFAULT_LOAD_TS,
                   existing: DataFrame | None = None) -> DataFrame:
    """Owner hub keyed by ``owner_id``."""
    return _hub(spark, source_dir, "owner", load_ts, existing)


def load_hub_declaration(spark: SparkSession, source_dir: str, load_ts=DEFAULT_LOAD_TS,
                         existing: DataFrame | None = None) -> DataFrame:
    """Monthly declaration hub keyed by ``declaration_id``."""
    return _hub(spark, source_dir, "declaration", load_ts, existing)


def load_hub_annual_declaration(spark: SparkSession, source_dir: str, load_ts=DEFAULT_LOAD_TS,
                                existing: DataFrame | None = None) -> DataFrame:
    """Annual declaration hub keyed by ``annual_declaration_id``."""
    return _hub(spark, source_dir, "annual_declaration", load_ts, existing)


def load_hub_payment(spark: SparkSession, source_dir: str, load_ts=DEFAULT_LOAD_TS,
                     existing: DataFrame | None = None) -> DataFrame:
    """Payment hub keyed by ``payment_id``."""
    return _hub(spark, source_dir, "payment", load_ts, existing)


def load_hub_codes(spark: SparkSession, source_dir: str, load_ts=DEFAULT_LOAD_TS,
                   existing: DataFrame | None = None) -> DataFrame:
    """Category, structure and activity hubs from the shared code table, one frame with ``hub``."""
    v = Vault(spark, source_dir, load_ts)
    return hub_ops.new_hub_rows(v.code_hubs(), existing, by=("hub", "hk"))


def _link(spark, source_dir, name, load_ts, existing):
    v = Vault(spark, source_dir, load_ts)
    return link_ops.new_link_rows(v.link(name), existing)


def load_link_taxpayer_declaration(spark: SparkSession, source_dir: str, load_ts=DEFAULT_LOAD_TS,
                                   existing: DataFrame | None = None) -> DataFrame:
    """Monthly declaration -> taxpayer, the taxpayer id resolved to its tax identifier."""
    return _link(spark, source_dir, "taxpayer_declaration", load_ts, existing)


def load_link_taxpayer_owner(spark: SparkSession, source_dir: str, load_ts=DEFAULT_LOAD_TS,
                             existing: DataFrame | None = None) -> DataFrame:
    """Owner -> taxpayer; an owner that moved between taxpayers keeps one link per pair."""
    return _link(spark, source_dir, "taxpayer_owner", load_ts, existing)


def load_link_taxpayer_annual_declaration(spark: SparkSession, source_dir: str, load_ts=DEFAULT_LOAD_TS,
                                          existing: DataFrame | None = None) -> DataFrame:
    """Annual declaration -> taxpayer."""
    return _link(spark, source_dir, "taxpayer_annual_declaration", load_ts, existing)


def load_link_declaration_payment(spark: SparkSession, source_dir: str, load_ts=DEFAULT_LOAD_TS,
                                  existing: DataFrame | None = None) -> DataFrame:
    """Payment -> the monthly declaration it settles (annual and unattached payments give none)."""
    return _link(spark, source_dir, "declaration_payment", load_ts, existing)


def load_link_taxpayer_officer(spark: SparkSession, source_dir: str, load_ts=DEFAULT_LOAD_TS,
                               existing: DataFrame | None = None) -> DataFrame:
    """Taxpayer -> officer pairs derived from the officers assigned on monthly declarations."""
    return _link(spark, source_dir, "taxpayer_officer", load_ts, existing)


def _sat(spark, source_dir, name):
    return Vault(spark, source_dir).sat(name)


def load_sat_taxpayer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Taxpayer satellite: whole change history of the descriptive attributes."""
    return _sat(spark, source_dir, "taxpayer")


def load_sat_officer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Officer satellite."""
    return _sat(spark, source_dir, "officer")


def load_sat_owner(spark: SparkSession, source_dir: str) -> DataFrame:
    """Owner satellite."""
    return _sat(spark, source_dir, "owner")


def load_sat_declaration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly declaration satellite."""
    return _sat(spark, source_dir, "declaration")


def load_sat_annual_declaration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annual declaration satellite."""
    return _sat(spark, source_dir, "annual_declaration")


def load_sat_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment satellite."""
    return _sat(spark, source_dir, "payment")


def load_sat_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category, structure and activity satellites in one frame with a ``hub`` column."""
    return _sat(spark, source_dir, "codes")


def add_taxpayer_registration_satellite(spark: SparkSession, source_dir: str) -> DataFrame:
    """A second satellite on the taxpayer hub holding registration details only.

    Adding it changes neither the hub, the links nor the existing taxpayer satellite: it is one
    more satellite spec over the same hub key.
    """
    return _sat(spark, source_dir, "taxpayer_registration")


def current_taxpayer_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current taxpayer satellite version per hub key, with the hub's business key."""
    v = Vault(spark, source_dir)
    cur = v.current_sat("taxpayer").drop("end_date")
    hub = v.hub("taxpayer").select("hk", "business_key")
    attrs = list(SATELLITES["taxpayer"].attrs)
    return cur.join(hub, "hk", "inner").select("hk", "business_key", "load_date", "hash_diff", *attrs)


def taxpayer_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numbered, labelled name history of taxpayers with more than one satellite version."""
    v = Vault(spark, source_dir)
    sat = v.sat("taxpayer")
    hub = v.hub("taxpayer").select("hk", "business_key")
    w = Window.partitionBy("hk").orderBy("load_date")
    counted = sat.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("hk")))
    hist = (counted.where(F.col("_n") >= 2)
            .withColumn("version_no", F.row_number().over(w))
            .withColumn("_prev_name", F.lag("legal_business_name").over(w)))
    out = hist.join(hub, "hk", "inner")
    return out.select(
        "business_key",
        F.col("version_no").cast("int").alias("version_no"),
        F.when(F.col("end_date").isNull(), "CURRENT").otherwise("HISTORICAL").alias("version_label"),
        "legal_business_name", "load_date", "end_date",
        F.when(F.col("version_no") == 1, F.lit(False))
        .otherwise(~F.col("legal_business_name").eqNullSafe(F.col("_prev_name"))).alias("name_changed"),
    )


def field_changes(sat: DataFrame, attrs: list[str], by: tuple[str, ...] = ("hk",)) -> DataFrame:
    """Every attribute of a satellite version whose text differs from the previous version of its key.

    NULL and empty text count as equal.
    """
    versions = Window.partitionBy(*by).orderBy("changed_at")
    types = {f.name: f.dataType for f in sat.schema.fields}
    now = F.array(*[text_form(a, types[a]) for a in attrs])
    pairs = sat.select(*by, F.col("load_date").alias("changed_at"), now.alias("_now")).select(
        *by, "changed_at", "_now", F.lag("_now").over(versions).alias("_old"))
    fields = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col("_old")[i].alias("old_value"),
                                F.col("_now")[i].alias("new_value")) for i, a in enumerate(attrs)])
    differs = F.coalesce("f.old_value", F.lit("")) != F.coalesce("f.new_value", F.lit(""))
    return (pairs.where("_old is not null").select(*by, "changed_at", F.explode(fields).alias("f"))
            .where(differs).select(*by, "changed_at", "f.*"))


def field_change_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit trail over all entities: each changed field with its time, old value and new value."""
    v = Vault(spark, source_dir)
    codes = field_changes(v.sat("codes"), list(SATELLITES["codes"].attrs), ("hub", "hk"))
    out = codes.join(v.code_hubs().select("hub", "hk", "business_key"), ["hub", "hk"]).withColumnRenamed("hub", "entity")
    columns = ["entity", "business_key", "changed_at", "attribute", "old_value", "new_value"]
    out = out.select(*columns)
    for entity in HUBS:
        changes = field_changes(v.sat(entity), list(SATELLITES[entity].attrs))
        out = out.unionByName(changes.join(v.hub(entity).select("hk", "business_key"), "hk")
                              .withColumn("entity", F.lit(entity)).select(*columns))
    return out


def taxpayer_as_of(spark: SparkSession, source_dir: str, as_of="2022-06-30 00:00:00") -> DataFrame:
    """Taxpayer attributes as they stood at ``as_of`` (the version in force then)."""
    v = Vault(spark, source_dir)
    at = sat_ops.in_force_at(v.sat("taxpayer"), as_of)
    hub = v.hub("taxpayer").select("hk", "business_key")
    attrs = list(SATELLITES["taxpayer"].attrs)
    return at.join(hub, "hk", "inner").select("business_key", "load_date", *attrs)


def collapse_change_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reduce a landed batch of taxpayer changes to its distinct successive versions per key."""
    from vaultline.operators.batches import collapse_batch
    v = Vault(spark, source_dir)
    return collapse_batch(v.table("taxpayer"), "tax_id", list(SATELLITES["taxpayer"].attrs))


def classify_satellite_delta(spark: SparkSession, source_dir: str, cutoff="2024-01-01 00:00:00") -> DataFrame:
    """Label each taxpayer key of the batch landed after ``cutoff`` as NEW, CHANGED or UNCHANGED
    against the satellite state built from the rows landed up to ``cutoff``."""
    v = Vault(spark, source_dir)
    spec = SATELLITES["taxpayer"]
    rows = v.table("taxpayer")
    t = ts(cutoff)
    state = sat_ops.build_satellite(rows.where(F.col("landed_at") <= t), spec)
    batch = rows.where((F.col("landed_at") > t) & F.col("updated_date").isNotNull()
                       & canon("tax_id").isNotNull() & (canon("tax_id") != ""))
    latest = newest_per_key(batch, [canon("tax_id").alias("business_key")])
    latest = latest.select(canon("tax_id").alias("business_key"), hash_key("tax_id").alias("hk"),
                           hash_diff(latest, list(spec.attrs)).alias("hash_diff"))
    out = sat_ops.classify_delta(latest, sat_ops.current_versions(state))
    return out.select("business_key", "hash_diff", "delta")
