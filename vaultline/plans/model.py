"""The tax vault model: which source feeds make which hubs, links and satellites.

Everything here is metadata; the ``Vault`` class composes the generic operators over a folder of
source tables and caches each DataFrame it builds within one job, so a job that needs a satellite
twice plans it once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.columns import trimmed_upper
from vaultline.functions.hashing import canon, hash_key
from vaultline.operators import hubs as hub_ops
from vaultline.operators import links as link_ops
from vaultline.operators import satellites as sat_ops
from vaultline.operators.current import RECORD_KEYS, current_rows
from vaultline.session import written_once
from vaultline.sources.schemas import RECORD_SOURCES
from vaultline.sources.tables import Sources

DEFAULT_LOAD_TS = "2024-08-31 00:00:00"
DEFAULT_SNAPSHOT = "2024-01-01 00:00:00"
DEFAULT_BATCH_ID = 1001

CODE_KINDS = ("category", "structure", "activity")
CODE_RECORD_SOURCES = {
    "category": "RevenueCore.dbo.Category",
    "structure": "RevenueCore.dbo.Structure",
    "activity": "RevenueCore.dbo.Activity",
}


@dataclass(frozen=True)
class HubDef:
    name: str
    table: str
    key: str

    @property
    def record_source(self) -> str:
        return RECORD_SOURCES[self.table]


@dataclass(frozen=True)
class LinkDef:
    name: str
    child_table: str
    left_hub: str
    right_hub: str

    @property
    def record_source(self) -> str:
        return RECORD_SOURCES[self.child_table]


HUBS = {
    "taxpayer": HubDef("taxpayer", "taxpayer", "tax_id"),
    "officer": HubDef("officer", "tax_officer", "officer_code"),
    "owner": HubDef("owner", "taxpayer_owner", "owner_id"),
    "declaration": HubDef("declaration", "monthly_declaration", "declaration_id"),
    "annual_declaration": HubDef("annual_declaration", "annual_declaration", "annual_declaration_id"),
    "payment": HubDef("payment", "tax_payment", "payment_id"),
}

# Hubs in reconciliation order: the three code hubs, then the entity hubs.
ALL_HUBS = ("category", "structure", "activity", "officer", "taxpayer", "owner",
            "declaration", "annual_declaration", "payment")

SATELLITES = {
    "taxpayer": sat_ops.SatelliteSpec("taxpayer", "tax_id", (
        "legal_business_name", "trading_name", "category_id", "structure_id", "registration_date",
        "estimated_annual_revenue", "is_active")),
    "officer": sat_ops.SatelliteSpec("officer", "officer_code", (
        "first_name", "last_name", "department", "is_active")),
    "owner": sat_ops.SatelliteSpec("owner", "owner_id", (
        "owner_name", "owner_type", "ownership_percentage", "is_active")),
    "declaration": sat_ops.SatelliteSpec("declaration", "declaration_id", (
        "declaration_month", "declaration_year", "gross_revenue", "taxable_revenue", "tax_amount",
        "penalty_amount", "interest_amount", "total_amount", "declaration_date", "due_date", "status",
        "is_active")),
    "annual_declaration": sat_ops.SatelliteSpec("annual_declaration", "annual_declaration_id", (
        "declaration_year", "gross_revenue", "taxable_revenue", "tax_amount", "penalty_amount",
        "interest_amount", "total_amount", "declaration_date", "due_date", "status", "is_active")),
    "payment": sat_ops.SatelliteSpec("payment", "payment_id", (
        "payment_amount", "payment_date", "payment_method", "reference_number", "status", "is_active")),
    "codes": sat_ops.SatelliteSpec("codes", "code_id", ("code_name", "code_description", "is_active"),
                                   group_cols=("hub",)),
    # A second satellite on the taxpayer hub with registration details only.
    "taxpayer_registration": sat_ops.SatelliteSpec("taxpayer_registration", "tax_id", (
        "registration_date", "structure_id", "source_system")),
}

SATELLITE_TABLES = {"taxpayer": "taxpayer", "officer": "tax_officer", "owner": "taxpayer_owner",
                    "declaration": "monthly_declaration", "annual_declaration": "annual_declaration",
                    "payment": "tax_payment", "codes": "tax_code", "taxpayer_registration": "taxpayer"}

LINKS = {
    "taxpayer_declaration": LinkDef("taxpayer_declaration", "monthly_declaration", "taxpayer", "declaration"),
    "taxpayer_owner": LinkDef("taxpayer_owner", "taxpayer_owner", "taxpayer", "owner"),
    "taxpayer_annual_declaration": LinkDef("taxpayer_annual_declaration", "annual_declaration",
                                           "taxpayer", "annual_declaration"),
    "declaration_payment": LinkDef("declaration_payment", "tax_payment", "declaration", "payment"),
    "taxpayer_officer": LinkDef("taxpayer_officer", "monthly_declaration", "taxpayer", "officer"),
}


def code_rows(tax_code: DataFrame) -> DataFrame:
    """Code rows of the three known kinds with ``hub`` = lower-cased trimmed kind."""
    hub = F.lower(F.trim(F.col("code_kind")))
    return tax_code.withColumn("hub", hub).where(F.col("hub").isin(*CODE_KINDS))


class Vault:
    """Builds vault tables from one source folder (or from given source DataFrames)."""

    def __init__(self, spark: SparkSession, source_dir: str | None = None, load_ts=DEFAULT_LOAD_TS,
                 sources: dict[str, DataFrame] | None = None, keep: bool = False):
        """``keep`` stores each satellite once, without its hashes, for jobs that read them several times."""
        self.spark = spark
        self.keep = keep
        self.src = Sources(spark, source_dir) if source_dir else None
        self.overrides = dict(sources or {})
        self.load_ts = load_ts
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return self.src[name]

    def _memo(self, key: str, build) -> DataFrame:
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    # -- hubs -------------------------------------------------------------------------------
    def hub(self, name: str) -> DataFrame:
        def build():
            if name in CODE_KINDS:
                codes = code_rows(self.table("tax_code")).where(F.col("hub") == name)
                return hub_ops.hub_candidates(codes, "code_id", CODE_RECORD_SOURCES[name], self.load_ts)
            d = HUBS[name]
            return hub_ops.hub_candidates(self.table(d.table), d.key, d.record_source, self.load_ts)
        return self._memo(f"hub:{name}", build)

    def code_hubs(self) -> DataFrame:
        """The three code hubs in one frame with a ``hub`` column."""
        def build():
            codes = code_rows(self.table("tax_code"))
            bk = canon("code_id")
            keys = (codes.select("hub", bk.alias("business_key"))
                    .where(F.col("business_key").isNotNull() & (F.col("business_key") != "")).distinct())
            source = F.concat(F.lit("RevenueCore.dbo."), F.initcap("hub"))
            from vaultline.functions.columns import ts
            return keys.select("hub", hash_key("business_key").alias("hk"), "business_key",
                               ts(self.load_ts).alias("load_date"), source.alias("record_source"))
        return self._memo("hub:codes", build)

    # -- key maps and links ---------------------------------------------------------------
    def taxpayer_key_map(self) -> DataFrame:
        return self._memo("map:taxpayer", lambda: link_ops.key_map(self.table("taxpayer"), "taxpayer_id", "tax_id"))

    def officer_key_map(self) -> DataFrame:
        return self._memo("map:officer", lambda: link_ops.key_map(self.table("tax_officer"), "officer_id", "officer_code"))

    def link(self, name: str) -> DataFrame:
        return self._memo(f"link:{name}", lambda: self._build_link(name))

    def _build_link(self, name: str) -> DataFrame:
        d = LINKS[name]
        hk_left, hk_right = f"{d.left_hub}_hk", f"{d.right_hub}_hk"
        if name == "declaration_payment":
            pairs = (self.table("tax_payment").select("declaration_id", "payment_id")
                     .where(F.col("declaration_id").isNotNull() & F.col("payment_id").isNotNull()).distinct())
            return link_ops.link_rows(pairs, ("declaration_id", hk_left), ("payment_id", hk_right),
                                      d.record_source, self.load_ts)
        if name == "taxpayer_officer":
            child = (self.table("monthly_declaration").select("taxpayer_id", "officer_id")
                     .where(F.col("taxpayer_id").isNotNull() & F.col("officer_id").isNotNull()).distinct())
            with_tax = link_ops.resolve(child, "taxpayer_id", self.taxpayer_key_map(), "tax_id")
            with_off = link_ops.resolve(with_tax, "officer_id", self.officer_key_map(), "officer_code")
            return link_ops.link_rows(with_off.select("tax_id", "officer_code"), ("tax_id", hk_left),
                                      ("officer_code", hk_right), d.record_source, self.load_ts)
        child_key = HUBS[d.right_hub].key
        child = (self.table(d.child_table).select("taxpayer_id", child_key)
                 .where(F.col("taxpayer_id").isNotNull() & F.col(child_key).isNotNull()).distinct())
        resolved = link_ops.resolve(child, "taxpayer_id", self.taxpayer_key_map(), "tax_id")
        return link_ops.link_rows(resolved, ("tax_id", hk_left), (child_key, hk_right),
                                  d.record_source, self.load_ts)

    # -- satellites -----------------------------------------------------------------------
    def sat_source(self, name: str) -> DataFrame:
        df = self.table(SATELLITE_TABLES[name])
        return code_rows(df) if name == "codes" else df

    def sat(self, name: str) -> DataFrame:
        return self._memo(f"sat:{name}", lambda: sat_ops.with_hashes(self.versions(name), SATELLITES[name]))

    def versions(self, name: str) -> DataFrame:
        """The satellite as made from the feeds, by business key and without its hashes."""
        def build():
            rows = sat_ops.plain_versions(self.sat_source(name), SATELLITES[name])
            return written_once(rows) if self.keep else rows
        return self._memo(f"versions:{name}", build)

    def current_sat(self, name: str) -> DataFrame:
        return self._memo(f"cur:{name}", lambda: sat_ops.current_versions(self.sat(name)))

    # -- current source rows ----------------------------------------------------------------
    def current_source(self, table: str, *columns: str) -> DataFrame:
        """Current source rows; name the ``columns`` needed, so that only they are read and shuffled."""
        def build():
            rows = self.table(table)
            kept = {*columns, *RECORD_KEYS[table], "updated_date", "landed_at"}
            return current_rows(rows.select(*[c for c in rows.columns if c in kept]) if columns else rows, table)
        return self._memo(f"src:{table}:{','.join(columns)}", build)


def status_code(c) -> "F.Column":
    return trimmed_upper(c)
