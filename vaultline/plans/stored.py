"""Vault and star as a load has stored them, for everything that reads a warehouse instead of the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.plans.model import CODE_KINDS, DEFAULT_LOAD_TS, HUBS, LINKS, Vault
from vaultline.plans.star import Star
from vaultline.sources.schemas import SOURCE_TABLES
from vaultline.sources.store import TableStore, time_part

SATELLITE_NAMES = (*HUBS, "codes")


def stored_vault(store: TableStore, load_ts=DEFAULT_LOAD_TS) -> Vault:
    """The vault that a full load or increments have stored, read as it is."""
    def staged(table: str) -> DataFrame:
        full = f"stage_full_extract.{table}"
        return store.read(full if store.has(full) else f"staging.{table}")

    vault = Vault(store.spark, None, load_ts, sources={t: staged(t) for t in SOURCE_TABLES})
    codes = store.read("load_hub_codes")
    vault._cache.update({f"hub:{n}": store.read(f"load_hub_{n}") for n in HUBS} | {"hub:codes": codes}
                        | {f"hub:{kind}": codes.where(F.col("hub") == kind).drop("hub") for kind in CODE_KINDS}
                        | {f"link:{n}": store.read(f"load_link_{n}") for n in LINKS}
                        | {f"sat:{n}": store.read(f"load_sat_{n}") for n in SATELLITE_NAMES})
    return vault


class StoredStar(Star):
    """Dimensions and facts read from a warehouse; facts are those stored for the snapshot asked for."""

    def __init__(self, store: TableStore):
        super().__init__(stored_vault(store), store=store)
        self._cache.update({f"dim:{n}": store.read(f"dim_{n}")
                            for n in (*CODE_KINDS, "taxpayer", "officer", "payment_method", "status")})

    def _fact(self, name: str, snapshot) -> DataFrame:
        return self.store.read(name, [time_part(snapshot)])

    def fact_monthly_declaration(self, snapshot) -> DataFrame:
        return self._fact("fact_monthly_declaration", snapshot)

    def fact_payment(self, snapshot) -> DataFrame:
        return self._fact("fact_payment", snapshot)

    def fact_monthly_snapshot(self, snapshot) -> DataFrame:
        return self._fact("fact_monthly_snapshot", snapshot)

    def fact_declaration_lifecycle(self, snapshot) -> DataFrame:
        return self._fact("fact_declaration_lifecycle", snapshot)

    def scores(self, snapshot) -> DataFrame:
        return self._fact("compliance_score", snapshot)
