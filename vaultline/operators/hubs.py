"""Hub loading: one row per distinct canonical business key, insert-only.

A hub row is ``(hk, business_key, load_date, record_source)``. Loading never changes an existing
row: candidates are the distinct canonical keys of the staged rows, and only hash keys absent from
the hub are appended, so a rerun over the same staging adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.functions.columns import ts
from vaultline.functions.hashing import canon, hash_key

HUB_COLUMNS = ("hk", "business_key", "load_date", "record_source")


def hub_candidates(staged: DataFrame, key: str | Column, record_source: str | Column, load_ts) -> DataFrame:
    """Distinct canonical keys of ``staged`` as hub rows; NULL and blank keys are left out.

    The distinct runs as a partial (map-side) aggregate before the shuffle, so repeated rows and
    re-deliveries of a hot key collapse where they are read.
    """
    bk = canon(key)
    keys = staged.select(bk.alias("business_key")).where(F.col("business_key").isNotNull()
                                                         & (F.col("business_key") != "")).distinct()
    return keys.select(
        hash_key(F.col("business_key")).alias("hk"),
        F.col("business_key"),
        ts(load_ts).alias("load_date"),
        (record_source if isinstance(record_source, Column) else F.lit(record_source)).alias("record_source"),
    )


def new_hub_rows(candidates: DataFrame, existing: DataFrame | None, by: tuple[str, ...] = ("hk",)) -> DataFrame:
    """Candidates whose key is not yet in the hub (anti join on the hash key)."""
    if existing is None:
        return candidates
    return candidates.join(existing.select(*by), list(by), "left_anti")
