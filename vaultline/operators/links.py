"""Link loading: distinct pairs of hub keys, insert-only.

Children that carry a parent's source surrogate id (``taxpayer_id``) are resolved to the parent's
business key through the distinct ``(id, business key)`` pairs of every parent row (any version),
kept beside the hub; unmatched children are left out. Link hash key = SHA-256 of the canonical keys
joined with ``'|'``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.columns import ts
from vaultline.functions.hashing import canon, hash_key


def key_map(parent: DataFrame, id_col: str, key_col: str) -> DataFrame:
    """Distinct ``(id, canonical business key)`` pairs of a parent feed, all versions."""
    return (parent.select(F.col(id_col).alias("_id"), canon(key_col).alias("_bk"))
            .where(F.col("_id").isNotNull() & F.col("_bk").isNotNull() & (F.col("_bk") != ""))
            .distinct())


def resolve(child_pairs: DataFrame, id_col: str, mapping: DataFrame, out_col: str) -> DataFrame:
    """Replace ``id_col`` by the parent's business key; unmatched rows drop out (inner join).

    ``child_pairs`` should already be reduced to distinct pairs so a hot parent id carries one row
    per distinct child, not one per change version.
    """
    return (child_pairs.join(mapping, child_pairs[id_col] == mapping["_id"], "inner")
            .drop(id_col, "_id").withColumnRenamed("_bk", out_col))


def link_rows(pairs: DataFrame, left: tuple[str, str], right: tuple[str, str],
              record_source: str, load_ts) -> DataFrame:
    """Link rows from distinct ``(left key, right key)`` pairs.

    ``left``/``right`` are ``(key column in pairs, output hash-key column name)``.
    """
    lk, lout = left
    rk, rout = right
    clean = (pairs.select(canon(lk).alias("_l"), canon(rk).alias("_r"))
             .where(F.col("_l").isNotNull() & (F.col("_l") != "") & F.col("_r").isNotNull() & (F.col("_r") != ""))
             .distinct())
    return clean.select(
        hash_key("_l", "_r").alias("link_hk"),
        hash_key("_l").alias(lout),
        hash_key("_r").alias(rout),
        ts(load_ts).alias("load_date"),
        F.lit(record_source).alias("record_source"),
    )


def new_link_rows(candidates: DataFrame, existing: DataFrame | None) -> DataFrame:
    if existing is None:
        return candidates
    return candidates.join(existing.select("link_hk"), ["link_hk"], "left_anti")
