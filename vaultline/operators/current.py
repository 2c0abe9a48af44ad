"""Current source rows: per record key, the newest landed version.

The newest row per key is the one with the greatest ``updated_date`` (NULL sorts lowest), then the
greatest ``landed_at``, then the greatest row as a whole. It is computed as a grouped ``max`` of a struct, which aggregates
partially on the map side, so a key with millions of versions never gathers into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.functions.columns import trimmed_upper

# Record key of each source feed: the first column, except the shared code table whose codes
# repeat across kinds, keyed by kind and code.
RECORD_KEYS: dict[str, tuple[str, ...]] = {
    "tax_code": ("code_kind", "code_id"),
    "tax_officer": ("officer_id",),
    "taxpayer": ("taxpayer_id",),
    "taxpayer_owner": ("owner_id",),
    "monthly_declaration": ("declaration_id",),
    "annual_declaration": ("annual_declaration_id",),
    "tax_payment": ("payment_id",),
}


def record_key_columns(table: str) -> list[Column]:
    if table == "tax_code":
        return [trimmed_upper("code_kind").alias("_k0"), F.col("code_id").alias("_k1")]
    return [F.col(c).alias(f"_k{i}") for i, c in enumerate(RECORD_KEYS[table])]


def newest_per_key(df: DataFrame, keys: list[Column], order: tuple[str, ...] = ("updated_date", "landed_at")) -> DataFrame:
    """The newest row per key by ``order`` (NULLs lowest); the output has the input's columns."""
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    # the whole row breaks ties on the order columns, so the same input always gives the same row
    keyed = df.select(*keys, F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                                      row.alias("_row")).alias("_ord"))
    key_names = [k for k in keyed.columns if k != "_ord"]
    newest = keyed.groupBy(*key_names).agg(F.max("_ord").alias("_ord"))
    return newest.select(*[F.col(f"_ord._row.{c}").alias(c) for c in cols])


def current_rows(df: DataFrame, table: str) -> DataFrame:
    """Current source rows of one feed; rows with a NULL key are one group per NULL key value."""
    return newest_per_key(df, record_key_columns(table))


def newest_values(rows: DataFrame, keys: list[str], order: tuple[str, ...] = ("updated_date", "landed_at")) -> DataFrame:
    """The newest row per key by ``order``; of rows tied on all of it, each column's greatest non-null value.

    Select the needed columns first: all are carried through the shuffle.
    """
    values = [c for c in rows.columns if c not in (*keys, *order)]
    tied = rows.groupBy(*keys, *order).agg(*[F.max(c).alias(c) for c in values])
    newest = tied.groupBy(*keys).agg(F.max_by(F.struct(*order, *values), F.struct(*order)).alias("_new"))
    return newest.select(*keys, *[F.col(f"_new.{c}").alias(c) for c in (*order, *values)])
