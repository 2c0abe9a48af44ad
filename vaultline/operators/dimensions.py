"""Dimensions: type 1 (overwrite in place), type 2 (versioned) and distinct-value dimensions.

Plain Parquet has no MERGE, so each operator takes the current dimension state and the new source
and returns the whole new state; the store swaps it in.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultline.operators.surrogate import append_with_keys


def _any_differs(attrs: list[str], left: str, right: str):
    return reduce(lambda acc, a: acc | ~F.col(f"{left}.{a}").eqNullSafe(F.col(f"{right}.{a}")),
                  attrs[1:], ~F.col(f"{left}.{attrs[0]}").eqNullSafe(F.col(f"{right}.{attrs[0]}")))


def scd1_merge(source: DataFrame, existing: DataFrame | None, key: str, attrs: list[str], sk_col: str,
               batch_id: int) -> DataFrame:
    """Type 1 dimension state after loading ``source`` (one row per key).

    Existing keys keep their surrogate key; their attributes are overwritten (and ``batch_id`` set)
    when any differs NULL-safely. New keys get the next numbers in key order.
    """
    bid = F.lit(batch_id).cast(T.LongType())
    cols = [sk_col, key, *attrs, "batch_id"]
    if existing is None:
        return append_with_keys(source.select(key, *attrs).withColumn("batch_id", bid), None, [key], sk_col).select(*cols)
    s = source.select(key, *attrs).alias("s")
    e = existing.select(*cols).alias("e")
    matched = e.join(s, F.col(f"e.{key}") == F.col(f"s.{key}"), "left")
    changed = F.col(f"s.{key}").isNotNull() & _any_differs(attrs, "e", "s")
    kept = matched.select(
        F.col(f"e.{sk_col}").alias(sk_col), F.col(f"e.{key}").alias(key),
        *[F.when(changed, F.col(f"s.{a}")).otherwise(F.col(f"e.{a}")).alias(a) for a in attrs],
        F.when(changed, bid).otherwise(F.col("e.batch_id")).alias("batch_id"))
    new = source.select(key, *attrs).join(existing.select(key), key, "left_anti").withColumn("batch_id", bid)
    return kept.unionByName(append_with_keys(new, existing, [key], sk_col).select(*cols))


def value_dimension(values: DataFrame, existing: DataFrame | None, value_col: str, sk_col: str) -> DataFrame:
    """Distinct-value dimension: missing non-null values are added with the next numbers."""
    distinct = values.select(value_col).where(F.col(value_col).isNotNull()).distinct()
    if existing is not None:
        distinct = distinct.join(existing.select(value_col), value_col, "left_anti")
    new = append_with_keys(distinct, existing, [value_col], sk_col).select(sk_col, value_col)
    return new if existing is None else existing.select(sk_col, value_col).unionByName(new)


def scd2_rows(sat: DataFrame, key_cols: list[str], tracked: list[str]) -> DataFrame:
    """Type 2 rows from satellite versions: consecutive versions equal in every tracked attribute
    (NULL-safe) form one row; ``effective_date`` is the first version's load date, ``expiry_date``
    the next row's effective date, ``is_current`` when there is no next row."""
    w = Window.partitionBy("hk").orderBy("load_date")
    same = reduce(lambda acc, a: acc & F.col(a).eqNullSafe(F.lag(a).over(w)),
                  tracked[1:], F.col(tracked[0]).eqNullSafe(F.lag(tracked[0]).over(w)))
    starts = sat.withColumn("_first", F.row_number().over(w) == 1).withColumn("_same", same)
    rows = starts.where(F.col("_first") | ~F.col("_same"))
    w2 = Window.partitionBy("hk").orderBy("load_date")
    return rows.select("hk", *key_cols, *tracked, F.col("load_date").alias("effective_date"),
                       F.lead("load_date").over(w2).alias("expiry_date")) \
               .withColumn("is_current", F.col("expiry_date").isNull())


def scd2_merge(candidates: DataFrame, existing: DataFrame | None, business_key: str, sk_col: str,
               numbered: DataFrame | None = None) -> DataFrame:
    """Type 2 dimension state after a load.

    ``candidates`` are the type 2 rows recomputed from the satellite, all rows of each key among them. They
    replace the key's stored rows, so late and corrected versions leave no stale row behind. Rows already
    present (same key and effective date) keep their surrogate key; new ones get the next numbers ordered by
    (effective_date, business key). Keys without candidates stay as they are. If ``existing`` is only a part of the
    dimension, ``numbered`` is the whole of it, whose highest number new rows continue.
    """
    order = ["effective_date", business_key]
    if existing is None:
        return append_with_keys(candidates, None, order, sk_col)
    known = existing.select(business_key, "effective_date", sk_col)
    fresh = candidates.drop(sk_col)
    same = [business_key, "effective_date"]
    kept = fresh.join(known, same)
    new = append_with_keys(fresh.join(known, same, "left_anti"), existing if numbered is None else numbered, order, sk_col)
    untouched = existing.join(candidates.select(business_key).distinct(), business_key, "left_anti")
    return reduce(DataFrame.unionByName, [x.select(*existing.columns) for x in (untouched, kept, new)])
