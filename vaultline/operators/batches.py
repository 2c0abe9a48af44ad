"""Reducing a landed batch to its distinct successive versions per business key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.hashing import canon


def collapse_batch(batch: DataFrame, key: str, attrs: list[str], order_col: str = "updated_date",
                   landed_col: str = "landed_at", key_out: str | None = None) -> DataFrame:
    """Distinct successive versions of each key in a batch.

    Rows identical in key, attributes and change time are one row (its first landing); rows are
    ordered by change time then landing time; a row is kept when any attribute differs, NULL-safely,
    from the previous row of its key (the previous kept row carries the same values), and the first
    row of a key is always kept. ``version`` numbers the kept rows 1, 2, ... per key.
    Rows with a NULL change time or key are dropped.
    """
    key_out = key_out or key
    bk = canon(key)
    distinct_rows = (batch.where(F.col(order_col).isNotNull() & bk.isNotNull() & (bk != ""))
                     .groupBy(bk.alias(key_out), F.col(order_col), *[F.col(a) for a in attrs])
                     .agg(F.min(landed_col).alias("_landed")))
    w = Window.partitionBy(key_out).orderBy(order_col, "_landed")
    same_as_prev = reduce(lambda acc, a: acc & F.col(a).eqNullSafe(F.lag(a).over(w)),
                          attrs[1:], F.col(attrs[0]).eqNullSafe(F.lag(attrs[0]).over(w)))
    first = F.row_number().over(w) == 1
    kept = distinct_rows.withColumn("_keep", first | ~same_as_prev).where("_keep")
    w2 = Window.partitionBy(key_out).orderBy(order_col, "_landed")
    return kept.select(key_out, F.row_number().over(w2).cast("int").alias("version"), order_col, *attrs)
