"""Surrogate keys 1, 2, 3, ... in a total order, assigned without a single-partition window.

A global ``row_number()`` moves every row into one task. Here rows are range-partitioned on the
order, numbered within their partition by position, and shifted by the row count of all earlier
partitions. Only one row per partition (its count) is gathered and broadcast; its size is bounded
by the partition count, not by the data.

The order must be total (unique), so that recomputing a lost partition reproduces the same
numbers; callers add tie-breaker columns where the natural order is not unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.session import written_once

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above the lower 33 bits


def assign_surrogate_keys(df: DataFrame, order_cols: list[str], sk_col: str,
                          start: Column | int = 0, num_partitions: int | None = None) -> DataFrame:
    """Add ``sk_col`` = start + 1, start + 2, ... following ``order_cols`` ascending.

    ``start`` may be a column (e.g. the current maximum key, from a one-row aggregate joined in).
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range partitioning samples its cuts anew in every plan that contains it, so the counts and the numbering
    # must read one stored copy.
    ordered = written_once(df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
                           .withColumn("_pid", F.spark_partition_id())
                           .withColumn("_pos", F.monotonically_increasing_id()))
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_pos") - F.shiftleft(F.col("_pid").cast("long"), _ROW_BITS)
    base = start if isinstance(start, Column) else F.lit(start)
    return (ordered.join(F.broadcast(offsets), "_pid", "inner")
            .withColumn(sk_col, (base + F.col("_off") + local + 1).cast("int"))
            .drop("_pid", "_pos", "_off"))


def max_key(df: DataFrame, sk_col: str) -> DataFrame:
    """One-row frame holding the greatest existing key (0 for an empty table)."""
    return df.agg(F.coalesce(F.max(sk_col), F.lit(0)).alias("_max_sk"))


def append_with_keys(new_rows: DataFrame, existing: DataFrame | None, order_cols: list[str], sk_col: str) -> DataFrame:
    """Key new rows after the existing maximum, in ``order_cols`` order."""
    if existing is None:
        return assign_surrogate_keys(new_rows, order_cols, sk_col, start=0)
    top = max_key(existing, sk_col)
    with_top = new_rows.crossJoin(F.broadcast(top))
    return assign_surrogate_keys(with_top, order_cols, sk_col, start=F.col("_max_sk")).drop("_max_sk")
