"""Running totals over shuffled rows, exact for groups of any size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.session import shared_dir


def settled(rows: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder, so that later steps don't compute them again."""
    shared_dir(rows.sparkSession)
    return rows.checkpoint()


def shared_if_few(rows: DataFrame, most: int = 50_000) -> DataFrame:
    """Stored rows, marked to be sent to every task of a join if there are at most ``most`` of them."""
    return F.broadcast(rows) if rows.count() <= most else rows


def totals_before(rows: DataFrame, group: str, key: str, values: dict[str, str], seed: int = 1,
                  rows_per_range: int = 20_000) -> DataFrame:
    """Adds the total of each value column over the rows of the same group that come earlier.

    Rows stand in the order of a hash of ``key``, the same on every run; ``values`` maps a column to the name of
    its total. The hash also cuts each group into ranges of about ``rows_per_range`` rows. A range starts from the
    sum of those before it, so no task holds a whole group. ``group`` and the values must not be null; rows that
    agree in ``key`` follow each other in the order of their values.
    """
    n = rows.count()
    bits = max(0, math.ceil(math.log2(max(1, n / rows_per_range))))
    placed = rows.withColumn("_at", F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(seed)), 1))
    placed = placed.withColumn("_range", F.shiftright("_at", 63 - bits).cast("int") if bits else F.lit(0))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (placed.groupBy(group, "_range").agg(*[F.sum(v).alias(v) for v in values])
              .select(group, "_range", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_base_{v}")
                                         for v in values]))
    inside = (Window.partitionBy(group, "_range").orderBy("_at", key, *values)
              .rowsBetween(Window.unboundedPreceding, -1))
    out = placed.join(ranges, [group, "_range"])
    for value, name in values.items():
        out = out.withColumn(name, F.col(f"_base_{value}") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return out.drop("_at", "_range", *[f"_base_{v}" for v in values])
