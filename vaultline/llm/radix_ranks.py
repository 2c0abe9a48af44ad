"""Ranks of all rows of a table by a distributed radix sort.

The keys are seen as one long number. Starting from its last digits, each pass is a stable counting sort: every partition
counts its rows by digit, sums over all smaller digits and earlier partitions tell where each digit's rows of a partition
begin, and the rows move there. Partitions hold equally many rows whatever the keys are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.llm.running import settled

#: Bits in a digit.
DIGIT = 12


def _digit(keys: list[tuple[str, int]], low: int) -> Column:
    """The bits from ``low`` on of the number that the keys (name, bits) form, the last key standing at its end."""
    digit, base = F.lit(0).cast("long"), 0
    for name, bits in reversed(keys):
        if base < low + DIGIT and low < base + bits:
            part = F.shiftrightunsigned(F.col(name), max(0, low - base)).bitwiseAND(F.lit((1 << DIGIT) - 1))
            digit = digit + F.shiftleft(part, max(0, base - low)).bitwiseAND(F.lit((1 << DIGIT) - 1))
        base += bits
    return digit.cast("int")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each row how many earlier ones of the partition have the same digit."""
    seen = np.zeros(1 << DIGIT, np.int64)
    for batch in batches:
        digits = batch.column("digit").to_numpy()
        order = np.argsort(digits, kind="stable")
        new = np.bincount(digits, minlength=len(seen))
        before = np.empty(len(digits), np.int64)
        before[order] = np.arange(len(digits)) + (seen - np.cumsum(new) + new)[digits[order]]
        seen += new
        yield batch.append_column("before", pa.array(before))


def radix_ranks(rows: DataFrame, row: str, keys: list[str]) -> DataFrame:
    """Columns ``row`` and rank (from 1) of all rows, ascending by the whole-number ``keys``, the first key leading.

    Null keys come last. Rows that agree in all keys keep their order; ``rows`` should be stored, as it is read several times.
    """
    spans = rows.agg(F.count("*"), *[f(k) for k in keys for f in (F.min, F.max)]).first()
    n = spans[0]
    lows = {k: spans[1 + 2 * i] or 0 for i, k in enumerate(keys)}
    # One more than the largest value stands for null.
    sizes = [(f"_k{i}", ((spans[2 + 2 * i] or 0) - lows[k] + 1).bit_length()) for i, k in enumerate(keys)]
    if any(bits > 63 for _, bits in sizes):
        raise ValueError("keys must span less than 2**62")
    state = rows.select(F.col(row).alias("row"), *[
        F.coalesce(F.col(k).cast("long") - lows[k], F.lit((spans[2 + 2 * i] or 0) - lows[k] + 1).cast("long")).alias(f"_k{i}")
        for i, k in enumerate(keys)])
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    each = max(1, -(-n // parts))
    names = ["row", *[name for name, _ in sizes]]
    for low in range(0, sum(bits for _, bits in sizes), DIGIT):
        given = state.select(*names, _digit(sizes, low).alias("digit"), F.spark_partition_id().alias("part"))
        schema = ", ".join(f"{c} {t}" for c, t in given.dtypes) + ", before long"
        counted = settled(given.mapInArrow(_count, schema))
        held = counted.groupBy("digit", "part").agg(F.count("*").alias("held"))
        digits = held.groupBy("digit").agg(F.sum("held").alias("held"))
        starts = digits.select("digit", F.coalesce(F.sum("held").over(Window.orderBy("digit").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("start"))
        begins = held.join(starts, "digit").select("digit", "part", (F.col("start") + F.coalesce(F.sum("held").over(
            Window.partitionBy("digit").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias("start"))
        moved = counted.join(begins, ["digit", "part"]).select(*names, (F.col("start") + F.col("before")).alias("place"))
        state = moved.repartitionById(parts, F.floor(F.col("place") / each).cast("int")).sortWithinPartitions("place")
    return state.select(F.col("row").alias(row), (F.col("place") + 1).alias("rank"))
