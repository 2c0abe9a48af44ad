"""Reading corpus tables and choosing bounded, repeatable training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_STEPS = 1 << 30


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents that no model may learn from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def sample_by_class(rows: DataFrame, label: str, key: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each value of ``label`` (all of them where there are fewer).

    A hash of ``key`` decides, so reruns choose the same rows. Only the class counts reach the driver.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect() if r[0] is not None}
    if not counts:
        return rows.limit(0)
    shares = F.create_map(*[F.lit(x) for value, n in sorted(counts.items())
                            for x in (value, min(_STEPS, int(_STEPS * per_class / n)))])
    return rows.where(F.col(label).isNotNull()).where(
        F.pmod(F.xxhash64(F.col(key), F.lit(17)), F.lit(_STEPS)) < shares[F.col(label)])
