"""Extraction watermarks: reading the low mark per table and advancing it after a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultline.functions.columns import ts
from vaultline.sources.schemas import ETL_WATERMARK, SOURCE_TABLES

DEFAULT_PROCESS = "nightly_incremental"
WATERMARK_COLUMN = "updated_date"
FLOOR = "1900-01-01 00:00:00"


def read_marks(wm: DataFrame, tables=SOURCE_TABLES, process_name: str = DEFAULT_PROCESS) -> DataFrame:
    """One row per listed table: the greatest active mark for (process, table, 'updated_date'),
    the floor 1900-01-01 where none exists, and whether one exists."""
    spark = wm.sparkSession
    wanted = spark.createDataFrame([(t,) for t in tables], "table_name string")
    marks = (wm.where(F.coalesce(F.col("is_active"), F.lit(False)) & (F.col("process_name") == process_name)
                      & (F.col("column_name") == WATERMARK_COLUMN))
             .groupBy("table_name").agg(F.max("last_load_date").alias("_mark"), F.count(F.lit(1)).alias("_n")))
    return wanted.join(marks, "table_name", "left").select(
        "table_name", F.coalesce(F.col("_mark"), ts(FLOOR)).alias("low_mark"),
        F.col("_n").isNotNull().alias("has_watermark"))


def low_mark(wm: DataFrame, table: str, process_name: str = DEFAULT_PROCESS) -> DataFrame:
    """One-row frame with the low mark of one table (to be cross-joined into the extract)."""
    return read_marks(wm, [table], process_name).select("low_mark")


def advance_marks(wm: DataFrame, updates: list[tuple[str, str, str]], load_ts) -> DataFrame:
    """New watermark state after a successful incremental run.

    Active rows matching an update's (process, table, 'updated_date') take the new mark, its text
    form and ``updated_date = load_ts``; an update without such a row adds one with the next id
    (in update order). Tables that failed are simply not in ``updates`` and keep their mark.
    Applying the same updates twice gives the same state.
    """
    spark = wm.sparkSession
    upd = spark.createDataFrame([(p, t, str(h), i) for i, (p, t, h) in enumerate(updates)],
                                "process_name string, table_name string, high string, seq int")
    upd = upd.withColumn("high", F.col("high").cast(T.TimestampType()))
    text = F.date_format(F.col("high"), "yyyy-MM-dd HH:mm:ss.SSS")
    key = ["process_name", "table_name"]
    active = F.coalesce(F.col("w.is_active"), F.lit(False)) & (F.col("w.column_name") == WATERMARK_COLUMN)
    j = wm.alias("w").join(upd.alias("u"), [F.col("w.process_name") == F.col("u.process_name"),
                                            F.col("w.table_name") == F.col("u.table_name")], "left")
    hit = active & F.col("u.high").isNotNull()
    cols = [c for c in ETL_WATERMARK.fieldNames()]
    updated = j.select(
        *[F.when(hit, text).otherwise(F.col("w.last_value")).alias(c) if c == "last_value"
          else F.when(hit, F.col("u.high")).otherwise(F.col("w.last_load_date")).alias(c) if c == "last_load_date"
          else F.when(hit, ts(load_ts)).otherwise(F.col("w.updated_date")).alias(c) if c == "updated_date"
          else F.col(f"w.{c}").alias(c) for c in cols])
    matched = (wm.where(F.coalesce(F.col("is_active"), F.lit(False)) & (F.col("column_name") == WATERMARK_COLUMN))
               .select(*key).distinct())
    missing = upd.join(matched, key, "left_anti")
    top = wm.agg(F.coalesce(F.max("watermark_id"), F.lit(0)).alias("_top"))
    added = (missing.crossJoin(top)
             .withColumn("_rank", F.row_number().over(Window.orderBy("seq")))
             .select((F.col("_top") + F.col("_rank")).cast("bigint").alias("watermark_id"), "process_name", "table_name",
                     F.lit(WATERMARK_COLUMN).alias("column_name"), text.alias("last_value"),
                     F.col("high").alias("last_load_date"), F.lit(True).alias("is_active"),
                     ts(load_ts).alias("created_date"), ts(load_ts).alias("updated_date")))
    return updated.select(*cols).unionByName(added.select(*cols))


def register_marks(wm: DataFrame, tables, process_name: str, load_ts) -> DataFrame:
    """The watermark table with an active row for each listed table; rows that exist stay as they are.

    New rows take the next ids in list order and start at ``load_ts``. Registering twice changes nothing.
    """
    active = wm.where(F.coalesce(F.col("is_active"), F.lit(False)) & (F.col("process_name") == process_name)
                      & (F.col("column_name") == WATERMARK_COLUMN))
    present = {r[0] for r in active.where(F.col("table_name").isin(list(tables))).select("table_name").distinct().collect()}
    missing = [t for t in dict.fromkeys(tables) if t not in present]
    if not missing:
        return wm
    top = wm.agg(F.coalesce(F.max("watermark_id"), F.lit(0)).alias("_top"))
    new = wm.sparkSession.createDataFrame(list(enumerate(missing, 1)), "_rank long, table_name string").crossJoin(top)
    start = ts(load_ts)
    return wm.unionByName(new.select(
        (F.col("_top") + F.col("_rank")).alias("watermark_id"), F.lit(process_name).alias("process_name"), "table_name",
        F.lit(WATERMARK_COLUMN).alias("column_name"), F.lit(None).cast("string").alias("last_value"),
        start.alias("last_load_date"), F.lit(True).alias("is_active"), start.alias("created_date"),
        start.alias("updated_date")))
