"""Ingest jobs: staging extracts, watermarks, source profile and declaration quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.plans.model import DEFAULT_LOAD_TS
from vaultline.sources import staging, watermarks
from vaultline.sources.schemas import SOURCE_TABLES
from vaultline.sources.store import TableStore
from vaultline.sources.tables import Sources

DEFAULT_HIGH = "2024-07-01 00:00:00"


def stage_full_extract(spark: SparkSession, source_dir: str, load_ts=DEFAULT_LOAD_TS, table: str = "taxpayer") -> DataFrame:
    """Full extract of one source table into staging: all rows, unchanged, stamped with the record
    source and load time (the staging table is replaced by it)."""
    return staging.stage_full(Sources(spark, source_dir)[table], table, load_ts)


def stage_incremental_extract(spark: SparkSession, source_dir: str, load_ts=DEFAULT_LOAD_TS, high=DEFAULT_HIGH,
                              process_name: str = watermarks.DEFAULT_PROCESS, table: str = "tax_payment") -> DataFrame:
    """Rows of one source table changed after its watermark and up to ``high`` (appended to staging).

    The low mark is read from the watermark table before the scan and joined in as a one-row
    frame; the high mark is a literal fixed by the caller.
    """
    s = Sources(spark, source_dir)
    low = watermarks.low_mark(s.etl_watermark, table, process_name)
    src = s[table]
    bounded = src.crossJoin(F.broadcast(low))
    return staging.stage_incremental(bounded, table, F.col("low_mark"), high, load_ts).drop("low_mark")


def read_watermarks(spark: SparkSession, source_dir: str, tables=SOURCE_TABLES,
                    process_name: str = watermarks.DEFAULT_PROCESS) -> DataFrame:
    """Current low mark per source table, 1900-01-01 where none exists."""
    return watermarks.read_marks(Sources(spark, source_dir).etl_watermark, tables, process_name)


DEFAULT_UPDATES = (("nightly_incremental", "taxpayer", DEFAULT_HIGH),
                   ("nightly_incremental", "tax_payment", DEFAULT_HIGH),
                   ("nightly_incremental", "monthly_declaration", DEFAULT_HIGH),
                   ("weekly_reconcile", "taxpayer", DEFAULT_HIGH))


def advance_watermarks(spark: SparkSession, source_dir: str, updates=DEFAULT_UPDATES, load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    """New watermark table state after a successful incremental run of the tables in ``updates``."""
    return watermarks.advance_marks(Sources(spark, source_dir).etl_watermark, list(updates), load_ts)


def initialise_watermarks(spark: SparkSession, source_dir: str, process_name: str = "weekly_incremental",
                          tables=SOURCE_TABLES, load_ts=DEFAULT_LOAD_TS, warehouse: str | None = None) -> DataFrame:
    """Watermark table after registering a new load process, whose increments start at ``load_ts``.

    With a ``warehouse`` the new state is also stored there, as one complete version.
    """
    state = watermarks.register_marks(Sources(spark, source_dir).etl_watermark, tables, process_name, load_ts)
    return TableStore(spark, warehouse).write("state.watermarks", state) if warehouse else state


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count, distinct keys and latest change and landing times of each source table."""
    s = Sources(spark, source_dir)
    return staging.source_profile_frame({t: s[t] for t in SOURCE_TABLES})


def quarantine_declarations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly declaration rows breaking a source rule, with the sorted names of the rules broken."""
    _, quarantined = staging.split_declarations(Sources(spark, source_dir).monthly_declaration)
    return quarantined
