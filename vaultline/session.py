"""Session settings the vault jobs rely on, and the shared work folder for written state."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: UTC wall clock for timestamps, adaptive execution so joins switch to
# broadcast only when the measured shuffle size is small, and skewed partitions are split at run time.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

#: Codec of stored tables. Half of a vault's bytes are hexadecimal hashes, which only entropy coding makes smaller.
COMPRESSION = "zstd"


def build_session(master: str | None = None, app_name: str = "vaultline", extra: dict | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or return) a session with the vault settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_session_conf(spark)
    if checkpoint_dir and not _checkpoint_setting(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def apply_session_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session (the time zone matters for text forms)."""
    for key, value in SESSION_CONF.items():
        spark.conf.set(key, value)


def _checkpoint_setting(spark: SparkSession) -> str | None:
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    try:
        value = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        value = None
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written state: the cluster's ``spark.checkpoint.dir``.

    When the session names none, a folder under the session's SQL warehouse location is used and
    registered as the checkpoint folder, so ``DataFrame.checkpoint()`` works as well.
    """
    current = _checkpoint_setting(spark)
    if not current:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        current = warehouse.rstrip("/") + "/_vault_checkpoints"
        spark.sparkContext.setCheckpointDir(current)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def written_once(rows: DataFrame) -> DataFrame:
    """The rows stored in the shared checkpoint folder, for steps that must all see the same copy.

    They are stored as Parquet, which takes a fraction of the space of a checkpoint and is read by column.
    """
    folder = f"{shared_dir(rows.sparkSession)}/vaultline/once-{uuid.uuid4().hex}"
    rows.write.option("compression", COMPRESSION).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this block, each query's shuffle files go when it ends, not when the driver next collects its garbage.

    For jobs of many queries that store what they make. A DataFrame that is run twice shuffles its rows twice.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def run_dir(spark: SparkSession, job: str, *params) -> str:
    """A stable folder for one job and parameter set, so a rerun finds what an earlier run wrote."""
    digest = hashlib.sha256(repr((job,) + tuple(str(p) for p in params)).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/vaultline/{job}-{digest}"
