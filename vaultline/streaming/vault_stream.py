"""Streaming ingest of the taxpayer change feed into the taxpayer hub and satellite.

The feed is read with Structured Streaming; each micro-batch is applied in ``foreachBatch``:

* hub: new canonical keys are appended (anti join on the hash key), so a replayed batch adds none;
* satellite: the batch's change points are merged into the stored change-point state, and only
  the hash keys the batch touched are re-versioned. The merge takes minima and maxima by landing
  time, so it is commutative and idempotent: micro-batch sizes, arrival order, restarts and
  replays after a failure all converge on the satellite a single batch over the whole feed gives.
  A late row lands in history at its change time and never becomes current over a newer version.

Source offsets live in the checkpoint folder; each table version is committed before the next
batch starts, so a restart resumes from the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.operators import hubs as hub_ops
from vaultline.plans.increments import absent, merge_versions
from vaultline.plans.model import DEFAULT_LOAD_TS, SATELLITES
from vaultline.session import run_dir
from vaultline.sources.schemas import RECORD_SOURCES, TAXPAYER
from vaultline.sources.store import TableStore

HUB, CP, SAT = "hub_taxpayer", "sat_taxpayer_change_points", "sat_taxpayer"


def apply_taxpayer_batch(store: TableStore, batch: DataFrame, load_ts) -> None:
    """Apply one landed batch of taxpayer rows to the stored hub and satellite; only the buckets it touches are written."""
    spec = SATELLITES["taxpayer"]
    keys = hub_ops.hub_candidates(batch, "tax_id", RECORD_SOURCES["taxpayer"], load_ts)
    store.append(HUB, absent(keys, store.read(HUB) if store.has(HUB) else None, ("hk",)))
    merge_versions(store, batch, spec, CP, SAT)


def run_stream(spark: SparkSession, stream: DataFrame, warehouse: str, checkpoint: str, load_ts=DEFAULT_LOAD_TS,
               available_now: bool = True, processing_time: str | None = None):
    """Start the ingest; with ``available_now`` it processes what is there and stops."""
    store = TableStore(spark, warehouse)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, _epoch: apply_taxpayer_batch(store, df, load_ts)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The taxpayer feed as a stream of Parquet files (explicit schema)."""
    reader = spark.readStream.schema(TAXPAYER)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def satellite_result(spark: SparkSession, warehouse: str) -> DataFrame:
    sat = TableStore(spark, warehouse).read(SAT)
    return sat.withColumnRenamed("hk", "hub_taxpayer_hk")


def stream_vault_ingest(spark: SparkSession, source_dir: str, load_ts=DEFAULT_LOAD_TS,
                        warehouse: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Stream the taxpayer feed of ``source_dir`` into hub and satellite; return the satellite."""
    base = run_dir(spark, "stream_vault_ingest", source_dir, load_ts)
    wh = warehouse or f"{base}/tables"
    ck = checkpoint or f"{base}/checkpoint"
    feed = f"{source_dir.rstrip('/')}/{{taxpayer.parquet}}"  # a one-name pattern: a file or a folder
    q = run_stream(spark, read_feed(spark, feed), wh, ck, load_ts)
    q.awaitTermination()
    return satellite_result(spark, wh)
