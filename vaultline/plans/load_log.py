"""Load-log analytics over the batch, step and error logs and the watermark table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.functions.columns import seconds_between, ts
from vaultline.sources.tables import Sources

DEFAULT_START = "2021-01-01 00:00:00"


def _execution_seconds() -> F.Column:
    return seconds_between("batch_start_time", "batch_end_time")


def step_rollup_frame(batches: DataFrame, steps: DataFrame) -> DataFrame:
    """Per batch: records over successful steps, failed step count, step count and duration."""
    ok = F.col("step_status") == "Success"

    def success_sum(c):
        return F.coalesce(F.sum(F.when(ok, F.col(c))), F.lit(0)).cast("bigint").alias(c)
    s = steps.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("step_count"),
        success_sum("records_processed"), success_sum("records_inserted"),
        success_sum("records_updated"), success_sum("records_deleted"),
        F.count_if(F.col("step_status") == "Failed").alias("error_count"))
    b = batches.groupBy("batch_id").agg(F.first("batch_start_time").alias("batch_start_time"),
                                        F.first("batch_end_time").alias("batch_end_time"))
    out = b.join(s, "batch_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "batch_id", F.coalesce("step_count", zero).alias("step_count"),
        *[F.coalesce(c, zero).alias(c) for c in ("records_processed", "records_inserted",
                                                 "records_updated", "records_deleted", "error_count")],
        _execution_seconds().alias("execution_seconds"))


def batch_step_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each batch's totals recomputed from its step log."""
    s = Sources(spark, source_dir)
    return step_rollup_frame(s.etl_batch_log, s.etl_step_log)


def batch_step_metric_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored batch totals against totals recomputed from the steps, with a match flag."""
    s = Sources(spark, source_dir)
    roll = step_rollup_frame(s.etl_batch_log, s.etl_step_log)
    stored = s.etl_batch_log.groupBy("batch_id").agg(
        *[F.first(c).alias(c) for c in ("records_processed", "records_inserted", "records_updated",
                                         "records_deleted", "error_count")])
    j = stored.alias("b").join(roll.alias("r"), "batch_id", "inner")
    pairs = [("processed", "records_processed"), ("inserted", "records_inserted"), ("updated", "records_updated"),
             ("deleted", "records_deleted"), ("errors", "error_count")]
    cols = []
    match = F.lit(True)
    for short, c in pairs:
        stored_c = F.col(f"b.{c}").cast("bigint")
        cols += [stored_c.alias(f"stored_{short}"), F.col(f"r.{c}").cast("bigint").alias(f"step_{short}")]
        match = match & (F.coalesce(stored_c, F.lit(0)) == F.col(f"r.{c}"))
    return j.select("batch_id", *cols, match.alias("matches"))


def process_performance(spark: SparkSession, source_dir: str, start=DEFAULT_START) -> DataFrame:
    """Per load process since ``start``: outcomes, average and longest run time, records, errors."""
    b = Sources(spark, source_dir).etl_batch_log.where(F.col("batch_start_time") >= ts(start))
    secs = _execution_seconds()
    return b.groupBy("process_name").agg(
        F.count(F.lit(1)).alias("batch_count"),
        F.count_if(F.col("batch_status") == "Success").alias("success_count"),
        F.count_if(F.col("batch_status") == "Failed").alias("failed_count"),
        F.avg(secs).alias("avg_seconds"), F.max(secs).alias("max_seconds"),
        F.sum("records_processed").cast("bigint").alias("total_records"),
        F.sum("error_count").cast("bigint").alias("total_errors"))


def error_summary(spark: SparkSession, source_dir: str, start=DEFAULT_START) -> DataFrame:
    """Errors per process and severity since ``start``: count, distinct messages, last, unresolved."""
    s = Sources(spark, source_dir)
    e = s.etl_error_log.where(F.col("error_time") >= ts(start))
    b = s.etl_batch_log.select("batch_id", "process_name").dropDuplicates(["batch_id"])
    return e.join(b, "batch_id", "inner").groupBy("process_name", "error_severity").agg(
        F.count(F.lit(1)).alias("error_count"), F.countDistinct("error_message").alias("unique_messages"),
        F.max("error_time").alias("last_error"),
        F.count_if(~F.coalesce(F.col("is_resolved"), F.lit(False))).alias("unresolved"))


def recent_batches(spark: SparkSession, source_dir: str, start=DEFAULT_START, limit: int = 10) -> DataFrame:
    """The ten most recently started batches since ``start`` (a top-k report)."""
    b = Sources(spark, source_dir).etl_batch_log.where(F.col("batch_start_time") >= ts(start))
    return (b.select("batch_id", "process_name", "batch_start_time", "batch_status",
                     _execution_seconds().alias("execution_seconds"), "records_processed", "error_count")
            .orderBy(F.col("batch_start_time").desc(), F.col("batch_id").desc()).limit(limit))


# Health thresholds: a batch over two hours is a performance concern; a batch still running
# after an hour is long running.
SLOW_BATCH_SECONDS = 7200
LONG_RUNNING_MINUTES = 60


def batch_health(spark: SparkSession, source_dir: str, as_of="2023-12-20 00:00:00") -> DataFrame:
    """Health label of each batch started in the seven days before ``as_of``."""
    t = ts(as_of)
    b = Sources(spark, source_dir).etl_batch_log.where(F.col("batch_start_time") >= t - F.expr("INTERVAL 7 DAYS"))
    secs = _execution_seconds()
    running_for = seconds_between(F.col("batch_start_time"), t)
    health = (F.when(F.coalesce(F.col("error_count") > 0, F.lit(False)), "Review Required")
              .when(F.coalesce(secs > SLOW_BATCH_SECONDS, F.lit(False)), "Performance Concern")
              .when(F.coalesce((F.col("batch_status") == "Running") & (running_for > LONG_RUNNING_MINUTES * 60),
                               F.lit(False)), "Long Running")
              .otherwise("Normal"))
    return b.select("batch_id", "process_name", "batch_status", secs.alias("execution_seconds"), "error_count",
                    health.alias("health"))


def batch_comparison(spark: SparkSession, source_dir: str, batch_ids=(1, 2)) -> DataFrame:
    """Chosen batches side by side with their step counts by outcome."""
    s = Sources(spark, source_dir)
    ids = [int(i) for i in batch_ids]
    b = s.etl_batch_log.where(F.col("batch_id").isin(ids)).dropDuplicates(["batch_id"])
    st = s.etl_step_log.where(F.col("batch_id").isin(ids)).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("steps"), F.count_if(F.col("step_status") == "Success").alias("success_steps"),
        F.count_if(F.col("step_status") == "Failed").alias("failed_steps"))
    j = b.join(st, "batch_id", "left")
    zero = F.lit(0).cast("bigint")
    return j.select("batch_id", "load_type", "batch_status", "records_processed", "records_inserted",
                    _execution_seconds().alias("execution_seconds"),
                    F.coalesce("steps", zero).alias("steps"), F.coalesce("success_steps", zero).alias("success_steps"),
                    F.coalesce("failed_steps", zero).alias("failed_steps"))


def step_delta_vs_previous(spark: SparkSession, source_dir: str, batch_id: int = 5, previous_batch_id: int = 3,
                           changed_only: bool = False) -> DataFrame:
    """Per step of a batch, records against the same step of an earlier batch (last row per step)."""
    steps = Sources(spark, source_dir).etl_step_log

    def last_rows(bid):
        return (steps.where(F.col("batch_id") == bid).groupBy("step_name")
                .agg(F.max_by(F.struct("records_processed", "records_inserted"), "step_log_id").alias("_r"))
                .select("step_name", F.col("_r.records_processed").alias("p"), F.col("_r.records_inserted").alias("i")))
    cur = last_rows(batch_id)
    prev = last_rows(previous_batch_id).withColumnRenamed("p", "pp").withColumnRenamed("i", "pi")
    j = cur.join(prev, "step_name", "left")
    out = j.select("step_name", F.col("p").alias("records_processed"), F.col("pp").alias("previous_processed"),
                   (F.col("p") - F.col("pp")).alias("processed_delta"), F.col("i").alias("records_inserted"),
                   F.col("pi").alias("previous_inserted"), (F.col("i") - F.col("pi")).alias("inserted_delta"))
    if changed_only:
        out = out.where(~((F.col("processed_delta") == 0) & (F.col("inserted_delta") == 0))
                        | F.col("processed_delta").isNull())
    return out


def watermark_freshness(spark: SparkSession, source_dir: str, as_of="2024-07-01 00:00:00",
                        max_age_hours: float = 24) -> DataFrame:
    """Per active watermark: last load time, age in hours and RECENT/STALE."""
    w = Sources(spark, source_dir).etl_watermark.where(F.coalesce(F.col("is_active"), F.lit(False)))
    age = seconds_between(F.col("last_load_date"), ts(as_of)) / 3600.0
    return w.select("watermark_id", "process_name", "table_name", "last_load_date", age.alias("age_hours"),
                    F.when(age <= max_age_hours, "RECENT").otherwise("STALE").alias("freshness"))


def latest_batch_listing(spark: SparkSession, source_dir: str, process_name: str = "nightly_incremental") -> DataFrame:
    """Steps and errors of the latest batch of a process, in execution order."""
    s = Sources(spark, source_dir)
    latest = (s.etl_batch_log.where(F.col("process_name") == process_name)
              .agg(F.max_by("batch_id", F.struct("batch_start_time", "batch_id")).alias("batch_id")))
    steps = s.etl_step_log.join(latest, "batch_id", "left_semi").select(
        F.lit("step").alias("kind"), F.col("step_log_id").alias("ref_id"), F.col("step_name").alias("name"),
        F.col("step_status").alias("status"), F.col("step_start_time").alias("at"),
        F.col("error_message").alias("message"), "retry_attempt")
    errors = s.etl_error_log.join(latest, "batch_id", "left_semi").select(
        F.lit("error").alias("kind"), F.col("error_id").alias("ref_id"), F.col("error_source").alias("name"),
        F.col("error_severity").alias("status"), F.col("error_time").alias("at"),
        F.col("error_message").alias("message"), F.lit(None).cast("int").alias("retry_attempt"))
    return steps.unionByName(errors).orderBy("at", "kind", "ref_id")


def step_recovery_frame(batches: DataFrame, steps: DataFrame) -> DataFrame:
    """Per failed step row, the next success of the same step in the same process, and the failures until then.

    Rows without a logged batch, a step name or a start time have no recovery and no further failures.
    """
    process = batches.groupBy("batch_id").agg(F.min("process_name").alias("process_name"))
    rows = steps.join(process, "batch_id", "left").withColumn("_t", F.unix_micros("step_start_time"))
    known = F.col("process_name").isNotNull() & F.col("step_name").isNotNull() & F.col("_t").isNotNull()
    failed = F.col("step_status") == "Failed"
    # Newest first, so that what comes later is a growing frame that each row extends.
    order = Window.partitionBy("process_name", "step_name").orderBy(F.col("_t").desc())
    since = order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    later = order.rangeBetween(Window.unboundedPreceding, -1)
    success = F.when(F.col("step_status") == "Success",
                     F.struct("_t", "step_log_id", "batch_id", "step_start_time", "_failures_since"))
    found = (rows.withColumn("_failures_since", F.count_if(failed).over(since))
             .withColumn("_failures_later", F.count_if(failed).over(later))
             .withColumn("_next", F.min(success).over(later)).where(failed)
             .withColumn("_next", F.when(known, F.col("_next"))))
    further = F.when(known, F.col("_failures_later") - F.coalesce(F.col("_next._failures_since"), F.lit(0))).otherwise(0)
    return found.select(
        "step_log_id", "batch_id", "process_name", "step_name", F.col("step_start_time").alias("failed_at"),
        F.col("_next.batch_id").alias("recovered_batch_id"), F.col("_next.step_start_time").alias("recovered_at"),
        F.floor((F.col("_next._t") - F.col("_t")) / 1_000_000).cast("bigint").alias("outage_seconds"),
        further.cast("bigint").alias("further_failures"))


def failed_step_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every failed load step, when it next succeeded and how long its table stayed behind."""
    s = Sources(spark, source_dir)
    return step_recovery_frame(s.etl_batch_log, s.etl_step_log)


def load_verdict_frame(batches: DataFrame, steps: DataFrame, errors: DataFrame, batch_id: int,
                       empty_tables: int) -> DataFrame:
    spark = batches.sparkSession
    one = spark.range(1).select(F.lit(batch_id).cast("bigint").alias("batch_id"))
    b = batches.where(F.col("batch_id") == batch_id).groupBy("batch_id").agg(F.first("batch_status").alias("batch_status"))
    fs = steps.where((F.col("batch_id") == batch_id) & (F.col("step_status") == "Failed")).agg(
        F.count(F.lit(1)).alias("failed_steps"))
    er = errors.where(F.col("batch_id") == batch_id).agg(F.count(F.lit(1)).alias("errors"))
    j = one.join(b, "batch_id", "left").crossJoin(fs).crossJoin(er).withColumn("empty_tables", F.lit(empty_tables).cast("bigint"))
    ok = F.coalesce(F.col("batch_status") == "Success", F.lit(False))
    verdict = (F.when(ok & (F.col("failed_steps") == 0) & (F.col("errors") == 0) & (F.col("empty_tables") == 0), "SUCCESS")
               .when(ok & (F.col("failed_steps") == 0), "SUCCESS WITH WARNINGS").otherwise("FAILED"))
    return j.select("batch_id", "batch_status", "failed_steps", "errors", "empty_tables", verdict.alias("verdict"))


def load_verdict(spark: SparkSession, source_dir: str, batch_id: int = 3, empty_tables: int = 0) -> DataFrame:
    """Overall verdict of one load batch from its status, failed steps, errors and empty tables."""
    s = Sources(spark, source_dir)
    return load_verdict_frame(s.etl_batch_log, s.etl_step_log, s.etl_error_log, batch_id, empty_tables)
