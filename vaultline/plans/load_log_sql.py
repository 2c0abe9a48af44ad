"""DuckDB SQL restating the load-log analytics over the log tables (default parameters)."""

from __future__ import annotations

START = "2021-01-01 00:00:00+00"

_SECS = "(epoch_us(batch_end_time) - epoch_us(batch_start_time)) / 1e6"

BATCH_STEP_ROLLUP_SQL = f"""
SELECT b.batch_id, coalesce(s.step_count, 0), coalesce(s.p, 0), coalesce(s.i, 0), coalesce(s.u, 0),
       coalesce(s.d, 0), coalesce(s.f, 0), {_SECS}
FROM etl_batch_log b LEFT JOIN (
  SELECT batch_id, count(*) AS step_count,
         coalesce(sum(records_processed) FILTER (WHERE step_status = 'Success'), 0) AS p,
         coalesce(sum(records_inserted) FILTER (WHERE step_status = 'Success'), 0) AS i,
         coalesce(sum(records_updated) FILTER (WHERE step_status = 'Success'), 0) AS u,
         coalesce(sum(records_deleted) FILTER (WHERE step_status = 'Success'), 0) AS d,
         count(*) FILTER (WHERE step_status = 'Failed') AS f
  FROM etl_step_log GROUP BY batch_id) s ON b.batch_id = s.batch_id"""

PROCESS_PERFORMANCE_SQL = f"""
SELECT process_name, count(*), count(*) FILTER (WHERE batch_status = 'Success'),
       count(*) FILTER (WHERE batch_status = 'Failed'), avg({_SECS}), max({_SECS}),
       sum(records_processed), sum(error_count)
FROM etl_batch_log WHERE batch_start_time >= TIMESTAMPTZ '{START}'
GROUP BY process_name"""

ERROR_SUMMARY_SQL = f"""
SELECT b.process_name, e.error_severity, count(*), count(DISTINCT e.error_message), max(e.error_time),
       count(*) FILTER (WHERE NOT coalesce(e.is_resolved, false))
FROM etl_error_log e JOIN etl_batch_log b ON e.batch_id = b.batch_id
WHERE e.error_time >= TIMESTAMPTZ '{START}'
GROUP BY b.process_name, e.error_severity"""

STATEMENTS = {
    "batch_step_rollup": BATCH_STEP_ROLLUP_SQL,
    "process_performance": PROCESS_PERFORMANCE_SQL,
    "error_summary": ERROR_SUMMARY_SQL,
}
