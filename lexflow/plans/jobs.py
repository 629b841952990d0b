"""Jobs over the batch-job status log, the delivery log and sync updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import alerts, events, jobs
from ..operators import upserts as up
from ..tables import load

# Default "as of" time of the time-window reports (start of the day after the reporting quarter).
REPORT_AS_OF = "2026-04-01 00:00:00"


def _jobs(spark, data_dir):
    return jobs.fold_job_status(load(spark, data_dir, "job_updates"))


def fold_job_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every created batch job."""
    return _jobs(spark, data_dir)


def normalize_control_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job status rows with defaults filled and unknown values flagged."""
    return jobs.normalize_control_rows(load(spark, data_dir, "job_updates"))


def build_batch_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch status events for job starts, completions and failures."""
    return events.build_batch_events(load(spark, data_dir, "job_updates"))


def build_notification_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notification events for finished jobs."""
    return events.build_notification_events(load(spark, data_dir, "job_updates"))


def render_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert level, channels and text for each finished job."""
    return alerts.render_alerts(_jobs(spark, data_dir))


def plan_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which job failures to replay, and when."""
    return jobs.plan_replays(load(spark, data_dir, "job_updates"))


def job_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs that the delivery log names, with duration and completion flags."""
    ids = load(spark, data_dir, "delivery_log").select("job_id").distinct()
    return jobs.job_details(_jobs(spark, data_dir).join(ids, "job_id", "left_semi"))


def recent_jobs(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """The newest jobs by start time."""
    return jobs.recent_jobs(_jobs(spark, data_dir), limit)


def failed_jobs(spark: SparkSession, data_dir: str, days: int = 7, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Failed jobs started in the last ``days`` days (from midnight), newest first."""
    return jobs.failed_jobs(_jobs(spark, data_dir), as_of, days)


def batch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome event of each producing job from its deliveries."""
    return jobs.batch_outcomes(load(spark, data_dir, "delivery_log"))


def delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery health per producer."""
    return jobs.delivery_health(load(spark, data_dir, "delivery_log"))


def upsert_sync_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest mark, totals and status per sync type."""
    return up.upsert_sync_status(load(spark, data_dir, "sync_updates")).select(
        "sync_type", "last_sync_date", "last_enforcement_date", "total_laws_count", "total_articles_count",
        "status", "updated_at")


def sync_state(spark: SparkSession, data_dir: str, sync_type: str | None = None) -> DataFrame:
    """Stored sync marks and status for one sync type, or all."""
    state = up.upsert_sync_status(load(spark, data_dir, "sync_updates"))
    if sync_type is not None:
        state = state.filter(F.col("sync_type") == sync_type)
    details = F.from_json("details", "map<string,string>")
    return state.select("sync_type", "last_sync_date", "status", "updated_at",
                        details["pages"].try_cast("long").alias("pages"))


FOLD_JOB_STATUS_SQL = r"""
WITH c AS (
  SELECT job_id, job_type, updated_at AS start_time, update_id AS c_id, last_sync_date FROM job_updates
  WHERE status = 'PENDING' AND job_type IN ('FULL_SYNC','INCREMENTAL_SYNC','VALIDATION')
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY updated_at, update_id) = 1
), u AS (
  SELECT j.* FROM job_updates j JOIN c USING (job_id)
  WHERE j.status IN ('PENDING','RUNNING','SUCCESS','FAILED') AND (j.updated_at, j.update_id) > (c.start_time, c.c_id)
  QUALIFY row_number() OVER (PARTITION BY j.job_id ORDER BY j.updated_at DESC, j.update_id DESC) = 1
)
SELECT c.job_id, c.job_type, coalesce(u.status, 'PENDING') AS status, c.start_time,
  CASE WHEN u.status IN ('SUCCESS','FAILED') THEN u.updated_at END AS end_time, c.last_sync_date,
  coalesce(u.processed_laws, 0) AS processed_laws, coalesce(u.processed_articles, 0) AS processed_articles,
  coalesce(u.error_count, 0) AS error_count, u.error_details
FROM c LEFT JOIN u USING (job_id)
"""

NORMALIZE_CONTROL_ROWS_SQL = r"""
SELECT update_id, job_id, coalesce(job_type, 'INCREMENTAL_SYNC') AS job_type, coalesce(status, 'PENDING') AS status,
  coalesce(processed_laws, 0) AS processed_laws, coalesce(processed_articles, 0) AS processed_articles,
  coalesce(error_count, 0) AS error_count,
  CASE WHEN coalesce(trim(job_id), '') = '' THEN 'empty_job_id'
       WHEN coalesce(job_type, 'INCREMENTAL_SYNC') NOT IN ('FULL_SYNC','INCREMENTAL_SYNC','VALIDATION') THEN 'unknown_job_type'
       WHEN coalesce(status, 'PENDING') NOT IN ('PENDING','RUNNING','SUCCESS','FAILED') THEN 'unknown_status' END AS error
FROM job_updates
"""

BUILD_BATCH_EVENTS_SQL = r"""
SELECT update_id, job_id,
  CASE status WHEN 'RUNNING' THEN 'BATCH_STARTED' WHEN 'SUCCESS' THEN 'BATCH_COMPLETED' ELSE 'BATCH_FAILED' END AS event_type,
  CASE WHEN status = 'RUNNING' THEN 0 ELSE coalesce(processed_laws, 0) END AS processed_count,
  CASE WHEN status = 'RUNNING' THEN 0 WHEN status = 'SUCCESS' THEN coalesce(error_count, 0)
       WHEN coalesce(error_count, 0) = 0 THEN 1 ELSE error_count END AS error_count,
  job_id AS key
FROM job_updates WHERE status IN ('RUNNING','SUCCESS','FAILED')
"""

BUILD_NOTIFICATION_EVENTS_SQL = r"""
SELECT update_id, job_id, CASE WHEN status = 'FAILED' THEN 'error' ELSE 'info' END AS severity,
  ['slack'] AS channels, CASE WHEN status = 'FAILED' THEN '0' ELSE '1' END AS key
FROM job_updates WHERE status IN ('SUCCESS','FAILED')
"""

PLAN_REPLAYS_SQL = r"""
WITH f AS (
  SELECT *, (row_number() OVER (PARTITION BY job_id ORDER BY updated_at, update_id) - 1)::INTEGER AS attempt,
    CASE WHEN error_details IS NOT NULL THEN trim(split_part(error_details, ':', 1)) END AS error_class
  FROM job_updates WHERE status = 'FAILED'
), r AS (
  SELECT *, attempt < 3 AND coalesce(error_class IN ('ConnectionError','TimeoutError','APIError','TemporaryFailure'), false) AS replay FROM f
)
SELECT update_id, job_id, attempt, error_class, replay,
  CASE WHEN replay THEN least(300 * pow(2, attempt), 1800)::BIGINT END AS delay_seconds,
  CASE WHEN replay THEN updated_at + to_seconds(least(300 * pow(2, attempt), 1800)::BIGINT) END AS replay_at
FROM r
"""

JOB_DETAILS_SQL = r"""
SELECT job_id, job_type, status, start_time, end_time,
  epoch(end_time) - epoch(start_time) AS duration_seconds,
  status IN ('SUCCESS','FAILED') AS is_completed, status = 'SUCCESS' AS is_successful
FROM (""" + FOLD_JOB_STATUS_SQL + r""") WHERE job_id IN (SELECT job_id FROM delivery_log)
"""

RECENT_JOBS_SQL = r"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY start_time DESC NULLS LAST, job_id)::INTEGER AS rank, job_id, job_type, status,
    start_time, end_time FROM (""" + FOLD_JOB_STATUS_SQL + r""")) WHERE rank <= 20
"""

FAILED_JOBS_SQL = r"""
SELECT row_number() OVER (ORDER BY start_time DESC, job_id)::INTEGER AS rank, job_id, job_type, start_time,
  error_count, error_details
FROM (""" + FOLD_JOB_STATUS_SQL + r""") WHERE status = 'FAILED' AND start_time >= TIMESTAMPTZ '2026-03-25 00:00:00+00'
"""

BATCH_OUTCOMES_SQL = r"""
SELECT job_id, count(*) AS expected, count(*) FILTER (WHERE delivered) AS sent,
  CASE WHEN count(*) FILTER (WHERE delivered) = count(*) THEN 'BATCH_COMPLETED' ELSE 'BATCH_FAILED' END AS event_type,
  count(*) - count(*) FILTER (WHERE delivered) AS error_count
FROM delivery_log GROUP BY job_id
"""

DELIVERY_HEALTH_SQL = r"""
WITH a AS (
  SELECT producer_id, count(*) FILTER (WHERE delivered) AS sent, count(*) FILTER (WHERE NOT delivered) AS failed,
    coalesce(sum(size_bytes) FILTER (WHERE delivered), 0) AS bytes_sent,
    epoch(max(sent_at)) - epoch(min(sent_at)) AS span
  FROM delivery_log GROUP BY producer_id
)
SELECT producer_id, sent, failed, bytes_sent, CASE WHEN span > 0 THEN sent / span END AS messages_per_second,
  CASE WHEN sent + failed > 0 THEN failed / (sent + failed) END AS error_rate,
  CASE WHEN failed / (sent + failed) > 0.1 THEN 'degraded' WHEN sent = 0 THEN 'unhealthy' ELSE 'healthy' END AS status
FROM a
"""

UPSERT_SYNC_STATUS_SQL = r"""
SELECT sync_type, last_sync_date, last_enforcement_date, coalesce(total_laws_count, 0) AS total_laws_count,
  coalesce(total_articles_count, 0) AS total_articles_count, status, updated_at
FROM sync_updates WHERE NOT (sync_type IN ('FULL','INCREMENTAL') AND last_sync_date IS NULL)
QUALIFY row_number() OVER (PARTITION BY sync_type ORDER BY updated_at DESC, update_id DESC) = 1
"""

SYNC_STATE_SQL = r"""
SELECT sync_type, last_sync_date, status, updated_at,
  CASE WHEN json_valid(details) AND json_type(details::JSON) = 'OBJECT'
       THEN TRY_CAST(json_extract_string(details, '$.pages') AS BIGINT) END AS pages
FROM sync_updates WHERE NOT (sync_type IN ('FULL','INCREMENTAL') AND last_sync_date IS NULL)
QUALIFY row_number() OVER (PARTITION BY sync_type ORDER BY updated_at DESC, update_id DESC) = 1
"""

RENDER_ALERTS_SQL = r"""
SELECT job_id, level,
  CASE level WHEN 'INFO' THEN ['general'] WHEN 'WARNING' THEN ['alerts'] ELSE ['alerts', 'critical'] END AS channels,
  CASE WHEN error_details IS NULL THEN []::VARCHAR[]
       ELSE regexp_split_to_array(error_details, '\r\n|\r|\n')[1:5] END AS details_shown
FROM (SELECT *, CASE WHEN status = 'SUCCESS' THEN 'INFO' WHEN job_type = 'VALIDATION' THEN 'WARNING' ELSE 'ERROR' END
        AS level FROM (""" + FOLD_JOB_STATUS_SQL + r""") WHERE status IN ('SUCCESS', 'FAILED'))
"""
