"""Operational reports over the event log: dead letters by reason, late events, hot keys and failing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import alerts
from ..operators import envelopes as env
from ..schemas import BATCH_TOPIC
from ..streaming.ingest import status_rows
from ..tables import load
from .events import DECODED_RECORDS_SQL, ROUTED_EVENTS_SQL, decoded_log, deduplicated, routed

LATE_AFTER_SECONDS = 3600
TOP_KEYS = 10


def dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead letters per topic and error code."""
    return (env.dead_letters(decoded_log(spark, data_dir))
            .groupBy("original_topic", "error_code").agg(F.count("*").alias("records")))


def late_events(spark: SparkSession, data_dir: str, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per topic: events, those whose record time trails their event time by more than
    ``late_after_seconds``, and the largest lag (deduplicated valid events)."""
    ev = deduplicated(spark, data_dir, [])
    lag = (F.unix_micros("record_ts") - F.unix_micros("event_time")) / 1e6
    return ev.groupBy("topic").agg(
        F.count("*").alias("events"), F.count_if(lag > late_after_seconds).alias("late_events"),
        F.max(lag).alias("max_lag_seconds"))


def hot_keys(spark: SparkSession, data_dir: str, top: int = TOP_KEYS) -> DataFrame:
    """The ``top`` record keys per topic by record count, with their share of the topic."""
    log = env.distinct_records(load(spark, data_dir, "event_log").select("topic", "partition", "offset", "key"))
    counts = (log.filter(F.col("key").isNotNull()).groupBy("topic", F.col("key").cast("string").alias("key"))
              .agg(F.count("*").alias("records")))
    totals = counts.groupBy("topic").agg(F.sum("records").alias("topic_records"))
    w = Window.partitionBy("topic").orderBy(F.col("records").desc(), "key")
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top)
    return (ranked.join(totals, "topic")
            .select("topic", "rank", "key", "records", (F.col("records") / F.col("topic_records")).alias("share")))


DEAD_LETTER_SUMMARY_SQL = r"""
SELECT original_topic, error_code, count(*) AS records FROM (
  SELECT topic AS original_topic, CASE WHEN error IS NOT NULL THEN error
       WHEN event_type LIKE '%\_DELETED' ESCAPE '\' THEN 'unsupported_delete'
       WHEN topic IN ('legal-law-events','legal-content-events','legal-article-events')
            AND coalesce(json_extract_string(data, '$.law_id'), '') = '' THEN 'missing_law_id' END AS error_code
  FROM (""" + DECODED_RECORDS_SQL + r""")
  WHERE topic IN ('legal-law-events','legal-content-events','legal-article-events','legal-batch-status',
                  'legal-notifications'))
WHERE error_code IS NOT NULL GROUP BY original_topic, error_code
"""

LATE_EVENTS_SQL = r"""
WITH e AS (
  SELECT * FROM (""" + DECODED_RECORDS_SQL + r""") WHERE error IS NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY record_ts, topic, "partition", "offset") = 1
)
SELECT topic, count(*) AS events,
  count(*) FILTER (WHERE epoch(record_ts) - epoch(event_time) > 3600) AS late_events,
  max(epoch(record_ts) - epoch(event_time)) AS max_lag_seconds
FROM e GROUP BY topic
"""

HOT_KEYS_SQL = r"""
WITH r AS (SELECT DISTINCT topic, "partition", "offset", try(decode(key)) AS key FROM event_log WHERE key IS NOT NULL),
c AS (SELECT topic, key, count(*) AS records FROM r GROUP BY topic, key),
t AS (SELECT topic, sum(records) AS topic_records FROM c GROUP BY topic)
SELECT * FROM (
  SELECT c.topic, row_number() OVER (PARTITION BY c.topic ORDER BY records DESC, key COLLATE "C")::INTEGER AS rank,
    key, records, records / topic_records AS share
  FROM c JOIN t USING (topic)) WHERE rank <= 10
"""


def escalate_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """One critical alert for every three or more batch jobs that fail in a row."""
    outcomes = status_rows(routed(spark, data_dir, [BATCH_TOPIC]))
    return alerts.escalate_failures(outcomes.where(F.col("event_type").isin("BATCH_COMPLETED", "BATCH_FAILED")))


ESCALATE_FAILURES_SQL = r"""
WITH o AS (
  SELECT "partition", "offset", event_time, event_type, json_extract_string(data, '$.job_id') AS job_id,
    count(*) FILTER (event_type = 'BATCH_COMPLETED') OVER (ORDER BY event_time, "partition", "offset") AS run
  FROM (""" + ROUTED_EVENTS_SQL + r""") WHERE route = 'batch_status' AND event_type IN ('BATCH_COMPLETED', 'BATCH_FAILED')
), f AS (
  SELECT *, row_number() OVER w AS n, count(*) OVER (PARTITION BY run) AS failures,
    lag(job_id, 2) OVER w AS job_1, lag(job_id) OVER w AS job_2
  FROM o WHERE event_type = 'BATCH_FAILED' WINDOW w AS (PARTITION BY run ORDER BY event_time, "partition", "offset")
)
SELECT "partition", "offset", event_time AS raised_at, [job_1, job_2, job_id] AS job_ids, failures, 'CRITICAL' AS level,
  ['alerts', 'critical'] AS channels
FROM f WHERE n = 3
"""
