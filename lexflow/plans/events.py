"""Jobs over the event log: decode, deduplicate, route, dead letters and counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import envelopes as env
from ..schemas import ARTICLE_TOPIC, CONTENT_TOPIC, LAW_TOPIC, TOPIC_ROUTES
from ..tables import load

LOG_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def decoded_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the event log with its envelope decoded (copies not yet removed)."""
    return env.decode_envelopes(load(spark, data_dir, "event_log").select(*LOG_COLUMNS))


def deduplicated(spark: SparkSession, data_dir: str, payload_topics: list[str] | None = None) -> DataFrame:
    """The first valid record of each event id (payloads kept for ``payload_topics``, default all)."""
    return env.first_per_event(decoded_log(spark, data_dir), payload_topics=payload_topics)


def routed(spark: SparkSession, data_dir: str, payload_topics: list[str] | None = None) -> DataFrame:
    """Deduplicated events with their branch."""
    return env.route_events(deduplicated(spark, data_dir, payload_topics))


def decode_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One decoded row per log position, with defaults and an error code."""
    return env.distinct_records(decoded_log(spark, data_dir).select(
        "topic", "partition", "offset", "key", "event_id", "event_type", "event_time",
        "message_status", "retry_count", "max_retries", "error"))


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first valid record per event id, across all topics."""
    return deduplicated(spark, data_dir, []).select("event_id", "topic", "partition", "offset", "event_type")


def route_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each deduplicated event and the branch it goes to."""
    return routed(spark, data_dir, []).select("event_id", "topic", "event_type", "route")


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the consumed topics that cannot be applied, with their origin and reason."""
    return env.dead_letters(decoded_log(spark, data_dir))


def processed_events(events: DataFrame) -> DataFrame:
    """Routed events that are applied: the five branches, law-type payloads with a law id."""
    law_like = F.col("route").isin("law", "content", "article")
    return events.filter(F.col("route").isin(list(TOPIC_ROUTES.values()))
                         & (~law_like | ~env.blank(env.payload_law_id(F.col("data")))))


def ingest_counts(events: DataFrame, letters: DataFrame) -> DataFrame:
    """One row of ingestion counters from routed events and dead letters."""
    done = processed_events(events).select(
        "route", F.when(F.col("route") == "article",
                        F.coalesce(F.json_array_length(F.get_json_object("data", "$.articles")), F.lit(0)))
        .otherwise(0).alias("n_articles"))
    counts = done.agg(
        F.count("*").alias("processed"),
        F.count_if(F.col("route") == "law").alias("laws_stored"),
        F.count_if(F.col("route") == "content").alias("contents_stored"),
        F.coalesce(F.sum("n_articles"), F.lit(0)).cast("long").alias("articles_stored"))
    failed = letters.agg(F.count("*").alias("failed"))
    return counts.crossJoin(failed).select("processed", "failed", "laws_stored", "contents_stored",
                                           "articles_stored")


def ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters of one ingestion run over the whole log.

    The log is read once, and only what is counted passes the shuffles: no payload does.
    """
    topic, data, consumed = F.col("topic"), F.col("data"), F.col("topic").isin(list(TOPIC_ROUTES))
    failure = env.dead_letter_reason(topic, F.col("error"), F.col("event_type"), data)
    articles = F.when(topic == ARTICLE_TOPIC, F.coalesce(F.json_array_length(F.get_json_object(data, "$.articles")), F.lit(0))).otherwise(0)
    records = env.distinct_records(decoded_log(spark, data_dir).select(
        *env.RECORD_ORDER, "event_id", F.col("error").isNull().alias("valid"), (consumed & failure.isNotNull()).alias("failed"),
        (consumed & failure.isNull()).alias("applied"), articles.alias("articles")))
    # Of each event the first valid record is applied; every record that fails counts.
    events = records.groupBy("event_id").agg(
        F.min_by(F.struct("topic", "applied", "articles"), F.when(F.col("valid"), F.struct(*env.RECORD_ORDER))).alias("e"),
        F.count_if("failed").alias("failed"))
    applied = F.col("e.applied")
    return events.agg(
        F.count_if(applied).alias("processed"), F.coalesce(F.sum("failed"), F.lit(0)).alias("failed"),
        F.count_if(applied & (F.col("e.topic") == LAW_TOPIC)).alias("laws_stored"),
        F.count_if(applied & (F.col("e.topic") == CONTENT_TOPIC)).alias("contents_stored"),
        F.coalesce(F.sum(F.when(applied, F.col("e.articles"))), F.lit(0)).cast("long").alias("articles_stored"))


def advance_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry decisions for events whose envelope says FAILED."""
    return env.advance_retries(decoded_log(spark, data_dir))


# Reference SQL (DuckDB) for the decoded log: one row per log position.
DECODED_RECORDS_SQL = r"""
WITH raw AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" AS record_ts, key, value FROM event_log
), txt AS (
  SELECT topic, "partition", "offset", record_ts, try(decode(key)) AS key, try(decode(value)) AS v,
    value IS NULL AS no_value FROM raw
), j AS (
  SELECT *, CASE WHEN json_valid(v) AND json_type(v::JSON) = 'OBJECT' THEN v::JSON END AS e FROM txt
), f AS (
  SELECT *,
    json_exists(e, '$.event_type') AS has_type, json_extract_string(e, '$.event_type') AS et,
    json_exists(e, '$.message_status') AS has_status, json_extract_string(e, '$.message_status') AS ms,
    json_exists(e, '$.timestamp') AS has_ts,
    CASE WHEN regexp_full_match(json_extract_string(e, '$.timestamp'),
              '\d{4}-\d{2}-\d{2}([T ]\d{2}(:\d{2}(:\d{2}([.,]\d{1,9})?)?)?)?(Z|[+-]\d{2}(:?\d{2})?)?')
         THEN TRY_CAST(replace(json_extract_string(e, '$.timestamp'), ',', '.') AS TIMESTAMP) END AS ts
  FROM j
), d AS (
  SELECT *, CASE
    WHEN no_value THEN 'null_value'
    WHEN e IS NULL THEN 'bad_json'
    WHEN has_type AND (et IS NULL OR et NOT IN ('LAW_CREATED','LAW_UPDATED','LAW_DELETED','CONTENT_CREATED',
        'CONTENT_UPDATED','CONTENT_DELETED','ARTICLE_CREATED','ARTICLE_UPDATED','ARTICLE_DELETED',
        'BATCH_STARTED','BATCH_COMPLETED','BATCH_FAILED')) THEN 'unknown_event_type'
    WHEN has_status AND (ms IS NULL OR ms NOT IN ('PENDING','PROCESSING','COMPLETED','FAILED','RETRY'))
        THEN 'unknown_status'
    WHEN has_ts AND ts IS NULL THEN 'bad_timestamp'
  END AS error FROM f
)
SELECT topic, "partition", "offset", record_ts, key, v AS value_text, error,
  CASE WHEN error IS NULL THEN coalesce(json_extract_string(e, '$.event_id'),
       'rec:' || topic || ':' || "partition" || ':' || "offset") END AS event_id,
  CASE WHEN error IS NULL THEN CASE WHEN has_type THEN et ELSE 'LAW_UPDATED' END END AS event_type,
  CASE WHEN error IS NULL THEN CASE WHEN has_ts THEN ts ELSE record_ts::TIMESTAMP END END AS event_time,
  CASE WHEN error IS NULL THEN CASE WHEN has_status THEN ms ELSE 'PENDING' END END AS message_status,
  CASE WHEN error IS NULL THEN CASE WHEN json_exists(e, '$.retry_count')
       THEN TRY_CAST(json_extract_string(e, '$.retry_count') AS INTEGER) ELSE 0 END END AS retry_count,
  CASE WHEN error IS NULL THEN CASE WHEN json_exists(e, '$.max_retries')
       THEN TRY_CAST(json_extract_string(e, '$.max_retries') AS INTEGER) ELSE 3 END END AS max_retries,
  CASE WHEN error IS NULL THEN json_extract_string(e, '$.data') END AS data
FROM d
"""

# Reference SQL: first valid record per event id, with its branch.
ROUTED_EVENTS_SQL = r"""
WITH dl AS (""" + DECODED_RECORDS_SQL + r"""),
dd AS (
  SELECT * FROM dl WHERE error IS NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY record_ts, topic, "partition", "offset") = 1
)
SELECT *, CASE WHEN event_type LIKE '%\_DELETED' ESCAPE '\' THEN 'dead_letter'
  WHEN topic = 'legal-law-events' THEN 'law' WHEN topic = 'legal-content-events' THEN 'content'
  WHEN topic = 'legal-article-events' THEN 'article' WHEN topic = 'legal-batch-status' THEN 'batch_status'
  WHEN topic = 'legal-notifications' THEN 'notification' ELSE 'skipped' END AS route
FROM dd
"""

DECODE_EVENT_LOG_SQL = ("SELECT topic, \"partition\", \"offset\", key, event_id, event_type, event_time, "
                        "message_status, retry_count, max_retries, error FROM (" + DECODED_RECORDS_SQL + ")")

DEDUP_EVENTS_SQL = ("SELECT event_id, topic, \"partition\", \"offset\", event_type FROM ("
                    + ROUTED_EVENTS_SQL + ")")

ROUTE_EVENTS_SQL = "SELECT event_id, topic, event_type, route FROM (" + ROUTED_EVENTS_SQL + ")"

DEAD_LETTERS_SQL = r"""
SELECT topic AS original_topic, "partition" AS original_partition, "offset" AS original_offset,
  key AS original_key, value_text AS original_value,
  CASE WHEN error IS NOT NULL THEN error
       WHEN event_type LIKE '%\_DELETED' ESCAPE '\' THEN 'unsupported_delete'
       WHEN topic IN ('legal-law-events','legal-content-events','legal-article-events')
            AND coalesce(json_extract_string(data, '$.law_id'), '') = '' THEN 'missing_law_id' END AS error_code
FROM (""" + DECODED_RECORDS_SQL + r""")
WHERE topic IN ('legal-law-events','legal-content-events','legal-article-events','legal-batch-status',
                'legal-notifications') AND error_code IS NOT NULL
"""

INGEST_STATS_SQL = r"""
WITH r AS (""" + ROUTED_EVENTS_SQL + r"""),
p AS (
  SELECT * FROM r WHERE route IN ('law','content','article','batch_status','notification')
    AND (route NOT IN ('law','content','article') OR coalesce(json_extract_string(data, '$.law_id'), '') <> '')
)
SELECT (SELECT count(*) FROM p) AS processed,
  (SELECT count(*) FROM (""" + DEAD_LETTERS_SQL + r""")) AS failed,
  (SELECT count(*) FROM p WHERE route = 'law') AS laws_stored,
  (SELECT count(*) FROM p WHERE route = 'content') AS contents_stored,
  (SELECT coalesce(sum(coalesce(json_array_length(json_extract(data, '$.articles')), 0)), 0)
     FROM p WHERE route = 'article') AS articles_stored
"""

ADVANCE_RETRIES_SQL = r"""
WITH f AS (
  SELECT * FROM (""" + DECODED_RECORDS_SQL + r""") WHERE error IS NULL AND message_status = 'FAILED'
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY record_ts, topic, "partition", "offset") = 1
)
SELECT event_id, retry_count, max_retries, retry_count < max_retries AS retryable,
  CASE WHEN retry_count < max_retries THEN retry_count + 1 END AS next_retry_count,
  CASE WHEN retry_count < max_retries THEN CASE WHEN retry_count + 1 >= max_retries THEN 'FAILED' ELSE 'RETRY' END
  END AS next_status
FROM f
"""
