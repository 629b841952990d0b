"""Record keys of the events in the log, per topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import envelopes as env
from ..operators import keys
from ..schemas import ARTICLE_TOPIC, BATCH_TOPIC, CONTENT_TOPIC, LAW_TOPIC, NOTIFICATION_TOPIC
from .events import decoded_log


def topic_events(spark: SparkSession, data_dir: str, topics: list[str]) -> DataFrame:
    """Records of ``topics`` that decode, first per event id, with the payload parsed."""
    decoded = decoded_log(spark, data_dir).filter(F.col("topic").isin(topics))
    return env.with_payload(env.first_per_event(decoded))


def law_event_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record key of each law event."""
    ev = topic_events(spark, data_dir, [LAW_TOPIC])
    return ev.select("event_id", F.col("p.law_id").alias("law_id"),
                     keys.law_key(F.col("p.law_id"), F.col("p.ministry_code"), F.col("event_time"),
                                  F.col("event_id")).alias("key"))


def content_event_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record key of each content event."""
    ev = topic_events(spark, data_dir, [CONTENT_TOPIC])
    return ev.select("event_id", F.col("p.law_id").alias("law_id"),
                     F.col("p.content_size").try_cast("int").alias("content_size"),
                     keys.content_key(F.col("p.law_id"), F.col("p.content_size"), F.col("event_id")).alias("key"))


def article_event_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record key of each article event."""
    ev = topic_events(spark, data_dir, [ARTICLE_TOPIC])
    return ev.select("event_id", F.col("p.law_master_no").alias("law_master_no"),
                     keys.article_key(F.col("p.law_master_no"), F.col("p.ministry_code"), F.col("p.article_no"),
                                      F.col("event_id")).alias("key"))


def control_event_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record key of each batch-status and notification event."""
    ev = topic_events(spark, data_dir, [BATCH_TOPIC, NOTIFICATION_TOPIC])
    key = F.when(F.col("topic") == BATCH_TOPIC, keys.batch_key(F.col("p.job_id"), F.col("event_id"))) \
        .otherwise(keys.notification_key(F.col("p.severity")))
    return ev.select("event_id", "topic", key.alias("key"))


def md5_mod_sql(expr: str, modulus: str) -> str:
    """DuckDB fragment: MD5 of ``expr`` as an unsigned 128-bit number modulo ``modulus``."""
    acc = "0::BIGINT"
    for i in range(4):
        chunk = f"('0x' || substr(md5({expr}), {i * 8 + 1}, 8))::BIGINT"
        acc = f"(({acc}) * 4294967296 + {chunk}) % ({modulus})"
    return acc


def _h(expr: str) -> str:
    return f"({md5_mod_sql(expr, '1000000')})::VARCHAR"


def _topic_sql(topics: str) -> str:
    from .events import DECODED_RECORDS_SQL
    return (r"""SELECT * FROM (""" + DECODED_RECORDS_SQL + r""") WHERE error IS NULL AND topic IN (""" + topics + r""")
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY record_ts, topic, "partition", "offset") = 1""")


def _set_num(e: str) -> str:
    return f"({e} IS NOT NULL AND {e} <> '' AND coalesce(TRY_CAST({e} AS DOUBLE) <> 0, true))"


_LID = "json_extract_string(data, '$.law_id')"
_MC = "json_extract_string(data, '$.ministry_code')"

LAW_EVENT_KEYS_SQL = r"""
SELECT event_id, """ + _LID + r""" AS law_id,
  CASE WHEN coalesce(""" + _LID + r""", '') <> '' AND """ + _set_num(_MC) + r"""
         THEN 'ministry_' || (((TRY_CAST(""" + _MC + r""" AS BIGINT) % 3) + 3) % 3)::VARCHAR
       WHEN coalesce(""" + _LID + r""", '') <> ''
         THEN """ + _h(_LID + " || '_' || floor(epoch(event_time) / 3600)::BIGINT::VARCHAR") + r"""
       ELSE event_id END AS key
FROM (""" + _topic_sql("'legal-law-events'") + r""")
"""

_CS = "json_extract_string(data, '$.content_size')"
CONTENT_EVENT_KEYS_SQL = r"""
SELECT event_id, """ + _LID + r""" AS law_id, TRY_CAST(""" + _CS + r""" AS INTEGER) AS content_size,
  CASE WHEN coalesce(""" + _LID + r""", '') <> '' AND """ + _set_num(_CS) + r"""
         THEN """ + _h(_LID + " || '_' || CASE WHEN TRY_CAST(" + _CS + " AS BIGINT) > 50000 THEN 'large' "
                   "WHEN TRY_CAST(" + _CS + " AS BIGINT) > 10000 THEN 'medium' ELSE 'small' END") + r"""
       WHEN coalesce(""" + _LID + r""", '') <> '' THEN """ + _LID + r"""
       ELSE event_id END AS key
FROM (""" + _topic_sql("'legal-content-events'") + r""")
"""

_M = "json_extract_string(data, '$.law_master_no')"
_N = "TRY_CAST(json_extract_string(data, '$.article_no') AS BIGINT)"
_G = f"floor({_N} / 10)::BIGINT::VARCHAR"
_C = f"TRY_CAST({_MC} AS BIGINT)::VARCHAR"
ARTICLE_EVENT_KEYS_SQL = r"""
SELECT event_id, """ + _M + r""" AS law_master_no,
  CASE WHEN coalesce(""" + _M + r""", '') = '' THEN event_id
       WHEN """ + _N + r""" IS NOT NULL THEN CASE WHEN """ + _set_num(_MC) + r"""
            THEN """ + _h(f"'ministry_' || {_C} || '_group_' || {_G}") + r"""
            ELSE """ + _h(f"{_M} || '_group_' || {_G}") + r""" END
       WHEN """ + _set_num(_MC) + r""" THEN """ + _h(f"'ministry_' || {_C} || '_' || {_M}") + r"""
       ELSE """ + _M + r""" END AS key
FROM (""" + _topic_sql("'legal-article-events'") + r""")
"""

CONTROL_EVENT_KEYS_SQL = r"""
SELECT event_id, topic,
  CASE WHEN topic = 'legal-batch-status' THEN coalesce(nullif(json_extract_string(data, '$.job_id'), ''), event_id)
       WHEN json_extract_string(data, '$.severity') IN ('error', 'critical') THEN '0' ELSE '1' END AS key
FROM (""" + _topic_sql("'legal-batch-status', 'legal-notifications'") + r""")
"""
