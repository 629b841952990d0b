"""Jobs that write the event log anew: retention and topic migration. They never write to the log that they read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import log_upkeep as upkeep
from ..operators.envelopes import distinct_records
from ..session import materialize, run_location
from ..sources import event_log
from ..tables import load
from .jobs import REPORT_AS_OF
from .partitions import partition_sizing


def expire_event_log(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Write what the topics' retention rules keep to a new log, and count it per partition."""
    log, out = load(spark, data_dir, "event_log"), out_dir or run_location(spark, "retained_log")
    event_log.write_event_log(upkeep.retained_records(log, as_of), out, mode="errorifexists")
    kept = event_log.read_written_log(spark, out).groupBy("topic", "partition").agg(F.count("*").alias("kept"), F.min("offset").alias("first_kept_offset"))
    before = distinct_records(log.select("topic", "partition", "offset")).groupBy("topic", "partition").agg(F.count("*").alias("records"))
    return before.join(kept, ["topic", "partition"], "left").select(
        "topic", "partition", "records", F.coalesce("kept", F.lit(0)).alias("kept"), "first_kept_offset")


def migrate_topics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Copy each topic that needs another number of partitions to a new version of itself, and list where records went."""
    log, out = load(spark, data_dir, "event_log"), out_dir or run_location(spark, "migrated_log")
    sizes = materialize(partition_sizing(spark, data_dir).filter("needs_migration").select("topic", F.col("optimal_partitions").alias("n")))
    moved = materialize(upkeep.repartitioned_records(log, sizes))
    position = moved.select(F.col("topic").alias("new_topic"), F.col("old_partition").alias("partition"), F.col("old_offset").alias("offset"),
                            F.col("partition").alias("new_partition"), F.col("offset").alias("new_offset"))
    records = distinct_records(log).withColumn("new_topic", F.concat("topic", F.lit(upkeep.NEW_VERSION))) \
        .join(position, ["new_topic", "partition", "offset"])
    event_log.write_event_log(records.select(F.col("new_topic").alias("topic"), F.col("new_partition").alias("partition"),
                                             F.col("new_offset").alias("offset"), "timestamp", "key", "value"), out, mode="errorifexists")
    return moved


EXPIRE_EVENT_LOG_SQL = r"""
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts, key, value IS NULL AS gone FROM event_log),
k AS (SELECT *, topic = 'legal-batch-status' OR starts_with(topic, 'legal-cdc-') AS compact,
    row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS n,
    CASE WHEN topic IN ('legal-law-events', 'legal-content-events', 'legal-article-events', 'legal-metrics') THEN 7
      WHEN topic = 'legal-notifications' THEN 3 WHEN topic = 'legal-dlq' THEN 30 END AS days FROM r),
f AS (SELECT *, CASE WHEN compact THEN key IS NULL OR (n = 1 AND NOT gone)
    ELSE days IS NULL OR ts >= TIMESTAMPTZ '2026-04-01 00:00:00+00' - to_days(days) END AS keep FROM k)
SELECT topic, "partition", count(*) AS records, count(*) FILTER (WHERE keep) AS kept, min("offset") FILTER (WHERE keep) AS first_kept_offset
FROM f GROUP BY topic, "partition"
"""
