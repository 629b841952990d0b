"""Upkeep of the event log: retention, and moving topics to another number of partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbering import number_within
from ..schemas import ARTICLE_TOPIC, BATCH_TOPIC, CONTENT_TOPIC, LAW_TOPIC, NOTIFICATION_TOPIC
from .envelopes import distinct_records

#: Days that a topic keeps its records; topics not named here keep them for good.
RETENTION_DAYS = {LAW_TOPIC: 7, CONTENT_TOPIC: 7, ARTICLE_TOPIC: 7, "legal-metrics": 7, NOTIFICATION_TOPIC: 3, "legal-dlq": 30}
#: Topics that keep the last record of each key instead: the job status topic and change captures.
COMPACTED_TOPIC, COMPACTED_PREFIX = BATCH_TOPIC, "legal-cdc-"
#: What the name of a topic gets when it moves.
NEW_VERSION = "-v2"


def _compacted(topic: Column) -> Column:
    return (topic == COMPACTED_TOPIC) | topic.startswith(COMPACTED_PREFIX)


def retained_records(log: DataFrame, as_of: str) -> DataFrame:
    """The records that the topics' retention rules keep at ``as_of``, each log position once.

    In compacted topics the last record of a key stays, whatever its age, unless its value is null; records without
    a key stay too.
    """
    log, topic = distinct_records(log), F.col("topic")
    oldest = F.lit(None).cast("timestamp")
    for name, days in RETENTION_DAYS.items():
        oldest = F.when(topic == name, F.lit(as_of).cast("timestamp") - F.make_dt_interval(F.lit(days))).otherwise(oldest)
    keyed = _compacted(topic) & F.col("key").isNotNull()
    aged = log.filter(~keyed & (oldest.isNull() | (F.col("timestamp") >= oldest)))
    last = (log.filter(keyed).groupBy("topic", "partition", "key")
            .agg(F.max_by(F.struct("offset", "timestamp", "value"), "offset").alias("r"))
            .select("topic", "partition", "r.offset", "r.timestamp", "key", "r.value").filter(F.col("value").isNotNull()))
    return aged.unionByName(last)


def repartitioned_records(log: DataFrame, partitions: DataFrame) -> DataFrame:
    """Where each record of the topics in ``partitions`` (``topic``, ``n``) goes in a topic of ``n`` partitions.

    Columns: the new ``topic``, ``old_partition``, ``old_offset``, ``value_bytes``, ``partition`` and ``offset``. Equal
    keys share a partition and stay in order of time and old position; records without a key are spread. Neither keys
    nor values are moved for it.
    """
    place = F.when(F.col("key").isNull(), F.xxhash64("partition", "offset")).otherwise(F.xxhash64("key"))
    narrow = log.select("topic", "partition", "offset", "timestamp", place.alias("h"), F.octet_length("value").cast("long").alias("value_bytes"))
    moved = distinct_records(narrow).join(F.broadcast(partitions), "topic").select(
        F.concat("topic", F.lit(NEW_VERSION)).alias("topic"), F.col("partition").alias("old_partition"), F.col("offset").alias("old_offset"),
        "timestamp", "value_bytes", F.pmod("h", "n").cast("int").alias("partition"))
    numbered = number_within(moved, ["topic", "partition"], ["timestamp", "old_partition", "old_offset"], "place")
    return numbered.select("topic", "old_partition", "old_offset", "value_bytes", "partition", (F.col("place") - 1).alias("offset"))
