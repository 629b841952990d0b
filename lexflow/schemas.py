"""Declared schemas of the event log, its envelopes and payloads, and the law tables.

Nothing is inferred: every JSON text is parsed against a schema declared here.
Payload numbers are declared as text and cast afterwards with ``try_cast``, so a
malformed field never nulls the whole record.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L = T.StringType(), T.IntegerType(), T.LongType()

EVENT_LOG = T.StructType([
    T.StructField("topic", S), T.StructField("partition", I), T.StructField("offset", L),
    T.StructField("timestamp", T.TimestampType()), T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# Event types an envelope may declare.
EVENT_TYPES = [
    "LAW_CREATED", "LAW_UPDATED", "LAW_DELETED",
    "CONTENT_CREATED", "CONTENT_UPDATED", "CONTENT_DELETED",
    "ARTICLE_CREATED", "ARTICLE_UPDATED", "ARTICLE_DELETED",
    "BATCH_STARTED", "BATCH_COMPLETED", "BATCH_FAILED",
]
# Delivery states an envelope may declare.
MESSAGE_STATUSES = ["PENDING", "PROCESSING", "COMPLETED", "FAILED", "RETRY"]

# Topics of the statute service and the branch each one feeds.
LAW_TOPIC = "legal-law-events"
CONTENT_TOPIC = "legal-content-events"
ARTICLE_TOPIC = "legal-article-events"
BATCH_TOPIC = "legal-batch-status"
NOTIFICATION_TOPIC = "legal-notifications"
TOPIC_ROUTES = {
    LAW_TOPIC: "law",
    CONTENT_TOPIC: "content",
    ARTICLE_TOPIC: "article",
    BATCH_TOPIC: "batch_status",
    NOTIFICATION_TOPIC: "notification",
}
CONSUMED_TOPICS = [LAW_TOPIC, CONTENT_TOPIC, ARTICLE_TOPIC]
# Partition counts of the declared topics.
TOPIC_PARTITIONS = {LAW_TOPIC: 3, CONTENT_TOPIC: 6, ARTICLE_TOPIC: 12, BATCH_TOPIC: 1, NOTIFICATION_TOPIC: 3}

ARTICLE_ELEMENT = T.StructType([
    T.StructField("article_no", S), T.StructField("article_title", S),
    T.StructField("article_content", S), T.StructField("law_id", S),
])

# The union of the five payload shapes (law, content, article, batch, notification).
PAYLOAD = T.StructType([
    T.StructField("law_id", S), T.StructField("law_master_no", S), T.StructField("law_name", S),
    T.StructField("enforcement_date", S), T.StructField("promulgation_date", S),
    T.StructField("law_type", S), T.StructField("ministry_name", S), T.StructField("revision_type", S),
    T.StructField("ministry_code", S), T.StructField("content", S), T.StructField("content_size", S),
    T.StructField("article_count", S), T.StructField("article_no", S),
    T.StructField("articles", T.ArrayType(ARTICLE_ELEMENT)),
    T.StructField("job_id", S), T.StructField("job_type", S),
    T.StructField("processed_count", S), T.StructField("error_count", S),
    T.StructField("title", S), T.StructField("message", S), T.StructField("severity", S),
    T.StructField("channels", T.ArrayType(S)),
])

SOURCE_ARTICLE = T.StructType([
    T.StructField("article_no", I), T.StructField("article_title", S),
    T.StructField("article_content", S), T.StructField("law_id", S),
])

SOURCE_DOCUMENT = T.StructType([
    T.StructField("id", S), T.StructField("title", S), T.StructField("content", S),
    T.StructField("doc_type", S), T.StructField("category", S), T.StructField("source", S),
    T.StructField("published_date", S), T.StructField("status", S),
    T.StructField("tags", T.ArrayType(S)), T.StructField("metadata", T.MapType(S, S)),
    T.StructField("articles", T.ArrayType(SOURCE_ARTICLE)),
    T.StructField("acquired_at", T.TimestampType()),
])

# Columns of the law list table, in stored order.
LAW_LIST_COLUMNS = [
    "law_id", "target", "keyword", "section", "total_cnt", "page", "law_serial_no",
    "current_history_code", "law_name_korean", "law_abbr_name", "promulgation_date",
    "promulgation_no", "revision_type", "ministry_name", "ministry_code", "law_type_name",
    "joint_ministry_type", "joint_promulgation_no", "enforcement_date", "self_other_law_yn",
    "law_detail_link", "created_at", "updated_at",
]

LAW_CONTENT = T.StructType([
    T.StructField("law_id", S), T.StructField("article_no", S), T.StructField("paragraph_no", S),
    T.StructField("item_no", S), T.StructField("law_name_korean", S), T.StructField("article_content", S),
    T.StructField("enforcement_date", T.DateType()), T.StructField("promulgation_date", T.DateType()),
    T.StructField("created_at", T.TimestampType()), T.StructField("updated_at", T.TimestampType()),
])

LAW_ARTICLES = T.StructType([
    T.StructField("law_key", S), T.StructField("article_no", S), T.StructField("paragraph_no", S),
    T.StructField("item_no", S), T.StructField("subitem_no", S), T.StructField("law_id", S),
    T.StructField("article_title", S), T.StructField("article_content", S),
    T.StructField("created_at", T.TimestampType()), T.StructField("updated_at", T.TimestampType()),
])
