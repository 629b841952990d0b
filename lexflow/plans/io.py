"""Round trips through the library's sinks: the event log and JSON lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import envelopes as env
from ..session import run_location
from ..sources import documents_json, event_log
from ..tables import load
from .events import ROUTED_EVENTS_SQL, decoded_log

ENVELOPE_FIELDS = ["event_id", "event_type", "event_time", "message_status", "retry_count", "max_retries",
                   "source", "version", "correlation_id", "causation_id"]


def write_event_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Re-encode the valid, deduplicated envelopes, write them to a new log partitioned
    by topic, and describe what was written (read back from the new log)."""
    events = env.encode_envelopes(env.first_per_event(decoded_log(spark, data_dir)))
    out = out_dir or run_location(spark, "event_log")
    records = events.select("topic", "partition", "offset", F.col("record_ts").alias("timestamp"),
                            F.coalesce("key", "event_id").alias("key"), F.col("value_text").alias("value"))
    event_log.write_event_log(records, out, mode="overwrite")
    back = env.decode_envelopes(event_log.read_written_log(spark, out))
    return back.select("topic", "event_id", "key", F.octet_length("value_text").cast("long").alias("value_bytes"))


def document_json_io(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the acquired documents as JSON lines, read them back with the declared schema,
    and flag whether every field came back equal."""
    docs = load(spark, data_dir, "source_documents")
    out = out_dir or run_location(spark, "documents_json")
    documents_json.write_documents_json(docs, out)
    back = documents_json.read_documents_json(spark, out)
    cols = [f.name for f in back.schema.fields]

    def fingerprint(df: DataFrame) -> Column:
        # SHA-256 of the whole row's JSON: the original side shuffles only hashes.
        return F.sha2(F.to_json(F.struct(*[df[c] for c in cols]), {"ignoreNullFields": "false"}), 256)

    orig = docs.select(fingerprint(docs).alias("fp")).groupBy("fp").agg(F.count("*").alias("n_orig"))
    got = back.withColumn("fp", fingerprint(back))
    return (got.join(orig, "fp", "left")
            .select("id", "title", "content", "tags", "acquired_at",
                    F.coalesce(F.col("n_orig").isNotNull(), F.lit(False)).alias("same")))


# Reference SQL: what the rewritten log holds (value sizes depend on the encoding and are left out).
WRITE_EVENT_LOG_SQL = r"""
SELECT topic, event_id, coalesce(key, event_id) AS key FROM (""" + ROUTED_EVENTS_SQL + r""")
"""

DOCUMENT_JSON_IO_SQL = r"""
SELECT id, title, content, tags, acquired_at, true AS same FROM source_documents
"""
