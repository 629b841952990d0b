"""The daily run: shape acquired documents into keyed events, append them to a log,
then ingest the log and publish the new snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import md5_mod
from ..functions.numbering import number_within
from ..operators import envelopes as env
from ..operators import events as ev_ops
from ..operators import keys, payloads
from ..schemas import ARTICLE_TOPIC, BATCH_TOPIC, CONTENT_TOPIC, LAW_TOPIC, TOPIC_PARTITIONS
from ..session import matching_paths, materialize, run_location
from ..sources import event_log
from ..streaming import ingest
from ..tables import load
from . import publish

PRODUCER = "statute-producer"
ENVELOPE_VERSION = "1.0"


def _uuid_like(text: Column) -> Column:
    """A deterministic 8-4-4-4-12 id from the MD5 of ``text``."""
    h = F.md5(text)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def _envelope(event_type: Column, event_id: Column, event_time: Column, correlation: Column, data: Column) -> Column:
    return env.envelope_value(event_type, event_id, event_time, F.lit(PRODUCER), correlation, data,
                              ENVELOPE_VERSION)


def produce_events(docs: DataFrame, run_id: str, limit: int = payloads.MESSAGE_LIMIT) -> DataFrame:
    """Law, content and article event records for the documents that fit the message limit.

    Columns: doc_id, acquired_at, topic, event_type, law_id, law_master_no, content_size,
    article_count, key, value (envelope JSON), partition.
    """
    fitted = payloads.fit_payloads(docs, limit).filter(F.col("kept"))
    day = F.date_format(F.to_date("acquired_at"), "yyyy-MM-dd")
    size = F.char_length("fit_content")
    base = fitted.select(
        F.col("id").alias("doc_id"), "acquired_at", F.col("id").alias("law_id"),
        ev_ops.master_number(F.col("id")).alias("law_master_no"), "title", "doc_type", "source",
        F.col("fit_content").alias("content"), F.col("fit_articles").alias("articles"), day.alias("day"),
        F.when(size > 0, size).cast("int").alias("content_size"),
        F.coalesce(F.size("fit_articles"), F.lit(0)).cast("int").alias("article_count"),
        F.coalesce(F.col("fit_articles")[0]["article_no"], F.lit(0)).cast("int").alias("first_no"))
    corr = F.lit(run_id)

    def eid(topic: str) -> Column:
        return _uuid_like(F.concat_ws("|", F.col("doc_id"), F.col("acquired_at").cast("string"), F.lit(topic)))

    law_data = ev_ops.law_event_data(F.col("law_id"), F.col("law_master_no"), F.col("title"), F.col("day"),
                                     F.col("doc_type"), F.col("source"))
    content_data = ev_ops.content_event_data(F.col("law_id"), F.col("title"), F.col("content"), F.col("day"),
                                             F.col("doc_type"), F.col("article_count"))
    article_data = ev_ops.article_event_data(F.col("law_id"), F.col("law_master_no"), F.col("articles"))
    common = ["doc_id", "acquired_at", "law_id", "law_master_no", "content_size", "article_count"]
    law = base.select(*common, F.lit(LAW_TOPIC).alias("topic"), F.lit("LAW_UPDATED").alias("event_type"),
                      keys.law_key(F.col("law_id"), F.lit(None).cast("string"), F.col("acquired_at"),
                                   eid(LAW_TOPIC)).alias("key"),
                      _envelope(F.lit("LAW_UPDATED"), eid(LAW_TOPIC), F.col("acquired_at"), corr, law_data)
                      .alias("value"))
    content = base.select(*common, F.lit(CONTENT_TOPIC).alias("topic"), F.lit("CONTENT_UPDATED").alias("event_type"),
                          keys.content_key(F.col("law_id"), F.col("content_size").cast("string"),
                                           eid(CONTENT_TOPIC)).alias("key"),
                          _envelope(F.lit("CONTENT_UPDATED"), eid(CONTENT_TOPIC), F.col("acquired_at"), corr,
                                    content_data).alias("value"))
    article = base.filter(F.col("article_count") > 0).select(
        *common, F.lit(ARTICLE_TOPIC).alias("topic"), F.lit("ARTICLE_UPDATED").alias("event_type"),
        keys.article_key(F.col("law_master_no"), F.lit(None).cast("string"), F.col("first_no").cast("string"),
                         eid(ARTICLE_TOPIC)).alias("key"),
        _envelope(F.lit("ARTICLE_UPDATED"), eid(ARTICLE_TOPIC), F.col("acquired_at"), corr, article_data)
        .alias("value"))
    out = law.unionByName(content).unionByName(article)
    n = F.lit(None).cast("int")
    for t, c in TOPIC_PARTITIONS.items():
        n = F.when(F.col("topic") == t, F.lit(c)).otherwise(n)
    # Partition by an MD5 bucket of the key, a stand-in for the broker's partitioner.
    return out.withColumn("partition", md5_mod(F.col("key"), n).cast("int"))


def _batch_record(spark: SparkSession, run_id: str, event_type: str, processed: Column, errors: Column,
                  at: Column, offset: int) -> DataFrame:
    job = F.lit(run_id)
    data = F.struct(job.alias("job_id"), F.lit("INCREMENTAL_SYNC").alias("job_type"),
                    processed.alias("processed_count"), errors.alias("error_count"))
    value = _envelope(F.lit(event_type), _uuid_like(F.concat_ws("|", job, F.lit(event_type))), at, job, data)
    return spark.range(1).select(F.lit(BATCH_TOPIC).alias("topic"), F.lit(0).alias("partition"),
                                 F.lit(offset).cast("long").alias("offset"), at.alias("timestamp"),
                                 job.alias("key"), value.alias("value"))


def daily_produce_events(spark: SparkSession, data_dir: str, run_date: str | None = None,
                         out_dir: str | None = None, earlier_logs: list[str] | None = None) -> DataFrame:
    """Shape acquired documents (all days, or ``run_date`` only), write their events to a
    new log with a batch start and outcome, and return the events as written.

    Offsets go on from the end of the event log and of ``earlier_logs``, which earlier runs have written."""
    docs = load(spark, data_dir, "source_documents")
    if run_date is not None:
        docs = docs.filter(F.to_date("acquired_at") == F.lit(run_date).cast("date"))
    root = out_dir or run_location(spark, "daily_produce")
    run_id = root.rstrip("/").rsplit("/", 1)[-1]
    log_path = f"{root}/event_log"
    bounds = docs.agg(F.min("acquired_at").alias("t0"), F.max("acquired_at").alias("t1")).first()
    t0 = F.lit(bounds["t0"]).cast("timestamp") if bounds["t0"] is not None else F.current_timestamp()
    t1 = F.lit(bounds["t1"]).cast("timestamp") if bounds["t1"] is not None else t0
    position = ["topic", "partition", "offset"]
    logs = load(spark, data_dir, "event_log").select(position)
    for path in earlier_logs or []:
        logs = logs.unionByName(event_log.read_written_log(spark, path).select(position))
    ends = materialize(logs.groupBy("topic", "partition").agg(F.max("offset").alias("end")))
    last = ends.filter((F.col("topic") == BATCH_TOPIC) & (F.col("partition") == 0)).agg(F.max("end")).first()[0]
    start = 0 if last is None else last + 1
    event_log.write_event_log(_batch_record(spark, run_id, "BATCH_STARTED", F.lit(0), F.lit(0), t0, start), log_path)

    # Offsets go on from the end of the existing log, without gaps, by acquisition time.
    events = materialize(number_within(produce_events(docs, run_id), ["topic", "partition"],
                                       ["acquired_at", "doc_id", "value"], "position"))
    records = events.join(F.broadcast(ends), ["topic", "partition"], "left").select(
        "topic", "partition", (F.coalesce("end", F.lit(-1)) + F.col("position")).alias("offset"),
        F.col("acquired_at").alias("timestamp"), "key", "value")
    event_log.write_event_log(records, log_path)
    fitted = payloads.fit_payloads(docs)
    payloads.payload_stats(fitted).withColumn("run_id", F.lit(run_id)) \
        .write.mode("append").parquet(f"{root}/payload_stats")

    written = event_log.read_written_log(spark, log_path).filter(F.col("topic") != BATCH_TOPIC)
    expected = events.count()
    sent = written.count()
    outcome = "BATCH_COMPLETED" if sent == expected else "BATCH_FAILED"
    event_log.write_event_log(_batch_record(spark, run_id, outcome, F.lit(sent), F.lit(expected - sent), t1, start + 1),
                              log_path)
    # The built events that the written log holds (matched by document, time and topic).
    back = env.with_payload(env.decode_envelopes(written)).select(
        F.col("p.law_id").alias("doc_id"), F.col("record_ts").alias("acquired_at"), "topic")
    return events.join(back, ["doc_id", "acquired_at", "topic"], "left_semi").select(
        "doc_id", "acquired_at", "topic", "event_type", "law_id", "law_master_no", "content_size",
        "article_count")


def daily_law_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      as_of: str = "2026-04-01 00:00:00") -> DataFrame:
    """Produce the day's events, ingest them with the existing log, and publish the snapshot."""
    root = out_dir or run_location(spark, "daily_refresh")
    run_id = publish.new_run_id()
    produced = f"{root}/{run_id}/produced"
    daily_produce_events(spark, data_dir, out_dir=produced, earlier_logs=matching_paths(spark, f"{root}/*/produced/event_log"))
    extra = event_log.stream_event_log(spark, f"{produced}/event_log").select(*event_log.LOG_COLUMNS)
    ingest_dir = f"{root}/{run_id}/ingest"
    folder, pattern = event_log.table_stream_location(spark, data_dir)
    ingest.run_ingest(spark, folder, ingest_dir, file_pattern=pattern, extra_stream=extra)
    active = publish.starting_tables(spark, root, data_dir)
    standby = publish.stage(ingest.fold_tables(spark, ingest_dir, *active), f"{root}/{run_id}/standby", spark)
    return publish.publish(spark, root, run_id, standby, publish._totals(active), as_of)


def _daily_sql() -> str:
    from .producer import FIT_PAYLOADS_SQL
    return r"""
WITH f AS (SELECT f.*, d.articles FROM (""" + FIT_PAYLOADS_SQL + r""") f
           JOIN source_documents d USING (id, acquired_at) WHERE f.kept),
b AS (SELECT id AS doc_id, acquired_at, id AS law_id, 'MASTER_' || replace(id, 'LAW-', '') AS law_master_no,
        CASE WHEN length(content) > 0 THEN length(content) END::INTEGER AS content_size,
        coalesce(len(articles), 0)::INTEGER AS article_count FROM f)
SELECT doc_id, acquired_at, 'legal-law-events' AS topic, 'LAW_UPDATED' AS event_type, law_id, law_master_no,
  content_size, article_count FROM b
UNION ALL SELECT doc_id, acquired_at, 'legal-content-events', 'CONTENT_UPDATED', law_id, law_master_no,
  content_size, article_count FROM b
UNION ALL SELECT doc_id, acquired_at, 'legal-article-events', 'ARTICLE_UPDATED', law_id, law_master_no,
  content_size, article_count FROM b WHERE article_count > 0
"""


DAILY_PRODUCE_EVENTS_SQL = _daily_sql()
