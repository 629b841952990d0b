"""Drain the event log as a stream and build tables from what it brought.

A micro-batch decodes its records and stores them once, in a folder named by the batch id, which a
replay after a failure writes anew. Which copy of an event is the first is only known when all have
arrived, so no record is dropped on the way. The law tables, dead letters, job status log and counters
apply the rules of the batch jobs to the stored records: files may arrive in any order, and a run may
stop and go on at any point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import changes as chg
from ..operators import envelopes as env
from ..operators import upserts as up
from ..plans.events import ingest_counts
from ..schemas import CONSUMED_TOPICS, EVENT_LOG
from ..session import materialize, path_exists
from ..sources.event_log import stream_event_log

#: Micro-batches of one run whose counters are kept.
MAX_BATCHES = 1_000_000


def _with_rejected(decoded: DataFrame) -> DataFrame:
    """Mark the records that cannot be applied; only these keep their raw value."""
    reason = env.dead_letter_reason(F.col("topic"), F.col("error"), F.col("event_type"), F.col("data"))
    return decoded.withColumn("rejected", reason.isNotNull()) \
        .withColumn("value_text", F.when(F.col("rejected"), F.col("value_text")))


def run_ingest(spark: SparkSession, log_folder: str, out_dir: str, file_pattern: str | None = None,
               max_files_per_trigger: int | None = None, extra_stream: DataFrame | None = None) -> dict[str, int]:
    """Drain the available log into ``out_dir`` (trigger availableNow) and stop.

    Returns the counters of this run: records read (copies included), records that cannot be
    applied, and micro-batches.
    """
    stream = stream_event_log(spark, log_folder, file_pattern, max_files_per_trigger=max_files_per_trigger)
    if extra_stream is not None:
        stream = stream.unionByName(extra_stream)
    decoded = _with_rejected(env.decode_envelopes(stream)).observe(
        "ingest_input", F.count(F.lit(1)).alias("records"), F.count_if("rejected").alias("not_applicable"))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("rejected") \
            .parquet(f"{out_dir}/records/batch_id={batch_id}", compression="zstd")

    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", MAX_BATCHES)  # the counters below need them all
    q = (decoded.writeStream.foreachBatch(store).option("checkpointLocation", f"{out_dir}/_checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    totals = {"records": 0, "not_applicable": 0, "batches": 0}
    for progress in q.recentProgress:
        m = (progress.observedMetrics or {}).get("ingest_input")
        if m is not None:
            totals["records"] += m["records"]
            totals["not_applicable"] += m["not_applicable"]
            totals["batches"] += 1
    return totals


def stored_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every decoded record that runs into ``out_dir`` have read, with its ``batch_id``; damaged files are an error."""
    empty = _with_rejected(env.decode_envelopes(spark.createDataFrame([], EVENT_LOG))).withColumn("batch_id", F.lit(0).cast("long"))
    path = f"{out_dir}/records"
    return spark.read.schema(empty.schema).parquet(path).select(empty.columns) if path_exists(spark, path) else empty


def ingested_events(spark: SparkSession, out_dir: str, payload_topics: list[str] | None = None) -> DataFrame:
    """The first valid record of each event id among the stored records, with its branch."""
    return env.route_events(env.first_per_event(stored_records(spark, out_dir).drop("rejected", "batch_id"),
                                                payload_topics=payload_topics))


def dead_letters(spark: SparkSession, out_dir: str, consumer_group: str = "legal-ingest") -> DataFrame:
    """The stored records that cannot be applied, once per log position."""
    return env.dead_letters(stored_records(spark, out_dir).where("rejected"), consumer_group)


def job_status_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """The batch-status events among the stored records, one row each."""
    return status_rows(ingested_events(spark, out_dir))


def status_rows(events: DataFrame) -> DataFrame:
    """The batch-status events among routed events; counts that are no integers are null."""
    events = events.where(F.col("route") == "batch_status")
    return env.with_payload(events).select(
        "partition", "offset", "event_id", "event_type", "event_time", F.col("p.job_id").alias("job_id"),
        F.col("p.job_type").alias("job_type"), F.col("p.processed_count").try_cast("long").alias("processed_count"),
        F.col("p.error_count").try_cast("long").alias("error_count"))


def ingest_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row of counters over all stored records."""
    return ingest_counts(ingested_events(spark, out_dir, CONSUMED_TOPICS), dead_letters(spark, out_dir))


def fold_tables(spark: SparkSession, out_dir: str, current_laws: DataFrame,
                current_content: DataFrame | None = None,
                current_articles: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three tables after applying every stored event; events are deduplicated once for all three."""
    content = current_content if current_content is not None else up.empty_content(spark)
    articles = current_articles if current_articles is not None else up.empty_articles(spark)
    events = materialize(ingested_events(spark, out_dir, CONSUMED_TOPICS).where(F.col("topic").isin(CONSUMED_TOPICS)))
    return (up.upsert_laws(current_laws, chg.law_changes(events)),
            up.upsert_contents(content, chg.content_changes(events)),
            up.upsert_articles(articles, chg.article_changes(events)))


def write_tables(tables: tuple[DataFrame, DataFrame, DataFrame], folder: str) -> dict[str, str]:
    """Write law_list, law_content and law_articles under ``folder``, where none may be yet; returns their paths."""
    names = ["law_list", "law_content", "law_articles"]
    out = {}
    for name, df in zip(names, tables):
        path = f"{folder}/{name}"
        df.write.mode("errorifexists").parquet(path)
        out[name] = path
    return out
