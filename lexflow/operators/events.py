"""Building events from acquired documents and from job status changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Revision type given to laws acquired by the daily job ("new").
NEW_REVISION = "신규"
MASTER_PREFIX = "MASTER_"


def master_number(doc_id: Column) -> Column:
    """``MASTER_`` followed by the id with every ``LAW-`` removed."""
    return F.concat(F.lit(MASTER_PREFIX), F.replace(doc_id, F.lit("LAW-"), F.lit("")))


def documents_to_laws(docs: DataFrame) -> DataFrame:
    """Acquired documents as law records; both dates are the UTC acquisition day."""
    run_date = F.to_date("acquired_at")
    return docs.select(
        "id", "acquired_at", F.col("id").alias("law_id"), master_number(F.col("id")).alias("law_master_no"),
        F.col("title").alias("law_name"), F.col("doc_type").alias("law_type"),
        F.col("source").alias("ministry_name"), run_date.alias("promulgation_date"),
        run_date.alias("enforcement_date"), F.lit(NEW_REVISION).alias("revision_type"))


def build_article_events(docs: DataFrame) -> DataFrame:
    """One ARTICLE_UPDATED event per document with a non-empty article array."""
    return docs.filter(F.size("articles") > 0).select(
        "id", "acquired_at", F.lit("ARTICLE_UPDATED").alias("event_type"), F.col("id").alias("law_id"),
        master_number(F.col("id")).alias("law_master_no"), F.size("articles").cast("int").alias("article_count"),
        F.coalesce(F.col("articles")[0]["article_no"], F.lit(0)).cast("int").alias("first_article_no"),
        "articles")


def law_event_data(law_id: Column, master_no: Column, name: Column, day: Column, law_type: Column,
                   ministry: Column) -> Column:
    """Payload of a LAW_UPDATED event: both dates are the run day, revision type "new"."""
    return F.struct(law_id.alias("law_id"), master_no.alias("law_master_no"), name.alias("law_name"),
                    day.alias("enforcement_date"), day.alias("promulgation_date"), law_type.alias("law_type"),
                    ministry.alias("ministry_name"), F.lit(NEW_REVISION).alias("revision_type"))


def content_event_data(law_id: Column, name: Column, content: Column, day: Column, law_type: Column,
                       article_count: Column) -> Column:
    """Payload of a CONTENT_UPDATED event; ``content_size`` is the text's length, null when 0."""
    size = F.char_length(content)
    return F.struct(law_id.alias("law_id"), name.alias("law_name"), content.alias("content"),
                    day.alias("enforcement_date"), law_type.alias("law_type"), article_count.alias("article_count"),
                    F.when(size > 0, size).cast("int").alias("content_size"))


def article_event_data(law_id: Column, master_no: Column, articles: Column) -> Column:
    """Payload of an ARTICLE_UPDATED event: the articles, their count and the first number (0 if none)."""
    return F.struct(law_id.alias("law_id"), master_no.alias("law_master_no"), articles.alias("articles"),
                    F.coalesce(F.size(articles), F.lit(0)).cast("int").alias("article_count"),
                    F.coalesce(articles[0]["article_no"], F.lit(0)).cast("int").alias("article_no"))


# Job statuses that produce a batch event, and the event each produces.
BATCH_EVENT_OF_STATUS = {"RUNNING": "BATCH_STARTED", "SUCCESS": "BATCH_COMPLETED", "FAILED": "BATCH_FAILED"}


def build_batch_events(updates: DataFrame) -> DataFrame:
    """Batch status events with the count rules: started 0/0; completed nulls to 0;
    failed turns a null or zero error count into 1."""
    et = F.lit(None).cast("string")
    for status, event in BATCH_EVENT_OF_STATUS.items():
        et = F.when(F.col("status") == status, event).otherwise(et)
    processed = F.when(F.col("event_type") == "BATCH_STARTED", F.lit(0)).otherwise(
        F.coalesce("processed_laws", F.lit(0)))
    errors = (F.when(F.col("event_type") == "BATCH_STARTED", F.lit(0))
              .when(F.col("event_type") == "BATCH_COMPLETED", F.coalesce("error_count", F.lit(0)))
              .otherwise(F.when(F.coalesce("error_count", F.lit(0)) == 0, F.lit(1)).otherwise(F.col("error_count"))))
    return (updates.withColumn("event_type", et).filter(F.col("event_type").isNotNull())
            .select("update_id", "job_id", "event_type", processed.cast("long").alias("processed_count"),
                    errors.cast("long").alias("error_count"), F.col("job_id").alias("key")))


def build_notification_events(updates: DataFrame) -> DataFrame:
    """An error alert for each failed job update and an info notice for each success."""
    failed = F.col("status") == "FAILED"
    return updates.filter(F.col("status").isin("SUCCESS", "FAILED")).select(
        "update_id", "job_id",
        F.when(failed, "error").otherwise("info").alias("severity"),
        F.array(F.lit("slack")).alias("channels"),
        F.when(failed, F.col("error_details"))
        .otherwise(F.concat(F.lit("Job "), F.col("job_id"), F.lit(" finished successfully"))).alias("message"),
        F.when(failed, F.concat(F.lit("Batch job failed: "), F.col("job_id")))
        .otherwise(F.concat(F.lit("Batch job completed: "), F.col("job_id"))).alias("title"),
        F.when(failed, "0").otherwise("1").alias("key"))
