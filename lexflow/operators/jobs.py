"""Batch-job state, validation, replay planning and delivery health."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbering import number_rows, number_within

JOB_TYPES = ["FULL_SYNC", "INCREMENTAL_SYNC", "VALIDATION"]
JOB_STATUSES = ["PENDING", "RUNNING", "SUCCESS", "FAILED"]
DEFAULT_JOB_TYPE = "INCREMENTAL_SYNC"
DEFAULT_JOB_STATUS = "PENDING"
# Error classes worth replaying.
RETRYABLE_ERRORS = ["ConnectionError", "TimeoutError", "APIError", "TemporaryFailure"]
MAX_ATTEMPTS = 3
BASE_DELAY_SECONDS = 300
MAX_DELAY_SECONDS = 1800
ERROR_RATE_LIMIT = 0.1


def normalize_control_rows(updates: DataFrame) -> DataFrame:
    """Defaults for job status rows and an error code for unknown values (rows are kept)."""
    jt = F.coalesce("job_type", F.lit(DEFAULT_JOB_TYPE))
    st = F.coalesce("status", F.lit(DEFAULT_JOB_STATUS))
    error = (F.when(F.coalesce(F.trim("job_id"), F.lit("")) == "", "empty_job_id")
             .when(~jt.isin(JOB_TYPES), "unknown_job_type")
             .when(~st.isin(JOB_STATUSES), "unknown_status"))
    return updates.select(
        "update_id", "job_id", jt.alias("job_type"), st.alias("status"),
        F.coalesce("processed_laws", F.lit(0)).alias("processed_laws"),
        F.coalesce("processed_articles", F.lit(0)).alias("processed_articles"),
        F.coalesce("error_count", F.lit(0)).alias("error_count"), error.alias("error"))


def fold_job_status(updates: DataFrame) -> DataFrame:
    """Current state of each job from its status log, as one aggregate per job.

    A job is created by its first PENDING row with a known type; every later
    row with a known status overwrites status, counters and error details, and
    ``end_time`` is that row's time for SUCCESS or FAILED, else null.
    """
    order = F.struct("updated_at", "update_id")
    creates = (F.col("status") == "PENDING") & F.col("job_type").isin(JOB_TYPES)
    state = F.struct("status", "processed_laws", "processed_articles", "error_count", "error_details",
                     "updated_at", "update_id")
    agg = updates.groupBy("job_id").agg(
        F.min_by(F.struct("job_type", "updated_at", "update_id", "last_sync_date"), F.when(creates, order))
        .alias("c"),
        F.max_by(state, F.when(F.col("status").isin(JOB_STATUSES), order)).alias("u"),
    ).filter(F.col("c").isNotNull())
    after = F.struct("u.updated_at", "u.update_id") > F.struct("c.updated_at", "c.update_id")
    finished = F.col("u.status").isin("SUCCESS", "FAILED")

    def upd(name):
        return F.when(after, F.coalesce(F.col(f"u.{name}"), F.lit(0))).otherwise(F.lit(0)).cast("long")

    return agg.select(
        "job_id", F.col("c.job_type").alias("job_type"),
        F.when(after, F.col("u.status")).otherwise(F.lit("PENDING")).alias("status"),
        F.col("c.updated_at").alias("start_time"),
        F.when(after & finished, F.col("u.updated_at")).alias("end_time"),
        F.col("c.last_sync_date").alias("last_sync_date"),
        upd("processed_laws").alias("processed_laws"), upd("processed_articles").alias("processed_articles"),
        upd("error_count").alias("error_count"),
        F.when(after, F.col("u.error_details")).alias("error_details"))


def job_details(jobs: DataFrame) -> DataFrame:
    duration = (F.unix_micros("end_time") - F.unix_micros("start_time")) / 1e6
    return jobs.select(
        "job_id", "job_type", "status", "start_time", "end_time", duration.alias("duration_seconds"),
        F.col("status").isin("SUCCESS", "FAILED").alias("is_completed"),
        (F.col("status") == "SUCCESS").alias("is_successful"))


def ranked_top(df: DataFrame, order: list, limit: int) -> DataFrame:
    """The first ``limit`` rows by ``order`` with a 1-based rank.

    A top-k (each partition keeps its best ``limit`` rows), so only a bounded
    set is numbered in one task.
    """
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def recent_jobs(jobs: DataFrame, limit: int = 20) -> DataFrame:
    return ranked_top(jobs, [F.col("start_time").desc_nulls_last(), F.col("job_id")], limit).select(
        "rank", "job_id", "job_type", "status", "start_time", "end_time")


def failed_jobs(jobs: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    since = F.to_timestamp(F.date_sub(F.to_date(F.lit(as_of).cast("timestamp")), days))
    failed = jobs.filter((F.col("status") == "FAILED") & (F.col("start_time") >= since))
    ranked = number_rows(failed, [F.col("start_time").desc(), F.col("job_id")], "rank")
    return ranked.select(F.col("rank").cast("int"), "job_id", "job_type", "start_time", "error_count",
                         "error_details")


def plan_replays(updates: DataFrame) -> DataFrame:
    """Replay decision and time for each failure, by attempt number and error class."""
    failed = number_within(updates.filter(F.col("status") == "FAILED"), ["job_id"], ["updated_at", "update_id"], "_n")
    error_class = F.when(F.col("error_details").isNotNull(),
                         F.trim(F.split(F.col("error_details"), ":", 2)[0]))
    replay = (F.col("attempt") < MAX_ATTEMPTS) & F.coalesce(F.col("error_class").isin(RETRYABLE_ERRORS),
                                                            F.lit(False))
    delay = F.least(F.lit(BASE_DELAY_SECONDS) * F.pow(F.lit(2), F.col("attempt")), F.lit(MAX_DELAY_SECONDS))
    return (failed.withColumn("attempt", (F.col("_n") - 1).cast("int"))
            .withColumn("error_class", error_class)
            .withColumn("replay", replay)
            .withColumn("delay_seconds", F.when(F.col("replay"), delay).cast("long"))
            .select("update_id", "job_id", "attempt", "error_class", "replay", "delay_seconds",
                    F.when(F.col("replay"), F.timestamp_add("SECOND", F.col("delay_seconds"), F.col("updated_at")))
                    .alias("replay_at")))


def batch_outcomes(deliveries: DataFrame) -> DataFrame:
    """Per producing job: attempted and delivered messages and the outcome event."""
    return (deliveries.groupBy("job_id")
            .agg(F.count("*").alias("expected"), F.count_if("delivered").alias("sent"))
            .select("job_id", "expected", "sent",
                    F.when(F.col("sent") == F.col("expected"), "BATCH_COMPLETED").otherwise("BATCH_FAILED")
                    .alias("event_type"), (F.col("expected") - F.col("sent")).alias("error_count")))


def delivery_health(deliveries: DataFrame, error_rate_limit: float = ERROR_RATE_LIMIT) -> DataFrame:
    """Sent, failed, bytes, send rate and a verdict per producer."""
    agg = deliveries.groupBy("producer_id").agg(
        F.count_if(F.col("delivered")).alias("sent"),
        F.count_if(~F.col("delivered")).alias("failed"),
        F.coalesce(F.sum(F.when(F.col("delivered"), F.col("size_bytes"))), F.lit(0)).cast("long").alias("bytes_sent"),
        ((F.unix_micros(F.max("sent_at")) - F.unix_micros(F.min("sent_at"))) / 1e6).alias("span"))
    rate = F.when(F.col("span") > 0, F.col("sent") / F.col("span"))
    err = F.try_divide(F.col("failed"), F.col("sent") + F.col("failed"))
    return agg.select(
        "producer_id", "sent", "failed", "bytes_sent", rate.alias("messages_per_second"), err.alias("error_rate"),
        F.when(err > error_rate_limit, "degraded").when(F.col("sent") == 0, "unhealthy").otherwise("healthy")
        .alias("status"))
