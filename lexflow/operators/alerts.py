"""Alert rows for chat channels, from notification events and finished jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbering import number_rows

LEVELS = ["INFO", "WARNING", "ERROR", "CRITICAL"]
# Chat channels that receive each alert level.
CHANNELS_OF_LEVEL = {
    "INFO": ["general"],
    "WARNING": ["alerts"],
    "ERROR": ["alerts", "critical"],
    "CRITICAL": ["alerts", "critical"],
}
CHAT = "slack"
SHOWN_DETAIL_LINES = 5


def channels_of(level: Column) -> Column:
    out = F.array().cast("array<string>")
    for lv, chans in CHANNELS_OF_LEVEL.items():
        out = F.when(level == lv, F.array(*[F.lit(c) for c in sorted(chans)])).otherwise(out)
    return out


def level_of(severity: Column) -> Column:
    up = F.upper(severity)
    return F.when(up.isin(LEVELS), up).otherwise(F.lit("INFO"))


def route_alerts(notifications: DataFrame) -> DataFrame:
    """Notification events addressed to chat, one row per target channel.

    ``notifications`` has event_id and the payload struct ``p``.
    """
    chans = F.coalesce(F.col("p.channels"), F.array(F.lit(CHAT)))
    return (notifications.filter(F.array_contains(chans, CHAT))
            .select("event_id", level_of(F.col("p.severity")).alias("level"), "p.title", "p.message")
            .select("event_id", "level", F.explode(channels_of(F.col("level"))).alias("channel"), "title", "message"))


def render_alerts(jobs: DataFrame) -> DataFrame:
    """Level, channels and text for each finished job."""
    failed = F.col("status") == "FAILED"
    level = F.when(~failed, "INFO").when(F.col("job_type") == "VALIDATION", "WARNING").otherwise("ERROR")
    text = F.concat_ws(" ", F.concat(F.lit("Batch job "), F.col("job_id")),
                       F.concat(F.lit("status "), F.col("status")),
                       F.when(failed & F.col("error_details").isNotNull(),
                              F.concat(F.lit("error: "), F.col("error_details"))))
    lines = F.when(F.col("error_details").isNull(), F.array().cast("array<string>")).otherwise(
        F.slice(F.split(F.col("error_details"), r"\r\n|\r|\n"), 1, SHOWN_DETAIL_LINES))
    return (jobs.filter(F.col("status").isin("SUCCESS", "FAILED"))
            .withColumn("level", level)
            .select("job_id", "level", channels_of(F.col("level")).alias("channels"), text.alias("text"),
                    lines.alias("details_shown")))


def escalate_failures(outcomes: DataFrame, streak: int = 3) -> DataFrame:
    """A critical alert at the third of each unbroken run of at least three (``streak``) failed jobs.

    ``outcomes`` has the BATCH_COMPLETED and BATCH_FAILED events of all jobs. A failure's number among all outcomes
    less its number among failures is the same throughout a run, so no task needs to see a run whole.
    """
    order = ["event_time", "partition", "offset"]
    failed = number_rows(outcomes, order, "n").where(F.col("event_type") == "BATCH_FAILED")
    failed = number_rows(failed, order, "f").withColumn("run", F.col("n") - F.col("f"))
    runs = failed.groupBy("run").agg(F.min("f").alias("first"), F.count("*").alias("failures")).where(F.col("failures") >= streak)
    early = failed.join(runs, "run").where(F.col("f") < F.col("first") + streak) \
        .groupBy("run", "failures").agg(F.sort_array(F.collect_list(F.struct("f", *order, "job_id"))).alias("e"))
    last = F.element_at("e", -1)
    return early.select(last["partition"].alias("partition"), last["offset"].alias("offset"), last["event_time"].alias("raised_at"),
                        F.col("e.job_id").alias("job_ids"), "failures", F.lit("CRITICAL").alias("level"),
                        channels_of(F.lit("CRITICAL")).alias("channels"))
