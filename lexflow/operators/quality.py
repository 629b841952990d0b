"""Data-quality checks of law payloads and freshness of the log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import is_iso_datetime

REQUIRED_FIELDS = ["law_id", "law_master_no", "law_name", "enforcement_date"]
MAX_NAME_LENGTH = 500
PASS_SCORE = 0.95
SHOWN_ISSUES = 10


def quality_issues(law_events: DataFrame) -> DataFrame:
    """One row per issue of each law payload, in a fixed order per event.

    ``law_events`` has event_id and the payload struct ``p``.
    """
    def blank(f):
        return F.col(f"p.{f}").isNull() | (F.col(f"p.{f}") == "")

    checks = [F.when(blank(f), F.struct(F.lit(f).alias("field"), F.lit("missing").alias("issue")))
              for f in REQUIRED_FIELDS]
    checks.append(F.when(~blank("enforcement_date") & ~is_iso_datetime(F.col("p.enforcement_date")),
                         F.struct(F.lit("enforcement_date").alias("field"), F.lit("bad_date").alias("issue"))))
    checks.append(F.when(F.char_length("p.law_name") > MAX_NAME_LENGTH,
                         F.struct(F.lit("law_name").alias("field"), F.lit("name_too_long").alias("issue"))))
    return (law_events.select("event_id", F.posexplode(F.array_compact(F.array(*checks))).alias("position", "i"))
            .select("event_id", "i.field", "i.issue", F.col("position").cast("int")))


def quality_score(law_events: DataFrame, issues: DataFrame, threshold: float = PASS_SCORE) -> DataFrame:
    """Share of payloads without issues, pass flag, issue total and the first issues."""
    per_event = issues.groupBy("event_id").agg(F.count("*").alias("n"))
    totals = (law_events.select("event_id").join(per_event, "event_id", "left")
              .agg(F.count("*").alias("total"), F.count_if(F.col("n").isNull()).alias("valid"),
                   F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("issue_total")))
    first = (issues.orderBy("event_id", "position").limit(SHOWN_ISSUES)
             .agg(F.sort_array(F.collect_list(F.struct("event_id", "position", F.concat_ws(
                 ":", "event_id", "field", "issue").alias("t")))).alias("xs"))
             .select(F.transform("xs", lambda x: x["t"]).alias("first_issues")))
    score = F.when(F.col("total") > 0, F.col("valid") / F.col("total")).otherwise(F.lit(0.0))
    return totals.crossJoin(first).select(
        "total", "valid", score.alias("score"),
        F.when(F.col("total") > 0, score >= threshold).otherwise(F.lit(False)).alias("passed"),
        "issue_total", F.coalesce("first_issues", F.array().cast("array<string>")).alias("first_issues"))


def freshness(log: DataFrame, as_of: str, max_age_hours: float = 25.0) -> DataFrame:
    """Age of the newest record per topic, and whether it is within the limit."""
    age = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("last_update")) / 3.6e9
    return (log.groupBy("topic").agg(F.max("timestamp").alias("last_update"))
            .select("topic", "last_update", age.alias("age_hours"),
                    F.when(age <= max_age_hours, "fresh").otherwise("stale").alias("status")))
