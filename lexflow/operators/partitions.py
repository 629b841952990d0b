"""Partition balance, consumer lag and key-distribution analytics over a log table.

All of these start from one aggregate over the log (offsets or key buckets per
partition), which has partial aggregation and so stays cheap on a large log;
the rest is work on one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import md5_mod
from ..schemas import ARTICLE_TOPIC, LAW_TOPIC, TOPIC_PARTITIONS

ESTIMATED_MESSAGE_BYTES = 1024
MIB = 1_048_576
HOT_FACTOR = 1.5
COLD_FACTOR = 0.5
HIGH_VARIANCE_MIB = 1000.0
WARNING_VARIANCE_MIB = 500.0
# Consumer rate (messages per second) and allowed partition range per topic.
SIZING = {
    "legal-law-events": (10, 1, 5),
    "legal-content-events": (50, 2, 10),
    "legal-article-events": (200, 6, 20),
    "legal-batch-status": (5, 1, 1),
    "legal-notifications": (20, 1, 3),
}
DEFAULT_SIZING = (50, 1, 12)
TARGET_UTILISATION = 0.7
SECONDS_PER_DAY = 86_400


def partition_counts(spark: SparkSession, log: DataFrame, known: dict[str, int] | None = None) -> DataFrame:
    """(topic, n): declared counts, and 0..highest seen partition for any other topic of ``log``."""
    known = dict(TOPIC_PARTITIONS if known is None else known)
    declared = spark.createDataFrame(list(known.items()), "topic string, n int")
    seen = log.groupBy("topic").agg((F.max("partition") + 1).cast("int").alias("n"))
    return declared.unionByName(seen.join(declared.select("topic"), "topic", "left_anti"))


def partition_list(counts: DataFrame) -> DataFrame:
    return counts.select("topic", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("partition"))


def partition_metrics(spark: SparkSession, log: DataFrame) -> DataFrame:
    """Per listed partition: first and end offset, messages and estimated bytes."""
    offsets = log.groupBy("topic", "partition").agg(
        F.min("offset").alias("start_offset"), (F.max("offset") + 1).alias("end_offset"))
    parts = partition_list(partition_counts(spark, log))
    msgs = F.coalesce(F.col("end_offset") - F.col("start_offset"), F.lit(0))
    return (parts.join(offsets, ["topic", "partition"], "left")
            .select("topic", "partition", "start_offset", "end_offset", msgs.alias("messages"),
                    (msgs * ESTIMATED_MESSAGE_BYTES).alias("size_bytes")))


def partition_skew(metrics: DataFrame) -> DataFrame:
    """Per topic: size balance in MiB over all listed partitions, hot and cold partitions."""
    m = metrics.withColumn("size_mib", F.col("size_bytes") / F.lit(float(MIB)))
    agg = m.groupBy("topic").agg(
        F.count("*").cast("int").alias("partitions"), F.sum("messages").alias("total_messages"),
        F.avg("size_mib").alias("mean_mib"), F.min("size_mib").alias("min_mib"), F.max("size_mib").alias("max_mib"),
        F.var_pop("size_mib").alias("variance_mib"),
        F.collect_list(F.struct("partition", "size_mib")).alias("parts"))

    def pick(cond) -> Column:
        return F.array_sort(F.transform(F.filter("parts", cond), lambda p: p["partition"]))

    return agg.select(
        "topic", "partitions", "total_messages", "mean_mib", "min_mib", "max_mib", "variance_mib",
        pick(lambda p: p["size_mib"] > HOT_FACTOR * F.col("mean_mib")).alias("hot"),
        pick(lambda p: (p["size_mib"] > 0) & (p["size_mib"] < COLD_FACTOR * F.col("mean_mib"))).alias("cold"))


def partition_advice(skew: DataFrame) -> DataFrame:
    """Rule codes per topic, in a fixed order; ['ok'] when none fires."""
    rules = F.array_compact(F.array(
        F.when(F.col("variance_mib") > HIGH_VARIANCE_MIB, F.lit("high_variance")),
        F.when(F.size("hot") > 0, F.lit("hot_partitions")),
        F.when(F.size("cold") > 0.3 * F.col("partitions"), F.lit("many_cold")),
        F.when((F.col("topic") == LAW_TOPIC) & (F.col("partitions") > 5), F.lit("law_too_many")),
        F.when((F.col("topic") == ARTICLE_TOPIC) & (F.col("partitions") < 10), F.lit("article_too_few"))))
    return skew.select("topic", F.when(F.size(rules) > 0, rules).otherwise(F.array(F.lit("ok"))).alias("advice"))


def health_verdict(skew: DataFrame, topics: list[str]) -> DataFrame:
    """One row: critical with any hot partition, warning with high variance, else good."""
    s = skew.filter(F.col("topic").isin(topics))
    agg = s.agg(
        F.array_sort(F.collect_list(F.when(F.size("hot") > 0, F.col("topic")))).alias("hot_topics"),
        F.array_sort(F.collect_list(F.when(F.col("variance_mib") > WARNING_VARIANCE_MIB, F.col("topic"))))
        .alias("high_variance_topics"))
    status = (F.when(F.size("hot_topics") > 0, "critical").when(F.size("high_variance_topics") > 0, "warning")
              .otherwise("good"))
    return agg.select(status.alias("status"), "hot_topics", "high_variance_topics")


def partition_sizing(spark: SparkSession, skew: DataFrame) -> DataFrame:
    """Suggested partition count from volume and consumer rate, with migration and re-key flags."""
    limits = spark.createDataFrame([(t, r, lo, hi) for t, (r, lo, hi) in SIZING.items()],
                                   "topic string, rate int, lo int, hi int")
    rate, lo, hi = DEFAULT_SIZING
    s = skew.join(F.broadcast(limits), "topic", "left")
    raw = F.greatest(F.lit(1), F.floor(F.col("total_messages") / SECONDS_PER_DAY
                                       / (TARGET_UTILISATION * F.coalesce("rate", F.lit(rate)))))
    optimal = F.least(F.greatest(raw, F.coalesce("lo", F.lit(lo))), F.coalesce("hi", F.lit(hi))).cast("int")
    return s.select("topic", F.col("partitions").alias("current_partitions"), optimal.alias("optimal_partitions"),
                    (optimal != F.col("partitions")).alias("needs_migration"),
                    (F.col("variance_mib") > HIGH_VARIANCE_MIB).alias("needs_rekey"))


def consumer_lag(commits: DataFrame, metrics: DataFrame, extra_counts: DataFrame) -> DataFrame:
    """Lag per group, topic and partition: end offset minus the latest commit."""
    latest = (commits.groupBy("group_id", "topic", "partition")
              .agg(F.max_by("committed_offset", F.struct("committed_at", "commit_id")).alias("committed")))
    listed = metrics.select("topic", "partition", F.coalesce("end_offset", F.lit(0)).alias("end_offset"))
    extra = partition_list(extra_counts.join(listed.select("topic").distinct(), "topic", "left_anti")) \
        .withColumn("end_offset", F.lit(0).cast("long"))
    parts = listed.unionByName(extra)
    groups = commits.select("group_id", "topic").distinct()
    committed = F.when(F.col("committed") >= 0, F.col("committed"))
    lag = F.when(committed.isNull(), F.col("end_offset")).otherwise(
        F.greatest(F.lit(0).cast("long"), F.col("end_offset") - committed))
    return (groups.join(parts, "topic").join(latest, ["group_id", "topic", "partition"], "left")
            .select("group_id", "topic", "partition", "end_offset", committed.alias("committed_offset"),
                    lag.alias("lag")))


def bucket_balance(keyed: DataFrame, counts: DataFrame) -> DataFrame:
    """Balance of ``(topic, key)`` rows over ``counts.n`` MD5 buckets per topic.

    Empty buckets count as 0. Score = max(0, 100 - 100 * var / (total^2 / 4)),
    100 when there are no keys.
    """
    b = (keyed.join(F.broadcast(counts), "topic")
         .select("topic", md5_mod(F.col("key"), F.col("n")).alias("bucket"))
         .groupBy("topic", "bucket").count())
    buckets = counts.select("topic", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n").cast("long") - 1)).alias("bucket"))
    full = buckets.join(b, ["topic", "bucket"], "left").withColumn("count", F.coalesce("count", F.lit(0)))
    agg = full.groupBy("topic").agg(
        F.sum("count").alias("total"), F.avg("count").alias("mean"), F.min("count").alias("min"),
        F.max("count").alias("max"), F.var_pop("count").alias("variance"))
    score = F.when(F.col("total") == 0, F.lit(100.0)).otherwise(F.greatest(
        F.lit(0.0), 100 - 100 * F.col("variance") / (F.col("total") * F.col("total") / 4.0)))
    return agg.select("topic", "total", "mean", "min", "max", "variance", score.alias("score"),
                      F.try_divide(F.col("max"), F.col("mean")).alias("max_over_mean"))


def compare_balance(old: DataFrame, new: DataFrame) -> DataFrame:
    """Old against new balance per topic: scores, change and % variance reduction."""
    o = old.select("topic", F.col("score").alias("old_score"), F.col("variance").alias("old_var"))
    n = new.select("topic", F.col("score").alias("new_score"), F.col("variance").alias("new_var"))
    red = F.when(F.col("old_var") == 0, F.lit(0.0)).otherwise(
        100 * (F.col("old_var") - F.col("new_var")) / F.col("old_var"))
    return o.join(n, "topic").select("topic", "old_score", "new_score",
                                     (F.col("new_score") - F.col("old_score")).alias("score_change"),
                                     red.alias("variance_reduction_pct"))


def with_mean_row(cmp: DataFrame) -> DataFrame:
    """The per-topic rows plus a 'mean' row averaging them, from one rollup (the comparison runs once)."""
    cols = ["old_score", "new_score", "score_change", "variance_reduction_pct"]
    rolled = cmp.rollup("topic").agg(*[F.avg(c).alias(c) for c in cols], F.grouping_id().alias("_g"))
    return rolled.select(F.when(F.col("_g") == 1, F.lit("mean")).otherwise(F.col("topic")).alias("topic"), *cols)
