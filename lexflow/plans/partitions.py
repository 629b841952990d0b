"""Partition health, consumer lag and key-balance jobs over the event log and the laws."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import envelopes as env
from ..operators import keys
from ..operators import partitions as part
from ..schemas import CONSUMED_TOPICS
from ..tables import load
from .events import routed


def _log(spark, data_dir):
    return load(spark, data_dir, "event_log")


def _metrics(spark, data_dir):
    return part.partition_metrics(spark, _log(spark, data_dir).select("topic", "partition", "offset"))


def _skew(spark, data_dir):
    return part.partition_skew(_metrics(spark, data_dir))


def partition_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and estimated size per topic partition."""
    return _metrics(spark, data_dir)


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size balance across each topic's partitions."""
    return _skew(spark, data_dir)


def partition_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule codes of partition advice per topic."""
    return part.partition_advice(_skew(spark, data_dir))


def topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """One health verdict over the consumed topics."""
    return part.health_verdict(_skew(spark, data_dir), CONSUMED_TOPICS)


def partition_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested partition counts per topic."""
    return part.partition_sizing(spark, _skew(spark, data_dir))


def partition_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance, hot and cold partitions, advice and the overall verdict for the consumed topics."""
    skew = _skew(spark, data_dir).filter(F.col("topic").isin(CONSUMED_TOPICS))
    verdict = part.health_verdict(skew, CONSUMED_TOPICS).select("status")
    advice = part.partition_advice(skew)
    return (skew.join(advice, "topic").crossJoin(verdict)
            .select("topic", "total_messages", "mean_mib", "min_mib", "max_mib", "variance_mib", "hot", "cold",
                    "status", "advice"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag of each consumer group per topic partition."""
    commits = load(spark, data_dir, "committed_offsets")
    extra = spark.createDataFrame([("legal-dlq", 1)], "topic string, n int").unionByName(
        commits.groupBy("topic").agg((F.max("partition") + 1).cast("int").alias("n"))
        .filter(F.col("topic") != "legal-dlq"))
    return part.consumer_lag(commits, _metrics(spark, data_dir), extra)


def key_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How evenly the log's record keys spread over each topic's partitions by MD5."""
    log = _log(spark, data_dir).select("topic", "partition", "offset", "key")
    keyed = env.distinct_records(log).filter(F.col("key").isNotNull()).select("topic", "key")
    counts = part.partition_counts(spark, log).join(keyed.select("topic").distinct(), "topic", "left_semi")
    return part.bucket_balance(keyed, counts)


def _counts(spark, pairs):
    return spark.createDataFrame(pairs, "topic string, n int")


def compare_key_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance of plain law-id keys against the composite record keys, per topic, with a mean row."""
    ev = env.with_payload(routed(spark, data_dir, CONSUMED_TOPICS)
                          .filter(F.col("route").isin("law", "content", "article")))
    p = F.col("p")
    plain = ev.select("topic", F.when(F.col("route") == "article", p["law_master_no"])
                      .otherwise(p["law_id"]).alias("key"))
    law = ev.filter(F.col("route") == "law").select(
        "topic", keys.law_key(p["law_id"], p["ministry_code"], F.col("event_time"), F.col("event_id")).alias("key"))
    content = ev.filter(F.col("route") == "content").select(
        "topic", keys.content_key(p["law_id"], p["content_size"], F.col("event_id")).alias("key"))
    arts = ev.filter(F.col("route") == "article").select(
        "topic", "event_id", p["law_master_no"].alias("m"), p["ministry_code"].alias("c"),
        F.when(F.size(p["articles"]) > 0, F.transform(p["articles"], lambda a: a["article_no"]))
        .otherwise(F.array(p["article_no"])).alias("nos"))
    article = arts.select("topic", "event_id", "m", "c", F.explode("nos").alias("n")).select(
        "topic", keys.article_key(F.col("m"), F.col("c"), F.col("n"), F.col("event_id")).alias("key"))
    composite = law.unionByName(content).unionByName(article)
    old = part.bucket_balance(plain.filter(F.col("key").isNotNull()),
                              _counts(spark, [("legal-law-events", 6), ("legal-content-events", 4),
                                              ("legal-article-events", 8)]))
    new = part.bucket_balance(composite.filter(F.col("key").isNotNull()),
                              _counts(spark, [("legal-law-events", 3), ("legal-content-events", 6),
                                              ("legal-article-events", 12)]))
    return part.with_mean_row(part.compare_balance(old, new))


def key_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance of plain against composite keys for a workload of one law, content and
    article event per row of the law table."""
    laws = load(spark, data_dir, "laws").select("law_id", "ministry_code")
    master = F.concat(F.lit("MASTER_"), F.col("law_id"))
    code = F.col("ministry_code").try_cast("long").cast("string")
    hour0 = F.lit(0).cast("timestamp")
    plain = (laws.select(F.lit("law").alias("topic"), F.col("law_id").alias("key"))
             .unionByName(laws.select(F.lit("content").alias("topic"), F.col("law_id").alias("key")))
             .unionByName(laws.select(F.lit("article").alias("topic"), master.alias("key"))))
    composite = (laws.select(F.lit("law").alias("topic"),
                             keys.law_key(F.col("law_id"), code, hour0, F.col("law_id")).alias("key"))
                 .unionByName(laws.select(F.lit("content").alias("topic"),
                                          keys.content_key(F.col("law_id"), F.lit(None).cast("string"),
                                                           F.col("law_id")).alias("key")))
                 .unionByName(laws.select(F.lit("article").alias("topic"),
                                          keys.article_key(master, code, F.lit("1"), F.col("law_id")).alias("key"))))
    old = part.bucket_balance(plain, _counts(spark, [("law", 6), ("content", 4), ("article", 8)]))
    new = part.bucket_balance(composite, _counts(spark, [("law", 3), ("content", 6), ("article", 12)]))
    return part.compare_balance(old, new)


_LISTED = r"""
WITH counts AS (
  SELECT * FROM (VALUES ('legal-law-events', 3), ('legal-content-events', 6), ('legal-article-events', 12),
    ('legal-batch-status', 1), ('legal-notifications', 3)) v(topic, n)
  UNION ALL SELECT topic, max("partition") + 1 FROM event_log
  WHERE topic NOT IN ('legal-law-events','legal-content-events','legal-article-events','legal-batch-status',
                      'legal-notifications') GROUP BY topic
), parts AS (SELECT topic, unnest(range(n::BIGINT))::INTEGER AS "partition" FROM counts),
offs AS (SELECT topic, "partition", min("offset") AS start_offset, max("offset") + 1 AS end_offset
         FROM event_log GROUP BY topic, "partition")
"""

PARTITION_METRICS_SQL = _LISTED + r"""
SELECT p.topic, p."partition", o.start_offset, o.end_offset, coalesce(o.end_offset - o.start_offset, 0) AS messages,
  coalesce(o.end_offset - o.start_offset, 0) * 1024 AS size_bytes
FROM parts p LEFT JOIN offs o USING (topic, "partition")
"""

PARTITION_SKEW_SQL = r"""
WITH m AS (""" + PARTITION_METRICS_SQL + r"""), s AS (SELECT *, size_bytes / 1048576.0 AS size_mib FROM m),
a AS (SELECT topic, count(*)::INTEGER AS partitions, sum(messages) AS total_messages, avg(size_mib) AS mean_mib,
        min(size_mib) AS min_mib, max(size_mib) AS max_mib, var_pop(size_mib) AS variance_mib FROM s GROUP BY topic)
SELECT a.*,
  coalesce((SELECT list("partition" ORDER BY "partition") FROM s WHERE s.topic = a.topic AND size_mib > 1.5 * a.mean_mib), []) AS hot,
  coalesce((SELECT list("partition" ORDER BY "partition") FROM s WHERE s.topic = a.topic AND size_mib > 0
            AND size_mib < 0.5 * a.mean_mib), []) AS cold
FROM a
"""

CONSUMER_LAG_SQL = r"""
WITH m AS (""" + PARTITION_METRICS_SQL + r"""),
extra AS (SELECT 'legal-dlq' AS topic, 0 AS "partition"
          UNION ALL SELECT DISTINCT c.topic, unnest(range((SELECT max("partition") + 1 FROM committed_offsets x
                 WHERE x.topic = c.topic)::BIGINT))::INTEGER
          FROM committed_offsets c WHERE c.topic <> 'legal-dlq' AND c.topic NOT IN (SELECT topic FROM m)),
parts AS (SELECT topic, "partition", coalesce(end_offset, 0) AS end_offset FROM m
          UNION ALL SELECT topic, "partition", 0 FROM extra WHERE topic NOT IN (SELECT topic FROM m)),
latest AS (SELECT group_id, topic, "partition", committed_offset FROM committed_offsets
           QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition"
                                      ORDER BY committed_at DESC, commit_id DESC) = 1),
g AS (SELECT DISTINCT group_id, topic FROM committed_offsets)
SELECT g.group_id, g.topic, p."partition", p.end_offset,
  CASE WHEN l.committed_offset >= 0 THEN l.committed_offset END AS committed_offset,
  CASE WHEN l.committed_offset >= 0 THEN greatest(0, p.end_offset - l.committed_offset) ELSE p.end_offset END AS lag
FROM g JOIN parts p USING (topic) LEFT JOIN latest l ON l.group_id = g.group_id AND l.topic = g.topic
  AND l."partition" = p."partition"
"""

PARTITION_ADVICE_SQL = r"""
WITH s AS (""" + PARTITION_SKEW_SQL + r"""),
r AS (SELECT topic, list_filter([
    CASE WHEN variance_mib > 1000 THEN 'high_variance' END,
    CASE WHEN len(hot) > 0 THEN 'hot_partitions' END,
    CASE WHEN len(cold) > 0.3 * partitions THEN 'many_cold' END,
    CASE WHEN topic = 'legal-law-events' AND partitions > 5 THEN 'law_too_many' END,
    CASE WHEN topic = 'legal-article-events' AND partitions < 10 THEN 'article_too_few' END],
  lambda x: x IS NOT NULL) AS a FROM s)
SELECT topic, CASE WHEN len(a) > 0 THEN a ELSE ['ok'] END AS advice FROM r
"""

_CONSUMED = "('legal-law-events','legal-content-events','legal-article-events')"

TOPIC_HEALTH_SQL = r"""
WITH s AS (SELECT * FROM (""" + PARTITION_SKEW_SQL + r""") WHERE topic IN """ + _CONSUMED + r"""),
h AS (SELECT coalesce(list_sort(list(topic) FILTER (WHERE len(hot) > 0)), []) AS hot_topics,
        coalesce(list_sort(list(topic) FILTER (WHERE variance_mib > 500)), []) AS high_variance_topics FROM s)
SELECT CASE WHEN len(hot_topics) > 0 THEN 'critical' WHEN len(high_variance_topics) > 0 THEN 'warning'
  ELSE 'good' END AS status, hot_topics, high_variance_topics FROM h
"""

PARTITION_SIZING_SQL = r"""
WITH s AS (""" + PARTITION_SKEW_SQL + r"""),
l AS (SELECT * FROM (VALUES ('legal-law-events', 10, 1, 5), ('legal-content-events', 50, 2, 10),
        ('legal-article-events', 200, 6, 20), ('legal-batch-status', 5, 1, 1), ('legal-notifications', 20, 1, 3))
      v(topic, rate, lo, hi)),
j AS (SELECT s.*, coalesce(l.rate, 50) AS rate, coalesce(l.lo, 1) AS lo, coalesce(l.hi, 12) AS hi
      FROM s LEFT JOIN l USING (topic))
SELECT topic, partitions AS current_partitions,
  least(greatest(greatest(1, floor(total_messages / 86400 / (0.7 * rate))), lo), hi)::INTEGER AS optimal_partitions,
  least(greatest(greatest(1, floor(total_messages / 86400 / (0.7 * rate))), lo), hi) <> partitions AS needs_migration,
  variance_mib > 1000 AS needs_rekey
FROM j
"""

PARTITION_HEALTH_REPORT_SQL = r"""
WITH s AS (SELECT * FROM (""" + PARTITION_SKEW_SQL + r""") WHERE topic IN """ + _CONSUMED + r"""),
a AS (""" + PARTITION_ADVICE_SQL + r"""), h AS (""" + TOPIC_HEALTH_SQL + r""")
SELECT s.topic, s.total_messages, s.mean_mib, s.min_mib, s.max_mib, s.variance_mib, s.hot, s.cold, h.status,
  a.advice
FROM s JOIN a USING (topic), h
"""


def _balance_sql(keyed: str, counts: str) -> str:
    """DuckDB: bucket balance of ``keyed`` (topic, key) over ``counts`` (topic, n) MD5 buckets."""
    from .keys import md5_mod_sql
    return r"""
WITH k AS (""" + keyed + r"""), n AS (""" + counts + r"""),
b AS (SELECT k.topic, """ + md5_mod_sql("k.key", "n.n") + r""" AS bucket FROM k JOIN n USING (topic)),
full_ AS (SELECT n.topic, x.bucket, coalesce(c.cnt, 0) AS cnt
          FROM n, LATERAL (SELECT unnest(range(n.n::BIGINT)) AS bucket) x
          LEFT JOIN (SELECT topic, bucket, count(*) AS cnt FROM b GROUP BY topic, bucket) c
            ON c.topic = n.topic AND c.bucket = x.bucket),
a AS (SELECT topic, sum(cnt) AS total, avg(cnt) AS mean, min(cnt) AS min, max(cnt) AS max,
        var_pop(cnt) AS variance FROM full_ GROUP BY topic)
SELECT topic, total, mean, min, max, variance,
  CASE WHEN total = 0 THEN 100.0 ELSE greatest(0.0, 100 - 100 * variance / (total * total / 4.0)) END AS score,
  CASE WHEN mean <> 0 THEN max / mean END AS max_over_mean
FROM a
"""


KEY_DISTRIBUTION_SQL = _balance_sql(
    r"""SELECT DISTINCT topic, "partition", "offset", try(decode(key)) AS key FROM event_log WHERE key IS NOT NULL""",
    r"""SELECT * FROM (VALUES ('legal-law-events', 3), ('legal-content-events', 6), ('legal-article-events', 12),
          ('legal-batch-status', 1), ('legal-notifications', 3)) v(topic, n)
        WHERE topic IN (SELECT topic FROM event_log WHERE key IS NOT NULL)
        UNION ALL SELECT topic, max("partition") + 1 FROM event_log
        WHERE topic NOT IN ('legal-law-events','legal-content-events','legal-article-events','legal-batch-status',
                            'legal-notifications') AND topic IN (SELECT topic FROM event_log WHERE key IS NOT NULL)
        GROUP BY topic""")


def _h_sql(expr: str) -> str:
    from .keys import md5_mod_sql
    return f"({md5_mod_sql(expr, '1000000')})::VARCHAR"


_CODE = "TRY_CAST(ministry_code AS BIGINT)"
_CODE_SET = f"({_CODE} IS NOT NULL AND {_CODE} <> 0)"
_PLAIN = r"""SELECT 'law' AS topic, law_id AS key FROM laws UNION ALL SELECT 'content', law_id FROM laws
  UNION ALL SELECT 'article', 'MASTER_' || law_id FROM laws"""
_COMPOSITE = (r"""SELECT 'law' AS topic, CASE WHEN """ + _CODE_SET + r""" THEN 'ministry_' || (((""" + _CODE
              + r""" % 3) + 3) % 3)::VARCHAR ELSE """ + _h_sql("law_id || '_0'") + r""" END AS key FROM laws
  UNION ALL SELECT 'content', law_id FROM laws
  UNION ALL SELECT 'article', CASE WHEN """ + _CODE_SET + r""" THEN """
              + _h_sql("'ministry_' || " + _CODE + "::VARCHAR || '_group_0'") + r""" ELSE """
              + _h_sql("'MASTER_' || law_id || '_group_0'") + r""" END FROM laws""")

KEY_BALANCE_REPORT_SQL = r"""
WITH o AS (""" + _balance_sql(_PLAIN, "SELECT * FROM (VALUES ('law', 6), ('content', 4), ('article', 8)) v(topic, n)") + r"""),
nw AS (""" + _balance_sql(_COMPOSITE, "SELECT * FROM (VALUES ('law', 3), ('content', 6), ('article', 12)) v(topic, n)") + r""")
SELECT o.topic, o.score AS old_score, nw.score AS new_score, nw.score - o.score AS score_change,
  CASE WHEN o.variance = 0 THEN 0.0 ELSE 100 * (o.variance - nw.variance) / o.variance END AS variance_reduction_pct
FROM o JOIN nw USING (topic)
"""


def _set_num_sql(e: str) -> str:
    return f"({e} IS NOT NULL AND {e} <> '' AND coalesce(TRY_CAST({e} AS DOUBLE) <> 0, true))"


def _compare_sql() -> str:
    from .events import ROUTED_EVENTS_SQL
    lid, mc = "json_extract_string(data, '$.law_id')", "json_extract_string(data, '$.ministry_code')"
    cs, m = "json_extract_string(data, '$.content_size')", "json_extract_string(data, '$.law_master_no')"
    code = f"TRY_CAST({mc} AS BIGINT)::VARCHAR"
    law_key = (f"CASE WHEN coalesce({lid}, '') <> '' AND {_set_num_sql(mc)} "
               f"THEN 'ministry_' || (((TRY_CAST({mc} AS BIGINT) % 3) + 3) % 3)::VARCHAR "
               f"WHEN coalesce({lid}, '') <> '' THEN "
               + _h_sql(f"{lid} || '_' || floor(epoch(event_time) / 3600)::BIGINT::VARCHAR") + " ELSE event_id END")
    content_key = (f"CASE WHEN coalesce({lid}, '') <> '' AND {_set_num_sql(cs)} THEN "
                   + _h_sql(f"{lid} || '_' || CASE WHEN TRY_CAST({cs} AS BIGINT) > 50000 THEN 'large' "
                            f"WHEN TRY_CAST({cs} AS BIGINT) > 10000 THEN 'medium' ELSE 'small' END")
                   + f" WHEN coalesce({lid}, '') <> '' THEN {lid} ELSE event_id END")
    n = "TRY_CAST(n AS BIGINT)"
    g = f"floor({n} / 10)::BIGINT::VARCHAR"
    article_key = (f"CASE WHEN coalesce(m, '') = '' THEN event_id WHEN {n} IS NOT NULL THEN "
                   f"CASE WHEN {_set_num_sql('c')} THEN " + _h_sql(f"'ministry_' || TRY_CAST(c AS BIGINT)::VARCHAR "
                                                                    f"|| '_group_' || {g}")
                   + " ELSE " + _h_sql(f"m || '_group_' || {g}") + " END "
                   f"WHEN {_set_num_sql('c')} THEN " + _h_sql("'ministry_' || TRY_CAST(c AS BIGINT)::VARCHAR || '_' || m")
                   + " ELSE m END")
    return r"""
WITH r AS (SELECT * FROM (""" + ROUTED_EVENTS_SQL + r""") WHERE route IN ('law', 'content', 'article')),
art AS (
  SELECT topic, event_id, """ + m + r""" AS m, """ + mc + r""" AS c,
    CASE WHEN coalesce(json_array_length(json_extract(data, '$.articles')), 0) > 0
         THEN list_transform(CAST(json_extract(data, '$.articles') AS JSON[]),
                             lambda a: json_extract_string(a, '$.article_no'))
         ELSE [json_extract_string(data, '$.article_no')] END AS nos
  FROM r WHERE route = 'article'),
composite AS (
  SELECT topic, """ + law_key + r""" AS key FROM r WHERE route = 'law'
  UNION ALL SELECT topic, """ + content_key + r""" FROM r WHERE route = 'content'
  UNION ALL SELECT topic, """ + article_key + r""" FROM (SELECT topic, event_id, m, c, unnest(nos) AS n FROM art)),
plain AS (
  SELECT topic, CASE WHEN route = 'article' THEN """ + m + r""" ELSE """ + lid + r""" END AS key FROM r)
"""


_COMPARE = _compare_sql()

COMPARE_KEY_STRATEGIES_SQL = _COMPARE + r""",
o AS (""" + _balance_sql("SELECT topic, key FROM plain WHERE key IS NOT NULL",
                         "SELECT * FROM (VALUES ('legal-law-events', 6), ('legal-content-events', 4), "
                         "('legal-article-events', 8)) v(topic, n)") + r"""),
nw AS (""" + _balance_sql("SELECT topic, key FROM composite WHERE key IS NOT NULL",
                          "SELECT * FROM (VALUES ('legal-law-events', 3), ('legal-content-events', 6), "
                          "('legal-article-events', 12)) v(topic, n)") + r"""),
t AS (SELECT o.topic, o.score AS old_score, nw.score AS new_score, nw.score - o.score AS score_change,
        CASE WHEN o.variance = 0 THEN 0.0 ELSE 100 * (o.variance - nw.variance) / o.variance END
          AS variance_reduction_pct
      FROM o JOIN nw USING (topic))
SELECT * FROM t
UNION ALL SELECT 'mean', avg(old_score), avg(new_score), avg(score_change), avg(variance_reduction_pct) FROM t
"""
