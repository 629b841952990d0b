"""The law list, content and article tables after replaying the event log, and reads over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numbering import number_rows
from ..operators import changes as chg
from ..operators import upserts as up
from ..schemas import ARTICLE_TOPIC, CONSUMED_TOPICS, CONTENT_TOPIC, LAW_TOPIC
from ..session import materialize
from ..tables import load
from .events import ROUTED_EVENTS_SQL, routed


def replayed_tables(spark: SparkSession, data_dir: str,
                    materialized: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(law_list, law_content, law_articles): the stored laws and empty content and
    article tables with the whole event log applied (one shared deduplication).

    With ``materialized`` the routed events are checkpointed once, for callers that
    run the three tables as separate jobs (such as writing them).
    """
    events = routed(spark, data_dir, CONSUMED_TOPICS)
    if materialized:
        events = materialize(events)
    law_list = up.upsert_laws(load(spark, data_dir, "laws"), chg.law_changes(events))
    content = up.upsert_contents(up.empty_content(spark), chg.content_changes(events))
    articles = up.upsert_articles(up.empty_articles(spark), chg.article_changes(events))
    return law_list, content, articles


def replayed_law_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The law list after the log; only law payloads pass the dedup shuffle."""
    return up.upsert_laws(load(spark, data_dir, "laws"), chg.law_changes(routed(spark, data_dir, [LAW_TOPIC])))


def replayed_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """The content table after the log; only content payloads pass the dedup shuffle."""
    return up.upsert_contents(up.empty_content(spark),
                              chg.content_changes(routed(spark, data_dir, [CONTENT_TOPIC])))


def replayed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article table after the log; only article payloads pass the dedup shuffle."""
    return up.upsert_articles(up.empty_articles(spark),
                              chg.article_changes(routed(spark, data_dir, [ARTICLE_TOPIC])))


LAW_OUTPUT = ["law_id", "law_name_korean", "law_abbr_name", "promulgation_date", "enforcement_date",
              "ministry_name", "ministry_code", "law_type_name", "revision_type"]


def upsert_laws(spark: SparkSession, data_dir: str) -> DataFrame:
    """The law list after applying every law event to the stored laws."""
    return replayed_law_list(spark, data_dir).select(*LAW_OUTPUT)


def upsert_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The content table built from content events, last write wins per law."""
    return replayed_content(spark, data_dir).select(
        "law_id", "law_name_korean", "article_content", "enforcement_date", "promulgation_date")


def upsert_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article table built from article events, last write wins per law and article."""
    return replayed_articles(spark, data_dir).select(
        "law_key", "article_no", "law_id", "article_title", "article_content")


def article_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old and new wording of every amended article, in the order of the changes."""
    return chg.article_amendments(chg.article_changes(routed(spark, data_dir, [ARTICLE_TOPIC])))


def laws_per_ministry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Laws per ministry and the latest enforcement date, after replaying the law events."""
    laws = replayed_law_list(spark, data_dir)
    return laws.groupBy("ministry_name").agg(
        F.count("*").alias("law_count"), F.max("enforcement_date").alias("latest_enforcement_date"))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the three law tables and their total."""
    law_list, content, articles = replayed_tables(spark, data_dir)
    return count_tables(law_list, content, articles)


def count_tables(law_list: DataFrame, content: DataFrame, articles: DataFrame) -> DataFrame:
    tagged = (law_list.select(F.lit("law_list").alias("table_name"))
              .unionByName(content.select(F.lit("law_content").alias("table_name")))
              .unionByName(articles.select(F.lit("law_articles").alias("table_name"))))
    counts = tagged.rollup("table_name").count()
    return counts.select(F.coalesce("table_name", F.lit("total")).alias("table_name"),
                         F.col("count").alias("row_count"))


def _requested(spark: SparkSession, data_dir: str, endpoint: str | None) -> DataFrame:
    api = load(spark, data_dir, "api_responses")
    if endpoint is not None:
        api = api.filter(F.col("endpoint") == endpoint)
    return api.filter(F.col("request_law_id").isNotNull()).select(F.col("request_law_id").alias("law_id")).distinct()


def lookup_laws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored law rows for the law ids that the API was asked about."""
    laws = load(spark, data_dir, "laws")
    return laws.join(_requested(spark, data_dir, None), "law_id", "left_semi").select(
        "law_id", "law_name_korean", "promulgation_date", "enforcement_date", "ministry_name", "law_type_name")


def law_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content rows of requested laws with their position in article, paragraph, item order."""
    content = replayed_content(spark, data_dir)
    rows = content.join(_requested(spark, data_dir, "content"), "law_id", "left_semi")
    # The table key bounds each law's rows (one per article, paragraph and item),
    # so a window per law stays small however skewed the change log is.
    w = Window.partitionBy("law_id").orderBy(F.col("article_no").asc_nulls_first(),
                                             F.col("paragraph_no").asc_nulls_first(),
                                             F.col("item_no").asc_nulls_first(), "article_content")
    return rows.select("law_id", "article_no", "paragraph_no", "item_no", "law_name_korean", "article_content",
                       F.row_number().over(w).cast("int").alias("position"))


def law_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article rows of requested laws in text order of article number."""
    articles = replayed_articles(spark, data_dir)
    req = _requested(spark, data_dir, "articles").withColumnRenamed("law_id", "law_key")
    rows = articles.join(req, "law_key", "left_semi")
    # One row per article number of a law: the window per law is bounded by the key.
    w = Window.partitionBy("law_key").orderBy("article_no", F.col("paragraph_no").asc_nulls_first(),
                                              F.col("item_no").asc_nulls_first(),
                                              F.col("subitem_no").asc_nulls_first())
    return rows.select("law_key", "article_no", "article_title", "article_content",
                       F.row_number().over(w).cast("int").alias("position"))


def batch_lookup_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One answer per content request, in request order; a miss gives an error row."""
    content = replayed_content(spark, data_dir).select("law_id", "law_name_korean", "article_content")
    requests = (load(spark, data_dir, "api_responses")
                .filter((F.col("endpoint") == "content") & F.col("request_law_id").isNotNull())
                .select("fetch_id", F.col("request_law_id").alias("law_id")))
    # Request numbers follow the global order of fetch ids, numbered per range partition.
    numbered = number_rows(requests, ["fetch_id"], "request_no")
    joined = numbered.join(content.withColumn("found", F.lit(True)), "law_id", "left")
    return joined.select(
        "fetch_id", "request_no", "law_id", F.coalesce("found", F.lit(False)).alias("found"),
        "law_name_korean", "article_content",
        F.when(F.col("found").isNull(), "not_found").alias("error"))


def date_sql(expr: str) -> str:
    """DuckDB fragment: a yyyy-MM-dd or yyyyMMdd text as a date, else null."""
    return (f"CASE WHEN regexp_full_match({expr}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({expr}, '%Y-%m-%d')::DATE "
            f"WHEN regexp_full_match({expr}, '\\d{{8}}') THEN try_strptime({expr}, '%Y%m%d')::DATE END")


def _js(field: str) -> str:
    return f"json_extract_string(data, '$.{field}')"


# Reference SQL (DuckDB): the law list after replaying law events.
REPLAYED_LAWS_SQL = r"""
WITH r AS (""" + ROUTED_EVENTS_SQL + r"""),
ch AS (
  SELECT """ + _js("law_id") + r""" AS law_id, """ + _js("law_name") + r""" AS law_name,
    """ + date_sql(_js("enforcement_date")) + r""" AS enforcement_date,
    """ + date_sql(_js("promulgation_date")) + r""" AS promulgation_date,
    """ + _js("law_type") + r""" AS law_type, """ + _js("ministry_name") + r""" AS ministry_name,
    event_time, "partition", "offset"
  FROM r WHERE route = 'law' AND coalesce(""" + _js("law_id") + r""", '') <> ''
),
lastc AS (SELECT * FROM ch QUALIFY row_number() OVER (PARTITION BY law_id
          ORDER BY event_time DESC, "partition" DESC, "offset" DESC) = 1),
firstc AS (SELECT law_id, promulgation_date AS first_prom FROM ch QUALIFY row_number() OVER (PARTITION BY law_id
          ORDER BY event_time, "partition", "offset") = 1)
SELECT coalesce(l.law_id, c.law_id) AS law_id,
  CASE WHEN c.law_id IS NOT NULL THEN c.law_name ELSE l.law_name_korean END AS law_name_korean,
  CASE WHEN c.law_id IS NOT NULL THEN NULL ELSE l.law_abbr_name END AS law_abbr_name,
  CASE WHEN l.law_id IS NOT NULL THEN l.promulgation_date ELSE f.first_prom END AS promulgation_date,
  CASE WHEN c.law_id IS NOT NULL THEN c.enforcement_date ELSE l.enforcement_date END AS enforcement_date,
  CASE WHEN c.law_id IS NOT NULL THEN c.ministry_name ELSE l.ministry_name END AS ministry_name,
  l.ministry_code AS ministry_code,
  CASE WHEN c.law_id IS NOT NULL THEN c.law_type ELSE l.law_type_name END AS law_type_name,
  l.revision_type AS revision_type
FROM laws l FULL OUTER JOIN lastc c ON l.law_id = c.law_id
LEFT JOIN firstc f ON f.law_id = c.law_id
"""

UPSERT_LAWS_SQL = REPLAYED_LAWS_SQL

LAWS_PER_MINISTRY_SQL = ("SELECT ministry_name, count(*) AS law_count, max(enforcement_date) AS latest_enforcement_date "
                         "FROM (" + REPLAYED_LAWS_SQL + ") GROUP BY ministry_name")

# Reference SQL: the content table from content events.
UPSERT_CONTENTS_SQL = r"""
WITH r AS (""" + ROUTED_EVENTS_SQL + r""")
SELECT """ + _js("law_id") + r""" AS law_id, """ + _js("law_name") + r""" AS law_name_korean,
  """ + _js("content") + r""" AS article_content,
  """ + date_sql(_js("enforcement_date")) + r""" AS enforcement_date,
  """ + date_sql(_js("promulgation_date")) + r""" AS promulgation_date
FROM r WHERE route = 'content' AND coalesce(""" + _js("law_id") + r""", '') <> ''
QUALIFY row_number() OVER (PARTITION BY """ + _js("law_id") + r"""
  ORDER BY event_time DESC, "partition" DESC, "offset" DESC) = 1
"""

# Reference SQL: the article table from article events.
UPSERT_ARTICLES_SQL = r"""
WITH r AS (""" + ROUTED_EVENTS_SQL + r"""),
e AS (
  SELECT """ + _js("law_id") + r""" AS law_key, event_time, "partition", "offset",
    unnest(range(coalesce(json_array_length(json_extract(data, '$.articles')), 0)::BIGINT)) AS pos, data
  FROM r WHERE route = 'article' AND coalesce(""" + _js("law_id") + r""", '') <> ''
), a AS (
  SELECT law_key, event_time, "partition", "offset", pos,
    json_extract(data, '$.articles[' || pos || ']') AS el FROM e
)
SELECT law_key, coalesce(json_extract_string(el, '$.article_no'), '') AS article_no,
  json_extract_string(el, '$.law_id') AS law_id,
  coalesce(json_extract_string(el, '$.article_title'), '') AS article_title,
  coalesce(json_extract_string(el, '$.article_content'), '') AS article_content
FROM a
QUALIFY row_number() OVER (PARTITION BY law_key, coalesce(json_extract_string(el, '$.article_no'), '')
  ORDER BY event_time DESC, "partition" DESC, "offset" DESC, pos DESC) = 1
"""

ARTICLE_AMENDMENTS_SQL = r"""
WITH r AS (""" + ROUTED_EVENTS_SQL + r"""),
e AS (
  SELECT """ + _js("law_id") + r""" AS law_key, event_time, "partition", "offset",
    unnest(range(coalesce(json_array_length(json_extract(data, '$.articles')), 0)::BIGINT)) AS pos, data
  FROM r WHERE route = 'article' AND coalesce(""" + _js("law_id") + r""", '') <> ''
), a AS (
  SELECT law_key, event_time, "partition", "offset", pos, json_extract(data, '$.articles[' || pos || ']') AS el FROM e
), w AS (
  SELECT law_key, event_time, "partition", "offset", pos, coalesce(json_extract_string(el, '$.article_no'), '') AS article_no,
    coalesce(json_extract_string(el, '$.article_title'), '') AS new_title,
    coalesce(json_extract_string(el, '$.article_content'), '') AS new_content FROM a
), b AS (
  SELECT *, lag(new_title) OVER o AS old_title, lag(new_content) OVER o AS old_content FROM w
  WINDOW o AS (PARTITION BY law_key, article_no ORDER BY event_time, "partition", "offset", pos)
)
SELECT law_key, article_no, row_number() OVER (PARTITION BY law_key, article_no
    ORDER BY event_time, "partition", "offset", pos)::INTEGER AS amendment,
  old_title, new_title, old_content, new_content, event_time AS changed_at
FROM b WHERE old_title <> new_title OR old_content <> new_content
"""

TABLE_COUNTS_SQL = r"""
WITH c AS (
  SELECT 'law_list' AS table_name, count(*) AS row_count FROM (""" + REPLAYED_LAWS_SQL + r""")
  UNION ALL SELECT 'law_content', count(*) FROM (""" + UPSERT_CONTENTS_SQL + r""")
  UNION ALL SELECT 'law_articles', count(*) FROM (""" + UPSERT_ARTICLES_SQL + r""")
)
SELECT * FROM c UNION ALL SELECT 'total', sum(row_count) FROM c
"""

LOOKUP_LAWS_SQL = r"""
SELECT law_id, law_name_korean, promulgation_date, enforcement_date, ministry_name, law_type_name
FROM laws WHERE law_id IN (SELECT request_law_id FROM api_responses WHERE request_law_id IS NOT NULL)
"""

LAW_ARTICLES_SQL = r"""
SELECT law_key, article_no, article_title, article_content,
  row_number() OVER (PARTITION BY law_key ORDER BY article_no COLLATE "C")::INTEGER AS position
FROM (""" + UPSERT_ARTICLES_SQL + r""")
WHERE law_key IN (SELECT request_law_id FROM api_responses WHERE endpoint = 'articles' AND request_law_id IS NOT NULL)
"""

BATCH_LOOKUP_CONTENTS_SQL = r"""
WITH c AS (""" + UPSERT_CONTENTS_SQL + r"""),
q AS (SELECT fetch_id, request_law_id AS law_id, row_number() OVER (ORDER BY fetch_id) AS request_no
      FROM api_responses WHERE endpoint = 'content' AND request_law_id IS NOT NULL)
SELECT q.fetch_id, q.request_no, q.law_id, c.law_id IS NOT NULL AS found, c.law_name_korean, c.article_content,
  CASE WHEN c.law_id IS NULL THEN 'not_found' END AS error
FROM q LEFT JOIN c ON q.law_id = c.law_id
"""

LAW_CONTENTS_SQL = r"""
SELECT law_id, NULL::VARCHAR AS article_no, NULL::VARCHAR AS paragraph_no, NULL::VARCHAR AS item_no, law_name_korean,
  article_content, row_number() OVER (PARTITION BY law_id ORDER BY article_content)::INTEGER AS position
FROM (""" + UPSERT_CONTENTS_SQL + r""")
WHERE law_id IN (SELECT request_law_id FROM api_responses WHERE endpoint = 'content' AND request_law_id IS NOT NULL)
"""
