"""Whole-table jobs: full synchronisation from the API, checks of the law tables, and their export as documents."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import consistency
from ..schemas import LAW_ARTICLES, LAW_CONTENT, LAW_LIST_COLUMNS
from ..session import materialize, run_location
from ..sources import api
from ..streaming.ingest import write_tables
from ..tables import load
from .collect import FLATTEN_CONTENT_RESPONSES_SQL, FLATTEN_LIST_RESPONSES_SQL, LIST_ITEMS_SQL
from .jobs import REPORT_AS_OF
from .law_tables import REPLAYED_LAWS_SQL, UPSERT_ARTICLES_SQL, UPSERT_CONTENTS_SQL, replayed_tables

EXPORTED_DOCUMENT = ("id string, title string, doc_type string, source string, content string, "
                     "articles array<struct<article_no:string,article_title:string,article_content:string>>")


def reconcile_laws_with_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored laws against the newest listing of each: missing, unlisted, same, or which fields differ."""
    listed = consistency.latest_listing(api.flatten_list_responses(load(spark, data_dir, "api_responses")))
    return consistency.listing_differences(load(spark, data_dir, "laws"), listed)


def _columns(df: DataFrame, schema) -> DataFrame:
    """``df`` with the columns of ``schema``, null where it lacks one."""
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])


def synced_tables(responses: DataFrame, laws_schema) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(law_list, law_content, law_articles) as the latest responses give them.

    A law's articles are those of its latest articles response alone, so an empty one leaves it without any.
    """
    stamped = {"created_at": F.col("fetched_at"), "updated_at": F.col("fetched_at")}
    laws = consistency.latest_listing(api.flatten_list_responses(responses)).withColumns(stamped)
    content = consistency.latest_listing(api.flatten_content_responses(responses).withColumn("position", F.lit(0))).withColumns(stamped)
    latest = consistency.latest_listing(api.article_fetches(responses).withColumn("position", F.lit(0))).select("fetch_id", "fetched_at")
    articles = api.flatten_article_responses(responses).join(latest, "fetch_id") \
        .withColumns({"law_key": F.col("law_id"), "article_no": F.coalesce("article_no", F.lit("")), **stamped})
    return _columns(laws, laws_schema), _columns(content, LAW_CONTENT), _columns(articles, LAW_ARTICLES)


def full_law_sync(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Rebuild the three law tables from every landed API response and say what each law has.

    Below ``out_dir`` lie the tables, the ``unusable_responses`` with a reason each, and in ``sync_updates`` the row
    that sets the FULL mark to the day of ``as_of``.
    """
    out, responses = out_dir or run_location(spark, "full_sync"), load(spark, data_dir, "api_responses")
    schema = [f for f in load(spark, data_dir, "laws").schema if f.name in LAW_LIST_COLUMNS]
    paths = write_tables(synced_tables(responses, schema), f"{out}/tables")
    api.unusable_responses(responses).write.parquet(f"{out}/unusable_responses")
    laws, content, articles = (spark.read.parquet(paths[n]) for n in ("law_list", "law_content", "law_articles"))
    counts = laws.agg(F.count("*").alias("total_laws_count"), F.max("enforcement_date").alias("last_enforcement_date")) \
        .crossJoin(articles.agg(F.count("*").alias("total_articles_count")))
    counts.select(F.lit("FULL").alias("sync_type"), F.to_date(F.lit(as_of)).alias("last_sync_date"), "last_enforcement_date",
                  "total_laws_count", "total_articles_count", F.lit("COMPLETED").alias("status"),
                  F.lit(None).cast("string").alias("details"), F.lit(as_of).cast("timestamp").alias("updated_at")) \
        .write.mode("append").parquet(f"{out}/sync_updates")
    fields = ["law_name_korean", "law_type_name", "ministry_name", "promulgation_date", "enforcement_date"]
    texts = content.select("law_id", F.char_length("article_content").cast("long").alias("content_length"))
    fetched = api.article_fetches(responses).filter(F.coalesce("law_id", F.lit("")) != "").select("law_id").distinct()
    counted = fetched.join(articles.groupBy(F.col("law_key").alias("law_id")).agg(F.count("*").alias("article_count")), "law_id", "left")
    return (laws.select("law_id", F.lit(True).alias("listed"), *fields).join(texts, "law_id", "full").join(counted, "law_id", "full")
            .select("law_id", F.coalesce("listed", F.lit(False)).alias("listed"), *fields, "content_length",
                    F.coalesce("article_count", F.lit(0)).alias("article_count")))


def validate_law_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: str = REPORT_AS_OF) -> DataFrame:
    """What does not fit together in the law tables after the event log.

    The run is recorded below ``out_dir`` in ``job_updates``, as a VALIDATION job with the issues as its errors.
    """
    issues = materialize(consistency.table_issues(*replayed_tables(spark, data_dir, materialized=True)))
    job = uuid.uuid4().hex
    steps = issues.agg(F.count("*").alias("found")).select("found", F.posexplode(F.array(F.lit("PENDING"), F.lit("SUCCESS"))).alias("step", "status"))
    no_day, start = F.lit(None).cast("date"), F.lit(as_of).cast("timestamp")
    steps.select(
        F.col("step").cast("long").alias("update_id"), F.lit(job).alias("job_id"), F.lit("VALIDATION").alias("job_type"), "status",
        start.alias("updated_at"), start.alias("start_time"), F.when(F.col("step") == 1, start).alias("end_time"),
        no_day.alias("last_sync_date"), F.lit(0).cast("long").alias("processed_laws"), F.lit(0).cast("long").alias("processed_articles"),
        F.when(F.col("step") == 1, F.col("found")).otherwise(0).alias("error_count"), F.lit(None).cast("string").alias("error_details")) \
        .write.mode("append").parquet(f"{out_dir or run_location(spark, 'validation')}/job_updates")
    return issues


def law_documents(laws: DataFrame, content: DataFrame, articles: DataFrame) -> DataFrame:
    """One document for each law id in any of the tables, with its articles by number; other numbers come last."""
    digits = F.col("article_no").rlike("^[0-9]+$")
    # Numbers of any length compare by their digits without leading zeros: first how many, then which.
    number = F.when(digits, F.regexp_replace("article_no", "^0+", ""))
    fields = F.struct("article_no", "article_title", "article_content")
    listed = articles.groupBy(F.col("law_key").alias("id")).agg(F.array_sort(F.collect_list(
        F.struct((~digits).alias("last"), F.coalesce(F.length(number), F.lit(0)).alias("n"), F.coalesce(number, F.lit("")).alias("digits"),
                 F.col("article_no").alias("no"), fields.alias("a")))).alias("sorted"))
    law = laws.select(F.col("law_id").alias("id"), F.col("law_name_korean").alias("title"), F.col("law_type_name").alias("doc_type"),
                      F.col("ministry_name").alias("source"))
    text = content.select(F.col("law_id").alias("id"), F.col("article_content").alias("content"))
    found = F.transform("sorted", lambda x: x["a"])
    return law.join(text, "id", "full").join(listed, "id", "full").select(
        "id", "title", "doc_type", "source", "content",
        F.when(F.col("sorted").isNull(), F.array().cast("array<struct<article_no:string,article_title:string,article_content:string>>"))
        .otherwise(found).alias("articles"))


def export_law_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current laws with body and articles, written as one line of JSON each and read back."""
    out = out_dir or run_location(spark, "law_documents")
    law_documents(*replayed_tables(spark, data_dir)).write.option("ignoreNullFields", "false").option("encoding", "UTF-8").json(out)
    return spark.read.schema(EXPORTED_DOCUMENT).option("encoding", "UTF-8").json(out)


_LISTED = r"""
SELECT f.*, i.fetched_at, json_extract_string(i.i, '$."법령상태"') AS law_state
FROM (""" + FLATTEN_LIST_RESPONSES_SQL + r""") f JOIN (""" + LIST_ITEMS_SQL + r""") i USING (fetch_id, position) WHERE f.law_id <> ''
QUALIFY row_number() OVER (PARTITION BY f.law_id ORDER BY i.fetched_at DESC, fetch_id DESC, position DESC) = 1
"""


def _differs(c: str) -> str:
    return f"CASE WHEN l.{c} IS DISTINCT FROM i.{c} THEN ['{c}'] ELSE [] END"


RECONCILE_LAWS_WITH_API_SQL = r"""
WITH b AS (
  SELECT coalesce(l.law_id, i.law_id) AS law_id, l.law_id IS NULL AS missing, i.law_id IS NULL AS unlisted, i.law_state AS listed_state,
    CASE WHEN l.law_id IS NULL OR i.law_id IS NULL THEN [] ELSE """ + " || ".join(map(_differs, consistency.COMPARED_FIELDS)) + r""" END AS differing
  FROM laws l FULL OUTER JOIN (""" + _LISTED + r""") i ON l.law_id = i.law_id
)
SELECT law_id, CASE WHEN missing THEN 'missing' WHEN unlisted THEN 'unlisted' WHEN len(differing) > 0 THEN 'differs' ELSE 'same' END AS status,
  differing, listed_state FROM b
"""

FULL_LAW_SYNC_SQL = r"""
WITH l AS (""" + _LISTED + r"""),
c AS (SELECT * FROM (""" + FLATTEN_CONTENT_RESPONSES_SQL + r""") WHERE law_id <> ''
      QUALIFY row_number() OVER (PARTITION BY law_id ORDER BY fetched_at DESC, fetch_id DESC) = 1),
a AS (SELECT json_extract_string(body, '$.LawArticles."법령ID"') AS law_id,
        coalesce(json_array_length(body::JSON, '$.LawArticles.articles'), 0) AS n FROM api_responses
      WHERE endpoint = 'articles' AND http_status = 200 AND json_valid(body) AND json_type(body::JSON, '$.LawArticles') = 'OBJECT'
        AND json_extract_string(body, '$.LawArticles."법령ID"') <> ''
      QUALIFY row_number() OVER (PARTITION BY json_extract_string(body, '$.LawArticles."법령ID"') ORDER BY fetched_at DESC, fetch_id DESC) = 1),
ids AS (SELECT law_id FROM l UNION SELECT law_id FROM c UNION SELECT law_id FROM a)
SELECT ids.law_id, l.law_id IS NOT NULL AS listed, l.law_name_korean, l.law_type_name, l.ministry_name, l.promulgation_date,
  l.enforcement_date, length(c.article_content) AS content_length, coalesce(a.n, 0) AS article_count
FROM ids LEFT JOIN l ON l.law_id = ids.law_id LEFT JOIN c ON c.law_id = ids.law_id LEFT JOIN a ON a.law_id = ids.law_id
"""

VALIDATE_LAW_TABLES_SQL = r"""
WITH l AS MATERIALIZED (""" + REPLAYED_LAWS_SQL + r"""), c AS MATERIALIZED (""" + UPSERT_CONTENTS_SQL + r"""),
a AS MATERIALIZED (SELECT law_key AS law_id, count(*) AS n FROM (""" + UPSERT_ARTICLES_SQL + r""") GROUP BY law_key),
j AS (SELECT c.law_id, l.law_id IS NULL AS alone, c.law_name_korean IS DISTINCT FROM l.law_name_korean AS name,
        c.enforcement_date IS DISTINCT FROM l.enforcement_date AS enforced FROM c LEFT JOIN l ON l.law_id = c.law_id)
SELECT law_id, 'content_without_law' AS issue, 1 AS affected_rows FROM j WHERE alone
UNION ALL SELECT law_id, 'name_differs', 1 FROM j WHERE NOT alone AND name
UNION ALL SELECT law_id, 'enforcement_date_differs', 1 FROM j WHERE NOT alone AND enforced
UNION ALL SELECT law_id, 'articles_without_law', n FROM a WHERE law_id NOT IN (SELECT law_id FROM l)
UNION ALL SELECT law_id, 'law_without_text', 1 FROM l WHERE law_id NOT IN (SELECT law_id FROM c) AND law_id NOT IN (SELECT law_id FROM a)
"""

EXPORT_LAW_DOCUMENTS_SQL = r"""
WITH l AS MATERIALIZED (""" + REPLAYED_LAWS_SQL + r"""), c AS MATERIALIZED (""" + UPSERT_CONTENTS_SQL + r"""),
a AS MATERIALIZED (
  SELECT law_key, list({'article_no': article_no, 'article_title': article_title, 'article_content': article_content}
    ORDER BY CASE WHEN regexp_full_match(article_no, '[0-9]+') THEN article_no::HUGEINT END NULLS LAST, article_no) AS articles
  FROM (""" + UPSERT_ARTICLES_SQL + r""") GROUP BY law_key),
ids AS (SELECT law_id AS id FROM l UNION SELECT law_id FROM c UNION SELECT law_key FROM a)
SELECT id, l.law_name_korean AS title, l.law_type_name AS doc_type, l.ministry_name AS source, c.article_content AS content,
  coalesce(a.articles, []) AS articles
FROM ids LEFT JOIN l ON l.law_id = id LEFT JOIN c ON c.law_id = id LEFT JOIN a ON a.law_key = id
"""
