"""The past of the law tables: versions of each law and daily change figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import changes as chg
from ..operators import history
from ..operators import upserts as up
from ..schemas import ARTICLE_TOPIC, LAW_TOPIC
from ..tables import load
from .events import ROUTED_EVENTS_SQL, routed
from .law_tables import date_sql


def law_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every law said, from when until when, by the stored laws and the event log."""
    return history.law_versions(load(spark, data_dir, "laws"), chg.law_changes(routed(spark, data_dir, [LAW_TOPIC])))


def daily_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and updated laws and articles per day on which their events were recorded."""
    # The day is that of the record, not of the event, so the record's time takes its place in the changes.
    events = routed(spark, data_dir, [LAW_TOPIC, ARTICLE_TOPIC]).withColumn("event_time", F.col("record_ts"))
    day = F.to_date("ord.event_time").alias("day")
    laws = history.rows_per_day(chg.law_changes(events).select("law_id", day), ["law_id"], load(spark, data_dir, "laws"), "laws")
    articles = history.rows_per_day(chg.article_changes(events).select("law_key", "article_no", day), ["law_key", "article_no"],
                                    up.empty_articles(spark), "articles")
    figures = ["new_laws", "updated_laws", "new_articles", "updated_articles"]
    return laws.join(articles, "day", "full").select("day", *[F.coalesce(c, F.lit(0)).alias(c) for c in figures])


_LAW_CHANGES = r"""
SELECT json_extract_string(data, '$.law_id') AS law_id, json_extract_string(data, '$.law_name') AS law_name_korean,
  json_extract_string(data, '$.law_type') AS law_type_name, json_extract_string(data, '$.ministry_name') AS ministry_name,
  """ + date_sql("json_extract_string(data, '$.enforcement_date')") + r""" AS enforcement_date, event_time, "partition", "offset", record_ts
FROM (""" + ROUTED_EVENTS_SQL + r""") WHERE route = 'law' AND coalesce(json_extract_string(data, '$.law_id'), '') <> ''
"""

LAW_HISTORY_SQL = r"""
WITH s AS (
  SELECT law_id, law_name_korean, law_type_name, ministry_name, enforcement_date, NULL::TIMESTAMP AS event_time,
    -1 AS p, -1 AS o FROM laws
  UNION ALL SELECT law_id, law_name_korean, law_type_name, ministry_name, enforcement_date, event_time, "partition", "offset"
  FROM (""" + _LAW_CHANGES + r""")
), b AS (
  SELECT *, lag(ROW(law_name_korean, law_type_name, ministry_name, enforcement_date)) OVER w AS old, row_number() OVER w AS n
  FROM s WINDOW w AS (PARTITION BY law_id ORDER BY event_time NULLS FIRST, p, o)
), v AS (
  SELECT * FROM b WHERE n = 1 OR old IS DISTINCT FROM ROW(law_name_korean, law_type_name, ministry_name, enforcement_date)
)
SELECT law_id, row_number() OVER w::INTEGER AS version, law_name_korean, law_type_name, ministry_name, enforcement_date,
  event_time AS valid_from, lead(event_time) OVER w AS valid_to, lead(n) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY law_id ORDER BY n)
"""

DAILY_CHANGE_REPORT_SQL = r"""
WITH r AS (""" + ROUTED_EVENTS_SQL + r"""),
l AS (SELECT DISTINCT law_id, (record_ts AT TIME ZONE 'UTC')::DATE AS day FROM (""" + _LAW_CHANGES + r""")),
e AS (
  SELECT json_extract_string(data, '$.law_id') AS law_key, (record_ts AT TIME ZONE 'UTC')::DATE AS day, data,
    unnest(range(coalesce(json_array_length(json_extract(data, '$.articles')), 0)::BIGINT)) AS pos
  FROM r WHERE route = 'article' AND coalesce(json_extract_string(data, '$.law_id'), '') <> ''
), a AS (SELECT DISTINCT law_key, coalesce(json_extract_string(data, '$.articles[' || pos || '].article_no'), '') AS article_no, day FROM e),
c AS (
  SELECT day, 'law' AS kind, day = min(day) OVER (PARTITION BY law_id) AND law_id NOT IN (SELECT law_id FROM laws) AS new FROM l
  UNION ALL SELECT day, 'article', day = min(day) OVER (PARTITION BY law_key, article_no) FROM a
)
SELECT day, count(*) FILTER (WHERE kind = 'law' AND new) AS new_laws, count(*) FILTER (WHERE kind = 'law' AND NOT new) AS updated_laws,
  count(*) FILTER (WHERE kind = 'article' AND new) AS new_articles, count(*) FILTER (WHERE kind = 'article' AND NOT new) AS updated_articles
FROM c GROUP BY day
"""
