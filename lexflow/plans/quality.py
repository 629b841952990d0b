"""Data-quality, freshness and alert-routing jobs over the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import alerts, quality
from ..operators import envelopes as env
from ..schemas import LAW_TOPIC, NOTIFICATION_TOPIC
from ..tables import load
from .events import ROUTED_EVENTS_SQL, routed
from .jobs import REPORT_AS_OF


def _law_events(spark, data_dir):
    return env.with_payload(routed(spark, data_dir, [LAW_TOPIC]).filter(F.col("route") == "law"))


def quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issues of law payloads: missing fields, malformed dates, overlong names."""
    return quality.quality_issues(_law_events(spark, data_dir))


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of law payloads without issues and the first issues found."""
    ev = _law_events(spark, data_dir)
    return quality.quality_score(ev, quality.quality_issues(ev))


def freshness(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF, max_age_hours: float = 25.0) -> DataFrame:
    """Age of the newest record per topic."""
    return quality.freshness(load(spark, data_dir, "event_log").select("topic", "timestamp"), as_of, max_age_hours)


def route_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert rows for notification events addressed to chat."""
    notes = env.with_payload(routed(spark, data_dir, [NOTIFICATION_TOPIC]).filter(F.col("route") == "notification"))
    return alerts.route_alerts(notes)


def _blank(f: str) -> str:
    return f"coalesce(json_extract_string(data, '$.{f}'), '') = ''"


_ED = "json_extract_string(data, '$.enforcement_date')"
_DAY = f"regexp_extract({_ED}, '^(\\d{{4}}-\\d{{2}}-\\d{{2}}|\\d{{8}})', 1)"
_ISO_OK = (f"(regexp_full_match({_ED}, '(\\d{{4}}-\\d{{2}}-\\d{{2}}|\\d{{8}})([T ]([01]\\d|2[0-3])(:?[0-5]\\d(:?[0-5]\\d([.,]\\d{{1,9}})?)?)?)?(Z|[+-]\\d{{2}}(:?\\d{{2}})?)?') "
           f"AND coalesce(try_strptime({_DAY}, '%Y-%m-%d'), try_strptime({_DAY}, '%Y%m%d')) IS NOT NULL)")

QUALITY_ISSUES_SQL = r"""
WITH r AS (SELECT * FROM (""" + ROUTED_EVENTS_SQL + r""") WHERE route = 'law'),
i AS (
  SELECT event_id, list_filter([
    CASE WHEN """ + _blank("law_id") + r""" THEN {'field': 'law_id', 'issue': 'missing'} END,
    CASE WHEN """ + _blank("law_master_no") + r""" THEN {'field': 'law_master_no', 'issue': 'missing'} END,
    CASE WHEN """ + _blank("law_name") + r""" THEN {'field': 'law_name', 'issue': 'missing'} END,
    CASE WHEN """ + _blank("enforcement_date") + r""" THEN {'field': 'enforcement_date', 'issue': 'missing'} END,
    CASE WHEN NOT """ + _blank("enforcement_date") + r""" AND NOT """ + _ISO_OK + r"""
         THEN {'field': 'enforcement_date', 'issue': 'bad_date'} END,
    CASE WHEN length(json_extract_string(data, '$.law_name')) > 500 THEN {'field': 'law_name', 'issue': 'name_too_long'} END
  ], lambda x: x IS NOT NULL) AS xs FROM r
)
SELECT event_id, xs[p].field AS field, xs[p].issue AS issue, (p - 1)::INTEGER AS position
FROM (SELECT event_id, xs, unnest(range(1, len(xs) + 1)) AS p FROM i)
"""

QUALITY_SCORE_SQL = r"""
WITH r AS (SELECT event_id FROM (""" + ROUTED_EVENTS_SQL + r""") WHERE route = 'law'),
q AS (""" + QUALITY_ISSUES_SQL + r"""),
t AS (SELECT count(*) AS total, count(*) FILTER (WHERE event_id NOT IN (SELECT event_id FROM q)) AS valid FROM r)
SELECT total, valid, CASE WHEN total > 0 THEN valid / total ELSE 0.0 END AS score,
  CASE WHEN total > 0 THEN valid / total >= 0.95 ELSE false END AS passed,
  (SELECT count(*) FROM q) AS issue_total,
  (SELECT list(event_id || ':' || field || ':' || issue ORDER BY event_id, position)
     FROM (SELECT * FROM q ORDER BY event_id, position LIMIT 10)) AS first_issues
FROM t
"""

FRESHNESS_SQL = r"""
SELECT topic, max("timestamp") AS last_update,
  (epoch(TIMESTAMPTZ '2026-04-01 00:00:00+00') - epoch(max("timestamp"))) / 3600.0 AS age_hours,
  CASE WHEN (epoch(TIMESTAMPTZ '2026-04-01 00:00:00+00') - epoch(max("timestamp"))) / 3600.0 <= 25 THEN 'fresh'
       ELSE 'stale' END AS status
FROM event_log GROUP BY topic
"""

ROUTE_ALERTS_SQL = r"""
WITH n AS (
  SELECT event_id, json_extract_string(data, '$.title') AS title, json_extract_string(data, '$.message') AS message,
    CASE WHEN upper(json_extract_string(data, '$.severity')) IN ('INFO','WARNING','ERROR','CRITICAL')
         THEN upper(json_extract_string(data, '$.severity')) ELSE 'INFO' END AS level,
    coalesce(CAST(json_extract(data, '$.channels') AS VARCHAR[]), ['slack']) AS chans
  FROM (""" + ROUTED_EVENTS_SQL + r""") WHERE route = 'notification'
)
SELECT event_id, level, unnest(CASE level WHEN 'INFO' THEN ['general'] WHEN 'WARNING' THEN ['alerts']
  ELSE ['alerts', 'critical'] END) AS channel, title, message
FROM n WHERE list_contains(chans, 'slack')
"""
