"""End to end on a small folder of tables made up for the test: two laws, each with one content
event and one article event."""

import datetime as dt
import json
import os
import tempfile

import pytest

from lexflow.plans import law_tables, publish
from lexflow.schemas import EVENT_LOG

T0 = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def seed_dir(spark):
    d = tempfile.mkdtemp(prefix="seed-tables-")
    laws = [("LAW-TEST-001", "테스트 법률", None, dt.date(2025, 1, 1), dt.date(2025, 1, 1), "법무부", "1", "법률", "제정",
             T0, T0),
            ("LAW-TEST-002", "테스트 시행령", None, dt.date(2025, 1, 1), dt.date(2025, 1, 1), "기획재정부", "2", "시행령",
             "개정", T0, T0)]
    spark.createDataFrame(laws, "law_id string, law_name_korean string, law_abbr_name string, promulgation_date date, "
                                "enforcement_date date, ministry_name string, ministry_code string, "
                                "law_type_name string, revision_type string, created_at timestamp, "
                                "updated_at timestamp").write.parquet(f"{d}/laws.parquet")
    records, offset = [], 0
    for i, (law, key) in enumerate([("LAW-TEST-001", "TEST-KEY-001"), ("LAW-TEST-002", "TEST-KEY-002")]):
        for topic, etype, data in [
            ("legal-content-events", "CONTENT_UPDATED",
             {"law_id": law, "law_name": "n", "content": "본문.", "enforcement_date": "20250101"}),
            ("legal-article-events", "ARTICLE_UPDATED",
             {"law_id": key, "law_master_no": "MASTER_" + law,
              "articles": [{"article_no": 1, "article_title": "목적", "article_content": "내용", "law_id": law}]})]:
            offset += 1
            value = {"event_id": f"{law}-{topic}", "event_type": etype, "timestamp": "2025-01-01T00:00:00",
                     "message_status": "PENDING", "retry_count": 0, "max_retries": 3, "data": data}
            records.append((topic, 0, offset, T0 + dt.timedelta(seconds=offset), law.encode(),
                            json.dumps(value, ensure_ascii=False).encode()))
    spark.createDataFrame(records, EVENT_LOG).write.parquet(f"{d}/event_log.parquet")
    spark.createDataFrame([(1, "INCREMENTAL", dt.date(2025, 1, 1), None, 2, 2, "COMPLETED", None, T0)],
                          "update_id long, sync_type string, last_sync_date date, last_enforcement_date date, "
                          "total_laws_count long, total_articles_count long, status string, details string, "
                          "updated_at timestamp").write.parquet(f"{d}/sync_updates.parquet")
    return d


def test_table_counts_on_seed_rows(spark, seed_dir):
    got = {r["table_name"]: r["row_count"] for r in law_tables.table_counts(spark, seed_dir).collect()}
    assert got == {"law_list": 2, "law_content": 2, "law_articles": 2, "total": 6}


def test_stream_and_publish_on_seed_rows(spark, seed_dir):
    laws = law_tables.upsert_laws(spark, seed_dir).orderBy("law_id").collect()
    streamed = publish.ingest_event_log(spark, seed_dir, out_dir=tempfile.mkdtemp() + "/i").orderBy("law_id").collect()
    assert laws == streamed
    row = publish.publish_law_snapshot(spark, seed_dir, out_dir=os.path.join(tempfile.mkdtemp(), "p")).first()
    assert (row["active_total"], row["standby_total"], row["active_after"]) == (2, 6, "GREEN")
