"""Boundary cases of the operators, on small rows made up for the tests."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from lexflow.operators import changes as chg
from lexflow.operators import envelopes as env
from lexflow.operators import keys, quality
from lexflow.operators import upserts as up
from lexflow.schemas import EVENT_LOG
from lexflow.streaming import ingest

T0 = dt.datetime(2026, 1, 1, 0, 0, 0)


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


def envelope(event_id, event_type="LAW_UPDATED", ts="2026-01-01T00:00:00", data=None, **extra):
    e = {"event_id": event_id, "event_type": event_type, "timestamp": ts, "source": "test", "version": "1.0",
         "correlation_id": None, "causation_id": None, "message_status": "PENDING", "retry_count": 0,
         "max_retries": 3, "data": data if data is not None else {}}
    e.update(extra)
    return json.dumps(e, ensure_ascii=False).encode()


def log_df(spark, rows):
    """rows: (topic, partition, offset, seconds after T0, key, value bytes or None)."""
    return spark.createDataFrame(
        [(t, p, o, T0 + dt.timedelta(seconds=s), k.encode() if k else None, v) for t, p, o, s, k, v in rows],
        EVENT_LOG)


def test_more_key_cases(spark):
    assert one(spark, keys.law_key(F.lit("L"), F.lit("301"), F.lit(T0), F.lit("e"))) == "ministry_1"
    assert one(spark, keys.content_key(F.lit("법령"), F.lit("1"), F.lit("e"))) == "703895"


def test_four_kinds_of_bad_record_are_dead_letters(spark):
    law = "legal-law-events"
    rows = [(law, 0, 1, 0, "k", None), (law, 0, 2, 1, "k", b"{bad"),
            (law, 0, 3, 2, "k", envelope("e3", event_type="LAW_MERGED", data={"law_id": "L"})),
            (law, 0, 4, 3, "k", envelope("e4", ts="yesterday", data={"law_id": "L"})),
            (law, 0, 5, 4, "k", envelope("e5", data={"law_id": "L"}))]
    letters = env.dead_letters(env.decode_envelopes(log_df(spark, rows)))
    got = sorted((r["original_offset"], r["error_code"]) for r in letters.collect())
    assert got == [(1, "null_value"), (2, "bad_json"), (3, "unknown_event_type"), (4, "bad_timestamp")]


def test_missing_envelope_keys_take_defaults(spark):
    value = json.dumps({"data": {"law_id": "L"}}).encode()
    r = env.decode_envelopes(log_df(spark, [("legal-law-events", 2, 7, 5, None, value)])).first()
    assert (r["event_type"], r["message_status"], r["retry_count"], r["max_retries"]) == ("LAW_UPDATED", "PENDING", 0, 3)
    assert r["event_time"] == T0 + dt.timedelta(seconds=5) and r["error"] is None and r["event_id"]
    nulled = json.dumps({"event_id": "x", "message_status": None, "data": {}}).encode()
    assert env.decode_envelopes(log_df(spark, [("t", 0, 1, 0, None, nulled)])).first()["error"] == "unknown_status"


def test_retry_steps(spark):
    rows = [("legal-law-events", 0, i, i, "k", envelope(f"r{c}", message_status="FAILED", retry_count=c))
            for i, c in enumerate([1, 2, 3])]
    got = {r["event_id"]: (r["retryable"], r["next_retry_count"], r["next_status"])
           for r in env.advance_retries(env.decode_envelopes(log_df(spark, rows))).collect()}
    assert got == {"r1": (True, 2, "RETRY"), "r2": (True, 3, "FAILED"), "r3": (False, None, None)}


def test_new_law_takes_first_promulgation_and_last_enforcement(spark):
    laws = spark.createDataFrame([], "law_id string, law_name_korean string, promulgation_date date, "
                                     "enforcement_date date, ministry_name string, created_at timestamp, "
                                     "updated_at timestamp")
    ev = spark.createDataFrame([
        ("law", json.dumps({"law_id": "N", "promulgation_date": "20250101", "enforcement_date": "20250201",
                            "ministry_name": "법무부"}), T0, 0, 1),
        ("law", json.dumps({"law_id": "N", "promulgation_date": "20250301", "enforcement_date": "20250401"}),
         T0 + dt.timedelta(hours=1), 0, 2)], "route string, data string, event_time timestamp, partition int, offset long")
    r = up.upsert_laws(laws, chg.law_changes(ev)).first()
    assert r["promulgation_date"] == dt.date(2025, 1, 1) and r["enforcement_date"] == dt.date(2025, 4, 1)
    assert r["ministry_name"] is None


def test_same_article_twice_is_one_row(spark):
    arts = [{"article_no": 1, "article_title": "a", "article_content": "old", "law_id": "L"}]
    arts2 = [{"article_no": 1, "article_title": "a", "article_content": "new", "law_id": "L"}]
    ev = spark.createDataFrame([("article", json.dumps({"law_id": "L", "articles": arts}), T0, 0, 1),
                                ("article", json.dumps({"law_id": "L", "articles": arts2}), T0, 0, 2),
                                ("article", json.dumps({"law_id": "L", "articles": []}), T0, 0, 3)],
                               "route string, data string, event_time timestamp, partition int, offset long")
    rows = up.upsert_articles(up.empty_articles(spark), chg.article_changes(ev)).collect()
    assert [(r["law_key"], r["article_no"], r["article_content"]) for r in rows] == [("L", "1", "new")]


def _store(spark):
    docs = spark.createDataFrame([("D", "t", "c", "법률", None, None, None, T0, T0, "active", None)],
                                 "id string, title string, content string, doc_type string, category string, "
                                 "source string, published_date timestamp, created_at timestamp, "
                                 "updated_at timestamp, status string, metadata string")
    tags = spark.createDataFrame([("D", "a", T0)], "document_id string, tag string, created_at timestamp")
    return docs, tags


def _changes(spark, action, tags):
    fields = {"title": "t2", "content": "c2", "doc_type": "법률"} if action == "INSERT" else {}
    return spark.createDataFrame([(1, "D", action, T0, fields, tags, "test")],
                                 "change_id long, document_id string, action string, changed_at timestamp, "
                                 "fields map<string,string>, tags array<string>, requested_by string")


def test_quality_boundaries(spark):
    def issues(name, date):
        ev = spark.createDataFrame([("e", ("L", "M", name, date))], "event_id string, p struct<law_id:string, "
                                   "law_master_no:string, law_name:string, enforcement_date:string>")
        return [r["issue"] for r in quality.quality_issues(ev).collect()]
    assert issues("가" * 500, "20250101") == []
    assert issues("가" * 501, "20250101") == ["name_too_long"]
    assert issues("n", "2025-02-30") == ["bad_date"]


def test_exactly_25_hours_is_fresh(spark):
    log = spark.createDataFrame([("t", dt.datetime(2026, 3, 30, 23, 0, 0))], "topic string, timestamp timestamp")
    assert quality.freshness(log, "2026-04-01 00:00:00").first()["status"] == "fresh"


def _add_files(spark, df, staging, logdir, prefix):
    """Write ``df`` to a staging folder and link its Parquet files into the watched folder."""
    df.write.parquet(staging)
    for f in sorted(os.listdir(staging)):
        if f.endswith(".parquet"):
            os.link(os.path.join(staging, f), os.path.join(logdir, f"{prefix}-{f}"))


def test_stream_emits_an_id_once_across_a_batch_and_a_restart(spark):
    folder = tempfile.mkdtemp(prefix="dedup-test-")
    logdir, out = os.path.join(folder, "log"), os.path.join(folder, "out")
    os.makedirs(logdir)
    data = {"law_id": "L", "law_name": "n", "enforcement_date": "20250101"}
    twice = [("legal-law-events", 0, 1, 0, "L", envelope("same", data=data)),
             ("legal-law-events", 0, 2, 1, "L", envelope("same", data=data))]
    _add_files(spark, log_df(spark, twice), os.path.join(folder, "a"), logdir, "a")
    observed = ingest.run_ingest(spark, logdir, out, file_pattern="*.parquet")
    assert observed["records"] == 2 and observed["not_applicable"] == 0
    again = [("legal-law-events", 1, 9, 60, "L", envelope("same", data=data))]
    _add_files(spark, log_df(spark, again), os.path.join(folder, "b"), logdir, "b")
    ingest.run_ingest(spark, logdir, out, file_pattern="*.parquet")
    stats = ingest.ingest_stats(spark, out).first()
    assert stats["laws_stored"] == 1 and stats["processed"] == 1


def test_the_first_record_counts_in_whatever_order_files_arrive(spark):
    folder = tempfile.mkdtemp(prefix="order-test-")
    logdir, out = os.path.join(folder, "log"), os.path.join(folder, "out")
    os.makedirs(logdir)
    # Made up: two events that were sent twice, with another payload or type the second time.
    rows = [("legal-law-events", 0, 1, 0, "L", envelope("same", data={"law_id": "L", "law_name": "first"})),
            ("legal-law-events", 0, 2, 1, "L", envelope("same", data={"law_id": "L", "law_name": "second"})),
            ("legal-law-events", 0, 3, 2, "M", envelope("gone", event_type="LAW_DELETED", data={"law_id": "M"})),
            ("legal-law-events", 0, 4, 3, "M", envelope("gone", data={"law_id": "M", "law_name": "back"}))]
    for i, row in enumerate(reversed(rows)):
        _add_files(spark, log_df(spark, [row]), os.path.join(folder, str(i)), logdir, str(i))
        ingest.run_ingest(spark, logdir, out, file_pattern="*.parquet")
    laws = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "laws.parquet")).limit(0)
    assert [(r["law_id"], r["law_name_korean"]) for r in ingest.fold_tables(spark, out, laws)[0].collect()] == [("L", "first")]
    assert [r["original_offset"] for r in ingest.dead_letters(spark, out).collect()] == [rows[2][2]]


def test_values_that_are_not_json_objects(spark):
    rows = [("t", 0, i, i, None, v) for i, v in enumerate([b"\xff\xfe{", b"[1, 2]", b'"text"', b"null"])]
    errors = [r["error"] for r in env.decode_envelopes(log_df(spark, rows)).orderBy("offset").collect()]
    assert errors == ["bad_json"] * 4


def test_dedup_carries_only_requested_payloads(spark):
    rows = [("legal-law-events", 0, 1, 0, "L", envelope("a", data={"law_id": "L"})),
            ("legal-content-events", 0, 1, 1, "L", envelope("b", event_type="CONTENT_UPDATED", data={"law_id": "L"})),
            ("legal-content-events", 0, 2, 2, "L", envelope("a", event_type="CONTENT_UPDATED", data={"law_id": "X"}))]
    out = env.first_per_event(env.decode_envelopes(log_df(spark, rows)), payload_topics=["legal-law-events"])
    assert "value_text" not in out.columns
    got = {r["event_id"]: (r["topic"], r["data"]) for r in out.collect()}
    # Id "a" is first on the law topic even though only law payloads are kept.
    assert got["a"][0] == "legal-law-events" and json.loads(got["a"][1]) == {"law_id": "L"}
    assert got["b"] == ("legal-content-events", None)
