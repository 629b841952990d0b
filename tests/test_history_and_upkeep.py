"""Law versions, full synchronisation, validation, retention and topic migration on small rows and over odd tables."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from lexflow.operators import consistency, history, log_upkeep
from lexflow.operators.jobs import fold_job_status
from lexflow.plans import full_sync
from lexflow.plans import log_upkeep as jobs
from lexflow.sources.event_log import LOG_COLUMNS, read_written_log
from lexflow.tables import load

CHANGE = ("law_id string, law_name string, law_type string, ministry_name string, enforcement_date date, "
          "ord struct<event_time:timestamp,partition:int,offset:bigint,pos:int>")
LAW = "law_id string, law_name_korean string, law_type_name string, ministry_name string, enforcement_date date"
RECORD = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"


def _day(n):
    return dt.datetime(2026, 1, n, tzinfo=dt.timezone.utc)


def test_a_return_to_old_values_is_a_new_version(spark):
    # Laws made up for the test: "a" is stored and changes, repeats itself and changes back; "b" comes with the log.
    laws = spark.createDataFrame([("a", "one", None, None, None), ("c", None, None, None, None)], LAW)
    names = [("a", "one", 1), ("a", "two", 2), ("a", "two", 3), ("a", "one", 4), ("b", None, 5)]
    changes = spark.createDataFrame([(i, n, None, None, None, (_day(d), 0, d, 0)) for i, n, d in names], CHANGE)
    got = sorted((r["law_id"], r["version"], r["law_name_korean"], r["valid_from"] and r["valid_from"].day,
                  r["valid_to"] and r["valid_to"].day, r["is_current"]) for r in history.law_versions(laws, changes).collect())
    assert got == [("a", 1, "one", None, 2, False), ("a", 2, "two", 2, 4, False), ("a", 3, "one", 4, None, True),
                   ("b", 1, None, 5, None, True), ("c", 1, None, None, None, True)]


def test_retention_keeps_keyless_records_and_drops_deleted_keys(spark):
    topic = "legal-cdc-laws"
    rows = [(topic, 0, 0, _day(1), b"k", b"1"), (topic, 0, 1, _day(1), b"k", b"2"), (topic, 0, 2, _day(1), b"gone", b"1"),
            (topic, 0, 3, _day(1), b"gone", None), (topic, 0, 4, _day(1), None, b"x"), (topic, 1, 0, _day(1), b"k", b"3"),
            ("legal-dlq", 0, 0, _day(1), None, b"old"), ("legal-dlq", 0, 1, _day(9), None, b"new"), ("other", 0, 0, _day(1), None, None)]
    log = spark.createDataFrame(rows + rows[:2], RECORD)
    kept = log_upkeep.retained_records(log, "2026-02-05 00:00:00")
    assert sorted((r["topic"], r["partition"], r["offset"]) for r in kept.collect()) == [
        (topic, 0, 1), (topic, 0, 4), (topic, 1, 0), ("legal-dlq", 0, 1), ("other", 0, 0)]
    assert log_upkeep.retained_records(kept, "2026-02-05 00:00:00").count() == kept.count()


def test_migrated_topics_keep_every_record_and_the_order_of_keys(spark, odd, tmp_path):
    moved = jobs.migrate_topics(spark, odd, str(tmp_path / "log")).collect()
    topics = {r["topic"].removesuffix("-v2") for r in moved}
    log = {(r["topic"], r["partition"], r["offset"]): r for r in load(spark, odd, "event_log").collect() if r["topic"] in topics}
    assert moved and {(r["topic"].removesuffix("-v2"), r["old_partition"], r["old_offset"]) for r in moved} == set(log)
    written = {(r["topic"], r["partition"], r["offset"]): r for r in read_written_log(spark, str(tmp_path / "log")).select(*LOG_COLUMNS).collect()}
    assert len(written) == len(moved) == len(log)
    offsets, places, order = defaultdict(list), defaultdict(set), defaultdict(list)
    for r in sorted(moved, key=lambda r: r["offset"]):
        old, new = log[r["topic"].removesuffix("-v2"), r["old_partition"], r["old_offset"]], written[r["topic"], r["partition"], r["offset"]]
        assert (old["timestamp"], old["key"], old["value"]) == (new["timestamp"], new["key"], new["value"])
        offsets[r["topic"], r["partition"]].append(r["offset"])
        if old["key"] is not None:
            key = (r["topic"], bytes(old["key"]))
            places[key].add(r["partition"])
            order[key].append((old["timestamp"], r["old_partition"], r["old_offset"]))
    assert all(o == list(range(len(o))) for o in offsets.values())
    assert all(len(p) == 1 for p in places.values()) and all(o == sorted(o) for o in order.values())


def test_full_sync_leaves_tables_mark_and_unusable_responses(spark, odd, tmp_path):
    out = str(tmp_path / "sync")
    rows = full_sync.full_law_sync(spark, odd, out).collect()
    laws, articles = (spark.read.parquet(f"{out}/tables/{t}") for t in ("law_list", "law_articles"))
    mark = spark.read.parquet(f"{out}/sync_updates").first()
    assert laws.columns == [c for c in load(spark, odd, "laws").columns]
    assert (mark["sync_type"], mark["total_laws_count"], mark["total_articles_count"]) == ("FULL", laws.count(), articles.count())
    assert sum(r["listed"] for r in rows) == laws.count() and sum(r["article_count"] for r in rows) == articles.count()
    reasons = spark.read.parquet(f"{out}/unusable_responses")
    assert reasons.filter(F.col("reason").isNull()).count() == 0
    assert reasons.filter("http_status != 200").count() == load(spark, odd, "api_responses").filter("http_status != 200").count()


def test_validation_is_recorded_as_a_job(spark, odd, tmp_path):
    found = full_sync.validate_law_tables(spark, odd, str(tmp_path / "v")).count()
    job = fold_job_status(spark.read.parquet(str(tmp_path / "v" / "job_updates"))).collect()
    assert [(j["job_type"], j["status"], j["error_count"]) for j in job] == [("VALIDATION", "SUCCESS", found)]


def test_tables_that_fit_together_have_no_issues(spark):
    laws = spark.createDataFrame([("a", None, None, None, None), ("A", "x", None, None, None)], LAW)
    content = laws.filter("law_id = 'a'")
    articles = spark.createDataFrame([("A",), ("A",)], "law_key string")
    assert consistency.table_issues(laws, content, articles).count() == 0
    orphan = spark.createDataFrame([("A ",), ("A ",)], "law_key string")
    assert sorted(map(tuple, consistency.table_issues(laws, content, orphan).collect())) == [
        ("A", "law_without_text", 1), ("A ", "articles_without_law", 2)]


def test_articles_are_exported_in_numerical_order(spark):
    laws = spark.createDataFrame([("a", "n", None, None, None)], LAW)
    numbers = ["10", "", "2", "02", "x", "123456789012345678901234567890123456789012"]
    articles = spark.createDataFrame([("b", n, "t", " body \n") for n in numbers],
                                     "law_key string, article_no string, article_title string, article_content string")
    none = spark.createDataFrame([], "law_id string, article_content string")
    rows = {r["id"]: r for r in full_sync.law_documents(laws, none, articles).collect()}
    assert [a["article_no"] for a in rows["b"]["articles"]] == ["02", "2", "10", numbers[-1], "", "x"]
    assert rows["a"]["articles"] == [] and rows["b"]["title"] is None
