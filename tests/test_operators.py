"""Operators on small rows built here, including odd ones (nulls, ties, empty input)."""

import datetime as dt

from pyspark.sql import functions as F

from lexflow.operators import jobs, partitions, quality
from lexflow.operators import upserts as up
from lexflow.operators import changes as chg
from lexflow.plans.publish import gate


def test_partition_skew_example(spark):
    m = spark.createDataFrame([("t", i, n, n * 1024) for i, n in enumerate([0, 1024, 2048, 9216])],
                              "topic string, partition int, messages long, size_bytes long")
    r = partitions.partition_skew(m).first()
    assert r["mean_mib"] == 3.0 and r["variance_mib"] == 12.5
    assert r["hot"] == [3] and r["cold"] == [1]
    adv = partitions.partition_advice(partitions.partition_skew(m)).first()["advice"]
    assert adv == ["hot_partitions"]


def test_key_balance_example(spark):
    """Law keys of ten ministries (101, 201, ..., 1001) over three MD5 buckets."""
    from lexflow.operators import keys
    laws = [500, 300, 800, 150, 200, 100, 180, 120, 90, 70]
    rows = [("t", f"L{m}-{i}", str(m)) for m, n in zip(range(101, 1002, 100), laws) for i in range(n)]
    df = spark.createDataFrame(rows, "topic string, law_id string, code string")
    keyed = df.select("topic", keys.law_key(F.col("law_id"), F.col("code"), F.lit(None).cast("timestamp"),
                                            F.lit("e")).alias("key"))
    r = partitions.bucket_balance(keyed, spark.createDataFrame([("t", 3)], "topic string, n int")).first()
    assert r["total"] == 2510 and (r["min"], r["max"]) == (620, 990)
    assert round(r["variance"], 2) == 24822.22 and round(r["score"], 2) == 98.42


def test_consumer_lag_example(spark):
    metrics = spark.createDataFrame([("t", 0, 0, 10)], "topic string, partition int, start_offset long, end_offset long")
    ts = dt.datetime(2026, 1, 1)
    commits = spark.createDataFrame([(1, "a", "t", 0, 4, ts), (2, "b", "t", 0, 12, ts), (3, "c", "t", 0, -1, ts)],
                                    "commit_id long, group_id string, topic string, partition int, "
                                    "committed_offset long, committed_at timestamp")
    extra = spark.createDataFrame([], "topic string, n int")
    got = {r["group_id"]: (r["committed_offset"], r["lag"]) for r in partitions.consumer_lag(commits, metrics, extra).collect()}
    assert got == {"a": (4, 6), "b": (12, 0), "c": (None, 10)}


def test_publication_gate_threshold(spark):
    def run(a, s):
        return gate(spark.createDataFrame([(a,)], "total long"), spark.createDataFrame([(s,)], "total long")).first()
    assert run(100, 95)["passed"] and not run(100, 94)["passed"]
    r = run(0, 0)
    assert r["passed"] and r["ratio"] is None


def test_plan_replay_delays(spark):
    ts = dt.datetime(2026, 1, 1)
    rows = [(i, "j", "FAILED", ts + dt.timedelta(minutes=i), "TimeoutError: slow") for i in range(5)]
    df = spark.createDataFrame(rows, "update_id long, job_id string, status string, updated_at timestamp, "
                                     "error_details string")
    got = [(r["attempt"], r["replay"], r["delay_seconds"]) for r in jobs.plan_replays(df).orderBy("attempt").collect()]
    assert got == [(0, True, 300), (1, True, 600), (2, True, 1200), (3, False, None), (4, False, None)]


def test_quality_score_example(spark):
    rows = [(f"e{i:02d}", ("L", "M", "name", "2026-01-01")) for i in range(19)] + [("e99", ("L", "M", "", "2026-01-01"))]
    ev = spark.createDataFrame(rows, "event_id string, p struct<law_id:string, law_master_no:string, "
                                     "law_name:string, enforcement_date:string>")
    r = quality.quality_score(ev, quality.quality_issues(ev)).first()
    assert (r["total"], r["valid"], r["passed"], r["issue_total"]) == (20, 19, True, 1)
    assert r["first_issues"] == ["e99:law_name:missing"]
    empty = ev.limit(0)
    r = quality.quality_score(empty, quality.quality_issues(empty)).first()
    assert r["score"] == 0.0 and not r["passed"]


def _law_changes(spark, rows):
    ev = spark.createDataFrame(
        [("law", data, dt.datetime(2026, 1, 1) + dt.timedelta(hours=h), 0, off) for data, h, off in rows],
        "route string, data string, event_time timestamp, partition int, offset long")
    return chg.law_changes(ev)


def test_upsert_laws_rules_and_split(spark):
    laws = spark.createDataFrame(
        [("A", "old", "abbr", dt.date(2020, 1, 1), "code", dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1))],
        "law_id string, law_name_korean string, law_abbr_name string, promulgation_date date, ministry_code string, "
        "created_at timestamp, updated_at timestamp")
    c = [('{"law_id":"A","law_name":"new","promulgation_date":"2026-01-05"}', 1, 1),
         ('{"law_id":"B","law_name":"b1","promulgation_date":"20260102"}', 2, 2),
         ('{"law_id":"B","law_name":null,"promulgation_date":"2026-02-01"}', 3, 3)]
    whole = up.upsert_laws(laws, _law_changes(spark, c))
    got = {r["law_id"]: r for r in whole.collect()}
    assert got["A"]["law_name_korean"] == "new" and got["A"]["law_abbr_name"] is None
    assert got["A"]["promulgation_date"] == dt.date(2020, 1, 1) and got["A"]["ministry_code"] == "code"
    assert got["A"]["created_at"] == dt.datetime(2025, 1, 1)
    assert got["B"]["law_name_korean"] is None and got["B"]["promulgation_date"] == dt.date(2026, 1, 2)
    step = up.upsert_laws(up.upsert_laws(laws, _law_changes(spark, c[:2])), _law_changes(spark, c[2:]))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, step.select(*whole.columns).collect()))
    twice = up.upsert_laws(whole, _law_changes(spark, c))
    assert sorted(map(tuple, whole.drop("updated_at").collect())) == \
        sorted(map(tuple, twice.select(*whole.columns).drop("updated_at").collect()))


def test_three_failures_in_a_row_raise_one_alert(spark):
    from lexflow.operators.alerts import escalate_failures
    # Made-up outcomes: two failures, a success, four failures, a success, three failures.
    kinds = "FFSFFFFSFFF"
    rows = [(0, i, "BATCH_FAILED" if k == "F" else "BATCH_COMPLETED", None if i == 4 else f"job{i}") for i, k in enumerate(kinds)]
    outcomes = spark.createDataFrame(rows, "partition int, offset long, event_type string, job_id string") \
        .selectExpr("*", "timestamp_seconds(offset div 2) AS event_time")
    got = sorted((r["offset"], r["job_ids"], r["failures"]) for r in escalate_failures(outcomes).collect())
    assert got == [(5, ["job3", None, "job5"], 4), (10, ["job8", "job9", "job10"], 3)]
    assert escalate_failures(outcomes.limit(2)).count() == escalate_failures(outcomes.limit(0)).count() == 0


def test_only_changed_wordings_are_amendments(spark):
    from lexflow.operators.changes import article_amendments
    texts = ["a", "a", "a ", "a", "b"]  # a changed space counts, and so does the way back
    rows = [("L", "1", "t", x, i) for i, x in enumerate(texts)] + [("L", "2", "t", "a", 9), ("M", "1", "t", "b", 1), ("M", "1", "u", "b", 2)]
    changes = spark.createDataFrame(rows, "law_key string, article_no string, article_title string, article_content string, at long") \
        .selectExpr("*", "struct(timestamp_seconds(at) AS event_time, 0 AS partition, at AS offset, 0 AS pos) AS ord")
    got = sorted(tuple(r)[:7] for r in article_amendments(changes).collect())
    assert got == [("L", "1", 1, "t", "t", "a", "a "), ("L", "1", 2, "t", "t", "a ", "a"), ("L", "1", 3, "t", "t", "a", "b"),
                   ("M", "1", 1, "t", "u", "b", "b")]
