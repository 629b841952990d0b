"""Streaming ingestion: restarts give the same tables, and round trips through the sinks."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lexflow.plans import io, law_tables
from lexflow.plans.publish import publish, stage, active_copy, _totals
from lexflow.streaming import ingest
from tests.compare import data_root


def _split_log(src, folder, parts, latest_first=False):
    table = pq.read_table(f"{src}/event_log.parquet")
    if latest_first:
        table = table.sort_by([("timestamp", "descending"), ("topic", "descending"), ("partition", "descending"),
                               ("offset", "descending")])
    n = table.num_rows
    step = (n + parts - 1) // parts
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return paths


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder,latest_first", [("sf0.01", False), ("odd", False), ("odd", True)])
def test_restart_gives_same_tables_as_batch(spark, folder, latest_first):
    d = os.path.join(data_root(), folder)
    scratch = tempfile.mkdtemp(prefix="ingest-test-")
    staged = os.path.join(scratch, "log")
    os.makedirs(staged)
    parts = _split_log(d, scratch, 4, latest_first)
    out = os.path.join(scratch, "out")
    laws = spark.read.parquet(f"{d}/laws.parquet")
    # First run sees two files, the restarted run the rest; a third run sees nothing new.
    for p in parts[:2]:
        os.link(p, os.path.join(staged, os.path.basename(p)))
    ingest.run_ingest(spark, staged, out, max_files_per_trigger=1)
    for p in parts[2:]:
        os.link(p, os.path.join(staged, os.path.basename(p)))
    ingest.run_ingest(spark, staged, out, max_files_per_trigger=1)
    first = ingest.fold_tables(spark, out, laws)
    ingest.run_ingest(spark, staged, out)
    again = ingest.fold_tables(spark, out, laws)
    batch = law_tables.replayed_tables(spark, d)
    cols = law_tables.LAW_OUTPUT
    assert _rows(first[0].select(*cols)) == _rows(batch[0].select(*cols)) == _rows(again[0].select(*cols))
    keys_c = ["law_id", "law_name_korean", "article_content"]
    assert _rows(first[1].select(*keys_c)) == _rows(batch[1].select(*keys_c))
    keys_a = ["law_key", "article_no", "law_id", "article_title", "article_content"]
    assert _rows(first[2].select(*keys_a)) == _rows(batch[2].select(*keys_a))
    stats = ingest.ingest_stats(spark, out).first()
    assert stats["laws_stored"] > 0 and stats["failed"] > 0


def test_failed_gate_keeps_active_colour(spark):
    d = os.path.join(data_root(), "sf0.001")
    root = tempfile.mkdtemp(prefix="publish-test-")
    standby = stage(law_tables.replayed_tables(spark, d), f"{root}/r/standby", spark)
    row = publish(spark, root, "r", standby, _totals(active_copy(spark, d)), "2026-04-01 00:00:00",
                  threshold=1000.0).first()
    assert row["active_after"] == "BLUE" and row["validation"] == "INVALID" and row["sync_status"] == "FAILED"


def test_event_log_round_trip(spark):
    d = os.path.join(data_root(), "odd")
    out = tempfile.mkdtemp(prefix="log-test-")
    written = io.write_event_log(spark, d, out_dir=out + "/log")
    from lexflow.plans.events import deduplicated
    src = deduplicated(spark, d)
    cols = ["event_id", "event_type", "event_time", "message_status", "retry_count", "max_retries", "data"]
    from lexflow.operators import envelopes as env
    from lexflow.sources import event_log
    back = env.decode_envelopes(event_log.read_written_log(spark, out + "/log"))
    assert back.filter(F.col("error").isNotNull()).count() == 0
    norm = [F.col(c) for c in cols[:-1]] + [F.to_json(F.from_json("data", "map<string,string>")).alias("data")]
    assert _rows(back.select(*norm)) == _rows(src.select(*norm))
    assert written.count() == src.count()


def test_document_json_round_trip(spark):
    d = os.path.join(data_root(), "odd")
    rows = io.document_json_io(spark, d, out_dir=tempfile.mkdtemp(prefix="json-test-") + "/docs").collect()
    assert len(rows) == pq.read_table(f"{d}/source_documents.parquet").num_rows
    assert all(r["same"] for r in rows)


def test_readers_follow_the_last_passing_publication(spark):
    from lexflow.plans.publish import active_colour, active_tables
    d = os.path.join(data_root(), "sf0.001")
    root = tempfile.mkdtemp(prefix="publish-test-")
    tables = law_tables.replayed_tables(spark, d)
    active = _totals(active_copy(spark, d))
    assert active_tables(spark, root) is None and active_colour(spark, root) == "BLUE"
    first = publish(spark, root, "r1", stage(tables, f"{root}/r1/standby", spark), active, "2026-04-01").first()
    assert (first["active_before"], first["active_after"]) == ("BLUE", "GREEN")
    n_first = active_tables(spark, root)["law_list"].count()
    failed = publish(spark, root, "r2", stage(tables, f"{root}/r2/standby", spark), active, "2026-04-01",
                     threshold=1000.0).first()
    assert (failed["active_before"], failed["active_after"]) == ("GREEN", "GREEN")
    assert active_colour(spark, root) == "GREEN"
    assert active_tables(spark, root)["law_list"].inputFiles()[0].startswith(f"file:{root}/r1/") or \
        f"{root}/r1/" in active_tables(spark, root)["law_list"].inputFiles()[0]
    assert active_tables(spark, root)["law_list"].count() == n_first
    second = publish(spark, root, "r3", stage(tables, f"{root}/r3/standby", spark), active, "2026-04-01").first()
    assert (second["active_before"], second["active_after"]) == ("GREEN", "BLUE")
    assert f"{root}/r3/" in active_tables(spark, root)["law_list"].inputFiles()[0]


def test_daily_producer_writes_keyed_events_and_batch_status(spark):
    from lexflow.operators import envelopes as env
    from lexflow.plans import daily
    from lexflow.sources import event_log
    d = os.path.join(data_root(), "odd")
    out = tempfile.mkdtemp(prefix="daily-test-") + "/run"
    rows = daily.daily_produce_events(spark, d, out_dir=out).collect()
    docs = pq.read_table(f"{d}/source_documents.parquet").to_pylist()
    by_topic = {}
    for r in rows:
        by_topic[r["topic"]] = by_topic.get(r["topic"], 0) + 1
    assert by_topic["legal-law-events"] == by_topic["legal-content-events"] <= len(docs)
    assert by_topic.get("legal-article-events", 0) <= sum(1 for x in docs if x["articles"])
    log = env.decode_envelopes(event_log.read_written_log(spark, out + "/event_log"))
    assert log.filter(F.col("error").isNotNull()).count() == 0
    status = [r["event_type"] for r in log.filter(F.col("topic") == "legal-batch-status").collect()]
    assert sorted(status) == ["BATCH_COMPLETED", "BATCH_STARTED"]
    keyed = log.filter(F.col("topic") != "legal-batch-status").filter(F.col("key").isNull()).count()
    assert keyed == 0


def test_staged_snapshot_matches_table_counts(spark):
    from lexflow.plans.publish import stage_snapshot
    d = os.path.join(data_root(), "odd")
    staged = {r["table_name"]: r for r in stage_snapshot(spark, d, out_dir=tempfile.mkdtemp() + "/s").collect()}
    counts = {r["table_name"]: r["row_count"] for r in law_tables.table_counts(spark, d).collect()}
    for name in ("law_list", "law_content", "law_articles"):
        assert staged[name]["standby_rows"] == counts[name]
    assert staged["law_list"]["carried_rows"] == staged["law_list"]["active_rows"]


def test_stream_keeps_the_first_copy_by_record_order(spark):
    from lexflow.plans.events import routed
    d = os.path.join(data_root(), "odd")
    scratch = tempfile.mkdtemp(prefix="exact-test-")
    staged = os.path.join(scratch, "log")
    os.makedirs(staged)
    # Files arrive latest first, so the first copy of an id can come in a later batch.
    for p in _split_log(d, scratch, 3, latest_first=True):
        os.link(p, os.path.join(staged, os.path.basename(p)))
    out = os.path.join(scratch, "out")
    ingest.run_ingest(spark, staged, out, max_files_per_trigger=1)
    cols = ["event_id", "topic", "partition", "offset", "event_time", "route", "data"]
    assert _rows(ingest.ingested_events(spark, out).select(*cols)) == _rows(routed(spark, d).select(*cols))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_dead_letters_equal_the_batch_query(spark, folder):
    from lexflow.operators import envelopes as env
    from lexflow.plans.events import decoded_log
    d = os.path.join(data_root(), folder)
    out = tempfile.mkdtemp(prefix="dl-test-") + "/out"
    ingest.run_ingest(spark, d, out, file_pattern="event_log.parquet")
    cols = ["original_topic", "original_partition", "original_offset", "original_key", "original_value", "error_code"]
    streamed = ingest.dead_letters(spark, out).select(*cols)
    assert _rows(streamed) == _rows(env.dead_letters(decoded_log(spark, d)).select(*cols))
    stats = ingest.ingest_stats(spark, out).first()
    assert stats["failed"] == streamed.count()
    from lexflow.plans.events import ingest_stats, routed
    assert stats.asDict() == ingest_stats(spark, d).first().asDict()
    status_log = ingest.job_status_log(spark, out).select("event_id")
    batch_status = routed(spark, d, []).filter(F.col("route") == "batch_status").select("event_id")
    assert _rows(status_log) == _rows(batch_status)
