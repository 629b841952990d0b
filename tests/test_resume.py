"""Ingestion in successive runs, and publications that exclude each other."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from lexflow.plans import law_tables, publish
from lexflow.plans.events import dead_letters, dedup_events, ingest_stats, routed
from lexflow.session import write_once
from lexflow.streaming import ingest, resume
from lexflow.streaming.first_events import emit_first_events, first_events


def rows(df):
    return Counter(map(repr, map(tuple, df.collect())))


@pytest.mark.parametrize("in_order", [True, False])
def test_successive_runs_equal_one_replay(spark, tmp_path, in_order):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    log = pq.read_table(f"{data}/event_log.parquet")
    log = log.sort_by([(c, "ascending" if in_order else "descending") for c in ("timestamp", "topic", "partition", "offset")])
    if not in_order:  # earlier copies of events come in later runs
        log = log.take([i for part in range(3) for i in range(part, log.num_rows, 3)])
    (tmp_path / "log").mkdir()
    store, base, step = str(tmp_path / "store"), publish.active_copy(spark, data), log.num_rows // 3 + 1
    runs = []
    for i in range(3):
        pq.write_table(log.slice(i * step, step), tmp_path / "log" / f"part-{i}.parquet")
        read = ingest.run_ingest(spark, str(tmp_path / "log"), store)
        assert read["records"] == min(step, log.num_rows - i * step)
        runs.append(resume.apply_new_records(spark, store, base))
        assert 0 < runs[-1]["records"] <= step
    assert ingest.run_ingest(spark, str(tmp_path / "log"), store)["records"] == 0
    assert resume.apply_new_records(spark, store, base) is None
    assert [r["run"] for r in runs] == [1, 2, 3] and any(r["replay"] for r in runs) != in_order

    tables, batch = resume.run_tables(spark, runs[-1]), law_tables.replayed_tables(spark, data)
    for got, want in zip(tables, batch):
        columns = [c for c in want.columns if c not in ("created_at", "updated_at")]
        assert rows(got.select(columns)) == rows(want.select(columns))
        assert rows(got.select("created_at", "updated_at")) == rows(want.select("created_at", "updated_at"))
    stats = ingest_stats(spark, data).first()
    assert {c: sum(r[c] for r in runs) for c in resume.COUNTERS} == stats.asDict()
    assert rows(resume.dead_letters(spark, store)) == rows(dead_letters(spark, data))
    status = routed(spark, data).where("route = 'batch_status'").select("event_id")
    assert rows(resume.job_status_log(spark, store).select("event_id")) == rows(status)
    assert runs[-1]["table_rows"] == sum(t.count() for t in tables)


def test_a_run_that_was_stopped_is_done_again(spark, tmp_path, monkeypatch):
    data, store = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), str(tmp_path / "store")
    base = publish.active_copy(spark, data)
    ingest.run_ingest(spark, data, store, file_pattern="event_log.parquet")
    with monkeypatch.context() as m:
        m.setattr(resume, "write_once", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            resume.apply_new_records(spark, store, base)
    assert resume.finished_runs(spark, store) == []
    run = resume.apply_new_records(spark, store, base)
    assert run["run"] == 1 and run["processed"] == ingest_stats(spark, data).first()["processed"]


def test_only_one_writer_makes_a_file(spark, tmp_path):
    write_once(spark, f"{tmp_path}/v/1", "first")
    with pytest.raises(FileExistsError):
        write_once(spark, f"{tmp_path}/v/1", "second")
    assert (tmp_path / "v" / "1").read_text() == "first" and os.listdir(tmp_path / "v") == ["1"]


def test_only_one_writer_makes_a_file_in_a_mounted_store(spark, tmp_path):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("fs.viewfs.mounttable.once.link./store", f"file://{tmp_path}")
    write_once(spark, "viewfs://once/store/v/1", "first")
    with pytest.raises(FileExistsError):
        write_once(spark, "viewfs://once/store/v/1", "second")
    assert (tmp_path / "v" / "1").read_text() == "first"
    assert [f for f in os.listdir(tmp_path / "v") if not f.startswith(".")] == ["1"]


def test_of_two_publications_at_once_one_wins(spark, tmp_path):
    data, root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), str(tmp_path)
    tables = publish.active_copy(spark, data)
    total = publish._totals(tables)
    for run in ("a", "b", "c"):
        publish.stage(tables, f"{root}/{run}/standby", spark)
    publish.publish(spark, root, "a", tables, total, "2026-04-01", based_on=0)
    with pytest.raises(publish.PublicationConflict):  # started before a had published
        publish.publish(spark, root, "b", tables, total, "2026-04-01", based_on=0)
    # Both saw the same current version, and the other one's file appears just before this one's.
    write_once(spark, f"{root}/versions/00000002", "2 other")
    with pytest.raises(publish.PublicationConflict):
        publish.publish(spark, root, "c", tables, total, "2026-04-01", based_on=1)
    assert [r["run_id"] for r in publish.publication_log(spark, root).collect()] == ["a"]
    assert publish.active_colour(spark, root) == "GREEN"


def test_roll_back_goes_to_the_copy_before(spark, tmp_path):
    data, root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), str(tmp_path)
    laws, content, articles = publish.active_copy(spark, data)
    assert not publish.roll_back(spark, root, "2026-04-01")
    for run, n in (("a", 9), ("b", 8), ("c", 1)):  # the third fails the check
        tables = publish.stage((laws.limit(n), content, articles), f"{root}/{run}/standby", spark)
        publish.publish(spark, root, run, tables, publish._totals((laws.limit(8), content, articles)), "2026-04-01")
    seen = [(publish.active_colour(spark, root), publish.active_tables(spark, root)["law_list"].count())]
    for _ in range(2):
        assert publish.roll_back(spark, root, "2026-04-02")
        tables = publish.active_tables(spark, root)
        seen.append((publish.active_colour(spark, root), tables and tables["law_list"].count()))
    assert seen == [("BLUE", 8), ("GREEN", 9), ("BLUE", None)] and not publish.roll_back(spark, root, "2026-04-03")
    assert publish.publication_log(spark, root).count() == 5


def test_stream_emits_each_event_once(spark, tmp_path):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    log = pq.read_table(f"{data}/event_log.parquet").sort_by([(c, "ascending") for c in ("timestamp", "topic", "partition", "offset")])
    (tmp_path / "log").mkdir()
    step, out = log.num_rows // 4 + 1, str(tmp_path / "out")
    for stop in (1, 3, 4, 4):  # stopped and started again, the last time without new records
        for i in range(stop):
            if not (tmp_path / "log" / f"part-{i}.parquet").exists():
                pq.write_table(log.slice(i * step, step), tmp_path / "log" / f"part-{i}.parquet")
        emit_first_events(spark, str(tmp_path / "log"), out, max_files_per_trigger=1)
    columns = ["event_id", "topic", "partition", "offset", "event_type"]
    assert rows(first_events(spark, out).select(columns)) == rows(dedup_events(spark, data).select(columns))


def test_the_first_of_two_changes_keeps_no_text(spark):
    changes = spark.sql("SELECT 'a' AS law_id, 'text' || id AS article_content, id AS enforcement_date, struct(id AS at) AS ord FROM range(3)")
    one = changes.where("enforcement_date = 1").selectExpr("'b' AS law_id", "article_content", "enforcement_date", "ord")
    kept = resume.first_and_last(changes.unionByName(one), ["law_id"])
    assert sorted(map(tuple, kept.select("law_id", "enforcement_date", "article_content").collect())) == [
        ("a", 0, None), ("a", 2, "text2"), ("b", 1, "text1")]


def test_only_rows_that_share_their_key_are_grouped(spark, monkeypatch):
    grouped, latest = [], resume.up.latest_versions
    monkeypatch.setattr(resume.up, "latest_versions", lambda versions, keys: grouped.append(versions) or latest(versions, keys))
    rows_of = """SELECT law, no, text, timestamp_seconds(at) AS created_at, timestamp_seconds(at) AS updated_at,
        struct(timestamp_seconds(at) AS event_time, at AS offset) AS ord, false AS dated FROM VALUES """
    once = ", ".join(f"('law {i}', NULL, 'once', 1)" for i in range(500))
    twice = "('a', NULL, 'new', 3), ('a', NULL, 'old', 2), ('b', '1', 'x', 1), ('b', '2', 'y', 1)"
    updated = resume._updated(spark.sql(f"{rows_of} {once}, {twice} AS made(law, no, text, at)"), ["law", "no"])
    assert updated.count() == 503 and updated.where("text = 'once'").count() == 500
    kept = updated.where("text <> 'once'").selectExpr("law", "no", "text", "unix_seconds(created_at)", "unix_seconds(updated_at)")
    assert sorted(map(str, map(tuple, kept.collect()))) == ["('a', None, 'new', 2, 3)", "('b', '1', 'x', 1, 1)", "('b', '2', 'y', 1, 1)"]
    assert sorted(r["text"] for r in grouped[0].collect()) == ["new", "old"]
