"""Runs that build on earlier ones, and input that must not end or falsify them."""

import glob
import os

import pytest
from pyspark.sql import functions as F
from lexflow.plans import daily, publish
from lexflow.sources import event_log
from lexflow.streaming import ingest


def files(root):
    return {f: os.path.getmtime(f) for f in glob.glob(f"{root}/**/standby/**/*.parquet", recursive=True)}


def test_second_publication_builds_on_the_first(spark, tmp_path):
    data, root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), str(tmp_path / "p")
    first = publish.publish_law_snapshot(spark, data, root).first()
    before, rows = files(root), publish.active_tables(spark, root)["law_list"].count()
    second = publish.publish_law_snapshot(spark, data, root).first()
    assert (first["active_after"], second["active_before"], second["active_after"]) == ("GREEN", "GREEN", "BLUE")
    assert second["active_total"] == first["standby_total"]
    assert before.items() <= files(root).items() and len(files(root)) > len(before)
    assert publish.active_tables(spark, root)["law_list"].count() >= rows


def test_damaged_records_end_the_run(spark, tmp_path):
    folder = tmp_path / "records" / "batch_id=0" / "rejected=false"
    folder.mkdir(parents=True)
    (folder / "part-0.parquet").write_bytes(b"made up for this test: not a Parquet file")
    with pytest.raises(Exception):
        laws = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "laws.parquet"))
        ingest.fold_tables(spark, str(tmp_path), laws)[0].collect()


def test_produced_events_go_on_from_the_end_of_the_log(spark, tmp_path):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    daily.daily_produce_events(spark, data, out_dir=str(tmp_path / "d"))
    at = ["topic", "partition"]
    old = spark.read.parquet(f"{data}/event_log.parquet").groupBy(*at).agg(F.max("offset").alias("end"))
    new = event_log.read_written_log(spark, str(tmp_path / "d" / "event_log")).groupBy(*at).agg(
        F.min("offset").alias("first"), F.max("offset").alias("last"), F.count("*").alias("n"))
    for r in new.join(old, at, "left").collect():
        assert r["first"] == (-1 if r["end"] is None else r["end"]) + 1 and r["last"] - r["first"] + 1 == r["n"]


def test_two_daily_runs_never_share_a_position(spark, tmp_path):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for _ in range(2):
        daily.daily_law_refresh(spark, data, out_dir=str(tmp_path))
    logs = glob.glob(f"{tmp_path}/*/produced/event_log")
    at = [r for log in logs for r in event_log.read_written_log(spark, log).select("topic", "partition", "offset").collect()]
    assert len(logs) == 2 and len(at) == len(set(at)) > 0
