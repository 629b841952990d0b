"""Staging, checking and publishing a new snapshot of the law tables (write-audit-publish).

The active copy is whatever the latest row of the publication state table
points at. A run writes the standby copy to a fresh folder, never over the
active one, counts its rows, and appends a state row. The row counts once a file
for its version names the run; only one run can make that file. Readers switch only
when the row says the gate passed, and keep the old tables otherwise.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..operators import upserts as up
from ..session import path_exists, run_location, write_once
from ..sources.event_log import table_stream_location
from ..streaming import ingest, resume
from ..tables import load
from .law_tables import (LAW_OUTPUT, REPLAYED_LAWS_SQL, TABLE_COUNTS_SQL, UPSERT_LAWS_SQL, count_tables,
                         replayed_tables)

GATE_THRESHOLD = 0.95
COLOURS = ("BLUE", "GREEN")
DEFAULT_ACTIVE = "BLUE"
TABLE_KEYS = {"law_list": ["law_id"], "law_content": ["law_id", "article_no", "paragraph_no", "item_no"],
              "law_articles": ["law_key", "article_no", "paragraph_no", "item_no", "subitem_no"]}


def active_copy(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The stored laws with empty content and article tables."""
    return load(spark, data_dir, "laws"), up.empty_content(spark), up.empty_articles(spark)


def _totals(tables) -> DataFrame:
    counts = count_tables(*tables)
    return counts.filter(F.col("table_name") == "total").select(F.col("row_count").alias("total"))


def gate(active_total: DataFrame, standby_total: DataFrame, threshold: float = GATE_THRESHOLD) -> DataFrame:
    """One row: totals, their ratio and whether the standby passes."""
    a = active_total.select(F.col("total").alias("active_total"))
    s = standby_total.select(F.col("total").alias("standby_total"))
    return a.crossJoin(s).select(
        "active_total", "standby_total",
        F.when(F.col("active_total") > 0, F.col("standby_total") / F.col("active_total")).alias("ratio"),
        F.when(F.col("active_total") == 0, F.lit(True))
        .otherwise(F.col("standby_total") >= F.lit(threshold) * F.col("active_total")).alias("passed"))


def stage(tables, folder: str, spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the standby tables to ``folder`` (a new location) and read them back."""
    paths = ingest.write_tables(tables, folder)
    return tuple(spark.read.parquet(paths[n]) for n in ("law_list", "law_content", "law_articles"))


def stage_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the standby copy (active copy plus the log's changes) and compare it with the active copy."""
    active = active_copy(spark, data_dir)
    standby = stage(replayed_tables(spark, data_dir, materialized=True),
                    (out_dir or run_location(spark, "snapshot")) + "/standby", spark)
    rows = None
    for (name, keys), a, s in zip(TABLE_KEYS.items(), active, standby):
        carried = s.join(a.select(*keys), [s[k].eqNullSafe(a[k]) for k in keys], "left_semi")
        r = (a.agg(F.count("*").alias("active_rows"))
             .crossJoin(s.agg(F.count("*").alias("standby_rows")))
             .crossJoin(carried.agg(F.count("*").alias("carried_rows")))
             .select(F.lit(name).alias("table_name"), "active_rows", "standby_rows", "carried_rows"))
        rows = r if rows is None else rows.unionByName(r)
    return rows


def publication_gate(spark: SparkSession, data_dir: str, threshold: float = GATE_THRESHOLD) -> DataFrame:
    """Whether the standby copy has at least ``threshold`` of the active copy's rows."""
    return gate(_totals(active_copy(spark, data_dir)), _totals(replayed_tables(spark, data_dir)), threshold)


class PublicationConflict(RuntimeError):
    """Another run has published since this one started."""


def publication_log(spark: SparkSession, root: str) -> DataFrame | None:
    """The state rows of all publications under ``root`` (None before the first)."""
    if not path_exists(spark, f"{root}/versions"):
        return None
    made = spark.read.text(f"{root}/versions").select(
        F.split("value", " ")[0].cast("long").alias("version"), F.split("value", " ")[1].alias("run_id"))
    return spark.read.parquet(f"{root}/publication_state").join(made, ["version", "run_id"], "left_semi")


def current_state(spark: SparkSession, root: str) -> Row | None:
    """The latest publication state row (None before the first publication)."""
    st = publication_log(spark, root)
    if st is None:
        return None
    return st.agg(F.max_by(F.struct("*"), "version").alias("s")).first()["s"]


def active_colour(spark: SparkSession, root: str) -> str:
    """The colour readers use now: the latest state row's, or BLUE before any publication."""
    st = current_state(spark, root)
    return st["active_color"] if st is not None else DEFAULT_ACTIVE


def active_tables(spark: SparkSession, root: str) -> dict[str, DataFrame] | None:
    """The law tables readers should use: those of the latest state row that passed the
    gate (None before the first passing publication). A failed run never changes this."""
    st = publication_log(spark, root)
    if st is None:
        return None
    last = st.filter(F.col("validation") != "INVALID").agg(F.max_by(F.struct("tables_path"), "version").alias("t")).first()["t"]
    if last is None or last["tables_path"] is None:
        return None
    return {n: spark.read.parquet(f"{last['tables_path']}/{n}").drop(*up.VERSION_COLUMNS) for n in TABLE_KEYS}


def publish(spark: SparkSession, root: str, run_id: str, standby_tables, active_total: DataFrame,
            as_of: str, active_before: str | None = None, threshold: float = GATE_THRESHOLD,
            based_on: int | None = None) -> DataFrame:
    """Gate the written standby copy and append the state row that flips (or keeps) the pointer.

    ``based_on`` is the version that was current when the run started (0 before the first; by default the current
    one). If another run has published since, this one stops with a PublicationConflict and readers see nothing of it.
    """
    previous = current_state(spark, root)
    current = 0 if previous is None else previous["version"]
    version = (current if based_on is None else based_on) + 1
    if version <= current:
        raise PublicationConflict(f"version {version} of {root} was published by {previous['run_id']}")
    if active_before is None:
        active_before = previous["active_color"] if previous is not None else DEFAULT_ACTIVE
    standby_color = COLOURS[1] if active_before == COLOURS[0] else COLOURS[0]
    verdict = gate(active_total, _totals(standby_tables), threshold)
    row = verdict.select(
        F.lit(version).cast("long").alias("version"), F.lit(run_id).alias("run_id"),
        F.lit(active_before).alias("active_before"),
        F.when(F.col("passed"), F.lit(standby_color)).otherwise(F.lit(active_before)).alias("active_after"),
        F.when(F.col("passed"), F.lit(standby_color)).otherwise(F.lit(active_before)).alias("active_color"),
        F.lit(f"{root}/{run_id}/standby").alias("tables_path"),
        "active_total", "standby_total",
        F.when(F.col("passed"), "VALID").otherwise("INVALID").alias("validation"),
        F.when(F.col("passed"), "COMPLETED").otherwise("FAILED").alias("sync_status"),
        F.lit(as_of).cast("timestamp").alias("published_at"))
    _commit(spark, root, version, run_id, row)
    return (publication_log(spark, root).filter(F.col("version") == version)
            .select("active_before", "active_after", "active_total", "standby_total", "validation", "sync_status"))


def _commit(spark: SparkSession, root: str, version: int, run_id: str, row: DataFrame) -> None:
    """Append a state row, then make it count."""
    row.write.mode("append").parquet(f"{root}/publication_state")
    try:
        write_once(spark, f"{root}/versions/{version:08d}", f"{version} {run_id}")
    except FileExistsError as e:
        raise PublicationConflict(f"version {version} of {root} was published meanwhile") from e


def roll_back(spark: SparkSession, root: str, as_of: str) -> bool:
    """Put readers back on the colour and tables from before the last publication that switched them.

    Appends a state row of its own and leaves all files. False, and no row, if there is no such publication; one that
    was rolled back before does not count again.
    """
    log = publication_log(spark, root)
    rows = [] if log is None else sorted(log.collect(), key=lambda r: r["version"])
    seen: list[Row | None] = [None]  # the publications that readers could go back to, the one they see last
    for r in rows:
        if r["validation"] == "ROLLED_BACK":
            seen.pop()
        elif r["validation"] == "VALID":
            seen.append(r)
    if len(seen) == 1:
        return False
    now, before = seen[-1], seen[-2]
    version, run_id = rows[-1]["version"] + 1, new_run_id()
    colour = now["active_before"]
    row = log.where(F.col("version") == now["version"]).withColumns({
        "version": F.lit(version).cast("long"), "run_id": F.lit(run_id), "active_before": F.lit(now["active_color"]),
        "active_after": F.lit(colour), "active_color": F.lit(colour),
        "tables_path": F.lit(None if before is None else before["tables_path"]).cast("string"),
        "active_total": F.col("standby_total"), "standby_total": F.col("active_total"),
        "validation": F.lit("ROLLED_BACK"), "sync_status": F.lit("COMPLETED"), "published_at": F.lit(as_of).cast("timestamp")})
    _commit(spark, root, version, run_id, row)
    return True


def new_run_id() -> str:
    return f"run-{uuid.uuid4().hex}"


def starting_tables(spark: SparkSession, root: str, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What a run builds on: the tables published last under ``root``, else the stored laws."""
    published = active_tables(spark, root)
    return tuple(published.values()) if published else active_copy(spark, data_dir)


def publish_new_records(spark: SparkSession, root: str, log_folder: str, base: tuple[DataFrame, DataFrame, DataFrame],
                        as_of: str, file_pattern: str | None = None) -> DataFrame:
    """Apply what the log has got since the last run under ``root`` to a standby copy, check it, and switch readers.

    ``base`` are the law tables before the first run. Published tables keep their files. The run stops with a
    PublicationConflict if another one publishes under ``root`` meanwhile.
    """
    run_id, previous = new_run_id(), current_state(spark, root)
    published, folder, store = active_tables(spark, root), f"{root}/{run_id}/standby", f"{root}/ingest"
    active = tuple(published.values()) if published else base
    ingest.run_ingest(spark, log_folder, store, file_pattern=file_pattern)
    run = resume.apply_new_records(spark, store, base, folder)
    if run is None:
        runs = resume.finished_runs(spark, store)
        standby = stage(resume.run_tables(spark, runs[-1]) if runs else active, folder, spark)
    else:
        standby = resume.run_tables(spark, run)
    return publish(spark, root, run_id, standby, _totals(active), as_of, based_on=0 if previous is None else previous["version"])


def publish_law_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         as_of: str = "2026-04-01 00:00:00") -> DataFrame:
    """Ingest the log into a standby copy, check it, and flip the active pointer if it passes.

    A later run with the same ``out_dir`` goes on from there (see publish_new_records).
    """
    folder, pattern = table_stream_location(spark, data_dir)
    return publish_new_records(spark, out_dir or run_location(spark, "publication"), folder, active_copy(spark, data_dir), as_of, pattern)


def _read_log(spark: SparkSession, data_dir: str, store: str) -> None:
    """Let the stream of ``store`` read what the event log has got since it last did."""
    folder, pattern = table_stream_location(spark, data_dir)
    ingest.run_ingest(spark, folder, store, file_pattern=pattern)


def ingest_event_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drain the event log as a stream and return the law list.

    Below ``out_dir`` each run leaves the three law tables, its dead letters, its job status events and its counters
    (see ``lexflow.streaming.resume``); a later run goes on from there.
    """
    store = out_dir or run_location(spark, "ingest")
    _read_log(spark, data_dir, store)
    base = active_copy(spark, data_dir)
    resume.apply_new_records(spark, store, base)
    runs = resume.finished_runs(spark, store)
    return (resume.run_tables(spark, runs[-1]) if runs else base)[0].select(*LAW_OUTPUT)


def _drained(spark: SparkSession, data_dir: str) -> str:
    """The folder of a new ingestion run that has read the whole event log."""
    out = run_location(spark, "ingest")
    _read_log(spark, data_dir, out)
    return out


def ingest_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records that streaming ingestion set aside, once per log position."""
    return ingest.dead_letters(spark, _drained(spark, data_dir))


def job_status_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch-status events that streaming ingestion has recorded."""
    return ingest.job_status_log(spark, _drained(spark, data_dir))


# Reference SQL: streaming ingestion ends in the same law list as the batch replay.
INGEST_EVENT_LOG_SQL = UPSERT_LAWS_SQL

PUBLICATION_GATE_SQL = r"""
WITH a AS (SELECT count(*) AS active_total FROM laws),
s AS (SELECT row_count AS standby_total FROM (""" + TABLE_COUNTS_SQL + r""") WHERE table_name = 'total')
SELECT active_total, standby_total, CASE WHEN active_total > 0 THEN standby_total / active_total END AS ratio,
  CASE WHEN active_total = 0 THEN true ELSE standby_total >= 0.95 * active_total END AS passed
FROM a, s
"""

STAGE_SNAPSHOT_SQL = r"""
WITH c AS (""" + TABLE_COUNTS_SQL + r""")
SELECT table_name, CASE WHEN table_name = 'law_list' THEN (SELECT count(*) FROM laws) ELSE 0 END AS active_rows,
  row_count AS standby_rows,
  CASE WHEN table_name = 'law_list' THEN (SELECT count(*) FROM (""" + REPLAYED_LAWS_SQL + r""") r
                                          WHERE r.law_id IN (SELECT law_id FROM laws)) ELSE 0 END AS carried_rows
FROM c WHERE table_name <> 'total'
"""

PUBLISH_LAW_SNAPSHOT_SQL = r"""
SELECT 'BLUE' AS active_before, CASE WHEN passed THEN 'GREEN' ELSE 'BLUE' END AS active_after, active_total,
  standby_total, CASE WHEN passed THEN 'VALID' ELSE 'INVALID' END AS validation,
  CASE WHEN passed THEN 'COMPLETED' ELSE 'FAILED' END AS sync_status
FROM (""" + PUBLICATION_GATE_SQL + r""")
"""
