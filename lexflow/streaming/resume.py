"""Keep the law tables up to date in successive runs, each reading only what was added since the last.

One folder holds the stream's checkpoint and what each run left: the event ids it has applied, its dead letters, job
status events and tables, and for every law the first and the last change so far. Those two changes are all that the
law list needs of the past, also when an event arrives late; rows of the other tables carry the order of their last
change themselves. Texts are long, so only rows that share their key with others are shuffled. A run counts once its file in ``runs`` is there,
written last; what a run left that was stopped before is not read, and the next one does its work again.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import changes as chg
from ..operators import envelopes as env
from ..operators import upserts as up
from ..plans.events import ingest_counts
from ..schemas import CONSUMED_TOPICS
from ..session import materialize, path_exists, write_once
from . import ingest

TABLES = ["law_list", "law_content", "law_articles"]
#: Columns of changes that tables take from a key's last change only.
LAST_ONLY = {"law_name", "law_type", "ministry_name", "law_name_korean", "article_title", "article_content"}
#: Marks of repeated keys are bits in up to so many 64-bit numbers, which go to every task (at most some 60 MB).
MARK_WORDS = 1 << 20
COUNTERS = ["processed", "failed", "laws_stored", "contents_stored", "articles_stored"]


def finished_runs(spark: SparkSession, store: str) -> list[dict]:
    """What each finished run recorded, in order: ``run``, ``folder``, ``last_batch``, ``records`` and the counters."""
    if not path_exists(spark, f"{store}/runs"):
        return []
    return sorted((json.loads(r[0]) for r in spark.read.text(f"{store}/runs").collect()), key=lambda r: r["run"])


def _counting(runs: list[dict]) -> list[dict]:
    """The runs whose events, dead letters and changes count: those since the last full replay."""
    return runs[max((i for i, r in enumerate(runs) if r["replay"]), default=0):]


def _left(spark: SparkSession, runs: list[dict], name: str) -> DataFrame | None:
    return spark.read.parquet(*(f"{r['folder']}/{name}" for r in runs)) if runs else None


def run_tables(spark: SparkSession, run: dict) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The law list, content and article tables as a run left them."""
    return tuple(spark.read.parquet(f"{run['tables']}/{name}").drop(*up.VERSION_COLUMNS) for name in TABLES)


def first_and_last(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The changes that decide a table's rows: of each key, the first and the last.

    If they are two, the first has no LAST_ONLY columns: tables take these from the last change alone.
    """
    rest = [c for c in changes.columns if c not in keys]
    early = F.struct(*(F.lit(None).cast(t).alias(c) if c in LAST_ONLY else F.col(c) for c, t in changes.dtypes if c not in keys))
    found = changes.groupBy(*keys).agg(F.min_by(early, "ord").alias("a"), F.max_by(F.struct(*rest), "ord").alias("b"))
    both = F.when(F.col("a.ord").eqNullSafe(F.col("b.ord")), F.array("b")).otherwise(F.array("a", "b"))
    return found.select(*keys, F.explode(both).alias("c")).select(*keys, "c.*").select(changes.columns)


def mark_repeated(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``repeated``, which is false only for rows that no other row shares its ``keys`` with.

    Only hashes of the keys are shuffled. Those that occur more than once set a bit in a table of fixed size at most;
    a row may also find its bit set by another key, the more so the more keys repeat.
    """
    word, bit = F.pmod("h", F.lit(MARK_WORDS)).alias("word"), F.shiftrightunsigned("h", 58).cast("int")
    several = rows.select(F.xxhash64(*keys).alias("h")).groupBy("h").agg(F.count("*").alias("n")).where("n > 1")
    marks = materialize(several.select(word, bit.alias("bit")).groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")))
    return rows.withColumn("h", F.xxhash64(*keys)).select("*", word, bit.alias("bit")).join(F.broadcast(marks), "word", "left") \
        .select(*rows.columns, F.coalesce(F.getbit("bits", "bit") == 1, F.lit(False)).alias("repeated"))


def _updated(versions: DataFrame, keys: list[str]) -> DataFrame:
    """The latest version of each key; rows that are alone with theirs pass as they are."""
    marked = mark_repeated(versions, keys)
    return marked.where("not repeated").drop("repeated").unionByName(up.latest_versions(marked.where("repeated").drop("repeated"), keys))


def _first_events(rows: DataFrame) -> DataFrame:
    """Of each ``event_id`` the first new row's ``at`` and ``r``, and as ``before`` where it was applied."""
    new = F.when(F.col("applied").isNull(), F.col("at"))
    return rows.groupBy("event_id").agg(F.min_by("r", new).alias("r"), F.min(new).alias("at"),
                                        F.max(F.when(F.col("applied"), F.col("at"))).alias("before"))


def _new_events(records: DataFrame, applied: DataFrame | None) -> DataFrame | None:
    """The first record of each event id that no run has applied; None if an applied one had an earlier copy.

    Most ids have one record; only the records of others are grouped.
    """
    rows = records.where(F.col("error").isNull()).select(
        "event_id", F.struct(*env.RECORD_ORDER).alias("at"), F.lit(None).cast("boolean").alias("applied"), F.struct(
            "event_type", "event_time", "error", F.when(F.col("topic").isin(CONSUMED_TOPICS), F.col("data")).alias("data")).alias("r"))
    if applied is not None:
        rows = rows.unionByName(applied.select("event_id", "at", F.lit(True).alias("applied")), allowMissingColumns=True)
    rows = mark_repeated(rows, ["event_id"])
    found = materialize(_first_events(rows.where("repeated")))
    if applied is not None and found.where("at < before").limit(1).count():
        return None
    alone = rows.where("not repeated and applied is null").select("event_id", "r", "at")
    events = alone.unionByName(found.where("before is null and at is not null").select("event_id", "r", "at"))
    return events.select("event_id", "at", "at.*", "r.*")


def apply_new_records(spark: SparkSession, store: str, base: tuple[DataFrame, DataFrame, DataFrame],
                      tables_folder: str | None = None) -> dict | None:
    """Bring the tables of ``store`` up to date with the records that its stream has stored; returns the run.

    ``base`` are the tables before the first run. Without new records there is no run, and None is returned. The
    tables equal those of one replay of all records, however these were dealt to runs. Should an event that was
    applied turn up in an earlier record, the stored records are all read once more. Of two runs at once, one
    ends with a FileExistsError and leaves nothing that counts. The tables go to ``tables_folder``, if given.
    """
    runs = finished_runs(spark, store)
    records, past = ingest.stored_records(spark, store), _counting(runs)
    if runs:
        records = records.where(F.col("batch_id") > runs[-1]["last_batch"])
    last_batch, n = records.agg(F.max("batch_id"), F.count_distinct(*env.RECORD_ID)).first()
    if last_batch is None:
        return None
    events = _new_events(records, _left(spark, past, "applied"))
    replay = events is None
    if replay:
        records, past = ingest.stored_records(spark, store), []
        events = _new_events(records, None)
    folder = f"{store}/run-{uuid.uuid4().hex}"
    run = {"run": len(runs) + 1, "folder": folder, "tables": tables_folder or f"{folder}/tables", "last_batch": last_batch,
           "replay": replay, "records": n, "table_rows": 0}
    events = env.route_events(events)
    letters, known = env.dead_letters(records.where("rejected")), _left(spark, past, "dead_letters")
    if known is not None:
        letters = letters.join(known, ["original_topic", "original_partition", "original_offset"], "left_anti")
    letters.write.parquet(f"{folder}/dead_letters", compression="zstd")
    events.select("event_id", "at").write.parquet(f"{folder}/applied", compression="zstd")
    ingest.status_rows(events).write.parquet(f"{folder}/job_status_log", compression="zstd")
    laws, content, articles = base
    changes = chg.law_changes(events)
    if past:
        changes = changes.unionByName(spark.read.parquet(f"{past[-1]['folder']}/changes/law_list"))
        content, articles = (spark.read.parquet(f"{past[-1]['tables']}/{name}") for name in TABLES[1:])
    else:
        content, articles = up.stored_versions(content), up.stored_versions(articles)
    first_and_last(changes, ["law_id"]).write.parquet(f"{folder}/changes/law_list", compression="zstd")
    tables = (up.upsert_laws(laws, spark.read.parquet(f"{folder}/changes/law_list")),
              _updated(content.unionByName(up.change_versions(chg.content_changes(events))), up.CONTENT_KEYS),
              _updated(articles.unionByName(up.change_versions(chg.article_changes(events))), up.ARTICLE_KEYS))
    for name, table in zip(TABLES, tables):
        table.write.parquet(f"{run['tables']}/{name}", compression="zstd")
        run["table_rows"] += spark.read.parquet(f"{run['tables']}/{name}").count()
    counts = ingest_counts(events, spark.read.parquet(f"{folder}/dead_letters")).first()
    for c in COUNTERS:  # a full replay also has what earlier runs have counted
        run[c] = counts[c] - (sum(r[c] for r in runs) if replay else 0)
    write_once(spark, f"{store}/runs/{run['run']:06d}", json.dumps(run))
    return run


def dead_letters(spark: SparkSession, store: str) -> DataFrame:
    """The dead-letter table: what each run set aside, once per log position."""
    return _left(spark, _counting(finished_runs(spark, store)), "dead_letters")


def job_status_log(spark: SparkSession, store: str) -> DataFrame:
    """The job status log: the batch-status events of each run."""
    return _left(spark, _counting(finished_runs(spark, store)), "job_status_log")
