"""The prefix trie of conversations: which beginnings they share, and what sharing them would save.

The trie is found from its leaves upwards. At each level, from the deepest, the conversations that end there
join the nodes that are left from below, with their last turns stripped; equal ones are one node, and its
figures are sums of what met there. Turns between which no conversation leaves or ends are stripped together. So a beginning that very many conversations share is summed where its rows lie,
before anything is shuffled, and copies of a conversation are one row from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize, run_location
from .mixing import word_count

#: A beginning of a conversation: its digest and its words.
_PATH = "array<struct<key:binary,words:bigint>>"
#: A run of turns: the digest, length and words of the beginning that it ends, and the words before each of its turns.
_RUNS = "array<struct<key:binary,depth:int,words:bigint,before:array<bigint>>>"


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id`` and ``path``: all beginnings of the conversation, the empty one first."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    said = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    listed = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("turn", said.alias("said"), word_count(text).alias("words")))).alias("turns"))
    if conversations is not None:
        listed = conversations.where("conv_id is not null").select("conv_id").distinct().join(listed, "conv_id", "left")
    start = F.array(F.struct(F.lit(b"").alias("key"), F.lit(0).cast("long").alias("words"))).cast(_PATH)
    path = F.aggregate(F.coalesce("turns", F.array()), start, lambda path, t: F.concat(path, F.array(F.struct(
        F.unhex(F.md5(F.concat(F.element_at(path, -1)["key"], t["said"]))).alias("key"),
        (F.element_at(path, -1)["words"] + t["words"]).alias("words")))).cast(_PATH))
    return listed.select("conv_id", path.alias("path"))


def _runs(paths: DataFrame) -> DataFrame:
    """``conv_id`` and ``path`` with the turns between which no conversation leaves or ends drawn together."""
    steps = paths.select("conv_id", F.posexplode("path").alias("depth", "p")).select("conv_id", "depth", "p.key", "p.words")
    shared = steps.groupBy("key").agg(F.count("*").alias("n"))
    listed = steps.join(shared, "key").groupBy("conv_id") \
        .agg(F.sort_array(F.collect_list(F.struct("depth", "key", "words", "n"))).alias("s")) \
        .withColumn("before", F.concat(F.array(F.lit(0).cast("long")), F.transform("s", lambda x: x["words"]))) \
        .withColumn("stops", F.transform(F.filter("s", lambda x: ~F.coalesce(
            F.get("s", x["depth"] + 1)["n"] == x["n"], F.lit(False))), lambda x: x["depth"]))

    def run(stop: Column, i: Column) -> Column:
        last = F.coalesce(F.get("stops", i - 1), F.lit(-1))
        end = F.get("s", stop)
        return F.struct(end["key"].alias("key"), stop.alias("depth"), end["words"].alias("words"),
                        F.slice("before", last + 2, stop - last).alias("before"))

    return listed.select("conv_id", F.transform("stops", run).cast(_RUNS).alias("path"))


def _same_conversations(paths: DataFrame) -> DataFrame:
    """``conv_id`` (smallest), ``n_convs`` and ``ends_sha256`` of each set of equal conversations.

    The ids of a set are hashed in order as they stream by. They are joined to long strings first, by many tasks, so
    that even a set with much of the table gives few rows to the task that hashes it.
    """
    kind = dict(paths.dtypes)["conv_id"]

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            runs = [(key, [i for _, i in run]) for key, run in
                    groupby(zip(b["key"].to_pylist(), b["conv_id"].to_pylist()), lambda x: x[0])]
            yield pa.RecordBatch.from_arrays([
                pa.array([k for k, _ in runs], pa.binary()), pa.array([ids[0] for _, ids in runs], b["conv_id"].type),
                pa.array([len(ids) for _, ids in runs], pa.int64()), pa.array([",".join(map(str, ids)) for _, ids in runs], pa.string())],
                names=["key", "conv_id", "n", "ids"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*done), (id_type, pa.int64(), pa.string()))], names=["conv_id", "n_convs", "ends_sha256"])

        key, done = None, []
        for b in batches:
            id_type = b["conv_id"].type
            for k, first, n, ids in zip(*(b[c].to_pylist() for c in ("key", "conv_id", "n", "ids"))):
                if k != key:
                    if key is not None:
                        done.append((least, total, digest.hexdigest()))
                    key, least, total, digest = k, first, 0, sha256()
                else:
                    digest.update(b",")
                total += n
                digest.update(ids.encode())
            if done:
                yield out()
                done = []
        if key is not None:
            done.append((least, total, digest.hexdigest()))
            yield out()

    ends = paths.select(F.element_at("path", -1)["key"].alias("key"), "conv_id")
    return ends.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id") \
        .mapInArrow(joined, f"key binary, conv_id {kind}, n long, ids string") \
        .repartition("key").sortWithinPartitions("key", "conv_id") \
        .mapInArrow(hashed, f"conv_id {kind}, n_convs long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node is a distinct sequence of the first ``depth`` turns; its members are the conversations that begin with
    it. Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes at or below it), ``saved_tokens`` (over these nodes, the words of a
    node's last text times its members but one) and ``ends_sha256`` (of the ids of the members that end here, in
    order, joined by commas).

    Turns go by ``turn``, null first; turns that tie go by a digest of what they say. A null role or text is empty,
    a repeated row a turn of its own. Rows without ``conv_id`` take no part. ``conversations`` may list ids, also of
    conversations without any turn; others are then left out. No conversation gives no node. One task holds a
    conversation as 24 bytes a turn. There is a Spark job for each time that a conversation parts from others, not for
    each turn; only conversations that are all beginnings of each other need as many jobs as turns.
    """
    spark = turns.sparkSession
    root = run_location(spark, "conversation_trie")
    paths = materialize(_paths(turns, conversations))
    distinct = materialize(_same_conversations(paths))
    _runs(paths.join(distinct, "conv_id", "left_semi")).join(distinct, "conv_id").withColumn("level", F.size("path") - 1) \
        .hint("rebalance", "level").write.partitionBy("level").parquet(f"{root}/ended")
    kind = dict(paths.dtypes)["conv_id"]
    ended = spark.read.schema(f"conv_id {kind}, n_convs long, ends_sha256 string, path {_RUNS}, level int") \
        .parquet(f"{root}/ended").withColumns({c: F.lit(0).cast("long") for c in ("children", "leaves", "saved")})
    left = ended.limit(0).drop("level")
    end = F.element_at("path", -1)
    for level in range(ended.agg(F.max("level")).first()[0] or 0, -1, -1):
        met = ended.where(F.col("level") == level).drop("level").unionByName(left)
        nodes = met.groupBy(end["key"].alias("key")).agg(
            F.first("path").alias("path"), F.min("conv_id").alias("conv_id"), F.max("ends_sha256").alias("ends_sha256"),
            *(F.sum(c).alias(c) for c in ("n_convs", "children", "leaves", "saved"))) \
            .withColumns({"leaves": F.greatest("leaves", F.lit(1)), "parent": F.get("path", F.size("path") - 2)["key"]})
        nodes.write.parquet(f"{root}/nodes/level={level}")
        left = spark.read.schema(nodes.schema).parquet(f"{root}/nodes/level={level}").select(
            "conv_id", "n_convs", F.lit(None).cast("string").alias("ends_sha256"),
            F.slice("path", 1, F.size("path") - 1).alias("path"), F.lit(1).cast("long").alias("children"), "leaves",
            (F.col("saved") + (F.col("n_convs") - 1) * (end["words"] - F.get(end["before"], F.lit(0)))).alias("saved"))
    runs = spark.read.schema(nodes.schema).parquet(f"{root}/nodes")
    parents = runs.select(F.col("key").alias("parent"), F.col("conv_id").alias("above"))
    each = runs.join(parents, "parent", "left").withColumn("end", end).select("*", F.posexplode("end.before").alias("i", "before"))
    last = F.col("i") == F.size("end.before") - 1
    return each.select(
        "conv_id", (F.col("end.depth") - F.size("end.before") + 1 + F.col("i")).cast("long").alias("depth"),
        F.when(F.col("i") == 0, F.col("above")).otherwise(F.col("conv_id")).alias("parent_conv_id"), "n_convs",
        F.when(last, F.col("children")).otherwise(1).alias("n_children"), F.col("leaves").alias("n_leaves"),
        (F.col("saved") + (F.col("n_convs") - 1) * (F.col("end.words") - F.col("before"))).alias("saved_tokens"),
        F.when(last & F.col("ends_sha256").isNotNull(), F.col("ends_sha256")).otherwise(F.sha2(F.lit(""), 256)).alias("ends_sha256"))
