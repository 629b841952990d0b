"""Self-join of texts on the Jaccard similarity of their word n-gram sets, exact at any size.

1. Texts with the same set are one node. A set can only have a partner if enough of its n-grams occur
   in another set; counting this over ranges of the n-gram hashes leaves few sets.
2. Each n-gram of those sets names the smallest set that has it. Two similar sets agree on most of these
   names, so they meet at the name that most n-grams of one of them give (see ``_meeting_points``).
3. Where sets meet, they go into a prefix tree, n-grams that most sets have first. A set runs through the
   tree once, sharing the overlap of common beginnings, and only if it isn't linked to all the others yet.
4. The links that join sets found so far to others give the connected components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from ..tables import load
from .components import connected_components
from .exact_dedup import row_key, without_rows
from .words import mix, ngram_sets, use_small_batches

#: N-grams that one task compares at a time, about.
RANGE_GRAMS = 2_000_000
TREE_GRAMS = 2_000_000


def set_key(grams: np.ndarray) -> int:
    """A signed 64-bit name for a set of n-gram hashes."""
    return int(mix(mix(grams, 1).sum(dtype=np.uint64, keepdims=True), len(grams)).view(np.int64)[0])


def _in_ranges(sets: Iterable[tuple[int, np.ndarray]], bits: int, kind: str) -> Iterator[pa.RecordBatch]:
    """Deal the n-grams of (key, set) pairs out by their first ``bits`` bits; of each, ``kind`` is kept."""
    def out() -> pa.RecordBatch:
        grams, size = np.concatenate(held), np.array([len(g) for g in held])
        part = (grams >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(grams), np.int64)
        order = np.argsort(part, kind="stable")
        owner = np.repeat(np.arange(len(held)), size)[order]
        part, grams = part[order], grams[order].astype(kind)
        names = np.array(keys, np.int64)
        edges = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True])
        rows = []
        for a, b in zip(edges[:-1], edges[1:]):
            runs = np.flatnonzero(np.r_[True, owner[a + 1:b] != owner[a:b - 1]])
            rows.append((part[a], names[owner[a:b][runs]].tobytes(),
                         np.diff(np.r_[runs, b - a]).astype(np.int32).tobytes(), grams[a:b].tobytes()))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*rows), (pa.int64(), pa.binary(), pa.binary(), pa.binary()))], names=["part", "keys", "sizes", "grams"])

    keys, held, total, seen = [], [], 0, set()
    for key, grams in sets:
        if len(grams) and key not in seen:
            seen.add(key), keys.append(key), held.append(grams)
            total += len(grams)
        if total >= 1 << 20:
            yield out()
            keys, held, total, seen = [], [], 0, set()
    if held:
        yield out()


_RANGES = "part long, keys binary, sizes binary, grams binary"


def _gathered(group: pd.DataFrame, kind: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, the place of each n-gram's key among them, and the n-grams of one range; repeated sets count once."""
    keys = np.frombuffer(b"".join(group["keys"]), np.int64)
    sizes = np.frombuffer(b"".join(group["sizes"]), np.int32)
    grams = np.frombuffer(b"".join(group["grams"]), kind)
    names, first = np.unique(keys, return_index=True)
    once = np.zeros(len(keys), bool)
    once[first] = True
    keep = np.repeat(once, sizes)
    return names, np.repeat(np.searchsorted(names, keys), sizes)[keep], grams[keep]


def _bits(total: int) -> int:
    return max(0, (max(total, 1) // RANGE_GRAMS).bit_length())


def _may_have_partner(docs: DataFrame, width: int, percent: int, total: int) -> DataFrame:
    """Keys of the sets of which at least ``percent`` of the n-grams occur in another set."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _in_ranges(((set_key(g), g) for b in batches for g in ngram_sets(b["text"], width)), bits, "uint32")

    def count(group: pd.DataFrame) -> pd.DataFrame:
        names, owner, grams = _gathered(group, "uint32")
        order = np.argsort(grams)
        same = grams[order][1:] == grams[order][:-1]
        shared = np.zeros(len(grams), bool)
        shared[order] = np.r_[False, same] | np.r_[same, False]
        n = np.bincount(owner, minlength=len(names)).astype(np.int32)
        found = np.bincount(owner[shared], minlength=len(names)).astype(np.int32)
        part = names & ((1 << bits) - 1)
        picks = [(p, part == p) for p in np.unique(part)]
        return pd.DataFrame([(p, names[i].tobytes(), n[i].tobytes(), found[i].tobytes()) for p, i in picks],
                            columns=["part", "keys", "n", "shared"])

    def judge(group: pd.DataFrame) -> pd.DataFrame:
        keys, n, shared = (np.frombuffer(b"".join(group[c]), t)
                           for c, t in (("keys", np.int64), ("n", np.int32), ("shared", np.int32)))
        names, at = np.unique(keys, return_inverse=True)
        return pd.DataFrame({"key": names[100 * np.bincount(at, shared) >= percent * np.bincount(at, n)]})

    bits = _bits(total)
    return docs.select("text").mapInArrow(deal, _RANGES).groupBy("part") \
        .applyInPandas(count, "part long, keys binary, n binary, shared binary").groupBy("part") \
        .applyInPandas(judge, "key long")


def _meeting_points(sets: DataFrame, percent: int, total: int) -> DataFrame:
    """``key`` and ``point``: sets as similar as ``percent`` have a point in common.

    A point of a set is the smallest key that has one of its n-grams; its votes are the set's n-grams that
    name it. At threshold t, similar sets x and y differ in at most d = |y| (1 - t) / t n-grams, so the point
    with most votes in x has at most d votes fewer than the first in y: y goes to all such points. If votes
    are so scattered that x's first point may be missing in y, both go to all their points.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _in_ranges(((k.as_py(), np.frombuffer(g.as_buffer(), np.uint64))
                               for b in batches for k, g in zip(b["key"], b["grams"])), bits, "uint64")

    def vote(group: pd.DataFrame) -> pd.DataFrame:
        names, owner, grams = _gathered(group, "uint64")
        order = np.lexsort((owner, grams))
        grams, owner = grams[order], owner[order]
        first = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
        holders = np.diff(np.r_[first, len(grams)])
        point, shared = np.repeat(owner[first], holders), np.repeat(holders > 1, holders)
        pairs, votes = np.unique(owner[shared] * len(names) + point[shared], return_counts=True)
        return pd.DataFrame({"key": names[pairs // len(names)], "point": names[pairs % len(names)], "votes": votes})

    bits = _bits(total)
    votes = sets.select("key", "grams").mapInArrow(deal, _RANGES).groupBy("part") \
        .applyInPandas(vote, "key long, point long, votes long").groupBy("key", "point").agg(F.sum("votes").alias("votes"))
    most = F.max("votes").over(Window.partitionBy("key"))
    t = percent / 100
    differ = F.col("n") * ((1 - t) / t) + 1
    return votes.withColumn("most", most).join(sets.select("key", "n"), "key") \
        .where((F.col("votes") >= F.col("most") - differ) | (F.col("most") <= differ * (1 + 1 / t))) \
        .select("key", "point", "n")


def _prefix_tree(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The prefix tree of sorted arrays in their order: its n-grams node by node, where each node's begin, and
    the first set below each node and the first one after these."""
    nodes: list[tuple[int, int, int, int]] = []
    path: list[tuple[int, int, int]] = []
    for j in range(len(sets) + 1):
        common = 0
        if 0 < j < len(sets):
            k = min(len(sets[j - 1]), len(sets[j]))
            differ = sets[j - 1][:k] != sets[j][:k]
            at = int(differ.argmax())
            common = at if differ[at] else k
        while path and path[-1][2] > common:
            lo, start, end = path.pop()
            nodes.append((lo, j, max(start, common), end))
            if start < common:
                path.append((lo, start, common))
        if j < len(sets) and len(sets[j]) > common:
            path.append((j, common, len(sets[j])))
    lo, hi, start, end = np.array(nodes).T
    grams = np.concatenate([sets[i][a:b] for i, _, a, b in nodes])
    return grams, np.cumsum(end - start) - (end - start), lo, hi


def link_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between similar distinct sets, enough to connect all that similar pairs connect.

    One pass over the tree gives a set's overlap with all others. Sets that are linked already need no pass for
    each other, so the most typical set goes first, then those outside the largest component.
    """
    size = np.array([len(s) for s in sets])
    _, gram, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), size)
    able, left = np.ones(len(sets), bool), 0
    while able.sum() != left:  # a set has no partner if too few of its n-grams occur in others that may have one
        left = able.sum()
        holders = np.bincount(gram[able[owner]], minlength=len(holders))
        able &= 100 * np.bincount(owner[holders[gram] > 1], minlength=len(sets)) >= percent * size
    if left < 2:
        return []
    rank = np.empty(len(holders), np.int64)
    rank[np.argsort(-holders, kind="stable")] = np.arange(len(holders))
    ranked = [np.sort(r) for r in np.split(rank[gram], np.cumsum(size)[:-1])]
    order = np.array(sorted(np.flatnonzero(able).tolist(), key=lambda i: ranked[i].astype(">u4").tobytes()))
    typical = (np.bincount(owner, holders[gram]) / size)[order]
    ranked, size = [ranked[i] for i in order], size[order]
    grams, starts, lo, hi = _prefix_tree(ranked)

    group, links = np.arange(len(order)), []
    has, todo = np.zeros(len(holders), np.int32), np.ones(len(order), bool)
    i = int(typical.argmax())
    while True:
        has[ranked[i]] = 1
        found = np.add.reduceat(has[grams], starts)
        has[ranked[i]] = 0
        common = np.cumsum(np.bincount(lo, found, len(order) + 1) - np.bincount(hi, found, len(order) + 1))[:-1]
        near = np.flatnonzero((100 * common >= percent * (size[i] + size - common)) & (group != group[i]))
        joined, first = np.unique(group[near], return_index=True)
        links += [(int(order[i]), int(order[j])) for j in near[first]]
        group[np.isin(group, joined)] = group[i]
        todo[i] = False
        rest = np.flatnonzero(todo & (group != np.bincount(group[todo], minlength=1).argmax()))
        if not len(rest):
            return links
        i = int(rest[typical[rest].argmax()])


def _links(sets: DataFrame, meetings: DataFrame, percent: int) -> DataFrame:
    """Edges ``a``, ``b`` between the keys of similar sets that meet.

    A point where very many sets meet is split: each pair of its parts is compared by a task of its own.
    """
    sizes = meetings.groupBy("point").agg(F.count("*").alias("sets"), F.sum("n").alias("grams")).where("sets > 1")
    parts = F.ceil(F.col("grams") / TREE_GRAMS).cast("long")
    placed = meetings.join(sizes.select("point", parts.alias("parts")), "point") \
        .withColumn("mine", F.pmod(F.xxhash64("key"), "parts")) \
        .withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)"))) \
        .select("key", "point", F.least("mine", "other").alias("p"), F.greatest("mine", "other").alias("q"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        keys = group["key"].to_numpy()
        links = link_sets([np.frombuffer(g, np.uint64) for g in group["grams"]], percent) if len(keys) > 1 else []
        return pd.DataFrame([(keys[a], keys[b]) for a, b in links], columns=["a", "b"])

    return placed.join(sets.select("key", "grams"), "key").groupBy("point", "p", "q").applyInPandas(compare, "a long, b long")


def similar_texts(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """For each row: ``doc_id``, ``n_shingles`` (size of its set of ``width``-word n-grams) and ``component_id``.

    Two texts link when their sets' intersection is at least ``percent`` per cent of the union;
    ``component_id`` is the smallest id that links reach. Texts with fewer words have one n-gram, all their
    words; null, empty and blank texts have none and link with nothing. Words compare by 64-bit hashes.
    Rows may repeat ids or whole texts; null ids count as largest.
    """
    use_small_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            got = [(set_key(g), len(g)) for g in ngram_sets(b["text"], width)]
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array([k for k, _ in got], pa.int64()),
                                              pa.array([n for _, n in got], pa.int64())], names=["doc_id", "key", "n"])

    id_type = rows.dtypes[0][1]
    nodes = materialize(rows.mapInArrow(measure, f"doc_id {id_type}, key long, n long"))
    total = nodes.agg(F.sum("n")).first()[0] or 0
    firsts = nodes.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    chosen = materialize(firsts.join(_may_have_partner(rows, width, percent, total), "key").select("key", "first"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            want = b["key"].to_pylist()
            got = [(k, g) for k, g in zip(want, ngram_sets(b["text"], width)) if set_key(g) == k]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in got], pa.int64()), pa.array([len(g) for _, g in got], pa.int64()),
                 pa.array([g.tobytes() for _, g in got], pa.binary())], names=["key", "n", "grams"])

    sets = rows.join(chosen, F.col("doc_id").eqNullSafe(F.col("first"))).select("key", "text") \
        .mapInArrow(gather, "key long, n long, grams binary").dropDuplicates(["key"])
    sets = materialize(sets)
    meetings = materialize(_meeting_points(sets, percent, sets.agg(F.sum("n")).first()[0] or 0))
    linked = connected_components(_links(sets, meetings, percent)).withColumnRenamed("node", "key")
    least = linked.join(firsts, "key").groupBy("component").agg(F.min("first").alias("least"))
    names = firsts.join(linked, "key", "left").join(least, "component", "left").where("copies > 1 or least is not null") \
        .select("key", F.coalesce("least", "first").alias("component_id"))
    return nodes.join(names, "key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_similar(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``docs`` with one row, that of the smallest id, for each component of similar texts.

    Texts without words are similar to none and all stay, but for repeats of the same row.
    """
    key = row_key(F.col(id_col), F.xxhash64(text_col))
    named = docs.select(F.struct(F.col(id_col).isNull().alias("last"), F.col(id_col).alias("id"), key.alias("key"))
                        .alias("doc_id"), F.col(text_col).alias("text"))
    lost = similar_texts(named, width, percent).where("doc_id != component_id").select(F.col("doc_id.key").alias("_key"))
    return without_rows(docs, key, lost)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the component of texts that share nine tenths of their three-word n-grams."""
    return similar_texts(load(spark, data_dir, "documents"), width=3, percent=90)
