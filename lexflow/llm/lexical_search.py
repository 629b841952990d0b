"""Exact ranked search for the documents that best match each of a set of items by their weighted terms.

A score is an inner product: an item has the weight of each of its terms, a document a saturated count of it. Both
sides get a tree. Each node holds, for every term, the largest value of any item or document below it, so that the
product of two nodes bounds the score of every pair below them. The search goes down both trees at once and leaves
a pair of nodes as soon as its bound is below the weakest k-th score that the node's items have so far. The first
k-th scores come from a part of the documents; with them, most of the others are never scored.

Documents keep their place: each task builds the tree over its own, and only what may be among the best is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize, run_location
from ..tables import load
from .words import span_hashes, text_chunks, use_small_batches, word_spans

#: Items that are searched for at a time; their terms go to all tasks.
ITEM_BLOCK = 4096
#: Documents under one tree, documents in a leaf, and children of a node of either tree.
TREE_DOCUMENTS = 8192
LEAF_DOCUMENTS = 4
CHILDREN = 8
#: Terms that a node tells apart; with more, several share a number, which only loosens the bounds.
COLUMNS = 16_384
#: One document in so many is searched first, for the k-th scores.
FIRST_LOOK = 16

#: Bytes that are not part of a term: ASCII but for digits and letters.
BETWEEN_TERMS = np.ones(256, bool)
BETWEEN_TERMS[128:] = BETWEEN_TERMS[48:58] = BETWEEN_TERMS[65:91] = BETWEEN_TERMS[97:123] = False

_FOUND = "item long, doc_id long, score long"


def text_terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, hashes of all terms, terms before each text) of runs of texts; A-Z count as a-z."""
    for first, raw, offsets in text_chunks(texts):
        starts, ends, before = word_spans(raw, offsets, BETWEEN_TERMS)
        yield first, span_hashes(raw, starts, ends), before


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        terms = [np.unique(h[i:j]).tobytes() for _, h, before in text_terms(b["text"]) for i, j in zip(before[:-1], before[1:])]
        yield pa.RecordBatch.from_arrays([b["item"], pa.array(terms, pa.binary())], names=["item", "terms"])


def _counted(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Of each text with a term: ``n`` (its terms), and the numbers of the ``terms`` in the vocabulary with their ``tf``."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for b in batches:
            rows, n, terms, counts = [], [], [], []
            for first, hashes, before in text_terms(b["text"]):
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hits = np.flatnonzero(known[at] == hashes)
                text = np.searchsorted(before, hits, "right") - 1
                pairs, tf = np.unique(text * len(known) + at[hits], return_counts=True)
                edges = np.searchsorted(pairs, np.arange(len(before)) * len(known))
                which, tf = (pairs % len(known)).astype("<u4"), tf.astype("<u4")
                for i in np.flatnonzero(np.diff(before)).tolist():
                    rows.append(first + i), n.append(int(before[i + 1] - before[i]))
                    terms.append(which[edges[i]:edges[i + 1]].tobytes()), counts.append(tf[edges[i]:edges[i + 1]].tobytes())
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"].take(pa.array(rows, pa.int64())), pa.array(n, pa.int64()), pa.array(terms, pa.binary()),
                 pa.array(counts, pa.binary())], names=["doc_id", "n", "terms", "tf"])

    return docs.mapInArrow(count, "doc_id long, n long, terms binary, tf binary")


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of a task's documents hold each term."""
    df = np.zeros(0, np.int64)
    for b in batches:
        more = np.bincount(np.frombuffer(b"".join(b["terms"].to_pylist()), "<u4"), minlength=len(df))
        more[:len(df)] += df
        df = more
    terms = np.flatnonzero(df)
    yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(df[terms])], names=["term", "df"])


class ItemTree:
    """Items by their terms; each node has the largest weight of any of its items for each column."""

    def __init__(self, items: list[np.ndarray], weights: np.ndarray):
        self.items, self.weights = items, weights
        self.columns = min(len(weights), COLUMNS)
        holders = np.bincount(np.concatenate(items), minlength=len(weights))
        rank = np.argsort(np.argsort(-holders, kind="stable"))
        # Items that share their most common terms are neighbours.
        order = sorted(range(len(items)), key=lambda i: np.sort(rank[items[i]]).astype(">u4").tobytes())
        level = []
        for i in order:
            columns, at = np.unique(items[i] % self.columns, return_inverse=True)
            level.append((columns, np.bincount(at, weights[items[i]], len(columns)), [i], []))
        while len(level) > CHILDREN:
            level = [self._above(level[i:i + CHILDREN]) for i in range(0, len(level), CHILDREN)]
        self.top = level

    @staticmethod
    def _above(nodes: list[tuple]) -> tuple:
        columns = np.unique(np.concatenate([n[0] for n in nodes]))
        most = np.zeros(len(columns))
        for n in nodes:
            at = np.searchsorted(columns, n[0])
            most[at] = np.maximum(most[at], n[1])
        return columns, most, [i for n in nodes for i in n[2]], nodes


class DocumentTree:
    """A batch of documents; ``values`` are their saturated counts of ``terms``, those of document i from ``first[i]``."""

    def __init__(self, ids: np.ndarray, first: np.ndarray, terms: np.ndarray, values: np.ndarray, tree: ItemTree):
        # Documents that the same items like are neighbours, the best liked first.
        owner = np.repeat(np.arange(len(ids)), np.diff(first))
        liked = np.zeros((len(tree.top), len(ids)))
        for g, node in enumerate(tree.top):
            has = np.zeros(tree.columns)
            has[node[0]] = node[1]
            liked[g] = np.bincount(owner, has[terms % tree.columns] * values, len(ids))
        order = np.lexsort((-liked.max(axis=0), liked.argmax(axis=0)))
        size = np.diff(first)[order]
        self.first = np.concatenate([[0], np.cumsum(size)])
        take = np.repeat(first[:-1][order] - self.first[:-1], size) + np.arange(len(terms))
        self.ids, self.terms, self.values = ids[order], terms[take], values[take]
        leaf = np.repeat(np.arange(len(ids)) // LEAF_DOCUMENTS, size)
        most = np.zeros((-(-len(ids) // LEAF_DOCUMENTS), tree.columns), np.float32)  # exact: values are below 2 ** 24
        np.maximum.at(most.reshape(-1), leaf * tree.columns + self.terms % tree.columns, self.values.astype(np.float32))
        self.most = [most]
        while len(self.most[-1]) > CHILDREN:
            self.most.append(np.maximum.reduceat(self.most[-1], np.arange(0, len(self.most[-1]), CHILDREN), axis=0))

    def scores(self, leaves: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents (by place) of the leaves, and their scores for an item with these term weights."""
        docs = (leaves[:, None] * LEAF_DOCUMENTS + np.arange(LEAF_DOCUMENTS)).ravel()
        docs = docs[docs < len(self.ids)]
        start, size = self.first[docs], self.first[docs + 1] - self.first[docs]
        ends = np.cumsum(size)
        take = np.repeat(start - ends + size, size) + np.arange(ends[-1])
        sums = np.concatenate([[0], np.cumsum(weights[self.terms[take]] * self.values[take])])
        return docs, sums[ends] - sums[ends - size]


def search_trees(tree: ItemTree, docs: DocumentTree, k: int, weakest: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(item, document ids, scores) of up to ``k`` documents for each item, none with a score below ``weakest``.

    Documents that are left out score less than the k-th of the item, or as much with a larger id.
    """
    weakest = weakest.copy()
    weights = np.zeros(len(tree.weights), np.int64)
    todo = [(node, len(docs.most) - 1, np.arange(len(docs.most[-1]))) for node in tree.top]
    while todo:
        (columns, most, items, children), level, nodes = todo.pop()
        bound = docs.most[level][np.ix_(nodes, columns)].astype(float) @ most
        near = (bound >= max(1, weakest[items].min()))
        nodes, bound = nodes[near], bound[near]
        if not len(nodes):
            continue
        if children or level:
            if level:
                nodes = (nodes[:, None] * CHILDREN + np.arange(CHILDREN)).ravel()
                nodes = nodes[nodes < len(docs.most[level - 1])]
            todo += [(node, max(level - 1, 0), nodes) for node in children or [(columns, most, items, children)]]
            continue
        item = items[0]
        weights[tree.items[item]] = tree.weights[tree.items[item]]
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        order, step = np.argsort(-bound, kind="stable"), 4
        while len(order):
            found, score = docs.scores(nodes[order[:step]], weights)
            good = score >= max(1, weakest[item])
            ids, scores = np.concatenate([ids, docs.ids[found[good]]]), np.concatenate([scores, score[good]])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            if len(scores) == k:
                weakest[item] = max(weakest[item], scores[-1])
            order = order[step:]
            order, step = order[bound[order] >= weakest[item]], 2 * step
        weights[tree.items[item]] = 0
        if len(ids):
            yield item, ids, scores


def _search(counted: DataFrame, tree: ItemTree, n_docs: int, n_terms: int, k: int, weakest: np.ndarray) -> DataFrame:
    sent = counted.sparkSession.sparkContext.broadcast((tree, weakest))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out() -> pa.RecordBatch:
            ids, n = np.array([x for h in held for x in h[0]], np.int64), np.concatenate([h[1] for h in held])
            terms, tf = (np.frombuffer(b"".join(x for h in held for x in h[i]), "<u4").astype(np.int64) for i in (2, 3))
            size = np.array([len(x) // 4 for h in held for x in h[2]])
            m = np.repeat(10 + 90 * n * n_docs // n_terms, size)
            docs = DocumentTree(ids, np.concatenate([[0], np.cumsum(size)]), terms, 1_000_000_000 * tf // (1000 * tf + 8 * m), tree)
            found = list(search_trees(tree, docs, k, weakest))
            columns = [np.concatenate([np.zeros(0, np.int64), *x]) for x in (
                [np.full(len(ids), item) for item, ids, _ in found], [ids for _, ids, _ in found], [s for _, _, s in found])]
            return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["item", "doc_id", "score"])

        tree, weakest = sent.value
        held, rows = [], 0
        for b in batches:
            for at in range(0, len(b), TREE_DOCUMENTS):
                part = b.slice(at, TREE_DOCUMENTS)
                held.append((part["doc_id"].fill_null(np.iinfo(np.int64).max).to_pylist(), part["n"].to_numpy(),
                             part["terms"].to_pylist(), part["tf"].to_pylist()))
                rows += len(part)
                if rows >= TREE_DOCUMENTS:
                    yield out()
                    held, rows = [], 0
        if rows:
            yield out()

    return counted.select("doc_id", "n", "terms", "tf").where("length(terms) > 0").mapInArrow(search, _FOUND)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def ranked_search(items: DataFrame, docs: DataFrame, k: int = 10) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` best documents for each item.

    ``items`` has ``item_id`` and ``text``, ``docs`` has ``doc_id`` (a whole number) and ``text``. Terms are runs of
    digits, letters and all characters beyond ASCII, compared by 64-bit hashes; A-Z count as a-z. With N documents that
    hold a term and L terms in them, of which ``df`` documents hold a given one, it weighs
    ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``. A document of n terms that has it tf times adds the weight times
    ``10 ** 9 * tf div (1000 * tf + 8 * (10 + 90 * n * N div L))``, once for each term of the item.

    Documents with score 0 are not returned, so an item without text or known term has no row. Equal scores go to
    the smaller id, null ids last. Rows that repeat an id or a text are items or documents of their own.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    rows = materialize(items.select(F.monotonically_increasing_id().alias("item"), "item_id", "text"))
    blocks, found = rows.count() // ITEM_BLOCK + 1, []
    for block in range(blocks):
        mine = rows.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block)
        terms = {r["item"]: np.frombuffer(r["terms"], np.uint64)
                 for r in mine.select("item", "text").mapInArrow(_item_terms, "item long, terms binary").where("length(terms) > 0").collect()}
        if not terms:
            continue
        vocabulary = np.unique(np.concatenate(list(terms.values())))
        path = run_location(spark, "lexical_search")
        _counted(docs.select(F.col("doc_id").cast("long"), "text"), vocabulary) \
            .withColumn("early", F.pmod(F.xxhash64("doc_id", "n", "terms"), F.lit(FIRST_LOOK)) == 0).write.partitionBy("early").parquet(path)
        counted = spark.read.schema("doc_id long, n long, terms binary, tf binary, early boolean").parquet(path)
        n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        df = np.zeros(len(vocabulary), np.int64)
        for r in counted.select("terms").mapInArrow(_document_counts, "term long, df long").groupBy("term").agg(F.sum("df")).collect():
            df[r[0]] = r[1]
        weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * x + 1))) for x in df.tolist()], np.int64)
        numbers = list(terms)
        tree = ItemTree([np.searchsorted(vocabulary, terms[i]) for i in numbers], weights)
        weakest = np.zeros(len(numbers), np.int64)
        early = materialize(_best(_search(counted.where("early"), tree, n_docs, n_terms, k, weakest), k))
        for r in early.where(F.col("rank") == k).select("item", "score").collect():
            weakest[r["item"]] = r["score"]
        both = early.drop("rank").unionByName(_search(counted.where("not early"), tree, n_docs, n_terms, k, weakest))
        names = spark.createDataFrame(list(enumerate(numbers)), "item long, row long")
        found.append(_best(both, k).join(names, "item").join(mine.select(F.col("item").alias("row"), "item_id"), "row"))
    last = np.iinfo(np.int64).max
    columns = ["item_id", "rank", F.when(F.col("doc_id") < last, F.col("doc_id")).alias("doc_id"), "score"]
    if not found:
        return rows.limit(0).select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    out = found[0].select(columns)
    for more in found[1:]:
        out = out.unionByName(more.select(columns))
    return out


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return ranked_search(load(spark, data_dir, "benchmark"), load(spark, data_dir, "documents"))


#: What benchmark_documents returns, by scoring every item with every document that shares a term; for tables
#: without repeated ids.
BENCHMARK_DOCUMENTS_SQL = r"""
WITH d AS (SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS terms FROM documents),
sized AS (SELECT doc_id, terms, len(terms)::BIGINT AS n FROM d WHERE len(terms) > 0),
total AS (SELECT count(*)::BIGINT AS docs, sum(n)::BIGINT AS terms FROM sized),
tf AS (SELECT doc_id, n, term, count(*)::BIGINT AS tf FROM (SELECT doc_id, n, unnest(terms) AS term FROM sized) GROUP BY ALL),
weight AS (SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM tf, total GROUP BY term),
item AS (SELECT DISTINCT item_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
scored AS (SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // total.terms))))::BIGINT AS score
           FROM item JOIN tf USING (term) JOIN weight USING (term), total GROUP BY item_id, doc_id)
SELECT item_id, rank::INTEGER AS rank, doc_id, score FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank FROM scored WHERE score > 0) WHERE rank <= 10
"""
