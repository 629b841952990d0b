"""Ranked search against scoring every pair."""

import math
import os
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from lexflow.llm import lexical_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def plain_search(items, docs, k):
    """(item_id, rank, doc_id, score) by scoring every document for every item."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    terms = [(i, Counter(TERM.findall((t or "").translate(lower)))) for i, t in docs]
    terms = [(i, t) for i, t in terms if t]
    n, total = len(terms), sum(sum(t.values()) for _, t in terms)
    df = Counter(x for _, t in terms for x in t)
    out = []
    for item, text in items:
        found = []
        for i, t in terms:
            m = 10 + 90 * sum(t.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[x] + 1))) * (10 ** 9 * t[x] // (1000 * t[x] + 8 * m))
                        for x in set(TERM.findall((text or "").translate(lower))) if t[x])
            found += [(-score, i is None, i)] if score else []
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(found, key=lambda x: (x[0], x[1], x[2] or 0))[:k], 1)]
    return Counter(out)


def test_equals_scoring_every_pair(spark, monkeypatch):
    rng = np.random.default_rng(2)  # made-up texts over few words, with ties

    def text(n):
        return " ".join(f"W{x}" if x % 3 else f"é{x}-x{x}" for x in np.minimum(rng.geometric(0.03, n), 90))

    docs = [(int(rng.integers(0, 900)), text(rng.integers(1, 60))) for _ in range(900)]
    docs += [(5000 + i, docs[7][1]) for i in range(450)] + [(None, docs[9][1]), (1, None), (1, ""), (2, " .,"), (3, "w1 " * 30000)]
    items = [(i % 50, text(rng.integers(1, 12))) for i in range(60)] + [(70, None), (71, "..."), (72, "unknown"), (None, "w1 W2")]
    monkeypatch.setattr(lexical_search, "ITEM_BLOCK", 30)
    monkeypatch.setattr(lexical_search, "CHILDREN", 3)
    made = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, n string").repartition(4)
    got = lexical_search.ranked_search(spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, item string"), made, 5)
    assert Counter(map(tuple, got.collect())) == plain_search(items, docs, 5)


def test_shared_columns_only_loosen_bounds(monkeypatch):
    rng = np.random.default_rng(3)
    weights = rng.integers(0, 9000, 200)
    items = [np.unique(rng.integers(0, 200, 12)) for _ in range(40)]
    size = rng.integers(1, 30, 300)
    first = np.concatenate([[0], np.cumsum(size)])
    terms = np.concatenate([rng.choice(200, n, replace=False) for n in size])
    values = rng.integers(1, 1_000_000, len(terms))
    monkeypatch.setattr(lexical_search, "COLUMNS", 32)
    tree = lexical_search.ItemTree(items, weights)
    found = lexical_search.search_trees(tree, lexical_search.DocumentTree(np.arange(300), first, terms, values, tree), 4, np.zeros(40, np.int64))
    for item, ids, scores in found:
        mine = np.isin(terms, items[item])
        all_scores = np.bincount(np.repeat(np.arange(300), size), np.where(mine, weights[terms] * values, 0)).astype(int)
        best = np.lexsort((np.arange(300), -all_scores))[:4]
        assert ids.tolist() == best.tolist() and scores.tolist() == all_scores[best].tolist()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_reference_sql(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    db = duckdb.connect()
    for t in ("documents", "benchmark"):
        db.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data}/{t}.parquet'")
    got = lexical_search.benchmark_documents(spark, data).collect()
    assert sorted(map(tuple, got)) == sorted(db.sql(lexical_search.BENCHMARK_DOCUMENTS_SQL).fetchall())


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    for a, b in ((items.limit(0), docs), (items, docs.limit(0)), (items, docs.where("doc_id > 1"))):
        assert lexical_search.ranked_search(a, b).count() == 0
