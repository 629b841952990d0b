"""Exact search for the largest inner products with a pivot-distance index.

One more component gives all vectors the same length, so that the largest inner product is the smallest
distance. Each vector is keyed by its nearest pivot and its distance to it, and stored with others of its
cell, sorted by that distance. A query first searches its own cell. The k-th score found bounds how far
away a better vector can be, and by the triangle inequality only the ring of each other cell within that
reach is searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from ..tables import load

#: Vectors of one part of a cell; with very many vectors parts grow, so that the list of parts stays small.
PART_ROWS = 4096
MAX_PARTS = 50_000
MAX_PIVOTS = 256
QUERY_BLOCK = 256

_FOUND = "query_row long, query_id long, row long, vec_id long, score long"


def _vectors(data: list[bytes], size: int) -> np.ndarray:
    return np.frombuffer(b"".join(data), np.float64).reshape(-1, size)


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


def search(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` largest inner products per query.

    ``vectors`` holds whole numbers (their products below 2 ** 53). Queries are the rows where ``is_query``
    holds; every other row is a candidate, also one that repeats the query's id or vector. Equal scores go
    to the smaller id. Null vectors and vectors with a null or non-finite component take no part; a shorter
    vector counts as filled up with zeros.
    """
    spark = vectors.sparkSession
    value = F.col(vector_col)
    good = value.isNotNull() & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = materialize(vectors.where(F.coalesce(good, F.lit(False))).select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("vec_id"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"), F.transform(value, lambda x: x.cast("double")).alias("v")))
    norm = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
    n, size, reach = rows.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0)), F.max(norm)).first()
    size, reach = size + 1, reach or 0.0
    part_rows = max(PART_ROWS, n // MAX_PARTS)
    chosen = rows.orderBy(F.xxhash64("row"), "row").limit(min(MAX_PIVOTS, max(1, n // part_rows))).select("v").collect()

    def lift(data: pd.Series) -> np.ndarray:
        out = np.zeros((len(data), size))
        for i, x in enumerate(data):
            out[i, :len(x)] = x
        out[:, -1] = np.sqrt(np.maximum(reach - (out * out).sum(1), 0))
        return out

    pivots = lift(pd.Series([r["v"] for r in chosen])) if chosen else np.zeros((1, size))

    def key(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            full = lift(b["v"])
            away = _distance(full, pivots)
            cell = away.argmin(1)
            yield pd.DataFrame({"row": b["row"], "vec_id": b["vec_id"], "is_query": b["is_query"], "cell": cell,
                                "away": away[np.arange(len(b)), cell], "v": [x.tobytes() for x in full]})

    keyed = materialize(rows.mapInPandas(
        key, "row long, vec_id long, is_query boolean, cell int, away double, v binary"))
    sizes = keyed.groupBy("cell").agg(F.ceil(F.count("*") / part_rows).alias("parts"))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        g = group.sort_values(["away", "row"])
        ids = g["vec_id"].astype("Int64")
        return pd.DataFrame([{
            "cell": g["cell"].iloc[0], "part": g["part"].iloc[0], "near": g["away"].iloc[0], "far": g["away"].iloc[-1],
            "ids": ids.fillna(np.iinfo(np.int64).max).to_numpy(np.int64).tobytes(), "rows": g["row"].to_numpy().tobytes(),
            "away": g["away"].to_numpy().tobytes(), "v": b"".join(g["v"])}])

    index = materialize(keyed.join(F.broadcast(sizes), "cell").withColumn("part", F.pmod(F.xxhash64("row"), "parts").cast("int"))
                        .groupBy("cell", "part").applyInPandas(
        build, "cell int, part int, near double, far double, ids binary, rows binary, away binary, v binary"))
    listed = index.select("cell", "part", "near", "far").toPandas()

    def route(first: bool):
        """Send queries to the parts they must search: those of their own cell first, then others in reach."""
        def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for whole in batches:
                for at in range(0, len(whole), QUERY_BLOCK):
                    b = whole.iloc[at:at + QUERY_BLOCK]
                    q = _vectors(b["v"].tolist(), size).copy()
                    q[:, -1] = 0
                    away, least = _distance(q, pivots), b["least"].to_numpy(float)
                    limit = np.where(np.isnan(least), np.inf, np.sqrt(np.maximum(
                        (q * q).sum(1) + reach - 2 * np.nan_to_num(least), 0)) + 1e-3)
                    out = []
                    for p in listed.itertuples():
                        own = b["cell"].to_numpy() == p.cell
                        d = away[:, p.cell]
                        go = own if first else ~own & (d - limit <= p.far) & (d + limit >= p.near)
                        if go.any():
                            out.append({"cell": p.cell, "part": p.part, "q": q[go].tobytes(), "d": d[go].tobytes(),
                                        "limit": limit[go].tobytes(), "q_ids": b["vec_id"].to_numpy()[go].tobytes(),
                                        "q_rows": b["row"].to_numpy()[go].tobytes()})
                    if out:
                        yield pd.DataFrame(out)
        return send

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for p in b.itertuples():
                ids, own, away = (np.frombuffer(x, t) for x, t in ((p.ids, np.int64), (p.rows, np.int64), (p.away, float)))
                v, q = _vectors([p.v], size), _vectors([p.q], size)
                d, limit = np.frombuffer(p.d), np.frombuffer(p.limit)
                q_ids, q_rows = np.frombuffer(p.q_ids, np.int64), np.frombuffer(p.q_rows, np.int64)
                found = []
                for i in range(len(q)):
                    a, z = np.searchsorted(away, d[i] - limit[i]), np.searchsorted(away, d[i] + limit[i], "right")
                    score = (v[a:z] @ q[i]).round().astype(np.int64)
                    other = np.flatnonzero(own[a:z] != q_rows[i])
                    best = other[np.lexsort((ids[a:z][other], -score[other]))[:k]]
                    found.append(pd.DataFrame({"query_row": q_rows[i], "query_id": q_ids[i], "row": own[a:z][best],
                                               "vec_id": ids[a:z][best], "score": score[best]}))
                yield pd.concat(found)

    def look(queries: DataFrame, first: bool) -> DataFrame:
        sent = queries.mapInPandas(route(first), "cell int, part int, q binary, d binary, limit binary, q_ids binary, q_rows binary")
        return sent.join(index.drop("near", "far"), ["cell", "part"]).mapInPandas(compare, _FOUND)

    best = Window.partitionBy("query_row").orderBy(F.col("score").desc(), "vec_id", "row")
    queries = keyed.where("is_query").select("row", "vec_id", "cell", "v")
    near = materialize(look(queries.withColumn("least", F.lit(None).cast("double")), True)
                       .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))
    least = near.where(F.col("rank") == k).select(F.col("query_row").alias("row"), F.col("score").cast("double").alias("least"))
    rest = look(queries.join(least, "row", "left"), False)
    return near.drop("rank").unionByName(rest).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", F.when(F.col("vec_id") < np.iinfo(np.int64).max, F.col("vec_id")).alias("vec_id"), "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best partners of every embedding whose id is divisible by 50, components in steps of 1/256."""
    rows = load(spark, data_dir, "embeddings")
    # A non-finite number has no floor; it stays as it is and takes the vector out of the search.
    scaled = F.transform("embedding", lambda x: F.when(
        F.isnan(x) | (F.abs(x) == float("inf")), x.cast("double")).otherwise(F.floor(x.cast("double") * 256).cast("double")))
    return search(rows.select("vec_id", scaled.alias("vector")), F.col("vec_id") % 50 == 0)


#: What nearest_embeddings returns, by comparing every query with every row.
NEAREST_EMBEDDINGS_SQL = """
WITH v AS (SELECT vec_id, rowid AS r, list_transform(embedding, lambda x: floor(x::DOUBLE * 256)) AS e FROM
           (SELECT *, row_number() OVER () AS rowid FROM embeddings)
           WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
s AS (SELECT q.r, q.vec_id AS query_id, c.vec_id, c.r AS cr,
             list_sum(list_transform(list_zip(q.e, c.e), lambda p: p[1] * p[2]))::BIGINT AS score
      FROM v q JOIN v c ON q.r != c.r WHERE q.vec_id % 50 = 0)
SELECT query_id, rank::INTEGER AS rank, vec_id, score FROM (
    SELECT *, row_number() OVER (PARTITION BY r ORDER BY score DESC, vec_id, cr) AS rank FROM s) WHERE rank <= 5
"""
