"""Choose training text by importance resampling.

Two hashed n-gram models, one of text known to be good and one of the whole corpus, give each document the
log ratio of its probabilities. Gumbel noise added to it makes the k largest sums a sample without
replacement in proportion to the ratios.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbering import number_rows
from ..session import materialize
from ..tables import load
from .words import mix, span_hashes, text_chunks, use_small_batches, word_spans

#: Counters of each model; words and word pairs share them.
BUCKETS = 1 << 16
#: Labelled rows that the target model and the share of good text are fitted on, at most.
LABELLED_ROWS = 20_000


def _features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, buckets, row of each) of the words and word pairs of whole texts."""
    for first, raw, offsets in text_chunks(texts):
        starts, ends, words = word_spans(raw, offsets)
        one = span_hashes(raw, starts, ends)
        row = np.repeat(np.arange(len(words) - 1), np.diff(words))
        two = mix(one[:-1] * np.uint64(3) + one[1:])[row[:-1] == row[1:]] if len(one) else one
        rows = np.concatenate([row, row[:-1][row[:-1] == row[1:]]])
        yield first, (np.concatenate([one, two]) % np.uint64(BUCKETS)).astype(np.int64), rows


def ngram_model(docs: DataFrame) -> np.ndarray:
    """Log probability of each bucket over the whole ``docs.text``; tasks send one array of counts each."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for b in batches:
            for _, bucket, _ in _features(b["text"]):
                total += np.bincount(bucket, minlength=BUCKETS)
        parts = total.reshape(64, -1)
        yield pa.RecordBatch.from_arrays([pa.array(range(64)), pa.array([p.tobytes() for p in parts], pa.binary())],
                                         names=["part", "counts"])

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.int64) for c in group["counts"])
        return pd.DataFrame({"part": group["part"].iloc[:1], "counts": [total.tobytes()]})

    form = "part long, counts binary"
    got = docs.select("text").mapInArrow(count, form).groupBy("part").applyInPandas(add, form).collect()
    total = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in sorted(got)]) if got else np.zeros(BUCKETS)
    return np.log((total + 1.0) / (total.sum() + BUCKETS))


def resample(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             fraction: float | None = None, labelled_rows: int = LABELLED_ROWS, seed: int = 11) -> DataFrame:
    """``doc_id``, ``log_weight``, ``sample_rank`` (from 1) and ``selected`` for every row.

    ``labelled`` has ``doc_id`` and ``good``; at most ``labelled_rows`` of its rows, picked by id hash, are
    used. ``fraction`` of all rows is selected, by default the share of good rows among those labelled. The
    weight is the mean log ratio per n-gram times 100, so that long texts do not win by length alone. A null
    or empty text has weight 0; null labels are not used. Reruns give the same sample.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    fit = materialize(labelled.where("doc_id is not null and good is not null").groupBy("doc_id")
                      .agg(F.min("good").alias("good")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows))
    share = fit.agg(F.avg(F.col("good").cast("double"))).first()[0]
    good = ngram_model(rows.join(F.broadcast(fit.where("good")), "doc_id", "left_semi"))
    sent = spark.sparkContext.broadcast(good - ngram_model(rows))

    @F.pandas_udf("double")
    def weight(texts: pd.Series) -> pd.Series:
        out = np.zeros(len(texts))
        for first, bucket, row in _features(pa.array(texts, pa.large_string())):
            n = int(row.max(initial=-1)) + 1
            total, count = np.bincount(row, sent.value[bucket], n), np.bincount(row, minlength=n)
            out[first:first + n] = 100 * total / np.maximum(count, 1)
        return pd.Series(out)

    chance = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = rows.select("doc_id", weight("text").alias("log_weight")) \
        .withColumn("_key", F.col("log_weight") - F.log(-F.log(chance)))
    ranked = number_rows(scored, [F.col("_key").desc(), F.col("doc_id")], "sample_rank")
    wanted = F.lit(fraction if fraction is not None else 1.0 if share is None else share) * F.lit(docs.count())
    return ranked.select("doc_id", "log_weight", "sample_rank", (F.col("sample_rank") <= F.ceil(wanted)).alias("selected"))


def sampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its weight and whether the sample of good text takes it."""
    labels = load(spark, data_dir, "labels").select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    return resample(load(spark, data_dir, "documents"), labels)
