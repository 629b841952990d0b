"""Mix the sources of a corpus to target weights, repeating small sources and thinning large ones.

The words of each source, in document order, form blocks whose lengths differ by one word at most; they are
short against what the mix takes of the source. Output shards draw how many
blocks they take from each source (a multinomial draw); the i-th draw from a source takes the block at
place i of a pseudorandom permutation of its blocks, with a new permutation once all are used. So no
block is used once more before every other was used as often, and any shard can be made again alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numbering import total_before
from ..session import materialize
from ..tables import load
from .words import mix, text_chunks, use_small_batches, word_spans

BLOCK_WORDS = 64
SHARD_BLOCKS = 8192
MAX_REPEATS = 3
#: A source's target has so many blocks at least, or blocks of one word: small sources get shorter blocks.
TARGET_BLOCKS = 64
#: Weights of the sources in the order of their names, from the start again after the last.
WEIGHT_CYCLE = (5.0, 2.0, 1.0)


def word_count(text: Column) -> Column:
    """Words between white space; a null text has none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit("[^\\x20\\x09-\\x0D]+")).cast("long")


def share_out(sizes: list[int], weights: list[float], max_repeats: int = MAX_REPEATS) -> list[float]:
    """Targets that share the total size by weight, none above ``max_repeats`` times its own size."""
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        whole = sum(weights[i] for i in free)
        above = {i for i in free if left * weights[i] / whole > max_repeats * sizes[i]}
        for i in above or free:
            targets[i] = float(max_repeats * sizes[i]) if above else left * weights[i] / whole
        if not above:
            break
        left -= sum(targets[i] for i in above)
        free -= above
    return targets


def permute(place: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """The image of each ``place`` under a pseudorandom permutation of 0 .. size - 1 that ``key`` selects."""
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2))) + 1).astype(np.uint64) // np.uint64(2))
    low = (np.uint64(1) << half) - np.uint64(1)
    out, todo = place.astype(np.uint64), np.arange(len(place))
    while len(todo):
        h, m, k = half[todo], low[todo], key[todo].astype(np.uint64)
        a, b = out[todo] >> h, out[todo] & m
        for i in range(4):
            a, b = b, a ^ (mix(b ^ mix(k, i + 1)) & m)
        out[todo] = (a << h) | b
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]  # outside: go on along the cycle
    return out.astype(np.int64)


def _draws(spark: SparkSession, blocks: list[int], quotas: list[int], shard_blocks: int, seed: int) -> DataFrame:
    """Which block each slot takes: source_no, shard, epoch, block."""
    total = sum(quotas)
    shards = total // shard_blocks
    odds = np.array(quotas, float) / max(total, 1)

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for shard in b["id"]:
                n = np.random.default_rng([seed, shard]).multinomial(shard_blocks, odds)
                yield pd.DataFrame({"source_no": np.arange(len(n)), "shard": shard, "n": n})

    counts = materialize(spark.range(shards).mapInPandas(draw, "source_no int, shard long, n long"))
    drawn = {r[0]: r[1] for r in counts.groupBy("source_no").agg(F.sum("n")).collect()}
    before = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0))) \
        .select("source_no", "shard", "first", (F.col("first") + F.col("n")).alias("end"))
    # Draws beyond a source's share fall away; closing shards take what other sources still lack.
    closing = [(i, shards + k, first, min(first + shard_blocks, q)) for i, q in enumerate(quotas)
               for k, first in enumerate(range(drawn.get(i, 0), q, shard_blocks))]
    ranges = ranges.unionByName(spark.createDataFrame(closing, "source_no int, shard long, first long, end long"))
    limits = spark.createDataFrame([(i, b, q) for i, (b, q) in enumerate(zip(blocks, quotas))],
                                   "source_no int, n_blocks long, quota long")
    slots = ranges.join(F.broadcast(limits), "source_no").withColumn("end", F.least("end", "quota")) \
        .where("first < end").select("source_no", "shard", "n_blocks",
                                     F.explode(F.expr("sequence(first, end - 1)")).alias("slot"))

    @F.pandas_udf("long")
    def block_at(source: pd.Series, slot: pd.Series, n: pd.Series) -> pd.Series:
        n, slot = n.to_numpy(), slot.to_numpy()
        key = mix(source.to_numpy().astype(np.uint64) << np.uint64(32) | (slot // n).astype(np.uint64), seed)
        return pd.Series(permute(slot % n, n, key))

    return slots.select("source_no", "shard", F.expr("slot div n_blocks").alias("epoch"),
                        block_at("source_no", "slot", "n_blocks").alias("block"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: dict[str | None, float] | None = None, block_words: int = BLOCK_WORDS,
                shard_blocks: int = SHARD_BLOCKS, max_repeats: int = MAX_REPEATS,
                seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """(documents, pieces) of the mix, of as many words as ``docs`` has.

    documents: ``doc_id``, ``text_hash``, ``size``, ``source_size``, ``target`` for every row, and ``row``,
    which pieces refer to. pieces: the runs of words taken, as ``row``, ``shard``, ``epoch``,
    ``first_word``, ``words``. Without ``weights``, sources weigh 5, 2, 1, 5, ... by code point, null last.
    Blocks have ``block_words`` words, or fewer where a source's target is small.
    The driver holds one row per source. Texts that are null or have no word have size 0 and are never
    taken; a null source is a source of its own; rows that repeat an id count each on their own.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                       F.xxhash64(text_col).alias("text_hash"), word_count(F.col(text_col)).alias("size"),
                       F.monotonically_increasing_id().alias("row"))
    rows = materialize(total_before(rows, "source", ["doc_id", "text_hash", "row"], "size", "start"))
    sources = sorted(((r[0], r[1]) for r in rows.groupBy("source").agg(F.sum("size")).collect()),
                     key=lambda x: (x[0] is None, x[0] or ""))
    shares = [weights.get(s, 0.0) if weights else WEIGHT_CYCLE[i % len(WEIGHT_CYCLE)] for i, (s, _) in enumerate(sources)]
    sizes = [n for _, n in sources]
    targets = share_out(sizes, shares, max_repeats)
    blocks = [math.ceil(n / min(block_words, max(1, int(t / TARGET_BLOCKS)))) for n, t in zip(sizes, targets)]
    quotas = [min(round(t * b / n), max_repeats * b) if n else 0 for n, t, b in zip(sizes, targets, blocks)]
    # The first ``longer`` blocks of a source have a word more than the others, which have ``length``.
    facts = spark.createDataFrame([(s, i, n, t, n // max(b, 1), n % max(b, 1))
                                   for i, ((s, n), t, b) in enumerate(zip(sources, targets, blocks))],
                                  "_source string, source_no int, source_size long, target double, length long, longer long")
    rows = rows.join(F.broadcast(facts), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    def block_of(word: str) -> str:
        return (f"if({word} < longer * (length + 1), ({word}) div (length + 1), "
                f"longer + ({word} - longer * (length + 1)) div length)")

    parts = rows.where("size > 0").select(
        "source_no", "row", "start", "size", "length", "longer",
        F.explode(F.expr(f"sequence({block_of('start')}, {block_of('start + size - 1')})")).alias("block"))
    begin = F.col("block") * F.col("length") + F.least("block", "longer")
    first = F.greatest(F.col("start"), begin)
    end = F.least(F.col("start") + F.col("size"), begin + F.col("length") + (F.col("block") < F.col("longer")).cast("long"))
    parts = parts.select("source_no", "block", "row", (first - F.col("start")).alias("first_word"),
                         (end - first).alias("words"))
    pieces = parts.join(_draws(spark, blocks, quotas, shard_blocks, seed), ["source_no", "block"])
    return rows.drop("length", "longer"), pieces.select("row", "shard", "epoch", "first_word", "words")


def mixed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The mix as documents: for each document and pass over its source, the words taken, in order.

    All columns of ``docs`` are kept; a document that is taken three times gives three rows, one that is
    not taken none. Words that were neighbours keep the white space between them.
    """
    use_small_batches(docs.sparkSession)
    rows, pieces = mix_sources(docs, id_col, text_col, **options)
    # Rows that agree in id and text are interchangeable: one of them stands for all.
    key = F.xxhash64("doc_id", "text_hash")
    taken = pieces.join(rows.select("row", key.alias("_key")), "row").groupBy("_key") \
        .agg(F.sort_array(F.collect_list(F.struct("row", "epoch", "first_word", "words"))).alias("_taken"))

    @F.pandas_udf("array<string>")
    def cut(texts: pd.Series, taken: pd.Series) -> pd.Series:
        out: list[list[str]] = []
        for first, raw, offsets in text_chunks(pa.array(texts, pa.large_string())):
            starts, ends, words = word_spans(raw, offsets)
            for i, w in enumerate(words[:-1].tolist()):
                passes: dict[tuple[int, int], list[list[int]]] = {}
                for t in taken.iloc[first + i]:
                    runs = passes.setdefault((t["row"], t["epoch"]), [])
                    if runs and runs[-1][1] == t["first_word"]:
                        runs[-1][1] += t["words"]
                    else:
                        runs.append([t["first_word"], t["first_word"] + t["words"]])
                out.append(["\n".join(raw[starts[w + a]:ends[w + b - 1]].tobytes().decode() for a, b in runs)
                            for runs in passes.values()])
        return pd.Series(out)

    same = Window.partitionBy("_key").orderBy("_key")
    found = docs.select(F.struct("*").alias("_doc"), F.xxhash64(F.col(id_col), F.xxhash64(text_col)).alias("_key")).join(taken, "_key") \
        .withColumn("_copy", F.row_number().over(same)).where("_copy = 1")
    found = found.withColumn("_text", F.explode(cut(F.col("_doc")[text_col], F.col("_taken"))))
    return found.select([(F.col("_text") if c == text_col else F.col("_doc")[c]).alias(c) for c in docs.columns])


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its words, its source's words and target, and the words of it that the mix takes."""
    rows, pieces = mix_sources(load(spark, data_dir, "documents").select("doc_id", "text", "source"))
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    return rows.join(taken, "row", "left").select("doc_id", "size", "source_size", "target",
                                                  F.coalesce("taken", F.lit(0).cast("long")).alias("taken"))
