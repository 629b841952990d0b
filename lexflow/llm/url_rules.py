"""Judge web addresses by a list of host and path rules.

A rule's canonical key is its host followed by its path. Each address looks up every key that could
fit it: each parent domain with each beginning of its path that is as long as some rule's path. A
blocked Bloom filter of the rules' keys turns away nearly all lookups where they are made; the few
possible hits go to an exact join with the rules, which removes false positives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..tables import load

#: Bits of one block of the filter; all bits of a key lie in one block.
BLOCK_BITS = 512
BITS_PER_KEY = 12
#: Largest filter that is broadcast: 64 MB. With more rules it only lets more lookups through.
MAX_BLOCKS = 1 << 20

#: Rules of the page check: verdict, host, path.
PAGE_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each key and the 64-bit words of its bits: one bit in each of the block's eight words."""
    h = hashes.astype(np.int64).view(np.uint64)
    block = (h >> np.uint64(32)) % np.uint64(blocks)
    seeds = np.array([0x47B6137B, 0x44974D91, 0x8824AD5B, 0xA2B7289D, 0x705495C7, 0x2DF1424B, 0x9EFC4947, 0x5C6BFB31],
                     np.uint64)
    places = (((h & np.uint64(0xFFFFFFFF))[:, None] * seeds) & np.uint64(0xFFFFFFFF)) >> np.uint64(26)
    return block.astype(np.int64), np.uint64(1) << places


def build_filter(keys: DataFrame, blocks: int) -> np.ndarray:
    """The filter of the 64-bit hashes in ``keys.h``: one row of eight words for each block.

    Tasks add up the words of their keys by block; the driver gets at most ``blocks`` rows.
    """
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            block, bits = _bits(b["h"].to_numpy(zero_copy_only=False), blocks)
            yield pa.RecordBatch.from_arrays(
                [pa.array(block), *[pa.array(bits[:, i].view(np.int64)) for i in range(8)]],
                names=["block", *[f"w{i}" for i in range(8)]])

    schema = "block long, " + ", ".join(f"w{i} long" for i in range(8))
    rows = keys.mapInArrow(words, schema).groupBy("block").agg(*[F.bit_or(f"w{i}").alias(f"w{i}") for i in range(8)])
    out = np.zeros((blocks, 8), np.uint64)
    got = rows.toPandas()
    out[got["block"].to_numpy()] = got.drop(columns="block").to_numpy(np.int64).view(np.uint64)
    return out


def match_rules(urls: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``urls``.

    ``rules`` has ``verdict``, ``host`` and ``path``. A rule fits its host and all its subdomains if the
    address's path starts with the rule's; the longest fitting rule decides (then the longest host, then
    the key's order; of two equal rules, ``block`` wins). Where none fits, ``rule`` is null and the
    verdict ``default``: the address is on no list. A null address, or one without ``://``, has an empty
    host and fits no rule. Columns of ``urls`` named as a result column are replaced.
    """
    listed = materialize(rules.where("host is not null and path is not null and host != ''")
                         .groupBy(F.lower("host").alias("_host"), F.col("path").alias("_path"))
                         .agg(F.max("verdict").alias("_verdict"))
                         .withColumn("_key", F.concat("_host", "_path")))
    lengths = [r[0] for r in listed.select(F.length("_path")).distinct().collect()]
    n = listed.count()
    blocks = min(MAX_BLOCKS, max(1, n * BITS_PER_KEY // BLOCK_BITS + 1))
    sent = urls.sparkSession.sparkContext.broadcast(build_filter(listed.select(F.xxhash64("_key").alias("h")), blocks))

    @F.pandas_udf("array<boolean>")
    def maybe_listed(hashes: pd.Series) -> pd.Series:
        sizes = hashes.map(len).to_numpy()
        if not sizes.sum():
            return hashes.map(lambda _: [])
        block, bits = _bits(np.concatenate(hashes.to_list()), blocks)
        hit = ((sent.value[block] & bits) == bits).all(axis=1)
        return pd.Series(np.split(hit, np.cumsum(sizes)[:-1]), index=hashes.index)

    rows = urls.drop("host", "path", "rule", "verdict") \
        .withColumn("_row", F.monotonically_increasing_id()) \
        .withColumn("host", url_host(F.col(url_col))).withColumn("path", url_path(F.col(url_col)))
    rows = materialize(rows)
    labels = F.split("host", "\\.")
    domains = F.when(F.col("host") == "", F.array().cast("array<string>")).otherwise(
        F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")))
    starts = F.array_distinct(F.filter(F.array(*[
        F.when(F.length("path") >= k, F.substring("path", 1, k)) for k in sorted(lengths)]).cast("array<string>"),
        lambda p: p.isNotNull()))
    pairs = F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda p: F.struct(
        d.alias("_host"), p.alias("_path"), F.xxhash64(F.concat(d, p)).alias("h")))))
    looked = rows.select("_row", pairs.alias("_pairs")).where(F.size("_pairs") > 0)
    looked = looked.withColumn("_hit", maybe_listed(F.col("_pairs.h")))
    hits = looked.select("_row", F.explode(F.filter(F.arrays_zip("_pairs", "_hit"), lambda x: x["_hit"])).alias("_x")) \
        .select("_row", "_x._pairs._host", "_x._pairs._path")
    best = hits.join(listed, ["_host", "_path"]).groupBy("_row").agg(
        F.max(F.struct(F.length("_key"), F.length("_host"), "_key", "_verdict")).alias("_best"))
    return rows.join(best, "_row", "left").withColumn("rule", F.col("_best._key")) \
        .withColumn("verdict", F.coalesce("_best._verdict", F.lit(default))).drop("_row", "_best")


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with the host and path of its address, the rule that decides and the verdict."""
    rules = spark.createDataFrame(PAGE_RULES, "verdict string, host string, path string")
    return match_rules(load(spark, data_dir, "pages").select("page_id", "url"), rules) \
        .select("page_id", "host", "path", "rule", "verdict")


#: What judge_pages returns, from a plain comparison of every page with every rule.
JUDGE_PAGES_SQL = r"""
WITH rules(verdict, host, path) AS (VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
       ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
p AS (SELECT page_id, lower(regexp_extract(coalesce(url, ''), '^.*?://([^/?#]*)', 1, 's')) AS host,
             regexp_extract(coalesce(url, ''), '^.*?://[^/?#]*([^?#]*)', 1, 's') AS path FROM pages)
SELECT page_id, p.host, p.path, arg_max(r.host || r.path, length(r.host || r.path)) AS rule,
       coalesce(arg_max(r.verdict, length(r.host || r.path)), 'allow') AS verdict
FROM p LEFT JOIN rules r ON ('.' || p.host) LIKE ('%.' || r.host) AND starts_with(p.path, r.path)
GROUP BY ALL
"""
