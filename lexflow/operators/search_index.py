"""An index of stored documents for substring search: a search reads only the blocks that can hold a match.

Documents lie in blocks, each a folder. For every three neighbouring characters the index lists the blocks in which
they occur. A block can match only if it has all of the query's; its documents are then searched as usual, so the
result is that of a full scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A hundred thousand documents to a block: a billion of them make ten thousand folders.
DOCS_PER_BLOCK = 100_000
#: Tasks that write a block, and later read its characters.
FILES_PER_BLOCK = 8
GRAM = 3


def _grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``block`` and ``gram`` for each run of GRAM characters in the ``text`` rows of a block, once in a batch."""
    for batch in batches:
        for block, texts in batch.groupby("block")["text"]:
            found = set()
            for text in texts.dropna():
                found.update(map("".join, set(zip(*(text[i:] for i in range(GRAM))))))
            yield pd.DataFrame({"block": block, "gram": sorted(found)})


def write_index(docs: DataFrame, path: str, docs_per_block: int = DOCS_PER_BLOCK) -> None:
    """Write ``docs`` (with ``id``, ``title`` and ``content``) in blocks below ``path``, and the index beside them."""
    blocks = docs.count() // docs_per_block + 1
    (docs.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
     .repartition("block", F.pmod(F.hash("id"), F.lit(FILES_PER_BLOCK))).write.partitionBy("block").parquet(f"{path}/documents"))
    stored = docs.sparkSession.read.parquet(f"{path}/documents")
    texts = stored.select("block", F.explode(F.array(F.lower("title"), F.lower("content"))).alias("text"))
    found = texts.mapInPandas(_grams, "block int, gram string").distinct()
    # Sorted, so that a search skips the row groups without its characters.
    found.repartitionByRange("gram").sortWithinPartitions("gram").write.parquet(f"{path}/grams")


def indexed_documents(spark: SparkSession, path: str, query: str | None) -> DataFrame:
    """The documents of the blocks that can match ``query`` (all if it has no three characters in a row).

    ``%`` and ``_`` stand for any text and any character, as in the search itself.
    """
    docs = spark.read.parquet(f"{path}/documents")
    # Lower-cased by Spark and as a whole pattern, as the search does it: some letters depend on what follows.
    pattern = spark.range(1).select(F.lower(F.lit(f"%{query or ''}%"))).first()[0]
    wanted = sorted({part[i:i + GRAM] for part in re.split("[%_]", pattern) for i in range(len(part) - GRAM + 1)})
    if not wanted:
        return docs.drop("block")
    hits = (spark.read.parquet(f"{path}/grams").filter(F.col("gram").isin(wanted))
            .groupBy("block").agg(F.count("*").alias("n")).filter(F.col("n") == len(wanted)).select("block"))
    # One small number for each block, of which there is one to DOCS_PER_BLOCK documents; Spark prunes the folders by it.
    return docs.join(F.broadcast(hits), "block", "left_semi").drop("block")
