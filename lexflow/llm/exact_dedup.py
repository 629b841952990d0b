"""Exact deduplication of texts that stays even when a few texts make up much of the corpus.

Each text becomes a SHA-256 digest of its normalised form. A frequent-items sketch (the Misra-Gries
family) finds digests that may be very common; exact counts confirm them, and their few winners are
broadcast, so that their rows are resolved where they lie. All other digests are shuffled. Both ways
give the same answer, so the sketch decides only the route of a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from ..tables import load

#: At most so many digests are broadcast.
HEAVY_DIGESTS = 1000
#: Counters of the frequent-items sketch; it finds each digest with more than about a 7,500th of the rows.
TRACKED_DIGESTS = 10_000


def text_digest(text: Column) -> Column:
    """SHA-256, in lowercase hex, of the text with each run of white space as one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " "), 256)


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                heavy_digests: int = HEAVY_DIGESTS, tracked_digests: int = TRACKED_DIGESTS) -> DataFrame:
    """For each row: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of the rows with equal texts, the one with the smallest id stays (null ids last). Rows that repeat
    the same id and text are copies too: exactly one of them stays. Null, empty and very long texts
    are texts like any other; no row is left out. Other columns of ``docs`` play no part.
    """
    rows = materialize(docs.select(
        F.col(id_col).alias("_id"), text_digest(F.col(text_col)).alias("_digest"),
        F.monotonically_increasing_id().alias("_row")))
    place = F.struct(F.col("_id").isNull(), "_id", "_row")
    frequent = rows.select(F.explode(F.expr(f"approx_top_k(_digest, {heavy_digests}, {tracked_digests})")).alias("_t")) \
        .select(F.col("_t.item").alias("_digest")).where("_digest is not null")
    heavy = materialize(rows.join(F.broadcast(frequent), "_digest", "left_semi").groupBy("_digest")
                        .agg(F.min(place).alias("_first"), F.count("*").alias("_n")).where("_n > 1"))
    near = rows.join(F.broadcast(heavy), "_digest")
    group = Window.partitionBy("_digest")
    rest = rows.join(F.broadcast(heavy), "_digest", "left_anti") \
        .withColumn("_first", F.min(place).over(group)).withColumn("_n", F.count("*").over(group))
    return near.unionByName(rest).select(
        F.col("_id").alias(id_col), F.col("_first._id").alias("keep_id"), F.col("_n").alias("group_size"),
        (F.col("_row") == F.col("_first._row")).alias("kept"), F.col("_digest").alias("text_sha256"))


def row_key(row_id: Column, content: Column) -> Column:
    """Tells rows apart whose ids may be null or repeat."""
    return F.concat(F.coalesce(row_id.cast("string"), F.lit("-")), F.lit(" "), content.cast("string"))


def without_rows(docs: DataFrame, key: Column, lost: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``key`` is in ``lost._key``; of rows that share a key, one stays."""
    # The whole row in one column: no name of docs can clash with those used here.
    rows = docs.select(F.struct("*").alias("_doc"), key.alias("_key")).join(lost, "_key", "left_anti")
    same = Window.partitionBy("_key").orderBy("_key")
    return rows.withColumn("_copy", F.row_number().over(same)).where("_copy = 1").select("_doc.*")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; ids may be null or repeat."""
    lost = find_copies(docs, id_col, text_col).where(~F.col(id_col).eqNullSafe(F.col("keep_id"))) \
        .select(row_key(F.col(id_col), F.col("text_sha256")).alias("_key"))
    return without_rows(docs, row_key(F.col(id_col), text_digest(F.col(text_col))), lost)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays, the number of copies and the text's digest."""
    return find_copies(load(spark, data_dir, "documents").select("doc_id", "text"))


#: What document_copies returns, for documents without repeated ids.
DOCUMENT_COPIES_SQL = r"""
WITH d AS (SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
           FROM documents)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       row_number() OVER (PARTITION BY text_sha256 ORDER BY doc_id) = 1 AS kept, text_sha256
FROM d WINDOW w AS (PARTITION BY text_sha256)
"""
