"""Turn a table of documents into packed training sequences.

STAGES lists the steps in order. Each takes (spark, docs, data_dir) and returns a table; run() writes it as
Parquet below the session's shared checkpoint folder and reads it again as the next step's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexflow.llm.exact_dedup import drop_copies
from lexflow.llm.language_id import UNKNOWN, fit_languages, held_out, identify
from lexflow.llm.mixing import mixed_texts
from lexflow.llm.ngram_join import drop_similar
from lexflow.llm.packing import pack, token_pieces
from lexflow.session import run_location
from lexflow.tables import load

#: Words that the mix takes from a source at a time: most documents stay whole.
MIX_BLOCK_WORDS = 1024


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told, with it where they had no label; those without a letter go."""
    model = fit_languages(docs.where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull()))
    lang = F.coalesce("lang", "lang_pred").alias("lang")
    return identify(docs, model).where(F.col("lang_pred") != UNKNOWN).select([lang if c == "lang" else c for c in docs.columns])


def keep_first_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_copies(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word n-grams."""
    return drop_similar(docs, width=5, percent=80)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The sources in their target proportions: documents repeat, stay away or lose blocks of words."""
    return mixed_texts(docs, block_words=MIX_BLOCK_WORDS).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's pieces with their token ids, in two bytes each, and their place in sequences of 2048 tokens.

    ``lexflow.llm.packing.packed_sequences`` joins them to the sequences.
    """
    return pack(token_pieces(docs, id_bytes=2))


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", keep_first_copies),
    ("near deduplication", keep_one_of_similar),
    ("source mixing", mix_to_weights),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the last one's table."""
    root = run_location(spark, "corpus_pipeline")
    docs = load(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{root}/stage-{i}")
        docs = spark.read.parquet(f"{root}/stage-{i}")
    return docs
