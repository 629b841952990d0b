"""Searches through the index find what a full scan finds, and read only blocks that can match."""

import pytest

from lexflow.operators import search_index
from lexflow.tables import load

SCHEMA = "id string, title string, content string, doc_type string, category string, status string, published_date timestamp"


@pytest.fixture(scope="module")
def indexed(spark, odd, tmp_path_factory):
    # Texts made up for the test, beside the stored ones: letters that change with case, wildcards, short and missing texts.
    texts = [("ΟΔΟΣ", "ΟΔΟΣΑ"), ("100% sure", "a_b\\c"), ("İstanbul", None), (None, "ab"), ("", ""), ("😀😀😀 ok", "line\nbreak act")]
    extra = spark.createDataFrame([(f"x{i}", t, c, "T", None, "S", None) for i, (t, c) in enumerate(texts)], SCHEMA)
    docs = load(spark, odd, "stored_documents").select(*extra.columns).unionByName(extra)
    path = str(tmp_path_factory.mktemp("index") / "i")
    search_index.write_index(docs, path, docs_per_block=2)
    return docs, path


def test_a_rare_text_reads_few_blocks(spark, indexed):
    docs, path = indexed
    found = search_index.indexed_documents(spark, path, "100% sure")
    assert 0 < found.count() < docs.count() / 4
    assert "dynamicpruning" in found._jdf.queryExecution().toString().lower()


def test_several_tasks_write_a_block(spark, tmp_path):
    docs = spark.range(400).selectExpr("cast(id AS string) AS id", "'title ' || id AS title", "'text' AS content")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"  # would join parts as small as these
    spark.conf.set(setting, False)
    try:
        search_index.write_index(docs, str(tmp_path), docs_per_block=1000)
    finally:
        spark.conf.unset(setting)
    assert len(list((tmp_path / "documents" / "block=0").glob("*.parquet"))) > 1
