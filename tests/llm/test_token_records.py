"""Record files of token ids: checksums, round trips and damage."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from lexflow.llm import token_records

WORD_TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_checksums_equal_published_values():
    # From RFC 3720, and the usual check value of nine digits.
    records = [b"", b"123456789", bytes(32), b"\xff" * 32, bytes(range(32)), bytes(range(31, -1, -1))]
    assert token_records.crc32c(records).tolist() == [0, 0xE3069283, 0x8A9136AA, 0x62A8AB43, 0x46DD794E, 0x113FDB5C]


def test_long_and_short_records_together():
    records = [os.urandom(n) for n in (1, 2, 3, 4, 5, 255, 256, 257, 4000)]
    assert token_records.crc32c(records).tolist() == [int(token_records.crc32c([r])[0]) for r in records]
    frames = token_records.frame(records)
    assert [len(f) for f in frames] == [len(r) + 16 for r in records]
    assert token_records.unframe(b"".join(frames), list(map(len, frames)), "") == records


def test_round_trip_of_odd_rows(spark, tmp_path):
    texts = [None, "", " \n ", "Some words, SOME words.", "<|endoftext|> é日本", "word " * 30000, "x", "x", "same", "other"]
    ids = [None, 5, 3, 3, 9, 1, 7, 7, 8, -2]
    docs = spark.createDataFrame(list(zip(ids, texts, texts)), "doc_id long, text string, file string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)  # files end between batches
    index = token_records.write_records(docs.repartition(3), str(tmp_path / "records"), WORD_TOKENIZER, file_bytes=10)
    rows = token_records.read_records(token_records.in_file_order(index), str(tmp_path / "records")).collect()
    tokenizer = Tokenizer.from_file(WORD_TOKENIZER)
    want = [(i, tokenizer.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in zip(ids, texts)]
    got = [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in sorted(rows, key=lambda r: r["start"])]
    assert Counter(map(repr, got)) == Counter(map(repr, want))
    assert [i for i, _ in got] == sorted(ids, key=lambda i: (i is not None, i))
    assert [r["start"] for r in sorted(rows, key=lambda r: r["start"])] == [sum(len(x) for _, x in got[:i]) for i in range(len(got))]
    assert len({r["file"] for r in rows}) > 1
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")

    some = index.where("doc_id in (9, 1)").orderBy("doc_id")  # two records, out of their order in the files
    assert [r["ids"] for r in token_records.read_records(some, str(tmp_path / "records")).collect()] == \
        [r["ids"] for i in (1, 9) for r in rows if r["doc_id"] == i]

    damaged = tmp_path / "records" / rows[0]["file"]
    data = bytearray(damaged.read_bytes())
    data[rows[0]["position"] + 13] ^= 1
    damaged.write_bytes(data)
    with pytest.raises(Exception, match="damaged record"):
        token_records.read_records(index, str(tmp_path / "records")).collect()


def test_no_documents(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    index = token_records.write_records(none, str(tmp_path / "records"), WORD_TOKENIZER)
    assert token_records.read_records(token_records.in_file_order(index), str(tmp_path / "records")).count() == 0


def test_stored_documents_equal_the_tokenizer(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    tokenizer, start, want = Tokenizer.from_file(WORD_TOKENIZER), 0, []
    for r in spark.read.parquet(f"{data}/documents.parquet").orderBy("doc_id").collect():
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [1]
        want.append((r["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_records.stored_documents(spark, data).collect())) == want
