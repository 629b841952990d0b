"""Write the token ids of documents as length-delimited binary records, with an index for reading them in any order.

The files have the layout of TFRecord: each record is its length (8 bytes), the masked CRC-32C of the length, the
data and the masked CRC-32C of the data, all little-endian. The data are the ids of one document, each in two bytes
if the tokenizer's ids fit, else in four. ``index`` beside the files is a Parquet table with the place of every
record; a record that it does not name, left behind by a task that was run again, does not count.

Executors open the files through ``pyarrow.fs``, so the folder must be one that it reaches (a shared mount, HDFS,
S3, GCS or Azure).
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize, run_location
from ..tables import load
from .tokens import TextEncoder, tokenizer_file
from .words import use_small_batches

#: A file is closed once it has so many bytes, and neighbouring records are read so many bytes at a time.
FILE_BYTES = 128 << 20
READ_BYTES = 8 << 20
#: Id that ends each document.
END_ID = 1

#: The reversed polynomial of CRC-32C (Castagnoli), and the constant that masks a stored checksum.
POLYNOMIAL = 0x82F63B78
MASK = 0xA282EAD8
#: Checksums advance over stretches of so many bytes side by side.
STRETCH = 256


def _tables() -> tuple[np.ndarray, ...]:
    """What the lower and the upper half of a state become after four bytes, and after STRETCH bytes."""
    byte = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        byte = (byte >> 1) ^ np.where(byte & 1, np.uint32(POLYNOMIAL), np.uint32(0))
    halves = [np.arange(1 << 16, dtype=np.uint32), np.arange(1 << 16, dtype=np.uint32) << 16]
    word = halves
    for _ in range(4):
        word = [byte[x & 0xFF] ^ (x >> 8) for x in word]
    far = halves
    for _ in range(STRETCH // 4):
        far = [word[0][x & 0xFFFF] ^ word[1][x >> 16] for x in far]
    return *word, *far


_LOW, _HIGH, _FAR_LOW, _FAR_HIGH = _tables()


def crc32c(records: list[bytes]) -> np.ndarray:
    """The CRC-32C of each record, all computed together."""
    if not records:
        return np.zeros(0, np.uint32)
    size = np.array([len(r) for r in records])
    parts = np.maximum(1, -(-size // STRETCH))
    ends = np.cumsum(parts)
    # Zeros before a record do not change its checksum if the register starts at zero; the usual start
    # value, all ones, is the same as inverting the first four bytes.
    data = np.zeros(ends[-1] * STRETCH, np.uint8)
    for r, n, end in zip(records, size.tolist(), (ends * STRETCH).tolist()):
        data[end - n:end] = np.frombuffer(r, np.uint8)
        data[end - n:min(end, end - n + 4)] ^= 0xFF
    state = np.zeros(ends[-1], np.uint32)
    for word in np.ascontiguousarray(data.view("<u4").reshape(-1, STRETCH // 4).T):
        state ^= word
        state = _LOW[state & 0xFFFF] ^ _HIGH[state >> 16]
    out, first = state[ends - parts], ends - parts
    for i in range(1, parts.max()):
        more = np.flatnonzero(parts > i)
        so_far = out[more]
        out[more] = _FAR_LOW[so_far & 0xFFFF] ^ _FAR_HIGH[so_far >> 16] ^ state[first[more] + i]
    left = np.where(size < 4, 0xFFFFFFFF >> (8 * np.minimum(size, 4)), 0).astype(np.uint32)
    return ~(out ^ left)


def masked(crc: np.ndarray) -> np.ndarray:
    """Checksums as they are stored, so that data which hold checksums do not check themselves."""
    return ((crc >> 15) | (crc << 17)) + np.uint32(MASK)


def frame(records: list[bytes]) -> list[bytes]:
    """Each record with its length and checksums."""
    lengths = [len(r).to_bytes(8, "little") for r in records]
    checks = [masked(crc32c(x)).astype("<u4") for x in (lengths, records)]
    return [b"".join(x) for x in zip(lengths, map(bytes, checks[0][:, None]), records, map(bytes, checks[1][:, None]))]


def unframe(data: bytes, sizes: list[int], place: str) -> list[bytes]:
    """The records in ``data``, whose frames have ``sizes`` bytes; an error names ``place`` if one is damaged."""
    frames, at = [], 0
    for n in sizes:
        frames.append(data[at:at + n])
        at += n
    records = [f[12:-4] for f in frames]
    for i, (found, right) in enumerate(zip(frames, frame(records))):
        if found != right or len(found) != sizes[i]:
            raise ValueError(f"damaged record: number {i} after {place}")
    return records


def _open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it; Hadoop's names for S3 and local files are known."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", re.sub("^s3[an]:", "s3:", path)))


def write_records(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID,
                  id_col: str = "doc_id", text_col: str = "text", file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write the ids of every text, with ``end_id`` after them, to the new folder ``path``; returns its index.

    Records stand in ascending order of the document id (null ids first), over files that follow each other by
    name. The index has ``doc_id``, ``file``, ``position`` and ``n_bytes`` of the record in it, ``n_tokens`` and
    ``start`` (ids of all documents before it). Null and empty texts give a record with the end id alone. Rows may
    repeat ids or whole texts; each has a record.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    sent = spark.sparkContext.broadcast(tokenizer_file(tokenizer))
    kind = docs.select(id_col).dtypes[0][1]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.of_worker(sent.value)
        width = "<u2" if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        store, folder = _open_folder(path)
        store.create_dir(folder)
        number, out, listed = 0, None, []
        for b in batches:
            if not len(b):
                continue
            if out is None:
                file, position, before = f"part-{TaskContext.get().partitionId():06d}-{number:04d}-{uuid.uuid4().hex}.tfrecord", 0, 0
                number, out = number + 1, store.open_output_stream(f"{folder}/{file}")
            ids = [np.append(x, np.uint32(end_id)).astype(width) for x in encoder.encode(b["text"])]
            frames = frame([x.tobytes() for x in ids])
            out.write(b"".join(frames))
            size, tokens = np.array([len(f) for f in frames]), np.array([len(x) for x in ids])
            listed.append(pa.RecordBatch.from_arrays(
                [b["doc_id"], pa.array([file] * len(ids)), pa.array(position + np.cumsum(size) - size), pa.array(size),
                 pa.array(tokens), pa.array(before + np.cumsum(tokens) - tokens)],
                names=["doc_id", "file", "position", "n_bytes", "n_tokens", "before"]))
            position, before = position + int(size.sum()), before + int(tokens.sum())
            if position >= file_bytes:
                out.close()
                yield from listed
                out, listed = None, []
        if out is not None:
            out.close()
            yield from listed

    order = ["doc_id", "_hash", "_row"]
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")) \
        .withColumns({"_hash": F.xxhash64("text"), "_row": F.monotonically_increasing_id()})
    written = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text").mapInArrow(
        write, f"doc_id {kind}, file string, position long, n_bytes long, n_tokens long, before long"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    files = written.groupBy("file").agg(F.sum("n_tokens").alias("n")) \
        .select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    written.join(files, "file").select("doc_id", "file", "position", "n_bytes", "n_tokens", (F.col("first") + F.col("before")).alias("start")) \
        .write.parquet(f"{path}/index")
    return spark.read.parquet(f"{path}/index")


def read_records(places: DataFrame, path: str) -> DataFrame:
    """``places`` (rows of the index of ``path``, in any order) with ``ids``: unsigned 32-bit numbers, little-endian.

    Records that follow each other both here and in their file are read together. A damaged record is an error.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _open_folder(path)
        for b in batches:
            file, at, size, tokens = (b[c].to_pylist() for c in ("file", "position", "n_bytes", "n_tokens"))
            first = 0
            while first < len(b):
                end, held = first + 1, size[first]
                while end < len(b) and held < READ_BYTES and file[end] == file[first] and at[end] == at[end - 1] + size[end - 1]:
                    held, end = held + size[end], end + 1
                with store.open_input_file(f"{folder}/{file[first]}") as f:
                    data = f.read_at(held, at[first])
                records = unframe(data, size[first:end], f"byte {at[first]} of {file[first]}")
                ids = [np.frombuffer(r, f"<u{len(r) // n}").astype("<u4").tobytes() for r, n in zip(records, tokens[first:end])]
                yield pa.RecordBatch.from_arrays([*b.slice(first, end - first).columns, pa.array(ids, pa.binary())],
                                                 names=[*b.schema.names, "ids"])
                first = end

    use_small_batches(places.sparkSession)
    return places.mapInArrow(read, ", ".join(f"`{c}` {t}" for c, t in places.dtypes) + ", ids binary")


def in_file_order(index: DataFrame) -> DataFrame:
    """The index spread evenly over as many tasks as there are files, for reading all of them."""
    files = index.select("file").distinct().count()
    return index.repartitionByRange(max(files, 1), "file", "position").sortWithinPartitions("file", "position")


def stored_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document as the record files hold it: its place among all ids, their number and their checksum."""
    path = run_location(spark, "token_records")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    index = write_records(load(spark, data_dir, "documents"), path, tokenizer)
    return read_records(in_file_order(index), path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
