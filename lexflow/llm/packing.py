"""Pack tokenized documents into training sequences by vector best-fit.

A sequence has room for so many tokens, documents and so much attention cost (the sum of the squared
piece lengths). Pieces go in by falling length; of the sequences where a piece fits under every limit,
it takes the one whose remaining room is then smallest by weighted norm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..tables import load
from .tokens import TextEncoder, tokenizer_file
from .words import use_small_batches

SEQUENCE_TOKENS = 2048
#: Ends each document.
SEPARATOR = 0
#: Pieces that one task packs at a time. Sequences are not shared between such groups.
GROUP_PIECES = 8192
#: Weights of the free tokens, documents and attention cost when sequences are compared.
WEIGHTS = (1.0, 1e-3, 1e-3)


def token_pieces(docs: DataFrame, tokenizer: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS,
                 id_col: str = "doc_id", text_col: str = "text", id_bytes: int = 4) -> DataFrame:
    """Each document's ids and the separator, cut to pieces of at most ``sequence_tokens``.

    Returns ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids``, unsigned numbers of ``id_bytes`` bytes,
    little-endian; two bytes hold the ids of a tokenizer with up to 65,536. Only longer documents are cut; their first piece takes the remainder. A null or empty
    text gives one piece with the separator alone.
    """
    use_small_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer_file(tokenizer))
    kind = docs.select(id_col).dtypes[0][1]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.of_worker(sent.value)
        for b in batches:
            rows, pieces, starts, lengths, data, held = [], [], [], [], [], 0

            def out() -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays(
                    [b["doc_id"].take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                     pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(data, pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids"])

            for row, ids in enumerate(encoder.encode(b["text"])):
                ids = np.append(ids, np.uint32(SEPARATOR)).astype(f"<u{id_bytes}")
                edges = [0, *range(len(ids) % sequence_tokens or sequence_tokens, len(ids) + 1, sequence_tokens)]
                for i, (a, z) in enumerate(zip(edges[:-1], edges[1:])):
                    rows.append(row), pieces.append(i), starts.append(a), lengths.append(z - a)
                    data.append(ids[a:z].tobytes())
                held += len(ids)
                if held > 1 << 21:
                    yield out()
                    rows, pieces, starts, lengths, data, held = [], [], [], [], [], 0
            yield out()

    schema = f"doc_id {kind}, piece int, start long, length long, ids binary"
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, limits: tuple[float, float, float],
             weights: tuple[float, float, float] = WEIGHTS) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its offset there; limits: tokens, documents, attention cost."""
    cap, w = np.array(limits, float), np.array(weights, float)
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    least = lengths.min(initial=1)
    room, name, used, made = np.zeros((3, len(lengths) + 1)), np.zeros(len(lengths) + 1, np.int64), 0, 0
    for i in order.tolist():
        size = float(lengths[i])
        need = np.array([size, 1.0, size * size])
        left = room[:, :used] - need[:, None]
        fits = np.flatnonzero((left >= 0).all(axis=0))
        if len(fits):
            best = int(fits[np.argmin(w @ (left[:, fits] / cap[:, None]) ** 2)])
        else:
            best, used = used, used + 1
            room[:, best], name[best], made = cap, made, made + 1
        sequence[i], offset[i] = name[best], cap[0] - room[0, best]
        room[:, best] -= need
        if room[0, best] < least or room[1, best] < 1 or room[2, best] < least * least:  # full: the last takes its place
            used -= 1
            room[:, best], name[best] = room[:, used], name[used]
    return sequence, offset


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, sequence_documents: int | None = None,
         attention_cost: float | None = None, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of known ``length``, all other columns kept.

    The pieces are dealt at random to groups of about ``group_pieces``, each packed by one task; a full
    piece is a sequence of its own. Without ``sequence_documents`` and ``attention_cost``, tokens alone
    limit a sequence. Each piece must itself fit the limits.
    """
    rows = materialize(pieces.drop("sequence_id", "offset").withColumn("_row", F.monotonically_increasing_id()))
    full = F.col("length") == sequence_tokens
    groups = rows.where(~full).count() // group_pieces + 1
    limits = (sequence_tokens, sequence_documents or sequence_tokens, attention_cost or sequence_tokens ** 2)

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_row")
        sequence, offset = best_fit(group["length"].to_numpy(), limits)
        return pd.DataFrame({"_row": group["_row"].to_numpy(), "offset": offset,
                             "sequence_id": (group["_group"].to_numpy() << 32) + sequence})

    narrow = rows.where(~full).select("_row", "length", F.pmod(F.xxhash64("_row"), F.lit(groups)).alias("_group"))
    placed = narrow.groupBy("_group").applyInPandas(place, "_row long, offset long, sequence_id long")
    alone = rows.where(full).select("*", F.lit(0).cast("long").alias("offset"), (-1 - F.col("_row")).alias("sequence_id"))
    return rows.where(~full).join(placed, "_row").unionByName(alone).drop("_row")


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """The ids of each sequence, from packed pieces that still carry theirs."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(parts.alias("_p")).select("sequence_id", F.aggregate(
        "_p", F.lit(b""), lambda a, x: F.concat(a, x["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = token_pieces(load(spark, data_dir, "documents").select("doc_id", "text"), tokenizer)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
