"""Hashes of the words and word n-grams of whole Arrow columns, without a Python object per word.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return in the text's UTF-8 form; ``A``-``Z`` count as ``a``-``z``. Each word gets a 64-bit hash from
differences of one running sum over the column's bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Rows that Spark hands to Python at a time: whole texts are large.
BATCH_ROWS = 1000
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
CHUNK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_values[65:91] = _values[97:123]
_powers: dict[int, np.ndarray] = {}


def use_small_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batches to BATCH_ROWS, so that a worker holds few texts at once."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    x = x ^ np.uint64(salt)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of about a quarter megabyte of text; a null is an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        yield row, raw[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = _values) -> np.ndarray:
    """A hash of the bytes of each span."""
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(values[raw] * powers(_BASE, len(raw)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(raw) + 1)[starts])


def word_spans(raw: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the number of words before each text (one entry more than texts).

    ``between`` tells for each byte value whether it lies between words.
    """
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = ~between[raw]
    begins = inside[1:] & ~inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # a text that ends in a word next to one that begins with a word
    begins[cuts] = stops[cuts] = True
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops), np.searchsorted(starts, offsets)


def ngram_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its word n-grams.

    A text with fewer than ``width`` words has its whole word sequence as its one n-gram; a null text
    or one without words has none.
    """
    for _, raw, offsets in text_chunks(texts):
        starts, ends, first = word_spans(raw, offsets)
        words = span_hashes(raw, starts, ends)
        n = max(0, len(words) - width + 1)
        grams = np.zeros(n, np.uint64)
        for i in range(width):
            grams = grams * np.uint64(_BASE) + words[i:i + n]
        grams = mix(grams, width)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= width:
                yield np.unique(grams[a:b - width + 1])
            elif b > a:
                short = np.uint64(b - a)
                for w in words[a:b]:
                    short = mix(np.array([w]), int(short))[0]
                yield np.array([short], np.uint64)
            else:
                yield np.zeros(0, np.uint64)
