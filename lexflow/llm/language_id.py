"""Tell the language of texts by cross-parsing.

From labelled text, each language gets a suffix automaton, which knows every substring of its sample.
A text is cut greedily into the longest phrases that a language's sample contains; the language that
needs the fewest phrases wins. All texts of a batch advance through the automata side by side.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..tables import load
from .words import text_chunks, use_small_batches

#: A model is fitted on whole labelled texts of up to so many characters, at most so many of each language, and takes
#: no further one once it has so many bytes of the language.
SAMPLE_CHARS = 4096
SAMPLE_TEXTS = 64
SAMPLE_BYTES = 32_768
#: Texts are parsed in stretches of so many bytes at once.
STRETCH = 256
UNKNOWN = "und"

#: Letters as they are (A-Z as a-z); every other ASCII byte as a space.
_fold = np.arange(256, dtype=np.uint8)
_fold[:128] = 32
_fold[97:123] = _fold[65:91] = np.arange(97, 123)


def suffix_automaton(sample: np.ndarray, letters: int) -> np.ndarray:
    """Moves of the automaton of ``sample`` (letter numbers from 0): 2 * next state + 1 if a phrase ends there.

    A letter that does not go on with the phrase starts the next one. The last column, for stretches that
    are over, stays in place.
    """
    moves, link, size, last = [{}], [-1], [0], 0
    for c in sample.tolist():
        new, p = len(moves), last
        moves.append({}), link.append(0), size.append(size[last] + 1)
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if size[q] == size[p] + 1:
                link[new] = q
            else:
                twin = len(moves)
                moves.append(dict(moves[q])), link.append(link[q]), size.append(size[p] + 1)
                link[q] = link[new] = twin
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = twin
                    p = link[p]
        last = new
    table = np.empty((len(moves), letters + 1), np.int32)
    table[:, :letters] = [2 * moves[0].get(c, 0) + 1 for c in range(letters)]
    table[:, letters] = 2 * np.arange(len(moves))
    for state, to in enumerate(moves):
        for c, target in to.items():
            table[state, c] = 2 * target
    return table


class LanguageModel:
    """The automata of all languages over one numbering of the bytes that occur in their samples."""

    def __init__(self, samples: dict[str, bytes]):
        self.languages = sorted(samples)
        folded = {k: _fold[np.frombuffer(samples[k], np.uint8)] for k in self.languages}
        seen = np.unique(np.concatenate([np.zeros(0, np.uint8), *folded.values()]))
        self.letters = len(seen) + 1  # the last is for bytes that no sample has
        number = np.full(256, len(seen), np.intp)
        number[seen] = np.arange(len(seen))
        self.number = number[_fold]
        self.tables = [suffix_automaton(number[folded[k]], self.letters).ravel() for k in self.languages]

    def phrases(self, texts: pa.Array) -> np.ndarray:
        """Phrases that each text (row) needs in each language (column); whole texts count."""
        out = np.zeros((len(texts), len(self.languages)), np.int64)
        for first, raw, offsets in text_chunks(texts):
            stretches = -(-np.diff(offsets) // STRETCH)
            text = np.repeat(np.arange(len(stretches)), stretches)
            if not len(text):
                continue
            nth = np.arange(len(text)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
            start, end = offsets[text] + nth * STRETCH, offsets[text + 1]
            places = start + np.arange(STRETCH)[:, None]
            letters = np.where(places < end, self.number[raw[np.minimum(places, len(raw) - 1)]], self.letters)
            for k, table in enumerate(self.tables):
                state, ended = np.zeros(len(text), np.intp), np.ones(len(text), np.int64)
                for step in letters:
                    move = table[state * (self.letters + 1) + step]
                    ended += move & 1
                    state = move >> 1
                out[first:first + len(stretches), k] = np.bincount(text, ended, len(stretches))
        return out


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  sample_texts: int = SAMPLE_TEXTS, sample_bytes: int = SAMPLE_BYTES,
                  sample_chars: int = SAMPLE_CHARS) -> LanguageModel:
    """A model from a bounded sample of whole texts, picked by id hash.

    Rows without text or label and texts above ``sample_chars`` characters are not used; a language that has no other
    is not learnt. With no usable row, the model knows no language.
    """
    usable = labelled.where(F.col(lang_col).isNotNull() & F.length(text_col).between(1, sample_chars))
    pick = Window.partitionBy("lang").orderBy("_h", "_id")
    chosen = usable.select(F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("_h"), F.col(id_col).alias("_id"),
                           F.col(text_col).alias("text")) \
        .withColumn("_n", F.row_number().over(pick)).where(F.col("_n") <= sample_texts)
    samples: dict[str, bytes] = {}
    for r in sorted(chosen.select("lang", "_n", "text").collect()):
        so_far = samples.get(r["lang"], b"")
        if len(so_far) < sample_bytes:
            samples[r["lang"]] = so_far + r["text"].encode() + b" "
    return LanguageModel(samples)


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1: how many fewer phrases than the next language, as a share).

    Texts that are null, empty or without a letter get ``und`` and 0. Equal counts go to the language first
    by name. Columns of ``docs`` with these names are replaced.
    """
    use_small_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        model = sent.value
        need = model.phrases(pa.array(texts, pa.large_string()))
        if not model.languages:
            return pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0}, index=texts.index)
        best = need.argmin(axis=1)
        ranked = np.sort(need, axis=1).astype(float)
        score = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1) if len(model.languages) > 1 else np.ones(len(need))
        return pd.DataFrame({"lang_pred": np.array(model.languages, object)[best], "score": score}, index=texts.index)

    readable = F.coalesce(F.col(text_col).rlike("\\p{L}"), F.lit(False))
    kept = [F.col("_doc")[c].alias(c) for c in docs.columns if c not in ("lang_pred", "score")]
    judged = docs.select(F.struct("*").alias("_doc"), readable.alias("_readable"), judge(F.col(text_col)).alias("_j"))
    return judged.select(*kept, F.when(F.col("_readable"), F.col("_j.lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                         F.when(F.col("_readable"), F.col("_j.score")).otherwise(0.0).alias("score"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept away from fitting: a quarter of the ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from a model fitted on the labelled documents that are not held out."""
    docs = load(spark, data_dir, "documents")
    model = fit_languages(docs.where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull()))
    return identify(docs.select("doc_id", "text"), model) \
        .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
