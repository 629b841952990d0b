"""The corpus pipeline's result is a whole set of training sequences, and no operator touches columns it does not know."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

import corpus_pipeline
from lexflow.llm import exact_dedup, language_id, mixing, ngram_join, packing


def test_sequences_hold_the_mixed_texts(spark, monkeypatch):
    data, mixed = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), []

    def kept(spark, docs, data_dir):
        mixed.extend(r["text"] for r in docs.select("text").collect())
        return corpus_pipeline.pack_sequences(spark, docs, data_dir)

    monkeypatch.setattr(corpus_pipeline, "STAGES", [*corpus_pipeline.STAGES[:-1], ("sequence packing", kept)])
    pieces = corpus_pipeline.run(spark, data)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = Counter()
    for text in mixed:
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [packing.SEPARATOR]
        edges = [0, *range(len(ids) % 2048 or 2048, len(ids) + 1, 2048)]
        want.update(tuple(ids[a:b]) for a, b in zip(edges[:-1], edges[1:]))
    sequences = {r["sequence_id"]: np.frombuffer(r["ids"], "<u2") for r in packing.packed_sequences(pieces).collect()}
    got = Counter(tuple(sequences[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]].tolist()) for r in pieces.collect())
    assert got == want and max(map(len, sequences.values())) <= 2048
    assert sum(map(len, sequences.values())) == sum(len(ids) * n for ids, n in want.items())


def test_columns_of_any_name_keep_their_values(spark):
    names = ["_key", "_row", "_copy", "_doc", "_text", "_taken", "_readable", "_j"]
    rows = [(i, f"text number {i} of its own has so many words", "en", "s", *[f"{n}{i}" for n in names]) for i in range(8)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *names])
    want = {r[0]: r[4:] for r in rows}
    model = language_id.fit_languages(docs)
    for out in (exact_dedup.drop_copies(docs), ngram_join.drop_similar(docs), mixing.mixed_texts(docs), language_id.identify(docs, model)):
        got = out.select("doc_id", *names).distinct().collect()
        assert got and all(tuple(r)[1:] == want[r["doc_id"]] for r in got)


def test_phrases_equal_a_plain_parser(spark):
    docs = spark.createDataFrame([(1, "the cat sat on the mat " * 3, "en"), (2, "le chat est sur le tapis " * 3, "fr"),
                                  (3, "x" * 5000, "zz")], "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs)
    assert model.languages == ["en", "fr"]  # the third has only a text above the limit
    texts = ["the mat sat", "le tapis, le chat", "zzz 9", "cat", ""]

    def phrases(text, sample):
        """Longest matches from the left; each letter that no phrase has costs one more."""
        n, phrase = min(len(text), 1), ""
        for letter in text:
            if phrase + letter not in sample:
                n, phrase = n + 1, ""
            phrase += letter if letter in sample else ""
        return n

    fold = str.maketrans({c: " " for c in ",9"})
    got = model.phrases(pa.array(texts))
    for row, text in zip(got, texts):
        for count, sample in zip(row, (docs.collect()[0]["text"] + " ", docs.collect()[1]["text"] + " ")):
            assert count == phrases(text.translate(fold), sample)
