"""The corpus operators against plain versions of the same rules, on small rows with odd cases."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lexflow.llm import exact_dedup, language_id, line_dedup, mixing, ngram_join, packing, resampling, tokens
from lexflow.session import checkpoint_root

WORDS = re.compile("[^\x20\x09-\x0d]+")
FOX = "the quick brown fox jumps over the lazy dog today while all the other animals sleep in the warm barn"


@pytest.fixture(scope="module")
def docs(spark):
    texts = [FOX, FOX, FOX.replace(" ", "  "), FOX.upper(), FOX.replace("fox", "cat"), None, "", " \n\t", "one", "one two",
             "One two", FOX + " " + FOX.replace("dog", "cow"), "word " * 5000, FOX + ".\n" + FOX, "12 34", "Où est-il ?"]
    rows = [(i if i != 3 else None, t, "en" if t and i % 5 else None, f"s{i % 3}" if i % 4 else None, 1, "x")
            for i, t in enumerate(texts)] + [(1, FOX, "en", "s1", 1, "x"), (1, "another text", "en", "s1", 1, "x")]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, _key string")


def components(rows, width, percent):
    """Brute force: all pairs of word n-gram sets."""
    sets = []
    for _, text in rows:
        w = WORDS.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return Counter((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group))


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (2, 50)])
def test_similar_texts_equal_brute_force(spark, docs, width, percent):
    rng = np.random.default_rng(5)
    made = []
    for i in range(150):  # near copies of a few made-up texts
        w = [f"w{x}" for x in np.random.default_rng(i % 9).integers(0, 60, 40)]
        for at in rng.integers(0, 40, rng.integers(0, 4)):
            w[at] = f"v{rng.integers(0, 9)}"
        made.append((100 + i, " ".join(w)))
    more = docs.select("doc_id", "text").unionByName(spark.createDataFrame(made, "doc_id long, text string"))
    rows = [tuple(r) for r in more.collect()]
    assert Counter(map(tuple, ngram_join.similar_texts(more, width, percent).collect())) == components(rows, width, percent)


def test_drops_keep_one_row_of_each_group(docs):
    kept = exact_dedup.drop_copies(docs)
    normal = [re.sub("[\x20\x09-\x0d]+", " ", r["text"] or "") for r in kept.collect()]
    assert kept.columns == docs.columns and len(normal) == len(set(normal))
    assert set(normal) == {re.sub("[\x20\x09-\x0d]+", " ", r["text"] or "") for r in docs.collect()}
    marks = exact_dedup.find_copies(docs)
    assert marks.count() == docs.count() and marks.where("kept").count() == kept.count()
    similar = ngram_join.drop_similar(docs, 3, 90)
    assert similar.columns == docs.columns
    assert sum((r["text"] or "").lower().split() == FOX.split() for r in similar.collect()) == 1


def test_empty_tables(docs):
    none = docs.where("doc_id < -1")
    assert exact_dedup.drop_copies(none).count() == ngram_join.similar_texts(none).count() == 0
    assert mixing.mixed_texts(none).count() == line_dedup.drop_repeated_lines(none).count() == 0
    assert packing.pack(packing.token_pieces(none)).count() == 0
    assert language_id.identify(none, language_id.fit_languages(none)).count() == 0
    assert resampling.resample(none, none.select("doc_id", F.lit(True).alias("good"))).count() == 0


def test_languages_of_held_out_texts(spark):
    tables = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    out = language_id.document_languages(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    held = out.where("held_out").join(tables.select("doc_id", "lang"), "doc_id")
    assert held.where("lang_pred = lang").count() > 0.98 * held.count() > 100


def test_text_without_letters_has_no_language(docs):
    out = language_id.identify(docs, language_id.fit_languages(docs))
    bad = [r["text"] for r in out.where("lang_pred = 'und'").collect()]
    assert sorted(bad, key=str) == sorted([None, "", " \n\t", "12 34"], key=str)


def test_token_ids_equal_the_tokenizers():
    text = tokens.tokenizer_file()
    plain = Tokenizer.from_str(text)
    import pyarrow as pa
    odd = ["", None, "a ,b", "don't  go\n\n now\n", "a\n\nb \n c  ", "x  y", "é é ,é 3.14,a1,b", "<|endoftext|> hi", "a,b <|endoftext|>c.", "<|endoftext", "日本語 テスト",
           " lead", "tail ", "\tq\n w", FOX * 3, "á, b"]
    got = [x.tolist() for x in tokens.TextEncoder(text).encode(pa.array(odd))]
    assert got == [plain.encode(t or "", add_special_tokens=False).ids for t in odd]


def test_sequences_hold_all_ids_once(docs):
    pieces = packing.pack(packing.token_pieces(docs, sequence_tokens=64), 64)
    rows = pieces.collect()
    by = {}
    for r in rows:
        by.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        assert len(r["ids"]) == 4 * r["length"]
    for spans in by.values():
        spans.sort()
        assert [o for o, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))]
        assert sum(n for _, n in spans) <= 64
    assert len(by) <= 1.1 * sum(r["length"] for r in rows) / 64 + 1
    assert {len(r["ids"]) for r in packing.packed_sequences(pieces).collect()} <= {4 * i for i in range(1, 65)}


def test_every_limit_of_a_sequence_holds():
    lengths = np.random.default_rng(3).integers(1, 60, 500)
    at, _ = packing.best_fit(lengths, (100, 3, 4000))
    assert np.bincount(at, lengths).max() <= 100 and np.bincount(at).max() <= 3
    assert np.bincount(at, lengths ** 2).max() <= 4000


def test_mix_meets_targets_and_repeats_alike(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = mixing.mixed_documents(spark, d).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mixed_documents(spark, d).collect()))
    assert all(r["taken"] <= 3 * r["size"] for r in rows)
    source = {r["doc_id"]: r["source"] for r in spark.read.parquet(f"{d}/documents.parquet").collect()}
    taken, target = Counter(), {}
    for r in rows:
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
    assert all(abs(taken[s] - t) <= 0.02 * t + 64 for s, t in target.items())


def test_small_sources_meet_their_targets(spark):
    sizes = {"a": 9, "b": 1100, "c": 170, "d": 1, "e": 40, "f": 60000}
    rows = [(f"{s}{i}", " ".join(f"{s}{w}" for w in range(i, min(i + 300, n))), s) for s, n in sizes.items() for i in range(0, n, 300)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, source string")
    targets = dict(zip(sizes, mixing.share_out(list(sizes.values()), [5, 2, 1, 5, 2, 1])))
    taken = Counter(w[0] for r in mixing.mixed_texts(docs, block_words=1024).collect() for w in r["text"].split())
    assert all(abs(taken[s] - t) <= 0.025 * t + 0.5 for s, t in targets.items())
    assert taken["a"] == 27 and taken["b"] == 3300 and taken["d"] == 3


def test_permutation_is_one_to_one():
    for n in (1, 2, 3, 17, 1000):
        got = mixing.permute(np.arange(n), np.full(n, n), np.full(n, 9))
        assert sorted(got.tolist()) == list(range(n))


def test_shares_stop_at_the_cap():
    assert mixing.share_out([100, 10, 10], [1, 5, 1]) == [60.0, 30.0, 30.0]
    assert sum(mixing.share_out([10, 20, 30], [5, 2, 1])) == pytest.approx(60)


def test_repeated_lines_go_but_for_the_first(spark):
    rows = [(1, FOX + "\nshort one\nalpha"), (2, FOX.replace("fox", "cat") + "\nshort two\nown line"),
            (3, FOX.replace(" lazy", "") + "\nalpha"), (4, FOX.replace("fox", "cat").replace("dog", "cow")), (5, None), (6, "")]
    out = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    # The fourth is one word away from the second's line, two from the first's.
    assert [r["text"] for r in out] == [rows[0][1], "short two\nown line", "", "", None, ""]


def test_sample_prefers_good_text(spark):
    good, bad = "clear useful prose about physics", "buy cheap pills now now"
    rows = spark.createDataFrame([(i, f"{good if i % 2 else bad} {i}") for i in range(200)] + [(200, None)], "doc_id long, text string")
    labels = rows.where("doc_id < 100").select("doc_id", (F.col("doc_id") % 2 == 1).alias("good"))
    taken = resampling.resample(rows, labels).where("selected").collect()
    assert len(taken) == 101 and sum(r["doc_id"] % 2 for r in taken) > 95


def test_repeated_lines_equal_brute_force(spark):
    def near(a, b):
        cut = [{tuple(x[:i] + ["?"] + x[i + 1:]) for i in range(len(x))} for x in (a, b)]
        short = [{tuple(x[:i] + x[i + 1:]) for i in range(len(x))} for x in (a, b)]
        return a == b or min(len(a), len(b)) >= 8 and bool(cut[0] & cut[1] or tuple(a) in short[1] or tuple(b) in short[0])

    rng = np.random.default_rng(8)  # made-up lines of few different words, which are often one or two words apart
    start = [f"w{i % 4}" for i in range(10)]
    lines = []
    for _ in range(160):
        w = list(start)
        for at in rng.integers(0, 8, rng.integers(0, 4)):
            w[at:at + 1] = [[], [f"w{at % 4}", "w1"], [f"w{rng.integers(0, 4)}"]][rng.integers(0, 3)]
        lines.append(w)
    rows = [(i // 4, "\n".join(" ".join(w) for w in lines[i:i + 4])) for i in range(0, 160, 4)]
    out = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    left = [w for i, w in enumerate(lines) if not any(near(w, b) for b in lines[:i])]
    assert [x.split() for r in out for x in r["text"].split("\n") if x] == left and len(left) > 10


def test_long_repeated_lines_may_differ_by_one_word_in_twenty(spark):
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    rng = np.random.default_rng(4)  # made-up lines around six long ones, up to nine words away
    start = [[f"w{x}" for x in rng.integers(0, 50, n)] for n in (26, 38, 41, 60, 85, 130)]
    lines = []
    for i in range(120):
        w = list(start[i % 6])
        for at in rng.integers(0, len(w) - 9, rng.integers(1, 10)):
            w[at:at + 1] = [[], [w[at], "new"], [f"v{rng.integers(0, 99)}"]][rng.integers(0, 3)]
        lines.append(w)
    out = line_dedup.drop_repeated_lines(spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(lines)],
                                                               "doc_id long, text string"))
    got = {r["doc_id"] for r in out.where("n_dropped = 1").collect()}
    apart = [min([distance(w, b) - max(1, max(len(w), len(b)) // 20) for b in lines[:i]], default=1) for i, w in enumerate(lines)]
    assert got == {i for i, d in enumerate(apart) if d <= 0} and 10 < len(got) < 100


def test_long_lines_within_their_bound_share_a_block(spark):
    rng = np.random.default_rng(12)  # made-up lines, and the same with as many words changed, added or left out as the bound allows
    pairs = []
    for i in range(600):
        a = [f"w{x}" for x in rng.integers(0, 10_000, 38 + i % 155)]
        b = list(a)
        for _ in range(max(len(a), 40) // line_dedup.WORDS_PER_CHANGE):
            at = rng.integers(0, len(b))
            b[at:at + 1] = [[], [b[at], "new"], ["other"]][(i // 155 + rng.integers(0, 2)) % 3]
        if max(len(a), len(b)) >= 40 and len(b) >= 38:
            pairs.append((a, b))
    rows = spark.createDataFrame(pairs, "a array<string>, b array<string>")
    blocks = rows.select(line_dedup._blocks(F.col("a")).alias("a"), line_dedup._blocks(F.col("b")).alias("b"))
    assert len(pairs) > 500 and blocks.where(~F.arrays_overlap("a", "b")).count() == 0
    # Far fewer than words, as each is stored and compared.
    assert blocks.agg(F.sum(F.size("a"))).first()[0] < 0.35 * sum(len(a) for a, _ in pairs)


def test_lines_with_a_common_opening_are_not_all_compared(spark):
    rng = np.random.default_rng(3)  # made-up lines: the same twenty words, then words of their own
    opening = " ".join(f"licence{i}" for i in range(20))
    own = [" ".join(f"v{x}" for x in rng.integers(0, 50_000, 20)) for _ in range(3000)]
    lines = [f"{opening} {o}" for o in own] + [f"{opening} {o} end" for o in own[:50]] + [f"{opening} {o[:-1]}_ x {o[-3:]}" for o in own[:50]]
    rows = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    words = rows.select(F.col("doc_id").alias("place"), F.split("text", " ").alias("words"))
    keys = line_dedup._rare_pairs(words).groupBy("key").count()
    assert keys.agg(F.max("count")).first()[0] < 50
    gone = line_dedup.drop_repeated_lines(rows).where("n_dropped > 0").select("doc_id").collect()
    assert {r["doc_id"] for r in gone} >= set(range(3000, 3050)) and min(r["doc_id"] for r in gone) >= 3000


def test_lines_with_nothing_in_common_are_not_stored_again(spark):
    rng = np.random.default_rng(6)  # made-up lines of words that no other line has
    rows = [(i, " ".join(f"{x:x}" for x in rng.integers(1 << 40, 1 << 44, 60))) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    folder = checkpoint_root(spark).removeprefix("file:")

    def stored():
        return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(folder) for f in files)

    before = stored()
    assert line_dedup.drop_repeated_lines(docs).where("n_dropped > 0").count() == 0
    assert stored() - before < 0.25 * sum(len(t) for _, t in rows)
