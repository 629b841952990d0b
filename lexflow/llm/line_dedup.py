"""Remove lines that repeat earlier lines of the corpus, word for word or up to one changed word in twenty.

Equal lines are counted once. Two lines that differ by one word changed, added or left out agree once
that word is deleted in both. So each short line is keyed by every way to delete one word, and equal keys join.
Long lines may differ by more words. Wherever the changes are, two such lines still share RUN words in a row,
at about the same place. They join on the shared words that few lines have; lines that share words with very many
join on their rarest pairs of words, of which they also share one. Their edit distance is then computed.
Only lines that share a half (short ones), a block or the mark of a run with another line can match at all; others are never keyed,
and their text is not part of any comparison. Everything runs in Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbering import number_rows
from ..session import run_location
from ..tables import load

#: Shorter lines are only dropped when they repeat exactly: one word is too much of them.
MIN_WORDS = 8
#: One word in so many may differ, and one word in any line of MIN_WORDS.
WORDS_PER_CHANGE = 20
#: Lines of so many words or fewer are at most one word apart.
SHORT = 2 * WORDS_PER_CHANGE - 1
#: n words of which n / WORDS_PER_CHANGE differ have so many unchanged ones in a row, if n is more than SHORT.
RUN = 13
#: Words that a mark is the hash of.
MARK_WORDS = 6
#: Lines of fewer words are keyed by blocks at fixed places, longer ones by marks. The blocks grow with the square of the changes.
MARKED = 10 * WORDS_PER_CHANGE
#: Bits of a word pair's hash that find its frequency.
LEVEL_BITS = 16
#: Bits of a part's hash that are left out to save space: parts only tell which lines are worth a look.
PART_BITS_OFF = 24
#: Parts of more lines than this are no keys: lines that have one are also joined on their rarest pairs of words.
MANY_LINES = 50
#: Up to so many numbers go to every task (about 60 MB); more are joined by a shuffle.
BROADCAST_ROWS = 2_000_000


def _one_word_apart(a: Column, b: Column) -> Column:
    """Whether two word arrays are equal but for one word changed, added or left out."""
    short, long = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    differ = F.filter(F.sequence(F.lit(1), short), lambda i: F.get(a, i - 1) != F.get(b, i - 1))
    first = F.when(F.size(differ) > 0, F.array_min(differ)).otherwise(short + 1)
    rest_a = F.slice(a, first + F.when(F.size(a) == long, 1).otherwise(0), long)
    rest_b = F.slice(b, first + F.when(F.size(b) == long, 1).otherwise(0), long)
    return (long - short <= 1) & (rest_a == rest_b)


def _bound(a: Column, b: Column) -> Column:
    """Words by which lines of ``a`` and ``b`` words may differ."""
    return F.greatest(F.lit(1), F.floor(F.greatest(a, b) / WORDS_PER_CHANGE).cast("int"))


def _part(*of: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*of), PART_BITS_OFF)


def _marks(words: Column) -> Column:
    """The least hash of MARK_WORDS neighbouring words in each run of RUN words. Equal runs have equal marks.

    Hashes of neighbours are joined two by two, not made for each start anew.
    """
    def join_next(marks: Column, step: int, how: Callable[[Column, Column], Column]) -> Column:
        # As the one item of an array, the marks so far get a name and are computed once.
        return F.get(F.transform(F.array(marks), lambda m: F.zip_with(m, F.slice(m, step + 1, F.size(words)), lambda a, b: how(a, b))), 0)

    # Words, pairs and fours make up six; then the least of two, four and eight of these. What goes over the end is cut off.
    assert (MARK_WORDS, RUN) == (6, 13)
    marks = F.transform(words, lambda w: F.xxhash64(w))
    for step, how in ((1, F.xxhash64), (2, F.xxhash64), (2, _part)):
        marks = join_next(marks, step, how)
    marks = F.slice(marks, 1, F.size(words) - MARK_WORDS + 1)
    for step in (1, 2, 4):
        marks = join_next(marks, step, F.least)
    return F.array_distinct(F.slice(marks, 1, F.size(words) - RUN + 1))


def _blocks(words: Column) -> Column:
    """Hashes of every second word of RUN neighbours, of which two lines of SHORT - 1 to MARKED - 1 words within their bound share one.

    Cut the longer line into k + 1 blocks for k changes, half of them counted from its start and half from its end.
    For some j, block j is unchanged, with j changes before it and k - j at most behind it. So the other line has it
    no more than j words off from the start, and k - j from the end. Each line has the blocks of all these places.
    """
    most = (MARKED - 1) // (WORDS_PER_CHANGE - 1)
    starts = [RUN * (t // 2) + off + 1 if t % 2 == 0 else off - RUN * (t // 2 + 1)
              for t in range(most + 1) for off in range(-(t // 2), t // 2 + 1)]
    k = (F.size(words) / (WORDS_PER_CHANGE - 1)).cast("int")  # the other line may be longer and allow more changes
    wanted = F.slice(F.lit(starts), 1, (k * k / 2).cast("int") + k + 1)
    return F.transform(wanted, lambda i: _part(*(F.try_element_at(words, i + at) for at in range(0, RUN, 2))))


def _letters(words: Column, of: int) -> Column:
    """A string with one character of four bytes for each word, taken from 24 bits of its hash: the last (0) or those before (1).

    The edit distance of such strings is at most that of the words: now and then, two words have the same character.
    """
    def letter(word: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(word), 24 * of).bitwiseAND(F.lit(0xFFFFFF))
        return F.hex(bits.bitwiseOR(F.lit(0xF0000000)))

    # Never null: Spark would look for nulls in all lines before it joins the few that are wanted.
    return F.coalesce(F.unhex(F.array_join(F.transform(words, letter), "")).cast("string"), F.lit(""))


def _pair_levels(pairs: DataFrame) -> bytes:
    """How often the word pairs in ``pairs.g`` occur, as one byte for each group of hashes: four times the logarithm.

    Its size is fixed. It only puts pairs in order, so groups that many pairs share cost time, never a line.
    """
    counts = pairs.groupBy(F.shiftrightunsigned("g", 64 - PART_BITS_OFF - LEVEL_BITS).alias("id")).agg(F.count("*").alias("c"))
    level = F.lpad(F.hex(F.least(F.lit(127), F.floor(4 * F.log2(1 + F.coalesce("c", F.lit(0)))))), 2, "0")
    rows = pairs.sparkSession.range(1 << LEVEL_BITS).join(counts, "id", "left").select(F.struct("id", level.alias("x")).alias("r"))
    return rows.agg(F.unhex(F.array_join(F.transform(F.array_sort(F.collect_list("r")), lambda r: r["x"]), "")).alias("b")).first()["b"]


def _rare_pairs(lines: DataFrame) -> DataFrame:
    """``place``, ``n`` and ``key`` of the rarest neighbouring words of each line.

    A changed word breaks two pairs at most. So of two lines that are k words apart, each has the
    rarest pair that they share among its 2 * k + 1 rarest. An opening that very many lines share is no key of theirs.
    """
    n = F.size("words")
    found = _stored(lines.select("place", n.alias("n"), F.array_distinct(F.zip_with(
        F.slice("words", 1, n - 1), F.slice("words", 2, n), lambda a, b: _part(a, b))).alias("pairs")))
    levels = F.lit(_pair_levels(found.select(F.explode("pairs").alias("g"))))

    def ranked(g: Column) -> Column:
        level = F.ascii(F.substring(levels, F.shiftrightunsigned(g, 64 - PART_BITS_OFF - LEVEL_BITS).cast("int") + 1, F.lit(1)).cast("string"))
        return F.shiftleft(level.cast("long"), 56).bitwiseOR(g)

    # The other line may be longer and allow more changes.
    most = F.greatest(F.lit(1), F.floor(F.col("n") / (WORDS_PER_CHANGE - 1)).cast("int"))
    return found.select("place", "n", F.explode(F.slice(F.sort_array(F.transform("pairs", ranked)), 1, 2 * most + 1)).alias("key"))


def _near_earlier(lines: DataFrame, parts: DataFrame) -> DataFrame:
    """``place`` of the ``lines`` (``place``, ``words``; SHORT - 1 words or more) within their bound of an earlier one.

    ``parts`` (``place``, ``n``, ``key``) has their parts. Two such lines share one that few lines have, or both have one of many lines.
    """
    many = _sent(_stored(parts.groupBy("key").agg(F.count("*").alias("c")).where(F.col("c") > MANY_LINES).select("key")))
    alike = _stored(parts.join(many, "key", "left_semi").select("place").distinct())
    keyed = parts.join(many, "key", "left_anti").select("place", "n", "key")
    keyed = _stored(keyed.unionByName(_rare_pairs(lines.join(_sent(alike), "place", "left_semi"))))
    earlier = keyed.select("key", F.struct("place", "n").alias("e"))
    most = _bound(F.col("n"), F.col("e.n"))
    able = (F.col("e.place") < F.col("place")) & (F.abs(F.col("n") - F.col("e.n")) <= most)

    def within(pairs: DataFrame, of: int) -> DataFrame:
        wanted = _stored(pairs.select("place").union(pairs.select("other")).distinct())
        texts = _stored(lines.join(_sent(wanted), "place").select("place", _letters(F.col("words"), of).alias("a")).distinct())
        both = texts.join(_sent(pairs), "place").join(texts.select(F.col("place").alias("other"), F.col("a").alias("b")), "other")
        return _stored(both.where("levenshtein(a, b, most) >= 0").select("place", "other", "most"))

    def near(pairs: DataFrame) -> DataFrame:
        pairs = _stored(pairs.where(able).select("place", F.col("e.place").alias("other"), most.alias("most")).distinct())
        # Words that are alike in both kinds of characters are the same.
        return within(within(pairs, 0), 1).select("place").distinct()

    # Most lines of a large family are near its earliest; only the others are compared with all before them.
    least = earlier.groupBy("key").agg(F.min("e").alias("e"), F.count("*").alias("c")).where("c > 1").drop("c")
    first = _stored(near(keyed.join(least, "key")))
    return first.unionByName(near(keyed.join(first, "place", "left_anti").join(earlier, "key")))


def _stored(table: DataFrame) -> DataFrame:
    """``table``, written once as compressed columns below the shared checkpoint folder.

    Most of it are hashes, which no codec makes much smaller, so this is a fast one.
    """
    path = run_location(table.sparkSession, "line_dedup")
    table.write.parquet(path, compression="lz4_raw")
    return table.sparkSession.read.parquet(path)


def _sent(table: DataFrame) -> DataFrame:
    """``table``, to be sent to every task if it is small enough."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _lines() -> Column:
    """The lines of ``text``, with spaces between words."""
    text = F.col("text")
    spaces = text.contains("\t") | text.contains("\r") | text.contains("\v") | text.contains("\f")
    return F.split(F.when(spaces, F.translate(text, "\t\r\v\f", "    ")).otherwise(text), "\n")


def _words(line: Column) -> Column:
    return F.array_remove(F.split(line, " "), "").alias("words")


def _cut_keys(lines: DataFrame) -> DataFrame:
    """``place``, ``at`` and ``key`` of each whole line (at 0) and of the line without its word ``at``.

    A key is the xor of the hashes of all neighbouring words, so leaving a word out changes three of them.
    """
    rows = lines.withColumn("w", F.concat(F.array(F.lit("")), F.col("words"), F.array(F.lit(""))))
    rows = rows.withColumn("pairs", F.transform(F.sequence(F.lit(1), F.size("w") - 1),
                                                lambda i: F.xxhash64(F.get("w", i - 1), F.get("w", i))))
    rows = rows.withColumn("all", F.reduce("pairs", F.lit(0).cast("long"), lambda a, x: a.bitwiseXOR(x)))
    cuts = F.transform(F.sequence(F.lit(1), F.size("words")), lambda i: F.col("all").bitwiseXOR(F.get("pairs", i - 1))
                       .bitwiseXOR(F.get("pairs", i)).bitwiseXOR(F.xxhash64(F.get("w", i - 1), F.get("w", i + 1))))
    return rows.select("place", F.posexplode(F.concat(F.array("all"), cuts)).alias("at", "key"))


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The lines to drop: ``_row`` and ``line`` (from 0) of ``docs``, which has ``_row``, ``doc_id`` and ``text``.

    A line goes if an earlier one (by document id, then row, then place) is the same, or apart by one word or
    up to one in WORDS_PER_CHANGE of the longer line.
    Lines compare by their words; lines without words never go.
    """
    lines = docs.select("_row", "doc_id", F.posexplode(_lines()).alias("line", "_text")).where(F.trim("_text") != "")
    lines = lines.select("_row", "doc_id", "line", _words(F.col("_text")))
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_row", "line")
    n = F.size("words")
    halves = [_part(m, F.lit(side), F.slice("words", start, m))
              for m in ((n / 2).cast("int"), ((n - 1) / 2).cast("int")) for side, start in (("first", F.lit(1)), ("last", n - m + 1))]
    # Some lines have two kinds of parts, as their partners may be shorter or longer.
    none = F.array().cast("array<bigint>")
    parts = F.concat(F.when(n <= SHORT, F.array(*halves)).otherwise(none),
                     F.when((n >= SHORT - 1) & (n < MARKED), _blocks(F.col("words"))).otherwise(none),
                     F.when(n >= MARKED - MARKED // WORDS_PER_CHANGE, _marks(F.col("words"))).otherwise(none))
    found = _stored(lines.select(
        "_row", "doc_id", "line", F.xxhash64("words").alias("h"), F.xxhash64(F.lit(1), "words").alias("g"),
        F.when(n >= min_words, parts).alias("parts")))
    first = _stored(found.groupBy("h", "g").agg(F.min(place).alias("first"), F.count("*").alias("n")))

    # Most parts belong to one line, or to copies of one.
    part = found.select("h", F.explode("parts").alias("part"))
    common = _stored(part.groupBy("part").agg(F.min("h").alias("a"), F.max("h").alias("b")).where("a < b").select("part"))
    shared = _stored(part.join(_sent(common), "part", "left_semi").distinct())
    able = _stored(shared.select("h").distinct())
    able = _stored(number_rows(first.join(_sent(able), "h", "left_semi").select("h", "g", "first.*"), ["last", "doc_id", "_row", "line"], "place"))
    at = able.groupBy("_row").agg(F.collect_list(F.struct("line", "place", "h")).alias("at"))
    at = F.broadcast(at) if able.count() <= BROADCAST_ROWS else at
    texts = docs.join(at, "_row").select(_lines().alias("lines"), "at").select("lines", F.inline("at"))
    texts = _stored(texts.select("place", "h", _words(F.get("lines", F.col("line")))).withColumn("n", n))

    short, long = texts.where(F.col("n") <= SHORT).select("place", "words"), texts.where(F.col("n") >= SHORT - 1)
    parts = _stored(shared.join(_sent(long.select("h", "place", "n")), "h").select("place", "n", F.col("part").alias("key")))
    # Lines that agree without the same word differ in that word only; a line that equals another without
    # one of its words lacks just that word. So the earliest of each group is one word from all the others.
    keyed = _stored(_cut_keys(short))
    least = keyed.groupBy("key", "at").agg(F.min("place").alias("other"), F.count("*").alias("n")).where("n > 1").drop("n")
    changed = keyed.join(least, ["key", "at"]).where("other < place").select("place", "other")
    whole = keyed.where("at = 0").select("key", F.col("place").alias("other"))
    longer = keyed.where("at > 0").join(whole, "key").select(F.greatest("place", "other").alias("place"), F.least("place", "other").alias("other"))
    pairs = changed.unionByName(longer).distinct()
    near = pairs.join(short, "place").join(short.select(F.col("place").alias("other"), F.col("words").alias("before")), "other") \
        .where(_one_word_apart(F.col("words"), F.col("before"))).select("place").distinct()
    near = near.unionByName(_near_earlier(long.select("place", "words"), parts)).distinct().join(able, "place").select("h", "g", F.lit(True).alias("near"))
    gone = _stored(first.join(_sent(_stored(near)), ["h", "g"], "left").where("near or n > 1").select("h", "g", "first", "near"))
    return found.join(_sent(gone), ["h", "g"]).where(F.col("near") | (place != F.col("first"))).select("_row", "line")


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped`` and the remaining ``text`` of every row.

    A null text stays null and an empty one empty. Lines keep their order and white space. Rows that repeat
    an id are documents of their own, unless the text is the same too: then both keep the same lines.
    """
    rows = docs.select(F.xxhash64(id_col, text_col).alias("_row"), F.col(id_col).alias("doc_id"),
                       F.col(text_col).alias("text"))
    gone = _stored(repeated_lines(rows, min_words).groupBy("_row").agg(F.collect_set("line").alias("_gone")))
    lines = F.split("text", "\n")
    kept = F.filter(F.transform(lines, lambda x, i: F.struct(x.alias("x"), i.alias("i"))),
                    lambda x: ~F.array_contains("_gone", x["i"]))
    return rows.join(gone, "_row", "left").select(
        "doc_id", F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
        F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone")).alias("n_dropped"),
        F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(F.transform(kept, lambda x: x["x"]), "\n"))
        .alias("text"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document or line has."""
    return drop_repeated_lines(load(spark, data_dir, "documents"))
