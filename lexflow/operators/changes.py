"""Change rows for the law tables, taken from routed events.

Each change carries an ``ord`` struct (event_time, partition, offset, pos) that
defines change order; upserts pick the last (or first) change with
``max_by``/``min_by`` on it, so columns always come from one event and a null
in the latest event overwrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_law_date
from ..functions.numbering import number_rows, number_within
from .envelopes import blank, with_payload


def _order(pos=None):
    return F.struct(F.col("event_time").alias("event_time"), F.col("partition").alias("partition"),
                    F.col("offset").alias("offset"),
                    (F.lit(0) if pos is None else pos).alias("pos"))


def _with_law_id(routed: DataFrame, route: str) -> DataFrame:
    return with_payload(routed.filter(F.col("route") == route)).filter(~blank(F.col("p.law_id")))


def law_changes(routed: DataFrame) -> DataFrame:
    """Law events as changes to the law list: one row per event with a law id."""
    return _with_law_id(routed, "law").select(
        F.col("p.law_id").alias("law_id"),
        F.col("p.law_name").alias("law_name"),
        parse_law_date(F.col("p.enforcement_date")).alias("enforcement_date"),
        parse_law_date(F.col("p.promulgation_date")).alias("promulgation_date"),
        F.col("p.law_type").alias("law_type"),
        F.col("p.ministry_name").alias("ministry_name"),
        _order().alias("ord"),
    )


def content_changes(routed: DataFrame) -> DataFrame:
    """Content events as changes to the content table (article, paragraph and item are null)."""
    return _with_law_id(routed, "content").select(
        F.col("p.law_id").alias("law_id"),
        F.lit(None).cast("string").alias("article_no"),
        F.lit(None).cast("string").alias("paragraph_no"),
        F.lit(None).cast("string").alias("item_no"),
        F.col("p.law_name").alias("law_name_korean"),
        F.col("p.content").alias("article_content"),
        parse_law_date(F.col("p.enforcement_date")).alias("enforcement_date"),
        parse_law_date(F.col("p.promulgation_date")).alias("promulgation_date"),
        _order().alias("ord"),
    )


def _decimal_text(c):
    """A number as decimal text (``21`` for ``21`` or ``21.0``); other text unchanged."""
    as_long = c.try_cast("decimal(38,0)")
    whole = as_long.isNotNull() & (c.try_cast("double") == as_long.try_cast("double"))
    return F.when(whole, as_long.cast("string")).otherwise(c)


def article_changes(routed: DataFrame) -> DataFrame:
    """Each article element of an article event as a change; absent fields become ''."""
    ev = _with_law_id(routed, "article")
    return (ev.select("event_time", "partition", "offset", F.col("p.law_id").alias("law_key"),
                      F.posexplode("p.articles").alias("pos", "a"))
            .select(
                "law_key",
                F.coalesce(_decimal_text(F.col("a.article_no")), F.lit("")).alias("article_no"),
                F.lit(None).cast("string").alias("paragraph_no"),
                F.lit(None).cast("string").alias("item_no"),
                F.lit(None).cast("string").alias("subitem_no"),
                F.col("a.law_id").alias("law_id"),
                F.coalesce(F.col("a.article_title"), F.lit("")).alias("article_title"),
                F.coalesce(F.col("a.article_content"), F.lit("")).alias("article_content"),
                _order(F.col("pos")).alias("ord"),
            ))


def article_amendments(changes: DataFrame) -> DataFrame:
    """Article changes that give an article another title or text than it had just before, with both wordings.

    Each change meets the one before it by its row number, so an article that changes very often is spread over tasks.
    """
    article = ["law_key", "article_no"]
    rows = number_rows(changes.select(*article, "article_title", "article_content", "ord"), [*article, "ord"], "n")
    before = rows.select(*article, (F.col("n") + 1).alias("n"), F.col("article_title").alias("old_title"),
                         F.col("article_content").alias("old_content"))
    amended = rows.join(before, [*article, "n"]) \
        .where((F.col("article_title") != F.col("old_title")) | (F.col("article_content") != F.col("old_content")))
    return number_within(amended, article, ["n"], "amendment").select(
        *article, F.col("amendment").cast("int").alias("amendment"), "old_title", F.col("article_title").alias("new_title"),
        "old_content", F.col("article_content").alias("new_content"), F.col("ord.event_time").alias("changed_at"))
