"""Set-based upserts: the next table state from the current one and a batch of changes.

Each upsert is a single ``unionByName`` of stored rows and change rows followed
by one ``groupBy`` on the table key, so the plan has one shuffle and partial
aggregation collapses a hot key's changes on the map side. Applying the
changes one by one in change order gives the same table, and so does any
in-order split of them into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import LAW_ARTICLES, LAW_CONTENT, LAW_LIST_COLUMNS


def no_change():
    """The change-order struct of a stored row (no change)."""
    return F.struct(F.lit(None).cast("timestamp").alias("event_time"), F.lit(None).cast("int").alias("partition"),
                    F.lit(None).cast("long").alias("offset"), F.lit(None).cast("int").alias("pos"))


def upsert_laws(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply law changes to the law list.

    A law with changes takes name, enforcement date, ministry and type from its
    last change (even when null) and loses its abbreviation; its promulgation
    date stays as stored for a known law (even null) and comes from the first
    change for a new one. Other columns keep their stored values. ``created_at``
    is kept and ``updated_at`` advances to the last change's event time.
    """
    cols = [c for c in LAW_LIST_COLUMNS if c in current.columns]
    stored = current.select(
        "law_id", F.struct(*cols).alias("stored"),
        F.lit(None).cast(changes.select(F.struct("law_name", "enforcement_date", "law_type", "ministry_name")
                                        .alias("c")).schema["c"].dataType).alias("chg"),
        F.lit(None).cast("date").alias("prom"), no_change().alias("ord"))
    chg = changes.select(
        "law_id", F.lit(None).cast(stored.schema["stored"].dataType).alias("stored"),
        F.struct("law_name", "enforcement_date", "law_type", "ministry_name").alias("chg"),
        F.col("promulgation_date").alias("prom"), "ord")
    is_change = F.col("ord.event_time").isNotNull() | F.col("ord.offset").isNotNull()
    agg = (stored.unionByName(chg).groupBy("law_id").agg(
        F.first("stored", ignorenulls=True).alias("s"),
        F.max_by("chg", F.when(is_change, F.col("ord"))).alias("last"),
        F.min_by("prom", F.when(is_change, F.col("ord"))).alias("first_prom"),
        F.min(F.when(is_change, F.col("ord.event_time"))).alias("first_time"),
        F.max(F.when(is_change, F.col("ord.event_time"))).alias("last_time"),
        F.max(is_change.cast("int")).alias("changed"),
    ))
    changed = F.col("changed") == 1
    known = F.col("s").isNotNull()

    def keep(c: str):
        return F.col(f"s.{c}")

    def from_change(c: str, v):
        return F.when(changed, v).otherwise(keep(c))

    out = []
    for c in cols:
        if c == "law_id":
            e = F.col("law_id")
        elif c == "law_name_korean":
            e = from_change(c, F.col("last.law_name"))
        elif c == "law_abbr_name":
            e = from_change(c, F.lit(None).cast("string"))
        elif c == "enforcement_date":
            e = from_change(c, F.col("last.enforcement_date"))
        elif c == "ministry_name":
            e = from_change(c, F.col("last.ministry_name"))
        elif c == "law_type_name":
            e = from_change(c, F.col("last.law_type"))
        elif c == "promulgation_date":
            e = F.when(known, keep(c)).otherwise(F.col("first_prom"))
        elif c == "created_at":
            e = F.when(known, keep(c)).otherwise(F.col("first_time"))
        elif c == "updated_at":
            e = F.when(changed, F.greatest(keep(c), F.col("last_time"))).otherwise(keep(c))
        else:
            e = keep(c)
        out.append(e.alias(c))
    return agg.select(*out)


#: Columns that rows of the content and article tables need, besides the table's own, to be updated again in any order:
#: the order of the change they come from, and whether ``created_at`` is that of a stored row.
VERSION_COLUMNS = ["ord", "dated"]
CONTENT_KEYS = ["law_id", "article_no", "paragraph_no", "item_no"]
ARTICLE_KEYS = ["law_key", "article_no", "paragraph_no", "item_no", "subitem_no"]


def stored_versions(current: DataFrame) -> DataFrame:
    """Stored rows of a content or article table with their VERSION_COLUMNS."""
    return current.select("*", no_change().alias("ord"), F.col("created_at").isNotNull().alias("dated"))


def change_versions(changes: DataFrame) -> DataFrame:
    """Content or article changes as the rows that each would make of its own, with VERSION_COLUMNS."""
    return changes.select(*(c for c in changes.columns if c != "ord"), F.col("ord.event_time").alias("created_at"),
                          F.col("ord.event_time").alias("updated_at"), "ord", F.lit(False).alias("dated"))


def latest_versions(versions: DataFrame, keys: list[str]) -> DataFrame:
    """One version per null-safe key: the last change's values (even null), else the stored row's.

    ``groupBy`` treats null key parts as equal, which makes the key null-safe. The result may meet further versions.
    """
    values = [c for c in versions.columns if c not in (*keys, "created_at", "updated_at", *VERSION_COLUMNS)]
    found = versions.groupBy(*keys).agg(
        F.max(F.struct("ord", *values)).alias("v"),
        F.coalesce(F.max(F.when(F.col("dated"), F.col("created_at"))),
                   F.min(F.when(~F.col("dated"), F.col("created_at")))).alias("created_at"),
        F.max("updated_at").alias("updated_at"), F.max("dated").alias("dated"))
    return found.select(*keys, "v.*", "created_at", "updated_at", "dated").select(versions.columns)


def _last_write_wins(current: DataFrame, changes: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    columns = [*keys, *values, "created_at", "updated_at"]
    versions = stored_versions(current.select(columns)).unionByName(change_versions(changes.select(*keys, *values, "ord")))
    return latest_versions(versions, keys).select(columns)


def empty_content(spark) -> DataFrame:
    return spark.createDataFrame([], LAW_CONTENT)


def empty_articles(spark) -> DataFrame:
    return spark.createDataFrame([], LAW_ARTICLES)


def upsert_contents(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Last write wins per (law_id, article_no, paragraph_no, item_no), null-safe."""
    return _last_write_wins(current, changes, CONTENT_KEYS,
                            ["law_name_korean", "article_content", "enforcement_date", "promulgation_date"])


def upsert_articles(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Last write wins per (law_key, article_no, paragraph_no, item_no, subitem_no), null-safe.

    Articles absent from a later event stay, since only keys that change are touched.
    """
    return _last_write_wins(current, changes, ARTICLE_KEYS, ["law_id", "article_title", "article_content"])


def upsert_sync_status(updates: DataFrame) -> DataFrame:
    """Latest high-water mark, totals and status per sync type.

    The last update by (updated_at, update_id) wins, even when its mark is
    earlier than a previous one. FULL and INCREMENTAL updates without a
    ``last_sync_date`` are rejected.
    """
    ok = ~(F.col("sync_type").isin("FULL", "INCREMENTAL") & F.col("last_sync_date").isNull())
    vals = F.struct("last_sync_date", "last_enforcement_date", "total_laws_count", "total_articles_count",
                    "status", "details", "updated_at", "update_id")
    return (updates.filter(ok).groupBy("sync_type")
            .agg(F.max_by(vals, F.struct("updated_at", "update_id")).alias("v"))
            .select("sync_type", "v.last_sync_date", "v.last_enforcement_date",
                    F.coalesce("v.total_laws_count", F.lit(0)).alias("total_laws_count"),
                    F.coalesce("v.total_articles_count", F.lit(0)).alias("total_articles_count"),
                    "v.status", "v.updated_at", "v.details", "v.update_id"))
