"""Checks between tables: the law tables against each other, and the stored laws against the API's listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPARED_FIELDS = ["enforcement_date", "law_name_korean", "law_type_name", "ministry_name", "promulgation_date"]


def table_issues(laws: DataFrame, content: DataFrame, articles: DataFrame) -> DataFrame:
    """One row per law id and issue, with the rows it concerns; none if the tables fit together.

    Ids and texts compare exactly; null equals null only.
    """
    law = laws.select("law_id", F.struct("law_name_korean", "enforcement_date").alias("l"))
    text = content.select("law_id", F.struct("law_name_korean", "enforcement_date").alias("c")).join(law, "law_id", "left")

    def differs(field: str):
        return F.col("l").isNotNull() & ~F.col(f"c.{field}").eqNullSafe(F.col(f"l.{field}"))

    found = F.array_compact(F.array(
        F.when(F.col("l").isNull(), "content_without_law"), F.when(differs("law_name_korean"), "name_differs"),
        F.when(differs("enforcement_date"), "enforcement_date_differs")))
    of_content = text.select("law_id", F.explode(found).alias("issue")).groupBy("law_id", "issue").agg(F.count("*").alias("affected_rows"))
    counts = articles.groupBy(F.col("law_key").alias("law_id")).agg(F.count("*").alias("affected_rows"))
    orphans = counts.join(laws, "law_id", "left_anti").select("law_id", F.lit("articles_without_law").alias("issue"), "affected_rows")
    bare = laws.select("law_id").join(content, "law_id", "left_anti").join(counts, "law_id", "left_anti")
    return of_content.unionByName(orphans).unionByName(
        bare.select("law_id", F.lit("law_without_text").alias("issue"), F.lit(1).cast("long").alias("affected_rows")))


def latest_listing(items: DataFrame) -> DataFrame:
    """Of each listed law the item fetched last; items without a law id are left out."""
    rest = [c for c in items.columns if c != "law_id"]
    return (items.filter(F.coalesce("law_id", F.lit("")) != "").groupBy("law_id")
            .agg(F.max_by(F.struct(*rest), F.struct("fetched_at", "fetch_id", "position")).alias("i")).select("law_id", "i.*"))


def listing_differences(laws: DataFrame, listing: DataFrame) -> DataFrame:
    """Every law that is stored or listed: whether it is missing, unlisted, the same or which fields differ."""
    stored = laws.select("law_id", F.struct(*COMPARED_FIELDS).alias("s"))
    listed = listing.select("law_id", F.struct(*COMPARED_FIELDS).alias("i"), "law_state")
    both = F.col("s").isNotNull() & F.col("i").isNotNull()
    differing = F.array_compact(F.array(*[F.when(both & ~F.col(f"s.{c}").eqNullSafe(F.col(f"i.{c}")), c) for c in COMPARED_FIELDS]))
    status = (F.when(F.col("s").isNull(), "missing").when(F.col("i").isNull(), "unlisted")
              .when(F.size("differing") > 0, "differs").otherwise("same"))
    return (stored.join(listed, "law_id", "full").withColumn("differing", differing)
            .select("law_id", status.alias("status"), "differing", F.col("law_state").alias("listed_state")))
