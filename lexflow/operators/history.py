"""What changed when: versions of each law, and new and updated rows per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbering import number_rows, number_within
from .upserts import no_change

VERSION_FIELDS = ["law_name_korean", "law_type_name", "ministry_name", "enforcement_date"]


def law_versions(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each law: its stored row, then each change that gave VERSION_FIELDS other values.

    A return to old values is a new version. A version lasts until the next one begins; one that began with the
    stored row has no ``valid_from``. Each state meets the one before it by its row number, so a law that changes
    very often is spread over tasks.
    """
    stored = current.select("law_id", F.struct(*VERSION_FIELDS).alias("v"), no_change().alias("ord"))
    changed = changes.select("law_id", F.struct(
        F.col("law_name").alias("law_name_korean"), F.col("law_type").alias("law_type_name"), "ministry_name",
        "enforcement_date").alias("v"), "ord")
    states = number_rows(stored.unionByName(changed), ["law_id", "ord"], "n")
    before = states.select("law_id", (F.col("n") + 1).alias("n"), F.col("v").alias("old"), F.lit(True).alias("follows"))
    begun = states.join(before, ["law_id", "n"], "left").filter(F.col("follows").isNull() | ~F.col("v").eqNullSafe(F.col("old")))
    versions = number_within(begun.select("law_id", "n", "v", F.col("ord.event_time").alias("valid_from")), ["law_id"], ["n"], "version")
    ends = versions.select("law_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"),
                           F.lit(False).alias("is_current"))
    return versions.join(ends, ["law_id", "version"], "left").select(
        "law_id", F.col("version").cast("int").alias("version"), "v.*", "valid_from", "valid_to",
        F.coalesce("is_current", F.lit(True)).alias("is_current"))


def rows_per_day(changes: DataFrame, key: list[str], stored: DataFrame, name: str) -> DataFrame:
    """``day``, ``new_{name}`` and ``updated_{name}`` from ``changes`` (``key`` and ``day``).

    A key counts once a day: as new on its first day unless ``stored`` has it, else as updated.
    """
    days = changes.groupBy(*key).agg(F.collect_set("day").alias("days"))
    known = stored.select(*key, F.lit(True).alias("known"))
    each = days.join(known, key, "left").select(F.explode("days").alias("day"), F.array_min("days").alias("first"), "known")
    new = F.col("known").isNull() & (F.col("day") == F.col("first"))
    return each.groupBy("day").agg(F.count_if(new).alias(f"new_{name}"), F.count_if(~new).alias(f"updated_{name}"))
