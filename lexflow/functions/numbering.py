"""Row numbers and running totals without a single-task window.

The rows are range-partitioned on the order and sorted inside each partition. That layout is
computed once, into the checkpoint folder, with each row's partition and place stored as columns:
range bounds are sampled and partitions merge at run time, so a second computation could split the
rows differently. The partition sizes (one small row per partition) then give each partition's start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def _lay_out(df: DataFrame, order: list[Column | str]) -> DataFrame:
    """The rows in ``order``, stored with their partition ``_pid`` and 0-based place in it ``_local``."""
    return materialize(df.repartitionByRange(*order).sortWithinPartitions(*order)
                       .withColumn("_pid", F.spark_partition_id())
                       .withColumn("_local", F.monotonically_increasing_id()
                                   - F.shiftleft(F.col("_pid").cast("long"), 33)))


def number_rows(df: DataFrame, order: list[Column | str], name: str) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` (which should be unique)."""
    s = _lay_out(df, order)
    sizes = s.groupBy("_pid").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    return (s.join(F.broadcast(starts), "_pid")
            .withColumn(name, F.col("_base") + F.col("_local") + 1)
            .drop("_pid", "_local", "_base"))


def number_within(df: DataFrame, group: list[str], order: list[Column | str], name: str) -> DataFrame:
    """Add ``name``: the 1-based position of each row inside its ``group`` by ``order``.

    The global row number minus the group's first row number, so a group with a
    large share of the rows is still numbered by many tasks (no per-group window).
    """
    numbered = number_rows(df, [*group, *order], "_g")
    first = numbered.groupBy(*group).agg(F.min("_g").alias("_g0"))
    return (numbered.join(first, [numbered[g].eqNullSafe(first[g]) for g in group])
            .select(numbered["*"], (F.col("_g") - F.col("_g0") + 1).alias(name)).drop("_g"))


def total_before(df: DataFrame, group: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows that come before a row in its ``group``.

    A group with a large share of the rows lies in many partitions; each adds up its own part.
    """
    s = _lay_out(df.withColumn("_value", F.col(value).cast("long")), [group, *order])
    parts = s.groupBy("_pid", group).agg(F.sum("_value").alias("_part"))
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("_pid").alias("_p"), F.col(group).alias("_group"),
                         F.coalesce(F.sum("_part").over(earlier), F.lit(0)).alias("_base"))
    here = Window.partitionBy("_pid", group).orderBy("_local").rowsBetween(Window.unboundedPreceding, -1)
    inside = s.withColumn("_inside", F.coalesce(F.sum("_value").over(here), F.lit(0)))
    return (inside.join(parts, (F.col("_pid") == F.col("_p")) & F.col(group).eqNullSafe(F.col("_group")))
            .withColumn(name, F.col("_base") + F.col("_inside"))
            .drop("_pid", "_local", "_value", "_p", "_group", "_base", "_inside"))
