"""Row numbers over shuffles of many partitions, where sampled range bounds and merged partitions matter."""

import pytest
from pyspark.sql import functions as F

from lexflow.functions.numbering import number_rows, number_within, total_before


@pytest.fixture
def many_partitions(spark):
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes")}
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    yield spark
    for k, v in old.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("n", [0, 1, 300_000, 3_000_000])
def test_numbers_are_exactly_one_to_n(many_partitions, n):
    rows = many_partitions.range(n).select(F.xxhash64("id").alias("k"), F.repeat(F.lit("wide "), 8).alias("text"))
    out = number_rows(rows, ["k"], "i").agg(F.count("*"), F.countDistinct("i"), F.min("i"), F.max("i")).first()
    assert tuple(out) == ((n, n, 1, n) if n else (0, 0, None, None))


def test_numbers_follow_the_order_within_groups(many_partitions):
    rows = many_partitions.range(300_000).select(F.when(F.col("id") % 3 > 0, F.col("id") % 1000).alias("g"),
                                                 F.xxhash64("id").alias("k"))
    out = number_within(rows, ["g"], ["k"], "i")
    bad = out.groupBy("g").agg(F.count("*").alias("n"), F.countDistinct("i").alias("d"), F.max("i").alias("m"))
    assert out.count() == 300_000 and bad.where("n != d or n != m").count() == 0


def test_total_before_adds_up_per_group(many_partitions):
    rows = many_partitions.range(100_000).select(F.when(F.col("id") % 3 > 0, F.lit("hot")).alias("g"), "id",
                                                 (F.col("id") % 7).alias("v"))
    out = total_before(rows, "g", ["id"], "v", "t").orderBy("id").collect()
    sums = {}
    for r in out:
        assert r["t"] == sums.get(r["g"], 0)
        sums[r["g"]] = r["t"] + r["v"]
    assert len(out) == 100_000
