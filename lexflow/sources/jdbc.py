"""Copying the law tables between relational databases over JDBC.

Reads are split into ``num_partitions`` ranges of a numeric column so that
executors read in parallel; writes use batched inserts. The driver for the URL
must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LAW_TABLES = ["law_list", "law_content", "law_articles"]


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
               column: str | None = None, lower: int | None = None, upper: int | None = None,
               num_partitions: int = 8) -> DataFrame:
    props = dict(properties or {})
    if column is not None:
        return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                               numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def copy_tables(spark: SparkSession, source_url: str, target_url: str, tables: list[str] = LAW_TABLES,
                properties: dict | None = None, batch_size: int = 1000) -> dict[str, int]:
    """Replace each table in the target with the source's rows; returns rows copied per table."""
    copied = {}
    for t in tables:
        df = read_table(spark, source_url, t, properties)
        (df.write.mode("overwrite").option("batchsize", batch_size).option("truncate", "true")
         .jdbc(target_url, t, properties=dict(properties or {})))
        copied[t] = spark.read.jdbc(target_url, t, properties=dict(properties or {})).count()
    return copied
