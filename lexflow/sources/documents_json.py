"""Document collections as UTF-8 JSON lines with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import SOURCE_DOCUMENT

# Microsecond timestamps survive the round trip.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_documents_json(docs: DataFrame, path: str) -> None:
    """Write documents as JSON lines (one object per line; nulls kept; non-ASCII as is)."""
    (docs.write.mode("overwrite").option("ignoreNullFields", "false")
     .option("timestampFormat", TIMESTAMP_FORMAT).option("encoding", "UTF-8").json(path))


def read_documents_json(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON lines written by ``write_documents_json`` with the document schema."""
    return (spark.read.schema(SOURCE_DOCUMENT).option("timestampFormat", TIMESTAMP_FORMAT)
            .option("encoding", "UTF-8").option("mode", "PERMISSIVE").json(path))
