"""The event log as a table of Kafka-shaped records.

The log has Kafka's columns (topic, partition, offset, timestamp, key, value).
It is read from Parquet, or from a Kafka topic set when a connector is on the
classpath, as a batch or as a stream; it is written partitioned by topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import EVENT_LOG

LOG_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def read_event_log(spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """The log as a batch DataFrame. For ``fmt='kafka'`` pass the connector options
    (``kafka.bootstrap.servers``, ``subscribe``, ``startingOffsets='earliest'``)."""
    if fmt == "kafka":
        return spark.read.format("kafka").options(**(options or {})).load().select(*LOG_COLUMNS)
    return spark.read.schema(EVENT_LOG).format(fmt).options(**(options or {})).load(path)


def table_stream_location(spark: SparkSession, data_dir: str, name: str = "event_log") -> tuple[str, str | None]:
    """(folder, file pattern) to stream the table ``{data_dir}/{name}.parquet``, which may be one
    Parquet file or a folder of part files (checked on the cluster's file system)."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return path, None
    return data_dir.rstrip("/"), f"{name}.parquet"


def stream_event_log(spark: SparkSession, folder: str, file_pattern: str | None = None, fmt: str = "parquet",
                     max_files_per_trigger: int | None = None, options: dict | None = None) -> DataFrame:
    """The log as a stream from a folder of files (or Kafka), with a declared schema."""
    if fmt == "kafka":
        return spark.readStream.format("kafka").options(**(options or {})).load().select(*LOG_COLUMNS)
    r = spark.readStream.schema(EVENT_LOG).format(fmt).options(**(options or {}))
    if file_pattern:
        r = r.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.load(folder)


def write_event_log(records: DataFrame, path: str, mode: str = "append") -> None:
    """Write records (topic, partition, offset, timestamp, key, value) partitioned by topic.

    ``key`` and ``value`` may be given as text; they are stored as UTF-8 bytes.
    """
    out = records.select(
        "topic", "partition", "offset", "timestamp",
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    out.write.mode(mode).partitionBy("topic").parquet(path)


def read_written_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a log written by ``write_event_log`` (topic comes back from the folder names)."""
    return spark.read.schema(EVENT_LOG).parquet(path).select(*LOG_COLUMNS)
