"""Pass on each event of the log once, as it arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import envelopes as env
from ..session import path_exists
from ..sources.event_log import stream_event_log


def emit_first_events(spark: SparkSession, log_folder: str, out_dir: str, file_pattern: str | None = None,
                      max_files_per_trigger: int | None = None) -> None:
    """Append the events that the available log brings for the first time to ``{out_dir}/events``, then stop.

    Of an event's valid records in a micro-batch the first is kept, unless an earlier micro-batch had one. The ids
    emitted so far are the state: each micro-batch writes its events to a folder of its own, anew if it has to be
    repeated, so that an id is emitted once however often the stream is stopped. With a log that arrives in the order
    of its records, the events are those of a batch deduplication.
    """
    stream = stream_event_log(spark, log_folder, file_pattern, max_files_per_trigger=max_files_per_trigger)

    def emit(batch: DataFrame, batch_id: int) -> None:
        first = env.first_per_event(batch)
        if path_exists(spark, f"{out_dir}/events"):
            emitted = first_events(spark, out_dir).where(F.col("batch_id") < batch_id)
            first = first.join(emitted.select("event_id"), "event_id", "left_anti")
        first.write.mode("overwrite").parquet(f"{out_dir}/events/batch_id={batch_id}")

    env.decode_envelopes(stream).writeStream.foreachBatch(emit).option("checkpointLocation", f"{out_dir}/_checkpoint") \
        .trigger(availableNow=True).start().awaitTermination()


def first_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every event emitted so far, with the micro-batch that brought it."""
    return spark.read.parquet(f"{out_dir}/events")
