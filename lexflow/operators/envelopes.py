"""Event envelopes: decode, encode, deduplicate, route and dead-letter.

A log record's value is a JSON envelope with a free-form ``data`` object. The
envelope is parsed once into a ``map<string,string>`` so that an absent key
(which takes its default) can be told apart from a key present with null
(which is an error). Decoding is narrow; deduplication by event id is the one
shuffle, an aggregate that keeps the first record per id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import parse_iso_timestamp
from ..schemas import EVENT_TYPES, MESSAGE_STATUSES, PAYLOAD, TOPIC_ROUTES

_ENVELOPE = T.MapType(T.StringType(), T.StringType())
RECORD_ID = ["topic", "partition", "offset"]
RECORD_ORDER = ["record_ts", "topic", "partition", "offset"]

# Envelope fields and their defaults when the key is absent.
DEFAULT_EVENT_TYPE = "LAW_UPDATED"
DEFAULT_STATUS = "PENDING"
DEFAULT_RETRY_COUNT = 0
DEFAULT_MAX_RETRIES = 3


def derived_event_id(topic: Column, partition: Column, offset: Column) -> Column:
    """Event id of an envelope without one: stable for a record's position in the log."""
    return F.concat_ws(":", F.lit("rec"), topic, partition.cast("string"), offset.cast("string"))


def parsed_once(df: DataFrame, parse: Column, name: str) -> DataFrame:
    """Add ``name`` = ``parse`` so that it is evaluated once per row.

    The value comes out of a one-row generator; filters on columns derived from
    it are then not pushed beneath the parse, which would inline the JSON parse
    into every reference.
    """
    return df.select("*", F.inline(F.array(F.struct(parse.alias(name)))))


def decode_envelopes(log: DataFrame) -> DataFrame:
    """One row per input record with its envelope decoded and an ``error`` code.

    Output columns: topic, partition, offset, record_ts, key, value_text,
    event_id, event_type, event_time, message_status, retry_count, max_retries,
    source, version, correlation_id, causation_id, data (JSON text), error.
    ``error`` is the first of null_value, bad_json, unknown_event_type,
    unknown_status, bad_timestamp that applies; rows with an error keep only
    their position, key and raw value.
    """
    value_text = F.col("value").cast("string")
    df = parsed_once(log.select(
        "topic", "partition", "offset", F.col("timestamp").alias("record_ts"),
        F.col("key").cast("string").alias("key"), value_text.alias("value_text"),
    ), F.from_json("value_text", _ENVELOPE), "env")

    def has(k: str) -> Column:
        return F.map_contains_key("env", k)

    def field(k: str) -> Column:
        return F.col("env")[k]

    # The parsed time and the error code are computed once, in their own projections,
    # and referenced by name below, which keeps the generated code small.
    df = df.withColumn("_ts", parse_iso_timestamp(field("timestamp")))
    error = (
        F.when(F.col("value_text").isNull(), "null_value")
        .when(F.col("env").isNull(), "bad_json")
        .when(has("event_type") & (field("event_type").isNull() | ~field("event_type").isin(EVENT_TYPES)),
              "unknown_event_type")
        .when(has("message_status")
              & (field("message_status").isNull() | ~field("message_status").isin(MESSAGE_STATUSES)),
              "unknown_status")
        .when(has("timestamp") & F.col("_ts").isNull(), "bad_timestamp")
    )
    df = df.withColumn("error", error)
    ok = F.col("error").isNull()

    def decoded(c: Column) -> Column:
        return F.when(ok, c)

    def with_default(k: str, default, cast: str | None = None) -> Column:
        v = field(k) if cast is None else field(k).try_cast(cast)
        return F.when(has(k), v).otherwise(F.lit(default))

    event_id = F.when(field("event_id").isNotNull(), field("event_id")).otherwise(
        derived_event_id(F.col("topic"), F.col("partition"), F.col("offset")))
    return df.select(
        "topic", "partition", "offset", "record_ts", "key", "value_text",
        decoded(event_id).alias("event_id"),
        decoded(with_default("event_type", DEFAULT_EVENT_TYPE)).alias("event_type"),
        decoded(F.when(has("timestamp"), F.col("_ts")).otherwise(F.col("record_ts"))).alias("event_time"),
        decoded(with_default("message_status", DEFAULT_STATUS)).alias("message_status"),
        decoded(with_default("retry_count", DEFAULT_RETRY_COUNT, "int")).alias("retry_count"),
        decoded(with_default("max_retries", DEFAULT_MAX_RETRIES, "int")).alias("max_retries"),
        decoded(field("source")).alias("source"),
        decoded(field("version")).alias("version"),
        decoded(field("correlation_id")).alias("correlation_id"),
        decoded(field("causation_id")).alias("causation_id"),
        decoded(field("data")).alias("data"),
        "error",
    )


def distinct_records(df: DataFrame) -> DataFrame:
    """Drop repeated copies of a log record (same topic, partition and offset).

    Records at one log position are exact copies and every other column derives from
    the record, so whole-row ``distinct`` is the same result; it groups with a hash
    aggregate instead of sorting to keep the first copy.
    """
    if not set(RECORD_ID) <= set(df.columns):
        raise ValueError("distinct_records needs topic, partition and offset")
    return df.distinct()


def first_per_event(decoded: DataFrame, valid: Column | None = None,
                    payload_topics: list[str] | None = None) -> DataFrame:
    """The first record of each event id by (record time, topic, partition, offset).

    Only rows where ``valid`` holds (default: no decode error) take part. The
    plan is one aggregate on ``event_id`` with map-side partial aggregation, so
    repeated copies collapse before the shuffle. The raw value text is not
    carried, and with ``payload_topics`` only those topics keep their payload,
    so the shuffle moves only what later steps read; every topic still takes
    part in the ordering, so an id's first record is the same either way.
    """
    cond = F.col("error").isNull() if valid is None else valid
    df = decoded.drop("value_text")
    if payload_topics is not None:
        df = df.withColumn("data", F.when(F.col("topic").isin(payload_topics), F.col("data")))
    rest = [c for c in df.columns if c != "event_id"]
    order = F.struct(*RECORD_ORDER)
    return (df.filter(cond)
            .groupBy("event_id")
            .agg(F.min_by(F.struct(*rest), order).alias("r"))
            .select("event_id", "r.*"))


def route_column(topic: Column, event_type: Column) -> Column:
    """The branch of an event: by topic, with deletes sent to the dead-letter branch."""
    by_topic = F.lit("skipped")
    for t, r in reversed(list(TOPIC_ROUTES.items())):
        by_topic = F.when(topic == t, r).otherwise(by_topic)
    return F.when(event_type.endswith("_DELETED"), "dead_letter").otherwise(by_topic)


def route_events(events: DataFrame) -> DataFrame:
    """Add ``route`` to deduplicated events."""
    return events.withColumn("route", route_column(F.col("topic"), F.col("event_type")))


def with_payload(events: DataFrame) -> DataFrame:
    """Parse ``data`` into the declared payload struct ``p``."""
    return parsed_once(events, F.from_json("data", PAYLOAD), "p")


def blank(c: Column) -> Column:
    """Null or the empty string."""
    return c.isNull() | (c == "")


def payload_law_id(data: Column) -> Column:
    return F.get_json_object(data, "$.law_id")


def dead_letter_reason(topic: Column, error: Column, event_type: Column, data: Column) -> Column:
    """Why a record cannot be applied; null when it can."""
    law_topics = [t for t, r in TOPIC_ROUTES.items() if r in ("law", "content", "article")]
    return (F.when(error.isNotNull(), error)
            .when(event_type.endswith("_DELETED"), "unsupported_delete")
            .when(topic.isin(law_topics) & blank(payload_law_id(data)), "missing_law_id"))


_MESSAGES = {
    "null_value": "record has no value",
    "bad_json": "value is not a JSON object",
    "unknown_event_type": "event_type is null or not a declared type",
    "unknown_status": "message_status is null or not a declared status",
    "bad_timestamp": "timestamp is null or does not parse",
    "unsupported_delete": "delete events are not applied",
    "missing_law_id": "payload has no law_id",
}


def dead_letters(decoded: DataFrame, consumer_group: str = "legal-ingest") -> DataFrame:
    """Records of the consumed topics that cannot be applied, once per log position.

    Filtering runs before deduplication so that only the (small) failing subset
    is shuffled.
    """
    reason = dead_letter_reason(F.col("topic"), F.col("error"), F.col("event_type"), F.col("data"))
    msg = F.lit(None).cast("string")
    for code, text in _MESSAGES.items():
        msg = F.when(F.col("error_code") == code, text).otherwise(msg)
    return (decoded.filter(F.col("topic").isin(list(TOPIC_ROUTES)))
            .withColumn("error_code", reason)
            .filter(F.col("error_code").isNotNull())
            .select(F.col("topic").alias("original_topic"), F.col("partition").alias("original_partition"),
                    F.col("offset").alias("original_offset"), F.col("key").alias("original_key"),
                    F.col("value_text").alias("original_value"), "error_code")
            .dropDuplicates(["original_topic", "original_partition", "original_offset"])
            .withColumn("error_message", msg)
            .withColumn("consumer_group", F.lit(consumer_group)))


def encode_envelopes(events: DataFrame) -> DataFrame:
    """Envelope JSON text (``value_text``) for decoded events.

    Header fields are written by ``to_json`` with nulls kept and non-ASCII text
    as is; the payload is spliced in as the JSON object it was decoded from.
    """
    header = F.to_json(F.struct(
        "event_id", "event_type",
        F.date_format("event_time", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp"),
        "source", "version", "correlation_id", "causation_id", "message_status",
        "retry_count", "max_retries"), {"ignoreNullFields": "false"})
    body = F.concat(F.expr("substring(h, 1, length(h) - 1)"), F.lit(',"data":'),
                    F.coalesce(F.col("data"), F.lit("null")), F.lit("}"))
    return events.withColumn("h", header).withColumn("value_text", body).drop("h")


def envelope_value(event_type: Column, event_id: Column, event_time: Column, source: Column,
                   correlation_id: Column, data: Column, version: str = "1.0") -> Column:
    """A new envelope's JSON: PENDING, no retries yet, nulls kept, payload struct as an object."""
    header = F.to_json(F.struct(
        event_id.alias("event_id"), event_type.alias("event_type"),
        F.date_format(event_time, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp"),
        source.alias("source"), F.lit(version).alias("version"), correlation_id.alias("correlation_id"),
        F.lit(None).cast("string").alias("causation_id"), F.lit(DEFAULT_STATUS).alias("message_status"),
        F.lit(DEFAULT_RETRY_COUNT).alias("retry_count"), F.lit(DEFAULT_MAX_RETRIES).alias("max_retries")),
        {"ignoreNullFields": "false"})
    return F.concat(F.regexp_replace(header, r"\}$", ""), F.lit(',"data":'),
                    F.to_json(data, {"ignoreNullFields": "false"}), F.lit("}"))


def advance_retries(decoded: DataFrame) -> DataFrame:
    """For failed events: whether a retry is allowed, and the next count and status."""
    failed = first_per_event(decoded, F.col("error").isNull() & (F.col("message_status") == "FAILED"))
    retryable = F.col("retry_count") < F.col("max_retries")
    nxt = F.col("retry_count") + 1
    return failed.select(
        "event_id", "retry_count", "max_retries", retryable.alias("retryable"),
        F.when(retryable, nxt).alias("next_retry_count"),
        F.when(retryable, F.when(nxt >= F.col("max_retries"), "FAILED").otherwise("RETRY")).alias("next_status"),
    )
