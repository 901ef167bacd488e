"""Event message decoding and encoding, and topic health checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtally.functions import protobuf
from watchtally.functions.arithmetic import floor_div, null_to_zero
from watchtally.functions.events import encode_enum, with_event_day
from watchtally.functions.identifiers import Partitioner
from watchtally.functions.json_fields import (
    prevent_filter_pushdown,
    get_json_types,
    with_json_fields,
)
from watchtally.functions.times import (
    MIN_EPOCH_MS,
    MAX_EPOCH_MS,
    to_epoch_us,
    utc_second,
)
from watchtally.operators.ordered import with_row_number, with_preceding_max
from watchtally.operators.skew import join_lookup
from watchtally.schemas import DEVICE_TYPES, EVENT, EVENT_FIELDS, EVENT_TYPES, STRING

# Offsets are unique within a partition, so this caps the number of messages sorted per bucket.
OFFSETS_PER_BUCKET = 1 << 16

# (pattern, replacement) pairs that fix known client errors in numeric fields: quoted integers,
# timestamps in microseconds, and fractional progress seconds.
NUMBER_REPAIRS = (
    (r'("(?:timestamp_ms|progress_seconds)"\s*:\s*)"(-?[0-9]+)"', "$1$2"),
    (r'("timestamp_ms"\s*:\s*[0-9]{13})[0-9]{3}(\s*[,}])', "$1$2"),
    (r'("progress_seconds"\s*:\s*[0-9]+)\.[0-9]+(\s*[,}])', "$1$2"),
)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse each message into event fields, setting ``cause`` if it is malformed.

    Missing and null fields default to '' or 0. Nothing else is validated: other clients also write
    to the topic, and the store accepts any value that fits its column types. The raw payload is
    retained only for malformed messages.
    """
    parsed = with_json_fields(
        messages,
        "message_value",
        EVENT,
        limits={"timestamp_ms": (MIN_EPOCH_MS, MAX_EPOCH_MS)},
    )
    payload = F.col("message_value")
    cause = (
        F.when(payload.isNull() | (payload == ""), "empty")
        .when(~F.col("is_object"), "not_object")
        .when(F.col("bad_field").isNotNull(), "bad_field")
    )
    defaults = {field.name: "" if field.dataType == STRING else 0 for field in EVENT}
    decoded = parsed.withColumn("cause", cause).fillna(defaults).drop("is_object")
    decoded = prevent_filter_pushdown(decoded, [*EVENT_FIELDS, "cause", "bad_field"])
    return decoded.withColumn(
        "message_value", F.when(F.col("cause").isNotNull(), payload)
    )


def get_decoded_events(decoded: DataFrame) -> DataFrame:
    """Return the successfully decoded events with their event day, partition and offset."""
    events = decoded.filter(F.col("cause").isNull())
    return with_event_day(
        events.select("partition_id", "message_offset", *EVENT_FIELDS)
    )


def get_malformed_messages(decoded: DataFrame) -> DataFrame:
    """Return the messages that failed to decode, with their raw payloads."""
    return decoded.filter(F.col("cause").isNotNull()).drop(*EVENT_FIELDS)


def rekey_by_user(decoded: DataFrame, partitioner: Partitioner) -> DataFrame:
    """Rekey and repartition well-formed messages by user, using ``original_value`` as the payload.

    New offsets are contiguous from 0 and preserve the order of each source partition. They come
    from a range-partitioned sort, so a topic partition is not confined to one task.
    """
    rekeyed = decoded.filter(F.col("cause").isNull()).select(
        partitioner.partition_of("user_id").alias("partition_id"),
        "message_time",
        F.col("user_id").alias("message_key"),
        F.col("original_value").alias("message_value"),
        decoded.partition_id.alias("old_partition"),
        F.col("message_offset").alias("old_offset"),
    )
    numbered = with_row_number(
        rekeyed, ["old_offset", "old_partition"], keys=["partition_id"]
    )
    return numbered.withColumn("message_offset", F.col("place") - 1).drop("place")


def repaired(text: Column) -> Column:
    """Repair a JSON payload by unwrapping a single-element array and fixing numeric fields."""
    unwrapped = F.regexp_extract(text, r"(?s)\[(.*)\]", 1)
    text = F.when(F.json_array_length(text) == 1, unwrapped).otherwise(text)
    for pattern, replacement in NUMBER_REPAIRS:
        text = F.regexp_replace(text, pattern, replacement)
    return text


def with_store_columns(events: DataFrame) -> DataFrame:
    """Add the store's ``event_date`` and ``event_day`` columns, derived from the event time."""
    return with_event_day(events).withColumn("event_date", utc_second("timestamp_ms"))


def with_enum_codes(events: DataFrame) -> DataFrame:
    """Add protobuf enum codes, setting ``cause`` for unknown event or device types."""
    encoded = events.withColumns(
        {
            "type_code": encode_enum("event_type", EVENT_TYPES),
            "device_code": encode_enum("device_type", DEVICE_TYPES),
        }
    )
    cause = F.when(F.col("type_code").isNull(), "unknown event_type").when(
        F.col("device_code").isNull(), "unknown device_type"
    )
    return encoded.withColumn("cause", cause)


def encode_protobuf() -> Column:
    """Encode an event from ``with_enum_codes`` in the proto3 wire format."""
    # Field numbers match the registered message schema.
    return F.concat(
        protobuf.encode_string_field(1, "event_id"),
        protobuf.encode_string_field(2, "user_id"),
        protobuf.encode_string_field(3, "movie_id"),
        protobuf.encode_integer_field(4, "type_code"),
        protobuf.encode_integer_field(5, "timestamp_ms"),
        protobuf.encode_integer_field(6, "device_code"),
        protobuf.encode_string_field(7, "session_id"),
        protobuf.encode_integer_field(8, "progress_seconds"),
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Report the topic's observed top-level fields and JSON types, and missing registered fields."""
    registered_fields = F.create_map(
        *[F.lit(item) for name in EVENT_FIELDS for item in (name, True)]
    )
    field_types = F.map_zip_with(
        get_json_types("message_value"),
        registered_fields,
        lambda name, observed_type, is_registered: F.coalesce(
            observed_type, F.lit("missing")
        ),
    )
    fields = messages.select(
        "message_time", F.explode(field_types).alias("field_name", "json_type")
    )
    field_stats = fields.groupBy("field_name", "json_type").agg(
        F.count("*").alias("messages"),
        F.min("message_time").alias("first_seen"),
        F.max("message_time").alias("last_seen"),
    )
    return field_stats.select(
        "field_name",
        "json_type",
        F.col("field_name").isin(*EVENT_FIELDS).alias("registered"),
        "messages",
        "first_seen",
        "last_seen",
    )


def audit_message_order(messages: DataFrame) -> DataFrame:
    """Report each key's partition count, out-of-order message count and maximum lateness."""
    time_us = to_epoch_us("message_time").alias("time_us")
    keyed_messages = messages.filter(F.col("message_key").isNotNull()).select(
        "message_key", "partition_id", "message_offset", time_us
    )
    with_max_time = with_preceding_max(
        keyed_messages,
        keys=["message_key", "partition_id"],
        order="message_offset",
        slot=floor_div("message_offset", OFFSETS_PER_BUCKET),
        value="time_us",
        name="latest_before_us",
    )
    lag_us = F.col("latest_before_us") - F.col("time_us")
    return with_max_time.groupBy("message_key").agg(
        F.count("*").alias("messages"),
        F.count_distinct("partition_id").alias("partition_count"),
        F.count_if(lag_us > 0).alias("out_of_order"),
        null_to_zero(F.max(F.when(lag_us > 0, floor_div(lag_us, 1_000)))).alias(
            "max_lag_ms"
        ),
    )


def consumer_lag(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Compute the unread message count and earliest unread time per consumer group and partition.

    If a group has no committed offset for a partition, the whole partition is unread. Offsets have
    gaps, so lag is computed by counting messages rather than subtracting offsets. A topic has few
    consumer groups, so their offsets are joined to each message as a single map.
    """
    group_names = [
        name for (name,) in offsets.select("group_name").distinct().collect()
    ]
    committed_offsets = offsets.groupBy("partition_id").agg(
        F.map_from_entries(F.collect_set(F.struct("group_name", "next_offset"))).alias(
            "committed"
        )
    )
    # Add placeholder rows from the offsets so partitions with no remaining messages still appear.
    message_positions = messages.select(
        "partition_id", "message_offset", "message_time"
    ).unionByName(offsets.select("partition_id"), allowMissingColumns=True)
    is_unread = F.col("message_offset") >= F.col("next_offset")
    return (
        join_lookup(message_positions, committed_offsets, ["partition_id"], "left")
        .withColumn("group_name", F.explode(F.lit(group_names).cast("array<string>")))
        .withColumn(
            "next_offset", null_to_zero(F.try_element_at("committed", "group_name"))
        )
        .groupBy("group_name", "partition_id", "next_offset")
        .agg(
            F.count_if(is_unread).alias("unread"),
            F.max(F.when(is_unread, F.col("message_offset"))).alias(
                "last_unread_offset"
            ),
            F.min(F.when(is_unread, F.col("message_time"))).alias(
                "earliest_unread_time"
            ),
        )
    )
