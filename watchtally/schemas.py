"""Enum values and schemas for requests, messages, events and aggregates."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The event and device types that clients may send. Each value's index is its enum code in the
# binary message schema.
EVENT_TYPES = (
    "VIEW_STARTED",
    "VIEW_FINISHED",
    "VIEW_PAUSED",
    "VIEW_RESUMED",
    "LIKED",
    "SEARCHED",
)
DEVICE_TYPES = ("MOBILE", "DESKTOP", "TV", "TABLET")

# Player event types, in playback lifecycle order.
VIEW_EVENTS = ("VIEW_STARTED", "VIEW_PAUSED", "VIEW_RESUMED", "VIEW_FINISHED")

# The user id shared by all signed-out clients.
GUEST_USER_ID = "guest"

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
# Timestamps are stored as timezone-naive UTC, so results do not depend on the session time zone.
TIME = TimestampNTZType()
METRIC_VALUE = DecimalType(18, 6)


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the named ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


REQUEST_BODY = build_schema(
    event_id=STRING,
    user_id=STRING,
    movie_id=STRING,
    event_type=STRING,
    timestamp=STRING,
    device_type=STRING,
    session_id=STRING,
    progress_seconds=LONG,
)

EVENT = build_schema(
    event_id=STRING,
    user_id=STRING,
    movie_id=STRING,
    event_type=STRING,
    timestamp_ms=LONG,
    device_type=STRING,
    session_id=STRING,
    progress_seconds=INT,
)
EVENT_FIELDS = tuple(EVENT.fieldNames())

# Intake passes progress_seconds through as 64-bit; only the event store is limited to 32 bits.
ACCEPTED_EVENT = build_schema(StructType(EVENT.fields[:-1]), progress_seconds=LONG)

RAW_EVENT = build_schema(EVENT, stored_at=TIME)

REQUEST = build_schema(request_id=LONG, received_at=TIME, body=STRING)

TOPIC_MESSAGE = build_schema(
    partition_id=LONG,
    message_offset=LONG,
    message_time=TIME,
    message_key=STRING,
    message_value=STRING,
)

CONSUMER_OFFSET = build_schema(group_name=STRING, partition_id=LONG, next_offset=LONG)

RECOMPUTE_CALL = build_schema(call_id=LONG, called_at=TIME, date_text=STRING)

DAY_METRIC_BASE = build_schema(
    metric_date=DATE,
    dau=LONG,
    avg_view_time=DOUBLE,
    view_started=LONG,
    view_finished=LONG,
    conversion=DOUBLE,
)

DAY_METRIC = build_schema(DAY_METRIC_BASE, computed_at=TIME)

TOP_MOVIE = build_schema(
    metric_date=DATE, movie_id=STRING, view_count=LONG, computed_at=TIME
)

RETENTION = build_schema(
    cohort_date=DATE,
    days_since=INT,
    cohort_size=LONG,
    returning_users=LONG,
    retention=DOUBLE,
    computed_at=TIME,
)

PUBLISHED_METRIC = build_schema(
    metric_date=DATE, metric_name=STRING, metric_value=METRIC_VALUE, computed_at=TIME
)
