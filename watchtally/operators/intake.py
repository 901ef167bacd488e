"""Validate posted events and convert the accepted ones to topic messages."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtally.functions.events import all_non_empty, is_event_type
from watchtally.functions.identifiers import Partitioner, deterministic_uuid
from watchtally.functions.json_fields import prevent_filter_pushdown, with_json_fields
from watchtally.functions.times import (
    parse_rfc3339_ms,
    start_of_day_ms,
    to_epoch_ms,
    utc_time,
)
from watchtally.schemas import (
    DEVICE_TYPES,
    EVENT_FIELDS,
    EVENT_TYPES,
    REQUEST_BODY,
    VIEW_EVENTS,
)

# Rejection reasons returned to clients, in validation order.
INVALID_JSON = "invalid JSON"
MISSING_USER_ID = "user_id required"
INVALID_DEVICE_TYPE = "invalid device_type"
INCOMPLETE_VIEW = "movie_id, session_id, progress_seconds required for view events"
NEGATIVE_PROGRESS = "progress_seconds must be non-negative"
INCOMPLETE_LIKE = "movie_id required for LIKED event"
INVALID_EVENT_TYPE = "invalid event_type"
PRODUCE_FAILED = "kafka produce failed"

ACCEPTED = "accepted"

_TEXT_FIELDS = [
    "event_id",
    "user_id",
    "movie_id",
    "event_type",
    "device_type",
    "session_id",
]


def is_publishable() -> Column:
    """Return the predicate a message from any producer must satisfy before it is published."""
    return (
        all_non_empty("event_id", "user_id", "event_type", "device_type")
        & (F.col("timestamp_ms") > 0)
        & (~is_event_type(*VIEW_EVENTS) | all_non_empty("movie_id", "session_id"))
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Validate each request, adding its normalised event fields and response columns.

    ``reason`` is the first failed rule, or null if accepted, and ``status`` is the HTTP status.
    A missing event id is generated (``id_given`` is false), and a missing timestamp defaults to
    ``received_at`` (``sent_time`` is null). Progress is always 0 for likes. The body is retained
    only for rejected requests.
    """
    parsed = with_json_fields(requests, "body", REQUEST_BODY).fillna("", _TEXT_FIELDS)
    sent_ms = F.col("_sent_ms")
    progress = F.col("progress_seconds")

    # Clients serialise an unset timestamp as the zero time, 0001-01-01T00:00:00Z.
    is_zero_time = (sent_ms == start_of_day_ms(date.min)) & ~F.col("timestamp").rlike(
        r"\.0*[1-9]"
    )
    has_time = F.col("timestamp").isNotNull()
    events = parsed.withColumns(
        {
            "_sent_ms": parse_rfc3339_ms("timestamp"),
            "id_given": all_non_empty("event_id"),
        }
    ).withColumns(
        {
            "timestamp_ms": F.when(has_time & ~is_zero_time, sent_ms).otherwise(
                to_epoch_ms("received_at")
            ),
            "sent_time": F.when(~is_zero_time, F.col("timestamp")),
            "event_id": F.when(F.col("id_given"), F.col("event_id")).otherwise(
                deterministic_uuid("request_id", "received_at", "body")
            ),
        }
    )

    is_malformed = (
        ~F.col("is_object")
        | F.col("bad_field").isNotNull()
        | (has_time & sent_ms.isNull())
    )
    is_view_event = is_event_type(*VIEW_EVENTS)
    reason = (
        F.when(is_malformed, INVALID_JSON)
        .when(~all_non_empty("user_id"), MISSING_USER_ID)
        .when(~F.col("device_type").isin(*DEVICE_TYPES), INVALID_DEVICE_TYPE)
        .when(
            is_view_event
            & (~all_non_empty("movie_id", "session_id") | progress.isNull()),
            INCOMPLETE_VIEW,
        )
        .when(is_view_event & (progress < 0), NEGATIVE_PROGRESS)
        .when(is_event_type("LIKED") & ~all_non_empty("movie_id"), INCOMPLETE_LIKE)
        .when(~is_event_type(*EVENT_TYPES), INVALID_EVENT_TYPE)
        .when(~is_publishable(), PRODUCE_FAILED)
    )
    normalised_progress = F.when(
        is_event_type("LIKED") | progress.isNull(), 0
    ).otherwise(progress)
    derived_cols = [*EVENT_FIELDS, "id_given", "sent_time", "reason"]
    validated = events.withColumns(
        {"reason": reason, "progress_seconds": normalised_progress}
    )
    validated = prevent_filter_pushdown(
        validated.select(*requests.columns, *derived_cols), derived_cols
    )

    status = F.when(F.col("reason").isNull(), 200).when(
        F.col("reason") == PRODUCE_FAILED, 500
    )
    return validated.withColumns(
        {
            "status": status.otherwise(400),
            "received_day": F.col("received_at").cast("date"),
            "body": F.when(F.col("reason").isNotNull(), F.col("body")),
        }
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the requests that passed validation."""
    return validated.filter(F.col("status") == 200)


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the requests that failed validation."""
    return validated.filter(F.col("status") != 200)


def with_receipt(accepted_requests: DataFrame) -> DataFrame:
    """Add the JSON ``receipt`` returned to the client, and its ``timestamp_utc`` as a column.

    ``timestamp_utc`` is the event time truncated to seconds. Despite its name, it preserves the
    client's UTC offset.
    """
    received_time = F.concat(
        F.translate(F.col("received_at").cast("string"), " ", "T"), F.lit("Z")
    )
    truncated_time = F.regexp_replace(
        F.coalesce("sent_time", received_time), r"\.[0-9]+", ""
    )
    receipt = F.struct("event_id", F.lit(ACCEPTED).alias("status"), "timestamp_utc")
    return accepted_requests.withColumn(
        "timestamp_utc", F.regexp_replace(truncated_time, "[+-]00:00$", "Z")
    ).withColumn("receipt", F.to_json(receipt))


def build_responses(
    accepted_requests: DataFrame, rejected_requests: DataFrame
) -> DataFrame:
    """Build each request's response: a status and either the event id or the rejection reason."""
    null_string = F.lit(None).cast("string")
    accepted_responses = accepted_requests.select(
        "request_id",
        F.lit(200).alias("status"),
        null_string.alias("reason"),
        "event_id",
    )
    return accepted_responses.unionByName(
        rejected_requests.select(
            "request_id", "status", "reason", null_string.alias("event_id")
        )
    )


def count_outcomes(validated: DataFrame) -> DataFrame:
    """Return the request count and minimum request id per received day and outcome."""
    outcome = F.coalesce("reason", F.lit(ACCEPTED)).alias("outcome")
    return validated.groupBy("received_day", outcome).agg(
        F.count("*").alias("requests"), F.min("request_id").alias("first_request_id")
    )


def to_topic_messages(
    accepted_requests: DataFrame,
    first_offset: int = 0,
    partitioner: Partitioner = Partitioner(),
) -> DataFrame:
    """Convert accepted requests to topic messages, keyed and partitioned by user.

    Offsets increase in arrival order but are not contiguous. They come from a range-partitioned
    sort, so neither a topic partition nor a hot user is confined to one task. The sort order is
    total, so a retried task assigns the same offsets.
    """
    sort_cols = ["partition_id", "received_at", "request_id", "event_id"]
    sorted_requests = (
        accepted_requests.select(*EVENT_FIELDS, "id_given", "received_at", "request_id")
        .withColumn("partition_id", partitioner.partition_of("user_id"))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    return sorted_requests.select(
        "partition_id",
        (F.monotonically_increasing_id() + first_offset).alias("message_offset"),
        utc_time("timestamp_ms").alias("message_time"),
        F.col("user_id").alias("message_key"),
        F.to_json(F.struct(*EVENT_FIELDS)).alias("message_value"),
        "request_id",
        "id_given",
    )
