"""Definitions of the warehouse tables maintained by the jobs."""

from pyspark.sql.types import ArrayType, BinaryType, BooleanType

from watchtally import schemas
from watchtally.functions.events import PLAYBACK_KEY
from watchtally.schemas import DATE, DOUBLE, INT, LONG, STRING, TIME, build_schema
from watchtally.sources.warehouse import Snapshot, Table

BINARY = BinaryType()
BOOLEAN = BooleanType()

# Number of hash buckets for per-user tables. An upsert rewrites only the affected buckets.
KEY_BUCKETS = 32

_EVENT_SORT_COLUMNS = ("user_id", "session_id", "timestamp_ms", "event_id")
_PLAYBACK_KEY_SCHEMA = build_schema(user_id=STRING, session_id=STRING, movie_id=STRING)

# Intake.

ACCEPTED_REQUESTS = Table(
    "accepted_requests",
    build_schema(
        schemas.ACCEPTED_EVENT,
        request_id=LONG,
        received_at=TIME,
        id_given=BOOLEAN,
        timestamp_utc=STRING,
        receipt=STRING,
        received_day=DATE,
    ),
    day="received_day",
)

REJECTED_REQUESTS = Table(
    "refused_requests",
    build_schema(schemas.REQUEST, status=INT, reason=STRING, received_day=DATE),
    day="received_day",
)

REQUEST_OUTCOMES = Table(
    "request_outcomes",
    build_schema(
        received_day=DATE, outcome=STRING, requests=LONG, first_request_id=LONG
    ),
    day="received_day",
)

# Table-backed event topic for running without a broker. The extra columns act as message headers,
# recording the source request or the partition and offset before the topic was repartitioned.
TOPIC = Table(
    "topic",
    build_schema(
        schemas.TOPIC_MESSAGE,
        request_id=LONG,
        id_given=BOOLEAN,
        old_partition=LONG,
        old_offset=LONG,
    ),
    partition="partition_id",
    order=("message_offset",),
)

CONSUMER_OFFSETS = Table("consumer_offsets", schemas.CONSUMER_OFFSET)

DEAD_LETTERS = Table(
    "dead_letters", build_schema(schemas.TOPIC_MESSAGE, cause=STRING, bad_field=STRING)
)

# The event store. Partition and offset are null for events that did not come from the topic.

EVENTS = Table(
    "events",
    build_schema(
        schemas.RAW_EVENT,
        partition_id=LONG,
        message_offset=LONG,
        event_date=TIME,
        event_day=DATE,
    ),
    day="event_day",
    daily=True,
    order=_EVENT_SORT_COLUMNS,
    searched="event_id",
)

# Dates whose metrics or cohorts were changed by a purge. Each purge appends its affected dates.
PURGED_DATES = Table("purged_dates", build_schema(metric_date=DATE))

EVENTS_BY_ID = Table(
    "events_by_id",
    build_schema(schemas.RAW_EVENT, copies=LONG, conflicting=BOOLEAN, event_day=DATE),
    day="event_day",
    order=_EVENT_SORT_COLUMNS,
)

DISTINCT_EVENTS = Table(
    "distinct_events",
    build_schema(schemas.EVENT, event_day=DATE),
    day="event_day",
    order=_EVENT_SORT_COLUMNS,
)

BINARY_MESSAGES = Table(
    "binary_messages",
    build_schema(
        message_key=STRING,
        event_id=STRING,
        type_code=INT,
        device_code=INT,
        message=BINARY,
    ),
)

UNENCODABLE_EVENTS = Table(
    "unencodable_events", build_schema(schemas.RAW_EVENT, cause=STRING)
)

# The three aggregates and the metrics published from them. Imported rows have no record count.

DAY_METRICS = Table(
    "day_metrics",
    build_schema(schemas.DAY_METRIC, processed_records=LONG),
    day="metric_date",
)

TOP_MOVIES = Table(
    "top_movies", schemas.TOP_MOVIE, day="metric_date", order=("view_count", "movie_id")
)

RETENTION = Table(
    "retention", schemas.RETENTION, day="cohort_date", order=("days_since",)
)

METRIC_VALUES = Table(
    "metric_values", schemas.PUBLISHED_METRIC, day="metric_date", order=("metric_name",)
)

RESULT_TABLES = (DAY_METRICS, TOP_MOVIES, RETENTION, METRIC_VALUES)

# Per-user activity and daily audience sketches.

FIRST_SEEN = Table(
    "first_seen",
    build_schema(user_id=STRING, first_day=DATE, last_day=DATE),
    buckets=KEY_BUCKETS,
    key=("user_id",),
)

_USER_RETURNS_SCHEMA = build_schema(
    user_id=STRING, cohort_date=DATE, return_days=ArrayType(INT)
)

USER_RETURNS = Table(
    "user_returns", _USER_RETURNS_SCHEMA, buckets=KEY_BUCKETS, key=("user_id",)
)

REACH_SKETCHES = Table(
    "reach_sketches", build_schema(metric_date=DATE, users=BINARY), day="metric_date"
)

OVERLAP_SKETCHES = Table("overlap_sketches", REACH_SKETCHES.schema, day="metric_date")

# Running totals, used to derive the three aggregates without rescanning a day's events.

DAY_TALLIES = Table(
    "day_tallies",
    build_schema(
        metric_date=DATE,
        dau=LONG,
        processed_records=LONG,
        view_started=LONG,
        view_finished=LONG,
        watched_seconds=DOUBLE,
    ),
    day="metric_date",
)

DAY_USERS = Table(
    "day_users",
    build_schema(user_id=STRING, event_day=DATE),
    day="event_day",
    order=("user_id",),
)

TITLE_TALLIES = Table(
    "title_tallies",
    build_schema(metric_date=DATE, movie_id=STRING, view_count=LONG),
    day="metric_date",
    daily=True,
)

COHORT_MEMBERS = Table(
    "cohort_members",
    _USER_RETURNS_SCHEMA,
    day="cohort_date",
    daily=True,
    key=("user_id", "cohort_date"),
)

# Tables maintained by streaming jobs.

LIVE_DAY_METRICS = Table(
    "live_day_metrics",
    build_schema(schemas.DAY_METRIC_BASE, processed_records=LONG),
    day="metric_date",
)

TRENDING_TITLES = Table(
    "trending_titles",
    build_schema(
        window_start_ms=LONG,
        place=INT,
        movie_id=STRING,
        view_count=LONG,
        window_day=DATE,
    ),
    day="window_day",
    order=("window_start_ms", "place"),
)

RESUME_POSITIONS = Table(
    "resume_positions",
    build_schema(
        user_id=STRING,
        movie_id=STRING,
        event_type=STRING,
        timestamp_ms=LONG,
        progress_seconds=INT,
        device_type=STRING,
    ),
    buckets=KEY_BUCKETS,
    key=("user_id", "movie_id"),
)

PLAYBACK_MARKS = Table(
    "playback_marks",
    build_schema(
        _PLAYBACK_KEY_SCHEMA, timestamp_ms=LONG, is_finish=BOOLEAN, event_day=DATE
    ),
    day="event_day",
)

VIEW_PAIRS = Table(
    "view_pairs",
    build_schema(
        _PLAYBACK_KEY_SCHEMA,
        start_ms=LONG,
        finish_ms=LONG,
        elapsed_ms=LONG,
        start_day=DATE,
    ),
    day="start_day",
    daily=True,
    key=(*PLAYBACK_KEY, "start_ms"),
)

VISITS = Table(
    "visits",
    build_schema(
        user_id=STRING,
        start_ms=LONG,
        end_ms=LONG,
        event_count=LONG,
        starts=LONG,
        searches=LONG,
        filed_day=DATE,
    ),
    day="filed_day",
    daily=True,
    key=("user_id", "start_ms", "filed_day"),
)

ALL_TABLES = {
    table.name: table for table in list(globals().values()) if isinstance(table, Table)
}


def create_views(snapshot: Snapshot) -> None:
    """Register each table in a snapshot as a Spark SQL temporary view of the same name."""
    for name, table in ALL_TABLES.items():
        snapshot.read(table).createOrReplaceTempView(name)
