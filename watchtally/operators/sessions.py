"""Aggregation of player events into one summary row per session."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtally.functions.events import all_non_empty, is_finish, is_event_type
from watchtally.operators.ordered import BUCKET, with_buckets
from watchtally.operators.skew import split_hot_keys
from watchtally.schemas import EVENT_FIELDS

SESSION_KEY = ("user_id", "session_id")

_PATH_ORDER = ("timestamp_ms", "event_id", "event_type")


def session_summaries(events: DataFrame) -> DataFrame:
    """Return one row per user and player session, deduplicating redelivered events."""
    regular, hot = split_hot_keys(
        events.filter(all_non_empty(*SESSION_KEY)).select(*EVENT_FIELDS), SESSION_KEY
    )
    summaries = _summarize_regular_sessions(regular)
    return (
        summaries
        if hot is None
        else summaries.unionByName(_summarize_hot_sessions(hot.distinct()))
    )


def _summarize_regular_sessions(events: DataFrame) -> DataFrame:
    """Summarize regular-sized sessions from sorted event arrays, using a single shuffle."""
    event_struct = F.struct(*_PATH_ORDER, "movie_id", "device_type", "progress_seconds")
    by_session = events.repartition(*SESSION_KEY).groupBy(*SESSION_KEY)
    session_events = by_session.agg(
        F.sort_array(F.collect_set(event_struct)).alias("events")
    )
    event_types = F.col("events.event_type")

    def size_as_long(array: Column | str) -> Column:
        return F.size(array).cast("long")

    return session_events.select(
        *SESSION_KEY,
        size_as_long(event_types).alias("event_count"),
        F.array_min("events.timestamp_ms").alias("start_ms"),
        F.array_max("events.timestamp_ms").alias("end_ms"),
        size_as_long(F.array_remove(F.array_distinct("events.movie_id"), "")).alias(
            "titles"
        ),
        size_as_long(F.array_distinct("events.device_type")).alias("devices"),
        (
            size_as_long(event_types)
            - size_as_long(F.array_remove(event_types, "VIEW_PAUSED"))
        ).alias("pauses"),
        F.array_max("events.progress_seconds").alias("max_progress"),
        F.array_contains(event_types, "VIEW_FINISHED").alias("finished"),
        F.array_contains(event_types, "LIKED").alias("liked"),
        F.array_join(event_types, ">").alias("event_path"),
    )


def _summarize_hot_sessions(events: DataFrame) -> DataFrame:
    """Summarize deduplicated events of hot sessions without collecting a session in one task.

    The metrics are plain aggregates. The event path is built in buckets of bounded size, so a
    single task only has to concatenate the partial path strings, which are part of the output.
    """
    metrics = events.groupBy(*SESSION_KEY).agg(
        F.count("*").alias("event_count"),
        F.min("timestamp_ms").alias("start_ms"),
        F.max("timestamp_ms").alias("end_ms"),
        F.count_distinct(F.nullif("movie_id", F.lit(""))).alias("titles"),
        F.count_distinct("device_type").alias("devices"),
        F.count_if(is_event_type("VIEW_PAUSED")).alias("pauses"),
        F.max("progress_seconds").alias("max_progress"),
        F.bool_or(is_finish()).alias("finished"),
        F.bool_or(is_event_type("LIKED")).alias("liked"),
    )

    def build_event_path(*columns: str) -> Column:
        sorted_structs = F.sort_array(F.collect_list(F.struct(*columns)))
        return F.array_join(sorted_structs[columns[-1]], ">").alias("event_path")

    paths = (
        with_buckets(
            events.select(*SESSION_KEY, *_PATH_ORDER), [*SESSION_KEY, *_PATH_ORDER]
        )
        .groupBy(*SESSION_KEY, BUCKET)
        .agg(build_event_path("_position", "event_type"))
        .groupBy(*SESSION_KEY)
        .agg(build_event_path(BUCKET, "event_path"))
    )
    return metrics.join(paths, list(SESSION_KEY))
