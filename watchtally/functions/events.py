"""Predicates and derived columns over the event fields."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtally.functions.arithmetic import as_column
from watchtally.functions.times import (
    DAY_MS,
    date_literal,
    is_in_days,
    start_of_day_ms,
    utc_day,
)
from watchtally.schemas import GUEST_USER_ID, VIEW_EVENTS

# Composite key of a playback: a user watching a title in a player session.
PLAYBACK_KEY = ("user_id", "session_id", "movie_id")


def all_non_empty(*fields: str) -> Column:
    """Check whether all the given string fields are non-empty."""
    first, *rest = fields
    is_non_empty = F.col(first) != ""
    return is_non_empty & all_non_empty(*rest) if rest else is_non_empty


def is_event_type(*event_types: str) -> Column:
    """Check whether the event has one of the given types."""
    return F.col("event_type").isin(*event_types)


def is_start() -> Column:
    """Check whether the event starts a view, with or without a ``movie_id``."""
    return is_event_type("VIEW_STARTED")


def is_finish() -> Column:
    """Check whether the event finishes a view."""
    return is_event_type("VIEW_FINISHED")


def is_view() -> Column:
    """Check whether the event counts as a view: a start event with a non-empty ``movie_id``."""
    return is_start() & all_non_empty("movie_id")


def is_playback_event() -> Column:
    """Check whether the event is a player event with a complete playback key."""
    return is_event_type(*VIEW_EVENTS) & all_non_empty(*PLAYBACK_KEY)


def is_identified_user() -> Column:
    """Check whether ``user_id`` identifies a single viewer (neither empty nor the guest ID)."""
    return all_non_empty("user_id") & (F.col("user_id") != GUEST_USER_ID)


def encode_enum(name: Column | str, names: Sequence[str]) -> Column:
    """Encode a string as its zero-based index in ``names``, or null if it is not listed."""
    name = as_column(name)
    code = F.when(name == names[0], 0)
    for index, enum_name in enumerate(names[1:], start=1):
        code = code.when(name == enum_name, index)
    return code


def decode_enum(code: Column | str, names: Sequence[str]) -> Column:
    """Decode an index to its string in ``names``; the inverse of ``encode_enum``."""
    return F.get(F.lit(list(names)), as_column(code))


def with_event_day(events: DataFrame) -> DataFrame:
    """Add ``event_day``, the UTC date of the event time."""
    return events.withColumn("event_day", utc_day("timestamp_ms"))


def filter_date_range(events: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Filter events to an inclusive date range, using columns that allow scan pruning."""
    if "month_key" in events.columns:
        month_keys = [day.year * 100 + day.month for day in (start_date, end_date)]
        in_range = F.col("event_day").between(
            date_literal(start_date), date_literal(end_date)
        )
        return events.filter(F.col("month_key").between(*month_keys) & in_range)
    start_ms = start_of_day_ms(start_date)
    end_ms = start_of_day_ms(end_date) + DAY_MS
    return events.filter(
        (F.col("timestamp_ms") >= start_ms) & (F.col("timestamp_ms") < end_ms)
    )


def filter_days(events: DataFrame, days: Collection[date] | None) -> DataFrame:
    """Filter events to the given days, or return all events if ``days`` is ``None``."""
    if days is None:
        return events
    if not days:
        return events.limit(0)
    return filter_date_range(events, min(days), max(days)).filter(
        is_in_days("event_day", days)
    )
