"""UTC date and time helpers that use arithmetic to stay independent of the session time zone."""

import re
from collections.abc import Collection
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtally.frames import create_local_df
from watchtally.functions.arithmetic import as_column, floor_div
from watchtally.schemas import DATE, build_schema

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

EPOCH = date(1970, 1, 1)

_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_RFC_3339_PATTERN = rf"\A{_DATE_PATTERN}T{_HOUR_MINUTE_PATTERN}:[0-5][0-9](?:\.[0-9]+)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})\z"


def start_of_day_ms(day: date) -> int:
    """Return midnight UTC on ``day`` as epoch milliseconds."""
    return (day - EPOCH).days * DAY_MS


# Range of timestamps representable as dates: the years 1 to 9999.
MIN_EPOCH_MS = start_of_day_ms(date.min)
MAX_EPOCH_MS = start_of_day_ms(date.max) + DAY_MS - 1


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, truncated to seconds."""
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


def shift_day(day: date, days: int) -> date:
    """Add ``days`` to a date, clamping the result to the years 1 to 9999."""
    return date.fromordinal(min(max(day.toordinal() + days, 1), date.max.toordinal()))


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return every date from ``start_date`` to ``end_date``, inclusive."""
    if start_date > end_date:
        raise ValueError(
            f"the date range {start_date} to {end_date} ends before it begins"
        )
    return [
        date.fromordinal(day)
        for day in range(start_date.toordinal(), end_date.toordinal() + 1)
    ]


def expand_days(days: Collection[date], before: int, after: int) -> set[date]:
    """Expand each date to include the preceding ``before`` and following ``after`` days."""
    return {
        shift_day(day, offset) for day in days for offset in range(-before, after + 1)
    }


def require_day(text: str | None) -> date:
    """Parse a YYYY-MM-DD date, raising ``ValueError`` if it is missing or invalid."""
    if not text:
        raise ValueError("missing date")
    if re.fullmatch(_DATE_PATTERN, text):
        try:
            return date.fromisoformat(text)
        except ValueError:
            pass
    raise ValueError("invalid date format")


def date_literal(day: date) -> Column:
    """Create a ``DATE`` literal."""
    return F.expr(f"DATE '{day}'")


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a ``TIMESTAMP_NTZ`` literal in UTC. A naive ``timestamp`` is assumed to be UTC."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{timestamp}'")


def is_in_days(column: str, days: Collection[date]) -> Column:
    """Check whether a date is in ``days``, with a predicate that allows Parquet min/max pruning."""
    if not days:
        return F.lit(False)
    literals = [f"DATE '{day}'" for day in sorted(set(days))]
    in_range = f"{column} >= {literals[0]} AND {column} <= {literals[-1]}"
    has_gaps = len(literals) <= (max(days) - min(days)).days
    return F.expr(
        f"{in_range} AND {column} IN ({', '.join(literals)})" if has_gaps else in_range
    )


def create_dates_df(spark: SparkSession, days: Collection[date]) -> DataFrame:
    """Create a DataFrame with one ``metric_date`` row per distinct date in ``days``."""
    return create_local_df(
        spark, [(day,) for day in sorted(set(days))], build_schema(metric_date=DATE)
    )


def collect_distinct_days(df: DataFrame, day: Column | str) -> set[date]:
    """Collect a column's distinct dates. The result is bounded by the date range, not the row count."""
    return {row[0] for row in df.select(day).distinct().collect()}


def utc_day(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date; -1 maps to 1969-12-31."""
    return F.date_from_unix_date(floor_div(epoch_ms, DAY_MS).cast("int"))


def utc_time(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC timestamp."""
    return _epoch() + F.expr("INTERVAL '0.001' SECOND") * as_column(epoch_ms)


def utc_second(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC timestamp, floored to whole seconds."""
    return utc_time(floor_div(epoch_ms, SECOND_MS) * SECOND_MS)


def to_epoch_us(timestamp: Column | str) -> Column:
    """Convert a UTC timestamp to epoch microseconds."""
    elapsed = as_column(timestamp) - _epoch()
    return F.call_function("div", elapsed, F.expr("INTERVAL '0.000001' SECOND"))


def to_epoch_ms(timestamp: Column | str) -> Column:
    """Convert a UTC timestamp to epoch milliseconds, rounding down."""
    return floor_div(to_epoch_us(timestamp), 1_000)


def month_key(day: Column | str) -> Column:
    """Return a date's year and month as a YYYYMM integer."""
    return F.year(day) * 100 + F.month(day)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def parse_day(text: Column | str) -> Column:
    """Parse a YYYY-MM-DD date in the years 1 to 9999, returning null if it is invalid."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A(?!0000){_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_rfc3339_ms(text: Column | str) -> Column:
    """Parse an RFC 3339 timestamp to epoch milliseconds (rounded down), or null if it is invalid.

    Spark's built-in parser accepts many other formats and rejects offsets beyond 18 hours, so
    the format is validated with a regex and the components are extracted by position.
    """
    text = as_column(text)

    def parse_two_digits(position: int) -> Column:
        return F.substring(text, position, 2).try_cast("long")

    epoch_day = F.unix_date(F.substring(text, 1, 10).try_cast("date")).cast("long")
    time_ms = (
        parse_two_digits(12) * HOUR_MS
        + parse_two_digits(15) * MINUTE_MS
        + parse_two_digits(18) * SECOND_MS
    )
    millis = F.rpad(F.regexp_extract(text, r"\.([0-9]{1,3})", 1), 3, "0").try_cast(
        "long"
    )
    sign = F.when(F.substring(text, -6, 1) == "-", -1).otherwise(1)
    offset_ms = F.when(text.endswith("Z"), 0).otherwise(
        sign * (parse_two_digits(-5) * HOUR_MS + parse_two_digits(-2) * MINUTE_MS)
    )
    return F.when(
        text.rlike(_RFC_3339_PATTERN), epoch_day * DAY_MS + time_ms + millis - offset_ms
    )


def _epoch() -> Column:
    return timestamp_literal(datetime(1970, 1, 1))
