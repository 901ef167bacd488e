"""Daily activity metrics and most viewed titles."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtally.functions.arithmetic import safe_divide
from watchtally.functions.events import is_finish, is_start, is_view, filter_days
from watchtally.functions.times import create_dates_df
from watchtally.operators.ordered import top_n_per_key

TOP_N = 10

DAY_COLUMNS = (
    "metric_date",
    "dau",
    "avg_view_time",
    "view_started",
    "view_finished",
    "conversion",
    "processed_records",
)

ADDITIVE_METRICS = (
    "processed_records",
    "view_started",
    "view_finished",
    "watched_seconds",
)


def additive_aggregates() -> list[Column]:
    """Return the ``ADDITIVE_METRICS`` aggregates, which can be summed, unlike means and ratios."""
    return [
        F.count("*").alias("processed_records"),
        F.count_if(is_start()).alias("view_started"),
        F.count_if(is_finish()).alias("view_finished"),
        # Cast to double: summing billions of very large progress values would overflow a long.
        F.sum(F.when(is_finish(), F.col("progress_seconds").cast("double"))).alias(
            "watched_seconds"
        ),
    ]


def sum_additive_metrics() -> list[Column]:
    """Return sum expressions that roll up pre-aggregated additive metrics."""
    return [F.sum(name).alias(name) for name in ADDITIVE_METRICS]


def with_rates(metrics: DataFrame) -> DataFrame:
    """Add average watch time and conversion rate, each 0 when its denominator is zero.

    Conversion is a ratio of counts, so it can exceed 1 when views finish the day after they start.
    """
    return metrics.withColumns(
        {
            "avg_view_time": safe_divide("watched_seconds", "view_finished"),
            "conversion": safe_divide("view_finished", "view_started"),
        }
    )


def day_metrics(events: DataFrame, days: Collection[date] | None = None) -> DataFrame:
    """Compute active users, starts, finishes, watch time and conversion per day.

    Any event type counts as activity, and redelivered events are not deduplicated. Returns one row
    per day with events or, if ``days`` is given, one per requested day, zero-filled as needed.
    """
    metrics = (
        filter_days(events, days)
        .groupBy(F.col("event_day").alias("metric_date"))
        .agg(F.count_distinct("user_id").alias("dau"), *additive_aggregates())
    )
    if days is not None:
        date_spine = create_dates_df(events.sparkSession, days)
        metrics = date_spine.join(metrics, "metric_date", "left").fillna(0)
    return with_rates(metrics).select(*DAY_COLUMNS)


def daily_views(events: DataFrame) -> DataFrame:
    """Count views per day and title."""
    return (
        events.filter(is_view())
        .groupBy(F.col("event_day").alias("metric_date"), "movie_id")
        .agg(F.count("*").alias("view_count"))
    )


def rank_top_titles(
    view_counts: DataFrame, keys: Sequence[str], size: int = TOP_N
) -> DataFrame:
    """Return the top titles per key by ``view_count``, breaking ties by ascending id."""
    ranked = top_n_per_key(view_counts, keys, [F.desc("view_count"), "movie_id"], size)
    return ranked.select(*keys, "place", "movie_id", "view_count")


def top_movies(
    events: DataFrame, days: Collection[date] | None = None, size: int = TOP_N
) -> DataFrame:
    """Return the most viewed titles for each day."""
    return rank_top_titles(
        daily_views(filter_days(events, days)), ["metric_date"], size
    )
