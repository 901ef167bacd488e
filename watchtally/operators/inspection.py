"""Queries for inspecting the event store and the result tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtally.operators.ordered import top_n_rows
from watchtally.operators.publishing import TOP_MOVIE_PREFIX, metric_value
from watchtally.schemas import RAW_EVENT

# Maps dashboard column names to published metric names.
DASHBOARD_METRICS = {
    "dau": "DAU",
    "avg_view_time": "avg_view_time",
    "conversion": "conversion",
    "retention_d1": "retention_D1",
    "retention_d7": "retention_D7",
}


def get_events_by_id(events: DataFrame, event_id: str) -> DataFrame:
    """Return all rows with the given event id, which may be duplicates or distinct events."""
    return events.filter(F.col("event_id") == event_id).select(
        *RAW_EVENT.fieldNames(), "event_day"
    )


def get_latest_events(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest ``limit`` events by event time."""
    detail_cols = [
        "event_id",
        "user_id",
        "movie_id",
        "event_type",
        "device_type",
        "progress_seconds",
    ]
    projected = events.select(*detail_cols, "timestamp_ms")
    latest_events = top_n_rows(projected, [F.desc("timestamp_ms"), *detail_cols], limit)
    return latest_events.select("place", *projected.columns)


def summarize_event_store(stored_events: DataFrame) -> DataFrame:
    """Compute summary statistics for each day in the event store."""
    return stored_events.groupBy("event_day", "month_key").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("user_id").alias("users"),
        F.min("event_date").alias("first_event"),
        F.max("event_date").alias("last_event"),
        F.sum("progress_seconds").alias("progress_sum"),
    )


def get_latest_aggregates(
    daily_metrics: DataFrame, top_titles: DataFrame, retention: DataFrame
) -> DataFrame:
    """Return the latest 5 daily, 10 top-title and 20 retention rows, including old versions."""
    tie_breakers = [
        F.desc("computed_at"),
        F.desc("metric_date"),
        "item",
        F.desc("figure"),
    ]

    def build_listing(
        name: str, df: DataFrame, order: list[Column], limit: int
    ) -> DataFrame:
        columns = ["place", "metric_date", "item", "figure", "computed_at"]
        return top_n_rows(df, order + tie_breakers, limit).select(
            F.lit(name).alias("listing"), *columns
        )

    daily_metrics = daily_metrics.withColumns(
        {"item": F.lit(""), "figure": F.col("dau")}
    )
    top_titles = top_titles.withColumnsRenamed(
        {"movie_id": "item", "view_count": "figure"}
    )
    retention = retention.withColumnsRenamed(
        {"cohort_date": "metric_date", "returning_users": "figure"}
    ).withColumn("item", F.col("days_since").cast("string"))
    return (
        build_listing("day", daily_metrics, [], 5)
        .union(
            build_listing(
                "top", top_titles, [F.desc("computed_at"), F.desc("figure")], 10
            )
        )
        .union(
            build_listing(
                "retention", retention, [F.desc("metric_date"), F.asc("days_since")], 20
            )
        )
    )


def number_metrics(metrics: DataFrame) -> DataFrame:
    """Add a ``place`` row number to published metrics, ordered by date descending, then name.

    Rows are numbered within each date, so the global window sorts only one count per date.
    """
    newer_dates_window = Window.orderBy(F.desc("metric_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    row_offsets = (
        metrics.groupBy("metric_date")
        .count()
        .select(
            "metric_date", F.sum("count").over(newer_dates_window).alias("rows_before")
        )
        .fillna(0)
    )
    row_number_in_date = F.row_number().over(
        Window.partitionBy("metric_date").orderBy("metric_name")
    )
    return metrics.join(row_offsets, "metric_date").select(
        (F.col("rows_before") + row_number_in_date).alias("place"),
        "metric_date",
        "metric_name",
        "metric_value",
        "computed_at",
    )


def build_dashboard(metrics: DataFrame) -> DataFrame:
    """Pivot to one row per published date: key metrics, top title and week-over-week DAU change."""
    name = F.col("metric_name")
    value = F.col("metric_value")
    is_title = name.startswith(TOP_MOVIE_PREFIX) & value.isNotNull()
    title = F.substr(name, F.lit(len(TOP_MOVIE_PREFIX) + 1))
    pivoted = metrics.groupBy("metric_date").agg(
        *[
            metric_value(metric).alias(column)
            for column, metric in DASHBOARD_METRICS.items()
        ],
        F.min_by(title, F.when(is_title, F.struct(-value, name))).alias("top_title"),
        F.max(F.when(is_title, value)).alias("top_views"),
    )
    weekday_window = Window.partitionBy(F.weekday("metric_date")).orderBy(
        F.unix_date("metric_date")
    )
    previous_week_dau = F.max("dau").over(weekday_window.rangeBetween(-7, -7))
    return pivoted.withColumn("dau_week_change", F.col("dau") - previous_week_dau)
