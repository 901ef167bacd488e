"""Streaming jobs run by replaying a stored table in micro-batches; see ``streaming.replay``."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from watchtally.functions.times import to_epoch_ms
from watchtally.jobs.end_to_end import bootstrap_warehouse
from watchtally.operators import daily
from watchtally.plans.workspace import create_empty_warehouse, read_seed_tables
from watchtally.schemas import DAY_METRIC_BASE, EVENT_FIELDS
from watchtally.sources import tables
from watchtally.sources.inputs import INPUT_SCHEMAS, input_path
from watchtally.sources.warehouse import Snapshot, Warehouse
from watchtally.streaming import aggregates, loading, viewing
from watchtally.streaming.replay import replay


def stream_request_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a stream of requests and return the daily count and share of each outcome."""
    snapshot = _replay_stream(spark, data_dir, "event_requests", loading.start_intake)
    daily_total = F.sum("requests").over(Window.partitionBy("received_day"))
    return snapshot.read(tables.REQUEST_OUTCOMES).select(
        "received_day",
        "outcome",
        "requests",
        (F.col("requests") / daily_total).alias("share"),
        "first_request_id",
    )


def stream_ingest_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into a new event store and return the stored events."""
    snapshot = _replay_stream(spark, data_dir, "topic_messages", loading.start_ingest)
    return snapshot.read(tables.EVENTS).select(
        "partition_id", "message_offset", *EVENT_FIELDS, "event_date", "event_day"
    )


def stream_day_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily metrics continuously from the topic, without waiting for a recompute."""
    snapshot = _replay_stream(
        spark, data_dir, "topic_messages", aggregates.start_day_metrics
    )
    return snapshot.read(tables.LIVE_DAY_METRICS).select(*daily.DAY_COLUMNS)


def stream_recompute_touched_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the three aggregates as events arrive and return their metrics in long format."""
    snapshot = _replay_stream(spark, data_dir, "raw_events", aggregates.start_recompute)

    def to_metric_rows(
        family: str, df: DataFrame, date_col: str, item: Column, value_col: str
    ) -> DataFrame:
        return df.select(
            F.lit(family).alias("family"),
            F.col(date_col).alias("metric_date"),
            item.alias("item"),
            F.col(value_col).cast("double").alias("figure"),
        )

    metric_date_col, *metric_cols = DAY_METRIC_BASE.fieldNames()
    day_metrics = snapshot.read(tables.DAY_METRICS).unpivot(
        metric_date_col, metric_cols, "item", "figure"
    )
    top_movies = snapshot.read(tables.TOP_MOVIES)
    cohorts = snapshot.read(tables.RETENTION)
    retention_label = F.format_string("D%d", "days_since")
    return (
        to_metric_rows("day", day_metrics, "metric_date", F.col("item"), "figure")
        .union(
            to_metric_rows(
                "top", top_movies, "metric_date", F.col("movie_id"), "view_count"
            )
        )
        .union(
            to_metric_rows(
                "retention", cohorts, "cohort_date", retention_label, "returning_users"
            )
        )
    )


def stream_take_over_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import history, stream from the previous loader's offsets and return daily metrics."""
    warehouse = create_empty_warehouse(spark)
    seed_tables = read_seed_tables(
        spark, data_dir, tables.EVENTS, tables.CONSUMER_OFFSETS
    )
    bootstrap_warehouse(warehouse, *seed_tables)
    snapshot = _replay_stream(
        spark, data_dir, "topic_messages", aggregates.start_take_over, warehouse
    )

    source_counts = snapshot.read(tables.EVENTS).groupBy(
        F.col("event_day").alias("metric_date")
    )
    source_counts = source_counts.agg(
        F.count_if(F.col("message_offset").isNull()).alias("imported"),
        F.count("message_offset").alias("streamed"),
    )
    day_metrics = snapshot.read(tables.DAY_METRICS).select(
        "metric_date", "dau", "avg_view_time", "conversion"
    )
    top_titles = daily.rank_top_titles(
        snapshot.read(tables.TOP_MOVIES), ["metric_date"], 1
    ).selectExpr("metric_date", "movie_id AS top_title", "view_count AS top_views")
    retention_cols = {0: "cohort_size", 1: "d1_users", 7: "d7_users"}
    cohorts = (
        snapshot.read(tables.RETENTION)
        .groupBy("cohort_date")
        .pivot("days_since", list(retention_cols))
    )
    cohorts = cohorts.max("returning_users").toDF(
        "metric_date", *retention_cols.values()
    )
    return (
        source_counts.join(day_metrics, "metric_date")
        .join(top_titles, "metric_date", "left")
        .join(cohorts, "metric_date", "left")
        .fillna(0, list(retention_cols.values()))
    )


def stream_trending_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten titles over six-hour windows that slide hourly."""
    snapshot = _replay_stream(
        spark, data_dir, "raw_events", aggregates.start_trending_titles
    )
    return snapshot.read(tables.TRENDING_TITLES).drop("window_day", "month_key")


def stream_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each user's cohort and return days, accounting for late-arriving events."""
    snapshot = _replay_stream(
        spark, data_dir, "raw_events", aggregates.start_user_returns
    )
    return snapshot.read(tables.USER_RETURNS).select(
        "user_id",
        "cohort_date",
        F.array_join(F.col("return_days").cast("array<string>"), ",").alias(
            "return_days"
        ),
        F.array_contains("return_days", 1).alias("returned_d1"),
        F.array_contains("return_days", 7).alias("returned_d7"),
    )


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event stream, dropping redeliveries regardless of how late they arrive."""
    snapshot = _replay_stream(
        spark, data_dir, "raw_events", loading.start_deduplication
    )
    return snapshot.read(tables.DISTINCT_EVENTS).select(*EVENT_FIELDS)


def stream_match_start_finish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each start event to its finish within six hours, regardless of arrival order."""
    snapshot = _replay_stream(spark, data_dir, "raw_events", viewing.start_view_pairs)
    return snapshot.read(tables.VIEW_PAIRS).drop("start_day", "month_key")


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events into visits using a 30-minute inactivity gap."""
    snapshot = _replay_stream(spark, data_dir, "raw_events", viewing.start_visits)
    return snapshot.read(tables.VISITS).drop("filed_day", "month_key")


def stream_resume_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each user's resume position for every unfinished title."""
    snapshot = _replay_stream(
        spark, data_dir, "raw_events", viewing.start_resume_positions
    )
    return snapshot.read(tables.RESUME_POSITIONS)


def _replay_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    start: Callable,
    warehouse: Warehouse | None = None,
) -> Snapshot:
    arrival_order_by_table = {
        "event_requests": to_epoch_ms("received_at"),
        "topic_messages": F.col("message_offset"),
        "raw_events": to_epoch_ms("stored_at"),
    }
    warehouse = warehouse or create_empty_warehouse(spark)
    start_job = partial(start, warehouse=warehouse)
    replay(
        spark,
        input_path(data_dir, table),
        INPUT_SCHEMAS[table],
        arrival_order_by_table[table],
        start_job,
    )
    return warehouse.snapshot()
