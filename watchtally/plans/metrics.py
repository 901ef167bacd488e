"""Queries that compute the daily aggregates and read the stored and published metric tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from watchtally.jobs import exports
from watchtally.operators import daily, inspection, publishing, retention
from watchtally.plans import defaults
from watchtally.sources.inputs import read_events, read_input
from watchtally.sources.scratch import new_scratch_dir


def day_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute DAU, watch time, starts, finishes and conversion for each day with events."""
    return daily.day_metrics(read_events(spark, data_dir))


def top_movies_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed titles for each day."""
    return daily.top_movies(read_events(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day 0 to day 7 retention, grouping users into cohorts by first-seen date."""
    return retention.retention_cohorts(read_events(spark, data_dir))


def daily_metrics_one_day(
    spark: SparkSession, data_dir: str, day: date = defaults.RECOMPUTE_DAY
) -> DataFrame:
    """Return exactly one row of activity metrics for ``day``, zero-filled if it has no events."""
    return daily.day_metrics(read_events(spark, data_dir), [day])


def get_top_movies_for_day(
    spark: SparkSession, data_dir: str, day: date = defaults.RECOMPUTE_DAY
) -> DataFrame:
    """Return the ten most viewed titles for ``day``."""
    return daily.top_movies(read_events(spark, data_dir), [day])


def compute_cohort_retention(
    spark: SparkSession, data_dir: str, day: date = defaults.RECOMPUTE_DAY
) -> DataFrame:
    """Compute retention for users first seen on ``day``, based on the full event history."""
    return retention.retention_cohorts(read_events(spark, data_dir), [day])


def readback_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored daily metrics, deduplicated to the current row for each date."""
    return publishing.current_day_metrics(
        read_input(spark, data_dir, "stored_day_metrics")
    )


def read_latest_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored top movies, deduplicated to the current ranking for each date."""
    return publishing.current_top_movies(
        read_input(spark, data_dir, "stored_top_movies")
    )


def readback_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored retention table, deduplicated to the current version of each cohort."""
    return publishing.current_retention(read_input(spark, data_dir, "stored_retention"))


def inspect_stored_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rows of the three aggregate tables to check the output of recent runs."""
    table_names = ("stored_day_metrics", "stored_top_movies", "stored_retention")
    return inspection.get_latest_aggregates(
        *[read_input(spark, data_dir, name) for name in table_names]
    )


def export_published_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the published metrics as text, newest date first, and read the export back."""
    metrics = read_input(spark, data_dir, "stored_metric_values")
    return exports.export_metrics(metrics, new_scratch_dir(spark, "listing"))


def build_metrics_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the published metrics to one row per date, with the week-over-week change in users."""
    return inspection.build_dashboard(
        read_input(spark, data_dir, "stored_metric_values")
    )


def detect_published_metric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published metrics with the events to find mismatched, missing or obsolete rows."""
    published = read_input(spark, data_dir, "stored_metric_values")
    return publishing.detect_metric_drift(
        published, publishing.compute_metrics_from_events(read_events(spark, data_dir))
    )
