"""Reports on user activity, retention and behaviour."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from watchtally.jobs import first_seen
from watchtally.operators import audience, retention, traffic
from watchtally.operators.quality import is_stored_before
from watchtally.plans import defaults
from watchtally.plans.workspace import create_empty_warehouse
from watchtally.sources.inputs import read_events


def merge_first_seen(
    spark: SparkSession, data_dir: str, arrival_day: date = defaults.ARRIVAL_DAY
) -> DataFrame:
    """Build the first-seen table from events stored before ``arrival_day``, then merge the rest."""
    events = read_events(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    first_seen.merge_first_seen(warehouse, events.filter(is_stored_before(arrival_day)))
    return first_seen.merge_first_seen(
        warehouse, events.filter(~is_stored_before(arrival_day))
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active users, and stickiness."""
    return audience.rolling_active_users(read_events(spark, data_dir))


def user_lifecycle_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the daily change in users into new, retained, reactivated and lapsed users."""
    return audience.user_lifecycle(read_events(spark, data_dir))


def device_metrics_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up activity metrics per device at the daily, monthly and all-time levels."""
    return audience.device_rollup(read_events(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly first-seen cohort across all subsequent weeks."""
    return retention.weekly_retention(read_events(spark, data_dir))


def retention_by_first_title(
    spark: SparkSession, data_dir: str, as_of: date = defaults.LAST_DAY
) -> DataFrame:
    """Compare day 1 and day 7 retention by each user's first title."""
    return retention.retention_by_first_title(read_events(spark, data_dir), as_of)


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a profile per user: activity span, longest streak, view counts and most used device."""
    return audience.user_profiles(read_events(spark, data_dir))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user ids into households based on shared player sessions."""
    return audience.find_households(read_events(spark, data_dir))


def event_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who send twenty events within a minute, which suggests automated traffic."""
    return traffic.detect_bursts(read_events(spark, data_dir))


def hourly_traffic_anomalies(
    spark: SparkSession,
    data_dir: str,
    first: date = defaults.FIRST_COMPARABLE_DAY,
    last: date = defaults.LAST_DAY,
) -> DataFrame:
    """Detect outages and spikes by comparing each hour with the same hour of day over a week."""
    return traffic.detect_hourly_anomalies(read_events(spark, data_dir), first, last)
