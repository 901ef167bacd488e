"""Approximate metrics computed in bounded memory. The published metrics never use these."""

from pyspark.sql import DataFrame, SparkSession

from watchtally.jobs import summaries
from watchtally.operators import sketches
from watchtally.plans.workspace import create_empty_warehouse
from watchtally.sources import tables
from watchtally.sources.inputs import read_events


def approx_dau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily active users, per device and in total."""
    return sketches.estimate_dau(read_events(spark, data_dir))


def approx_rolling_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily HyperLogLog sketches and estimate weekly, monthly and all-time reach."""
    warehouse = create_empty_warehouse(spark)
    summaries.summarise_reach(warehouse, read_events(spark, data_dir))
    return sketches.estimate_reach(warehouse.read(tables.REACH_SKETCHES))


def approx_returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily theta sketches and estimate how many users return 1 and 7 days later."""
    warehouse = create_empty_warehouse(spark)
    summaries.summarise_overlap(warehouse, read_events(spark, data_dir))
    return sketches.estimate_returning_users(warehouse.read(tables.OVERLAP_SKETCHES))


def approx_view_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of every title's watch time."""
    return sketches.estimate_watch_quantiles(read_events(spark, data_dir))


def approx_heavy_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter titles that account for a large share of each week's views."""
    return sketches.find_heavy_hitter_titles(read_events(spark, data_dir))
