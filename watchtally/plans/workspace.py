"""Helpers for creating the isolated warehouse in which a query runs its job."""

from pyspark.sql import DataFrame, SparkSession

from watchtally.jobs.ingest import import_tables
from watchtally.sources import tables
from watchtally.sources.inputs import read_input
from watchtally.sources.scratch import new_scratch_dir
from watchtally.sources.warehouse import Table, Warehouse

# Maps each warehouse table to the input table that seeds it.
INPUT_NAME_BY_TABLE = {
    tables.EVENTS: "raw_events",
    tables.CONSUMER_OFFSETS: "consumer_offsets",
    tables.DAY_METRICS: "stored_day_metrics",
    tables.TOP_MOVIES: "stored_top_movies",
    tables.RETENTION: "stored_retention",
    tables.METRIC_VALUES: "stored_metric_values",
}


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a new scratch directory."""
    return Warehouse(spark, new_scratch_dir(spark, "warehouse"))


def create_seeded_warehouse(
    spark: SparkSession, data_dir: str, *seed_tables: Table
) -> Warehouse:
    """Create a scratch warehouse seeded with copies of the given tables from ``data_dir``."""
    warehouse = create_empty_warehouse(spark)
    import_tables(warehouse, *read_seed_tables(spark, data_dir, *seed_tables))
    return warehouse


def read_seed_tables(
    spark: SparkSession, data_dir: str, *seed_tables: Table
) -> list[tuple[Table, DataFrame]]:
    """Read the given tables' seed data from ``data_dir`` as ``(table, DataFrame)`` pairs."""
    return [
        (table, read_input(spark, data_dir, INPUT_NAME_BY_TABLE[table]))
        for table in seed_tables
    ]
