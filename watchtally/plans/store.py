"""Queries that partition, clean, export and inspect the event store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtally.jobs import exports, upkeep
from watchtally.operators import inspection, quality
from watchtally.plans import defaults
from watchtally.plans.workspace import create_empty_warehouse, create_seeded_warehouse
from watchtally.sources import tables
from watchtally.sources.inputs import read_events
from watchtally.sources.scratch import new_scratch_dir


def store_events_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load events into the store's monthly partitions and return a per-day summary."""
    warehouse = create_seeded_warehouse(spark, data_dir, tables.EVENTS)
    return inspection.summarize_event_store(warehouse.read(tables.EVENTS))


def purge_test_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete events generated by delivery tests and report the impact per day."""
    return upkeep.purge_events(create_seeded_warehouse(spark, data_dir, tables.EVENTS))


def deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the store deduplicated by event id, flagging ids with conflicting rows."""
    warehouse = create_empty_warehouse(spark)
    upkeep.deduplicate_by_id(warehouse, read_events(spark, data_dir))
    return warehouse.read(tables.EVENTS_BY_ID).drop("event_day", "month_key")


def export_and_reload_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive events as JSON messages, then verify and reload the archive."""
    return exports.archive_events(
        read_events(spark, data_dir), new_scratch_dir(spark, "archive")
    )


def encode_binary_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events as protobuf messages and return the hex-encoded payloads."""
    warehouse = create_empty_warehouse(spark)
    exports.encode_binary(warehouse, read_events(spark, data_dir))
    return warehouse.read(tables.BINARY_MESSAGES).select(
        "event_id",
        "type_code",
        "device_code",
        F.lower(F.hex("message")).alias("message_hex"),
    )


def lookup_event(
    spark: SparkSession, data_dir: str, event_id: str = defaults.MONITOR_EVENT_ID
) -> DataFrame:
    """Return all stored rows for ``event_id``."""
    return inspection.get_events_by_id(read_events(spark, data_dir), event_id)


def recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest events by event time."""
    return inspection.get_latest_events(read_events(spark, data_dir))


def audit_stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows that would fail intake validation, by ingestion date and rule."""
    return quality.count_intake_violations(read_events(spark, data_dir))


def duplicate_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how duplicate deliveries affect each day's counts, conversion and top title."""
    return quality.duplicate_impact(read_events(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving events per day to help size the recompute lookback window."""
    return quality.late_arrivals(read_events(spark, data_dir))


def delivery_latency(
    spark: SparkSession, data_dir: str, target_ms: int = quality.DELIVERY_TARGET_MS
) -> DataFrame:
    """Report daily delivery latency and how many events were stored within ``target_ms``."""
    return quality.delivery_latency(read_events(spark, data_dir), target_ms)


def dates_to_recompute(
    spark: SparkSession, data_dir: str, arrival_day: date = defaults.ARRIVAL_DAY
) -> DataFrame:
    """Return the dates of each aggregate invalidated by events that arrived on ``arrival_day``."""
    return quality.find_stale_dates(read_events(spark, data_dir), arrival_day)
