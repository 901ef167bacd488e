"""Metric recomputation and publishing: full, single-date, backfill, scheduled and manual runs."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtally import schemas
from watchtally.functions.times import (
    collect_distinct_days,
    is_in_days,
    shift_day,
    timestamp_literal,
)
from watchtally.jobs import catch_up, first_seen, recompute, upkeep
from watchtally.jobs.backfill import backfill
from watchtally.jobs.ingest import import_tables
from watchtally.operators import as_of, retention
from watchtally.operators.publishing import METRIC_KEY
from watchtally.operators.quality import is_stored_before
from watchtally.plans import defaults
from watchtally.plans.workspace import (
    create_empty_warehouse,
    read_seed_tables,
    create_seeded_warehouse,
)
from watchtally.session import run_concurrently
from watchtally.sources import tables
from watchtally.sources.inputs import read_events, read_input
from watchtally.sources.warehouse import Table, Warehouse


def compute_and_publish_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three aggregates for all dates and publish them as one long-format table."""
    warehouse = create_empty_warehouse(spark)
    recompute.recompute(warehouse, events=read_events(spark, data_dir))
    return _read_published_metrics(warehouse).drop("computed_at")


def recompute_date(
    spark: SparkSession,
    data_dir: str,
    date_text: str = defaults.RECOMPUTE_DAY.isoformat(),
) -> DataFrame:
    """Recompute one date in the existing result tables and return all published metrics."""
    warehouse = create_seeded_warehouse(spark, data_dir, *tables.RESULT_TABLES)
    recompute.recompute_date(
        warehouse, date_text, defaults.RUN_TIME, read_events(spark, data_dir)
    )
    return _read_published_metrics(warehouse)


def recompute_with_first_seen(
    spark: SparkSession,
    data_dir: str,
    day: date = defaults.RECOMPUTE_DAY,
    cut: date = defaults.FIRST_SEEN_CUTOFF,
) -> DataFrame:
    """Run the daily recompute from a stale first-seen table and return retention for ``day``.

    The table is built from events stored before ``cut``; the remaining events are loaded afterwards.
    """
    events = read_events(spark, data_dir)
    is_before_cutoff = is_stored_before(cut)
    warehouse = create_seeded_warehouse(spark, data_dir, *tables.RESULT_TABLES)
    import_tables(warehouse, (tables.EVENTS, events.filter(is_before_cutoff)))
    first_seen.refresh_first_seen(warehouse)
    stale_first_seen = warehouse.read(tables.FIRST_SEEN)
    import_tables(warehouse, (tables.EVENTS, events.filter(~is_before_cutoff)))

    recompute.recompute_yesterday(warehouse, defaults.RUN_TIME, day=day)

    cohort_changes = retention.count_cohort_gains_and_losses(
        stale_first_seen, warehouse.read(tables.FIRST_SEEN), day
    ).first()
    cohort_retention = warehouse.read(tables.RETENTION, [day]).drop(
        "computed_at", "month_key"
    )
    count_columns = {
        name: F.lit(count).cast("long")
        for name, count in cohort_changes.asDict().items()
    }
    return cohort_retention.withColumns(count_columns)


def purge_and_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full history, purge test events and return the old and new metric values.

    A row is ``stale`` if its date was recomputed but the row was not rewritten.
    """
    warehouse = create_seeded_warehouse(spark, data_dir, tables.EVENTS)
    recompute.recompute(warehouse, run_time=defaults.RUN_TIME)
    old_metrics = _read_published_metrics(warehouse).select(
        *METRIC_KEY, F.col("metric_value").alias("old_value")
    )

    upkeep.purge_events(warehouse)
    run = recompute.recompute_purged(
        warehouse, defaults.RUN_TIME + timedelta(seconds=1)
    )

    was_recomputed = is_in_days(
        "metric_date", [report.metric_date for report in run.dates]
    )
    is_stale = was_recomputed & (
        F.col("computed_at") == timestamp_literal(defaults.RUN_TIME)
    )
    comparison = _read_published_metrics(warehouse).join(
        old_metrics, METRIC_KEY, "left"
    )
    return comparison.select(
        *METRIC_KEY, "old_value", "metric_value", is_stale.alias("stale")
    )


def backfill_day_metrics(
    spark: SparkSession,
    data_dir: str,
    first: date = defaults.BACKFILL_FIRST,
    last: date = defaults.BACKFILL_LAST,
) -> DataFrame:
    """Backfill a date range and return the daily metrics table; days without events get zeros."""
    metrics = _backfill_and_read(spark, data_dir, tables.DAY_METRICS, first, last)
    return metrics.select(schemas.DAY_METRIC.fieldNames())


def backfill_top_movies(
    spark: SparkSession,
    data_dir: str,
    first: date = defaults.BACKFILL_FIRST,
    last: date = defaults.BACKFILL_LAST,
) -> DataFrame:
    """Backfill a date range and return the top movies table; days without views are cleared."""
    return _backfill_and_read(spark, data_dir, tables.TOP_MOVIES, first, last)


def backfill_retention(
    spark: SparkSession,
    data_dir: str,
    first: date = defaults.BACKFILL_FIRST,
    last: date = defaults.BACKFILL_LAST,
) -> DataFrame:
    """Backfill a range of cohorts and return the retention table."""
    return _backfill_and_read(spark, data_dir, tables.RETENTION, first, last)


def publish_stored_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored aggregates as is and return all published metrics."""
    warehouse = create_seeded_warehouse(spark, data_dir, *tables.RESULT_TABLES)
    recompute.publish_stored(warehouse, defaults.RUN_TIME, read_events(spark, data_dir))
    return _read_published_metrics(warehouse)


def resume_interrupted_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = defaults.FIRST_DAY,
    last: date = defaults.LAST_DAY,
    began_at: datetime = defaults.INTERRUPTED_RUN_START,
) -> DataFrame:
    """Resume an interrupted backfill and report the outcome for each date."""
    warehouse = create_seeded_warehouse(spark, data_dir, tables.METRIC_VALUES)
    events = read_events(spark, data_dir)
    return backfill(warehouse, first, last, began_at, defaults.RUN_TIME, events)


def run_scheduled_recompute(
    spark: SparkSession,
    data_dir: str,
    first_tick: datetime = defaults.FIRST_TICK,
    until: datetime = defaults.LAST_TICK,
    interval: timedelta = catch_up.DEFAULT_INTERVAL,
) -> DataFrame:
    """Recompute the previous day on each scheduled run and return the final metrics per date."""
    warehouse = create_empty_warehouse(spark)
    catch_up.run_schedule(
        warehouse, first_tick, until, interval, read_events(spark, data_dir)
    )
    return catch_up.build_daily_overview(warehouse.snapshot())


def replay_manual_recomputes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logged recompute calls and return point-in-time metrics for each call."""
    calls = read_input(spark, data_dir, "recompute_calls")
    return catch_up.process_recompute_calls(
        create_empty_warehouse(spark), calls, read_events(spark, data_dir)
    )


def run_concurrent_recomputes(
    spark: SparkSession, data_dir: str, day: date = defaults.RECOMPUTE_DAY
) -> DataFrame:
    """Run a scheduled recompute of ``day`` concurrently with ingestion and manual recomputes.

    Returns each recomputed date's final metrics and its number of inconsistent snapshots, which
    must be zero. A snapshot is inconsistent if its four tables do not reflect one complete run.
    """
    events = read_events(spark, data_dir)
    is_before_cutoff = is_stored_before(shift_day(day, 1))
    calls = as_of.validate_calls(read_input(spark, data_dir, "recompute_calls"))
    days = collect_distinct_days(
        as_of.get_latest_call_cutoffs(calls), "metric_date"
    ) | {day}

    warehouse = create_empty_warehouse(spark)
    seed_tables = read_seed_tables(spark, data_dir, *tables.RESULT_TABLES)
    import_tables(
        warehouse, (tables.EVENTS, events.filter(is_before_cutoff)), *seed_tables
    )
    first_version = warehouse.snapshot().version + 1

    def ingest_and_recompute() -> None:
        import_tables(warehouse, (tables.EVENTS, events.filter(~is_before_cutoff)))
        recompute.recompute(warehouse, days, defaults.RUN_TIME + timedelta(seconds=1))

    run_concurrently(
        spark,
        lambda: recompute.recompute(warehouse, [day], defaults.RUN_TIME),
        ingest_and_recompute,
    )

    snapshot_audit = upkeep.audit_snapshots(warehouse, first_version, days)
    return catch_up.build_daily_overview(warehouse.snapshot()).join(
        snapshot_audit, "metric_date"
    )


def _backfill_and_read(
    spark: SparkSession, data_dir: str, table: Table, first: date, last: date
) -> DataFrame:
    warehouse = create_seeded_warehouse(spark, data_dir, table)
    events = read_events(spark, data_dir)
    recompute.replace_range(warehouse, table, first, last, defaults.RUN_TIME, events)
    return warehouse.read(table).drop("month_key")


def _read_published_metrics(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(tables.METRIC_VALUES).drop("month_key")
