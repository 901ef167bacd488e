"""Recompute dates: overwrite their three aggregates, read them back and publish the metrics.

``events`` defaults to the warehouse's event store as of the run's base snapshot. Concurrent runs
are isolated: the later one to commit retries against events that are at least as recent.
"""

import logging
import time
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from watchtally.functions.times import (
    date_range,
    collect_distinct_days,
    require_day,
    shift_day,
    timestamp_literal,
    utc_now,
)
from watchtally.jobs import first_seen, upkeep
from watchtally.operators import daily, publishing, retention
from watchtally.session import run_concurrently
from watchtally.sources.tables import (
    DAY_METRICS,
    EVENTS,
    METRIC_VALUES,
    RETENTION,
    TOP_MOVIES,
)
from watchtally.sources.warehouse import (
    Transaction,
    Snapshot,
    Table,
    Warehouse,
    parse_partition_days,
)

log = logging.getLogger(__name__)

# Maps each aggregate table to the operator that computes some or all of its dates from events.
AGGREGATES = {
    DAY_METRICS: daily.day_metrics,
    TOP_MOVIES: daily.top_movies,
    RETENTION: retention.retention_cohorts,
}

# A scheduled run recomputes the date of its run time minus this lag.
SCHEDULE_LAG = timedelta(hours=24)


@dataclass(frozen=True)
class DateReport:
    """Run result for one date. If ``problem`` is set, none of its metrics were published."""

    metric_date: date
    records: int | None
    dau: int | None
    metrics: int
    problem: str | None


@dataclass(frozen=True)
class RunReport:
    """Per-date results and duration of a run."""

    dates: list[DateReport]
    seconds: float

    @property
    def failed(self) -> list[DateReport]:
        """Reports for the dates that could not be published."""
        return [report for report in self.dates if report.problem]


def recompute(
    warehouse: Warehouse,
    days: Collection[date] | None = None,
    run_time: datetime | None = None,
    events: DataFrame | None = None,
) -> RunReport:
    """Recompute and publish the given dates, or the full history, in one commit."""
    return commit_and_report(
        warehouse, lambda txn: _recompute(txn, days, run_time, events)
    )


def recompute_date(
    warehouse: Warehouse,
    date_str: str | None,
    run_time: datetime | None = None,
    events: DataFrame | None = None,
) -> RunReport:
    """Recompute one YYYY-MM-DD date, raising ``ValueError`` if it is missing or malformed."""
    return recompute(warehouse, [require_day(date_str)], run_time, events)


def recompute_yesterday(
    warehouse: Warehouse,
    now: datetime | None = None,
    earlier_days: int = 0,
    day: date | None = None,
) -> RunReport:
    """Run the scheduled recompute for ``day`` and the ``earlier_days`` days before it.

    ``day`` defaults to the date 24 hours ago. Cost scales with those days' events and the number
    of users, not the length of the history. Day-7 retention is only complete if ``earlier_days``
    is at least 7.
    """
    now = now or utc_now()
    yesterday = day or (now - SCHEDULE_LAG).date()
    first_seen.refresh_first_seen(warehouse)
    return recompute(
        warehouse, date_range(shift_day(yesterday, -earlier_days), yesterday), now
    )


def recompute_outdated(
    warehouse: Warehouse, run_time: datetime | None = None
) -> RunReport:
    """Recompute the dates and cohorts affected by events stored since this job last ran.

    This includes cohorts that lose a user to a late-arriving event and dates changed by a purge.
    The first run covers the full history.
    """
    job = "recompute_outdated"
    if upkeep.get_last_processed_snapshot(warehouse.snapshot(), job):
        first_seen.refresh_first_seen(warehouse)

    def run_job(txn: Transaction) -> list[DateReport]:
        last_processed = upkeep.get_last_processed_snapshot(txn, job)
        upkeep.mark_processed(txn, job)
        days = _get_affected_days(last_processed, txn) if last_processed else None
        return _recompute(txn, days, run_time)

    return commit_and_report(warehouse, run_job)


def recompute_purged(
    warehouse: Warehouse, run_time: datetime | None = None
) -> RunReport:
    """Recompute the dates and cohorts affected by purges since this job last ran.

    A day with no remaining events is published with zeros.
    """
    job = "recompute_purged"

    def run_job(txn: Transaction) -> list[DateReport]:
        days = upkeep.purged_dates(txn, upkeep.get_last_processed_snapshot(txn, job))
        if not days:
            return []
        upkeep.mark_processed(txn, job)
        return _recompute(txn, days, run_time)

    return commit_and_report(warehouse, run_job)


def replace_range(
    warehouse: Warehouse,
    table: Table,
    start_date: date,
    end_date: date,
    run_time: datetime | None = None,
    events: DataFrame | None = None,
) -> None:
    """Recompute a date range in one aggregate table, without publishing."""
    days = date_range(start_date, end_date)

    def run_job(txn: Transaction) -> None:
        df = with_computed_at(
            _compute_aggregate(txn, table, days, events), run_time or utc_now()
        )
        txn.replace(table, df, days)

    warehouse.transact(run_job)


def publish_stored(
    warehouse: Warehouse,
    run_time: datetime | None = None,
    events: DataFrame | None = None,
) -> RunReport:
    """Publish the latest stored version of every date in the aggregate tables."""

    def run_job(txn: Transaction) -> list[DateReport]:
        aggregates = [txn.read(table) for table in AGGREGATES]
        metrics = publishing.get_stored_metrics(
            *aggregates, resolve_events(txn, events)
        )
        return publish(txn, with_computed_at(metrics, run_time or utc_now()), None)

    return commit_and_report(warehouse, run_job)


def resolve_events(snapshot: Snapshot, events: DataFrame | None) -> DataFrame:
    """Return ``events`` if provided, otherwise read the snapshot's event store."""
    return snapshot.read(EVENTS) if events is None else events


def with_computed_at(df: DataFrame, run_time: datetime) -> DataFrame:
    """Add a ``computed_at`` column set to ``run_time``."""
    return df.withColumn("computed_at", timestamp_literal(run_time))


def replace_aggregates(
    txn: Transaction, aggregates: dict[Table, DataFrame], days: Collection[date] | None
) -> None:
    """Concurrently overwrite ``days``, or the entire tables, with timestamped aggregates."""
    write_tasks = [
        partial(txn.replace, table, df, days) for table, df in aggregates.items()
    ]
    run_concurrently(txn.spark, *write_tasks)


def publish_aggregates(
    txn: Transaction, days: Collection[date] | None
) -> list[DateReport]:
    """Read back newly written aggregates and publish them with their own ``computed_at``."""
    aggregates = [txn.read(table, days) for table in AGGREGATES]
    return publish(txn, publishing.unpivot_metrics(*aggregates, "computed_at"), days)


def publish(
    txn: Transaction,
    metrics: DataFrame,
    days: Collection[date] | None,
    updates: DataFrame | None = None,
) -> list[DateReport]:
    """Upsert timestamped metrics for ``days``, atomically per date, and return per-date reports.

    When publishing several runs at once, ``metrics`` holds the last run's metrics and ``updates``
    holds the net result of all runs.
    """
    current = txn.read(METRIC_VALUES, days)
    merged = publishing.upsert_metrics(current, metrics if updates is None else updates)
    summaries, _ = run_concurrently(
        txn.spark,
        publishing.summarize_dates(metrics).collect,
        partial(txn.replace, METRIC_VALUES, merged, days),
    )
    reports = [
        DateReport(*row) for row in sorted(summaries, key=lambda row: row.metric_date)
    ]
    for report in reports:
        if report.problem:
            log.warning(
                "%s cannot be published: %s", report.metric_date, report.problem
            )
    return reports


def commit_and_report(
    warehouse: Warehouse, run_job: Callable[[Transaction], list[DateReport]]
) -> RunReport:
    """Execute ``run_job`` in a transaction and log its date reports with the elapsed time."""
    start_time = time.monotonic()
    run_report = RunReport(warehouse.transact(run_job), time.monotonic() - start_time)
    for date_report in run_report.dates:
        log.info(
            "date=%s records=%s dau=%s duration=%.3fs",
            date_report.metric_date,
            date_report.records,
            date_report.dau,
            run_report.seconds,
        )
    return run_report


def _recompute(
    txn: Transaction,
    days: Collection[date] | None,
    run_time: datetime | None,
    events: DataFrame | None = None,
) -> list[DateReport]:
    computed_at = run_time or utc_now()
    aggregates = {
        table: with_computed_at(
            _compute_aggregate(txn, table, days, events), computed_at
        )
        for table in AGGREGATES
    }
    replace_aggregates(txn, aggregates, days)
    reports = publish_aggregates(txn, days)
    if days is None and events is None:
        # Fully purged days no longer appear in the event store, but their stale metrics remain.
        if empty_days := upkeep.purged_dates(txn) - parse_partition_days(
            txn.folders_of(EVENTS)
        ):
            reports += _recompute(txn, empty_days, computed_at)
    return sorted(reports, key=lambda report: report.metric_date)


def _get_affected_days(previous: Snapshot, current: Snapshot) -> set[date]:
    new_events = current.read_since(EVENTS, previous)
    first_days = first_seen.get_first_seen_days(previous)
    if first_days is None:
        first_days = retention.first_seen(previous.read(EVENTS))
    cohorts = retention.find_affected_cohorts(first_days, new_events)
    days = collect_distinct_days(
        new_events.select("event_day").union(cohorts), "event_day"
    )
    return days | upkeep.purged_dates(current, previous)


def _compute_aggregate(
    snapshot: Snapshot,
    table: Table,
    days: Collection[date] | None,
    events: DataFrame | None,
) -> DataFrame:
    """Compute an aggregate for some or all dates, pruning event partitions where possible."""
    if days is not None and events is None:
        if table is not RETENTION:
            return AGGREGATES[table](snapshot.read(EVENTS, days), days)
        first_days = first_seen.get_first_seen_days(snapshot)
        if first_days is not None:
            observation_events = snapshot.read(
                EVENTS, retention.get_observation_days(days)
            )
            return retention.compute_retention_for_cohorts(
                observation_events, first_days, days
            )
    return AGGREGATES[table](resolve_events(snapshot, events), days)
