"""Maintenance jobs for the event store and its derived tables."""

from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtally.functions.events import with_event_day
from watchtally.functions.times import collect_distinct_days
from watchtally.operators import publishing, quality, retention
from watchtally.operators.skew import prefilter_by_keys
from watchtally.sources.tables import (
    ALL_TABLES,
    EVENTS,
    EVENTS_BY_ID,
    PURGED_DATES,
    RESULT_TABLES,
)
from watchtally.sources.warehouse import Transaction, Snapshot, Table, Warehouse

# ID prefix of events posted by delivery tests.
TEST_EVENT_PREFIX = "test_event_"

_PROCESSED_KEY_PREFIX = "events.processed_by."


def purge_events(warehouse: Warehouse, id_prefix: str = TEST_EVENT_PREFIX) -> DataFrame:
    """Delete events by ID prefix, and return deleted and remaining counts per day.

    Only partitions with matching events are rewritten, and loads may run concurrently. The same
    commit records the dates and cohorts that need to be recomputed.
    """
    if not id_prefix:
        raise ValueError("an empty prefix would delete every event")
    matches_prefix = F.col("event_id").startswith(id_prefix)

    def purge(txn: Transaction) -> Transaction:
        deleted = txn.delete(EVENTS, matches_prefix)
        if deleted is not None:
            txn.append(PURGED_DATES, _get_affected_dates(deleted, txn), balanced=True)
        return txn

    txn = warehouse.transact(purge)
    counts_before = txn.base.read(EVENTS).groupBy("event_day").count()
    counts_after = (
        txn.read(EVENTS)
        .groupBy("event_day")
        .agg(
            F.count("*").alias("remaining"),
            F.count_distinct("user_id").alias("users_remaining"),
        )
    )
    return (
        counts_before.join(counts_after, "event_day", "left")
        .fillna(0)
        .select(
            "event_day",
            (F.col("count") - F.col("remaining")).alias("deleted"),
            "remaining",
            "users_remaining",
        )
    )


def mark_processed(txn: Transaction, job: str) -> None:
    """Record that an incremental job has processed all events in its base snapshot."""
    txn.progress[_PROCESSED_KEY_PREFIX + job] = txn.version


def get_last_processed_snapshot(snapshot: Snapshot, job: str) -> Snapshot | None:
    """Return the snapshot that a job last marked as processed, or ``None`` if it has never run."""
    version = snapshot.progress.get(_PROCESSED_KEY_PREFIX + job)
    return None if version is None else snapshot.warehouse.snapshot(version)


def was_purged(snapshot: Snapshot, since: Snapshot) -> bool:
    """Return whether any events were purged after the ``since`` snapshot."""
    return snapshot.folders_of(PURGED_DATES) != since.folders_of(PURGED_DATES)


def purged_dates(snapshot: Snapshot, since: Snapshot | None = None) -> set[date]:
    """Return the metric and cohort dates affected by all purges, or by those after ``since``."""
    since = since or snapshot.warehouse.snapshot(0)
    if not was_purged(snapshot, since):
        return set()
    return collect_distinct_days(
        snapshot.read_since(PURGED_DATES, since), "metric_date"
    )


def deduplicate_by_id(warehouse: Warehouse, events: DataFrame) -> None:
    """Rebuild the deduplicated copy of the event store, with one row per event ID."""
    deduplicated = with_event_day(quality.deduplicate_events(events))
    warehouse.transact(lambda txn: txn.replace(EVENTS_BY_ID, deduplicated))


def audit_snapshots(
    warehouse: Warehouse, first_version: int, days: Collection[date] | None = None
) -> DataFrame:
    """Count inconsistent snapshots per recomputed date, from ``first_version`` onwards.

    A snapshot is inconsistent if readers would see a mix of results from different runs.
    """
    versions = range(first_version, warehouse.snapshot().version + 1)
    snapshots = [warehouse.snapshot(version) for version in versions]

    def read_history(table: Table) -> DataFrame:
        snapshot_dfs = [
            s.read(table, days).withColumn("snapshot", F.lit(s.version))
            for s in snapshots
        ]
        return reduce(DataFrame.union, snapshot_dfs)

    return publishing.count_inconsistent_snapshots(*map(read_history, RESULT_TABLES))


def compact(warehouse: Warehouse, max_folders: int = 1) -> None:
    """Compact the small files left by streaming writes, using one commit per table."""
    for table in ALL_TABLES.values():
        warehouse.transact(lambda txn, table=table: txn.compact(table, max_folders))


def find_unused_folders(warehouse: Warehouse, oldest_retained: Snapshot) -> list[str]:
    """List write folders unused by any incremental job or snapshot from ``oldest_retained`` on.

    These come from overwritten rows and failed runs, but also from runs still in progress, so
    only delete folders older than the longest job duration.
    """
    latest = warehouse.snapshot()
    processed_versions = [
        version
        for key, version in latest.progress.items()
        if key.startswith(_PROCESSED_KEY_PREFIX)
    ]
    snapshots = map(
        warehouse.snapshot,
        {*processed_versions, *range(oldest_retained.version, latest.version + 1)},
    )
    referenced = {
        "/".join(folder.split("/")[:2])
        for snapshot in snapshots
        for folder in snapshot.folders
    }
    root = warehouse.root
    write_folders = [
        folder for table in ALL_TABLES for folder in root.matching(f"{table}/write=*")
    ]
    return [root.path(folder) for folder in write_folders if folder not in referenced]


def _get_affected_dates(deleted: DataFrame, after: Snapshot) -> DataFrame:
    """Return deleted events' dates, plus the old and new cohorts of users losing an early event."""
    remaining = prefilter_by_keys(
        after.read(EVENTS).select("user_id", "event_day"), deleted, ["user_id"]
    )
    deleted_days = deleted.select("user_id", F.col("event_day").alias("lost_day"))
    users = (
        remaining.unionByName(deleted_days, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(F.min("event_day").alias("first_day"), F.min("lost_day").alias("lost_day"))
    )
    # A user's previous cohort date is the date of a deleted event, so it is already included.
    cohorts = users.filter(
        F.datediff("lost_day", "first_day") <= retention.HORIZON_DAYS
    )
    return (
        deleted_days.select("lost_day")
        .union(cohorts.select("first_day"))
        .distinct()
        .toDF("metric_date")
    )
