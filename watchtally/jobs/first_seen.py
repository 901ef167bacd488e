"""Maintain each user's first and last active day, so cohorts avoid a full history scan.

Whether a user is new on a date depends on every earlier event. With this table, a recompute
only reads one row per user plus the events stored since the last refresh.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtally.jobs.upkeep import (
    get_last_processed_snapshot,
    mark_processed,
    was_purged,
)
from watchtally.operators import retention
from watchtally.sources.tables import EVENTS, FIRST_SEEN
from watchtally.sources.warehouse import Transaction, Snapshot, Warehouse

_JOB = "first_seen"


def merge_first_seen(warehouse: Warehouse, new_events: DataFrame) -> DataFrame:
    """Merge new events into the first-seen table, and return users who are new or changed cohort.

    The merge is idempotent. It does not rescan earlier events and only rewrites partitions that
    contain changed users.
    """

    def merge(txn: Transaction) -> Transaction:
        _upsert_first_seen(txn, new_events)
        return txn

    txn = warehouse.transact(merge)
    return retention.find_cohort_reassignments(
        txn.base.read(FIRST_SEEN), txn.read(FIRST_SEEN)
    )


def refresh_first_seen(warehouse: Warehouse) -> None:
    """Refresh the table incrementally, or rebuild it on the first run or after a purge."""

    def refresh(txn: Transaction) -> None:
        last_processed = get_last_processed_snapshot(txn, _JOB)
        if last_processed is None or was_purged(txn, last_processed):
            txn.replace(FIRST_SEEN, retention.first_seen(txn.read(EVENTS)))
        elif last_processed.folders_of(EVENTS) != txn.folders_of(EVENTS):
            _upsert_first_seen(txn, txn.read_since(EVENTS, last_processed))
        else:
            return
        mark_processed(txn, _JOB)

    warehouse.transact(refresh)


def get_first_seen_days(snapshot: Snapshot) -> DataFrame | None:
    """Return each user's ``first_day`` as of a snapshot, even if the first-seen table is stale.

    Returns ``None`` if the table was never refreshed or events were purged since the last refresh.
    """
    last_processed = get_last_processed_snapshot(snapshot, _JOB)
    if last_processed is None or was_purged(snapshot, last_processed):
        return None
    new_events = snapshot.read_since(EVENTS, last_processed).select(
        "user_id", "event_day"
    )
    user_days = (
        snapshot.read(FIRST_SEEN).select("user_id", "first_day").union(new_events)
    )
    return user_days.groupBy("user_id").agg(F.min("first_day").alias("first_day"))


def _upsert_first_seen(txn: Transaction, events: DataFrame) -> None:
    txn.upsert(FIRST_SEEN, retention.first_seen_changes(txn.read(FIRST_SEEN), events))
