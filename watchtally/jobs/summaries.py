"""Maintain daily user sketches, so estimates do not need to rescan events."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from watchtally.functions.events import filter_days
from watchtally.operators import sketches
from watchtally.sources.tables import OVERLAP_SKETCHES, REACH_SKETCHES
from watchtally.sources.warehouse import Warehouse


def summarise_reach(
    warehouse: Warehouse, events: DataFrame, days: Collection[date] | None = None
) -> None:
    """Store the HyperLogLog sketches used by ``estimate_reach``, for some or all days."""
    hll_sketches = sketches.reach_sketches(filter_days(events, days))
    warehouse.transact(lambda txn: txn.replace(REACH_SKETCHES, hll_sketches, days))


def summarise_overlap(
    warehouse: Warehouse, events: DataFrame, days: Collection[date] | None = None
) -> None:
    """Store the theta sketches used by ``estimate_returning_users``, for some or all days."""
    theta_sketches = sketches.overlap_sketches(filter_days(events, days))
    warehouse.transact(lambda txn: txn.replace(OVERLAP_SKETCHES, theta_sketches, days))
