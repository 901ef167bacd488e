"""Entry points for running the end-to-end pipeline and bootstrapping a warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame

from watchtally.functions.identifiers import Partitioner
from watchtally.functions.times import utc_now
from watchtally.jobs.ingest import append_source_tables, load_backlog
from watchtally.jobs.intake import publish_requests
from watchtally.jobs.recompute import RunReport, recompute_outdated
from watchtally.jobs.running_totals import refresh_aggregates
from watchtally.sources.tables import TOPIC
from watchtally.sources.warehouse import Table, Warehouse


def requests_to_metrics(
    warehouse: Warehouse,
    requests: DataFrame,
    batch: int,
    run_time: datetime | None = None,
    partitioner: Partitioner = Partitioner(),
) -> RunReport:
    """Publish a batch of requests to the topic, ingest the events and publish updated metrics.

    Each of the three stages commits independently and is idempotent, so repeating the call after
    an interruption completes the remaining work without duplicating rows.
    """
    run_time = run_time or utc_now()
    publish_requests(warehouse, requests, batch, partitioner)
    load_backlog(warehouse, warehouse.read(TOPIC), stored_at=run_time)
    return recompute_outdated(warehouse, run_time)


def bootstrap_warehouse(
    warehouse: Warehouse, *history: tuple[Table, DataFrame]
) -> bool:
    """Import an existing deployment's events and offsets, then build and publish its aggregates.

    ``streaming.aggregates.start_take_over`` resumes from this state. History is imported only once
    per warehouse: a rerun skips the import, completes the aggregates and returns ``False``.
    """
    imported = warehouse.transact_once(
        "history", 0, lambda txn: append_source_tables(txn, *history)
    )
    refresh_aggregates(warehouse)
    return imported
