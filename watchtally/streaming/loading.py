"""Streaming ingestion jobs: requests to the topic, and messages to the event store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchtally.functions.events import with_event_day
from watchtally.functions.identifiers import Partitioner
from watchtally.functions.times import collect_distinct_days, utc_now
from watchtally.jobs.ingest import store_messages
from watchtally.jobs.intake import route_requests
from watchtally.operators import intake
from watchtally.operators.messages import decode_messages
from watchtally.schemas import EVENT_FIELDS
from watchtally.session import run_concurrently
from watchtally.sources.tables import DISTINCT_EVENTS, REQUEST_OUTCOMES
from watchtally.sources.warehouse import Transaction, Warehouse
from watchtally.streaming.runner import is_new_group, start_job, with_batch_time


def start_intake(
    requests: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    partitioner: Partitioner = Partitioner(),
) -> StreamingQuery:
    """Route requests to the topic or the rejected requests table, and count outcomes per day."""

    def process_batch(txn: Transaction, validated_df: DataFrame) -> None:
        run_concurrently(
            txn.spark,
            lambda: route_requests(txn, validated_df, partitioner),
            lambda: _update_outcome_counts(txn, validated_df),
        )

    return start_job(
        "intake", intake.validate_requests(requests), warehouse, process_batch, interval
    )


def start_ingest(
    messages: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append decodable messages to the event store and the rest to the dead-letter table."""

    def process_batch(txn: Transaction, decoded_df: DataFrame) -> None:
        store_messages(txn, decoded_df, stored_at=utc_now())

    return start_job(
        "ingest", decode_messages(messages), warehouse, process_batch, interval
    )


def start_deduplication(
    events: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append each distinct event once, dropping duplicates regardless of how late they arrive."""
    grouped_events = with_batch_time(events).groupBy(*EVENT_FIELDS)
    deduplicated_df = grouped_events.agg(is_new_group().alias("is_new")).filter(
        "is_new"
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.append(DISTINCT_EVENTS, with_event_day(batch_df))

    return start_job(
        "deduplication",
        deduplicated_df,
        warehouse,
        process_batch,
        interval,
        cache=False,
    )


def _update_outcome_counts(txn: Transaction, validated_df: DataFrame) -> None:
    days = collect_distinct_days(validated_df, "received_day")
    new_counts_df = intake.count_outcomes(validated_df)
    totals_df = (
        new_counts_df.unionByName(
            txn.read(REQUEST_OUTCOMES, days).select(new_counts_df.columns)
        )
        .groupBy("received_day", "outcome")
        .agg(
            F.sum("requests").alias("requests"),
            F.min("first_request_id").alias("first_request_id"),
        )
    )
    txn.replace(REQUEST_OUTCOMES, totals_df, days)
