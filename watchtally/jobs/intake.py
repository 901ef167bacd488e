"""Ingest batches of posted requests and manage the topic they are published to.

The caller assigns batch IDs, in any order. Each batch is committed with a checksum of its
requests. Resubmitting a batch is a no-op, and reusing its ID for different requests is an error.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtally.functions.identifiers import Partitioner
from watchtally.operators import intake, messages
from watchtally.session import run_concurrently
from watchtally.sources.scratch import staged
from watchtally.sources.tables import (
    ACCEPTED_REQUESTS,
    DEAD_LETTERS,
    REJECTED_REQUESTS,
    TOPIC,
)
from watchtally.sources.warehouse import Transaction, Warehouse

# Progress keys for the topic's next offset and the first offset not yet forwarded to a broker.
_NEXT_OFFSET_KEY = "topic.next_offset"
_FORWARDED_OFFSET_KEY = "topic.forwarded_offset"


class ReusedBatchError(ValueError):
    """Raised when a batch ID is reused with different requests."""


def record_requests(warehouse: Warehouse, requests: DataFrame, batch: int) -> bool:
    """Append each request to the accepted or rejected table; return whether the batch is new."""

    def record(txn: Transaction, validated: DataFrame) -> None:
        # No shuffle needed: most requests are accepted, and the log is already in arrival order.
        accepted = intake.with_receipt(intake.filter_accepted(validated))
        run_concurrently(
            txn.spark,
            lambda: txn.append(ACCEPTED_REQUESTS, accepted, balanced=True),
            lambda: txn.append(REJECTED_REQUESTS, intake.filter_rejected(validated)),
        )

    return _ingest_batch(warehouse, "record_requests", batch, requests, record)


def publish_requests(
    warehouse: Warehouse,
    requests: DataFrame,
    batch: int,
    partitioner: Partitioner = Partitioner(),
) -> bool:
    """Publish accepted requests and quarantine rejected ones; return whether the batch is new."""

    def publish(txn: Transaction, validated: DataFrame) -> None:
        route_requests(txn, validated, partitioner)

    return _ingest_batch(warehouse, "publish_requests", batch, requests, publish)


def route_requests(
    txn: Transaction, validated: DataFrame, partitioner: Partitioner
) -> None:
    """Route validated requests to the topic, or to the rejected table with body and reason."""
    first_offset = txn.progress.get(_NEXT_OFFSET_KEY, 0)
    accepted = intake.to_topic_messages(
        intake.filter_accepted(validated), first_offset, partitioner
    )
    run_concurrently(
        txn.spark,
        lambda: _append_messages(txn, accepted),
        lambda: txn.append(REJECTED_REQUESTS, intake.filter_rejected(validated)),
    )


def repartition_topic(
    warehouse: Warehouse,
    source_topic: DataFrame,
    partitioner: Partitioner = Partitioner(),
) -> None:
    """Copy ``source_topic`` into the warehouse's empty topic, keyed and partitioned by user.

    Malformed messages go to the dead-letter table. Nothing is committed unless the output row
    counts reconcile with the source.
    """

    def rewrite(txn: Transaction) -> None:
        if txn.folders_of(TOPIC):
            raise ValueError("the warehouse's topic already has messages")
        raw_messages = source_topic.withColumn("original_value", F.col("message_value"))
        with staged(messages.decode_messages(raw_messages), "cause") as decoded:
            written_count, dead_letter_count, source_count = run_concurrently(
                txn.spark,
                lambda: _append_messages(
                    txn, messages.rekey_by_user(decoded, partitioner)
                ),
                lambda: txn.append(
                    DEAD_LETTERS, messages.get_malformed_messages(decoded)
                ).count(),
                source_topic.count,
            )
        if written_count + dead_letter_count != source_count:
            raise RuntimeError(
                f"{written_count} messages and {dead_letter_count} dead letters came of {source_count}"
            )

    warehouse.transact(rewrite)


def forward_messages(warehouse: Warehouse, send: Callable[[DataFrame], None]) -> None:
    """Pass messages appended since the last run to ``send``, with at-least-once delivery."""

    def forward(txn: Transaction) -> None:
        start = txn.progress.get(_FORWARDED_OFFSET_KEY, 0)
        end = txn.progress.get(_NEXT_OFFSET_KEY, 0)
        if start < end:
            send(txn.read(TOPIC).filter(F.col("message_offset") >= start))
            txn.progress[_FORWARDED_OFFSET_KEY] = end

    warehouse.transact(forward)


def _ingest_batch(
    warehouse: Warehouse,
    job: str,
    batch: int,
    requests: DataFrame,
    route: Callable[[Transaction, DataFrame], None],
) -> bool:
    """Parse a new batch once, stage it in shared storage partitioned by status, and route it."""
    batch_key = f"{job}.batch.{batch}"
    hashed = requests.withColumn(
        "row_hash", F.xxhash64("request_id", "received_at", "body")
    )

    def compute_checksum(df: DataFrame) -> int:
        return int(
            df.agg(F.sum(F.col("row_hash").cast("decimal(28,0)"))).first()[0] or 0
        )

    def ingest(txn: Transaction) -> bool:
        if batch_key in txn.progress:
            if compute_checksum(hashed) != txn.progress[batch_key]:
                raise ReusedBatchError(
                    f"batch {batch} was taken in before, with other requests"
                )
            return False
        with staged(intake.validate_requests(hashed), "status") as validated:
            txn.progress[batch_key], _ = run_concurrently(
                txn.spark,
                lambda: compute_checksum(validated),
                lambda: route(txn, validated),
            )
        return True

    return warehouse.transact(ingest)


def _append_messages(txn: Transaction, new_messages: DataFrame) -> int:
    """Append messages to the topic, advance its next offset and return the number written."""
    written = txn.append(TOPIC, new_messages, balanced=True)
    count, last_offset = written.agg(F.count("*"), F.max("message_offset")).first()
    if count:
        txn.progress[_NEXT_OFFSET_KEY] = last_offset + 1
    return count
