"""Load the event store from the topic or from existing tables."""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtally.frames import create_local_df
from watchtally.functions.events import all_non_empty
from watchtally.functions.times import timestamp_literal, utc_now
from watchtally.operators import messages as topic
from watchtally.operators.skew import prefilter_by_keys
from watchtally.schemas import CONSUMER_OFFSET, LONG, build_schema
from watchtally.session import run_concurrently
from watchtally.sources.scratch import staged
from watchtally.sources.tables import CONSUMER_OFFSETS, DEAD_LETTERS, EVENTS
from watchtally.sources.warehouse import Transaction, Snapshot, Table, Warehouse

# Consumer group under which the event store's offsets are committed.
STORE_CONSUMER_GROUP = "store_loader"

BACKLOG_REPORT_SCHEMA = build_schema(
    partition_id=LONG,
    start_offset=LONG,
    appended=LONG,
    quarantined=LONG,
    next_offset=LONG,
)


def import_tables(warehouse: Warehouse, *sources: tuple[Table, DataFrame]) -> None:
    """Append source rows to their tables as is, adding the store's derived columns to events."""
    warehouse.transact(lambda txn: append_source_tables(txn, *sources))


def append_source_tables(txn: Transaction, *sources: tuple[Table, DataFrame]) -> None:
    """Run the appends for ``import_tables`` within an existing transaction."""

    def make_append_task(table: Table, df: DataFrame):
        df = topic.with_store_columns(df) if table is EVENTS else df
        return lambda: txn.append(table, df)

    run_concurrently(txn.spark, *[make_append_task(table, df) for table, df in sources])


def store_messages(txn: Transaction, decoded: DataFrame, stored_at: datetime) -> None:
    """Append valid messages to the event store and malformed ones to the dead-letter table."""
    run_concurrently(
        txn.spark,
        lambda: _append_valid_events(txn, decoded, stored_at),
        lambda: txn.append(DEAD_LETTERS, topic.get_malformed_messages(decoded)),
    )


def rebuild_dead_letters(warehouse: Warehouse, messages: DataFrame) -> None:
    """Rebuild the dead-letter table from a topic's messages, keeping raw payloads for replay."""
    dead_letters = topic.get_malformed_messages(topic.decode_messages(messages))
    warehouse.transact(lambda txn: txn.replace(DEAD_LETTERS, dead_letters))


def replay_dead_letters(
    warehouse: Warehouse,
    repair: Callable[[Column], Column] = topic.repaired,
    stored_at: datetime | None = None,
) -> DataFrame:
    """Move dead letters that decode after ``repair`` to the event store, and return their events.

    The rest are left unchanged, including their original payloads. Both tables are updated in
    one commit, so no message is lost or replayed twice.
    """

    def replay(txn: Transaction) -> DataFrame:
        dead_letters = txn.read(DEAD_LETTERS)
        repaired = dead_letters.select(
            "partition_id",
            "message_offset",
            repair(F.col("message_value")).alias("message_value"),
            F.struct(*dead_letters.columns).alias("letter"),
        )
        with staged(topic.decode_messages(repaired), "cause") as decoded:
            txn.replace(
                DEAD_LETTERS, topic.get_malformed_messages(decoded).select("letter.*")
            )
            return _append_valid_events(txn, decoded, stored_at or utc_now())

    return warehouse.transact(replay)


def get_committed_offsets(
    snapshot: Snapshot, group: str = STORE_CONSUMER_GROUP
) -> dict[int, int]:
    """Return a consumer group's next offset for each partition where it has committed one."""
    group_offsets = snapshot.read(CONSUMER_OFFSETS).filter(F.col("group_name") == group)
    return dict(group_offsets.select("partition_id", "next_offset").collect())


def is_unread(offsets: Mapping[int, int]) -> Column:
    """Build a predicate matching messages at or after ``offsets``, or in any unlisted partition.

    It is pushed down to the scan, and is a balanced tree to limit its depth with many partitions.
    """
    predicates = [
        (F.col("partition_id") != partition) | (F.col("message_offset") >= offset)
        for partition, offset in offsets.items()
    ]
    while len(predicates) > 1:
        predicates = [*predicates[2:], predicates[0] & predicates[1]]
    return predicates[0] if predicates else F.lit(True)


def load_backlog(
    warehouse: Warehouse,
    messages: DataFrame,
    stored_at: datetime | None = None,
    group: str = STORE_CONSUMER_GROUP,
) -> DataFrame:
    """Store the messages that ``group`` has not consumed yet, and return a per-partition report.

    Offsets are committed atomically with the rows, so a crash loses no data and a rerun is a
    no-op. Events redelivered at a new offset are not deduplicated. Only the backlog is read, so
    the report only covers partitions with a backlog or a committed offset.
    """
    stored_at = stored_at or utc_now()
    spark = warehouse.spark

    def load(txn: Transaction) -> list[tuple]:
        # Offsets and counts are safe to collect: one row per topic partition.
        start_offsets = get_committed_offsets(txn, group)
        with staged(
            topic.decode_messages(messages.filter(is_unread(start_offsets))), "cause"
        ) as decoded:
            counts = decoded.groupBy("partition_id").agg(
                F.count_if(F.col("cause").isNull()),
                F.count("cause"),
                F.max("message_offset") + 1,
            )
            partition_stats = {
                partition: stats for partition, *stats in counts.collect()
            }
            if partition_stats:
                store_messages(txn, decoded, stored_at)
                new_offsets = [
                    (group, partition, stats[-1])
                    for partition, stats in partition_stats.items()
                ]
                is_updated = (F.col("group_name") == group) & F.col(
                    "partition_id"
                ).isin(list(partition_stats))
                unchanged = txn.read(CONSUMER_OFFSETS).filter(~is_updated)
                txn.replace(
                    CONSUMER_OFFSETS,
                    unchanged.unionByName(
                        create_local_df(spark, new_offsets, CONSUMER_OFFSET)
                    ),
                )
        start_offsets = dict.fromkeys(partition_stats, 0) | start_offsets
        return [
            (p, offset, *partition_stats.get(p, (0, 0, offset)))
            for p, offset in start_offsets.items()
        ]

    return create_local_df(spark, warehouse.transact(load), BACKLOG_REPORT_SCHEMA)


def with_redelivery_counts(
    report: DataFrame, before: Snapshot, after: Snapshot
) -> DataFrame:
    """Extend a backlog report with the count of appended events whose ID was already stored.

    ``before`` and ``after`` are the pre-load and post-load snapshots. This scans every stored
    event ID, so it is kept separate from the load.
    """
    appended = after.read_since(EVENTS, before).filter(all_non_empty("event_id"))
    existing_ids = (
        prefilter_by_keys(before.read(EVENTS), appended, ["event_id"])
        .select("event_id")
        .distinct()
    )
    redelivered = (
        appended.groupBy("partition_id", "event_id")
        .count()
        .join(existing_ids, "event_id")
        .groupBy("partition_id")
        .agg(F.sum("count").alias("redelivered"))
    )
    return (
        report.join(redelivered, "partition_id", "left")
        .fillna(0, ["redelivered"])
        .select(
            "partition_id",
            "start_offset",
            "appended",
            "quarantined",
            "redelivered",
            "next_offset",
        )
    )


def _append_valid_events(
    txn: Transaction, decoded: DataFrame, stored_at: datetime
) -> DataFrame:
    events = topic.with_store_columns(topic.get_decoded_events(decoded))
    return txn.append(
        EVENTS, events.withColumn("stored_at", timestamp_literal(stored_at))
    )
