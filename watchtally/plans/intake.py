"""Ingestion queries, from HTTP requests through the message topic to the event store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtally.functions.identifiers import Partitioner
from watchtally.jobs import end_to_end, ingest
from watchtally.jobs import intake as intake_jobs
from watchtally.operators import intake, messages, quality
from watchtally.plans import defaults
from watchtally.plans.workspace import create_empty_warehouse, create_seeded_warehouse
from watchtally.schemas import ACCEPTED_EVENT, EVENT_FIELDS
from watchtally.sources import tables
from watchtally.sources.inputs import read_events, read_input
from watchtally.sources.scratch import materialise


def request_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request and return its acceptance or rejection response."""
    warehouse = create_empty_warehouse(spark)
    intake_jobs.record_requests(
        warehouse, read_input(spark, data_dir, "event_requests"), batch=0
    )
    read_table = warehouse.snapshot().read
    return intake.build_responses(
        read_table(tables.ACCEPTED_REQUESTS), read_table(tables.REJECTED_REQUESTS)
    )


def acceptance_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store accepted events and return the JSON receipt for each one."""
    warehouse = create_empty_warehouse(spark)
    intake_jobs.record_requests(
        warehouse, read_input(spark, data_dir, "event_requests"), batch=0
    )
    client_event_id = F.when(F.col("id_given"), F.col("event_id")).alias("given_id")
    accepted = warehouse.read(tables.ACCEPTED_REQUESTS)
    return accepted.select("request_id", client_event_id, "timestamp_utc", "receipt")


def publish_event_messages(
    spark: SparkSession,
    data_dir: str,
    partitions: int = Partitioner.partitions,
    key_hash: str = Partitioner.key_hash,
) -> DataFrame:
    """Publish accepted requests to the topic and return each message with its parsed fields."""
    warehouse = create_empty_warehouse(spark)
    requests = read_input(spark, data_dir, "event_requests")
    intake_jobs.publish_requests(
        warehouse, requests, 0, Partitioner(partitions, key_hash)
    )
    parsed = warehouse.read(tables.TOPIC).withColumn(
        "event", F.from_json("message_value", ACCEPTED_EVENT)
    )
    return parsed.select(
        "request_id",
        "partition_id",
        "message_key",
        "message_value",
        F.when(F.col("id_given"), F.col("event.event_id")).alias("given_id"),
        *[
            f"event.{name}"
            for name in EVENT_FIELDS
            if name not in ("event_id", "user_id")
        ],
    )


def repartition_topic(
    spark: SparkSession,
    data_dir: str,
    partitions: int = Partitioner.partitions,
    key_hash: str = Partitioner.key_hash,
) -> DataFrame:
    """Repartition the topic by user and return each message's old and new partition and offset."""
    warehouse = create_empty_warehouse(spark)
    old_topic = read_input(spark, data_dir, "topic_messages")
    intake_jobs.repartition_topic(
        warehouse, old_topic, Partitioner(partitions, key_hash)
    )
    return warehouse.read(tables.TOPIC).selectExpr(
        "old_partition AS partition_id",
        "old_offset AS message_offset",
        "message_key AS new_key",
        "partition_id AS new_partition",
        "message_offset AS new_offset",
        "message_time",
        "message_value",
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode topic messages into events without storing them; missing fields default to '' or 0."""
    topic = read_input(spark, data_dir, "topic_messages")
    return messages.get_decoded_events(messages.decode_messages(topic))


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write messages that cannot be ingested to the dead-letter table, with the failure reason."""
    warehouse = create_empty_warehouse(spark)
    ingest.rebuild_dead_letters(
        warehouse, read_input(spark, data_dir, "topic_messages")
    )
    return warehouse.read(tables.DEAD_LETTERS).drop("message_time")


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair dead letters caused by known client errors and store the recovered events."""
    warehouse = create_empty_warehouse(spark)
    ingest.rebuild_dead_letters(
        warehouse, read_input(spark, data_dir, "topic_messages")
    )
    recovered = ingest.replay_dead_letters(warehouse)
    return recovered.select(
        "partition_id", "message_offset", *EVENT_FIELDS, "event_day"
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of unread messages per consumer group and partition."""
    offsets = read_input(spark, data_dir, "consumer_offsets")
    return messages.consumer_lag(read_input(spark, data_dir, "topic_messages"), offsets)


def resume_ingest_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic backlog into the existing event store and return a per-partition report."""
    warehouse = create_seeded_warehouse(
        spark, data_dir, tables.EVENTS, tables.CONSUMER_OFFSETS
    )
    initial_snapshot = warehouse.snapshot()
    topic = read_input(spark, data_dir, "topic_messages")
    report = ingest.load_backlog(warehouse, topic)
    report = report.join(topic.select("partition_id").distinct(), "partition_id")
    return ingest.with_redelivery_counts(report, initial_snapshot, warehouse.snapshot())


def requests_to_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on an empty warehouse, from raw requests to published metrics."""
    warehouse = create_empty_warehouse(spark)
    requests = read_input(spark, data_dir, "event_requests")
    end_to_end.requests_to_metrics(
        warehouse, requests, batch=0, run_time=defaults.RUN_TIME
    )
    return warehouse.read(tables.METRIC_VALUES).select(
        "metric_date", "metric_name", "metric_value"
    )


def verify_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that each accepted event with a client-supplied id was stored unchanged."""
    validated = intake.validate_requests(read_input(spark, data_dir, "event_requests"))
    sent = (
        intake.filter_accepted(validated)
        .filter("id_given")
        .select("request_id", *quality.DELIVERY_FIELDS)
    )
    return quality.reconcile_deliveries(
        materialise(sent, "sent"), read_events(spark, data_dir)
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields and JSON types of topic messages with the registered schema."""
    return messages.detect_schema_drift(read_input(spark, data_dir, "topic_messages"))


def audit_topic_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each key's messages are in a single topic partition and in timestamp order."""
    return messages.audit_message_order(read_input(spark, data_dir, "topic_messages"))
