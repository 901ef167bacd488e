"""Kafka source and sink for the event topic, with a file stream as an alternative source.

Reading from and writing to Kafka requires Spark's ``spark-sql-kafka-0-10`` package.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchtally.functions.times import to_epoch_ms, utc_time

EVENT_TOPIC = "movie-events"

# Default micro-batch size limit, in bytes per cluster core.
BATCH_BYTES_PER_CORE = 64 << 20

# Estimated message size, needed because the Kafka source limits batches by message count.
_MESSAGE_BYTES = 256


def read_kafka_stream(
    spark: SparkSession,
    servers: str,
    topic: str = EVENT_TOPIC,
    starting_offsets: str = "earliest",
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream topic messages from ``starting_offsets``, unless resuming from a checkpoint.

    Reads are spread across all cores regardless of the topic's partition count. A large backlog
    is processed in micro-batches of about ``batch_bytes``.
    """
    records = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option(
            "maxOffsetsPerTrigger",
            max(_max_batch_bytes(spark, batch_bytes) // _MESSAGE_BYTES, 1),
        )
        .option("minPartitions", spark.sparkContext.defaultParallelism)
        .load()
    )
    return from_kafka_records(records)


def write_kafka(messages: DataFrame, servers: str, topic: str = EVENT_TOPIC) -> None:
    """Write messages to the topic with at-least-once delivery and ``acks=all``."""
    (
        to_kafka_records(messages)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("kafka.acks", "all")
        .option("topic", topic)
        .save()
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the topic message schema."""
    return records.select(
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("message_offset"),
        utc_time(F.unix_millis("timestamp")).alias("message_time"),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("message_value"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert topic messages to records for Spark's Kafka sink.

    The broker orders each partition by arrival. Only per-key ordering matters, so keys are
    distributed across tasks and each key's messages are sent in offset order.
    """
    return (
        messages.repartition("message_key")
        .sortWithinPartitions("partition_id", "message_offset")
        .select(
            F.col("partition_id").cast("int").alias("partition"),
            F.timestamp_millis(to_epoch_ms("message_time")).alias("timestamp"),
            F.col("message_key").alias("key"),
            F.col("message_value").alias("value"),
        )
    )


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories, oldest first.

    Each micro-batch reads at most ``batch_bytes``, or a single file that exceeds the limit.
    """
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("maxBytesPerTrigger", _max_batch_bytes(spark, batch_bytes))
        .parquet(path)
    )


def _max_batch_bytes(spark: SparkSession, batch_bytes: int | None) -> int:
    return batch_bytes or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
