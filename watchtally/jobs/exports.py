"""Export events and metrics to downstream systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtally import schemas
from watchtally.frames import repartition_for_write
from watchtally.operators import inspection, messages
from watchtally.schemas import DATE, EVENT_FIELDS, LONG, build_schema
from watchtally.session import run_concurrently
from watchtally.sources.json_lines import (
    compute_fingerprint,
    read_json_lines,
    write_json_lines,
)
from watchtally.sources.tables import BINARY_MESSAGES, UNENCODABLE_EVENTS
from watchtally.sources.warehouse import Transaction, Warehouse

ARCHIVED_EVENT_SCHEMA = build_schema(schemas.EVENT, event_day=DATE)
EXPORTED_METRIC_SCHEMA = build_schema(
    build_schema(place=LONG), schemas.PUBLISHED_METRIC
)


def archive_events(events: DataFrame, path: str) -> DataFrame:
    """Write events to a new JSON Lines archive partitioned by day, and return the reloaded rows.

    Raises ``RuntimeError`` if the reloaded row count or checksum differs from the input.
    """
    spark = events.sparkSession
    df = events.select(*EVENT_FIELDS, "event_day")
    write_json_lines(
        repartition_for_write(df, ["event_day"], ways=4),
        path,
        partition_by=["event_day"],
    )
    reloaded = read_archive(spark, path)
    expected, actual = run_concurrently(
        spark, lambda: compute_fingerprint(df), lambda: compute_fingerprint(reloaded)
    )
    if expected != actual:
        raise RuntimeError(
            f"{path} holds {actual} instead of {expected} (rows, checksum)"
        )
    return reloaded


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read archived events, including the ``event_day`` partition column."""
    return read_json_lines(spark, path, ARCHIVED_EVENT_SCHEMA)


def export_metrics(metrics: DataFrame, path: str) -> DataFrame:
    """Write published metrics to a new directory in listing order, and return the reloaded rows."""
    write_json_lines(inspection.number_metrics(metrics).orderBy("place"), path)
    return read_json_lines(metrics.sparkSession, path, EXPORTED_METRIC_SCHEMA)


def encode_binary(warehouse: Warehouse, events: DataFrame) -> None:
    """Rebuild the binary message table, quarantining events that do not fit the Protobuf schema."""
    events_with_codes = messages.with_enum_codes(events)
    is_encodable = F.col("cause").isNull()
    encoded = events_with_codes.filter(is_encodable).withColumns(
        {"message_key": F.col("user_id"), "message": messages.encode_protobuf()}
    )

    def write(txn: Transaction) -> None:
        run_concurrently(
            txn.spark,
            lambda: txn.replace(BINARY_MESSAGES, encoded, balanced=True),
            lambda: txn.replace(
                UNENCODABLE_EVENTS, events_with_codes.filter(~is_encodable)
            ),
        )

    warehouse.transact(write)
