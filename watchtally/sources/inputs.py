"""Readers for the input tables, each a Parquet file or directory under the data directory."""

from pyspark.sql import DataFrame, SparkSession

from watchtally import schemas
from watchtally.functions.events import with_event_day

INPUT_SCHEMAS = {
    "event_requests": schemas.REQUEST,
    "topic_messages": schemas.TOPIC_MESSAGE,
    "consumer_offsets": schemas.CONSUMER_OFFSET,
    "raw_events": schemas.RAW_EVENT,
    "recompute_calls": schemas.RECOMPUTE_CALL,
    "stored_day_metrics": schemas.DAY_METRIC,
    "stored_top_movies": schemas.TOP_MOVIE,
    "stored_retention": schemas.RETENTION,
    "stored_metric_values": schemas.PUBLISHED_METRIC,
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw events and add the UTC event day that the operators expect."""
    return with_event_day(read_input(spark, data_dir, "raw_events"))
