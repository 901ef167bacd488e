"""JSON Lines exports that preserve strings, nulls and numeric precision."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}


def write_json_lines(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write one JSON object per row to a new directory, failing if it already exists."""
    df.write.options(**_JSON_OPTIONS).partitionBy(list(partition_by)).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a JSON Lines export, failing on any record that does not match the schema."""
    return (
        spark.read.schema(schema).options(**_JSON_OPTIONS, mode="FAILFAST").json(path)
    )


def compute_fingerprint(df: DataFrame) -> tuple:
    """Return the row count and a checksum that ignores row order but reflects duplicates."""
    checksum = F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))
    return tuple(df.agg(F.count("*"), checksum).first())
