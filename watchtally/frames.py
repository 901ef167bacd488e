"""Helpers for creating, casting, repartitioning and caching DataFrames."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly, filling missing columns with null."""
    column_exprs = dict.fromkeys(schema.names, "NULL") | {
        name: f"`{name}`" for name in rows.columns
    }
    return rows.selectExpr(
        *[
            f"CAST({column_exprs[f.name]} AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        ]
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return conform_to_schema(spark.range(0), schema).limit(0)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid Python workers."""
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    if not records:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def repartition_for_write(
    rows: DataFrame, columns: Sequence[str], ways: int = 16
) -> DataFrame:
    """Rebalance rows into evenly sized partitions, each with few distinct values of ``columns``.

    Each value, such as a day, is salted into up to ``ways`` buckets, two per input partition
    containing it. Adaptive query execution then coalesces small partitions and splits large ones.
    """
    if not columns:
        return rows.hint("rebalance")
    salt = (
        2 * F.spark_partition_id() + F.pmod(F.xxhash64(*rows.columns), F.lit(2))
    ) % ways
    return (
        rows.withColumn("_way", salt).hint("rebalance", *columns, "_way").drop("_way")
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a bounded batch within the context. Lineage is kept, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
