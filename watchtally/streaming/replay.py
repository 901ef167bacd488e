"""Replay a stored table through a streaming job to rebuild the job's tables from history."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from watchtally.session import configured
from watchtally.sources.files import Folder
from watchtally.sources.scratch import new_scratch_dir
from watchtally.sources.topic import read_file_stream

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def replay(
    spark: SparkSession,
    path: str,
    schema: StructType,
    arrival_order: Column,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_chunks: int = 3,
    batch_bytes: int | None = None,
) -> None:
    """Replay a Parquet table through ``start_query``, restarting the query for each chunk.

    The table is split into ``num_chunks`` by the numeric ``arrival_order`` column. After each
    chunk is delivered, the query resumes from its checkpoint, processes the chunk in micro-batches
    of at most ``batch_bytes``, and stops.
    """
    df = spark.read.schema(schema).parquet(path)
    # AQE cannot coalesce state store partitions, so use fewer shuffle partitions for small tables.
    target_partitions = max(
        df.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
    )
    num_partitions = min(
        target_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    )

    folder = Folder(spark, new_scratch_dir(spark, "replay"))
    _with_batch_index(df, arrival_order, num_chunks).write.parquet(
        folder.path("waiting"), partitionBy="part"
    )
    folder.make("inbox")
    for chunk in range(num_chunks):
        if folder.exists(f"waiting/part={chunk}"):
            folder.move(f"waiting/part={chunk}", f"inbox/{chunk}")
            with configured(spark, {_SHUFFLE_PARTITIONS_KEY: str(num_partitions)}):
                query = start_query(
                    read_file_stream(spark, folder.path("inbox"), schema, batch_bytes)
                )
            query.awaitTermination()


def _with_batch_index(
    df: DataFrame, arrival_order: Column, num_chunks: int
) -> DataFrame:
    # Add a fraction derived from the row hash to break ties in arrival order.
    sort_key = arrival_order + F.pmod(F.xxhash64("*"), F.lit(1024)) / 1024
    probabilities = [chunk / num_chunks for chunk in range(1, num_chunks)]
    bounds = df.select(sort_key.alias("moment")).approxQuantile(
        "moment", probabilities, 0.01
    )
    return df.withColumn(
        "part", sum(((sort_key > bound).cast("int") for bound in bounds), F.lit(0))
    )
