"""Apply each streaming micro-batch to the warehouse exactly once."""

from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchtally.frames import cached
from watchtally.session import configured
from watchtally.sources.warehouse import Transaction, Warehouse

# Without a watermark, state grows unbounded, so store it on disk rather than on the heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_job(
    job_name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[Transaction, DataFrame], None],
    interval: str | None = None,
    *,
    cache: bool = True,
    then: Callable[[Warehouse], object] | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` on each micro-batch in a transaction.

    For a streaming aggregation, each batch contains only the updated groups. Disable ``cache``
    if ``process_batch`` reads the batch only once; the source limits the batch size.
    ``then`` is a post-commit callback, which must track its own pending work.

    The batch ID is committed with the writes, so replaying a batch after a crash is idempotent.
    The checkpoint is stored in the warehouse because neither is usable without the other.
    """
    checkpoint_dir = f"_checkpoints/{job_name}"
    if job_name in warehouse.snapshot().progress and not warehouse.root.exists(
        checkpoint_dir
    ):
        raise RuntimeError(
            f"the checkpoint of {job_name} is gone, but its tables are not"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if warehouse.snapshot().progress.get(job_name, -1) > batch_id:
            raise RuntimeError(
                f"the checkpoint of {job_name} is older than the tables it has written"
            )
        # Spark disables AQE for streaming queries, but these writes run as regular batch jobs.
        aqe_context = configured(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        )
        with aqe_context, cached(batch_df) if cache else nullcontext():
            if not warehouse.transact_once(
                job_name, batch_id, lambda txn: process_batch(txn, batch_df)
            ):
                # Spark only saves state when the output is consumed, so evaluate skipped batches too.
                batch_df.write.format("noop").mode("append").save()
        if then:
            then(warehouse)

    spark = stream_df.sparkSession
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(commit_batch)
        .outputMode("update")
        .trigger(**trigger)
        .option("checkpointLocation", warehouse.root.path(checkpoint_dir))
    )
    missing_conf = {
        key: value
        for key, value in STATE_STORE_CONF.items()
        if not spark.conf.get(key, None)
    }
    with configured(spark, missing_conf):
        return writer.start()


def with_batch_time(stream_df: DataFrame) -> DataFrame:
    """Add a ``batch_time`` column that is constant within a micro-batch and stable on replay."""
    return stream_df.withColumn("batch_time", F.current_timestamp())


def is_new_group() -> Column:
    """Return an aggregate expression that is true only in a group's first micro-batch.

    Use after ``with_batch_time`` to deduplicate with a streaming aggregation. Unlike
    ``dropDuplicates``, this combines duplicates before the shuffle, avoiding skew from hot keys.
    """
    return F.min("batch_time") == F.max("batch_time")
