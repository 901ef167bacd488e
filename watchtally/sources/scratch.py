"""Scratch directories under the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from watchtally.sources.files import Folder


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """The path of a new folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    return f"{_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to shared storage and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics for planning downstream joins.
    """
    spark = rows.sparkSession
    path = new_scratch_dir(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(rows: DataFrame, split_by: str | None = None) -> Iterator[DataFrame]:
    """Like ``materialise``, but delete the files when the ``with`` block exits.

    Unlike caching, this uses no executor memory or disk. The output is partitioned by
    ``split_by``, if given, so filters on that column benefit from partition pruning.
    """
    spark = rows.sparkSession
    with Folder(spark, _scratch_root(spark)).temporary("staged") as path:
        rows.write.mode("append").parquet(path, partitionBy=split_by)
        yield spark.read.schema(rows.schema).parquet(path)


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="watchtally-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/watchtally"
