"""Run NumPy and Arrow code over a DataFrame's text columns with bounded memory."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import watchtally
from watchtally.sources.files import Folder
from watchtally.sources.scratch import new_scratch_dir

# Sized so that the arrays built from one slice of text fit in a core's cache.
SLICE_BYTES = 1 << 19
# Sending a batch to Python holds several copies of it, all outside the executor's heap.
BATCH_BYTES = 1 << 22

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_SHIPPED_CONTEXTS = weakref.WeakSet()
_SHIP_LOCK = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on current and future executors without installing it."""
    context = spark.sparkContext
    package_dir = Path(watchtally.__file__).parent
    with _SHIP_LOCK:
        if context in _SHIPPED_CONTEXTS or not package_dir.is_dir():
            return
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for source in package_dir.rglob("*.py"):
                zip_file.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        folder = Folder(spark, new_scratch_dir(spark, "library"))
        folder.write_bytes("watchtally-tasks.zip", archive.getvalue())
        context.addPyFile(folder.path("watchtally-tasks.zip"))
        _SHIPPED_CONTEXTS.add(context)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about ``BATCH_BYTES``, unless a limit is already set.

    Spark reads the setting at query execution time, so it is left set for the rest of the session.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``slice_bytes`` bytes of ``column``, never splitting a row."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + 16
        )
        starts = np.flatnonzero(
            np.diff((np.cumsum(lengths) - lengths) // slice_bytes, prepend=-1)
        )
        for start, count in zip(
            starts, np.diff(starts, append=len(batch)), strict=True
        ):
            yield batch.slice(start, count)


def map_arrow_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Sequence[pa.Array]],
    output_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to ``input_cols``, replacing them with the columns in ``output_ddl``.

    ``func`` takes one Arrow array per input column and returns one of the same length per output
    column. The first input must be a text column; its nulls are passed as empty strings.
    """
    ship_library(df.sparkSession)
    limit_arrow_batch_size(df.sparkSession)
    passthrough_cols = [name for name in df.columns if name not in input_cols]
    schema = StructType(
        [
            *(df.schema[name] for name in passthrough_cols),
            *StructType.fromDDL(output_ddl),
        ]
    )
    names = schema.names

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, input_cols[0], slice_bytes):
            texts, *other_inputs = (batch[name] for name in input_cols)
            results = func(texts.fill_null(""), *other_inputs)
            yield pa.record_batch(
                [*(batch[name] for name in passthrough_cols), *results], names=names
            )
        # The worker outlives its task and would otherwise hold on to freed memory while idle.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_batches, schema)
