"""Store token ids in binary files that support random access to any token.

A store is a folder of shard files plus a Parquet ``manifest``, which lists the shards and the
position of each one's first token. A shard is little-endian and aligned to eight bytes:

    magic, number of sections, the byte length of each section, the sections

The sections are the document ids, their null mask, the documents' token offsets, the chunk widths,
and the chunks, bitmap and rank directory for each level of the directly addressable code.

Each task attempt writes to unique file names, and the manifest lists only files from successful
attempts. A lost executor may leave orphaned files, but they are never read.
"""

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from watchtally.llm import addressable, tokens
from watchtally.llm.arrays import Ragged, sizes_to_offsets
from watchtally.llm.tasks import ship_library, slice_batches
from watchtally.sources.files import Folder
from watchtally.sources.scratch import materialise

MAGIC = b"TOKDAC01"
SHARD_TOKENS = 1 << 21


class Shard(NamedTuple):
    """The ids, token offsets and encoded tokens of a group of complete documents."""

    doc_ids: pa.Array
    offsets: np.ndarray
    levels: list[addressable.Level]

    @classmethod
    def open(cls, uri: str) -> "Shard":
        """Open a shard file. Local files are memory-mapped, so only accessed bytes are read."""
        fs, path = _resolve_file_system(uri)
        with fs.open_input_file(path) as file:
            data = np.frombuffer(file.read_buffer(), np.uint8)
        if data[:8].tobytes() != MAGIC:
            raise ValueError(f"{uri} is not a token shard")
        n_sections = int(data[8:16].view("<i8")[0])
        sizes = data[16 : 16 + 8 * n_sections].view("<i8")
        starts = 16 + 8 * n_sections + sizes_to_offsets(sizes + -sizes % 8)
        if starts[-1] != len(data):
            raise ValueError(f"{uri} has {len(data)} bytes instead of {starts[-1]}")
        sections = (
            data[start : start + size]
            for start, size in zip(starts, sizes, strict=False)
        )
        ids, nulls, offsets, widths = (
            next(sections).view(t) for t in ("<i8", "?", "<i8", "u1")
        )
        levels = [
            addressable.Level(
                width, *(next(sections).view(t) for t in ("u1", "<u8", "<u4"))
            )
            for width in widths.tolist()
        ]
        return cls(pa.array(ids, mask=nulls), offsets, levels)

    def save(self, uri: str) -> None:
        """Write the shard to a new file."""
        sections = [
            self.doc_ids.fill_null(0).to_numpy(),
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
            self.offsets,
            np.array([level.width for level in self.levels], np.uint8),
            *(array for level in self.levels for array in level[1:]),
        ]
        header = np.array(
            [len(sections), *(section.nbytes for section in sections)], "<i8"
        )
        fs, path = _resolve_file_system(uri)
        with fs.open_output_stream(path) as file:
            file.write(MAGIC + header.tobytes())
            for section in sections:
                file.write(section.tobytes() + bytes(-section.nbytes % 8))

    def tokens_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at ``positions``, relative to the shard's first token."""
        positions = np.asarray(positions, np.int64)
        if ((positions < 0) | (positions >= self.offsets[-1])).any():
            raise IndexError(f"the shard has {self.offsets[-1]} tokens")
        return addressable.decode_at(self.levels, positions)


def write_store(
    docs: DataFrame,
    path: str,
    vocabulary: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each full text, append ``end_id``, and store the tokens by ascending ``doc_id``.

    Every row is a document, including duplicates. Null texts are treated as empty, null ids sort
    last, and ties are broken by text hash. A shard is flushed once it reaches ``shard_tokens``
    tokens, which bounds task memory. Empty input produces an empty store.
    ``path`` must be new, and on a file system that both Spark and PyArrow can access.
    """
    spark = docs.sparkSession
    ship_library(spark)
    folder = Folder(spark, path)
    if folder.exists("manifest"):
        raise FileExistsError(folder.path("manifest"))
    folder.make("shards")
    root = folder.uri

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for index, shard in enumerate(
            _build_shards(batches, vocabulary, end_id, shard_tokens)
        ):
            file = f"shards/{partition_id:06d}-{index:05d}-{uuid.uuid4().hex[:12]}.dac"
            shard.save(f"{root}/{file}")
            n_tokens = int(shard.offsets[-1])
            entry = {
                "task": partition_id,
                "before": offset,
                "file": file,
                "n_tokens": n_tokens,
            }
            yield pa.RecordBatch.from_pylist([entry])
            offset += n_tokens

    # The last key lets range partitioning split many identical rows, whose order does not matter.
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash", "origin"]
    shards = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .withColumns(
            {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_shards, "task long, before long, file string, n_tokens long")
    )
    _with_start_offsets(materialise(shards, "shards")).write.parquet(
        folder.path("manifest")
    )


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Return each stored document's ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers.
    """
    root, manifest = _read_manifest(spark, path)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            shard = Shard.open(f"{root}/{entry['file']}")
            ids = Ragged(
                addressable.decode_all(shard.levels, entry["n_tokens"]), shard.offsets
            )
            starts = entry["start"] + shard.offsets[:-1]
            columns = [shard.doc_ids, starts, ids.sizes, ids.as_binary()]
            yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])

    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return manifest.repartition(n_partitions, "start").mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def tokens_at(positions: DataFrame, path: str) -> DataFrame:
    """Look up the ``token_id`` at each ``position``, dropping positions outside the store."""
    root, manifest = _read_manifest(positions.sparkSession, path)

    def look_up_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch["file"].unique():
                lookups = batch.filter(pc.equal(batch["file"], file))
                ids = Shard.open(f"{root}/{file}").tokens_at(
                    lookups["place"].to_numpy()
                )
                yield pa.record_batch(
                    {"position": lookups["position"], "token_id": ids.astype(int)}
                )

    buckets = (
        f"sequence(start div {SHARD_TOKENS}, (start + n_tokens - 1) div {SHARD_TOKENS})"
    )
    return (
        positions.selectExpr(
            "bigint(position) position", f"position div {SHARD_TOKENS} AS stretch"
        )
        .join(manifest.selectExpr("*", f"explode({buckets}) AS stretch"), "stretch")
        .filter("position >= start AND position < start + n_tokens")
        .selectExpr("file", "position", "position - start AS place")
        .sortWithinPartitions("position")
        .mapInArrow(look_up_tokens, "position long, token_id long")
    )


def _build_shards(
    batches: Iterator[pa.RecordBatch], vocabulary: str, end_id: int, shard_tokens: int
) -> Iterator[Shard]:
    def encode_shard(doc_ids: list[pa.Array], parts: list[Ragged]) -> Shard:
        offsets = sizes_to_offsets(np.concatenate([part.sizes for part in parts]))
        levels = addressable.encode_levels(
            np.concatenate([part.values for part in parts])
        )
        return Shard(pa.concat_arrays(doc_ids), offsets, levels)

    doc_ids, parts = [], []
    for batch in slice_batches(
        batches, "text", min(tokens.SLICE_BYTES, 2 * shard_tokens)
    ):
        doc_ids.append(batch["doc_id"])
        parts.append(tokens.encode(batch["text"], vocabulary, end_id))
        if sum(len(part.values) for part in parts) >= shard_tokens:
            yield encode_shard(doc_ids, parts)
            doc_ids, parts = [], []
    if parts:
        yield encode_shard(doc_ids, parts)


def _with_start_offsets(shards: DataFrame) -> DataFrame:
    """Compute each shard's global ``start`` offset from a running sum of per-task token totals."""
    totals = shards.groupBy("task").agg(F.sum("n_tokens").alias("total"))
    task_offset = F.sum("total").over(Window.orderBy("task")) - F.col("total")
    with_offsets = shards.join(
        totals.select("task", task_offset.alias("earlier")), "task"
    )
    return with_offsets.selectExpr("file", "earlier + before AS start", "n_tokens")


def _read_manifest(spark: SparkSession, path: str) -> tuple[str, DataFrame]:
    ship_library(spark)
    folder = Folder(spark, path)
    reader = spark.read.schema("file string, start long, n_tokens long")
    return folder.uri, reader.parquet(folder.path("manifest"))


def _resolve_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop URI, which is not percent-encoded."""
    if uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(use_mmap=True), uri.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
