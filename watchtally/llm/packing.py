"""Pack documents into training sequences using best-fit decreasing (Ding et al. 2024).

Under best fit, pieces of equal length are interchangeable, as are sequences with equal free space.
The packing plan is therefore computed globally from a histogram of piece lengths, whose size
depends only on the sequence length. Spark then ranks the pieces within each length, and a piece's
rank determines its placement. No space is wasted at partition boundaries.
"""

import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from watchtally.frames import create_local_df
from watchtally.llm import tokens
from watchtally.llm.arrays import (
    Ragged,
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    concat_ranges,
)
from watchtally.llm.tasks import map_arrow_columns
from watchtally.sources.scratch import materialise

SEQUENCE_TOKENS = 2048


class FreeSpaceTree:
    """A segment tree over free space values, where each node stores its subtree's maximum in use."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)

    def mark(self, free_space: int, in_use: bool) -> None:
        """Record whether any open sequence has exactly ``free_space`` tokens of capacity left."""
        node = self._leaves + free_space
        self._largest[node] = free_space if in_use else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )

    def tightest(self, length: int) -> int | None:
        """Return the smallest free space in use that fits ``length``, or None, in O(log n) time."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        return node - self._leaves


class Placement(NamedTuple):
    """The sequence assignment for pieces of one length ranked ``first_rank`` to ``end_rank - 1``.

    Consecutive sequences from ``first_sequence`` each get ``per_sequence`` pieces, starting at
    ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def best_fit_decreasing(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Yield best-fit placements for ``length_counts[length]`` pieces of each length, longest first.

    Sequences with the same layout are stored as a range of ids. Each length adds at most three
    ranges and each range holds fewer than ``sqrt(2 * capacity)`` distinct lengths, so the bound on
    the number of placements depends on the capacity, not on the number of pieces.
    """
    tree = FreeSpaceTree(capacity)
    open_sequences = defaultdict(list)
    n_sequences = 0
    for length in sorted(length_counts, reverse=True):
        n_placed = 0
        while n_remaining := length_counts[length] - n_placed:
            free_space = tree.tightest(length) or capacity
            # The selected sequence remains the best fit for as long as another piece fits in it.
            per_sequence = min(free_space // length, n_remaining)
            if free_space == capacity:
                target_ids = range(
                    n_sequences, n_sequences + n_remaining // per_sequence
                )
                n_sequences = target_ids.stop
            else:
                candidate_ids = open_sequences[free_space].pop()
                target_ids = candidate_ids[: n_remaining // per_sequence]
                if remaining_ids := candidate_ids[len(target_ids) :]:
                    open_sequences[free_space].append(remaining_ids)
                tree.mark(free_space, bool(open_sequences[free_space]))
            open_sequences[free_space - per_sequence * length].append(target_ids)
            tree.mark(free_space - per_sequence * length, True)
            end_rank = n_placed + per_sequence * len(target_ids)
            yield Placement(
                length,
                n_placed,
                end_rank,
                target_ids.start,
                per_sequence,
                capacity - free_space,
            )
            n_placed = end_rank


def split_into_pieces(
    docs: DataFrame,
    vocabulary_path: str,
    eos_id: int,
    capacity: int = SEQUENCE_TOKENS,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split it into pieces that fit ``capacity``.

    Only a document's first piece can be shorter than ``capacity``. Each output row has ``doc_id``,
    the ``piece`` index, its ``start`` offset in the document, its ``length``, its token ``ids`` as
    little-endian unsigned integers of ``id_bytes`` each, and ``ids_crc32``, the checksum of their
    32-bit form. Every input row is treated as a document, including duplicates and rows with a
    null id. Null text is treated as empty.
    """

    def tokenize_and_split(texts: pa.Array) -> list[pa.Array]:
        ids = tokens.encode(texts, vocabulary_path, eos_id)
        piece_counts = -(-ids.sizes // capacity)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        starts = np.maximum(
            piece_indices * capacity - np.repeat(-ids.sizes % capacity, piece_counts), 0
        )
        bounds = np.append(
            np.repeat(ids.offsets[:-1], piece_counts) + starts, ids.offsets[-1]
        )
        cast_ids = ids.values.astype(f"<u{id_bytes}")
        if (cast_ids != ids.values).any():
            raise ValueError(
                f"the token id {ids.values.max()} does not fit {id_bytes} bytes"
            )
        pieces = to_struct_array(
            piece=piece_indices.astype(np.int32),
            start=starts,
            length=np.diff(bounds),
            ids=Ragged(cast_ids, bounds).as_binary(),
            ids_crc32=np.fromiter(
                map(zlib.crc32, Ragged(ids.values, bounds).rows()), np.int64
            ),
        )
        return [to_list_array(sizes_to_offsets(piece_counts), pieces)]

    schema = "pieces array<struct<piece int, start long, length long, ids binary, ids_crc32 long>>"
    tokenized = map_arrow_columns(
        docs.select("doc_id", "text"),
        ["text"],
        tokenize_and_split,
        schema,
        tokens.SLICE_BYTES,
    )
    return tokenized.select("doc_id", F.inline("pieces"))


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add a ``sequence_id`` and an ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0 and filled without gaps. Ties between pieces of equal length are
    broken by their other columns, so the result is deterministic. Empty input produces an empty
    result.
    """
    pieces = materialise(pieces.drop("sequence_id", "offset"), "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces do not have a length from 1 to {capacity}"
        )
    schema = StructType([StructField(name, LongType()) for name in Placement._fields])
    plan = create_local_df(
        pieces.sparkSession, best_fit_decreasing(length_counts, capacity), schema
    )
    return (
        _rank_within_length(pieces)
        .join(F.broadcast(plan), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "whole.*",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("n_tokens")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Rank pieces from 0 within each length, salting the window to avoid skew on common lengths."""
    n_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = F.pmod(F.xxhash64("*"), F.lit(n_partitions))
    salted = pieces.select("length", salt.alias("share"), F.struct("*").alias("whole"))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("share")
    ) - F.col("count")
    bucket_offsets = (
        salted.groupBy("length", "share").count().withColumn("earlier", rank_offset)
    )
    local_rank = (
        F.row_number().over(Window.partitionBy("length", "share").orderBy("whole")) - 1
    )
    joined = salted.join(bucket_offsets, ["length", "share"])
    return joined.select(
        "whole", "length", (F.col("earlier") + local_rank).alias("rank")
    )
