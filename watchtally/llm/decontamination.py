"""Detect benchmark contamination in documents with a prefix-filtered set containment join.

A window is ten consecutive words of a benchmark item, or the whole item if it is shorter. A
document contains a window only if it contains all of the window's positional shingles. The prefix
filter therefore needs just one shingle, and the join key is the one that is rarest in the corpus.
That shingle's position determines the window's start, a length filter drops candidates that are
out of bounds, and the rest are verified by comparing their words as strings.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Null text
has no words. Items with a null id contribute to ``hit_words`` but are omitted from ``item_ids``.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtally.llm.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    concat_ranges,
)
from watchtally.llm.rows import join_key_table, with_row_key, row_key
from watchtally.llm.tasks import SLICE_BYTES, map_arrow_columns, slice_batches
from watchtally.llm.words import NON_ALPHANUMERIC, Words
from watchtally.operators.skew import join_lookup
from watchtally.sources.scratch import materialise

WINDOW_WORDS = 10
SHINGLE_WORDS = 4

_FILTER_BITS_PER_SHINGLE = 1024
_MAX_SIEVE_BITS = 1 << 28


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated``.

    ``hit_words`` holds the sorted, zero-based positions of words in any matched window, and
    ``item_ids`` the distinct matching items. Texts are never truncated, and each row is evaluated
    on its own text, even if ids are duplicated or null. An empty benchmark produces no matches.
    """
    scanned_docs, matches, window_items = _match_benchmark_windows(
        docs, benchmark, window_words
    )
    positions = F.explode(
        F.sequence("start", F.col("start") + F.col("length") - 1)
    ).alias("at")
    # Emit one row per matched word or item so a single aggregation can collect both.
    doc_matches = matches.select("row_key", positions).unionByName(
        matches.select("row_key", "window_id")
        .join(window_items, "window_id")
        .drop("window_id"),
        allowMissingColumns=True,
    )
    doc_matches = doc_matches.groupBy("row_key").agg(
        F.sort_array(F.collect_set("at")).alias("hit_words"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return join_lookup(
        scanned_docs.select("row_key", "n_words"), doc_matches, ["row_key"], "left"
    ).select(
        "row_key.doc_id",
        "n_words",
        *(
            F.coalesce(name, F.array()).alias(name)
            for name in ("hit_words", "item_ids")
        ),
        F.col("hit_words").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that contain any benchmark window, preserving all columns."""
    _, matches, _ = _match_benchmark_windows(docs, benchmark, window_words)
    contaminated = materialise(matches.select("row_key").distinct(), "contaminated")
    return join_key_table(
        with_row_key(docs), contaminated, "row_key", "left_anti"
    ).select("document.*")


class ShingleBitmapFilter:
    """A shingle membership bitmap of at most 32 MB, with few false positives and no false negatives.

    It only reduces the join input. A larger benchmark causes more false positives but does not
    affect correctness.
    """

    def __init__(self, shingles: DataFrame, widths: Sequence[int]):
        target_bits = _FILTER_BITS_PER_SHINGLE * max(shingles.count(), 1)
        self._mask = min(1 << target_bits.bit_length(), _MAX_SIEVE_BITS) - 1
        self._widths = widths
        words = (
            shingles.select(F.col("shingle").bitwiseAND(self._mask).alias("bit"))
            .groupBy(F.shiftright("bit", 6).alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits"))
            .toArrow()
        )
        bitmap = np.zeros((self._mask >> 6) + 1, "<i8")
        bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
        self._bitmap: Broadcast = shingles.sparkSession.sparkContext.broadcast(
            bitmap.view("u1")
        )

    def passing(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of shingles that pass, sorted by position."""
        positions = [np.empty(0, np.int64)]
        hashes = [np.empty(0, np.int64)]
        for width in self._widths:
            starts = words.windows(width).values
            shingles = words.run_hashes(starts, width).view(np.int64)
            bitmap_bytes = self._bitmap.value[(shingles & self._mask) >> 3]
            nonzero = np.flatnonzero(bitmap_bytes)
            passed = nonzero[
                (bitmap_bytes[nonzero] >> (shingles[nonzero] & 7)) & 1 == 1
            ]
            positions.append(starts[passed])
            hashes.append(shingles[passed])
        order = np.argsort(np.concatenate(positions))
        return np.concatenate(positions)[order], np.concatenate(hashes)[order]


def _match_benchmark_windows(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the document word counts, the window matches and the window-to-item mapping."""
    windows = materialise(_build_windows(benchmark, window_words), "windows")
    widths = (
        windows.select(F.least(F.size("words"), F.lit(SHINGLE_WORDS)))
        .distinct()
        .collect()
    )
    widths = [width for (width,) in widths]
    prefixes = materialise(_select_rarest_shingles(windows, docs, widths), "prefixes")
    scanned_docs = materialise(
        _find_candidates(docs, ShingleBitmapFilter(prefixes, widths), window_words),
        "candidates",
    )

    length = F.size("words")
    start = F.col("at") - F.col("position")
    in_bounds = (start >= 0) & (start + length <= F.col("n_words"))
    candidate_words = F.slice(
        "context", (start - F.col("context_at") + 1).cast("int"), length
    )
    matches = (
        scanned_docs.select("row_key", "n_words", F.inline("candidates"))
        .join(prefixes, "shingle")
        .filter(F.when(in_bounds, candidate_words == F.col("words")))
        .select("row_key", _window_id(), start.alias("start"), length.alias("length"))
    )
    return scanned_docs, matches, windows.select(_window_id(), "item_id").distinct()


def _window_id() -> Column:
    return F.unhex(F.md5(F.concat_ws(" ", "words"))).alias("window_id")


def _build_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per benchmark window, with its ``item_id``, ``words`` and ``shingles``."""

    def split_into_windows(texts: pa.Array) -> list[pa.Array]:
        words = Words(texts, NON_ALPHANUMERIC)
        lengths = np.minimum(words.counts, window_words)
        window_counts = words.counts - lengths + (lengths > 0)
        starts = concat_ranges(words.firsts[:-1], window_counts)
        lengths = np.repeat(lengths, window_counts)
        widths = np.minimum(lengths, SHINGLE_WORDS)
        shingle_counts = lengths - widths + 1
        shingles = words.run_hashes(
            concat_ranges(starts, shingle_counts), np.repeat(widths, shingle_counts)
        )
        windows = to_struct_array(
            words=to_list_array(
                sizes_to_offsets(lengths), words.strings(concat_ranges(starts, lengths))
            ),
            shingles=to_list_array(sizes_to_offsets(shingle_counts), shingles),
        )
        return [to_list_array(sizes_to_offsets(window_counts), windows)]

    schema = "windows array<struct<words array<string>, shingles array<long>>>"
    items = map_arrow_columns(
        benchmark.select("item_id", "text"), ["text"], split_into_windows, schema
    )
    return items.select("item_id", F.inline("windows"))


def _select_rarest_shingles(
    windows: DataFrame, docs: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return each distinct window's ``words``, rarest ``shingle`` and that shingle's ``position``.

    Shingles are ranked by how many join pairs they could produce: their frequency in the whole
    corpus multiplied by their frequency in the benchmark.
    """
    shingles = windows.select(
        "words", F.posexplode("shingles").alias("position", "shingle")
    )
    bitmap_filter = ShingleBitmapFilter(shingles, widths)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            _, hashes = bitmap_filter.passing(
                Words(batch["text"].fill_null(""), NON_ALPHANUMERIC)
            )
            counts = np.unique(hashes, return_counts=True)
            yield pa.record_batch(list(counts), names=["shingle", "in_corpus"])

    corpus_counts = docs.select("text").mapInArrow(
        count_shingles, "shingle long, in_corpus long"
    )
    benchmark_shingles = shingles.select("shingle", F.lit(0).alias("in_corpus"))
    n_pairs = F.sum("in_corpus").cast("double") * F.count_if(F.col("in_corpus") == 0)
    pair_counts = (
        corpus_counts.union(benchmark_shingles)
        .groupBy("shingle")
        .agg(n_pairs.alias("pairs"))
    )
    rarest = F.min(F.struct("pairs", "shingle", "position")).alias("rarest")
    prefixes = (
        join_lookup(shingles, pair_counts, ["shingle"]).groupBy("words").agg(rarest)
    )
    return prefixes.filter("rarest.pairs > 0").select(
        "words", "rarest.shingle", "rarest.position"
    )


def _find_candidates(
    docs: DataFrame, bitmap_filter: ShingleBitmapFilter, window_words: int
) -> DataFrame:
    """Return each document's ``n_words`` and the shingles that pass the filter, with context."""

    def scan_batch(texts: pa.Array) -> list[pa.Array]:
        words = Words(texts, NON_ALPHANUMERIC)
        positions, shingles = bitmap_filter.passing(words)
        offsets = np.searchsorted(positions, words.firsts)
        doc_starts, doc_ends = (
            np.repeat(b, np.diff(offsets))
            for b in (words.firsts[:-1], words.firsts[1:])
        )
        starts = np.maximum(
            positions - max(window_words - SHINGLE_WORDS, 0), doc_starts
        )
        sizes = np.minimum(positions + window_words, doc_ends) - starts
        candidates = to_struct_array(
            shingle=shingles,
            at=positions - doc_starts,
            context_at=starts - doc_starts,
            context=to_list_array(
                sizes_to_offsets(sizes), words.strings(concat_ranges(starts, sizes))
            ),
        )
        return [pa.array(words.counts), to_list_array(offsets, candidates)]

    candidate_type = (
        "struct<shingle long, at long, context_at long, context array<string>>"
    )
    schema = f"n_words long, candidates array<{candidate_type}>"
    return map_arrow_columns(
        docs.select(row_key(), "text"), ["text"], scan_batch, schema
    )
