"""Deduplicate long passages across a corpus, keeping one occurrence of each.

Paragraphs (lines) of at least ``min_words`` words are compared by MinHash bands. Candidate pairs
are verified by exact Jaccard similarity and clustered into connected components; see
``collisions``. Only the first paragraph of each component is kept.

That misses passages quoted in the middle of a paragraph, so every run (sliding window) of
``min_words`` words is also indexed, with the MinHash of its shingles as its only band. Adjacent
runs usually share that value and are grouped into a stretch, giving about one posting per sixteen
words. Colliding runs are compared in full and removed if a document with a smaller id has the same
words, even where they overlap a removed paragraph. If a run overlaps removed paragraphs in all
earlier documents, its first intact occurrence is kept. Whole stretches are compared first, so only
runs near an edit or a boundary of a duplicate passage are shuffled individually.

Words are split on ASCII whitespace, and only A to Z are lowercased. Null ids sort last.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtally.llm import collisions
from watchtally.llm.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    concat_ranges,
)
from watchtally.llm.minhash import Scheme
from watchtally.llm.rows import join_hash_aggregates, join_key_table, row_key
from watchtally.llm.tasks import map_arrow_columns
from watchtally.llm.words import Words
from watchtally.operators.skew import join_lookup, prefilter_by_keys
from watchtally.sources.scratch import materialise

MIN_WORDS = 50
BANDED_SCHEME = Scheme.banded()

_SPANS_TYPE = "array<struct<start long, end long>>"


def remove_duplicate_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    scheme: Scheme = BANDED_SCHEME,
    block_bytes: int = collisions.BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, cleaned ``text``, ``removed_spans`` and ``n_removed_words``.

    Spans are zero-based, end-exclusive word ranges. Texts with nothing to remove, including nulls,
    are returned unchanged. Duplicate rows count as one document and get the same result.
    """
    rows = docs.select(row_key(), "text")
    candidates = _find_duplicate_paragraphs(
        rows, min_words, scheme, block_bytes
    ).unionByName(_find_candidate_runs(rows, min_words), allowMissingColumns=True)
    candidates = candidates.groupBy("row_key").agg(
        F.collect_set("line").alias("lines"),
        F.collect_set("stretch").alias("stretches"),
    )
    candidates = materialise(candidates, "repeats")
    keys = candidates.select("row_key")
    affected = join_key_table(rows, keys, "row_key", "left_semi").join(
        candidates, "row_key"
    )
    affected = materialise(affected, "repeats")

    def remove_duplicates(
        texts: pa.Array, lines: pa.Array, runs: pa.Array
    ) -> list[pa.Array]:
        words = Words(texts)
        is_removed = _in_lines(words, lines)
        local_starts, sizes = (field.to_numpy() for field in runs.flatten().flatten())
        starts = concat_ranges(
            words.firsts[runs.value_parent_indices()] + local_starts, sizes
        )
        runs_started = np.cumsum(np.bincount(starts, minlength=len(is_removed)))
        is_removed |= (
            runs_started > np.pad(runs_started, (min_words, 0))[: len(is_removed)]
        )
        return _remove_words(texts, words, is_removed)

    marked = join_lookup(
        affected.drop("stretches"),
        _find_duplicate_runs(affected, min_words),
        ["row_key"],
        "left",
    )
    results = map_arrow_columns(
        marked,
        ["text", "lines", "runs"],
        remove_duplicates,
        f"text string, spans {_SPANS_TYPE}",
    )
    unaffected = join_key_table(rows, keys, "row_key", "left_anti")
    return results.unionByName(
        unaffected.withColumn("spans", F.array().cast(_SPANS_TYPE))
    ).selectExpr(
        "row_key.doc_id",
        "text",
        "spans AS removed_spans",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed_words",
    )


def _doc_order() -> Column:
    return F.coalesce("row_key.doc_id", F.lit(np.iinfo(np.int64).max)).alias(
        "seniority"
    )


def _find_duplicate_paragraphs(
    rows: DataFrame, min_words: int, scheme: Scheme, block_bytes: int
) -> DataFrame:
    """Return the ``row_key`` and ``line`` of all but the first paragraph of each component."""
    lines = rows.select(
        "row_key", F.posexplode(F.split("text", "\n")).alias("line", "text")
    )
    paragraphs = lines.filter(F.col("text").rlike(rf"^(?:\s*+\S++){{{min_words}}}"))
    signatures = collisions.compute_signatures(paragraphs, scheme)
    clustered = collisions.with_components(signatures, lines, scheme, block_bytes)
    sort_key = F.struct(_doc_order(), "row_key.text_hash", "line")
    components = clustered.groupBy("component")
    component_stats = components.agg(
        F.min(sort_key).alias("first"), F.count("*").alias("n")
    )
    duplicates = join_lookup(clustered, component_stats.filter("n > 1"), ["component"])
    return duplicates.filter(sort_key != F.col("first")).select("row_key", "line")


def _find_candidate_runs(rows: DataFrame, min_words: int) -> DataFrame:
    """Return each ``stretch`` of adjacent runs whose MinHash also occurs in another document."""
    shingle_words = max(min_words * 2 // 5, 1)

    def build_stretches(texts: pa.Array) -> list[pa.Array]:
        words = Words(texts)
        starts, offsets = words.windows(min_words)
        shingles = words.run_hashes(
            np.arange(words.firsts[-1] - shingle_words + 1), shingle_words
        )
        minhashes = _sliding_minima(shingles, min_words - shingle_words + 1)[starts]
        changes = np.flatnonzero(minhashes[1:] != minhashes[:-1]) + 1
        bounds = np.union1d(changes, offsets)
        local_starts = starts - np.repeat(words.firsts[:-1], np.diff(offsets))
        stretches = to_struct_array(
            minhash=minhashes[bounds[:-1]],
            start=local_starts[bounds[:-1]],
            size=np.diff(bounds),
        )
        return [to_list_array(np.searchsorted(bounds, offsets), stretches)]

    schema = "stretches array<struct<minhash long, start long, size long>>"
    postings = materialise(
        map_arrow_columns(rows, ["text"], build_stretches, schema), "stretches"
    )
    postings = postings.select("row_key", F.explode("stretches").alias("stretch"))
    postings = postings.withColumn("minhash", F.col("stretch.minhash"))
    shared = _find_shared_minhashes(postings)
    candidates = join_hash_aggregates(
        prefilter_by_keys(postings, shared, ["minhash"]), shared, "minhash"
    )
    return candidates.select("row_key", "stretch")


def _find_shared_minhashes(stretches: DataFrame) -> DataFrame:
    """Return each ``minhash`` that occurs in more than one document."""
    is_shared = F.min(_doc_order()) != F.max(_doc_order())
    shared = (
        stretches.groupBy("minhash")
        .agg(is_shared.alias("is_shared"))
        .filter("is_shared")
    )
    return materialise(shared.select("minhash"), "minhashes")


def _find_duplicate_runs(candidates: DataFrame, min_words: int) -> DataFrame:
    """Return, per ``row_key``, the ``runs`` also found in an earlier document, as starts and sizes.

    The first intact occurrence (one that overlaps no removed paragraph) is kept. A stretch that
    duplicates an earlier one cannot contain that occurrence if the earlier one is intact or none
    of its own runs is, so it is removed entirely. Equal runs have equal MinHashes, so only the
    MinHashes still shared by the remaining stretches need a run-by-run comparison.
    """
    stretches = _hash_stretches(candidates, min_words)
    passages = materialise(stretches.drop("runs"), "passages")
    passages = join_hash_aggregates(
        passages,
        _find_first_occurrences(passages, F.col("n_whole") == F.col("size")),
        "hash",
    )
    is_copy = "(seniority > first AND (n_whole = 0 OR seniority > first_whole)) IS TRUE AS is_copy"
    passages = passages.selectExpr("row_key", "minhash", "start", "size", is_copy)
    passages = materialise(passages, "passages")

    unresolved = prefilter_by_keys(
        stretches, _find_shared_minhashes(passages.filter("NOT is_copy")), ["minhash"]
    )
    runs = materialise(unresolved.select("row_key", "runs"), "runs")
    runs = runs.select("row_key", _doc_order(), F.inline("runs"))
    duplicate_runs = join_hash_aggregates(
        runs, _find_first_occurrences(runs, F.col("whole")).filter("n > 1"), "hash"
    ).filter("seniority > first AND NOT (whole AND seniority = first_whole)")
    copies = passages.filter("is_copy").select("row_key", "start", "size")
    to_remove = copies.unionByName(
        duplicate_runs.selectExpr("row_key", "start", "1L AS size")
    )
    return to_remove.groupBy("row_key").agg(
        F.collect_set(F.struct("start", "size")).alias("runs")
    )


def _hash_stretches(candidates: DataFrame, min_words: int) -> DataFrame:
    """Return one row per stretch, with a ``hash`` of all its words and of each of its ``runs``.

    A run is marked ``whole`` if it overlaps no removed paragraph.
    """

    def compute_hashes(
        texts: pa.Array, lines: pa.Array, stretches: pa.Array
    ) -> list[pa.Array]:
        words = Words(texts)
        minhashes, local_starts, sizes = (
            field.to_numpy() for field in stretches.flatten().flatten()
        )
        text_indices = stretches.value_parent_indices().to_numpy()
        bounds = sizes_to_offsets(sizes)
        starts = words.firsts[text_indices] + local_starts
        run_starts = concat_ranges(starts, sizes)
        local_run_starts = concat_ranges(local_starts, sizes)
        removed_before = sizes_to_offsets(_in_lines(words, lines))
        is_intact = removed_before[run_starts + min_words] == removed_before[run_starts]
        runs = to_struct_array(
            hash=words.run_hashes(run_starts, min_words),
            start=local_run_starts,
            whole=is_intact,
        )
        hashed = to_struct_array(
            minhash=minhashes,
            hash=words.run_hashes(starts, sizes + min_words - 1),
            start=local_starts,
            size=sizes,
            n_whole=np.diff(sizes_to_offsets(is_intact)[bounds]),
            runs=to_list_array(bounds, runs),
        )
        return [
            to_list_array(
                np.searchsorted(text_indices, np.arange(len(texts) + 1)), hashed
            )
        ]

    schema = (
        "hashed array<struct<minhash long, hash long, start long, size long, n_whole long, "
        "runs array<struct<hash long, start long, whole boolean>>>>"
    )
    stretches = map_arrow_columns(
        candidates, ["text", "lines", "stretches"], compute_hashes, schema
    )
    return stretches.select("row_key", _doc_order(), F.inline("hashed"))


def _find_first_occurrences(occurrences: DataFrame, is_intact: Column) -> DataFrame:
    """Return, per ``hash``, the count and document order of its first and first intact rows."""
    return occurrences.groupBy("hash").agg(
        F.min("seniority").alias("first"),
        F.min(F.when(is_intact, F.col("seniority"))).alias("first_whole"),
        F.count("*").alias("n"),
    )


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values, by repeated doubling."""
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _in_lines(words: Words, lines: pa.ListArray) -> np.ndarray:
    """Return a mask of the words that are on one of the ``lines`` listed for their text."""
    data, text_starts = words.texts
    newlines = np.flatnonzero(data == ord("\n"))
    text_indices = np.arange(len(words.counts))
    first_lines = np.searchsorted(newlines, text_starts[:-1]) + text_indices
    word_lines = np.searchsorted(newlines, words.starts) + np.repeat(
        text_indices, words.counts
    )
    selected_lines = (
        first_lines[lines.value_parent_indices()] + lines.flatten().to_numpy()
    )
    return np.isin(word_lines, selected_lines)


def _remove_words(
    texts: pa.Array, words: Words, is_removed: np.ndarray
) -> list[pa.Array]:
    """Remove the flagged words and return the cleaned texts and the removed spans.

    Of the two whitespace gaps around a span, the one with more line breaks is kept.
    """
    data = words.texts.values.tobytes()
    text_offsets = words.texts.offsets
    cleaned, spans = [], []
    for index in range(len(texts)):
        first, last = words.firsts[index : index + 2]
        bounds = np.flatnonzero(
            np.diff(is_removed[first:last], prepend=False, append=False)
        )
        gap_starts = np.append(text_offsets[index], words.ends[first:last])
        gap_ends = np.append(words.starts[first:last], text_offsets[index + 1])
        parts, position = [], text_offsets[index]
        spans.append([tuple(span) for span in bounds.reshape(-1, 2).tolist()])
        for start, end in spans[-1]:
            parts.append(data[position : gap_starts[start]])
            if start > 0 and end < last - first:
                gaps = (data[gap_starts[i] : gap_ends[i]] for i in (start, end))
                parts.append(max(gaps, key=lambda gap: gap.count(b"\n")))
            position = gap_ends[end]
        cleaned.append(b"".join(parts) + data[position : text_offsets[index + 1]])
    span_type = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return [pa.array(cleaned, pa.string()), pa.array(spans, pa.list_(span_type))]
