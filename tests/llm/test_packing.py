"""Tests for best-fit packing against a reference that places one piece at a time."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import create_documents_df, sort_rows, make_edge_case_rows, table
from watchtally.llm import packing
from watchtally.llm.tokens import get_vocabulary_path


def reference_best_fit_decreasing(lengths: list[int], capacity: int) -> list[int]:
    """Return the sorted sequence lengths produced by naive best-fit decreasing."""
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        best_fit_length = max(
            (used for used in sequence_lengths if used + length <= capacity), default=0
        )
        if best_fit_length:
            sequence_lengths.remove(best_fit_length)
        sequence_lengths.append(best_fit_length + length)
    return sorted(sequence_lengths)


@settings(deadline=None, max_examples=300)
@given(st.data(), st.integers(1, 70))
def test_histogram_packing_matches_per_piece_packing(data, capacity):
    histogram = data.draw(st.dictionaries(st.integers(1, capacity), st.integers(1, 25)))
    sequence_lengths = defaultdict(int)
    placed_counts = Counter()
    for (
        length,
        start,
        end,
        first_sequence,
        pieces_per_sequence,
        offset,
    ) in packing.best_fit_decreasing(histogram, capacity):
        assert start == placed_counts[length]
        placed_counts[length] = end
        for index in range(end - start):
            assert (
                sequence_lengths[first_sequence + index // pieces_per_sequence]
                == offset + index % pieces_per_sequence * length
            )
            sequence_lengths[first_sequence + index // pieces_per_sequence] += length
    assert placed_counts == Counter(histogram)
    assert sorted(sequence_lengths.values()) == reference_best_fit_decreasing(
        list(placed_counts.elements()), capacity
    )


def test_packing_plan_stays_small_for_trillions_of_pieces():
    histogram = {length: 10**12 // (length + 200) for length in range(1, 2049)}
    assert len(list(packing.best_fit_decreasing(histogram, 2048))) < 20_000


def test_sequences_contain_every_token_once_without_gaps(
    spark, sample_documents, token_ids
):
    rows = (
        sample_documents[:100]
        + make_edge_case_rows()
        + [(1_000, " a" * n) for n in (254, 255, 256, 511)]
    )
    rows += [(2_000 + n % 2, "a heap of copies") for n in range(300)]
    expected = []
    for doc_id, text in rows:
        ids = np.array([*token_ids(text), 0], "<u4")
        end_offsets = sorted(range(len(ids), 0, -256))
        for piece_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            expected.append(
                (doc_id, piece_index, start, end - start, ids[start:end].tobytes())
            )

    pieces_df = packing.split_into_pieces(
        create_documents_df(spark, rows), get_vocabulary_path(), 0, capacity=256
    )
    packed_df = packing.pack_pieces(pieces_df, capacity=256)
    packed_rows = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    assert sort_rows(row[:5] for row in packed_rows) == sort_rows(expected)
    assert sorted(sequences) == list(range(len(sequences)))
    for row in packed_rows:
        assert row.ids_crc32 == zlib.crc32(row.ids)
        assert sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
    sequence_lengths = sorted(row.n_tokens for row in sequences.values())
    assert sequence_lengths == reference_best_fit_decreasing(
        [row.length for row in packed_rows], 256
    )
    assert sort_rows(packing.pack_pieces(pieces_df.repartition(3), 256)) == sort_rows(
        packed_rows
    )


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    pieces_df = packing.split_into_pieces(
        create_documents_df(spark, []), get_vocabulary_path(), 0
    )
    assert packing.pack_pieces(pieces_df).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack_pieces(
            table(spark, [(0,), (None,), (9,), (8,)], "length long"), capacity=8
        )
