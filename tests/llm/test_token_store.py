"""Round-trip tests for directly addressable codes (DACs) and the token store files."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import create_documents_df, sort_rows, make_edge_case_rows, table
from watchtally.llm import addressable, token_store
from watchtally.llm.tokens import get_vocabulary_path

NUMBERS = st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1)))


@settings(deadline=None)
@given(NUMBERS, st.integers(1, 150))
def test_values_round_trip_with_sequential_and_random_access(values, num_copies):
    values = np.array(values * num_copies, np.uint32)
    levels = addressable.encode_levels(values)
    indices = np.random.default_rng(0).permutation(len(values))
    assert addressable.decode_all(levels, len(values)).tolist() == values.tolist()
    assert addressable.decode_at(levels, indices).tolist() == values[indices].tolist()


def test_small_values_are_encoded_compactly():
    values = np.minimum(np.random.default_rng(1).zipf(1.3, 100_000), 50_000).astype(
        np.uint32
    )
    levels = addressable.encode_levels(values)
    assert len(levels) > 1
    assert sum(array.nbytes for level in levels for array in level[1:]) < 1.1 * len(
        values
    )


def test_store_round_trips_in_id_order_and_supports_random_access(
    spark, tmp_path, sample_documents, token_ids
):
    rows = make_edge_case_rows() + sample_documents[:150]
    store_path = str(tmp_path / "a store")
    docs = create_documents_df(spark, rows).repartition(5)
    token_store.write_store(
        docs, store_path, get_vocabulary_path(), end_id=2, shard_tokens=5_000
    )
    shards = list(tmp_path.glob("*/shards/*.dac"))
    # Simulate an orphan file left by a failed task attempt.
    shards[0].with_name("000000-00000-abandoned.dac").write_bytes(
        b"made up for the test"
    )

    stored = token_store.read_store(spark, store_path).orderBy("start").collect()
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored]
    assert len(shards) > 10
    assert sort_rows(actual) == sort_rows(
        (n, [*token_ids(text), 2]) for n, text in rows
    )
    assert [n for n, _ in actual] == [
        *sorted(n for n, _ in rows if n is not None),
        None,
        None,
    ]
    assert [row.n_tokens for row in stored] == [len(ids) for _, ids in actual]
    assert [row.start for row in stored] == [
        0,
        *np.cumsum([row.n_tokens for row in stored[:-1]]),
    ]

    token_stream = [token for _, ids in actual for token in ids]
    valid_positions = [
        0,
        len(token_stream) - 1,
        *random.Random(4).choices(range(len(token_stream)), k=500),
    ]
    positions = table(
        spark,
        [(n,) for n in (*valid_positions, -1, len(token_stream), None)],
        "position long",
    )
    lookup_result = token_store.tokens_at(positions, store_path)
    assert sort_rows(lookup_result) == sort_rows(
        (n, token_stream[n]) for n in valid_positions
    )

    with pytest.raises(IndexError):
        token_store.Shard.open(f"file:{shards[0]}").tokens_at([len(token_stream)])
    shards[1].write_bytes(shards[1].read_bytes()[:-8])
    with pytest.raises(ValueError, match="bytes instead of"):
        token_store.Shard.open(f"file:{shards[1]}")


def test_empty_store_reads_as_empty_and_rejects_overwrite(spark, tmp_path):
    token_store.write_store(
        create_documents_df(spark, []), str(tmp_path), get_vocabulary_path(), 2
    )
    assert token_store.read_store(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        token_store.write_store(
            create_documents_df(spark, [(1, "a")]),
            str(tmp_path),
            get_vocabulary_path(),
            2,
        )
