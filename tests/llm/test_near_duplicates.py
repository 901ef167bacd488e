"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    create_documents_df,
    make_near_duplicate,
    exact_components,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    shingles_of,
    table,
)
from watchtally.llm.components import find_connected_components
from watchtally.llm.minhash import Scheme
from watchtally.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from watchtally.operators import skew


def expected_rows(rows: list[tuple]) -> list[tuple]:
    expected = []
    for (doc_id, text), component in zip(
        rows, exact_components([text for _, text in rows])
    ):
        canonical_id = min(
            (rows[n][0] for n in component if rows[n][0] is not None), default=None
        )
        expected.append(
            (doc_id, len(shingles_of(text)), canonical_id, doc_id == canonical_id)
        )
    return sort_rows(expected)


def make_threshold_pairs(seed: int) -> list[str]:
    """Return two texts sharing 75 of 100 shingles, followed by two sharing 74 of 100."""
    words = generate_text(seed, 104).split()
    other_words = generate_text(-seed - 1, 104).split()
    return [
        " ".join(part)
        for part in (words[:92], words[13:], other_words[:91], other_words[13:])
    ]


def make_overlapping_rows() -> list[tuple]:
    base_text = generate_text("base", 120)
    shared_passage = generate_text("passage", 90)
    chain_words = generate_text("chain", 400).split()
    texts = [make_near_duplicate(base_text, n, n % 6) for n in range(90)]
    texts += [make_near_duplicate(text, "again", 1) for text in texts[4:90:6]]
    texts += [f"{generate_text(n, 8 + n)} {shared_passage}" for n in range(40)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [text for seed in range(1000, 1010) for text in make_threshold_pairs(seed)]
    texts += [
        "a b c",
        "A  B\nc",
        "a b",
        "a b c d e",
        "É b c",
        "é b c",
        generate_text("no id", 60),
    ]
    return [
        (n * 37 % 499, text) for n, text in enumerate(texts)
    ] + make_edge_case_rows()


def test_sample_documents_match_brute_force(spark, sample_documents):
    result_df = find_near_duplicates(create_documents_df(spark, sample_documents))
    assert sort_rows(result_df) == expected_rows(sample_documents)


@pytest.mark.parametrize("block_bytes", [12_000, 1 << 20])
def test_components_match_brute_force_for_any_block_size(spark, block_bytes):
    result_df = find_near_duplicates(
        create_documents_df(spark, make_overlapping_rows()), block_bytes=block_bytes
    )
    assert sort_rows(result_df) == expected_rows(make_overlapping_rows())


def test_keeps_one_row_per_component_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", -1)
    a, b, c = (generate_text(seed, 100) for seed in "abc")
    rows = [
        (5, a),
        (2, make_near_duplicate(a, 1, 1)),
        (None, a),
        (7, b),
        (7, b),
        (7, make_near_duplicate(b, 1, 1)),
        (8, b),
    ]
    rows += [
        (None, c),
        (None, c),
        (9, generate_text("alone", 9)),
        (10, None),
        (11, None),
    ]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [2, 7, None, 9, 10, 11]
    )


def test_connected_components_merge_long_chains_across_tasks(spark):
    text_ids = [b"%d" % (n * 37 % 101) for n in range(60)]
    edges = [
        (text_ids[n], text_ids[n + step])
        for n in range(59)
        if n != 29
        for step in (0, 1)
    ]
    components_df = find_connected_components(
        table(spark, edges, "text_id binary, root binary"), at_once=8
    )
    components = dict(components_df.collect())
    assert {components[text_id] for text_id in text_ids[:29]} == {min(text_ids[:30])}
    assert {components[text_id] for text_id in text_ids[30:59]} == {min(text_ids[30:])}


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "scheme, recall", [(Scheme.counting(), 1), (Scheme.banded(), 0.985)]
)
def test_pairs_at_threshold_have_expected_recall_and_collision_rate(scheme, recall):
    texts = [text for seed in range(1_000) for text in make_threshold_pairs(seed)[:2]]
    signatures = scheme.signatures(scheme.sets(pa.array(texts)))
    matches = (signatures[::2] == signatures[1::2]).sum(axis=1)
    collision_prob = 0.75**scheme.minima
    assert np.mean(matches >= scheme.min_matches) >= recall
    assert matches.mean() == pytest.approx(
        scheme.coordinates * collision_prob, rel=0.04
    )
    assert matches.var() == pytest.approx(
        scheme.coordinates * collision_prob * (1 - collision_prob), rel=0.15
    )


def test_rejects_scheme_that_cannot_meet_recall_target():
    for make_scheme in (
        lambda: Scheme.counting(coordinates=4),
        lambda: Scheme.banded(max_hashes=2),
    ):
        with pytest.raises(ValueError):
            make_scheme()
