"""Tests for benchmark contamination detection against a brute-force n-gram search."""

import hashlib
import random
from collections import defaultdict

import pytest

from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import read_rows
from watchtally.llm import decontamination
from watchtally.llm.decontamination import drop_contaminated, find_contamination
from watchtally.llm.queries import benchmark_overlap

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BENCHMARK_SCHEMA = "item_id long, text string"


def expected_rows(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text, WORD)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    expected = []
    for doc_id, text in rows:
        words = tokenize_words(text, WORD)
        matched_positions = set()
        matched_item_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids - {None}
        expected.append(
            (
                doc_id,
                len(words),
                sorted(matched_positions),
                sorted(matched_item_ids),
                bool(matched_positions),
            )
        )
    return expected


def test_sample_overlap_report_matches_brute_force(spark, sample_dir, sample_documents):
    items = [
        (row["item_id"], row["text"]) for row in read_rows(sample_dir, "benchmark")
    ]
    expected = []
    for (
        doc_id,
        n_words,
        matched_positions,
        matched_item_ids,
        contaminated,
    ) in expected_rows(sample_documents, items):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_item_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                len(matched_positions),
                len(matched_item_ids),
                digest,
                contaminated,
            )
        )
    assert any(row[-1] for row in expected)
    assert sort_rows(benchmark_overlap(spark, sample_dir)) == sort_rows(expected)


@pytest.mark.parametrize("sieve_bits", [64, 1 << 28])
def test_short_overlapping_and_edge_case_items_match_for_any_prefilter_size(
    spark, monkeypatch, sieve_bits
):
    monkeypatch.setattr(decontamination, "_MAX_SIEVE_BITS", sieve_bits)
    rng = random.Random(3)

    def generate_repetitive_text(n_words: int) -> str:
        return "".join(
            rng.choice("aAb") + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(n_words)
        )

    items = [(n, generate_repetitive_text(n)) for n in range(6, 16)] + [
        (20, "ONE"),
        (21, "nul byte"),
        (22, "s 3 5"),
    ]
    items += [
        (23, None),
        (24, "?!"),
        (None, generate_text("no id", 12)),
        *[(25, generate_text("twice", 11))] * 2,
    ]
    items += [
        (26, generate_text("twice", 10)),
        (27, generate_text("long", 30_000)[-200:]),
        (28, "ünï"),
    ]
    rows = (
        [(n, generate_repetitive_text(n)) for n in range(60)]
        + make_edge_case_rows()
        + [(70, generate_text("twice", 9))]
    )
    result_df = find_contamination(
        create_documents_df(spark, rows),
        with_conflicting_columns(table(spark, items, BENCHMARK_SCHEMA)),
    )
    assert sort_rows(result_df) == sort_rows(expected_rows(rows, items))


def test_filter_evaluates_rows_with_same_id_independently(spark):
    question = generate_text("question", 12)
    docs_df = create_documents_df(
        spark, [(1, f"Q: {question}?"), (1, "clean"), (None, question), (None, None)]
    )
    filtered_df = drop_contaminated(
        docs_df, table(spark, [(0, question)], BENCHMARK_SCHEMA)
    )
    assert sort_rows(filtered_df) == sort_rows(
        docs_df.filter("text IS NULL OR text = 'clean'")
    )


def test_empty_tables_produce_no_matches(spark):
    result_df = find_contamination(
        create_documents_df(spark, [(1, "a b")]), table(spark, [], BENCHMARK_SCHEMA)
    )
    assert sort_rows(result_df) == [(1, 2, [], [], False)]
    assert find_contamination(
        create_documents_df(spark, []), table(spark, [(1, "a")], BENCHMARK_SCHEMA)
    ).isEmpty()
