"""Tests for paragraph and passage deduplication against a brute-force reference."""

import math
import random

from tests.llm.corpus import (
    create_documents_df,
    make_near_duplicate,
    exact_components,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    tokenize_words,
)
from tests.support import read_task_metrics
from watchtally.llm.substrings import remove_duplicate_passages


def expected_removals(rows: list[tuple]) -> dict[tuple, set[int]]:
    """Return the indices of the words that should be removed from each distinct row."""
    sorted_rows = sorted(
        set(rows), key=lambda row: math.inf if row[0] is None else row[0]
    )
    paragraphs, removed = [], {row: set() for row in sorted_rows}
    for row in sorted_rows:
        start = 0
        for line in (row[1] or "").split("\n"):
            end = start + len(tokenize_words(line))
            paragraphs += [(row, range(start, end), line)] * (end - start >= 50)
            start = end
    for index, component in enumerate(
        exact_components([line for *_, line in paragraphs])
    ):
        if index > min(component):
            removed[paragraphs[index][0]].update(paragraphs[index][1])

    first_doc_ids, first_intact_doc_ids = {}, {}
    for row in sorted_rows:
        words, paragraph_removals = tokenize_words(row[1]), set(removed[row])
        for window in (range(offset, offset + 50) for offset in range(len(words) - 49)):
            passage_hash = hash(tuple(words[window.start : window.stop]))
            is_retained = (
                paragraph_removals.isdisjoint(window)
                and first_intact_doc_ids.setdefault(passage_hash, row[0]) == row[0]
            )
            if (
                first_doc_ids.setdefault(passage_hash, row[0]) != row[0]
                and not is_retained
            ):
                removed[row].update(window)
    return removed


def assert_matches_brute_force(spark, rows: list[tuple], **options) -> None:
    removed = expected_removals(rows)
    expected, actual = [], []
    for row in rows:
        remaining_words = [
            word
            for n, word in enumerate(tokenize_words(row[1]))
            if n not in removed[row]
        ]
        expected.append(
            (row[0], remaining_words, sorted(removed[row]), len(removed[row]))
        )
    for doc_id, text, spans, count in remove_duplicate_passages(
        create_documents_df(spark, rows), **options
    ).collect():
        actual.append(
            (
                doc_id,
                tokenize_words(text),
                [n for span in spans for n in range(*span)],
                count,
            )
        )
    assert any(removed.values())
    assert sort_rows(actual) == sort_rows(expected)


def test_sample_documents_match_brute_force(spark, sample_documents):
    assert_matches_brute_force(spark, sample_documents)


def test_edge_case_rows_and_shared_passage_match_brute_force(spark):
    passage = generate_text("passage", 60)
    rows = [
        (n, f"{generate_text(n, n)} {passage} {generate_text(-n, 30)}")
        for n in range(1, 40)
    ]
    rows += [
        (
            100 + n,
            f"{generate_text(n, 3)}\n{make_near_duplicate(generate_text('twice', 70), n, 1)}",
        )
        for n in range(30)
    ]
    rows += [
        (200, f"{generate_text('x', 60)}\n{generate_text('x', 60)}"),
        (201, f"quoted {generate_text('no id', 55)}"),
    ]
    assert_matches_brute_force(spark, rows + make_edge_case_rows(), block_bytes=12_000)


def test_removes_all_words_from_exact_duplicate_with_mixed_line_lengths(spark):
    text = "\n".join(
        generate_text(n, num_words) for n, num_words in enumerate([33, 54, 7, 60, 37])
    )
    actual = remove_duplicate_passages(
        create_documents_df(spark, [(n, text) for n in (1, 2, 3)])
    )
    assert sort_rows(actual.drop("removed_spans")) == [
        (1, text, 0),
        (2, "", 191),
        (3, "", 191),
    ]


def test_keeps_first_intact_passage_after_paragraph_deduplication(spark):
    paragraph = generate_text("paragraph", 600)
    suffix = generate_text("addition", 50)
    rows = [(1, paragraph), *((n, f"{paragraph} {suffix}") for n in (2, 3))]
    rows += [(n, f"{generate_text(n, 80)} {suffix}") for n in (4, 5)]
    counts = remove_duplicate_passages(create_documents_df(spark, rows)).select(
        "doc_id", "n_removed_words"
    )
    assert dict(counts.collect()) == {1: 0, 2: 650, 3: 650, 4: 0, 5: 50}


def test_overlapping_excerpts_with_different_line_breaks_match_brute_force(spark):
    rng = random.Random(0)
    source = generate_text("source", 900).split()
    rows = []
    for doc_id in range(80):
        start = rng.randrange(0, 700, 35)
        words = source[start : start + rng.choice([55, 120, 130, 200])]
        text = "".join(word + rng.choices(" \n", [70, 1])[0] for word in words)
        rows.append((doc_id, make_near_duplicate(text, doc_id, doc_id % 2)))
    assert_matches_brute_force(spark, rows)


def test_duplicate_passages_do_not_shuffle_one_record_per_word(spark, event_log_dir):
    rows = [
        (n, f"{generate_text(n, 2_000)} {generate_text(f'passage {n // 2}', 3_000)}")
        for n in range(20)
    ]
    spark.sparkContext.setLocalProperty("copied.passages", "removal")
    try:
        counts = remove_duplicate_passages(create_documents_df(spark, rows)).select(
            "doc_id", "n_removed_words"
        )
        assert dict(counts.collect()) == {n: 3_000 * (n % 2) for n in range(20)}
    finally:
        spark.sparkContext.setLocalProperty("copied.passages", None)
    tasks = read_task_metrics(spark, event_log_dir, "copied.passages")["removal"]
    shuffle_records = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )
    assert shuffle_records < 20 * 3_000 / 2


def test_preserves_text_around_removed_span(spark):
    passage = generate_text("passage", 50)
    short_passage = generate_text("shorter", 49)
    unique_text = generate_text("own", 80)
    rows = [
        (1, f"{generate_text(1, 80)} {passage}\n{short_passage}"),
        (2, f" {unique_text}  {passage.title()}\n\nEnd. ".replace("É", "é")),
        (3, f"{passage} {generate_text(3, 80)}"),
        (4, f"Too short: {short_passage}"),
        (5, None),
    ]
    texts = dict(
        remove_duplicate_passages(create_documents_df(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert texts == dict(rows) | {
        2: f" {unique_text}\n\nEnd. ",
        3: generate_text(3, 80),
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_passages(create_documents_df(spark, [])).isEmpty()
