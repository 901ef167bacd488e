"""Tests for removing boilerplate lines shared by many sites."""

import string
from collections import defaultdict

import pytest

from tests.llm.corpus import (
    sort_rows,
    make_edge_case_rows,
    table,
    with_conflicting_columns,
)
from tests.support import read_rows
from watchtally.llm.boilerplate import (
    remove_boilerplate,
    find_frequent_lines,
    without_boilerplate,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def expected_rows(rows: list[tuple], min_sites: int) -> list[tuple]:
    sites_by_line = defaultdict(set)
    doc_ids_by_text = defaultdict(list)
    first_site_by_text = {}
    for doc_id, text, site in sorted(
        set(rows), key=lambda r: (r[0] is None, r[0], r[2] or "")
    ):
        doc_ids_by_text[text].append(doc_id)
        for line in (text or "").split("\n"):
            if site is not None and line.strip(string.whitespace):
                sites_by_line[line.strip(string.whitespace)].add(
                    first_site_by_text.setdefault(text, site)
                )
    expected = []
    for doc_id, text, _ in rows:
        lines = [] if text is None else text.split("\n")
        retained_lines = [
            line
            for line in lines
            if len(sites_by_line[line.strip(string.whitespace)]) < min_sites
        ]
        is_canonical = (
            len(doc_ids_by_text[text]) > 1 and doc_id == doc_ids_by_text[text][0]
        )
        if is_canonical and not "".join(retained_lines).strip(string.whitespace):
            retained_lines = lines
        expected.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sort_rows(expected)


def test_sample_and_edge_case_rows_match_brute_force(spark, sample_dir):
    rows = [
        (r["doc_id"], r["text"], r["source"])
        for r in read_rows(sample_dir, "documents")
    ]
    rows += [(*row, site) for row in make_edge_case_rows() for site in ("a", None)]
    rows += [(None, f"\n notice\r\nown {n}\n\nnotice", f"site{n}") for n in range(4)]
    rows += [
        (n, "one site only\nthree sites", site)
        for n, site in enumerate([*"aaaaaa", None])
    ]
    rows += [(7, "three sites", site) for site in "bc"] + [
        (8, "notice\nown\n" * 50_000, None)
    ]
    cleaned_df = remove_boilerplate(
        with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA)), min_sites=4
    )
    assert sort_rows(cleaned_df) == expected_rows(rows, 4)


@pytest.mark.parametrize("sketch_bits", [4, 10])
def test_threshold_is_exact_regardless_of_sketch_precision(spark, sketch_bits):
    lines_df = spark.range(1, 500).selectExpr(
        "id AS line_hash", "explode(sequence(1000 * id + 1, 1001 * id)) AS site"
    )
    result_df = find_frequent_lines(lines_df.union(lines_df), 300, sketch_bits)
    assert sorted(line_hash for (line_hash,) in result_df.collect()) == list(
        range(300, 500)
    )


def test_filter_drops_only_documents_that_are_entirely_boilerplate(spark):
    rows = [
        (1, "notice\nown", "a"),
        (2, "notice\n ", "b"),
        (3, None, "c"),
        (4, "", None),
    ]
    docs_df = with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    cleaned_df = without_boilerplate(docs_df, min_sites=2)
    expected_df = table(spark, [(1, "own", "a"), *rows[2:]], DOCUMENTS_SCHEMA)
    assert cleaned_df.columns == docs_df.columns
    assert sort_rows(cleaned_df) == sort_rows(with_conflicting_columns(expected_df))


def test_removes_boilerplate_but_preserves_body_of_cross_site_duplicates(spark):
    rows = [(n, "title\nbody\nnotice", f"site{n}") for n in range(12)]
    rows += [(100 + n, f"own {n}\nnotice", f"site{n}") for n in range(12)]
    expected = [(n, "title\nbody", 3, 1) for n in range(12)]
    expected += [(100 + n, f"own {n}", 2, 1) for n in range(12)]
    assert sort_rows(
        remove_boilerplate(table(spark, rows, DOCUMENTS_SCHEMA))
    ) == sort_rows(expected)


def test_keeps_canonical_document_when_near_duplicates_make_all_lines_frequent(spark):
    rows = [(n, "title\n\nbody", f"site{n}") for n in (None, 5, 3, 4)]
    rows += [(100 + n, f"title\nbody\nown {n}", f"site{n}") for n in range(12)]
    cleaned_df = without_boilerplate(table(spark, rows, DOCUMENTS_SCHEMA)).filter(
        "text NOT LIKE 'own%'"
    )
    assert sort_rows(cleaned_df) == [(3, "title\n\nbody", "site3")]


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(table(spark, [], DOCUMENTS_SCHEMA)).isEmpty()
