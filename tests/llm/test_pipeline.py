"""End-to-end pipeline tests on a corpus that exercises all five stages."""

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    make_near_duplicate,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from watchtally.sources.scratch import materialise

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
NOTICE = "All rights reserved."


def write_corpus(
    spark, corpus_dir, rows: list[tuple], labels: list[tuple], items: list[tuple]
) -> str:
    document_rows = [
        (*row, None, f"site{index % 12}", None) for index, row in enumerate(rows)
    ]
    tables = {
        "documents": with_conflicting_columns(
            table(spark, document_rows, DOCUMENTS_SCHEMA)
        ),
        "labels": table(spark, labels, "doc_id long, quality int"),
        "benchmark": table(spark, items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> list:
    rows = [(n, f"{generate_text(n, 100)}\n{NOTICE}") for n in range(30)]
    rows += [(n, generate_text(n, 100).replace(" ", "### ")) for n in range(100, 110)]
    rows += [
        (200, make_near_duplicate(generate_text(1, 100), 1, 1)),
        (201, generate_text(2, 100)),
    ]
    rows += [(300, f"{generate_text(300, 80)} {generate_text('question', 15)}")]
    labels = [(n, 1) for n in range(20)] + [(n, 0) for n in range(100, 107)]
    items = [(0, generate_text("question", 15))]
    rows += make_edge_case_rows()
    corpus_dir = write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), rows, labels, items
    )
    stage_outputs = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs.append(
            materialise(stage(spark, stage_outputs[-1], corpus_dir), name)
        )
    return stage_outputs


def test_each_stage_removes_only_expected_content(outputs):
    def get_doc_ids(stage_index: int) -> list:
        return sorted((row.doc_id for row in outputs[stage_index].collect()), key=str)

    clean_ids = [*range(30), 904, 905, 905, 906, None]
    assert all(df.dtypes == outputs[0].dtypes for df in outputs[:-1])
    assert (
        get_doc_ids(1)
        == get_doc_ids(2)
        == sorted([*clean_ids, 200, 201, 300, 904], key=str)
    )
    assert all(
        NOTICE not in r.text and r.n_chars == len(r.text) for r in outputs[2].collect()
    )
    assert get_doc_ids(3) == sorted([*clean_ids, 300], key=str)
    assert get_doc_ids(4) == sorted(clean_ids, key=str)


def test_final_stage_packs_all_remaining_tokens(outputs, token_ids):
    expected_tokens = [
        token for row in outputs[4].collect() for token in (*token_ids(row.text), 0)
    ]
    packed_tokens = np.frombuffer(
        b"".join(row.ids for row in outputs[5].collect()), "<u2"
    )
    assert sorted(packed_tokens.tolist()) == sorted(expected_tokens)


def test_clean_text_duplicated_across_sources_is_packed_once(
    spark, tmp_path, token_ids
):
    text = f"{generate_text('opening', 60)}\n{generate_text('ending', 60)}"
    corpus_dir = write_corpus(spark, tmp_path, [(n, text) for n in range(12)], [], [])
    pieces = corpus_pipeline.run(spark, corpus_dir).collect()
    packed_rows = [
        (piece.doc_id, np.frombuffer(piece.ids, "<u2").tolist()) for piece in pieces
    ]
    assert packed_rows == [(0, [*token_ids(text), 0])]


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], [], [])
    ).isEmpty()
