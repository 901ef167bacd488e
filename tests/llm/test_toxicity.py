"""Tests for the clause grammar and the trained toxicity model. All abusive sentences are synthetic."""

import itertools
import math
import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    table,
)
from tests.support import read_rows
from watchtally.llm.queries import toxicity_scores
from watchtally.llm.toxicity import Model, fit_model, score_toxicity
from watchtally.llm.transducers import GRAMMAR, TRANSDUCERS, Symbol

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    "text, weights",
    [
        ("What an idiot.", [1]),
        ("YOU are such an IDIOT!", [2]),
        ("You are not an idiot.", [0.2]),
        ("You aren’t a stupid idiot", [0.2]),
        ("No, idiot", [1]),
        ("It is not. Idiot! Moron", [1, 1]),
        ("The witness said you are an idiot.", [0.2]),
        ('The word "idiot" is rude.', [0.1]),
        ('They said "hello", what a moron', [1]),
        ("I will kill you.", [3]),
        ("I would never hurt you.", [0.3]),
        ("Kill the stuck process if you can.", []),
        ("A foolproof skill for you.", []),
    ],
)
def test_grammar_assigns_clause_weights(text, weights):
    assert [weight for _, weight in Model().matched_clauses(text)] == pytest.approx(
        weights
    )


def test_composed_transducer_matches_sequential_application():
    def transduce(transducer, symbols):
        state, arcs = 0, []
        for symbol in symbols:
            arcs.append(transducer.arcs[state][symbol])
            state = arcs[-1].state
        return [arc.output for arc in arcs], math.prod(arc.weight for arc in arcs)

    for clause in itertools.product(list(Symbol)[:8], repeat=4):
        symbols, total_weight = clause, 1.0
        for stage in TRANSDUCERS:
            symbols, weight = transduce(stage, symbols)
            total_weight *= weight
        assert transduce(GRAMMAR, clause) == (symbols, pytest.approx(total_weight))


def test_learns_unknown_insults_and_their_stems(spark):
    insult_templates = ["blorg", "zwick{}", "", "", "", "", "", ""]
    rows = [
        (n, f"{generate_text(n, 30)} {insult_templates[n % 8].format(n)} common.")
        for n in range(160)
    ]
    labels = table(spark, [(n, int(n % 8 < 2)) for n in range(160)] * 2, LABELS_SCHEMA)
    model = fit_model(create_documents_df(spark, rows + make_edge_case_rows()), labels)
    assert list(model.insults) == ["blorg"]
    unseen_texts = [
        "You blorg!",
        "Such a zwickest one.",
        "Very common.",
        "They said it is no blorg.",
    ]
    scored = score_toxicity(
        create_documents_df(spark, list(enumerate(unseen_texts))), model
    )
    scores = dict(scored.drop("clauses").collect())
    assert [scores[n] >= 0.5 for n in range(4)] == [True, True, False, False]


def test_edge_case_rows_and_empty_tables_yield_default_model_and_low_scores(spark):
    docs = create_documents_df(spark, make_edge_case_rows())
    assert (
        fit_model(docs, table(spark, [(904, 1), (905, None), (None, 0)], LABELS_SCHEMA))
        == Model()
    )
    model = fit_model(create_documents_df(spark, []), table(spark, [], LABELS_SCHEMA))
    scored = score_toxicity(docs, model).collect()
    assert sort_rows(row[:1] for row in scored) == sort_rows(
        row[:1] for row in make_edge_case_rows()
    )
    assert all(0 < row.score < 0.05 and not row.clauses for row in scored)
    assert score_toxicity(create_documents_df(spark, []), model).isEmpty()


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, large_dir):
    scored = {row.doc_id: row for row in toxicity_scores(spark, large_dir).collect()}
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in scored.items()
    )
    labels = [
        row for row in read_rows(large_dir, "labels") if scored[row["doc_id"]].held_out
    ]
    outcomes = [(row["toxic"], scored[row["doc_id"]].predicted) for row in labels]
    y_true, y_pred = np.array(outcomes, bool).T
    assert y_pred[y_true].mean() > 0.9 and y_pred[~y_true].mean() < 0.01
