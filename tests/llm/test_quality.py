"""Tests for text statistics against brute force and for learned rules on held-out documents."""

import random
import re
from collections import Counter

import numpy as np

from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    table,
)
from tests.support import get_executed_plan
from watchtally.llm import quality
from watchtally.llm.decision_list import Condition, DecisionList, learn_decision_list
from watchtally.llm.queries import read_table
from watchtally.llm.rows import is_held_out, sample_labelled_docs

LABELS_SCHEMA = "doc_id long, quality int"


def expected_verdict(doc_id: int | None, text: str | None) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return doc_id, *counts, base_failed, not base_failed, None


def test_base_counts_match_brute_force(spark, sample_documents):
    rng = random.Random(1)
    rows = [
        (n, " ".join(rng.choices(["a", "A", "a\n"], k=n))) for n in range(0, 120, 3)
    ]
    repeated_text = generate_text("refrain", 15)
    rows += [
        (n, f"{repeated_text} {generate_text(n, n)} {repeated_text}") for n in (69, 70)
    ]
    rows += make_edge_case_rows() + sample_documents[:300]
    result_df = quality.evaluate_quality(
        create_documents_df(spark, rows), DecisionList()
    )
    assert sort_rows(result_df) == sort_rows(expected_verdict(*row) for row in rows)


def test_sequential_covering_recovers_true_rules_despite_label_noise():
    rng = np.random.default_rng(2)
    features = {name: rng.random(4_000) for name in "abcd"}
    true_labels = (features["a"] > 0.9) | (
        (features["b"] <= 0.3) & (features["c"] > 0.6)
    )
    rules = learn_decision_list(
        features, true_labels ^ (rng.random(4_000) < 0.02)
    ).rules
    rule_masks = [
        np.all([condition.holds(features[condition.feature]) for condition in rule], 0)
        for rule in rules
    ]
    assert (np.any(rule_masks, axis=0) == true_labels).mean() > 0.99
    assert sum(map(len, rules)) <= 8


def test_returns_name_of_first_matching_rule(spark):
    specific_rule = Condition("x", True, 5), Condition("y", False, 0)
    rules = DecisionList((specific_rule, (Condition("x", True, 1),)))
    df = table(spark, [(9.0, 0.0), (9.0, 1.0), (1.0, 0.0)], "x double, y double")
    matched_rules = [rule for (rule,) in df.select(rules.first_match()).collect()]
    assert matched_rules == ["x > 5 AND y <= 0", "x > 1", None]


def test_learned_rules_are_accurate_on_held_out_documents(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    rules = quality.learn_rules(docs_df, labels_df.filter(~is_held_out("doc_id")))
    predictions_df = quality.evaluate_quality(
        docs_df.filter(is_held_out("doc_id")), rules
    ).join(labels_df, "doc_id")
    outcomes = (
        predictions_df.filter("NOT base_failed").select("quality", "kept").collect()
    )
    assert any(not label for label, _ in outcomes)
    assert np.mean([label == prediction for label, prediction in outcomes]) >= 0.97


def test_filter_preserves_columns_and_computes_stats_once_without_python_udf_or_shuffle(
    spark,
):
    docs_df = create_documents_df(
        spark, [(1, generate_text(1, 50)), (2, generate_text(2, 50).upper()), (3, None)]
    )
    filtered_df = quality.drop_rejected(
        docs_df, DecisionList(((Condition("upper_case_share", True, 0.5),),))
    )
    assert filtered_df.collect() == docs_df.filter("doc_id = 1").collect()
    plan = get_executed_plan(filtered_df)
    assert plan.count("Generate") == 1 and not re.search("Python|Arrow|Exchange", plan)


def test_learns_no_rules_without_usable_labels(spark):
    labels_df = table(
        spark, [(904, 0), (904, 1), (905, None), (None, 0)], LABELS_SCHEMA
    )
    assert (
        quality.learn_rules(
            create_documents_df(spark, make_edge_case_rows()), labels_df
        )
        == DecisionList()
    )
    rules = quality.learn_rules(
        create_documents_df(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    assert quality.evaluate_quality(create_documents_df(spark, []), rules).isEmpty()


def test_sample_size_is_bounded_with_duplicate_doc_ids(spark):
    docs_df = create_documents_df(spark, [(n % 50, f"text {n}") for n in range(200)])
    labels_df = table(spark, [(n, n % 2) for n in range(50)], LABELS_SCHEMA)
    sample = sample_labelled_docs(docs_df, labels_df, "quality", 10).collect()
    assert len(sample) == len({row.doc_id for row in sample}) == 10
