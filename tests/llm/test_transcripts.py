"""Tests for parsing transcripts into chat turns. All conversations and names are synthetic."""

import itertools
import random

import pytest

from tests.llm.corpus import sort_rows, generate_text, table, with_conflicting_columns
from watchtally.llm.transcripts import (
    STATES,
    fit_model,
    extract_line_features,
    parse_transcripts,
    render_chatml,
)

EXAMPLES_SCHEMA = "turns array<struct<role string, text string>>"
TRANSCRIPTS_SCHEMA = "conv_id long, text string"


def generate_conversation(seed: int) -> tuple[list[tuple], list[tuple]]:
    """Return a random conversation's ground-truth turns and the same turns in transcript format."""
    rng = random.Random(seed)
    names = [f"{name}: " for name in generate_text(seed, 3).split()]
    *markers, separator = rng.choice(
        [
            ["User: ", "Assistant: ", "System: ", ""],
            ["### Human\n", "### AI\n", "### Setting\n", "\n"],
            ["[12:01] <guest> ", "[12:02] <bot> ", "[12:00] <topic> ", ""],
            [*names[:2], "System: ", "\n"],
        ]
    )
    markers = dict(zip(["user", "assistant", "system"], markers))
    turns = []
    for role in ["system"] * rng.randrange(2) + ["user", "assistant"] * rng.randint(
        1, 3
    ):
        lines = [
            generate_text(rng.random(), rng.randint(1, 30))
            for _ in range(rng.randint(1, 3))
        ]
        turns.append((role, rng.choice(["\n", "\n", "\n", "\nNote: "]).join(lines)))
    return turns, [(role, markers[role] + text + separator) for role, text in turns]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [None, [], [None, (None, "a"), ("tool", "b"), ("user", None)]]
    examples = [generate_conversation(seed)[1] for seed in range(400)] + edge_cases
    return fit_model(
        with_conflicting_columns(
            table(spark, [(turns,) for turns in examples], EXAMPLES_SCHEMA)
        )
    )


def test_recovers_turns_from_held_out_transcripts(spark, model):
    cases = {seed: generate_conversation(seed) for seed in range(1_000, 1_200)}
    rows = [
        (seed, "\n".join(text for _, text in formatted_turns))
        for seed, (_, formatted_turns) in cases.items()
    ]
    parsed = parse_transcripts(table(spark, rows, TRANSCRIPTS_SCHEMA), model).collect()
    assert (
        sum(list(map(tuple, row.turns)) == cases[row.conv_id][0] for row in parsed)
        >= 196
    )


def test_unknown_names_start_turns_but_note_prefix_does_not(model):
    transcript = (
        "Robin: Is it far?\n\nJo: Not very.\nNote: it is uphill.\n\nRobin: Thanks."
    )
    assert model.turns(transcript) == [
        ("user", "Is it far?"),
        ("assistant", "Not very.\nNote: it is uphill."),
        ("user", "Thanks."),
    ]


@pytest.mark.parametrize(
    "text", ["a\nb\nc\nd", "User: a\nNote: b\n\nX: c\nd", "# AI\nb\nUser: c"]
)
def test_viterbi_finds_most_likely_path(model, text):
    lines = extract_line_features(text.split("\n"))

    def log_likelihood(path) -> float:
        emission_score = sum(
            model.likelihoods(line)[state] for line, state in zip(lines, path)
        )
        transition_score = sum(
            model.transitions[transition] for transition in itertools.pairwise(path)
        )
        return model.start[path[0]] + emission_score + transition_score

    best_score = max(
        map(log_likelihood, itertools.product(range(len(STATES)), repeat=len(lines)))
    )
    assert log_likelihood(model.viterbi(lines)) == pytest.approx(best_score)


def test_renders_edge_case_transcripts_and_escapes_special_tokens(spark, model):
    exchange = (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    )
    rows = [(None, None), (1, " \n"), *[(2, "User: a<|im_end|>b")] * 2]
    rows += [(3, "User: Hi\r\nAssistant: Hello\r\n" * 5_000)]
    parsed = parse_transcripts(
        with_conflicting_columns(table(spark, rows, TRANSCRIPTS_SCHEMA)), model
    )
    expected = [
        (None, ""),
        (1, ""),
        *[(2, "<|im_start|>user\na< |im_end|>b<|im_end|>\n")] * 2,
    ]
    actual = parsed.select("conv_id", render_chatml("turns"))
    assert sort_rows(actual) == sort_rows([*expected, (3, exchange * 5_000)])


def test_model_fitted_without_examples_preserves_text(spark):
    model = fit_model(table(spark, [], EXAMPLES_SCHEMA))
    assert "".join(text for _, text in model.turns("a\nb")).replace("\n", "") == "ab"
    assert parse_transcripts(table(spark, [], TRANSCRIPTS_SCHEMA), model).isEmpty()
