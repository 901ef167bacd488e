"""Parse plain-text chat transcripts into turns and render them in a canonical format.

Speaker markers vary ("User:", "### Response", "[bot]", a name, or no marker at all), and ordinary
lines may look like markers ("Note: ..."). A hidden Markov model resolves the ambiguity. Each state
combines a line's role with whether the line starts a turn, and the emissions are per-line features.
Viterbi decoding finds the most likely state sequence for the whole transcript.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtally.llm.tasks import map_arrow_columns

ROLES = ("user", "assistant", "system")
STATES = [(role, starts_turn) for role in ROLES for starts_turn in (True, False)]
MAX_SYMBOLS = 5_000

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_NAME = r"[^\W\d][\w-]{0,19}(?: [\w-]{1,12})?"
_MARKER = re.compile(
    rf"""(?:[\[(]?\d\d?:\d\d(?::\d\d)?[\])]?\ )?
    (?: \#{{1,4}}\ (?P<heading>(?-x:{_NAME}))(?::|\s*$) | \*\*(?P<bold>(?-x:{_NAME}))(?::\*\*|\*\*:)
      | \[(?P<square>(?-x:{_NAME}))\]:? | <\|?(?P<angle>(?-x:{_NAME}))\|?>
      | (?P<colon>(?-x:{_NAME})):(?=\s|$) )\s?""",
    re.VERBOSE,
)
_PREVIOUS, _START = "previous", "start"
_TURNS_TYPE = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


class Line(NamedTuple):
    """A non-blank line's index, candidate speaker marker length and features."""

    number: int
    marker_length: int
    features: dict[str, str]


@dataclass(frozen=True)
class Model:
    """HMM parameters as log probabilities. Emission tables use ``None`` for unknown values."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: Mapping[str, Mapping[str | None, np.ndarray]]

    def likelihoods(self, line: Line) -> np.ndarray:
        """Return the log-likelihood of the line's features under each state."""
        tables = self.emissions.items()
        log_probs = (
            table.get(line.features[name], table[None]) for name, table in tables
        )
        return sum(log_probs, np.zeros(len(STATES)))

    def viterbi(self, lines: Sequence[Line]) -> list[int]:
        """Return the most likely state sequence, breaking ties by lowest state index."""
        if not lines:
            return []
        scores = self.start + self.likelihoods(lines[0])
        backpointers = []
        for line in lines[1:]:
            candidate_scores = scores[:, None] + self.transitions
            backpointers.append(candidate_scores.argmax(axis=0))
            scores = candidate_scores.max(axis=0) + self.likelihoods(line)
        path = [int(scores.argmax())]
        for backpointer in reversed(backpointers):
            path.append(int(backpointer[path[-1]]))
        return path[::-1]

    def turns(self, transcript: str) -> list[tuple[str, str]]:
        """Return each turn's role and text, stripped of its marker and surrounding whitespace."""
        raw_lines = transcript.split("\n")
        lines = extract_line_features(raw_lines)
        states = (STATES[state] for state in self.viterbi(lines))
        turn_starts = [
            (line, role)
            for line, (role, starts_turn) in zip(lines, states, strict=True)
            if starts_turn
        ]
        turn_ends = [*(line.number for line, _ in turn_starts[1:]), len(raw_lines)]
        return [
            (
                role,
                "\n".join(raw_lines[line.number : end])[line.marker_length :].strip(),
            )
            for (line, role), end in zip(turn_starts, turn_ends, strict=False)
        ]


def extract_line_features(raw_lines: Sequence[str]) -> list[Line]:
    """Extract features from each non-blank line of a transcript.

    ``voice`` identifies speakers by order of first appearance, so it generalises to unseen names.
    ``gap`` indicates whether the previous line is blank, if the transcript has any blank lines.
    """
    markers = {
        number: _MARKER.match(text)
        for number, text in enumerate(raw_lines)
        if text.strip()
    }
    speakers = {
        n: (m.lastgroup, m[m.lastgroup].lower()) for n, m in markers.items() if m
    }
    speaker_counts = Counter(speakers.values())
    speaker_order = {name: min(order, 3) for order, name in enumerate(speaker_counts)}
    first_style = next((style for style, _ in speaker_counts), None)
    has_gaps = bool(markers) and max(markers) - min(markers) >= len(markers)
    lines, after_bare_marker = [], False
    for number, marker in markers.items():
        style, name = key = speakers.get(number, (None, ""))
        marker_length = marker.end() if marker else 0
        body = raw_lines[number][marker_length:].strip()
        voice = (
            (speaker_order[key], speaker_counts[key] > 1, style == first_style)
            if marker
            else after_bare_marker
        )
        features = {
            "speaker": name,
            "voice": str(voice),
            "gap": str(number - 1 not in markers if has_gaps else None),
            "length": str(len(body).bit_length()),
            "ending": body[-1] if body.endswith((".", "?", "!", ":")) else "",
        }
        lines.append(Line(number, marker_length, features))
        after_bare_marker = not body
    return lines


def fit_model(examples: DataFrame, min_count: int = 3, smoothing: float = 0.1) -> Model:
    """Fit the HMM from transition and emission counts over labelled transcripts.

    Each row's ``turns`` is an array of structs with a ``role`` and the turn's raw ``text``,
    including its marker. Turns with no text or an unknown role are skipped. Values seen fewer than
    ``min_count`` times, or outside the ``MAX_SYMBOLS`` most frequent, are pooled as unknown.
    Empty input produces a uniform model.
    """

    def extract_events(_: pa.Array, transcripts: pa.Array) -> list[pa.Array]:
        event_type = pa.struct(
            [("feature", pa.string()), ("value", pa.string()), ("state", pa.int32())]
        )
        events = [
            list(_extract_emissions(turns or [])) for turns in transcripts.to_pylist()
        ]
        return [pa.array(events, pa.list_(event_type))]

    training_df = examples.select(
        F.concat_ws("\n", "turns.text").alias("text"), "turns"
    )
    schema = "events array<struct<feature string, value string, state int>>"
    by_state = F.array(
        *(F.count_if(F.col("state") == state) for state in range(len(STATES)))
    )
    counts = (
        map_arrow_columns(training_df, ["text", "turns"], extract_events, schema)
        .select(F.inline("events"))
        .groupingSets([["feature", "value"], ["feature"]], "feature", "value")
        .agg(by_state.alias("by_state"), F.count("*").alias("total"))
        .filter(F.col("total") >= min_count)
        .orderBy(F.desc("total"), "feature", "value")
    )
    tables: dict[str, dict] = defaultdict(dict)
    for feature, value, state_counts, _ in counts.take(MAX_SYMBOLS):
        tables[feature][value] = np.array(state_counts, float)

    transitions = tables.pop(_PREVIOUS, {})
    source_states = [*map(str, range(len(STATES))), _START]
    transitions = (
        np.array(
            [transitions.get(source, np.zeros(len(STATES))) for source in source_states]
        )
        + smoothing
    )
    # A continuation line must have the same role as the previous line.
    prev_roles = [*(role for role, _ in STATES), None]
    allowed = np.array(
        [
            [starts_turn or role == prev for role, starts_turn in STATES]
            for prev in prev_roles
        ]
    )
    transitions = np.where(
        allowed,
        np.log(transitions / (transitions * allowed).sum(axis=1)[:, None]),
        -np.inf,
    )
    emissions = {
        feature: _smoothed_log_probs(table, smoothing)
        for feature, table in tables.items()
    }
    return Model(transitions[-1], transitions[:-1], emissions)


def parse_transcripts(transcripts: DataFrame, model: Model) -> DataFrame:
    """Replace the ``text`` column with ``turns``, an array of (``role``, ``text``) structs.

    Any existing ``turns`` column is overwritten; other columns pass through. Each row is parsed
    independently as a complete transcript. A null or blank transcript yields no turns.
    """

    def parse_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array([model.turns(text) for text in texts.to_pylist()], _TURNS_TYPE)
        ]

    schema = "turns array<struct<role string, text string>>"
    return map_arrow_columns(transcripts.drop("turns"), ["text"], parse_batch, schema)


def render_chatml(turns: Column | str) -> Column:
    """Render turns as ChatML, escaping embedded delimiters to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        text = F.regexp_replace(
            F.coalesce(turn["text"], F.lit("")), r"<\|(?=im_)", "< |"
        )
        return F.concat(
            F.lit(TURN_START), turn["role"], F.lit("\n"), text, F.lit(f"{TURN_END}\n")
        )

    return F.concat_ws("", F.transform(turns, render_turn))


def _extract_emissions(turns: list[dict]) -> Iterator[tuple[str, str, int]]:
    """Yield (feature, value, state) tuples for each non-blank line of a labelled transcript."""
    raw_lines, turn_by_line = [], []
    for turn in turns:
        if turn and turn["text"] and turn["role"] in ROLES:
            raw_lines += turn["text"].split("\n")
            turn_by_line += [turn] * (len(raw_lines) - len(turn_by_line))
    prev_state, prev_turn = _START, None
    for line in extract_line_features(raw_lines):
        current_turn = turn_by_line[line.number]
        state = STATES.index((current_turn["role"], current_turn is not prev_turn))
        yield from (
            (*event, state)
            for event in [(_PREVIOUS, prev_state), *line.features.items()]
        )
        prev_state, prev_turn = str(state), current_turn


def _smoothed_log_probs(counts: dict[str | None, np.ndarray], smoothing: float) -> dict:
    """Convert per-value counts to smoothed log probabilities; ``counts[None]`` is the total."""
    total = counts.pop(None)
    counts[None] = total - sum(counts.values())
    denominator = total + smoothing * len(counts)
    return {
        value: np.log((count + smoothing) / denominator)
        for value, count in counts.items()
    }
