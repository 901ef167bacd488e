"""A weighted finite-state grammar for scoring abusive clauses.

A clause is represented as a sequence of word classes and passed through a cascade of five
transducers, each implementing one rule. They are composed into a single transition table with one
lookup per word. Weights multiply along a path, so "not an idiot" scores lower than "an idiot", and
"he said you are an idiot" scores lower than "you are an idiot".
"""

from collections.abc import Callable, Hashable, Iterable
from enum import IntEnum
from functools import reduce
from typing import NamedTuple


class Symbol(IntEnum):
    """Word classes, plus ``AIMED_INSULT`` and ``MATCH``, which only transducers emit."""

    (
        WORD,
        INSULT,
        THREAT,
        TARGET,
        NEGATION,
        REPORT,
        QUOTE,
        PAUSE,
        AIMED_INSULT,
        MATCH,
    ) = range(10)


ABUSIVE = (Symbol.INSULT, Symbol.THREAT)

REPORTED_WEIGHT = 0.1
NEGATED_WEIGHT = 0.1
TARGETED_INSULT_WEIGHT = 2.0
THREAT_WEIGHT = 3.0

# Number of subsequent words in the scope of a negation, a target and a threat verb.
NEGATION_WINDOW = 3
TARGET_WINDOW = 5
THREAT_WINDOW = 2


class Arc(NamedTuple):
    """A transition on one input symbol: next state, output symbol and weight."""

    state: Hashable
    output: Symbol
    weight: float = 1.0


class Transducer:
    """A deterministic weighted transducer with table ``arcs[state][symbol]`` and start state 0."""

    def __init__(self, start: Hashable, step: Callable[[Hashable, Symbol], Arc]):
        """Build the transition table from ``step`` for all states reachable from ``start``."""
        states = [start]
        self.arcs: list[list[Arc]] = []
        for state in states:
            arcs = [step(state, symbol) for symbol in Symbol]
            states.extend(
                dict.fromkeys(arc.state for arc in arcs if arc.state not in states)
            )
            self.arcs.append(
                [arc._replace(state=states.index(arc.state)) for arc in arcs]
            )

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with ``other``, which consumes this transducer's output."""

        def step(states: tuple[int, int], symbol: Symbol) -> Arc:
            first = self.arcs[states[0]][symbol]
            second = other.arcs[states[1]][first.output]
            return Arc(
                (first.state, second.state), second.output, first.weight * second.weight
            )

        return Transducer((0, 0), step)

    def best_match(self, words: Iterable[tuple[Symbol, float]]) -> float:
        """Return the maximum path weight from an abusive word to a match, including word weight."""
        state, path_weight, max_weight = 0, 0.0, 0.0
        for symbol, word_weight in words:
            state, output, arc_weight = self.arcs[state][symbol]
            path_weight = arc_weight * (
                word_weight if symbol in ABUSIVE else path_weight
            )
            if output is Symbol.MATCH:
                max_weight = max(max_weight, path_weight)
        return max_weight


def _step_reported_speech(state: tuple[bool, bool], symbol: Symbol) -> Arc:
    """Downweight abuse inside quotes, or after a reporting verb until the next quotation mark."""
    quoted, reported = state
    if symbol is Symbol.QUOTE:
        return Arc((not quoted, False), Symbol.PAUSE)
    if symbol is Symbol.REPORT:
        return Arc((quoted, True), Symbol.WORD)
    return Arc(
        state, symbol, REPORTED_WEIGHT if any(state) and symbol in ABUSIVE else 1.0
    )


def _step_negation(reach: int, symbol: Symbol) -> Arc:
    """Downweight abuse within the negation window; a pause ends the window."""
    if symbol is Symbol.NEGATION:
        return Arc(NEGATION_WINDOW, Symbol.WORD)
    if reach and symbol in ABUSIVE:
        return Arc(reach, symbol, NEGATED_WEIGHT)
    return Arc(0 if symbol is Symbol.PAUSE else max(reach - 1, 0), symbol)


def _step_target(reach: int, symbol: Symbol) -> Arc:
    """Mark insults as targeted when they closely follow a reference to the addressee."""
    if symbol is Symbol.TARGET:
        return Arc(TARGET_WINDOW, symbol)
    is_targeted = reach and symbol is Symbol.INSULT
    return Arc(max(reach - 1, 0), Symbol.AIMED_INSULT if is_targeted else symbol)


def _step_threat(reach: int, symbol: Symbol) -> Arc:
    """Match a threat verb only if its object is a person."""
    if symbol is Symbol.THREAT:
        return Arc(THREAT_WINDOW, Symbol.WORD)
    if reach and symbol is Symbol.TARGET:
        return Arc(0, Symbol.MATCH, THREAT_WEIGHT)
    return Arc(0 if symbol is Symbol.PAUSE else max(reach - 1, 0), symbol)


def _step_insult(state: int, symbol: Symbol) -> Arc:
    """Match every insult, giving targeted insults a higher weight."""
    weights = {Symbol.INSULT: 1.0, Symbol.AIMED_INSULT: TARGETED_INSULT_WEIGHT}
    return (
        Arc(state, Symbol.MATCH, weights[symbol])
        if symbol in weights
        else Arc(state, symbol)
    )


TRANSDUCERS = (
    Transducer((False, False), _step_reported_speech),
    *(
        Transducer(0, step)
        for step in (_step_negation, _step_target, _step_threat, _step_insult)
    ),
)
GRAMMAR = reduce(Transducer.then, TRANSDUCERS)
