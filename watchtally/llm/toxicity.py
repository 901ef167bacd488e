"""Score document toxicity by matching clauses against a weighted grammar.

A lexicon maps each word to its class. It starts from short seed lists and learns more insults, in
any language, from labelled documents. The grammar in ``transducers`` weights each clause, and
logistic regression converts a document's total weight and weight per word into a probability.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtally.llm.rows import sample_labelled_docs
from watchtally.llm.tasks import map_arrow_columns
from watchtally.llm.transducers import ABUSIVE, GRAMMAR, Symbol
from watchtally.sources.scratch import materialise

# Seed words for each class: English, plus the most common German, French and Spanish words.
SEED_WORDS = {
    Symbol.INSULT: "asshole bastard bitch cretin dumbass fool idiot idiots imbecile jerk moron "
    "morons scumbag stupid",
    Symbol.THREAT: "burn choke destroy hang hurt kill murder punch shoot stab strangle",
    Symbol.TARGET: "you you're your yourself yourselves him her dich euch toi vous usted",
    Symbol.NEGATION: "ain't aren't can't cannot didn't doesn't don't hardly isn't never no nobody "
    "nor not wasn't won't wouldn't kein keine nicht jamais pas nunca",
    Symbol.REPORT: "according alleged called calls claimed claims quoted reported said says "
    "shouted wrote yelled sagte dit dijo",
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.PAUSE: ", : ( ) — but",
}

STEM_LENGTHS = range(3, 9)
MAX_LEARNED = 20_000

_CLAUSE_END = re.compile(r"[.!?;]")
_WORD = r"[^\W_]+(?:'[^\W_]+)?"
_TOKEN = re.compile(rf'{_WORD}|["“”„«»,:()—]')
_SPARK_WORD = _WORD.replace(r"[^\W_]", r"[\p{L}\p{N}]")
_DEFAULT_WORD_ENTRY = (Symbol.WORD, 1.0)
_CLAUSES_TYPE = pa.list_(pa.struct([("clause", pa.string()), ("weight", pa.float64())]))


@dataclass(frozen=True)
class Model:
    """Weights of learned insults and insult stems, plus the logistic regression coefficients.

    The default model uses only the seed words and scores a short text with one plain insult toxic.
    """

    insults: Mapping[str, float] = field(default_factory=dict)
    stems: Mapping[str, float] = field(default_factory=dict)
    coefficients: tuple[float, ...] = (-4.0, 2.0, 2.0)

    def matched_clauses(self, text: str) -> Iterator[tuple[str, float]]:
        """Yield each clause that matches the grammar, lowercased, with its weight."""
        text = text.lower().replace("’", "'")
        # A clause cannot match without an abusive word, so only parse clauses that contain one.
        hits = [end for end, _ in self._triggers.iter(text)]
        if hits:
            text = _CLAUSE_END.sub("\n", text) + "\n"
        end = -1
        for hit in hits:
            if hit > end:
                start, end = text.rfind("\n", 0, hit) + 1, text.find("\n", hit)
                symbols = map(self._classify, _TOKEN.findall(text, start, end))
                if weight := GRAMMAR.best_match(symbols):
                    yield text[start:end].strip(), weight

    @cached_property
    def _lexicon(self) -> dict[str, tuple[Symbol, float]]:
        learned = {
            word: (Symbol.INSULT, weight) for word, weight in self.insults.items()
        }
        seeds = {
            word: (kind, 1.0)
            for kind, words in SEED_WORDS.items()
            for word in words.split()
        }
        return learned | seeds

    @cached_property
    def _triggers(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        abusive_words = (
            word for word, (kind, _) in self._lexicon.items() if kind in ABUSIVE
        )
        for term in (*self.stems, *abusive_words):
            automaton.add_word(term)
        automaton.make_automaton()
        return automaton

    def _classify(self, word: str) -> tuple[Symbol, float]:
        if word in self._lexicon or not self.stems:
            return self._lexicon.get(word, _DEFAULT_WORD_ENTRY)
        weight = max(self.stems.get(word[:length], 0.0) for length in STEM_LENGTHS)
        return (Symbol.INSULT, weight) if weight else _DEFAULT_WORD_ENTRY


def fit_model(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000) -> Model:
    """Learn insults and logistic coefficients from at most ``max_examples`` of ``labels.toxic``.

    Return the default model unless there are both toxic and clean examples.
    """
    sample = materialise(
        sample_labelled_docs(docs, labels, "toxic", max_examples), "examples"
    )
    normalised = F.replace(F.lower("text"), F.lit("’"), F.lit("'"))
    words = F.array_distinct(F.regexp_extract_all(normalised, F.lit(_SPARK_WORD), 0))
    toxic_id = F.when(F.col("label"), F.col("doc_id")).alias("toxic_id")
    occurrences = sample.select(toxic_id, F.explode(words).alias("word"))
    occurrences = materialise(
        occurrences.groupBy("word", "toxic_id").count(), "word-uses"
    )
    n_toxic, n_total = occurrences.agg(F.count("toxic_id"), F.sum("count")).first()
    if not n_toxic or n_toxic == n_total:
        return Model()

    insults = _select_toxic_terms(
        occurrences.withColumn("entry", F.col("word")), n_toxic / n_total
    )
    # Stems pool words that are too rare to be significant individually.
    stems = F.array_distinct(
        F.array(*(F.substring("word", 1, length) for length in STEM_LENGTHS))
    )
    stemmed = occurrences.filter(~F.col("word").isin(*insults)).withColumn(
        "entry", F.explode(stems)
    )
    model = Model(insults, _select_toxic_terms(stemmed, n_toxic / n_total, varied=True))

    examples = (
        _with_clauses(sample, model).select("doc_id", "label", *_features()).collect()
    )
    examples = np.array([row[1:] for row in sorted(examples)], float)
    return replace(
        model, coefficients=_fit_logistic_regression(examples[:, 1:], examples[:, 0])
    )


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Return each row's ``doc_id``, toxicity ``score`` from 0 to 1, and matched ``clauses``.

    The score depends only on the full text, so duplicate rows and null ids are scored as usual.
    Texts without a match, including null and empty ones, all get the same low score.
    """
    terms = zip(model.coefficients, _features(), strict=True)
    score = 1 / (
        1 + F.exp(-sum(coefficient * feature for coefficient, feature in terms))
    )
    return _with_clauses(docs.select("doc_id", "text"), model).select(
        "doc_id", score.alias("score"), "clauses"
    )


def _with_clauses(docs: DataFrame, model: Model) -> DataFrame:
    def match_clauses(texts: pa.Array) -> list[pa.Array]:
        texts = texts.to_pylist()
        clauses = [list(model.matched_clauses(text)) for text in texts]
        return [
            pa.array([len(text.split()) for text in texts]),
            pa.array(clauses, _CLAUSES_TYPE),
        ]

    schema = "n_words long, clauses array<struct<clause string, weight double>>"
    return map_arrow_columns(docs, ["text"], match_clauses, schema)


def _features() -> list[Column]:
    """Return the intercept and log1p of the distinct clauses' weight, total and per 100 words."""
    weights = F.array_distinct("clauses")["weight"]
    total = F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight)
    return [F.lit(1.0), F.log1p(total), F.log1p(100 * total / (F.col("n_words") + 20))]


def _select_toxic_terms(
    occurrences: DataFrame, base_rate: float, varied: bool = False
) -> dict[str, float]:
    """Return the terms significantly overrepresented in toxic documents, with their precision.

    A term needs an odds ratio of at least 10 and a log-likelihood ratio of at least 8. With
    ``varied``, it must also cover more than one distinct word in those documents.
    """
    word_hash = F.xxhash64("word")
    is_toxic = F.col("toxic_id").isNotNull()
    counts = (
        occurrences.groupBy("entry", "toxic_id")
        .agg(
            F.sum("count").alias("count"),
            F.min(F.when(is_toxic, word_hash)).alias("word"),
        )
        .groupBy("entry")
        .agg(
            F.count("toxic_id").alias("toxic"),
            F.sum(F.when(is_toxic, 0).otherwise(F.col("count"))).alias("clean"),
            (F.min("word") != F.max("word")).alias("varied"),
        )
    )
    n_toxic, n_clean = F.col("toxic"), F.col("clean")
    llr = sum(
        count * F.log(F.greatest(count, F.lit(1)) / ((n_toxic + n_clean) * rate))
        for count, rate in ((n_toxic, base_rate), (n_clean, 1 - base_rate))
    )
    odds_ratio = n_toxic / (n_clean + 0.25) * (1 - base_rate) / base_rate
    significant = counts.filter(
        (F.col("varied") == varied) & (odds_ratio >= 10) & (llr >= 8)
    )
    top_terms = significant.orderBy(llr.desc(), "entry").limit(MAX_LEARNED)
    return dict(top_terms.select("entry", n_toxic / (n_toxic + n_clean + 1)).collect())


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit coefficients by damped Newton steps, with a unit Gaussian prior at the default model."""
    prior = np.array(Model().coefficients)
    coefficients = prior.copy()
    for _ in range(100):
        probabilities = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (probabilities - labels) + coefficients - prior
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(np.abs(step).max(), 1)
    return tuple(coefficients.tolist())
