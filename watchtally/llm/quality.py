"""Quality filtering using fixed base checks and a learned list of threshold rules.

Statistics and rules are row-level Spark expressions, so they need no shuffle or Python worker.
Words are delimited by ASCII whitespace. Null text is treated as empty and fails the base checks.
Texts are not truncated, and each row is evaluated independently, regardless of its id.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtally.llm.decision_list import DecisionList, learn_decision_list
from watchtally.llm.rows import sample_labelled_docs

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Features available to the rules, each defined as a (numerator, denominator) pair of counts.
FEATURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "upper_case_share": ("n_upper_case", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
}


def learn_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DecisionList:
    """Learn rules that reject documents similar to those whose ``labels.quality`` is 0.

    Rules are fitted to the statistics of at most ``max_examples`` labelled documents, excluding
    any that fail the base checks. With no low-quality examples, the list is empty and rejects
    nothing.
    """
    sample = _with_statistics(
        sample_labelled_docs(docs, labels, "quality", max_examples)
    )
    columns = ["document.doc_id", "document.label", *FEATURES]
    rows = sorted(sample.filter("NOT base_failed").select(*columns).collect())
    features = {name: np.array([row[name] for row in rows], float) for name in FEATURES}
    return learn_decision_list(
        features, np.array([not row.label for row in rows], bool)
    )


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return each document's base counts, ``kept`` flag and first matching rejection ``rule``."""
    return _apply_rules(docs, rules).select(
        "document.doc_id", *BASE_COUNTS, "base_failed", "kept", "rule"
    )


def drop_rejected(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the documents that pass the base checks and match no rule, with all their columns."""
    return _apply_rules(docs, rules).filter("kept").select("document.*")


def _apply_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    evaluated = _with_statistics(docs).withColumn("rule", rules.first_match())
    return evaluated.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def _with_statistics(docs: DataFrame) -> DataFrame:
    # A generator evaluates the counts once; a filter on plain columns would recompute them.
    counts = F.inline(F.array(_compute_base_counts(F.coalesce("text", F.lit("")))))
    ratios = {
        name: F.col(numerator) / F.greatest(denominator, F.lit(1))
        for name, (numerator, denominator) in FEATURES.items()
    }
    too_short = F.col("n_words") < MIN_WORDS
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return docs.select(F.struct("*").alias("document"), counts).withColumns(
        {**ratios, "base_failed": too_short | too_repetitive}
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def _compute_base_counts(text: Column) -> Column:
    def build_counts(parsed: Column) -> Column:
        words = parsed["words"]
        lines = parsed["lines"]
        non_lowercase = parsed["marks"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(non_lowercase, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_upper_case": F.regexp_count(non_lowercase, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(non_lowercase, F.lit(r"\P{L}")),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    parsed = F.struct(
        F.array_remove(F.split(text, r"\s"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        F.regexp_replace(text, r"[\p{Ll}\s]+", "").alias("marks"),
    )
    return _let(parsed, build_counts)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams of ``REPEAT_WINDOW`` words that occur more than once.

    Hashes identify candidate duplicates, and only those are compared as strings.
    """

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start + 1, REPEAT_WINDOW)

    def build_ngram_entry(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", get_ngram(start)).alias("words"), start.alias("at")
        )

    def count_from_hashes(hashes: Column) -> Column:
        packed = F.transform(
            hashes, lambda value, start: F.shiftleft(value, 31) + start
        )
        collisions = _filter_duplicate_entries(
            packed, lambda entry: F.shiftright(entry, 31)
        )
        candidates = F.transform(
            collisions, lambda entry: entry.bitwiseAND((1 << 31) - 1).cast("int")
        )
        duplicates = _filter_duplicate_entries(
            F.transform(candidates, build_ngram_entry), lambda entry: entry["words"]
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            _let(F.sort_array(duplicates["at"]), _count_covered_words)
        )

    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    hashes = F.transform(starts, lambda start: F.xxhash64(get_ngram(start)))
    return F.when(
        F.size(words) > REPEAT_WINDOW, _let(hashes, count_from_hashes)
    ).otherwise(0)


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries with a duplicated key. Sorting must place equal keys next to each other."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return key(entry).isin(
                key(F.get(sorted_entries, index - 1)),
                key(F.get(sorted_entries, index + 1)),
            )

        return F.filter(sorted_entries, is_duplicate)

    return _let(F.sort_array(entries), keep_duplicates)


def _count_covered_words(starts: Column) -> Column:
    increments = F.transform(
        starts,
        lambda start, index: F.least(
            start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW)
        ),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, n_words: acc + n_words)
