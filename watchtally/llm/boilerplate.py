"""Removal of boilerplate lines that appear on many sites, such as notices and licence lines.

A line's frequency is its distinct site count, so repetition within one site never makes it
boilerplate. HyperLogLog sketches estimate each line's frequency in bounded space. Exact counts
are computed only for lines whose estimate is too close to the threshold to classify.

Duplication alone does not make a document boilerplate: exact duplicates count as one site, that
of the smallest id. If other texts, such as near-duplicates, still push all its lines over the
threshold, the duplicate with the smallest id is left unchanged. Null ids sort last.

Lines are split on ``\\n``, trimmed of ASCII whitespace and compared by 64-bit hash. Blank lines
are always kept. Null sites are not counted, but their documents are still cleaned.
"""

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtally.llm.rows import with_row_key, row_key
from watchtally.operators.skew import join_lookup
from watchtally.sources.scratch import materialise

MIN_SITES = 10
SKETCH_BITS = 10

# Estimates within this many standard errors of the threshold are verified with an exact count.
_SKETCH_ERROR_FACTOR = 6


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` sites.

    Returns each row's ``doc_id``, cleaned ``text``, original ``n_lines`` and ``n_removed_lines``.
    Null text stays null and has zero lines. Duplicate rows get the same result and do not increase
    site counts. Sketches have ``2 ** sketch_bits`` registers; larger sketches leave fewer lines
    to count exactly.
    """
    return _clean_documents(docs, site_col, min_sites, sketch_bits).select(
        "document.doc_id", "text", "n_lines", "n_removed_lines"
    )


def without_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Return cleaned documents with all columns, dropping those that were entirely boilerplate."""
    cleaned = _clean_documents(docs, site_col, min_sites, sketch_bits)
    remaining = cleaned.filter(
        (F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S")
    )
    updated = F.col("document").withField("text", F.col("text"))
    return remaining.select(updated.alias("document")).select("document.*")


def find_frequent_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return each ``line_hash`` with at least ``min_sites`` distinct ``site`` values."""
    margin = _SKETCH_ERROR_FACTOR * 1.04 / math.sqrt(2**sketch_bits) * min_sites
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    estimates = lines.groupBy("line_hash").agg(estimate.alias("sites"))
    candidates = materialise(
        estimates.filter(F.col("sites") >= min_sites - margin), "spread"
    )
    is_above_margin = F.col("sites") > min_sites + margin
    confirmed = (
        join_lookup(
            lines, candidates.filter(~is_above_margin), ["line_hash"], "left_semi"
        )
        .groupBy("line_hash")
        .agg(F.count_distinct("site").alias("sites"))
        .filter(F.col("sites") >= min_sites)
    )
    return candidates.filter(is_above_margin).unionByName(confirmed).select("line_hash")


def _site_hash(site_col: str) -> Column:
    return F.when(F.col(site_col).isNotNull(), F.xxhash64(site_col))


def _hash_lines(docs: DataFrame, site_col: str) -> DataFrame:
    trimmed_line = F.btrim("line", F.lit(string.whitespace))
    return (
        docs.select(row_key(), _site_hash(site_col).alias("site"), "text")
        .select(
            "row_key",
            "site",
            F.posexplode(F.split("text", "\n")).alias("number", "line"),
        )
        .filter(F.col("line").rlike(r"\S"))
        .select(
            "row_key", "site", "number", F.xxhash64(trimmed_line).alias("line_hash")
        )
    )


def _find_first_occurrences(docs: DataFrame, site_col: str) -> DataFrame:
    """Return the first ``row_key`` and hashed ``first_site`` of each text with exact duplicates."""
    rows = docs.select(row_key(), F.col(site_col).alias("site"))
    sort_key = F.struct(
        F.col("row_key.doc_id").isNull().alias("lacks_id"), "row_key", "site"
    )
    texts = rows.groupBy("row_key.text_hash").agg(
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
        F.min(F.when(F.col("site").isNotNull(), sort_key))["site"].alias("site"),
    )
    return texts.filter("first != last").select(
        "text_hash", "first.row_key", _site_hash("site").alias("first_site")
    )


def _clean_documents(
    docs: DataFrame, site_col: str, min_sites: int, sketch_bits: int
) -> DataFrame:
    hashed_lines = materialise(_hash_lines(docs, site_col), "lines")
    originals = materialise(_find_first_occurrences(docs, site_col), "originals")
    distinct_lines = hashed_lines.select(
        "row_key.text_hash", "line_hash", "site"
    ).distinct()
    line_sites = join_lookup(distinct_lines, originals, ["text_hash"], "left").select(
        "line_hash", F.coalesce("first_site", "site").alias("site")
    )
    frequent_lines = materialise(
        find_frequent_lines(line_sites, min_sites, sketch_bits), "boilerplate"
    )
    removals = (
        join_lookup(hashed_lines, frequent_lines, ["line_hash"])
        .groupBy("row_key")
        .agg(F.collect_set("number").alias("removed"))
    )
    original_flags = originals.select("row_key", F.lit(True).alias("is_original"))
    removals = join_lookup(removals, original_flags, ["row_key"], "left")
    lines = F.col("lines")
    is_all_boilerplate = F.size("removed") == F.size(
        F.filter(lines, lambda line: line.rlike(r"\S"))
    )
    keep_unchanged = F.col("is_original").eqNullSafe(True) & is_all_boilerplate
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), "removed"
    )
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda index: lines[index]), "\n"
    )
    result = F.struct(
        F.when(F.col("removed").isNull(), F.col("document.text"))
        .otherwise(cleaned_text)
        .alias("text"),
        F.coalesce(F.array_size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("removed"), F.lit(0))
        .cast("long")
        .alias("n_removed_lines"),
    )
    # The inline generator blocks filter pushdown, which would re-split the text once per line.
    return (
        join_lookup(with_row_key(docs), removals, ["row_key"], "left")
        .withColumn("lines", F.split("document.text", "\n"))
        .withColumn("removed", F.when(~keep_unchanged, F.col("removed")))
        .select("document", F.inline(F.array(result)))
    )
