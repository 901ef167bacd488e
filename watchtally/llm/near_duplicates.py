"""Near-duplicate detection using an inverted index join on MinHash signature coordinates.

Documents are indexed by each (coordinate, value) pair of their signatures. Collisions are counted
with a prefix filter and skip merging, and pairs that meet the match threshold are verified on their
full shingle sets; see ``collisions``. Words are delimited by ASCII whitespace.

Null texts and texts without words never match. Texts are not truncated. Each row is evaluated on
its own text, even when ids are duplicated or null.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtally.llm import collisions
from watchtally.llm.minhash import Scheme
from watchtally.llm.rows import join_key_table, with_row_key, row_key
from watchtally.operators.skew import join_lookup
from watchtally.sources.scratch import materialise

COUNTING_SCHEME = Scheme.counting()


def find_near_duplicates(
    docs: DataFrame,
    scheme: Scheme = COUNTING_SCHEME,
    block_bytes: int = collisions.BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the smallest id in the row's connected component, or null if all its ids
    are null. The document with that id is kept. Empty input produces an empty result.
    """
    return _assign_components(docs, scheme, block_bytes).select(
        "row_key.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    scheme: Scheme = COUNTING_SCHEME,
    block_bytes: int = collisions.BLOCK_BYTES,
) -> DataFrame:
    """Deduplicate to exactly one row per component, keeping the smallest id and all columns."""
    duplicates = _assign_components(docs, scheme, block_bytes).filter(
        "n_shingles > 0 AND size > 1"
    )
    duplicates = materialise(
        duplicates.select("row_key", "component", "kept"), "duplicates"
    )
    # Rows can tie for a component's smallest id only when ids are duplicated or null.
    tied_components = (
        duplicates.filter("kept").groupBy("component").count().filter("count > 1")
    )
    tied_keys = join_lookup(
        duplicates.filter("kept").distinct(),
        tied_components,
        ["component"],
        "left_semi",
    )
    tied_keys = materialise(tied_keys.select("row_key", "component"), "duplicates")
    excluded_keys = (
        duplicates.filter("NOT kept")
        .select("row_key")
        .union(tied_keys.select("row_key"))
    )

    keyed_docs = with_row_key(docs)
    deduplicated = join_key_table(
        keyed_docs, excluded_keys, "row_key", "left_anti"
    ).select("document")
    if not tied_keys.isEmpty():
        candidates = join_key_table(keyed_docs, tied_keys, "row_key", "inner").groupBy(
            "component"
        )
        deduplicated = deduplicated.union(
            candidates.agg(F.min_by("document", "row_key")).drop("component")
        )
    return deduplicated.select("document.*")


def _assign_components(docs: DataFrame, scheme: Scheme, block_bytes: int) -> DataFrame:
    signatures = collisions.compute_signatures(docs.select(row_key(), "text"), scheme)
    assignments = collisions.with_components(signatures, docs, scheme, block_bytes)
    doc_id = F.col("row_key.doc_id")
    components = assignments.groupBy("component").agg(
        F.min(doc_id).alias("first"), F.count("*").alias("size")
    )
    component_id = F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(doc_id)
    return join_lookup(assignments, components, ["component"]).withColumns(
        {"component_id": component_id, "kept": doc_id.eqNullSafe(component_id)}
    )
