"""Row keys, join helpers and labelled sampling for document DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtally.operators import skew


def row_key() -> Column:
    """Return a key of id and text hash that distinguishes documents with null or duplicate ids.

    The key is null-safe: unlike a bare null, a struct containing a null equals itself in joins.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row_key")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Return ``row_key`` with all columns nested in a ``document`` struct to avoid name clashes."""
    return docs.select(row_key(), F.struct("*").alias("document"))


def join_key_table(df: DataFrame, keys: DataFrame, on: str, how: str) -> DataFrame:
    """Join a wide ``df`` to a materialised ``keys`` table with fixed-width columns.

    Counts ``keys`` and broadcasts it if it is small enough, which avoids shuffling the texts.
    Otherwise falls back to a shuffle join with the same result.
    """
    can_broadcast = keys.count() <= skew.MAX_BROADCAST_KEYS
    return df.join(F.broadcast(keys) if can_broadcast else keys, on, how)


def join_hash_aggregates(
    postings: DataFrame, aggregates: DataFrame, on: str
) -> DataFrame:
    """Join a large, narrow ``postings`` table to its aggregates, grouped by the hash column ``on``.

    Adaptive query execution splits a skewed hash across tasks only if each side has its own
    shuffle. Joining on the bitwise complement forces one for the aggregates without widening
    the postings.
    """
    right = aggregates.withColumnRenamed(on, "_grouped").hint("shuffle_hash")
    return postings.join(right, F.bitwise_not(on) == F.bitwise_not("_grouped")).drop(
        "_grouped"
    )


def is_held_out(id_col: str) -> Column:
    """Return whether a row belongs to the 20% holdout set used for evaluation."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` documents with their ``doc_id``, ``text`` and boolean ``label``.

    Sampling is deterministic and depends only on the ids. Ids with only null labels or with
    conflicting labels are excluded, and an id with multiple texts is returned once.
    """
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40)
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col(label_col).isNotNull()
    )
    label = F.col(label_col).cast("boolean")
    sampled_labels = (
        valid_labels.filter(sample_key < 2 * max_rows / max(valid_labels.count(), 1))
        .groupBy("doc_id")
        .agg(F.bool_and(label).alias("label"), F.bool_or(label).alias("any_label"))
        .filter("label = any_label")
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
