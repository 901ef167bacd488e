"""Predefined queries that run the corpus operators on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtally.llm import (
    articles,
    boilerplate,
    decontamination,
    near_duplicates,
    packing,
    quality,
    substrings,
    token_store,
    tokens,
    toxicity,
)
from watchtally.llm.rows import is_held_out
from watchtally.sources.inputs import input_path
from watchtally.sources.scratch import new_scratch_dir

STORE_END_ID = 2
PACKING_END_ID = 0


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(input_path(data_dir, name))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base checks and learned rules."""
    docs = read_table(spark, data_dir, "documents")
    return quality.evaluate_quality(
        docs, quality.learn_rules(docs, read_table(spark, data_dir, "labels"))
    )


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without long passages that also occur in an earlier document."""
    return substrings.remove_duplicate_passages(
        read_table(spark, data_dir, "documents")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout set's labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out("doc_id"))
    return toxicity.score_toxicity(docs, toxicity.fit_model(docs, labels)).select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to a store, then read back each document's location and checksum."""
    store_dir = new_scratch_dir(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    token_store.write_store(docs, store_dir, tokens.get_vocabulary_path(), STORE_END_ID)
    return (
        token_store.read_store(spark, store_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matched item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.concat_ws(",", F.sort_array(F.col("item_ids").cast("array<string>")))
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence id, offset and checksum of every document piece."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.split_into_pieces(
        docs, tokens.get_vocabulary_path(), PACKING_END_ID
    )
    return packing.pack_pieces(pieces.drop("ids"))


def boilerplate_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the boilerplate lines shared by many sources."""
    return boilerplate.remove_boilerplate(read_table(spark, data_dir, "documents"))


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted = articles.extract_articles(read_table(spark, data_dir, "pages"))
    return extracted.drop("path").withColumn("n_chars", F.length("text").cast("long"))


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and whether deduplication keeps it."""
    return near_duplicates.find_near_duplicates(
        read_table(spark, data_dir, "documents")
    )
