"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are written as Parquet to the shared
checkpoint directory and read back, so no stage is recomputed after an executor failure.
The first stage drops null and empty texts; see the operator docstrings for other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtally.llm import (
    boilerplate,
    decontamination,
    near_duplicates,
    packing,
    quality,
    tokens,
)
from watchtally.llm.queries import PACKING_END_ID, read_table
from watchtally.sources.scratch import materialise


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base checks or the quality rules learned from the labels."""
    rules = quality.learn_rules(docs, read_table(spark, sf_dir, "labels"))
    return quality.drop_rejected(docs, rules)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and drop documents that become empty."""
    cleaned_df = boilerplate.without_boilerplate(docs)
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each piece's 16-bit token ids and placement; see ``packing.assemble_sequences``."""
    pieces_df = packing.split_into_pieces(
        docs, tokens.get_vocabulary_path(), PACKING_END_ID, id_bytes=2
    )
    return packing.pack_pieces(pieces_df)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = materialise(stage(spark, df, sf_dir), name)
    return df
