"""Recommend titles using item-based collaborative filtering.

The model consists of each title's nearest neighbours and a popularity ranking. Personalised
candidates come only from neighbours of a user's viewed titles, avoiding a full catalogue cross join.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtally.functions.times import start_of_day_ms
from watchtally.models import common
from watchtally.operators.ordered import top_n_per_key, with_row_number
from watchtally.operators.overlap import find_similar_titles, viewed_titles
from watchtally.operators.skew import join_lookup
from watchtally.session import run_concurrently
from watchtally.sources.scratch import materialise

LIST_SIZE = 10
NEIGHBOURS = 20
# Shrinkage term added to a title's audience size to downweight titles with few viewers.
AUDIENCE_PRIOR = 20
# Popularity pads short lists and breaks ties, but rarely outweighs a similarity score.
POPULARITY_WEIGHT = 1e-6


def fit(viewed: DataFrame, model_dir: str, num_neighbours: int = NEIGHBOURS) -> None:
    """Compute and save each title's nearest neighbours and the popularity ranking.

    Scoring processes ``num_neighbours`` rows per viewed title; more improves long-tail coverage.
    """

    def save_neighbours() -> None:
        similar_titles = find_similar_titles(
            viewed,
            num_neighbours,
            measure=lambda overlap, audience, _: overlap / (audience + AUDIENCE_PRIOR),
        )
        neighbour = F.struct("other_movie_id", "similarity")
        neighbour_lists = similar_titles.groupBy("movie_id").agg(
            F.collect_list(neighbour).alias("neighbours")
        )
        neighbour_lists.write.parquet(f"{model_dir}/neighbours")

    def save_popularity() -> None:
        audiences = viewed.groupBy("movie_id").agg(F.count("*").alias("audience"))
        with_row_number(audiences, [F.desc("audience"), "movie_id"]).write.parquet(
            f"{model_dir}/popularity"
        )

    run_concurrently(viewed.sparkSession, save_neighbours, save_popularity)


def recommend(
    viewed: DataFrame, model_dir: str, personalised: bool = True
) -> DataFrame:
    """Return each user's top unseen titles, ranked by popularity alone unless ``personalised``."""
    spark = viewed.sparkSession
    # Take enough popular titles to fill the list after excluding those the user has already seen.
    rank_range = F.sequence(F.lit(1), F.col("count") + LIST_SIZE)
    ranks = (
        viewed.groupBy("user_id")
        .count()
        .select("user_id", F.explode(rank_range).alias("place"))
    )
    candidates = join_lookup(
        ranks, spark.read.parquet(f"{model_dir}/popularity"), ["place"]
    ).select("user_id", "movie_id", (POPULARITY_WEIGHT / F.col("place")).alias("score"))
    if personalised:
        neighbours = join_lookup(
            viewed, spark.read.parquet(f"{model_dir}/neighbours"), ["movie_id"]
        )
        candidates = candidates.union(
            neighbours.select("user_id", F.inline("neighbours"))
        )
    unseen = (
        candidates.unionByName(viewed, allowMissingColumns=True)
        .groupBy("user_id", "movie_id")
        .agg(
            F.sum("score").alias("score"),
            F.bool_or(F.col("score").isNull()).alias("seen"),
        )
        .filter(~F.col("seen"))
    )
    top_titles = top_n_per_key(
        unseen, ["user_id"], [F.desc("score"), "movie_id"], LIST_SIZE
    )
    return top_titles.select("user_id", "place", "movie_id", "score")


def recommend_titles(
    events: DataFrame,
    split_date: date,
    model_dir: str,
    num_neighbours: int = NEIGHBOURS,
) -> DataFrame:
    """Train on events before ``split_date`` and recommend titles to every user in the training set.

    Test users are those who later start a training-set title they have not viewed before. The
    evaluation records their count and the hit rates of the model and a popularity baseline.
    """
    spark = events.sparkSession
    is_training = F.col("timestamp_ms") < start_of_day_ms(split_date)
    viewed = materialise(viewed_titles(events.filter(is_training)), "viewed")
    fit(viewed, model_dir, num_neighbours)
    recommendations = materialise(recommend(viewed, model_dir), "recommendations")

    join_keys = ["user_id", "movie_id"]
    test_df = viewed_titles(events.filter(~is_training)).join(
        viewed, join_keys, "left_anti"
    )
    for key in join_keys:
        test_df = join_lookup(
            test_df, viewed.select(key).distinct(), [key], "left_semi"
        )
    for name, ranking in {
        "model": recommendations,
        "popular": recommend(viewed, model_dir, False),
    }.items():
        test_df = test_df.join(
            ranking.select(*join_keys, F.col("place").alias(name)), join_keys, "left"
        )
    user_count, hits, baseline_hits = (
        test_df.groupBy("user_id")
        .agg(F.min("model").alias("model"), F.min("popular").alias("popular"))
        .agg(F.count("*"), F.count("model"), F.count("popular"))
        .first()
    )
    metrics = {
        "test_users": user_count,
        "hit_rate": hits / user_count if user_count else None,
        "popularity_hit_rate": baseline_hits / user_count if user_count else None,
    }
    common.save_evaluation(spark, model_dir, metrics)
    return recommendations
