"""Predict playback completion from device, user and title features known at playback start."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtally.functions.arithmetic import null_to_zero
from watchtally.functions.events import PLAYBACK_KEY
from watchtally.functions.times import start_of_day_ms
from watchtally.models import common
from watchtally.operators.playback import summarize_playbacks
from watchtally.operators.skew import join_lookup
from watchtally.session import run_concurrently
from watchtally.sources.scratch import materialise

# Keys for which the model stores completion stats. Each completion rate is smoothed towards 50%
# by adding this many pseudo-observations, half of them finished.
PRIOR_PLAYBACKS = {"user_id": 4, "movie_id": 10}


def predict_finishes(events: DataFrame, split_date: date, model_dir: str) -> DataFrame:
    """Train on events before ``split_date`` and score playbacks that start on or after it."""
    spark = events.sparkSession
    split_ms = start_of_day_ms(split_date)
    train_df, test_df = run_concurrently(
        spark,
        lambda: materialise(
            summarize_playbacks(events.filter(F.col("timestamp_ms") < split_ms)),
            "learning",
        ),
        lambda: materialise(
            summarize_playbacks(events).filter(F.col("start_ms") >= split_ms),
            "held-out",
        ),
    )
    for key in PRIOR_PLAYBACKS:
        train_df.groupBy(key).agg(
            F.count("*").alias(f"{key}_started"),
            F.count_if("finished").alias(f"{key}_finished"),
        ).write.parquet(f"{model_dir}/{key}")

    def with_completion_stats(df: DataFrame) -> DataFrame:
        for key in PRIOR_PLAYBACKS:
            df = join_lookup(
                df, spark.read.parquet(f"{model_dir}/{key}"), [key], "left"
            )
        return df

    common.fit_classifier(
        with_completion_stats(train_df), _features(True), "finished", model_dir
    )
    scored = common.with_probability(
        with_completion_stats(test_df), _features(False), model_dir
    )
    common.evaluate_classifier(scored, "finished", model_dir)
    return scored.select(*PLAYBACK_KEY, "start_ms", "finished", "probability")


def _features(is_training: bool) -> list[Column]:
    def log_odds(key: str, prior: int) -> Column:
        started = null_to_zero(f"{key}_started")
        finished = null_to_zero(f"{key}_finished")
        if is_training:
            # Leave-one-out encoding: exclude the playback's own outcome to avoid target leakage.
            started = started - 1
            finished = finished - F.col("finished").cast("int")
        return F.log((finished + prior / 2) / (started - finished + prior / 2))

    log_odds_features = [log_odds(key, prior) for key, prior in PRIOR_PLAYBACKS.items()]
    return [*log_odds_features, *common.one_hot_device_features()]
