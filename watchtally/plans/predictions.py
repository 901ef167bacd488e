"""Queries that train models on earlier dates and apply them to later ones.

Pass ``folder`` to save a model and its evaluation. The directory must not already exist.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from watchtally.models import finishing, forecast, recommendations, returning, segments
from watchtally.plans import defaults
from watchtally.sources.inputs import read_events
from watchtally.sources.scratch import new_scratch_dir


def recommend_titles(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    first_day: date = defaults.HOLDOUT_START,
    neighbours: int = recommendations.NEIGHBOURS,
) -> DataFrame:
    """Recommend ten unwatched titles to each user using collaborative filtering."""
    events = read_events(spark, data_dir)
    folder = _resolve_model_dir(spark, folder)
    return recommendations.recommend_titles(events, first_day, folder, neighbours)


def predict_return(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    learn_until: date = defaults.LAST_TRAINING_COHORT,
    first: date = defaults.FIRST_SCORED_COHORT,
    last: date = defaults.LAST_SCORED_COHORT,
) -> DataFrame:
    """Predict whether a new user will return within a week, based on first-day activity."""
    events = read_events(spark, data_dir)
    return returning.predict_returns(
        events, learn_until, first, last, _resolve_model_dir(spark, folder)
    )


def predict_finish(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    first_day: date = defaults.HOLDOUT_START,
) -> DataFrame:
    """Predict playback completion from the information available when playback starts."""
    events = read_events(spark, data_dir)
    return finishing.predict_finishes(
        events, first_day, _resolve_model_dir(spark, folder)
    )


def viewer_segments(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Cluster users into five segments by their finish, pause, like and search activity."""
    return segments.segment_viewers(
        read_events(spark, data_dir), _resolve_model_dir(spark, folder)
    )


def forecast_title_views(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    first_day: date = defaults.FORECAST_START,
    share_weeks: int = forecast.SHARE_WEEKS,
) -> DataFrame:
    """Forecast one week of daily views per title, alongside actual and prior-week views."""
    events = read_events(spark, data_dir)
    return forecast.backtest(
        events, first_day, _resolve_model_dir(spark, folder), share_weeks
    )


def _resolve_model_dir(spark: SparkSession, folder: str | None) -> str:
    return folder or new_scratch_dir(spark, "model")
