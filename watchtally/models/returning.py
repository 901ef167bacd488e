"""Predict whether a new user returns within a week, using only first-day activity."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtally.functions.arithmetic import safe_divide
from watchtally.functions.events import filter_date_range, is_event_type
from watchtally.functions.times import date_literal, shift_day
from watchtally.models import common
from watchtally.operators.retention import HORIZON_DAYS
from watchtally.schemas import DEVICE_TYPES, EVENT_TYPES
from watchtally.sources.scratch import materialise


def summarize_first_days(events: DataFrame) -> DataFrame:
    """Return each user's first-day event counts by type and device, with a ``returned`` label."""
    user_days = events.groupBy("user_id", F.col("event_day").alias("cohort_date")).agg(
        F.count("*").alias("events"),
        *[F.count_if(is_event_type(name)).alias(name) for name in EVENT_TYPES],
        *[
            F.sum(flag).alias(name)
            for name, flag in zip(DEVICE_TYPES, common.one_hot_device_features())
        ],
    )
    user_window = Window.partitionBy("user_id").orderBy("cohort_date")
    days_to_return = F.datediff(F.lead("cohort_date").over(user_window), "cohort_date")
    return (
        user_days.withColumn(
            "returned", F.coalesce(days_to_return <= HORIZON_DAYS, F.lit(False))
        )
        .withColumn("_day_number", F.row_number().over(user_window))
        .filter("_day_number = 1")
        .drop("_day_number")
    )


def predict_returns(
    events: DataFrame, train_end: date, test_start: date, test_end: date, model_dir: str
) -> DataFrame:
    """Train on cohorts up to ``train_end`` and score users in the test cohorts (dates inclusive)."""
    if shift_day(train_end, HORIZON_DAYS) >= test_start:
        raise ValueError(
            "the learning cohorts' week must be over before the first scored cohort"
        )
    history = filter_date_range(events, date.min, shift_day(test_end, HORIZON_DAYS))
    users = materialise(summarize_first_days(history), "first-days")
    cohort_date = F.col("cohort_date")

    common.fit_classifier(
        users.filter(cohort_date <= date_literal(train_end)),
        _features(),
        "returned",
        model_dir,
    )
    test_df = users.filter(
        cohort_date.between(date_literal(test_start), date_literal(test_end))
    )
    scored = common.with_probability(test_df, _features(), model_dir)
    common.evaluate_classifier(scored, "returned", model_dir)
    return scored.select("user_id", "cohort_date", "returned", "probability")


def _features() -> list[Column]:
    return [
        *[F.log1p(name) for name in EVENT_TYPES],
        *[safe_divide(name, "events") for name in DEVICE_TYPES],
        F.least(safe_divide("VIEW_FINISHED", "VIEW_STARTED"), F.lit(1.0)),
    ]
