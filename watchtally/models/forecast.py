"""Forecast daily views per title for the next week.

A title's baseline share of views is its median weekly share over recent weeks, which is robust to
premiere spikes. That share is multiplied by the expected total for each weekday. Titles with a
recent surge get an additional, exponentially decaying surge term.
"""

from datetime import date
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtally.functions.arithmetic import null_to_zero
from watchtally.functions.events import filter_date_range
from watchtally.functions.times import date_literal, shift_day
from watchtally.models import common
from watchtally.operators.daily import daily_views
from watchtally.sources.scratch import materialise

WEEK = 7
# Lookback windows, in weeks, for estimating title shares and weekday totals.
SHARE_WEEKS = 5
TOTAL_WEEKS = 2
# A surge is the excess over SURGE_FACTOR * baseline views + SURGE_MARGIN. It is multiplied by
# SURGE_DECAY for each subsequent day.
SURGE_FACTOR = 2.0
SURGE_MARGIN = 5.0
SURGE_DECAY = 0.8


def forecast_week(
    history: DataFrame, start_date: date, share_weeks: int = SHARE_WEEKS
) -> DataFrame:
    """Forecast the week beginning on ``start_date`` from historical ``daily_views``.

    Shares use the last ``share_weeks`` weeks; a longer lookback is more stable but lags trends.
    """
    history = history.withColumn(
        "days_ago", F.datediff(date_literal(start_date), "metric_date")
    )
    days_ago = F.col("days_ago")
    views = F.col("view_count")
    recent_views = history.filter(days_ago <= share_weeks * WEEK)
    daily_totals = dict(recent_views.groupBy("days_ago").agg(F.sum(views)).collect())

    weeks = [
        range(week * WEEK + 1, (week + 1) * WEEK + 1) for week in range(share_weeks)
    ]
    weekly_shares = [
        null_to_zero(F.sum(F.when(days_ago.between(week[0], week[-1]), views))) / total
        for week in weeks
        if (total := sum(daily_totals.get(day, 0) for day in week))
    ]
    title_stats = history.groupBy("movie_id").agg(
        _median(weekly_shares).alias("share"),
        null_to_zero(F.sum(F.when(days_ago == 1, views))).alias("last_views"),
    )

    def estimate_total(days_ahead: int) -> float:
        weekday_lags = [week * WEEK - days_ahead for week in range(1, TOTAL_WEEKS + 1)]
        return fmean(
            [daily_totals[day] for day in weekday_lags if day in daily_totals] or [0]
        )

    last_day_baseline = F.col("share") * daily_totals.get(1, 0)
    surge = F.greatest(
        F.col("last_views") - SURGE_FACTOR * last_day_baseline - SURGE_MARGIN,
        F.lit(0.0),
    )
    mean = F.col("share") * F.col("total") + surge * F.pow(
        F.lit(SURGE_DECAY), F.col("ahead") + 1
    )
    expected_totals = F.lit([estimate_total(days_ahead) for days_ahead in range(WEEK)])
    # The median minimises absolute error; for count data it is roughly floor(mean + 1/3).
    return title_stats.select(
        "*", F.posexplode(expected_totals).alias("ahead", "total")
    ).select(
        "movie_id",
        F.date_add(date_literal(start_date), "ahead").alias("metric_date"),
        F.floor(mean + 1 / 3).cast("double").alias("forecast"),
    )


def backtest(
    events: DataFrame, start_date: date, model_dir: str, share_weeks: int = SHARE_WEEKS
) -> DataFrame:
    """Compare a week's forecast with actuals and a seasonal naive baseline (the previous week)."""
    backtest_events = filter_date_range(
        events, date.min, shift_day(start_date, WEEK - 1)
    )
    views = materialise(daily_views(backtest_events), "daily-views")
    join_keys = ["movie_id", "metric_date"]

    def lag_views(output_col: str, lag_days: int) -> DataFrame:
        shifted_date = F.date_add("metric_date", lag_days).alias("metric_date")
        return views.select(
            "movie_id", shifted_date, F.col("view_count").alias(output_col)
        )

    history = views.filter(F.col("metric_date") < date_literal(start_date))
    comparison = (
        forecast_week(history, start_date, share_weeks)
        .join(lag_views("actual_views", 0), join_keys, "left")
        .join(lag_views("naive_views", WEEK), join_keys, "left")
        .fillna(0)
        .select(*join_keys, "actual_views", "naive_views", "forecast")
    )
    errors = comparison.agg(
        F.sum(F.abs(F.col("forecast") - F.col("actual_views"))).alias("absolute_error"),
        F.sum(F.abs(F.col("naive_views") - F.col("actual_views"))).alias(
            "naive_absolute_error"
        ),
    )
    common.save_evaluation(events.sparkSession, model_dir, errors.first().asDict())
    return comparison


def _median(values: list[Column]) -> Column:
    if not values:
        return F.max(F.lit(0.0))
    sorted_values = F.sort_array(F.array(*values))
    return (sorted_values[(len(values) - 1) // 2] + sorted_values[len(values) // 2]) / 2
