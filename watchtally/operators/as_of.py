"""Point-in-time metrics, computed for multiple cutoffs at once.

``cutoffs`` has one row per ``metric_date``, whose ``cutoff`` is the latest ``stored_at`` to include.
Its size is bounded by the number of dates, so it is broadcast.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchtally.functions.arithmetic import floor_div
from watchtally.functions.times import MINUTE_MS, parse_day, to_epoch_us
from watchtally.operators.ordered import with_running_sum
from watchtally.operators.retention import HORIZON_DAYS, compute_retention
from watchtally.operators.skew import with_candidate_flag


def filter_events_as_of(events: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Keep events that were stored at or before the cutoff for their date."""
    within_cutoff = (events.event_day == cutoffs.metric_date) & (
        events.stored_at <= cutoffs.cutoff
    )
    return events.join(F.broadcast(cutoffs), within_cutoff, "left_semi")


def with_computed_at(df: DataFrame, date_col: str, cutoffs: DataFrame) -> DataFrame:
    """Join ``cutoffs`` on ``date_col`` to add each date's cutoff as ``computed_at``."""
    timestamps = cutoffs.select(
        F.col("metric_date").alias(date_col), F.col("cutoff").alias("computed_at")
    )
    return df.join(F.broadcast(timestamps), date_col)


def get_cohort_candidates(events: DataFrame) -> DataFrame:
    """Return one row per user and active ``metric_date``, with the times that determine its cohort.

    These are the earliest ingestion times for that day (``known_since``), for any earlier day
    (``older_known_since``), and for each active day in the ``week`` that follows.
    """
    user_days = events.groupBy("user_id", "event_day").agg(
        F.min("stored_at").alias("known_since")
    )
    user_window = Window.partitionBy("user_id").orderBy(F.unix_date("event_day"))
    return user_days.select(
        F.col("event_day").alias("metric_date"),
        "known_since",
        F.min("known_since")
        .over(user_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("older_known_since"),
        F.collect_list(F.struct("event_day", "known_since"))
        .over(user_window.rangeBetween(0, HORIZON_DAYS))
        .alias("week"),
    )


def retention_as_of(events: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Compute each date's cohort retention from the rows stored by that date's cutoff.

    A user can appear in multiple cohorts: a late-arriving older event removes them from a cohort
    only if it was stored by that cohort's cutoff.
    """
    cutoff = F.col("cutoff")
    no_prior_activity = F.col("older_known_since").isNull() | (
        F.col("older_known_since") > cutoff
    )
    cohort_activity = (
        get_cohort_candidates(events)
        .join(F.broadcast(cutoffs), "metric_date")
        .filter((F.col("known_since") <= cutoff) & no_prior_activity)
        .select(F.col("metric_date").alias("cohort_date"), cutoff, F.inline("week"))
        .filter(F.col("known_since") <= cutoff)
    )
    return compute_retention(
        cohort_activity.withColumn("days_since", F.datediff("event_day", "cohort_date"))
    )


def validate_calls(calls: DataFrame) -> DataFrame:
    """Add each recompute call's validation ``status`` and, if 'ok', its parsed ``metric_date``."""
    date_text = F.col("date_text")
    status = (
        F.when(date_text.isNull() | (date_text == ""), "missing date")
        .when(F.col("metric_date").isNull(), "invalid date format")
        .otherwise("ok")
    )
    return calls.withColumn("metric_date", parse_day(date_text)).withColumn(
        "status", status
    )


def get_latest_call_cutoffs(validated_calls: DataFrame) -> DataFrame:
    """Return the time of the latest valid call for each requested date as its ``cutoff``."""
    valid_calls = validated_calls.filter(F.col("status") == "ok")
    return valid_calls.groupBy("metric_date").agg(F.max("called_at").alias("cutoff"))


def build_call_responses(validated_calls: DataFrame, events: DataFrame) -> DataFrame:
    """Return the record count and DAU for each call's requested date, as of the call time.

    Calls, event arrivals and each user's first arrival are unioned into one timeline per date.
    The metrics are running sums over it, which avoids joining each event to every call for its date.
    """
    visible_events = filter_events_as_of(
        events, get_latest_call_cutoffs(validated_calls)
    )
    valid_calls = validated_calls.filter(F.col("status") == "ok")
    first_arrivals = visible_events.groupBy("event_day", "user_id").agg(
        F.min("stored_at").alias("stored_at")
    )
    minute_us = MINUTE_MS * 1_000
    minute = floor_div("time_us", minute_us)

    def build_timeline(
        df: DataFrame, date_col: str, time_col: str, metrics: list[str], increment: int
    ):
        return df.select(
            F.col(date_col).alias("metric_date"),
            F.explode(F.lit(metrics)).alias("figure"),
            to_epoch_us(time_col).alias("time_us"),
            F.lit(increment).alias("amount"),
        ).withColumn("minute", minute)

    calls = build_timeline(
        valid_calls, "metric_date", "called_at", ["records", "dau"], 0
    )
    arrivals = build_timeline(
        visible_events, "event_day", "stored_at", ["records"], 1
    ).union(build_timeline(first_arrivals, "event_day", "stored_at", ["dau"], 1))
    # Ordering is irrelevant within a minute that has no calls, so aggregate its arrivals to one row.
    time_us = F.when(F.col("is_candidate"), F.col("time_us")).otherwise(
        F.col("minute") * minute_us
    )
    increments = (
        with_candidate_flag(arrivals, calls, ["metric_date", "minute"])
        .withColumn("time_us", time_us)
        .unionByName(calls, allowMissingColumns=True)
        .groupBy("metric_date", "figure", "time_us")
        .agg(F.sum("amount").alias("amount"))
    )
    running_totals = with_running_sum(
        increments, ["metric_date", "figure"], "time_us", minute, "amount", "total"
    )
    snapshots = running_totals.groupBy("metric_date", "time_us").agg(
        *[
            F.max(F.when(F.col("figure") == metric, F.col("total"))).alias(metric)
            for metric in ("records", "dau")
        ]
    )
    return (
        validated_calls.withColumn("time_us", to_epoch_us("called_at"))
        .join(snapshots, ["metric_date", "time_us"], "left")
        .select("call_id", "status", "metric_date", "records", "dau")
    )
