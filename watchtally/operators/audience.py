"""Audience metrics: rolling active users, lifecycle, device rollups, profiles and households."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtally.functions.arithmetic import null_to_zero
from watchtally.functions.events import (
    all_non_empty,
    is_identified_user,
    is_event_type,
    is_view,
)
from watchtally.operators import daily
from watchtally.operators.graphs import component_labels
from watchtally.operators.retention import first_seen, user_days
from watchtally.operators.skew import join_lookup
from watchtally.sources.scratch import materialise

WEEK_DAYS = 7
MONTH_DAYS = 30


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact daily, weekly and monthly active users for each day with events.

    On any date, a user is counted once, via their most recent active day. Users are first
    aggregated by active day and gap to their next active day, so only those few counts are
    exploded over the following 30 dates.
    """
    user_window = Window.partitionBy("user_id").orderBy("event_day")
    days_until_next = F.datediff(F.lead("event_day").over(user_window), "event_day")
    span_counts = (
        user_days(events)
        .select("event_day", F.least(days_until_next, F.lit(MONTH_DAYS)).alias("span"))
        .groupBy("event_day", "span")
        .agg(F.count("*").alias("users"))
    )

    def count_active_users(days: int) -> Column:
        return F.sum(F.when(F.col("age") < days, F.col("users")))

    return (
        span_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("span") - 1))
        )
        .groupBy(F.date_add("event_day", "age").alias("metric_date"))
        .agg(
            count_active_users(1).alias("dau"),
            count_active_users(WEEK_DAYS).alias("wau"),
            count_active_users(MONTH_DAYS).alias("mau"),
        )
        .filter(F.col("dau").isNotNull())
        .withColumn("stickiness", F.col("dau") / F.col("mau"))
    )


def user_lifecycle(events: DataFrame) -> DataFrame:
    """Count active, new, retained, revived and lapsed users per day."""
    user_window = Window.partitionBy("user_id").orderBy("event_day")
    gap = F.col("gap")
    daily_counts = (
        user_days(events)
        .withColumn(
            "gap", F.datediff("event_day", F.lag("event_day").over(user_window))
        )
        .groupBy("event_day")
        .agg(
            F.count("*").alias("dau"),
            F.count_if(gap.isNull()).alias("new_users"),
            F.count_if(gap == 1).alias("retained_users"),
            F.count_if(gap > 1).alias("revived_users"),
        )
    )

    def sum_at_lag(lag_days: int, metric: str) -> Column:
        return null_to_zero(F.sum(F.when(F.col("age") == lag_days, F.col(metric))))

    metric_cols = ["dau", "new_users", "retained_users", "revived_users"]
    return (
        daily_counts.withColumn("age", F.explode(F.lit([0, 1])))
        .groupBy(F.date_add("event_day", "age").alias("metric_date"))
        .agg(
            *[sum_at_lag(0, metric).alias(metric) for metric in metric_cols],
            (sum_at_lag(1, "dau") - sum_at_lag(0, "retained_users")).alias(
                "lapsed_users"
            ),
        )
    )


def device_rollup(events: DataFrame) -> DataFrame:
    """Roll up activity and exact user counts by day, month and all time, per device and overall."""
    per_user = events.groupBy("event_day", "device_type", "user_id").agg(
        *daily.additive_aggregates()
    )
    with_periods = per_user.withColumn(
        "day", F.col("event_day").cast("string")
    ).withColumn("month", F.substring("day", 1, len("YYYY-MM")))
    grouping_sets = [
        period + device
        for period in (["day"], ["month"], [])
        for device in (["device_type"], [])
    ]
    rolled_up = with_periods.groupingSets(
        grouping_sets, "day", "month", "device_type"
    ).agg(
        (F.grouping("device_type") == 1).alias("all_devices"),
        F.count_distinct("user_id").alias("users"),
        *daily.sum_additive_metrics(),
    )
    return daily.with_rates(rolled_up).select(
        F.coalesce("day", "month", F.lit("all")).alias("period_name"),
        "all_devices",
        F.coalesce("device_type", F.lit("")).alias("device_type"),
        F.col("processed_records").alias("records"),
        "users",
        "view_started",
        "view_finished",
        "avg_view_time",
        "conversion",
    )


def user_profiles(events: DataFrame) -> DataFrame:
    """Compute each user's active date range, longest streak, viewing counts and main device."""
    events = events.filter(all_non_empty("user_id"))

    # Gaps and islands: date minus row number is constant across consecutive days.
    day_number = F.row_number().over(Window.partitionBy("user_id").orderBy("event_day"))
    activity = (
        user_days(events)
        .withColumn("streak", F.date_sub("event_day", day_number))
        .groupBy("user_id", "streak")
        .agg(
            F.min("event_day").alias("first"),
            F.max("event_day").alias("last"),
            F.count("*").alias("days"),
        )
        .groupBy("user_id")
        .agg(
            F.min("first").alias("first_day"),
            F.max("last").alias("last_day"),
            F.sum("days").alias("active_days"),
            F.max("days").alias("longest_streak"),
        )
    )
    usage = (
        events.groupBy("user_id", "device_type")
        .agg(
            *daily.additive_aggregates(),
            F.count_if(is_event_type("LIKED")).alias("likes"),
            F.count_if(is_event_type("SEARCHED")).alias("searches"),
        )
        .withColumn("device_rank", F.struct(-F.col("processed_records"), "device_type"))
        .groupBy("user_id")
        .agg(
            *daily.sum_additive_metrics(),
            F.sum("likes").alias("likes"),
            F.sum("searches").alias("searches"),
            F.min_by("device_type", "device_rank").alias("main_device"),
        )
    )
    title_counts = (
        events.filter(is_view())
        .groupBy("user_id")
        .agg(F.count_distinct("movie_id").alias("titles"))
    )
    profiles = activity.join(daily.with_rates(usage), "user_id").join(
        title_counts, "user_id", "left"
    )
    return profiles.select(
        *activity.columns,
        F.col("view_started").alias("starts"),
        F.col("view_finished").alias("finishes"),
        "likes",
        "searches",
        null_to_zero("titles").alias("titles"),
        "avg_view_time",
        "main_device",
    )


def find_households(events: DataFrame) -> DataFrame:
    """Group users connected by shared player sessions, directly or transitively.

    Each user is linked only to the session's minimum user id, so the edge count is linear in the
    number of users per session rather than quadratic.
    """
    events = events.filter(is_identified_user())
    session_users = (
        events.filter(all_non_empty("session_id"))
        .select("session_id", "user_id")
        .distinct()
    )
    shared_sessions = (
        session_users.groupBy("session_id")
        .agg(F.min("user_id").alias("anchor"), F.count("*").alias("users"))
        .filter(F.col("users") > 1)
    )
    edges = join_lookup(session_users, shared_sessions, ["session_id"]).select(
        "user_id", "anchor"
    )
    labels = component_labels(edges).toDF("user_id", "group_id")

    members = (
        first_seen(events)
        .join(labels, "user_id", "left")
        .select(
            "user_id", F.coalesce("group_id", "user_id").alias("group_id"), "first_day"
        )
    )
    members = materialise(members, "household-members")
    households = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.min("first_day").alias("group_first_day")
    )
    return join_lookup(members, households, ["group_id"]).select(
        "user_id", "group_id", "group_size", "group_first_day"
    )
