"""Cohort retention, with users assigned to cohorts by first-seen day.

Events are first reduced to one row per user and active day. This keeps window partitions by user
small regardless of how many events a user has.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtally.functions.events import filter_date_range, is_view, filter_days
from watchtally.functions.times import (
    date_literal,
    expand_days,
    is_in_days,
    shift_day,
    week_start,
)

HORIZON_DAYS = 7


def user_days(events: DataFrame) -> DataFrame:
    """Return the distinct days on which each user has an event of any type."""
    return events.select("user_id", "event_day").distinct()


def with_cohort(active_days: DataFrame) -> DataFrame:
    """Add ``cohort_date`` (the user's first active day) and the ``days_since`` offset from it."""
    cohort_date = F.min("event_day").over(Window.partitionBy("user_id"))
    return active_days.withColumn("cohort_date", cohort_date).withColumn(
        "days_since", F.datediff("event_day", "cohort_date")
    )


def compute_retention(member_days: DataFrame) -> DataFrame:
    """Compute retention from one row per cohort member and active ``days_since``.

    Days with no active members are omitted.
    """
    active_counts = (
        member_days.filter(F.col("days_since") <= HORIZON_DAYS)
        .groupBy("cohort_date", "days_since")
        .agg(F.count("*").alias("returning_users"))
    )
    # Every member is active on day 0, so the maximum count is the cohort size.
    cohort_size = F.max("returning_users").over(Window.partitionBy("cohort_date"))
    return active_counts.select(
        "cohort_date",
        "days_since",
        cohort_size.alias("cohort_size"),
        "returning_users",
        (F.col("returning_users") / cohort_size).alias("retention"),
    )


def compact_cohort_history(events: DataFrame, cohorts: Collection[date]) -> DataFrame:
    """Return events relevant to ``cohorts``, collapsing days before the earliest cohort into one.

    It only matters whether a user was seen before, not when, so the earlier history can be
    deduplicated to one row per user before the shuffle.
    """
    if not cohorts:
        return events.limit(0)
    history = filter_date_range(events, date.min, shift_day(max(cohorts), HORIZON_DAYS))
    day_before = F.date_sub(date_literal(min(cohorts)), 1)
    return history.withColumn("event_day", F.greatest("event_day", day_before))


def retention_cohorts(
    events: DataFrame, cohorts: Collection[date] | None = None
) -> DataFrame:
    """Compute day 0 to day 7 retention for ``cohorts`` (default: all) from the full history."""
    if cohorts is None:
        return compute_retention(with_cohort(user_days(events)))
    member_days = with_cohort(user_days(compact_cohort_history(events, cohorts)))
    return compute_retention(member_days.filter(is_in_days("cohort_date", cohorts)))


def get_observation_days(cohorts: Collection[date]) -> set[date]:
    """Return all days within the retention horizon of the given cohorts."""
    return expand_days(cohorts, 0, HORIZON_DAYS)


def compute_retention_for_cohorts(
    events: DataFrame, first_seen_days: DataFrame, cohorts: Collection[date]
) -> DataFrame:
    """Compute retention for ``cohorts`` using only ``first_day`` and observation-day events."""
    members = first_seen_days.filter(is_in_days("first_day", cohorts))
    active_days = user_days(filter_days(events, get_observation_days(cohorts)))
    member_days = active_days.join(members, "user_id").select(
        F.col("first_day").alias("cohort_date"),
        F.datediff("event_day", "first_day").alias("days_since"),
    )
    return compute_retention(member_days)


def find_affected_cohorts(
    first_seen_days: DataFrame, new_events: DataFrame
) -> DataFrame:
    """Return the ``first_day`` of known users with new events before it or within its horizon."""
    earliest_days = new_events.groupBy("user_id").agg(
        F.min("event_day").alias("event_day")
    )
    matched = earliest_days.join(first_seen_days, "user_id")
    return matched.filter(F.datediff("event_day", "first_day") <= HORIZON_DAYS).select(
        "first_day"
    )


def count_cohort_gains_and_losses(
    before: DataFrame, after: DataFrame, cohort: date
) -> DataFrame:
    """Return one row counting the users a cohort gained and lost between first-seen snapshots."""

    def get_signed_members(snapshot: DataFrame, sign: int) -> DataFrame:
        return snapshot.filter(is_in_days("first_day", [cohort])).withColumn(
            "sign", F.lit(sign)
        )

    by_user = (
        get_signed_members(before, -1)
        .union(get_signed_members(after, 1))
        .groupBy("user_id")
    )
    return by_user.agg(F.sum("sign").alias("change")).agg(
        F.count_if(F.col("change") > 0).alias("cohort_gained"),
        F.count_if(F.col("change") < 0).alias("cohort_lost"),
    )


def user_returns(user_activity: DataFrame) -> DataFrame:
    """Derive each user's ``cohort_date`` and ``return_days`` from their active ``days`` array."""
    members = user_activity.withColumn("cohort_date", F.array_min("days"))
    offsets = F.transform("days", lambda day: F.datediff(day, "cohort_date"))
    within_horizon = F.filter(offsets, lambda offset: offset <= HORIZON_DAYS)
    return members.withColumn("return_days", F.sort_array(within_horizon)).drop("days")


def first_seen(events: DataFrame) -> DataFrame:
    """Return each user's first and last active day."""
    return events.groupBy("user_id").agg(
        F.min("event_day").alias("first_day"), F.max("event_day").alias("last_day")
    )


def first_seen_changes(existing: DataFrame, events: DataFrame) -> DataFrame:
    """Return first-seen upserts for new users and users whose date range ``events`` extend."""
    previous = existing.select(
        "user_id",
        F.col("first_day").alias("old_first"),
        F.col("last_day").alias("old_last"),
    )
    extended = (F.col("first_day") < F.col("old_first")) | (
        F.col("last_day") > F.col("old_last")
    )
    return (
        first_seen(events)
        .join(previous, "user_id", "left")
        .filter(F.col("old_first").isNull() | extended)
        .select(
            "user_id",
            F.least("first_day", "old_first").alias("first_day"),
            F.greatest("last_day", "old_last").alias("last_day"),
        )
    )


def find_cohort_reassignments(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label users as new, moved to an earlier cohort or unchanged between first-seen snapshots."""
    previous = before.select("user_id", F.col("first_day").alias("old_first_day"))
    outcome = (
        F.when(F.col("old_first_day").isNull(), "new")
        .when(F.col("first_day") < F.col("old_first_day"), "moved")
        .otherwise("same")
    )
    return after.join(previous, "user_id", "left").select(
        "user_id", "old_first_day", "first_day", "last_day", outcome.alias("outcome")
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by first active week.

    ``active_users`` are active in the given week, ``surviving_users`` in that week or later.
    """
    user_weeks = events.select(
        "user_id", week_start("event_day").alias("week")
    ).distinct()
    user_window = Window.partitionBy("user_id")
    cohort_week = F.min("week").over(user_window)
    counts = (
        user_weeks.select(
            cohort_week.alias("cohort_week"),
            (F.datediff("week", cohort_week) / 7).cast("int").alias("weeks_since"),
            (F.col("week") == F.max("week").over(user_window)).alias("is_last"),
        )
        .groupBy("cohort_week", "weeks_since")
        .agg(F.count("*").alias("active_users"), F.count_if("is_last").alias("leavers"))
    )
    cohort_window = Window.partitionBy("cohort_week")
    cohort_size = F.sum("leavers").over(cohort_window)
    return counts.select(
        "cohort_week",
        "weeks_since",
        cohort_size.alias("cohort_size"),
        "active_users",
        F.sum("leavers")
        .over(cohort_window.orderBy(F.desc("weeks_since")))
        .alias("surviving_users"),
        (F.col("active_users") / cohort_size).alias("retention"),
    )


def retention_by_first_title(events: DataFrame, as_of: date) -> DataFrame:
    """Compute day 1 and day 7 retention by the first title started on day 0 ('' if none).

    Users who have not reached day 7 by ``as_of`` are excluded.
    """
    active_days = (
        filter_date_range(events, date.min, as_of)
        .groupBy("user_id", "event_day")
        .agg(
            F.min(F.when(is_view(), F.struct("timestamp_ms", "movie_id"))).alias(
                "first_view"
            )
        )
    )

    def is_on_day(days_since: int) -> Column:
        return F.col("days_since") == days_since

    users = (
        with_cohort(active_days)
        .filter(F.datediff(date_literal(as_of), "cohort_date") >= HORIZON_DAYS)
        .groupBy("user_id")
        .agg(
            F.max(F.when(is_on_day(0), F.col("first_view.movie_id"))).alias(
                "first_title"
            ),
            F.bool_or(is_on_day(1)).alias("d1"),
            F.bool_or(is_on_day(7)).alias("d7"),
        )
    )
    return (
        users.fillna("", ["first_title"])
        .groupBy("first_title")
        .agg(
            F.count("*").alias("users"),
            F.count_if("d1").alias("d1_users"),
            F.count_if("d7").alias("d7_users"),
        )
        .withColumn("retention_d1", F.col("d1_users") / F.col("users"))
        .withColumn("retention_d7", F.col("d7_users") / F.col("users"))
    )


def cohort_member_changes(members: DataFrame, events: DataFrame) -> DataFrame:
    """Return the upserts that apply new ``events`` to a ``user_returns`` table.

    A late event can only make a cohort date earlier, so days beyond the horizon can safely be
    dropped. A reassigned user gets a second row, with ``leave`` set, for their previous cohort.
    """
    new_days = user_days(events)
    known_days = members.select(
        "user_id", "cohort_date", F.explode("return_days").alias("days_since")
    ).select("user_id", F.date_add("cohort_date", "days_since").alias("event_day"))
    user_activity = (
        new_days.withColumn("is_known", F.lit(False))
        .unionByName(known_days.withColumn("is_known", F.lit(True)))
        .groupBy("user_id")
        .agg(
            F.collect_set("event_day").alias("days"),
            F.min(F.when(F.col("is_known"), F.col("event_day"))).alias("old_cohort"),
            F.count_if("is_known").alias("old_days"),
        )
    )
    is_reassigned = F.col("cohort_date") < F.col("old_cohort")
    changed = user_returns(user_activity).filter(
        is_reassigned | (F.size("return_days") > F.col("old_days"))
    )

    def build_change(cohort_col: str, leave: bool) -> Column:
        return F.struct(
            F.col(cohort_col).alias("cohort_date"), F.lit(leave).alias("leave")
        )

    upsert = build_change("cohort_date", False)
    tombstone = build_change("old_cohort", True)
    change_rows = F.when(is_reassigned, F.array(upsert, tombstone)).otherwise(
        F.array(upsert)
    )
    return changed.select("user_id", "return_days", F.inline(change_rows))
