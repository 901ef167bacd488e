"""Maintain the three aggregates incrementally, at a cost proportional to the new events.

New events are merged into per-day and per-title counts, each day's set of users and a cohort
membership table. The aggregates are derived from these state tables, so a late-arriving event does
not trigger a rescan of its day. New events are detected from the event store's folders, regardless
of which job wrote them.
"""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtally.frames import create_empty_df
from watchtally.functions.times import create_dates_df, is_in_days, utc_now
from watchtally.jobs import recompute, upkeep
from watchtally.operators import daily, retention
from watchtally.operators.skew import prefilter_by_keys
from watchtally.session import run_concurrently
from watchtally.sources import tables
from watchtally.sources.tables import (
    COHORT_MEMBERS,
    DAY_TALLIES,
    DAY_USERS,
    EVENTS,
    TITLE_TALLIES,
)
from watchtally.sources.warehouse import Transaction, Warehouse, parse_partition_days

_JOB = "running_totals"


def refresh_aggregates(
    warehouse: Warehouse, run_time: datetime | None = None
) -> recompute.RunReport:
    """Refresh the aggregates and published metrics of all affected dates from the event store.

    The first run processes the entire store. Purged or compacted days are recomputed from scratch,
    and a purge also rebuilds cohort membership. Nothing is committed if the store is unchanged.
    """

    def refresh(change: Transaction) -> list[recompute.DateReport]:
        last_processed = upkeep.get_last_processed_snapshot(
            change, _JOB
        ) or warehouse.snapshot(0)
        previous_folders = set(last_processed.folders_of(EVENTS))
        current_folders = set(change.folders_of(EVENTS))
        if previous_folders == current_folders:
            return []
        upkeep.mark_processed(change, _JOB)
        days = parse_partition_days(previous_folders ^ current_folders)
        rewritten_days = parse_partition_days(previous_folders - current_folders)
        new_events = change.read_since(EVENTS, last_processed).filter(
            ~is_in_days("event_day", rewritten_days)
        )
        events = new_events.union(change.read(EVENTS, rewritten_days))
        computed_at = run_time or utc_now()
        *_, cohort_dates = run_concurrently(
            change.spark,
            partial(
                _refresh_day_metrics, change, events, days, rewritten_days, computed_at
            ),
            partial(
                _refresh_top_movies, change, events, days, rewritten_days, computed_at
            ),
            partial(
                _refresh_cohorts,
                change,
                events,
                upkeep.was_purged(change, last_processed),
                computed_at,
            ),
        )
        return recompute.publish_aggregates(change, days | cohort_dates)

    return recompute.commit_and_report(warehouse, refresh)


def _refresh_day_metrics(
    change: Transaction,
    events: DataFrame,
    days: set[date],
    anew: set[date],
    stamp: datetime,
) -> None:
    change.replace(DAY_USERS, create_empty_df(change.spark, DAY_USERS.schema), anew)
    join_keys = ["user_id", "event_day"]
    existing_user_days = prefilter_by_keys(
        change.read(DAY_USERS, days), events, join_keys
    )
    new_user_days = change.append(
        DAY_USERS,
        retention.user_days(events).join(existing_user_days, join_keys, "left_anti"),
    )

    metric_date = F.col("event_day").alias("metric_date")
    combined = create_dates_df(change.spark, days)
    for partial_totals in (
        change.read(DAY_TALLIES, days - anew),
        events.groupBy(metric_date).agg(*daily.additive_aggregates()),
        new_user_days.select(metric_date, F.lit(1).alias("dau")),
    ):
        combined = combined.unionByName(partial_totals, allowMissingColumns=True)
    totals = combined.groupBy("metric_date").agg(
        F.sum("dau").alias("dau"), *daily.sum_additive_metrics()
    )
    change.replace(DAY_TALLIES, totals.fillna(0), days)
    metrics = daily.with_rates(change.read(DAY_TALLIES, days))
    change.replace(tables.DAY_METRICS, recompute.with_computed_at(metrics, stamp), days)


def _refresh_top_movies(
    change: Transaction,
    events: DataFrame,
    days: set[date],
    anew: set[date],
    stamp: datetime,
) -> None:
    existing_counts = change.read(TITLE_TALLIES, days - anew).drop("month_key")
    views = existing_counts.union(daily.daily_views(events))
    totals = views.groupBy("metric_date", "movie_id").agg(
        F.sum("view_count").alias("view_count")
    )
    change.replace(TITLE_TALLIES, totals, days)
    top_titles = daily.rank_top_titles(
        change.read(TITLE_TALLIES, days), ["metric_date"]
    )
    change.replace(
        tables.TOP_MOVIES, recompute.with_computed_at(top_titles, stamp), days
    )


def _refresh_cohorts(
    change: Transaction, events: DataFrame, anew: bool, stamp: datetime
) -> set[date]:
    """Update cohorts whose membership or return days changed, and return their cohort dates."""
    cohort_dates: set[date] = set()
    if anew:
        events = change.read(EVENTS)
        cohort_dates = parse_partition_days(change.folders_of(COHORT_MEMBERS))
        change.replace(
            COHORT_MEMBERS, create_empty_df(change.spark, COHORT_MEMBERS.schema)
        )
    members = prefilter_by_keys(change.read(COHORT_MEMBERS), events, ["user_id"])
    member_changes = retention.cohort_member_changes(members, events)
    cohort_dates |= parse_partition_days(
        change.upsert(COHORT_MEMBERS, member_changes, deleting=F.col("leave"))
    )
    member_days = change.read(COHORT_MEMBERS, cohort_dates).select(
        "cohort_date", F.explode("return_days").alias("days_since")
    )
    updated_retention = recompute.with_computed_at(
        retention.compute_retention(member_days), stamp
    )
    change.replace(tables.RETENTION, updated_retention, cohort_dates)
    return cohort_dates
