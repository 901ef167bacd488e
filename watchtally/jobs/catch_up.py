"""Catch-up jobs that replay scheduled runs or logged manual recompute calls as one batch.

All runs are computed in a single pass, each from the rows stored as of its run time.
"""

from collections.abc import Callable, Mapping
from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtally.frames import create_local_df
from watchtally.functions.times import date_range
from watchtally.jobs import recompute
from watchtally.jobs.recompute import SCHEDULE_LAG
from watchtally.operators import as_of, daily, publishing, ticks
from watchtally.schemas import DATE, LONG, TIME, build_schema
from watchtally.session import run_concurrently
from watchtally.sources.scratch import materialise
from watchtally.sources.tables import DAY_METRICS, RETENTION, TOP_MOVIES
from watchtally.sources.warehouse import Transaction, Snapshot, Table, Warehouse

DEFAULT_INTERVAL = timedelta(minutes=10)

_TICK_AGGREGATES = {
    DAY_METRICS: ticks.day_metrics,
    TOP_MOVIES: ticks.top_movies,
    RETENTION: ticks.retention,
}
_TICK_RANGE_SCHEMA = build_schema(metric_date=DATE, first_tick=LONG, last_tick=LONG)


def get_tick_ranges(
    first_tick: datetime, until: datetime, interval: timedelta
) -> dict[date, range]:
    """Map each scheduled date to the range of zero-based ticks that recompute it."""
    if interval <= timedelta(0):
        raise ValueError("the interval must be positive")
    tick_ranges, start = {}, 0
    for day in date_range(
        (first_tick - SCHEDULE_LAG).date(), (until - SCHEDULE_LAG).date()
    ):
        cutoff = min(datetime.combine(day, time.max) + SCHEDULE_LAG, until)
        if tick_range := range(start, (cutoff - first_tick) // interval + 1):
            tick_ranges[day], start = tick_range, tick_range.stop
    return tick_ranges


def run_schedule(
    warehouse: Warehouse,
    first_tick: datetime,
    until: datetime,
    interval: timedelta = DEFAULT_INTERVAL,
    events: DataFrame | None = None,
) -> recompute.RunReport:
    """Update the tables as if the previous day had been recomputed at every scheduled tick.

    Aggregates come from each date's last tick. Publishing never deletes rows, so each metric
    keeps its last written value, even for a title that later dropped out of the ranking.
    """
    tick_ranges = get_tick_ranges(first_tick, until, interval)
    schedule = ticks.TickSchedule(first_tick, interval)
    ranges_df = create_local_df(
        warehouse.spark,
        [(day, r[0], r[-1]) for day, r in tick_ranges.items()],
        _TICK_RANGE_SCHEMA,
    )
    is_last_tick = F.col("tick") == F.col("last_tick")

    def recompute_and_publish(txn: Transaction) -> list[recompute.DateReport]:
        def replay_aggregate(table: Table, compute: Callable) -> DataFrame:
            history_df = compute(
                recompute.resolve_events(txn, events), ranges_df, schedule
            )
            history_df = materialise(
                history_df.withColumn("computed_at", schedule.time_of("tick")), "ticks"
            )
            txn.replace(table, history_df.filter(is_last_tick), tick_ranges)
            return history_df

        tasks = [
            partial(replay_aggregate, *aggregate)
            for aggregate in _TICK_AGGREGATES.items()
        ]
        histories = run_concurrently(txn.spark, *tasks)
        metrics = publishing.unpivot_metrics(
            *histories, "computed_at", "tick", "last_tick"
        )
        latest_writes = publishing.get_latest_writes(metrics)
        return recompute.publish(
            txn, metrics.filter(is_last_tick), tick_ranges, latest_writes
        )

    return recompute.commit_and_report(warehouse, recompute_and_publish)


def process_recompute_calls(
    warehouse: Warehouse, calls: DataFrame, events: DataFrame | None = None
) -> DataFrame:
    """Process a log of manual recompute calls and return a response for each.

    Calls with a missing or malformed date are rejected without blocking the others. Each response
    has the metrics as of its call time, but only the latest call per date is written to the tables.
    """
    validated_calls = as_of.validate_calls(calls)
    recompute_as_of(
        warehouse,
        dict(as_of.get_latest_call_cutoffs(validated_calls).collect()),
        events,
    )
    return as_of.build_call_responses(
        validated_calls, recompute.resolve_events(warehouse.snapshot(), events)
    )


def recompute_as_of(
    warehouse: Warehouse,
    cutoffs: Mapping[date, datetime],
    events: DataFrame | None = None,
) -> recompute.RunReport:
    """Recompute and publish each date from the rows stored as of its cutoff.

    The cutoff is recorded as ``computed_at``.
    """
    days = list(cutoffs)
    cutoffs_df = create_local_df(
        warehouse.spark, cutoffs.items(), build_schema(metric_date=DATE, cutoff=TIME)
    )

    def recompute_and_publish(txn: Transaction) -> list[recompute.DateReport]:
        source_events = recompute.resolve_events(txn, events)
        events_as_of = as_of.filter_events_as_of(source_events, cutoffs_df)
        aggregates = {
            DAY_METRICS: daily.day_metrics(events_as_of, days),
            TOP_MOVIES: daily.top_movies(events_as_of, days),
            RETENTION: as_of.retention_as_of(source_events, cutoffs_df),
        }
        updates = {
            table: as_of.with_computed_at(df, table.day, cutoffs_df)
            for table, df in aggregates.items()
        }
        recompute.replace_aggregates(txn, updates, days)
        return recompute.publish_aggregates(txn, days)

    return recompute.commit_and_report(warehouse, recompute_and_publish)


def build_daily_overview(snapshot: Snapshot) -> DataFrame:
    """Join each recomputed date's metrics with its cohort size and day-1 returning users."""
    cohorts = (
        snapshot.read(RETENTION)
        .groupBy(F.col("cohort_date").alias("metric_date"))
        .agg(
            F.max("cohort_size").alias("cohort_size"),
            F.max(F.when(F.col("days_since") == 1, F.col("returning_users"))).alias(
                "d1_users"
            ),
        )
    )
    daily_metrics = snapshot.read(DAY_METRICS).select(*daily.DAY_COLUMNS)
    return daily_metrics.join(cohorts, "metric_date", "left").fillna(
        0, ["cohort_size", "d1_users"]
    )
