"""Point-in-time daily metrics, top titles and retention for every scheduled tick, in one pass.

Ticks are numbered from 0. ``spans`` has one row per ``metric_date``, with the ``first_tick`` and
``last_tick`` that recompute it, so it is small enough to broadcast. An event is visible from the
first tick at or after its storage time. Every metric is therefore a running sum of per-tick
deltas, which are aggregated before being exploded into one row per tick.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtally.functions.arithmetic import floor_div, null_to_zero
from watchtally.functions.events import is_view
from watchtally.functions.times import timestamp_literal, to_epoch_us
from watchtally.operators import as_of, daily


@dataclass(frozen=True)
class TickSchedule:
    """A schedule that ticks at ``start`` and every ``interval`` thereafter."""

    start: datetime
    interval: timedelta

    def next_tick(self, timestamp_col: str) -> Column:
        """Return the index of the first tick at or after the given timestamp."""
        until_start_us = to_epoch_us(timestamp_literal(self.start)) - to_epoch_us(
            timestamp_col
        )
        return -floor_div(until_start_us, self.interval // timedelta(microseconds=1))

    def time_of(self, tick_col: str) -> Column:
        """Return the timestamp of the given tick."""
        return timestamp_literal(self.start) + F.lit(self.interval) * F.col(tick_col)


def day_metrics(events: DataFrame, spans: DataFrame, clock: TickSchedule) -> DataFrame:
    """Compute each date's metrics at every ``tick`` in its span."""
    keys = ["metric_date", "last_tick"]
    visible = _with_first_visible_tick(events, spans, clock)
    dau_deltas = visible.groupBy(*keys, "user_id").agg(
        F.min("tick").alias("tick"), F.lit(1).alias("dau")
    )
    deltas = spans.select(*keys, F.col("first_tick").alias("tick"))
    for metric_deltas in (
        visible.groupBy(*keys, "tick").agg(*daily.additive_aggregates()),
        dau_deltas,
    ):
        deltas = deltas.unionByName(metric_deltas, allowMissingColumns=True)
    return daily.with_rates(
        _running_totals(deltas, [], ["dau", *daily.ADDITIVE_METRICS])
    )


def top_movies(events: DataFrame, spans: DataFrame, clock: TickSchedule) -> DataFrame:
    """Rank each date's top titles at every ``tick`` in its span."""
    views = (
        _with_first_visible_tick(events.filter(is_view()), spans, clock)
        .groupBy("metric_date", "first_tick", "last_tick", "movie_id", "tick")
        .agg(F.count("*").alias("view_count"))
    )
    # Counts only grow, so a title that ends below the first tick's top-N cutoff can be pruned.
    initial_ranking = daily.rank_top_titles(
        views.filter("tick = first_tick"), ["metric_date"]
    )
    cutoffs = initial_ranking.filter(F.col("place") == daily.TOP_N)
    cutoffs = cutoffs.select("metric_date", F.col("view_count").alias("bar"))
    final_count = F.sum("view_count").over(
        Window.partitionBy("metric_date", "movie_id")
    )
    candidates = (
        views.withColumn("final", final_count)
        .join(F.broadcast(cutoffs), "metric_date", "left")
        .filter(F.col("final") >= null_to_zero("bar"))
    )
    totals = _running_totals(candidates, ["movie_id"], ["view_count"])
    return daily.rank_top_titles(totals, ["metric_date", "last_tick", "tick"])


def retention(events: DataFrame, spans: DataFrame, clock: TickSchedule) -> DataFrame:
    """Compute each date's cohort retention at every ``tick`` in its span.

    A member's active day counts from the tick at which it becomes visible until the tick at which
    a late event moves the member to an earlier cohort.
    """
    candidates = as_of.get_cohort_candidates(events).join(
        F.broadcast(spans), "metric_date"
    )
    member_days = candidates.select(
        "metric_date",
        "last_tick",
        F.greatest(clock.next_tick("known_since"), "first_tick").alias("joins"),
        F.least(clock.next_tick("older_known_since"), F.col("last_tick") + 1).alias(
            "leaves"
        ),
        F.inline("week"),
    ).withColumn("returns", F.greatest(clock.next_tick("known_since"), "joins"))
    tick_delta_pairs = F.explode(F.create_map("returns", F.lit(1), "leaves", F.lit(-1)))
    deltas = member_days.filter("returns < leaves").select(
        "metric_date",
        "last_tick",
        F.datediff("event_day", "metric_date").alias("days_since"),
        tick_delta_pairs.alias("tick", "returning_users"),
    )
    deltas = deltas.filter("tick <= last_tick")
    totals = _running_totals(deltas, ["days_since"], ["returning_users"])
    cohort_size = F.max("returning_users").over(
        Window.partitionBy("metric_date", "tick")
    )
    return (
        totals.filter("returning_users > 0")
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("returning_users") / F.col("cohort_size"))
        .withColumnRenamed("metric_date", "cohort_date")
    )


def _with_first_visible_tick(
    events: DataFrame, spans: DataFrame, clock: TickSchedule
) -> DataFrame:
    """Keep events visible within their date's span and add the first visible ``tick``."""
    joined = events.join(F.broadcast(spans), F.col("event_day") == F.col("metric_date"))
    first_visible_tick = F.greatest(clock.next_tick("stored_at"), "first_tick")
    return joined.withColumn("tick", first_visible_tick).filter("tick <= last_tick")


def _running_totals(
    deltas: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Compute running totals per date and key, forward-filled from the first delta's tick."""
    keys = ["metric_date", "last_tick", *keys]
    per_tick = deltas.groupBy(*keys, "tick").agg(
        *(null_to_zero(F.sum(m)).alias(m) for m in metrics)
    )
    tick_window = Window.partitionBy(*keys).orderBy("tick")
    totals = per_tick.withColumns(
        {metric: F.sum(metric).over(tick_window) for metric in metrics}
        | {"until": F.coalesce(F.lead("tick").over(tick_window) - 1, "last_tick")}
    )
    return totals.select(
        *keys, *metrics, F.explode(F.sequence("tick", "until")).alias("tick")
    )
