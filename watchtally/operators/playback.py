"""Playback and player session metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtally.functions.arithmetic import floor_div, safe_divide
from watchtally.functions.events import (
    PLAYBACK_KEY,
    encode_enum,
    all_non_empty,
    is_playback_event,
    is_finish,
    is_start,
    is_event_type,
    decode_enum,
)
from watchtally.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, utc_day
from watchtally.operators.ordered import with_first_match, with_next, with_running_sum
from watchtally.operators.skew import join_lookup
from watchtally.schemas import VIEW_EVENTS

# A playback with no events for longer than this is considered abandoned.
MAX_PLAY_MS = 6 * HOUR_MS

PERCENTILES = (25, 50, 90, 99)
_PROGRESS_VALUES_PER_BUCKET = 1 << 16


def transitions(events: DataFrame) -> DataFrame:
    """Count transitions between player event types, including 'BEGIN' and 'END' of a playback.

    ``backward`` counts the transitions in which progress decreases.
    """
    is_backward = F.col("next.progress_seconds") < F.col("progress_seconds")
    counts = (
        _get_playback_transitions(events, "progress_seconds")
        .groupBy(
            decode_enum("stage", VIEW_EVENTS).alias("from_type"),
            F.coalesce(decode_enum("next.stage", VIEW_EVENTS), F.lit("END")).alias(
                "to_type"
            ),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_if(is_backward).alias("backward"),
        )
    )

    # Every event has exactly one outgoing transition, so the number of playbacks that begin with
    # an event type is its outgoing count minus its incoming count.
    def begin_transition(type_col: str, sign: int) -> Column:
        return F.struct(
            F.lit("BEGIN").alias("from_type"),
            F.col(type_col).alias("to_type"),
            (sign * F.col("transitions")).alias("transitions"),
            F.lit(0).cast("long").alias("backward"),
        )

    entries = F.array(
        F.struct(*counts.columns),
        begin_transition("from_type", 1),
        begin_transition("to_type", -1),
    )
    totals = (
        counts.select(F.inline(entries))
        .groupBy("from_type", "to_type")
        .agg(
            F.sum("transitions").alias("transitions"),
            F.sum("backward").alias("backward"),
        )
        .filter(F.col("transitions") > 0)
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_type"))
    return totals.withColumn("share", F.col("transitions") / outgoing_total)


def get_play_intervals(events: DataFrame) -> DataFrame:
    """Return intervals from a start or resume to the playback's next event, split at UTC midnight.

    Each interval is half-open, ``[from_ms, until_ms)``, and lies within its ``metric_date``.
    """
    start = F.col("timestamp_ms")
    end = F.col("next.timestamp_ms")
    is_playing = decode_enum("stage", VIEW_EVENTS).isin("VIEW_STARTED", "VIEW_RESUMED")
    intervals = _get_playback_transitions(events).filter(
        is_playing & (end - start).between(1, MAX_PLAY_MS)
    )
    days = F.sequence(floor_div(start, DAY_MS), floor_div(end - 1, DAY_MS))
    day_start_ms = F.col("day") * DAY_MS
    return intervals.withColumn("day", F.explode(days)).select(
        utc_day(day_start_ms).alias("metric_date"),
        "user_id",
        "movie_id",
        F.greatest(start, day_start_ms).alias("from_ms"),
        F.least(end, day_start_ms + DAY_MS).alias("until_ms"),
    )


def sum_play_time(intervals: DataFrame) -> DataFrame:
    """Return total play time and distinct viewers per day and title."""
    return intervals.groupBy("metric_date", "movie_id").agg(
        F.sum(F.col("until_ms") - F.col("from_ms")).alias("played_ms"),
        F.count_distinct("user_id").alias("viewers"),
    )


def concurrency_peaks(intervals: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent playbacks and when it is first reached."""
    boundary_deltas = F.create_map("from_ms", F.lit(1), "until_ms", F.lit(-1))
    deltas = (
        intervals.select(
            "metric_date", F.explode(boundary_deltas).alias("at_ms", "change")
        )
        .groupBy("metric_date", "at_ms")
        .agg(F.sum("change").alias("change"))
    )
    concurrency = with_running_sum(
        deltas,
        ["metric_date"],
        "at_ms",
        floor_div("at_ms", MINUTE_MS),
        "change",
        "load",
    )
    return concurrency.groupBy("metric_date").agg(
        F.max("load").alias("peak_playbacks"),
        F.min_by("at_ms", F.struct(-F.col("load"), "at_ms")).alias("peak_at_ms"),
    )


def summarize_playbacks(events: DataFrame) -> DataFrame:
    """Return each started playback's first start time and device, and its first and last finish."""
    finish_ms = F.when(is_finish(), F.col("timestamp_ms"))
    return (
        events.filter((is_start() | is_finish()) & all_non_empty(*PLAYBACK_KEY))
        .groupBy(*PLAYBACK_KEY)
        .agg(
            F.min(F.when(is_start(), F.struct("timestamp_ms", "device_type"))).alias(
                "start"
            ),
            F.min(finish_ms).alias("first_finish_ms"),
            F.max(finish_ms).alias("last_finish_ms"),
        )
        .filter(F.col("start").isNotNull())
        .select(
            *PLAYBACK_KEY,
            F.col("start.timestamp_ms").alias("start_ms"),
            "start.device_type",
            "first_finish_ms",
            "last_finish_ms",
            F.coalesce(
                F.col("last_finish_ms") >= F.col("start.timestamp_ms"), F.lit(False)
            ).alias("finished"),
        )
    )


def compute_funnel(events: DataFrame) -> DataFrame:
    """Compute the start -> finish -> like playback funnel by start date and start device."""
    playbacks = summarize_playbacks(events)
    start_cols = [*PLAYBACK_KEY, "start_ms", "device_type"]

    # Use the first finish, except for the rare playbacks with finishes both before and after
    # their start. Only those need to be joined back to the events.
    needs_lookup = F.col("finished") & (F.col("first_finish_ms") < F.col("start_ms"))
    unambiguous = playbacks.filter(~needs_lookup).select(
        *start_cols,
        F.when(F.col("finished"), F.col("first_finish_ms")).alias("finish_ms"),
    )
    finishes = (
        events.filter(is_finish()).select(*PLAYBACK_KEY, "timestamp_ms").distinct()
    )
    resolved = (
        join_lookup(finishes, playbacks.filter(needs_lookup), PLAYBACK_KEY)
        .filter(F.col("timestamp_ms") >= F.col("start_ms"))
        .groupBy(*start_cols)
        .agg(F.min("timestamp_ms").alias("finish_ms"))
    )

    last_likes = (
        events.filter(is_event_type("LIKED"))
        .groupBy("user_id", "movie_id")
        .agg(F.max("timestamp_ms").alias("last_like_ms"))
    )
    return (
        join_lookup(
            unambiguous.unionByName(resolved),
            last_likes,
            ["user_id", "movie_id"],
            "left",
        )
        .groupBy(utc_day("start_ms").alias("metric_date"), "device_type")
        .agg(
            F.count("*").alias("started"),
            F.count("finish_ms").alias("finished"),
            F.count_if(F.col("last_like_ms") >= F.col("finish_ms")).alias("liked"),
        )
        .withColumn("finish_rate", safe_divide("finished", "started"))
        .withColumn("like_rate", safe_divide("liked", "finished"))
    )


def get_playback_boundaries(events: DataFrame) -> DataFrame:
    """Return the distinct start and finish timestamps of each playback."""
    boundaries = events.filter(
        (is_start() | is_finish()) & all_non_empty(*PLAYBACK_KEY)
    )
    return boundaries.select(
        *PLAYBACK_KEY, "timestamp_ms", is_finish().alias("is_finish")
    ).distinct()


def view_pairs(bucketed_boundaries: DataFrame) -> DataFrame:
    """Match each start to the first finish within ``MAX_PLAY_MS``.

    Expects playback boundaries prepared by ``with_lookahead``.
    """
    matched = with_first_match(
        bucketed_boundaries, PLAYBACK_KEY, F.col("is_finish"), MAX_PLAY_MS
    )
    return matched.filter(~F.col("is_finish")).select(
        *PLAYBACK_KEY,
        F.col("timestamp_ms").alias("start_ms"),
        F.col("match_ms").alias("finish_ms"),
        (F.col("match_ms") - F.col("timestamp_ms")).alias("elapsed_ms"),
    )


def latest_positions(events: DataFrame) -> DataFrame:
    """Return the latest player event per user and title. Also supports streaming DataFrames."""
    state = F.struct(
        "timestamp_ms",
        encode_enum("event_type", VIEW_EVENTS).alias("stage"),
        "progress_seconds",
        "device_type",
    )
    return (
        events.filter(
            is_event_type(*VIEW_EVENTS) & all_non_empty("user_id", "movie_id")
        )
        .groupBy("user_id", "movie_id")
        .agg(F.max(state).alias("latest"))
        .select(
            "user_id",
            "movie_id",
            decode_enum("latest.stage", VIEW_EVENTS).alias("event_type"),
            "latest.timestamp_ms",
            "latest.progress_seconds",
            "latest.device_type",
        )
    )


def watch_time_percentiles(events: DataFrame) -> DataFrame:
    """Compute exact nearest-rank watch time percentiles and the p99-winsorized mean per day.

    Both are derived from a daily histogram, which avoids sorting the finish events.
    """
    seconds = F.col("progress_seconds")
    finishes = F.col("finishes")
    histogram = (
        events.filter(is_finish())
        .groupBy(F.col("event_day").alias("metric_date"), seconds)
        .agg(F.count("*").alias("times"))
    )
    bucket = floor_div(seconds, _PROGRESS_VALUES_PER_BUCKET)
    ranked = with_running_sum(
        histogram, ["metric_date"], "progress_seconds", bucket, "times", "rank"
    )
    totals = histogram.groupBy("metric_date").agg(F.sum("times").alias("finishes"))

    def reaches_percentile(percent: int) -> Column:
        return F.col("rank") * 100 >= finishes * percent

    weighted_seconds = seconds.cast("double") * F.col("times")
    sum_below_cap = F.sum(
        F.when(~reaches_percentile(99), weighted_seconds).otherwise(0.0)
    )
    capped_count = F.sum(F.when(reaches_percentile(99), F.col("times"))).cast("double")
    # The totals have one row per day, so they are small enough to broadcast.
    return (
        ranked.join(F.broadcast(totals), "metric_date")
        .groupBy("metric_date", finishes)
        .agg(
            *[
                F.min(F.when(reaches_percentile(p), seconds)).alias(f"p{p}")
                for p in PERCENTILES
            ],
            (F.sum(weighted_seconds) / finishes).alias("avg_view_time"),
            (
                (
                    sum_below_cap
                    + capped_count * F.min(F.when(reaches_percentile(99), seconds))
                )
                / finishes
            ).alias("capped_avg"),
        )
    )


def _get_playback_transitions(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each playback's distinct player events, with the following event in ``next``."""
    player_events = events.filter(is_playback_event()).withColumn(
        "stage", encode_enum("event_type", VIEW_EVENTS)
    )
    return with_next(
        player_events, PLAYBACK_KEY, ["timestamp_ms", "stage", *extra_cols]
    )
