"""Title reports: scorecards, top-N streaks, drop-off and transitions between titles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchtally.functions.arithmetic import floor_div, null_to_zero, safe_divide
from watchtally.functions.events import (
    PLAYBACK_KEY,
    all_non_empty,
    is_playback_event,
    is_finish,
    is_identified_user,
    is_start,
    is_event_type,
    is_view,
)
from watchtally.operators import daily
from watchtally.operators.graphs import page_rank
from watchtally.operators.ordered import with_next
from watchtally.operators.skew import join_lookup
from watchtally.sources.scratch import materialise


def build_scorecard(events: DataFrame) -> DataFrame:
    """Compute views, viewers, likers, conversion, watch time, view share and best day per title."""
    events = events.filter(all_non_empty("movie_id"))
    starts = F.col("view_started")
    metrics = (
        events.groupBy("movie_id", "event_day")
        .agg(*daily.additive_aggregates())
        .withColumn("day_rank", F.when(starts > 0, F.struct(-starts, "event_day")))
        .groupBy("movie_id")
        .agg(
            *daily.sum_additive_metrics(),
            F.min_by("event_day", "day_rank").alias("best_day")
        )
    )
    user_counts = (
        events.filter(is_event_type("VIEW_STARTED", "LIKED"))
        .groupBy("movie_id", "user_id")
        .agg(
            F.bool_or(is_start()).alias("started"),
            F.bool_or(is_event_type("LIKED")).alias("liked"),
        )
        .groupBy("movie_id")
        .agg(
            F.count_if("started").alias("viewers"), F.count_if("liked").alias("likers")
        )
    )
    total_views = events.filter(is_start()).agg(F.count("*")).scalar()
    return (
        daily.with_rates(metrics)
        .join(user_counts, "movie_id", "left")
        .select(
            "movie_id",
            starts.alias("view_count"),
            F.col("view_finished").alias("finishes"),
            null_to_zero("viewers").alias("viewers"),
            null_to_zero("likers").alias("likers"),
            "conversion",
            "avg_view_time",
            safe_divide(starts, total_views).alias("view_share"),
            "best_day",
        )
    )


def find_top_title_streaks(rankings: DataFrame) -> DataFrame:
    """Return each streak of consecutive days on which a title appears in the daily ``rankings``."""
    row_number = F.row_number().over(
        Window.partitionBy("movie_id").orderBy("metric_date")
    )
    return (
        rankings.withColumn("run", F.date_sub("metric_date", row_number))
        .groupBy("movie_id", "run")
        .agg(
            F.min("metric_date").alias("first_day"),
            F.max("metric_date").alias("last_day"),
            F.count("*").cast("int").alias("run_days"),
            F.min_by("place", "metric_date").alias("entry_place"),
            F.min("place").alias("best_place"),
            F.sum("view_count").alias("view_count"),
        )
        .drop("run")
    )


def dropoff(events: DataFrame, bucket_seconds: int = 300) -> DataFrame:
    """Count, per title and progress bucket, the playbacks that ended in it and that reached it."""
    playbacks = (
        events.filter(is_playback_event())
        .groupBy(*PLAYBACK_KEY)
        .agg(
            F.max("progress_seconds").alias("reach"),
            F.bool_or(is_finish()).alias("finished"),
        )
    )
    bucket_start = (
        floor_div(F.greatest("reach", F.lit(0)), bucket_seconds) * bucket_seconds
    )
    counts = playbacks.groupBy(
        "movie_id", bucket_start.cast("int").alias("mark_seconds")
    ).agg(
        F.count("*").alias("ended"), F.count_if(~F.col("finished")).alias("abandoned")
    )
    title_window = Window.partitionBy("movie_id")
    reached = F.sum("ended").over(title_window.orderBy(F.desc("mark_seconds")))
    return counts.withColumns(
        {
            "reached": reached,
            "share_reached": reached / F.sum("ended").over(title_window),
        }
    )


def rank_by_transitions(events: DataFrame, damping: float = 0.85) -> DataFrame:
    """Rank titles by PageRank over viewers' transitions from one title to the next."""
    starts = events.filter(is_view() & is_identified_user())
    pair_counts = materialise(
        with_next(starts, ["user_id"], ["timestamp_ms", "movie_id"])
        .groupBy(
            F.col("movie_id").alias("source"),
            F.nullif("next.movie_id", "movie_id").alias("target"),
        )
        .agg(F.count("*").alias("moves")),
        "title-moves",
    )
    # A null target (same title again, or no next view) contributes a node but no edge.
    is_transition = F.col("target").isNotNull()
    transitions = pair_counts.filter(is_transition)
    outgoing = pair_counts.groupBy("source").agg(
        F.sum(F.when(is_transition, F.col("moves")).otherwise(0)).alias("moves_out")
    )
    incoming = transitions.groupBy(F.col("target").alias("node")).agg(
        F.sum("moves").alias("moves_in")
    )
    nodes = outgoing.withColumnRenamed("source", "node").withColumn(
        "dangling", F.col("moves_out") == 0
    )
    edges = join_lookup(transitions, outgoing, ["source"]).withColumn(
        "share", F.col("moves") / F.col("moves_out")
    )
    return (
        page_rank(nodes, edges, damping)
        .join(nodes, "node")
        .join(incoming, "node", "left")
        .select(
            F.col("node").alias("movie_id"),
            null_to_zero("moves_in").alias("moves_in"),
            "moves_out",
            "score",
        )
    )
