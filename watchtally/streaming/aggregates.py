"""Streaming jobs that maintain daily metrics, title rankings and cohorts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchtally.functions.events import is_view
from watchtally.functions.times import (
    collect_distinct_days,
    timestamp_literal,
    utc_day,
    utc_now,
)
from watchtally.jobs import ingest
from watchtally.jobs.running_totals import refresh_aggregates
from watchtally.operators import daily, retention
from watchtally.operators.messages import (
    decode_messages,
    get_decoded_events,
    with_store_columns,
)
from watchtally.sources.tables import (
    EVENTS,
    LIVE_DAY_METRICS,
    TRENDING_TITLES,
    USER_RETURNS,
)
from watchtally.sources.warehouse import Transaction, Warehouse
from watchtally.streaming.runner import is_new_group, start_job, with_batch_time


def start_day_metrics(
    messages: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain exact daily metrics directly from the topic, skipping undecodable messages.

    The state store holds each day's running totals and active users. Each micro-batch overwrites
    the totals for the affected days and increments their DAU by the number of newly seen users.
    """
    grouping_sets = [["metric_date"], ["metric_date", "user_id"]]
    updates_df = (
        with_batch_time(get_decoded_events(decode_messages(messages)))
        .withColumnRenamed("event_day", "metric_date")
        .groupingSets(grouping_sets, "metric_date", "user_id")
        .agg(*daily.additive_aggregates(), is_new_group().alias("is_new"))
        .filter(F.col("user_id").isNull() | F.col("is_new"))
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        totals_df = batch_df.filter(F.col("user_id").isNull())
        days = collect_distinct_days(totals_df, "metric_date")
        dau_deltas_df = batch_df.select(
            "metric_date", F.col("user_id").isNotNull().cast("long")
        )
        dau_df = (
            txn.read(LIVE_DAY_METRICS, days)
            .select("metric_date", "dau")
            .union(dau_deltas_df)
            .groupBy("metric_date")
            .agg(F.sum("dau").alias("dau"))
        )
        txn.replace(
            LIVE_DAY_METRICS,
            daily.with_rates(totals_df).join(dau_df, "metric_date"),
            days,
        )

    return start_job("day_metrics", updates_df, warehouse, process_batch, interval)


def start_trending_titles(
    events: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    window: timedelta = timedelta(hours=6),
    slide: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Maintain the top titles for each sliding event-time window.

    Counts only increase, so a window's new ranking can be computed from its previous top titles
    and those updated in the micro-batch. Other titles are never read.
    """
    durations = [
        f"{int(duration.total_seconds())} seconds" for duration in (window, slide)
    ]
    updates_df = (
        events.filter(is_view())
        .groupBy(F.window(F.timestamp_millis("timestamp_ms"), *durations), "movie_id")
        .agg(F.count("*").alias("view_count"))
        .select(
            F.unix_millis("window.start").alias("window_start_ms"),
            "movie_id",
            "view_count",
        )
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        days = collect_distinct_days(batch_df, utc_day("window_start_ms"))
        candidates_df = (
            batch_df.unionByName(
                txn.read(TRENDING_TITLES, days).select(batch_df.columns)
            )
            .groupBy("window_start_ms", "movie_id")
            .agg(F.max("view_count").alias("view_count"))
        )
        ranked_df = daily.rank_top_titles(candidates_df, ["window_start_ms"])
        txn.replace(
            TRENDING_TITLES,
            ranked_df.withColumn("window_day", utc_day("window_start_ms")),
            days,
        )

    return start_job("trending_titles", updates_df, warehouse, process_batch, interval)


def start_user_returns(
    events: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain each user's cohort date and return days, revising them if an earlier event arrives.

    The state is each user's set of active days, so it is bounded by the number of calendar days.
    """
    active_days_df = events.groupBy("user_id").agg(
        F.collect_set(utc_day("timestamp_ms")).alias("days")
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.upsert(USER_RETURNS, batch_df)

    returns_df = retention.user_returns(active_days_df)
    return start_job(
        "user_returns", returns_df, warehouse, process_batch, interval, cache=False
    )


def start_recompute(
    events: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Store events, then refresh and publish only the affected dates and cohorts.

    Metrics reflect the entire event store, including imports, loads and purges by other jobs.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        if "stored_at" not in batch_df.columns:
            batch_df = batch_df.withColumn("stored_at", timestamp_literal(utc_now()))
        txn.append(EVENTS, with_store_columns(batch_df))

    return start_job(
        "recompute",
        events,
        warehouse,
        process_batch,
        interval,
        cache=False,
        then=refresh_aggregates,
    )


def start_take_over(
    messages: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Resume ingestion from the event store loader's committed offsets and maintain the aggregates.

    Earlier messages are skipped, and undecodable ones go to the dead-letter table. The loader's
    offsets are not updated; the stream tracks its position in its own checkpoint.
    """

    def process_batch(txn: Transaction, decoded_df: DataFrame) -> None:
        ingest.store_messages(txn, decoded_df, utc_now())

    backlog_df = messages.filter(
        ingest.is_unread(ingest.get_committed_offsets(warehouse.snapshot()))
    )
    return start_job(
        "take_over",
        decode_messages(backlog_df),
        warehouse,
        process_batch,
        interval,
        then=refresh_aggregates,
    )
