"""Streaming jobs for per-user viewing activity: resume positions, view pairs and visits."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchtally.functions.events import PLAYBACK_KEY, is_finish, with_event_day
from watchtally.functions.times import (
    DAY_MS,
    date_literal,
    expand_days,
    collect_distinct_days,
    utc_day,
)
from watchtally.operators import playback, traffic
from watchtally.operators.ordered import BUCKET, with_lookahead
from watchtally.operators.skew import join_lookup, prefilter_by_keys
from watchtally.sources.tables import (
    PLAYBACK_MARKS,
    RESUME_POSITIONS,
    VIEW_PAIRS,
    VISITS,
)
from watchtally.sources.warehouse import Transaction, Warehouse
from watchtally.streaming.runner import start_job

# Visits are partitioned by start day so that a batch only reads partitions near its events.
# The few visits longer than a day go in this sentinel partition, which every batch reads.
LONG_VISITS_PARTITION_DAY = date.min


def start_resume_positions(
    events: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains the continue-watching table.

    Finished titles are deleted from the table but remain in the state store, so an older event
    arriving late cannot reinsert them.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.upsert(RESUME_POSITIONS, batch_df, deleting=is_finish())

    positions_df = playback.latest_positions(events)
    return start_job(
        "resume_positions",
        positions_df,
        warehouse,
        process_batch,
        interval,
        cache=False,
    )


def start_view_pairs(
    events: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that matches each playback start to its finish, if one has arrived.

    Starts and finishes are stored in a table because they can arrive in either order with
    unbounded delay. Each batch recomputes only the playback time buckets that its own starts
    and finishes affect.
    """

    def with_time_buckets(boundaries_df: DataFrame) -> DataFrame:
        return with_lookahead(boundaries_df, playback.MAX_PLAY_MS, F.col("is_finish"))

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        new_df = txn.append(
            PLAYBACK_MARKS, with_event_day(playback.get_playback_boundaries(batch_df))
        )
        candidates_df = txn.read(
            PLAYBACK_MARKS,
            expand_days(collect_distinct_days(new_df, "event_day"), 1, 1),
        )
        candidates_df = prefilter_by_keys(candidates_df, new_df, PLAYBACK_KEY)
        join_keys = [*PLAYBACK_KEY, BUCKET]
        affected_df = join_lookup(
            with_time_buckets(candidates_df),
            with_time_buckets(new_df).select(join_keys).distinct(),
            join_keys,
            "left_semi",
        )
        # Each boundary is stored at most once per batch, so deduplication can be deferred to
        # the shuffle used for matching.
        pairs_df = playback.view_pairs(affected_df.repartition(*join_keys).distinct())
        txn.upsert(VIEW_PAIRS, pairs_df.withColumn("start_day", utc_day("start_ms")))

    return start_job(
        "view_pairs", events, warehouse, process_batch, interval, cache=False
    )


def start_visits(
    events: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts visits, replacing any that late events extend or merge."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        partial_visits_df = traffic.build_partial_visits(batch_df)
        # Any visit of up to a day within an event's session gap started on one of these days.
        partition_days = expand_days(
            collect_distinct_days(batch_df, utc_day("timestamp_ms")), 2, 1
        ) | {LONG_VISITS_PARTITION_DAY}
        existing_visits_df = prefilter_by_keys(
            txn.read(VISITS, partition_days), batch_df, ["user_id"]
        )

        is_new = F.col("filed_day").isNull()
        updated_visits_df = traffic.merge_visits(
            partial_visits_df.unionByName(existing_visits_df, allowMissingColumns=True),
            F.bool_or(is_new).alias("has_news"),
            F.collect_list(F.when(~is_new, _row_key(F.col("filed_day"), True))).alias(
                "replaced"
            ),
        ).filter("has_news")

        is_long_visit = F.col("end_ms") - F.col("start_ms") > DAY_MS
        partition_day = F.when(
            is_long_visit, date_literal(LONG_VISITS_PARTITION_DAY)
        ).otherwise(utc_day("start_ms"))
        row_keys = F.array_append("replaced", _row_key(partition_day, False))
        changes_df = updated_visits_df.select(
            "user_id", "end_ms", *traffic.VISIT_COUNTS, F.inline(row_keys)
        )
        txn.upsert(VISITS, changes_df, deleting=F.col("is_replaced"))

    return start_job("visits", events, warehouse, process_batch, interval)


def _row_key(partition_day: Column, is_replaced: bool) -> Column:
    is_replaced_col = F.lit(is_replaced).alias("is_replaced")
    return F.struct("start_ms", partition_day.alias("filed_day"), is_replaced_col)
