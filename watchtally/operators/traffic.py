"""Events along the time axis: unusual hours, bursts, searches that lead to views, and visits."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtally.functions.arithmetic import floor_div, safe_divide
from watchtally.functions.events import (
    filter_date_range,
    all_non_empty,
    is_start,
    is_event_type,
    is_view,
)
from watchtally.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    date_literal,
    shift_day,
    start_of_day_ms,
    utc_day,
)
from watchtally.operators.ordered import BUCKET, with_first_match, with_lookahead
from watchtally.operators.skew import prefilter_by_keys
from watchtally.schemas import EVENT_FIELDS
from watchtally.sources.scratch import materialise

BASELINE_DAYS = 7
# An hour is not judged if both it and its baseline have fewer events than this.
LOW_TRAFFIC_THRESHOLD = 10

VISIT_GAP_MS = 30 * MINUTE_MS
VISIT_COUNTS = ("event_count", "starts", "searches")


def detect_hourly_anomalies(events: DataFrame, first: date, last: date) -> DataFrame:
    """Each hour's events against the median of the same hour on the seven days before."""
    since = shift_day(first, -BASELINE_DAYS)
    counts = (
        filter_date_range(events, since, last)
        .groupBy(floor_div("timestamp_ms", HOUR_MS).alias("hour"))
        .agg(F.count("*").alias("records"))
    )
    every_hour = events.sparkSession.range(
        start_of_day_ms(since) // HOUR_MS, (start_of_day_ms(last) + DAY_MS) // HOUR_MS
    ).toDF("hour")
    hours = every_hour.join(counts, "hour", "left").select(
        utc_day(F.col("hour") * HOUR_MS).alias("metric_date"),
        F.pmod("hour", F.lit(24)).cast("int").alias("hour_of_day"),
        F.coalesce("records", F.lit(0)).alias("records"),
    )
    week_before = (
        Window.partitionBy("hour_of_day")
        .orderBy("metric_date")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    median = F.get(
        F.sort_array(F.collect_list("records").over(week_before)), BASELINE_DAYS // 2
    )
    records = F.col("records")
    baseline = F.col("baseline")
    verdict = (
        F.when(F.greatest(records, baseline) < LOW_TRAFFIC_THRESHOLD, "quiet")
        .when(records * 2 < baseline, "drop")
        .when(records > baseline * 2, "spike")
        .otherwise("normal")
    )
    return (
        hours.withColumn("baseline", median)
        .filter(F.col("metric_date") >= date_literal(first))
        .withColumn("verdict", verdict)
    )


def detect_bursts(
    events: DataFrame, min_events: int = 20, window_ms: int = MINUTE_MS
) -> DataFrame:
    """Users who send ``min_events`` different events within ``window_ms``, with their peak."""
    events = events.filter(all_non_empty("user_id"))
    # A window overlaps two fixed periods of its length, one of which holds half its events. Few
    # users have such a period, and only their events are worth deduplicating and sorting.
    periods = events.groupBy("user_id", floor_div("timestamp_ms", window_ms))
    suspects = (
        periods.count()
        .filter(F.col("count") * 2 >= min_events)
        .select("user_id")
        .distinct()
    )
    instants = (
        prefilter_by_keys(events, materialise(suspects, "suspects"), ["user_id"])
        .select(*EVENT_FIELDS)
        .distinct()
        .groupBy("user_id", "timestamp_ms")
        .agg(F.count("*").alias("events"))
    )

    # A sliding frame would be summed afresh for each row; two growing frames are not.
    def total_until(offset_ms: int) -> Column:
        in_slot = Window.partitionBy("user_id", BUCKET).orderBy("timestamp_ms")
        return F.sum("events").over(
            in_slot.rangeBetween(Window.unboundedPreceding, offset_ms)
        )

    load = total_until(window_ms - 1) - total_until(0) + F.col("events")
    busiest_first = F.struct(-F.col("load"), "timestamp_ms")
    return (
        with_lookahead(instants, window_ms)
        .withColumn("load", load)
        .filter("_own_slot")
        .groupBy("user_id")
        .agg(
            F.max("load").alias("peak_events"),
            F.min_by("timestamp_ms", busiest_first).alias("peak_start_ms"),
            F.sum("events").alias("total_events"),
        )
        .filter(F.col("peak_events") >= min_events)
    )


def search_conversion(events: DataFrame, horizon_ms: int = 30 * MINUTE_MS) -> DataFrame:
    """Per day: searches, those followed by the user's start of a view, and the mean wait."""
    is_search = is_event_type("SEARCHED")
    # Searches are told apart by all their fields; of the views only the instants matter.
    details = F.struct(
        "event_id", "movie_id", "device_type", "session_id", "progress_seconds"
    )
    search = F.when(is_search, details)
    instants = (
        events.filter(all_non_empty("user_id") & (is_search | is_view()))
        .groupBy("user_id", "timestamp_ms")
        .agg(
            F.count_distinct(search).alias("searches"),
            F.bool_or(~is_search).alias("has_view"),
        )
    )
    has_view = F.col("has_view")
    slotted = with_lookahead(instants, horizon_ms, has_view)
    wait_ms = F.col("match_ms") - F.col("timestamp_ms")
    per_day = (
        with_first_match(slotted, ["user_id"], has_view, horizon_ms)
        .filter(F.col("searches") > 0)
        .groupBy(utc_day("timestamp_ms").alias("metric_date"))
        .agg(
            F.sum("searches").alias("searches"),
            F.sum(F.when(wait_ms.isNotNull(), F.col("searches")).otherwise(0)).alias(
                "converted"
            ),
            F.sum(wait_ms * F.col("searches")).alias("waited_ms"),
        )
    )
    return per_day.select(
        "metric_date",
        "searches",
        "converted",
        safe_divide("converted", "searches").alias("conversion"),
        (F.try_divide("waited_ms", "converted") / SECOND_MS).alias("avg_wait_seconds"),
    )


def build_partial_visits(events: DataFrame) -> DataFrame:
    """Each user's events condensed per half hour.

    No visit can end inside such a piece, and a user has at most 48 of them a day however many
    events they send, so a user's pieces can be sorted in one task.
    """
    return (
        events.filter(all_non_empty("user_id"))
        .groupBy("user_id", floor_div("timestamp_ms", VISIT_GAP_MS).alias(BUCKET))
        .agg(
            F.min("timestamp_ms").alias("start_ms"),
            F.max("timestamp_ms").alias("end_ms"),
            F.count("*").alias("event_count"),
            F.count_if(is_start()).alias("starts"),
            F.count_if(is_event_type("SEARCHED")).alias("searches"),
        )
        .drop(BUCKET)
    )


def merge_visits(pieces: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Join pieces and earlier visits, which may overlap, that are within the visit gap."""
    in_order = Window.partitionBy("user_id").orderBy("start_ms", "end_ms")
    latest_end = F.max("end_ms").over(
        in_order.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        pieces.withColumn("_after_gap", F.col("start_ms") - latest_end > VISIT_GAP_MS)
        .withColumn("_visit", F.count_if("_after_gap").over(in_order))
        .groupBy("user_id", "_visit")
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            *[F.sum(name).alias(name) for name in VISIT_COUNTS],
            *extra_aggregates,
        )
        .drop("_visit")
    )
