"""Data quality checks for missing, invalid, duplicate and late events, and their impact."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtally.functions.arithmetic import floor_div, null_to_zero, safe_divide
from watchtally.functions.events import (
    all_non_empty,
    is_finish,
    is_start,
    is_event_type,
    is_view,
)
from watchtally.functions.times import date_literal, shift_day, to_epoch_ms
from watchtally.operators.ordered import with_running_sum
from watchtally.operators.retention import HORIZON_DAYS
from watchtally.operators.skew import join_lookup, prefilter_by_keys
from watchtally.schemas import (
    DEVICE_TYPES,
    EVENT_FIELDS,
    EVENT_TYPES,
    RAW_EVENT,
    VIEW_EVENTS,
)

# Join keys for matching a stored row to the event that was sent.
DELIVERY_FIELDS = ["event_id", "event_type", "session_id", "progress_seconds"]

# Target latency for an event to reach the store, and the latency percentiles to report.
DELIVERY_TARGET_MS = 5_000
LATENCY_PERCENTILES = (50, 95, 99)
_DELAYS_PER_BUCKET = 1 << 20


def is_stored_before(day: date) -> Column:
    """Return whether a row was stored before the start of ``day``."""
    return F.col("stored_at") < date_literal(day).cast("timestamp_ntz")


def reconcile_deliveries(sent: DataFrame, events: DataFrame) -> DataFrame:
    """Classify the event of each request in ``sent`` as 'stored', 'altered' or 'missing'.

    Stored events are aggregated by id and by version before the join, so an id duplicated on
    both sides does not cause fan-out.
    """
    candidates = prefilter_by_keys(events, sent, ["event_id"])
    id_counts = candidates.groupBy("event_id").agg(F.count("*").alias("copies"))
    version_counts = (
        candidates.filter(F.col("timestamp_ms") != 0)
        .withColumn("progress_seconds", F.col("progress_seconds").cast("long"))
        .groupBy(*DELIVERY_FIELDS)
        .agg(F.count("*").alias("matching"))
    )
    joined = join_lookup(
        join_lookup(sent, id_counts, ["event_id"], "left"),
        version_counts,
        DELIVERY_FIELDS,
        "left",
    )
    status = (
        F.when(F.col("copies") == 0, "missing")
        .when(F.col("matching") == 0, "altered")
        .otherwise("stored")
    )
    return joined.fillna(0, ["copies", "matching"]).select(
        "request_id", "event_id", "copies", "matching", status.alias("verdict")
    )


def count_intake_violations(events: DataFrame) -> DataFrame:
    """Count the rows that fail each validation rule per ingestion day; a row may fail several."""
    is_player_event = is_event_type(*VIEW_EVENTS)
    rules = {
        "no_event_id": ~all_non_empty("event_id"),
        "no_user_id": ~all_non_empty("user_id"),
        "bad_event_type": ~is_event_type(*EVENT_TYPES),
        "bad_device_type": ~F.col("device_type").isin(*DEVICE_TYPES),
        "bad_time": F.col("timestamp_ms") <= 0,
        "no_movie_id": (is_player_event | is_event_type("LIKED"))
        & ~all_non_empty("movie_id"),
        "no_session_id": is_player_event & ~all_non_empty("session_id"),
        "negative_progress": is_player_event & (F.col("progress_seconds") < 0),
    }
    violations = F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in rules.items()]
    )
    # Null out user_id on valid rows so that they aggregate to one row per day.
    grouped = (
        events.withColumn("broken", violations)
        .groupBy(
            F.col("stored_at").cast("date").alias("stored_day"),
            "broken",
            F.when(all_non_empty("broken"), F.col("user_id")).alias("user_id"),
        )
        .count()
    )
    rule = F.col("rule_name")
    counts = (
        grouped.select(
            "*", F.posexplode(F.split("broken", ",")).alias("position", "rule_name")
        )
        .groupBy("stored_day", rule)
        .agg(
            F.sum("count").alias("bad_rows"),
            F.count_distinct("user_id").alias("users"),
            F.sum(F.when(F.col("position") == 0, F.col("count"))).alias(
                "rows_counted_once"
            ),
        )
    )
    total_rows = F.sum("rows_counted_once").over(Window.partitionBy("stored_day"))
    return counts.select(
        "stored_day",
        rule,
        "bad_rows",
        "users",
        (F.col("bad_rows") / total_rows).alias("share"),
    ).filter(all_non_empty("rule_name"))


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep the earliest stored row per event id, with its copy count and a conflict flag.

    Rows without an id cannot be deduplicated, so all of them are kept.
    """
    payload_cols = [
        "timestamp_ms",
        "user_id",
        "movie_id",
        "event_type",
        "device_type",
        "session_id",
        "progress_seconds",
    ]
    deduplicated = (
        events.filter(all_non_empty("event_id"))
        .groupBy("event_id")
        .agg(
            F.min(F.struct("stored_at", *payload_cols)).alias("first"),
            F.count("*").alias("copies"),
            (F.min(F.struct(*payload_cols)) != F.max(F.struct(*payload_cols))).alias(
                "conflicting"
            ),
        )
        .select("event_id", "first.*", "copies", "conflicting")
    )
    events_without_id = events.filter(~all_non_empty("event_id")).select(
        *RAW_EVENT.fieldNames(),
        F.lit(1).cast("long").alias("copies"),
        F.lit(False).alias("conflicting"),
    )
    return events_without_id.unionByName(deduplicated)


def duplicate_impact(events: DataFrame) -> DataFrame:
    """Compare daily records, starts, conversion and top title before and after deduplication."""
    distinct_events = events.groupBy("event_day", *EVENT_FIELDS).agg(
        F.count("*").alias("copies")
    )
    weights = {"raw": F.col("copies"), "clean": F.lit(1)}
    conditions = {
        "records": F.lit(True),
        "started": is_start(),
        "finished": is_finish(),
    }
    counts = {
        f"{metric}_{variant}": F.sum(F.when(condition, weight).otherwise(0))
        for metric, condition in conditions.items()
        for variant, weight in weights.items()
    }
    title = F.when(is_view(), F.col("movie_id")).alias("title")
    per_title = distinct_events.groupBy(
        F.col("event_day").alias("metric_date"), title
    ).agg(*[count.alias(name) for name, count in counts.items()])

    def top_title(variant: str) -> Column:
        sort_key = F.when(
            F.col("title").isNotNull(), F.struct(-F.col(f"started_{variant}"), "title")
        )
        return F.min_by("title", sort_key).alias(f"top_title_{variant}")

    per_day = per_title.groupBy("metric_date").agg(
        *[F.sum(name).alias(name) for name in counts], *map(top_title, weights)
    )
    return per_day.select(
        "metric_date",
        "records_raw",
        "records_clean",
        "started_raw",
        "started_clean",
        *[
            safe_divide(f"finished_{k}", f"started_{k}").alias(f"conversion_{k}")
            for k in weights
        ],
        "top_title_raw",
        "top_title_clean",
    )


def late_arrivals(events: DataFrame) -> DataFrame:
    """Return each event day's cumulative row count, DAU and completeness by days of lateness."""
    delay = F.greatest(
        F.datediff(F.col("stored_at").cast("date"), "event_day"), F.lit(0)
    )
    arrivals = events.select("event_day", "user_id", delay.alias("days_late"))
    row_counts = arrivals.groupBy("event_day", "days_late").agg(
        F.count("*").alias("row_count")
    )
    first_seen_counts = (
        arrivals.groupBy("event_day", "user_id")
        .agg(F.min("days_late").alias("days_late"))
        .groupBy("event_day", "days_late")
        .agg(F.count("*").alias("newcomers"))
    )
    day_window = Window.partitionBy("event_day")
    cumulative_window = day_window.orderBy("days_late")
    cumulative_rows = F.sum("row_count").over(cumulative_window)
    return row_counts.join(
        first_seen_counts, ["event_day", "days_late"], "left"
    ).select(
        "event_day",
        "days_late",
        "row_count",
        cumulative_rows.alias("rows_so_far"),
        F.sum(null_to_zero("newcomers")).over(cumulative_window).alias("dau_so_far"),
        (cumulative_rows / F.sum("row_count").over(day_window)).alias("completeness"),
    )


def delivery_latency(
    events: DataFrame, target_ms: int = DELIVERY_TARGET_MS
) -> DataFrame:
    """Return exact latency percentiles and the event count within ``target_ms`` per ingestion day.

    Latency is measured to an event's first stored copy. Events with no timestamp, or one later
    than their arrival, count as ``bad_clock`` and are not measured. Percentiles are derived from
    a latency histogram.
    """
    arrivals = events.groupBy(*EVENT_FIELDS).agg(F.min("stored_at").alias("stored_at"))
    elapsed = F.when(
        F.col("timestamp_ms") > 0, to_epoch_ms("stored_at") - F.col("timestamp_ms")
    )
    stored_day = F.col("stored_at").cast("date").alias("stored_day")
    delay = F.col("delay")
    measured = F.col("measured")
    histogram = (
        arrivals.groupBy(stored_day, F.greatest(elapsed, F.lit(-1)).alias("delay"))
        .count()
        .withColumn("timed", F.when(delay >= 0, F.col("count")).otherwise(0))
    )
    totals = histogram.groupBy("stored_day").agg(
        F.sum(F.col("count") - F.col("timed")).alias("bad_clock"),
        F.sum("timed").alias("measured"),
        F.sum(F.when(delay <= target_ms, F.col("timed")).otherwise(0)).alias("on_time"),
    )
    bucket = floor_div(delay, _DELAYS_PER_BUCKET)
    ranked = with_running_sum(
        histogram, ["stored_day"], "delay", bucket, "timed", "rank"
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = (delay >= 0) & (F.col("rank") * 100 >= measured * percent)
        return F.min(F.when(reaches_percentile, delay)).alias(f"p{percent}_ms")

    # The totals have one row per day, so they are small enough to broadcast.
    by_day = ranked.join(F.broadcast(totals), "stored_day").groupBy(totals.columns)
    on_time_share = F.try_divide("on_time", measured).alias("on_time_share")
    return by_day.agg(on_time_share, *map(percentile, LATENCY_PERCENTILES))


def find_stale_dates(events: DataFrame, arrival_day: date) -> DataFrame:
    """Return the dates of each aggregate that are invalidated by rows stored on ``arrival_day``.

    ``changes`` counts new rows for 'day', titles with new views for 'top', and days whose user
    count changed for 'retention'. A cohort that loses a user also counts as changed.
    """
    ingested = events.filter(is_stored_before(shift_day(arrival_day, 1)))
    batch = ingested.filter(~is_stored_before(arrival_day))
    day_changes = batch.groupBy("event_day").count()
    top_changes = (
        batch.filter(is_view()).groupBy("event_day").agg(F.count_distinct("movie_id"))
    )

    user_window = Window.partitionBy("user_id")
    day = F.col("event_day")
    was_known = F.col("was_known")
    changed_user_days = (
        ingested.groupBy("user_id", "event_day")
        .agg(F.bool_or(is_stored_before(arrival_day)).alias("was_known"))
        .withColumn("new_cohort", F.min(day).over(user_window))
        .withColumn(
            "old_cohort",
            F.when(was_known, F.min(F.when(was_known, day)).over(user_window)),
        )
        .filter(~F.col("new_cohort").eqNullSafe(F.col("old_cohort")))
    )
    cohort_deltas = F.array(
        F.struct(F.col("new_cohort").alias("cohort_date"), F.lit(1).alias("users")),
        F.struct(F.col("old_cohort").alias("cohort_date"), F.lit(-1).alias("users")),
    )
    retention_changes = (
        changed_user_days.select(day, F.inline(cohort_deltas))
        .filter(F.datediff(day, "cohort_date") <= HORIZON_DAYS)
        .groupBy("cohort_date", day)
        .agg(F.sum("users").alias("users"))
        .filter(F.col("users") != 0)
        .groupBy("cohort_date")
        .count()
    )

    def tag_family(name: str, changes: DataFrame) -> DataFrame:
        return changes.toDF("metric_date", "changes").select(
            F.lit(name).alias("family"), "*"
        )

    return (
        tag_family("day", day_changes)
        .union(tag_family("top", top_changes))
        .union(tag_family("retention", retention_changes))
    )
