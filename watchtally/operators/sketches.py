"""Approximate metrics from mergeable sketches, for when exact distinct counts are too expensive.

None of these shuffles a row per user: each task emits one fixed-size sketch per group.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtally.functions.arithmetic import null_to_zero
from watchtally.functions.events import all_non_empty, is_finish, is_view
from watchtally.functions.times import week_start
from watchtally.operators.audience import MONTH_DAYS, WEEK_DAYS

# 2^15 HyperLogLog registers take 16 KB and have a relative standard error of 0.6%.
HLL_PRECISION = 15
# 2^15 theta entries take about 256 KB and are exact up to that many users.
THETA_PRECISION = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# The error of a frequent-item count is at most 3.5 / 2048 of the total.
TRACKED_TITLES = 2_048


def estimate_dau(events: DataFrame) -> DataFrame:
    """Count daily records and estimate daily active users, per device type and overall."""
    per_device = events.groupBy(
        F.col("event_day").alias("metric_date"), "device_type"
    ).agg(
        F.count("*").alias("records"),
        F.hll_sketch_agg(_user_hash(), HLL_PRECISION).alias("users"),
    )
    grouping_sets = [["metric_date", "device_type"], ["metric_date"]]
    return (
        per_device.groupingSets(grouping_sets, "metric_date", "device_type")
        .agg(
            (F.grouping("device_type") == 1).alias("all_devices"),
            F.sum("records").alias("records"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("dau_estimate"),
        )
        .fillna("", ["device_type"])
        .select("metric_date", "all_devices", "device_type", "records", "dau_estimate")
    )


def reach_sketches(events: DataFrame) -> DataFrame:
    """Build daily HyperLogLog sketches of users, which can be merged across days."""
    return _aggregate_daily_sketch(
        events, F.hll_sketch_agg(_user_hash(), HLL_PRECISION)
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate rolling WAU, MAU and cumulative users per day from ``reach_sketches`` output."""
    # An unpartitioned window is safe here because there is only one small row per day.
    date_window = Window.orderBy(F.unix_date("metric_date"))

    def estimate_users_since(start_offset: int) -> Column:
        merged_sketch = F.hll_union_agg("users").over(
            date_window.rangeBetween(start_offset, 0)
        )
        return F.hll_sketch_estimate(merged_sketch)

    return sketches.select(
        "metric_date",
        estimate_users_since(1 - WEEK_DAYS).alias("wau_estimate"),
        estimate_users_since(1 - MONTH_DAYS).alias("mau_estimate"),
        estimate_users_since(Window.unboundedPreceding).alias("total_estimate"),
    )


def overlap_sketches(events: DataFrame) -> DataFrame:
    """Build daily theta sketches of users. Unlike HyperLogLog, these support intersection."""
    return _aggregate_daily_sketch(
        events, F.theta_sketch_agg(_user_hash(), THETA_PRECISION)
    )


def estimate_returning_users(
    sketches: DataFrame, day_offsets: tuple[int, ...] = (1, 7)
) -> DataFrame:
    """Estimate returning users per day and day offset from ``overlap_sketches`` output."""
    later_sketches = sketches.select(
        F.col("metric_date").alias("later_date"), F.col("users").alias("later_users")
    )
    user_count = F.theta_sketch_estimate("users")
    returning_count = null_to_zero(
        F.theta_sketch_estimate(F.theta_intersection("users", "later_users"))
    )
    return (
        sketches.withColumn("days_later", F.explode(F.lit(list(day_offsets))))
        .withColumn("later_date", F.date_add("metric_date", "days_later"))
        .join(later_sketches, "later_date", "left")
        .select(
            "metric_date",
            "days_later",
            user_count.alias("users_estimate"),
            F.least(returning_count, user_count).alias("returning_estimate"),
        )
    )


def estimate_watch_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each title's watch time."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "progress_seconds", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return (
        events.filter(is_finish() & all_non_empty("movie_id"))
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("finishes"),
            *[
                quantiles[index].alias(f"p{pct}")
                for index, pct in enumerate(percentiles)
            ],
        )
    )


def find_heavy_hitter_titles(events: DataFrame) -> DataFrame:
    """Return all titles with at least 1% of a week's views, and none with less than 0.5%.

    The threshold is the midpoint, so its distance from either bound exceeds the sketch's error.
    """
    min_share = 0.0075
    top_k = F.call_function(
        "approx_top_k",
        F.col("movie_id"),
        F.lit(int(2 / min_share)),
        F.lit(TRACKED_TITLES),
    )
    return (
        events.filter(is_view())
        .groupBy(week_start("event_day").alias("week_start"))
        .agg(F.count("*").alias("week_views"), top_k.alias("frequent"))
        .select("*", F.inline("frequent").alias("movie_id", "views_estimate"))
        .filter(F.col("views_estimate") >= min_share * F.col("week_views"))
        .select("week_start", "movie_id", "week_views", "views_estimate")
    )


def _user_hash() -> Column:
    # Sketches ignore empty strings, so hash the id to count the empty id as a user too.
    return F.xxhash64("user_id")


def _aggregate_daily_sketch(events: DataFrame, sketch: Column) -> DataFrame:
    return events.groupBy(F.col("event_day").alias("metric_date")).agg(
        sketch.alias("users")
    )
