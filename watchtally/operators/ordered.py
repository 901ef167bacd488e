"""Skew-resistant window operations that avoid sorting all of a key's rows in one task.

A window partitioned by user sends all of a hot user's rows to one task. These operators split each
key's rows into *buckets* (contiguous ranges of the sort order), sort each bucket independently and
exchange only one or two rows per bucket with neighbouring buckets.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtally.functions.arithmetic import floor_div, null_to_zero
from watchtally.functions.times import HOUR_MS
from watchtally.operators.skew import split_hot_keys
from watchtally.sources.scratch import materialise

BUCKET = "_slot"

ROWS_PER_BUCKET = 1 << 14


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``place``.

    Spark also applies this rank filter in each task before the shuffle, so a hot key shuffles
    at most ``limit`` rows per task.
    """
    key_window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("place", F.row_number().over(key_window)).filter(
        F.col("place") <= limit
    )


def top_n_rows(df: DataFrame, order: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows overall, numbered from 1 in ``place``, without a full sort."""
    top_rows = df.orderBy(*order).limit(limit)
    return top_rows.withColumn("place", F.row_number().over(Window.orderBy(*order)))


def with_buckets(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add an increasing ``_position`` and a ``BUCKET`` of at most ``ROWS_PER_BUCKET`` adjacent rows.

    Both come from range partitioning on all ``order`` columns, so rows are split evenly regardless
    of their values. The rows are materialised because recomputation could sample different ranges.
    """
    position = F.monotonically_increasing_id()
    indexed = materialise(
        df.orderBy(*order).withColumn("_position", position), "ordered"
    )
    return indexed.withColumn(BUCKET, floor_div("_position", ROWS_PER_BUCKET))


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``place``, a 1-based row number within each key, using a distributed sort."""
    bucketed = with_buckets(df, [*keys, *order]).withColumn("_one", F.lit(1))
    numbered = with_running_sum(
        bucketed, keys, "_position", F.col(BUCKET), "_one", "place"
    )
    return numbered.select(*df.columns, "place")


def with_next(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return distinct ``keys`` and ``order`` rows, with the following row's ``order`` in ``next``.

    ``next`` is computed within each key and is null for the key's last row.
    """
    columns = [*keys, *order, "next"]
    regular_rows, hot_rows = split_hot_keys(df.select(*keys, *order), keys)
    next_value = F.lead(F.struct(*order))
    key_window = Window.partitionBy(*keys).orderBy(*order)
    is_last_occurrence = ~F.col("next").eqNullSafe(F.struct(*order))
    regular_result = regular_rows.withColumn(
        "next", next_value.over(key_window)
    ).filter(is_last_occurrence)
    if hot_rows is None:
        return regular_result

    bucket_window = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    bucketed = with_buckets(hot_rows.distinct(), [*keys, *order]).withColumns(
        {
            "next": next_value.over(bucket_window),
            "_opens_slot": F.row_number().over(bucket_window) == 1,
        }
    )
    is_last_in_bucket = F.col("next").isNull()
    within_buckets = bucketed.filter(~is_last_in_bucket)
    across_buckets = (
        bucketed.filter(F.col("_opens_slot") | is_last_in_bucket)
        .withColumn("_beyond", next_value.over(key_window))
        .filter(is_last_in_bucket)
        .withColumn("next", F.col("_beyond"))
    )
    return regular_result.union(within_buckets.select(columns)).union(
        across_buckets.select(columns)
    )


def with_running_sum(
    df: DataFrame, keys: Sequence[str], order: str, slot: Column, value: str, name: str
) -> DataFrame:
    """Add the running sum of ``value`` per key, including the current row."""
    aggregated = _with_preceding_aggregate(df, keys, order, slot, F.sum, value)
    return aggregated.select(
        *df.columns, (null_to_zero("_earlier") + F.col(value)).alias(name)
    )


def with_preceding_max(
    df: DataFrame, keys: Sequence[str], order: str, slot: Column, value: str, name: str
) -> DataFrame:
    """Add the maximum ``value`` over the key's preceding rows, or null for its first row."""
    aggregated = _with_preceding_aggregate(df, keys, order, slot, F.max, value)
    return aggregated.select(*df.columns, F.col("_earlier").alias(name))


def with_lookahead(
    df: DataFrame, horizon_ms: int, predicate: Column | None = None
) -> DataFrame:
    """Assign rows to time buckets that overlap the next bucket by ``horizon_ms``.

    A window partitioned by key and ``BUCKET`` then covers every row's full horizon. If ``predicate``
    is given, only matching rows are replicated. Replicas have ``_own_slot`` set to false.
    """
    bucket_width_ms = max(horizon_ms, HOUR_MS)
    bucket_id = floor_div("timestamp_ms", bucket_width_ms)
    should_replicate = F.pmod("timestamp_ms", F.lit(bucket_width_ms)) < horizon_ms
    if predicate is not None:
        should_replicate &= predicate
    buckets = F.when(should_replicate, F.array(bucket_id, bucket_id - 1)).otherwise(
        F.array(bucket_id)
    )
    return df.withColumn(BUCKET, F.explode(buckets)).withColumn(
        "_own_slot", F.col(BUCKET) == bucket_id
    )


def with_first_match(
    bucketed: DataFrame, keys: Sequence[str], predicate: Column, horizon_ms: int
) -> DataFrame:
    """Add ``match_ms``, the time of the key's earliest row matching ``predicate`` in the horizon.

    Both horizon bounds are inclusive. ``bucketed`` is the output of ``with_lookahead``; its
    replicas are dropped from the result.
    """
    descending_window = Window.partitionBy(*keys, BUCKET).orderBy(
        F.desc("timestamp_ms")
    )
    next_match_ms = F.min(F.when(predicate, F.col("timestamp_ms"))).over(
        descending_window
    )
    is_within_horizon = F.col("match_ms") - F.col("timestamp_ms") <= horizon_ms
    return (
        bucketed.withColumn("match_ms", next_match_ms)
        .filter("_own_slot")
        .withColumn("match_ms", F.when(is_within_horizon, F.col("match_ms")))
        .drop(BUCKET, "_own_slot")
    )


def _with_preceding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    slot: Column,
    agg_func: Callable[[str], Column],
    value: str,
) -> DataFrame:
    def aggregate_preceding(*partition_cols: str, order_by: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_by)
        return agg_func(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    df = df.withColumn(BUCKET, slot)
    per_bucket = df.groupBy(*keys, BUCKET).agg(agg_func(value).alias(value))
    # Each bucket gets one extra row aggregating all earlier buckets; its null order sorts first.
    prefix_rows = per_bucket.withColumn(
        value, aggregate_preceding(*keys, order_by=BUCKET)
    )
    return (
        df.unionByName(prefix_rows, allowMissingColumns=True)
        .withColumn("_earlier", aggregate_preceding(*keys, BUCKET, order_by=order))
        .filter(F.col(order).isNotNull())
    )
