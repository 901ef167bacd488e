"""Convert the daily, top-movie and retention aggregates into the long-format metrics table.

Each aggregate has only a few rows per date and run, so windows partitioned by date stay small.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtally.operators import daily
from watchtally.operators.retention import retention_cohorts
from watchtally.schemas import METRIC_VALUE

# Maps each published daily metric name to its source column.
DAY_METRIC_NAMES = {
    "DAU": "dau",
    "avg_view_time": "avg_view_time",
    "view_started": "view_started",
    "view_finished": "view_finished",
    "conversion": "conversion",
    "processed_records": "processed_records",
}
TOP_MOVIE_PREFIX = "top_movie_views:"
PUBLISHED_RETENTION_DAYS = (1, 7)
MAX_NAME_LENGTH = 128

METRIC_KEY = ["metric_date", "metric_name"]

_DAY_METRIC_COLUMNS = [
    "dau",
    "avg_view_time",
    "view_started",
    "view_finished",
    "conversion",
]
_RETENTION_KEY = ["cohort_date", "days_since"]
_RETENTION_METRIC_COLUMNS = ["cohort_size", "returning_users", "retention"]


def filter_latest_version(df: DataFrame, date_col: str) -> DataFrame:
    """Keep the rows with each date's latest ``computed_at``; overlapping runs leave older ones."""
    latest = F.max("computed_at").over(Window.partitionBy(date_col))
    return (
        df.withColumn("_newest", latest).filter("computed_at = _newest").drop("_newest")
    )


def current_day_metrics(stored: DataFrame) -> DataFrame:
    """Return the latest stored row per date, breaking ties by greatest values in column order."""
    return _max_row_per_key(
        filter_latest_version(stored, "metric_date"),
        ["metric_date"],
        _DAY_METRIC_COLUMNS,
    )


def current_top_movies(stored: DataFrame) -> DataFrame:
    """Re-rank each date's latest top movies, which may have duplicates or exceed the limit."""
    latest = filter_latest_version(stored, "metric_date")
    view_counts = _max_values_per_key(
        latest, ["metric_date", "movie_id"], ["view_count"]
    )
    return daily.rank_top_titles(view_counts, ["metric_date"])


def current_retention(stored: DataFrame) -> DataFrame:
    """Return one row per day from each cohort's latest version, choosing the greatest on ties."""
    return _max_row_per_key(
        filter_latest_version(stored, "cohort_date"),
        _RETENTION_KEY,
        _RETENTION_METRIC_COLUMNS,
    )


def unpivot_metrics(
    day_metrics: DataFrame,
    top_movies: DataFrame,
    retention: DataFrame,
    *extra_cols: str,
) -> DataFrame:
    """Unpivot the three aggregates into (date, name, value) rows; out-of-range values become null.

    ``extra_cols`` are passed through to the output and must exist in all three inputs.
    """
    value_cols = [
        F.col(source).cast("double").alias(name)
        for name, source in DAY_METRIC_NAMES.items()
    ]
    day_rows = day_metrics.select("metric_date", *extra_cols, *value_cols).unpivot(
        ["metric_date", *extra_cols],
        list(DAY_METRIC_NAMES),
        "metric_name",
        "metric_value",
    )
    top_rows = top_movies.select(
        "metric_date",
        *extra_cols,
        F.concat(F.lit(TOP_MOVIE_PREFIX), "movie_id").alias("metric_name"),
        F.col("view_count").cast("double").alias("metric_value"),
    )
    retention_map = F.create_map(
        F.format_string("retention_D%d", "days_since"),
        F.col("retention"),
        F.format_string("retention_D%d_users", "days_since"),
        F.col("returning_users").cast("double"),
    )
    retention_rows = retention.filter(
        F.col("days_since").isin(*PUBLISHED_RETENTION_DAYS)
    ).select(
        F.col("cohort_date").alias("metric_date"),
        *extra_cols,
        F.explode(retention_map).alias("metric_name", "metric_value"),
    )
    metrics = day_rows.unionByName(top_rows).unionByName(retention_rows)
    return metrics.withColumn(
        "metric_value", F.col("metric_value").try_cast(METRIC_VALUE)
    )


def compute_metrics_from_events(events: DataFrame) -> DataFrame:
    """Compute long-format metrics directly from the events, for every day that has any."""
    return unpivot_metrics(
        daily.day_metrics(events), daily.top_movies(events), retention_cohorts(events)
    )


def get_stored_metrics(
    day_metrics: DataFrame,
    top_movies: DataFrame,
    retention: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Return long-format metrics for each date in the stored ``day_metrics`` table.

    That table has no record counts, so they are computed from ``events``. If a date's latest rows
    conflict, each metric takes its maximum value.
    """
    record_counts = events.groupBy(F.col("event_day").alias("metric_date")).agg(
        F.count("*").alias("processed_records")
    )
    day_values = (
        _max_values_per_key(
            filter_latest_version(day_metrics, "metric_date"),
            ["metric_date"],
            _DAY_METRIC_COLUMNS,
        )
        .join(record_counts, "metric_date", "left")
        .fillna(0, ["processed_records"])
    )
    cohorts = filter_latest_version(retention, "cohort_date")
    retention_values = _max_values_per_key(
        cohorts, _RETENTION_KEY, _RETENTION_METRIC_COLUMNS
    )
    metrics = unpivot_metrics(
        day_values, current_top_movies(top_movies), retention_values
    )
    return metrics.join(day_metrics.select("metric_date"), "metric_date", "left_semi")


def metric_value(metric_name: str) -> Column:
    """Return an aggregate expression for one metric's value on a date, or null if it is absent."""
    return F.max(F.when(F.col("metric_name") == metric_name, F.col("metric_value")))


def problem() -> Column:
    """Return a metric's validation error against the published schema, or null if it is valid."""
    return F.when(
        F.length("metric_name") > MAX_NAME_LENGTH,
        f"a metric name is longer than {MAX_NAME_LENGTH} characters",
    ).when(
        F.col("metric_value").isNull(),
        f"a value does not fit {METRIC_VALUE.simpleString()}",
    )


def summarize_dates(metrics: DataFrame) -> DataFrame:
    """Return each date's record count, DAU, metric count and any error that blocks publishing."""
    return metrics.groupBy("metric_date").agg(
        metric_value("processed_records").cast("long").alias("records"),
        metric_value("DAU").cast("long").alias("dau"),
        F.count("*").alias("metrics"),
        F.min(problem()).alias("problem"),
    )


def upsert_metrics(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``current``. Existing metrics are never deleted.

    If any update fails validation (see ``problem``), all updates for its date are skipped.
    """
    columns = [*METRIC_KEY, "metric_value", "computed_at"]
    is_update = F.col("is_fresh")
    combined = current.select(*columns, F.lit(False).alias("is_fresh")).union(
        updates.select(*columns, F.lit(True))
    )
    is_blocked = F.bool_or(is_update & problem().isNotNull()).over(
        Window.partitionBy("metric_date")
    )
    has_update = F.bool_or(is_update).over(Window.partitionBy(*METRIC_KEY))
    flagged = combined.withColumn("takes_fresh", has_update & ~is_blocked)
    return flagged.filter(is_update == F.col("takes_fresh")).select(columns)


def get_latest_writes(metrics: DataFrame) -> DataFrame:
    """Return the last written value of each metric across runs, identified by ``computed_at``.

    A run that fails validation (see ``problem``) writes nothing for that date. A metric missing
    from later runs keeps its previous value.
    """
    run_window = Window.partitionBy("metric_date", "computed_at")
    return (
        metrics.withColumn("_problems", F.count(problem()).over(run_window))
        .filter("_problems = 0")
        .groupBy(METRIC_KEY)
        .agg(
            F.max_by("metric_value", "computed_at").alias("metric_value"),
            F.max("computed_at").alias("computed_at"),
        )
    )


def detect_metric_drift(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Classify published versus recomputed metrics as 'same', 'changed', 'missing' or 'stale'."""

    def tag_source(metrics: DataFrame, name: str) -> DataFrame:
        value = F.col("metric_value").alias(f"{name}_value")
        return metrics.select(*METRIC_KEY, value, F.lit(True).alias(f"is_{name}"))

    status = (
        F.when(F.col("is_stored").isNull(), "missing")
        .when(F.col("is_fresh").isNull(), "stale")
        .when(F.col("stored_value") == F.col("fresh_value"), "same")
        .otherwise("changed")
    )
    joined = tag_source(stored, "stored").join(
        tag_source(recomputed, "fresh"), METRIC_KEY, "full"
    )
    return joined.select(
        *METRIC_KEY,
        "stored_value",
        "fresh_value",
        (F.col("fresh_value") - F.col("stored_value")).alias("difference"),
        status.alias("verdict"),
    )


def count_inconsistent_snapshots(
    day_metrics: DataFrame,
    top_movies: DataFrame,
    retention: DataFrame,
    published: DataFrame,
) -> DataFrame:
    """Count the snapshots in which the four tables are inconsistent, per recomputed date.

    Each input row carries its ``snapshot`` number. A date is consistent if its aggregates share
    one ``computed_at`` and, unless the date cannot be published, every metric derived from them
    appears in the published table with the same value and timestamp.
    """
    run_cols = ["snapshot", "computed_at"]
    derived = unpivot_metrics(day_metrics, top_movies, retention, *run_cols).withColumn(
        "is_derived", F.lit(True)
    )
    # Most retention rows are never published, but their timestamps must still match.
    retention_runs = retention.select(
        F.col("cohort_date").alias("metric_date"), *run_cols
    ).withColumns(
        {"is_derived": F.lit(True), "is_shown": F.lit(True), "metric_value": F.lit(0)}
    )
    metrics = (
        derived.unionByName(retention_runs, allowMissingColumns=True)
        .unionByName(
            published.withColumn("is_shown", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(*METRIC_KEY, "metric_value", *run_cols)
        .agg(F.count("is_derived").alias("derived"), F.count("is_shown").alias("shown"))
        .filter(F.col("derived") > 0)
    )
    timestamps_match = F.min("computed_at") == F.max("computed_at")
    is_consistent = timestamps_match & ((F.min("shown") > 0) | (F.count(problem()) > 0))
    # Skip imported aggregates: these jobs did not write them, so they have no record count.
    return (
        metrics.groupBy("metric_date", "snapshot")
        .agg(
            is_consistent.alias("one_run"),
            metric_value("processed_records").alias("records"),
        )
        .filter(F.col("records").isNotNull())
        .groupBy("metric_date")
        .agg(F.count_if(~F.col("one_run")).alias("mixed_snapshots"))
    )


def _max_values_per_key(
    df: DataFrame, keys: list[str], value_cols: list[str]
) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.max(name).alias(name) for name in value_cols])


def _max_row_per_key(
    df: DataFrame, keys: list[str], value_cols: list[str]
) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*value_cols)).alias("row"))
        .select(*keys, "row.*")
    )
