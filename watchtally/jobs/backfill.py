"""Resumable backfill of metrics over a long date range."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtally.frames import create_local_df
from watchtally.functions.times import (
    date_range,
    collect_distinct_days,
    timestamp_literal,
)
from watchtally.jobs.recompute import recompute
from watchtally.operators.publishing import metric_value
from watchtally.schemas import DATE, LONG, STRING, build_schema
from watchtally.sources.tables import METRIC_VALUES
from watchtally.sources.warehouse import Warehouse

_OUTCOME_SCHEMA = build_schema(metric_date=DATE, outcome=STRING, written=LONG)


def backfill(
    warehouse: Warehouse,
    start_date: date,
    end_date: date,
    began_at: datetime,
    run_time: datetime | None = None,
    events: DataFrame | None = None,
    dates_per_commit: int = 31,
) -> DataFrame:
    """Recompute dates in the range not published since ``began_at`` and return a per-date report.

    Progress is derived from the published metrics table, so the job can be interrupted at any
    time and resumed with the same arguments.
    """
    days = date_range(start_date, end_date)
    before_df = warehouse.read(METRIC_VALUES, days)
    is_completed = (F.col("metric_name") == "DAU") & (
        F.col("computed_at") >= timestamp_literal(began_at)
    )
    completed_days = collect_distinct_days(
        before_df.filter(is_completed), "metric_date"
    )
    pending_days = [day for day in days if day not in completed_days]

    outcomes = [(day, "skipped", 0) for day in completed_days]
    for offset in range(0, len(pending_days), dates_per_commit):
        batch_days = pending_days[offset : offset + dates_per_commit]
        for report in recompute(warehouse, batch_days, run_time, events).dates:
            if report.problem:
                outcomes.append((report.metric_date, "failed", 0))
            else:
                outcomes.append((report.metric_date, "published", report.metrics))

    after_df = warehouse.read(METRIC_VALUES, days)
    return _build_upsert_report(
        create_local_df(warehouse.spark, outcomes, _OUTCOME_SCHEMA), before_df, after_df
    )


def _build_upsert_report(
    outcomes: DataFrame, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Count inserted, updated and untouched rows per date.

    Rows are never deleted, so the increase in a date's row count equals its number of inserts.
    """
    combined_df = outcomes.unionByName(after_df, allowMissingColumns=True).unionByName(
        before_df.select("metric_date", F.lit(True).alias("is_old")),
        allowMissingColumns=True,
    )
    previous_count = F.count("is_old")
    inserted_count = F.count("metric_name") - previous_count
    updated_count = F.max("written") - inserted_count
    return combined_df.groupBy("metric_date").agg(
        F.max("outcome").alias("outcome"),
        inserted_count.alias("inserted"),
        updated_count.alias("updated"),
        (previous_count - updated_count).alias("untouched"),
        metric_value("DAU").alias("dau"),
    )
