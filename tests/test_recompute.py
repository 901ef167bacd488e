"""Tests for recomputation, publishing, backfills and scheduled runs on small warehouses."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    crash_at_commit,
    make_event,
    create_events_df,
    rows,
    append_events,
    read_task_metrics,
)
from watchtally.functions.times import timestamp_literal
from watchtally.jobs import catch_up, first_seen, recompute, upkeep
from watchtally.jobs.backfill import backfill
from watchtally.jobs.running_totals import refresh_aggregates
from watchtally.operators import retention
from watchtally.sources.tables import (
    DAY_METRICS,
    EVENTS,
    FIRST_SEEN,
    METRIC_VALUES,
    RESULT_TABLES,
    RETENTION,
    TOP_MOVIES,
)
from watchtally.sources.warehouse import Warehouse

DAY_1 = date(2025, 3, 1)
DAY_2 = date(2025, 3, 2)
DAY_3 = date(2025, 3, 3)
RUN = datetime(2025, 4, 1)
LATER_RUN = datetime(2025, 4, 2)


def start(user: str, at: str, movie: str = "m", **fields) -> dict:
    return make_event(user, "VIEW_STARTED", at, movie, **fields)


def read_published_metrics(warehouse: Warehouse, day: date) -> dict:
    metrics = warehouse.read(METRIC_VALUES, [day]).collect()
    return {row.metric_name: (row.metric_value, row.computed_at) for row in metrics}


def read_result_tables(warehouse: Warehouse) -> list:
    return [rows(warehouse.read(table)) for table in RESULT_TABLES]


def test_recompute_is_idempotent_and_never_deletes_published_metrics(warehouse):
    append_events(
        warehouse,
        [start(user, "2025-03-01") for user in "ab"] + [start("a", "2025-03-02")],
    )
    append_events(
        warehouse, [start("tester", "2025-03-01", "gone", event_id="test_event_1")]
    )
    run = recompute.recompute_date(warehouse, "2025-03-01", RUN)
    assert run.dates == [
        recompute.DateReport(DAY_1, records=3, dau=3, metrics=10, problem=None)
    ]
    assert read_published_metrics(warehouse, DAY_1)["retention_D1"] == (
        Decimal("0.333333"),
        RUN,
    )

    initial_results = read_result_tables(warehouse)
    recompute.recompute_date(warehouse, "2025-03-01", RUN)
    assert read_result_tables(warehouse) == initial_results

    upkeep.purge_events(warehouse)
    recompute.recompute_date(warehouse, "2025-03-01", LATER_RUN)
    metrics = read_published_metrics(warehouse, DAY_1)
    assert rows(warehouse.read(TOP_MOVIES), "movie_id") == [("m",)]
    assert (metrics["DAU"], metrics["top_movie_views:gone"]) == (
        (2, LATER_RUN),
        (1, RUN),
    )


@pytest.mark.parametrize("text", [None, "", "03/01/2025"])
def test_invalid_date_is_rejected_before_any_write(warehouse, text):
    with pytest.raises(ValueError):
        recompute.recompute_date(warehouse, text)
    assert not warehouse.root.exists(".")


def test_date_with_overlong_metric_name_is_reported_and_not_published(
    warehouse, caplog
):
    append_events(
        warehouse,
        [start("a", "2025-03-01", "x" * 112), start("a", "2025-03-02", "x" * 113)],
    )
    run = recompute.recompute(warehouse)
    assert [report.metric_date for report in run.failed] == [DAY_2]
    assert "2025-03-02 cannot be published" in caplog.text
    assert set(rows(warehouse.read(METRIC_VALUES), "metric_date")) == {(DAY_1,)}
    assert rows(warehouse.read(DAY_METRICS), "metric_date") == [(DAY_1,), (DAY_2,)]


def test_resumed_backfill_matches_uninterrupted_backfill(spark, warehouse, tmp_path):
    events = create_events_df(
        spark, [start("a", "2025-03-01"), start("a", "2025-03-02", "x" * 113)]
    )
    baseline = Warehouse(spark, str(tmp_path / "unbroken"))
    backfill(baseline, DAY_1, DAY_3, RUN, RUN, events)

    with crash_at_commit(warehouse, 2):
        backfill(warehouse, DAY_1, DAY_3, RUN, RUN, events, dates_per_commit=1)
    assert rows(backfill(warehouse, DAY_1, DAY_3, RUN, RUN, events)) == [
        (DAY_1, "skipped", 0, 0, 9, 1),
        (DAY_2, "failed", 0, 0, 0, None),
        (DAY_3, "published", 6, 0, 0, 0),
    ]
    assert read_result_tables(warehouse) == read_result_tables(baseline)
    rerun_report = backfill(warehouse, DAY_1, DAY_3, RUN, RUN, events)
    assert rows(rerun_report, "outcome") == [("failed",), ("skipped",), ("skipped",)]


def test_recompute_retries_on_conflict_without_publishing_stale_metrics(warehouse):
    append_events(warehouse, [start("a", "2025-03-01")])
    concurrent_writer = Warehouse(warehouse.spark, warehouse.root.uri)

    def save_after_concurrent_commit(snapshot) -> None:
        if snapshot.version == 2:
            append_events(concurrent_writer, [start("b", "2025-03-01", "n")])
            recompute.recompute(concurrent_writer, [DAY_1], RUN)
        concurrent_writer.save(snapshot)

    with mock.patch.object(warehouse, "save", save_after_concurrent_commit):
        recompute.recompute(warehouse, [DAY_1], LATER_RUN)
    assert read_published_metrics(warehouse, DAY_1)["DAU"] == (2, LATER_RUN)
    assert rows(upkeep.audit_snapshots(warehouse, 1)) == [(DAY_1, 0)]


@pytest.mark.parametrize(
    "table", [DAY_METRICS, TOP_MOVIES, RETENTION], ids=lambda table: table.name
)
def test_audit_detects_table_written_by_different_run(spark, warehouse, table):
    events = create_events_df(
        spark, [start("a", "2025-03-01"), start("b", "2025-03-02")]
    )
    recompute.recompute(warehouse, None, RUN, events)
    recompute.replace_range(warehouse, table, DAY_2, DAY_2, LATER_RUN, events)
    assert rows(upkeep.audit_snapshots(warehouse, 1)) == [(DAY_1, 0), (DAY_2, 1)]


@pytest.mark.parametrize("minutes", [1, 10, 7 * 60, 24 * 60, 61 * 60])
def test_tick_ranges_match_brute_force_enumeration(minutes):
    first_tick = datetime(2025, 3, 2, 5, 3)
    until = datetime(2025, 3, 12, 1)
    interval = timedelta(minutes=minutes)
    ticks = [
        first_tick + step * interval
        for step in range((until - first_tick) // interval + 1)
    ]
    expected = [
        ((tick - timedelta(hours=24)).date(), i) for i, tick in enumerate(ticks)
    ]
    tick_ranges = catch_up.get_tick_ranges(first_tick, until, interval)
    assert [
        (day, i) for day, tick_range in tick_ranges.items() for i in tick_range
    ] == expected


def test_catch_up_matches_running_every_tick(spark, warehouse, tmp_path):
    afternoon = {"stored_at": datetime(2025, 3, 2, 14)}
    late = {"stored_at": datetime(2025, 3, 3, 3)}
    history = [
        start("a", "2025-03-01"),
        start("a", "2025-03-02T01:00"),
        start("b", "2025-03-01"),
    ]
    history += [start("b", "2025-02-20", **late), start("c", "2025-03-01", "n", **late)]
    # Between two ticks, a title drops out of the top ten and the only returning user changes cohort.
    history += [start("b", "2025-03-01", movie) for movie in "rstuvwxyz"]
    history += [
        start("b", "2025-03-01", "climber", **afternoon),
        start("a", "2025-02-01", **afternoon),
    ]
    # An overlong metric name prevents the second date's last tick from being published.
    history += [start("e", "2025-03-02", "x" * 113, **late)]
    events = create_events_df(
        spark, history + [start(user, "2025-03-02") for user in "cd"]
    )
    first_tick = datetime(2025, 3, 2, 2)
    interval = timedelta(hours=12)
    run = catch_up.run_schedule(
        warehouse, first_tick, first_tick + 3 * interval, interval, events
    )
    assert [report.metric_date for report in run.failed] == [DAY_2]
    metrics = read_published_metrics(warehouse, DAY_1)
    assert (
        metrics["top_movie_views:z"] == metrics["retention_D1_users"] == (1, first_tick)
    )

    baseline = Warehouse(spark, str(tmp_path / "stepwise"))
    for tick in (first_tick + i * interval for i in range(4)):
        available_events = events.filter(F.col("stored_at") <= timestamp_literal(tick))
        recompute.recompute(
            baseline, [(tick - timedelta(hours=24)).date()], tick, available_events
        )
    assert read_result_tables(warehouse) == read_result_tables(baseline)


def test_scheduled_run_skips_old_partitions_after_first_seen_refresh(
    warehouse, tmp_path
):
    append_events(warehouse, [start("veteran", "2025-01-10")])
    first_seen.refresh_first_seen(warehouse)
    (path,) = tmp_path.glob("warehouse/events/*/month_key=202501/*/*.parquet")
    path.write_text("made unreadable for the test")

    append_events(
        warehouse,
        [start(user, "2025-03-01") for user in ("veteran", "new", "latecomer")],
    )
    append_events(
        warehouse, [start("new", "2025-03-08"), start("latecomer", "2025-02-27")]
    )
    run = recompute.recompute_yesterday(
        warehouse, datetime(2025, 3, 9, 6), earlier_days=7
    )
    assert [report.dau for report in run.dates] == [3, 0, 0, 0, 0, 0, 0, 1]
    cohorts = rows(
        warehouse.read(RETENTION), "cohort_date", "days_since", "cohort_size"
    )
    assert cohorts == [(DAY_1, 0, 1), (DAY_1, 7, 1)]


def test_recompute_outdated_matches_full_recompute(warehouse):
    first_visits = {
        "moves": "03-20",
        "returns": "03-01",
        "lapsed": "02-01",
        "bystander": "03-04",
    }
    append_events(
        warehouse, [start(user, f"2025-{day}") for user, day in first_visits.items()]
    )
    assert len(recompute.recompute_outdated(warehouse, RUN).dates) == 4
    append_events(
        warehouse,
        [start(user, "2025-03-08") for user in ("moves", "returns", "lapsed", "new")],
    )

    run = recompute.recompute_outdated(warehouse, RUN)
    assert [report.metric_date for report in run.dates] == [
        date(2025, 3, n) for n in (1, 8, 20)
    ]
    assert recompute.recompute_outdated(warehouse, RUN).dates == []
    incremental = read_result_tables(warehouse)
    recompute.recompute(warehouse, None, RUN)
    assert incremental == read_result_tables(warehouse)


@pytest.mark.parametrize(
    "job",
    [
        recompute.recompute_purged,
        recompute.recompute_outdated,
        recompute.recompute,
        refresh_aggregates,
    ],
)
def test_purged_day_publishes_zeros_and_its_user_changes_cohort(warehouse, job):
    purged_day = date(2025, 1, 15)
    unaffected_day = date(2025, 2, 1)
    history = [
        start("a", "2025-01-15", event_id="test_event_1"),
        start("b", "2025-02-01"),
    ]
    append_events(
        warehouse, [*history, start("a", "2025-03-01"), start("a", "2025-03-02")]
    )
    recompute.recompute_outdated(warehouse, RUN)
    job(warehouse, run_time=RUN)
    upkeep.purge_events(warehouse)
    with crash_at_commit(warehouse):
        job(warehouse, run_time=LATER_RUN)
    job(warehouse, run_time=LATER_RUN)

    purged_day_metrics = read_published_metrics(warehouse, purged_day)
    assert purged_day_metrics.pop("top_movie_views:m") == (1, RUN)
    assert list(purged_day_metrics.values()) == [(0, LATER_RUN)] * 6
    assert (
        rows(warehouse.read(RETENTION, [purged_day, DAY_1]), "cohort_date")
        == [(DAY_1,)] * 2
    )
    assert read_published_metrics(warehouse, DAY_1)["retention_D1"] == (1, LATER_RUN)
    if job is not recompute.recompute:
        assert rows(warehouse.read(DAY_METRICS, [unaffected_day]), "computed_at") == [
            (RUN,)
        ]
        assert job(warehouse).dates == []


def test_running_totals_match_full_recompute_after_append_purge_and_compaction(
    warehouse, awkward_events
):
    for batch_index in range(3):
        append_events(warehouse, awkward_events[batch_index::3])
        if batch_index == 1:
            upkeep.purge_events(warehouse)
            warehouse.transact(lambda txn: txn.compact(EVENTS))
        refresh_aggregates(warehouse, RUN)
    incremental = read_result_tables(warehouse)[:3]
    recompute.recompute(warehouse, None, RUN)
    full = read_result_tables(warehouse)[:3]
    assert [row for row in incremental[0] if row[1]] == [
        row for row in full[0] if row[1]
    ]
    assert incremental[1:] == full[1:]


def test_late_event_does_not_trigger_full_day_rescan(spark, warehouse, event_log_dir):
    append_events(warehouse, [start(user, "2025-03-01") for user in "ab" * 5_000])
    refresh_aggregates(warehouse)
    append_events(warehouse, [start("late", "2025-03-01")])
    spark.sparkContext.setLocalProperty("late.event", "refresh")
    (report,) = refresh_aggregates(warehouse).dates
    spark.sparkContext.setLocalProperty("late.event", None)
    tasks = read_task_metrics(spark, event_log_dir, "late.event")["refresh"]
    assert (report.records, report.dau) == (10_001, 3)
    assert sum(task["Input Metrics"]["Records Read"] for task in tasks) < 200


def test_first_seen_stays_correct_after_late_events_compaction_and_purge(warehouse):
    def assert_matches_full_scan() -> None:
        expected = retention.first_seen(warehouse.read(EVENTS)).drop("last_day")
        assert_same_rows(first_seen.get_first_seen_days(warehouse.snapshot()), expected)

    append_events(
        warehouse,
        [start("a", "2025-03-02"), start("b", "2025-03-01", event_id="test_event_1")],
    )
    assert first_seen.get_first_seen_days(warehouse.snapshot()) is None
    first_seen.refresh_first_seen(warehouse)
    append_events(warehouse, [start("a", "2025-03-01"), start("b", "2025-03-03")])
    assert_matches_full_scan()
    upkeep.compact(warehouse)
    assert_matches_full_scan()
    upkeep.purge_events(warehouse)
    assert first_seen.get_first_seen_days(warehouse.snapshot()) is None
    first_seen.refresh_first_seen(warehouse)
    assert_matches_full_scan()


def test_merge_first_seen_is_idempotent(spark, warehouse):
    first_seen.merge_first_seen(
        warehouse, create_events_df(spark, [start("a", "2025-03-02")])
    )
    new_events = create_events_df(
        spark, [start("a", "2025-03-01"), start("", "2025-03-03")]
    )
    for expected in (["new", "moved"], ["same", "same"]):
        report = first_seen.merge_first_seen(warehouse, new_events)
        assert rows(report, "user_id", "outcome") == list(zip(["", "a"], expected))
        assert rows(warehouse.read(FIRST_SEEN)) == [
            ("", DAY_3, DAY_3),
            ("a", DAY_1, DAY_2),
        ]
