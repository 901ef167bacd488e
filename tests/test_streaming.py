"""Tests for streaming jobs with out-of-order events, crashes and replayed micro-batches."""

import itertools
import shutil
import time
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    crash_at_commit,
    make_event,
    create_df,
    make_message,
    iso_to_ms,
    make_request,
    rows,
    append_events,
    write_parquet,
)
from watchtally import schemas
from watchtally.jobs.end_to_end import bootstrap_warehouse
from watchtally.sources import tables
from watchtally.sources.topic import read_file_stream
from watchtally.streaming import aggregates, loading, viewing
from watchtally.streaming.replay import replay

MARCH = {day: date(2025, 3, day) for day in range(1, 32)}
FAR_FUTURE_EVENT = make_event("clock", "SEARCHED", "2037-01-01")


class MicroBatchRunner:
    """Runs a streaming job one micro-batch at a time, restarting the query for each batch."""

    def __init__(self, warehouse, folder, start, schema):
        self.warehouse = warehouse
        self.start = start
        self.schema = schema
        self.inbox = folder / "inbox"
        self.inbox.mkdir()
        self.checkpoints = folder / "warehouse" / "_checkpoints"
        self.numbers = itertools.count()

    def deliver(self, *batch: dict) -> None:
        write_parquet(
            self.inbox / f"{next(self.numbers)}.parquet", list(batch), self.schema
        )
        self.run()

    def deliver_roughly(self, *batch: dict) -> None:
        """Deliver a batch, simulating crashes before the warehouse and checkpoint commits."""
        with crash_at_commit(self.warehouse):
            self.deliver(*batch)
        self.run()
        version = self.warehouse.snapshot().version
        last_commit = max(self.checkpoints.glob("*/commits/[0-9]"))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
        self.run()
        assert last_commit.exists() and self.warehouse.snapshot().version == version

    def run(self) -> None:
        stream = read_file_stream(self.warehouse.spark, str(self.inbox), self.schema)
        self.start(stream, self.warehouse).awaitTermination()


@pytest.fixture
def feed(warehouse, tmp_path):
    return lambda start, schema=schemas.RAW_EVENT: MicroBatchRunner(
        warehouse, tmp_path, start, schema
    )


def test_intake_processes_requests_exactly_once_and_preserves_generated_ids(
    warehouse, feed
):
    job = feed(loading.start_intake, schemas.REQUEST)
    job.deliver(make_request(5, event_id=...), make_request(6, user_id=""))
    first_messages = rows(warehouse.read(tables.TOPIC), "request_id", "message_value")
    job.deliver_roughly(make_request(1, event_id=...))
    assert (
        rows(warehouse.read(tables.TOPIC), "request_id", "message_value")[1:]
        == first_messages
    )
    assert rows(warehouse.read(tables.REJECTED_REQUESTS), "request_id") == [(6,)]
    outcomes = rows(
        warehouse.read(tables.REQUEST_OUTCOMES).drop("received_day", "month_key")
    )
    assert outcomes == [("accepted", 2, 1), ("user_id required", 1, 6)]


def test_ingest_stores_each_message_once(warehouse, feed):
    job = feed(loading.start_ingest, schemas.TOPIC_MESSAGE)
    job.deliver(make_message(0, 0, FAR_FUTURE_EVENT))
    job.deliver_roughly(
        make_message(0, 1, FAR_FUTURE_EVENT),
        make_message(1, 0, None),
        make_message(1, 4, "{}"),
    )
    stored = rows(
        warehouse.read(tables.EVENTS), "partition_id", "message_offset", "user_id"
    )
    assert stored == [(0, 0, "clock"), (0, 1, "clock"), (1, 4, "")]
    assert rows(warehouse.read(tables.DEAD_LETTERS), "cause") == [("empty",)]


def test_query_keeps_running_with_trigger_interval(spark, warehouse, feed):
    input_dir = feed(loading.start_ingest).inbox
    stream = read_file_stream(spark, str(input_dir), schemas.TOPIC_MESSAGE)
    query = loading.start_ingest(stream, warehouse, interval="50 milliseconds")
    try:
        for count in (1, 2):
            # Spark ignores underscore-prefixed files, so write and rename to avoid partial reads.
            write_parquet(
                input_dir / "_draft",
                [make_message(0, count, "{}")],
                schemas.TOPIC_MESSAGE,
            )
            (input_dir / "_draft").rename(input_dir / f"{count}.parquet")
            deadline = time.monotonic() + 120
            while warehouse.snapshot().version < count and time.monotonic() < deadline:
                query.processAllAvailable()
            assert warehouse.read(tables.EVENTS).count() == count
    finally:
        query.stop()


def test_job_fails_after_checkpoint_is_deleted(feed):
    job = feed(loading.start_ingest, schemas.TOPIC_MESSAGE)
    job.deliver(make_message(0, 0, "{}"))
    shutil.rmtree(job.checkpoints)
    with pytest.raises(Exception, match="checkpoint of ingest"):
        job.deliver(make_message(0, 1, "{}"))


def test_live_metrics_include_duplicate_events_but_count_distinct_users(
    warehouse, feed
):
    start = make_event("a", "VIEW_STARTED", "2025-03-01")
    finish = make_event("", "VIEW_FINISHED", "2025-03-01", progress_seconds=30)
    job = feed(aggregates.start_day_metrics, schemas.TOPIC_MESSAGE)
    job.deliver(make_message(0, 0, FAR_FUTURE_EVENT), make_message(0, 1, start))
    job.deliver_roughly(
        make_message(0, 2, start), make_message(0, 3, finish), make_message(0, 4, None)
    )
    metrics = rows(
        warehouse.read(tables.LIVE_DAY_METRICS, [MARCH[1]]).drop("month_key")
    )
    assert metrics == [(MARCH[1], 2, 30.0, 2, 1, 0.5, 3)]


def test_deduplicates_events_across_restarts(warehouse, feed):
    old_event = make_event("a", "LIKED", 0, event_id="")
    job = feed(loading.start_deduplication)
    job.deliver(FAR_FUTURE_EVENT, old_event, old_event)
    job.deliver_roughly(
        old_event | {"stored_at": FAR_FUTURE_EVENT["stored_at"]},
        old_event | {"user_id": "b"},
    )
    job.deliver(old_event | {"user_id": "b"}, FAR_FUTURE_EVENT)
    assert rows(warehouse.read(tables.DISTINCT_EVENTS), "user_id") == [
        ("a",),
        ("b",),
        ("clock",),
    ]


def test_late_event_updates_cohort_date_and_return_days(warehouse, feed):
    job = feed(aggregates.start_user_returns)
    job.deliver(
        *[make_event("a", "LIKED", MARCH[day].isoformat()) for day in (5, 8, 12)]
    )
    assert rows(warehouse.read(tables.USER_RETURNS)) == [("a", MARCH[5], [0, 3, 7])]
    job.deliver_roughly(make_event("a", "LIKED", "2025-03-01"))
    assert rows(warehouse.read(tables.USER_RETURNS)) == [("a", MARCH[1], [0, 4, 7])]


def test_recomputes_only_affected_dates_and_removes_empty_cohort(warehouse, feed):
    job = feed(aggregates.start_recompute)
    job.deliver(FAR_FUTURE_EVENT, make_event("a", "VIEW_STARTED", "2025-03-02"))
    unaffected_folders = warehouse.snapshot().folders_of(
        tables.DAY_METRICS, [date(2037, 1, 1)]
    )
    job.deliver_roughly(make_event("a", "LIKED", "2025-03-01"))

    assert (
        warehouse.snapshot().folders_of(tables.DAY_METRICS, [date(2037, 1, 1)])
        == unaffected_folders
    )
    assert warehouse.read(tables.EVENTS).count() == 3
    cohorts = rows(
        warehouse.read(tables.RETENTION, MARCH.values()), "cohort_date", "days_since"
    )
    assert cohorts == [(MARCH[1], 0), (MARCH[1], 1)]
    metrics = rows(
        warehouse.read(tables.METRIC_VALUES, [MARCH[1]]), "metric_name", "metric_value"
    )
    assert {("DAU", 1), ("processed_records", 1), ("retention_D1", 1)} <= set(metrics)


def test_streaming_recompute_includes_existing_events(warehouse, feed):
    append_events(
        warehouse, [make_event(user, "LIKED", "2025-03-01") for user in "abc"]
    )
    job = feed(aggregates.start_recompute)
    job.deliver(make_event("a", "LIKED", "2025-03-02"))
    cohorts = rows(
        warehouse.read(tables.RETENTION), "cohort_date", "days_since", "returning_users"
    )
    assert cohorts == [(MARCH[1], 0, 3), (MARCH[1], 1, 1)]


def test_cutover_bootstraps_once_and_resumes_from_consumer_offsets(
    spark, warehouse, feed
):
    events = create_df(
        spark,
        [make_event(user, "LIKED", "2025-03-02") for user in "ab"],
        schemas.RAW_EVENT,
    )
    offset = {"group_name": "store_loader", "partition_id": 0, "next_offset": 5}
    offsets = create_df(spark, [offset], schemas.CONSUMER_OFFSET)
    history = (tables.EVENTS, events), (tables.CONSUMER_OFFSETS, offsets)
    with crash_at_commit(warehouse, 2):
        bootstrap_warehouse(warehouse, *history)
    assert not bootstrap_warehouse(warehouse, *history)

    late_event = make_event("a", "LIKED", "2025-03-01")
    job = feed(aggregates.start_take_over, schemas.TOPIC_MESSAGE)
    with crash_at_commit(warehouse, 2):
        job.deliver(
            make_message(0, 4, FAR_FUTURE_EVENT),
            make_message(0, 5, late_event),
            make_message(1, 0, "{"),
        )
    job.run()
    metrics = rows(
        warehouse.read(tables.DAY_METRICS), "metric_date", "processed_records"
    )
    assert metrics == [(MARCH[1], 1), (MARCH[2], 2)]
    cohorts = rows(
        warehouse.read(tables.RETENTION), "cohort_date", "days_since", "cohort_size"
    )
    assert cohorts == [(MARCH[1], 0, 1), (MARCH[1], 1, 1), (MARCH[2], 0, 1)]
    assert rows(warehouse.read(tables.DEAD_LETTERS), "message_value") == [("{",)]


def test_title_entering_top_ten_includes_views_from_earlier_batches(warehouse, feed):
    def make_view_events(titles: str) -> list[dict]:
        return [
            make_event("u", "VIEW_STARTED", "2025-03-01T05:00", movie)
            for movie in titles
        ]

    job = feed(aggregates.start_trending_titles)
    job.deliver(*make_view_events("abcdefghij" * 2 + "z"))
    job.deliver_roughly(*make_view_events("zz"))
    rankings = warehouse.read(tables.TRENDING_TITLES)
    top_titles = rows(
        rankings.filter("place = 1"), "window_start_ms", "movie_id", "view_count"
    )
    assert top_titles == [
        (iso_to_ms(f"2025-03-01T0{hour}:00"), "z", 3) for hour in range(6)
    ]
    assert rankings.count() == 60


def test_only_newer_event_restores_resume_position_after_finish(warehouse, feed):
    def read_positions() -> list:
        return rows(
            warehouse.read(tables.RESUME_POSITIONS), "event_type", "timestamp_ms"
        )

    job = feed(viewing.start_resume_positions)
    job.deliver(make_event("a", "VIEW_PAUSED", 20))
    assert read_positions() == [("VIEW_PAUSED", 20)]
    job.deliver_roughly(make_event("a", "VIEW_FINISHED", 30))
    job.deliver(make_event("a", "VIEW_RESUMED", 30))
    assert read_positions() == []
    job.deliver(make_event("a", "VIEW_STARTED", 31))
    assert read_positions() == [("VIEW_STARTED", 31)]


def test_finish_matches_start_regardless_of_arrival_order(warehouse, feed):
    start_ms = iso_to_ms("2025-03-31T23:00")
    cutoff_ms = iso_to_ms("2025-04-01T05:00")
    job = feed(viewing.start_view_pairs)
    job.deliver(*[make_event(user, "VIEW_FINISHED", cutoff_ms) for user in "ab"])
    job.deliver_roughly(*[make_event(user, "VIEW_STARTED", start_ms) for user in "abc"])
    job.deliver(
        make_event("b", "VIEW_FINISHED", start_ms),
        make_event("c", "VIEW_FINISHED", cutoff_ms + 1),
    )
    pairs = rows(warehouse.read(tables.VIEW_PAIRS), "user_id", "start_ms", "finish_ms")
    assert pairs == [
        ("a", start_ms, cutoff_ms),
        ("b", start_ms, start_ms),
        ("c", start_ms, None),
    ]


def test_late_event_merges_visits_across_month_boundary(warehouse, feed):
    start_ms = iso_to_ms("2025-03-31T23:40")
    middle_ms = iso_to_ms("2025-04-01T00:10")
    end_ms = iso_to_ms("2025-04-01T00:40")
    job = feed(viewing.start_visits)
    job.deliver(
        make_event("a", "SEARCHED", start_ms), make_event("a", "VIEW_STARTED", end_ms)
    )
    assert warehouse.read(tables.VISITS).count() == 2
    job.deliver_roughly(make_event("a", "LIKED", middle_ms))
    visits = rows(warehouse.read(tables.VISITS).drop("filed_day", "month_key"))
    assert visits == [("a", start_ms, end_ms, 3, 1, 1)]


@pytest.mark.parametrize("files, batch_bytes", [(1, None), (8, None), (8, 1)])
def test_replay_always_restarts_query_and_limits_batch_size(
    spark, warehouse, tmp_path, files, batch_bytes
):
    topic_dir, start_versions = tmp_path / "topic", []
    topic_dir.mkdir()
    for n in range(files):
        messages = [make_message(0, offset, "{}") for offset in range(n, 8, files)]
        write_parquet(topic_dir / f"{n}.parquet", messages, schemas.TOPIC_MESSAGE)

    def start_job(stream):
        start_versions.append(warehouse.snapshot().version)
        return loading.start_ingest(stream, warehouse)

    arrival_order = F.col("message_offset")
    replay(
        spark,
        str(topic_dir),
        schemas.TOPIC_MESSAGE,
        arrival_order,
        start_job,
        batch_bytes=batch_bytes,
    )
    assert rows(warehouse.read(tables.EVENTS), "message_offset") == [
        (n,) for n in range(8)
    ]
    assert len(set(start_versions)) == 3
    assert (warehouse.snapshot().version > 3) == (batch_bytes == 1)
