"""Tests for ingesting topic messages into the event store. Malformed messages are synthetic."""

import json
import zlib
from datetime import datetime

import pytest

from tests.support import (
    crash_at_commit,
    make_event,
    create_df,
    make_message,
    iso_to_ms,
    make_request,
    rows,
    append_events,
)
from watchtally.frames import create_local_df
from watchtally.functions.identifiers import Partitioner
from watchtally.jobs import ingest
from watchtally.jobs.end_to_end import requests_to_metrics
from watchtally.jobs.intake import ReusedBatchError, repartition_topic
from watchtally.schemas import CONSUMER_OFFSET, REQUEST, TOPIC_MESSAGE
from watchtally.sources import tables


def make_like_event(user_id: str) -> dict:
    return make_event(user_id, "LIKED", "2025-03-01")


def test_loader_resumes_from_committed_offsets_after_crash(spark, warehouse):
    offsets = [("auditor", 0, 1), ("store_loader", 0, 3), ("store_loader", 2, 50)]
    append_events(warehouse, [make_like_event("old")])
    ingest.import_tables(
        warehouse,
        (tables.CONSUMER_OFFSETS, create_local_df(spark, offsets, CONSUMER_OFFSET)),
    )
    backlog = [
        make_message(0, 5, make_like_event("a")),
        make_message(0, 8, "{"),
        make_message(1, 0, make_like_event("a")),
    ]
    consumed = [make_message(0, 2, make_like_event("read")), make_message(2, 49, "{}")]
    topic_df = create_df(spark, consumed + backlog, TOPIC_MESSAGE)

    with crash_at_commit(warehouse):
        ingest.load_backlog(warehouse, topic_df)
    assert rows(warehouse.read(tables.CONSUMER_OFFSETS)) == offsets

    report_df = ingest.load_backlog(warehouse, topic_df)
    assert rows(report_df) == [(0, 3, 1, 1, 9), (1, 0, 1, 0, 1), (2, 50, 0, 0, 50)]
    assert rows(warehouse.read(tables.EVENTS), "user_id") == [("a",), ("a",), ("old",)]
    dead_letters = rows(warehouse.read(tables.DEAD_LETTERS), "message_value", "cause")
    assert dead_letters == [("{", "not_object")]
    assert rows(warehouse.read(tables.CONSUMER_OFFSETS)) == [
        ("auditor", 0, 1),
        ("store_loader", 0, 9),
        ("store_loader", 1, 1),
        ("store_loader", 2, 50),
    ]

    version = warehouse.snapshot().version
    assert rows(ingest.load_backlog(warehouse, topic_df), "appended") == [(0,)] * 3
    assert warehouse.snapshot().version == version


def test_repairable_dead_letters_are_replayed_exactly_once(spark, warehouse):
    noon_ms = iso_to_ms("2025-03-01T12:00")
    unrepairable = [
        None,
        '[{"user_id": "a"}, {"user_id": "b"}]',
        '{"user_id": 7, "timestamp_ms": "1"}',
    ]
    repairable = [
        json.dumps([{"user_id": "wrapped", "timestamp_ms": noon_ms}]),
        json.dumps(
            {
                "user_id": "quoted",
                "timestamp_ms": str(noon_ms),
                "progress_seconds": "-4",
            }
        ),
        json.dumps(
            {
                "user_id": "fine",
                "timestamp_ms": noon_ms * 1000 + 999,
                "progress_seconds": 6.9,
            }
        ),
        json.dumps({"user_id": '"progress_seconds":1.5,', "progress_seconds": "2"}),
    ]
    payloads = [*unrepairable, *repairable, make_like_event("readable")]
    topic_df = create_df(
        spark, [make_message(0, *entry) for entry in enumerate(payloads)], TOPIC_MESSAGE
    )
    ingest.rebuild_dead_letters(warehouse, topic_df)

    assert ingest.replay_dead_letters(warehouse).count() == len(repairable)
    assert ingest.replay_dead_letters(warehouse).isEmpty()
    assert rows(
        warehouse.read(tables.EVENTS), "user_id", "timestamp_ms", "progress_seconds"
    ) == [
        ('"progress_seconds":1.5,', 0, 2),
        ("fine", noon_ms, 6),
        ("quoted", noon_ms, -4),
        ("wrapped", noon_ms, 0),
    ]
    dead_letters = rows(
        warehouse.read(tables.DEAD_LETTERS), "message_offset", "message_value"
    )
    assert dead_letters == list(enumerate(unrepairable))


@pytest.mark.parametrize("stage", [1, 2, 3])
def test_end_to_end_pipeline_recovers_from_crash_at_any_stage(spark, warehouse, stage):
    requests = [
        make_request(1, event_id="test_event_1", session_id="s9"),
        make_request(2, event_type="VIEW_FINISHED", progress_seconds=90),
        make_request(3, progress_seconds=2**31),
        make_request(4, user_id=""),
    ]
    requests_df = create_df(spark, requests, REQUEST)
    run_time = datetime(2025, 3, 2)
    with crash_at_commit(warehouse, stage):
        requests_to_metrics(warehouse, requests_df, 0, run_time)
    requests_to_metrics(warehouse, requests_df, 0, run_time)

    events_df = warehouse.read(tables.EVENTS)
    assert rows(
        events_df, "event_id", "event_type", "session_id", "progress_seconds"
    ) == [
        ("e2", "VIEW_FINISHED", "s", 90),
        ("test_event_1", "VIEW_STARTED", "s9", 0),
    ]
    assert rows(warehouse.read(tables.DEAD_LETTERS), "bad_field") == [
        ("progress_seconds",)
    ]
    assert rows(warehouse.read(tables.REJECTED_REQUESTS), "request_id") == [(4,)]
    assert dict(
        rows(warehouse.read(tables.METRIC_VALUES), "metric_name", "metric_value")
    ) == {
        "DAU": 1,
        "avg_view_time": 90,
        "conversion": 1,
        "processed_records": 2,
        "top_movie_views:m": 1,
        "view_finished": 1,
        "view_started": 1,
    }


def test_late_batch_is_stored_and_reused_batch_id_is_rejected(spark, warehouse):
    for batch_id in (5, 2):
        requests_to_metrics(
            warehouse, create_df(spark, [make_request(batch_id)], REQUEST), batch_id
        )
    with pytest.raises(ReusedBatchError):
        requests_to_metrics(warehouse, create_df(spark, [make_request(6)], REQUEST), 5)
    assert rows(warehouse.read(tables.EVENTS), "event_id") == [("e2",), ("e5",)]


def fnv1a(data: bytes) -> int:
    state = 0x811C9DC5
    for byte in data:
        state = (state ^ byte) * 0x01000193 % 2**32
    return abs(int.from_bytes(state.to_bytes(4), signed=True))


@pytest.mark.parametrize("partitions, key_hash", [(3, fnv1a), (5, zlib.crc32)])
def test_repartition_topic_partitions_by_user_and_preserves_order(
    spark, warehouse, awkward_tables, partitions, key_hash
):
    old_messages = {
        (m["partition_id"], m["message_offset"]): m
        for m in awkward_tables["topic_messages"]
    }
    old_topic_df = create_df(spark, list(old_messages.values()), TOPIC_MESSAGE)
    repartition_topic(
        warehouse, old_topic_df, Partitioner(partitions, key_hash.__name__)
    )

    new_messages = (
        warehouse.read(tables.TOPIC).orderBy("old_offset").toArrow().to_pylist()
    )
    next_offsets = [0] * partitions
    for new_message in new_messages:
        old_message = old_messages.pop(
            (new_message["old_partition"], new_message["old_offset"])
        )
        user = json.loads(old_message["message_value"]).get("user_id") or ""
        partition = key_hash(user.encode()) % partitions
        position = {
            "partition_id": partition,
            "message_offset": next_offsets[partition],
        }
        assert (
            old_message | position | {"message_key": user}
        ).items() <= new_message.items()
        next_offsets[partition] += 1
    dead_letters_df = warehouse.read(tables.DEAD_LETTERS)
    assert rows(dead_letters_df, "partition_id", "message_offset") == sorted(
        old_messages
    )
    with pytest.raises(ValueError, match="already has messages"):
        repartition_topic(warehouse, old_topic_df)
