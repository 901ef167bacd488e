"""Tests for validating requests and publishing them to the topic. All requests are synthetic."""

import json
import uuid
from collections import Counter, defaultdict
from datetime import timedelta
from unittest import mock

from tests.support import (
    EPOCH,
    crash_at_commit,
    create_df,
    iso_to_ms,
    make_request,
    rows,
    run_sql,
)
from watchtally.jobs.intake import forward_messages, publish_requests, record_requests
from watchtally.operators import intake
from watchtally.plans import sql
from watchtally.plans.intake import publish_event_messages
from watchtally.schemas import EVENT_FIELDS, REQUEST
from watchtally.sources.inputs import read_input
from watchtally.sources.tables import ACCEPTED_REQUESTS, REJECTED_REQUESTS, TOPIC

# Each case is (field overrides for a valid request, expected status, expected reason).
RESPONSE_CASES = [
    ({}, 200, None),
    ({"player": {"user_id": 5}}, 200, None),
    ({"user_id": " "}, 200, None),
    ({"event_type": "SEARCHED", "movie_id": ..., "session_id": None}, 200, None),
    ({"event_type": "LIKED", "session_id": ..., "progress_seconds": ...}, 200, None),
    ({"user_id": 5}, 400, intake.INVALID_JSON),
    ({"progress_seconds": "5"}, 400, intake.INVALID_JSON),
    ({"progress_seconds": 5.0}, 400, intake.INVALID_JSON),
    ({"timestamp": "2025-03-01T10:00:00", "user_id": ""}, 400, intake.INVALID_JSON),
    ({"user_id": None, "device_type": "CAR"}, 400, intake.MISSING_USER_ID),
    ({"device_type": "tv", "event_type": "RATED"}, 400, intake.INVALID_DEVICE_TYPE),
    ({"session_id": "", "progress_seconds": -1}, 400, intake.INCOMPLETE_VIEW),
    ({"progress_seconds": ...}, 400, intake.INCOMPLETE_VIEW),
    (
        {"progress_seconds": -1, "timestamp": "1960-01-01T00:00:00Z"},
        400,
        intake.NEGATIVE_PROGRESS,
    ),
    ({"event_type": "LIKED", "movie_id": ""}, 400, intake.INCOMPLETE_LIKE),
    ({"event_type": "view_started"}, 400, intake.INVALID_EVENT_TYPE),
    ({"timestamp": "1970-01-01T00:00:00.000999Z"}, 500, intake.PRODUCE_FAILED),
]


def run_validation(spark, *overrides: dict) -> list:
    requests = [
        make_request(request_id, **fields)
        for request_id, fields in enumerate(overrides)
    ]
    return (
        intake.validate_requests(create_df(spark, requests, REQUEST))
        .orderBy("request_id")
        .collect()
    )


def test_response_reports_first_failed_validation_rule(spark):
    validated = run_validation(spark, *[fields for fields, _, _ in RESPONSE_CASES])
    assert [(row.status, row.reason) for row in validated] == [
        case[1:] for case in RESPONSE_CASES
    ]


def test_defaults_are_applied_and_progress_is_reset_only_for_likes(spark):
    no_id, duplicate, zero_time, like, search = run_validation(
        spark,
        {"event_id": "", "timestamp": ...},
        {"event_id": "", "timestamp": ...},
        {"timestamp": "0001-01-01T00:00:00Z"},
        {"event_type": "LIKED", "progress_seconds": 40},
        {"event_type": "SEARCHED", "progress_seconds": -(2**40), "movie_id": None},
    )
    assert (
        uuid.UUID(no_id.event_id) != uuid.UUID(duplicate.event_id)
        and not no_id.id_given
    )
    assert no_id.timestamp_ms == zero_time.timestamp_ms == iso_to_ms("2025-03-01T12:00")
    assert (like.progress_seconds, like.reason) == (0, None)
    assert (search.progress_seconds, search.movie_id, search.reason) == (
        -(2**40),
        "",
        None,
    )


def test_each_request_is_accepted_or_rejected_exactly_once(
    spark, warehouse, awkward_dir
):
    requests_df = read_input(spark, awkward_dir, "event_requests")
    with crash_at_commit(warehouse):
        record_requests(warehouse, requests_df, 0)
    with mock.patch.object(type(requests_df), "persist", side_effect=AssertionError):
        assert record_requests(warehouse, requests_df, 0)
    assert not record_requests(warehouse, requests_df.repartition(3), 0)

    rejected = rows(warehouse.read(REJECTED_REQUESTS), "request_id", "body")
    recorded_ids = rows(warehouse.read(ACCEPTED_REQUESTS), "request_id") + [
        row[:1] for row in rejected
    ]
    assert sorted(recorded_ids) == rows(requests_df, "request_id")
    assert rejected and set(rejected) < set(rows(requests_df, "request_id", "body"))


def test_published_messages_match_accepted_events(spark, awkward_dir, sample_dir):
    accepted_sql = (
        f"FROM ({sql.load_query_sql('judged_requests')}) WHERE reason IS NULL"
    )
    for data_dir in (awkward_dir, sample_dir):
        expected_by_id = {
            row["request_id"]: row
            for row in run_sql(data_dir, accepted_sql).to_pylist()
        }
        messages = publish_event_messages(spark, data_dir).collect()
        assert sorted(row.request_id for row in messages) == sorted(expected_by_id)
        for row in messages:
            expected = expected_by_id[row.request_id]
            assert json.loads(row.message_value) == {
                name: expected[name] for name in EVENT_FIELDS
            }
            assert row.message_key == expected["user_id"]
            assert all(
                row[name] == expected[name] for name in ["given_id", *EVENT_FIELDS[2:]]
            )
        partition_assignments = {
            (row.message_key, row.partition_id) for row in messages
        }
        assert len(partition_assignments) == len(dict(partition_assignments))

    keys_per_partition = Counter(dict(partition_assignments).values())
    assert sorted(keys_per_partition) == [0, 1, 2]
    assert min(keys_per_partition.values()) > len(partition_assignments) / 4


def test_topic_preserves_per_user_arrival_order_across_batches(spark, warehouse):
    for batch_id, hour in enumerate(["12", "13"]):
        requests = []
        for minute in range(60):
            request_id = 100 * batch_id + 59 - minute
            received_at = f"2025-03-01T{hour}:{minute:02}"
            requests.append(
                make_request(request_id, received_at, user_id=f"u{minute % 7}")
            )
        publish_requests(warehouse, create_df(spark, requests[::-1], REQUEST), batch_id)

    messages = warehouse.read(TOPIC).orderBy("message_offset").toArrow().to_pylist()
    assert len({(m["partition_id"], m["message_offset"]) for m in messages}) == 120
    arrivals_by_user = defaultdict(list)
    for message in messages:
        batch_id, reverse_index = divmod(message["request_id"], 100)
        arrivals_by_user[message["message_key"]].append((batch_id, -reverse_index))
        event_ms = json.loads(message["message_value"])["timestamp_ms"]
        assert message["message_time"] == EPOCH + timedelta(milliseconds=event_ms)
    assert all(arrivals == sorted(arrivals) for arrivals in arrivals_by_user.values())
    partition_dirs = {
        folder.split("/")[-1] for folder in warehouse.snapshot().folders_of(TOPIC)
    }
    assert partition_dirs == {
        f"partition_id={message['partition_id']}" for message in messages
    }


def test_forwarding_resumes_from_last_commit_and_resends_after_crash(spark, warehouse):
    sent_batches = []

    def send(messages_df) -> None:
        sent_batches.append(rows(messages_df, "request_id"))

    publish_requests(warehouse, create_df(spark, [make_request(1)], REQUEST), 0)
    forward_messages(warehouse, send)
    publish_requests(warehouse, create_df(spark, [make_request(2)], REQUEST), 1)
    with crash_at_commit(warehouse):
        forward_messages(warehouse, send)
    for _ in range(2):
        forward_messages(warehouse, send)
    assert sent_batches == [[(1,)], [(2,)], [(2,)]]
