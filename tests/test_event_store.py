"""Tests for event store layout, purges and exports."""

import json
from collections import Counter
from datetime import date

import duckdb
import pyarrow.parquet as pq
import pytest
from google.protobuf import descriptor_pb2, message_factory

from tests.support import ms_to_date, make_event, rows, append_events
from watchtally.jobs import exports, upkeep
from watchtally.plans.store import encode_binary_messages
from watchtally.schemas import DEVICE_TYPES, EVENT_FIELDS, EVENT_TYPES
from watchtally.sources.inputs import read_events, read_input
from watchtally.sources.tables import BINARY_MESSAGES, EVENTS, UNENCODABLE_EVENTS


def make_protobuf_encoder():
    """Build a reference encoder with the protobuf library. Enums use the int32 wire format."""
    field = descriptor_pb2.FieldDescriptorProto
    field_types = dict.fromkeys(
        ["event_type", "device_type", "progress_seconds"], field.TYPE_INT32
    )
    field_types["timestamp_ms"] = field.TYPE_INT64
    file_proto = descriptor_pb2.FileDescriptorProto(name="event.proto", syntax="proto3")
    descriptor = file_proto.message_type.add(name="Event")
    for number, name in enumerate(EVENT_FIELDS, start=1):
        descriptor.field.add(
            name=name, number=number, type=field_types.get(name, field.TYPE_STRING)
        )
    message_class = message_factory.GetMessages([file_proto])["Event"]
    return lambda fields: message_class(**fields).SerializeToString()


def is_encodable(row: dict) -> bool:
    return row["event_type"] in EVENT_TYPES and row["device_type"] in DEVICE_TYPES


def test_event_files_are_sorted_and_partitioned_by_day(
    warehouse, awkward_events, tmp_path
):
    append_events(warehouse, awkward_events)
    sort_cols = ["user_id", "session_id", "timestamp_ms", "event_id"]
    stored_count = 0
    for path in tmp_path.glob("warehouse/events/*/*/*/*.parquet"):
        keys = [
            [row[name] for name in sort_cols]
            for row in pq.ParquetFile(path).read().to_pylist()
        ]
        (day,) = {ms_to_date(timestamp_ms) for _, _, timestamp_ms, _ in keys}
        assert keys == sorted(keys)
        assert path.parts[-3:-1] == (
            f"month_key={day.year * 100 + day.month}",
            f"event_day={day}",
        )
        stored_count += len(keys)
    assert stored_count == len(awkward_events)
    files = warehouse.read(EVENTS, [date(2025, 2, 20)]).inputFiles()
    assert files and all(
        "/month_key=202502/event_day=2025-02-20/" in file for file in files
    )


def test_bloom_filter_excludes_unknown_event_id(warehouse, tmp_path):
    append_events(
        warehouse, [make_event(f"u{i}", "LIKED", "2025-03-01") for i in range(500)]
    )
    (path,) = tmp_path.glob("warehouse/events/*/*/*/*.parquet")
    query = f"SELECT bloom_filter_excludes FROM parquet_bloom_probe('{path}', 'event_id', 'u3')"
    assert duckdb.sql(query).fetchall() == [(True,)]


def test_purge_matches_literal_prefix_and_rewrites_only_affected_partitions(warehouse):
    similar_ids = [
        "testXeventX1",
        "Test_event_1",
        " test_event_1",
        "x_test_event_1",
        "test_event",
    ]
    events = [
        make_event("u", "LIKED", "2025-03-01", event_id=event_id)
        for event_id in similar_ids
    ]
    for day in ("2025-01-15", "2025-03-01"):
        events.append(make_event("t", "LIKED", day, event_id="test_event_"))
    append_events(
        warehouse, [*events, make_event("u", "LIKED", "2025-03-02", event_id="kept")]
    )
    before = warehouse.snapshot()
    jan_15 = date(2025, 1, 15)
    mar_1 = date(2025, 3, 1)
    mar_2 = date(2025, 3, 2)

    report_df = upkeep.purge_events(warehouse)
    assert rows(report_df) == [(jan_15, 1, 0, 0), (mar_1, 1, 5, 1), (mar_2, 0, 1, 1)]
    after = warehouse.snapshot()
    assert after.folders_of(EVENTS, [mar_2]) == before.folders_of(EVENTS, [mar_2])
    assert after.folders_of(EVENTS, [jan_15]) == []

    assert rows(upkeep.purge_events(warehouse), "deleted") == [(0,), (0,)]
    assert warehouse.snapshot().version == after.version
    with pytest.raises(ValueError):
        upkeep.purge_events(warehouse, "")


def test_compacted_folders_are_reported_as_unused_but_not_deleted(warehouse):
    for user in "ab":
        append_events(warehouse, [make_event(user, "LIKED", "2025-03-01")])
    before = warehouse.snapshot()
    upkeep.compact(warehouse)
    after = warehouse.snapshot()
    assert len(after.folders) == 1
    assert upkeep.find_unused_folders(warehouse, before) == []
    assert len(upkeep.find_unused_folders(warehouse, after)) == 2
    assert rows(after.read(EVENTS)) == rows(before.read(EVENTS))


def test_archive_writes_json_lines_partitioned_by_day(
    spark, awkward_dir, awkward_events, tmp_path
):
    events_df = read_events(spark, awkward_dir)
    archive_dir = tmp_path / "archive"
    exports.archive_events(events_df, str(archive_dir))
    lines = b"".join(
        path.read_bytes() for path in archive_dir.glob("event_day=*/*.json")
    ).splitlines()
    expected = [
        tuple((name, row[name]) for name in EVENT_FIELDS) for row in awkward_events
    ]
    assert Counter(tuple(json.loads(line).items()) for line in lines) == Counter(
        expected
    )
    with pytest.raises(Exception, match="already exists"):
        exports.archive_events(events_df, str(archive_dir))


def test_metrics_export_is_sorted_across_files(spark, awkward_dir, tmp_path):
    metrics_df = read_input(spark, awkward_dir, "stored_metric_values")
    exports.export_metrics(metrics_df, str(tmp_path / "listing"))
    content = b"".join(
        path.read_bytes() for path in sorted(tmp_path.glob("listing/*.json"))
    )
    row_numbers = [json.loads(line)["place"] for line in content.splitlines()]
    assert row_numbers == list(range(1, metrics_df.count() + 1))


def test_binary_encoding_matches_protobuf_library(spark, awkward_dir, awkward_events):
    encode = make_protobuf_encoder()
    expected = []
    for row in filter(is_encodable, awkward_events):
        enum_codes = {
            "event_type": EVENT_TYPES.index(row["event_type"]),
            "device_type": DEVICE_TYPES.index(row["device_type"]),
        }
        encoded = encode({name: row[name] for name in EVENT_FIELDS} | enum_codes)
        expected.append((row["event_id"], *enum_codes.values(), encoded.hex()))
    assert rows(encode_binary_messages(spark, awkward_dir)) == sorted(expected)


def test_unencodable_events_are_quarantined(
    spark, warehouse, awkward_dir, awkward_events
):
    exports.encode_binary(warehouse, read_events(spark, awkward_dir))
    expected_keys = sorted(
        (row["user_id"],) for row in awkward_events if is_encodable(row)
    )
    unencodable_ids = sorted(
        (row["event_id"],) for row in awkward_events if not is_encodable(row)
    )
    assert rows(warehouse.read(BINARY_MESSAGES), "message_key") == expected_keys
    assert (
        unencodable_ids
        and rows(warehouse.read(UNENCODABLE_EVENTS), "event_id") == unencodable_ids
    )
