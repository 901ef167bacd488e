"""Tests for column expressions against Python's date, JSON and checksum behaviour."""

import uuid
import zlib
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import EPOCH, ms_to_date, iso_to_ms
from watchtally.frames import create_local_df
from watchtally.functions import times
from watchtally.functions.arithmetic import floor_div, safe_divide
from watchtally.functions.identifiers import Partitioner, deterministic_uuid
from watchtally.functions.json_fields import with_json_fields
from watchtally.schemas import INT, LONG, STRING, build_schema

INVALID_DATES = [
    "2025-3-7",
    "2025-02-29",
    "0000-01-01",
    " 2025-03-07",
    "2025-03-07\n",
    "20250307",
]


def evaluate(spark, data_type, values, *expressions) -> list[tuple]:
    df = create_local_df(
        spark, [(value,) for value in values], build_schema(value=data_type)
    )
    return [
        tuple(row.values()) for row in df.select(*expressions).toArrow().to_pylist()
    ]


def test_epoch_conversions_use_utc_and_round_down(spark):
    timestamps = [
        0,
        -1,
        999,
        -86_400_000,
        iso_to_ms("2025-03-09T07:00:00.5"),
        iso_to_ms("2025-03-09T02:30"),
    ]
    timestamps += [times.MIN_EPOCH_MS, times.MAX_EPOCH_MS]
    actual = evaluate(
        spark,
        LONG,
        timestamps,
        times.utc_day("value"),
        times.utc_second("value"),
        times.to_epoch_ms(times.utc_time("value")),
    )
    assert actual == [
        (ms_to_date(ts), EPOCH + timedelta(seconds=ts // 1000), ts) for ts in timestamps
    ]


def test_week_start_is_monday_and_month_key_is_yyyymm(spark):
    day = times.utc_day("value")
    timestamps = [iso_to_ms("2025-03-02T23:59:59.999"), iso_to_ms("2025-03-03"), -1]
    assert evaluate(
        spark, LONG, timestamps, times.week_start(day), times.month_key(day)
    ) == [
        (date(2025, 2, 24), 202503),
        (date(2025, 3, 3), 202503),
        (date(1969, 12, 29), 196912),
    ]


def test_rfc3339_parses_offsets_and_fractions_and_rejects_other_formats(spark):
    expected = {
        "2025-03-12T10:00:00Z": iso_to_ms("2025-03-12T10:00"),
        "2025-03-12T10:00:00.5+05:45": iso_to_ms("2025-03-12T04:15:00.5"),
        "2025-03-12T10:00:00.123999999-23:59": iso_to_ms("2025-03-13T09:59:00.123"),
        "1969-12-31T23:59:59.9999Z": -1,
        "2024-02-29T00:00:00-00:30": iso_to_ms("2024-02-29T00:30"),
        "2025-02-29T00:00:00Z": None,
        "2025-03-12T10:00:00": None,
        "2025-03-12 10:00:00Z": None,
        "2025-03-12T24:00:00Z": None,
        "2025-03-12T10:00:00Z\n": None,
        "": None,
    }
    actual = evaluate(spark, STRING, expected, "value", times.parse_rfc3339_ms("value"))
    assert dict(actual) == expected


def test_date_parsing_is_consistent_for_columns_and_arguments(spark):
    valid_dates = ["2024-02-29", "0001-01-01", "9999-12-31"]
    actual = evaluate(
        spark, STRING, valid_dates + INVALID_DATES, times.parse_day("value")
    )
    assert [day for (day,) in actual] == [
        *map(times.require_day, valid_dates),
        *[None] * len(INVALID_DATES),
    ]


@pytest.mark.parametrize("text", [None, "", *INVALID_DATES])
def test_require_day_rejects_missing_or_invalid_date(text):
    with pytest.raises(
        ValueError, match="invalid date format" if text else "missing date"
    ):
        times.require_day(text)


def test_date_range_is_inclusive_and_shift_day_is_clamped():
    assert len(times.date_range(date(2024, 2, 28), date(2024, 3, 1))) == 3
    assert times.shift_day(date.max, 7) == date.max
    with pytest.raises(ValueError):
        times.date_range(date(2024, 3, 1), date(2024, 2, 28))


def test_timezone_aware_timestamp_is_converted_to_utc(spark):
    literal = times.timestamp_literal(datetime.fromisoformat("2025-03-09T05:30+03:00"))
    assert evaluate(spark, LONG, [0], literal) == [(datetime(2025, 3, 9, 2, 30),)]


def test_floor_div_rounds_down_and_safe_divide_handles_zero(spark):
    actual = evaluate(
        spark, LONG, [-7, 0, 8], floor_div("value", 4), safe_divide(F.lit(14), "value")
    )
    assert actual == [(-2, -2.0), (0, 0.0), (2, 1.75)]


def test_uuids_and_partition_ids_are_deterministic(spark):
    keys = ["", "a", "A", "é", "\U0001f600"]
    partition = Partitioner(3, "crc32").partition_of("value")
    actual = evaluate(spark, STRING, keys * 2, deterministic_uuid("value"), partition)
    assert actual[:5] == actual[5:] and len(set(actual)) == 5
    for key, (uuid_str, partition) in zip(keys, actual):
        assert uuid.UUID(uuid_str).version == 4 and str(uuid.UUID(uuid_str)) == uuid_str
        assert partition == zlib.crc32(key.encode()) % 3


def test_json_fields_are_parsed_strictly(spark):
    # Synthetic payloads, most of them intentionally invalid.
    expected = {
        '{"name": "x", "count": -3, "other": {"count": "nested"}}': ("x", -3, None),
        ' {\n"na\\u006de": "\\ud83d\\ude00 \\"q\\""}': ('\U0001f600 "q"', None, None),
        '{"name": "5", "count": 0}': ("5", 0, None),
        '{"name": "true"}': ("true", None, None),
        '{"name": "{}"}': ("{}", None, None),
        '{"name": "null"}': ("null", None, None),
        '{"name": "", "count": null}': ("", None, None),
        "{}": (None, None, None),
        '{"name": 5, "count": "5"}': (None, None, "name"),
        '{"name": -1.5e3, "count": 1}': (None, 1, "name"),
        '{"name": false, "count": 1}': (None, 1, "name"),
        '{"name": {}, "count": 1}': (None, 1, "name"),
        '{"name": ["x"], "count": 1}': (None, 1, "name"),
        '{"name": "x", "count": 1.0}': ("x", None, "count"),
        '{"name": "x", "count": 1e2}': ("x", None, "count"),
        '{"name": "x", "count": ""}': ("x", None, "count"),
        '{"count": {"name": 1}, "name": "x"}': ("x", None, "count"),
        '{"name": "x", "count": 2147483648}': ("x", None, "count"),
        '{"name": "x", "count": 99999999999999999999}': ("x", None, "count"),
    }
    non_objects = [
        None,
        "",
        " ",
        "7",
        '"x"',
        "[]",
        '[{"name": "x"}]',
        "{'name': 'x'}",
        '{"name": "x"',
    ]
    non_objects += [
        '{"count": NaN}',
        '{"count": 01}',
        '{"count": "x", "name": ',
        '{"name": "x",}',
    ]
    df = create_local_df(
        spark,
        [(text,) for text in [*expected, *non_objects]],
        build_schema(text=STRING),
    )
    parsed_rows = with_json_fields(
        df, "text", build_schema(name=STRING, count=INT)
    ).collect()
    actual = {
        r.text: (r["name"], r["count"], r.bad_field) for r in parsed_rows if r.is_object
    }
    assert actual == expected and len(parsed_rows) == len(expected) + len(non_objects)
