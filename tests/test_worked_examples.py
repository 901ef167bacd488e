"""Query tests on small inputs with hand-calculated results, independent of the reference SQL."""

from datetime import date, datetime

import pytest

from tests.support import make_event, make_message, iso_to_ms, rows, write_tables
from watchtally import schemas
from watchtally.plans.catalog import QUERIES

MARCH = {day: date(2025, 3, day) for day in range(1, 32)}
NOON = iso_to_ms("2025-03-01T12:00")
MINUTE = 60_000


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that runs a query on a data directory containing only the given rows."""

    def run_query(name: str, raw_events: list[dict] = (), **tables: list[dict]):
        return QUERIES[name](
            spark, write_tables(tmp_path, {"raw_events": raw_events, **tables})
        )

    return run_query


def rows_to_dicts(schema, *values: tuple) -> list[dict]:
    return [dict(zip(schema.names, row, strict=True)) for row in values]


def test_consumer_lag_counts_whole_partition_when_group_has_no_offset(query):
    messages = [make_message(0, offset, "{}") for offset in (1, 4, 9)] + [
        make_message(1, 7, "{}")
    ]
    offsets = rows_to_dicts(
        schemas.CONSUMER_OFFSET, ("a", 0, 2), ("b", 1, 8), ("b", 2, 3)
    )
    lag = query("consumer_lag", topic_messages=messages, consumer_offsets=offsets)
    assert rows(lag.drop("earliest_unread_time")) == [
        ("a", 0, 2, 2, 9),
        ("a", 1, 0, 1, 7),
        ("a", 2, 0, 0, None),
        ("b", 0, 0, 3, 9),
        ("b", 1, 8, 0, None),
        ("b", 2, 3, 0, None),
    ]


def test_readback_does_not_mix_columns_from_different_rows(query):
    day = MARCH[1]
    older = datetime(2025, 3, 2)
    newer = datetime(2025, 3, 3)
    tied_rows = [(day, 5, 1.0, 10, 2, 0.2, newer), (day, 4, 9.0, 4, 3, 0.75, newer)]
    stored = rows_to_dicts(
        schemas.DAY_METRIC, *tied_rows, (day, 99, 0.0, 0, 0, 0.0, older)
    )
    assert rows(query("readback_day", stored_day_metrics=stored)) == [tied_rows[0][:-1]]
    stored = rows_to_dicts(
        schemas.RETENTION, (day, 1, 10, 2, 0.2, newer), (day, 1, 4, 3, 0.75, newer)
    )
    assert rows(query("readback_retention", stored_retention=stored)) == [
        (day, 1, 10, 2, 0.2)
    ]


def test_schema_drift_covers_every_json_object_accepted_by_decoder(query):
    payload = r'{"user_id": "5", "a": {"k": 1, "k": 2}, "b": 1.0, "c": 5, "d": "\\", "e":[], "a":null}'
    messages = [make_message(0, 0, payload), make_message(0, 1, "[{}]")]
    drift = query("message_schema_drift", topic_messages=messages)
    field_types = dict(
        rows(drift.filter("json_type != 'missing'"), "field_name", "json_type")
    )
    assert field_types == dict(
        user_id="string", a="null", b="number", c="integer", d="string", e="array"
    )
    assert set(rows(drift, "messages")) == {(1,)} and drift.count() == 13


def test_five_distinct_viewing_patterns_produce_five_segments(query):
    viewing_patterns = [(1, 0), (0, 1), (1, 9), (1, 10), (1, 11)]
    events = [
        make_event(f"u{user}", event_type, 0)
        for user, (finishes, pauses) in enumerate(viewing_patterns * 100)
        for event_type in ["VIEW_FINISHED"] * finishes + ["VIEW_PAUSED"] * pauses
    ]
    segment_sizes = query("viewer_segments", events).groupBy("segment").count()
    assert rows(segment_sizes) == [(segment, 100) for segment in range(5)]


def test_delivery_latency_uses_first_arrival_of_each_event(query):
    noon = {"stored_at": datetime(2025, 3, 1, 12)}
    next_day = {"stored_at": datetime(2025, 3, 2)}
    events = [
        make_event("u", "LIKED", NOON - delay, **noon)
        for delay in (0, 5_000, 5_001, 9_000, -1)
    ]
    events += [events[0] | next_day, make_event("u", "LIKED", 0, **next_day)]
    assert rows(query("delivery_latency", events)) == [
        (MARCH[1], 1, 4, 2, 0.5, 5_000, 9_000, 9_000),
        (MARCH[2], 1, 0, 0, None, None, None, None),
    ]


def test_funnel_requires_start_finish_and_like_in_order(query):
    steps = {
        "all": ["VIEW_STARTED", "VIEW_FINISHED", "LIKED"],
        "early like": ["VIEW_STARTED", "LIKED", "VIEW_FINISHED"],
        "early finish": ["VIEW_FINISHED", "VIEW_STARTED", "LIKED"],
        "restart": ["VIEW_STARTED", "VIEW_STARTED"],
        "no start": ["VIEW_FINISHED"],
    }
    events = [
        make_event(user, event_type, NOON + i)
        for user in steps
        for i, event_type in enumerate(steps[user])
    ]
    assert rows(query("playback_funnel", events)) == [
        (MARCH[1], "TV", 4, 2, 1, 0.5, 0.5)
    ]


def test_played_time_skips_pauses_and_is_split_at_midnight(query):
    events = [
        make_event("a", "VIEW_STARTED", "2025-03-01T23:00"),
        make_event("a", "VIEW_PAUSED", "2025-03-01T23:10"),
        make_event("a", "VIEW_RESUMED", "2025-03-01T23:55"),
        make_event("a", "VIEW_FINISHED", "2025-03-02T00:20"),
        make_event("b", "VIEW_STARTED", "2025-03-01T23:08"),
        make_event("b", "VIEW_FINISHED", "2025-03-01T23:11"),
        make_event("asleep", "VIEW_STARTED", "2025-03-01T23:00"),
        make_event("asleep", "VIEW_FINISHED", "2025-03-02T06:00"),
    ]
    assert rows(query("played_time_by_day", events)) == [
        (MARCH[1], "m", 18 * MINUTE, 2),
        (MARCH[2], "m", 20 * MINUTE, 1),
    ]
    assert rows(query("concurrent_playback_peaks", events)) == [
        (MARCH[1], 2, iso_to_ms("2025-03-01T23:08")),
        (MARCH[2], 1, iso_to_ms("2025-03-02")),
    ]


def test_sessions_and_transitions_deduplicate_redelivered_events(query):
    pause = make_event("a", "VIEW_PAUSED", 20, progress_seconds=9)
    events = [make_event("a", "VIEW_STARTED", 10), pause, pause]
    events += [
        make_event("a", "VIEW_FINISHED", 30, progress_seconds=5),
        make_event("a", "SEARCHED", 5, ""),
    ]
    path = "SEARCHED>VIEW_STARTED>VIEW_PAUSED>VIEW_FINISHED"
    summary = ("a", "s", 4, 5, 30, 1, 1, 1, 9, True, False, path)
    assert rows(query("session_summaries", events)) == [summary]
    assert rows(query("playback_sequence_audit", events).drop("share")) == [
        ("BEGIN", "VIEW_STARTED", 1, 0),
        ("VIEW_FINISHED", "END", 1, 0),
        ("VIEW_PAUSED", "VIEW_FINISHED", 1, 1),
        ("VIEW_STARTED", "VIEW_PAUSED", 1, 0),
    ]


def test_percentiles_use_nearest_rank_and_capped_mean(query):
    durations = [*range(1, 100), 5_050]
    events = [
        make_event("u", "VIEW_FINISHED", NOON, progress_seconds=seconds)
        for seconds in durations
    ]
    expected = (MARCH[1], 100, 25, 50, 90, 99, 100.0, 50.49)
    assert rows(query("view_time_percentiles", events)) == [expected]


def test_dropoff_buckets_each_playback_by_max_progress(query):
    progress = [
        ("a", "VIEW_PAUSED", 299),
        ("b", "VIEW_PAUSED", -5),
        ("c", "VIEW_PAUSED", 610),
    ]
    progress += [("c", "VIEW_FINISHED", 10), ("d", "VIEW_RESUMED", 600)]
    events = [
        make_event(user, event_type, 0, progress_seconds=seconds)
        for user, event_type, seconds in progress
    ]
    expected = [("m", 0, 2, 2, 4, 1.0), ("m", 600, 2, 1, 2, 0.5)]
    assert rows(query("title_dropoff", events)) == expected


def test_burst_requires_twenty_distinct_events_in_under_a_minute(query):
    offsets_by_user = {
        "bot": [-MINUTE, *range(19), 59_999],
        "slow": [*range(19), MINUTE],
        "echo": [0] * 30,
    }
    events = [
        make_event(user, "LIKED", NOON + ms)
        for user, offsets in offsets_by_user.items()
        for ms in offsets
    ]
    assert rows(query("event_bursts", events)) == [("bot", 20, NOON, 21)]


def test_lifecycle_active_users_and_retention_over_two_weeks(query):
    days_by_user = {"a": [1, 2, 4, 8], "b": [2], "c": [8, 10]}
    events = [
        make_event(user, "VIEW_STARTED", MARCH[day].isoformat(), f"m{day}")
        for user, active_days in days_by_user.items()
        for day in active_days
    ]
    assert rows(query("user_lifecycle_daily", events))[:5] == [
        (MARCH[1], 1, 1, 0, 0, 0),
        (MARCH[2], 2, 1, 1, 0, 0),
        (MARCH[3], 0, 0, 0, 0, 2),
        (MARCH[4], 1, 0, 0, 1, 0),
        (MARCH[5], 0, 0, 0, 0, 1),
    ]
    rolling = rows(query("rolling_active_users", events))
    assert rolling[-2:] == [(MARCH[8], 2, 3, 3, 2 / 3), (MARCH[10], 1, 2, 3, 1 / 3)]
    assert rows(query("weekly_retention", events)) == [
        (date(2025, 2, 24), 0, 2, 2, 2, 1.0),
        (date(2025, 2, 24), 1, 2, 1, 1, 0.5),
        (MARCH[3], 0, 1, 1, 1, 1.0),
        (MARCH[3], 1, 1, 1, 1, 1.0),
    ]
    by_title = query("retention_by_first_title", events).drop(
        "retention_d1", "retention_d7"
    )
    assert rows(by_title) == [("m1", 1, 1, 1), ("m2", 1, 0, 0), ("m8", 1, 0, 0)]


def test_user_profile_title_scorecard_and_device_rollup(query):
    events = [
        make_event("a", "VIEW_STARTED", "2025-03-01", "x"),
        make_event("a", "VIEW_STARTED", "2025-03-03", "x"),
        make_event(
            "a",
            "VIEW_FINISHED",
            "2025-03-04",
            "x",
            progress_seconds=30,
            device_type="MOBILE",
        ),
        make_event("a", "LIKED", "2025-03-04", "y", device_type="MOBILE"),
    ]
    profile = ("a", MARCH[1], MARCH[4], 3, 2, 2, 1, 1, 0, 1, 30.0, "MOBILE")
    assert rows(query("user_profiles", events)) == [profile]
    assert rows(query("title_scorecard", events)) == [
        ("x", 2, 1, 1, 0, 0.5, 30.0, 1.0, MARCH[1]),
        ("y", 0, 0, 0, 1, 0.0, 0.0, 0.0, None),
    ]
    rollup = query("device_metrics_rollup", events).filter("period_name = '2025-03'")
    devices = rows(rollup, "device_type", "records", "users", "conversion")
    assert devices == [("", 4, 1, 0.5), ("MOBILE", 2, 1, 0.0), ("TV", 2, 1, 0.0)]


def test_day_without_rankings_ends_all_top_ten_streaks(query):
    views = {1: "xyy", 2: "x", 4: "x"}
    events = [
        make_event("u", "VIEW_STARTED", str(MARCH[day]), m)
        for day in views
        for m in views[day]
    ]
    assert rows(query("top_ten_runs", events)) == [
        ("x", MARCH[1], MARCH[2], 2, 2, 1, 2),
        ("x", MARCH[4], MARCH[4], 1, 1, 1, 1),
        ("y", MARCH[1], MARCH[1], 1, 1, 1, 2),
    ]


def test_view_start_converts_all_searches_in_preceding_30_minutes(query):
    events = [
        make_event("a", "SEARCHED", NOON - gap_ms)
        for gap_ms in (30 * MINUTE + 1, 30 * MINUTE, 0, -1)
    ]
    events.append(make_event("a", "VIEW_STARTED", NOON))
    assert rows(query("search_to_view", events)) == [(MARCH[1], 4, 2, 0.5, 900.0)]


def test_shared_sessions_link_accounts_excluding_guest(query):
    sessions = {"c": "1", "b": "12", "d": "23", "guest": "34", "a": "4"}
    events = [
        make_event(u, "LIKED", NOON, session_id=s)
        for u, session_ids in sessions.items()
        for s in session_ids
    ]
    groups = rows(query("linked_accounts", events).drop("group_first_day"))
    assert groups == [("a", "a", 1), ("b", "b", 3), ("c", "b", 3), ("d", "b", 3)]


def test_late_duplicate_changes_top_title_but_not_user_count(query):
    duplicated_event = make_event("a", "VIEW_STARTED", NOON, "y")
    events = [
        make_event("b", "VIEW_STARTED", NOON, "x"),
        make_event("b", "VIEW_FINISHED", NOON, "x"),
    ]
    events += [
        duplicated_event,
        duplicated_event | {"stored_at": datetime(2025, 3, 17, 9)},
    ]
    assert rows(query("duplicate_impact", events)) == [
        (MARCH[1], 4, 3, 3, 2, 1 / 3, 0.5, "y", "x")
    ]
    profile = rows(query("late_arrival_profile", events))
    assert profile == [(MARCH[1], 0, 3, 3, 2, 0.75), (MARCH[1], 16, 1, 4, 2, 1.0)]
    assert rows(query("dates_to_recompute", events)) == [
        ("day", MARCH[1], 1),
        ("top", MARCH[1], 1),
    ]


def test_hourly_anomalies_use_trailing_week_median_as_baseline(query):
    counts = {1: 10, 2: 10, 3: 12, 4: 99, 5: 4}
    events = [
        make_event("u", "LIKED", str(MARCH[day]))
        for day in counts
        for _ in range(counts[day])
    ]
    active_hours = (
        query("hourly_traffic_anomalies", events)
        .filter("records > 0")
        .drop("hour_of_day")
    )
    assert rows(active_hours)[-2:] == [
        (MARCH[4], 99, 0, "spike"),
        (MARCH[5], 4, 10, "drop"),
    ]
