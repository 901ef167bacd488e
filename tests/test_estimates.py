"""Tests for sketch estimates against exact results, on edge-case and high-cardinality data."""

import itertools
import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tests.support import ms_to_date, make_event, iso_to_ms, write_tables
from watchtally.plans import estimates


@pytest.fixture(scope="module", params=["awkward", "crowded"])
def data(request, awkward_events, tmp_path_factory) -> tuple[str, list[dict]]:
    events = awkward_events if request.param == "awkward" else generate_events()
    return (
        write_tables(tmp_path_factory.mktemp("estimates"), {"raw_events": events}),
        events,
    )


def generate_events(size: int = 300_000) -> list[dict]:
    rng = np.random.default_rng(1)
    days = [iso_to_ms(day) for day in ("2025-03-03", "2025-03-04", "2025-03-10")]
    columns = (
        rng.integers(200_000, size=size),
        rng.choice(["VIEW_STARTED", "VIEW_FINISHED"], size),
        rng.choice(days, size),
        rng.zipf(1.15, size),
        rng.integers(-100, 9_000, size),
    )
    return [
        make_event(
            f"u{user}", event_type, timestamp_ms, f"m{movie}", progress_seconds=progress
        )
        for user, event_type, timestamp_ms, movie, progress in zip(
            *[column.tolist() for column in columns]
        )
    ]


def users_by_day(events: list[dict]) -> dict:
    users = defaultdict(set)
    for row in events:
        users[ms_to_date(row["timestamp_ms"])].add(row["user_id"])
    return dict(users)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_daily_users(spark, data):
    data_dir, events = data
    groups = defaultdict(list)
    for row in events:
        day = ms_to_date(row["timestamp_ms"])
        groups[day, True, ""].append(row["user_id"])
        groups[day, False, row["device_type"]].append(row["user_id"])
    actual = {
        row[:3]: row[3:] for row in estimates.approx_dau(spark, data_dir).collect()
    }
    assert actual == {
        key: (len(users), approx_count(len(set(users))))
        for key, users in groups.items()
    }


def test_rolling_users(spark, data):
    data_dir, events = data
    users = users_by_day(events)

    def expected_count(end_day, window_days: float):
        return approx_count(
            len(
                set().union(
                    *[users[d] for d in users if 0 <= (end_day - d).days < window_days]
                )
            )
        )

    actual = {
        row[0]: row[1:]
        for row in estimates.approx_rolling_users(spark, data_dir).collect()
    }
    assert actual == {
        day: (
            expected_count(day, 7),
            expected_count(day, 30),
            expected_count(day, math.inf),
        )
        for day in users
    }


def test_returning_users(spark, data):
    data_dir, events = data
    users = users_by_day(events)
    actual = estimates.approx_returning_users(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(itertools.product(users, (1, 7)))
    for day, days_later, active_count, returning_count in actual:
        later_users = (
            users.get(day + timedelta(days_later), set()) if day.year < 9999 else set()
        )
        assert active_count == approx_count(len(users[day]))
        assert abs(returning_count - len(users[day] & later_users)) <= max(
            2, 0.03 * len(users[day] | later_users)
        )
        assert 0 <= returning_count <= (active_count if later_users else 0)


def test_watch_time_quantiles(spark, data):
    data_dir, events = data
    watch_times = defaultdict(list)
    for row in events:
        if row["event_type"] == "VIEW_FINISHED" and row["movie_id"]:
            watch_times[row["movie_id"]].append(row["progress_seconds"])
    actual = estimates.approx_view_time_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (m, len(times)) for m, times in watch_times.items()
    )
    for movie, count, *quantiles in actual:
        sorted_times = sorted(watch_times[movie])
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((probability - 0.005) * count)
            max_rank = math.ceil((probability + 0.005) * count)
            assert value in sorted_times[max(min_rank, 1) - 1 : max_rank]


def test_heavy_hitter_titles(spark, data):
    data_dir, events = data
    views, totals = Counter(), Counter()
    for row in events:
        if row["event_type"] == "VIEW_STARTED" and row["movie_id"]:
            day = ms_to_date(row["timestamp_ms"])
            week = day - timedelta(day.weekday())
            views[week, row["movie_id"]] += 1
            totals[week] += 1
    actual = {
        row[:2]: row[2:]
        for row in estimates.approx_heavy_titles(spark, data_dir).collect()
    }
    assert set(actual) >= {
        key for key, count in views.items() if count >= 0.01 * totals[key[0]]
    }
    for (week, movie), (total, estimate) in actual.items():
        assert total == totals[week]
        assert abs(estimate - views[week, movie]) <= 0.005 * total <= views[week, movie]
