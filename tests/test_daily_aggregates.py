"""Tests for daily metrics, top movies and retention on inputs small enough to verify by hand."""

from datetime import date

from tests.support import assert_same_rows, make_event, create_events_df, rows
from watchtally.functions.times import is_in_days
from watchtally.operators import daily, retention
from watchtally.sources.inputs import read_events

MARCH = {day: date(2025, 3, day) for day in range(1, 32)}


def test_daily_metrics_count_duplicates_and_allow_conversion_above_one(spark):
    finish_event = make_event(
        "a", "VIEW_FINISHED", "2025-03-02T00:00", progress_seconds=100
    )
    events = [
        make_event("a", "VIEW_STARTED", "2025-03-01T23:59:59.999"),
        finish_event,
        finish_event,
        make_event("b", "VIEW_FINISHED", "2025-03-02T09:00", progress_seconds=-20),
        make_event("b", "VIEW_STARTED", "2025-03-02T08:00", movie=""),
        make_event("", "SEARCHED", "2025-03-02T10:00"),
        make_event("A", "view_started", "2025-03-02T10:00"),
    ]
    metrics = daily.day_metrics(
        create_events_df(spark, events), [MARCH[1], MARCH[2], MARCH[4]]
    )
    assert sorted(map(tuple, metrics.collect())) == [
        (MARCH[1], 1, 0.0, 1, 0, 0.0, 1),
        (MARCH[2], 4, 60.0, 1, 3, 3.0, 6),
        (MARCH[4], 0, 0.0, 0, 0, 0.0, 0),
    ]


def test_top_movies_limits_to_ten_and_breaks_ties_by_lowest_id(spark):
    movie_ids = [*"lkjihgfedcba", "l", "", "", ""]
    events = [
        make_event("u", "VIEW_STARTED", "2025-03-01", movie) for movie in movie_ids
    ]
    events += [
        make_event("u", "LIKED", "2025-03-01", "k"),
        make_event("u", "LIKED", "2025-03-02", "k"),
    ]
    ranking = rows(
        daily.top_movies(create_events_df(spark, events)),
        "place",
        "movie_id",
        "view_count",
    )
    assert ranking == [
        (1, "l", 2),
        *[(rank, m, 1) for rank, m in enumerate("abcdefghi", start=2)],
    ]


def test_retention_includes_only_active_days_through_day_seven(spark):
    active_days = {"a": [1, 2, 2, 8, 9], "b": [1, 8], "c": [1], "d": [1], "e": [2]}
    events = [
        make_event(user, "SEARCHED", MARCH[day].isoformat())
        for user in active_days
        for day in active_days[user]
    ]
    assert rows(retention.retention_cohorts(create_events_df(spark, events))) == [
        (MARCH[1], 0, 4, 4, 1.0),
        (MARCH[1], 1, 4, 1, 0.25),
        (MARCH[1], 7, 4, 2, 0.5),
        (MARCH[2], 0, 1, 1, 1.0),
    ]


def test_historical_event_excludes_user_from_later_cohorts(spark):
    events = [
        make_event("a", "LIKED", -1),
        *[make_event(user, "LIKED", "2025-03-05") for user in "ab"],
    ]
    cohort = retention.retention_cohorts(create_events_df(spark, events), [MARCH[5]])
    assert rows(cohort) == [(MARCH[5], 0, 1, 1, 1.0)]


def test_non_contiguous_dates_match_filtered_full_history(spark, awkward_dir):
    events = read_events(spark, awkward_dir)
    days = [
        date(1969, 12, 31),
        date(2025, 2, 20),
        date(2025, 2, 21),
        MARCH[11],
        date(9999, 12, 30),
    ]
    for aggregate in (daily.day_metrics, daily.top_movies):
        expected = aggregate(events).filter(is_in_days("metric_date", days))
        assert_same_rows(aggregate(events, days), expected)

    expected = retention.retention_cohorts(events).filter(
        is_in_days("cohort_date", days)
    )
    assert_same_rows(retention.retention_cohorts(events, days), expected)
    first_seen_days = retention.first_seen(events)
    assert_same_rows(
        retention.compute_retention_for_cohorts(events, first_seen_days, days), expected
    )
