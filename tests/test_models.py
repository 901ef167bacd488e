"""Tests for model output on edge-case data, data leakage and holdout accuracy."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests.support import ms_to_date, iso_to_ms, read_rows, write_tables
from watchtally.models.common import read_evaluation
from watchtally.plans import defaults, predictions

SPLIT_MS = iso_to_ms(defaults.HOLDOUT_START.isoformat())


class EventDataset:
    """A data directory and its events. Only the large dataset is big enough to measure accuracy."""

    def __init__(self, folder: str, is_large: bool):
        self.folder, self.is_large = folder, is_large
        self.events = read_rows(folder, "raw_events")
        self.views = [
            e
            for e in self.events
            if e["event_type"] == "VIEW_STARTED" and e["movie_id"]
        ]


@pytest.fixture(scope="module", params=["awkward_dir", "large_dir"])
def data(request) -> EventDataset:
    return EventDataset(
        request.getfixturevalue(request.param), request.param == "large_dir"
    )


@pytest.fixture
def model_dir(tmp_path) -> str:
    return str(tmp_path / "model")


def assert_leading_columns_equal(actual: pd.DataFrame, expected: list[tuple]) -> None:
    num_cols = len(expected[0])
    assert sorted(row[:num_cols] for row in actual.itertuples(index=False)) == sorted(
        expected
    )


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def check_classifier(
    spark, scored_pdf: pd.DataFrame, label_col: str, model_dir: str, area: float
) -> None:
    auc = area_under_roc(scored_pdf[label_col], scored_pdf.probability)
    assert auc >= area
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf[label_col].mean(), abs=0.1
    )
    assert read_evaluation(spark, model_dir)["area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )


def test_return_prediction(spark, data, model_dir):
    days_by_user = defaultdict(set)
    for row in data.events:
        days_by_user[row["user_id"]].add(ms_to_date(row["timestamp_ms"]))
    expected = [
        (
            user,
            min(active_days),
            any(1 <= (day - min(active_days)).days <= 7 for day in active_days),
        )
        for user, active_days in days_by_user.items()
        if defaults.FIRST_SCORED_COHORT
        <= min(active_days)
        <= defaults.LAST_SCORED_COHORT
    ]
    scored_pdf = (
        predictions.predict_return(spark, data.folder, model_dir).toArrow().to_pandas()
    )
    assert_leading_columns_equal(scored_pdf, expected)
    assert scored_pdf.probability.between(0, 1).all()
    if data.is_large:
        check_classifier(spark, scored_pdf, "returned", model_dir, area=0.58)


def test_finish_prediction(spark, data, model_dir):
    timestamps = {"VIEW_STARTED": defaultdict(list), "VIEW_FINISHED": defaultdict(list)}
    for row in data.events:
        playback = row["user_id"], row["session_id"], row["movie_id"]
        if all(playback) and row["event_type"] in timestamps:
            timestamps[row["event_type"]][playback].append(row["timestamp_ms"])
    expected = [
        (
            *playback,
            min(starts),
            any(ts >= min(starts) for ts in timestamps["VIEW_FINISHED"][playback]),
        )
        for playback, starts in timestamps["VIEW_STARTED"].items()
        if min(starts) >= SPLIT_MS
    ]
    scored_pdf = (
        predictions.predict_finish(spark, data.folder, model_dir).toArrow().to_pandas()
    )
    assert_leading_columns_equal(scored_pdf, expected)
    assert scored_pdf.probability.between(0, 1).all()
    if data.is_large:
        check_classifier(spark, scored_pdf, "finished", model_dir, area=0.66)


def test_recommendations(spark, data, model_dir):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for row in data.views:
        if row["user_id"] not in ("", "guest"):
            (train if row["timestamp_ms"] < SPLIT_MS else holdout)[row["user_id"]].add(
                row["movie_id"]
            )
    viewer_counts = Counter(movie for titles in train.values() for movie in titles)

    recs = defaultdict(list)
    for row in sorted(
        predictions.recommend_titles(spark, data.folder, model_dir).collect()
    ):
        recs[row.user_id].append(row)
    assert set(recs) <= set(train)
    for user, titles in train.items():
        expected_count = min(10, len(viewer_counts) - len(titles))
        assert [row.place for row in recs[user]] == list(range(1, expected_count + 1))
        assert (
            len({row.movie_id for row in recs[user]} & viewer_counts.keys() - titles)
            == expected_count
        )
        scores = [row.score for row in recs[user]]
        assert np.isfinite(scores).all() and scores == sorted(scores, reverse=True)

    if data.is_large:
        popular_titles = sorted(
            viewer_counts, key=lambda movie: (-viewer_counts[movie], movie)
        )
        known_titles = set(viewer_counts)
        ground_truth = {
            user: relevant
            for user in train
            if (relevant := (holdout[user] & known_titles) - train[user])
        }
        hits = sum(
            any(row.movie_id in relevant for row in recs[user])
            for user, relevant in ground_truth.items()
        )
        popularity_hits = sum(
            not relevant.isdisjoint(
                [movie for movie in popular_titles if movie not in train[user]][:10]
            )
            for user, relevant in ground_truth.items()
        )
        assert hits >= 1.1 * popularity_hits
        assert read_evaluation(spark, model_dir) == {
            "test_users": len(ground_truth),
            "hit_rate": hits / len(ground_truth),
            "popularity_hit_rate": popularity_hits / len(ground_truth),
        }


def test_segments(spark, data, model_dir):
    event_counts = defaultdict(Counter)
    for row in data.events:
        event_counts[row["user_id"]][row["event_type"]] += 1
    event_types = ("VIEW_FINISHED", "VIEW_PAUSED", "LIKED", "SEARCHED")
    expected = [
        (u, *[n[t] / n.total() for t in event_types])
        for u, n in event_counts.items()
        if u
    ]

    users_pdf = (
        predictions.viewer_segments(spark, data.folder, model_dir).toArrow().to_pandas()
    )
    feature_cols = list(users_pdf.columns[1:5])
    assert_leading_columns_equal(users_pdf, expected)
    assert users_pdf.groupby(feature_cols).segment.nunique().max() == 1
    centroids_pdf = pd.read_parquet(f"{model_dir}/centres")
    assert dict(zip(centroids_pdf.segment, centroids_pdf.users)) == Counter(
        users_pdf.segment
    )
    if data.is_large:
        residuals = users_pdf[feature_cols] - users_pdf.groupby("segment")[
            feature_cols
        ].transform("mean")
        total_deviations = users_pdf[feature_cols] - users_pdf[feature_cols].mean()
        assert set(users_pdf.segment) == set(range(5))
        assert (
            np.square(residuals.values).sum()
            <= 0.45 * np.square(total_deviations.values).sum()
        )


def test_forecast(spark, data, model_dir):
    view_counts = Counter(
        (row["movie_id"], ms_to_date(row["timestamp_ms"])) for row in data.views
    )
    known_titles = {
        movie for movie, day in view_counts if day < defaults.FORECAST_START
    }
    forecast_days = [defaults.FORECAST_START + timedelta(offset) for offset in range(7)]
    expected = [
        (movie, day, view_counts[movie, day], view_counts[movie, day - timedelta(7)])
        for movie in known_titles
        for day in forecast_days
    ]

    forecast_pdf = (
        predictions.forecast_title_views(spark, data.folder, model_dir)
        .toArrow()
        .to_pandas()
    )
    assert_leading_columns_equal(forecast_pdf, expected)
    assert np.isfinite(forecast_pdf.forecast).all() and forecast_pdf.forecast.min() >= 0
    error = (forecast_pdf.forecast - forecast_pdf.actual_views).abs().sum()
    naive_error = (forecast_pdf.naive_views - forecast_pdf.actual_views).abs().sum()
    metrics = read_evaluation(spark, model_dir)
    assert metrics == {"absolute_error": error, "naive_absolute_error": naive_error}
    if data.is_large:
        assert error <= 0.95 * naive_error


def exclude_future_events(model_name: str, events: list[dict]) -> list[dict]:
    """Return the events the model can use without leaking holdout outcomes."""
    first_day_by_user = {}
    for row in sorted(events, key=lambda row: row["timestamp_ms"]):
        first_day_by_user.setdefault(row["user_id"], ms_to_date(row["timestamp_ms"]))

    def is_allowed(row: dict) -> bool:
        day = ms_to_date(row["timestamp_ms"])
        if model_name == "predict_return":
            return (
                day < defaults.FIRST_SCORED_COHORT
                or day == first_day_by_user[row["user_id"]]
            )
        if model_name == "predict_finish":
            return day < defaults.HOLDOUT_START or row["event_type"] == "VIEW_STARTED"
        if model_name == "recommend_titles":
            return day < defaults.HOLDOUT_START
        return day < defaults.FORECAST_START

    return list(filter(is_allowed, events))


@pytest.mark.parametrize(
    "name",
    ["predict_return", "predict_finish", "recommend_titles", "forecast_title_views"],
)
def test_models_have_no_holdout_leakage(
    spark, awkward_dir, awkward_events, tmp_path, name
):
    def get_predictions(data_dir: str) -> dict:
        result_df = getattr(predictions, name)(spark, data_dir)
        scores = result_df.drop("returned", "finished", "actual_views").collect()
        return {row[:-1]: row[-1] for row in scores}

    filtered_dir = write_tables(
        tmp_path, {"raw_events": exclude_future_events(name, awkward_events)}
    )
    assert get_predictions(filtered_dir) == pytest.approx(
        get_predictions(awkward_dir), rel=1e-6
    )
