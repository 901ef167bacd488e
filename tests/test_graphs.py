"""Tests for PageRank, connected components and audience overlap against brute-force results."""

import itertools
import random
from collections import defaultdict
from unittest import mock

import numpy as np
import pytest

from tests.support import make_event, read_rows, rows, write_tables
from watchtally.frames import create_local_df
from watchtally.operators import overlap
from watchtally.operators.graphs import component_labels
from watchtally.plans.viewing import rank_titles_by_transitions
from watchtally.schemas import LONG, STRING, build_schema


def exact_pagerank(events: list[dict]) -> dict:
    """Return each title's weighted in- and out-degree and PageRank, solved as a linear system."""
    starts = sorted(
        (row["user_id"], row["timestamp_ms"], row["movie_id"])
        for row in events
        if row["event_type"] == "VIEW_STARTED" and row["movie_id"]
        if row["user_id"] not in ("", "guest")
    )
    index = {movie: i for i, movie in enumerate({movie for _, _, movie in starts})}
    n = len(index)
    adjacency = np.zeros((n, n))
    for (user, _, movie), (next_user, _, next_movie) in itertools.pairwise(starts):
        adjacency[index[movie], index[next_movie]] += (
            user == next_user and movie != next_movie
        )
    transition_matrix = np.where(adjacency.any(axis=1, keepdims=True), adjacency, 1.0)
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(n) - 0.85 * transition_matrix.T, np.full(n, 0.15 / n)
    )
    return {
        movie: (
            adjacency[:, i].sum(),
            adjacency[i].sum(),
            pytest.approx(scores[i], rel=1e-3),
        )
        for movie, i in index.items()
    }


@pytest.fixture
def slow_mixing_dir(tmp_path) -> str:
    """Write events for a long chain ending in a 2-cycle, a dangling node and an isolated node."""
    paths = {"a": "abcdefghijklmnon", "b": "cx", "c": "zz"}
    events = [
        make_event(user, "VIEW_STARTED", ts, movie)
        for user, path in paths.items()
        for ts, movie in enumerate(path)
    ]
    return write_tables(tmp_path, {"raw_events": events})


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir", "slow_mixing_dir"])
def test_pagerank_matches_exact_solution_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    actual = {
        row[0]: row[1:] for row in rank_titles_by_transitions(spark, data_dir).collect()
    }
    assert actual == exact_pagerank(read_rows(data_dir, "raw_events"))
    assert sum(score for _, _, score in actual.values()) == pytest.approx(1)


def test_connected_components_of_long_chains_stars_and_cycles(spark):
    nodes = random.Random(3).sample(range(1_000), 700)
    chain = nodes[:400]
    star = nodes[400:690]
    ring = nodes[690:699]
    edges = [*itertools.pairwise(chain), *[(max(star), node) for node in star]]
    edges += [*itertools.pairwise(ring * 2), (nodes[-1], nodes[-1])]
    labels_df = component_labels(
        create_local_df(spark, edges, build_schema(one=LONG, another=LONG))
    )
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in sorted(component)[1:]
    ]
    assert rows(labels_df) == sorted(expected)


@pytest.mark.parametrize(
    "ordinary_titles, crawled, tile_titles",
    [(0, 40, 9), (6, 40, 100), (9, 20, 7), (100, 40, 9)],
)
def test_overlap_is_independent_of_heavy_user_threshold(
    spark, monkeypatch, ordinary_titles, crawled, tile_titles
):
    monkeypatch.setattr(overlap, "TILE_TITLES", tile_titles)
    monkeypatch.setattr(overlap, "_ADDED_AT_ONCE", 50)
    rng = random.Random(5)
    titles = [f"m{i}" for i in range(38)] + ["￮", "\U0001f600"]
    baskets = {f"u{user}": rng.sample(titles, rng.randint(1, 9)) for user in range(70)}
    baskets["crawler"] = titles[-crawled:]
    views = [(user, movie) for user, basket in baskets.items() for movie in basket]
    audiences = defaultdict(set)
    for user, movie in views:
        audiences[movie].add(user)

    expected = []
    for movie, users in audiences.items():
        ranked = sorted(
            (
                -len(users & other_users) / len(users | other_users),
                other_movie,
                len(users & other_users),
            )
            for other_movie, other_users in audiences.items()
            if other_movie != movie and len(users & other_users) >= 2
        )
        for rank, (neg_jaccard, other_movie, shared_count) in enumerate(
            ranked[:10], start=1
        ):
            expected.append((movie, rank, other_movie, shared_count, -neg_jaccard))

    views_df = create_local_df(
        spark, views, build_schema(user_id=STRING, movie_id=STRING)
    )
    assert rows(
        overlap.find_similar_titles(views_df, ordinary_titles=ordinary_titles)
    ) == sorted(expected)


def test_only_pairs_of_heavy_user_titles_are_tiled(spark):
    baskets = {"heavy": "abcd", "u1": "abx", "u2": "xyz", "u3": "xyz"}
    views = [(user, movie) for user, basket in baskets.items() for movie in basket]
    views_df = create_local_df(
        spark, views, build_schema(user_id=STRING, movie_id=STRING)
    )
    with mock.patch.object(overlap, "_by_tile", wraps=overlap._by_tile) as by_tile_spy:
        overlap.find_similar_titles(views_df, ordinary_titles=3)
    assert by_tile_spy.call_args.args[0].count() == 1
