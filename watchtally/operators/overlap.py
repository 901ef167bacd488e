"""Exact audience overlap between titles, regardless of how many titles a user has started.

An ordinary user contributes a bounded number of title pairs, which Spark partially aggregates
before the shuffle. The pairs of a heavy user, such as a crawler that has started the whole
catalogue, are never exploded into rows. Instead, the co-occurrence matrix of the titles started by
heavy users is partitioned into tiles. Each task adds the heavy users to its tile in memory and
emits only the top matches per title. Pairs outside that matrix bypass tiling.
"""

import sys
from collections.abc import Callable
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtally.functions.events import is_identified_user, is_view
from watchtally.operators.ordered import top_n_per_key
from watchtally.operators.skew import join_lookup
from watchtally.sources.scratch import materialise

# Users who have started more titles than this are treated as heavy users.
HEAVY_USER_THRESHOLD = 64
# Approximate upper bounds on titles per tile axis and heavy-user views per tile.
TILE_TITLES = 2_000
TILE_VIEWS = 4_000_000
MIN_BLOCKS = 4

_ADDED_AT_ONCE = 1 << 21
_PAIR_COLUMNS = ["title", "audience", "other", "other_audience"]
_SCORED_PAIR_SCHEMA = "title long, other long, shared_users long, similarity double"

# Pickle the tile function by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def jaccard(shared, audience, other_audience):
    """Return the Jaccard similarity of two audiences. Accepts Spark columns or NumPy arrays."""
    return shared / (audience + other_audience - shared)


def viewed_titles(events: DataFrame) -> DataFrame:
    """Return the distinct titles started by each identified user."""
    return (
        events.filter(is_view() & is_identified_user())
        .select("user_id", "movie_id")
        .distinct()
    )


def find_similar_titles(
    user_titles: DataFrame,
    limit: int = 10,
    min_shared: int = 2,
    measure: Callable = jaccard,
    ordinary_titles: int = HEAVY_USER_THRESHOLD,
) -> DataFrame:
    """Return the ``limit`` most similar titles for each title, breaking ties by smallest id.

    A pair must have at least ``min_shared`` users in common. ``user_titles`` is the output of
    ``viewed_titles``; it is read several times, so it should be materialised.
    """
    heavy_counts = (
        user_titles.groupBy("user_id").count().filter(F.col("count") > ordinary_titles)
    )
    heavy_users = heavy_counts.select("user_id", F.lit(True).alias("is_heavy"))
    user_titles = join_lookup(user_titles, heavy_users, ["user_id"], "left")
    # Surrogate keys follow movie_id order, so they can replace the ids even in tie-breaks.
    # A key is odd if a heavy user has started the title.
    titles = materialise(
        user_titles.groupBy("movie_id")
        .agg(F.count("*").alias("audience"), F.count("is_heavy").alias("heavy_views"))
        .filter(F.col("audience") >= min_shared)
        .orderBy("movie_id")
        .withColumn(
            "title", F.expr("2 * monotonically_increasing_id() + least(heavy_views, 1)")
        ),
        "titles",
    )
    views = join_lookup(user_titles, titles, ["movie_id"])
    pair_counts = _count_shared_users(views.filter(F.col("is_heavy").isNull()))
    is_tiled = (F.col("title") % 2 == 1) & (F.col("other") % 2 == 1)
    pairs = _score_pairs(
        pair_counts.filter(~is_tiled & (F.col("shared_users") >= min_shared)), measure
    )

    heavy_titles, heavy_views = titles.agg(
        F.sum(F.col("title") % 2), F.sum("heavy_views")
    ).first()
    if heavy_titles:
        blocks = max(
            MIN_BLOCKS,
            ceil(heavy_titles / TILE_TITLES),
            ceil(2 * heavy_views / TILE_VIEWS),
        )
        score_tile = partial(
            _top_pairs_in_tile, limit=limit, min_shared=min_shared, measure=measure
        )
        tiled_pairs = _by_tile(
            pair_counts.filter(is_tiled), views.filter("is_heavy"), blocks, score_tile
        )
        pairs = pairs.union(tiled_pairs)

    top_pairs = top_n_per_key(pairs, ["title"], [F.desc("similarity"), "other"], limit)
    ids = titles.select("title", "movie_id")
    result = join_lookup(
        top_pairs.join(ids, "title"), ids.toDF("other", "other_movie_id"), ["other"]
    )
    return result.select(
        "movie_id", "place", "other_movie_id", "shared_users", "similarity"
    )


def _count_shared_users(views: DataFrame) -> DataFrame:
    """Count the ordinary users shared by each unordered pair of titles."""
    basket = F.collect_list(F.struct("title", "audience")).alias("basket")
    return (
        views.groupBy("user_id")
        .agg(basket)
        .select("basket", F.inline("basket"))
        .select(
            "title", "audience", F.inline("basket").alias("other", "other_audience")
        )
        .filter(F.col("title") < F.col("other"))
        .groupBy(_PAIR_COLUMNS)
        .agg(F.count("*").alias("shared_users"))
    )


def _pair_struct(swapped: bool) -> Column:
    names = _PAIR_COLUMNS[2:] + _PAIR_COLUMNS[:2] if swapped else _PAIR_COLUMNS
    return F.struct(
        *(
            F.col(name).alias(alias)
            for name, alias in zip(names, _PAIR_COLUMNS, strict=True)
        )
    )


def _score_pairs(pairs: DataFrame, measure: Callable) -> DataFrame:
    """Expand each pair into both directions and compute its similarity."""
    directed = pairs.select(
        F.inline(F.array(_pair_struct(False), _pair_struct(True))), "shared_users"
    )
    similarity = measure(
        F.col("shared_users"), F.col("audience"), F.col("other_audience")
    )
    return directed.select(
        "title", "other", "shared_users", similarity.alias("similarity")
    )


def _by_tile(
    ordinary: DataFrame, heavy: DataFrame, blocks: int, rate: Callable
) -> DataFrame:
    """Cogroup pairs and heavy-user views by upper-triangle tile and apply ``rate`` to each tile."""

    def block_id(title_col: str) -> Column:
        return F.pmod(F.xxhash64(title_col), F.lit(blocks))

    def tile_key(block_a: Column, block_b: Column) -> list[Column]:
        return [
            F.least(block_a, block_b).alias("row"),
            F.greatest(block_a, block_b).alias("column"),
        ]

    block = block_id("title")
    cross_block = F.col("across")
    # Replicate a view only to tiles where its user also has titles on the opposite axis.
    user_blocks = heavy.groupBy("user_id").agg(F.collect_set(block).alias("blocks"))
    axis_flags = (block <= cross_block).alias("is_row"), (block >= cross_block).alias(
        "is_column"
    )
    views = (
        join_lookup(heavy, user_blocks, ["user_id"])
        .withColumn("across", F.explode("blocks"))
        .select(
            *tile_key(block, cross_block), *axis_flags, "title", "audience", "user_id"
        )
    )
    other_block = block_id("other")
    oriented = F.array(
        F.when(block <= other_block, _pair_struct(False)),
        F.when(block >= other_block, _pair_struct(True)),
    )
    pairs = ordinary.select(
        *tile_key(block, other_block),
        F.inline(F.array_compact(oriented)),
        "shared_users",
    )
    tiles = pairs.groupBy("row", "column").cogroup(views.groupBy("row", "column"))
    return tiles.applyInArrow(
        lambda left, right: rate(left, right), _SCORED_PAIR_SCHEMA
    )


def _top_pairs_in_tile(
    pair_table: pa.Table,
    views: pa.Table,
    limit: int,
    min_shared: int,
    measure: Callable,
) -> pa.Table:
    """Add heavy-user co-occurrences to a tile and return the top pairs per row and per column."""
    pairs = {
        name: pair_table[name].to_numpy() for name in [*_PAIR_COLUMNS, "shared_users"]
    }
    user_codes = views["user_id"].combine_chunks().dictionary_encode().indices
    views = views.append_column("user", user_codes).sort_by("user")

    def build_axis(
        title_col: str, audience_col: str, flag_col: str
    ) -> tuple[np.ndarray, ...]:
        """Return an axis's titles, audience sizes, pair indices, view indices and view users."""
        axis_views = views.filter(views[flag_col])
        num_pairs = len(pairs[title_col])
        titles = np.concatenate([pairs[title_col], axis_views["title"]])
        titles, first_idx, indices = np.unique(
            titles, return_index=True, return_inverse=True
        )
        audiences = np.concatenate([pairs[audience_col], axis_views["audience"]])[
            first_idx
        ]
        return (
            titles,
            audiences,
            indices[:num_pairs],
            indices[num_pairs:],
            axis_views["user"].to_numpy(),
        )

    rows, row_audience, pair_rows, *row_views = build_axis(
        "title", "audience", "is_row"
    )
    columns, column_audience, pair_columns, *column_views = build_axis(
        *_PAIR_COLUMNS[2:], "is_column"
    )
    shared = np.zeros((len(rows), len(columns)), np.int64)
    shared[pair_rows, pair_columns] = pairs["shared_users"]
    _add_cooccurrences(shared, *row_views, *column_views)

    row_idx, col_idx = np.nonzero(shared >= max(min_shared, 1))
    cells = [
        rows[row_idx],
        row_audience[row_idx],
        columns[col_idx],
        column_audience[col_idx],
    ]
    # A diagonal tile already contains both directions of each pair.
    non_empty_table = views if len(views) else pair_table
    is_diagonal = non_empty_table["row"][0] == non_empty_table["column"][0]
    directions = [cells] if is_diagonal else [cells, cells[2:] + cells[:2]]
    return pa.concat_tables(
        _top_pairs_per_title(*arrays, shared[row_idx, col_idx], limit, measure)
        for arrays in directions
    )


def _add_cooccurrences(
    shared: np.ndarray, rows, row_users, columns, column_users
) -> None:
    """Increment ``shared`` for each user's (row, column) pairs. Inputs must be sorted by user."""
    offsets = column_users.searchsorted(row_users)
    counts = column_users.searchsorted(row_users, "right") - offsets
    ends = np.cumsum(counts)
    for batch_start in range(0, counts.sum(), _ADDED_AT_ONCE):
        pair_idx = np.arange(batch_start, min(batch_start + _ADDED_AT_ONCE, ends[-1]))
        row_view_idx = ends.searchsorted(pair_idx, "right")
        col_view_idx = offsets[row_view_idx] + ends[row_view_idx] - pair_idx - 1
        np.add.at(
            shared.ravel(),
            rows[row_view_idx] * shared.shape[1] + columns[col_view_idx],
            1,
        )


def _top_pairs_per_title(
    title, audience, other, other_audience, shared, limit: int, measure: Callable
) -> pa.Table:
    """Return the ``limit`` most similar candidate pairs per title, excluding self-pairs."""
    similarity = measure(shared, audience, other_audience)
    order = np.lexsort((other, -similarity, title))
    order = order[title[order] != other[order]]
    sorted_titles = title[order]
    top_idx = order[
        np.arange(len(order)) - sorted_titles.searchsorted(sorted_titles) < limit
    ]
    columns = [title[top_idx], other[top_idx], shared[top_idx], similarity[top_idx]]
    return pa.table(columns, names=["title", "other", "shared_users", "similarity"])
