"""Test the tiled nearest-neighbour search against a dense matrix product."""

import numpy as np
import pyarrow as pa
import pytest

from reelwise.operators import panels, similarity
from reelwise.sources.tables import create_literal_df
from tests.support import assert_same_rows, measure_shuffle_bytes

K = 4
FIRST_ID = 5_000_000_000


def make_rating_matrix() -> np.ndarray:
    """Return a user-movie matrix (NaN if unrated) with edge cases in the first rows and columns."""
    rng = np.random.default_rng(5)
    matrix = rng.normal(size=(60, 45))
    rated = rng.random(matrix.shape) < 0.25
    rated[:2], rated[:, :2] = True, True
    matrix = np.where(rated, matrix, np.nan)
    matrix[:, 2] *= 0
    matrix[:, 3:9] = matrix[:, [9]]
    matrix[3:, 10] = np.nan
    return matrix


def make_vectors_df(spark, matrix):
    rows = [
        (u, FIRST_ID + m, matrix[u, m])
        for u, m in np.argwhere(~np.isnan(matrix)).tolist()
    ]
    return create_literal_df(
        spark, rows, "user_id bigint, movie_id bigint, value double"
    )


def dense_neighbours(matrix: np.ndarray, min_common: int) -> pa.Table:
    rated = (~np.isnan(matrix)).astype(int)
    filled = np.nan_to_num(matrix)
    normalized = filled / np.maximum(np.linalg.norm(filled, axis=0), 1e-300)
    n_common = rated.T @ rated
    cosine = normalized.T @ normalized
    rows = []
    for movie in range(matrix.shape[1]):
        candidates = np.flatnonzero(
            (n_common[movie] >= min_common) & (cosine[movie] > 0)
        )
        ranked = sorted(
            (-round(cosine[movie, j], 9), j) for j in candidates if j != movie
        )
        rows += [
            (
                FIRST_ID + movie,
                np.int32(rank),
                FIRST_ID + j,
                n_common[movie, j],
                cosine[movie, j],
            )
            for rank, (_, j) in enumerate(ranked[:K], start=1)
        ]
    column_names = ["movie_id", "place", "neighbour_id", "n_common", "similarity"]
    return pa.table(list(map(list, zip(*rows))), column_names)


@pytest.mark.parametrize(
    ("min_common", "limits"),
    [
        (5, {}),
        (1, {}),
        (5, {"CHUNK_PRODUCTS": 20, "CHUNK_COPIES": 20, "DENSE_CELLS": 0}),
        (5, {"TILE_ENTRIES": 30}),
        (5, {"POPULAR_ENTRIES": 17}),
        (5, {"POPULAR_ENTRIES": 0}),
    ],
    ids=[
        "usual",
        "no minimum",
        "sparse chunks",
        "small tiles",
        "some popular",
        "all popular",
    ],
)
def test_neighbours_are_exact(spark, monkeypatch, min_common, limits):
    for name, limit in limits.items():
        monkeypatch.setattr(similarity, name, limit)
    matrix = make_rating_matrix()
    actual = similarity.nearest_movies(
        make_vectors_df(spark, matrix), "value", K, min_common
    )
    assert_same_rows(actual, dense_neighbours(matrix, min_common))


def test_tile_assignment_batches_multiple_users_per_row(spark):
    entries = spark.range(6000).selectExpr(
        "id div 12 user_id", "id % 12 movie_id", "1d weight"
    )
    batches = similarity._assign_blocks_to_tiles(entries, n_blocks=2).collect()
    assert sum(len(batch.weights) for batch in batches) == 2 * 6000
    assert len(batches) <= 16


def test_no_neighbours_when_each_user_rates_one_movie(spark):
    matrix = np.where(np.arange(30)[:, None] % 3 == np.arange(3), 1.0, np.nan)
    assert (
        similarity.nearest_movies(make_vectors_df(spark, matrix), "value", K, 1).count()
        == 0
    )


def test_movie_and_user_skew_does_not_generate_all_pairs(shuffling_spark, monkeypatch):
    monkeypatch.setattr(similarity, "TILE_ENTRIES", 5000)
    monkeypatch.setattr(similarity, "POPULAR_ENTRIES", 60)
    rng = np.random.default_rng(8)
    rated = rng.random((80, 1000)) < 0.25
    rated[0, 3:], rated[2:, 0] = True, True
    matrix = np.where(rated, rng.normal(size=rated.shape), np.nan)
    vectors = make_vectors_df(shuffling_spark, matrix)

    assert_same_rows(
        similarity.nearest_movies(vectors, "value", K, 5), dense_neighbours(matrix, 5)
    )
    n_co_rated = np.count_nonzero(rated.T @ rated)
    assert (
        similarity.compute_candidate_links(vectors, "value", K, 5).count()
        < n_co_rated / 10
    )


@pytest.mark.parametrize("panel_movies", [128, 24])
def test_many_popular_movies_use_panel_multiplication(
    shuffling_spark, monkeypatch, panel_movies
):
    monkeypatch.setattr(similarity, "POPULAR_ENTRIES", 50)
    monkeypatch.setattr(similarity, "TILE_ENTRIES", 2000)
    monkeypatch.setattr(panels, "PANEL_MOVIES", panel_movies)
    monkeypatch.setattr(panels, "CHUNK_ENTRIES", 100)
    rng = np.random.default_rng(9)
    densities = rng.permutation([0.7] * 200 + [0.15] * 700)
    rated = rng.random((150, 900)) < densities
    matrix = np.where(rated, rng.normal(size=rated.shape), np.nan)
    popular_indices = np.flatnonzero(densities > 0.5)
    matrix[:, popular_indices[::25]] = matrix[:, popular_indices[[1]]]
    assert np.count_nonzero(rated.sum(axis=0) > 50) == 200
    vectors = make_vectors_df(shuffling_spark, matrix)
    link_counts = []
    original_fn = panels.links_with_popular

    def links_spy(entries, movies, *args):
        assert movies.where("is_popular").count() == 200
        links = original_fn(entries, movies, *args)
        link_counts.append(links.count())
        return links

    monkeypatch.setattr(similarity, "links_with_popular", links_spy)
    assert_same_rows(
        similarity.nearest_movies(vectors, "value", K, 5), dense_neighbours(matrix, 5)
    )
    assert link_counts[0] < (2 * 200 * 700 + 200**2) / 6


def test_movie_is_popular_only_with_many_raters_in_one_tile(spark, monkeypatch):
    monkeypatch.setattr(similarity, "POPULAR_ENTRIES", 60)
    one_time_user_entries = spark.range(100).selectExpr(
        "id user_id", "-1L movie_id", "100 n"
    )
    active_user_entries = spark.range(7000).selectExpr(
        "100 + id % 70 user_id", "id div 70 movie_id", "70 n"
    )
    popular = similarity.find_popular_movies(
        one_time_user_entries.union(active_user_entries)
    )
    assert sorted(row.movie_id for row in popular.collect()) == list(range(100))


def test_shuffle_size_does_not_scale_with_tile_count(spark, monkeypatch):
    vectors = spark.range(60_000).selectExpr(
        "id div 30 user_id", "pmod(hash(id), 6000) movie_id", "hash(id, 1) / 1e9 value"
    )
    vectors = vectors.groupBy("user_id", "movie_id").max("value").toDF(*vectors.columns)

    def measure_search_shuffle(n_blocks):
        monkeypatch.setattr(similarity, "_count_blocks", lambda _: n_blocks)
        find_nearest = similarity.nearest_movies
        return measure_shuffle_bytes(
            spark, lambda: find_nearest(vectors, "value", K, 5).collect()
        )

    assert measure_search_shuffle(n_blocks=8) < 1.25 * measure_search_shuffle(
        n_blocks=2
    )


def test_neighbours_are_exact_across_tile_batches(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_count_blocks", lambda _: 3)
    monkeypatch.setattr(similarity, "WAVE_TILES", 2)
    actual = similarity.nearest_movies(
        make_vectors_df(spark, make_rating_matrix()), "value", K, 5
    )
    assert_same_rows(actual, dense_neighbours(make_rating_matrix(), 5))
