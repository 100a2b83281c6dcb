"""Test that block-wise fits are independent of partitioning and keep shuffle volume low."""

from dataclasses import replace

import pytest
from reelwise.models.backfitting import backfit
from reelwise.models.fitting import PREPARED, fit_model
from reelwise.models.genres import GenreResiduals
from reelwise.models.joint import fit_jointly
from reelwise.operators import blocks
from reelwise.operators.features import extract_movie_features
from reelwise.sources.tables import read_history, read_movies
from tests.support import assert_same_rows, measure_shuffle_bytes

N_RATINGS = 200_000


@pytest.fixture
def ratings(shuffling_spark):
    return shuffling_spark.range(N_RATINGS, numPartitions=2).selectExpr(
        "pmod(xxhash64(id), 500) AS user_id",
        "pmod(xxhash64(id, 1), 200) AS movie_id",
        "pmod(hash(id), 11) / 2 AS rating",
        "1500000000 + 100 * id AS ts",
    )


@pytest.fixture
def catalog(shuffling_spark):
    return shuffling_spark.range(200, numPartitions=1).selectExpr(
        "id AS movie_id",
        "concat('A|', id % 5) AS genres",
        "int(1990 + id % 7) AS release_year",
    )


def shuffle_bytes_per_rating(ratings, action):
    return measure_shuffle_bytes(ratings.sparkSession, action) / N_RATINGS


def assert_block_count_invariant(spark, data_dir, monkeypatch, fit):
    """Assert that a one-block fit equals a three-block fit with two hot keys split across blocks."""
    history = read_history(spark, data_dir)
    catalog = extract_movie_features(read_movies(spark, data_dir))
    expected = fit(history, catalog).toArrow()

    def find_hot_keys(df):
        return [row[0] for row in df.groupBy("_key").count().orderBy("count").tail(2)]

    monkeypatch.setattr(blocks, "BLOCK_RATINGS", history.count() // 3 + 1)
    monkeypatch.setattr(blocks, "PAGE_BLOCKS", 2)
    monkeypatch.setattr(blocks, "PARCEL_ROWS", 25)
    monkeypatch.setattr(blocks, "KEY_RATINGS", 0)
    monkeypatch.setattr(blocks, "_frequent_keys", find_hot_keys)
    assert_same_rows(fit(history, catalog), expected)


def test_bias_fit_shuffles_ratings_once(ratings, catalog):
    assert shuffle_bytes_per_rating(ratings, lambda: fit_model(ratings, catalog)) < 8


def test_bias_model_is_independent_of_block_count(spark, awkward_dir, monkeypatch):
    def fit(history, catalog):
        return fit_model(history, catalog).as_table()

    assert_block_count_invariant(spark, awkward_dir, monkeypatch, fit)


def test_prepared_rows_allow_different_genres_for_same_movie(ratings):
    prepared_df = ratings.limit(900).selectExpr(
        "*", "string(ts % 3) AS genres", "2000 AS release_year", "1 AS review_delay"
    )
    assert [
        row.n for row in fit_model(prepared_df, PREPARED).effects["genres"].collect()
    ] == [300] * 3


def test_backfitting_passes_do_not_shuffle_ratings(ratings, catalog):
    assert (
        shuffle_bytes_per_rating(ratings, lambda: backfit(ratings, catalog, n_passes=2))
        < 8
    )


def test_backfitting_is_independent_of_block_count(spark, awkward_dir, monkeypatch):
    def fit(history, catalog):
        return backfit(history, catalog, n_passes=2)[0].as_table()

    assert_block_count_invariant(spark, awkward_dir, monkeypatch, fit)


def test_joint_iterations_do_not_shuffle_ratings(ratings, folder):
    folder = replace(folder, spark=ratings.sparkSession)
    assert shuffle_bytes_per_rating(ratings, lambda: fit_jointly(ratings, folder)) < 8


def test_user_genre_residuals_are_aggregated_within_partitions(ratings, catalog):
    residuals = GenreResiduals(ratings, catalog, fit_model(ratings))
    assert (
        shuffle_bytes_per_rating(
            ratings, lambda: residuals.by_user_and_genre().collect()
        )
        < 8
    )


def test_block_lookup_shuffles_less_than_half_as_much_as_join(ratings, catalog):
    def shuffle_cost(build_df):
        return shuffle_bytes_per_rating(
            ratings, lambda: build_df().write.save(format="noop", mode="append")
        )

    lookup_cost = shuffle_cost(
        lambda: blocks.lookup_in_blocks(ratings, catalog, "movie_id")
    )
    assert (
        lookup_cost
        < shuffle_cost(lambda: ratings.join(catalog, "movie_id", "left")) / 2
    )


@pytest.mark.parametrize("listed", ["true", "false"])
def test_block_lookup_matches_left_join(
    shuffling_spark, awkward_dir, monkeypatch, listed
):
    history = read_history(shuffling_spark, awkward_dir)
    ratings_df = history.union(history.selectExpr("user_id", "NULL", "rating", "ts"))
    movies_df = read_movies(shuffling_spark, awkward_dir).where(listed)
    hot_keys = [None, history.first().movie_id]
    monkeypatch.setattr(blocks, "BLOCK_RATINGS", ratings_df.count() // 3)
    monkeypatch.setattr(blocks, "RESULT_ROWS", 25)
    monkeypatch.setattr(blocks, "KEY_RATINGS", 0)
    monkeypatch.setattr(blocks, "_frequent_keys", lambda _: hot_keys)
    actual_df = blocks.lookup_in_blocks(ratings_df, movies_df, "movie_id")
    assert_same_rows(
        actual_df,
        ratings_df.join(movies_df, "movie_id", "left").select(*actual_df.columns),
    )
