"""Rating counts and means per key.

Movie-level statistics are aggregated per movie before the catalogue join. This avoids joining
individual ratings and prevents data skew from popular movies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    sqrt,
    var_pop,
)

from reelwise.functions.catalog import NO_GENRES
from reelwise.functions.dates import review_year
from reelwise.functions.stars import nearest_step
from reelwise.functions.statistics import (
    count_distinct_with_null,
    pooled_sd,
    round_ranking_score,
)
from reelwise.operators.features import explode_genres, with_review_delay
from reelwise.operators.ordering import with_row_number

# Half-width of the error bars, in standard errors.
ERROR_BAR_WIDTH = 2


def rating_means(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the count ``n`` and ``mean_rating`` per key."""
    return ratings.groupBy(*keys).agg(
        count("*").alias("n"), avg("rating").alias("mean_rating")
    )


def rating_totals(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the count ``n`` and rating sum ``total`` per key, which can be re-aggregated."""
    return ratings.groupBy(*keys).agg(
        count("*").alias("n"), F.sum("rating").alias("total")
    )


def pooled_mean_aggregates() -> list[Column]:
    """Return aggregate expressions that roll ``rating_totals`` up to ``n`` and ``mean_rating``."""
    return [F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mean_rating")]


def movie_year_totals(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return totals per movie and review year with parsed catalogue columns and ``review_delay``."""
    totals = rating_totals(
        ratings, "movie_id", review_year(col("ts")).alias("review_year")
    )
    return with_review_delay(totals.join(catalog, "movie_id", "left"))


def genre_summary(ratings: DataFrame, movies: DataFrame | None = None) -> DataFrame:
    """Return ``n``, ``mean_rating``, ``sd`` and ``se`` per individual genre.

    A rating counts towards each of its movie's genres. ``movies`` is required unless ``ratings``
    already has a ``genres`` column.
    """
    partial_stats = ratings.groupBy("genres" if movies is None else "movie_id").agg(
        count("*").alias("n"),
        F.sum("rating").alias("total"),
        (var_pop("rating") * count("*")).alias("squared_deviations"),
    )
    if movies is not None:
        partial_stats = partial_stats.join(movies, "movie_id")
    return _pool_genre_stats(explode_genres(partial_stats))


def merge_genre_summaries(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two ``genre_summary`` results into the summary of their combined ratings."""
    return _pool_genre_stats(
        left.unionByName(right).selectExpr(
            "genre",
            "n",
            "n * mean_rating AS total",
            "zeroifnull((n - 1) * sd * sd) AS squared_deviations",
        )
    )


def _pool_genre_stats(partial_stats: DataFrame) -> DataFrame:
    sd = pooled_sd(col("n"), col("total"), col("squared_deviations"))
    pooled = partial_stats.groupBy("genre").agg(
        *pooled_mean_aggregates(), sd.alias("sd")
    )
    return pooled.withColumn("se", col("sd") / sqrt("n"))


def rank_genres_by_count(summary: DataFrame) -> DataFrame:
    """Rank a ``genre_summary`` by descending rating count, with the rank in ``place``."""
    ranked = with_row_number(summary, [desc("n"), "genre"], "place")
    return ranked.select(
        "genre", col("place").cast("int"), "n", "mean_rating", "sd", "se"
    )


def rank_genres_by_mean(summary: DataFrame) -> DataFrame:
    """Rank a ``genre_summary`` by ascending mean, with error bars and excluding ``NO_GENRES``."""
    mean = col("mean_rating")
    margin = ERROR_BAR_WIDTH * col("se")
    genres = summary.where(col("genre") != NO_GENRES)
    return with_row_number(
        genres, [round_ranking_score(mean), "genre"], "place"
    ).select(
        "genre",
        col("place").cast("int"),
        "mean_rating",
        (mean - margin).alias("low"),
        (mean + margin).alias("high"),
    )


def dimension_summaries(features: DataFrame) -> dict[str, DataFrame]:
    """Aggregate the output of ``build_feature_table`` into tables for the exploratory plots.

    Each table starts with its key column, followed by ``n`` and ``mean_rating``.
    """
    stars = (nearest_step(col("rating")) / 2).cast("decimal(20, 1)")
    return {
        "rating": rating_means(features, stars.alias("stars")),
        "movie": rating_means(features, "movie_id"),
        "user": rating_means(features, "user_id"),
        "genre": genre_summary(features),
        "release_year": rating_means(features, "release_year"),
        "review_date": rating_means(features, "review_date"),
        "review_delay": rating_means(features, "review_delay"),
    }


def split_sizes(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count rows and distinct users, movies, titles, genre combinations and genres per split."""
    movie_counts = (
        ratings.groupBy("split", "movie_id")
        .agg(count("*").alias("n"))
        .join(movies, "movie_id", "left")
    )
    sizes = movie_counts.groupBy("split").agg(
        F.sum("n").alias("n_rows"),
        count("*").alias("n_movies"),
        count_distinct_with_null(col("title")).alias("n_titles"),
        count_distinct_with_null(col("genres")).alias("n_combinations"),
    )
    user_counts = ratings.groupBy("split").agg(
        count_distinct("user_id").alias("n_users")
    )
    genre_counts = (
        explode_genres(movie_counts)
        .groupBy("split")
        .agg(count_distinct("genre").alias("n_genres"))
    )
    return (
        sizes.join(user_counts, "split")
        .join(genre_counts, "split", "left")
        .fillna(0, "n_genres")
        .select(
            "split",
            "n_rows",
            "n_users",
            "n_movies",
            "n_titles",
            "n_combinations",
            "n_genres",
        )
    )


def find_duplicate_titles(movies: DataFrame) -> DataFrame:
    """Return titles that occur more than once in ``movies``, with their count ``n_movies``."""
    return (
        movies.groupBy("title").agg(count("*").alias("n_movies")).where("n_movies > 1")
    )


def compute_concentration(
    ratings: DataFrame, key: str, n_bands: int = 100
) -> DataFrame:
    """Bucket ``key`` values into equal-sized bands by descending frequency and summarize each."""
    ranked = with_row_number(rating_totals(ratings, key), [desc("n"), key], "rank")
    n_ids, n_rows = ranked.agg(count("*"), F.sum("n")).first()
    band = expr(f"(rank * {n_bands} - 1) div {max(n_ids, 1)} + 1").cast("int")
    # An unpartitioned window is safe here because there is only one row per band.
    cumulative_window = Window.orderBy("band")
    return (
        ranked.groupBy(band.alias("band"))
        .agg(count("*").alias("n_ids"), *pooled_mean_aggregates())
        .withColumn(
            "cumulative_share", F.sum("n").over(cumulative_window) / lit(n_rows)
        )
    )
