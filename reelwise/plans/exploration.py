"""Exploratory rating statistics by movie, user, genre and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    log10,
    stddev_samp,
    year,
)

from reelwise.functions.catalog import has_genre
from reelwise.functions.dates import nearest_day, nearest_week, review_year
from reelwise.operators import summaries
from reelwise.operators.features import enrich, extract_movie_features, explode_genres
from reelwise.operators.lookups import lookup
from reelwise.operators.ordering import FrequencyTable
from reelwise.operators.sampling import QUARTILES
from reelwise.operators.summaries import (
    pooled_mean_aggregates,
    rating_means,
    rating_totals,
)
from reelwise.operators.unions import union_with_labels
from reelwise.session import map_concurrently
from reelwise.sources.folders import materialize
from reelwise.sources.tables import read_history, read_movies, read_table


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, exact quartiles and share of whole-star ratings."""
    history = read_history(spark, data_dir).select("rating")
    quartiles = FrequencyTable(history, ["rating"]).quantiles(QUARTILES)
    values = [quartile.value for quartile in quartiles] or [None] * len(QUARTILES)
    names = ["min_rating", "q1", "q2", "q3", "max_rating"]
    return history.agg(
        count("*").alias("n"),
        avg("rating").alias("mean_rating"),
        stddev_samp("rating").alias("sd"),
        *(lit(value).cast("double").alias(name) for name, value in zip(names, values)),
        avg((col("rating") % 1 == 0).cast("double")).alias("whole_share"),
    )


def movie_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title, rating count and mean rating of each rated movie."""
    return (
        rating_means(read_history(spark, data_dir), "movie_id")
        .join(read_movies(spark, data_dir), "movie_id", "left")
        .select("movie_id", "title", "n", "mean_rating")
    )


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, distinct movie count and mean rating per user."""
    return (
        read_history(spark, data_dir)
        .groupBy("user_id")
        .agg(
            count("*").alias("n"),
            count_distinct("movie_id").alias("n_movies"),
            avg("rating").alias("mean_rating"),
        )
    )


def genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank individual genres by rating count, with mean, standard deviation and standard error."""
    return summaries.rank_genres_by_count(_load_genre_summary(spark, data_dir))


def genre_error_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank individual genres by mean rating, with error bars of +/- two standard errors."""
    return summaries.rank_genres_by_mean(_load_genre_summary(spark, data_dir))


def genre_ratings_extract(
    spark: SparkSession, data_dir: str, genre: str = "Noir"
) -> DataFrame:
    """Return all rating rows for movies tagged with ``genre`` (exact match)."""
    movies = read_movies(spark, data_dir).where(has_genre(col("genres"), genre))
    return lookup(
        read_table(spark, data_dir, "ratings"), movies, "movie_id", how="inner"
    )


def genre_combination_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating, movie and user counts and mean rating per ``genres`` value, including null."""
    movie_genres = read_movies(spark, data_dir).select("movie_id", "genres")
    history = read_history(spark, data_dir)
    rating_stats = (
        rating_totals(history, "movie_id")
        .join(movie_genres, "movie_id", "left")
        .groupBy("genres")
        .agg(*pooled_mean_aggregates(), count("*").alias("n_movies"))
    )
    user_counts = (
        enrich(history, movie_genres)
        .groupBy(col("genres").alias("combination"))
        .agg(count_distinct("user_id").alias("n_users"))
    )
    return rating_stats.join(user_counts, expr("genres <=> combination")).select(
        "genres", "n", "n_movies", "n_users", "mean_rating"
    )


def genre_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's yearly share of ratings and mean rating, with prior-year values."""
    dated_ratings = read_history(spark, data_dir).dropna(subset="ts")
    combination_totals = materialize(
        summaries.movie_year_totals(
            dated_ratings, extract_movie_features(read_movies(spark, data_dir))
        )
        .groupBy("genres", "review_year")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    )
    yearly_counts = combination_totals.groupBy("review_year").agg(
        F.sum("n").alias("n_in_year")
    )
    genre_year_stats = (
        explode_genres(combination_totals)
        .groupBy("genre", "review_year")
        .agg(*pooled_mean_aggregates())
    )
    share = col("n") / col("n_in_year")
    previous_year_window = (
        Window.partitionBy("genre").orderBy("review_year").rangeBetween(-1, -1)
    )
    return lookup(genre_year_stats, yearly_counts, "review_year").select(
        "genre",
        "review_year",
        "n",
        share.alias("share"),
        "mean_rating",
        F.max(share).over(previous_year_window).alias("previous_share"),
        F.max("mean_rating").over(previous_year_window).alias("previous_mean"),
    )


def release_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count (raw and log10), movie count and mean rating per release year."""
    return (
        rating_totals(read_history(spark, data_dir), "movie_id")
        .join(extract_movie_features(read_movies(spark, data_dir)), "movie_id", "left")
        .groupBy("release_year")
        .agg(*pooled_mean_aggregates(), count("*").alias("n_movies"))
        .select(
            "release_year", "n", log10("n").alias("log10_n"), "n_movies", "mean_rating"
        )
    )


def review_date_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating per date, rounded to the nearest UTC midnight."""
    review_date = nearest_day(col("ts")).alias("review_date")
    return rating_means(read_history(spark, data_dir), review_date)


def review_week_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating per week, rounded to the nearest Sunday.

    ``n_year_shifted`` counts the ratings that this rounding moves into a different year.
    """
    week = nearest_week(col("ts"))
    return (
        read_history(spark, data_dir)
        .groupBy(week.alias("review_week"))
        .agg(
            count("*").alias("n"),
            avg("rating").alias("mean_rating"),
            count_if(year(week) != review_year(col("ts"))).alias("n_year_shifted"),
        )
    )


def review_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count (raw and log10) and mean rating by years since release."""
    catalog = extract_movie_features(read_movies(spark, data_dir))
    return (
        summaries.movie_year_totals(read_history(spark, data_dir), catalog)
        .groupBy("review_delay")
        .agg(*pooled_mean_aggregates())
        .select("review_delay", "n", log10("n").alias("log10_n"), "mean_rating")
    )


def rating_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative share of ratings by user and movie percentile, most active first."""
    history = read_history(spark, data_dir)
    key_cols = {"user": "user_id", "movie": "movie_id"}
    band_dfs = map_concurrently(
        spark,
        lambda side: summaries.compute_concentration(history, key_cols[side]),
        key_cols,
    )
    return union_with_labels(dict(zip(key_cols, band_dfs)), "side").selectExpr(
        "side",
        "band AS percent_band",
        "n_ids",
        "n AS n_ratings",
        "mean_rating",
        "cumulative_share",
    )


def _load_genre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.genre_summary(
        read_history(spark, data_dir), read_movies(spark, data_dir)
    )
