"""Join ratings with the movie catalogue and derive model features.

Titles are parsed before the join, so once per movie rather than once per rating. Ratings of movies
missing from the catalogue are kept, with null features.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, year

from reelwise.functions.catalog import genre_list, release_year, trim_title
from reelwise.functions.dates import nearest_day, review_delay
from reelwise.operators.lookups import lookup

DateRounding = Callable[[Column], Column]

FEATURES_SCHEMA = (
    "user_id bigint, movie_id bigint, rating double, ts bigint, title string, genres string, "
    "review_date date, release_year int, review_delay int"
)


def enrich(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Left join ratings to movies on ``movie_id``."""
    return lookup(ratings, movies, "movie_id")


def clean_catalog(movies: DataFrame) -> DataFrame:
    """Return ``movie_id``, trimmed ``title``, ``genres`` and ``release_year`` for each movie."""
    title = col("title")
    return movies.select(
        "movie_id",
        trim_title(title).alias("title"),
        "genres",
        release_year(title).alias("release_year"),
    )


def extract_movie_features(movies: DataFrame) -> DataFrame:
    """Return the movie features used by the models: ``genres`` and ``release_year``."""
    return clean_catalog(movies).drop("title")


def with_features(
    df: DataFrame, catalog: DataFrame, rounding: DateRounding = nearest_day
) -> DataFrame:
    """Add the parsed catalogue columns, ``review_date`` and ``review_delay``."""
    return with_review_dates(enrich(df, catalog), rounding)


def with_review_dates(df: DataFrame, rounding: DateRounding = nearest_day) -> DataFrame:
    """Add ``review_date`` and ``review_delay``, derived from ``ts`` and ``release_year``."""
    review_date = rounding(col("ts"))
    return df.withColumns(
        {
            "review_date": review_date,
            "review_delay": review_delay(year(review_date), col("release_year")),
        }
    )


def with_review_delay(df: DataFrame) -> DataFrame:
    """Add ``review_delay``, derived from ``review_year`` and ``release_year``."""
    delay = review_delay(col("review_year"), col("release_year"))
    return df.withColumn("review_delay", delay)


def build_feature_table(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the ratings with cleaned title, genres, review date, release year and review delay."""
    feature_cols = ["title", "genres", "review_date", "release_year", "review_delay"]
    return with_features(ratings, clean_catalog(movies)).select(
        *ratings.columns, *feature_cols
    )


def explode_genres(df: DataFrame) -> DataFrame:
    """Explode ``genres`` into one row per ``genre``."""
    return df.withColumn("genre", explode(genre_list(col("genres"))))
