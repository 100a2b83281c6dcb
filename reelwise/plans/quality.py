"""Data profiling and quality checks. Unless noted, rows with null ratings are included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    lit,
    nanvl,
    struct,
    when,
)

from reelwise.functions.dates import review_delay, review_year
from reelwise.functions.stars import is_finite, is_on_scale
from reelwise.functions.statistics import sum_or_zero
from reelwise.operators.features import extract_movie_features, explode_genres
from reelwise.operators.lookups import lookup
from reelwise.operators.profiles import profile_columns
from reelwise.operators.summaries import movie_year_totals, find_duplicate_titles
from reelwise.operators.unions import union_all
from reelwise.sources.folders import materialize
from reelwise.sources.tables import (
    read_history,
    read_movies,
    read_table,
    filter_finite_ratings,
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, missing count and exact distinct count per column of the joined ratings."""
    ratings = read_table(spark, data_dir, "ratings").withColumns(
        {"rating": nanvl("rating", lit(None)), "n_ratings": lit(1)}
    )
    rated_movies = _read_rated_movies(spark, data_dir)
    column_sources = {
        **dict.fromkeys(["user_id", "movie_id", "rating", "ts"], ratings),
        **dict.fromkeys(["title", "genres"], rated_movies),
    }
    return profile_columns(column_sources)


def rating_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each data quality check. A row may fail several checks."""
    ratings = read_table(spark, data_dir, "ratings")
    rating = col("rating")
    grouped_counts = (
        ratings.groupBy(
            "movie_id",
            review_year(col("ts")).alias("review_year"),
            when(is_finite(rating), is_on_scale(rating)).alias("on_scale"),
        )
        .count()
        .join(
            extract_movie_features(read_movies(spark, data_dir)).withColumn(
                "listed", lit(True)
            ),
            "movie_id",
            "left",
        )
    )
    failure_conditions = {
        "missing_rating": col("on_scale").isNull(),
        "off_scale": ~col("on_scale"),
        "missing_ts": col("review_year").isNull(),
        "unknown_movie": col("listed").isNull(),
        "no_release_year": col("release_year").isNull(),
        "before_release": review_delay(col("review_year"), col("release_year")) < 0,
    }
    n_rows = sum_or_zero("count")
    row_checks = grouped_counts.agg(
        n_rows.alias("n_rows"),
        *(
            sum_or_zero(when(condition, col("count"))).alias(name)
            for name, condition in failure_conditions.items()
        ),
    )
    duplicate_checks = (
        distinct_ratings(spark, data_dir)
        .groupBy("user_id", "movie_id")
        .agg(F.sum("n_copies").alias("count"), count("*").alias("n_distinct"))
        .agg(
            n_rows.alias("n_rows"),
            (n_rows - sum_or_zero("n_distinct")).alias("exact_repeat"),
            (n_rows - count("*")).alias("repeated_pair"),
        )
    )
    checks = (
        df.unpivot("n_rows", None, "check_name", "n_failed")
        for df in (row_checks, duplicate_checks)
    )
    return union_all(checks).select("check_name", "n_failed", "n_rows")


def distinct_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the ratings on all columns, adding each row's count as ``n_copies``."""
    ratings = read_table(spark, data_dir, "ratings")
    return ratings.groupBy(*ratings.columns).agg(count("*").alias("n_copies"))


def repeated_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user-movie pairs with multiple finite ratings, with their first and last rating."""
    timestamped_rating = struct("ts", "rating")
    return (
        filter_finite_ratings(distinct_ratings(spark, data_dir))
        .groupBy("user_id", "movie_id")
        .agg(
            F.sum("n_copies").alias("n_rows"),
            count("*").alias("n_distinct"),
            F.min(timestamped_rating).rating.alias("first_rating"),
            F.max(timestamped_rating).rating.alias("last_rating"),
        )
        .where("n_rows > 1")
    )


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles shared by multiple rated movies, which make ``title`` unsafe as a key.

    Titles are matched exactly. Movies missing from the catalog are grouped under a null title.
    """
    return find_duplicate_titles(_read_rated_movies(spark, data_dir))


def duplicate_title_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rated movies that share a title, to tell distinct movies from duplicate records."""
    rated_movies = materialize(
        _read_rated_movies(spark, data_dir).dropna(subset="title")
    )
    return lookup(
        rated_movies, find_duplicate_titles(rated_movies), "title", how="left_semi"
    ).select("movie_id", "title", "genres", "n_ratings")


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct genres of rated movies, with movie and genre combination counts."""
    combination_counts = _read_rated_movies(spark, data_dir).groupBy("genres").count()
    genre_counts = (
        explode_genres(combination_counts)
        .groupBy("genre")
        .agg(F.sum("count").alias("n_movies"), count("*").alias("n_combinations"))
    )
    genre_counts = materialize(genre_counts)
    return genre_counts.withColumn(
        "vocabulary_size", genre_counts.agg(count("*")).scalar()
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List movies missing from the catalog (``unlisted``) or from the ratings (``unrated``)."""
    ratings = read_table(spark, data_dir, "ratings").select("movie_id", "user_id")
    catalog = read_movies(spark, data_dir).withColumn("listed", lit(True))
    status = when(isnull("listed"), "unlisted").when(isnull("n_ratings"), "unrated")
    unmatched = materialize(
        ratings.groupBy("movie_id")
        .agg(count("*").alias("n_ratings"))
        .join(catalog, "movie_id", "full")
        .select("movie_id", status.alias("status"), "title", "n_ratings")
        .dropna(subset="status")
    )
    # Counting distinct users is expensive, so filter to the ratings of unlisted movies first.
    user_counts = (
        lookup(ratings, unmatched.select("movie_id"), "movie_id", how="left_semi")
        .groupBy("movie_id")
        .agg(count_distinct("user_id").alias("n_users"))
    )
    return unmatched.join(user_counts, "movie_id", "left").fillna(
        0, ["n_ratings", "n_users"]
    )


def prerelease_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a movie's finite ratings from before its release year with its later ratings."""
    catalog = extract_movie_features(read_movies(spark, data_dir))
    delay = col("review_delay")

    def build_period_aggregates(name: str, in_period: Column) -> list[Column]:
        n = when(in_period, col("n"))
        total = when(in_period, col("total"))
        return [
            sum_or_zero(n).alias(f"n_{name}"),
            (F.sum(total) / F.sum(n)).alias(f"mean_{name}"),
        ]

    return (
        movie_year_totals(read_history(spark, data_dir), catalog)
        .groupBy("movie_id", "release_year")
        .agg(
            F.min(delay).alias("min_delay"),
            *build_period_aggregates("before", delay < 0),
            *build_period_aggregates("after", delay >= 0),
        )
        .where("min_delay < 0")
    )


def _read_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "ratings")
        .groupBy("movie_id")
        .agg(count("*").alias("n_ratings"))
        .join(read_movies(spark, data_dir), "movie_id", "left")
    )
