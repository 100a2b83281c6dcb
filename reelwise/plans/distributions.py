"""Histograms and smoothed trends, returned as tables for use with any plotting tool."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_date

from reelwise.operators.histograms import (
    fixed_width_histogram,
    histogram,
    log_histogram,
)
from reelwise.operators.smoothing import smooth
from reelwise.operators.summaries import rating_means
from reelwise.operators.unions import union_with_labels
from reelwise.plans.exploration import release_year_stats, review_date_stats
from reelwise.session import map_concurrently
from reelwise.sources.tables import read_history


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings in half-star bins."""
    return fixed_width_histogram(read_history(spark, data_dir), col("rating"))


def movie_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies in 50 bins by mean rating."""
    movie_stats = rating_means(read_history(spark, data_dir), "movie_id")
    return histogram(movie_stats, col("mean_rating")).withColumnRenamed("n", "n_movies")


def user_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users in 50 bins by mean rating."""
    user_stats = rating_means(read_history(spark, data_dir), "user_id")
    return histogram(user_stats, col("mean_rating")).withColumnRenamed("n", "n_users")


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users in 50 log-spaced bins by rating count."""
    user_stats = rating_means(read_history(spark, data_dir), "user_id")
    return log_histogram(user_stats, col("n")).withColumnRenamed("n", "n_users")


def release_year_trend(
    spark: SparkSession, data_dir: str, band: bool = False, student: bool = False
) -> DataFrame:
    """Smooth the mean rating over release years, weighting each year equally."""
    yearly_stats = release_year_stats(spark, data_dir)
    return smooth(
        yearly_stats,
        col("release_year"),
        col("mean_rating"),
        band=band,
        student=student,
    )


def review_date_trend(
    spark: SparkSession, data_dir: str, band: bool = False, student: bool = False
) -> DataFrame:
    """Smooth the daily mean rating over time; ``x`` is in days since 1970-01-01."""
    daily_stats = review_date_stats(spark, data_dir)
    x = unix_date("review_date")
    return smooth(daily_stats, x, col("mean_rating"), band=band, student=student)


def trend_bands(spark: SparkSession, data_dir: str, student: bool = False) -> DataFrame:
    """Return the release year and review date trends with standard errors and 95% confidence bands.

    With ``student``, the bands use the t distribution instead of the normal distribution.
    """
    trend_jobs = {"release_year": release_year_trend, "review_date": review_date_trend}
    trends = map_concurrently(
        spark,
        lambda job: job(spark, data_dir, band=True, student=student),
        trend_jobs.values(),
    )
    return union_with_labels(dict(zip(trend_jobs, trends)), "series").select(
        "series", *trends[0].columns
    )
