"""Approximate aggregations using mergeable sketches, to avoid the shuffle cost of exact results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from reelwise.functions.catalog import genre_list
from reelwise.functions.dates import review_year
from reelwise.functions.statistics import sum_or_zero
from reelwise.operators.lookups import lookup
from reelwise.operators.summaries import rating_means
from reelwise.operators.unions import union_all
from reelwise.sources.tables import read_history, read_movies, read_table
from reelwise.sources.versions import publishing

# HyperLogLog sketches have 2^14 registers: 8 KiB each, with a standard error under 1%.
SKETCH_BITS = 14
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# With this many counters, the error in a movie's count is below 0.035% of the total row count.
FREQUENCY_COUNTERS = 10_000
HEAVY_SHARE = 0.0015


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of users, movies, titles, genre combinations and rated pairs."""
    ratings = read_table(spark, data_dir, "ratings")
    rating_stats = ratings.agg(
        count("*").alias("n_rows"),
        _estimate_distinct_count("user_id").alias("users"),
        _estimate_distinct_count("user_id", "movie_id").alias("pairs"),
    )
    movie_stats = (
        ratings.groupBy("movie_id")
        .count()
        .join(read_movies(spark, data_dir), "movie_id", "left")
        .agg(
            sum_or_zero("count").alias("n_rows"),
            count("*").alias("movies"),
            _estimate_distinct_count("title").alias("titles"),
            _estimate_distinct_count("genres").alias("combinations"),
        )
    )
    measures = (
        df.unpivot("n_rows", None, "measure", "estimate")
        for df in (rating_stats, movie_stats)
    )
    return union_all(measures).select("measure", "n_rows", "estimate")


def approx_genre_audience(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write yearly HLL sketches per genre and estimate yearly and cumulative distinct users."""
    genres = read_movies(spark, data_dir).select(
        "movie_id", genre_list(col("genres")).alias("genre_list")
    )
    sketches = (
        lookup(
            read_history(spark, data_dir).dropna(subset="ts"),
            genres,
            "movie_id",
            how="inner",
        )
        .withColumn("review_year", review_year(col("ts")))
        .withColumn("genre", explode("genre_list"))
        .groupBy("genre", "review_year")
        .agg(
            count("*").alias("n"), hll_sketch_agg("user_id", SKETCH_BITS).alias("users")
        )
    )
    cumulative_window = Window.partitionBy("genre").orderBy("review_year")
    with publishing(spark, output_dir, "audience") as folder:
        return folder.write("sketches", sketches).select(
            "genre",
            "review_year",
            "n",
            hll_sketch_estimate("users").alias("users_in_year"),
            hll_sketch_estimate(hll_union_agg("users").over(cumulative_window)).alias(
                "users_to_date"
            ),
        )


def approx_profile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of rating count and mean rating, across users and across movies."""
    history = read_history(spark, data_dir)
    values = union_all(
        rating_means(history, f"{entity}_id")
        .selectExpr(f"double(n) AS {entity}_count", f"mean_rating AS {entity}_mean")
        .unpivot([], None, "measure", "value")
        for entity in ("user", "movie")
    )
    estimates = percentile_approx(
        "value", [pct / 100 for pct in PERCENTILES], QUANTILE_ACCURACY
    )
    percentile_map = map_from_arrays(lit(list(PERCENTILES)), "estimates")
    return (
        values.groupBy("measure")
        .agg(count("*").alias("n_ids"), estimates.alias("estimates"))
        .select("measure", "n_ids", explode(percentile_map).alias("pct", "estimate"))
        .select("measure", "pct", "n_ids", "estimate")
    )


def approx_heavy_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter movies in a single pass using a frequent-items sketch.

    Every movie with at least 0.2% of the rows is reported, and none with less than 0.1%.
    """
    top_k = expr(
        f"approx_top_k(movie_id, {int(2 / HEAVY_SHARE)}, {FREQUENCY_COUNTERS})"
    )
    return (
        read_table(spark, data_dir, "ratings")
        .agg(top_k.alias("top"), count("*").alias("n_total"))
        .select(inline("top").alias("movie_id", "estimate"), "n_total")
        .where(col("estimate") >= HEAVY_SHARE * col("n_total"))
    )


def _estimate_distinct_count(*columns: str) -> Column:
    """Estimate the distinct count of ``columns`` with a HyperLogLog sketch.

    Hashing first lets one sketch cover multiple columns and counts null as a value.
    """
    return hll_sketch_estimate(hll_sketch_agg(xxhash64(*columns), SKETCH_BITS))
