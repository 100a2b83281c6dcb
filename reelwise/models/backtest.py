"""Expanding-window backtest: score each review year with a movie + user model fit on prior years.

All years share one join. A rating is a test row for its own year and a training row for later
years, so a single aggregation per user and test year yields both the user effect and the sums
needed to compute that year's squared errors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    get,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    when,
)

from reelwise.functions.dates import review_year
from reelwise.functions.statistics import shrunk_mean
from reelwise.models.fitting import DEFAULT_LAMBDA
from reelwise.operators.lookups import colocate_by_user, lookup
from reelwise.operators.summaries import rating_totals
from reelwise.sources.folders import materialize


def backtest_by_year(ratings: DataFrame, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """Return row counts, model RMSE and mean-only RMSE for each ``review_year`` after the first."""
    rows = (
        ratings.dropna(subset="ts")
        .withColumn("year", review_year(col("ts")))
        .drop("ts")
    )
    movie_year_totals = materialize(rating_totals(rows, "movie_id", "year"))
    test_years = _BacktestYears(movie_year_totals)
    movies = _fit_movie_effects(movie_year_totals, test_years, lam)
    rows = test_years.spread(colocate_by_user(lookup(rows, movies, "movie_id"), movies))

    is_train = col("year") < col("review_year")
    deviation = col("rating") - col("mu")
    residual = deviation - get("effects", "test")
    is_scorable = ~is_train & residual.isNotNull()
    user_stats = rows.groupBy("user_id", "review_year").agg(
        count_if(is_train).alias("n_train"),
        count_if(~is_train).alias("n_test"),
        shrunk_mean(F.sum(when(is_train, residual)), count_if(is_train), lam).alias(
            "effect"
        ),
        count_if(is_scorable).alias("n"),
        F.sum(when(is_scorable, residual)).alias("residuals"),
        F.sum(when(is_scorable, residual * residual)).alias("squared_residuals"),
        F.sum(when(is_scorable, deviation * deviation)).alias("squared_deviations"),
    )

    # Users with no earlier ratings have a null effect, so their rows are not scored.
    has_user_effect = col("effect").isNotNull()
    n_scored = F.sum(when(has_user_effect, col("n")).otherwise(0))
    model_sse = expr(
        "sum(squared_residuals - 2 * effect * residuals + n * effect * effect)"
    )
    mean_only_sse = F.sum(when(has_user_effect, col("squared_deviations")))
    return user_stats.groupBy("review_year").agg(
        F.sum("n_train").alias("n_train"),
        F.sum("n_test").alias("n_test"),
        n_scored.alias("n_scored"),
        sqrt(F.abs(model_sse) / n_scored).alias("rmse"),
        sqrt(mean_only_sse / n_scored).alias("mean_only_rmse"),
    )


class _BacktestYears:
    """Test years in descending order, each with the mean rating over all prior years."""

    def __init__(self, totals: DataFrame):
        self.years: list[int] = []
        self.means: list[float] = []
        running_count, running_total = 0, 0.0
        # Safe to collect: there is only one row per calendar year.
        yearly_totals = totals.groupBy("year").agg(F.sum("n"), F.sum("total")).collect()
        for year, n, total in sorted(yearly_totals):
            if running_count:
                self.years.insert(0, year)
                self.means.insert(0, running_total / running_count)
            running_count = running_count + n
            running_total = running_total + total

    def spread(self, rows: DataFrame) -> DataFrame:
        """Explode each row into one row per test year at or after its own ``year``.

        Adds ``test`` (the index of the test year), ``review_year`` and ``mu``.
        """
        years = lit(self.years).cast("array<int>")
        means = lit(self.means).cast("array<double>")
        return (
            rows.select("*", posexplode(years).alias("test", "review_year"))
            .where("review_year >= year")
            .withColumn("mu", get(means, "test"))
        )


def _fit_movie_effects(
    totals: DataFrame, test_years: _BacktestYears, lam: float
) -> DataFrame:
    """Return an ``effects`` array per movie, indexed by test year (newest first).

    The array omits the trailing test years for which the movie has no prior ratings.
    """
    effect = shrunk_mean(expr("sum(total - n * mu)"), F.sum("n"), lam)
    return materialize(
        test_years.spread(totals)
        .where("year < review_year")
        .groupBy("movie_id", "test")
        .agg(effect.alias("effect"))
        .groupBy("movie_id")
        .agg(sort_array(collect_list(struct("test", "effect"))).effect.alias("effects"))
    )
