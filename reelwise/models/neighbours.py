"""Item-based collaborative filtering on the residuals of the bias model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, count, inline, struct

from reelwise.models.bias import BiasModel
from reelwise.models.fitting import fit_model
from reelwise.operators.lookups import lookup
from reelwise.operators.similarity import nearest_movies
from reelwise.sources.folders import materialize
from reelwise.sources.tables import USER_MOVIE_KEY

N_NEIGHBOURS = 10
MIN_COMMON_RATERS = 5
# Added to the sum of similarities, so a single weakly similar neighbour barely shifts a prediction.
DAMPING = 1.0


@dataclass(frozen=True)
class NeighbourModel:
    """Item-based k-nearest-neighbours model on top of a bias baseline.

    ``residuals`` has one row per user and rated movie; ``neighbours`` holds similar movie pairs.
    """

    baseline: BiasModel
    residuals: DataFrame
    neighbours: DataFrame

    def predict(self, requests: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``n_neighbours``, the number of neighbours the user has rated.

        The baseline prediction, in which unseen ids have zero effect, is adjusted by the user's
        residuals for those neighbours, weighted by similarity.
        """
        neighbour_lists = self.neighbours.groupBy("movie_id").agg(
            collect_list(struct("neighbour_id", "similarity")).alias("neighbours")
        )
        request_keys = requests.select(*USER_MOVIE_KEY).dropna().distinct()
        weighted_sum = F.sum(col("similarity") * col("residual"))
        adjustments = (
            lookup(request_keys, materialize(neighbour_lists), "movie_id", how="inner")
            .select(*USER_MOVIE_KEY, inline("neighbours"))
            .join(
                self.residuals.withColumnRenamed("movie_id", "neighbour_id"),
                ["user_id", "neighbour_id"],
            )
            .groupBy(*USER_MOVIE_KEY)
            .agg(
                count("*").cast("int").alias("n_neighbours"),
                (weighted_sum / (DAMPING + F.sum("similarity"))).alias("adjustment"),
            )
        )
        with_adjustments = lookup(requests, materialize(adjustments), *USER_MOVIE_KEY)
        return (
            self.baseline.predict(with_adjustments, unseen_as_zero=True)
            .fillna(0, ["n_neighbours", "adjustment"])
            .withColumn("prediction", col("prediction") + col("adjustment"))
            .drop("adjustment")
        )


def fit_neighbours(
    ratings: DataFrame,
    k: int = N_NEIGHBOURS,
    min_common_raters: int = MIN_COMMON_RATERS,
) -> NeighbourModel:
    """Fit a bias baseline and find each movie's ``k`` nearest neighbours by residual similarity."""
    baseline = fit_model(ratings)
    mean_ratings = ratings.groupBy(*USER_MOVIE_KEY).agg(avg("rating").alias("rating"))
    residuals = materialize(baseline.residuals(mean_ratings).drop("rating"))
    return NeighbourModel(
        baseline, residuals, nearest_movies(residuals, "residual", k, min_common_raters)
    )
