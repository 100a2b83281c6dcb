"""Content-based rating predictions for cold-start movies that have no ratings yet."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    concat_ws,
    explode,
    floor,
    lit,
    zeroifnull,
)

from reelwise.functions.catalog import genre_list
from reelwise.functions.stars import clamp_prediction
from reelwise.models.bias import BiasModel
from reelwise.models.fitting import DEFAULT_LAMBDA, Candidate, fit_model
from reelwise.models.genres import GenreResiduals, build_mean_genre_lookup
from reelwise.models.ridge import fit_ridge_weights
from reelwise.operators.lookups import Dimension, FactTable, lookup
from reelwise.sources.folders import materialize


@dataclass(frozen=True)
class ContentModel:
    """A content-based model whose only movie features are genres and release year.

    The prediction is the sum of the global mean, the user effect, the user's preference for the
    movie's genres, and a movie effect estimated from its genres and release decade.
    """

    baseline: BiasModel
    trait_weights: DataFrame
    tastes: DataFrame

    def predict(self, rows: DataFrame, catalog: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, clamped to the rating scale.

        Unseen users and movies missing from the catalog also get a prediction.
        """
        features = catalog.withColumn("feature", explode(_content_features()))
        movie_effects = (
            lookup(features, self.trait_weights, "feature")
            .groupBy("movie_id", "genres")
            .agg(F.sum("weight").alias("movie_effect"))
        )
        users = self.baseline.effects["user"].selectExpr(
            "user_id", "effect AS user_effect"
        )
        joined = materialize(
            FactTable(rows).lookup(
                Dimension(materialize(movie_effects), ["movie_id"]),
                Dimension(users, ["user_id"]),
            )
        )
        joined = FactTable(joined).lookup(
            build_mean_genre_lookup(joined, self.tastes, "taste", "user_id")
        )
        prediction = self.baseline.prediction(unseen_as_zero=True) + zeroifnull("taste")
        return joined.select(
            *rows.columns, clamp_prediction(prediction).alias("prediction")
        )


def fit_content_model(
    ratings: DataFrame, catalog: DataFrame, lam: float = DEFAULT_LAMBDA
) -> ContentModel:
    """Fit a content model on finite ratings and a catalog from ``extract_movie_features``."""
    baseline = fit_model(ratings, candidate=Candidate(lam))
    # Treat each movie as one observation, weighted by the reliability of its mean, so that a single
    # popular movie cannot dominate its genre weights. The movie effect already equals the mean
    # deviation times that weight.
    observations = (
        baseline.effects["movie"]
        .join(catalog, "movie_id")
        .select(
            _content_features().alias("features"),
            (col("n") / (col("n") + lam)).alias("n"),
            col("effect").alias("total"),
        )
    )
    genre_preferences = GenreResiduals(ratings, catalog, baseline).by_user_and_genre()
    return ContentModel(
        baseline, fit_ridge_weights(observations, lam), genre_preferences
    )


def _content_features() -> Column:
    """Return an array of the movie's individual genres and its release decade.

    Genre names cannot contain a pipe, so the decade feature never collides with one.
    """
    decade = concat_ws("|", lit("|decade"), floor(col("release_year") / 10))
    return array_append(genre_list(col("genres")), decade)
