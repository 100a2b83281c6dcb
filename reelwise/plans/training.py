"""Jobs that fit bias models on the full rating history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from reelwise.functions.catalog import genre_list
from reelwise.models.backfitting import backfit
from reelwise.models.bias import BiasModel
from reelwise.models.fitting import DEFAULT_LAMBDA, Candidate, fit_model
from reelwise.models.genres import GenreResiduals
from reelwise.models.joint import fit_jointly
from reelwise.models.ridge import fit_ridge_weights
from reelwise.operators.features import extract_movie_features
from reelwise.operators.summaries import rating_totals
from reelwise.operators.unions import union_with_labels
from reelwise.sources.folders import materialize, output_folder
from reelwise.sources.tables import read_history, read_movies

# Without shrinkage many effects are exactly zero; magnitudes below this are floating-point noise.
NEGLIGIBLE_EFFECT = 1e-9


def fit_on_history(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAMBDA
) -> BiasModel:
    """Fit the five-effect model on the full rating history."""
    catalog = extract_movie_features(read_movies(spark, data_dir))
    return fit_model(read_history(spark, data_dir), catalog, Candidate(lam))


def plain_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the movie, user, genre-combination, year and delay effects without shrinkage."""
    effect = when(F.abs("effect") < NEGLIGIBLE_EFFECT, 0.0).otherwise(col("effect"))
    return (
        fit_on_history(spark, data_dir, lam=0).as_table().withColumn("effect", effect)
    )


def regularized_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lam: float = DEFAULT_LAMBDA,
) -> DataFrame:
    """Fit the five effects with shrinkage, save the model and return the reloaded effects."""
    folder = output_folder(spark, output_dir, "effects") / "model"
    fit_on_history(spark, data_dir, lam).save(folder)
    return BiasModel.load(folder).as_table()


def single_genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regularized effect per genre, not per combination, after the movie and user effects."""
    history = read_history(spark, data_dir)
    return GenreResiduals(
        history, read_movies(spark, data_dir), fit_model(history)
    ).by_genre()


def genre_ridge_weights(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Fit genre weights jointly by ridge regression, to avoid double-counting co-occurring ones."""
    combination_totals = materialize(
        rating_totals(read_history(spark, data_dir), "movie_id")
        .join(read_movies(spark, data_dir), "movie_id", "left")
        .groupBy("genres")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    )
    mu = combination_totals.agg(F.sum("total") / F.sum("n")).first()[0]
    centered_totals = combination_totals.select(
        genre_list(col("genres")).alias("features"),
        "n",
        (col("total") - col("n") * mu).alias("total"),
    )
    return fit_ridge_weights(centered_totals, lam).withColumnRenamed("feature", "genre")


def joint_bias_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit movie and user effects jointly, iterating until convergence.

    An interrupted run resumes from its last iteration when rerun with the same ``output_dir``.
    """
    model = fit_jointly(
        read_history(spark, data_dir), output_folder(spark, output_dir, "joint")
    )
    effect_tables = {
        name: table.toDF("id", "n", "effect") for name, table in model.effects.items()
    }
    return union_with_labels(effect_tables, "side").select("side", "id", "n", "effect")


def backfit_effects(
    spark: SparkSession, data_dir: str, n_passes: int = 10
) -> DataFrame:
    """Backfit all five effects and return the training error trace across passes."""
    catalog = extract_movie_features(read_movies(spark, data_dir))
    _, error_trace = backfit(read_history(spark, data_dir), catalog, n_passes)
    return error_trace.withColumnRenamed("pass_no", "round_no")
