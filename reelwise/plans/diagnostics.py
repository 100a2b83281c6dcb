"""Error analysis for models trained on historical ratings and evaluated on new feed ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, floor, length, lit

from reelwise.functions.statistics import rmse
from reelwise.models.bias import EFFECT_KEYS
from reelwise.models.fitting import (
    DISABLED_LAMBDA,
    Candidate,
    TrainingSet,
    fit_model,
    fit_models,
    label_at_index,
)
from reelwise.models.genres import (
    GenreResiduals,
    build_genre_combination_lookup,
    build_mean_genre_lookup,
)
from reelwise.models.validation import bootstrap_rmse
from reelwise.operators.features import enrich, extract_movie_features, with_features
from reelwise.operators.lookups import FactTable
from reelwise.sources.folders import ScratchStorage, materialize
from reelwise.sources.tables import read_history, read_movies, read_new_ratings

CALIBRATION_BINS_PER_STAR = 4


def effect_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each effect's contribution by refitting without it and scoring the same events."""
    ablated_candidates = [
        Candidate(lam_by_effect={effect: DISABLED_LAMBDA}) for effect in EFFECT_KEYS
    ]
    catalog = extract_movie_features(read_movies(spark, data_dir))
    models = fit_models(
        read_history(spark, data_dir), [Candidate(), *ablated_candidates], catalog
    )
    ablated_effect = label_at_index(["none", *EFFECT_KEYS]).alias("left_out")
    return models.errors(read_new_ratings(spark, data_dir)).select(
        ablated_effect, "n_scored", "rmse"
    )


def genre_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare genre bias terms added to the baseline of movie and user effects.

    ``combination`` adds the bias of the full genres string, ``single`` the mean bias of the
    individual genres, and ``user_single`` the mean of the user's own biases for those genres.
    """
    history = read_history(spark, data_dir)
    movies = read_movies(spark, data_dir).drop("title")
    training_set = TrainingSet.on(history).in_blocks(ScratchStorage())
    baseline = training_set.fit([Candidate()], ScratchStorage()).model(0)
    genre_residuals = GenreResiduals(history, movies, baseline, training_set.blocks)
    events = materialize(read_new_ratings(spark, data_dir).drop("event_id", "ts"))
    events = materialize(
        enrich(baseline.residuals(events), movies).drop("movie_id", "rating")
    )
    bias_terms = ["none", "combination", "single", "user_single"]
    return (
        FactTable(events.withColumn("none", lit(0.0)))
        .lookup(
            build_genre_combination_lookup(
                genre_residuals.by_combination(), "combination"
            ),
            build_mean_genre_lookup(events, genre_residuals.by_genre(), "single"),
            build_mean_genre_lookup(
                events,
                genre_residuals.by_user_and_genre(events),
                "user_single",
                "user_id",
            ),
        )
        .fillna(0.0, bias_terms)
        .agg(
            count("*").alias("n_scored"),
            *(rmse(col("residual"), col(term)).alias(term) for term in bias_terms),
        )
        .unpivot("n_scored", bias_terms, "model", "rmse")
        .select("model", "n_scored", "rmse")
    )


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down prediction error by the number of historical ratings per user and movie.

    The band is the number of digits in the ID's rating count, or 0 for an unseen ID.
    """
    model = fit_model(read_history(spark, data_dir))
    support_bands = [
        coalesce(length(col(f"{entity}_n").cast("string")), lit(0)).alias(
            f"{entity}_band"
        )
        for entity in ("user", "movie")
    ]
    return (
        model.attach(read_new_ratings(spark, data_dir))
        .withColumn("prediction", model.prediction(unseen_as_zero=True))
        .groupBy(*support_bands)
        .agg(*_accuracy_aggregates())
        .select(
            "user_band", "movie_band", "n", "mean_rating", "mean_prediction", "rmse"
        )
    )


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare unclipped predictions with actual ratings in quarter-star bins."""
    catalog = extract_movie_features(read_movies(spark, data_dir))
    model = fit_model(read_history(spark, data_dir), catalog)
    return (
        model.predict(with_features(read_new_ratings(spark, data_dir), catalog))
        .dropna(subset="prediction")
        .groupBy(
            floor(CALIBRATION_BINS_PER_STAR * col("prediction"))
            .cast("int")
            .alias("bin")
        )
        .agg(*_accuracy_aggregates())
    )


def bootstrap_rmse_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for RMSE, to check if a target was met by chance."""
    model = fit_model(read_history(spark, data_dir))
    return bootstrap_rmse(
        model.residuals(read_new_ratings(spark, data_dir)), "event_id"
    )


def _accuracy_aggregates() -> list[Column]:
    return [
        count("*").alias("n"),
        avg("prediction").alias("mean_prediction"),
        avg("rating").alias("mean_rating"),
        rmse(col("rating"), col("prediction")).alias("rmse"),
    ]
