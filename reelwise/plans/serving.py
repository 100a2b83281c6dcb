"""Predictions and recommendations from the bias model."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, signum

from reelwise.functions.catalog import NO_GENRES
from reelwise.functions.stars import clamp_prediction
from reelwise.functions.statistics import round_ranking_score, shrunk_mean
from reelwise.models.fitting import DEFAULT_LAMBDA
from reelwise.models.registry import load_model
from reelwise.operators.features import (
    extract_movie_features,
    explode_genres,
    with_features,
)
from reelwise.operators.lookups import lookup
from reelwise.operators.ranking import LIST_LENGTH, first_unseen, top_per_group
from reelwise.operators.summaries import rating_totals
from reelwise.operators.unions import union_all
from reelwise.plans.training import fit_on_history
from reelwise.session import map_concurrently
from reelwise.sources.folders import TableFolder, materialize, output_folder
from reelwise.sources.tables import (
    USER_MOVIE_KEY,
    read_history,
    read_movies,
    read_table,
    filter_finite_ratings,
)
from reelwise.sources.versions import publishing

# Minimum star rating for a movie to count as liked by the user.
LIKED = 4.0


def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score all requests with a saved model and write the predictions; unseen keys yield null.

    If ``model_dir`` is set, the ratings are not read. Otherwise a model is fitted and saved first.
    """
    folder = output_folder(spark, output_dir, "scoring")
    if model_dir is None:
        fit_on_history(spark, data_dir).save(folder / "model")
    model = load_model(TableFolder(spark, model_dir or folder.path_of("model")))
    predictions = model.predict(_read_requests_with_features(spark, data_dir))
    with publishing(spark, folder.path, "scoring") as version_folder:
        return version_folder.write(
            "predictions", predictions.select("request_id", "prediction")
        )


def cold_start_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all requests, defaulting unseen effects to zero and listing them in ``unseen``.

    Predictions are clamped to the rating scale.
    """
    model = fit_on_history(spark, data_dir)
    return model.attach(_read_requests_with_features(spark, data_dir)).select(
        "request_id",
        clamp_prediction(model.prediction(unseen_as_zero=True)).alias("prediction"),
        model.unseen_effects().alias("unseen"),
    )


def prediction_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's prediction and its five effects; unseen keys yield null."""
    model = fit_on_history(spark, data_dir)
    return model.attach(_read_requests_with_features(spark, data_dir)).select(
        "request_id",
        *(f"{name}_effect" for name in model.effects),
        model.prediction().alias("prediction"),
    )


def top_movies_per_genre(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``k`` movies per genre, ranked by shrunk mean rating.

    Shrinkage keeps movies with only a few high ratings from dominating the ranking.
    """
    movies = _score_movies(read_history(spark, data_dir)).join(
        read_movies(spark, data_dir), "movie_id"
    )
    candidates = explode_genres(movies).where(col("genre") != NO_GENRES)
    order_by = [round_ranking_score(col("score")).desc(), "movie_id"]
    return top_per_group(candidates, "genre", order_by, k).select(
        "genre", "place", "movie_id", "title", "n", "mean_rating", "score"
    )


def recommend_unseen_movies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Write each user's top ``k`` unrated movies according to the five-effect model.

    Movies are scored as of the latest rating timestamp. The user effect is a constant offset on
    all of a user's predictions, so a single global movie ranking can be reused for every user.
    """
    history = read_history(spark, data_dir)
    model = fit_on_history(spark, data_dir)
    effects = dict(model.effects)
    users = effects.pop("user").select("user_id", col("effect").alias("user_effect"))
    latest_ts = lit(history.agg(F.max("ts")).first()[0]).cast("bigint").alias("ts")
    catalog = extract_movie_features(read_movies(spark, data_dir))
    movies = materialize(
        with_features(effects["movie"].select("movie_id", latest_ts), catalog)
    )
    base_predictions = replace(model, effects=effects).predict(movies)
    scores = base_predictions.select(
        "movie_id", col("prediction").alias("score")
    ).dropna()
    top_k = first_unseen(
        users, materialize(scores), history, k, offset="user_effect"
    ).selectExpr("user_id", "place", "movie_id", "score + user_effect AS prediction")
    with publishing(spark, output_dir, "recommendations") as folder:
        return folder.write("recommendations", top_k)


def recommendation_hit_rate(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute hit rate, precision and recall at ``k`` for movie-effect and popularity rankings.

    A user's targets are the movies they liked in the rating feed and had not rated before.
    """
    history = read_history(spark, data_dir)
    feed = filter_finite_ratings(read_table(spark, data_dir, "rating_feed"))
    liked = materialize(
        feed.where(col("rating") >= LIKED).select(*USER_MOVIE_KEY).distinct()
    )
    already_rated = lookup(
        history.select(*USER_MOVIE_KEY), liked, *USER_MOVIE_KEY, how="left_semi"
    ).distinct()
    known_users = materialize(history.select("user_id").distinct())
    targets = materialize(
        lookup(liked, known_users, "user_id", how="left_semi").join(
            already_rated, USER_MOVIE_KEY, "left_anti"
        )
    )
    users = targets.select("user_id").distinct()
    movies = _score_movies(history)
    score_exprs = {"effect": col("effect"), "popularity": col("n").cast("double")}

    def evaluate_method(method: str) -> DataFrame:
        top_k = first_unseen(
            users, movies.withColumn("score", score_exprs[method]), history, k
        )
        return (
            targets.join(top_k, USER_MOVIE_KEY, "left")
            .groupBy("user_id")
            .agg(count("place").alias("n_hits"), count("*").alias("n_targets"))
            .agg(
                lit(method).alias("method"),
                count("*").alias("n_users"),
                avg(signum("n_hits")).alias("hit_rate"),
                avg(col("n_hits") / k).alias("mean_precision"),
                avg(col("n_hits") / col("n_targets")).alias("mean_recall"),
            )
        )

    return union_all(map_concurrently(spark, evaluate_method, score_exprs))


def _read_requests_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = extract_movie_features(read_movies(spark, data_dir))
    return with_features(read_table(spark, data_dir, "score_requests"), catalog)


def _score_movies(history: DataFrame) -> DataFrame:
    """Compute ``n``, ``mean_rating``, ``effect`` and ``score`` (the shrunk mean) per movie."""
    movies = materialize(rating_totals(history, "movie_id"))
    n = col("n")
    total = col("total")
    mu = movies.agg(F.sum(total) / F.sum(n)).first()[0]
    effect = shrunk_mean(total - n * mu, n, DEFAULT_LAMBDA)
    return movies.withColumns(
        {"mean_rating": total / n, "effect": effect, "score": effect + mu}
    )
