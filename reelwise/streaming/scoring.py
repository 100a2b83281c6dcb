"""Streaming model scoring and monitoring.

Each job pins a copy of the model on its first run and reuses it on restart, so a table never mixes
output from different models. To switch models, start the job in a new folder.

Events are scored per micro-batch, where the data size and hot keys are known: a small batch looks
up its keys in a large model without shuffling it, and hot keys are spread across multiple tasks.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from reelwise.functions.dates import nearest_day
from reelwise.functions.statistics import RMSE_GOAL, rmse, shrunk_mean
from reelwise.models.bias import CONTEXT_EFFECTS, BiasModel
from reelwise.operators.features import extract_movie_features, with_features
from reelwise.sources.folders import ScratchStorage, TableFolder
from reelwise.sources.segments import AppendTable, KeyedTable
from reelwise.sources.versions import VersionStore
from reelwise.streaming.runner import StreamJob, deduplicate_events, table_sink

PREDICTIONS_SCHEMA = (
    "request_id bigint, user_id bigint, movie_id bigint, prediction double"
)
ERROR_SCHEMA = (
    "review_date date, n bigint, n_scored bigint, rmse double, misses_goal boolean"
)
USER_STATE_SCHEMA = "user_id bigint, n_history bigint, n_events bigint, effect double"


def score_requests(
    requests: DataFrame, model: BiasModel, movies: DataFrame, folder: TableFolder
) -> StreamJob:
    """Append a prediction for each request, or null if any of its keys is unseen by the model."""
    model = _pin_model(model, folder)

    def score_batch(batch: DataFrame, scratch: ScratchStorage) -> DataFrame:
        scored = model.predict(
            scratch.store(with_features(batch, extract_movie_features(movies)))
        )
        return scored.select("request_id", "user_id", "movie_id", "prediction")

    table = AppendTable(folder / "predictions", PREDICTIONS_SCHEMA)
    writer = table_sink(
        requests, table, folder / "checkpoints/predictions", score_batch
    )
    return StreamJob(folder.spark, [writer], table.read)


def model_error(
    feed: DataFrame,
    model: BiasModel,
    folder: TableFolder,
    movies: DataFrame | None = None,
    goal: float = RMSE_GOAL,
) -> StreamJob:
    """Track a model's RMSE per review date and flag dates where it is at or above ``goal``.

    The ``movies`` catalog is required if the model has effects other than movie and user.
    """
    model = _pin_model(model, folder)
    needs_catalog = set(model.effects) & set(CONTEXT_EFFECTS)
    if needs_catalog and movies is None:
        raise ValueError("This model can't score events without the catalogue")
    table = KeyedTable(folder / "model_error", ERROR_SCHEMA, ["review_date"])

    def merge_batch(events: DataFrame, scratch: ScratchStorage) -> DataFrame:
        if needs_catalog:
            events = scratch.store(
                with_features(events, extract_movie_features(movies))
            )
        daily_stats = scratch.store(
            model.predict(events)
            .groupBy(nearest_day(col("ts")).alias("review_date"))
            .agg(
                count("*").alias("n"),
                count("prediction").alias("n_scored"),
                rmse(col("rating"), col("prediction")).alias("rmse"),
            )
        )
        pooled = expr("sqrt(try_divide(sum(n_scored * rmse * rmse), sum(n_scored)))")
        return (
            daily_stats.unionByName(table.read(only=daily_stats).drop("misses_goal"))
            .groupBy("review_date")
            .agg(
                F.sum("n").alias("n"),
                F.sum("n_scored").alias("n_scored"),
                pooled.alias("rmse"),
            )
            .withColumn("misses_goal", col("rmse") >= goal)
        )

    writer = table_sink(
        deduplicate_events(feed), table, folder / "checkpoints/model_error", merge_batch
    )
    return StreamJob(folder.spark, [writer], table.read)


def user_effects(feed: DataFrame, model: BiasModel, folder: TableFolder) -> StreamJob:
    """Incrementally update user effects, seeding them from the model and adding new users.

    The global mean and movie effects stay fixed. Unseen movies get a zero effect.
    """
    model = _pin_model(model, folder)
    table = KeyedTable(folder / "user_effects", USER_STATE_SCHEMA, ["user_id"])
    initial_effects = model.effects["user"].withColumnRenamed("n", "n_history")
    table.seed(
        initial_effects.selectExpr("user_id", "n_history", "0L AS n_events", "effect")
    )

    movie_only_model = replace(model, effects={"movie": model.effects["movie"]})

    def merge_batch(events: DataFrame, scratch: ScratchStorage) -> DataFrame:
        user_residuals = scratch.store(
            movie_only_model.predict(events, unseen_as_zero=True)
            .groupBy("user_id")
            .agg(
                count("*").alias("n_added"),
                expr("sum(rating - prediction)").alias("added"),
            )
        )
        n_before = col("n_history") + col("n_events")
        n_added = col("n_added")
        residual_sum = col("effect") * (n_before + model.lam) + col("added")
        effect = shrunk_mean(residual_sum, n_before + n_added, model.lam).alias(
            "effect"
        )
        return (
            user_residuals.join(table.read(only=user_residuals), "user_id", "left")
            .fillna(0, ["n_history", "n_events", "effect"])
            .select(
                "user_id",
                "n_history",
                (col("n_events") + n_added).alias("n_events"),
                effect,
            )
        )

    writer = table_sink(
        deduplicate_events(feed),
        table,
        folder / "checkpoints/user_effects",
        merge_batch,
    )
    return StreamJob(folder.spark, [writer], table.read)


def _pin_model(model: BiasModel, folder: TableFolder) -> BiasModel:
    if VersionStore(folder / "model").current() is None:
        model.save(folder / "model")
    return BiasModel.load(folder / "model")
