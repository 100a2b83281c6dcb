"""Retrain the model and promote it only if it outperforms the live model on recent ratings."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from reelwise.functions.stars import clamp_prediction
from reelwise.functions.statistics import round_ranking_score, rmse
from reelwise.models.bias import BiasModel
from reelwise.models.fitting import fit_model
from reelwise.models.registry import ModelRegistry
from reelwise.operators.features import extract_movie_features, with_features
from reelwise.operators.ordering import with_row_number
from reelwise.session import map_concurrently
from reelwise.sources.folders import ScratchStorage, output_folder
from reelwise.sources.tables import (
    RATING_COLUMNS,
    create_literal_df,
    read_history,
    read_movies,
    read_table,
    filter_finite_ratings,
)

TRIAL_SHARE = Fraction(1, 10)
RESULT_SCHEMA = "version string, n_train bigint, n_trial bigint, n_unseen bigint, rmse double, is_live boolean"


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a candidate on the history and feed, and promote it if it lowers the holdout RMSE.

    The baseline is the live model or, in a new registry, a model fitted on the history. The most
    recently received 10% of events (``TRIAL_SHARE``) are held out from the candidate's training
    data and used to evaluate both models. ``output_dir`` is a model registry: pass it as a scoring
    job's ``model_dir`` to use the live version.
    """
    registry = ModelRegistry(output_folder(spark, output_dir, "models"))
    run_id = uuid.uuid4().hex
    history = read_history(spark, data_dir)
    catalog = extract_movie_features(read_movies(spark, data_dir))
    feed = filter_finite_ratings(read_table(spark, data_dir, "rating_feed")).distinct()
    with ScratchStorage() as scratch:
        numbered_feed = with_row_number(feed, ["received_at", "event_id"], "position")
        events, n_events = scratch.store_counted(numbered_feed)
        is_holdout = col("position") > n_events - math.ceil(TRIAL_SHARE * n_events)
        holdout = scratch.store(with_features(events.where(is_holdout), catalog))
        train_ratings = events.where(~is_holdout).select(*RATING_COLUMNS)

        def get_or_train_current() -> BiasModel:
            if registry.live_version() is None:
                registry.store(f"{run_id}-current", fit_model(history, catalog))
                registry.promote(f"{run_id}-current")
            return registry.load(registry.live_version())

        def train_candidate() -> BiasModel:
            model = fit_model(history.unionByName(train_ratings), catalog)
            return registry.store(f"{run_id}-candidate", model)

        def evaluate_model(get_model: Callable[[], BiasModel]) -> Row:
            model = get_model()
            rmse_col = rmse(
                col("rating"), clamp_prediction(model.prediction(unseen_as_zero=True))
            )
            count_cols = (
                lit(model.n_rows),
                count("*"),
                count_if(model.unseen_effects() != ""),
            )
            return (
                model.attach(holdout)
                .agg(*count_cols, rmse_col, round_ranking_score(rmse_col))
                .first()
            )

        (*current_metrics, current_rmse), (*candidate_metrics, candidate_rmse) = (
            map_concurrently(
                spark, evaluate_model, [get_or_train_current, train_candidate]
            )
        )

    is_better = candidate_rmse is not None and candidate_rmse < current_rmse
    if is_better:
        registry.promote(f"{run_id}-candidate")
    rows = [
        ("current", *current_metrics, not is_better),
        ("candidate", *candidate_metrics, is_better),
    ]
    return create_literal_df(spark, rows, RESULT_SCHEMA)
