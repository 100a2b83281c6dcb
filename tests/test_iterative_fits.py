"""Test models with no closed-form SQL solution against dense linear algebra references."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from reelwise.models import ridge
from reelwise.models.backfitting import backfit
from reelwise.models.bias import EFFECT_KEYS
from reelwise.models.conjugate_gradients import ConvergenceError
from reelwise.models.joint import fit_jointly
from reelwise.operators.features import extract_movie_features, with_features
from reelwise.plans import training
from reelwise.sources.tables import create_literal_df, read_history, read_movies
from tests.support import (
    Stopped,
    FailingTableFolder,
    featured_history,
    get_file_mtimes,
    root_mean_square,
)


def ridge_solution(design: pd.DataFrame, target: pd.Series) -> dict:
    x = design.to_numpy(float)
    weights = np.linalg.solve(
        x.T @ x + 5 * np.eye(x.shape[1]), x.T @ (target - target.mean())
    )
    return dict(zip(design.columns, weights))


def test_joint_fit_resumes_after_failure_and_converges_to_optimum(
    spark, awkward_dir, folder
):
    failing_folder = FailingTableFolder(spark, folder.path, "iteration-000002/users")
    with pytest.raises(Stopped):
        fit_jointly(read_history(spark, awkward_dir), failing_folder)
    first_iteration_mtimes = get_file_mtimes(Path(folder.path_of("iteration-000001")))

    result = training.joint_bias_fit(spark, awkward_dir, folder.path).toPandas()

    assert (
        first_iteration_mtimes
        == get_file_mtimes(Path(folder.path_of("iteration-000001")))
        != {}
    )
    ratings = featured_history(awkward_dir)
    fitted = result.set_index(["side", "id"]).sort_index()
    for side, other in [("movie", "user"), ("user", "movie")]:
        partial_residuals = (
            ratings.rating
            - ratings.rating.mean()
            - ratings[f"{other}_id"].map(fitted.effect[other])
        )
        grouped = partial_residuals.groupby(ratings[f"{side}_id"])
        assert fitted.n[side].to_dict() == grouped.size().to_dict()
        assert (
            fitted.effect[side] - grouped.sum() / (grouped.size() + 5)
        ).abs().max() < 1e-4
    one_hot = {
        side: pd.get_dummies(ratings[f"{side}_id"]) for side in ("movie", "user")
    }
    optimum = ridge_solution(pd.concat(one_hot, axis=1), ratings.rating)
    assert fitted.effect.to_dict() == pytest.approx(optimum, abs=1e-3)


def test_joint_fit_ignores_checkpoints_from_other_input(
    spark, awkward_dir, uniform_dir, folder
):
    with pytest.raises(ConvergenceError):
        fit_jointly(read_history(spark, awkward_dir), folder, max_iterations=2)
    result = training.joint_bias_fit(spark, uniform_dir, folder.path)
    assert sorted(result.collect()) == [("movie", 1, 25, 0.0), ("user", 1, 25, 0.0)]


def test_backfitting_matches_row_level_reference(shuffling_spark, awkward_dir):
    ratings = featured_history(awkward_dir)
    centered = ratings.rating - ratings.rating.mean()
    effects = pd.DataFrame(0.0, ratings.index, list(EFFECT_KEYS.values()))
    expected = []
    for pass_no in (1, 2, 3):
        squared_norm = 0
        for key in effects:
            partial_residuals = centered - effects.drop(columns=key).sum(axis=1)
            grouped = partial_residuals.groupby(ratings[key], dropna=False)
            effects[key] = grouped.transform("sum") / (grouped.transform("size") + 5)
            squared_norm += ((grouped.sum() / (grouped.size() + 5)) ** 2).sum()
        errors = centered - effects.sum(axis=1)
        expected.append(
            (pass_no, root_mean_square(errors), (errors**2).sum() + 5 * squared_norm)
        )

    history = read_history(shuffling_spark, awkward_dir)
    catalog = extract_movie_features(read_movies(shuffling_spark, awkward_dir))
    model, trace = backfit(history, catalog, n_passes=3)

    assert np.array(sorted(trace.collect())) == pytest.approx(
        np.array(expected), rel=1e-10
    )
    residuals = model.residuals(with_features(history, catalog)).toPandas().residual
    assert root_mean_square(residuals) == pytest.approx(expected[-1][1], rel=1e-10)


def test_genre_weights_match_ridge_solution(spark, awkward_dir):
    result = (
        training.genre_ridge_weights(spark, awkward_dir).toPandas().set_index("genre")
    )

    ratings = featured_history(awkward_dir)
    design = ratings.genres.fillna("").str.get_dummies("|")
    assert result.n.to_dict() == design.sum().to_dict()
    assert result.weight.to_dict() == pytest.approx(
        ridge_solution(design, ratings.rating), abs=1e-10
    )


@pytest.mark.parametrize(
    "n_features, block_size",
    [
        (513, ridge.BLOCK_FEATURES),
        (ridge.BLOCK_FEATURES + 1, ridge.BLOCK_FEATURES),
        (7, 2),
    ],
)
def test_ridge_weights_match_reference_within_and_across_blocks(
    spark, n_features, block_size
):
    rng = np.random.default_rng(n_features)
    design = pd.DataFrame(rng.random((4000, n_features)) < 3 / n_features).rename(
        columns=str
    )
    design |= np.eye(*design.shape, dtype=bool)
    target = pd.Series(rng.normal(size=len(design)))
    active_features = (list(design.columns[row]) for row in design.to_numpy())
    rows = zip(active_features, [1] * len(design), target - target.mean())
    group_totals = create_literal_df(
        spark, rows, "features array<string>, n bigint, total double"
    )
    weights = dict(
        ridge.fit_ridge_weights(group_totals, 5, block_size).drop("n").collect()
    )
    assert weights == pytest.approx(ridge_solution(design, target), abs=1e-10)
