"""Test model evaluation and explanation jobs against pure-Python reference implementations."""

import hashlib
import math

import numpy as np
import pytest

from reelwise.plans import diagnostics, serving, splitting, training
from tests import by_hand
from tests.by_hand import (
    EFFECT_KEYS,
    ReferenceModel,
    compute_rmse,
    groups,
    mean,
    explode_genres,
)
from tests.support import assert_has_rows


@pytest.fixture(scope="module")
def history(awkward_dir):
    return by_hand.read_finite_rows(awkward_dir)


@pytest.fixture(scope="module")
def baseline(history):
    return ReferenceModel(history, keys=EFFECT_KEYS[:2])


def test_unseen_key_audit(spark, awkward_dir, history):
    train, test, _ = by_hand.split(history)
    model = ReferenceModel(train)
    expected = [("any", len(test), sum(not model.knows(row) for row in test), None)]
    for key in EFFECT_KEYS:
        unseen = [row[key] for row in test if row[key] not in model.effects[key]]
        expected.append(
            (key.removesuffix("_id"), len(test), len(unseen), len(set(unseen)))
        )
    assert_has_rows(splitting.unseen_key_audit(spark, awkward_dir), expected)


def test_genre_model_comparison(spark, awkward_dir, history, baseline):
    def fit_biases(rows, *keys):
        return {
            key: sum(row["rating"] - baseline.predict(row) for row in group)
            / (len(group) + 5)
            for key, group in groups(rows, *keys).items()
        }

    def make_mean_bias_term(*keys):
        biases = fit_biases(explode_genres(history), *keys)

        def term(row):
            return np.mean(
                [biases.get(key, 0) for key in groups(explode_genres([row]), *keys)]
                or [0]
            )

        return term

    combination_biases = fit_biases(history, "genres")
    terms = {
        "none": lambda row: 0,
        "combination": lambda row: combination_biases.get(row["genres"], 0),
        "single": make_mean_bias_term("genre"),
        "user_single": make_mean_bias_term("user_id", "genre"),
    }
    events = list(filter(baseline.knows, by_hand.read_new_rating_rows(awkward_dir)))
    expected = []
    for name, term in terms.items():
        residuals = [
            row["rating"] - baseline.predict(row) - term(row) for row in events
        ]
        expected.append((name, len(events), compute_rmse(residuals)))
    assert_has_rows(diagnostics.genre_model_comparison(spark, awkward_dir), expected)


def test_prediction_breakdown_by_effect(spark, awkward_dir, history):
    model, expected = ReferenceModel(history), []
    for row in by_hand.read_featured_rows(awkward_dir, "score_requests"):
        effects = [model.effects[key].get(row[key]) for key in EFFECT_KEYS]
        prediction = model.predict(row) if model.knows(row) else None
        expected.append((row["request_id"], *effects, prediction))
    assert_has_rows(serving.prediction_breakdown(spark, awkward_dir), expected)


def test_hit_rates_for_effect_and_popularity_rankings(
    spark, awkward_dir, history, baseline
):
    def movies_by_user(rows):
        return {
            user: set(groups(group, "movie_id"))
            for user, group in groups(rows, "user_id").items()
        }

    seen = movies_by_user(history)
    liked = movies_by_user(
        row for row in by_hand.read_new_rating_rows(awkward_dir) if row["rating"] >= 4
    )
    targets = {
        user: unseen for user in seen if (unseen := liked.get(user, set()) - seen[user])
    }
    scores = {
        "effect": {
            movie: round(value, 9)
            for movie, value in baseline.effects["movie_id"].items()
        },
        "popularity": {
            movie: len(group) for movie, group in groups(history, "movie_id").items()
        },
    }
    expected = []
    for method, score in scores.items():
        ranking, user_metrics = (
            sorted(score, key=lambda movie: (-score[movie], movie)),
            [],
        )
        for user, relevant in targets.items():
            recommended = [movie for movie in ranking if movie not in seen[user]][:10]
            n_hits = len(relevant.intersection(recommended))
            user_metrics.append((n_hits > 0, n_hits / 10, n_hits / len(relevant)))
        expected.append((method, len(targets), *np.mean(user_metrics, axis=0)))
    assert_has_rows(serving.recommendation_hit_rate(spark, awkward_dir), expected)


def test_backfitting_reports_metrics_for_ten_passes(spark, awkward_dir, history):
    mu, expected = mean(history), []
    rows = [row | {"left": row["rating"] - mu} for row in history]
    effects = {(key, row[key]): 0 for key in EFFECT_KEYS for row in rows}
    for pass_no in range(1, 11):
        for key in EFFECT_KEYS:
            for value, group in groups(rows, key).items():
                previous = effects[key, value]
                effects[key, value] = sum(row["left"] + previous for row in group) / (
                    len(group) + 5
                )
                for row in group:
                    row["left"] += previous - effects[key, value]
        residuals = [row["left"] for row in rows]
        objective = (
            np.square(residuals).sum() + 5 * np.square(list(effects.values())).sum()
        )
        expected.append((pass_no, compute_rmse(residuals), objective))
    trace_df = training.backfit_effects(spark, awkward_dir)
    assert trace_df.columns == ["round_no", "train_rmse", "objective"]
    assert_has_rows(trace_df, expected)
