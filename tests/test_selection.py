"""Test tuning, evaluation and promotion against a plain Python reference implementation."""

import math
from collections import Counter
from operator import itemgetter
from pathlib import Path

import numpy as np
import pytest

from reelwise.models.registry import ModelRegistry, load_model
from reelwise.plans import promotion, splitting
from tests import by_hand
from tests.by_hand import ReferenceModel, with_weekly_delay, mean
from tests.support import Stopped, FailingTableFolder, sample_data_dir

get_rating_fields = itemgetter("user_id", "movie_id", "rating", "ts")


@pytest.fixture(scope="module")
def data_dir():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="module")
def parts(data_dir):
    return by_hand.split(by_hand.read_finite_rows(data_dir))


def assert_rows(df, expected):
    """Assert rows match within 1e-12, tight enough to distinguish final-fit conventions."""
    actual = sorted(map(tuple, df.collect()))
    assert actual == [pytest.approx(row, abs=1e-12) for row in sorted(expected)]


def sweep(parts, grid):
    train, test, _ = parts
    scores = [ReferenceModel(train, lam).score(test) for lam in grid]
    best_step = scores.index(min(scores))
    return [
        (step, lam, *scores[step], step == best_step) for step, lam in enumerate(grid)
    ]


def holdout_score(parts, lam):
    train, test, holdout = parts
    return ReferenceModel(train + test, lam, mu=mean(train)).score(
        with_weekly_delay(holdout)
    )


def test_sampled_rows_with_unseen_user_or_movie_return_to_dev_set(spark):
    data_dir = sample_data_dir("sf0.01")
    sampled, remaining = by_hand.split_rows(
        by_hand.read_finite_rows(data_dir), "holdout", 10
    )
    known_ids = {
        key: {row[key] for row in remaining} for key in ("user_id", "movie_id")
    }
    flagged = [
        (
            *get_rating_fields(row),
            *(row[key] not in known_ids[key] for key in known_ids),
        )
        for row in sampled
    ]
    expected = Counter(row for row in flagged if any(row[-2:]))
    assert {(True, False), (False, True)} <= {row[-2:] for row in expected}
    assert (
        Counter(map(tuple, splitting.sent_back_ratings(spark, data_dir).collect()))
        == expected
    )


def test_promotion_selects_better_model_and_keeps_current_on_failure(
    spark, data_dir, folder, monkeypatch
):
    history = by_hand.read_finite_rows(data_dir)
    events = {
        row["event_id"]: row
        for row in by_hand.read_finite_rows(data_dir, "rating_feed")
    }
    events = sorted(
        events.values(), key=lambda row: (row["received_at"], row["event_id"])
    )
    n_eval = math.ceil(len(events) / 10)
    eval_events = events[-n_eval:]
    train_events = events[:-n_eval]

    def fit_and_evaluate(train_rows):
        model = ReferenceModel(train_rows)
        errors = [
            row["rating"] - np.clip(model.predict(row), 0, 5) for row in eval_events
        ]
        n_unseen = sum(not model.knows(row) for row in eval_events)
        return len(train_rows), n_eval, n_unseen, math.sqrt(np.mean(np.square(errors)))

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        failing_folder = FailingTableFolder(
            spark, folder.path, "promotions/segment-000000000001"
        )
        patch.setattr(promotion, "output_folder", lambda *_: failing_folder)
        promotion.retrain_and_promote(spark, data_dir)
    assert load_model(folder).n_rows == len(history)

    current = fit_and_evaluate(history)
    candidate = fit_and_evaluate(history + train_events)
    should_promote = candidate[-1] < current[-1]
    expected = [
        ("current", *current, not should_promote),
        ("candidate", *candidate, should_promote),
    ]
    assert_rows(promotion.retrain_and_promote(spark, data_dir, folder.path), expected)
    assert load_model(folder).n_rows == (candidate if should_promote else current)[0]

    live_version = ModelRegistry(folder).live_version()
    rerun_df = promotion.retrain_and_promote(spark, data_dir, folder.path)
    assert_rows(
        rerun_df.where("is_live"),
        [("current", *(candidate if should_promote else current), True)],
    )
    assert ModelRegistry(folder).live_version() == live_version
