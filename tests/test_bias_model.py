"""Test the single-pass bias model on a dataset small enough to verify by hand."""

import numpy as np
import pytest

from reelwise.models.bias import BiasModel
from reelwise.models.fitting import DISABLED_LAMBDA, Candidate, Predictor, fit_models
from reelwise.operators.features import with_features
from reelwise.plans import serving, training
from reelwise.sources.tables import SCHEMAS, create_literal_df
from tests import made_up
from tests.support import Stopped, FailingTableFolder, assert_same_rows, write_rows

IN_2000, IN_2001 = 962_409_600, 993_945_600
CATALOG = [(1, "A|B", 1995), (2, "A|B", 2000), (3, "C", 1995), (4, "C", 2000)]
TRAIN = [
    (1, 1, 5.0, IN_2000),
    (1, 2, 4.0, IN_2000),
    (2, 1, 4.0, IN_2000),
    (2, 3, 2.0, IN_2001),
    (3, 2, 3.0, IN_2001),
    (3, 3, 1.5, IN_2000),
    (4, 1, 4.5, IN_2001),
    (4, 2, 4.0, IN_2001),
]
TEST = [
    (1, 3, 3.0, IN_2000),
    (1, 4, 2.0, IN_2001),
    (2, 2, 3.5, IN_2000),
    (3, 1, 4.0, IN_2001),
    (9, 1, 5.0, IN_2000),
]
CANDIDATES = {
    "plain": Candidate(lam=0),
    "shrunk": Candidate(),
    "chained": Candidate(delay_after_year=True),
    "given mean": Candidate(mu=3.0),
    "no user": Candidate(lam_by_effect={"user": DISABLED_LAMBDA}),
    "chained again": Candidate(delay_after_year=True),
}
CANDIDATE_INDEX = {name: index for index, name in enumerate(CANDIDATES)}


@pytest.fixture(scope="module")
def catalog(spark):
    return create_literal_df(
        spark, CATALOG, "movie_id bigint, genres string, release_year int"
    )


@pytest.fixture(scope="module")
def unseen_rows(spark):
    return create_literal_df(spark, TEST, SCHEMAS["ratings"])


@pytest.fixture(scope="module")
def models(spark, catalog):
    train_df = create_literal_df(spark, TRAIN, SCHEMAS["ratings"])
    return fit_models(train_df, list(CANDIDATES.values()), catalog)


@pytest.mark.parametrize(
    ("candidate", "effect", "expected"),
    [
        ("plain", "movie", [1.0, 0.166667, -1.75]),
        ("plain", "delay", [0.013889, 0.076389, -0.060185, 0.006944]),
        ("shrunk", "movie", [0.375, 0.0625, -0.5]),
        ("shrunk", "user", [0.223214, -0.125, -0.294643, 0.151786]),
        ("shrunk", "genres", [0.168831, -0.297194]),
        ("shrunk", "year", [-0.036746, -0.034294]),
        ("shrunk", "delay", [0.007576, -0.045686, -0.011755, -0.039060]),
        ("given mean", "movie", [0.5625, 0.25, -0.357143]),
        ("no user", "user", [0, 0, 0, 0]),
    ],
)
def test_effects(models, candidate, effect, expected):
    effect_df = models.model(CANDIDATE_INDEX[candidate]).effects[effect]
    assert [row.effect for row in sorted(effect_df.collect())] == pytest.approx(
        expected, abs=1e-6
    )


def test_hyperparameters_accept_numpy_scalars(spark, models):
    train_df = create_literal_df(spark, TRAIN, SCHEMAS["ratings"])
    model = fit_models(train_df, [Candidate(np.int64(5), mu=np.float64(3))]).model(0)
    assert_same_rows(
        model.effects["user"],
        models.model(CANDIDATE_INDEX["given mean"]).effects["user"],
    )


def test_each_added_effect_is_scored_on_rows_with_known_keys(models, unseen_rows):
    predictors = [
        Predictor(CANDIDATE_INDEX["plain"], n_effects) for n_effects in range(6)
    ]
    scores = sorted(models.errors(unseen_rows, predictors).collect())
    assert [score.n_scored for score in scores] == [5, 4, 3, 3, 3, 3]
    expected = [1.0, 0.722890, 0.482327, 0.316004, 0.335920, 0.369850]
    assert [score.rmse for score in scores] == pytest.approx(expected, abs=1e-6)


def test_first_predictor_with_lowest_rmse_is_best(models, unseen_rows):
    predictors = [
        Predictor(CANDIDATE_INDEX[name], 5)
        for name in ("shrunk", "chained", "chained again")
    ]
    scores = sorted(models.errors(unseen_rows, predictors).collect())
    expected = [0.206575, 0.199189, 0.199189]
    assert [score.rmse for score in scores] == pytest.approx(expected, abs=1e-6)
    assert [score.is_best for score in scores] == [False, True, False]


def test_unseen_key_yields_null_prediction_and_is_reported(
    models, unseen_rows, catalog
):
    model = models.model(CANDIDATE_INDEX["shrunk"])
    with_effects_df = model.attach(with_features(unseen_rows, catalog)).orderBy(
        "user_id", "movie_id"
    )
    rows = with_effects_df.select(model.prediction(), model.unseen_effects()).collect()
    predictions, unseen = zip(*rows)
    assert predictions == pytest.approx(
        (2.877519, None, 3.579613, 3.673382, None), abs=1e-6
    )
    assert unseen == ("", "movie", "", "", "user")


def test_save_load_round_trip(models, folder):
    model = models.model(CANDIDATE_INDEX["shrunk"])
    model.save(folder)
    loaded = BiasModel.load(folder)
    assert (loaded.mu, loaded.lam, loaded.n_rows) == (3.5, 5.0, 8)
    assert list(loaded.effects) == list(model.effects)
    assert_same_rows(loaded.as_table(), model.as_table())


def test_partial_save_is_not_loaded_and_preserves_previous_model(spark, models, folder):
    def simulate_failed_save():
        with pytest.raises(Stopped):
            models.model(CANDIDATE_INDEX["plain"]).save(
                FailingTableFolder(spark, folder.path, "user_effects")
            )

    simulate_failed_save()
    with pytest.raises(FileNotFoundError):
        BiasModel.load(folder)
    previous_model = models.model(CANDIDATE_INDEX["shrunk"])
    previous_model.save(folder)
    simulate_failed_save()
    assert_same_rows(BiasModel.load(folder).as_table(), previous_model.as_table())


def test_saved_model_scoring_does_not_require_ratings(
    spark, awkward_dir, folder, tmp_path
):
    training.regularized_effects(spark, awkward_dir, folder.path)
    for name in ("movies", "score_requests"):
        write_rows(
            tmp_path / f"{name}.parquet", name, made_up.make_edge_case_tables()[name]
        )
    scores_df = serving.saved_model_scoring(
        spark, str(tmp_path), model_dir=folder.path_of("model")
    )
    assert_same_rows(scores_df, serving.saved_model_scoring(spark, awkward_dir))


@pytest.mark.parametrize("settings", [{"lam": -1}, {"lam_by_effect": {"weekday": 1}}])
def test_rejects_invalid_hyperparameters(settings):
    with pytest.raises(ValueError):
        Candidate(**settings)
