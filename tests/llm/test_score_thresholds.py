"""Test language score thresholds against a brute-force search, using synthetic predictions."""

import random

import pytest

from reelwise.llm.language_id import SCORE_STEPS, compute_score_thresholds
from tests.llm.support import table
from tests.support import to_sorted_tuples

PREDICTIONS_SCHEMA = "lang string, lang_pred string, score double"


def generate_predictions():
    rng = random.Random(0)
    rows = [
        ("a", "und", 0.0),
        (None, "a", 1.0),
        ("a", "never right", 1.0),
        ("c", "c", 0.0),
    ]
    for _ in range(600):
        language = rng.choice("ab")
        score = round(rng.random(), 2)
        rows.append((language if rng.random() < 1.2 * score else "c", language, score))
    return rows


def brute_force_thresholds(rows, min_precision):
    best = {}
    for language in {row[1] for row in rows} - {"und"}:
        outcomes = [
            (score, label == predicted)
            for label, predicted, score in rows
            if predicted == language and label
        ]
        for step in range(SCORE_STEPS + 1):
            accepted = [
                is_correct
                for score, is_correct in outcomes
                if score >= step / SCORE_STEPS
            ]
            if (
                accepted
                and (precision := sum(accepted) / len(accepted)) >= min_precision
            ):
                candidate = len(accepted), step / SCORE_STEPS, precision
                best[language] = max(best.get(language, candidate), candidate)
    return sorted(
        (language, score, n, best_precision)
        for language, (n, score, best_precision) in best.items()
    )


@pytest.mark.parametrize("min_precision", [0, 0.8, 0.95, 1])
def test_threshold_maximises_retained_rows_at_min_precision(spark, min_precision):
    rows = generate_predictions()
    actual_df = compute_score_thresholds(
        table(spark, rows, PREDICTIONS_SCHEMA), min_precision
    )
    assert to_sorted_tuples(actual_df) == brute_force_thresholds(rows, min_precision)


def test_empty_input_returns_no_thresholds(spark):
    assert (
        to_sorted_tuples(compute_score_thresholds(table(spark, [], PREDICTIONS_SCHEMA)))
        == []
    )
