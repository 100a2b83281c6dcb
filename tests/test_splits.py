"""Test sampling against a sort-based reference implementation, and check split integrity."""

import hashlib
import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from reelwise.operators import ordering, sampling, splits
from reelwise.operators.unions import union_with_labels
from reelwise.sources.tables import (
    RATING_COLUMNS,
    SCHEMAS,
    create_literal_df,
    read_history,
)
from tests.support import assert_same_rows


def make_ratings_df(spark, rows):
    return create_literal_df(spark, rows, SCHEMAS["ratings"])


def reference_draw(rows, spec):
    def sort_key(row):
        parts = (spec.name, spec.seed, row[0], row[1], row[3])
        hash_input = ":".join(str(part) for part in parts if part is not None)
        return hashlib.md5(hash_input.encode()).hexdigest(), row[2]

    breaks = np.unique(np.quantile([row[2] for row in rows], [0, 0.25, 0.5, 0.75, 1]))
    sampled = Counter()
    for stratum in range(1, 5):
        members = [
            row for row in rows if max(np.searchsorted(breaks, row[2]), 1) == stratum
        ]
        sampled.update(
            sorted(members, key=sort_key)[: math.ceil(spec.share * len(members))]
        )
    return sampled


def generate_random_rows(n, rating_fn):
    rng = random.Random(n)
    return [
        (
            rng.randrange(40),
            rng.randrange(30),
            rating_fn(rng),
            rng.choice([None, rng.randrange(99)]),
        )
        for _ in range(n)
    ]


CASES = {
    "one row": [(1, 1, 4.0, None)],
    "only copies": [(1, 1, 4.0, 5)] * 31,
    "one moment with many ratings": [(1, 1, i / 40, 5) for i in range(200)],
    "an empty stratum": [
        (n, n, x, n) for n, x in enumerate([5, 4, 4, 2, 3, 1.5, 4.5, 4])
    ],
    "copies at every cut": generate_random_rows(
        12, lambda rng: float(rng.randint(1, 5))
    )
    * 37,
    "continuous ratings": generate_random_rows(900, lambda rng: rng.gauss(3, 1)),
}


@pytest.mark.parametrize("case", CASES)
def test_draws_are_exact(spark, case):
    rows = CASES[case]
    spec = sampling.SampleSpec("check", Fraction(3, 10), seed=4)
    prepared_df = sampling.prepare_for_sampling(
        make_ratings_df(spark, rows).repartition(3), spec
    )
    marked, strata = sampling.mark_sampled(prepared_df, spec)
    marked = marked.collect()
    assert strata == sampling.compute_rating_strata(prepared_df)
    assert Counter(row[:4] for row in marked) == Counter(rows)
    assert Counter(row[:4] for row in marked if row.drawn) == reference_draw(rows, spec)


def test_draws_are_exact_when_memory_thresholds_are_exceeded(spark, monkeypatch):
    monkeypatch.setattr(sampling, "PREFIX_DIGITS", 1)
    monkeypatch.setattr(sampling, "MAX_TALLY_ROWS", 2)
    monkeypatch.setattr(ordering, "MAX_LOCAL_ROWS", 2)
    monkeypatch.setattr(ordering, "SINGLE_RANGE_BYTES", 0)
    test_draws_are_exact(spark, "continuous ratings")


def test_stratum_numbering_includes_empty_strata(spark):
    strata = sampling.compute_rating_strata(
        make_ratings_df(spark, CASES["an empty stratum"])
    )
    assert [(stratum.number, stratum.high, stratum.n_rows) for stratum in strata] == [
        (1, 2.75, 2),
        (2, 4.0, 4),
        (3, 4.125, 0),
        (4, 5.0, 2),
    ]


def test_sample_spec_rejects_out_of_range_share():
    with pytest.raises(ValueError, match="share"):
        sampling.SampleSpec("check", Fraction(3, 2))


def test_split_ignores_order_and_partitioning_and_preserves_rows(spark, awkward_dir):
    history = read_history(spark, awkward_dir)
    split = splits.split_for_tuning(history)
    shuffled = splits.split_for_tuning(
        history.repartition(5, "ts").sortWithinPartitions("rating")
    )
    labeled_df = union_with_labels(split.parts())
    assert_same_rows(labeled_df, union_with_labels(shuffled.parts()))
    assert_same_rows(labeled_df.select(*RATING_COLUMNS), history)
    splits.validate_holdout(split.dev, split.holdout, history.count())


def test_validate_holdout_detects_missing_rows_and_unknown_ids(spark):
    dev_df = make_ratings_df(spark, [(1, 2, 3.0, 0), (3, 4, 3.0, 0)])
    with pytest.raises(splits.SplitError, match="3 rows instead of 4"):
        splits.validate_holdout(
            dev_df, make_ratings_df(spark, [(1, 4, 3.0, 0)]), n_expected=4
        )
    with pytest.raises(splits.SplitError, match="missing from development"):
        splits.validate_holdout(
            dev_df, make_ratings_df(spark, [(2, 4, 3.0, 0)]), n_expected=3
        )
