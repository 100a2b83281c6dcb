"""Test running totals and order statistics on the small-table and large-table code paths."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from reelwise.operators import ordering
from reelwise.sources.tables import create_literal_df


@pytest.fixture(params=["small", "large"])
def session(request, spark, monkeypatch):
    if request.param == "small":
        return spark
    monkeypatch.setattr(ordering, "SINGLE_RANGE_BYTES", 0)
    monkeypatch.setattr(ordering, "MAX_LOCAL_ROWS", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_running_total_supports_mixed_sort_directions(session):
    rng = random.Random(1)
    rows = [
        (rng.choice([5, rng.randrange(9)]), row_id, rng.randrange(4))
        for row_id in range(300)
    ]
    df = create_literal_df(session, rows, "size int, id int, weight int")
    totals = ordering.with_running_total(
        df, [desc("size"), "id"], col("weight"), "total"
    )

    rows.sort(key=lambda row: (-row[0], row[1]))
    expected = zip(rows, itertools.accumulate(row[2] for row in rows))
    assert sorted(totals.collect()) == sorted((*row, total) for row, total in expected)


def test_row_number_handles_empty_input(session):
    assert ordering.with_row_number(session.range(0), ["id"], "place").collect() == []


@pytest.mark.parametrize(
    "values",
    [
        [2.0],
        [1.0, 4.0],
        [3.0] * 7 + [1.0, 9.5],
        list(np.random.default_rng(1).normal(size=202)),
    ],
)
def test_quantiles_are_exact(session, values):
    probabilities = [
        Fraction(0),
        Fraction(1, 4),
        Fraction(1, 3),
        Fraction(9, 10),
        Fraction(1),
    ]
    df = create_literal_df(session, [(value,) for value in values], "x double")
    quantiles = ordering.FrequencyTable(df, ["x"]).quantiles(probabilities)
    expected = np.quantile(values, [float(p) for p in probabilities])
    assert [q.value for q in quantiles] == pytest.approx(expected, abs=1e-12)
    assert all(
        q.rows_up_to == sum(value <= q.value for value in values) for q in quantiles
    )
