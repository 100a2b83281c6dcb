"""Test histograms and local regression smoothing on series with known results."""

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, inline

from reelwise.operators import point_blocks
from reelwise.operators.histograms import (
    fixed_width_histogram,
    histogram,
    log_histogram,
)
from reelwise.operators.smoothing import smooth
from reelwise.sources.folders import materialize
from reelwise.sources.tables import create_literal_df
from tests.by_hand import local_regression


def make_values_df(spark, values):
    return create_literal_df(spark, [(value,) for value in values], "x double")


def fit_smoothed_curve(spark, x, y, **options):
    series_df = create_literal_df(
        spark, zip(map(float, x), map(float, y)), "x double, y double"
    )
    curve_df = smooth(series_df, col("x"), col("y"), **options)
    return curve_df.toPandas().sort_values("grid_step")


def test_half_star_bins_are_right_closed_and_include_empty_bins(spark):
    bins = fixed_width_histogram(
        make_values_df(spark, [-0.5, 0.75, 0.76, 1.0]), col("x")
    )
    assert sorted(bins.collect()) == [
        (-1, -0.5, 1),
        (0, 0.0, 0),
        (1, 0.5, 1),
        (2, 1.0, 2),
    ]


def test_outer_bins_are_centred_on_min_and_max(spark):
    bins = histogram(
        make_values_df(spark, [0.0, 0.5, 0.51, 3.0, None]), col("x"), n_bins=4
    )
    expected = [(0, -0.5, 0.5, 2), (1, 0.5, 1.5, 1), (2, 1.5, 2.5, 0), (3, 2.5, 3.5, 1)]
    assert sorted(bins.collect()) == expected


def test_log_histogram_of_constant_values_has_one_bin(spark):
    assert log_histogram(make_values_df(spark, [7.0, 7.0]), col("x")).collect() == [
        (0, 7.0, 7.0, 2)
    ]


def test_smoothing_reproduces_quadratic(spark):
    x = np.cumsum(np.random.default_rng(1).integers(1, 9, size=60))
    curve = fit_smoothed_curve(spark, x, 2 - 0.3 * x + 0.01 * x**2)
    assert curve["x"].to_numpy() == pytest.approx(np.linspace(x[0], x[-1], 80))
    assert curve["fit"].to_numpy() == pytest.approx(
        2 - 0.3 * curve["x"] + 0.01 * curve["x"] ** 2
    )


@pytest.mark.parametrize(
    "n_points, outliers",
    [(250, []), (250, [9999]), (2000, [9999]), (1500, [*range(-(10**7), 450 - 10**7)])],
)
def test_fit_and_confidence_band_match_weighted_least_squares(
    spark, n_points, outliers
):
    rng = np.random.default_rng(2)
    span = Fraction(3, 10)
    x = np.r_[1500 + np.cumsum(rng.integers(1, 3, size=n_points)), outliers].astype(
        float
    )
    y = np.sin(x / 30) + rng.normal(scale=0.2, size=len(x))
    curve = fit_smoothed_curve(spark, x, y, span=span, band=True)
    expected = local_regression(x, y, span)
    assert curve["fit"].to_numpy() == pytest.approx(expected.fit, rel=1e-7)
    assert curve["se"].to_numpy() == pytest.approx(expected.se, rel=1e-7)
    width = (curve["high"] - curve["low"]).to_numpy()
    assert width == pytest.approx(2 * 1.96 * expected.se, rel=1e-7)


def test_compressed_blocks_preserve_weighted_sums_over_large_windows(spark):
    n_points, n_neighbours = 100_000, 15_000
    x = np.cumsum(np.random.default_rng(4).exponential(size=n_points) ** 3)
    rows = zip(range(n_points), x.tolist(), np.cos(x).tolist())
    max_level = point_blocks.get_max_level(n_neighbours)
    points_df = materialize(
        create_literal_df(spark, rows, "rank bigint, x double, y double")
    )
    covering_blocks = point_blocks.covering_blocks_between(
        "id", "id + 5000", f"id + {n_neighbours - 1}", max_level
    )
    windows_df = spark.range(0, n_points - n_neighbours, 997).select(
        "id", inline(covering_blocks)
    )
    joined_df = windows_df.join(
        point_blocks.build_blocks(points_df, max_level), point_blocks.BLOCK_KEYS
    )

    for start, group in (
        joined_df.selectExpr("id", "inline(points)").toPandas().groupby("id")
    ):
        low, middle, high = x[[start, start + 5000, start + n_neighbours - 1]]

        def weight(positions):
            u = (positions - middle) / (
                np.where(positions < middle, low, high) - middle
            )
            return np.maximum(1 - u**3, 0) ** 6 * u**4

        assert len(group) < 1400
        assert group.mass @ weight(group.point) == pytest.approx(
            weight(x).sum(), rel=1e-10
        )
        assert group.y_mass @ weight(group.point) == pytest.approx(
            weight(x) @ np.cos(x), abs=1e-9
        )


def test_student_t_band_has_95_percent_coverage(spark):
    x = np.arange(20.0)
    y = np.random.default_rng(5).normal(size=20)
    curve = fit_smoothed_curve(
        spark, x, y, span=Fraction(1, 2), band=True, student=True
    )
    t_critical = (curve.high - curve.fit) / curve.se
    dof = local_regression(x, y, 0.5).freedom
    t = np.linspace(0, t_critical.mean(), 10_001)
    peak = math.gamma((dof + 1) / 2) / math.gamma(dof / 2) / math.sqrt(dof * math.pi)
    density = peak * (1 + t**2 / dof) ** (-(dof + 1) / 2)
    assert t_critical.min() > 2.1 and 2 * np.trapezoid(density, t) == pytest.approx(
        0.95
    )


def test_short_series_returns_full_grid_with_null_fit(spark):
    curve = fit_smoothed_curve(spark, range(26), range(26), band=True)
    assert len(curve) == 80
    assert curve[["fit", "se", "low", "high"]].isna().all(axis=None)


def test_interpolating_fit_has_no_confidence_band(spark):
    curve = fit_smoothed_curve(
        spark, range(27), np.random.default_rng(3).normal(size=27), band=True
    )
    assert curve["fit"].notna().all()
    assert curve["se"].isna().all()
