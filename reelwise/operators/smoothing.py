"""LOESS: local quadratic regression with tricube weights (Cleveland and Devlin, 1988).

The nearest neighbours of any position are consecutive points in the sorted series. For each
position, we find the rank of its first neighbour, join only the point blocks that overlap its
neighbourhood and aggregate weighted moments. The 3x3 system is solved with column expressions.

A confidence band requires a fit at all n points. The weights are polynomial on each side of a
position, so these fits use the precomputed moments in ``point_blocks`` for long ranges, which
brings the total cost to roughly O(n log n).
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    sqrt,
    when,
)

from reelwise.operators import point_blocks
from reelwise.operators.lookups import lookup
from reelwise.operators.ordering import with_row_number, with_running_total
from reelwise.sources.folders import materialize

DEFAULT_SPAN = Fraction(15, 100)
GRID_SIZE = 80
# Normal critical value for a two-sided 95% confidence band.
BAND_WIDTH = 1.96
# With fewer residual degrees of freedom the curve interpolates and has no error estimate.
MIN_DEGREES_OF_FREEDOM = 1e-6
# Minimum number of positively weighted points needed to fit a quadratic.
MIN_POINTS = 3


def smooth(
    series: DataFrame,
    x: Column,
    y: Column,
    span: Fraction = DEFAULT_SPAN,
    grid_size: int = GRID_SIZE,
    band: bool = False,
    student: bool = False,
) -> DataFrame:
    """Smooth a series with one point per ``x`` and return ``(grid_step, x, fit)``.

    The grid is evenly spaced from the first point to the last, and each fit uses the nearest
    ``span`` fraction of the points. ``band`` adds the standard error ``se`` and the 95% confidence
    bounds ``low`` and ``high``, which requires an additional fit at every point. The critical value
    is 1.96 or, with ``student``, the t quantile at the residual degrees of freedom; the difference
    matters for short series. Values are null where too few points have positive weight.
    """
    points = series.select(x.cast("double").alias("x"), y.alias("y")).dropna()
    points = materialize(with_row_number(points, ["x"], "rank"))
    n_points, min_x, max_x = points.agg(count("*"), F.min("x"), F.max("x")).first()
    x_range = lit(max_x).cast("double") - min_x
    grid = series.sparkSession.range(0, grid_size if n_points else 0, 1, 1).select(
        col("id").cast("int").alias("grid_step"),
        (col("id") * x_range / (grid_size - 1) + min_x).alias("x"),
    )

    # The farthest neighbour sets the bandwidth and has zero weight.
    n_neighbours = math.floor(span * n_points)
    if n_neighbours <= MIN_POINTS:
        null_columns = ["fit", "se", "low", "high"] if band else ["fit"]
        return grid.withColumns(dict.fromkeys(null_columns, lit(None).cast("double")))
    if not band:
        return _with_local_fits(grid, points, n_neighbours).select(
            "grid_step", "x", "fit"
        )
    observed = points.select("x", "rank", col("y").alias("observed"))
    positions = grid.unionByName(observed, allowMissingColumns=True)
    return _with_confidence_band(
        materialize(_with_local_fits(positions, points, n_neighbours)), student
    )


def _with_confidence_band(fits: DataFrame, student: bool) -> DataFrame:
    fit = col("fit")
    is_on_grid = col("grid_step").isNotNull()
    n_null_fits, residual_sum_of_squares, degrees_of_freedom = (
        fits.where(~is_on_grid)
        .agg(
            count_if(fit.isNull()),
            F.sum(F.pow(col("observed") - fit, 2)),
            F.sum(1 - 2 * col("leverage") + col("squared_coefficients")),
        )
        .first()
    )
    variance, critical_value = None, BAND_WIDTH
    if not n_null_fits and (degrees_of_freedom or 0) >= MIN_DEGREES_OF_FREEDOM:
        variance = residual_sum_of_squares / degrees_of_freedom
        critical_value = (
            _t_quantile(fits.sparkSession, degrees_of_freedom)
            if student
            else critical_value
        )
    margin = critical_value * col("se")
    return (
        fits.where(is_on_grid)
        .withColumn("se", sqrt(col("squared_coefficients") * variance))
        .select("grid_step", "x", "fit", "se")
        .withColumns({"low": fit - margin, "high": fit + margin})
    )


def _t_quantile(spark: SparkSession, degrees_of_freedom: float) -> float:
    """Return the two-sided 95% critical value of the t distribution.

    Spark SQL has no such function, so this uses the Commons Math library bundled with Spark.
    """
    distributions = spark._jvm.org.apache.commons.math3.distribution
    return distributions.TDistribution(degrees_of_freedom).inverseCumulativeProbability(
        0.975
    )


def _with_neighbourhoods(
    positions: DataFrame, points: DataFrame, n_neighbours: int
) -> DataFrame:
    """Add ``first`` (rank of the first neighbour) and ``reach`` (distance to the farthest)."""

    def shift_ranks(offset: int, x_alias: str) -> DataFrame:
        return points.select(
            (col("rank") - offset).alias("first"), col("x").alias(x_alias)
        )

    # The window slides by one point at the midpoint of its first point and the next one outside it.
    breakpoints = (
        shift_ranks(0, "left")
        .join(shift_ranks(n_neighbours, "next"), "first")
        .select(((col("left") + col("next")) / 2).alias("x"), lit(1).alias("move"))
    )
    combined = positions.withColumn("move", lit(0)).unionByName(
        breakpoints, allowMissingColumns=True
    )
    neighbourhoods = (
        with_running_total(combined, ["x", "move"], col("move"), "n_moves")
        .where("move = 0")
        .select(*positions.columns, (col("n_moves") + 1).alias("first"))
    )
    neighbourhoods = lookup(neighbourhoods, shift_ranks(0, "left"), "first")
    neighbourhoods = lookup(
        neighbourhoods, shift_ranks(n_neighbours - 1, "right"), "first"
    )
    bandwidth = greatest(col("x") - col("left"), col("right") - col("x"))
    return neighbourhoods.select(*positions.columns, "first", bandwidth.alias("reach"))


def _with_local_fits(
    positions: DataFrame, points: DataFrame, n_neighbours: int
) -> DataFrame:
    """Add ``fit``, ``leverage`` and ``squared_coefficients`` to each position ``x``.

    A fit is a weighted sum of the points' values. ``squared_coefficients`` is the sum of the
    squared weights, and ``leverage`` is the weight of a point located at the position itself.
    Positions that are data points have a ``rank`` and can use precomputed block moments. The few
    remaining positions scan every neighbour.
    """
    last_rank_sql = f"first + {n_neighbours - 1}"
    max_level = 0
    covering_blocks = point_blocks.base_blocks_between("first", last_rank_sql)
    if "rank" in positions.columns:
        max_level = point_blocks.get_max_level(n_neighbours)
        multilevel_blocks = point_blocks.covering_blocks_between(
            "first", "rank", last_rank_sql, max_level
        )
        covering_blocks = when(isnull("rank"), covering_blocks).otherwise(
            multilevel_blocks
        )
    blocks = point_blocks.build_blocks(points, max_level)
    n_partitions = points.sparkSession.sparkContext.defaultParallelism

    def aggregate_neighbours(
        neighbourhoods: DataFrame, agg_exprs: list[str]
    ) -> DataFrame:
        # Repartition explicitly: the input is small but compute-heavy, so size is a poor guide.
        required_blocks = neighbourhoods.repartition(n_partitions, "x").select(
            "*", inline(covering_blocks)
        )
        return (
            lookup(required_blocks, blocks, *point_blocks.BLOCK_KEYS)
            .selectExpr(*neighbourhoods.columns, "inline(points)")
            .where("abs(point - x) < reach")
            .selectExpr("*", "abs(point - x) / reach AS u")
            .selectExpr("*", "(1 - u * u * u) * (1 - u * u * u) * (1 - u * u * u) AS w")
            .groupBy(*neighbourhoods.columns)
            .agg(*map(expr, agg_exprs))
        )

    # Moments around the weighted mean stay well conditioned, even across a wide gap in the series.
    centre_sql = "sum(mass * w * point) / sum(mass * w) AS centre"
    centred = aggregate_neighbours(
        _with_neighbourhoods(positions, points, n_neighbours), [centre_sql]
    )
    power_terms = [" * (point - centre)" * power for power in range(5)]
    moments = aggregate_neighbours(
        centred,
        [
            "rint(sum(mass)) AS n_weighted",
            *(
                f"sum(mass * w{term}) AS s{power}"
                for power, term in enumerate(power_terms)
            ),
            *(
                f"sum(mass * w * w{term}) AS q{power}"
                for power, term in enumerate(power_terms)
            ),
            *(
                f"sum(y_mass * w{term}) AS t{power}"
                for power, term in enumerate(power_terms[:3])
            ),
        ],
    )
    return _solve_normal_equations(moments).select(
        *positions.columns, "fit", "leverage", "squared_coefficients"
    )


def _solve_normal_equations(moments: DataFrame) -> DataFrame:
    """Solve the normal equations using cofactors.

    A point at offset ``d`` from the centre has the coefficient ``w * (a + b d + c d^2)``.
    """
    return (
        moments.selectExpr(
            "*",
            "x - centre AS d",
            "s2 * s4 - s3 * s3 AS c00",
            "s2 * s3 - s1 * s4 AS c01",
            "s1 * s3 - s2 * s2 AS c02",
            "s0 * s4 - s2 * s2 AS c11",
            "s1 * s2 - s0 * s3 AS c12",
            "s0 * s2 - s1 * s1 AS c22",
        )
        .selectExpr(
            "*",
            f"if(n_weighted >= {MIN_POINTS}, s0 * c00 + s1 * c01 + s2 * c02, NULL) AS det",
        )
        .selectExpr(
            "*",
            "try_divide(c00 + c01 * d + c02 * d * d, det) AS a",
            "try_divide(c01 + c11 * d + c12 * d * d, det) AS b",
            "try_divide(c02 + c12 * d + c22 * d * d, det) AS c",
        )
        .selectExpr(
            "*",
            "a * t0 + b * t1 + c * t2 AS fit",
            "a + b * d + c * d * d AS leverage",
            "a * a * q0 + 2 * a * b * q1 + (b * b + 2 * a * c) * q2 + 2 * b * c * q3 + c * c * q4"
            " AS squared_coefficients",
        )
    )
