"""Hierarchical blocks over a sorted series, for polynomial range sums in logarithmic time.

A level-0 block holds 64 consecutive points, and the block size doubles at each higher level.
Regardless of its size, a higher-level block stores at most 46 proxy points: positions with a
``mass`` and a ``y_mass`` that match the moments of the original points up to degree 22 (following
Fong and Darve, "The black-box fast multipole method", 2009). Summing a polynomial of that degree
over the proxy points is therefore exact, not an approximation. An original point is its own proxy,
with mass 1.

Moments are computed in a Chebyshev basis scaled to each block's extent, since prefix sums of
monomials would suffer catastrophic cancellation. For the same reason, each block is first split at
the midpoint of its extent, and each half is bounded tightly around its points. This keeps proxy
points out of wide gaps in the series, where a polynomial may be far larger than at any data point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, concat, count, expr, flatten, lit

from reelwise.operators.lookups import Dimension, FactTable
from reelwise.sources.folders import ScratchStorage, materialize

BLOCK_POINTS = 64
BLOCK_KEYS = ["level", "block"]
# A squared tricube weight has degree 18 on either side of its centre and is multiplied by a
# fourth power, so moments of degree 0 to 22 are needed.
N_MOMENTS = 23


def get_max_level(n_points: int) -> int:
    """Return the highest level whose blocks fit in a range of ``n_points`` points."""
    return max((n_points // BLOCK_POINTS).bit_length() - 1, 0)


def build_blocks(points: DataFrame, max_level: int) -> DataFrame:
    """Build ``(level, block, points)`` rows up to ``max_level`` from ``(rank, x, y)`` rows."""
    base_point = expr("struct(x AS point, 1D AS mass, double(y) AS y_mass)")
    blocks = (
        points.withColumn("level", lit(0))
        .groupBy("level", expr(f"rank div {BLOCK_POINTS}").alias("block"))
        .agg(collect_list(base_point).alias("points"))
    )
    with ScratchStorage() as scratch:
        return materialize(
            blocks.unionByName(_build_proxy_points(points, max_level, scratch))
            if max_level
            else blocks
        )


def base_blocks_between(first: str, last: str) -> Column:
    """Return the keys of the level-0 blocks spanning two ranks, given as SQL expressions."""
    indices = f"sequence({_block_index_sql(first)}, {_block_index_sql(last)})"
    return expr(f"transform({indices}, number -> struct(0 AS level, number AS block))")


def covering_blocks_between(
    first: str, middle: str, last: str, max_level: int
) -> Column:
    """Return the keys of disjoint blocks that cover the ranks from ``first`` to ``last``.

    The three ranks are covered by level-0 blocks, so a piecewise function may have breakpoints
    there. Between them there are at most four blocks per level.
    """
    boundaries = [_block_index_sql(rank) for rank in (first, middle, last)]
    boundary_blocks = f"array_distinct(array({', '.join(boundaries)}))"
    parts = [f"transform({boundary_blocks}, n -> struct(0 AS level, n AS block))"]
    for start, end in zip(boundaries, boundaries[1:]):
        low = f"shiftright({start}, level)"
        high = f"shiftright({end}, level)"
        siblings = f"array(if({low} % 2 = 0, {low} + 1, NULL), if({high} % 2 = 1, {high} - 1, NULL))"
        indices = f"filter({siblings}, n -> {low} < n AND n < {high})"
        keys = f"transform({indices}, n -> struct(level AS level, n AS block))"
        parts.append(f"flatten(transform(sequence(0, {max_level}), level -> {keys}))")
    return concat(*map(expr, parts))


def _block_index_sql(rank: str) -> str:
    return f"({rank}) div {BLOCK_POINTS}"


def _build_proxy_points(
    points: DataFrame, max_level: int, scratch: ScratchStorage
) -> DataFrame:
    def with_extent(df: DataFrame, keys: list[str]) -> DataFrame:
        centre = (F.min("x") + F.max("x")) / 2
        radius = (F.max("x") - F.min("x")) / 2
        extents = df.groupBy(*keys).agg(
            centre.alias("centre"), radius.alias("radius"), count("*").alias("n")
        )
        return FactTable(df).lookup(Dimension(scratch.store(extents), keys, counts="n"))

    exploded = points.selectExpr("*", f"explode(sequence(1, {max_level})) AS level")
    exploded = exploded.selectExpr(
        "x", "y", "level", f"shiftright({_block_index_sql('rank')}, level) block"
    )
    halves = with_extent(exploded, BLOCK_KEYS).selectExpr(
        *exploded.columns, "x > centre AS half"
    )
    scaled_x = "zeroifnull(try_divide(x - centre, radius))"

    def compute_moments(factor: str) -> Column:
        sums = (f"sum({factor} * cos({degree} * angle))" for degree in range(N_MOMENTS))
        return expr(f"array({', '.join(sums)})")

    def mass_sql(moments: str) -> str:
        terms = f"transform({moments}, (moment, degree) -> 2 * moment * cos(degree * angle))"
        return f"aggregate({terms}, -{moments}[0], (total, term) -> total + term) / {N_MOMENTS}"

    angles = (
        f"transform(sequence(1, {N_MOMENTS}), at -> (at - 0.5D) * pi() / {N_MOMENTS})"
    )
    proxy_point = (
        f"struct(centre + radius * cos(angle) AS point, {mass_sql('moments')} AS mass, "
        f"{mass_sql('y_moments')} AS y_mass)"
    )
    return (
        with_extent(halves, [*BLOCK_KEYS, "half"])
        .withColumn("angle", expr(f"acos(greatest(-1, least(1, {scaled_x})))"))
        .groupBy(*BLOCK_KEYS, "half", "centre", "radius")
        .agg(
            compute_moments("1").alias("moments"),
            compute_moments("y").alias("y_moments"),
        )
        .withColumn("points", expr(f"transform({angles}, angle -> {proxy_point})"))
        .groupBy(*BLOCK_KEYS)
        .agg(flatten(collect_list("points")).alias("points"))
    )
