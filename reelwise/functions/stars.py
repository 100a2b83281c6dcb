"""Column expressions for the rating scale: zero to five stars in half-star increments."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import ceil, coalesce, lit, when

MIN_STARS = 0.0
MAX_STARS = 5.0


def is_finite(rating: Column) -> Column:
    """Return false for null, NaN or infinity. Plain comparisons allow Parquet filter pushdown."""
    return rating.isNotNull() & (rating > -math.inf) & (rating < math.inf)


def is_on_scale(rating: Column) -> Column:
    """Check that a rating is a multiple of 0.5 between zero and five."""
    return rating.between(MIN_STARS, MAX_STARS) & (rating % 0.5 == 0)


def clip_to_scale(prediction: Column) -> Column:
    """Clip a prediction to the rating range, preserving nulls."""
    return (
        when(prediction < MIN_STARS, MIN_STARS)
        .when(prediction > MAX_STARS, MAX_STARS)
        .otherwise(prediction)
    )


def clamp_prediction(prediction: Column) -> Column:
    """Clip a prediction to the rating range, using the midpoint if null (no mean available)."""
    return coalesce(clip_to_scale(prediction), lit((MIN_STARS + MAX_STARS) / 2))


def nearest_step(value: Column, width: float = 0.5) -> Column:
    """Return the integer ``k`` for which ``k * width`` is nearest to the value; ties round down."""
    return ceil(value / width - 0.5)
