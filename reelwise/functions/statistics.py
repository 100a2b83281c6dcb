"""Aggregates and estimators shared by the reports and the models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    nanvl,
    sqrt,
    try_divide,
    when,
)

# A model's holdout RMSE must be below this threshold.
RMSE_GOAL = 0.8649
# Scores are rounded before ranking so that floating-point summation order cannot break ties.
RANKING_DECIMALS = 9


def rmse(actual: Column, predicted: Column) -> Column:
    """Aggregate: root mean squared error over the rows that have a prediction."""
    error = nanvl(actual - predicted, lit(None))
    return sqrt(avg(error * error))


def count_distinct_with_null(value: Column) -> Column:
    """Aggregate: exact distinct count, treating null as one distinct value."""
    return count_distinct(value) + least(count_if(value.isNull()), lit(1))


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate: sum that returns 0 instead of null for empty input."""
    return coalesce(F.sum(value), lit(0))


def pooled_sd(n: Column, total: Column, squared_deviations: Column) -> Column:
    """Aggregate: overall sample standard deviation, computed from pre-aggregated groups.

    Each group provides its row count, sum and sum of squared deviations from the group mean.
    """
    mean = total / n
    ss_between = F.sum(total * mean) - F.sum(total) * F.sum(total) / F.sum(n)
    ss_between = when(
        F.min(mean) < F.max(mean), greatest(ss_between, lit(0.0))
    ).otherwise(0.0)
    return sqrt(try_divide(F.sum(squared_deviations) + ss_between, F.sum(n) - 1))


def shrunk_mean(total: Column, n: Column, lam: float) -> Column:
    """Return the mean regularized towards zero, equivalent to adding ``lam`` zero-valued rows."""
    return total / (n + lam)


def round_ranking_score(score: Column) -> Column:
    """Round a score to the precision used for ranking."""
    return F.round(score, RANKING_DECIMALS)
