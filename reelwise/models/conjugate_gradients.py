"""Conjugate gradient solver for penalised least squares, with vectors as DataFrame columns.

The DataFrame has one row per unknown, with its observation count ``n``. Dividing by ``n + lam``
preconditions the system and converts a ``residual`` into the update a refit would apply to that
unknown.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

MAX_ITERATIONS = 1000


class ConvergenceError(RuntimeError):
    """The solver did not converge within the iteration limit."""


class StepResult(NamedTuple):
    """Result of one iteration: the new state, the step size and the largest remaining update."""

    state: DataFrame
    length: float
    largest_move: float


def start(system: DataFrame, lam: float) -> DataFrame:
    """Initialise the solver state with a zero ``solution`` and the first search ``direction``.

    ``system`` must hold the right-hand side in its ``residual`` column.
    """
    return system.withColumns(
        {"solution": lit(0.0), "direction": _preconditioned_residual(lam)}
    )


def run_cg_step(state: DataFrame, lam: float) -> StepResult:
    """Run one conjugate gradient iteration.

    ``state`` must be materialized and have a ``product`` column: the matrix times ``direction``.
    """
    residual = col("residual")
    direction = col("direction")
    product = col("product")
    update = _preconditioned_residual(lam)
    sq_norm, curvature = state.agg(
        F.sum(residual * update), F.sum(direction * product)
    ).first()
    if not sq_norm:
        return StepResult(state.drop("product"), 0.0, 0.0)
    step_size = sq_norm / curvature
    solution = col("solution") + step_size * direction
    state = state.withColumns(
        {"solution": solution, "residual": residual - step_size * product}
    )
    new_sq_norm, max_update = state.agg(
        F.sum(residual * update), F.max(F.abs(update))
    ).first()
    state = state.withColumn("direction", update + new_sq_norm / sq_norm * direction)
    return StepResult(state.drop("product"), step_size, max_update)


def _preconditioned_residual(lam: float) -> Column:
    return col("residual") / (col("n") + lam)
