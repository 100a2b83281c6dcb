"""Ridge regression on named binary features, such as individual genres.

The normal equations are stored as a sparse table of feature co-occurrence counts. They are solved
by conjugate gradients with a block Jacobi preconditioner, which solves each block of features
exactly, one block per task. Features are assigned to blocks by frequency. One iteration suffices if
all features fit in one block; otherwise the number depends on how strongly the blocks are coupled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    struct,
    when,
)

from reelwise.models.conjugate_gradients import MAX_ITERATIONS, ConvergenceError
from reelwise.operators.lookups import Dimension, FactTable, lookup
from reelwise.operators.ordering import with_row_number
from reelwise.session import register_pickle_by_value
from reelwise.sources.folders import ScratchStorage, write_with_metrics

register_pickle_by_value(__name__)

BLOCK_FEATURES = 1024
# Relative tolerance: stop once the residual norm falls to this fraction of its initial value.
TOLERANCE = 1e-12


def fit_ridge_weights(
    groups: DataFrame, lam: float, block_size: int = BLOCK_FEATURES
) -> DataFrame:
    """Return ``(feature, n, weight)`` minimising the squared error with an L2 penalty of ``lam``.

    Each row of ``groups`` aggregates ``n`` observations that have the distinct names in
    ``features`` and whose targets sum to ``total``. There is no intercept, and ``lam`` must be
    positive.
    """
    with ScratchStorage() as scratch:
        matrix, state = _build_normal_equations(groups, lam, block_size, scratch)
        squared_norms, stale_dfs = [], []
        for _ in range(MAX_ITERATIONS):
            preconditioned = state.groupBy("block").applyInArrow(
                _solve_block, state.schema
            )
            preconditioned, metrics = write_with_metrics(
                scratch.store, preconditioned, size=expr("sum(residual * move)")
            )
            squared_norms.append(metrics["size"] or 0.0)
            if squared_norms[-1] <= TOLERANCE**2 * squared_norms[0]:
                return scratch.keep(preconditioned).select("feature", "n", "weight")
            scratch.release(*stale_dfs)

            beta = (
                squared_norms[-1] / squared_norms[-2] if len(squared_norms) > 1 else 0.0
            )
            state = preconditioned.withColumn(
                "direction", col("move") + beta * col("direction")
            )
            with_product, metrics = write_with_metrics(
                scratch.store,
                _with_matrix_product(state, matrix),
                bend=expr("sum(direction * product)"),
            )
            step_size, stale_dfs = squared_norms[-1] / metrics["bend"], [
                preconditioned,
                with_product,
            ]
            weight = col("weight") + step_size * col("direction")
            residual = col("residual") - step_size * col("product")
            state = with_product.withColumns(
                {"weight": weight, "residual": residual}
            ).drop("product")
    raise ConvergenceError(
        f"The weights haven't settled after {MAX_ITERATIONS} iterations"
    )


def _build_normal_equations(
    groups: DataFrame, lam: float, block_size: int, scratch: ScratchStorage
) -> tuple[DataFrame, DataFrame]:
    """Return the sparse matrix entries and the initial solver state.

    The state holds each feature's right-hand side and its matrix ``row`` within its block.
    """
    sums = F.sum("n").alias("n"), F.sum("total").alias("total")
    exploded = (
        groups.groupBy("features").agg(*sums).withColumn("feature", explode("features"))
    )
    is_diagonal = col("feature") == col("other")
    matrix = scratch.store(
        exploded.withColumn("other", explode("features"))
        .groupBy("feature", "other")
        .agg(*sums)
        .withColumn("entry", col("n") + when(is_diagonal, float(lam)).otherwise(0.0))
    )
    features = with_row_number(
        matrix.where(is_diagonal), [desc("n"), "feature"], "position"
    )
    features = scratch.store(
        features.selectExpr(
            "feature",
            "n",
            "total AS residual",
            f"(position - 1) DIV {block_size} AS block",
        )
    )
    block_lookups = (
        Dimension(
            features.selectExpr(f"feature AS {join_key}", f"block AS {join_key}_block"),
            [join_key],
        )
        for join_key in ("feature", "other")
    )
    block_rows = (
        FactTable(matrix)
        .lookup(*block_lookups)
        .where("feature_block = other_block")
        .groupBy("feature")
        .agg(collect_list(struct("other", "entry")).alias("row"))
    )
    initial_values = dict.fromkeys(["weight", "move", "direction"], lit(0.0))
    return matrix, features.join(block_rows, "feature").withColumns(initial_values)


def _with_matrix_product(state: DataFrame, matrix: DataFrame) -> DataFrame:
    terms = lookup(matrix, state.selectExpr("feature AS other", "direction"), "other")
    products = terms.groupBy("feature").agg(expr("sum(entry * direction) AS product"))
    return state.join(products, "feature")


def _solve_block(block: pa.Table) -> pa.Table:
    """Set ``move`` to the preconditioned residual by solving this diagonal block exactly."""
    rows = block["row"].combine_chunks()
    other_features, entries = rows.flatten().flatten()
    column_indices = pc.index_in(
        other_features, block["feature"].combine_chunks()
    ).to_numpy()
    dense = np.zeros((len(block), len(block)))
    dense[np.repeat(np.arange(len(block)), rows.value_lengths()), column_indices] = (
        entries.to_numpy()
    )
    solution = np.linalg.solve(dense, block["residual"].to_numpy())
    return block.set_column(
        block.column_names.index("move"), block.field("move"), [solution]
    )
