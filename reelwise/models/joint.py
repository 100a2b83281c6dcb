"""Joint fitting of movie and user effects, iterated to convergence.

Given the movie effects, the optimal user effects have a closed form, so only the movie effects are
solved for, by conjugate gradients. Alternating least squares costs the same per iteration, but
needs hundreds of iterations when one user has rated one movie many times.

The ratings are stored once, in blocks partitioned by user; an iteration shuffles only per-movie
values.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from reelwise.models import conjugate_gradients
from reelwise.models.bias import BiasModel
from reelwise.models.conjugate_gradients import MAX_ITERATIONS, ConvergenceError
from reelwise.models.fitting import DEFAULT_LAMBDA
from reelwise.operators.blocks import Block, RatingBlocks
from reelwise.sources.folders import ScratchStorage, TableFolder

ITERATION_METADATA_FILE = "_iteration"
TOLERANCE = 5e-5
PASS_SCHEMA = (
    "user_id bigint, movie_id bigint, n bigint, effect double, response double, total double, "
    "part string"
)


def fit_jointly(
    ratings: DataFrame,
    folder: TableFolder,
    lam: float = DEFAULT_LAMBDA,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> BiasModel:
    """Fit movie and user effects that minimise the squared error with an L2 penalty of ``lam``.

    Stops when refitting any effect would change it by at most ``tolerance``. Each iteration is
    checkpointed in ``folder``, and a later call on the same ratings resumes from the latest one.
    """
    checksum = F.sum(F.hash("user_id", "movie_id", "rating").cast("decimal(18)")).cast(
        "string"
    )
    n_rows, mu, checksum = ratings.agg(count("*"), avg("rating"), checksum).first()
    fingerprint = {"n_rows": n_rows, "checksum": checksum, "lam": lam}
    training_df = ratings.select("user_id", "movie_id", col("rating").cast("double"))

    iteration, max_update = _find_last_checkpoint(folder, fingerprint)
    tables = {
        name: _get_iteration_folder(folder, iteration).read(name)
        for name in ("movies", "users")
        if iteration
    }
    with ScratchStorage() as block_storage:
        system = None
        while not iteration or max_update > tolerance:
            if iteration >= max_iterations:
                raise ConvergenceError(
                    f"The effects haven't settled after {iteration} iterations"
                )
            if system is None:
                blocks = RatingBlocks.of(
                    training_df, "user_id", "movie_id", n_rows, block_storage
                )
                system = _MovieEffectSystem(blocks, mu, lam, ScratchStorage())
            with system.scratch:
                tables, max_update = system.iterate(
                    tables["movies"] if iteration else system.start()
                )
                iteration += 1
                checkpoint = _get_iteration_folder(folder, iteration)
                checkpoint.write_note(ITERATION_METADATA_FILE, {})
                tables = checkpoint.write_all(tables)
            checkpoint.write_note(
                ITERATION_METADATA_FILE,
                {"problem": fingerprint, "largest_move": max_update},
            )

    movies = tables["movies"].selectExpr("movie_id", "n", "solution AS effect")
    return BiasModel(mu, lam, n_rows, {"movie": movies, "user": tables["users"]})


@dataclass(frozen=True)
class _MovieEffectSystem:
    """The normal equations for the movie effects, with the optimal user effects substituted in."""

    blocks: RatingBlocks
    mu: float | None
    lam: float
    scratch: ScratchStorage

    def start(self) -> DataFrame:
        by_movie = self._pass(None)["movies"].groupBy("movie_id")
        movies = by_movie.agg(F.sum("n").alias("n"), F.sum("total").alias("residual"))
        return self.scratch.store(conjugate_gradients.start(movies, self.lam))

    def iterate(self, movies: DataFrame) -> tuple[dict[str, DataFrame], float]:
        parts = self._pass(movies.select("movie_id", "solution", "direction"))
        responses = (
            parts["movies"].groupBy("movie_id").agg(F.sum("total").alias("responses"))
        )
        product = f"(n + {self.lam}D) * direction - responses AS product"
        movies = movies.join(responses, "movie_id").selectExpr(*movies.columns, product)
        step = conjugate_gradients.run_cg_step(self.scratch.store(movies), self.lam)
        effect = col("effect") - step.length * col("response")
        users = parts["users"].select("user_id", "n", effect.alias("effect"))
        return {"movies": step.state, "users": users}, step.largest_move

    def _pass(self, movies: DataFrame | None) -> dict[str, DataFrame]:
        """Compute each user's optimal ``effect`` and ``response``, and per-movie response totals.

        A user's response is the decrease in their effect per unit step of the movie effects along
        the search direction; ``total`` sums it per block and movie. Without ``movies``, ``total``
        instead sums the residuals left after fitting only the user effects.
        """
        mu = self.mu
        lam = self.lam
        is_initial_pass = movies is None

        def compute_user_sums(block: Block) -> np.ndarray:
            values = [block.own("rating") - mu]
            if not is_initial_pass:
                values = [
                    values[0] - block.joined("solution"),
                    block.joined("direction"),
                ]
            return np.array(
                list(map(block.sum_per_key, [None, ~np.isnan(values[0]), *values]))
            )

        def finalize_block(
            block: Block, user_sums: np.ndarray, output_mask: np.ndarray
        ) -> Iterator[dict]:
            means = np.where(
                user_sums[1] > 0, user_sums[2:] / (user_sums[0] + lam), np.nan
            )
            values = block.per_rating(means[-1])
            if is_initial_pass:
                values = block.own("rating") - mu - values
            else:
                yield {
                    "user_id": block.key_ids.filter(output_mask),
                    "n": user_sums[0, output_mask],
                    "effect": pa.array(means[0, output_mask], from_pandas=True),
                    "response": pa.array(means[1, output_mask], from_pandas=True),
                    "part": pa.repeat("users", output_mask.sum()),
                }
            null_mask = block.sum_per_other(~np.isnan(values)) == 0
            yield {
                "movie_id": block.other_ids,
                "total": pa.array(block.sum_per_other(values), mask=null_mask),
                "part": pa.repeat("movies", len(block.other_ids)),
                **({"n": block.sum_per_other()} if is_initial_pass else {}),
            }

        if is_initial_pass:
            movies = self.blocks.routes.sparkSession.range(0).toDF("movie_id")
        result_df = self.blocks.sweep(
            movies, compute_user_sums, finalize_block, PASS_SCHEMA
        )
        return self.scratch.store_parts(result_df, "users", "movies")


def _get_iteration_folder(folder: TableFolder, iteration: int) -> TableFolder:
    return folder / f"iteration-{iteration:06d}"


def _find_last_checkpoint(
    folder: TableFolder, fingerprint: dict
) -> tuple[int, float | None]:
    """Return the iteration number and largest update of the latest matching checkpoint."""
    for name in folder.last_children_with(f"{ITERATION_METADATA_FILE}.json"):
        metadata = (folder / name).read_note(ITERATION_METADATA_FILE) or {}
        if metadata.get("problem") == fingerprint:
            return int(name.removeprefix("iteration-")), metadata["largest_move"]
    return 0, None
