"""Fit the five bias effects by iterative backfitting instead of fitting each one once.

Ratings are materialized once, in blocks partitioned by user. Each pass scans them once to refit the
user effects and to sum the residuals (rating minus global mean and user effect) per movie and per
review delay. The other four updates and the training error need only those sums and each movie's
rating count per delay.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    greatest,
    inline,
    lit,
    struct,
)

from reelwise.functions.dates import review_year
from reelwise.functions.statistics import shrunk_mean
from reelwise.models.bias import EFFECT_KEYS, BiasModel, effect_dimension
from reelwise.models.fitting import DEFAULT_LAMBDA
from reelwise.models.user_pass import compute_review_delays
from reelwise.operators.blocks import Block, RatingBlocks, encode, sum_by_group
from reelwise.operators.features import with_review_delay
from reelwise.operators.lookups import FactTable
from reelwise.operators.unions import union_all
from reelwise.sources.folders import ScratchStorage
from reelwise.sources.tables import create_literal_df

TRACE_SCHEMA = "pass_no int, train_rmse double, objective double"
PASS_SCHEMA = (
    "user_id bigint, movie_id bigint, review_delay int, n bigint, effect double, total double, "
    "squares double, part string"
)


def backfit(
    ratings: DataFrame, catalog: DataFrame, n_passes: int, lam: float = DEFAULT_LAMBDA
) -> tuple[BiasModel, DataFrame]:
    """Refit each effect in turn with the other four fixed, for ``n_passes`` passes from zero.

    Returns the final model and a ``(pass_no, train_rmse, objective)`` row per pass. The objective,
    the squared error plus ``lam`` times the squared effects, never increases. Each pass deletes the
    previous pass's intermediate tables, so storage doesn't grow with the number of passes.
    """
    n_rows, mu = ratings.agg(count("*"), avg("rating")).first()
    year = review_year(col("ts")).alias("review_year")
    train_df = ratings.select("user_id", "movie_id", year, col("rating").cast("double"))
    effects, trace, scratch = {}, [], ScratchStorage()
    with ScratchStorage() as shared_scratch:
        blocks = RatingBlocks.of(
            train_df, "user_id", "movie_id", n_rows, shared_scratch
        )
        profiles = _build_movie_profiles(train_df, catalog, mu).repartition(
            len(blocks.labels), "movie"
        )
        profiles = shared_scratch.store_bucketed(profiles, "movie", len(blocks.labels))
        movies = profiles
        for pass_no in range(1, n_passes + 1):
            previous_scratch, scratch = scratch, ScratchStorage()
            with previous_scratch:
                movies = _refit_movies(movies, profiles, effects, lam)
                fitted_movies = scratch.store_bucketed(
                    movies, "movie", len(blocks.labels)
                )
                effect = col("movie_effect").alias("effect")
                effects["movie"] = fitted_movies.select("movie.movie_id", "n", effect)
                movies = profiles.drop("total").join(fitted_movies.drop("n"), "movie")
                outputs = _refit_users(blocks, movies, effects, mu, lam, scratch)
                effects["user"] = outputs["users"].select("user_id", "n", "effect")
                totals = outputs["movies"].select(
                    struct("movie_id").alias("movie"), "total"
                )
                totals = totals.repartition(len(blocks.labels), "movie").groupBy(
                    "movie"
                )
                totals = totals.agg(F.sum("total").alias("total"))
                totals = scratch.store_bucketed(totals, "movie", len(blocks.labels))
                movies = movies.join(totals, "movie")
                for name, other in [("genres", "year"), ("year", "genres")]:
                    residual_expr = (
                        f"total - delay_total - n * (movie_effect + {other}_effect)"
                    )
                    effect_df = _fit_effect(
                        name, _with_effects(movies, effects, other), residual_expr, lam
                    )
                    effects[name] = scratch.store(effect_df)
            movie_effects = _with_movie_level_effects(movies, effects)
            effects["delay"] = scratch.store(
                _refit_delays(movie_effects, outputs["delays"], lam)
            )
            terms = _loss_terms(movie_effects, outputs["delays"], effects, lam)
            sse, penalty = terms.agg(
                greatest(F.sum("error"), lit(0.0)), F.sum("size")
            ).first()
            if n_rows:
                trace.append((pass_no, math.sqrt(sse / n_rows), sse + lam * penalty))
            movies = profiles.drop("total").join(totals, "movie")
    model = BiasModel(mu, lam, n_rows, effects)
    return model, create_literal_df(ratings.sparkSession, trace, TRACE_SCHEMA)


def _build_movie_profiles(
    ratings: DataFrame, catalog: DataFrame, mu: float | None
) -> DataFrame:
    """Return each movie's features, rating count, sum of deviations from ``mu`` and yearly counts.

    ``movie`` wraps the id in a struct to make a null-safe join key: structs with null fields
    compare equal.
    """
    aggregates = count("*").alias("n"), F.sum(col("rating") - mu).alias("total")
    # The collected list stays small: each movie has at most one entry per calendar year.
    yearly_counts = collect_list(struct("review_year", "n")).alias("years")
    return (
        ratings.groupBy("movie_id", "review_year")
        .agg(*aggregates)
        .groupBy("movie_id")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"), yearly_counts)
        .join(catalog, "movie_id", "left")
        .selectExpr(
            "struct(movie_id) AS movie", "genres", "release_year", "n", "total", "years"
        )
    )


def _with_effects(
    df: DataFrame, effects: dict[str, DataFrame], *names: str
) -> DataFrame:
    """Add a ``<name>_effect`` column for each name, using 0 for effects not yet fitted."""
    for name in names:
        if name in effects:
            effect_df = effects[name].selectExpr(
                EFFECT_KEYS[name], f"effect AS {name}_effect"
            )
            df = FactTable(df).lookup(effect_dimension(name, effect_df))
        else:
            df = df.withColumn(f"{name}_effect", lit(0.0))
    return df


def _with_movie_level_effects(
    movies: DataFrame, effects: dict[str, DataFrame]
) -> DataFrame:
    """Add ``explained``, the sum of the three effects shared by all ratings of a movie."""
    combined_effect = expr("movie_effect + genres_effect + year_effect")
    return _with_effects(movies, effects, "genres", "year").withColumn(
        "explained", combined_effect
    )


def _explode_by_delay(movies: DataFrame, column: str) -> DataFrame:
    return with_review_delay(movies.select(column, "release_year", inline("years")))


def _refit_movies(
    movies: DataFrame, profiles: DataFrame, effects: dict[str, DataFrame], lam: float
) -> DataFrame:
    """Return each movie's updated effect and ``delay_total``, the sum of its ratings' delay effects."""
    delays = _with_effects(_explode_by_delay(profiles, "movie"), effects, "delay")
    delays = delays.groupBy("movie").agg(expr("sum(n * delay_effect) AS delay_total"))
    residual = expr("total - delay_total - n * (genres_effect + year_effect)")
    return _with_effects(
        movies.join(delays, "movie"), effects, "genres", "year"
    ).select(
        "movie",
        "n",
        "delay_total",
        shrunk_mean(residual, col("n"), lam).alias("movie_effect"),
    )


def _refit_users(
    blocks: RatingBlocks,
    movies: DataFrame,
    effects: dict[str, DataFrame],
    mu: float | None,
    lam: float,
    scratch: ScratchStorage,
) -> dict[str, DataFrame]:
    """Return the updated ``users`` effects and per-block residual sums for ``movies`` and ``delays``."""

    def sum_user_residuals(block: Block) -> np.ndarray:
        residuals = block.own("rating") - mu - block.joined("explained")
        if block.shared is not None:
            indices = pc.index_in(
                compute_review_delays(block),
                block.shared["review_delay"].combine_chunks(),
            )
            residuals -= block.shared["effect"].to_numpy()[indices.to_numpy()]
        return np.array([block.sum_per_key(), block.sum_per_key(residuals)])

    def finalize_block(
        block: Block, user_stats: np.ndarray, output_mask: np.ndarray
    ) -> Iterator[dict]:
        user_effects = user_stats[1] / (user_stats[0] + lam)
        residuals = block.own("rating") - mu - block.per_rating(user_effects)
        delays, delay_codes = encode(compute_review_delays(block))
        yield {
            "user_id": block.key_ids.filter(output_mask),
            "n": user_stats[0, output_mask],
            "effect": user_effects[output_mask],
            "part": pa.repeat("users", output_mask.sum()),
        }
        yield {
            "movie_id": block.other_ids,
            "total": block.sum_per_other(residuals),
            "part": pa.repeat("movies", len(block.other_ids)),
        }
        yield {
            "review_delay": delays,
            "total": sum_by_group(delay_codes, residuals, len(delays)),
            "squares": sum_by_group(delay_codes, residuals * residuals, len(delays)),
            "part": pa.repeat("delays", len(delays)),
        }

    movie_effects = _with_movie_level_effects(movies, effects).select(
        "movie.movie_id", "release_year", "explained"
    )
    options = {"shared": effects.get("delay"), "nulls_match": True}
    result_df = blocks.sweep(
        movie_effects, sum_user_residuals, finalize_block, PASS_SCHEMA, **options
    )
    return scratch.store_parts(result_df, "users", "movies", "delays")


def _refit_delays(movies: DataFrame, delay_totals: DataFrame, lam: float) -> DataFrame:
    movie_delays = _explode_by_delay(movies, "explained")
    terms = [
        movie_delays.selectExpr("review_delay", "n", "-n * explained AS total"),
        delay_totals.selectExpr("review_delay", "0L AS n", "total"),
    ]
    return _fit_effect("delay", union_all(terms), "total", lam)


def _fit_effect(name: str, df: DataFrame, residual_expr: str, lam: float) -> DataFrame:
    effect = shrunk_mean(F.sum(expr(residual_expr)), F.sum("n"), lam)
    return df.groupBy(EFFECT_KEYS[name]).agg(
        F.sum("n").alias("n"), effect.alias("effect")
    )


def _loss_terms(
    movies: DataFrame,
    delay_totals: DataFrame,
    effects: dict[str, DataFrame],
    lam: float,
) -> DataFrame:
    """Return rows whose ``error`` sums to the squared error and ``size`` to the squared effects.

    The error is the residual sum of squares after the user effects, minus the reductions from the
    movie-level effects and then the delay effects.
    """
    errors = [
        (delay_totals, col("squares")),
        (movies, expr("n * explained * explained - 2 * explained * total")),
        (effects["delay"], -(col("n") + 2 * lam) * F.pow("effect", 2)),
    ]
    error_terms = [
        df.select(error.alias("error"), lit(0.0).alias("size")) for df, error in errors
    ]
    penalty_terms = (
        df.selectExpr("0D AS error", "effect * effect AS size")
        for df in effects.values()
    )
    return union_all([*error_terms, *penalty_terms])
