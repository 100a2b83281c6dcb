"""Passes over user-partitioned rating blocks for fitting and scoring bias models."""

from __future__ import annotations

import functools
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelwise.models.bias import CONTEXT_EFFECTS, EFFECT_KEYS, KEY_TYPES
from reelwise.operators.blocks import (
    Block,
    RatingBlocks,
    matrix_to_lists,
    encode,
    sum_by_group,
)
from reelwise.session import register_pickle_by_value
from reelwise.sources.folders import ScratchStorage

register_pickle_by_value(__name__)

USER_COLUMNS = {
    "user_id": "bigint",
    "user_n": "bigint",
    "user_effects": "array<double>",
}
CONTEXT_KEYS = {EFFECT_KEYS[name]: KEY_TYPES[name] for name in CONTEXT_EFFECTS}
RESIDUAL_COLUMNS = {f"{name}_residuals": "array<double>" for name in CONTEXT_EFFECTS}
CONTEXT_COLUMNS = (
    CONTEXT_KEYS | {"n": "bigint", "is_fitted": "boolean"} | RESIDUAL_COLUMNS
)

# A candidate model's global mean, movie effect lambda and user effect lambda.
CandidateParams = tuple[float, float, float]


def fit_users(
    blocks: RatingBlocks,
    movies: DataFrame,
    settings: Sequence[CandidateParams],
    parts: Sequence[str],
    scratch: ScratchStorage | None = None,
) -> dict[str, DataFrame]:
    """Compute the requested ``parts`` (``users``, ``contexts``), stored in ``scratch`` if given.

    ``contexts`` holds each block's rating count ``n`` per genre combination, year and delay.
    ``is_fitted`` is true if any of those ratings has a residual. A block's residual sums for each
    genre combination, year or delay appear on only one fitted row and are null on the others.
    """

    def finalize_block(
        block: Block, user_sums: np.ndarray, output_mask: np.ndarray
    ) -> Iterator[dict]:
        effects = _compute_user_effects(user_sums, settings)
        if "users" in parts:
            yield {
                "user_id": block.key_ids.filter(output_mask),
                "user_n": user_sums[0, output_mask],
                "user_effects": matrix_to_lists(effects.T[output_mask]),
                "part": pa.repeat("users", output_mask.sum()),
            }
        if "contexts" in parts:
            pairs = zip(_iter_movie_residuals(block, settings), effects)
            yield _aggregate_contexts(
                block,
                (residual - block.per_rating(effect) for residual, effect in pairs),
            )

    if not parts:
        return {}
    columns = {"users": USER_COLUMNS, "contexts": CONTEXT_COLUMNS}
    fields = [
        f"{name} {dtype}" for part in parts for name, dtype in columns[part].items()
    ]
    schema = ", ".join([*fields, "part string"])
    result_df = blocks.sweep(
        movies,
        lambda block: _compute_user_sums(block, settings),
        finalize_block,
        schema,
    )
    if scratch is None:
        tables = {part: result_df.where(col("part") == part) for part in parts}
    else:
        tables = scratch.store_parts(result_df, *parts)
    return {part: table.select(*columns[part]) for part, table in tables.items()}


def compute_squared_errors(
    blocks: RatingBlocks,
    tables: Mapping[str, DataFrame],
    settings: Sequence[CandidateParams],
    predictors: Sequence[tuple[int, int]],
    fold: int | None = None,
) -> DataFrame:
    """Return ``(index, n_scored, squares)`` for each ``(candidate, n_effects)`` predictor.

    If ``fold`` is given, only that fold is scored and the other folds are the training set. The
    user effects are then recomputed within each block, which is cheaper than storing and shuffling
    them. The genre, year and delay tables are replicated to every block, so they must be small.
    """
    predictors, context_names = list(map(tuple, predictors)), list(tables)[2:]

    def score_block(
        block: Block, has_user: np.ndarray, user_effects: np.ndarray
    ) -> Iterator[dict]:
        n, total = (block.table[name].to_numpy() for name in ("movie_n", "movie_total"))
        matrices = [user_effects]
        row_indices = [block.key]
        has_user = has_user & block.key_ids.is_valid().to_numpy()
        is_known = [~np.isnan(n)[block.other], has_user[block.key]]
        for name in context_names:
            table = block.shared.filter(block.shared[f"{name}_n"].is_valid())
            values, index = _encode_context_key(block, EFFECT_KEYS[name])
            table = table.take(
                pc.index_in(values, table[EFFECT_KEYS[name]].combine_chunks())
            )
            matrices.append(_lists_to_matrix(table[f"{name}_effects"], len(settings)))
            row_indices.append(index)
            is_known.append(table[f"{name}_n"].is_valid().to_numpy()[index])
        rating = block.own("rating")
        counts = []
        error_sums = []
        is_scored = np.logical_and.accumulate([~np.isnan(rating), *is_known])
        for candidate, n_effects in predictors:
            (mu, lam, _), n_effects = settings[candidate], min(n_effects, len(is_known))
            terms = [((total - n * mu) / (n + lam), block.other)]
            terms += [
                (matrix[:, candidate], idx)
                for matrix, idx in zip(matrices, row_indices)
            ]
            prediction = sum((effects[idx] for effects, idx in terms[:n_effects]), mu)
            squared_errors = ((rating - prediction) ** 2)[is_scored[n_effects]]
            counts.append(len(squared_errors))
            error_sums.append(
                None if np.isnan(squared_errors).all() else np.nansum(squared_errors)
            )
        yield {
            "index": range(len(predictors)),
            "n_scored": counts,
            "squares": error_sums,
        }

    def score_with_stored_effects(block: Block) -> Iterator[dict]:
        effects = _lists_to_matrix(block.keyed["user_effects"], len(settings))
        return score_block(block, block.keyed["user_n"].is_valid().to_numpy(), effects)

    def compute_training_sums(block: Block) -> np.ndarray:
        return _compute_user_sums(block.where(block.own("fold") != fold), settings)

    def score_holdout(
        block: Block, user_sums: np.ndarray, _: np.ndarray
    ) -> Iterator[dict]:
        holdout = block.where(block.own("fold") == fold)
        return score_block(
            holdout, user_sums[0] > 0, _compute_user_effects(user_sums, settings).T
        )

    def union_by_name(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.unionByName(right, allowMissingColumns=True)

    context_df = (
        functools.reduce(union_by_name, map(tables.get, context_names))
        if context_names
        else None
    )
    movies = tables["movie"]
    schema = "index int, n_scored bigint, squares double"
    if fold is None:
        scores_df = blocks.map(
            movies,
            score_with_stored_effects,
            schema,
            keyed=tables["user"],
            shared=context_df,
        )
    else:
        scores_df = blocks.sweep(
            movies, compute_training_sums, score_holdout, schema, shared=context_df
        )
    return scores_df.groupBy("index").agg(
        *(F.sum(name).alias(name) for name in scores_df.columns[1:])
    )


def _iter_movie_residuals(
    block: Block, settings: Sequence[CandidateParams]
) -> Iterator[np.ndarray]:
    n, total = (block.table[name].to_numpy() for name in ("movie_n", "movie_total"))
    rating = block.own("rating")
    for mu, lam, _ in settings:
        yield rating - mu - ((total - n * mu) / (n + lam))[block.other]


def _compute_user_sums(block: Block, settings: Sequence[CandidateParams]) -> np.ndarray:
    """Return per-user counts of all and of known-movie ratings, and residual sums per candidate."""
    n_fitted = block.sum_per_key(~np.isnan(block.joined("movie_total")))
    residual_sums = map(block.sum_per_key, _iter_movie_residuals(block, settings))
    return np.array([block.sum_per_key(), n_fitted, *residual_sums], float)


def _compute_user_effects(
    user_sums: np.ndarray, settings: Sequence[CandidateParams]
) -> np.ndarray:
    n = np.where(user_sums[1] > 0, user_sums[0], np.nan)
    return user_sums[2:] / (n + np.array([lam for *_, lam in settings])[:, None])


def _lists_to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.full((len(lists), width), np.nan, order="F")
    matrix[lists.is_valid().to_numpy()] = (
        pc.list_flatten(lists).to_numpy().reshape(-1, width)
    )
    return matrix


def compute_review_delays(block: Block) -> pa.Array:
    """Return ``review_year - release_year`` for each rating, or null on int32 overflow."""
    delay = block.own("review_year").astype(float) - block.joined("release_year")
    is_valid = (-(2**31) <= delay) & (delay < 2**31)
    return pa.array(np.where(is_valid, delay, 0).astype(np.int32), mask=~is_valid)


def _encode_context_key(block: Block, column: str) -> tuple[pa.Array, np.ndarray]:
    if column == "review_delay" and column not in block.ratings.column_names:
        return encode(compute_review_delays(block))
    return block.encoded(column)


def _aggregate_contexts(block: Block, residuals: Iterator[np.ndarray]) -> dict:
    keys = [_encode_context_key(block, name) for name in CONTEXT_KEYS]
    context_ids = keys[0][1]
    for values, index in keys[1:]:
        _, context_ids = encode(
            pa.array(context_ids.astype(np.int64) * len(values) + index)
        )
    n = np.bincount(context_ids)
    representative_rows = np.empty(len(n), np.int64)
    representative_rows[context_ids] = np.arange(len(context_ids))

    totals = []
    for residual in residuals:
        totals.append(
            [sum_by_group(index, residual, len(values)) for values, index in keys]
        )
    is_fitted = np.bincount(context_ids, ~np.isnan(residual)) > 0
    fitted_ids = np.flatnonzero(is_fitted)
    columns = {"n": n, "is_fitted": is_fitted, "part": pa.repeat("contexts", len(n))}
    for name, residual_column, (values, index), sums in zip(
        CONTEXT_KEYS, RESIDUAL_COLUMNS, keys, zip(*totals)
    ):
        index, null_mask = index[representative_rows], np.ones(len(n), bool)
        null_mask[fitted_ids[np.unique(index[fitted_ids], return_index=True)[1]]] = (
            False
        )
        columns[name] = values.take(index)
        columns[residual_column] = pc.take(
            matrix_to_lists(np.array(sums).T), pa.array(index, mask=null_mask)
        )
    return columns
