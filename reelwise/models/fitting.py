"""Batch fitting of bias models.

Effects are fitted sequentially, once each. For each value of its key, an effect is::

    sum(rating - mu - earlier effects) / (count + lam)

Ratings are aggregated per movie and partitioned into blocks by user, which is the only time they
are shuffled. One pass over the blocks fits the user effects and sums the residuals of the movie and
user effects by genre combination, release year and review delay. The last three effects need only
those sums and the co-occurrence counts of their keys. Candidates fitted together share this pass,
with one array element per candidate in every table. Long candidate lists are split into batches to
bound plan size and row width; all batches reuse the movie aggregates and the blocks.

Long expression lists are built as SQL strings: creating thousands of ``Column`` objects, at one
JVM call each, would take longer than executing them.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from enum import Enum
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, year

from reelwise.functions.dates import nearest_day
from reelwise.models.bias import (
    CONTEXT_EFFECTS,
    EFFECT_KEYS,
    BiasModel,
    effect_dimension,
)
from reelwise.models.user_pass import CandidateParams, fit_users, compute_squared_errors
from reelwise.operators.blocks import RatingBlocks
from reelwise.operators.features import DateRounding, with_review_delay
from reelwise.operators.lookups import FactTable
from reelwise.operators.sizing import can_broadcast, coalesce_if_small, planned_bytes
from reelwise.operators.unions import union_all
from reelwise.sources.folders import ScratchStorage, TableFolder, write_with_metrics
from reelwise.sources.tables import create_literal_df

DEFAULT_LAMBDA = 5.0
# Infinite shrinkage forces an effect to zero.
DISABLED_LAMBDA = math.inf
# Whole-stage code generation supports at most 100 columns, which allows this many candidates.
CANDIDATES_PER_BATCH = 48
# Genre, year and delay tables up to this total size (one block) are replicated to every block.
SHARED_BYTES = 64 * 2**20
ERRORS_SCHEMA = "index int, n_scored bigint, rmse double, is_best boolean"
CONTEXT_KEYS = [EFFECT_KEYS[name] for name in CONTEXT_EFFECTS]


class PreparedFeatures(Enum):
    PREPARED = "The rows have genres, release_year and review_delay already."


PREPARED = PreparedFeatures.PREPARED
# Source of the context effect keys: the output of ``extract_movie_features``, or the input rows.
Catalog = DataFrame | PreparedFeatures


@dataclass(frozen=True)
class Candidate:
    """Hyperparameters for one model.

    ``lam`` is the shrinkage for every effect not listed in ``lam_by_effect``. ``mu`` overrides the
    mean rating. The delay and year effects are fitted independently on the same residuals, unless
    ``delay_after_year`` is set.
    """

    lam: float = DEFAULT_LAMBDA
    lam_by_effect: Mapping[str, float] = field(default_factory=dict)
    mu: float | None = None
    delay_after_year: bool = False

    def __post_init__(self) -> None:
        if unknown := set(self.lam_by_effect) - set(EFFECT_KEYS):
            raise ValueError(f"Unknown effects: {sorted(unknown)}")
        if not all(lam >= 0 for lam in (self.lam, *self.lam_by_effect.values())):
            raise ValueError("Shrinkage can't be negative")

    def lam_of(self, effect: str) -> float:
        return self.lam_by_effect.get(effect, self.lam)


class Predictor(NamedTuple):
    """A predictor that uses a candidate's mean and its first ``n_effects`` effects."""

    candidate: int
    n_effects: int


class HoldoutFold(NamedTuple):
    """Holdout ``ratings`` of one ``fold``, and the ``blocks`` they share with the training data."""

    ratings: DataFrame
    blocks: RatingBlocks
    fold: int


class Score(NamedTuple):
    rmse: float | None
    n_scored: int


@dataclass(frozen=True)
class ModelSet:
    """A batch of candidates fitted together. ``mean`` is the mean training rating."""

    candidates: Sequence[Candidate]
    mean: float | None
    n_rows: int
    tables: Mapping[str, DataFrame]
    catalog: Catalog | None

    def model(self, index: int) -> BiasModel:
        """Return the candidate at ``index`` as a standalone ``BiasModel``."""
        effects = {
            name: table.selectExpr(
                EFFECT_KEYS[name],
                f"{name}_n AS n",
                f"{self._effect(name, index)} AS effect",
            )
            for name, table in self.tables.items()
        }
        candidate = self.candidates[index]
        return BiasModel(candidate.mu, float(candidate.lam), self.n_rows, effects)

    def errors(
        self,
        ratings: DataFrame | HoldoutFold,
        predictors: Sequence[Predictor] | None = None,
        rounding: DateRounding = nearest_day,
    ) -> DataFrame:
        """Score predictors (by default, each full candidate) in one pass over finite ratings.

        Returns ``(index, n_scored, rmse, is_best)``. Rows with a key unseen in training have no
        prediction and are not scored. ``is_best`` marks the lowest RMSE, with ties broken by index.
        Models fitted on ``PREPARED`` rows expect prepared input, whose dates are already rounded.

        Large inputs are scored in user blocks to avoid shuffling rows with every candidate's
        effects attached. A ``HoldoutFold`` from this same fit is already partitioned that way.
        """
        if predictors is None:
            predictors = [
                Predictor(i, len(self.tables)) for i in range(len(self.candidates))
            ]
        if isinstance(ratings, HoldoutFold):
            if self._fits_blocks():
                return self._errors_in_blocks(ratings.blocks, predictors, ratings.fold)
            ratings = ratings.ratings
        rows = _select_training_columns(ratings, self.catalog, rounding)
        if not can_broadcast(rows) and self._fits_blocks():
            with ScratchStorage() as scratch:
                blocks = _build_user_blocks(*scratch.store_counted(rows), scratch)
                return self._errors_in_blocks(blocks, predictors)
        counts, errors = [], []
        for index, n_effects in predictors:
            names = list(self.tables)[:n_effects]
            terms = [
                _sql_double(self.candidates[index].mu),
                *(self._effect(n, index) for n in names),
            ]
            counts.append(
                f"count({', '.join(['rating', *(f'{name}_n' for name in names)])})"
            )
            errors.append(
                f"sqrt(sum(pow(rating - ({' + '.join(terms)}), 2)) / {counts[-1]})"
            )
        return (
            self._attach(rows)
            .agg(_sql_array(counts).alias("counts"), _sql_array(errors).alias("errors"))
            .selectExpr("*", "posexplode(errors) AS (index, rmse)")
            .selectExpr(
                "index",
                "counts[index] AS n_scored",
                "rmse",
                "index + 1 <=> array_position(errors, array_min(errors)) AS is_best",
            )
        )

    def _fits_blocks(self) -> bool:
        """Return whether the context effect tables are small enough to replicate to every block."""
        return sum(map(planned_bytes, list(self.tables.values())[2:])) <= SHARED_BYTES

    def _errors_in_blocks(
        self,
        blocks: RatingBlocks,
        predictors: Sequence[Predictor],
        fold: int | None = None,
    ) -> DataFrame:
        scores = [(0, None)] * len(predictors)
        sums = compute_squared_errors(
            blocks, self.tables, _to_settings(self.candidates), predictors, fold
        )
        for index, n_scored, sse in sums.collect():
            scores[index] = n_scored, None if sse is None else math.sqrt(sse / n_scored)
        scored_indices = [
            index for index, (_, rmse) in enumerate(scores) if rmse is not None
        ]
        best_index = min(
            scored_indices, key=lambda index: scores[index][1], default=None
        )
        rows = [
            (index, *score, index == best_index) for index, score in enumerate(scores)
        ]
        return create_literal_df(sums.sparkSession, rows, ERRORS_SCHEMA)

    def _effect(self, name: str, index: int) -> str:
        if name == "movie":
            return _movie_effect_sql(self.candidates[index])
        return f"{name}_effects[{index}]"

    def _attach(self, rows: DataFrame) -> DataFrame:
        dimensions = {
            name: effect_dimension(name, table) for name, table in self.tables.items()
        }
        delay_dim = (
            dimensions.pop("delay") if isinstance(self.catalog, DataFrame) else None
        )
        rows = FactTable(rows, fits_one_task=can_broadcast(rows)).lookup(
            *dimensions.values()
        )
        return (
            rows
            if delay_dim is None
            else FactTable(with_review_delay(rows)).lookup(delay_dim)
        )


@dataclass(frozen=True)
class TrainingSet:
    """Training data shared by all candidates: the ratings and their per-movie counts and sums.

    A training set restricted to some folds of its ``blocks`` is meant to be scored on a
    ``HoldoutFold`` of the same blocks. Its user effects are not materialized, so they can be read
    only while the blocks exist.
    """

    rows: DataFrame
    movies: DataFrame
    mean: float | None
    n_rows: int
    catalog: Catalog | None
    blocks: RatingBlocks | None = None

    @classmethod
    def on(
        cls,
        ratings: DataFrame,
        catalog: Catalog | None = None,
        blocks: RatingBlocks | None = None,
    ) -> TrainingSet:
        """Build a training set from finite ratings.

        Without a ``catalog``, only movie and user effects are fitted.

        If given, ``blocks`` must contain exactly these ratings and are used to compute the movie
        totals. Grouping the ratings instead shuffles one row per movie and input partition, which
        approaches one row per rating when there are many of both.
        """
        if blocks is None:
            movies = ratings.groupBy("movie_id").agg(
                count("*"), F.sum("rating").cast("double")
            )
        else:
            movies = blocks.totals_per_other("rating")
        movies = movies.toDF("movie_id", "movie_n", "movie_total")
        if isinstance(catalog, DataFrame):
            features = catalog.select("movie_id", "genres", "release_year")
            movies = movies.join(features, "movie_id", "left")
        metric_exprs = {"n": F.sum("movie_n"), "total": F.sum("movie_total")}
        movies, metrics = write_with_metrics(
            ScratchStorage().store, movies, **metric_exprs
        )
        mean = metrics["total"] / metrics["n"] if metrics["n"] else None
        rows = _select_training_columns(ratings, catalog, nearest_day)
        return cls(rows, movies, mean, metrics["n"] or 0, catalog, blocks)

    def in_blocks(self, scratch: ScratchStorage) -> TrainingSet:
        """Return this training set partitioned into user blocks that can be reused across fits."""
        if self.blocks is not None:
            return self
        return replace(self, blocks=_build_user_blocks(self.rows, self.n_rows, scratch))

    def fit(self, candidates: Sequence[Candidate], scratch: ScratchStorage) -> ModelSet:
        """Fit one batch of candidates, storing their effect tables in ``scratch``."""
        candidates = [
            replace(c, mu=self.mean) if c.mu is None else c for c in candidates
        ]
        with ScratchStorage() as block_scratch:
            blocks = self.in_blocks(block_scratch).blocks
            run_user_pass = partial(
                fit_users, blocks, self.movies, _to_settings(candidates)
            )
            should_store = {
                "users": blocks.selection is None,
                "contexts": self.catalog is not None,
            }
            outputs = run_user_pass(
                [name for name in should_store if should_store[name]], scratch
            )
        users = (
            outputs["users"]
            if should_store["users"]
            else run_user_pass(["users"])["users"]
        )
        tables = {"movie": self.movies, "user": users}
        if self.catalog is not None:
            tables |= _fit_context_effects(outputs["contexts"], candidates, scratch)
        return ModelSet(candidates, self.mean, self.n_rows, tables, self.catalog)

    def scores(
        self,
        candidates: Sequence[Candidate],
        test: DataFrame,
        predictors: Sequence[Predictor] | None = None,
        batch_size: int = CANDIDATES_PER_BATCH,
        checkpoint: TableFolder | None = None,
        blocks: RatingBlocks | None = None,
    ) -> list[Score]:
        """Fit any number of candidates and score each candidate or predictor on finite ratings.

        Batches are evenly sized and run sequentially. Each batch's tables are deleted after
        scoring, so memory and storage usage do not grow with the number of candidates.

        With multiple batches, each saves its scores to the ``checkpoint`` folder, and a rerun fits
        only the missing batches. Do not reuse that folder for different training or test data.
        Pass ``blocks`` to reuse an existing ``build_split_blocks`` result for the same rows.
        """
        if batch_size < 1:
            raise ValueError("A batch needs at least one candidate")
        if predictors is None:
            predictors = [
                Predictor(i, len(EFFECT_KEYS)) for i in range(len(candidates))
            ]
        n_batches = math.ceil(len(candidates) / batch_size)
        scores = {}
        with ScratchStorage() as shared_scratch:
            if blocks is None:
                rows = _union_as_folds(
                    [
                        self.rows,
                        _select_training_columns(test, self.catalog, nearest_day),
                    ]
                )
                blocks = _build_user_blocks(
                    rows, self.n_rows + test.count(), shared_scratch
                )
            training = replace(self, blocks=blocks.only("fold", [0]))
            holdout = HoldoutFold(test, blocks, fold=1)
            for batch in range(n_batches):
                batch_predictors = {
                    i: Predictor(index // n_batches, n_effects)
                    for i, (index, n_effects) in enumerate(predictors)
                    if index % n_batches == batch
                }
                batch_args = list(candidates[batch::n_batches]), list(
                    batch_predictors.values()
                )
                batch_scores = training._score_batch(
                    *batch_args, holdout, checkpoint if n_batches > 1 else None
                )
                scores.update(zip(batch_predictors, batch_scores))
        return [scores[i] for i in range(len(predictors))]

    def _score_batch(
        self,
        candidates: list[Candidate],
        predictors: list[Predictor],
        holdout: HoldoutFold,
        checkpoint: TableFolder | None,
    ) -> list[Score]:
        cache_key = (
            "_scores-"
            + hashlib.sha256(repr((candidates, predictors)).encode()).hexdigest()
        )
        if cached := checkpoint and checkpoint.read_note(cache_key):
            return [Score(*score) for score in cached["scores"]]
        with ScratchStorage() as scratch:
            errors = sorted(
                self.fit(candidates, scratch).errors(holdout, predictors).collect()
            )
        scores = [Score(row.rmse, row.n_scored) for row in errors]
        if checkpoint:
            checkpoint.write_note(cache_key, {"scores": scores})
        return scores


def fit_models(
    ratings: DataFrame, candidates: Sequence[Candidate], catalog: Catalog | None = None
) -> ModelSet:
    """Fit up to a few dozen candidates on finite ratings; use ``TrainingSet.scores`` for more.

    Fits all five effects if a ``catalog`` is given, otherwise only the movie and user effects.
    """
    return TrainingSet.on(ratings, catalog).fit(candidates, ScratchStorage())


def fit_model(
    ratings: DataFrame,
    catalog: Catalog | None = None,
    candidate: Candidate = Candidate(),
    blocks: RatingBlocks | None = None,
) -> BiasModel:
    """Fit one model: all five effects with a ``catalog``, otherwise only movie and user effects.

    Pass ``blocks`` containing exactly these ratings to avoid rereading and repartitioning them.
    """
    return (
        TrainingSet.on(ratings, catalog, blocks)
        .fit([candidate], ScratchStorage())
        .model(0)
    )


def build_split_blocks(
    train: DataFrame, test: DataFrame, catalog: Catalog | None, scratch: ScratchStorage
) -> RatingBlocks:
    """Build user blocks for both a train/test parameter sweep and a later refit on all rows."""
    rows = _union_as_folds(
        _select_training_columns(df, catalog, nearest_day) for df in (train, test)
    )
    return _build_user_blocks(rows, rows.count(), scratch)


def build_fold_blocks(
    ratings: DataFrame, catalog: Catalog | None, n_rows: int, scratch: ScratchStorage
) -> RatingBlocks:
    """Build user blocks for cross-validation from ratings that have a ``fold`` column."""
    return _build_user_blocks(
        _select_training_columns(ratings, catalog, nearest_day, "fold"), n_rows, scratch
    )


def label_at_index(labels: Iterable[object]) -> Column:
    """Return a column that maps the ``index`` of each ``ModelSet.errors`` row to its label."""
    return lit(list(labels))[col("index")]


def _sql_double(value: float | None) -> str:
    """Format a value as a full-precision SQL double, supporting infinity and null."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def _sql_array(expressions: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(expressions)})")


def _movie_effect_sql(candidate: Candidate) -> str:
    lam = _sql_double(candidate.lam_of("movie"))
    return f"(movie_total - movie_n * {_sql_double(candidate.mu)}) / (movie_n + {lam})"


def _to_settings(candidates: Sequence[Candidate]) -> list[CandidateParams]:
    return [
        (math.nan if c.mu is None else c.mu, c.lam_of("movie"), c.lam_of("user"))
        for c in candidates
    ]


def _union_as_folds(splits: Iterable[DataFrame]) -> DataFrame:
    return union_all(df.withColumn("fold", lit(i)) for i, df in enumerate(splits))


def _build_user_blocks(
    rows: DataFrame, n_rows: int, scratch: ScratchStorage
) -> RatingBlocks:
    feature_cols = [name for name in ("genres", "release_year") if name in rows.columns]
    return RatingBlocks.of(rows, "user_id", "movie_id", n_rows, scratch, feature_cols)


def _select_training_columns(
    ratings: DataFrame,
    catalog: Catalog | None,
    rounding: DateRounding,
    *extra_cols: str,
) -> DataFrame:
    """Select the rating columns required for fitting, plus any ``extra_cols``."""
    context_cols = CONTEXT_KEYS if catalog is PREPARED else []
    if isinstance(catalog, DataFrame):
        context_cols = [year(rounding(col("ts"))).alias("review_year")]
    return ratings.select(
        "user_id", "movie_id", col("rating").cast("double"), *context_cols, *extra_cols
    )


def _shrunk_means(
    name: str,
    candidates: Sequence[Candidate],
    count_expr: str,
    sum_exprs: Iterable[str],
) -> list[Column]:
    effects = (
        f"{total} / ({count_expr} + {_sql_double(candidate.lam_of(name))})"
        for candidate, total in zip(candidates, sum_exprs)
    )
    return [
        F.expr(count_expr).alias(f"{name}_n"),
        _sql_array(effects).alias(f"{name}_effects"),
    ]


def _fit_effect(
    rows: DataFrame,
    name: str,
    candidates: Sequence[Candidate],
    count_expr: str,
    residuals: Sequence[str],
) -> DataFrame:
    """Build an effect table from SQL expressions for the count and each candidate's residual."""
    sums = (f"sum({residual})" for residual in residuals)
    return rows.groupBy(EFFECT_KEYS[name]).agg(
        *_shrunk_means(name, candidates, count_expr, sums)
    )


def _fit_context_effects(
    contexts: DataFrame, candidates: Sequence[Candidate], scratch: ScratchStorage
) -> dict[str, DataFrame]:
    """Fit the genre, year and delay effects from the context aggregates of ``fit_users``."""
    contexts = coalesce_if_small(contexts)

    def build_residuals(
        fitted: Mapping[str, DataFrame], sums: str
    ) -> tuple[DataFrame, list[str]]:
        residuals = []
        for index, candidate in enumerate(candidates):
            applied = [
                effect
                for effect in fitted
                if effect != "year" or candidate.delay_after_year
            ]
            adjustment = "".join(
                f" - n * {effect}_effects[{index}]" for effect in applied
            )
            residuals.append(
                f"if(is_fitted, coalesce({sums}[{index}], 0D), NULL){adjustment}"
            )
        rows = FactTable(contexts).lookup(
            *(effect_dimension(*item) for item in fitted.items())
        )
        return rows, residuals

    def fit(name: str, fitted: Mapping[str, DataFrame]) -> DataFrame:
        rows, residuals = build_residuals(fitted, f"{name}_residuals")
        return scratch.store(_fit_effect(rows, name, candidates, "sum(n)", residuals))

    tables = {"genres": fit("genres", {})}
    if any(candidate.delay_after_year for candidate in candidates):
        tables["year"] = fit("year", tables)
        return tables | {"delay": fit("delay", tables)}
    residual_args = build_residuals(
        tables, "if(effect = 'year', year_residuals, delay_residuals)"
    )
    return tables | _fit_parallel_effects(
        ("year", "delay"), candidates, *residual_args, scratch
    )


def _fit_parallel_effects(
    names: Sequence[str],
    candidates: Sequence[Candidate],
    rows: DataFrame,
    residuals: Sequence[str],
    scratch: ScratchStorage,
) -> dict[str, DataFrame]:
    """Fit several effects on the same residuals in a single pass."""
    keys = [EFFECT_KEYS[name] for name in names]
    # Unlike grouping sets, explode preserves partitioning, so a single partition needs no shuffle.
    exploded = rows.withColumn("effect", explode(lit(list(names))))
    key_cols = (
        F.expr(f"if(effect = '{n}', {key}, NULL) AS {key}")
        for n, key in zip(names, keys)
    )
    aggs = F.sum("n").alias("n"), _sql_array(
        f"sum({expr})" for expr in residuals
    ).alias("sums")
    totals = scratch.store(exploded.groupBy("effect", *key_cols).agg(*aggs))
    sums = [f"sums[{index}]" for index in range(len(candidates))]
    effect = col("effect")
    return {
        name: totals.where(effect == name).select(
            key, *_shrunk_means(name, candidates, "n", sums)
        )
        for name, key in zip(names, keys)
    }
