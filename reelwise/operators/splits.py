"""Split finite-valued ratings into hold-out, test and training sets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, count_if, lit, when

from reelwise.operators.blocks import find_fully_flagged_ids, lookup_in_blocks
from reelwise.operators.lookups import Dimension, FactTable
from reelwise.operators.sampling import (
    SampleSpec,
    Stratum,
    mark_sampled,
    prepare_for_sampling,
)
from reelwise.operators.sizing import can_broadcast
from reelwise.operators.unions import union_with_labels
from reelwise.sources.folders import ScratchStorage, materialize
from reelwise.sources.tables import USER_MOVIE_KEY, RATING_COLUMNS

HOLDOUT_SAMPLE = SampleSpec("holdout", Fraction(1, 10))
TUNING_SAMPLE = SampleSpec("tune", Fraction(1, 5))


class SplitError(RuntimeError):
    """Raised when a stored split has the wrong row count or hold-out IDs missing from dev."""


@dataclass(frozen=True)
class HoldoutSplit:
    """Development and hold-out sets. All rows have ``stratum`` and ``drawn`` columns.

    ``sent_back`` holds a copy of the sampled rows that were reassigned to ``dev``. Its
    ``lone_user`` and ``lone_movie`` flags show which ID had no unsampled rows.
    """

    dev: DataFrame
    holdout: DataFrame
    sent_back: DataFrame
    strata: Sequence[Stratum]


@dataclass(frozen=True)
class TuningSplit:
    """Models are fitted on ``train``, compared on ``test`` and evaluated once on ``holdout``."""

    train: DataFrame
    test: DataFrame
    holdout: DataFrame

    @property
    def dev(self) -> DataFrame:
        return self.train.unionByName(self.test)

    def parts(self) -> dict[str, DataFrame]:
        return {"train": self.train, "test": self.test, "holdout": self.holdout}


def split_holdout(
    ratings: DataFrame, spec: SampleSpec = HOLDOUT_SAMPLE
) -> HoldoutSplit:
    """Split off a stratified hold-out set whose users and movies all occur in the development set.

    A sampled row is reassigned to ``dev`` unless both its user and movie occur in unsampled rows.
    """
    return _split_prepared(prepare_for_sampling(ratings, spec), spec)


def split_for_tuning(
    ratings: DataFrame,
    holdout_spec: SampleSpec = HOLDOUT_SAMPLE,
    tuning_spec: SampleSpec = TUNING_SAMPLE,
) -> TuningSplit:
    """Split off the hold-out set, then sample a test set from the rest.

    The test sample is stratified by the quartiles of the remaining rows. Test rows are never
    reassigned, even if their user or movie is missing from the training set.
    """
    holdout_split = _split_prepared(
        prepare_for_sampling(ratings, holdout_spec, tuning_spec), holdout_spec
    )
    dev = holdout_split.dev.select(*RATING_COLUMNS, tuning_spec.prefix_column)
    dev, _ = mark_sampled(dev, tuning_spec)
    return TuningSplit(
        train=dev.where(~col("drawn")).select(*RATING_COLUMNS),
        test=dev.where("drawn").select(*RATING_COLUMNS),
        holdout=holdout_split.holdout.select(*RATING_COLUMNS),
    )


def validate_holdout(dev: DataFrame, holdout: DataFrame, n_expected: int) -> None:
    """Raise unless the splits total ``n_expected`` rows and ``dev`` contains every hold-out ID."""
    is_dev = col("split") == "dev"
    counts = (
        union_with_labels({"dev": dev, "holdout": holdout})
        .unpivot("split", USER_MOVIE_KEY, "key", "id")
        .groupBy("key", "id")
        .agg(count("*").alias("n"), bool_or(is_dev).alias("known"))
        .agg(F.sum("n").alias("n"), count_if(~col("known")).alias("n_unknown"))
        .first()
    )
    n_rows = (counts.n or 0) // len(USER_MOVIE_KEY)
    if n_rows != n_expected:
        raise SplitError(f"The split has {n_rows} rows instead of {n_expected}")
    if counts.n_unknown:
        raise SplitError(
            f"{counts.n_unknown} hold-out users or movies are missing from development"
        )


def _split_prepared(prepared: DataFrame, spec: SampleSpec) -> HoldoutSplit:
    ratings, strata = mark_sampled(prepared, spec)
    # Keep the join small: hold-out-only IDs are far fewer than dev IDs, and only sampled rows join.
    holdout_only_ids = _find_holdout_only_ids(
        ratings, sum(stratum.n_rows for stratum in strata)
    )
    sampled = _with_holdout_only_flags(ratings.where("drawn"), *holdout_only_ids)
    sampled = sampled.fillna(False, ["lone_user", "lone_movie"])
    has_holdout_only_id = col("lone_user") | col("lone_movie")
    # Materialize only these few rows so that scans of the development set don't repeat the join.
    reassigned = materialize(sampled.where(has_holdout_only_id))
    return HoldoutSplit(
        dev=ratings.where(~col("drawn")).unionByName(
            reassigned.select(*ratings.columns)
        ),
        holdout=sampled.where(~has_holdout_only_id).select(*ratings.columns),
        sent_back=reassigned,
        strata=strata,
    )


def _find_holdout_only_ids(ratings: DataFrame, n_rows: int) -> list[DataFrame]:
    """Return the users and the movies that have no unsampled rows, computed in a single pass."""
    if can_broadcast(ratings):
        ids = ratings.groupingSets([[key] for key in USER_MOVIE_KEY], *USER_MOVIE_KEY)
        holdout_only_ids = ids.agg(bool_and("drawn").alias("lone")).where("lone")
    else:
        id_columns = (
            when(col("key") == key, col("id")).alias(key) for key in USER_MOVIE_KEY
        )
        ids = find_fully_flagged_ids(ratings, USER_MOVIE_KEY, "drawn", n_rows)
        holdout_only_ids = ids.select(*id_columns, lit(True).alias("lone"))
    holdout_only_ids = materialize(holdout_only_ids)
    return [
        holdout_only_ids.selectExpr(f"{entity}_id", f"lone AS lone_{entity}").dropna()
        for entity in ("user", "movie")
    ]


def _with_holdout_only_flags(
    sampled: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Add the ``lone_user`` and ``lone_movie`` flags to the sampled rows.

    Shuffle joins are materialized so that they are not recomputed on every scan of the hold-out.
    """
    if can_broadcast(users) and can_broadcast(movies):
        dimensions = Dimension(users, ["user_id"]), Dimension(movies, ["movie_id"])
        return FactTable(sampled).lookup(*dimensions)
    with ScratchStorage() as scratch:
        with_user_flags = scratch.store(lookup_in_blocks(sampled, users, "user_id"))
        return materialize(lookup_in_blocks(with_user_flags, movies, "movie_id"))
