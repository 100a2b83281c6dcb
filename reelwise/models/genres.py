"""Genre effects estimated from the residuals of a movie + user bias model."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, collect_set, lit

from reelwise.functions.catalog import genre_list
from reelwise.functions.statistics import shrunk_mean
from reelwise.models.bias import BiasModel
from reelwise.operators.blocks import Block, RatingBlocks, encode
from reelwise.operators.features import explode_genres
from reelwise.operators.lookups import Dimension, lookup
from reelwise.session import register_pickle_by_value
from reelwise.sources.folders import ScratchStorage, materialize

register_pickle_by_value(__name__)

# Number of ratings that a task explodes by genre at a time.
CHUNK_RATINGS = 250_000


@dataclass(frozen=True)
class GenreResiduals:
    """Computes counts (``n``) and shrunk mean residuals (``effect``) of ``baseline`` by genre.

    ``baseline`` holds the movie and user effects fitted on ``ratings`` and supplies the shrinkage.
    Pass ``blocks`` to reuse the user blocks from that fit; otherwise they are built lazily.
    """

    ratings: DataFrame
    movies: DataFrame
    baseline: BiasModel
    blocks: RatingBlocks | None = None

    def by_combination(self) -> DataFrame:
        """Return the effect of each full ``genres`` string, including null."""
        return self._shrink(self._combination_totals, "genres")

    def by_genre(self) -> DataFrame:
        """Return the effect of each ``genre``. A rating counts fully toward each of its genres."""
        return self._shrink(explode_genres(self._combination_totals), "genre")

    def by_user_and_genre(self, requested: DataFrame | None = None) -> DataFrame:
        """Return user genre preferences: one effect per ``user_id`` and individual ``genre``.

        If ``requested`` rows (``user_id``, ``genres``) are given, return only the pairs they need.
        """
        mu = self.baseline.mu
        users = self._effects("user")
        movie_genres = self.movies.select(
            "movie_id", genre_list(col("genres")).alias("genres")
        )
        movies = self._effects("movie").join(movie_genres, "movie_id")
        if requested is not None:
            genre_sets = collect_set("genre").alias("wanted")
            genre_sets = (
                explode_genres(requested.select("user_id", "genres"))
                .groupBy("user_id")
                .agg(genre_sets)
            )
            users = users.join(genre_sets, "user_id")
        schema = "user_id bigint, genre string, n bigint, total double"
        totals = self._blocks.map(
            movies,
            lambda block: _aggregate_user_genre_residuals(block, mu),
            schema,
            keyed=users,
        )
        return self._shrink(totals, "user_id", "genre")

    def _effects(self, name: str) -> DataFrame:
        return self.baseline.effects[name].drop("n")

    @cached_property
    def _blocks(self) -> RatingBlocks:
        rows = self.ratings.select("user_id", "movie_id", col("rating").cast("double"))
        return self.blocks or RatingBlocks.of(
            rows, "user_id", "movie_id", rows.count(), ScratchStorage()
        )

    @cached_property
    def _combination_totals(self) -> DataFrame:
        mu = self.baseline.mu

        def sum_by_movie(block: Block) -> Iterator[dict]:
            residuals = _compute_residuals(block, mu)
            n = block.sum_per_other(~np.isnan(residuals))
            total = block.sum_per_other(residuals)
            yield {"movie_id": block.other_ids, "n": n, "total": total}

        schema = "movie_id bigint, n bigint, total double"
        return materialize(
            self._blocks.map(
                self._effects("movie"),
                sum_by_movie,
                schema,
                keyed=self._effects("user"),
            )
            .where("n > 0")
            .groupBy("movie_id")
            .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
            .join(self.movies, "movie_id", "left")
            .groupBy("genres")
            .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        )

    def _shrink(self, totals: DataFrame, *keys: str) -> DataFrame:
        effect = shrunk_mean(F.sum("total"), F.sum("n"), self.baseline.lam)
        return totals.groupBy(*keys).agg(F.sum("n").alias("n"), effect.alias("effect"))


def _compute_residuals(block: Block, mu: float) -> np.ndarray:
    user_effect = block.per_rating(block.keyed["effect"].to_numpy())
    return block.own("rating") - (mu + block.joined("effect") + user_effect)


def _aggregate_user_genre_residuals(block: Block, mu: float) -> Iterator[dict]:
    """Yield residual counts and sums per user and individual genre, one chunk at a time."""
    residuals = _compute_residuals(block, mu)
    genres = block.table["genres"].combine_chunks()
    names, codes = encode(genres.flatten())
    lengths = genres.value_lengths().fill_null(0).to_numpy()
    encoded_genres = pa.ListArray.from_arrays(np.r_[0, lengths.cumsum()], codes)
    requested_keys = None
    if "wanted" in block.keyed.column_names:
        genre_sets = block.keyed["wanted"].combine_chunks()
        users = np.repeat(
            np.arange(len(genre_sets)), genre_sets.value_lengths().fill_null(0)
        )
        requested_keys = pc.add(
            users * len(names), pc.index_in(genre_sets.flatten(), names)
        )
    for start in range(0, len(residuals) if len(names) else 0, CHUNK_RATINGS):
        rows = start + np.flatnonzero(
            ~np.isnan(residuals[start : start + CHUNK_RATINGS])
        )
        genre = encoded_genres.take(block.other[rows]).flatten().to_numpy()
        rows = np.repeat(rows, lengths[block.other[rows]])
        group_keys, group_ids = encode(pa.array(block.key[rows] * len(names) + genre))
        mask = (
            np.ones(len(group_keys), bool)
            if requested_keys is None
            else np.array(pc.is_in(group_keys, requested_keys))
        )
        user, genre = np.divmod(group_keys.to_numpy()[mask], len(names))
        sums = {
            "n": np.bincount(group_ids)[mask],
            "total": np.bincount(group_ids, residuals[rows])[mask],
        }
        yield {"user_id": block.key_ids.take(user), "genre": names.take(genre), **sums}


def build_genre_combination_lookup(effects: DataFrame, name: str) -> Dimension:
    """Build a lookup that adds the effect of a row's full ``genres`` string as column ``name``."""
    table = effects.select("genres", col("effect").alias(name))
    return Dimension(table, ["genres"], nulls_match=True)


def build_mean_genre_lookup(
    rows: DataFrame, effects: DataFrame, name: str, *keys: str
) -> Dimension:
    """Build a lookup that adds the mean effect of each row's individual genres as column ``name``.

    ``effects`` is keyed by ``keys`` and ``genre``. A genre without an effect counts as 0.
    """
    genre_keys = explode_genres(rows.select(*keys, "genres").distinct())
    means = (
        lookup(genre_keys, materialize(effects.drop("n")), *keys, "genre")
        .groupBy(*keys, "genres")
        .agg(avg(coalesce("effect", lit(0.0))).alias(name))
    )
    return Dimension(materialize(means), [*keys, "genres"])
