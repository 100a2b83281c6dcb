"""Exact nearest-neighbour search over movies, by cosine similarity of sparse user vectors.

A self-join of the ratings would shuffle every pair of movies that any user has rated. Instead,
movies are hash-partitioned into blocks, and the similarity matrix is split into one tile per pair
of blocks. Each block is stored once. A task reads its tile's two blocks directly from storage,
computes the products for their common users and returns only each movie's top-k neighbours in the
tile. Entries are never replicated on disk per tile, so storage grows linearly with the entries.

A movie is considered popular if its raters alone would overload a tile. Popular movies are excluded
from the tiles and handled by ``panels``. With more blocks, fewer of a movie's raters contribute to
any one tile, so the popularity threshold grows with the data.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, pmod, sqrt

from reelwise.functions.statistics import round_ranking_score
from reelwise.operators.links import (
    LINK_SCHEMA,
    select_top_k_links,
    build_symmetric_links,
)
from reelwise.operators.lookups import Dimension, FactTable, lookup
from reelwise.operators.panels import links_with_popular
from reelwise.operators.ranking import top_per_group
from reelwise.operators.sizing import find_bucket_labels
from reelwise.operators.unions import union_all
from reelwise.session import register_pickle_by_value, temporary_defaults
from reelwise.sources.folders import ScratchStorage, materialize, write_with_metrics
from reelwise.sources.tables import USER_MOVIE_KEY

register_pickle_by_value(__name__)

# Target number of entries in an average tile, and the maximum that one movie may contribute.
TILE_ENTRIES = 6_000_000
POPULAR_ENTRIES = 250_000
# Number of products that a task holds in memory at a time.
CHUNK_PRODUCTS = 250_000
# Number of entries that a task converts to the storage format at a time.
CHUNK_COPIES = 1_000_000
# Tiles per job. This bounds the size of the query plan and the number of links to rank.
WAVE_TILES = 192
# Products are summed in a dense array if it needs at most this many cells per product.
DENSE_CELLS = 3
# A vector with a smaller norm is floating-point noise and has no meaningful direction.
MIN_NORM = 1e-12

BLOCK_SCHEMA = (
    "movie_ids array<bigint>, user_ids array<bigint>, per_user array<int>, movies array<int>, "
    "weights array<double>, block int"
)
# Spark would otherwise run a union of single partitions in one task.
TASK_PER_TILE = {"spark.sql.unionOutputPartitioning": "false"}

Tile = tuple[int, int]


def nearest_movies(
    vectors: DataFrame, value: str, k: int, min_common: int
) -> DataFrame:
    """Find each movie's ``k`` nearest neighbours, given one row per ``user_id`` and ``movie_id``.

    Returns ``(movie_id, place, neighbour_id, n_common, similarity)``. A neighbour has at least
    ``min_common`` users in common and a positive cosine similarity. Ties go to the lower id.
    """
    order = [round_ranking_score(col("similarity")).desc(), "neighbour_id"]
    links = compute_candidate_links(vectors, value, k, min_common)
    return top_per_group(links, "movie_id", order, k).select(
        "movie_id", "place", "neighbour_id", "n_common", "similarity"
    )


def compute_candidate_links(
    vectors: DataFrame, value: str, k: int, min_common: int
) -> DataFrame:
    """Return a superset of each movie's top ``k`` links, with their final similarities."""
    norms = (
        vectors.groupBy("movie_id")
        .agg(count("*").alias("n"), sqrt(F.sum(F.pow(value, 2))).alias("norm"))
        .where((col("n") >= min_common) & (col("norm") > MIN_NORM))
    )
    norms, metrics = write_with_metrics(materialize, norms, most_raters=F.max("n"))
    weight = (col(value) / col("norm")).alias("weight")
    entries = lookup(vectors, norms, "movie_id", how="inner").select(
        *USER_MOVIE_KEY, weight, "n"
    )
    with ScratchStorage() as scratch:
        entries = scratch.store(entries)
        if (metrics["most_raters"] or 0) > POPULAR_ENTRIES:
            popular, n_popular = scratch.store_counted(find_popular_movies(entries))
            if n_popular:
                flagged = popular.withColumn("is_popular", lit(True))
                movies = norms.join(flagged, "movie_id", "left").fillna(
                    False, "is_popular"
                )
                entries = entries.drop("n")
                non_popular = lookup(entries, popular, "movie_id", how="left_anti")
                links = links_with_popular(entries, movies, k, min_common, TILE_ENTRIES)
                return links.unionByName(
                    _compute_tiled_links(non_popular, k, min_common)
                )
        return _compute_tiled_links(entries, k, min_common)


def find_popular_movies(entries: DataFrame) -> DataFrame:
    """Return the ids of movies expected to add over ``POPULAR_ENTRIES`` of their ``n`` to a tile.

    An entry contributes to a tile only if its user also has an entry in the tile's other block.
    A movie that would fill a block by itself is always popular.
    """
    user_counts = materialize(entries.groupBy("user_id").count())
    tile_fraction = least(col("count") / _count_blocks(user_counts), lit(1.0))
    return (
        FactTable(entries.where(col("n") > POPULAR_ENTRIES))
        .lookup(Dimension(user_counts, ["user_id"], counts="count"))
        .groupBy("movie_id")
        .agg(F.sum(tile_fraction).alias("load"), count("*").alias("n"))
        .where((col("load") > POPULAR_ENTRIES) | (2 * col("n") > TILE_ENTRIES))
        .select("movie_id")
    )


def _compute_tiled_links(entries: DataFrame, k: int, min_common: int) -> DataFrame:
    def multiply_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (batch[i : i + 1] for batch in batches for i in range(len(batch)))
        for (low, high), blocks in itertools.groupby(rows, _get_tile_key):
            blocks = {row["block"][0].as_py(): row for row in blocks}
            if low not in blocks or high not in blocks:
                continue
            left = _TileSide.of(blocks[low], blocks[high])
            right = _TileSide.of(blocks[high], blocks[low])
            candidates, n_retained = [], 0
            for links in _iter_links(left, right, low == high, min_common):
                candidates.append(select_top_k_links(links, k))
                if sum(map(len, candidates)) > 2 * n_retained + CHUNK_PRODUCTS:
                    candidates = [select_top_k_links(pa.concat_batches(candidates), k)]
                    n_retained = len(candidates[0])
            yield select_top_k_links(pa.concat_batches(candidates), k)

    n_blocks = _count_blocks(entries.groupBy("user_id").count())
    tiles = _list_tiles(n_blocks)
    order = [round_ranking_score(col("similarity")).desc(), "neighbour_id"]
    with ScratchStorage() as scratch, temporary_defaults(
        entries.sparkSession, TASK_PER_TILE
    ):
        blocks, previous = _store_blocks(entries, n_blocks, scratch), []
        for start in range(0, len(tiles), WAVE_TILES):
            tile_batch = _assign_blocks_to_tiles(
                entries, n_blocks, tiles[start : start + WAVE_TILES], blocks
            )
            links = union_all(
                [tile_batch.mapInArrow(multiply_blocks, LINK_SCHEMA), *previous]
            )
            top_links = scratch.store(
                top_per_group(links, "movie_id", order, k).drop("place")
            )
            scratch.release(*previous)
            previous = [top_links]
        return scratch.keep(top_links)


def _count_blocks(user_counts: DataFrame) -> int:
    """Return the minimum number of blocks that keeps tiles small and uses all cores.

    Each additional block costs one more read of the data.
    """
    min_for_size = 2 * (user_counts.agg(F.sum("count")).first()[0] or 0) / TILE_ENTRIES
    min_for_cores = 2 * math.sqrt(
        user_counts.sparkSession.sparkContext.defaultParallelism
    )
    return math.ceil(max(min_for_size, min_for_cores))


def _list_tiles(n_blocks: int) -> list[Tile]:
    return list(itertools.combinations_with_replacement(range(n_blocks), 2))


def _get_tile_key(row: pa.RecordBatch) -> Tile:
    return tuple(row["tile"][0].as_py())


def _store_blocks(
    entries: DataFrame, n_blocks: int, scratch: ScratchStorage
) -> DataFrame:
    """Store one row per ``block``, with entries sorted by user. ``movies`` index ``movie_ids``."""
    labels = find_bucket_labels(entries.sparkSession, n_blocks)

    def pack_block(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        users, movies, weights = (
            block[name].to_numpy() for name in (*USER_MOVIE_KEY, "weight")
        )
        user_ids, per_user = np.unique(users, return_counts=True)
        movie_ids = np.unique(movies)
        user_order = np.argsort(users)
        chunks = np.split(
            user_order, range(CHUNK_COPIES, len(user_order), CHUNK_COPIES)
        )
        movie_indices = [
            np.searchsorted(movie_ids, movies[chunk]).astype(np.int32)
            for chunk in chunks
        ]
        arrays = {
            "movie_ids": movie_ids,
            "user_ids": user_ids,
            "per_user": per_user.astype(np.int32),
            "movies": np.concatenate(movie_indices),
            "weights": weights[user_order],
        }
        row = {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
        return pa.table(
            row | {"block": pa.array([labels.index(key[0].as_py())], pa.int32())}
        )

    label = lit(labels)[pmod(F.hash("movie_id"), n_blocks)].alias("label")
    rows = entries.select(
        *(col(key).cast("bigint") for key in USER_MOVIE_KEY), "weight", label
    )
    blocks = (
        rows.repartition(n_blocks, "label")
        .groupBy("label")
        .applyInArrow(pack_block, BLOCK_SCHEMA)
    )
    return scratch.store_partitioned(blocks, "block")


def _assign_blocks_to_tiles(
    entries: DataFrame,
    n_blocks: int,
    tiles: Sequence[Tile] | None = None,
    blocks: DataFrame | None = None,
) -> DataFrame:
    """Return one partition per ``tile`` with its blocks, storing them first if not provided."""
    blocks = (
        _store_blocks(entries, n_blocks, ScratchStorage()) if blocks is None else blocks
    )
    return union_all(
        blocks.where(f"block IN ({low}, {high})")
        .selectExpr("*", f"array({low}, {high}) AS tile")
        .coalesce(1)
        for low, high in tiles or _list_tiles(n_blocks)
    )


class _TileSide(NamedTuple):
    """The entries from one of a tile's two blocks, grouped by user. Both sides have the same users.

    ``per_user`` counts each user's entries. An entry's ``user`` indexes that array, and its
    ``movie`` indexes ``movie_ids``.
    """

    movie_ids: np.ndarray
    per_user: np.ndarray
    user: np.ndarray
    movie: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(cls, block: pa.RecordBatch, other: pa.RecordBatch) -> _TileSide:
        """Unpack a stored block, keeping only the users that also appear in ``other``."""
        names = ["movie_ids", "user_ids", "per_user", "movies", "weights"]
        arrays = (block[name].flatten().to_numpy() for name in names)
        movie_ids, user_ids, per_user, movie, weight = arrays
        is_shared = np.isin(
            user_ids, other["user_ids"].flatten().to_numpy(), assume_unique=True
        )
        mask = np.repeat(is_shared, per_user)
        per_user = per_user[is_shared].astype(np.int64)
        user = np.repeat(np.arange(len(per_user), dtype=np.int32), per_user)
        return cls(
            movie_ids, per_user, user, movie[mask].astype(np.int64), weight[mask]
        )

    def dense(self, users: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a dense user-by-movie entry mask and weight matrix for a small set of users."""
        weights = np.full((len(users), len(self.movie_ids)), np.nan)
        for row, user in zip(weights, users):
            row[self.movie[self.user == user]] = self.weight[self.user == user]
        return ~np.isnan(weights), np.nan_to_num(weights)


def _iter_links(
    left: _TileSide, right: _TileSide, same_block: bool, min_common: int
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of dot products, in both directions, for movie pairs with enough common users.

    Such a pair has at least one common user outside any set of ``min_common - 1`` users. The most
    active users can therefore be skipped when generating candidate pairs, and their contributions
    added only to the pairs found through other users.
    """
    top_users = np.argsort(-left.per_user * right.per_user)[: min_common - 1]
    (left_mask, left_weight), (right_mask, right_weight) = left.dense(
        top_users
    ), right.dense(top_users)
    width = len(right.movie_ids)
    max_extra_common = left_mask.sum(axis=0)

    for i, j in _iter_matching_entries(left, right, skipped_users=top_users):
        if same_block:
            upper_triangle = left.movie[i] < right.movie[j]
            i, j = i[upper_triangle], j[upper_triangle]
        cells, n_common, dot = _sum_by_cell(
            left.movie[i] * width + right.movie[j], left.weight[i] * right.weight[j]
        )
        a = cells // width
        eligible = np.flatnonzero(n_common + max_extra_common[a] >= min_common)
        a = a[eligible]
        n_common = n_common[eligible]
        dot = dot[eligible]
        b = cells[eligible] - a * width
        for in_left, in_right in zip(left_mask, right_mask):
            n_common += in_left[a] & in_right[b]
        eligible = n_common >= min_common
        a, b = a[eligible], b[eligible]
        dot = dot[eligible] + (left_weight[:, a] * right_weight[:, b]).sum(axis=0)
        yield build_symmetric_links(
            left.movie_ids[a], right.movie_ids[b], n_common[eligible], dot
        )


def _iter_matching_entries(
    left: _TileSide, right: _TileSide, skipped_users: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of left and right entries joined on user, in chunks.

    A left movie is never split across chunks.
    """
    entries = np.flatnonzero(~np.isin(left.user, skipped_users))
    entries = entries[np.argsort(left.movie[entries])]
    products_per_movie = np.bincount(
        left.movie[entries], right.per_user[left.user[entries]]
    )
    chunk_ids = (products_per_movie.cumsum() // CHUNK_PRODUCTS)[left.movie[entries]]
    user_starts = right.per_user.cumsum() - right.per_user

    for chunk in np.split(entries, np.flatnonzero(np.diff(chunk_ids)) + 1):
        users = left.user[chunk]
        n_matches = right.per_user[users]
        offsets = np.arange(n_matches.sum()) - np.repeat(
            n_matches.cumsum() - n_matches, n_matches
        )
        yield np.repeat(chunk, n_matches), np.repeat(
            user_starts[users], n_matches
        ) + offsets


def _sum_by_cell(cell: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, ...]:
    """Group by cell and return the distinct cells with the count and sum of their values."""
    if len(cell) and np.ptp(cell) < DENSE_CELLS * len(cell):
        min_cell = cell.min()
        counts = np.bincount(cell - min_cell)
        nonempty = np.flatnonzero(counts > 0)
        return (
            nonempty + min_cell,
            counts[nonempty],
            np.bincount(cell - min_cell, value)[nonempty],
        )
    index_bits = len(cell).bit_length()
    if len(cell) and int(cell.max()).bit_length() + index_bits < 64:
        # Packing the index into the low bits and sorting is several times faster than argsort.
        order = (
            np.sort(cell << index_bits | np.arange(len(cell))) & (1 << index_bits) - 1
        )
    else:
        order = np.argsort(cell)
    cell = cell[order]
    starts = np.flatnonzero(np.diff(cell, prepend=-1))
    return (
        cell[starts],
        np.diff(starts, append=len(cell)),
        np.add.reduceat(value[order], starts),
    )
