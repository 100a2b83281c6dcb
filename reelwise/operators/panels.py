"""Similarities for popular movies, which have too many raters to fit in one task's memory.

Popular movies are partitioned into narrow blocks (panels) and the rest into wide blocks (strips).
A user's entries in a panel are replicated once for each strip in which that user has entries. Each
task streams the users of one tile (a strip and a panel), converts their panel entries to a dense
matrix, accumulates the products in a fixed-size array and returns only each movie's top-k links.
Its memory usage depends only on the two block widths.

Two panels may share more users than one task should read, so these tiles are salted by user and a
second task merges the partial sums. No rows are emitted for individual products, or for pairs
outside a tile's top k.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    floor,
    pmod,
    struct,
    when,
    xxhash64,
)

from reelwise.operators.links import (
    LINK_SCHEMA,
    select_top_k_links,
    build_symmetric_links,
    split_into_chunks,
    list_lengths,
)
from reelwise.operators.lookups import Dimension, FactTable, lookup
from reelwise.operators.ordering import with_row_number
from reelwise.operators.sizing import group_into_tasks
from reelwise.session import register_pickle_by_value
from reelwise.sources.folders import ScratchStorage, materialize, write_with_metrics

register_pickle_by_value(__name__)

# A tile's counts and sums take 16 bytes per pair of movies, or 8 MB in total.
PANEL_MOVIES, STRIP_MOVIES = 128, 4096
# Number of entries that a task multiplies with a panel at a time.
CHUNK_ENTRIES = 8192
TILE = ["block", "panel"]

Key = tuple[pa.Scalar, ...]
Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class BlockLayout:
    """Round-robin assignment of movies to blocks.

    Movies are numbered from 0 in id order, popular movies first. The first blocks are panels and
    the rest are strips. A movie's ``slot`` is its index within its block. The users of a
    panel-panel tile are aggregated in ``n_pieces`` salt buckets.
    """

    n_popular: int
    n_movies: int
    n_panels: int
    n_strips: int
    n_pieces: int

    def block_and_slot(self, number: Column) -> tuple[Column, Column]:
        is_popular = number < self.n_popular
        rank = when(is_popular, number).otherwise(number - self.n_popular)
        n_blocks = when(is_popular, self.n_panels).otherwise(self.n_strips)
        block = rank % n_blocks + when(is_popular, 0).otherwise(self.n_panels)
        slot = floor(rank / n_blocks)
        return block.cast("int").alias("block"), slot.cast("smallint").alias("slot")

    def numbers_in(self, block: int) -> np.ndarray:
        if block < self.n_panels:
            return np.arange(block, self.n_popular, self.n_panels)
        return np.arange(
            self.n_popular + block - self.n_panels, self.n_movies, self.n_strips
        )


def links_with_popular(
    entries: DataFrame, movies: DataFrame, k: int, min_common: int, task_entries: int
) -> DataFrame:
    """Return candidate links that involve a popular movie, including each movie's top ``k``.

    ``entries`` has ``user_id``, ``movie_id`` and ``weight``. ``movies`` has ``movie_id``, the entry
    count ``n`` and ``is_popular``, which must be true for at least one movie. Each task reads about
    ``task_entries`` entries of its strip.
    """
    numbered, layout = _plan_block_layout(movies, task_entries)
    movie_dim = Dimension(
        numbered.select("movie_id", "n", "number"), ["movie_id"], counts="n"
    )
    with ScratchStorage() as scratch:
        packed = scratch.store(
            _pack_entries(FactTable(entries).lookup(movie_dim), layout)
        )
        links = materialize(
            _compute_tile_links(
                _pair_with_panels(packed, layout), layout, k, min_common
            )
        )
    join_keys = {"movie_id": "one", "neighbour_id": "other"}
    ids = numbered.select("movie_id", "number")
    id_dims = (Dimension(ids.toDF(name, key), [key]) for name, key in join_keys.items())
    return (
        FactTable(links.withColumnsRenamed(join_keys))
        .lookup(*id_dims)
        .select(links.columns)
    )


def _plan_block_layout(
    movies: DataFrame, task_entries: int
) -> tuple[DataFrame, BlockLayout]:
    """Add a ``number`` to each movie and choose the block layout.

    The layout has the fewest blocks that keep tasks small and use all cores.
    """
    is_popular = col("is_popular")
    numbered = with_row_number(movies, [is_popular.desc(), "movie_id"], "number")
    numbered, metrics = write_with_metrics(
        materialize,
        numbered.withColumn("number", col("number") - 1),
        n_popular=count_if(is_popular),
        n_movies=count("*"),
        popular_entries=F.sum(when(is_popular, col("n"))),
        all_entries=F.sum("n"),
        top_entries=F.max("n"),
    )
    n_panels = math.ceil(metrics["n_popular"] / PANEL_MOVIES)
    n_strips = max(
        (metrics["n_movies"] - metrics["n_popular"]) / STRIP_MOVIES,
        (metrics["all_entries"] - metrics["popular_entries"]) / task_entries,
        movies.sparkSession.sparkContext.defaultParallelism / n_panels,
    )
    n_pieces = (
        metrics["top_entries"] + metrics["popular_entries"] / n_panels
    ) / task_entries
    counts = metrics["n_popular"], metrics["n_movies"], n_panels, n_strips, n_pieces
    return numbered, BlockLayout(*map(math.ceil, counts))


def _pack_entries(entries: DataFrame, layout: BlockLayout) -> DataFrame:
    """Collect the entries into ``slots`` and ``weights`` arrays per ``user_id`` and ``block``."""
    return (
        entries.select("user_id", *layout.block_and_slot(col("number")), "weight")
        .groupBy("user_id", "block")
        .agg(collect_list(struct("slot", "weight")).alias("entries"))
        .selectExpr(
            "user_id", "block", "entries.slot AS slots", "entries.weight AS weights"
        )
    )


def _pair_with_panels(parcels: DataFrame, layout: BlockLayout) -> DataFrame:
    """Join each packed row to the same user's panel rows, keeping ``panel <= block``."""
    panel_rows = parcels.where(col("block") < layout.n_panels)
    panel_rows = panel_rows.toDF("user_id", "panel", "panel_slots", "panel_weights")
    return lookup(parcels, panel_rows, "user_id", how="inner").where("panel <= block")


def _compute_tile_links(
    pairs: DataFrame, layout: BlockLayout, k: int, min_common: int
) -> DataFrame:
    """Compute each tile's top-k links, identifying movies by number instead of id."""

    def compute_strip_links(key: Key, batches: Batches) -> Batches:
        yield select_top_k_links(
            _Tile(layout, key).add_users(batches).links(min_common), k
        )

    def compute_partial_sums(key: Key, batches: Batches) -> Batches:
        totals = _Tile(layout, key).add_users(batches).totals
        yield pa.record_batch(
            [[key[0]], [key[1]], [totals.tobytes()]], [*TILE, "totals"]
        )

    def compute_panel_links(key: Key, batches: Batches) -> Batches:
        yield select_top_k_links(
            _Tile(layout, key).add_pieces(batches).links(min_common), k
        )

    is_strip = col("block") >= layout.n_panels
    n_panel_pairs = math.comb(layout.n_panels + 1, 2)
    strips = pairs.where(is_strip).drop("user_id")
    strips = group_into_tasks(strips, TILE, layout.n_strips * layout.n_panels)
    salt = pmod(xxhash64("user_id"), layout.n_pieces)
    salted = pairs.where(~is_strip).withColumn("piece", salt).drop("user_id")
    salted = group_into_tasks(salted, [*TILE, "piece"], n_panel_pairs * layout.n_pieces)
    partial_sums = salted.applyInArrow(
        compute_partial_sums, "block int, panel int, totals binary"
    )
    return strips.applyInArrow(compute_strip_links, LINK_SCHEMA).unionByName(
        partial_sums.groupBy(*TILE).applyInArrow(compute_panel_links, LINK_SCHEMA)
    )


class _Tile:
    """Accumulator of common-user counts and dot products between a block's and a panel's movies."""

    def __init__(self, layout: BlockLayout, key: Key):
        self._rows, self._columns = (
            layout.numbers_in(block.as_py()) for block in key[:2]
        )
        self._is_diagonal = key[0] == key[1]
        self.totals = np.zeros((2, len(self._rows), len(self._columns)))

    def add_users(self, batches: Batches) -> _Tile:
        for batch in batches:
            for chunk in split_into_chunks(
                batch, list_lengths(batch["slots"]), CHUNK_ENTRIES
            ):
                panel = _to_dense_matrices(
                    chunk["panel_slots"], chunk["panel_weights"], len(self._columns)
                )
                self._add_products(chunk["slots"], chunk["weights"], panel)
        return self

    def add_pieces(self, batches: Batches) -> _Tile:
        for batch in batches:
            for partial_sum in batch["totals"]:
                self.totals += np.frombuffer(partial_sum.as_buffer()).reshape(
                    self.totals.shape
                )
        return self

    def links(self, min_common: int) -> pa.RecordBatch:
        n_common, dot = self.totals
        is_link = (n_common >= min_common) & (dot > 0)
        a, b = np.nonzero(np.triu(is_link, 1) if self._is_diagonal else is_link)
        return build_symmetric_links(
            self._rows[a], self._columns[b], n_common[a, b], dot[a, b]
        )

    def _add_products(
        self, slots: pa.ListArray, weights: pa.ListArray, panel: np.ndarray
    ) -> None:
        """Accumulate the block-panel product: dense for a narrow block, sparse for a wide one."""
        if len(self._rows) <= PANEL_MOVIES:
            self.totals += (
                _to_dense_matrices(slots, weights, len(self._rows)).transpose(0, 2, 1)
                @ panel
            )
            return
        user, slot, weight = _flatten_entries(slots, weights)
        slot_order = np.argsort(slot, kind="stable")
        products = panel.take(user[slot_order], axis=1)
        products[1] *= weight[slot_order, None]
        unique_slots, starts = np.unique(slot[slot_order], return_index=True)
        self.totals[:, unique_slots] += np.add.reduceat(products, starts, axis=1)


def _flatten_entries(
    slots: pa.ListArray, weights: pa.ListArray
) -> tuple[np.ndarray, ...]:
    user = np.repeat(np.arange(len(slots)), list_lengths(slots))
    return user, slots.flatten().to_numpy(), weights.flatten().to_numpy()


def _to_dense_matrices(
    slots: pa.ListArray, weights: pa.ListArray, width: int
) -> np.ndarray:
    """Return two stacked user-by-slot matrices: a 0/1 entry indicator and the weights."""
    user, slot, weight = _flatten_entries(slots, weights)
    matrices = np.zeros((2, len(slots), width))
    matrices[0, user, slot], matrices[1, user, slot] = 1, weight
    return matrices
