"""Exact similarity search over 64-bit fingerprints using a table of distances to pivots.

Each fingerprint's Hamming distances to 64 reference fingerprints (pivots) are stored as its
coordinates. By the triangle inequality, the difference in any coordinate is a lower bound on the
distance between two fingerprints. This prunes nearly all pairs, and the remaining candidates are
verified by exact Hamming distance.

The table also provides the blocking keys that co-locate candidates in Spark. One pivot is zero, and
32 *near* pivots have two bits set each. The distance to a near pivot minus the distance to zero
depends only on those two bits. So if the near pivots are split into groups, fingerprints within d
bits of each other agree on these differences in all but at most d groups, and share a cell for some
combination of the other groups. The remaining *far* pivots are random, which makes them more
selective filters within a cell.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    xxhash64,
)

from reelwise.llm.columns import explode_buckets, hash_bucket
from reelwise.operators.lookups import lookup
from reelwise.operators.sizing import group_into_tasks, get_shuffle_partitions
from reelwise.session import register_pickle_by_value
from reelwise.sources.folders import ScratchStorage

register_pickle_by_value(__name__)

FAR_PIVOTS = [xxhash.xxh64_intdigest(b"pivot", seed) for seed in range(31)]
NEAR_PIVOTS = [0b11 << shift for shift in range(0, 64, 2)]
PIVOTS = np.array([*FAR_PIVOTS, 0, *NEAR_PIVOTS], np.uint64).view(np.int64).tolist()
ZERO_PIVOT = len(FAR_PIVOTS)
# Probability that two unrelated fingerprints agree on one near pivot.
AGREEMENT = 3 / 8

ROWS_PER_CELL = 256
MAX_CELLS_PER_ROW = 128
ROWS_PER_BLOCK = 1024
ROWS_PER_BATCH = 100_000
PAIRS_PER_STEP = 250_000


def link_similar_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    scratch: ScratchStorage,
    block_size: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance`` bits.

    The input must have a ``fingerprint`` column of distinct values. A skewed cell with more than
    ``block_size`` rows is split into blocks, and each pair of blocks forms a separate tile. Tasks
    return a spanning forest of their matches, so a dense cluster never emits all of its pairs. The
    result reads from tables in ``scratch``.
    """
    if not 0 <= max_distance < len(NEAR_PIVOTS):
        raise ValueError(f"max_distance must be from 0 to {len(NEAR_PIVOTS) - 1}")
    distance_exprs = ", ".join(
        f"tinyint(bit_count(fingerprint ^ {pivot}L))" for pivot in PIVOTS
    )
    distance_table, n_rows = scratch.store_counted(
        fingerprints.selectExpr("fingerprint", f"array({distance_exprs}) AS distances")
    )
    cell_keys = build_cell_keys(n_rows, max_distance)
    cells = distance_table.withColumn("cell", explode(array(*cell_keys)))
    block_counts = cells.groupBy("cell").agg(
        ceil(count("*") / block_size).alias("n_blocks")
    )
    skewed_cells = scratch.store(block_counts.where(col("n_blocks") > 1))
    n_replicated = (
        skewed_cells.agg(F.sum(col("n_blocks") ** 2 * block_size)).first()[0] or 0
    )
    n_batches = max(
        math.ceil((n_rows * len(cell_keys) + n_replicated) / ROWS_PER_BATCH),
        4 * get_shuffle_partitions(distance_table.sparkSession),
    )

    n_blocks = coalesce("n_blocks", lit(1))
    block_pair = hash_bucket("fingerprint", n_blocks), col("other_block")
    tiles = (
        lookup(cells, skewed_cells, "cell")
        .withColumn("other_block", explode_buckets(n_blocks))
        .withColumn("tile", xxhash64("cell", least(*block_pair), greatest(*block_pair)))
        .select("tile", "fingerprint", "distances")
        .withColumn("batch", hash_bucket("tile", lit(n_batches)))
    )
    return group_into_tasks(tiles, ["batch"], n_batches).applyInArrow(
        lambda batch: _link_batch(batch, max_distance), "one bigint, other bigint"
    )


def build_cell_keys(n_rows: int, max_distance: int) -> list[Column]:
    """Build one blocking key per combination of pivot groups.

    More groups give smaller cells, but replicate each row more times.
    """
    n_near = len(NEAR_PIVOTS)
    for n_groups in range(max_distance + 1, n_near + 1):
        cell_size = n_rows * AGREEMENT ** (n_near * (1 - max_distance / n_groups))
        if (
            cell_size <= ROWS_PER_CELL
            or math.comb(n_groups + 1, max_distance) > MAX_CELLS_PER_ROW
        ):
            break
    near_indices = range(ZERO_PIVOT + 1, len(PIVOTS))
    deltas = [f"distances[{pivot}] - distances[{ZERO_PIVOT}]" for pivot in near_indices]
    groups = [", ".join(deltas[start::n_groups]) for start in range(n_groups)]
    combinations = enumerate(itertools.combinations(groups, n_groups - max_distance))
    return [
        expr(f"xxhash64({i}, {', '.join(combination)})")
        for i, combination in combinations
    ]


def _link_batch(batch: pa.Table, max_distance: int) -> pa.Table:
    distances = pc.list_flatten(batch["distances"]).to_numpy().reshape(len(batch), -1)
    # Sort by tile and first coordinate so that each row's candidates immediately follow it.
    _, tile_indices = np.unique(batch["tile"].to_numpy(), return_inverse=True)
    sort_keys = tile_indices * 128 + distances[:, 0]
    order = np.argsort(sort_keys)
    coordinates = np.ascontiguousarray(distances[order, 1:].T)
    fingerprints, nodes = np.unique(
        batch["fingerprint"].to_numpy()[order], return_inverse=True
    )

    roots = np.arange(len(fingerprints))
    for left, right in _iter_pairs_within(sort_keys[order], max_distance):
        for coordinate in coordinates:
            candidates = np.flatnonzero(
                np.abs(coordinate[left] - coordinate[right]) <= max_distance
            )
            left, right = left[candidates], right[candidates]
        left, right = nodes[left], nodes[right]
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        roots = _union_components(roots, left[is_match], right[is_match])
    non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
    return pa.table(
        {"one": fingerprints[non_roots], "other": fingerprints[roots[non_roots]]}
    )


def _iter_pairs_within(
    sorted_keys: np.ndarray, max_diff: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs whose keys differ by at most ``max_diff``, in chunks of bounded size."""
    indices = np.arange(len(sorted_keys))
    n_neighbors = (
        np.searchsorted(sorted_keys, sorted_keys + max_diff, side="right") - indices - 1
    )
    chunk_ids = np.cumsum(n_neighbors) // PAIRS_PER_STEP
    for chunk in np.split(indices, np.flatnonzero(np.diff(chunk_ids)) + 1):
        counts = n_neighbors[chunk]
        left = np.repeat(chunk, counts)
        yield left, left + 1 + np.arange(len(left)) - np.repeat(
            np.cumsum(counts) - counts, counts
        )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
