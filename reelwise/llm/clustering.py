"""Lloyd's k-means in exact integer arithmetic, with zone map pruning.

Vectors are shuffled once, into blocks. In each iteration, a block's bounding box determines its
candidate centroids. A block with one candidate adds its precomputed sum to that cluster; other
blocks compute distances to their candidates in one matrix multiplication. Only per-task partial
sums for each cluster are shuffled, and only centroids are sent to and from the driver. The result
is independent of partitioning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    count,
    exists,
    expr,
    isnull,
    lit,
    posexplode,
    sha2,
)

from reelwise.llm.zone_maps import (
    VECTORS_PER_BLOCK,
    BoundingCube,
    build_blocks,
    candidate_centroids,
)
from reelwise.session import register_pickle_by_value
from reelwise.sources.folders import ScratchStorage, TableFolder, materialize
from reelwise.sources.tables import create_literal_df
from reelwise.sources.versions import VersionStore, get_published_tables

register_pickle_by_value(__name__)

MEMBERS_SCHEMA = "id bigint, cluster int, distance bigint, n_candidates int"


@dataclass(frozen=True)
class Clustering:
    """K-means result: ``centroids`` indexed by cluster id, and the assignments in ``members``.

    ``members`` has each vector's ``id``, ``cluster``, squared ``distance`` to the centroid, and
    ``n_candidates``, the number of candidate centroids evaluated for its block.
    """

    centroids: list[list[int]]
    members: DataFrame

    def summary(self) -> DataFrame:
        """Return ``centroid``, ``centroid_sha256``, ``size`` and ``cluster_inertia`` per cluster.

        Inertia is the sum of squared distances; ``inertia`` is the total over all clusters. Sums
        that overflow 64 bits are null.
        """
        exact_sum = F.sum(col("distance").cast("decimal(38, 0)"))
        totals = self.members.groupBy("cluster").agg(count("*"), exact_sum).collect()
        stats = {cluster: (size, int(inertia)) for cluster, size, inertia in totals}
        total_inertia = sum(inertia for _, inertia in stats.values())
        rows = []
        for cluster, centroid in enumerate(self.centroids):
            digest = hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
            size, cluster_inertia = stats.get(cluster, (0, 0))
            sums = (
                value if value < 2**63 else None
                for value in (cluster_inertia, total_inertia)
            )
            rows.append((cluster, centroid, digest, size, *sums))
        schema = (
            "cluster int, centroid array<bigint>, centroid_sha256 string, size bigint, "
            "cluster_inertia bigint, inertia bigint"
        )
        return create_literal_df(self.members.sparkSession, rows, schema)

    def save(self, folder: TableFolder) -> None:
        """Write the summary as a new version in ``folder``, readable by ``load_centroids``."""
        VersionStore(folder).write({"clusters": self.summary()})


def load_centroids(folder: TableFolder) -> list[list[int]]:
    """Load the centroids of the latest published clustering, ordered by cluster id."""
    clusters = get_published_tables(folder).read(
        "clusters", "cluster int, centroid array<bigint>"
    )
    return [centroid for _, centroid in sorted(clusters.collect())]


def cluster_vectors(
    df: DataFrame,
    n_clusters: int,
    n_dimensions: int,
    *,
    n_rounds: int = 10,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    block_size: int = VECTORS_PER_BLOCK,
) -> Clustering:
    """Cluster integer vectors by squared Euclidean distance.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<id>``, in that
    order. Each iteration assigns every vector to the nearest centroid (lowest cluster id on ties)
    and updates each centroid to the floor of its cluster's mean; empty clusters keep their
    centroid. A final assignment step follows the last iteration.

    Vectors that are null, contain a null or don't have ``n_dimensions`` components are dropped. All
    other rows are assigned, including duplicates and rows with a null id, which sort last during
    initialization. Other columns are ignored. Fewer than ``n_clusters`` vectors yield fewer
    clusters, and empty input yields none. Raises ``OverflowError`` if a squared distance could
    exceed 64 bits.
    """
    if min(n_clusters, n_dimensions, block_size) < 1:
        raise ValueError("n_clusters, n_dimensions and block_size must be positive")
    with ScratchStorage() as scratch:
        vectors = scratch.store(
            _select_valid_vectors(df, n_dimensions, id_column, vector_column)
        )
        id_hash = sha2(concat(lit(f"{seed}:"), col("id").cast("string")), 256)
        seed_rows = (
            vectors.orderBy(id_hash.asc_nulls_last(), "vector")
            .limit(n_clusters)
            .collect()
        )
        if not seed_rows:
            return Clustering(
                [], create_literal_df(df.sparkSession, [], MEMBERS_SCHEMA)
            )
        space = BoundingCube.around(vectors)
        blocks = build_blocks(vectors, space, block_size)
    return _run_kmeans(blocks, space, [row.vector for row in seed_rows], n_rounds)


def assign_vectors(
    df: DataFrame,
    centroids: Sequence[Sequence[int]],
    *,
    n_rounds: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    block_size: int = VECTORS_PER_BLOCK,
) -> Clustering:
    """Assign new vectors to the nearest existing centroid, which may lie outside their range.

    If ``n_rounds`` is positive, the centroids are first updated as in ``cluster_vectors``, keeping
    their cluster ids. Ties, duplicate rows and invalid vectors are handled as in that function.
    Empty input yields no members.
    """
    lengths = set(map(len, centroids))
    if len(lengths) != 1 or min(*lengths, block_size) < 1:
        raise ValueError(
            "Centroids of one positive length and a positive block_size are needed"
        )
    centroids_df = create_literal_df(
        df.sparkSession, zip(map(list, centroids)), "vector array<bigint>"
    )
    with ScratchStorage() as scratch:
        vectors = scratch.store(
            _select_valid_vectors(df, *lengths, id_column, vector_column)
        )
        space = BoundingCube.around(vectors.select("vector").union(centroids_df))
        blocks = build_blocks(vectors, space, block_size)
    return _run_kmeans(blocks, space, centroids, n_rounds)


def _select_valid_vectors(
    df: DataFrame, length: int, id_column: str, vector_column: str
) -> DataFrame:
    vector = col(vector_column).cast("array<bigint>").alias("vector")
    typed_df = df.select(col(id_column).cast("bigint").alias("id"), vector)
    return typed_df.where((array_size("vector") == length) & ~exists("vector", isnull))


def _run_kmeans(
    blocks: DataFrame,
    space: BoundingCube,
    init_centroids: Sequence[Sequence[int]],
    n_rounds: int,
) -> Clustering:
    centroids = np.array(init_centroids, np.int64) - space.origin
    for _ in range(n_rounds):
        previous = centroids
        centroids = _update_centroids(blocks, space, centroids)
        if np.array_equal(previous, centroids):
            break
    members = blocks.mapInArrow(
        partial(_assign_clusters, space, centroids), MEMBERS_SCHEMA
    )
    return Clustering((centroids + space.origin).tolist(), materialize(members))


def _update_centroids(
    blocks: DataFrame, space: BoundingCube, centroids: np.ndarray
) -> np.ndarray:
    schema = "cluster bigint, size bigint, total array<bigint>"
    means_table = (
        blocks.drop("ids")
        .mapInArrow(partial(_sum_clusters, space, centroids), schema)
        .select("cluster", "size", posexplode("total").alias("axis", "total"))
        .groupBy("cluster", "axis")
        # Offsets are never negative, so this division rounds down.
        .agg(expr("sum(CAST(total AS DECIMAL(20, 0))) div sum(size)"))
        .toArrow()
    )
    clusters, axes, means = (column.to_numpy() for column in means_table.columns)
    new_centroids = centroids.copy()
    new_centroids[clusters, axes] = means
    return new_centroids


def _sum_clusters(
    space: BoundingCube, centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sizes = np.zeros(len(centroids), np.int64)
    totals = np.zeros_like(centroids)
    for batch in batches:
        for block in space.blocks_in(batch):
            candidates = candidate_centroids(block, centroids)
            if len(candidates) == 1:
                sizes[candidates] += len(block.vectors)
                totals[candidates] += block.total
                continue
            nearest = _squared_distances(block.vectors, centroids[candidates]).argmin(
                axis=1
            )
            for i, size in zip(*np.unique(nearest, return_counts=True)):
                sizes[candidates[i]] += size
                totals[candidates[i]] += block.vectors[nearest == i].sum(
                    axis=0, dtype=np.int64
                )
    if len(nonempty := np.flatnonzero(sizes)):
        yield pa.record_batch(
            {
                "cluster": nonempty,
                "size": sizes[nonempty],
                "total": list(totals[nonempty]),
            }
        )


def _assign_clusters(
    space: BoundingCube, centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, block in zip(batch["ids"], space.blocks_in(batch)):
            candidates = candidate_centroids(block, centroids)
            distances = _squared_distances(block.vectors, centroids[candidates])
            yield pa.record_batch(
                {
                    "id": ids.values,
                    "cluster": candidates[distances.argmin(axis=1)].astype(np.int32),
                    "distance": distances.min(axis=1).astype(np.int64),
                    "n_candidates": np.full(len(distances), len(candidates), np.int32),
                }
            )


def _squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return exact squared distances to the centroids, with one row per vector.

    Uses float64 for speed when every sum is exactly representable, and int64 otherwise.
    Intermediate integer overflow cancels out because the final result fits in 64 bits.
    """
    max_sum = 2 * vectors.shape[1] * int(max(vectors.max(), centroids.max())) ** 2
    dtype = np.float64 if max_sum < 2**53 else np.int64
    vectors = vectors.astype(dtype)
    centroids = centroids.astype(dtype)
    sq_norms = np.square(vectors).sum(axis=1, keepdims=True) + np.square(centroids).sum(
        axis=1
    )
    return sq_norms - 2 * (vectors @ centroids.T)
