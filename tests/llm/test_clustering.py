import hashlib
import itertools
import math

import numpy as np
import pytest

from reelwise.llm import jobs
from reelwise.llm.clustering import assign_vectors, cluster_vectors, load_centroids
from reelwise.llm.zone_maps import Block, candidate_centroids, hilbert_positions
from tests.llm.support import sort_rows, read_sample_table, table
from tests.support import sample_data_dir, to_sorted_tuples

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_kmeans(rows, n_clusters, n_rounds=10, seed=0):
    """Run brute-force k-means and return the centroids and each row's ID, cluster and distance."""

    def find_nearest_centroid(vector):
        distances = [
            sum((a - b) ** 2 for a, b in zip(vector, centroid))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    seeds = sorted(
        rows, key=lambda row: (row[0] is None, sha256_hex(f"{seed}:{row[0]}"), row[1])
    )
    centroids = [vector for _, vector in seeds[:n_clusters]]
    for _ in range(n_rounds):
        clusters = [[] for _ in centroids]
        for _, vector in rows:
            clusters[find_nearest_centroid(vector)[0]].append(vector)
        centroids = [
            [sum(axis) // len(members) for axis in zip(*members)] or old_centroid
            for members, old_centroid in zip(clusters, centroids)
        ]
    return centroids, [
        (vec_id, *find_nearest_centroid(vector)) for vec_id, vector in rows
    ]


def assert_matches_reference_kmeans(clustering, rows, n_clusters, n_rounds=10):
    centroids, members = reference_kmeans(rows, n_clusters, n_rounds)
    assert clustering.centroids == centroids
    assert sort_rows(
        to_sorted_tuples(clustering.members.drop("n_candidates"))
    ) == sort_rows(members)


@pytest.mark.parametrize("n_axes, bits", [(1, 5), (2, 4), (3, 3), (5, 2), (9, 1)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(n_axes, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=n_axes)))
    positions = [row.tobytes() for row in hilbert_positions(cells, bits)]
    assert len(set(positions)) == len(cells)
    ordered_cells = cells[sorted(range(len(cells)), key=positions.__getitem__)]
    assert (np.abs(np.diff(ordered_cells, axis=0)).sum(axis=1) == 1).all()


def test_pruning_keeps_all_centroids_nearest_or_tied_within_bounding_box():
    rng, n_candidates = np.random.default_rng(0), 0
    for _ in range(300):
        low = rng.integers(0, 12, size=3)
        centroids = rng.integers(0, 16, size=(8, 3))
        high = low + rng.integers(0, 4, size=3)
        points = np.array(list(itertools.product(*map(range, low, high + 1))))
        distances = np.square(points[:, None] - centroids).sum(axis=2)
        is_nearest = (distances == distances.min(axis=1, keepdims=True)).any(axis=0)
        candidates = candidate_centroids(
            Block(low, high, points.sum(axis=0), points), centroids
        )
        assert set(np.flatnonzero(is_nearest)) <= set(candidates)
        n_candidates += len(candidates)
    assert n_candidates < 3 * 300


def test_job_matches_reference_kmeans_and_skips_invalid_vectors(spark, tmp_path):
    valid_rows = to_sorted_tuples(
        read_sample_table("embeddings").select(["vec_id", "embedding"])
    )[:300]
    invalid_vectors = [None, [], [0.5] * 63, [0.5] * 65]
    invalid_vectors += [
        [0.5] * 63 + [value] for value in (None, math.nan, math.inf, -math.inf)
    ]
    schema = "vec_id bigint, embedding array<float>"
    embeddings = table(spark, [*valid_rows, *enumerate(invalid_vectors, 900)], schema)
    embeddings.write.parquet(str(tmp_path / "embeddings.parquet"))

    rows = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in valid_rows
    ]
    centroids, members = reference_kmeans(rows, 8, seed=3)
    inertia = [
        sum(row[2] for row in members if row[1] == cluster) for cluster in range(8)
    ]
    digests = [sha256_hex(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (*row, inertia[row[1]], sum(inertia), digests[row[1]]) for row in members
    ]
    assert to_sorted_tuples(jobs.vector_clusters(spark, str(tmp_path))) == expected


def test_zone_maps_prune_most_comparisons_and_match_reference_under_skew(
    shuffling_spark,
):
    rng = np.random.default_rng(1)
    points = rng.integers(-900, 900, size=(12, 4)).repeat(150, 0) + rng.integers(
        0, 60, (1800, 4)
    )
    rows = [*enumerate(rng.permutation(points).tolist()), *[(7, [5, 5, 5, 5])] * 900]
    vectors = table(shuffling_spark, rows, VECTORS_SCHEMA)
    clustering = cluster_vectors(vectors, 12, 4, n_rounds=3, block_size=16)
    assert_matches_reference_kmeans(clustering, rows, 12, n_rounds=3)
    assert clustering.members.groupBy().avg("n_candidates").first()[0] < 3


@pytest.mark.parametrize(
    "rows, n_clusters",
    [
        ([(i, [i % 3 - 1, 0]) for i in range(12)] + [(None, [-7, 2]), (3, [0, 1])], 5),
        ([(1, [4, 4]), (1, [4, 4]), (None, [0, 0])], 8),
        (
            [
                (i, [2**62 + (i % 4) * 2**29 + i, -(i % 3) * 2**30 - i])
                for i in range(30)
            ],
            3,
        ),
    ],
    ids=[
        "ties and empty clusters",
        "fewer vectors than clusters",
        "beyond the digits of a double",
    ],
)
def test_edge_case_vectors(spark, rows, n_clusters):
    clustering = cluster_vectors(
        table(spark, rows, VECTORS_SCHEMA), n_clusters, 2, block_size=4
    )
    assert_matches_reference_kmeans(clustering, rows, n_clusters)
    assert clustering.summary().groupBy().sum("size").first()[0] == len(rows)


def test_empty_input_gives_no_clusters_and_distance_overflow_raises(spark):
    clustering = cluster_vectors(table(spark, [], VECTORS_SCHEMA), 8, 2)
    assert (clustering.centroids, clustering.members.count()) == ([], 0)
    assert clustering.summary().count() == 0
    with pytest.raises(OverflowError):
        cluster_vectors(table(spark, [(1, [0]), (2, [2**32])], VECTORS_SCHEMA), 2, 1)


def test_resuming_from_saved_centroids_matches_uninterrupted_run(spark, folder):
    rows = list(
        enumerate(np.random.default_rng(2).integers(-99, 99, (300, 3)).tolist())
    )
    vectors = table(spark, rows, VECTORS_SCHEMA)
    cluster_vectors(vectors, 6, 3, n_rounds=1).save(folder)
    resumed = assign_vectors(vectors, load_centroids(folder), n_rounds=2, block_size=8)
    assert_matches_reference_kmeans(resumed, rows, 6, n_rounds=3)


def test_assign_vectors_accepts_distant_centroids_and_rejects_malformed_ones(spark):
    centroids = [[-70_000, 0], [0, 500], [0, -500]]
    rows = [
        (1, [0, 0]),
        (1, [0, 0]),
        (None, [3, -1]),
        (2, None),
        (3, [1]),
        (4, [None, 1]),
    ]
    result = assign_vectors(table(spark, rows, VECTORS_SCHEMA), centroids)
    expected = [(1, 1, 500**2), (1, 1, 500**2), (None, 2, 9 + 499**2)]
    assert sort_rows(to_sorted_tuples(result.members.drop("n_candidates"))) == expected
    empty_result = assign_vectors(
        table(spark, [], VECTORS_SCHEMA), centroids, n_rounds=1
    )
    assert (
        result.centroids == empty_result.centroids == centroids
        and not empty_result.members.count()
    )
    for invalid_centroids in ([], [[]], [[1], [1, 2]]):
        with pytest.raises(ValueError, match="Centroids"):
            assign_vectors(table(spark, rows, VECTORS_SCHEMA), invalid_centroids)


def test_job_assigns_later_batch_to_saved_clusters(spark, folder, tmp_path):
    first = jobs.vector_clusters(
        spark, sample_data_dir("sf0.001"), n_rounds=2, model_dir=folder.path
    )
    embeddings = jobs.read_corpus_table(spark, sample_data_dir("sf0.001"), "embeddings")
    embeddings.where("vec_id % 7 = 0").write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    second = jobs.vector_clusters(spark, str(tmp_path), model_dir=folder.path)
    columns = "vec_id", "cluster", "distance", "centroid_sha256"
    assert to_sorted_tuples(second.select(*columns)) == to_sorted_tuples(
        first.where("vec_id % 7 = 0").select(*columns)
    )
