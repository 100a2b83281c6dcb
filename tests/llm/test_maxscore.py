import math
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col

from reelwise.llm import jobs, jobs_sql
from reelwise.llm.maxscore import (
    Postings,
    Segment,
    _search_shard,
    quantize,
    search_top_k,
)
from tests.llm.support import sort_rows, run_sql_on_sample, table
from tests.support import assert_same_rows, sample_data_dir, to_sorted_tuples

VECTORS_SCHEMA = "id bigint, terms map<string, bigint>"


def brute_force_top_k(documents, queries, k):
    rows = []
    for query_id, query in queries:
        scores = [
            (-sum(w * terms.get(t, 0) for t, w in query.items()), doc_id)
            for doc_id, terms in documents
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        rows += [
            (query_id, rank, doc_id, -neg_score) for rank, (neg_score, doc_id) in top_k
        ]
    return sort_rows(rows)


def generate_sparse_vector(rng):
    terms = (f"t{int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(8)))
    return {term: rng.randint(-4, 9) for term in terms}


def test_sparse_signed_vectors_with_ties_match_brute_force_across_shards(spark):
    rng = random.Random(2)
    documents = [
        (i, generate_sparse_vector(rng) if i % 3 else {"t1": 5, "t2": -1})
        for i in range(2500)
    ]
    queries = [(i, generate_sparse_vector(rng)) for i in range(60)]
    queries += [(-1, {"unseen": 3}), (-2, {"t1": -9})]
    input_dfs = table(spark, documents, VECTORS_SCHEMA), table(
        spark, queries, VECTORS_SCHEMA
    )
    actual_df = search_top_k(
        *input_dfs, 4, postings_per_shard=4000, terms_per_query_block=100
    )
    assert to_sorted_tuples(actual_df) == brute_force_top_k(documents, queries, 4)


def test_non_essential_postings_are_probed_but_never_traversed(monkeypatch):
    rows = [{"id": i, "terms": ["common"], "weights": [1]} for i in range(100)]
    rows[7] = {"id": 7, "terms": ["common", "rare"], "weights": [1, 50]}
    segment = Segment(pa.Table.from_pylist(rows))
    probed = []
    postings = segment.postings["common"]
    monkeypatch.setattr(postings, "traverse", None)
    monkeypatch.setattr(
        postings,
        "probe",
        lambda indices: probed.extend(indices) or Postings.probe(postings, indices),
    )
    ids, scores = segment.above([("common", 2), ("rare", 1)], threshold=10)
    assert (list(ids), list(scores), probed) == ([7], [52], [7])


def test_handles_edge_case_vectors(spark):
    rows = [
        (0, [1.0, -0.001]),
        (0, [1.0, -0.001]),
        (1, None),
        (2, [None, 1.0]),
        (3, [math.nan, 1.0]),
        (4, [-math.inf, 1.0]),
        (5, []),
        (6, [0.5]),
        (7, [0.0, 1.0, 9.0]),
        (8, [3e38, 0.0]),
        (9, [0.0] * 20_000),
        (None, [1.0, 1.0]),
    ]
    vectors_df = table(spark, rows, "id bigint, x array<float>")
    vectors_df = vectors_df.withColumn("terms", quantize(col("x"), 256))
    actual_df = search_top_k(
        vectors_df, vectors_df.where("id < 5"), 9, skip_own_id=True
    )
    expected = [(8, 2**63 - 1), (6, 256 * 128), (5, 0), (9, 0), (7, -256)]
    assert to_sorted_tuples(actual_df) == [
        (0, rank, *hit) for rank, hit in enumerate(expected, 1)
    ]
    assert search_top_k(vectors_df.limit(0), vectors_df, 3).count() == 0
    assert search_top_k(vectors_df, vectors_df.limit(0), 3).count() == 0


def test_job_matches_reference_sql(spark):
    actual_df = jobs.nearest_vectors(spark, sample_data_dir("sf0.001"))
    assert_same_rows(
        actual_df, run_sql_on_sample(jobs_sql.NEAREST_VECTORS, "embeddings")
    )


def test_job_matches_matrix_product_despite_term_pruning(spark, tmp_path, monkeypatch):
    ids = np.arange(40_000)
    decay = 0.8 ** np.arange(32)
    vectors = (np.random.default_rng(3).normal(size=(len(ids), 32)) * decay).astype(
        np.float32
    )
    embeddings = pa.table({"vec_id": ids, "embedding": list(vectors)})
    pq.write_table(embeddings, tmp_path / "embeddings.parquet")
    weights = np.floor(256 * vectors.astype(float)).astype(np.int64)
    expected = []
    for query_id in ids[::50].tolist():
        scores = weights @ weights[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[:6].tolist()
            if vec_id != query_id
        ][:5]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert to_sorted_tuples(jobs.nearest_vectors(spark, str(tmp_path))) == expected

    traversed_counts = []
    original_traverse = Postings.traverse

    def traverse_spy(postings, *args):
        traversed_counts.append(len(postings.documents))
        original_traverse(postings, *args)

    monkeypatch.setattr(Postings, "traverse", traverse_spy)
    shard = pa.table(
        {"id": ids, "terms": [[*range(32)]] * len(ids), "weights": list(weights)}
    )
    _search_shard(shard, shard[:20], 5, skip_own_id=True)
    assert sum(traversed_counts) < 20 * weights.size / 2
