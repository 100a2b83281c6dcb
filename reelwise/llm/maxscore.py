"""Exact top-k search by inner product, with MaxScore (Turtle and Flood, 1995).

Spark partitions the documents into shards and the queries into blocks. Each task indexes one shard
and runs one query block against it; the per-shard top-k results are then merged. Every shard is
replicated once per block, so blocks and shards are the same size, which minimizes shuffle volume
for a given amount of task memory.
"""

from __future__ import annotations

import bisect
import itertools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    forall,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    row_number,
    transform,
    when,
)

from reelwise.llm.columns import (
    ROWS_PER_SLICE,
    explode_buckets,
    hash_bucket,
    make_struct,
)
from reelwise.operators.sizing import group_into_tasks
from reelwise.session import register_pickle_by_value
from reelwise.sources.folders import ScratchStorage, materialize, write_with_metrics

register_pickle_by_value(__name__)

POSTINGS_PER_SHARD = TERMS_PER_QUERY_BLOCK = 1_000_000
# Search each shard in segments of increasing size to establish a pruning threshold early.
FIRST_SEGMENT, SEGMENT_GROWTH = 512, 32
LARGEST_SCORE = 2**63 - 1

Query = list[tuple[object, int]]
# (negated score, document id), so that an ascending sort puts the best hits first.
Hit = tuple[int, int]


def quantize(vector: Column, scale: int) -> Column:
    """Quantize a dense vector into a map from index to ``floor(scale * x)``.

    Returns null if the vector is null or has a null or non-finite component.
    """
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    weights = transform(vector, lambda x: floor(scale * x.cast("double")))
    return when(is_finite, map_from_arrays(transform(vector, lambda _, i: i), weights))


def search_top_k(
    documents: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    id_column: str = "id",
    terms_column: str = "terms",
    skip_own_id: bool = False,
    postings_per_shard: int = POSTINGS_PER_SHARD,
    terms_per_query_block: int = TERMS_PER_QUERY_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` documents as ``query_id``, 1-based ``rank``, id and ``score``.

    Both inputs have an integer id and a map from terms (numbers or strings) to signed integer
    weights. Ties are broken by the smaller id. A document that shares no term with the query
    scores 0 and is still ranked; with fewer than ``k`` documents, all are returned.

    Rows with a null id or map are dropped, and null weights are treated as 0. Rows are deduplicated
    by id, keeping the one whose terms and weights sort first. Scores are clamped to the signed
    64-bit range. An empty input returns no rows. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    with ScratchStorage() as scratch:
        columns = id_column, terms_column
        shards, n_shards = _shard_vectors(
            documents, *columns, "shard", postings_per_shard, scratch
        )
        blocks, n_blocks = _shard_vectors(
            queries, *columns, "block", terms_per_query_block, scratch
        )
        shards, blocks = (
            group_into_tasks(df, ["shard", "block"], n_shards * n_blocks)
            for df in (
                shards.withColumn("block", explode_buckets(lit(n_blocks))),
                blocks.withColumn("shard", explode_buckets(lit(n_shards))),
            )
        )
        hits = shards.cogroup(blocks).applyInArrow(
            lambda shard, block: _search_shard(shard, block, k, skip_own_id),
            "query_id bigint, id bigint, score bigint",
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "id")
        top_k = hits.withColumn("rank", row_number().over(rank_window)).where(
            col("rank") <= k
        )
        return materialize(
            top_k.select("query_id", "rank", col("id").alias(id_column), "score")
        )


def _shard_vectors(
    df: DataFrame,
    id_column: str,
    terms_column: str,
    shard_column: str,
    shard_size: int,
    scratch: ScratchStorage,
) -> tuple[DataFrame, int]:
    """Deduplicate vectors by id and hash them into shards of about ``shard_size`` terms.

    Returns the sharded vectors and the number of shards.
    """
    vector = make_struct(
        terms=map_keys(terms_column),
        weights=map_values(terms_column).cast("array<bigint>"),
    )
    vectors = (
        df.where(col(id_column).isNotNull() & col(terms_column).isNotNull())
        .select(col(id_column).cast("bigint").alias("id"), vector.alias("vector"))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .select("id", "vector.*")
    )
    vectors, metrics = write_with_metrics(
        scratch.store, vectors, load=F.sum(F.size("terms") + 1)
    )
    n_shards = math.ceil((metrics["load"] or 1) / shard_size)
    return vectors.withColumn(shard_column, hash_bucket("id", lit(n_shards))), n_shards


class Postings:
    """The posting list of one term in a segment. Frequent terms use a dense array for direct access."""

    def __init__(self, documents: np.ndarray, weights: np.ndarray, n_documents: int):
        self.lowest = min(int(weights.min()), 0)
        self.highest = max(int(weights.max()), 0)
        self.is_dense = 4 * len(documents) >= n_documents
        self.documents, self._weights = documents, weights
        if self.is_dense:
            self._weights = np.zeros(n_documents, np.int64)
            self._weights[documents] = weights

    def bound(self, query_weight: int) -> int:
        """Return the upper bound on this term's contribution to any score."""
        return query_weight * (self.highest if query_weight > 0 else self.lowest)

    def traverse(
        self, query_weight: int, candidates: np.ndarray, scores: np.ndarray
    ) -> None:
        """Add this term's contribution to ``scores`` in place.

        ``candidates`` must include every document in the posting list or, if the list is dense,
        every document in the segment.
        """
        indices = (
            slice(None)
            if self.is_dense
            else np.searchsorted(candidates, self.documents)
        )
        scores[indices] += query_weight * self._weights.astype(scores.dtype, copy=False)

    def probe(self, candidates: np.ndarray) -> np.ndarray:
        if self.is_dense:
            return self._weights[candidates]
        indices = np.minimum(
            np.searchsorted(self.documents, candidates), len(self.documents) - 1
        )
        return np.where(
            self.documents[indices] == candidates, self._weights[indices], 0
        )


class Segment:
    """An inverted index over documents sorted by ascending id."""

    def __init__(self, documents: pa.Table):
        self.ids = documents["id"].to_numpy()
        term_lists = documents["terms"].combine_chunks()
        terms = term_lists.flatten().dictionary_encode()
        doc_indices = np.repeat(
            np.arange(len(term_lists)), term_lists.value_lengths().to_numpy()
        )
        weights = pc.list_flatten(documents["weights"]).fill_null(0).to_numpy()
        term_ids = terms.indices.to_numpy()
        indices_by_term = np.split(
            np.argsort(term_ids, kind="stable"), np.cumsum(np.bincount(term_ids))
        )
        self.postings = {
            term: Postings(doc_indices[indices], weights[indices], len(term_lists))
            for term, indices in zip(terms.dictionary.to_pylist(), indices_by_term)
        }

    def above(self, query: Query, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the documents that score above ``threshold``.

        Terms whose cumulative upper bound doesn't exceed the threshold are non-essential: a
        document can't qualify on those alone. Only the essential terms' postings are traversed.
        Non-essential terms are then probed, largest bound first, for the remaining candidates.
        """
        terms = [
            (self.postings[term], weight)
            for term, weight in query
            if term in self.postings
        ]
        terms.sort(key=lambda term: term[0].bound(term[1]))
        cumulative_bounds = [
            0,
            *itertools.accumulate(term.bound(weight) for term, weight in terms),
        ]
        n_nonessential = max(bisect.bisect_right(cumulative_bounds, threshold) - 1, 0)

        score_range = sum(
            abs(weight) * (term.highest - term.lowest) for term, weight in terms
        )
        candidates = self._reached_by(
            [term for term, _ in terms[n_nonessential:]], threshold
        )
        scores = np.zeros(
            len(candidates), np.int64 if score_range <= LARGEST_SCORE else object
        )
        for term, weight in terms[n_nonessential:]:
            term.traverse(weight, candidates, scores)

        for n_remaining in range(n_nonessential, -1, -1):
            competitive = np.flatnonzero(
                scores > threshold - cumulative_bounds[n_remaining]
            )
            candidates = candidates[competitive]
            scores = scores[competitive]
            if not (n_remaining and len(candidates)):
                break
            term, weight = terms[n_remaining - 1]
            scores += weight * term.probe(candidates).astype(scores.dtype, copy=False)
        return self.ids[candidates], scores.clip(~LARGEST_SCORE, LARGEST_SCORE).astype(
            np.int64
        )

    def _reached_by(
        self, essential_terms: list[Postings], threshold: float
    ) -> np.ndarray:
        """Return the candidate documents: those that contain an essential term.

        All documents are candidates if an essential term is dense, or if the threshold is negative,
        since a document with no matching term can then qualify too.
        """
        if threshold < 0 or any(term.is_dense for term in essential_terms):
            return np.arange(len(self.ids))
        return np.unique(
            np.concatenate(
                [np.arange(0), *(term.documents for term in essential_terms)]
            )
        )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    shard = shard.sort_by("id")
    segments = []
    start = 0
    size = FIRST_SEGMENT
    while start < len(shard):
        segments.append(Segment(shard.slice(start, size)))
        start, size = start + size, size * SEGMENT_GROWTH

    rows = []
    batches = block.to_batches(ROWS_PER_SLICE)
    for row in itertools.chain.from_iterable(batch.to_pylist() for batch in batches):
        query = [
            (term, weight)
            for term, weight in zip(row["terms"], row["weights"])
            if weight
        ]
        hits = _find_top_hits(segments, query, k, row["id"] if skip_own_id else None)
        rows += [(row["id"], doc_id, -neg_score) for neg_score, doc_id in hits]
    columns = np.array(rows, np.int64).reshape(-1, 3).T
    return pa.table(list(columns), names=["query_id", "id", "score"])


def _find_top_hits(
    segments: list[Segment], query: Query, k: int, excluded_id: int | None
) -> list[Hit]:
    """Return the top ``k`` hits across all segments.

    Later segments hold larger ids, which lose ties, so they must strictly exceed the k-th score.
    """
    top_hits: list[Hit] = []
    for segment in segments:
        ids, scores = segment.above(
            query, -top_hits[-1][0] if len(top_hits) == k else -math.inf
        )
        top_indices = np.argsort(~scores, kind="stable")[: k + 1]
        matches = zip(scores[top_indices].tolist(), ids[top_indices].tolist())
        top_hits = sorted(
            top_hits + [(-score, id_) for score, id_ in matches if id_ != excluded_id]
        )[:k]
    return top_hits
