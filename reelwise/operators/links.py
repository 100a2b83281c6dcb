"""Arrow helpers for building and pruning movie similarity links in nearest-neighbour search."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from reelwise.functions.statistics import RANKING_DECIMALS
from reelwise.session import register_pickle_by_value

register_pickle_by_value(__name__)

LINK_SCHEMA = "movie_id bigint, neighbour_id bigint, n_common bigint, similarity double"


def build_symmetric_links(
    left_ids: np.ndarray,
    right_ids: np.ndarray,
    n_common: np.ndarray,
    similarity: np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "movie_id": np.r_[left_ids, right_ids],
            "neighbour_id": np.r_[right_ids, left_ids],
            "n_common": np.tile(n_common.astype(np.int64), 2),
            "similarity": np.tile(similarity, 2),
        }
    )


def select_top_k_links(links: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Return each movie's top ``k`` neighbours with positive similarity; lower ids win ties."""
    movie_ids, neighbour_ids, _, similarity = (
        column.to_numpy() for column in links.columns
    )
    order = np.lexsort((neighbour_ids, -similarity.round(RANKING_DECIMALS), movie_ids))
    rank = np.arange(len(order)) - np.searchsorted(movie_ids[order], movie_ids[order])
    return links.take(order[(rank < k) & (similarity[order] > 0)])


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().to_numpy().astype(np.int64)


def split_into_chunks(
    batch: pa.RecordBatch, costs: np.ndarray, limit: int
) -> list[pa.RecordBatch]:
    """Split a batch into contiguous chunks that each cost at most ``limit`` plus one row's cost."""
    starts = np.flatnonzero(np.diff(costs.cumsum() // limit, prepend=-1))
    return [batch[start:end] for start, end in zip(starts, [*starts[1:], len(batch)])]
