"""Zone maps for integer vectors: Hilbert-ordered blocks, each with a bounding box.

Vectors that are close on the Hilbert curve are close in space, so bounding boxes are small wherever
the data is clustered. A search can then prune by bounding box before reading a block's vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, posexplode

from reelwise.session import register_pickle_by_value
from reelwise.sources.folders import ScratchStorage, materialize

register_pickle_by_value(__name__)

VECTORS_PER_BLOCK = 256
# Bit budget for a Hilbert index, split evenly across axes and clamped to 1-16 bits per axis.
CURVE_BITS = 256
BLOCK_SCHEMA = "ids array<bigint>, low array<bigint>, high array<bigint>, total array<bigint>, packed binary"


class Block(NamedTuple):
    """A block's bounding box corners, vector sum, and matrix of vectors (one per row)."""

    low: np.ndarray
    high: np.ndarray
    total: np.ndarray
    vectors: np.ndarray


@dataclass(frozen=True)
class BoundingCube:
    """The smallest cube containing all vectors. Blocks store vectors as offsets from ``origin``."""

    origin: np.ndarray
    side: int

    @classmethod
    def around(cls, vectors: DataFrame) -> BoundingCube:
        """Compute the bounds of a non-empty DataFrame. Raise if squared distances may overflow int64."""
        components = vectors.select(posexplode("vector").alias("axis", "value"))
        bounds = sorted(
            components.groupBy("axis").agg(F.min("value"), F.max("value")).collect()
        )
        sides = [high - low for _, low, high in bounds]
        if sum(side**2 for side in sides) >= 2**63:
            raise OverflowError(
                "The vectors lie too far apart for 64-bit squared distances"
            )
        return cls(np.array([low for _, low, _ in bounds], np.int64), max(sides))

    @property
    def offset_type(self) -> np.dtype:
        return np.min_scalar_type(self.side)

    def locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map ``(id, vector)`` rows to ``id``, Hilbert index ``position`` and ``packed`` offsets."""
        n_axes = len(self.origin)
        bits = min(max(CURVE_BITS // n_axes, 1), 16)
        for batch in batches:
            offsets = _to_matrix(batch["vector"], n_axes) - self.origin
            positions = hilbert_positions((offsets << bits) // (self.side + 1), bits)
            columns = [
                batch["id"],
                *map(_rows_to_binary, (positions, offsets.astype(self.offset_type))),
            ]
            yield pa.record_batch(columns, ["id", "position", "packed"])

    def cut_into_blocks(
        self, batches: Iterator[pa.RecordBatch], block_size: int
    ) -> Iterator[pa.RecordBatch]:
        """Group every ``block_size`` consecutive rows from ``locate`` into a ``BLOCK_SCHEMA`` row."""
        for batch in batches:
            offsets = self._unpack(b"".join(batch["packed"].to_pylist()))
            starts = np.arange(0, len(offsets), block_size)
            low, high, total = (
                list(ufunc.reduceat(offsets, starts, dtype=np.int64))
                for ufunc in (np.minimum, np.maximum, np.add)
            )
            ids = pa.ListArray.from_arrays([*starts, len(offsets)], batch["id"])
            packed = [offsets[start : start + block_size].tobytes() for start in starts]
            yield pa.record_batch(
                dict(ids=ids, low=low, high=high, total=total, packed=packed)
            )

    def blocks_in(self, batch: pa.RecordBatch) -> Iterator[Block]:
        """Deserialise ``BLOCK_SCHEMA`` rows into blocks. The ``ids`` column is not required."""
        stats = (
            _to_matrix(batch[name], len(self.origin))
            for name in ("low", "high", "total")
        )
        vectors = (self._unpack(packed.as_buffer()) for packed in batch["packed"])
        return map(Block, *stats, vectors)

    def _unpack(self, packed: bytes | pa.Buffer) -> np.ndarray:
        return np.frombuffer(packed, self.offset_type).reshape(-1, len(self.origin))


def build_blocks(
    vectors: DataFrame, cube: BoundingCube, block_size: int = VECTORS_PER_BLOCK
) -> DataFrame:
    """Materialize ``(id, vector)`` rows as blocks of at most ``block_size``, using a single shuffle.

    A unique row id breaks ties on the Hilbert index, so duplicate vectors don't skew the partitions.
    """
    encoded = vectors.mapInArrow(
        cube.locate, "id bigint, position binary, packed binary"
    )
    with ScratchStorage() as scratch:
        indexed = scratch.store(
            encoded.withColumn("serial", monotonically_increasing_id())
        )
        sort_keys = "position", "serial"
        sorted_df = (
            indexed.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .drop(*sort_keys)
        )
        return materialize(
            sorted_df.mapInArrow(
                lambda batches: cube.cut_into_blocks(batches, block_size), BLOCK_SCHEMA
            )
        )


def hilbert_positions(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of ``cells`` on a grid of ``2**bits`` cells per axis.

    Each index is a row of big-endian bytes. Follows Skilling, "Programming the Hilbert curve",
    2004: from coarse to fine, undo the reflections and axis swaps that orient each subcube, then
    decode the interleaved bits as a Gray code.
    """
    axes = np.array(cells.T, np.uint16, order="C")
    for level in range(bits - 1, 0, -1):
        low_bits_mask = np.uint16((1 << level) - 1)
        for axis in axes:
            reflect_mask = (axis >> level & 1) * low_bits_mask
            swap_mask = (axes[0] ^ axis) & (low_bits_mask ^ reflect_mask)
            axes[0] ^= reflect_mask | swap_mask
            axis ^= swap_mask
    gray_code = np.concatenate(
        [(axes >> level & 1).astype(bool) for level in reversed(range(bits))]
    )
    return np.packbits(np.logical_xor.accumulate(gray_code).T, axis=1)


def candidate_centroids(block: Block, centroids: np.ndarray) -> np.ndarray:
    """Return the sorted indices of centroids that may be nearest to a point in the bounding box.

    The reference centroid is the one with the smallest maximum distance to the box. Another centroid
    is pruned if it is farther than the reference even at the corner most favourable to it. This also
    prunes every centroid whose minimum distance to the box exceeds the reference's maximum distance.
    """
    max_axis_distances = np.maximum(centroids - block.low, block.high - centroids)
    reference = centroids[np.square(max_axis_distances).sum(axis=1).argmin()]
    corners = np.where(centroids > reference, block.high, block.low)
    squared_distance_diff = np.square(corners - centroids) - np.square(
        corners - reference
    )
    return np.flatnonzero(squared_distance_diff.sum(axis=1) <= 0)


def _to_matrix(list_array: pa.ListArray, width: int) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(-1, width)


def _rows_to_binary(matrix: np.ndarray) -> pa.Array:
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    buffers = [None, pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(row_type, len(matrix), buffers).cast(pa.binary())
