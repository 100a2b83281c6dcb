"""MinHash over character shingles (Broder, 1997), using only DataFrame operations.

Each shingle is hashed once onto a ring. Traversing the ring from a given point, in either
direction, defines a random permutation of the shingles, whose minimum is the hash nearest to that
point (based on Shrivastava and Li, "Densifying one permutation hashing via rotation", 2014). The
points split the ring into arcs (bins), so a shingle updates only the min and max of its own arc
instead of every MinHash value.
"""

from __future__ import annotations

import math
import random
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    ceil,
    col,
    encode,
    explode,
    greatest,
    length,
    lit,
    make_valid_utf8,
    sequence,
    shiftrightunsigned,
    size,
    substring,
    transform,
    xxhash64,
)

from reelwise.llm.columns import let

# A fixed-width encoding allows random access to shingles without scanning from the start.
ENCODING, CHAR_BYTES = "UTF-32", 4
# Each band uses every second point of a contiguous range of the ring. Closer points would often
# select the same shingle of a short line, while points spread over the whole ring would rarely
# miss a single differing shingle.
CODE_POINT_STRIDE = 2
PARITY_WORDS = 32


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters: the similarity threshold and the target recall.

    Two lines are near-duplicates if the Jaccard similarity of their shingle sets is at least
    ``threshold``. The number of bands is chosen so that a pair exactly at the threshold becomes a
    candidate with probability ``recall``. A higher ``rows_per_band`` gives fewer false positives
    but requires more bands.
    """

    shingle_chars: int = 8
    threshold: float = 0.8
    rows_per_band: int = 5
    recall: float = 0.99
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")

    @property
    def n_bands(self) -> int:
        return math.ceil(
            math.log(1 - self.recall, 1 - self.threshold**self.rows_per_band)
        )

    def shingles(self, line: Column) -> Column:
        """Return a 64-bit hash per shingle. A line shorter than ``shingle_chars`` is one shingle."""

        def hash_shingles(encoded: Column) -> Column:
            return transform(
                self._starts(encoded), lambda start: self._code(encoded, start)
            )

        return let(_encode_fixed_width(line), hash_shingles)

    def with_buckets(self, lines: DataFrame) -> DataFrame:
        """Replace ``line`` with its LSH ``buckets``, one per band.

        The other columns must form a unique key. No shuffle is needed if the input is already
        partitioned by a subset of them. Spark looks up the key for every shingle, which is much
        faster if none of its columns is nested.
        """
        keys = [name for name in lines.columns if name != "line"]
        encoded = col("encoded")
        salt = random.Random(self.seed).getrandbits(63)
        shingle_hash = shiftrightunsigned(
            self._code(encoded, col("start")).bitwiseXOR(salt), 1
        )
        min_max_aggs = (
            F.expr(f"{agg_func}(code) FILTER (WHERE arc = {arc}) AS {agg_func}_{arc}")
            for arc in range(self._n_arcs)
            for agg_func in ("min", "max")
        )
        minhashes = iter(self._minima())
        bands = (
            ", ".join(islice(minhashes, self.rows_per_band))
            for _ in range(self.n_bands)
        )
        band_hashes = ", ".join(f"xxhash64({band})" for band in bands)
        return (
            lines.select(*keys, _encode_fixed_width(col("line")).alias("encoded"))
            .withColumn("start", explode(self._starts(encoded)))
            .select(*keys, shingle_hash.alias("code"))
            .withColumn("arc", col("code") % self._n_arcs)
            .groupBy(*keys)
            .agg(*min_max_aggs)
            # The lambda also keeps these long expressions out of the aggregate's whole-stage codegen.
            .selectExpr(
                *keys,
                f"transform(array({band_hashes}), (key, band) -> key ^ band) AS buckets",
            )
        )

    def are_alike(self, left: str, right: str, n_shared: Column) -> Column:
        """Check whether the exact Jaccard similarity of two ``shingles`` columns meets the threshold.

        The array lengths give an upper bound on the union size, so most similar pairs skip
        computing the union.
        """
        max_union_size = size(left) + size(right) - n_shared
        union_size = size(array_union(left, right))
        return (n_shared / max_union_size >= self.threshold) | (
            n_shared / union_size >= self.threshold
        )

    def parities(self, lines: DataFrame) -> DataFrame:
        """Compute a ``parity`` sketch per ``node``.

        The struct holds the distinct shingle count and a bitmap in which each shingle flips one bit.
        """
        shingle_hash = explode(array_distinct(self.shingles(col("line")))).alias("code")
        word = f"pmod(shiftright(code, 6), {PARITY_WORDS})"
        bit = "shiftleft(1L, int(code & 63))"
        word_aggs = (
            f"coalesce(bit_xor(bit) FILTER (WHERE word = {i}), 0) AS word_{i}"
            for i in range(PARITY_WORDS)
        )
        return (
            lines.select("node", shingle_hash)
            .selectExpr("node", f"{word} AS word", f"{bit} AS bit")
            .groupBy("node")
            .agg(
                F.expr(f"struct(count(*) AS size, {', '.join(word_aggs)})").alias(
                    "parity"
                )
            )
        )

    def may_be_alike(self, left: str, right: str) -> Column:
        """Prefilter candidate pairs by the Hamming distance between their parity sketches.

        There are no false negatives: each differing bit implies a shingle found in only one line.
        """
        bit_counts = (
            f"bit_count({left}.word_{i} ^ {right}.word_{i})"
            for i in range(PARITY_WORDS)
        )
        max_diff_ratio = (1 - self.threshold) / (1 + self.threshold)
        n_shingles = col(f"{left}.size") + col(f"{right}.size")
        return F.expr(" + ".join(bit_counts)) <= ceil(max_diff_ratio * n_shingles)

    @property
    def _n_arcs(self) -> int:
        return math.ceil(self.n_bands * self.rows_per_band / 2)

    def _minima(self) -> list[str]:
        """Return SQL expressions for the nearest hash after and before each point, skipping empty arcs."""
        n = self._n_arcs
        after = (
            [f"min_{(point + step) % n}" for step in range(n)] for point in range(n)
        )
        before = (
            [f"max_{(point - 1 - step) % n}" for step in range(n)] for point in range(n)
        )
        minhashes = [f"coalesce({', '.join(arcs)})" for arcs in (*after, *before)]
        return [
            expr
            for offset in range(CODE_POINT_STRIDE)
            for expr in minhashes[offset::CODE_POINT_STRIDE]
        ]

    def _starts(self, encoded: Column) -> Column:
        last_start = greatest(
            length(encoded) - self.shingle_chars * CHAR_BYTES + 1, lit(1)
        )
        return sequence(lit(1), last_start, lit(CHAR_BYTES))

    def _code(self, encoded: Column, start: Column) -> Column:
        return xxhash64(substring(encoded, start, self.shingle_chars * CHAR_BYTES))


def _encode_fixed_width(line: Column) -> Column:
    return encode(make_valid_utf8(line), ENCODING)
