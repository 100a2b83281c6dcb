"""Global row numbers, running totals and exact order statistics.

An unpartitioned window would sort the whole table in one task. These operators range-partition the
data, compute within each partition and add the total of the preceding partitions as an offset.
"""

from __future__ import annotations

import bisect
import itertools
import math
from collections import Counter
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exists, expr, lit, spark_partition_id

from reelwise.operators.sizing import coalesce_if_small, planned_bytes
from reelwise.sources.folders import materialize

# A materialized table up to this size is processed as a single partition.
SINGLE_RANGE_BYTES = 4 * 1024 * 1024
# A frequency table with up to this many rows is collected and searched on the driver.
MAX_LOCAL_ROWS = 20_000


def with_running_total(
    rows: DataFrame, order: Sequence[Column | str], weight: Column, name: str
) -> DataFrame:
    """Add the cumulative sum of an integer ``weight``, up to and including the current row."""
    rows = materialize(rows)
    if planned_bytes(rows) <= SINGLE_RANGE_BYTES:
        partitioned, offsets = rows.coalesce(1).withColumn(
            "_range", spark_partition_id()
        ), [0]
    else:
        # Range boundaries are sampled, so materialize to give both reads the same partitions.
        partitioned = materialize(
            rows.repartitionByRange(*order).withColumn("_range", spark_partition_id())
        )
        totals = dict(partitioned.groupBy("_range").agg(F.sum(weight)).collect())
        preceding_totals = (
            totals.get(index, 0) for index in range(max(totals, default=0))
        )
        offsets = itertools.accumulate(preceding_totals, initial=0)
    offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]")
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.withColumn(name, offset + F.sum(weight).over(window)).drop(
        "_range"
    )


def with_row_number(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a global 1-based row number. ``order`` must not have ties."""
    return with_running_total(rows, order, lit(1), name)


class RankGroup(NamedTuple):
    """A frequency table row and the range of 1-based ranks that its occurrences span."""

    row: Row
    first_rank: int
    last_rank: int


class Quantile(NamedTuple):
    value: float
    rows_up_to: int


class FrequencyTable:
    """The distinct rows of a table and their counts, with lookup by rank.

    ``order`` lists non-null columns that uniquely identify each distinct row. Pre-aggregated data
    can be passed as a mapping from the values of those columns to a count. If ``n_rows`` is known
    and small enough, the rows are counted on the driver to avoid a shuffle.
    """

    def __init__(
        self,
        rows: DataFrame | Mapping[tuple, int],
        order: Sequence[str],
        n_rows: float = math.inf,
    ):
        self._order, columns = order, order
        if n_rows <= MAX_LOCAL_ROWS:
            rows, columns = Counter(rows.collect()), rows.columns
        if isinstance(rows, Mapping):
            self._hold(
                [Row(*columns, "_copies")(*values, n) for values, n in rows.items()]
            )
            return
        groups = coalesce_if_small(rows).groupBy(*rows.columns)
        counts = groups.agg(count("*").alias("_copies"))
        head = counts.limit(MAX_LOCAL_ROWS + 1).collect()
        if len(head) <= MAX_LOCAL_ROWS:
            self._hold(head)
        else:
            self._ranked = with_running_total(
                counts, order, col("_copies"), "_last_rank"
            )
            self.n_rows = self._ranked.agg(F.sum("_copies")).first()[0]

    def _hold(self, counts: Sequence[Row]) -> None:
        self._ranked = None
        self._rows = sorted(counts, key=lambda row: [row[name] for name in self._order])
        self.n_rows = sum(row["_copies"] for row in counts)

    def groups_at(self, ranks: Sequence[int]) -> list[RankGroup]:
        """Return the group that contains each rank. Intended for a small number of ranks."""
        if self._ranked is None:
            rows = self._rows
            ends = list(itertools.accumulate(row["_copies"] for row in rows))
        else:
            last = col("_last_rank")
            first = last - col("_copies") + 1
            contains_rank = exists(
                lit(list(ranks)), lambda rank: rank.between(first, last)
            )
            rows = sorted(
                self._ranked.where(contains_rank).collect(),
                key=lambda row: row["_last_rank"],
            )
            ends = [row["_last_rank"] for row in rows]
        indices = (bisect.bisect_left(ends, rank) for rank in ranks)
        return [
            RankGroup(rows[i], ends[i] - rows[i]["_copies"] + 1, ends[i])
            for i in indices
        ]

    def quantiles(self, probabilities: Sequence[Fraction]) -> list[Quantile]:
        """Return exact, linearly interpolated quantiles of the first ``order`` column.

        Returns an empty list if the table is empty.
        """
        if not self.n_rows:
            return []
        positions = [
            1 + probability * (self.n_rows - 1) for probability in probabilities
        ]
        ranks = [
            rank for pos in positions for rank in (math.floor(pos), math.ceil(pos))
        ]
        groups = self.groups_at(ranks)
        quantiles = []
        for position, below, above in zip(positions, groups[::2], groups[1::2]):
            low = below.row[self._order[0]]
            high = above.row[self._order[0]]
            value = low + float(position % 1) * (high - low)
            quantiles.append(
                Quantile(value, (above if value >= high else below).last_rank)
            )
        return quantiles
