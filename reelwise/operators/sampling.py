"""Deterministic stratified sampling with exact sample sizes.

Within each stratum, rows are ranked by a hash of their content and the first ones are sampled, so
the sample doesn't depend on row order or partitioning. No full sort is needed: row counts per hash
prefix identify the prefix that contains the last sampled row, and only that prefix, one of 4,096,
is searched for the exact cutoff. Sampling is then a per-row comparison against the cutoff.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    get,
    left,
    lit,
    md5,
    struct,
    when,
)

from reelwise.operators.ordering import FrequencyTable
from reelwise.operators.unions import union_all
from reelwise.sources.folders import materialize
from reelwise.sources.tables import RATING_COLUMNS

QUARTILES = tuple(Fraction(quarter, 4) for quarter in range(5))
PREFIX_DIGITS = 3
# Enough rows to count 64 distinct rating values for every prefix.
MAX_TALLY_ROWS = 64 * 16**PREFIX_DIGITS


@dataclass(frozen=True)
class SampleSpec:
    """The fraction to sample per stratum. Different names or seeds give independent samples."""

    name: str
    share: Fraction
    seed: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.share <= 1:
            raise ValueError(
                f"The share must be above 0 and at most 1, not {self.share}"
            )

    @property
    def prefix_column(self) -> str:
        return f"_{self.name}_prefix"

    def digest(self) -> Column:
        salt = lit(f"{self.name}:{self.seed}")
        return md5(concat_ws(":", salt, "user_id", "movie_id", "ts"))


@dataclass(frozen=True)
class Stratum:
    """The ratings in the interval ``(low, high]``. The first stratum also includes ``low``."""

    number: int
    low: float
    high: float
    n_rows: int


def compute_rating_strata(ratings: DataFrame) -> list[Stratum]:
    """Return the intervals between the distinct quartiles of finite ratings, numbered from 1."""
    return _build_quartile_strata(FrequencyTable(ratings.select("rating"), ["rating"]))


def prepare_for_sampling(ratings: DataFrame, *draws: SampleSpec) -> DataFrame:
    """Materialize the ratings with each sample's hash prefix, so that rows are hashed only once."""
    prefixes = [
        conv(left(draw.digest(), lit(PREFIX_DIGITS)), 16, 10)
        .cast("int")
        .alias(draw.prefix_column)
        for draw in draws
    ]
    return materialize(ratings.select(*RATING_COLUMNS, *prefixes))


def mark_sampled(
    prepared: DataFrame, draw: SampleSpec
) -> tuple[DataFrame, list[Stratum]]:
    """Add ``stratum`` and ``drawn`` to ``prepare_for_sampling`` output, and return the strata too.

    In a stratum of n rows, exactly the first ``ceil(share * n)`` by hash and rating are sampled.
    """
    strata, counts = _count_by_stratum_and_prefix(prepared, draw)
    rows = prepared.withColumn("stratum", _stratum_number(strata))
    if not strata:
        return rows.withColumn("drawn", lit(False)), strata
    cutoffs = _find_cutoffs(rows, draw, _find_boundary_prefixes(counts, draw, strata))
    return _apply_cutoffs(rows, draw, cutoffs), strata


class _BoundaryPrefix(NamedTuple):
    """The hash prefix of a stratum's last sampled row, with its total and sampled row counts."""

    stratum: int
    prefix: int
    n_rows: int
    n_drawn: int


class _Cutoff(NamedTuple):
    """A stratum's last sampled row, with the total and sampled counts of rows identical to it."""

    row: Row
    n_copies: int
    n_drawn: int


def _build_quartile_strata(ratings: FrequencyTable) -> list[Stratum]:
    breaks = sorted(set(ratings.quantiles(QUARTILES)))
    strata, n_below = [], 0
    for low, high in zip(breaks, breaks[1:] or breaks):
        strata.append(
            Stratum(len(strata) + 1, low.value, high.value, high.rows_up_to - n_below)
        )
        n_below = high.rows_up_to
    return strata


def _count_by_stratum_and_prefix(
    prepared: DataFrame, draw: SampleSpec
) -> tuple[list[Stratum], Counter[tuple[int, int]]]:
    """Return the strata and the row count per stratum and prefix (at most 4 * 4,096 counts).

    Star ratings have low enough cardinality to compute both in one pass. Finer scales need a
    separate pass for each.
    """
    prefix_column = draw.prefix_column
    counts = Counter()
    histogram = list(
        _collect_tuples(
            prepared.groupBy("rating", prefix_column).count().limit(MAX_TALLY_ROWS + 1)
        )
    )
    if len(histogram) > MAX_TALLY_ROWS:
        strata = compute_rating_strata(prepared)
        histogram = _collect_tuples(
            prepared.groupBy(
                _stratum_number(strata).alias("stratum"), prefix_column
            ).count()
        )
        return strata, Counter(
            {(stratum, prefix): n_rows for stratum, prefix, n_rows in histogram}
        )

    rating_counts = Counter()
    for rating, _, n_rows in histogram:
        rating_counts[(rating,)] += n_rows
    strata = _build_quartile_strata(FrequencyTable(rating_counts, ["rating"]))
    upper_bounds = [stratum.high for stratum in strata[:-1]]
    for rating, prefix, n_rows in histogram:
        counts[bisect_left(upper_bounds, rating) + 1, prefix] += n_rows
    return strata, counts


def _collect_tuples(table: DataFrame) -> Iterator[tuple]:
    return zip(*(column.to_numpy().tolist() for column in table.toArrow().columns))


def _stratum_number(strata: Sequence[Stratum]) -> Column:
    exceeds_bound = [
        (col("rating") > stratum.high).cast("int") for stratum in strata[:-1]
    ]
    return sum(exceeds_bound, lit(1))


def _lookup_by_stratum(values: dict[int, object]) -> Column:
    ordered_values = [values.get(number) for number in range(1, max(values) + 1)]
    return get(lit(ordered_values), col("stratum") - 1)


def _find_boundary_prefixes(
    counts: Mapping[tuple[int, int], int], draw: SampleSpec, strata: Sequence[Stratum]
) -> list[_BoundaryPrefix]:
    remaining = {s.number: ceil(draw.share * s.n_rows) for s in strata}
    boundaries = []
    for (stratum, prefix), n_rows in sorted(counts.items()):
        if 0 < remaining[stratum] <= n_rows:
            boundaries.append(
                _BoundaryPrefix(stratum, prefix, n_rows, remaining[stratum])
            )
        remaining[stratum] -= n_rows
    return boundaries


def _find_cutoffs(
    rows: DataFrame, draw: SampleSpec, boundaries: Sequence[_BoundaryPrefix]
) -> list[_Cutoff]:
    boundary_prefix = _lookup_by_stratum(
        {boundary.stratum: boundary.prefix for boundary in boundaries}
    )
    boundary_rows = rows.where(col(draw.prefix_column) == boundary_prefix)
    frequencies = FrequencyTable(
        boundary_rows.withColumn("digest", draw.digest()),
        ["stratum", "digest", "rating"],
        n_rows=sum(boundary.n_rows for boundary in boundaries),
    )
    offsets = accumulate((boundary.n_rows for boundary in boundaries), initial=0)
    ranks = [offset + boundary.n_drawn for offset, boundary in zip(offsets, boundaries)]
    return [
        _Cutoff(
            group.row,
            group.last_rank - group.first_rank + 1,
            rank - group.first_rank + 1,
        )
        for rank, group in zip(ranks, frequencies.groups_at(ranks))
    ]


def _apply_cutoffs(
    rows: DataFrame, draw: SampleSpec, cutoffs: Sequence[_Cutoff]
) -> DataFrame:
    def lookup_cutoff(column: str) -> Column:
        return _lookup_by_stratum(
            {cut.row["stratum"]: cut.row[column] for cut in cutoffs}
        ).alias(column)

    prefix = col(draw.prefix_column)
    cutoff_prefix = lookup_cutoff(draw.prefix_column)
    sort_key = struct(draw.digest().alias("digest"), "rating")
    cutoff_key = struct(lookup_cutoff("digest"), lookup_cutoff("rating"))
    is_sampled = when(prefix == cutoff_prefix, sort_key <= cutoff_key).otherwise(
        prefix < cutoff_prefix
    )
    marked = rows.withColumn("drawn", is_sampled)

    # A comparison cannot separate identical rows, so regenerate duplicates that straddle a cutoff.
    tied_cutoffs = [cut for cut in cutoffs if cut.n_drawn < cut.n_copies]
    if not tied_cutoffs:
        return marked
    in_tied_stratum = col("stratum").isin([cut.row["stratum"] for cut in tied_cutoffs])
    is_untied = when(
        (prefix == cutoff_prefix) & in_tied_stratum, sort_key != cutoff_key
    ).otherwise(True)
    return union_all(
        [marked.where(is_untied), *(_copies(rows, cut) for cut in tied_cutoffs)]
    )


def _copies(rows: DataFrame, cut: _Cutoff) -> DataFrame:
    values = [
        lit(cut.row[field.name]).cast(field.dataType).alias(field.name)
        for field in rows.schema
    ]
    is_sampled = (col("id") < cut.n_drawn).alias("drawn")
    return rows.sparkSession.range(cut.n_copies).select(*values, is_sampled)
