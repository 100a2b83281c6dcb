"""Exact histograms with right-closed bins. Empty bins are included in the output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, least, lit, log10, when

from reelwise.functions.stars import nearest_step
from reelwise.sources.folders import materialize
from reelwise.sources.tables import create_literal_df

DEFAULT_BINS = 50
BINS_SCHEMA = "bin int, low double, high double, n bigint"
# Measured in bin widths. Keeps a value on a bin edge in the lower bin despite rounding error.
EDGE_TOLERANCE = 1e-8


def fixed_width_histogram(
    df: DataFrame, value: Column, width: float = 0.5, weight: Column | None = None
) -> DataFrame:
    """Return ``(bin, centre, n)`` for bins centred on multiples of ``width``.

    Bins span the observed range. Each row counts once, or ``weight`` times if pre-aggregated.
    """
    counts = materialize(
        df.groupBy(nearest_step(value, width).alias("bin")).agg(
            (F.count("*") if weight is None else F.sum(weight)).alias("n")
        )
    )
    min_bin, max_bin = counts.agg(F.min("bin"), F.max("bin")).first()
    bins = range(0) if min_bin is None else range(min_bin, max_bin + 1)
    return _count_all_bins(counts, bins).select(
        "bin", (col("bin") * width).alias("centre"), "n"
    )


def histogram(df: DataFrame, value: Column, n_bins: int = DEFAULT_BINS) -> DataFrame:
    """Return ``(bin, low, high, n)`` for equal-width bins.

    The first and last bins are centred on the minimum and maximum. If all values are equal, the
    result is a single zero-width bin.
    """
    if n_bins < 2:
        raise ValueError("A histogram needs at least two bins")
    values = materialize(df.select(value.cast("double").alias("x")).dropna())
    min_value, max_value, n = values.agg(F.min("x"), F.max("x"), F.count("*")).first()
    if min_value == max_value:
        single_bin = [(0, min_value, max_value, n)] if n else []
        return create_literal_df(df.sparkSession, single_bin, BINS_SCHEMA)
    width = (max_value - min_value) / (n_bins - 1)
    origin = min_value - width / 2
    bin_idx = ceil((col("x") - origin) / width - EDGE_TOLERANCE) - 1
    bin_idx = least(greatest(bin_idx, lit(0)), lit(n_bins - 1))
    binned = values.select(bin_idx.alias("bin"), lit(1).alias("n"))
    low = origin + col("bin") * width
    return _count_all_bins(binned, range(n_bins)).select(
        "bin", low.alias("low"), (low + width).alias("high"), "n"
    )


def log_histogram(
    df: DataFrame, count: Column, n_bins: int = DEFAULT_BINS
) -> DataFrame:
    """Return a ``histogram`` of positive counts with equal-width bins on a log scale."""
    is_single_value = col("low") == col("high")

    def to_linear_scale(name: str) -> Column:
        return when(is_single_value, F.round(F.pow(10, name))).otherwise(
            F.pow(10, name)
        )

    bins = histogram(df, log10(count), n_bins)
    return bins.withColumns(
        {"low": to_linear_scale("low"), "high": to_linear_scale("high")}
    )


def _count_all_bins(binned: DataFrame, bins: range) -> DataFrame:
    zero_counts = binned.sparkSession.range(bins.start, bins.stop).select(
        col("id").alias("bin"), lit(0).alias("n")
    )
    return (
        binned.unionByName(zero_counts)
        .groupBy(col("bin").cast("int").alias("bin"))
        .agg(F.sum("n").alias("n"))
    )
