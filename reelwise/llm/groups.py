"""Skew-aware group aggregates added to every row, for mostly unique keys with a few hot ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast

from reelwise.operators.lookups import estimate_hot_keys


def with_group_aggregates(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add aggregates over the rows that share a non-null ``key``, shuffling the rows only once.

    Regular keys use a window function. Hot keys, which would fill over half a partition, are
    instead pre-aggregated and broadcast-joined back to their rows; there are fewer than two such
    keys per partition. ``df`` is scanned several times, so it should be materialized.
    """
    window = Window.partitionBy(key)
    window_columns = {
        name: aggregate.over(window) for name, aggregate in aggregates.items()
    }
    hot_keys = estimate_hot_keys(df, [key])
    if hot_keys is None:
        return df.withColumns(window_columns)
    hot_keys = broadcast(hot_keys.select(key))
    hot_df, regular_df = (
        df.join(hot_keys, key, how) for how in ("left_semi", "left_anti")
    )
    hot_aggs = hot_df.groupBy(key).agg(
        *(value.alias(name) for name, value in aggregates.items())
    )
    return regular_df.withColumns(window_columns).unionByName(
        hot_df.join(broadcast(hot_aggs), key)
    )
