"""Helpers for unioning DataFrames."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return functools.reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_with_labels(
    dfs_by_label: Mapping[str, DataFrame], label_column: str = "split"
) -> DataFrame:
    """Union the DataFrames, recording each row's source label in ``label_column``."""
    return union_all(
        df.withColumn(label_column, lit(label)) for label, df in dfs_by_label.items()
    )
