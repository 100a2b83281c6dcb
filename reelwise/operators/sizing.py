"""Helpers for choosing broadcast and partitioning strategies based on table size."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, SparkSession

TASKS_PER_CORE = 4


def planned_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes (the file size for file-backed tables)."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the session's broadcast threshold."""
    threshold = table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return planned_bytes(table) <= int(amount) * 1024 ** ["", *"kmgtp"].index(unit)


def coalesce_if_small(table: DataFrame) -> DataFrame:
    """Coalesce a broadcast-sized table to one partition so that aggregating it avoids a shuffle."""
    return table.coalesce(1) if can_broadcast(table) else table


def group_into_tasks(df: DataFrame, keys: Sequence[str], n_groups: int) -> GroupedData:
    """Repartition and group by ``keys``, since Spark under-partitions small, compute-heavy data."""
    spark = df.sparkSession
    max_partitions = max(
        get_shuffle_partitions(spark),
        TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    return df.repartition(min(n_groups, max_partitions), *keys).groupBy(*keys)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def find_bucket_labels(spark: SparkSession, n_buckets: int) -> list[int]:
    """Return one integer label that hashes to each bucket, so every group gets its own task."""
    buckets_sql = f"transform(sequence(0, {64 * n_buckets}), label -> pmod(hash(label), {n_buckets}))"
    bucket_by_label = spark.sql(f"SELECT {buckets_sql} FROM VALUES (0)").collect()[0][0]
    return [bucket_by_label.index(bucket) for bucket in range(n_buckets)]
