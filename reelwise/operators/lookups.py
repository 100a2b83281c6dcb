"""Skew-tolerant many-to-one joins.

User and movie tables grow with the data, so they are broadcast only after their size has been
checked against ``spark.sql.autoBroadcastJoinThreshold``. A larger table is pruned with a semi join
if the fact side is small, as in a batch of requests. Otherwise both sides are shuffled, and each
hot key is salted across a number of tasks proportional to its share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType, IntegralType

from reelwise.operators.sizing import (
    can_broadcast,
    planned_bytes,
    get_shuffle_partitions,
)

# Fraction of rows sampled to detect hot keys. The join itself uses every row.
SKEW_SAMPLE_FRACTION = 0.01
# A key is hot if its rows would fill more than this fraction of an average shuffle partition.
HOT_KEY_PARTITION_FRACTION = 0.5
# Target size of each salt bucket, as a fraction of an average shuffle partition.
SALT_PARTITION_FRACTION = 0.25
# Semi-join pruning pays off once the dimension is this many times as large as the fact side.
SIZE_RATIO_THRESHOLD = 10


class Dimension(NamedTuple):
    """A dimension table with at most one row per key, and its join options.

    ``counts`` names an existing column of fact row counts per key, which avoids sampling for hot
    keys. ``top_share`` is the most frequent key's share of the rows; if it is low enough, skew
    detection is skipped.
    """

    table: DataFrame
    keys: Sequence[str]
    how: str = "left"
    nulls_match: bool = False
    counts: str | None = None
    top_share: float = 1.0


class FactTable:
    """The many side of one or more joins. Its hot keys are detected once and cached.

    Set ``fits_one_task`` to skip skew detection when the data is too small to overload a task.
    """

    def __init__(self, rows: DataFrame, fits_one_task: bool = False):
        self.rows = rows
        self._fits_one_task = fits_one_task
        self._hot_keys: dict[tuple[str, ...], DataFrame | None] = {}

    def lookup(self, *dimensions: Dimension) -> DataFrame:
        """Join each dimension in the given order, adding its non-key columns."""
        joined = self.rows
        for dimension in dimensions:
            if can_broadcast(dimension.table):
                joined = _join_dimension(
                    joined, dimension._replace(table=broadcast(dimension.table))
                )
            elif self._is_dwarfed_by(dimension):
                joined = _join_dimension(joined, self._wanted_part_of(dimension))
            elif (hot_keys := self._find_hot_keys(joined, dimension)) is None:
                joined = _join_dimension(joined, dimension)
            else:
                joined = _salted_join(joined, dimension, hot_keys)
        return joined

    def _is_dwarfed_by(self, dimension: Dimension) -> bool:
        return (
            not self.rows.isStreaming
            and set(dimension.keys) <= set(self.rows.columns)
            and can_broadcast(self.rows)
            and planned_bytes(self.rows) * SIZE_RATIO_THRESHOLD
            <= planned_bytes(dimension.table)
        )

    def _wanted_part_of(self, dimension: Dimension) -> Dimension:
        keys = broadcast(self.rows.select(*dimension.keys).distinct())
        pruned = _join_dimension(
            dimension.table, dimension._replace(table=keys, how="left_semi")
        )
        return dimension._replace(table=pruned)

    def _find_hot_keys(
        self, joined: DataFrame, dimension: Dimension
    ) -> DataFrame | None:
        keys = tuple(dimension.keys)
        top_key_partitions = dimension.top_share * get_shuffle_partitions(
            joined.sparkSession
        )
        if top_key_partitions <= HOT_KEY_PARTITION_FRACTION or self._fits_one_task:
            return None
        if dimension.counts:
            return find_hot_keys(
                dimension.table.selectExpr(*keys, f"{dimension.counts} AS count")
            )
        if not set(keys) <= set(self.rows.columns):
            return estimate_hot_keys(joined, keys)
        if keys not in self._hot_keys:
            self._hot_keys[keys] = estimate_hot_keys(self.rows, keys)
        return self._hot_keys[keys]


def lookup(
    rows: DataFrame,
    table: DataFrame,
    *keys: str,
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join rows to a table with at most one row per key, or few enough per key to replicate.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    return FactTable(rows).lookup(Dimension(table, keys, how, nulls_match))


def colocate_by_user(rows: DataFrame, movies: DataFrame) -> DataFrame:
    """Rebalance ratings just joined to ``movies`` by user, ahead of a wide per-user aggregation.

    A shuffle join leaves each task with about one row per user, so the aggregation would shuffle a
    full set of partial sums for each row. Shuffling the rows themselves is far cheaper. Spark
    splits the partitions of very active users, so the aggregation still merges partial sums.
    """
    if can_broadcast(movies):
        return rows
    return (
        rows.withColumn("_home", F.hash("user_id"))
        .hint("rebalance", "_home")
        .drop("_home")
    )


def find_hot_keys(counts: DataFrame) -> DataFrame | None:
    """Return the keys whose ``count`` exceeds half a shuffle partition, or None if there are none.

    ``_pieces`` is each key's number of salt buckets. The threshold guarantees fewer than two hot
    keys per partition, regardless of the data.
    """
    spark = counts.sparkSession
    n_salt_buckets = get_shuffle_partitions(spark) / SALT_PARTITION_FRACTION
    share = col("count") / counts.agg(F.sum("count")).scalar()
    hot_keys = counts.withColumn(
        "_pieces", ceil(share * n_salt_buckets).cast("int")
    ).drop("count")
    hot_keys = hot_keys.where(
        col("_pieces") > HOT_KEY_PARTITION_FRACTION / SALT_PARTITION_FRACTION
    )
    json_rows = ",".join(
        row[0] for row in hot_keys.select(to_json(struct("*"))).collect()
    )
    hot_key_array = from_json(lit(f"[{json_rows}]"), ArrayType(hot_keys.schema))
    return (
        spark.range(1, numPartitions=1).select(inline(hot_key_array))
        if json_rows
        else None
    )


def estimate_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Run ``find_hot_keys`` on a sample. Return None for a stream, whose trigger bounds batches."""
    if rows.isStreaming:
        return None
    # PySpark ignores a keyword seed unless fraction is also passed by keyword.
    sample = rows.select(*keys).sample(fraction=SKEW_SAMPLE_FRACTION, seed=0)
    return find_hot_keys(sample.groupBy(*keys).count())


def _join_dimension(rows: DataFrame, dimension: Dimension) -> DataFrame:
    key_aliases = {key: f"_other_{key}" for key in dimension.keys}
    operator = "<=>" if dimension.nulls_match else "="
    condition = " AND ".join(
        f"`{key}` {operator} `{alias}`" for key, alias in key_aliases.items()
    )
    table = dimension.table.withColumnsRenamed(key_aliases)
    return rows.join(table, expr(condition), dimension.how).drop(*key_aliases.values())


def _salted_join(
    rows: DataFrame, dimension: Dimension, hot_keys: DataFrame
) -> DataFrame:
    """Join on key and salt, replicating each hot key's dimension row once per salt value.

    The salt is a hash of the row's integer columns and input partition id, which spreads even exact
    duplicates. Unlike a random salt, it is deterministic across task retries.
    """
    integer_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, IntegralType)
    ]
    hot_key_dim = Dimension(broadcast(hot_keys), dimension.keys, nulls_match=True)
    n_salts = coalesce("_pieces", lit(1))
    salt = pmod(F.hash(spark_partition_id(), *integer_cols), n_salts)
    salted = _join_dimension(rows, hot_key_dim).withColumn("_salt", salt)
    replicated = _join_dimension(dimension.table, hot_key_dim).withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    salted_dim = dimension._replace(
        table=replicated.drop("_pieces"), keys=[*dimension.keys, "_salt"]
    )
    return _join_dimension(salted.drop("_pieces"), salted_dim).drop("_salt")
