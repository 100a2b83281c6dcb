"""Block-partitioned ratings that are joined with model tables without being reshuffled.

Joining ratings with a large movie table and aggregating per user shuffles every rating twice in
each training iteration. Here they are partitioned into blocks by one id, the *key*, and written
once to a bucketed table. Each iteration sends a block one row for each *other* id it contains, and
a task aggregates the block locally. Rows are shuffled as *parcels*: compressed Arrow IPC payloads
that are a fraction of their usual size.

Wide rows that are reused across iterations aren't replicated per block. They are stored once, as a
``SerializedTable``, which each block filters to the rows it needs while reading.

A hot key, with too many ratings for one block, is salted across all blocks and its partial sums
are merged.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelwise.operators.lookups import SKEW_SAMPLE_FRACTION, lookup
from reelwise.operators.sizing import find_bucket_labels, can_broadcast
from reelwise.operators.unions import union_all
from reelwise.session import register_pickle_by_value
from reelwise.sources.folders import ScratchStorage

register_pickle_by_value(__name__)

# Maximum ratings in an average block, and maximum ratings that one key may add to a block.
BLOCK_RATINGS = 8_000_000
KEY_RATINGS = 1_000_000
# Fewer ratings than this don't justify the overhead of a separate task.
MIN_BLOCK_RATINGS = 10_000
# Bytes that a task buffers before partitioning them, and maximum rows per parcel.
GATHERED_BYTES = 16 * 2**20
PARCEL_ROWS = 250_000
# Number of buffered chunks over which a task deduplicates ids.
LISTED_CHUNKS = 4
# Maximum rows per output batch of a block.
RESULT_ROWS = 10_000
# A route is a bitmask of the blocks that need an id, covering a page of this many blocks.
PAGE_BLOCKS = 63
PARCEL_SCHEMA = "block int, part string, start bigint, payload binary"
ROUTE_SCHEMA = "_other bigint, _page bigint, _bits bigint"

Batches = Iterator[pa.RecordBatch]


class Block(NamedTuple):
    """A block of ``ratings`` sorted by key. ``key`` and ``other`` hold each rating's id indices.

    ``table`` is aligned with ``other_ids`` and ``keyed`` with ``key_ids``. An unmatched id has an
    all-null row.
    """

    label: int
    key_ids: pa.ChunkedArray
    other_ids: pa.ChunkedArray
    key: np.ndarray
    other: np.ndarray
    ratings: pa.Table
    table: pa.Table
    keyed: pa.Table | None
    shared: pa.Table | None

    def where(self, mask: np.ndarray) -> Block:
        """Filter the ratings by a boolean mask, keeping all of the block's ids."""
        ratings = self.ratings.filter(mask)
        return self._replace(
            key=self.key[mask], other=self.other[mask], ratings=ratings
        )

    def encoded(self, column: str) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct values of a ratings or table column, and each rating's index."""
        if column in self.ratings.column_names:
            return encode(self.ratings[column])
        values, index = encode(self.table[column])
        return values, index[self.other]

    def own(self, column: str) -> np.ndarray:
        """Return a ratings column, with NaN for null."""
        return self.ratings[column].to_numpy()

    def joined(self, column: str) -> np.ndarray:
        """Return a table column aligned with the ratings, with NaN for null."""
        return self.table[column].to_numpy()[self.other]

    def sum_per_key(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum the non-NaN values per key, or count ratings per key if no values are given."""
        return sum_by_group(self.key, values, len(self.key_ids))

    def sum_per_other(self, values: np.ndarray | None = None) -> np.ndarray:
        return sum_by_group(self.other, values, len(self.other_ids))

    def per_rating(self, key_values: np.ndarray) -> np.ndarray:
        """Expand per-key values to ratings. As in a join, a null key has no match and gets NaN."""
        return np.where(self.key_ids.is_valid().to_numpy(), key_values, np.nan)[
            self.key
        ]


@dataclass(frozen=True)
class SerializedTable:
    """A table stored as Arrow payloads, which Spark passes to tasks without decoding the rows."""

    parcels: DataFrame
    schema: str

    @classmethod
    def of(
        cls, table: DataFrame, schema: str, scratch: ScratchStorage
    ) -> SerializedTable:
        arrow_schema = _ddl_to_arrow_schema(schema)

        def serialize(batches: Batches) -> Batches:
            for chunk in _coalesce_batches(batches):
                yield from _serialize_rows(
                    0, "table", chunk.cast(arrow_schema), compress=False
                )

        return cls(
            scratch.store(table.mapInArrow(serialize, PARCEL_SCHEMA)).drop("part"),
            schema,
        )

    def union(self, other: SerializedTable) -> SerializedTable:
        return replace(self, parcels=self.parcels.unionByName(other.parcels))

    def rows(self) -> DataFrame:
        def deserialize(batches: Batches) -> Batches:
            for batch in batches:
                for payload in batch["payload"]:
                    yield from _read(payload).to_batches(RESULT_ROWS)

        return self.parcels.select("payload").mapInArrow(deserialize, self.schema)


@dataclass(frozen=True)
class RatingBlocks:
    """Stored blocks, with a routing table for other ids (``routes``) and hot keys (``spread``)."""

    key: str
    other: str
    parcels: DataFrame
    routes: DataFrame
    labels: list[int]
    spread: list[int | None]
    selection: tuple[str, list] | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: str,
        other: str,
        n_rows: int,
        scratch: ScratchStorage,
        attribute_cols: Sequence[str] = (),
    ) -> RatingBlocks:
        """Partition ``n_rows`` ratings into blocks that live as long as the ``scratch`` tables.

        ``attribute_cols`` are columns that usually depend only on the other id. Where that holds,
        a block stores the value once per id, as a column of its ``table``.
        """

        def build_index(group: tuple[pa.Scalar, ...], parcels: Batches) -> Batches:
            return _index_block(
                group[0].as_py(), _unpack(parcels)["rows"], attribute_cols
            )

        labels = _choose_block_labels(rows, n_rows)
        n_blocks = len(labels)
        id_cols = {"_key": col(key).cast("bigint"), "_other": col(other).cast("bigint")}
        rows = rows.withColumns(id_cols).drop(key, other)
        hot_keys = _frequent_keys(rows) if n_rows > KEY_RATINGS else []

        def emit_routes(batches: Batches) -> Iterator[pa.Table]:
            for batch in batches:
                for label, payload in zip(batch["block"].to_pylist(), batch["payload"]):
                    page, bit = divmod(labels.index(label), PAGE_BLOCKS)
                    ids = _read(payload)["id"]
                    route = {
                        "page": np.full(len(ids), page),
                        "bit": np.full(len(ids), 1 << bit),
                    }
                    yield pa.table({"_key": ids, **route})

        def merge_bitmasks(partial_routes: pa.Table) -> pa.Table:
            # Ids are unique within a block, so summing the bits is equivalent to a bitwise OR.
            return _aggregate_arrow_table(
                partial_routes, ["_key", "page"], "bit", "sum"
            )

        order_by = "_other" if attribute_cols else "_key"
        partitioned = _partition_by_key(
            rows, ["_other"], hot_keys, labels, order_by=order_by
        )
        blocks = partitioned.repartition(n_blocks, "block").groupBy("block")
        parcels = blocks.applyInArrow(build_index, PARCEL_SCHEMA)
        parcels = scratch.store_bucketed(parcels, "block", n_blocks)
        other_ids = parcels.where("part = 'other_ids'")
        routes = _map_reduce_by_key(
            other_ids, emit_routes, merge_bitmasks, ROUTE_SCHEMA, labels
        )
        return cls(key, other, parcels, scratch.store(routes), labels, hot_keys)

    def only(self, column: str, values: Sequence) -> RatingBlocks:
        """Return a view of the blocks filtered to ratings whose ``column`` is in ``values``."""
        return replace(self, selection=(column, list(values)))

    def totals_per_other(self, column: str) -> DataFrame:
        """Return the rating count ``n`` and the ``total`` of a finite numeric column per other id.

        Each block is aggregated locally, so only serialized partial sums are shuffled.
        """
        selection = self.selection
        empty_tables = {"table": _ddl_to_arrow_schema("_id bigint").empty_table()}
        schema = "_key bigint, n bigint, total double"

        def aggregate_block(stored: pa.Table) -> pa.Table:
            block = _deserialize_block(
                stored, stored.slice(0, 0), empty_tables, selection
            )
            n = block.sum_per_other()
            total = block.sum_per_other(block.own(column))
            return pa.table(
                {"_key": block.other_ids, "n": n, "total": total.astype(float)}
            )

        def merge_totals(_: tuple[pa.Scalar, ...], parcels: Batches) -> Batches:
            groups = _unpack(parcels)["keyed"].group_by("_key", use_threads=False)
            totals = groups.aggregate([("n", "sum"), ("total", "sum")])
            yield from totals.rename_columns(["_key", "n", "total"]).to_batches(
                RESULT_ROWS
            )

        partial_sums = self.parcels.groupBy("block").applyInArrow(
            aggregate_block, schema
        )
        shuffled = _replicate_to_key_blocks(partial_sums, [], self.labels).repartition(
            len(self.labels), "block"
        )
        return (
            shuffled.groupBy("block")
            .applyInArrow(merge_totals, schema)
            .toDF(self.other, "n", "total")
        )

    def map(
        self,
        table: DataFrame,
        func: Callable[[Block], Iterable[dict]],
        schema: str,
        keyed: DataFrame | None = None,
        shared: DataFrame | None = None,
        nulls_match: bool = False,
    ) -> DataFrame:
        """Apply ``func`` to each block, joined with a ``table`` that has one row per other id.

        ``func`` yields dicts of columns; any schema columns it omits are null. ``keyed`` has one
        row per key, routed to that key's block. A small ``shared`` table is sent to every block.
        """
        labels = self.labels
        result_schema = _ddl_to_arrow_schema(schema)
        table = table.withColumn("_id", col(self.other).cast("bigint")).drop(self.other)
        if keyed is not None:
            keyed = keyed.withColumn("_key", col(self.key).cast("bigint")).drop(
                self.key
            )
        inputs = {"table": table, "keyed": keyed, "shared": shared}
        selection = self.selection
        empty_tables = {
            part: to_arrow_schema(df.schema).empty_table()
            for part, df in inputs.items()
            if df is not None
        }

        def route_rows(batches: Batches) -> Batches:
            for chunk in _coalesce_batches(batches):
                pages = chunk["_page"].to_numpy()
                bits = chunk["_bits"].to_numpy()
                rows = chunk.drop_columns(["_page", "_bits"])
                for block_idx, label in enumerate(labels):
                    page, bit = divmod(block_idx, PAGE_BLOCKS)
                    is_needed = (pages == page) & (bits >> bit & 1 == 1)
                    yield from _serialize_rows(label, "table", rows.filter(is_needed))

        def replicate_rows(batches: Batches) -> Batches:
            for chunk in _coalesce_batches(batches):
                for label in labels:
                    yield from _serialize_rows(label, "shared", chunk)

        def process_block(stored: pa.Table, routed: pa.Table) -> pa.Table:
            block = (
                _deserialize_block(stored, routed, empty_tables, selection)
                if len(stored)
                else None
            )
            outputs = func(block) if block and len(block.key) else []
            tables = [
                result_schema.empty_table(),
                *(_conform_to_schema(columns, result_schema) for columns in outputs),
            ]
            return pa.Table.from_batches(
                pa.concat_tables(tables).to_batches(RESULT_ROWS), result_schema
            )

        join_condition = expr("_id <=> _other" if nulls_match else "_id = _other")
        routed = (
            table.join(self.routes, join_condition)
            .drop("_other")
            .mapInArrow(route_rows, PARCEL_SCHEMA)
        )
        if keyed is not None:
            routed = routed.unionByName(
                _replicate_to_key_blocks(keyed, self.spread, labels)
            )
        if shared is not None:
            routed = routed.unionByName(
                shared.mapInArrow(replicate_rows, PARCEL_SCHEMA)
            )
        routed = routed.repartition(len(labels), "block").groupBy("block")
        return (
            self.parcels.groupBy("block")
            .cogroup(routed)
            .applyInArrow(process_block, schema)
        )

    def sweep(
        self,
        table: DataFrame,
        sums: Callable[[Block], np.ndarray],
        finalize: Callable[[Block, np.ndarray, np.ndarray], Iterable[dict]],
        schema: str,
        **options: DataFrame | bool,
    ) -> DataFrame:
        """Run a ``map`` that needs each key's global ``sums``, an array of shape (sums, keys).

        ``finalize`` receives a block, its keys' sums across all blocks, and a mask of the keys to
        emit, so that each hot key is emitted only once. Hot keys require an extra pass.
        """
        hot_keys = pa.array(self.spread, pa.int64())
        totals = {}
        owner_blocks = {}

        def compute_partial_sums(block: Block) -> Iterator[dict]:
            hot_idx = np.flatnonzero(pc.is_in(block.key_ids, hot_keys))
            columns = {
                "id": block.key_ids.take(hot_idx),
                "sums": matrix_to_lists(sums(block)[:, hot_idx].T),
            }
            yield columns | {"label": np.full(len(hot_idx), block.label)}

        def finalize_block(block: Block) -> Iterable[dict]:
            key_sums = sums(block)
            emit_mask = np.ones(len(block.key_ids), bool)
            for idx in np.flatnonzero(pc.is_in(block.key_ids, hot_keys)):
                key = block.key_ids[idx].as_py()
                key_sums[:, idx], emit_mask[idx] = (
                    totals[key],
                    owner_blocks[key] == block.label,
                )
            return finalize(block, key_sums, emit_mask)

        if self.spread:
            partial_sums = self.map(
                table,
                compute_partial_sums,
                "id bigint, label int, sums array<double>",
                **options,
            )
            merged = partial_sums.groupBy("id").agg(F.min("label"), expr(SUM_OF_SUMS))
            for key, label, total in merged.collect():
                owner_blocks[key], totals[key] = label, total
        return self.map(table, finalize_block, schema, **options)

    def map_packed(
        self,
        table: SerializedTable,
        func: Callable[[Block], Iterable[tuple[str, dict]]],
        schemas: Mapping[str, str],
        scratch: ScratchStorage,
    ) -> dict[str, SerializedTable]:
        """Run a ``map`` in which all blocks of a page read the same stored copy of ``table``.

        ``func`` yields pairs of a name from ``schemas`` and the columns for that output. Each
        output is stored in ``scratch``. A task retains only the table rows that its block needs.
        """
        result_schemas = {
            part: _ddl_to_arrow_schema(schema) for part, schema in schemas.items()
        }
        empty_table = _ddl_to_arrow_schema(table.schema).empty_table()
        other, selection = self.other, self.selection

        def process_block(parcels: Batches) -> Batches:
            block = _load_block_with_streamed_lookup(
                parcels, empty_table, other, selection
            )
            outputs = defaultdict(list)
            for part, columns in func(block) if block and len(block.key) else []:
                outputs[part] += _conform_to_schema(
                    columns, result_schemas[part]
                ).to_batches()
            for part, batches in outputs.items():
                for chunk in _coalesce_batches(batches):
                    yield from _serialize_rows(block.label, part, chunk, compress=False)

        with ScratchStorage() as temp_storage:
            pages = self._pages(table, temp_storage)
            task_inputs = []
            for block_idx, label in enumerate(self.labels):
                page = pages[block_idx // PAGE_BLOCKS].withColumn("part", lit("table"))
                task_inputs.append(
                    self.parcels.where(f"block = {label}").unionByName(page).coalesce(1)
                )
            # Add an empty input: Spark would run a union of only single partitions as one task.
            result = union_all(
                [*task_inputs, self.parcels.where("block = -1")]
            ).mapInArrow(process_block, PARCEL_SCHEMA)
            parts = scratch.store_parts(result, *schemas)
        return {
            part: SerializedTable(parcels, schemas[part])
            for part, parcels in parts.items()
        }

    def _pages(
        self, table: SerializedTable, scratch: ScratchStorage
    ) -> list[DataFrame]:
        """Return the serialized rows needed by each page of blocks, to bound what a task reads."""
        n_pages = math.ceil(len(self.labels) / PAGE_BLOCKS)
        arrow_schema = _ddl_to_arrow_schema(table.schema)
        if n_pages == 1:
            return [table.parcels]

        def serialize_by_page(batches: Batches) -> Batches:
            for chunk in _coalesce_batches(batches):
                pages = chunk["_page"].to_numpy()
                rows = chunk.select(arrow_schema.names).cast(arrow_schema)
                for page in np.unique(pages).tolist():
                    yield from _serialize_rows(
                        page, "table", rows.filter(pages == page), compress=False
                    )

        routed = table.rows().join(
            self.routes.drop("_bits"), col(self.other) == col("_other")
        )
        stored = scratch.store_partitioned(
            routed.mapInArrow(serialize_by_page, PARCEL_SCHEMA), "block"
        )
        return [stored.where(f"block = {page}") for page in range(n_pages)]


# Element-wise sum of a hot key's ``sums`` arrays. Each block contributes at most one array.
SUM_OF_SUMS = (
    "aggregate(collect_list(sums), CAST(array() AS array<double>), "
    "(total, part) -> zip_with(total, part, (a, b) -> coalesce(a, 0D) + b))"
)


def lookup_in_blocks(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Run a left ``lookup`` on an integer key, for very large stored tables of narrow numeric rows.

    A plain join would shuffle such rows at several times their size, so they are shuffled as Arrow
    payloads. Each output block is sorted by key, so the joined columns compress well when stored.
    """
    if can_broadcast(table) or can_broadcast(rows):
        return lookup(rows, table, key)
    dim_values = table.drop(key)
    schema = StructType([*rows.schema, *dim_values.schema]).toNullable()
    fact_cols = rows.columns
    dim_cols = dim_values.columns

    def join_block(_: tuple[pa.Scalar, ...], parcels: Batches) -> Batches:
        parts = _unpack(parcels)
        if "rows" not in parts:
            return
        facts = parts.pop("rows").combine_chunks()
        dim = parts.get("keyed", empty_dim)
        match_idx = pc.index_in(
            facts[key].cast(pa.int64()), dim["_key"].combine_chunks()
        )
        dim = dim.select(dim_cols).combine_chunks()
        order = pc.sort_indices(facts[key])
        for start in range(0, len(order), RESULT_ROWS):
            indices = order.slice(start, RESULT_ROWS)
            columns = [
                *facts.take(indices).columns,
                *dim.take(match_idx.take(indices)).columns,
            ]
            yield from pa.table(columns, fact_cols + dim_cols).to_batches()

    n_rows = rows.count()
    join_key = col(key).cast("bigint")
    labels = _choose_block_labels(rows, n_rows + table.count())
    rows = rows.withColumn("_key", join_key)
    table = table.withColumn("_key", join_key).drop(key).dropna(subset="_key")
    empty_dim = to_arrow_schema(table.schema).empty_table()
    hot_keys = _frequent_keys(rows) if n_rows > KEY_RATINGS else []
    partitioned = _partition_by_key(rows, fact_cols, hot_keys, labels, dropped=["_key"])
    parcels = partitioned.unionByName(_replicate_to_key_blocks(table, hot_keys, labels))
    return (
        parcels.repartition(len(labels), "block")
        .groupBy("block")
        .applyInArrow(join_block, schema)
    )


def find_fully_flagged_ids(
    rows: DataFrame, keys: Sequence[str], flag: str, n_rows: int
) -> DataFrame:
    """Return ``(key, id)`` for each key column's integer ids whose rows all have ``flag`` set.

    A ``groupBy`` shuffles one row per id and input partition, which with many of both approaches
    one per input row and key. Here the ids are shuffled as sorted Arrow payloads instead. Null ids
    are excluded.
    """

    def pre_aggregate_flags(batches: Batches) -> Iterator[pa.Table]:
        for chunk in _coalesce_batches(batches, LISTED_CHUNKS):
            for key_idx, key in enumerate(keys):
                ids = pa.table({"_key": chunk[key], "flag": chunk[flag]}).drop_null()
                ids = _aggregate_arrow_table(ids, ["_key"], "flag", "all")
                yield ids.append_column(
                    "at", pa.array(np.full(len(ids), key_idx, np.int8))
                )

    def filter_flagged(partial_flags: pa.Table) -> pa.Table:
        ids = _aggregate_arrow_table(partial_flags, ["at", "_key"], "flag", "all")
        ids = ids.filter(ids["flag"])
        return pa.table({"key": pa.array(keys).take(ids["at"]), "id": ids["_key"]})

    rows = rows.select(*(col(key).cast("bigint") for key in keys), flag)
    labels = _choose_block_labels(rows, n_rows)
    return _map_reduce_by_key(
        rows, pre_aggregate_flags, filter_flagged, "key string, id bigint", labels
    )


def sum_by_group(
    group: np.ndarray, values: np.ndarray | None, n_groups: int
) -> np.ndarray:
    """Sum the non-NaN values per group, or return the group sizes if ``values`` is None."""
    if values is not None and (is_missing := np.isnan(values)).any():
        values = np.where(is_missing, 0.0, values)
    return np.bincount(group, values, n_groups)


def encode(values: pa.ChunkedArray | pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode an array into its distinct values, including null, and their indices."""
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    encoded = values.dictionary_encode(null_encoding="encode")
    return encoded.dictionary, encoded.indices.to_numpy()


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to Arrow lists, with null for NaN."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def _choose_block_labels(rows: DataFrame, n_rows: int) -> list[int]:
    spark = rows.sparkSession
    parallelism = min(spark.sparkContext.defaultParallelism, n_rows / MIN_BLOCK_RATINGS)
    return find_bucket_labels(
        spark, math.ceil(max(n_rows / BLOCK_RATINGS, parallelism, 1))
    )


def _frequent_keys(rows: DataFrame) -> list[int | None]:
    sample_counts = (
        rows.select("_key")
        .sample(fraction=SKEW_SAMPLE_FRACTION, seed=0)
        .groupBy("_key")
        .count()
    )
    return [
        row[0]
        for row in sample_counts.where(
            col("count") > SKEW_SAMPLE_FRACTION * KEY_RATINGS
        ).collect()
    ]


def _key_is_in(keys: list[int | None]) -> Column:
    return when(isnull("_key"), None in keys).otherwise(col("_key").isin(keys))


def _partition_by_key(
    rows: DataFrame,
    salt_cols: Sequence[str],
    hot_keys: list[int | None],
    labels: list[int],
    dropped: Sequence[str] = (),
    order_by: str = "_key",
) -> DataFrame:
    """Hash-partition rows by key into serialized blocks, salting hot keys across all blocks."""
    salt = F.hash(*salt_cols, spark_partition_id())
    block_idx = pmod(
        when(_key_is_in(hot_keys), salt).otherwise(F.hash("_key")), len(labels)
    )
    return _partition_into_blocks(
        rows.withColumn("_home", block_idx).drop(*dropped), "rows", labels, order_by
    )


def _replicate_to_key_blocks(
    keyed: DataFrame, hot_keys: list[int | None], labels: list[int]
) -> DataFrame:
    """Serialize each row for its key's block, replicating hot-key rows to all blocks."""
    hot_key_blocks = when(_key_is_in(hot_keys), sequence(lit(0), lit(len(labels) - 1)))
    block_idx = explode(
        hot_key_blocks.otherwise(array(pmod(F.hash("_key"), len(labels))))
    )
    return _partition_into_blocks(keyed.withColumn("_home", block_idx), "keyed", labels)


def _partition_into_blocks(
    rows: DataFrame, part: str, labels: list[int], order_by: str = "_key"
) -> DataFrame:
    """Serialize rows into payloads for the block index given by their ``_home`` column.

    Rows are sorted by the ``order_by`` column, if present, to improve compression.
    """

    def partition_batches(batches: Batches) -> Batches:
        for chunk in _coalesce_batches(batches):
            sort_cols = [
                name for name in (order_by, "_home") if name in chunk.column_names
            ]
            order = np.lexsort(
                [chunk[name].fill_null(0).to_numpy() for name in sort_cols]
            )
            block_indices, starts = np.unique(
                chunk["_home"].to_numpy()[order], return_index=True
            )
            for block_idx, row_indices in zip(
                block_indices, np.split(order, starts[1:])
            ):
                yield from _serialize_rows(
                    labels[block_idx],
                    part,
                    chunk.drop_columns("_home").take(row_indices),
                )

    return rows.mapInArrow(partition_batches, PARCEL_SCHEMA)


def _map_reduce_by_key(
    rows: DataFrame,
    map_func: Callable[[Batches], Iterable[pa.Table]],
    reduce_func: Callable[[pa.Table], pa.Table],
    schema: str,
    labels: list[int],
) -> DataFrame:
    """Run ``map_func`` per partition, shuffle its output by ``_key`` and apply ``reduce_func``.

    All rows of a key are reduced in one call, so ``map_func`` should emit few rows per key.
    """
    result_schema = _ddl_to_arrow_schema(schema)

    def map_partition(batches: Batches) -> Batches:
        for mapped in map_func(batches):
            ids = mapped["_key"].fill_null(0).to_numpy()
            block_indices = (pd.util.hash_array(ids) % len(labels)).astype(np.int32)
            order = np.lexsort([ids, block_indices])
            used_blocks, starts = np.unique(block_indices[order], return_index=True)
            for block_idx, row_indices in zip(used_blocks, np.split(order, starts[1:])):
                yield from _serialize_rows(
                    labels[block_idx], "keyed", mapped.take(row_indices)
                )

    def reduce_block(_: tuple[pa.Scalar, ...], parcels: Batches) -> Batches:
        reduced = (
            reduce_func(_unpack(parcels)["keyed"])
            .rename_columns(result_schema.names)
            .cast(result_schema)
        )
        yield from reduced.to_batches(RESULT_ROWS)

    shuffled = rows.mapInArrow(map_partition, PARCEL_SCHEMA).repartition(
        len(labels), "block"
    )
    return shuffled.groupBy("block").applyInArrow(reduce_block, schema)


def _aggregate_arrow_table(
    rows: pa.Table, keys: list[str], column: str, agg_func: str
) -> pa.Table:
    groups = rows.group_by(keys, use_threads=False).aggregate([(column, agg_func)])
    return groups.select([*keys, f"{column}_{agg_func}"]).rename_columns(
        [*keys, column]
    )


def _coalesce_batches(batches: Batches, n_chunks: int = 1) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (
            buffered_bytes := buffered_bytes + batch.nbytes
        ) >= n_chunks * GATHERED_BYTES:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _serialize_rows(
    label: int, part: str, rows: pa.Table, compress: bool = True
) -> Batches:
    options = pa.ipc.IpcWriteOptions(
        compression="zstd" if compress else None, use_threads=False
    )
    for start in range(0, len(rows), PARCEL_ROWS):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
            writer.write_table(rows.slice(start, PARCEL_ROWS))
        columns = [
            pa.array([label], pa.int32()),
            [part],
            [start],
            [sink.getvalue().to_pybytes()],
        ]
        yield pa.record_batch(columns, ["block", "part", "start", "payload"])


def _read(payload: pa.BinaryScalar) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_buffer(), options=options).read_all()


def _unpack(parcels: Iterable[pa.RecordBatch]) -> dict[str, pa.Table]:
    parts = defaultdict(list)
    for batch in parcels:
        for part, start, payload in zip(
            batch["part"], batch["start"], batch["payload"]
        ):
            parts[part.as_py()].append((start.as_py(), _read(payload)))
    return {
        part: pa.concat_tables(
            rows for _, rows in sorted(chunks, key=lambda chunk: chunk[0])
        )
        for part, chunks in parts.items()
    }


def _index_block(label: int, rows: pa.Table, attribute_cols: Sequence[str]) -> Batches:
    """Sort a block by key and dictionary-encode its two id columns."""
    (key_ids, key), (other_ids, other) = encode(rows["_key"]), encode(rows["_other"])
    other_columns = {"id": other_ids}
    for name in attribute_cols:
        values, index = encode(rows[name])
        per_other = np.empty(len(other_ids), index.dtype)
        per_other[other] = index
        if np.array_equal(per_other[other], index):
            other_columns[name], rows = values.take(per_other), rows.drop_columns(name)
    rows = rows.drop_columns(["_key", "_other"]).append_column(
        "_other", pa.array(other)
    )
    yield from _serialize_rows(
        label, "key_ids", pa.table({"id": key_ids, "n": np.bincount(key)})
    )
    yield from _serialize_rows(label, "n_others", pa.table({"n": [len(other_ids)]}))
    yield from _serialize_rows(label, "other_ids", pa.table(other_columns))
    yield from _serialize_rows(
        label, "ratings", rows.take(np.argsort(key, kind="stable"))
    )


def _deserialize_block(
    stored: pa.Table,
    routed: pa.Table,
    empty_tables: dict,
    selection: tuple[str, list] | None,
) -> Block:
    parts = empty_tables | _unpack(stored.to_batches()) | _unpack(routed.to_batches())
    key_ids = parts["key_ids"]["id"]
    others = parts["other_ids"]
    key = np.repeat(np.arange(len(key_ids)), parts["key_ids"]["n"].to_numpy())
    ratings = parts.pop("ratings").combine_chunks()
    other = ratings["_other"].to_numpy()
    if selection:
        is_selected = np.isin(ratings[selection[0]].to_numpy(), selection[1])
        ratings = ratings.filter(is_selected)
        key_ids, key = _drop_unused_ids(key_ids, key[is_selected])
        others, other = _drop_unused_ids(others, other[is_selected])
    table = _take_rows_by_id(others["id"], parts.pop("table"), "_id")
    for name in others.column_names[1:]:
        table = table.append_column(name, others[name])
    keyed = (
        _take_rows_by_id(key_ids, parts.pop("keyed"), "_key")
        if "keyed" in parts
        else None
    )
    label = stored["block"][0].as_py()
    shared = parts.get("shared")
    return Block(
        label, key_ids, others["id"], key, other, ratings, table, keyed, shared
    )


def _load_block_with_streamed_lookup(
    parcels: Batches,
    empty_table: pa.Table,
    other: str,
    selection: tuple[str, list] | None,
) -> Block | None:
    """Load a block from a payload stream, filtering the table in that stream to the block's ids."""
    stored = []
    pending = []
    matched = [empty_table]
    other_ids = None
    for batch in parcels:
        stored.append(batch.filter(pc.not_equal(batch["part"], "table")))
        parts = batch["part"].to_pylist()
        pending += [
            payload for part, payload in zip(parts, batch["payload"]) if part == "table"
        ]
        if other_ids is None:
            other_ids = _try_read_other_ids(stored)
        while pending and other_ids is not None:
            rows = _read(pending.pop())
            is_match = other_ids.get_indexer(rows[other].fill_null(0).to_numpy()) >= 0
            matched.append(
                rows.take(np.flatnonzero(is_match & rows[other].is_valid().to_numpy()))
            )
    if other_ids is None:
        return None
    table = pa.concat_tables(matched).rename_columns({other: "_id"}).combine_chunks()
    del matched
    stored = pa.Table.from_batches(stored)
    return _deserialize_block(stored, stored.slice(0, 0), {"table": table}, selection)


def _try_read_other_ids(stored: list[pa.RecordBatch]) -> pd.Index | None:
    """Return a block's non-null other ids, or None until all of their payloads have been read."""
    part_names = pa.array(["n_others", "other_ids"])
    parts = _unpack(
        batch.filter(pc.is_in(batch["part"], part_names)) for batch in stored
    )
    if (
        len(parts) < len(part_names)
        or len(parts["other_ids"]) < parts["n_others"]["n"][0].as_py()
    ):
        return None
    return pd.Index(parts["other_ids"]["id"].drop_null().to_numpy())


def _drop_unused_ids(ids: pa.ChunkedArray | pa.Table, index: np.ndarray) -> tuple:
    is_used = np.bincount(index, minlength=len(ids)) > 0
    return ids.filter(is_used), (is_used.cumsum() - 1)[index]


def _take_rows_by_id(ids: pa.ChunkedArray, table: pa.Table, column: str) -> pa.Table:
    return table.take(pc.index_in(ids, table[column].combine_chunks()))


def _conform_to_schema(columns: dict, schema: pa.Schema) -> pa.Table:
    table = pa.table(columns)
    arrays = [
        table[field.name] if field.name in columns else pa.nulls(len(table), field.type)
        for field in schema
    ]
    return pa.table(arrays, names=schema.names).cast(schema)
