"""Incremental tables stored as numbered Parquet folders, called segments.

A segment is visible only once Spark commits it, and is immutable from then on. As a result, a
failed write leaves the previous table state readable, write cost scales with the changed rows,
and writes to a given segment number are idempotent. Assumes a single writer per table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number
from pyspark.sql.types import StructType

from reelwise.operators.sizing import planned_bytes
from reelwise.sources.folders import SUCCESS_FILE, TableFolder
from reelwise.sources.tables import create_literal_df

# Folder name suffix for a full table snapshot as of a segment.
SNAPSHOT_SUFFIX = "-snapshot"
# Separator in ``<segment>-since-<base>``, the folder of compacted changes between the two.
SINCE_MARKER = "-since-"
# Rewrite the base once the changes reach this fraction of its size in bytes.
COMPACTION_THRESHOLD = 0.25


class AppendTable:
    """An append-only table stored as segments."""

    def __init__(self, folder: TableFolder, schema: StructType | str):
        self.folder = folder
        self.schema = schema

    def has_segment(self, number: int) -> bool:
        return self.folder.exists(f"{_segment_name(number)}/{SUCCESS_FILE}")

    def last_number(self) -> int:
        """Return the latest segment number, or -1 if the table has no segments."""
        return next((int(name.split("-")[1]) for name in self._newest_first()), -1)

    def seed(self, df: DataFrame) -> None:
        """Write the initial rows as segment 0, unless it already exists."""
        self.add(df, number=0)

    def add(self, df: DataFrame, number: int | None = None) -> DataFrame:
        """Write ``df`` as segment ``number`` (the next one by default) and return that segment."""
        if number is None:
            number = self.last_number() + 1
        if not self.has_segment(number):
            self._write_segment(number, df)
        return self.segment(number)

    def segment(self, number: int) -> DataFrame:
        return self._read([_segment_name(number)])

    def read(self) -> DataFrame:
        """Return a point-in-time view of the table that is unaffected by later writes."""
        return self._read(self._newest_first())

    def _write_segment(self, number: int, df: DataFrame) -> None:
        self.folder.write(_segment_name(number), df)

    def _newest_first(self) -> Iterator[str]:
        return self.folder.last_children_with(SUCCESS_FILE)

    def _read(self, names: Iterable[str]) -> DataFrame:
        spark = self.folder.spark
        paths = [self.folder.path_of(name) for name in names]
        if not paths:
            return create_literal_df(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(*paths)


class KeyedTable(AppendTable):
    """A merge-on-read table with one row per non-null key, whose segments hold upserts.

    The first segment is the base. It is bucketed by key, so merges and reads never shuffle it,
    regardless of the size of the changes. After ``max_changes`` segments, the changes are compacted
    into one folder. A snapshot replaces the base only when the changes are large relative to it.
    Superseded folders are no longer read.
    """

    def __init__(
        self,
        folder: TableFolder,
        schema: StructType | str,
        keys: Sequence[str],
        max_changes: int = 32,
    ):
        super().__init__(folder, schema)
        self.keys = list(keys)
        self.max_changes = max_changes

    def add(self, df: DataFrame, number: int | None = None) -> DataFrame:
        """Upsert ``df`` as one segment and return that segment. Keys in ``df`` must be unique."""
        segment = super().add(df, number)
        base, *changes = self._live_names()
        if len(changes) >= self.max_changes:
            name = _segment_name(self.last_number())
            compacted = self.folder.write(
                name + SINCE_MARKER + base, self._newest(changes)
            )
            if planned_bytes(compacted) >= COMPACTION_THRESHOLD * planned_bytes(
                self._read([base])
            ):
                self.folder.write(
                    name + SNAPSHOT_SUFFIX, self.read(), bucket_keys=self.keys
                )
        return segment

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally limited to the distinct keys in ``only``."""

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return df if only is None else df.join(only, self.keys, "left_semi")

        names = self._live_names()
        if not names:
            return self._read([])
        base_df = self.folder.read_bucketed(names[0], self.schema)
        if len(names) == 1:
            return filter_by_keys(base_df)
        unchanged_df = filter_by_keys(base_df).join(
            self._read(names[1:]), self.keys, "left_anti"
        )
        return filter_by_keys(self._newest(names[1:])).unionByName(unchanged_df)

    def _write_segment(self, number: int, df: DataFrame) -> None:
        is_base = self.last_number() < 0
        self.folder.write(
            _segment_name(number), df, bucket_keys=self.keys if is_base else ()
        )

    def _newest(self, names: Sequence[str]) -> DataFrame:
        changes_df = self._read(names)
        recency_window = Window.partitionBy(*self.keys).orderBy(desc("_path"))
        return (
            changes_df.withColumn("_path", col("_metadata.file_path"))
            .withColumn("_age", row_number().over(recency_window))
            .where(col("_age") == 1)
            .select(*changes_df.columns)
        )

    def _live_names(self) -> list[str]:
        """Return the folder names of the current base and its changes, oldest first."""
        names: list[str] = []
        for name in self._newest_first():
            names.insert(0, name)
            if SINCE_MARKER in name:
                return [name.partition(SINCE_MARKER)[2], *names]
            if name.endswith(SNAPSHOT_SUFFIX):
                break
        return names


def _segment_name(number: int) -> str:
    """Return the segment's folder name, zero-padded so that paths sort in write order."""
    return f"segment-{number:012d}"
