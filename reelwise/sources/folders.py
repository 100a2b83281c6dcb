"""Parquet table storage on the cluster's shared file system."""

from __future__ import annotations

import dataclasses
import json
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any, Self, TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if
from pyspark.sql.types import StructType

from reelwise.session import map_concurrently, temporary_defaults

Stored = TypeVar("Stored")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Spark writes this marker to a table's folder once all task output is committed.
SUCCESS_FILE = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# A table's upstream shuffle files are no longer needed once it is written.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
CODEC_SETTING = "spark.sql.parquet.compression.codec"
# Delta-encodes IDs and timestamps. Not all engines support this, so only scratch tables use it.
DELTA_ENCODING = {"parquet.writer.version": "v2"}


@dataclasses.dataclass(frozen=True)
class TableFolder:
    """A folder of named tables at any path Spark can write to, such as HDFS or object storage."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> TableFolder:
        return dataclasses.replace(self, path=self.path_of(name))

    def path_of(self, name: str) -> str:
        return f"{self.path.rstrip('/')}/{name}"

    def write(
        self, name: str, table: DataFrame, bucket_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Write or overwrite a table and return a DataFrame backed by the written files.

        If ``bucket_keys`` is given, the table is bucketed by those columns for ``read_bucketed``.
        """
        n_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        df = table.repartition(n_buckets, *bucket_keys) if bucket_keys else table
        writer = df.write.mode("overwrite").options(
            **SUCCESS_MARKER_OPTIONS, **_compression_options(table)
        )
        if bucket_keys:
            self.write_note(
                f"_buckets/{name}", {"keys": list(bucket_keys), "count": n_buckets}
            )
            with _temp_table_name(self.spark) as temp_name:
                writer = writer.bucketBy(n_buckets, *bucket_keys).sortBy(*bucket_keys)
                writer.saveAsTable(temp_name, "parquet", path=self.qualified(name))
        else:
            writer.parquet(self.path_of(name))
        return self.read(name, table.schema)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently and read them back."""
        results = map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, results))

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a stored table. Passing ``schema`` avoids a schema inference job."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path_of(name))

    def read_bucketed(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a table with its bucketing, if any, so joins on the bucket keys don't shuffle it."""
        df = self.read(name, schema)
        bucket_spec = self.read_note(f"_buckets/{name}")
        if bucket_spec is None:
            return df
        keys = ", ".join(f"`{key}`" for key in bucket_spec["keys"])
        location = json.dumps(self.qualified(name), ensure_ascii=False)[1:-1].replace(
            "'", r"\'"
        )
        with _temp_table_name(self.spark) as temp_name:
            self.spark.sql(
                f"CREATE TABLE {temp_name} ({df.schema.toDDL()}) USING parquet "
                f"CLUSTERED BY ({keys}) INTO {bucket_spec['count']} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(temp_name)

    def write_note(
        self, name: str, metadata: Mapping[str, Any], overwrite: bool = True
    ) -> None:
        """Write a small JSON metadata file."""
        file_system, path = self._locate(f"{name}.json")
        stream = file_system.create(path, overwrite)
        try:
            stream.write(json.dumps(metadata).encode())
        finally:
            stream.close()

    def read_note(self, name: str) -> dict[str, Any] | None:
        """Read a JSON metadata file, returning None if it is missing or partially written."""
        file_system, path = self._locate(f"{name}.json")
        if not file_system.exists(path):
            return None
        stream = file_system.open(path)
        try:
            return json.loads(stream.readAllBytes())
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def seal(self, name: str, **metadata: Any) -> None:
        """Write a manifest with ``metadata`` and each subfolder's file count and size in bytes.

        Rewriting a manifest after a repair tracks the same subfolders and ignores newer ones.
        """
        subdirs = (self.read_note(name) or {}).get("contents") or self._subfolders()
        self.write_note(
            name, metadata | {"contents": {d: self._size(d) for d in subdirs}}
        )

    def changed_since(self, manifest: Mapping[str, Any]) -> list[str]:
        """List subfolders whose file count or size differs from the manifest. Opens no files."""
        expected = manifest.get("contents", {})
        return sorted(
            name for name, size in expected.items() if self._size(name) != size
        )

    def exists(self, name: str) -> bool:
        file_system, path = self._locate(name)
        return file_system.exists(path)

    def has_match(self, pattern: str) -> bool:
        file_system, path = self._locate(pattern)
        return bool(file_system.globStatus(path))

    def last_children_with(self, file_name: str) -> Iterator[str]:
        """Lazily yield the names of subfolders containing ``file_name``, in descending order."""
        file_system, pattern = self._locate("*")
        children = file_system.globStatus(pattern) or []
        for index in reversed(range(len(children))):
            name = children[index].getPath().getName()
            if children[index].isDirectory() and self.exists(f"{name}/{file_name}"):
                yield name

    def qualified(self, name: str = "") -> str:
        """Return the fully qualified path of this folder, or of ``name`` within it."""
        file_system, path = self._locate(name)
        return file_system.makeQualified(path).toString()

    def _subfolders(self) -> list[str]:
        file_system, path = self._locate("")
        children = file_system.listStatus(path) if file_system.exists(path) else []
        return [child.getPath().getName() for child in children if child.isDirectory()]

    def _size(self, name: str) -> dict[str, int] | None:
        file_system, path = self._locate(name)
        if not file_system.exists(path):
            return None
        summary = file_system.getContentSummary(path)
        return {"files": summary.getFileCount(), "bytes": summary.getLength()}

    def _locate(self, name: str) -> tuple[Any, Any]:
        return _hadoop_path(self.spark, self.path_of(name))


def _compression_options(table: DataFrame, **options: str) -> dict[str, str]:
    """Return compression options for tables with ``user_id`` or ``movie_id``, otherwise ``{}``.

    The codec defaults to zstd unless the session configures one.
    """
    if not {"user_id", "movie_id"} & set(table.columns):
        return {}
    return options | {
        "compression": table.sparkSession.conf.get(CODEC_SETTING, None) or "zstd"
    }


def _hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, since Spark tracks bucketing only in its catalog.

    The table is dropped on exit, which leaves its data files intact.
    """
    name = f"reelwise_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def read_small_file(spark: SparkSession, location: str, max_bytes: int) -> bytes:
    """Read a file from any Spark-readable path. Raise ValueError if it exceeds ``max_bytes``."""
    file_system, path = _hadoop_path(spark, location)
    if file_system.getFileStatus(path).getLen() > max_bytes:
        raise ValueError(f"{location} has more than {max_bytes} bytes")
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def get_shared_storage_root(spark: SparkSession) -> str:
    """Return the cluster's configured checkpoint directory.

    Falls back to a temporary directory only in local mode.
    """
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelwise-"))
    return sc.getCheckpointDir()


def output_folder(
    spark: SparkSession, output_dir: str | None, label: str
) -> TableFolder:
    """Return the folder at ``output_dir``, defaulting to a unique path in shared storage."""
    path = (
        output_dir
        or f"{get_shared_storage_root(spark).rstrip('/')}/reelwise-{label}-{uuid.uuid4().hex}"
    )
    return TableFolder(spark, str(path))


def write_with_metrics(
    write_fn: Callable[[DataFrame], Stored], table: DataFrame, **metrics: Column
) -> tuple[Stored, dict[str, Any]]:
    """Write a table with ``write_fn`` and collect aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    return write_fn(table.observe(observation, *metric_cols)), observation.get


class ScratchStorage:
    """Manages a computation's intermediate tables in shared storage.

    Materializing a table truncates its lineage, survives executor loss and gives the planner
    accurate size statistics. Each table gets its own folder, which is deleted when the table is
    released, when the ``with`` block exits, or at the latest on application shutdown.
    """

    def __init__(self) -> None:
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def store(self, table: DataFrame) -> DataFrame:
        """Materialize a table and return a DataFrame backed by the written files."""
        return self.store_partitioned(table)

    def store_partitioned(self, table: DataFrame, *partition_cols: str) -> DataFrame:
        """Materialize a table partitioned by ``partition_cols`` to enable partition pruning."""
        spark = table.sparkSession
        path = output_folder(spark, None, "scratch").path
        with temporary_defaults(spark, SHUFFLE_CLEANUP_SETTINGS):
            writer = table.write.options(
                **_compression_options(table, **DELTA_ENCODING)
            )
            writer.mode("errorifexists").parquet(
                path, partitionBy=list(partition_cols) or None
            )
        return self._hold(spark.read.schema(table.schema).parquet(path), path)

    def store_parts(self, table: DataFrame, *names: str) -> dict[str, DataFrame]:
        """Materialize a table in one pass and return a DataFrame per named ``part`` partition."""
        stored = self.store_partitioned(table, "part")
        folder = TableFolder(table.sparkSession, self._folders[stored])
        df = stored.drop("part")
        reader = table.sparkSession.read.schema(df.schema)
        subdirs = map("part={}".format, names)
        return {
            name: (
                reader.parquet(folder.path_of(subdir))
                if folder.exists(subdir)
                else df.limit(0)
            )
            for name, subdir in zip(names, subdirs)
        }

    def store_bucketed(self, table: DataFrame, key: str, n_buckets: int) -> DataFrame:
        """Materialize a table bucketed by ``key``, so grouping by that key avoids a shuffle."""
        spark = table.sparkSession
        folder = output_folder(spark, None, "scratch")
        with temporary_defaults(spark, SHUFFLE_CLEANUP_SETTINGS), _temp_table_name(
            spark
        ) as temp_name:
            writer = table.write.mode("errorifexists").bucketBy(n_buckets, key)
            writer.saveAsTable(temp_name, "parquet", path=folder.qualified())
            return self._hold(spark.table(temp_name), folder.path)

    def _hold(self, df: DataFrame, path: str) -> DataFrame:
        file_system, location = _hadoop_path(df.sparkSession, path)
        file_system.deleteOnExit(location)
        self._folders[df] = path
        return df

    def store_counted(
        self, table: DataFrame, where: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Materialize a table and count its rows, or only those matching ``where``."""
        count_expr = count("*") if where is None else count_if(where)
        stored, metrics = write_with_metrics(self.store, table, count=count_expr)
        return stored, metrics["count"]

    def keep(self, df: DataFrame) -> DataFrame:
        """Exclude a table from ``with`` block cleanup, for results that still depend on it."""
        del self._folders[df]
        return df

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``store``. They must not be read afterwards."""
        for df in tables:
            file_system, location = _hadoop_path(df.sparkSession, self._folders.pop(df))
            file_system.delete(location, True)
            file_system.cancelDeleteOnExit(location)


def materialize(table: DataFrame) -> DataFrame:
    """Materialize a table in ``ScratchStorage``, retaining it until application shutdown."""
    return ScratchStorage().store(table)


def materialize_all(*tables: DataFrame) -> list[DataFrame]:
    """Materialize independent tables concurrently."""
    return map_concurrently(tables[0].sparkSession, materialize, tables)
