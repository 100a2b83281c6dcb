"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelwise.plans.shared_sql import (
    RATING_FEATURES_CTES,
    SCORED_EVENTS_CTES,
    build_query,
)
from reelwise.sources.folders import TableFolder
from reelwise.sources.tables import SCHEMAS


class Stopped(Exception):
    """Raised to simulate a job crash."""


@dataclass(frozen=True)
class FailingTableFolder(TableFolder):
    """Simulates a crash halfway through writing the table whose path ends in ``stop_at``."""

    stop_at: str

    def write(
        self, name: str, df: DataFrame, bucket_keys: Sequence[str] = ()
    ) -> DataFrame:
        if not self.path_of(name).endswith(self.stop_at):
            return super().write(name, df, bucket_keys)
        arrow_table = df.toArrow()
        path = Path(self.path_of(name))
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table.slice(0, arrow_table.num_rows // 2), path / "part-0.parquet"
        )
        raise Stopped(self.stop_at)


def sample_data_dir(scale: str) -> str:
    """Return the directory of the generated sample tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"Set TEST_DATA_DIR to the folder that holds the sample data {scale}"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_rows(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all input tables to a data directory. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query against the tables in a data directory using in-process DuckDB."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return pa.table(connection.sql(sql))


def featured_history(data_dir: str) -> pd.DataFrame:
    """Return the finite ratings with their features, computed in DuckDB."""
    return run_sql(
        build_query(RATING_FEATURES_CTES, "SELECT * FROM rated"), data_dir
    ).to_pandas()


def baseline_scores(data_dir: str) -> pd.DataFrame:
    """Return the feed's new ratings with the movie-and-user model's terms, computed in DuckDB."""
    select = "SELECT * EXCLUDE (received_at) FROM scored"
    return run_sql(build_query(SCORED_EVENTS_CTES, select), data_dir).to_pandas()


def root_mean_square(errors: pd.Series) -> float:
    return math.sqrt((errors**2).mean())


def to_sorted_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows in a canonical order that is robust to floating-point error."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    column_order = sorted(range(table.num_columns), key=is_float.__getitem__)

    def sort_key(row: tuple) -> list:
        return [_sort_key(row[i]) for i in column_order]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order, with a float tolerance of 1e-9."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for got, wanted in zip(to_sorted_tuples(actual), to_sorted_tuples(expected)):
        assert all(map(_values_match, got, wanted)), f"{got} != {wanted}"


def assert_has_rows(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``actual`` has exactly these rows (at least one, with values in column order)."""
    actual_table = actual.toArrow()
    records = [
        dict(zip(actual_table.column_names, row, strict=True)) for row in expected
    ]
    assert records
    assert_same_rows(actual_table, pa.Table.from_pylist(records, actual_table.schema))


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each file under a directory."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the total shuffle write bytes of its jobs."""
    return sum(stage.shuffleWriteBytes() for stage in _collect_stages(spark, action))


def measure_io_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the total shuffle write, disk spill and output bytes of its jobs."""
    return sum(
        stage.shuffleWriteBytes() + stage.diskBytesSpilled() + stage.outputBytes()
        for stage in _collect_stages(spark, action)
    )


def _collect_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    tracked_ids = (
        stage_id for stage_id in stage_ids if sc.statusTracker().getStageInfo(stage_id)
    )
    return [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in tracked_ids]


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("<")[0]) for field in table.schema]


def _sort_key(value: object) -> tuple:
    if value is None or value != value:
        return (0, value is None)
    return (1, round(value, 7) if isinstance(value, float) else value)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
