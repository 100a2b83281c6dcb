"""Small corpora and brute-force helpers for testing the corpus operators."""

from __future__ import annotations

import itertools
import random
import re
from collections.abc import Callable, Hashable, Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelwise.sources.tables import create_literal_df
from tests.support import sample_data_dir

TEXTS_SCHEMA = "doc_id bigint, text string"
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row doc key line node count kept first item group spans cut url_no _salt".split()
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate deterministic synthetic text."""
    rng = random.Random(seed)
    return " ".join(f"wé{rng.randrange(vocab_size):x}" for _ in range(n_words)) + "."


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = TEXTS_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that expose name collisions."""
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMNS}
    return (
        create_literal_df(spark, rows, schema).repartition(3).withColumns(extra_columns)
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` as sorted tuples, asserting that the extra columns are unchanged."""
    rows = df.collect()
    assert all(
        row[name] == name
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in columns
    )
    return sort_rows(tuple(row[name] for name in columns) for row in rows)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def read_sample_table(table_name: str, scale: str = "sf0.001") -> pa.Table:
    return pq.read_table(f"{sample_data_dir(scale)}/{table_name}.parquet")


def run_sql_on_sample(query: str, table_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register(table_name, read_sample_table(table_name))
        return pa.table(connection.sql(query))


def brute_force_components(
    nodes: Iterable[Hashable], has_edge: Callable[..., bool]
) -> dict:
    """Map each node to the smallest node in its connected component by checking all pairs."""
    components = {node: {node} for node in nodes}
    for u, v in itertools.combinations(components, 2):
        if components[u] is not components[v] and has_edge(u, v):
            merged = components[u] | components[v]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
