"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    floor,
    inline,
    lit,
    ltrim,
    pmod,
    regexp_count,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Words are delimited by ASCII whitespace only, matching ``bytes.split``.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
# Maximum number of rows of an Arrow batch that a worker converts to Python objects at a time.
ROWS_PER_SLICE = 256


def has_word(text: Column) -> Column:
    return ltrim(text, lit(string.whitespace)) != ""


def count_words(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("bigint")


def to_utf8_bytes(text: Column) -> Column:
    """Encode a text as UTF-8, returning empty bytes for null."""
    return coalesce(text.cast("string"), lit("")).cast("binary")


def quantize_vector(vector: Column, scale: int) -> Column:
    """Quantize each component x to ``floor(scale * x)``; non-finite components become null."""
    doubles = vector.cast("array<double>")
    return transform(doubles, lambda x: when(F.abs(x) < math.inf, floor(scale * x)))


def make_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a composite key that identifies and orders documents, even with null or duplicate ids.

    Documents sort by id (nulls last), then by text hash. Rows that match on both are the same
    document. The key is never null, so joins don't need null-safe equality.
    """
    identifier = col(id_column)
    return make_struct(
        unnamed=identifier.isNull(), id=identifier, digest=xxhash64(text_column)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` or its nested lambdas reference it."""
    return transform(array(value), lambda bound: body(bound))[0]


def hash_bucket(value: Column | str, n_buckets: Column) -> Column:
    """Hash ``value`` to a bucket index in ``[0, n_buckets)``."""
    return pmod(xxhash64(value), n_buckets).cast("int")


def explode_buckets(n_buckets: Column) -> Column:
    """Replicate a row once per bucket index in ``[0, n_buckets)``."""
    return explode(sequence(lit(0), n_buckets.cast("int") - 1))


def pack_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add working columns, renaming the input columns by position to avoid name collisions."""
    positional_names = (f"_given_{i}" for i in range(len(rows.columns)))
    return rows.select("*", *columns.values()).toDF(*positional_names, *columns)


def unpack_columns(
    packed_df: DataFrame, rows: DataFrame, /, *names: str, **results: Column
) -> DataFrame:
    """Restore the columns renamed by ``pack_columns``, adding named working columns and results."""
    results = {name: col(name) for name in names} | results
    result_columns = {
        name.lower(): value.alias(name) for name, value in results.items()
    }
    input_columns = {
        name.lower() if name.lower() in result_columns else i: col(f"_given_{i}").alias(
            name
        )
        for i, name in enumerate(rows.columns)
    }
    return packed_df.select(*(input_columns | result_columns).values())


def with_struct_fields(rows: DataFrame, fields: Column) -> DataFrame:
    """Expand an expensive struct into columns so that downstream filters don't recompute it."""
    return rows.select("*", inline(array(fields)))


def apply_batch_udf(func: Callable, return_ddl: str, *args: Column) -> Column:
    """Apply a Python function as an Arrow UDF, passing one list per argument for each slice."""
    result_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(result_type)
    slice_size = ROWS_PER_SLICE

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), slice_size):
                values = (
                    field.to_pylist()
                    for field in batch.slice(start, slice_size).flatten()
                )
                yield pa.array(func(*values), arrow_type)

    # The UDF is deterministic, but is marked otherwise so the optimizer won't copy it into filters.
    return arrow_udf(apply, result_type).asNondeterministic()(struct(*args))


def apply_row_udf(func: Callable, return_ddl: str, *args: Column) -> Column:
    """Apply a Python function row by row as an Arrow UDF."""
    return apply_batch_udf(lambda *values: list(map(func, *values)), return_ddl, *args)
