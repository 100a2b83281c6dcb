"""Schemas and readers for the rating service's tables, stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelwise.functions.stars import is_finite

USER_MOVIE_KEY = ["user_id", "movie_id"]
RATING_COLUMNS = [*USER_MOVIE_KEY, "rating", "ts"]

# All ``ts`` columns are Unix timestamps in seconds.
SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, ts bigint",
    "movies": "movie_id bigint, title string, genres string",
    "rating_lines": "line_id bigint, file_name string, line string",
    "movie_lines": "line_id bigint, line string",
    "rating_feed": (
        "event_id bigint, user_id bigint, movie_id bigint, rating double, ts bigint, "
        "received_at timestamp"
    ),
    "score_requests": "request_id bigint, user_id bigint, movie_id bigint, ts bigint",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the service's tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def filter_finite_ratings(df: DataFrame) -> DataFrame:
    """Drop rows with a null, NaN or infinite rating, since they can't be averaged."""
    return df.where(is_finite(col("rating")))


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all finite ratings for statistics and models, without deduplicating."""
    return filter_finite_ratings(read_table(spark, data_dir, "ratings"))


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the movie catalog, one row per movie."""
    return read_table(spark, data_dir, "movies")


def read_new_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated feed events with a finite rating. Redeliveries are exact duplicates."""
    events = filter_finite_ratings(read_table(spark, data_dir, "rating_feed"))
    return events.select("event_id", *RATING_COLUMNS).distinct()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema).coalesce(1)
