"""Incremental loads into persisted tables.

The first run in an ``output_dir`` seeds the table; later runs apply only new data. The jobs are
idempotent: rerunning one on the same input changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from reelwise.models.incremental import MovieEffectState
from reelwise.operators.merges import CurrentRatings, append_missing, upsert_catalog
from reelwise.sources import exports
from reelwise.sources.folders import output_folder
from reelwise.sources.segments import AppendTable, KeyedTable
from reelwise.sources.tables import (
    RATING_COLUMNS,
    SCHEMAS,
    read_history,
    read_movies,
    read_table,
)
from reelwise.sources.versions import publishing


def merge_rating_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed's inserts, updates and deletes into the current rating per user and movie.

    The record with the latest event time (``ts``) takes precedence. ``origin`` indicates whether
    it came from the history or the feed.
    """
    current_ratings = CurrentRatings(
        output_folder(spark, output_dir, "current") / "current_ratings"
    )
    current_ratings.seed(read_history(spark, data_dir))
    current_ratings.apply(read_table(spark, data_dir, "rating_feed"))
    origin = when(col("event_id").isNull(), "history").otherwise("feed")
    return current_ratings.read().select(*RATING_COLUMNS, origin.alias("origin"))


def merge_catalog_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a catalog export and label each movie inserted, updated, unchanged or untouched."""
    folder = output_folder(spark, output_dir, "catalog")
    catalog = KeyedTable(folder / "catalog", SCHEMAS["movies"], ["movie_id"])
    catalog.seed(read_movies(spark, data_dir))
    lines = exports.read_movie_export(spark, data_dir)
    folder.write(_next_quarantine_path(catalog), exports.rejected_movie_lines(lines))
    return upsert_catalog(catalog, exports.get_latest_catalog_entries(lines))


def append_new_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append exported ratings that are not already in the history, and return the new rows."""
    folder = output_folder(spark, output_dir, "history")
    history = AppendTable(folder / "history", SCHEMAS["ratings"])
    history.seed(read_table(spark, data_dir, "ratings"))
    lines = exports.read_rating_export(spark, data_dir)
    folder.write(_next_quarantine_path(history), exports.rejected_rating_lines(lines))
    return append_missing(history, exports.parse_rating_lines(lines))


def refresh_movie_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the movie effects from stored totals and the feed; the result equals a full refit."""
    folder = output_folder(spark, output_dir, "movie-effects")
    state = MovieEffectState(folder / "state")
    state.seed(read_history(spark, data_dir))
    state.refresh(read_table(spark, data_dir, "rating_feed"))
    with publishing(spark, folder.path, "movie-effects") as version:
        return version.write("movie_effects", state.effects())


def _next_quarantine_path(table: AppendTable) -> str:
    return f"quarantine/load={table.last_number() + 1}"
