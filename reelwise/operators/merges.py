"""Incremental table updates. Each operation is idempotent and writes only the changed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from reelwise.operators.lookups import lookup
from reelwise.sources.folders import ScratchStorage, TableFolder, materialize
from reelwise.sources.segments import AppendTable, KeyedTable
from reelwise.sources.tables import (
    USER_MOVIE_KEY,
    RATING_COLUMNS,
    SCHEMAS,
    filter_finite_ratings,
)

# The highest version wins for each (user, movie) key. History rows have a null event id, and nulls
# sort first, so an event takes precedence over a history row with the same timestamp.
VERSION_COLUMNS = ["ts", "event_id", "rating"]
CURRENT_RATINGS_SCHEMA = f"{SCHEMAS['ratings']}, event_id bigint"


def get_latest_ratings(df: DataFrame) -> DataFrame:
    """Return the latest rating for each user and movie. Also supports streaming DataFrames."""
    return (
        df.groupBy(*USER_MOVIE_KEY)
        .agg(F.max(struct(*VERSION_COLUMNS)).alias("latest"))
        .select(*USER_MOVIE_KEY, "latest.rating", "latest.ts", "latest.event_id")
    )


class CurrentRatings:
    """Table of the current rating for each user and movie.

    A deleted rating is kept as a tombstone, so that a late-arriving older event cannot restore it.
    """

    def __init__(self, folder: TableFolder):
        self.table = KeyedTable(folder, CURRENT_RATINGS_SCHEMA, USER_MOVIE_KEY)

    def seed(self, history: DataFrame) -> None:
        """Initialize the table from the history's finite ratings, unless it already exists."""
        self.table.seed(
            get_latest_ratings(history.withColumn("event_id", lit(None).cast("bigint")))
        )

    def apply(self, events: DataFrame) -> DataFrame:
        """Upsert the events that are newer than the stored rating, and return them."""
        with ScratchStorage() as scratch:
            return self.table.add(self.news_in(events, scratch))

    def news_in(self, events: DataFrame, scratch: ScratchStorage) -> DataFrame:
        """Return the latest event per key, if the key is new or its stored rating is older.

        The result reads from ``scratch``, so it must be consumed before that is cleaned up.
        """
        incoming = scratch.store(get_latest_ratings(events))
        existing = self.table.read(only=incoming).select(
            *USER_MOVIE_KEY, struct(*VERSION_COLUMNS).alias("stored")
        )
        is_newer = col("stored").isNull() | (col("stored") < struct(*VERSION_COLUMNS))
        return (
            incoming.join(existing, USER_MOVIE_KEY, "left")
            .where(is_newer)
            .drop("stored")
        )

    def read(self) -> DataFrame:
        return filter_finite_ratings(self.table.read())


def upsert_catalog(catalog: KeyedTable, updates: DataFrame) -> DataFrame:
    """Upsert movies and return the full catalog with each movie's ``outcome``."""
    attributes = struct("title", "genres")
    existing = catalog.read().select("movie_id", attributes.alias("stored"))
    outcome = (
        when(col("stored").isNull(), "inserted")
        .when(col("stored") == attributes, "unchanged")
        .otherwise("updated")
    )
    classified = materialize(
        updates.join(existing, "movie_id", "left").withColumn("outcome", outcome)
    )
    catalog.add(
        classified.where(col("outcome") != "unchanged").select(*updates.columns)
    )
    return (
        catalog.read()
        .join(classified.select("movie_id", "outcome"), "movie_id", "left")
        .fillna("untouched", "outcome")
    )


def append_missing(history: AppendTable, ratings: DataFrame) -> DataFrame:
    """Deduplicate the ratings, append those not yet in the history, and return the new rows."""
    incoming = materialize(ratings.select(*RATING_COLUMNS).distinct())
    # Semi-join first, so that a small export doesn't cause a shuffle of the whole history.
    existing = lookup(
        history.read(), incoming, *RATING_COLUMNS, how="left_semi"
    ).distinct()
    return history.add(incoming.join(existing, RATING_COLUMNS, "left_anti"))
