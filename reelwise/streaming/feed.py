"""Streaming jobs for the rating feed. Results are independent of batching and arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, timestamp_seconds, when

from reelwise.functions.dates import DAY_SECONDS, nearest_day
from reelwise.operators.merges import CurrentRatings
from reelwise.operators.summaries import genre_summary, merge_genre_summaries
from reelwise.sources import exports
from reelwise.sources.folders import ScratchStorage, TableFolder
from reelwise.sources.segments import AppendTable, KeyedTable
from reelwise.streaming.runner import StreamJob, deduplicate_events, table_sink

MAX_LATENESS_SECONDS = 2 * DAY_SECONDS
GENRE_STATS_SCHEMA = "genre string, n bigint, mean_rating double, sd double, se double"


def ingest_lines(lines: DataFrame, folder: TableFolder) -> StreamJob:
    """Parse incoming rating lines, appending valid ones to a table and quarantining the rest."""
    valid_df = exports.parse_rating_lines(lines, *lines.drop("line").columns)
    rejected_df = exports.rejected_rating_lines(lines)
    ratings = AppendTable(folder / "ratings", valid_df.schema)
    quarantine = AppendTable(folder / "quarantine", rejected_df.schema)
    writers = [
        table_sink(valid_df, ratings, folder / "checkpoints/ratings"),
        table_sink(rejected_df, quarantine, folder / "checkpoints/quarantine"),
    ]
    return StreamJob(folder.spark, writers, ratings.read)


def movie_stats(feed: DataFrame, folder: TableFolder) -> StreamJob:
    """Maintain the rating count, mean rating and latest rating timestamp for each movie."""
    stats = (
        deduplicate_events(feed)
        .groupBy("movie_id")
        .agg(
            count("*").alias("n"),
            avg("rating").alias("mean_rating"),
            F.max("ts").alias("last_ts"),
        )
    )
    return build_upsert_job(stats, "movie_id", folder, "movie_stats")


def genre_stats(feed: DataFrame, movies: DataFrame, folder: TableFolder) -> StreamJob:
    """Maintain the rating count, mean, standard deviation and standard error per individual genre.

    Each batch is pre-aggregated by movie before joining the static catalog to avoid skew from hot
    keys, then merged with the stored statistics.
    """
    table = KeyedTable(folder / "genre_stats", GENRE_STATS_SCHEMA, ["genre"])

    def merge_batch(events: DataFrame, _: ScratchStorage) -> DataFrame:
        return merge_genre_summaries(genre_summary(events, movies), table.read())

    writer = table_sink(
        deduplicate_events(feed), table, folder / "checkpoints/genre_stats", merge_batch
    )
    return StreamJob(folder.spark, [writer], table.read)


def daily_ratings(
    feed: DataFrame,
    folder: TableFolder,
    max_lateness_seconds: int = MAX_LATENESS_SECONDS,
) -> StreamJob:
    """Maintain the mean rating per review date, excluding late events.

    Late events are counted and written to a side table. Lateness is measured from event time to
    first receipt by the service, so unlike a watermark it doesn't depend on processing order.
    """
    is_late = col("received_at") > timestamp_seconds(col("ts") + max_lateness_seconds)
    daily_stats = (
        deduplicate_events(feed)
        .groupBy(nearest_day(col("ts")).alias("review_date"))
        .agg(
            count_if(~is_late).alias("n"),
            avg(when(~is_late, col("rating"))).alias("mean_rating"),
            count_if(is_late).alias("n_late"),
        )
    )
    job = build_upsert_job(daily_stats, "review_date", folder, "daily_ratings")
    late_events_writer = table_sink(
        deduplicate_events(feed.where(is_late)),
        AppendTable(folder / "late_events", feed.schema),
        folder / "checkpoints/late_events",
    )
    return StreamJob(folder.spark, [*job.writers, late_events_writer], job.read)


def latest_ratings(feed: DataFrame, folder: TableFolder) -> StreamJob:
    """Maintain the current rating for each user and movie, applying updates and deletes.

    The stored table is the only state. Redelivered events are never newer than the stored rows.
    """
    current = CurrentRatings(folder / "current_ratings")
    writer = table_sink(
        feed, current.table, folder / "checkpoints/latest", current.news_in
    )
    return StreamJob(folder.spark, [writer], current.read)


def build_upsert_job(
    agg_df: DataFrame, key: str, folder: TableFolder, name: str
) -> StreamJob:
    """Build a job that upserts the changed rows of a streaming aggregation on each batch."""
    table = KeyedTable(folder / name, agg_df.schema, [key])
    writer = table_sink(agg_df, table, folder / f"checkpoints/{name}")
    return StreamJob(folder.spark, [writer], table.read)
