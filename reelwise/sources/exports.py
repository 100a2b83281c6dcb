"""Readers for the raw ``::``-delimited exports. Invalid lines are quarantined, never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct

from reelwise.functions.lines import (
    is_rating_line,
    parse_movie_fields,
    parse_rating_fields,
    rejection_reason,
    to_tab_separated,
)
from reelwise.sources.folders import TableFolder
from reelwise.sources.tables import create_literal_df, read_table
from reelwise.sources.text_files import read_text
from reelwise.sources.versions import VersionStore

RATING_TABLE = "rating_lines.parquet"
RATING_FILES = "ratings*.dat*"
MOVIE_TABLE = "movie_lines.parquet"
MOVIE_FILES = "movies*.dat*"


def list_export_sources(folder: TableFolder) -> list[str]:
    """Return each export's source: its table if present, otherwise its text file glob.

    The movie catalog is required. If it exists, ratings that have not arrived yet are omitted.
    """
    movies = MOVIE_TABLE if folder.exists(MOVIE_TABLE) else MOVIE_FILES
    ratings = RATING_TABLE if folder.exists(RATING_TABLE) else RATING_FILES
    ratings_pending = folder.has_match(movies) and not folder.has_match(ratings)
    return [movies] if ratings_pending else [movies, ratings]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless text files, plain or compressed, as ``(file_name, line)`` rows."""
    return read_text(spark, path).select("file_name", "line")


def read_rating_export(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``rating_lines`` table, falling back to the ``ratings*.dat`` files."""
    folder = TableFolder(spark, input_dir)
    sources = list_export_sources(folder)
    if RATING_TABLE in sources:
        return read_table(spark, input_dir, "rating_lines")
    if RATING_FILES in sources:
        return read_lines(spark, folder.path_of(RATING_FILES))
    return create_literal_df(spark, [], "file_name string, line string")


def read_movie_export(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``movie_lines`` table, falling back to the ``movies*.dat`` files.

    ``line_id`` orders lines from oldest to newest. Text files are ordered by path, then position.
    """
    folder = TableFolder(spark, input_dir)
    if MOVIE_TABLE in list_export_sources(folder):
        return read_table(spark, input_dir, "movie_lines")
    return read_text(spark, folder.path_of(MOVIE_FILES)).selectExpr(
        "position AS line_id", "line"
    )


def parse_rating_lines(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse valid rating lines into four typed columns, preceded by ``passthrough_cols``."""
    line = col("line")
    return lines.where(is_rating_line(line)).select(
        *passthrough_cols, *parse_rating_fields(line)
    )


def rejected_rating_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that ``parse_rating_lines`` rejects, with a ``reason`` column."""
    line = col("line")
    return lines.where(~is_rating_line(line)).withColumn(
        "reason", rejection_reason(line)
    )


def parse_movie_lines(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse catalog lines into ID, title and genres, preceded by ``passthrough_cols``."""
    return lines.select(*passthrough_cols, *parse_movie_fields(col("line")))


def rejected_movie_lines(lines: DataFrame) -> DataFrame:
    """Return the raw catalog lines that have no valid movie ID."""
    movie_id, _, _ = parse_movie_fields(col("line"))
    return lines.where(movie_id.isNull())


def get_latest_catalog_entries(lines: DataFrame) -> DataFrame:
    """Parse and deduplicate a catalog export, keeping the latest entry for each movie."""
    return (
        parse_movie_lines(lines, "line_id")
        .where(col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(max_by(struct("title", "genres"), "line_id").alias("entry"))
        .select("movie_id", "entry.*")
    )


def load_rating_files(path: str, folder: TableFolder) -> DataFrame:
    """Read rating files into typed columns.

    Rejected lines are written to the ``quarantine`` table in a new version under ``folder``, so a
    load never overwrites previously quarantined lines.
    """
    lines = read_lines(folder.spark, path)
    VersionStore(folder).write({"quarantine": rejected_rating_lines(lines)})
    return parse_rating_lines(lines)


def load_movie_files(spark: SparkSession, path: str) -> DataFrame:
    """Read catalog files into ID, title and genres, one row per line."""
    return parse_movie_lines(read_lines(spark, path))


def write_tab_separated(lines: DataFrame, folder: TableFolder) -> DataFrame:
    """Write lines as TSV, partitioned by ``file_name``, and read them back."""
    tsv_df = lines.select(to_tab_separated(col("line")).alias("line"), "file_name")
    path = folder.path_of("tsv")
    tsv_df.write.mode("errorifexists").partitionBy("file_name").text(path)
    stored_df = read_text(lines.sparkSession, path, "file_name string")
    if not stored_df.inputFiles():
        stored_df = tsv_df.limit(0)
    # Spark reads an empty-string partition value back as null.
    return stored_df.select(coalesce("file_name", lit("")).alias("file_name"), "line")
