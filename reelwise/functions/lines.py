"""Parsing and validation for the ``::``-delimited export files.

Rating lines have the format ``user_id::movie_id::rating::ts`` and catalogue lines
``movie_id::title::genres``. Neither format has a header or quoting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    replace,
    size,
    split,
    substring_index,
    trim,
    when,
)

SEPARATOR = "::"

# Field patterns. 18 digits always fit in a bigint; the 10-digit limit rejects epoch milliseconds.
ID = r"[0-9]{1,18}"
NUMBER = r"[0-9]+(?:\.[0-9]+)?"
HALF_STAR_RATING = r"0*(?:[0-4](?:\.[05]0*)?|5(?:\.0+)?)"
EPOCH_SECONDS = r"[0-9]{1,10}"

REJECTION_REASONS = (
    "blank",
    "field_count",
    "bad_id",
    "bad_rating",
    "off_scale",
    "bad_time",
)


def _matches_fields(text: Column, *patterns: str) -> Column:
    """Check that the entire text matches the field patterns, allowing spaces around each field."""
    return text.rlike(
        r"\A" + SEPARATOR.join(f" *{pattern} *" for pattern in patterns) + r"\z"
    )


def is_rating_line(line: Column) -> Column:
    """Check that a line contains two ids, a valid rating and a timestamp in epoch seconds."""
    return _matches_fields(line, ID, ID, HALF_STAR_RATING, EPOCH_SECONDS)


def rejection_reason(line: Column) -> Column:
    """Return the first validation error for a rating line, or null if it is valid."""
    fields = split(line, SEPARATOR)
    return (
        when(is_rating_line(line), lit(None))
        .when(trim(line) == "", "blank")
        .when(size(fields) != 4, "field_count")
        .when(
            ~(_matches_fields(fields[0], ID) & _matches_fields(fields[1], ID)), "bad_id"
        )
        .when(~_matches_fields(fields[2], NUMBER), "bad_rating")
        .when(~_matches_fields(fields[2], HALF_STAR_RATING), "off_scale")
        .otherwise("bad_time")
    )


def parse_rating_fields(line: Column) -> list[Column]:
    """Parse a valid rating line into typed ``user_id``, ``movie_id``, ``rating`` and ``ts``."""

    def get_field(position: int) -> Column:
        return substring_index(
            substring_index(line, SEPARATOR, position), SEPARATOR, -1
        )

    return [
        get_field(1).try_cast("bigint").alias("user_id"),
        get_field(2).try_cast("bigint").alias("movie_id"),
        get_field(3).try_cast("double").alias("rating"),
        get_field(4).try_cast("bigint").alias("ts"),
    ]


def split_fixed(line: Column, n_fields: int) -> list[Column]:
    """Split into exactly ``n_fields``; the last holds the remainder and missing ones are empty."""
    fields = split(line, SEPARATOR, n_fields)
    return [coalesce(get(fields, index), lit("")) for index in range(n_fields)]


def parse_movie_fields(line: Column) -> list[Column]:
    """Parse a catalogue line into ``movie_id`` (null if malformed), ``title`` and ``genres``."""
    movie_id, title, genres = split_fixed(line, 3)
    return [
        when(_matches_fields(movie_id, ID), movie_id.try_cast("bigint")).alias(
            "movie_id"
        ),
        title.alias("title"),
        genres.alias("genres"),
    ]


def to_tab_separated(line: Column) -> Column:
    """Replace each non-overlapping separator with a tab, scanning left to right."""
    return replace(line, lit(SEPARATOR), lit("\t"))
