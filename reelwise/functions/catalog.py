"""Column expressions for parsing movie titles and genre lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    lit,
    regexp_extract,
    split,
)

# The code points with Unicode's White_Space property.
WHITE_SPACE = (
    *range(0x0009, 0x000E),
    0x0020,
    0x0085,
    0x00A0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
# Matches a space and a parenthesized integer at the end of a title.
YEAR_SUFFIX = r" \( *(-?[0-9]+) *\)\z"
# Catalogue placeholder for a movie with no genres.
NO_GENRES = "(no genres listed)"


def trim_title(title: Column) -> Column:
    """Strip surrounding whitespace, including the tabs and no-break spaces ``trim`` leaves."""
    return btrim(title, lit("".join(map(chr, WHITE_SPACE))))


def release_year(title: Column) -> Column:
    """Extract the year from a trailing `` (1999)``; null for ranges, blanks and other suffixes."""
    return regexp_extract(trim_title(title), YEAR_SUFFIX, 1).try_cast("int")


def genre_list(genres: Column) -> Column:
    """Split pipe-delimited genres into distinct, non-empty names in order of first appearance."""
    names = split(coalesce(genres, lit("")), r"\|")
    return array_distinct(array_remove(names, ""))


def has_genre(genres: Column, genre: str) -> Column:
    """Check for an exact match on ``genre``, so that ``Noir`` doesn't match ``Neo-Noir``."""
    return array_contains(genre_list(genres), genre)
