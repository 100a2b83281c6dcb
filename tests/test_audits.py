"""Test profiles, audits and summaries against pure-Python reference implementations."""

import math
from collections import Counter

import pytest

from reelwise.plans import exploration, quality
from tests import by_hand
from tests.by_hand import groups, is_finite, mean, explode_genres
from tests.support import assert_has_rows

RATING_COLUMNS = "user_id", "movie_id", "rating", "ts"


@pytest.fixture(scope="module")
def rows(awkward_dir):
    return by_hand.read_featured_rows(awkward_dir)


@pytest.fixture(scope="module")
def rated_movies(rows):
    return [group[0] | {"n": len(group)} for group in groups(rows, "movie_id").values()]


def count_duplicates(rows):
    """Group identical rows, comparing them by repr so that NaN equals itself."""
    return groups((row | {"text": repr(row)} for row in rows), "text").values()


def test_column_profile(spark, awkward_dir, rows):
    types = "bigint", "bigint", "double", "bigint", "string", "string"
    expected = []
    for ordinal, (name, dtype) in enumerate(
        zip((*RATING_COLUMNS, "title", "genres"), types), 1
    ):
        values = [row[name] if row[name] == row[name] else None for row in rows]
        expected.append(
            (ordinal, name, dtype, len(rows), values.count(None), len(set(values)))
        )
    assert_has_rows(quality.column_profile(spark, awkward_dir), expected)


def test_quality_audit_counts_violations_per_check(spark, awkward_dir, rows):
    catalog = by_hand.catalog(awkward_dir)
    valid_ratings = {step / 2 for step in range(11)}
    violations = {
        "missing_rating": sum(not is_finite(row) for row in rows),
        "off_scale": sum(
            is_finite(row) and row["rating"] not in valid_ratings for row in rows
        ),
        "missing_ts": sum(row["ts"] is None for row in rows),
        "unknown_movie": sum(row["movie_id"] not in catalog for row in rows),
        "no_release_year": sum(row["year"] is None for row in rows),
        "before_release": sum((row["delay"] or 0) < 0 for row in rows),
        "exact_repeat": len(rows) - len(count_duplicates(rows)),
        "repeated_pair": len(rows) - len(groups(rows, "user_id", "movie_id")),
    }
    assert all(violations.values())
    expected = [(*violation, len(rows)) for violation in violations.items()]
    assert_has_rows(quality.rating_quality_audit(spark, awkward_dir), expected)


def test_exact_duplicates_and_duplicate_user_movie_pairs(spark, awkward_dir, rows):
    expected = [
        (*map(group[0].get, RATING_COLUMNS), len(group))
        for group in count_duplicates(rows)
    ]
    assert_has_rows(quality.distinct_ratings(spark, awkward_dir), expected)

    expected = []
    for pair, group in groups(filter(is_finite, rows), "user_id", "movie_id").items():
        versions = sorted(
            {(row["ts"] is not None, row["ts"], row["rating"]) for row in group}
        )
        if len(group) > 1:
            expected.append(
                (*pair, len(group), len(versions), versions[0][-1], versions[-1][-1])
            )
    assert_has_rows(quality.repeated_ratings(spark, awkward_dir), expected)


def test_duplicate_titles(spark, awkward_dir, rated_movies):
    title_counts = Counter(movie["title"] for movie in rated_movies)
    expected_counts = [(title, n) for title, n in title_counts.items() if n > 1]
    assert_has_rows(quality.duplicate_titles(spark, awkward_dir), expected_counts)
    expected_detail = [
        (movie["movie_id"], movie["title"], movie["genres"], movie["n"])
        for movie in rated_movies
        if movie["title"] is not None and title_counts[movie["title"]] > 1
    ]
    assert_has_rows(quality.duplicate_title_detail(spark, awkward_dir), expected_detail)


def test_genre_vocabulary(spark, awkward_dir, rated_movies):
    genres = groups(explode_genres(rated_movies), "genre")
    expected = [
        (genre, len(group), len(groups(group, "genres")), len(genres))
        for genre, group in genres.items()
    ]
    assert_has_rows(quality.genre_vocabulary(spark, awkward_dir), expected)


def test_catalog_coverage(spark, awkward_dir, rows):
    catalog = by_hand.catalog(awkward_dir)
    rated = groups(rows, "movie_id")
    unrated = [
        (movie, "unrated", catalog[movie]["title"], 0, 0)
        for movie in catalog.keys() - rated
    ]
    unlisted = [
        (
            movie,
            "unlisted",
            None,
            len(rated[movie]),
            len(groups(rated[movie], "user_id")),
        )
        for movie in rated.keys() - catalog
    ]
    assert_has_rows(quality.catalog_coverage(spark, awkward_dir), unrated + unlisted)


def test_ratings_before_release(spark, awkward_dir, rows):
    dated = [row for row in rows if is_finite(row) and row["delay"] is not None]
    expected = []
    for movie, group in groups(dated, "movie_id", "year").items():
        postrelease = [row for row in group if row["delay"] >= 0]
        if prerelease := [row for row in group if row["delay"] < 0]:
            stats = (
                min(row["delay"] for row in prerelease),
                len(prerelease),
                mean(prerelease),
            )
            expected.append(
                (
                    *movie,
                    *stats,
                    len(postrelease),
                    mean(postrelease) if postrelease else None,
                )
            )
    assert_has_rows(quality.prerelease_ratings(spark, awkward_dir), expected)


def test_rating_concentration(spark, awkward_dir, rows):
    history = list(filter(is_finite, rows))
    expected = []
    for entity in ("user", "movie"):
        by_id = groups(history, f"{entity}_id")
        ranked = sorted(by_id, key=lambda id_: (-len(by_id[id_]), id_))
        banded = [
            row | {"band": math.ceil(100 * rank / len(ranked))}
            for rank, id_ in enumerate(ranked, 1)
            for row in by_id[id_]
        ]
        for band, group in groups(banded, "band").items():
            cumulative_share = sum(row["band"] <= band for row in banded) / len(history)
            n_ids = len(groups(group, f"{entity}_id"))
            expected.append(
                (entity, band, n_ids, len(group), mean(group), cumulative_share)
            )
    assert_has_rows(exploration.rating_concentration(spark, awkward_dir), expected)


def test_genre_year_over_year_change(spark, awkward_dir, rows):
    dated = [row for row in rows if is_finite(row) and row["ts"] is not None]
    by_year = groups(dated, "review_year")
    by_genre_year = groups(explode_genres(dated), "genre", "review_year")
    stats = {
        key: (len(group) / len(by_year[key[1]]), mean(group))
        for key, group in by_genre_year.items()
    }
    expected = [
        (
            genre,
            year,
            len(group),
            *stats[genre, year],
            *stats.get((genre, year - 1), (None, None)),
        )
        for (genre, year), group in by_genre_year.items()
    ]
    assert_has_rows(exploration.genre_yearly_change(spark, awkward_dir), expected)
