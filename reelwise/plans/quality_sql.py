"""Reference SQL queries for the data profiling and quality jobs."""

from reelwise.plans.shared_sql import (
    HISTORY_CTE,
    RATING_FEATURES_CTES,
    SINGLE_GENRES,
    build_features_cte,
    build_query,
)

_COLUMN_TYPES = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "rating": "double",
    "ts": "bigint",
    "title": "string",
    "genres": "string",
}
_RATED_MOVIES_CTE = """rated_movies AS (
    SELECT movie_id, title, genres, count(*) AS n_ratings
    FROM ratings LEFT JOIN movies USING (movie_id) GROUP BY ALL)"""

COLUMN_PROFILE = build_query(
    """joined AS (
        SELECT * REPLACE (CASE WHEN NOT isnan(rating) THEN rating END AS rating)
        FROM ratings LEFT JOIN movies USING (movie_id))""",
    "\nUNION ALL\n".join(
        f"""SELECT {ordinal} AS ordinal, '{name}' AS column_name, '{data_type}' AS data_type,
            count(*) AS n_rows, count(*) - count({name}) AS n_missing,
            count(DISTINCT [{name}]) AS n_distinct
        FROM joined"""
        for ordinal, (name, data_type) in enumerate(_COLUMN_TYPES.items(), start=1)
    ),
)

RATING_QUALITY_AUDIT = build_query(
    build_features_cte("joined", "ratings"),
    """counts AS (
        SELECT count(*) AS n_rows,
            count(*) FILTER (isfinite(rating) IS NOT TRUE) AS missing_rating,
            count(*) FILTER (isfinite(rating) AND NOT list_contains(range(11), rating * 2))
                AS off_scale,
            count(*) FILTER (ts IS NULL) AS missing_ts,
            count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM movies)) AS unknown_movie,
            count(*) FILTER (release_year IS NULL) AS no_release_year,
            count(*) FILTER (review_delay < 0) AS before_release,
            count(*) - count(DISTINCT (user_id, movie_id, rating, ts)) AS exact_repeat,
            count(*) - count(DISTINCT (user_id, movie_id)) AS repeated_pair
        FROM joined)""",
    """SELECT check_name, n_failed, n_rows
    FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME check_name VALUE n_failed)""",
)

DISTINCT_RATINGS = "SELECT *, count(*) AS n_copies FROM ratings GROUP BY ALL"

REPEATED_RATINGS = build_query(
    HISTORY_CTE,
    """SELECT user_id, movie_id, count(*) AS n_rows, count(DISTINCT (rating, ts)) AS n_distinct,
        first(rating ORDER BY ts NULLS FIRST, rating) AS first_rating,
        last(rating ORDER BY ts NULLS FIRST, rating) AS last_rating
    FROM history GROUP BY ALL HAVING count(*) > 1""",
)

DUPLICATE_TITLES = build_query(
    _RATED_MOVIES_CTE,
    "SELECT title, count(*) AS n_movies FROM rated_movies GROUP BY title HAVING count(*) > 1",
)

DUPLICATE_TITLE_DETAIL = build_query(
    _RATED_MOVIES_CTE,
    """SELECT * FROM rated_movies WHERE title IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY title) > 1""",
)

GENRE_VOCABULARY = build_query(
    _RATED_MOVIES_CTE,
    f"""SELECT genre, count(*) AS n_movies, count(DISTINCT genres) AS n_combinations,
        count(*) OVER () AS vocabulary_size
    FROM (SELECT genres, unnest({SINGLE_GENRES}) AS genre FROM rated_movies) GROUP BY genre""",
)

CATALOG_COVERAGE = """SELECT movie_id, 'unlisted' AS status, CAST(NULL AS VARCHAR) AS title,
        count(*) AS n_ratings, count(DISTINCT user_id) AS n_users
    FROM ratings ANTI JOIN movies USING (movie_id) GROUP BY movie_id
    UNION ALL
    SELECT movie_id, 'unrated', title, 0, 0 FROM movies ANTI JOIN ratings USING (movie_id)"""

PRERELEASE_RATINGS = build_query(
    RATING_FEATURES_CTES,
    """SELECT movie_id, release_year, min(review_delay) AS min_delay,
        count(*) FILTER (review_delay < 0) AS n_before,
        avg(rating) FILTER (review_delay < 0) AS mean_before,
        count(*) FILTER (review_delay >= 0) AS n_after,
        avg(rating) FILTER (review_delay >= 0) AS mean_after
    FROM rated GROUP BY movie_id, release_year HAVING min(review_delay) < 0""",
)
