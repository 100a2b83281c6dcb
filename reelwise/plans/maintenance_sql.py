"""Reference SQL queries for the first run of each incremental load."""

from reelwise.plans.shared_sql import (
    HISTORY_CTE,
    NEW_RATINGS_CTE,
    PARSED_LINES_CTES,
    PARSED_MOVIES_CTES,
    build_fit_ctes,
    as_single_variant,
    build_query,
)

MERGE_RATING_FEED = build_query(
    HISTORY_CTE,
    """candidates AS (
        SELECT *, 'history' AS origin FROM history
        UNION ALL BY NAME SELECT *, 'feed' AS origin FROM rating_feed)""",
    """SELECT user_id, movie_id, rating, ts, origin FROM candidates
    QUALIFY isfinite(rating) AND 1 = row_number() OVER (
        PARTITION BY user_id, movie_id
        ORDER BY ts DESC NULLS LAST, origin = 'feed' DESC, event_id DESC, rating DESC)""",
)

MERGE_CATALOG_LINES = build_query(
    PARSED_MOVIES_CTES,
    """SELECT movie_id, coalesce(e.title, m.title) AS title, coalesce(e.genres, m.genres) AS genres,
        CASE WHEN m.movie_id IS NULL THEN 'inserted'
             WHEN e.movie_id IS NULL THEN 'untouched'
             WHEN e.title = m.title AND e.genres = m.genres THEN 'unchanged'
             ELSE 'updated' END AS outcome
    FROM movies m FULL JOIN exported_movies e USING (movie_id)""",
)

APPEND_NEW_RATINGS = build_query(
    PARSED_LINES_CTES,
    "SELECT * FROM exported_ratings EXCEPT SELECT user_id, movie_id, rating, ts FROM ratings",
)

REFRESH_MOVIE_EFFECTS = build_query(
    HISTORY_CTE,
    NEW_RATINGS_CTE,
    "together AS (SELECT * FROM history UNION ALL BY NAME SELECT * FROM new_ratings)",
    build_fit_ctes("earlier", as_single_variant("history"), ["movie"]),
    build_fit_ctes("later", as_single_variant("together"), ["movie"]),
    """SELECT movie_id, coalesce(b.n, 0) AS n_before, b.effect AS effect_before,
        a.n AS n_after, a.effect AS effect_after
    FROM later_movie a LEFT JOIN earlier_movie b USING (movie_id)""",
)
