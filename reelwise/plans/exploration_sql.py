"""Reference SQL queries for the exploratory jobs."""

from reelwise.plans.shared_sql import (
    HISTORY_CTE,
    NEAREST_WEEK,
    RATING_FEATURES_CTES,
    SINGLE_GENRES,
    build_query,
)

_GENRE_ROWS_CTE = (
    f"genre_rows AS (SELECT *, unnest({SINGLE_GENRES}) AS genre FROM rated)"
)
_GENRE_SUMMARY_CTE = """genre_summary AS (
    SELECT genre, count(*) AS n, avg(rating) AS mean_rating, stddev_samp(rating) AS sd,
           stddev_samp(rating) / sqrt(count(*)) AS se
    FROM genre_rows GROUP BY genre)"""

RATING_SUMMARY = build_query(
    HISTORY_CTE,
    """SELECT count(*) AS n, avg(rating) AS mean_rating, stddev_samp(rating) AS sd,
        min(rating) AS min_rating, quantile_cont(rating, 0.25) AS q1,
        quantile_cont(rating, 0.5) AS q2, quantile_cont(rating, 0.75) AS q3,
        max(rating) AS max_rating, avg(CAST(rating = floor(rating) AS DOUBLE)) AS whole_share
    FROM history""",
)

MOVIE_MEAN_RATING = build_query(
    RATING_FEATURES_CTES,
    "SELECT movie_id, title, count(*) AS n, avg(rating) AS mean_rating FROM rated GROUP BY ALL",
)

USER_RATING_STATS = build_query(
    HISTORY_CTE,
    """SELECT user_id, count(*) AS n, count(DISTINCT movie_id) AS n_movies,
        avg(rating) AS mean_rating
    FROM history GROUP BY user_id""",
)

GENRE_STATS = build_query(
    RATING_FEATURES_CTES,
    _GENRE_ROWS_CTE,
    _GENRE_SUMMARY_CTE,
    """SELECT genre, CAST(row_number() OVER (ORDER BY n DESC, genre) AS INTEGER) AS place,
        n, mean_rating, sd, se
    FROM genre_summary""",
)

GENRE_ERROR_BARS = build_query(
    RATING_FEATURES_CTES,
    _GENRE_ROWS_CTE,
    _GENRE_SUMMARY_CTE,
    """SELECT genre,
        CAST(row_number() OVER (ORDER BY round(mean_rating, 9), genre) AS INTEGER) AS place,
        mean_rating, mean_rating - 2 * se AS low, mean_rating + 2 * se AS high
    FROM genre_summary WHERE genre <> '(no genres listed)'""",
)

GENRE_RATINGS_EXTRACT = """SELECT user_id, movie_id, rating, ts, title, genres
    FROM ratings JOIN movies USING (movie_id) WHERE contains('|' || genres || '|', '|Noir|')"""

GENRE_COMBINATION_STATS = build_query(
    RATING_FEATURES_CTES,
    """SELECT genres, count(*) AS n, count(DISTINCT movie_id) AS n_movies,
        count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
    FROM rated GROUP BY genres""",
)

GENRE_YEARLY_CHANGE = build_query(
    RATING_FEATURES_CTES,
    _GENRE_ROWS_CTE,
    """yearly AS (
        SELECT genre, review_year, count(*) AS n, count(*) / any_value(n_in_year) AS share,
               avg(rating) AS mean_rating
        FROM genre_rows JOIN (SELECT review_year, count(*) AS n_in_year FROM rated GROUP BY ALL)
            USING (review_year)
        GROUP BY genre, review_year)""",
    """SELECT y.*, p.share AS previous_share, p.mean_rating AS previous_mean
    FROM yearly y LEFT JOIN yearly p ON p.genre = y.genre AND p.review_year = y.review_year - 1""",
)

RELEASE_YEAR_STATS = build_query(
    RATING_FEATURES_CTES,
    """SELECT release_year, count(*) AS n, log10(count(*)) AS log10_n,
        count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating
    FROM rated GROUP BY release_year""",
)

REVIEW_DATE_STATS = build_query(
    RATING_FEATURES_CTES,
    "SELECT review_date, count(*) AS n, avg(rating) AS mean_rating FROM rated GROUP BY review_date",
)

REVIEW_WEEK_STATS = build_query(
    RATING_FEATURES_CTES,
    f"""SELECT review_week, count(*) AS n, avg(rating) AS mean_rating,
        count(*) FILTER (year(review_week) <> review_year) AS n_year_shifted
    FROM (SELECT *, {NEAREST_WEEK} AS review_week FROM rated) GROUP BY review_week""",
)

REVIEW_DELAY_STATS = build_query(
    RATING_FEATURES_CTES,
    """SELECT review_delay, count(*) AS n, log10(count(*)) AS log10_n, avg(rating) AS mean_rating
    FROM rated GROUP BY review_delay""",
)

RATING_CONCENTRATION = build_query(
    HISTORY_CTE,
    """ids AS (
        SELECT 'user' AS side, user_id AS id, count(*) AS n, sum(rating) AS total
        FROM history GROUP BY user_id
        UNION ALL
        SELECT 'movie', movie_id, count(*), sum(rating) FROM history GROUP BY movie_id)""",
    """banded AS (
        SELECT *, CAST(ceil(100 * row_number() OVER (PARTITION BY side ORDER BY n DESC, id)
                            / count(*) OVER (PARTITION BY side)) AS INTEGER) AS percent_band
        FROM ids)""",
    """SELECT side, percent_band, count(*) AS n_ids, CAST(sum(n) AS BIGINT) AS n_ratings,
        sum(total) / sum(n) AS mean_rating,
        sum(sum(n)) OVER (PARTITION BY side ORDER BY percent_band)
            / (SELECT count(*) FROM history) AS cumulative_share
    FROM banded GROUP BY side, percent_band""",
)
