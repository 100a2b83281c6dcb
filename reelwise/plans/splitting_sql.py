"""Reference SQL queries for the sampling, splitting and split diagnostics jobs."""

from reelwise.plans.shared_sql import (
    EFFECT_KEYS,
    HISTORY_CTE,
    SINGLE_GENRES,
    build_features_cte,
    build_split_ctes,
    build_query,
)

_SPLIT_CTES = f"{HISTORY_CTE},\n{build_split_ctes()}"
_DIMENSIONS = {
    "rating": "CAST(ceil(rating * 2 - 0.5) / 2 AS DECIMAL(38, 1))",
    "movie": "movie_id",
    "user": "user_id",
    "genre": f"unnest({SINGLE_GENRES})",
    "release_year": "release_year",
    "review_date": "review_date",
    "review_delay": "review_delay",
}

STRATIFIED_SAMPLE = build_query(
    _SPLIT_CTES,
    "SELECT user_id, movie_id, rating, ts, stratum FROM first_draw WHERE drawn",
)

HOLDOUT_SPLIT = build_query(
    _SPLIT_CTES,
    """SELECT user_id, movie_id, rating, ts, split, drawn AND split = 'dev' AS sent_back
    FROM first_split""",
)

SENT_BACK_RATINGS = build_query(
    _SPLIT_CTES,
    """SELECT user_id, movie_id, rating, ts,
        user_id NOT IN (SELECT user_id FROM first_draw WHERE NOT drawn) AS lone_user,
        movie_id NOT IN (SELECT movie_id FROM first_draw WHERE NOT drawn) AS lone_movie
    FROM first_split WHERE drawn AND split = 'dev'""",
)

TUNING_SPLIT = build_query(
    _SPLIT_CTES,
    """SELECT *, 'train' AS split FROM train
    UNION ALL SELECT *, 'test' FROM test
    UNION ALL SELECT *, 'holdout' FROM holdout""",
)

SPLIT_BALANCE = build_query(
    _SPLIT_CTES,
    """SELECT stratum, low, high, count(*) AS n_rows, count(*) FILTER (drawn) AS n_drawn,
        count(*) FILTER (split = 'holdout') AS n_holdout,
        avg(rating) FILTER (split = 'dev') AS dev_mean,
        avg(rating) FILTER (split = 'holdout') AS holdout_mean
    FROM first_split GROUP BY stratum, low, high""",
)

UNSEEN_KEY_AUDIT = build_query(
    _SPLIT_CTES,
    build_features_cte("known", "train"),
    build_features_cte("asked", "(SELECT row_number() OVER () AS row_no, * FROM test)"),
    "misses AS ({})".format(
        "\nUNION ALL\n".join(
            f"""SELECT '{name}' AS effect_name, row_no, [CAST({key} AS VARCHAR)] AS key_value
            FROM asked a
            WHERE NOT EXISTS (FROM known k WHERE k.{key} IS NOT DISTINCT FROM a.{key})"""
            for name, key in EFFECT_KEYS.items()
        )
    ),
    f"""SELECT effect_name, (SELECT count(*) FROM test) AS n_test, count(row_no) AS n_unseen_rows,
        count(DISTINCT key_value) AS n_unseen_values
    FROM unnest({list(EFFECT_KEYS)}) names(effect_name) LEFT JOIN misses USING (effect_name)
    GROUP BY effect_name
    UNION ALL
    SELECT 'any', (SELECT count(*) FROM test), count(DISTINCT row_no), NULL FROM misses""",
)

EXPLORATION_SUMMARY = build_query(
    _SPLIT_CTES,
    f"""SELECT split, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
        count(DISTINCT movie_id) AS n_movies, count(DISTINCT [title]) AS n_titles,
        count(DISTINCT [genres]) AS n_combinations,
        len(list_distinct(flatten(list({SINGLE_GENRES})))) AS n_genres
    FROM first_split LEFT JOIN movies USING (movie_id) GROUP BY split""",
)

EXPLORATION_TABLES = build_query(
    _SPLIT_CTES,
    build_features_cte("features", "dev"),
    "\nUNION ALL\n".join(
        f"""SELECT '{name}' AS dimension, CAST(key AS VARCHAR) AS key_value, count(*) AS n,
            avg(rating) AS mean_rating
        FROM (SELECT {key} AS key, rating FROM features) GROUP BY key"""
        for name, key in _DIMENSIONS.items()
    ),
)
