"""Reference SQL queries for the bias model's prediction and recommendation jobs."""

from reelwise.plans.shared_sql import (
    EFFECT_KEYS,
    FULL_MODEL_CTES,
    ID_MODEL_CTES,
    RATING_FEATURES_CTES,
    SCORED_REQUESTS_CTES,
    SINGLE_GENRES,
    build_features_cte,
    build_scoring_cte,
    as_single_variant,
    build_query,
)

SAVED_MODEL_SCORING = build_query(
    SCORED_REQUESTS_CTES, "SELECT request_id, prediction FROM scored"
)

COLD_START_SCORING = build_query(
    SCORED_REQUESTS_CTES,
    """SELECT request_id,
        least(greatest(coalesce(mu, 2.5) + {}, 0), 5) AS prediction, concat_ws(',', {}) AS unseen
    FROM scored""".format(
        " + ".join(f"coalesce(b_{name}, 0)" for name in EFFECT_KEYS),
        ", ".join(
            f"CASE WHEN b_{name} IS NULL THEN '{name}' END" for name in EFFECT_KEYS
        ),
    ),
)

PREDICTION_BREAKDOWN = build_query(
    SCORED_REQUESTS_CTES,
    "SELECT request_id, {}, prediction FROM scored".format(
        ", ".join(f"b_{name} AS {name}_effect" for name in EFFECT_KEYS)
    ),
)

TOP_MOVIES_PER_GENRE = build_query(
    RATING_FEATURES_CTES,
    """entrants AS (
        SELECT movie_id, title, genres, count(*) AS n, avg(rating) AS mean_rating,
               mu + sum(rating - mu) / (count(*) + 5) AS score
        FROM rated, (SELECT avg(rating) AS mu FROM rated) GROUP BY movie_id, title, genres, mu)""",
    f"""SELECT genre, CAST(row_number() OVER (
            PARTITION BY genre ORDER BY round(score, 9) DESC, movie_id) AS INTEGER) AS place,
        movie_id, title, n, mean_rating, score
    FROM (SELECT *, unnest({SINGLE_GENRES}) AS genre FROM entrants)
    WHERE genre <> '(no genres listed)' QUALIFY place <= 10""",
)

RECOMMEND_UNSEEN_MOVIES = build_query(
    FULL_MODEL_CTES,
    build_features_cte(
        "offers",
        "(SELECT movie_id, (SELECT max(ts) FROM history) AS ts FROM model_movie)",
    ),
    """unrated AS (
        SELECT user_id, movie_id, genres, release_year, review_delay
        FROM (FROM model_user, offers) ANTI JOIN history USING (user_id, movie_id))""",
    build_scoring_cte("scored", "model", as_single_variant("unrated")),
    """SELECT user_id, CAST(row_number() OVER (
            PARTITION BY user_id ORDER BY round(prediction, 9) DESC, movie_id) AS INTEGER) AS place,
        movie_id, prediction
    FROM scored WHERE prediction IS NOT NULL QUALIFY place <= 10""",
)

RECOMMENDATION_HIT_RATE = build_query(
    ID_MODEL_CTES,
    "methods(method) AS (VALUES ('effect'), ('popularity'))",
    """targets AS (
        SELECT DISTINCT user_id, movie_id
        FROM rating_feed SEMI JOIN history h USING (user_id)
            ANTI JOIN history USING (user_id, movie_id)
        WHERE isfinite(rating) AND rating >= 4)""",
    """lists AS (
        SELECT method, user_id, movie_id, true AS listed
        FROM (FROM methods, (SELECT DISTINCT user_id FROM targets), model_movie)
            ANTI JOIN history USING (user_id, movie_id)
        QUALIFY row_number() OVER (
            PARTITION BY method, user_id
            ORDER BY CASE method WHEN 'effect' THEN round(effect, 9) ELSE n END DESC, movie_id
        ) <= 10)""",
    """per_user AS (
        SELECT method, user_id, count(listed) AS hits, count(*) AS n_targets
        FROM (FROM methods, targets) LEFT JOIN lists USING (method, user_id, movie_id)
        GROUP BY ALL)""",
    """SELECT method, count(user_id) AS n_users, avg(sign(hits)) AS hit_rate,
        avg(hits / 10) AS mean_precision, avg(hits / n_targets) AS mean_recall
    FROM methods LEFT JOIN per_user USING (method) GROUP BY method""",
)
