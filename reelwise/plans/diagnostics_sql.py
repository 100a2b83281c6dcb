"""Reference SQL for model diagnostics on new ratings."""

from reelwise.plans.shared_sql import (
    EFFECT_KEYS,
    FULL_MODEL_CTES,
    NEW_RATINGS_CTE,
    RATING_FEATURES_CTES,
    RMSE,
    SCORED_EVENTS_CTES,
    SINGLE_GENRES,
    build_features_cte,
    build_fit_ctes,
    build_scoring_cte,
    as_single_variant,
    build_query,
)

EFFECT_ABLATION = build_query(
    RATING_FEATURES_CTES,
    NEW_RATINGS_CTE,
    build_features_cte("fresh", "new_ratings"),
    f"variants AS (SELECT unnest({['none', *EFFECT_KEYS]}) AS variant)",
    build_fit_ctes(
        "model",
        "variants, rated",
        lam="CASE WHEN variant = '{effect}' THEN CAST('inf' AS DOUBLE) ELSE 5 END",
    ),
    build_scoring_cte("scored", "model", "(FROM variants, fresh)"),
    f"""SELECT variant AS left_out, count(prediction) AS n_scored, {RMSE} AS rmse
    FROM variants LEFT JOIN scored USING (variant) GROUP BY variant""",
)

GENRE_MODEL_COMPARISON = build_query(
    SCORED_EVENTS_CTES,
    "residuals AS (SELECT * FROM model_2 LEFT JOIN movies USING (movie_id))",
    f"genre_rows AS (SELECT *, unnest({SINGLE_GENRES}) AS genre FROM residuals)",
    """by_combination AS (
        SELECT genres, sum(residual) / (count(*) + 5) AS bias FROM residuals GROUP BY ALL)""",
    """by_genre AS (
        SELECT genre, sum(residual) / (count(*) + 5) AS bias FROM genre_rows GROUP BY ALL)""",
    """by_taste AS (
        SELECT user_id, genre, sum(residual) / (count(*) + 5) AS bias
        FROM genre_rows GROUP BY ALL)""",
    "known AS (FROM scored LEFT JOIN movies USING (movie_id) WHERE prediction IS NOT NULL)",
    f"""genre_terms AS (
        SELECT event_id, avg(coalesce(g.bias, 0)) AS shared, avg(coalesce(t.bias, 0)) AS own
        FROM (SELECT event_id, user_id, unnest({SINGLE_GENRES}) AS genre FROM known)
            LEFT JOIN by_genre g USING (genre) LEFT JOIN by_taste t USING (user_id, genre)
        GROUP BY event_id)""",
    """models(model) AS (VALUES ('none'), ('combination'), ('single'), ('user_single'))""",
    """predictions AS (
        SELECT model, rating, prediction + coalesce(CASE model
            WHEN 'combination' THEN c.bias WHEN 'single' THEN shared WHEN 'user_single' THEN own
            END, 0) AS prediction
        FROM models, known k LEFT JOIN genre_terms USING (event_id)
            LEFT JOIN by_combination c ON k.genres IS NOT DISTINCT FROM c.genres)""",
    f"""SELECT model, count(prediction) AS n_scored, {RMSE} AS rmse
    FROM models LEFT JOIN predictions USING (model) GROUP BY model""",
)

ERROR_BY_SUPPORT = build_query(
    SCORED_EVENTS_CTES,
    f"""SELECT CAST(coalesce(floor(log10(n_user)) + 1, 0) AS INTEGER) AS user_band,
        CAST(coalesce(floor(log10(n_movie)) + 1, 0) AS INTEGER) AS movie_band,
        count(*) AS n, avg(rating) AS mean_rating, avg(prediction) AS mean_prediction,
        {RMSE} AS rmse
    FROM (SELECT * REPLACE (mu + coalesce(b_movie, 0) + coalesce(b_user, 0) AS prediction)
          FROM scored)
    GROUP BY ALL""",
)

PREDICTION_CALIBRATION = build_query(
    FULL_MODEL_CTES,
    NEW_RATINGS_CTE,
    build_features_cte("fresh", "new_ratings"),
    build_scoring_cte("scored", "model", as_single_variant("fresh")),
    f"""SELECT CAST(floor(4 * prediction) AS INTEGER) AS bin, count(*) AS n,
        avg(prediction) AS mean_prediction, avg(rating) AS mean_rating, {RMSE} AS rmse
    FROM scored WHERE prediction IS NOT NULL GROUP BY ALL""",
)
