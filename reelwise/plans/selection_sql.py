"""Reference SQL queries for the tuning and model selection jobs."""

from reelwise.plans.shared_sql import (
    HISTORY_CTE,
    ID_EFFECTS,
    NEAREST_WEEK,
    NEW_RATINGS_CTE,
    RATING_FEATURES_CTES,
    RMSE,
    build_features_cte,
    build_fit_ctes,
    build_scoring_cte,
    as_single_variant,
    build_split_ctes,
    build_query,
)


def build_tuning_ctes(
    ratings_table: str = "history", movies_table: str = "movies"
) -> str:
    """Build the tuning CTEs, including ``sweep``, ``leaderboard`` and ``final_score``."""
    return ",\n".join(
        [
            build_split_ctes(ratings_table),
            build_features_cte("train_rows", "train", movies_table),
            build_features_cte("test_rows", "test", movies_table),
            build_features_cte("dev_rows", "dev", movies_table),
            build_features_cte("weekly_rows", "holdout", movies_table, NEAREST_WEEK),
            "grid AS (SELECT CAST(k AS INTEGER) AS variant, 4 + k / 20 AS lam FROM range(41) g(k))",
            build_fit_ctes("shrunk", "grid, train_rows", lam="lam"),
            build_scoring_cte("swept", "shrunk", "(FROM grid, test_rows)"),
            f"""sweep AS MATERIALIZED (
                SELECT variant AS grid_step, lam, {RMSE} AS rmse, count(prediction) AS n_scored
                FROM grid LEFT JOIN swept USING (variant, lam) GROUP BY variant, lam)""",
            "best AS MATERIALIZED (SELECT * FROM sweep ORDER BY rmse NULLS LAST, lam LIMIT 1)",
            build_fit_ctes("plain", as_single_variant("train_rows"), lam="0"),
            build_scoring_cte("plain_scores", "plain", as_single_variant("test_rows")),
            """steps(step, model) AS (VALUES
                (1, 'Naive Prediction (Average)'), (2, '+ Movie Effect'), (3, '+ User Effect'),
                (4, '+ Genre Combination Effect'), (5, '+ Release Year Effect'),
                (6, '+ Review Delay Effect'))""",
            f"""leaderboard AS (
                SELECT step, model, CAST(0 AS DOUBLE) AS lam, {RMSE} AS rmse,
                       count(prediction) AS n_scored
                FROM steps LEFT JOIN (
                    SELECT rating, unnest(range(1, 7)) AS step, unnest([
                        mu, mu + b_movie, mu + b_movie + b_user, mu + b_movie + b_user + b_genres,
                        mu + b_movie + b_user + b_genres + b_year, prediction]) AS prediction
                    FROM plain_scores) USING (step)
                GROUP BY step, model
                UNION ALL SELECT 7, '+ Regularized', lam, rmse, n_scored FROM best)""",
            build_fit_ctes(
                "refit",
                as_single_variant("dev_rows"),
                lam="(SELECT lam FROM best)",
                mu="(SELECT avg(rating) FROM train)",
            ),
            build_scoring_cte("final_rows", "refit", as_single_variant("weekly_rows")),
            f"""final_score AS (
                SELECT (SELECT lam FROM best) AS lam, (SELECT avg(rating) FROM train) AS mu,
                       (SELECT rmse FROM best) AS tuning_rmse, {RMSE} AS holdout_rmse,
                       count(*) AS n_holdout, count(prediction) AS n_scored,
                       {RMSE} < 0.8649 AS meets_goal
                FROM final_rows)""",
        ]
    )


LAMBDA_SWEEP = build_query(
    HISTORY_CTE,
    build_tuning_ctes(),
    "SELECT *, rmse IS NOT NULL AND lam = (SELECT lam FROM best) AS is_best FROM sweep",
)

MODEL_LEADERBOARD = build_query(
    HISTORY_CTE,
    build_tuning_ctes(),
    "SELECT step, model, rmse, n_scored FROM leaderboard",
)

HOLDOUT_EVALUATION = build_query(
    HISTORY_CTE, build_tuning_ctes(), "SELECT * FROM final_score"
)

HOLDOUT_PREDICTIONS = build_query(
    HISTORY_CTE,
    build_tuning_ctes(),
    """SELECT user_id, movie_id, rating, ts, genres, release_year, review_date, review_delay,
        prediction
    FROM final_rows""",
)

FINAL_FIT_VARIANTS = build_query(
    HISTORY_CTE,
    build_split_ctes(),
    build_features_cte("dev_rows", "dev"),
    build_features_cte("daily_rows", "holdout"),
    build_features_cte("weekly_rows", "holdout", date=NEAREST_WEEK),
    """variants(variant, full_chain, dev_mean, daily_dates) AS (VALUES
        ('original', false, false, false), ('full_chain', true, false, false),
        ('dev_mean', false, true, false), ('daily_dates', false, false, true),
        ('all_three', true, true, true))""",
    """means AS (
        SELECT (SELECT avg(rating) FROM dev) AS of_dev,
               (SELECT avg(rating) FROM train) AS of_train)""",
    build_fit_ctes(
        "model",
        "variants, means, dev_rows",
        mu="CASE WHEN dev_mean THEN of_dev ELSE of_train END",
        delay_after_year="full_chain",
    ),
    build_scoring_cte(
        "scored",
        "model",
        """(FROM variants, daily_rows WHERE daily_dates
        UNION ALL FROM variants, weekly_rows WHERE NOT daily_dates)""",
    ),
    f"""SELECT variant, count(prediction) AS n_scored, {RMSE} AS rmse
    FROM variants LEFT JOIN scored USING (variant) GROUP BY variant""",
)

CROSS_VALIDATED_LAMBDA = build_query(
    RATING_FEATURES_CTES,
    """folded AS MATERIALIZED (
        SELECT *, CAST('0x' || md5(concat_ws(':', 'fold:1', user_id, movie_id))[:8] AS BIGINT) % 5
                  AS own_fold
        FROM rated)""",
    """trials AS (
        SELECT k AS variant, 4 + (k // 5) / 2 AS lam, CAST(k % 5 AS INTEGER) AS fold
        FROM range(25) t(k))""",
    build_fit_ctes("model", "trials JOIN folded ON own_fold <> fold", lam="lam"),
    build_scoring_cte(
        "scored", "model", "(FROM trials JOIN folded ON own_fold = fold)"
    ),
    f"""SELECT lam, fold, count(prediction) AS n_scored, {RMSE} AS rmse
    FROM trials LEFT JOIN scored USING (lam, fold) GROUP BY lam, fold""",
)

YEARLY_BACKTEST = build_query(
    RATING_FEATURES_CTES,
    """years AS (
        SELECT DISTINCT review_year AS variant FROM rated
        WHERE review_year > (SELECT min(review_year) FROM rated))""",
    build_fit_ctes("model", "years JOIN rated ON review_year < variant", ID_EFFECTS),
    build_scoring_cte(
        "scored",
        "model",
        "(FROM years JOIN rated ON review_year = variant)",
        ID_EFFECTS,
    ),
    f"""SELECT review_year, n_train, count(*) AS n_test, count(prediction) AS n_scored,
        {RMSE} AS rmse,
        sqrt(avg(pow(rating - mu, 2)) FILTER (prediction IS NOT NULL)) AS mean_only_rmse
    FROM scored JOIN (SELECT variant, count(*) AS n_train FROM model_0 GROUP BY ALL) USING (variant)
    GROUP BY review_year, n_train""",
)

PER_EFFECT_LAMBDA_SEARCH = build_query(
    HISTORY_CTE,
    NEW_RATINGS_CTE,
    """pairs AS (
        SELECT lam_movie * 100 + lam_user AS variant, *
        FROM unnest([0, 2, 5, 10, 20]) m(lam_movie), unnest([0, 2, 5, 10, 20]) u(lam_user))""",
    build_fit_ctes("model", "pairs, history", ID_EFFECTS, lam="lam_{effect}"),
    build_scoring_cte("scored", "model", "(FROM pairs, new_ratings)", ID_EFFECTS),
    f"""errors AS (
        SELECT lam_movie, lam_user, count(prediction) AS n_scored, {RMSE} AS rmse
        FROM pairs LEFT JOIN scored USING (lam_movie, lam_user) GROUP BY lam_movie, lam_user)""",
    """SELECT *, rmse IS NOT NULL
        AND row_number() OVER (ORDER BY rmse NULLS LAST, lam_movie, lam_user) = 1 AS is_best
    FROM errors""",
)
