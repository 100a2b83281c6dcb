"""Reference SQL for item-based collaborative filtering."""

from reelwise.plans.shared_sql import (
    ID_EFFECTS,
    ID_MODEL_CTES,
    build_scoring_cte,
    as_single_variant,
    build_query,
)

_NEIGHBOUR_CTES = f"""{ID_MODEL_CTES},
opinions AS MATERIALIZED (
    SELECT user_id, movie_id, avg(residual) AS residual FROM model_2 GROUP BY ALL),
norms AS (
    SELECT movie_id, sqrt(sum(residual * residual)) AS norm
    FROM opinions GROUP BY ALL HAVING norm > 1e-12),
products AS (
    SELECT a.movie_id, b.movie_id AS neighbour_id, count(*) AS n_common,
           sum(a.residual * b.residual) AS dot
    FROM opinions a JOIN opinions b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY ALL HAVING count(*) >= 5),
neighbours AS (
    SELECT p.movie_id, neighbour_id, n_common, dot / (a.norm * b.norm) AS similarity,
           CAST(row_number() OVER (
               PARTITION BY p.movie_id ORDER BY round(similarity, 9) DESC, neighbour_id
           ) AS INTEGER) AS place
    FROM products p JOIN norms a ON a.movie_id = p.movie_id
        JOIN norms b ON b.movie_id = p.neighbour_id
    WHERE dot > 0 QUALIFY place <= 10)"""

SIMILAR_MOVIES = build_query(
    _NEIGHBOUR_CTES,
    "SELECT movie_id, place, neighbour_id, n_common, similarity FROM neighbours",
)

NEIGHBOUR_PREDICTIONS = build_query(
    _NEIGHBOUR_CTES,
    build_scoring_cte(
        "scored", "model", as_single_variant("score_requests"), ID_EFFECTS
    ),
    """adjustments AS (
        SELECT request_id, CAST(count(*) AS INTEGER) AS n_neighbours,
               sum(similarity * residual) / (1 + sum(similarity)) AS adjustment
        FROM score_requests r JOIN neighbours USING (movie_id)
            JOIN opinions o ON o.user_id = r.user_id AND o.movie_id = neighbour_id
        GROUP BY request_id)""",
    """SELECT request_id, coalesce(n_neighbours, 0) AS n_neighbours,
        mu + coalesce(b_movie, 0) + coalesce(b_user, 0) + coalesce(adjustment, 0) AS prediction
    FROM scored LEFT JOIN adjustments USING (request_id)""",
)
