"""Reference SQL for the end-to-end analysis."""

from reelwise.plans.selection_sql import build_tuning_ctes
from reelwise.plans.shared_sql import PARSED_LINES_CTES, PARSED_MOVIES_CTES, build_query

FULL_ANALYSIS_RUN = build_query(
    PARSED_LINES_CTES,
    PARSED_MOVIES_CTES,
    build_tuning_ctes("exported_ratings", "exported_movies"),
    """SELECT * FROM leaderboard
    UNION ALL SELECT 8, 'Hold-out', lam, holdout_rmse, n_scored FROM final_score""",
)

RUN_FIGURES = build_query(
    PARSED_LINES_CTES,
    PARSED_MOVIES_CTES,
    build_tuning_ctes("exported_ratings", "exported_movies"),
    """SELECT (SELECT count(reason) FROM judged_lines) AS n_rejected,
        (SELECT count(*) FROM dev) AS n_dev, n_holdout, lam, tuning_rmse, holdout_rmse
    FROM final_score""",
)
