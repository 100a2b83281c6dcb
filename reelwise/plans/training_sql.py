"""Reference SQL queries for the single-pass training jobs."""

from reelwise.plans.shared_sql import (
    EFFECT_KEYS,
    FULL_MODEL_CTES,
    RATING_FEATURES_CTES,
    SINGLE_GENRES,
    build_fit_ctes,
    as_single_variant,
    build_query,
)

_ALL_EFFECTS_CTE = """all_effects AS (
    SELECT 'mu' AS effect_name, CAST(NULL AS VARCHAR) AS key_value, count(*) AS n,
           avg(rating) AS effect
    FROM history{})""".format(
    "".join(
        f"\n    UNION ALL SELECT '{name}', CAST({key} AS VARCHAR), n, effect FROM model_{name}"
        for name, key in EFFECT_KEYS.items()
    )
)

PLAIN_EFFECTS = build_query(
    RATING_FEATURES_CTES,
    build_fit_ctes("model", as_single_variant("rated"), lam="0"),
    _ALL_EFFECTS_CTE,
    """SELECT * REPLACE (CASE WHEN abs(effect) < 1e-9 THEN 0 ELSE effect END AS effect)
    FROM all_effects""",
)

REGULARIZED_EFFECTS = build_query(
    FULL_MODEL_CTES, _ALL_EFFECTS_CTE, "SELECT * FROM all_effects"
)

SINGLE_GENRE_EFFECTS = build_query(
    FULL_MODEL_CTES,
    f"""SELECT genre, count(*) AS n, sum(residual) / (count(*) + 5) AS effect
    FROM (SELECT unnest({SINGLE_GENRES}) AS genre, residual FROM model_2) GROUP BY genre""",
)
