"""Common table expressions (CTEs) shared by the reference SQL queries, in the DuckDB dialect."""

from __future__ import annotations

from collections.abc import Iterable

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
TRIMMED_TITLE = (
    f"regexp_replace(title, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"
)
RELEASE_YEAR = (
    rf"TRY_CAST(regexp_extract({TRIMMED_TITLE}, ' \( *(-?[0-9]+) *\)$', 1) AS INTEGER)"
)
NEAREST_DAY = "CAST(make_timestamp((ts + 43200) * 1000000) AS DATE)"
# Add half a week and truncate to Sunday. SQL weeks start on Monday, hence the one-day offset.
NEAREST_WEEK = (
    "(CAST(date_trunc('week', make_timestamp((ts + 388800) * 1000000)) AS DATE) - 1)"
)
SINGLE_GENRES = "list_distinct(regexp_extract_all(genres, '[^|]+'))"
RMSE = "sqrt(avg(pow(rating - prediction, 2)))"

HISTORY_CTE = "history AS (SELECT * FROM ratings WHERE isfinite(rating))"
NEW_RATINGS_CTE = """new_ratings AS (
    SELECT DISTINCT event_id, user_id, movie_id, rating, ts, received_at
    FROM rating_feed WHERE isfinite(rating))"""

VALIDATED_LINES_CTE = r"""judged_lines AS (
    SELECT *, CASE
        WHEN trim(line, ' ') = '' THEN 'blank'
        WHEN len(f) <> 4 THEN 'field_count'
        WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'bad_id'
        WHEN NOT regexp_full_match(f[2], '[0-9]{1,18}') THEN 'bad_id'
        WHEN NOT regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?') THEN 'bad_rating'
        WHEN TRY_CAST(f[3] AS DOUBLE) > 5 OR TRY_CAST(f[3] AS DOUBLE) % 0.5 <> 0 THEN 'off_scale'
        WHEN NOT regexp_full_match(f[4], '[0-9]{1,10}') THEN 'bad_time' END AS reason
    FROM (SELECT *, [trim(field, ' ') FOR field IN string_split(line, '::')] AS f
          FROM rating_lines))"""
PARSED_LINES_CTES = f"""{VALIDATED_LINES_CTE},
parsed_lines AS (
    SELECT line_id, file_name, TRY_CAST(f[1] AS BIGINT) AS user_id,
           TRY_CAST(f[2] AS BIGINT) AS movie_id, TRY_CAST(f[3] AS DOUBLE) AS rating,
           TRY_CAST(f[4] AS BIGINT) AS ts
    FROM judged_lines WHERE reason IS NULL),
exported_ratings AS (SELECT user_id, movie_id, rating, ts FROM parsed_lines)"""
PARSED_MOVIES_CTES = """parsed_movies AS (
    SELECT line_id,
           CASE WHEN regexp_full_match(f[1], ' *[0-9]{1,18} *')
                THEN TRY_CAST(f[1] AS BIGINT) END AS movie_id,
           coalesce(f[2], '') AS title, coalesce(array_to_string(f[3:], '::'), '') AS genres
    FROM (SELECT line_id, string_split(line, '::') AS f FROM movie_lines)),
exported_movies AS (
    SELECT movie_id, title, genres FROM parsed_movies WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_id DESC) = 1)"""


def build_query(*parts: str) -> str:
    """Build a query from a sequence of CTEs followed by the final ``SELECT``."""
    *ctes, select = parts
    return "WITH " + ",\n".join(ctes) + "\n" + select


def build_features_cte(
    name: str, source: str, movies_table: str = "movies", date: str = NEAREST_DAY
) -> str:
    """Build the CTE ``name``, which adds title, genres and date features to ``source``."""
    return f"""{name} AS MATERIALIZED (
    SELECT *, {date} AS review_date, CAST(year({date}) AS INTEGER) AS review_year,
           TRY_CAST(year({date}) - release_year AS INTEGER) AS review_delay
    FROM {source} LEFT JOIN (SELECT *, {RELEASE_YEAR} AS release_year FROM {movies_table})
        USING (movie_id))"""


RATING_FEATURES_CTES = f"{HISTORY_CTE},\n{build_features_cte('rated', 'history')}"


def drawn(name: str, source: str, salt: str, denominator: int) -> str:
    """Build the CTEs for a stratified sample of 1/``denominator`` of ``source``.

    The CTE ``name`` has every row with its ``stratum``, the stratum bounds and a ``drawn`` flag
    that marks the sampled rows.
    """
    return f"""{name}_breaks AS MATERIALIZED (
    SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS breaks
    FROM {source}),
{name} AS MATERIALIZED (
    SELECT * EXCLUDE (breaks), breaks[stratum] AS low,
           coalesce(breaks[stratum + 1], breaks[1]) AS high,
           row_number() OVER (
               PARTITION BY stratum
               ORDER BY md5(concat_ws(':', '{salt}:1', user_id, movie_id, ts)), rating
           ) <= ceil(count(*) OVER (PARTITION BY stratum) / {denominator}) AS drawn
    FROM (SELECT user_id, movie_id, rating, ts, breaks,
                 CAST(greatest(len([b FOR b IN breaks IF b < rating]), 1) AS INTEGER) AS stratum
          FROM {source}, {name}_breaks))"""


def build_split_ctes(source: str = "history") -> str:
    """Build the CTEs ``first_split``, its subsets ``dev``/``holdout``, and ``train``/``test``."""
    columns = "user_id, movie_id, rating, ts"
    return f"""{drawn("first_draw", source, "holdout", 10)},
first_split AS MATERIALIZED (
    SELECT *, CASE WHEN drawn
                    AND user_id IN (SELECT user_id FROM first_draw WHERE NOT drawn)
                    AND movie_id IN (SELECT movie_id FROM first_draw WHERE NOT drawn)
                   THEN 'holdout' ELSE 'dev' END AS split
    FROM first_draw),
dev AS (SELECT {columns} FROM first_split WHERE split = 'dev'),
holdout AS (SELECT {columns} FROM first_split WHERE split = 'holdout'),
{drawn("second_draw", "dev", "tune", 5)},
train AS (SELECT {columns} FROM second_draw WHERE NOT drawn),
test AS (SELECT {columns} FROM second_draw WHERE drawn)"""


EFFECT_KEYS = {
    "movie": "movie_id",
    "user": "user_id",
    "genres": "genres",
    "year": "release_year",
    "delay": "review_delay",
}
ID_EFFECTS = ("movie", "user")


def build_fit_ctes(
    name: str,
    source: str,
    effects: Iterable[str] = EFFECT_KEYS,
    lam: str = "5",
    mu: str = "avg(rating) OVER (PARTITION BY variant)",
    delay_after_year: str = "false",
) -> str:
    """Build the CTEs ``<name>_mu`` and ``<name>_<effect>``, fitting one model per ``variant``.

    ``lam`` can vary by variant and, via the ``{effect}`` placeholder, by effect.
    """
    ctes = [
        f"""{name}_0 AS MATERIALIZED (
    SELECT *, rating - mu AS residual FROM (SELECT *, {mu} AS mu FROM {source}))""",
        f"{name}_mu AS (SELECT variant, any_value(mu) AS mu FROM {name}_0 GROUP BY variant)",
    ]
    for step, effect in enumerate(effects):
        key = EFFECT_KEYS[effect]
        should_subtract = delay_after_year if effect == "year" else "true"
        ctes.append(f"""{name}_{effect} AS MATERIALIZED (
    SELECT variant, {key}, count(*) AS n,
           sum(residual) / (count(*) + any_value({lam.format(effect=effect)})) AS effect
    FROM {name}_{step} GROUP BY variant, {key}),
{name}_{step + 1} AS (
    SELECT r.* REPLACE (residual - CASE WHEN {should_subtract} THEN e.effect ELSE 0 END AS residual)
    FROM {name}_{step} r JOIN {name}_{effect} e
        ON r.variant = e.variant AND r.{key} IS NOT DISTINCT FROM e.{key})""")
    return ",\n".join(ctes)


def build_scoring_cte(
    name: str, model: str, source: str, effects: Iterable[str] = EFFECT_KEYS
) -> str:
    """Build the CTE ``name``, which scores ``source`` with ``model``.

    Adds the columns ``mu``, ``b_<effect>``, ``n_<effect>`` and ``prediction``.
    """
    columns = "".join(
        f", e_{effect}.effect AS b_{effect}, e_{effect}.n AS n_{effect}"
        for effect in effects
    )
    joins = "".join(
        f"\n    LEFT JOIN {model}_{effect} e_{effect} ON r.variant = e_{effect}.variant"
        f" AND r.{EFFECT_KEYS[effect]} IS NOT DISTINCT FROM e_{effect}.{EFFECT_KEYS[effect]}"
        for effect in effects
    )
    return f"""{name} AS MATERIALIZED (
    SELECT r.*, m.mu{columns}, m.mu{"".join(f" + b_{effect}" for effect in effects)} AS prediction
    FROM {source} r LEFT JOIN {model}_mu m ON r.variant = m.variant{joins})"""


def as_single_variant(source: str) -> str:
    """Wrap ``source`` in a subquery with a constant ``variant`` column, for a single model."""
    return f"(SELECT 0 AS variant, * FROM {source})"


# ID_MODEL_CTES and FULL_MODEL_CTES both define the ``model_*`` CTEs, fitted on the full history.
ID_MODEL_CTES = f"{HISTORY_CTE},\n{build_fit_ctes('model', as_single_variant('history'), ID_EFFECTS)}"
FULL_MODEL_CTES = (
    f"{RATING_FEATURES_CTES},\n{build_fit_ctes('model', as_single_variant('rated'))}"
)
SCORED_EVENTS_CTES = f"""{ID_MODEL_CTES},
{NEW_RATINGS_CTE},
{build_scoring_cte("scored", "model", as_single_variant("new_ratings"), ID_EFFECTS)}"""
SCORED_REQUESTS_CTES = f"""{FULL_MODEL_CTES},
{build_features_cte("requests", "score_requests")},
{build_scoring_cte("scored", "model", as_single_variant("requests"))}"""
