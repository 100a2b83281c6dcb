"""Reference SQL for the histograms and trends."""

from reelwise.plans.shared_sql import HISTORY_CTE, RATING_FEATURES_CTES, build_query


def _build_histogram_sql(
    group_key: str, value_sql: str, count_alias: str, edge_template: str = "{}"
) -> str:
    return build_query(
        HISTORY_CTE,
        f"points AS MATERIALIZED (SELECT {value_sql} AS x FROM history GROUP BY {group_key})",
        """axis AS (
            SELECT (max(x) - min(x)) / 49 AS w, min(x) - w / 2 AS origin
            FROM points HAVING count(*) > 0)""",
        """binned AS (
            SELECT CASE WHEN w = 0 THEN 0 ELSE ceil((x - origin) / w - 1e-8) - 1 END AS bin
            FROM points, axis)""",
        f"""SELECT CAST(k AS INTEGER) AS bin, {edge_template.format("origin + k * w")} AS low,
            {edge_template.format("origin + (k + 1) * w")} AS high,
            (SELECT count(*) FROM binned WHERE binned.bin = k) AS {count_alias}
        FROM axis, range(50) bins(k) WHERE w > 0 OR k = 0""",
    )


def _build_trend_sql(series_column: str, x_sql: str, output_columns: str) -> str:
    """Build the query for a LOESS trend and its confidence band.

    Both are derived from ``l``, the coefficient of each point in each local fit.
    """
    return build_query(
        RATING_FEATURES_CTES,
        f"""points AS MATERIALIZED (
            SELECT CAST({x_sql} AS DOUBLE) AS point, avg(rating) AS y
            FROM rated WHERE {series_column} IS NOT NULL GROUP BY {series_column})""",
        """positions AS MATERIALIZED (
            SELECT row_number() OVER () AS id, * FROM (
                SELECT CAST(k AS INTEGER) AS grid_step, lo + k * (hi - lo) / 79 AS x
                FROM range(80) steps(k), (SELECT min(point) AS lo, max(point) AS hi FROM points)
                WHERE lo IS NOT NULL
                UNION ALL BY NAME SELECT point AS x, y AS observed FROM points))""",
        """reach AS MATERIALIZED (
            SELECT id, x, list_sort(list(abs(point - x)))[count(*) * 15 // 100] AS h
            FROM positions, points GROUP BY id, x)""",
        """near AS MATERIALIZED (
            SELECT id, y, (point - x) / h AS u, pow(1 - pow(abs(u), 3), 3) AS w
            FROM reach, points WHERE abs(point - x) < h)""",
        """moments AS (
            SELECT id, sum(w) AS s0, sum(w * u) AS s1, sum(w * u * u) AS s2,
                   sum(w * u * u * u) AS s3, sum(w * u * u * u * u) AS s4,
                   s2 * s4 - s3 * s3 AS a, s2 * s3 - s1 * s4 AS b, s1 * s3 - s2 * s2 AS c
            FROM near GROUP BY id HAVING count(*) >= 3)""",
        """fits AS MATERIALIZED (
            SELECT * FROM positions LEFT JOIN (
                SELECT id, sum(l * y) AS fit, sum(l * l) AS squares, sum(l) FILTER (u = 0) AS own
                FROM (SELECT *, w * (a + b * u + c * u * u) / (a * s0 + b * s1 + c * s2) AS l
                      FROM near JOIN moments USING (id))
                GROUP BY id) USING (id))""",
        """noise AS (
            SELECT count(*) - 2 * sum(own) + sum(squares) AS freedom,
                   CASE WHEN count(fit) = count(*) AND freedom >= 1e-6
                        THEN sum(pow(observed - fit, 2)) / freedom END AS variance
            FROM fits WHERE grid_step IS NULL)""",
        f"""SELECT {output_columns} FROM (
            SELECT '{series_column}' AS series, grid_step, x, fit, sqrt(variance * squares) AS se,
                   fit - 1.96 * se AS low, fit + 1.96 * se AS high
            FROM fits, noise WHERE grid_step IS NOT NULL)""",
    )


_DAY_NUMBER = "review_date - DATE '1970-01-01'"

RATING_HISTOGRAM = build_query(
    HISTORY_CTE,
    """counts AS (
        SELECT CAST(ceil((rating - 0.25) * 2) AS INTEGER) AS bin, count(*) AS n
        FROM history GROUP BY ALL)""",
    """SELECT CAST(bin AS INTEGER) AS bin, bin / 2 AS centre, coalesce(n, 0) AS n
    FROM (SELECT unnest(range(min(bin), max(bin) + 1)) AS bin FROM counts)
        LEFT JOIN counts USING (bin)""",
)

MOVIE_MEAN_HISTOGRAM = _build_histogram_sql("movie_id", "avg(rating)", "n_movies")

USER_MEAN_HISTOGRAM = _build_histogram_sql("user_id", "avg(rating)", "n_users")

USER_ACTIVITY_HISTOGRAM = _build_histogram_sql(
    "user_id", "log10(count(*))", "n_users", "pow(10, {})"
)

RELEASE_YEAR_TREND = _build_trend_sql(
    "release_year", "release_year", "grid_step, x, fit"
)

REVIEW_DATE_TREND = _build_trend_sql("review_date", _DAY_NUMBER, "grid_step, x, fit")

TREND_BANDS = f"""({_build_trend_sql("release_year", "release_year", "*")})
    UNION ALL ({_build_trend_sql("review_date", _DAY_NUMBER, "*")})"""
