"""Reference SQL queries for the ingest jobs."""

from reelwise.plans.shared_sql import (
    VALIDATED_LINES_CTE,
    PARSED_LINES_CTES,
    PARSED_MOVIES_CTES,
    RELEASE_YEAR,
    TRIMMED_TITLE,
    build_features_cte,
    build_split_ctes,
    build_query,
)

INGEST_AND_HOLDOUT = build_query(
    PARSED_LINES_CTES,
    PARSED_MOVIES_CTES,
    build_split_ctes("exported_ratings"),
    """SELECT user_id, movie_id, rating, ts, title, genres, split
    FROM first_split LEFT JOIN exported_movies USING (movie_id)""",
)

VALIDATE_RATING_LINES = build_query(
    VALIDATED_LINES_CTE,
    "SELECT line_id, file_name, line, reason FROM judged_lines WHERE reason IS NOT NULL",
)

RATING_FILE_AUDIT = build_query(
    VALIDATED_LINES_CTE,
    """SELECT file_name, count(*) AS n_lines, count(*) - count(reason) AS n_accepted,
        count(*) FILTER (reason = 'blank') AS n_blank,
        count(*) FILTER (reason = 'field_count') AS n_field_count,
        count(*) FILTER (reason = 'bad_id') AS n_bad_id,
        count(*) FILTER (reason = 'bad_rating') AS n_bad_rating,
        count(*) FILTER (reason = 'off_scale') AS n_off_scale,
        count(*) FILTER (reason = 'bad_time') AS n_bad_time,
        min(TRY_CAST(f[4] AS BIGINT)) FILTER (reason IS NULL) AS first_ts,
        max(TRY_CAST(f[4] AS BIGINT)) FILTER (reason IS NULL) AS last_ts,
        nullif(min(file_name) OVER (PARTITION BY list(line ORDER BY line)), file_name) AS copy_of
    FROM judged_lines GROUP BY file_name""",
)

_DATETIME_SUFFIX_PATTERN = (
    r":: *(\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)Z? *$"
)

REPAIR_RATING_LINES = build_query(
    VALIDATED_LINES_CTE,
    rf"""drafts AS (
    SELECT file_name, line, regexp_replace(line, '^\x{{FEFF}}', '') AS unmarked,
        CASE WHEN contains(unmarked, '::') OR regexp_matches(unmarked, ',[05]0? *$') THEN unmarked
            WHEN len(string_split(unmarked, chr(9))) = 4 THEN replace(unmarked, chr(9), '::')
            WHEN len(string_split(unmarked, ';')) = 4 THEN replace(unmarked, ';', '::')
            WHEN len(string_split(unmarked, '|')) = 4 THEN replace(unmarked, '|', '::')
            WHEN len(string_split(unmarked, ',')) = 4 THEN replace(unmarked, ',', '::')
            ELSE unmarked END AS rejoined,
        regexp_replace(rejoined, '^([^:]*::[^:]*:: *\d+),(\d+ *::)', '\1.\2') AS pointed,
        regexp_replace(pointed, '(:: *[1-9]\d{{8,9}})\d\d\d *$', '\1') AS in_seconds,
        coalesce(regexp_replace(in_seconds, '{_DATETIME_SUFFIX_PATTERN}', '::') || epoch(
            TRY_CAST(regexp_extract(in_seconds, '{_DATETIME_SUFFIX_PATTERN}', 1) AS TIMESTAMP)
        )::BIGINT, in_seconds) AS repaired
    FROM judged_lines WHERE reason IS NOT NULL)""",
    r"""SELECT file_name, line, concat_ws(',',
            CASE WHEN unmarked <> line THEN 'byte_order_mark' END,
            CASE WHEN rejoined <> unmarked THEN 'separator' END,
            CASE WHEN pointed <> rejoined THEN 'decimal_comma' END,
            CASE WHEN in_seconds <> pointed THEN 'milliseconds' END,
            CASE WHEN repaired <> in_seconds THEN 'calendar_time' END) AS repairs,
        TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS movie_id,
        TRY_CAST(f[3] AS DOUBLE) AS rating, TRY_CAST(f[4] AS BIGINT) AS ts
    FROM (SELECT *, string_split(repaired, '::') AS f FROM drafts)
    WHERE regexp_full_match(repaired, '( *\d{1,18} *::){2} *\d+(\.\d+)? *:: *\d{1,10} *')
        AND rating <= 5 AND rating % 0.5 = 0""",
)

CONVERT_LINES_TO_TSV = (
    "SELECT file_name, replace(line, '::', chr(9)) AS line FROM rating_lines"
)

ENRICH_RATINGS = """SELECT user_id, movie_id, rating, ts, title, genres
    FROM ratings LEFT JOIN movies USING (movie_id)"""

PARSE_CATALOG = f"""SELECT movie_id, {TRIMMED_TITLE} AS title, {RELEASE_YEAR} AS release_year,
        [name FOR name, place IN names IF list_position(names, name) = place] AS genre_list
    FROM (SELECT *, regexp_extract_all(coalesce(genres, ''), '[^|]+') AS names FROM movies)"""

PREPARE_FEATURES = build_query(
    build_features_cte("features", "ratings"),
    f"""SELECT user_id, movie_id, rating, ts, {TRIMMED_TITLE} AS title, genres, review_date,
        release_year, review_delay
    FROM features""",
)
