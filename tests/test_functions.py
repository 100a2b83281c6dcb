"""Unit tests for column expressions. All titles and input lines are synthetic."""

import math
import statistics
from datetime import date

import pytest
from pyspark.sql.functions import col, struct

from reelwise.functions import catalog, dates, lines, stars
from reelwise.functions.statistics import count_distinct_with_null, pooled_sd, rmse
from reelwise.sources.tables import create_literal_df


@pytest.fixture
def check(shuffling_spark):
    """Return a helper that asserts an expression maps each key of ``cases`` to its value."""

    def assert_expression(expression, data_type, cases):
        df = create_literal_df(
            shuffling_spark, [(case,) for case in cases], f"value {data_type}"
        )
        results = [row[0] for row in df.select(expression(col("value"))).collect()]
        assert dict(zip(cases, results)) == cases

    return assert_expression


def test_trim_title_strips_only_unicode_whitespace(check):
    zero_width = "\N{ZERO WIDTH SPACE}A"
    padded = "\t\N{NO-BREAK SPACE} A  B\N{IDEOGRAPHIC SPACE}\n"
    cases = {padded: "A  B", zero_width: zero_width, " ": "", None: None}
    check(catalog.trim_title, "string", cases)


def test_release_year(check):
    years = {
        "Alpha (1995)": 1995,
        " Beta (Le B) (2001) ": 2001,
        "Eta ( 1984 )": 1984,
        "Theta (1990)\t": 1990,
        "Two\nLines (1977)": 1977,
        "Old (-44)": -44,
    }
    unparseable = [
        "Gamma",
        "Zeta(1999)",
        "Eps ()",
        "Delta (2005-2007)",
        "Iota (2007-)",
        " (1999)",
    ]
    unparseable += [
        "Show (1999) (TV)",
        "Huge (198603141200)",
        "Split (19 99)",
        "",
        None,
    ]
    check(catalog.release_year, "string", years | dict.fromkeys(unparseable))


def test_genre_list_deduplicates_in_order_without_trimming(check):
    cases = {
        "B||A|B|": ["B", "A"],
        " A|a|A": [" A", "a", "A"],
        catalog.NO_GENRES: [catalog.NO_GENRES],
        "": [],
        None: [],
    }
    check(catalog.genre_list, "string", cases)


def test_has_genre_requires_exact_match(check):
    cases = {
        "Farce|Kids (6+)": True,
        "Kids 66": False,
        "Big Kids (6+)": False,
        None: False,
    }
    check(lambda genres: catalog.has_genre(genres, "Kids (6+)"), "string", cases)


def test_nearest_day_rounds_up_at_noon_utc(check):
    cases = {
        946641599: date(1999, 12, 31),
        946641600: date(2000, 1, 1),
        -46800: date(1969, 12, 31),
        -43200: date(1970, 1, 1),
        None: None,
    }
    check(dates.nearest_day, "bigint", cases)


def test_nearest_week_rounds_up_at_wednesday_noon_utc(check):
    cases = {
        946641599: date(2000, 1, 2),
        1009972799: date(2001, 12, 30),
        1009972800: date(2002, 1, 6),
        -46800: date(1969, 12, 28),
        None: None,
    }
    check(dates.nearest_week, "bigint", cases)


def test_rating_scale_functions(check):
    not_finite = dict.fromkeys([None, math.nan, math.inf, -math.inf], False)
    check(stars.is_finite, "double", {-1.0: True, 1e300: True} | not_finite)
    check(
        stars.is_on_scale,
        "double",
        {0.0: True, 4.5: True, 3.7: False, 5.5: False, -0.5: False},
    )
    check(stars.clip_to_scale, "double", {-0.1: 0.0, 3.3: 3.3, 5.2: 5.0, None: None})
    check(stars.nearest_step, "double", {2.25: 4, 2.26: 5, -0.25: -1, 0.0: 0})


def test_rejection_reason_reports_first_failed_check(check):
    cases = {
        " 007 :: 12::03.50::1100000000 ": None,
        "1::2::5.00::0": None,
        "  ": "blank",
        "\t": "field_count",
        "x::2::3::4::": "field_count",
        "1:::2::NA::4": "bad_id",
        "1::1234567890123456789::3::4": "bad_id",
        "1::2::.5::x": "bad_rating",
        "1::2::-1::4": "bad_rating",
        "1::2::3.05::x": "off_scale",
        "1::2::3.50000000000000000001::4": "off_scale",
        "1::2::3::11000000000": "bad_time",
        "1::2::3::4\N{NEXT LINE}": "bad_time",
    }
    check(lines.rejection_reason, "string", cases)


def test_rating_fields_allow_padding_and_leading_zeros(check):
    cases = {
        " 007 :: 999999999999999999::03.50:: 11 ": (7, 999_999_999_999_999_999, 3.5, 11)
    }
    check(lambda line: struct(*lines.parse_rating_fields(line)), "string", cases)


def test_movie_fields_split_on_first_two_separators_and_preserve_text(check):
    cases = {
        '1::"Quoted" Tale (1995)::A|B': (1, '"Quoted" Tale (1995)', "A|B"),
        "2::A::B (1999)::C": (2, "A", "B (1999)::C"),
        " 03 :: Short ": (3, " Short ", ""),
        "+4:::Colon": (None, ":Colon", ""),
        "": (None, "", ""),
    }
    check(lambda line: struct(*lines.parse_movie_fields(line)), "string", cases)


def test_to_tab_separated_replaces_separators_left_to_right(check):
    check(lines.to_tab_separated, "string", {"a:::b::::c:d": "a\t:b\t\tc:d", "": ""})


def test_rmse_skips_missing_predictions_and_distinct_count_includes_null(spark):
    rows = [(4.0, 1.0), (3.0, 3.0), (5.0, None), (5.0, None), (5.0, math.nan)]
    df = create_literal_df(spark, rows, "rating double, prediction double")
    error, n_distinct = df.agg(
        rmse(df.rating, df.prediction), count_distinct_with_null(df.prediction)
    ).first()
    assert (error, n_distinct) == (pytest.approx(math.sqrt(4.5)), 4)


@pytest.mark.parametrize(
    "groups", [[[1.0, 4.5, 2.0], [3.7], [5.0, 0.5]], [[3.7], [3.7, 3.7]]]
)
def test_pooled_sd_matches_ungrouped_sd(spark, groups):
    rows = [
        (len(group), sum(group), statistics.pvariance(group) * len(group))
        for group in groups
    ]
    df = create_literal_df(spark, rows, "n bigint, total double, squares double")
    expected = statistics.stdev(value for group in groups for value in group)
    assert df.agg(pooled_sd(df.n, df.total, df.squares)).first()[0] == pytest.approx(
        expected, abs=1e-12
    )
