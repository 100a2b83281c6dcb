"""Date features derived from epoch seconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, floor, try_subtract

DAY_SECONDS = 86_400
WEEK_DAYS = 7
# 1970-01-04, the first Sunday of the epoch, in days since 1970-01-01.
FIRST_SUNDAY = 3


def _round_to_date(ts: Column, period_days: int, origin_day: int) -> Column:
    period_seconds = period_days * DAY_SECONDS
    n_periods = floor(
        (ts + (period_seconds // 2 - origin_day * DAY_SECONDS)) / period_seconds
    )
    return date_from_unix_date((n_periods * period_days + origin_day).cast("int"))


def nearest_day(ts: Column) -> Column:
    """Return the date of the nearest UTC midnight; noon rounds up."""
    return _round_to_date(ts, 1, 0)


def nearest_week(ts: Column) -> Column:
    """Return the date of the nearest Sunday 00:00 UTC; Wednesday noon rounds up."""
    return _round_to_date(ts, WEEK_DAYS, FIRST_SUNDAY)


def review_year(ts: Column) -> Column:
    """Return the calendar year of the nearest UTC midnight."""
    return F.year(nearest_day(ts))


def review_delay(year: Column, release_year: Column) -> Column:
    """Return the calendar years from release to review; negative for pre-release reviews."""
    return try_subtract(year, release_year)
