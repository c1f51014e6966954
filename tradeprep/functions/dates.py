"""Helpers for UTC days, Monday-based weeks and months, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from tradeprep.config import Study
from tradeprep.functions.numbers import integer_divide

SECONDS_PER_DAY = 86_400


def epoch_seconds(day: date) -> int:
    """Return the Unix time of midnight UTC at the start of a date."""
    return (day - date(1970, 1, 1)).days * SECONDS_PER_DAY


def epoch_day(seconds: Column) -> Column:
    """Convert Unix seconds to epoch days, including values that would overflow a timestamp."""
    return F.floor(seconds / SECONDS_PER_DAY)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(epoch_day(F.unix_seconds(timestamp)).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def utc_year(timestamp: Column | str) -> Column:
    """Return the UTC year of a timestamp."""
    return F.year(utc_date(timestamp))


def week_start_date(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def weeks_between(end: Column | str, start: Column | str) -> Column:
    """Return the number of whole weeks from ``start`` to ``end``."""
    return integer_divide(F.datediff(end, start), 7)


def in_period(timestamp: str, study: Study) -> Column:
    """Check whether a timestamp is in the study period; supports Parquet predicate pushdown."""
    start = F.timestamp_seconds(F.lit(epoch_seconds(study.start_date)))
    end = F.timestamp_seconds(F.lit(epoch_seconds(study.end_date)))
    return (F.col(timestamp) >= start) & (F.col(timestamp) < end)


def weekly_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by week_start, with range frames in days.

    Expects one row per key and week, so partition size is bounded by the number of weeks
    regardless of trade volume.
    """
    return Window.partitionBy(*keys).orderBy(F.unix_date("week_start"))


def lag_weeks(column: str, weeks: int, *keys: str) -> Column:
    """Return the value of ``column`` exactly ``weeks`` weeks earlier, or null if that week has no row."""
    return F.max(column).over(weekly_window(*keys).rangeBetween(-7 * weeks, -7 * weeks))


TRADE_DAY_SQL = "CAST(make_timestamp(epoch_us(timestamp)) AS DATE)"
