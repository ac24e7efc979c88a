"""Date keys, calendar attributes and date parsing, all independent of the session time zone and locale."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.columns import ColumnOrName, as_column, integer_divide

# Sentinel end date that the payroll source uses for open-ended periods.
OPEN_END_DATE = date(9999, 1, 1)

_MONTH_NAMES = "January February March April May June July August September October November December"
_DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday"

_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIME_PATTERN = rf"[T ]{_HOUR_MINUTE_PATTERN}(?::[0-5]\d(?:\.\d+)?)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?"
_DATE_PATTERN = rf"\A(?!0000)(\d{{8}}(?=\z)|\d{{4}}-\d\d-\d\d)(?:{_TIME_PATTERN})?\z"
_JSON_DATE_PATTERN = r'\A\{\s*"\$date"\s*:\s*"([^"]*)"\s*\}\z'


def date_key(day: ColumnOrName) -> Column:
    """Convert a date or timestamp to an integer YYYYMMDD key."""
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def year_and_month(day: ColumnOrName) -> list[Column]:
    """Extract ``year`` and ``month`` columns from a date or timestamp."""
    return [F.year(day).alias("year"), F.month(day).alias("month")]


def year_and_month_from_key(key: ColumnOrName) -> list[Column]:
    """Extract ``year`` and ``month`` columns from an integer YYYYMMDD key."""
    return [
        integer_divide(key, 10000).cast("int").alias("year"),
        (integer_divide(key, 100) % 100).cast("int").alias("month"),
    ]


def date_from_key(key: ColumnOrName) -> Column:
    """Convert an integer YYYYMMDD key to a date."""
    return F.make_date(*year_and_month_from_key(key), as_column(key) % 100)


def to_month_index(year: Column | int, month: Column | int) -> Column | int:
    """Return the number of months since January of year 0, so that consecutive months differ by one."""
    return year * 12 + month - 1


def year_and_month_from_index(month_index: ColumnOrName) -> list[Column]:
    """Convert a :func:`to_month_index` value back to ``year`` and ``month`` columns."""
    return [
        integer_divide(month_index, 12).cast("int").alias("year"),
        (as_column(month_index) % 12 + 1).alias("month"),
    ]


def month_name(month: ColumnOrName) -> Column:
    """Return the full English name for a month number from 1 to 12."""
    return F.element_at(F.split(F.lit(_MONTH_NAMES), " "), as_column(month))


def day_name(day: ColumnOrName) -> Column:
    """Return the full English weekday name for a date."""
    return F.get(F.split(F.lit(_DAY_NAMES), " "), F.weekday(day))


def sunday_week_of_year(day: ColumnOrName) -> Column:
    """Return the week of the year, where week 1 starts on the first Sunday and earlier days are in week 0."""
    return integer_divide(F.dayofyear(day) + 7 - F.dayofweek(day), 7).cast("int")


def start_of_day(day: date) -> Column:
    """Return midnight at the start of the given date as a ``timestamp_ntz``."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end`` (both ``timestamp_ntz``), truncated toward zero."""
    return (as_column(end) - as_column(start)).cast("bigint")


def read_date_text(text: ColumnOrName) -> Column:
    """Parse a date string, returning null if it is invalid.

    Accepts YYYYMMDD and YYYY-MM-DD, the latter with an optional ISO time and offset. Either format may be
    wrapped as ``{"$date": "..."}``. The date part is used as written: parsing it as a timestamp would let
    the offset shift the date, and Spark's own cast would accept partial dates such as ``2020-02``.
    """
    unwrapped = F.regexp_replace(text, _JSON_DATE_PATTERN, "$1")
    date_str = F.regexp_extract(unwrapped, _DATE_PATTERN, 1)
    return F.regexp_replace(date_str, r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3").try_cast(
        "date"
    )
