"""Column expressions for parsing, bucketing and formatting dates. Output is in English regardless of locale."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    date_sub,
    dayofmonth,
    dayofyear,
    lit,
    make_date,
    next_day,
    trunc,
    when,
    year,
)

from tallyhall.functions import ColumnOrName, as_column

# Style name -> (whether to prefix the ordinal day, format pattern for the rest).
DATE_STYLES = {
    "iso": (False, "yyyy-MM-dd"),
    "long": (False, "d MMMM yyyy"),
    "day_month_year": (True, " MMM yyyy"),
    "day_month": (True, " MMM"),
    "month_year": (False, "MMM yyyy"),
    "year": (False, "yyyy"),
}


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or datetime to a timestamp literal without time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def iso_date(text: ColumnOrName) -> Column:
    """Parse a yyyy-MM-dd date, ignoring surrounding spaces. Return null if invalid."""
    text = as_column(text)
    return when(
        text.rlike(r"\A *+(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *+\z"),
        text.try_cast("date"),
    )


def week_ending(date_col: ColumnOrName, last_day: str = "FRI") -> Column:
    """Return the first date on or after ``date_col`` that falls on the weekday ``last_day``."""
    return next_day(date_sub(date_col, 1), last_day)


def month_start(date_col: ColumnOrName) -> Column:
    return trunc(as_column(date_col).cast("date"), "month")


def format_month(date_col: ColumnOrName) -> Column:
    """Format a date or timestamp as yyyy-MM."""
    return date_format(as_column(date_col).cast("date"), "yyyy-MM")


def decimal_year(date_col: ColumnOrName) -> Column:
    """Return the year plus the fraction of it elapsed before ``date_col``, for a numeric chart axis."""
    days_in_year = dayofyear(make_date(year(date_col), lit(12), lit(31)))
    return year(date_col) + (dayofyear(date_col) - 1) / days_in_year


def format_ordinal_day(date_col: ColumnOrName) -> Column:
    """Format the day of the month as an ordinal, such as "1st", "2nd" or "11th"."""
    day = dayofmonth(date_col)
    suffix = (
        when(day.isin(1, 21, 31), "st")
        .when(day.isin(2, 22), "nd")
        .when(day.isin(3, 23), "rd")
    )
    return concat(day.cast("string"), suffix.otherwise("th"))


def date_label(date_col: ColumnOrName, style: str) -> Column:
    """Format a date in one of ``DATE_STYLES``."""
    has_ordinal, pattern = DATE_STYLES[style]
    formatted = date_format(date_col, pattern)
    return concat(format_ordinal_day(date_col), formatted) if has_ordinal else formatted
