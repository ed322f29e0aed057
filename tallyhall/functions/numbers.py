"""Column expressions for parsing numbers from manually entered text, aggregating them and formatting them."""

import math
import operator
from collections.abc import Iterable
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    concat,
    isnotnull,
    lit,
    nanvl,
    raise_error,
    regexp_extract,
    regexp_replace,
    rint,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tallyhall.functions import ColumnOrName, as_column

# An ASCII decimal with optional sign and exponent. A plain cast would also accept "5d", "0x1p3" and "NaN".
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Decimal types for exact sums: one for a single term, and one for a sum with headroom for one more addition.
_TERM, _SUM = "decimal(34,18)", "decimal(37,18)"

# Compact formats, largest first: (exclusive threshold, unit, decimal places, suffix).
_COMPACT_FORMATS = (
    (10**9, 10**9, 1, "B"),
    (10**6, 10**6, 1, "M"),
    (10**5, 10**3, 0, "k"),
    (10**3, 10**3, 1, "k"),
)


# --- Parsing and rounding ---


def nan_to_null(value: ColumnOrName) -> Column:
    return nanvl(as_column(value), lit(None).cast("double"))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    # Modulo infinity preserves finite values and turns the rest into NaN, while evaluating the value only once.
    return nan_to_null(as_column(value) % math.inf)


def cell_number(cell: ColumnOrName) -> Column:
    """Parse a cell as one finite decimal number, ignoring surrounding spaces and tabs. Return null if invalid."""
    cell = as_column(cell)
    return when(
        cell.rlike(rf"\A[ \t]*+{_DECIMAL_PATTERN}[ \t]*+\z"),
        finite_or_null(cell.cast("double")),
    )


def extract_leading_number(text: ColumnOrName) -> Column:
    """Extract the leading decimal number, such as 65.9 from "65.9%". Return null if there is none."""
    return finite_or_null(
        regexp_extract(text, rf"\A[ \t]*+({_DECIMAL_PATTERN})", 1).try_cast("double")
    )


def whole_number(text: ColumnOrName) -> Column:
    """Parse digits with an optional minus sign as a 64-bit integer. Return null if invalid."""
    text = as_column(text)
    return when(text.rlike(r"\A *+-?[0-9]++ *+\z"), text.try_cast("bigint"))


def real_number(text: ColumnOrName) -> Column:
    """Parse a decimal number, NaN or infinity as a double. Return null if invalid."""
    text = as_column(text)
    return when(
        text.rlike(rf"(?i)\A *+(?:{_DECIMAL_PATTERN}|nan|[+-]?inf(?:inity)?) *+\z"),
        text.try_cast("double"),
    )


def round_to_int(value: ColumnOrName) -> Column:
    """Round half to even. Fail the job on 64-bit overflow."""
    return truncate_to_int(rint(value))


def truncate_to_int(value: ColumnOrName) -> Column:
    """Truncate toward zero. Fail the job on 64-bit overflow, regardless of ANSI mode."""
    value = as_column(value)
    overflow = raise_error(
        concat(lit("A figure does not fit 64 bits: "), value.cast("string"))
    )
    return coalesce(value.try_cast("bigint"), when(value.isNotNull(), overflow))


def percent_int(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Compute the published integer percentage: divide, multiply, then truncate. Return null for a zero denominator.

    The order of operations keeps results consistent with earlier publications, even though 29 of 100 yields 28.
    """
    return truncate_to_int(try_divide(numerator, denominator) * 100)


def row_total(values: Iterable[ColumnOrName]) -> Column:
    """Sum across columns, treating null as 0."""
    return reduce(
        operator.add, (coalesce(as_column(value), lit(0)) for value in values), lit(0)
    )


# --- Aggregations (nulls are ignored) ---


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def _split_decimal_and_remainder(value: ColumnOrName) -> tuple[Column, Column]:
    """Split a finite number into a decimal and a double remainder for whatever exceeds the decimal's range or scale."""
    value = as_column(value)
    decimal_part = value.try_cast(_TERM)
    fits_decimal = (value == 0) | F.abs(value).between(0.1, 1e15)
    return decimal_part, when(
        ~fits_decimal, finite_or_null(value) - zeroifnull(decimal_part.cast("double"))
    )


def exact_sum(value: ColumnOrName, start: Column | None = None) -> Column:
    """Sum finite doubles using decimal arithmetic, so 0.1 + 0.2 equals 0.3 in any row order. No term is rounded.

    The aggregate ``start`` is added using the same arithmetic, so differences from it are also exact.
    """
    decimal_sum, remainder_sum = map(total, _split_decimal_and_remainder(value))
    if start is not None:
        start_decimal, start_remainder = map(
            zeroifnull, _split_decimal_and_remainder(start)
        )
        decimal_sum = decimal_sum.cast(_SUM) + start_decimal
        remainder_sum = remainder_sum + start_remainder
    return decimal_sum.cast("double") + remainder_sum


def exact_row_sum(values: Iterable[ColumnOrName]) -> Column:
    """Sum across columns using the same arithmetic as ``exact_sum``, treating null as 0."""
    parts = [_split_decimal_and_remainder(value) for value in values]
    decimal_sum = lit(0)
    for decimal_part, _ in parts:
        decimal_sum = (decimal_sum + zeroifnull(decimal_part)).cast(_SUM)
    return decimal_sum.cast("double") + row_total(remainder for _, remainder in parts)


def truncated_sum(value: ColumnOrName) -> Column:
    """Return the exact sum of finite doubles, truncated toward zero. Fail the job on 64-bit overflow."""
    decimal_sum, remainder_sum = map(total, _split_decimal_and_remainder(value))
    return truncate_to_int(
        decimal_sum.cast(_SUM) + truncate_to_int(remainder_sum).cast("decimal(19,0)")
    )


def latest_value(value: str, date_col: str, *tie_breakers: str) -> Column:
    """Return the latest non-null value, ignoring null dates. Use instead of a sum for running totals and snapshots.

    Ties are broken by the greatest ``tie_breakers``, then the greatest value.
    """
    return F.max(
        when(
            isnotnull(date_col) & isnotnull(value),
            struct(date_col, *tie_breakers, value),
        )
    )[value]


# --- Formatting (in English regardless of locale) ---


def format_number_label(
    value: ColumnOrName, prefix: Column | str = "", suffix: Column | str = ""
) -> Column:
    """Format a number with thousands separators and up to three decimal places, rounding half away from zero."""
    formatted = call_function("format_number", F.round(value, 3), lit("#,##0.###"))
    return concat(lit(prefix), formatted, lit(suffix))


def compact_label(value: ColumnOrName) -> Column:
    """Format an integer in compact notation, such as "1.2k", "350k", "4.0M" or "2.5B", rounding half up."""
    value = as_column(value)
    decimal_value = value.cast("decimal(20,0)")
    labels = [
        when(
            value > threshold,
            concat(
                F.round(decimal_value * lit(1 / Decimal(unit)), scale).cast("string"),
                lit(suffix),
            ),
        )
        for threshold, unit, scale, suffix in _COMPACT_FORMATS
    ]
    return coalesce(*labels, value.cast("string"))


def format_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Format a ratio of counts as a percentage with one or two decimals ("65.9%"), or null for a zero denominator."""
    percent = try_divide(
        as_column(numerator).cast("decimal(18,0)") * 100,
        as_column(denominator).cast("decimal(18,0)"),
    )
    return concat(regexp_replace(bround(percent, 2).cast("string"), "0$", ""), lit("%"))
