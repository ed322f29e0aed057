"""Column expressions for cleaning manually entered text and parsing list literals and grant sheet theme labels."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    left,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    substring,
    transform,
    translate,
    trim,
    when,
)

from tallyhall.functions import ColumnOrName, as_column
from tallyhall.settings import STAGES

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# All quantifiers are possessive, so matching takes linear time and constant stack space regardless of cell length.
_LIST_ITEM_PATTERN = r"""(?s:None|'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""
_LIST_PATTERN = rf"\A\s*+\[\s*+(?:{_LIST_ITEM_PATTERN}\s*+(?:,\s*+|(?=\])))*+\]\s*+\z"


# --- Text cleaning ---


def strip_right(text: ColumnOrName) -> Column:
    """Remove trailing Unicode whitespace, including tabs and no-break spaces."""
    text = as_column(text)
    # Trimming a character set is slow, so skip it in the common case where the last byte is visible ASCII.
    ends_in_visible_ascii = substring(text.cast("binary"), -1, 1).between(
        lit(b"!"), lit(b"~")
    )
    return when(ends_in_visible_ascii, text).otherwise(rtrim(text, lit(WHITESPACE)))


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return trim(text, lit(WHITESPACE))


def normalise_whitespace(text: ColumnOrName) -> Column:
    """Collapse consecutive whitespace into a single space and trim the result."""
    return trim(regexp_replace(text, r"(?U)\s+", " "))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def empty_to_null(text: ColumnOrName) -> Column:
    return nullif(as_column(text), lit(""))


def match_key(text: ColumnOrName) -> Column:
    """Normalise a name for matching: lowercase ASCII alphanumeric words separated by single spaces."""
    return trim(regexp_replace(lower(text), "[^a-z0-9]+", " "))


def recode(value: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in ``mapping``, leaving all others unchanged."""
    value = as_column(value)
    cases = when(lit(False), value)
    for old, new in mapping.items():
        cases = cases.when(value == old, new)
    return cases.otherwise(value)


def quote_csv_field(text: ColumnOrName) -> Column:
    """Quote a CSV field only if it contains a comma, a double quote or a line break."""
    text = as_column(text)
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike('[,"\r\n]'), quoted).otherwise(text)


def short_label(name: ColumnOrName, length: int = 3, upper: bool = False) -> Column:
    """Truncate a name to ``length`` characters so it fits in a map cell."""
    label = substring(name, 1, length)
    return F.upper(label) if upper else label


# --- List literals ---


def _parse_list_item(item: Column) -> Column:
    unquoted = item.substr(lit(2), F.length(item) - 2)
    return when(item.contains("\\"), regexp_replace(unquoted, r"(?s)\\(.)", "$1")).when(
        item != "None", unquoted
    )


def decode_list(cell: ColumnOrName) -> Column:
    """Parse a Python list literal into an array, mapping ``None`` to null. Other text becomes a one-element array."""
    cell = as_column(cell)
    items = transform(
        regexp_extract_all(cell, lit(_LIST_ITEM_PATTERN), 0), _parse_list_item
    )
    # Fast path: most cells contain one quoted name with no escapes, which can be detected without a regex.
    unquoted = cell.substr(lit(3), F.length(cell) - 4)
    is_single_item = cell.like("['%']") & ~unquoted.contains("'") & ~cell.contains("\\")
    return (
        when(is_single_item, array(unquoted))
        .when(cell.rlike(_LIST_PATTERN), items)
        .when(cell.isNotNull(), array(cell))
    )


def is_unparsed_list(cell: ColumnOrName) -> Column:
    """Return true if the cell cannot be parsed as a list literal, and false for a valid list or null."""
    return coalesce(~as_column(cell).rlike(_LIST_PATTERN), lit(False))


# --- Themes ---


def normalise_theme(theme: ColumnOrName) -> Column:
    """Standardise the stage format, so "AGE (FUNDED)" becomes "AGE - FUNDED", and remove trailing whitespace."""
    theme = strip_right(theme)
    for stage in STAGES:
        theme = replace(theme, lit(f"({stage})"), lit(f"- {stage}"))
    return theme


def has_stage(theme: ColumnOrName, stage: str) -> Column:
    return as_column(theme).endswith(f"- {stage}")


def strip_stage(theme: ColumnOrName, stage: str) -> Column:
    """Remove the ``stage`` suffix from a normalised theme, which must end with it."""
    return rtrim(
        left(as_column(theme), F.length(theme) - len(f"- {stage}")), lit(WHITESPACE)
    )


def extract_theme_stage(theme: ColumnOrName) -> Column:
    """Return the stage suffix of a normalised theme, or null if it has none."""
    return coalesce(*(when(has_stage(theme, stage), stage) for stage in STAGES))


def base_theme(theme: ColumnOrName) -> Column:
    """Return a normalised theme without its stage suffix."""
    theme = as_column(theme)
    return coalesce(
        *(when(has_stage(theme, stage), strip_stage(theme, stage)) for stage in STAGES),
        theme,
    )


def theme_slug(theme: ColumnOrName) -> Column:
    """The theme as a file name: "ART FORM - FUNDED" becomes "art_form_funded"."""
    return lower(replace(translate(theme, " /()", "__"), lit("_-_"), lit("_")))
