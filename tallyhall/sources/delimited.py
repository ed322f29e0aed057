"""Parse CSV and TSV files, resolving columns from each file's header.

Spark's CSV reader maps columns by position and expects one line ending per file, but column order varies by sender
and some files mix LF and CRLF. This module instead splits ``file_bytes`` into records and fields with native expressions.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    call_function,
    col,
    concat,
    get,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    transform,
    trim,
    when,
)

from tallyhall.functions import evaluate_once, once
from tallyhall.functions.text import empty_to_null, recode
from tallyhall.settings import SEPARATORS, PathTemplate
from tallyhall.sources.paths import PathPattern

# A field is an optional quoted section, which may contain any character, then text up to a separator or line ending.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"?+'
BARE_CR_PATTERN = r"\r(?!\n)"
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^<sep>\r\n]++|{BARE_CR_PATTERN})*+"
FIELDS_PATTERN = rf"{_FIELD_PATTERN}(?:<sep>{_FIELD_PATTERN})*+"
_RECORD_PATTERN = rf"(?:\r?\n)*+(?!\z)({FIELDS_PATTERN})"


class Field(NamedTuple):
    """A column mapping: the source header, the output column name and a parser for the raw value."""

    header: str
    name: str
    parse: Callable[[Column], Column] = empty_to_null


def decode_file_text(content_col: str = "file_bytes") -> Column:
    """Decode a file's bytes as UTF-8, stripping the byte order mark and completing a truncated trailing CRLF."""
    text = col(content_col).cast("string")
    text = when(text.endswith("\r"), concat(text, lit("\n"))).otherwise(text)
    return when(
        col(content_col).cast("string").startswith("\ufeff"), substr(text, lit(2))
    ).otherwise(text)


def separator_for_format(file_format: Column) -> Column:
    """Return the separator for a format such as "tsv", defaulting to a comma for unknown formats."""
    return when(
        file_format.isin(*SEPARATORS), recode(file_format, SEPARATORS)
    ).otherwise(",")


def _pattern_with_separator(pattern: str, separator: Column) -> Column:
    return replace(lit(pattern), lit("<sep>"), concat(lit("\\"), separator))


def _split_fields(record: Column, separator: Column) -> Column:
    fields = regexp_extract_all(
        concat(separator, record),
        _pattern_with_separator(rf"\G<sep>({_FIELD_PATTERN})", separator),
        1,
    )
    return when(record.contains('"'), fields).otherwise(
        split(record, _pattern_with_separator("<sep>", separator))
    )


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, r'\A"((?:[^"]++|"")*+)"?', "$1")
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)


def extract_raw_records(separator: Column) -> Column:
    """Split ``file_bytes`` into an array of raw records, starting with the header. Empty lines are skipped."""
    return regexp_extract_all(
        decode_file_text(),
        _pattern_with_separator(rf"\G{_RECORD_PATTERN}", separator),
        1,
    )


def parse_header(separator: Column) -> Column:
    """Return the fields of the first record in ``file_bytes``, or null if the file has no records."""
    header_record = call_function(
        "regexp_extract",
        decode_file_text(),
        _pattern_with_separator(rf"\A{_RECORD_PATTERN}", separator),
        lit(1),
    )
    return evaluate_once(
        empty_to_null(header_record),
        lambda line: transform(_split_fields(line, separator), _unquote),
    )


def split_records(
    files_df: DataFrame, separator: Column, keep_empty: Column | bool = False
) -> DataFrame:
    """Explode ``file_bytes`` into one row per data record, replacing it with ``record_no``, ``raw_record`` and ``cells``.

    Where ``keep_empty`` is true, the header row is kept too, and a file with no records still produces a row.
    """
    records = posexplode_outer(extract_raw_records(separator)).alias(
        "record_no", "raw_record"
    )
    return (
        files_df.select(*files_df.drop("file_bytes").columns, records)
        .filter((col("record_no") > 0) | keep_empty)
        .withColumn("record_no", col("record_no").cast("bigint"))
        .withColumn("cells", once(_split_fields(col("raw_record"), separator)))
    )


def cell_text(place: Column) -> Column:
    """Return the unquoted field at zero-based index ``place``, or null if the index is out of range."""
    return _unquote(get("cells", place))


def record_status(fields: Iterable[tuple[Column, Column]]) -> Column:
    """Return a record's validation status, checking its field count against ``header`` and each (raw, parsed) pair."""
    status = when(size("cells") != size("header"), "bad_width")
    for raw_value, parsed_value in fields:
        status = status.when(
            parsed_value.isNull() & (trim(raw_value) != ""), "bad_value"
        )
    return status.otherwise("ok")


def read_records(
    inbox_df: DataFrame, fields: Sequence[Field], separator: Column | str = ","
) -> DataFrame:
    """Parse each file into one row per data record, keeping the file's other columns.

    Adds the declared ``fields``, a 1-based ``record_no``, ``raw_record`` and ``status``. The status is "bad_width" if
    the field count differs from the header's, else "bad_value" if a non-blank declared field fails to parse,
    else "ok". Empty lines are skipped. ``separator`` may be a column, to mix dialects in one scan.
    """
    separator = lit(separator)
    with_header_df = inbox_df.withColumn(
        "header", transform(parse_header(separator), lambda name: trim(name))
    )
    raw_cols = {
        f"{field.name}_text": cell_text(
            array_position("header", field.header).cast("int") - 1
        )
        for field in fields
    }
    status = record_status(
        (col(raw_col), col(field.name)) for raw_col, field in zip(raw_cols, fields)
    ).alias("status")
    return (
        split_records(with_header_df, separator)
        .withColumns(raw_cols)
        .withColumns(
            {
                field.name: field.parse(col(raw_col))
                for raw_col, field in zip(raw_cols, fields)
            }
        )
        .select(
            *inbox_df.drop("file_bytes").columns,
            "record_no",
            *(field.name for field in fields),
            status,
            "raw_record",
        )
    )


def read_tree(
    inbox_df: DataFrame, template: PathTemplate, fields: Sequence[Field]
) -> DataFrame:
    """Read records from files whose full path matches ``template``, adding a column for each placeholder."""
    pattern = PathPattern(template)
    path = col("file_path")
    matched_df = inbox_df.filter(pattern.fits(path)).withColumns(
        {name: pattern.part(name, path) for name in pattern.groups}
    )
    with_separator_df = matched_df.withColumn(
        "separator", separator_for_format(pattern.part("format", path))
    )
    return read_records(with_separator_df, fields, col("separator")).drop("separator")
