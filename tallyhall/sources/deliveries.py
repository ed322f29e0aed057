"""Classify delivered files into configured feeds, producing a file manifest and typed records for the accepted files.

A file's path determines its feed, and its header determines the positions of that feed's columns. Both are computed
as manifest columns, so one query plan handles any number of files, feeds and column orders. A file that is not loaded
has one of these problem codes and a human-readable ``reason``:

===================  ===========  ===================================================
problem              outcome      description
===================  ===========  ===================================================
``unknown_path``     skipped      No feed matches the path or format.
``invalid_path``     skipped      The path matches except for an invalid named part.
``ambiguous_path``   refused      The path can be parsed in more than one way.
``no_header``        empty        The file contains only empty lines.
``unreadable``       refused      Decompression or splitting into records failed.
``not_utf8``         refused      The file is not valid UTF-8.
``missing_header``   refused      A column with no default is missing.
``repeated_header``  refused      A column is duplicated, under any of its aliases.
===================  ===========  ===================================================
"""

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    size,
    struct,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StructField, StructType

from tallyhall.functions import evaluate_once, once
from tallyhall.functions.dates import iso_date
from tallyhall.functions.numbers import nan_to_null, real_number, whole_number
from tallyhall.functions.text import empty_to_null, recode
from tallyhall.settings import Feed
from tallyhall.sources.delimited import (
    cell_text,
    parse_header,
    record_status,
    separator_for_format,
    split_records,
)
from tallyhall.sources.folders import COMPRESSED, read_blocks, read_headers
from tallyhall.sources.paths import PathPattern, diagnose_path_mismatch
from tallyhall.sources.tables import SCHEMAS
from tallyhall.workspace import materialise, repartition_small_scan

FILE_METADATA_COLUMNS = ("file_id", "programme_id", "file_path", "modified_at")
_STATUS_BY_ERROR = {
    "unknown_path": "skipped",
    "invalid_path": "skipped",
    "no_header": "empty",
}
_PARSERS = {"string": empty_to_null, "double": real_number}
_STRICT_PARSERS = _PARSERS | {"bigint": whole_number, "date": iso_date}


class Deliveries(NamedTuple):
    """A ``manifest`` with one row per file, and header-prefixed byte ``blocks`` for the files with no ``fault``."""

    manifest: DataFrame
    blocks: DataFrame


def build_feed_schema(feed: Feed) -> StructType:
    """Return a feed's schema, validating that its settings reference only known columns and path parts."""
    schema = StructType.fromDDL(feed.columns or SCHEMAS[feed.kind])
    if unknown := {*feed.headers, *feed.filled}.difference(schema.names):
        raise ValueError(f"The feed {feed.kind!r} has no columns {sorted(unknown)}.")
    if unknown := set(feed.from_delivery.values()).difference(FILE_METADATA_COLUMNS):
        raise ValueError(
            f"A delivery has no {sorted(unknown)}; choose from {FILE_METADATA_COLUMNS}."
        )
    for template in feed.paths:
        if unknown := set(feed.from_path.values()).difference(
            PathPattern(template).groups
        ):
            raise ValueError(
                f"The path form {template.form!r} has no parts {sorted(unknown)}."
            )
    return schema


def outcome(error: Column) -> Column:
    """Map a file's ``error`` to its load outcome. A null error maps to "loaded"."""
    mapped_status = when(
        error.problem.isin(*_STATUS_BY_ERROR), recode(error.problem, _STATUS_BY_ERROR)
    )
    return mapped_status.when(error.isNull(), "loaded").otherwise("refused")


def _build_error(problem: str, reason: Column) -> Column:
    """Build a struct of ``problem`` and ``reason``, or null if ``reason`` is null."""
    return when(
        reason.isNotNull(),
        struct(lit(problem).alias("problem"), reason.alias("reason")),
    )


def _select_by_feed(
    feeds: Sequence[Feed], build_expr: Callable[[Feed], Column]
) -> Column:
    return coalesce(
        *(when(col("kind") == feed.kind, build_expr(feed)) for feed in feeds)
    )


def _parse_column(text: Column, field: StructField, feed: Feed) -> Column:
    parser = (_PARSERS if feed.lenient else _STRICT_PARSERS).get(
        field.dataType.simpleString()
    )
    return parser(text) if parser else text.try_cast(field.dataType)


# --- Manifest ---


def _parse_path(feed: Feed, pattern: PathPattern, path: Column) -> Column:
    """Parse a path into a struct, or null if it does not match or a part is invalid for its target column's type."""
    schema = build_feed_schema(feed)
    is_valid = pattern.fits(path)
    parts = [pattern.part(name, path) for name in feed.from_path.values()]
    for column, text in zip(feed.from_path, parts):
        is_valid &= isnull(empty_to_null(text)) | isnotnull(
            _parse_column(text, schema[column], feed)
        )
    separator = lit(
        feed.separator or separator_for_format(pattern.part("format", path))
    ).alias("separator")
    parts_array = array(*parts).cast("array<string>").alias("parts")
    return when(is_valid, struct(lit(feed.kind).alias("kind"), separator, parts_array))


def _classify_by_path(
    files_df: DataFrame, feeds: Sequence[Feed], path: Column
) -> DataFrame:
    """Add ``kind``, ``separator`` and the mapped ``parts`` to files with exactly one match, and a ``fault`` to others."""
    if len({feed.kind for feed in feeds}) < max(len(feeds), 1):
        raise ValueError("Declare at least one feed, and each kind only once.")
    matches, format_errors, part_errors = [], [], []
    for feed in feeds:
        for template in feed.paths:
            matches += (
                _parse_path(feed, PathPattern(template, greedy), path)
                for greedy in (True, False)
            )
            for name, message in diagnose_path_mismatch(template, path):
                (format_errors if name == "format" else part_errors).append(message)
    no_match_error = coalesce(
        *(_build_error("unknown_path", message) for message in format_errors),
        *(_build_error("invalid_path", message) for message in part_errors),
        _build_error("unknown_path", lit("no feed has such a path")),
    )
    match_summary = concat_ws(
        " or as ",
        transform("readings", lambda match: concat_ws(" ", match.kind, match.parts)),
    )
    ambiguity_error = _build_error(
        "ambiguous_path", concat(lit("its path can be read as "), match_summary)
    )
    match_count = size("readings")
    return (
        files_df.withColumn(
            "readings", once(array_distinct(array_compact(array(*matches))))
        )
        .withColumn("reading", when(match_count == 1, get("readings", 0)))
        .select(
            *files_df.columns,
            "reading.*",
            when(match_count == 0, no_match_error)
            .when(match_count > 1, ambiguity_error)
            .alias("fault"),
        )
    )


def _content_error() -> Column:
    encoding_error = when(
        ~is_valid_utf8(col("file_bytes").cast("string")), "it is not UTF-8"
    )
    return coalesce(
        _build_error("unreadable", col("damage")),
        _build_error("not_utf8", encoding_error),
    )


def _with_headers(files_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Add each classified file's ``header`` and column positions (``places``), recording any errors in ``fault``."""

    def build_column_specs(feed: Feed) -> Column:
        names = build_feed_schema(feed).names
        specs = [
            {"names": feed.headers_of(name), "least": int(name not in feed.filled)}
            for name in names
        ]
        return from_json(
            lit(json.dumps(specs)), "array<struct<names: array<string>, least: int>>"
        )

    def add_positions(spec: Column) -> Column:
        positions = transform(
            "header",
            lambda name, index: when(array_contains(spec.names, trim(name)), index),
        )
        return spec.withField("places", array_compact(positions))

    def format_reason(prefix: str, is_invalid: Callable[[Column], Column]) -> Column:
        names = transform(
            F.filter("found", is_invalid), lambda spec: array_join(spec.names, " or ")
        )
        return concat(lit(prefix), empty_to_null(array_join(names, ", ")))

    no_header_reason = when(isnull("header") & isnull("damage"), "it has no header")
    error = coalesce(
        "fault",
        _build_error("no_header", no_header_reason),
        _content_error(),
        _build_error(
            "missing_header",
            format_reason(
                "its header lacks ", lambda spec: size(spec.places) < spec.least
            ),
        ),
        _build_error(
            "repeated_header",
            format_reason("its header repeats ", lambda spec: size(spec.places) > 1),
        ),
    )
    return (
        files_df.withColumn(
            "header", once(when(isnotnull("kind"), parse_header(col("separator"))))
        )
        .withColumn(
            "found",
            once(transform(_select_by_feed(feeds, build_column_specs), add_positions)),
        )
        .withColumn("places", transform("found", lambda spec: get(spec.places, 0)))
        .withColumn("fault", once(error))
        .drop("found")
    )


def load_inbox_deliveries(inbox_df: DataFrame, feeds: Sequence[Feed]) -> Deliveries:
    """Load deliveries from an inbox table, treating each file as a single block."""

    def validate_files(df: DataFrame) -> DataFrame:
        files_df = df.select(
            *FILE_METADATA_COLUMNS,
            "file_bytes",
            lit(None).cast("string").alias("damage"),
        )
        return _with_headers(
            _classify_by_path(files_df, feeds, col("file_path")), feeds
        )

    valid_df = validate_files(repartition_small_scan(inbox_df, "file_id")).filter(
        isnull("fault")
    )
    blocks_df = valid_df.withColumn("block_start", lit(0).cast("bigint"))
    return Deliveries(
        materialise(validate_files(inbox_df).drop("file_bytes", "damage")), blocks_df
    )


def load_folder_deliveries(
    files_df: DataFrame, feeds: Sequence[Feed], multi_line: bool = True
) -> Deliveries:
    """Load files from ``folders.list_files``. The manifest reads only headers and ignores suffixes such as ``.gz``."""
    headers_df = read_headers(
        materialise(
            _classify_by_path(
                files_df, feeds, regexp_replace("file_path", COMPRESSED, "")
            )
        )
    )
    validated_df = _with_headers(headers_df, feeds).withColumn(
        "head_size", octet_length("file_bytes")
    )
    manifest_df = materialise(validated_df.drop("file_bytes", "damage"))
    return Deliveries(
        manifest_df,
        read_blocks(manifest_df.filter(isnull("fault")).drop("fault"), multi_line),
    )


# --- Record parsing ---


def _default_value(field: StructField, feed: Feed) -> Column:
    """Return the default for a column missing from a file, taken from its path, its metadata or a constant."""
    if field.name in feed.from_path:
        return _parse_column(
            get("parts", list(feed.from_path).index(field.name)), field, feed
        )
    if field.name in feed.from_delivery:
        return col(feed.from_delivery[field.name]).cast(field.dataType)
    return lit(feed.constants[field.name]).cast(field.dataType)


def _parse_and_validate_row(raw_values: Column, feed: Feed) -> Column:
    """Parse a feed's raw string values into a struct of the typed ``row`` and its validation ``status``."""
    schema, values = build_feed_schema(feed), []
    for index, field in enumerate(schema):
        value = _parse_column(raw_values[index], field, feed)
        if field.name in feed.filled:
            value = when(
                isnull(get("places", index)), _default_value(field, feed)
            ).otherwise(value)
        values.append(value.alias(field.name))

    def add_status(row: Column) -> Column:
        status = record_status(
            (raw_values[index], row[name]) for index, name in enumerate(schema.names)
        )
        return struct(row.alias("row"), status.alias("status"))

    return evaluate_once(struct(*values), add_status)


def parse_records(blocks_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Parse all feeds into one row per record, in one pass with no shuffle. Use ``select_feed_rows`` on the result.

    Each record has a ``status`` as in ``delimited.read_records`` and, unless that is "ok", its ``raw_record``. It is
    located by ``record_no``, counted from the byte offset ``block_start``. An unreadable block has a ``fault``.
    """

    def parse_by_feed(raw_values: Column) -> Column:
        rows = (
            when(
                col("kind") == feed.kind, _parse_and_validate_row(raw_values, feed)
            ).alias(feed.kind)
            for feed in feeds
        )
        return struct(*rows)

    return (
        split_records(
            blocks_df.withColumn("fault", once(_content_error())),
            col("separator"),
            isnotnull("fault"),
        )
        .withColumn(
            "rows", evaluate_once(transform("places", cell_text), parse_by_feed)
        )
        .withColumn(
            "status",
            when(
                isnull("fault"),
                coalesce(*(f"rows.{feed.kind}.status" for feed in feeds)),
            ),
        )
        .withColumn("raw_record", when(col("status") != "ok", col("raw_record")))
        .select(
            "file_id",
            "file_path",
            "kind",
            "block_start",
            "record_no",
            "status",
            "raw_record",
            "rows",
            "fault",
        )
    )


def select_feed_rows(records_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one feed's valid records in its table schema, replacing NaN with null."""
    valid_df = records_df.filter(
        (col("kind") == feed.kind) & (col("status") == "ok")
    ).select(f"rows.{feed.kind}.row.*")
    return valid_df.withColumns(
        {
            name: nan_to_null(name)
            for name, dtype in valid_df.dtypes
            if dtype == "double"
        }
    )
