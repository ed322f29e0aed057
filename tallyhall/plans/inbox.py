"""Ingest the raw files submitted by programmes, quarantining unreadable files and records."""

import json
import logging
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, isnull
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhall.functions.dates import iso_date
from tallyhall.functions.numbers import whole_number
from tallyhall.plans.grants import SHEET_KEYS, clean_labels, period_total
from tallyhall.settings import GRANTS, GrantSettings, PathTemplate
from tallyhall.sinks.published import publish_csv, publish_parquet, table_folder
from tallyhall.sources.delimited import Field, read_records, read_tree
from tallyhall.sources.tables import read_inbox
from tallyhall.sources.workbooks import (
    explode_period_cells,
    get_read_errors,
    scan_workbooks,
)
from tallyhall.workspace import (
    materialise,
    materialise_with_aggregates,
    resolve_output_folder,
)

EVENT_FIELDS = (
    Field("date", "event_date", iso_date),
    Field("events", "event_count", whole_number),
    Field("attendances", "attendances", whole_number),
)
TICKET_FIELDS = (
    Field("ward_code", "ward_code"),
    Field("orders", "order_count", whole_number),
    Field("tickets", "ticket_count", whole_number),
)
TICKET_PATHS = PathTemplate("extracts/{month}/{batch}/tickets_by_ward.{format}")

_log = logging.getLogger(__name__)

# Each row represents either a hex or, when ``fault`` is set, an unreadable file.
_LAYOUT_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "programme_id": pa.int64(),
        "ward_code": pa.string(),
        "layout": pa.string(),
        "name": pa.string(),
        "label": pa.string(),
        "q": pa.int32(),
        "r": pa.int32(),
        "colour": pa.string(),
        "file_path": pa.string(),
        "fault": pa.string(),
    }
)
_HEX_FIELD_TYPES = {"n": str, "label": str, "q": int, "r": int, "colour": str}


# --- Event and ticket extracts ---


def event_records(inbox: DataFrame) -> DataFrame:
    """Parse all events-by-date extracts into records, each with its parse ``status``."""
    return read_records(
        inbox.where(col("file_path").endswith("/events_by_date.csv")), EVENT_FIELDS
    )


def read_ticket_records(
    inbox: DataFrame, ticket_paths: PathTemplate = TICKET_PATHS
) -> DataFrame:
    """Read all tickets-by-ward extracts in any of the three supported formats, adding path components as columns."""
    return read_tree(inbox, ticket_paths, TICKET_FIELDS)


def run_event_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the event extracts as typed records, and quarantine invalid ones with their source file and raw text."""
    inbox = read_inbox(spark, f"{data_dir}/source_files")
    records = materialise(event_records(inbox))
    invalid_df = records.where(col("status") != "ok").select(
        "file_id", "file_path", "record_no", "status", "raw_record"
    )
    publish_parquet(
        invalid_df, table_folder(spark, output_dir, "quarantine/event_records")
    )
    return records.select(
        "file_id", "record_no", *(field.name for field in EVENT_FIELDS), "status"
    )


def run_ticket_extracts(
    spark: SparkSession, data_dir: str, ticket_paths: PathTemplate = TICKET_PATHS
) -> DataFrame:
    """Read the directory tree of ticket extracts into a single DataFrame."""
    inbox = read_inbox(spark, f"{data_dir}/source_files")
    records = read_ticket_records(
        inbox.select("file_id", "file_path", "file_bytes"), ticket_paths
    )
    return records.drop("file_path", "record_no", "status", "raw_record")


# --- Grant workbooks ---


def ingest_workbooks(scan_df: DataFrame, output: str) -> DataFrame:
    """Run a workbook scan once, and list unreadable files and missing sheets under ``quarantine/workbooks``."""
    scan_df, stats = materialise_with_aggregates(
        scan_df, problems=count_if(col("outcome") != "read")
    )
    path = table_folder(scan_df.sparkSession, output, "quarantine/workbooks")
    publish_csv(get_read_errors(scan_df).hint("rebalance"), path)
    if stats["problems"]:
        _log.warning(
            "%d workbooks or sheets could not be read; see %s", stats["problems"], path
        )
    return scan_df


def scan_and_clean(inbox: DataFrame, grants: GrantSettings = GRANTS) -> DataFrame:
    """Scan the inbox's workbooks and clean their rows in a single pass."""
    scan_df = scan_workbooks(inbox, grants.sheets)
    return scan_df.withColumns(
        clean_labels(grants) | {"total": period_total(scan_df)}
    ).drop("headers", "periods")


def extract_cleaned_metrics(cleaned_df: DataFrame) -> DataFrame:
    """Convert labelled rows from ``scan_and_clean`` to the grant metrics schema, with ``file_id`` as ``workbook_id``."""
    labelled_df = cleaned_df.where(
        isnotnull("theme") & isnotnull("metric")
    ).withColumnRenamed("file_id", "workbook_id")
    return labelled_df.select(
        *SHEET_KEYS, "row_no", "strand", "theme", "metric", "total"
    )


def read_metrics(
    spark: SparkSession,
    workbooks_path: str,
    output: str,
    grants: GrantSettings = GRANTS,
) -> DataFrame:
    """Read and clean all workbooks in a directory or inbox table, reporting read errors under ``output``."""
    return extract_cleaned_metrics(
        ingest_workbooks(
            scan_and_clean(read_inbox(spark, workbooks_path), grants), output
        )
    )


def run_workbook_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grants: GrantSettings = GRANTS,
) -> DataFrame:
    """Read the inbox's workbooks into a long-format table of period cells."""
    scan_df = scan_workbooks(
        read_inbox(spark, f"{data_dir}/source_files"), grants.sheets
    )
    return explode_period_cells(
        ingest_workbooks(scan_df, resolve_output_folder(spark, output_dir))
    )


# --- Hex map layouts ---


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON.")


def _parse_hexes(content: bytes) -> Iterator[dict]:
    """Yield the hexes in a layout file. The JSON is fully parsed and duplicate keys resolved before type validation."""
    match json.loads(content.decode("utf-8-sig"), parse_constant=_reject_json_constant):
        case {"layout": str(layout), "hexes": dict(hexes)} if all(
            type(entry) is dict for entry in hexes.values()
        ):
            for code, entry in hexes.items():
                fields = {
                    name: entry[name]
                    for name in _HEX_FIELD_TYPES
                    if entry.get(name) is not None
                }
                if any(
                    type(value) is not _HEX_FIELD_TYPES[name]
                    for name, value in fields.items()
                ):
                    raise ValueError(
                        f"A member of the hex {code!r} has the wrong type."
                    )
                yield {
                    "ward_code": code,
                    "layout": layout,
                    "name": fields.pop("n", None),
                    **fields,
                }
        case _:
            raise ValueError(
                "Expected a text 'layout' and an object 'hexes' of objects."
            )


def _read_layouts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for metadata, content in zip(
            batch.drop_columns("file_bytes").to_pylist(), batch["file_bytes"]
        ):
            try:
                output_batch = pa.RecordBatch.from_pylist(
                    [metadata | row for row in _parse_hexes(content.as_py())],
                    _LAYOUT_SCHEMA,
                )
            except (ValueError, OverflowError, RecursionError) as error:
                output_batch = pa.RecordBatch.from_pylist(
                    [metadata | {"fault": ascii(str(error))}], _LAYOUT_SCHEMA
                )
            yield output_batch


def scan_layouts(inbox: DataFrame) -> DataFrame:
    """Parse layouts on the executors. Spark's JSON reader would coerce numbers to strings and miss malformed input."""
    layouts = inbox.where(col("file_path").endswith(".hexjson"))
    contents = layouts.select("file_id", "programme_id", "file_path", "file_bytes")
    return contents.mapInArrow(_read_layouts, from_arrow_schema(_LAYOUT_SCHEMA))


def extract_layout_hexes(scan_df: DataFrame) -> DataFrame:
    """Return one row per readable layout file and ward code. Duplicate codes resolve to the last entry."""
    return scan_df.where(isnull("fault")).drop("file_path", "fault")


def run_layout_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the inbox's layouts as one row per hex, and list unreadable files under ``quarantine/layouts``."""
    scan_df = materialise(scan_layouts(read_inbox(spark, f"{data_dir}/source_files")))
    errors_df = scan_df.where(isnotnull("fault")).select(
        "file_id", "programme_id", "file_path", "fault"
    )
    publish_csv(
        errors_df.hint("rebalance"),
        table_folder(spark, output_dir, "quarantine/layouts"),
    )
    return extract_layout_hexes(scan_df).drop("programme_id")
