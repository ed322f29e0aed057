"""Read grant workbooks from the inbox in parallel into a single DataFrame of sheet rows."""

import io
import posixpath
import string
import zipfile
from collections.abc import Collection, Iterable, Iterator, Sequence
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, inline
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhall.workspace import repartition_small_scan

SheetRows = dict[int, dict[int, str]]

_STREAM_ABOVE_BYTES = 8 << 20

# A record is either a sheet row (row_no is set) or the read outcome of a sheet or file (row_no is null).
_RECORD_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "sheet": pa.string(),
        "row_no": pa.int64(),
        "theme": pa.string(),
        "metric": pa.string(),
        "headers": pa.list_(pa.string()),
        "periods": pa.list_(pa.string()),
        "programme_id": pa.int64(),
        "file_path": pa.string(),
        "outcome": pa.string(),
        "detail": pa.string(),
    }
)


# --- Raw XLSX cell extraction ---


def read_sheets(content: bytes, sheet_names: Collection[str]) -> dict[str, SheetRows]:
    """Return the non-empty cells of each requested sheet in the file, keyed by row number and then column number."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts_by_id, shared_strings = {}, []
        for relationship in _iter_elements(
            archive, "xl/_rels/workbook.xml.rels", "Relationship"
        ):
            part_path = posixpath.normpath(
                posixpath.join("/xl", relationship.attrib["Target"])
            ).lstrip("/")
            parts_by_id[relationship.attrib["Id"]] = part_path
            if relationship.get("Type", "").endswith("/sharedStrings"):
                shared_strings = [
                    _extract_text(element)
                    for element in _iter_elements(archive, part_path, "si")
                ]
        sheets = {}
        for sheet in _iter_elements(archive, "xl/workbook.xml", "sheet"):
            attributes = {
                name.rpartition("}")[2]: value for name, value in sheet.attrib.items()
            }
            if attributes["name"] in sheet_names and attributes["name"] not in sheets:
                sheets[attributes["name"]] = _read_non_empty_rows(
                    archive, parts_by_id[attributes["id"]], shared_strings
                )
        return sheets


def _iter_elements(
    archive: zipfile.ZipFile, part_path: str, name: str
) -> Iterator[ElementTree.Element]:
    """Yield XML elements by tag name. Large parts are streamed, which is slower but frees each element after use."""
    with archive.open(part_path) as stream:
        if archive.getinfo(part_path).file_size <= _STREAM_ABOVE_BYTES:
            root = ElementTree.parse(stream).getroot()
            yield from root.iter(root.tag[: root.tag.find("}") + 1] + name)
            return
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == name:
                yield element
                element.clear()


def _extract_text(element: ElementTree.Element) -> str:
    """Extract plain or rich text in document order, excluding phonetic hints."""
    nodes = (
        node
        for child in element
        if not child.tag.endswith("}rPh")
        for node in child.iter()
    )
    return "".join(node.text or "" for node in nodes if node.tag.endswith("}t"))


def _column_number(letters: str) -> int:
    last_digit = ord(letters[-1]) - ord("A") + 1
    return (
        last_digit
        if len(letters) == 1
        else 26 * _column_number(letters[:-1]) + last_digit
    )


def _cell_text(cell: ElementTree.Element, shared_strings: list[str]) -> str | None:
    for child in cell:
        if child.tag.endswith("}v") and child.text:
            return (
                shared_strings[int(child.text)] if cell.get("t") == "s" else child.text
            )
        if child.tag.endswith("}is"):
            return _extract_text(child)
    return None


def _read_non_empty_rows(
    archive: zipfile.ZipFile, part_path: str, shared_strings: list[str]
) -> SheetRows:
    """Read a sheet's non-empty rows. A row or cell with no address takes the position after the previous one."""
    rows: SheetRows = {}
    row_no = 0
    for row in _iter_elements(archive, part_path, "row"):
        row_no = int(row.get("r", row_no + 1))
        column_no = 0
        for cell in row:
            address = cell.get("r")
            column_no = (
                _column_number(address.rstrip(string.digits))
                if address
                else column_no + 1
            )
            if text := _cell_text(cell, shared_strings):
                rows.setdefault(row_no, {})[column_no] = text
    return rows


# --- Workbook scanning ---


def _parse_sheet_rows(rows: SheetRows) -> list[dict] | None:
    """Return the data rows, or None if the header lacks THEME or METRIC. Duplicate headers use the leftmost column."""
    columns: dict[str, int] = {}
    for column_no, header in sorted(rows.get(1, {}).items()):
        columns.setdefault(header, column_no)
    if not {"THEME", "METRIC"} <= columns.keys():
        return None
    period_headers = [header for header in columns if header.startswith("PERIOD")]
    return [
        {
            "row_no": row_no,
            "theme": cells.get(columns["THEME"]),
            "metric": cells.get(columns["METRIC"]),
            "headers": period_headers,
            "periods": [cells.get(columns[header]) for header in period_headers],
        }
        for row_no, cells in rows.items()
        if row_no > 1
    ]


def _parse_workbook(
    metadata: dict, content: bytes, sheet_names: Sequence[str]
) -> Iterator[dict]:
    sheets = read_sheets(content, sheet_names)
    for sheet_name in sheet_names:
        rows = _parse_sheet_rows(sheets.get(sheet_name, {}))
        outcome = (
            "missing_sheet"
            if sheet_name not in sheets
            else "missing_headers" if rows is None else "read"
        )
        yield {**metadata, "sheet": sheet_name, "outcome": outcome}
        for row in rows or ():
            yield {"file_id": metadata["file_id"], "sheet": sheet_name, **row}


def scan_workbooks(inbox_df: DataFrame, sheet_names: Sequence[str]) -> DataFrame:
    """Read the named sheets of every XLSX file. Use ``select_sheet_rows`` and ``get_read_outcomes`` on the result.

    Each task processes one workbook at a time. A corrupt file produces the outcome "unreadable" and no data rows.
    """

    def read_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for metadata, content in zip(
                batch.drop_columns("file_bytes").to_pylist(), batch["file_bytes"]
            ):
                try:
                    records = pa.Table.from_pylist(
                        list(_parse_workbook(metadata, content.as_py(), sheet_names)),
                        _RECORD_SCHEMA,
                    )
                except MemoryError:
                    raise
                except Exception as error:
                    # Corruption can raise zip, zlib, XML, lookup or number parsing errors, depending on its location.
                    error_record = {
                        **metadata,
                        "outcome": "unreadable",
                        "detail": repr(error),
                    }
                    records = pa.Table.from_pylist([error_record], _RECORD_SCHEMA)
                yield from records.to_batches(max_chunksize=50_000)

    workbooks_df = inbox_df.where(col("file_path").endswith(".xlsx"))
    return repartition_small_scan(
        workbooks_df.select("file_id", "programme_id", "file_path", "file_bytes"),
        "file_id",
    ).mapInArrow(read_batches, from_arrow_schema(_RECORD_SCHEMA))


def select_sheet_rows(scan_df: DataFrame) -> DataFrame:
    """Select sheet rows for the grant transformations, with one workbook per file and period cells in an array."""
    return scan_df.where(col("row_no").isNotNull()).select(
        col("file_id").alias("workbook_id"),
        "sheet",
        "row_no",
        "theme",
        "metric",
        "periods",
    )


def explode_period_cells(scan_df: DataFrame) -> DataFrame:
    """Return one row per sheet row and period column, including empty cells."""
    cells = inline(arrays_zip("headers", "periods")).alias("period", "raw_value")
    return scan_df.select("*", cells).select(
        "file_id", "sheet", "row_no", "period", "theme", "metric", "raw_value"
    )


def get_read_outcomes(scan_df: DataFrame) -> DataFrame:
    """Return read outcomes: one row per requested sheet of each file, or a single row for an unreadable file."""
    return scan_df.where(col("outcome").isNotNull()).select(
        "file_id", "programme_id", "file_path", "sheet", "outcome", "detail"
    )


def get_read_errors(scan_df: DataFrame) -> DataFrame:
    """Return the outcomes for unreadable files, missing sheets and sheets missing required headers."""
    return get_read_outcomes(scan_df).where(col("outcome") != "read")
