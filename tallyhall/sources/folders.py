"""Distributed listing and reading of folders containing delimited files of any number and size.

Spark's file sources keep the file listing on the driver, silently skip empty and hidden files, and assume one line
ending per file. Here the listing is a DataFrame, and each task streams a file in blocks of complete records, which
``sources.delimited`` then parses. The folders must be accessible to Arrow: on a shared mount, HDFS, S3 or GCS.

Large files are split across tasks even if their fields contain line breaks. A task cannot tell whether its first line
starts inside quotes, so a quick first pass scans each split for both initial states. Chaining the results from the
header onwards gives the actual state, and a split boundary inside a record moves to that record's end (based on Ge et
al., "Speculative distributed CSV data parsing for big data analytics", 2019, but without speculation).
"""

import codecs
import io
import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    lead,
    lit,
    sequence,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tallyhall import files
from tallyhall.sources.delimited import FIELDS_PATTERN, BARE_CR_PATTERN
from tallyhall.sources.tables import derive_file_columns
from tallyhall.workspace import (
    materialise,
    materialise_with_aggregates,
    get_parallelism,
)

COMPRESSED = r"\.(?:gz|bz2|zst)$"
BLOCK_BYTES = 1 << 20
SPLIT_BYTES = 64 << 20
# An unclosed quote turns the rest of a file into one record, so stop searching for the closing quote at this length.
LONGEST_RECORD_BYTES = 64 << 20
_FIRST_READ_BYTES = 4096
_PATHS_PER_TASK = 1000
# Estimated compression ratio, used only to size tasks.
_PACKING = 8

_LISTED = pa.schema(
    {
        "root": pa.string(),
        "location": pa.string(),
        "file_path": pa.string(),
        "is_folder": pa.bool_(),
        "size": pa.int64(),
        "modified_at": pa.timestamp("us"),
    }
)
_PIECE = pa.schema(
    {"block_start": pa.int64(), "file_bytes": pa.binary(), "damage": pa.string()}
)
_QUOTING = pa.schema(
    {"opens": pa.bool_(), "stays_open": pa.bool_(), "closing": pa.int64()}
)


class CorruptFileError(ValueError):
    """Non-retryable error raised when a file cannot be split into records."""


def _shared_out(paths: DataFrame, path_count: int, size: int = 0) -> DataFrame:
    """Repartition by path count and total data size, since each row represents a whole file or folder."""
    num_partitions = max(
        get_parallelism(paths.sparkSession),
        math.ceil(path_count / _PATHS_PER_TASK),
        math.ceil(size / SPLIT_BYTES),
    )
    return paths.repartition(min(num_partitions, max(path_count, 1)))


# --- Listing ---


def _list_children(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """List the direct children of each folder. If a path points to a file, list the file itself."""
    for folder, filesystem in _iter_with_filesystems(batches):
        path_info = filesystem.get_file_info(folder["location"])
        children = [
            {
                "root": folder["root"],
                "location": child.path,
                "file_path": f"{folder['file_path']}/{child.base_name}".lstrip("/"),
                "is_folder": child.type == FileType.Directory,
                "size": child.size,
                "modified_at": child.mtime,
            }
            for child in (
                [path_info]
                if path_info.is_file
                else filesystem.get_file_info(FileSelector(path_info.path))
            )
        ]
        yield pa.RecordBatch.from_pylist(children, _LISTED)


def _iter_with_filesystems(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, FileSystem]]:
    filesystems = {}
    for batch in batches:
        for row in batch.to_pylist():
            if row["root"] not in filesystems:
                filesystems[row["root"]] = FileSystem.from_uri(row["root"])[0]
            yield row, filesystems[row["root"]]


def list_files(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """List files under ``folders`` recursively, with the inbox columns but ``size`` and location instead of content.

    Each ``file_path`` is prefixed with its folder's key. The traversal is breadth-first, with one job per level.
    """
    roots = []
    for name, folder in folders.items():
        if not files.exists(spark, folder):
            raise FileNotFoundError(folder)
        root = files.to_uri(spark, folder)
        roots.append(
            {"root": root, "location": FileSystem.from_uri(root)[1], "file_path": name}
        )
    folders_df = spark.createDataFrame(
        pa.Table.from_pylist(roots, _LISTED), _listing_schema()
    )
    folder_count = len(roots)
    file_dfs = []
    while folder_count or not file_dfs:
        children_df = _shared_out(folders_df, folder_count).mapInArrow(
            _list_children, _listing_schema()
        )
        children_df, aggregates = materialise_with_aggregates(
            children_df, folders=count_if("is_folder")
        )
        file_dfs.append(children_df.where(~col("is_folder")))
        folders_df = children_df.where(col("is_folder"))
        folder_count = aggregates["folders"]
    listing_df = reduce(DataFrame.union, file_dfs)
    return listing_df.select(
        *derive_file_columns(col("file_path")),
        "modified_at",
        "size",
        "root",
        "location",
    )


def _listing_schema() -> StructType:
    return from_arrow_schema(_LISTED, prefer_timestamp_ntz=True)


# --- Reading ---


def _record_pattern(separator: str) -> bytes:
    return rf"{FIELDS_PATTERN}\r?\n".replace("<sep>", re.escape(separator)).encode()


def _validate_records(records: bytes, separator: str, offset: int) -> bytes:
    """Reject unclosed quotes and bare carriage returns, which would merge lines or end up in field values."""
    terminated = records.removeprefix(codecs.BOM_UTF8) + b"\n"
    valid_length = re.match(
        b"(?:%b)*+"
        % _record_pattern(separator).replace(BARE_CR_PATTERN.encode(), b"(?!)"),
        terminated,
    ).end()
    if valid_length < len(terminated):
        raise CorruptFileError(
            f"it has an open quote or a stray carriage return after byte {offset + valid_length}"
        )
    return records


def read_first_record(stream: BinaryIO, separator: str) -> bytes:
    """Read through the end of the first record, or the whole file if that record has no line terminator."""
    pattern = re.compile(
        rb"(?:%b)?+(?:\r?\n)*+%b" % (codecs.BOM_UTF8, _record_pattern(separator))
    )
    buffer = b""
    while not pattern.match(buffer) and (
        chunk := stream.read(max(len(buffer), _FIRST_READ_BYTES))
    ):
        buffer += chunk
        if len(buffer) > LONGEST_RECORD_BYTES:
            raise CorruptFileError("its header never ends")
    match = pattern.match(buffer)
    return _validate_records(match[0] if match else buffer, separator, 0)


def _read_lines(stream: BinaryIO, size: int) -> bytes:
    """Read ``size`` bytes, then continue through the next line ending."""
    return stream.read(size) + stream.readline(LONGEST_RECORD_BYTES)


def scan_quote_state(stream: BinaryIO, separator: str, start: int, end: float) -> dict:
    """Track the quote state from the current stream offset ``start`` through the line containing ``end``.

    ``opens`` is whether the range ends inside quotes if it starts outside, and ``stays_open`` if it starts inside. In
    the latter case, ``closing`` is the offset of the first record's last byte, or None if it extends past the range.
    """
    record_regex = re.compile(_record_pattern(separator))
    block_regex = re.compile(b"(?:%b)*+" % _record_pattern(separator))
    opens, stays_open, record_end, position = False, True, None, start
    while position <= end and (
        lines := _read_lines(stream, min(BLOCK_BYTES, end - position))
    ):
        if b'"' in lines:
            lines_by_state = {False: lines, True: b'"' + lines}
            if record_end is None and (
                match := record_regex.match(lines_by_state[True])
            ):
                record_end = position + match.end() - 2
            ends_in_quotes = {
                in_quotes: not block_regex.fullmatch(lines_by_state[in_quotes])
                for in_quotes in {opens, stays_open}
            }
            opens, stays_open = ends_in_quotes[opens], ends_in_quotes[stays_open]
        position += len(lines)
    return {"opens": opens, "stays_open": stays_open, "closing": record_end}


def iter_record_blocks(
    stream: BinaryIO, separator: str, start: int, end: float
) -> Iterator[tuple[int, bytes]]:
    """Yield offsets and blocks of complete records, from the current offset ``start`` through the line at ``end``."""
    block_regex = re.compile(b"(?:%b)*+" % _record_pattern(separator))
    buffer = b""
    position = start
    while position <= end:
        chunk = _read_lines(stream, min(max(BLOCK_BYTES, len(buffer)), end - position))
        if not chunk:
            break
        buffer = buffer + chunk
        position = position + len(chunk)
        if block_size := (
            block_regex.match(buffer).end()
            if b'"' in buffer
            else buffer.rfind(b"\n") + 1
        ):
            block = buffer[:block_size]
            buffer = buffer[block_size:]
            yield start, (
                _validate_records(block, separator, start)
                if block.count(b"\r") > block.count(b"\r\n")
                else block
            )
            start += block_size
        if len(buffer) >= LONGEST_RECORD_BYTES:
            raise CorruptFileError(f"the record at byte {start} never ends")
    if buffer:
        yield start, _validate_records(buffer, separator, start)


def _read_header(stream: BinaryIO, file: dict) -> Iterator[dict]:
    yield {"file_bytes": read_first_record(stream, file["separator"])}


def _seek_to_split(stream: BinaryIO, split: dict) -> tuple[bytes, int, float]:
    """Read the header and seek to the split, which covers lines starting after ``cut`` and up to ``next_cut``."""
    header = stream.read(split["head_size"])
    start = (
        stream.seek(split["cut"]) + len(_read_lines(stream, 0))
        if split["split"]
        else len(header)
    )
    return header, start, split["next_cut"] or math.inf


def _scan_split_quotes(stream: BinaryIO, split: dict) -> Iterator[dict]:
    _, start, end = _seek_to_split(stream, split)
    yield scan_quote_state(stream, split["separator"], start, end)


def _read_blocks_with_header(stream: BinaryIO, split: dict) -> Iterator[dict]:
    header, start, end = _seek_to_split(stream, split)
    for offset, block in iter_record_blocks(stream, split["separator"], start, end):
        yield {"block_start": offset, "file_bytes": header + block}


def _read_file_chunks(
    files_df: DataFrame,
    chunk_reader: Callable[[BinaryIO, dict], Iterator[dict]],
    chunk_schema: pa.Schema = _PIECE,
) -> DataFrame:
    """Return one row per file chunk, reporting corruption in ``damage``. Filesystem errors fail the task."""

    def iter_chunks(file: dict, filesystem: FileSystem) -> Iterator[dict]:
        if filesystem.get_file_info(file["location"]).size != file["size"]:
            raise OSError(f"{file['file_path']} has changed since the load began.")
        is_compressed = re.search(COMPRESSED, file["location"])
        opener = (
            filesystem.open_input_stream
            if is_compressed
            else filesystem.open_input_file
        )
        with io.BufferedReader(opener(file["location"])) as stream:
            try:
                yield from chunk_reader(stream, file)
            except (CorruptFileError, OSError) as error:
                if isinstance(error, OSError) and not (
                    is_compressed and re.search("compress|inflate", str(error))
                ):
                    raise
                yield {"damage": str(error)}

    def read_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.schema([*batch.schema, *chunk_schema])
            for file, filesystem in _iter_with_filesystems([batch]):
                yield from (
                    pa.RecordBatch.from_pylist([file | chunk], schema)
                    for chunk in iter_chunks(file, filesystem)
                )

    return files_df.mapInArrow(
        read_batches, StructType([*files_df.schema, *from_arrow_schema(chunk_schema)])
    )


def read_headers(files_df: DataFrame) -> DataFrame:
    """Add the first record as ``file_bytes`` for each file with a ``separator``. Other files are not opened."""
    has_separator = isnotnull("separator")
    headers_df = _read_file_chunks(
        _shared_out(files_df.where(has_separator), files_df.count()), _read_header
    )
    return headers_df.unionByName(
        files_df.where(~has_separator), allowMissingColumns=True
    ).drop("block_start")


def _align_splits_to_records(splits_df: DataFrame) -> DataFrame:
    """Move each boundary whose line ends inside quotes to its record's end, dropping splits contained in one record.

    A split whose final quote state is independent of its initial state resets it. Each later ``opens`` toggles it.
    """
    file_window = Window.partitionBy("root", "file_path").orderBy("split")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    flips_at_reset = F.max(when(col("opens") == col("stays_open"), col("flips"))).over(
        preceding_window
    )
    starts_in_quotes = (col("flips") - zeroifnull(flips_at_reset)) % 2 == 1
    return (
        materialise(_read_file_chunks(splits_df, _scan_split_quotes, _QUOTING))
        .withColumn("flips", count_if("opens").over(preceding_window))
        .withColumn("cut", when(starts_in_quotes, col("closing")).otherwise(col("cut")))
        .where(isnotnull("cut"))
        .withColumn("next_cut", lead("cut").over(file_window))
        .select(*splits_df.columns)
    )


def read_blocks(files_df: DataFrame, multi_line: bool = True) -> DataFrame:
    """Read each file as blocks of bounded size. Every block's ``file_bytes`` starts with the file's header.

    ``files_df`` must include ``separator`` and ``head_size`` in bytes. Large files are split and read twice unless
    ``multi_line`` is False, which assumes that no field contains a line break. Compressed files are not splittable,
    so the blocks of large ones are repartitioned after decompression, before the much more expensive parsing.
    """
    is_compressed = col("location").rlike(COMPRESSED)
    uncompressed_size = when(is_compressed, col("size") * _PACKING).otherwise(
        col("size")
    )
    num_splits = greatest(
        when(~is_compressed, ceil((col("size") - col("head_size")) / SPLIT_BYTES)),
        lit(1),
    )
    is_multi_split = num_splits > 1
    is_large_compressed = is_compressed & (uncompressed_size > SPLIT_BYTES)
    metrics = (
        num_splits,
        uncompressed_size,
        when(is_multi_split, num_splits),
        when(is_large_compressed, uncompressed_size),
    )
    total_splits, total_size, multi_split_count, large_compressed_size = files_df.agg(
        *(zeroifnull(F.sum(metric)) for metric in metrics)
    ).first()

    split_offset = col("head_size") + col("split") * SPLIT_BYTES
    splits_df = files_df.withColumn("split", explode(sequence(lit(0), num_splits - 1)))
    splits_df = splits_df.withColumns(
        {
            "cut": split_offset,
            "next_cut": when(col("split") < num_splits - 1, split_offset + SPLIT_BYTES),
        }
    )
    if multi_line and multi_split_count:
        unaligned_df = _shared_out(
            splits_df.where(is_multi_split),
            multi_split_count,
            multi_split_count * SPLIT_BYTES,
        )
        splits_df = splits_df.where(~is_multi_split).union(
            _align_splits_to_records(unaligned_df)
        )
    if not large_compressed_size:
        return _read_file_chunks(
            _shared_out(splits_df, total_splits, total_size), _read_blocks_with_header
        )
    blocks_df = _read_file_chunks(
        _shared_out(
            splits_df.where(~is_large_compressed),
            total_splits,
            total_size - large_compressed_size,
        ),
        _read_blocks_with_header,
    )
    decompressed_df = _read_file_chunks(
        _shared_out(
            splits_df.where(is_large_compressed), total_splits, large_compressed_size
        ),
        _read_blocks_with_header,
    )
    num_partitions = max(
        get_parallelism(files_df.sparkSession),
        math.ceil(large_compressed_size / SPLIT_BYTES),
    )
    return blocks_df.union(
        decompressed_df.repartition(num_partitions, "file_path", "block_start")
    )
