"""Publish report tables. Each run either replaces a table completely or leaves it unchanged.

A table is written to a hidden staging directory next to its target and swapped in with two renames once complete, so a
run that fails or is interrupted while computing does not affect published data. The previous version is moved to
``_superseded`` and kept until it is removed manually. Each table supports a single writer at a time.

Spark marks a complete table with ``_SUCCESS``, and downstream reads require that marker. If a run is killed between
renames, ``resolve_readable_path`` still locates its tables, and ``recover_pending_swaps`` completes the swap.
"""

import json
import logging
import re
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, octet_length, regexp_count, sha2, when

from tallyhall import files
from tallyhall.workspace import materialise, resolve_output_folder

# Overwrite all existing partitions and write the _SUCCESS marker, regardless of cluster defaults.
OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
}
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
CSV_WRITE_OPTIONS = (
    _CSV_DIALECT
    | OVERWRITE_OPTIONS
    | {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
)
# An empty field is null and "" is an empty string. The reader only distinguishes them if nullValue is set to
# something else, so use a sentinel built with Unicode noncharacters.
CSV_READ_OPTIONS = _CSV_DIALECT | {"multiLine": True, "nullValue": "\uffffnull\uffff"}

MAX_NAME_BYTES = 255
DIGEST_PREFIX = "sha256-"
# Characters that Spark percent-encodes (three bytes each) in partition directory names.
_ESCAPED_CHAR_PATTERN = r"""[\x01-\x1F\x7F"#%'*/:=?\\{\[\]^]"""
_TABLE_ENTRY_PATTERN = re.compile(r"\.?(?:part-|_|spark-staging-)|\w+=")
SUPERSEDED_DIR = "_superseded"
_DRAFT, _READY = "_draft-", "_ready.json"
_swap_lock = threading.Lock()
_log = logging.getLogger(__name__)


class IncompleteTableError(RuntimeError):
    """The table is missing, or the run that wrote it did not finish."""


def is_complete(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, f"{path}/_SUCCESS")


def table_folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the output path for table ``name`` under ``output_dir``, which defaults to the shared output directory.

    Raises ``FileExistsError`` if the path holds anything other than a complete or partially written table, so that a
    misconfigured path cannot overwrite unrelated files.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/{name}"
    if not is_complete(spark, path):
        for entry in files.list_directory(spark, path):
            if not _TABLE_ENTRY_PATTERN.match(entry):
                raise FileExistsError(
                    f"{path} holds {entry}, so it is not a table and will not be replaced."
                )
    return path


# --- Atomic table replacement ---


def generate_version_name() -> str:
    """Return a unique version name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


def _pending_moves(
    spark: SparkSession, output_dir: str, version: str, names: Sequence[str]
) -> Iterator[tuple[str, str]]:
    """Yield the (source, target) renames still needed to publish a version's staged tables."""
    for name in names:
        staging_path = f"{output_dir}/{_DRAFT}{version}/{name}"
        table_path = f"{output_dir}/{name}"
        if files.exists(spark, staging_path):
            if files.exists(spark, table_path):
                yield table_path, f"{output_dir}/{SUPERSEDED_DIR}/{version}/{name}"
            yield staging_path, table_path


def _find_ready_versions(
    spark: SparkSession, output_dir: str
) -> Iterator[tuple[str, list[str]]]:
    """Yield (version, table names) for each staged version that is marked ready but whose run has not finished."""
    for entry in files.list_directory(spark, output_dir):
        if entry.startswith(_DRAFT) and files.exists(
            spark, marker_path := f"{output_dir}/{entry}/{_READY}"
        ):
            yield entry.removeprefix(_DRAFT), json.loads(
                files.read_text(spark, marker_path)
            )


def _finish_swap(
    spark: SparkSession, output_dir: str, version: str, names: Sequence[str]
) -> list[str]:
    """Apply the remaining renames of an interrupted swap and return the names of the tables moved."""
    pending_tables = [
        name
        for name in names
        if files.exists(spark, f"{output_dir}/{_DRAFT}{version}/{name}")
    ]
    for source, target in _pending_moves(spark, output_dir, version, pending_tables):
        files.move(spark, source, target)
    return pending_tables


class Publication:
    """Context manager that replaces a set of tables in one directory on exit, or none of them if the block raises.

    A ready marker is written once all tables are staged. If a rename then fails, earlier renames are rolled back. If
    the process is killed instead, the next publication of any of these tables completes the swap first.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.version = generate_version_name()
        self.drafts = files.ManagedDirectory(spark, f"{folder}/{_DRAFT}{self.version}")
        self.names: list[str] = []

    def draft(self, name: str) -> str:
        """Register table ``name`` for publication and return its staging path."""
        with _swap_lock:
            for version, names in _find_ready_versions(self.spark, self.folder):
                if name in names:
                    _finish_swap(self.spark, self.folder, version, names)
        table_folder(self.spark, self.folder, name)
        self.names.append(name)
        return f"{self.drafts.path}/{name}"

    def __enter__(self) -> "Publication":
        return self

    def __exit__(self, exc_type: type | None, *exc_details: object) -> None:
        rollback_log = []
        with _swap_lock:
            try:
                if exc_type is None:
                    files.create_text_file_atomically(
                        self.spark,
                        f"{self.drafts.path}/{_READY}",
                        json.dumps(self.names),
                    )
                    for source, target in _pending_moves(
                        self.spark, self.folder, self.version, self.names
                    ):
                        rollback_log.append((source, target))
                        files.move(self.spark, source, target)
                    rollback_log.clear()
            finally:
                for source, target in reversed(rollback_log):
                    if not files.exists(self.spark, source):
                        files.move(self.spark, target, source)
                self.drafts.remove()


@contextmanager
def _staged_overwrite(spark: SparkSession, path: str) -> Iterator[str]:
    output_dir, _, name = files.qualify_path(spark, path).rpartition("/")
    with Publication(spark, output_dir) as publication:
        yield publication.draft(name)


def publish_csv(
    df: DataFrame, path: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` as CSV with a header, partitioned by ``partition_cols``, and read it back."""
    with _staged_overwrite(df.sparkSession, path) as staging_path:
        df.write.options(**CSV_WRITE_OPTIONS).partitionBy(*partition_cols).csv(
            staging_path
        )
    return df.sparkSession.read.schema(df.schema).options(**CSV_READ_OPTIONS).csv(path)


def publish_parquet(
    df: DataFrame, path: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` as Parquet, partitioned by ``partition_cols``, and read it back."""
    with _staged_overwrite(df.sparkSession, path) as staging_path:
        df.write.options(**OVERWRITE_OPTIONS).partitionBy(*partition_cols).parquet(
            staging_path
        )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_atomically(
    spark: SparkSession,
    output: str,
    names: Iterable[str],
    job: Callable[[str], DataFrame],
) -> DataFrame:
    """Run ``job`` against a staging directory, then replace all of the tables ``names`` in ``output``, or none.

    The job's result is materialised before the swap, so it should be a summary rather than the tables themselves.
    """
    with Publication(spark, output) as publication:
        for name in names:
            publication.draft(name)
        return materialise(job(publication.drafts.path))


# --- Crash recovery ---


def resolve_readable_path(spark: SparkSession, path: str) -> str:
    """Return the path of the table's latest complete version: ``path``, or the staging path of an interrupted swap.

    Tables that were published together therefore resolve to the same version. Nothing is moved or written.
    """
    output_dir, _, name = files.qualify_path(spark, path).rpartition("/")
    for version, _ in _find_ready_versions(spark, output_dir):
        if is_complete(spark, staging_path := f"{output_dir}/{_DRAFT}{version}/{name}"):
            return staging_path
    if not is_complete(spark, path):
        raise IncompleteTableError(path)
    return path


def recover_pending_swaps(spark: SparkSession, output_dir: str) -> list[str]:
    """Complete all interrupted swaps in ``output_dir`` without recomputing, and return the names of the tables moved.

    Staged tables that are not marked ready are left untouched. Like any writer, this needs exclusive access to the tables.
    """
    output_dir = files.qualify_path(spark, output_dir)
    with _swap_lock:
        return [
            name
            for ready in _find_ready_versions(spark, output_dir)
            for name in _finish_swap(spark, output_dir, *ready)
        ]


# --- Partition directory names ---


def safe_partition_value(column: str, value: Column) -> Column:
    """Return ``value`` if ``column=value`` is a valid partition directory name, otherwise its prefixed SHA-256 hash."""
    name_bytes = (
        len(column)
        + 1
        + octet_length(value)
        + 2 * regexp_count(value, lit(_ESCAPED_CHAR_PATTERN))
    )
    fits_fully_escaped = 3 * octet_length(value) < MAX_NAME_BYTES - len(column)
    is_reserved = value.isin("", "__HIVE_DEFAULT_PARTITION__") | value.contains("\0")
    is_valid = ~is_reserved & (fits_fully_escaped | (name_bytes <= MAX_NAME_BYTES))
    return when(is_valid, value).otherwise(concat(lit(DIGEST_PREFIX), sha2(value, 256)))


def warn_hashed_partitions(spark: SparkSession, path: str) -> None:
    """Log a warning for each second-level partition whose value was hashed by ``safe_partition_value``."""
    for partition_dir in files.glob_paths(spark, f"{path}/*/*={DIGEST_PREFIX}*"):
        _log.warning(
            "A text cannot name a folder, so its rows are filed under its digest: %s",
            partition_dir,
        )
