"""Read and write directory trees of small, named text files, such as the data files for a static site.

Spark's writers cannot set file names, so tasks access these files through the PyArrow filesystem API.
"""

import uuid
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField, StructType

from tallyhall import files
from tallyhall.sinks.published import SUPERSEDED_DIR, generate_version_name
from tallyhall.sinks.stored import KeyedTable
from tallyhall.workspace import materialise, repartition_small_scan, get_parallelism

_OWNERS_PER_TASK = 200


def write_file_atomically(
    fs: FileSystem, path: str, content: str, temp_path: str
) -> None:
    """Write to ``temp_path``, then rename to ``path`` so readers never see a partial file. The directory must exist."""
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content.encode())
    fs.move(temp_path, path)


def _read_text(fs: FileSystem, path: str) -> str:
    with fs.open_input_stream(path) as stream:
        return stream.read().decode()


def _write_files(
    batches: Iterable[pa.RecordBatch], tree: str, drafts: str
) -> Iterator[pa.RecordBatch]:
    """Write files via a per-task staging directory, because creating or moving a file locks its directory."""
    (fs, root), (_, staging_dir) = FileSystem.from_uri(tree), FileSystem.from_uri(
        f"{drafts}/{uuid.uuid4().hex}"
    )
    fs.create_dir(staging_dir)
    for batch in batches:
        paths = [f"{root}/{path}" for path in batch["path"].to_pylist()]
        for directory in sorted({path.rpartition("/")[0] for path in paths}):
            fs.create_dir(directory)
        for index, (path, content) in enumerate(
            zip(paths, batch["content"].to_pylist())
        ):
            write_file_atomically(fs, path, content, f"{staging_dir}/{index}")
        yield batch.drop_columns("content")


def _read_files(
    batches: Iterable[pa.RecordBatch], tree: str
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(tree)
    for batch in batches:
        contents = (
            _read_text(fs, f"{root}/{path}") for path in batch["path"].to_pylist()
        )
        yield batch.append_column("content", pa.array(contents, pa.string()))


def write_files(
    contents_df: DataFrame, tree: str, drafts: files.ManagedDirectory
) -> DataFrame:
    """Write each row's ``content`` to its ``path`` under ``tree``, and return the rows without ``content``."""
    spark = contents_df.sparkSession
    write_batches = partial(
        _write_files,
        tree=files.to_uri(spark, tree),
        drafts=files.to_uri(spark, drafts.path),
    )
    return materialise(
        repartition_small_scan(contents_df, "path").mapInArrow(
            write_batches, contents_df.drop("content").schema
        )
    )


def read_files(paths_df: DataFrame, tree: str) -> DataFrame:
    """Add a ``content`` column with the text of the file at each row's ``path`` under ``tree``."""
    read_batches = partial(_read_files, tree=files.to_uri(paths_df.sparkSession, tree))
    return paths_df.mapInArrow(
        read_batches,
        StructType([*paths_df.schema, StructField("content", StringType())]),
    )


# --- Per-directory publishing ---


def swap_folder(
    fs: FileSystem, staging_dir: str, live_dir: str, backup_dir: str
) -> None:
    """Replace ``live_dir`` with ``staging_dir``. Safe to retry at any point; restores ``live_dir`` on failure."""

    def exists(path: str) -> bool:
        return fs.get_file_info(path).type != FileType.NotFound

    if not exists(staging_dir):
        return
    try:
        if exists(live_dir):
            fs.create_dir(backup_dir.rpartition("/")[0])
            fs.move(live_dir, backup_dir)
        fs.create_dir(live_dir.rpartition("/")[0])
        fs.move(staging_dir, live_dir)
    finally:
        if not exists(live_dir) and exists(backup_dir):
            fs.move(backup_dir, live_dir)


def _swap_folders(
    batches: Iterable[pa.RecordBatch], output: str, name: str
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(output)
    for batch in batches:
        for owner, release in zip(*(column.to_pylist() for column in batch.columns)):
            staging_dir = f"_{name}_drafts/{release}/{owner}"
            backup_dir = f"{SUPERSEDED_DIR}/{release}/{name}/{owner}"
            swap_folder(
                fs,
                f"{root}/{staging_dir}",
                f"{root}/{name}/{owner}",
                f"{root}/{backup_dir}",
            )
        yield batch


def _read_folders(
    batches: Iterable[pa.RecordBatch], tree: str, owner: str
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(tree)
    for batch in batches:
        for row_index, owner_id in enumerate(batch[owner].to_pylist()):
            entries = fs.get_file_info(
                FileSelector(f"{root}/{owner_id}", recursive=True)
            )
            paths = [entry.path for entry in entries if entry.is_file]
            yield (
                batch.take(pa.array([row_index] * len(paths), pa.int64()))
                .append_column(
                    "path",
                    pa.array(
                        (path.removeprefix(f"{root}/") for path in paths), pa.string()
                    ),
                )
                .append_column(
                    "content",
                    pa.array((_read_text(fs, path) for path in paths), pa.string()),
                )
            )


class PublishedFileTree:
    """A file tree at ``<output>/<name>``, with one directory per value of ``owner``, an integer column of ``schema``.

    A release stages its owners' directories, commits them to the ``<name>_releases`` table, and then swaps each one in
    with two renames. An interruption before the commit changes nothing; after it, the next use completes the swaps.
    A live directory therefore holds exactly one release. Replaced directories move to ``_superseded``. Requires a
    single writer and a filesystem that supports directory renames, such as a shared mount or HDFS.
    """

    def __init__(
        self, spark: SparkSession, output: str, name: str, schema: str, owner: str
    ):
        self.spark = spark
        self.output = output
        self.name = name
        self.owner = owner
        self.releases = KeyedTable(
            spark, f"{output}/{name}_releases", f"{schema}, release string", [owner]
        )
        self._drafts = f"{output}/_{name}_drafts"

    def release(self, owners_df: DataFrame, contents_df: DataFrame) -> None:
        """Replace the given owners' directories with ``contents_df``. Each ``path`` must start with its owner's directory."""
        release = generate_version_name()
        batch_id = self.releases.next_number()
        staging_dir = files.ManagedDirectory(self.spark, f"{self._drafts}/{release}")
        try:
            write_files(contents_df, staging_dir.path, staging_dir)
        except BaseException:
            staging_dir.remove()
            raise
        self.releases.upsert(owners_df.withColumn("release", lit(release)), batch_id)
        self.complete()
        staging_dir.remove()

    def complete(self) -> None:
        """Swap in every committed release that still has staged directories."""
        if staged_releases := files.list_directory(self.spark, self._drafts):
            pending_df = (
                self.releases.read()
                .filter(col("release").isin(staged_releases))
                .select(self.owner, "release")
            )
            swap = partial(
                _swap_folders,
                output=files.to_uri(self.spark, self.output),
                name=self.name,
            )
            self._shared_out(pending_df).mapInArrow(swap, pending_df.schema).count()

    def read(self) -> DataFrame:
        """Return one row per live file, with its owner's release columns, ``path`` and ``content``."""
        owners_df = self._shared_out(self.releases.read())
        read_batches = partial(
            _read_folders,
            tree=files.to_uri(self.spark, f"{self.output}/{self.name}"),
            owner=self.owner,
        )
        return owners_df.mapInArrow(
            read_batches, f"{owners_df.schema.toDDL()}, path string, content string"
        )

    def _shared_out(self, owners_df: DataFrame) -> DataFrame:
        """Repartition based on row count rather than data size, since each row represents a whole directory."""
        return owners_df.repartition(
            max(get_parallelism(self.spark), owners_df.count() // _OWNERS_PER_TASK),
            self.owner,
        )
