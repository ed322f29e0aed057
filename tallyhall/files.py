"""File utilities for any Hadoop-compatible file system available to Spark."""

from functools import cache

from pyspark.sql import SparkSession


@cache
def _get_path_class(spark: SparkSession):
    """Return Hadoop's ``Path`` class, cached because the JVM lookup costs more than most of these operations."""
    return spark._jvm.org.apache.hadoop.fs.Path


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = _get_path_class(spark)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, as Spark's file sources report it."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path`` as a percent-encoded URI."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob ``pattern``."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def get_file_signature(spark: SparkSession, path: str) -> str:
    """Return a file's size and modification time, used to detect when it is replaced."""
    fs, hadoop_path = _resolve_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return f"{status.getLen()} bytes at {status.getModificationTime()}"


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create ``path`` by renaming a temporary file, so readers never see a partial write."""
    fs, hadoop_path = _resolve_path(spark, path)
    _, temp_path = _resolve_path(spark, f"{path}.draft")
    stream = fs.create(temp_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory to ``target``, which must not already exist."""
    fs, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not (fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)):
        raise OSError(f"{source} could not be moved to {target}.")


class ManagedDirectory:
    """A directory created by the current run, and therefore safe for it to delete."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, self._location = _resolve_path(spark, path)
        if self._system.exists(self._location) or not self._system.mkdirs(
            self._location
        ):
            raise FileExistsError(path)

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()
