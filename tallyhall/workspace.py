"""Helpers for staging intermediate results, sizing partitions and running independent writes concurrently."""

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tallyhall import files

# A row of labels and numbers uses up to about 1 KB in a task's aggregations and sorts.
ROWS_PER_TASK = 250_000
# Spark streams shuffle writes for up to this many partitions. Above that, it first buffers each input split in memory.
_STREAMED_TASKS = 200
# To keep shuffle writes unbuffered, a task may process up to this multiple of ROWS_PER_TASK.
_MOST_OVERFILL = 8

# These buffers are off-heap, and an executor retains its largest allocation for later tasks.
SMALL_BUFFERS = {
    # An Arrow batch sent to Python is held twice by the JVM and once by the worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    # A page is compressed whole. After short rows, Parquet would add up to 10,000 long ones before it checks the size.
    "parquet.page.size.row.check.max": "100",
    # Each thread of a vectored read keeps a buffer as large as the column chunk that it fetched.
    "parquet.hadoop.vectored.io.enabled": "false",
}

_DROP_FINISHED_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Paths of the staging tables created so far in the innermost ``temporary_stages`` block.
_scoped_stage_paths: ContextVar[list[str]] = ContextVar("block_stages")
# Per-session stack of shuffle cleanup values, saved on entry to each open block; the first is the session's original.
_saved_settings: dict[SparkSession, list[str]] = {}
_settings_lock = threading.Lock()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhall-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{spark.sparkContext.applicationId}/{name}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a new path in the shared folder if none was given."""
    return (
        str(output_dir).rstrip("/") if output_dir else new_shared_path(spark, "output")
    )


@cache
def _get_staging_folder(spark: SparkSession) -> str:
    staging_dir = files.ManagedDirectory(spark, new_shared_path(spark, "stages"))
    staging_dir.remove_at_exit()
    return staging_dir.path


def materialise(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a Parquet staging table in the shared folder and read it back.

    The result survives the loss of any executor and has no lineage. Unlike with ``checkpoint()``, later plans prune its
    columns and see its true size. It lasts as long as the application or the enclosing ``temporary_stages`` block.
    """
    path = f"{_get_staging_folder(frame.sparkSession)}/{uuid.uuid4().hex}"
    _scoped_stage_paths.get([]).append(path)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup within the block.

    The setting is session-wide, so it is restored only when the last open block across all threads exits.
    """
    with _settings_lock:
        _saved_settings.setdefault(spark, []).append(
            spark.conf.get(_DROP_FINISHED_SHUFFLES)
        )
        spark.conf.set(_DROP_FINISHED_SHUFFLES, "true")
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(_DROP_FINISHED_SHUFFLES, _saved_settings[spark].pop())


@contextmanager
def temporary_stages(
    spark: SparkSession, free_shuffles: bool = False
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the block's staging tables on exit. Yields a function that materialises a result in the outer scope.

    With ``free_shuffles``, each step's shuffle files are deleted as soon as the step is written, instead of at Spark's
    next garbage collection. A multi-step job then needs shuffle disk space only for its largest step.
    """
    outer_paths = _scoped_stage_paths.get([])
    stage_paths = []

    def materialise_in_outer_scope(result: DataFrame) -> DataFrame:
        staged_df = materialise(result)
        outer_paths.append(stage_paths.pop())
        return staged_df

    token = _scoped_stage_paths.set(stage_paths)
    try:
        with _enable_shuffle_cleanup(spark) if free_shuffles else nullcontext():
            yield materialise_in_outer_scope
    finally:
        _scoped_stage_paths.reset(token)
        for path in stage_paths:
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )


def materialise_with_aggregates(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialise ``frame`` and compute global ``aggregates`` in the same pass."""
    observation = Observation()
    staged_df = materialise(
        frame.observe(
            observation,
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
    )
    return staged_df, observation.get


def _with_cloned_session(frame: DataFrame) -> DataFrame:
    """Bind ``frame`` to a clone of its session, so config changes do not affect jobs in other threads."""
    spark = frame.sparkSession
    cloned_session = spark._jsparkSession.cloneSession()
    jdf = spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
        cloned_session, frame._jdf.logicalPlan()
    )
    return DataFrame(jdf, SparkSession(spark.sparkContext, cloned_session))


def materialise_partitioned(frame: DataFrame, **flags: Column) -> tuple[DataFrame, int]:
    """Materialise ``frame`` partitioned by a few boolean ``flags``, and count its rows in the same pass.

    The flags become partition columns, so filters on them prune partitions. Each task keeps a writer open per
    partition; otherwise Spark would sort the task's whole input split first.
    """
    spark = frame.sparkSession
    observation = Observation()
    path = f"{_get_staging_folder(spark)}/{uuid.uuid4().hex}"
    _scoped_stage_paths.get([]).append(path)
    flagged_df = _with_cloned_session(frame.withColumns(flags))
    # Spark falls back to sorting as soon as the number of open writers reaches this limit.
    flagged_df.sparkSession.conf.set(
        "spark.sql.maxConcurrentOutputFileWriters", 2 ** len(flags) + 1
    )
    flagged_df.observe(observation, count("*").alias("rows")).write.partitionBy(
        *flags
    ).parquet(path)
    return spark.read.schema(flagged_df.schema).parquet(path), observation.get["rows"]


def limit_buffers(spark: SparkSession) -> list[str]:
    """Limit the session's buffer sizes for rows with large text values, and return the config keys that were set.

    Existing settings are not overridden. The new ones stay in effect until they are unset, because Spark reads them
    only when a DataFrame is computed.
    """
    added_keys = [name for name in SMALL_BUFFERS if spark.conf.get(name, None) is None]
    for name in added_keys:
        spark.conf.set(name, SMALL_BUFFERS[name])
    return added_keys


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for work that is compute-heavy relative to its input size."""
    return max(spark.sparkContext.defaultParallelism, 2)


def repartition_small_scan(scan_df: DataFrame, key: str) -> DataFrame:
    """Repartition a stream or a scan of few files across all cores before costly per-row work; skip larger scans."""
    num_partitions = get_parallelism(scan_df.sparkSession)
    return (
        scan_df.repartition(num_partitions, key)
        if scan_df.isStreaming or len(scan_df.inputFiles()) < num_partitions
        else scan_df
    )


def repartition_by_rows(frame: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, deriving the partition count from the row count ``rows`` to bound memory per task.

    Spark would size partitions by compressed bytes, and repetitive labels are tens of times larger in memory.
    ``rows`` may be an upper bound; it never changes the result.
    """
    target_partitions = math.ceil(rows / ROWS_PER_TASK)
    num_partitions = max(
        min(target_partitions, _STREAMED_TASKS),
        math.ceil(target_partitions / _MOST_OVERFILL),
        get_parallelism(frame.sparkSession),
    )
    return frame.repartition(num_partitions, *keys)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently; wait for all, then return their results or raise the first error."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
