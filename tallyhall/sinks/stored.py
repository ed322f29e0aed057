"""Crash-safe Parquet tables that are updated incrementally.

Each batch is written to its own numbered directory and becomes visible only once it is marked complete, so an
interrupted write is safe to retry. Committed directories of earlier batches are never modified or
deleted. Each table supports a single writer at a time.
"""

import json
from collections.abc import Collection, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import LongType, StructField, StructType

from tallyhall import files
from tallyhall.sinks.published import OVERWRITE_OPTIONS, is_complete

# Skip predicate pushdown above this many keys, since the batch would read most Parquet pages anyway.
_MAX_PUSHDOWN_KEYS = 200


class _NumberedFolders:
    """Base class for tables stored as directories named ``<kind>=<number>``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def _newest_first(self) -> list[tuple[int, str]]:
        names = [
            name
            for name in files.list_directory(self.spark, self.path)
            if name.rpartition("=")[2].isdigit()
        ]
        return sorted(
            ((int(name.rpartition("=")[2]), name) for name in names), reverse=True
        )

    def _complete(self, before: int | None) -> Iterator[str]:
        for number, name in self._newest_first():
            if (before is None or number < before) and is_complete(
                self.spark, f"{self.path}/{name}"
            ):
                yield name

    def next_number(self) -> int:
        """Return the batch ID after the latest committed one, for writers that have no batch IDs of their own."""
        return next(
            (int(name.rpartition("=")[2]) + 1 for name in self._complete(None)), 0
        )

    def _scan(
        self, directories: Sequence[str], schema: StructType, **options: str
    ) -> DataFrame:
        if not directories:
            return (
                self.spark.range(1)
                .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
                .limit(0)
            )
        paths = [f"{self.path}/{directory}" for directory in directories]
        return (
            self.spark.read.schema(schema)
            .options(**options)
            .parquet(*paths)
            .select(*schema.names)
        )


class AppendTable(_NumberedFolders):
    """An append-only table with idempotent writes: retrying a batch overwrites the previous attempt."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        batch_dir = f"{self.path}/batch={batch_id}"
        df.select(*self.schema.names).write.mode("overwrite").options(
            **OVERWRITE_OPTIONS
        ).parquet(batch_dir)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an ID less than ``before``."""
        return self._scan(list(self._complete(before)), self.schema)


class KeyedTable(_NumberedFolders):
    """A merge-on-read table for batches that each upsert a small fraction of the keys.

    A batch writes only the changed keys, and reads take each key's rows from its latest batch. After ``compact_after``
    batches, the next one compacts the table into a full snapshot, so a read never scans more directories than that.

    A table that grows with event volume, rather than holding aggregates, should be ``sorted_by`` one of its keys. A
    small batch then reads only the Parquet pages that contain its values of that key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        compact_after: int = 32,
        sorted_by: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.compact_after = compact_after
        self.sorted_by = sorted_by

    def folders_in_use(self, before: int | None = None) -> list[str]:
        """Return the committed directories from the latest snapshot onwards, newest first. Older ones are superseded."""
        active_dirs = []
        for name in self._complete(before):
            active_dirs.append(name)
            if name.startswith("whole="):
                break
        return active_dirs

    def all_versions(self, before: int | None = None) -> DataFrame:
        """Read all rows in the active directories with their ``batch_id``, including superseded rows. Needs no shuffle."""
        return self._scan(
            self.folders_in_use(before),
            StructType([*self.schema, StructField("batch_id", LongType())]),
        )

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest rows per key, optionally limited to batch IDs below ``before`` and keys in ``matching``."""
        df = self.all_versions(before)
        if matching is not None:
            df = self._pruned(df, matching).join(matching, self.keys, "left_semi")
        return (
            self._newest_rows(df) if len(self.folders_in_use(before)) > 1 else df
        ).select(*self.schema.names)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, replacing all existing rows for its keys."""
        batch_df = df.select(
            *self.schema.names, lit(batch_id).cast("bigint").alias("batch_id")
        )
        kind = "changes"
        if len(self.folders_in_use(batch_id)) >= self.compact_after:
            batch_df = self._newest_rows(
                batch_df.unionByName(self.all_versions(batch_id))
            )
            kind = "whole"
        if self.sorted_by:
            batch_df = batch_df.sortWithinPartitions(self.sorted_by)
        batch_df.write.mode("overwrite").options(**OVERWRITE_OPTIONS).parquet(
            f"{self.path}/{kind}={batch_id}"
        )

    def _pruned(self, df: DataFrame, matching: DataFrame) -> DataFrame:
        if self.sorted_by:
            key_values = [
                value
                for (value,) in matching.select(self.sorted_by)
                .distinct()
                .take(_MAX_PUSHDOWN_KEYS + 1)
            ]
            if len(key_values) <= _MAX_PUSHDOWN_KEYS:
                return df.filter(col(self.sorted_by).isin(key_values))
        return df

    def _newest_rows(self, df: DataFrame) -> DataFrame:
        recency_rank = rank().over(
            Window.partitionBy(*self.keys).orderBy(desc("batch_id"))
        )
        return df.withColumn("age", recency_rank).filter(col("age") == 1).drop("age")


class PartitionedTable(_NumberedFolders):
    """A table partitioned by one column, where a merge rewrites only the affected partitions.

    Each version contains the rewritten partitions and a manifest, written last, that maps every partition to its
    current version. Partition values must be short, plain strings, such as a month or a bucket number.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_col: str,
    ):
        super().__init__(spark, path, schema)
        self.partition = partition_col

    def current(self) -> tuple[int, dict[str, int]]:
        """Return the latest committed version (0 for a new table) and its partition-to-version manifest."""
        for version, name in self._newest_first():
            manifest_path = f"{self.path}/{name}/_partitions.json"
            if files.exists(self.spark, manifest_path):
                return version, json.loads(files.read_text(self.spark, manifest_path))
        return 0, {}

    def folders_in_use(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the partition directories in the current manifest, optionally limited to ``partitions``."""
        return [
            f"version={version}/{self.partition}={value}"
            for value, version in self.current()[1].items()
            if partitions is None or value in partitions
        ]

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values in ``df``. The result size is bounded by the table's partition count."""
        return {
            str(value) for (value,) in df.select(self.partition).distinct().collect()
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        return self._scan(
            self.folders_in_use(partitions), self.schema, basePath=self.path
        )

    def replace(
        self, partitions: Collection[str], df: DataFrame, version: int | None = None
    ) -> None:
        """Atomically overwrite ``partitions`` with ``df``. Partitions left empty are dropped."""
        if not partitions:
            return
        latest_version, manifest = self.current()
        version = max(version or 0, latest_version + 1)
        version_dir = f"{self.path}/version={version}"
        prefix = f"{self.partition}="
        rebalanced_df = df.select(*self.schema.names).hint("rebalance", self.partition)
        rebalanced_df.write.mode("overwrite").options(**OVERWRITE_OPTIONS).partitionBy(
            self.partition
        ).parquet(version_dir)
        written_partitions = [
            name.removeprefix(prefix)
            for name in files.list_directory(self.spark, version_dir)
            if name.startswith(prefix)
        ]
        if unexpected_partitions := set(written_partitions) - set(partitions):
            raise ValueError(
                f"Rows fall outside the partitions being replaced: {sorted(unexpected_partitions)}"
            )
        unchanged_entries = {
            value: partition_version
            for value, partition_version in manifest.items()
            if value not in partitions
        }
        manifest_json = json.dumps(
            unchanged_entries | dict.fromkeys(written_partitions, version),
            sort_keys=True,
        )
        files.create_text_file_atomically(
            self.spark, f"{version_dir}/_partitions.json", manifest_json
        )
