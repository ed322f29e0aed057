"""Build a SparkSession tuned for these jobs. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # These tables are highly compressed, so scale up size estimates to avoid broadcasting large tables.
    "spark.sql.sources.fileCompressionFactor": "8",
    # Reuse generated code across queries and streaming micro-batches.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site for every column slows plan construction for wide DataFrames.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

CLUSTER_CONFIG = {
    # Store streaming aggregation state on disk rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

LOCAL_CONFIG = {
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    # Allow smaller input splits so highly compressed files of a few megabytes are read in parallel.
    "spark.sql.files.openCostInBytes": "256k",
    # Listing local files on the driver is faster than launching a job, and checksum sidecar files are unnecessary.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    local_cores: int | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, in local mode if ``local_cores`` is set, otherwise on the spark-submit cluster."""
    settings = DEFAULTS | (LOCAL_CONFIG if local_cores else CLUSTER_CONFIG)
    if local_cores:
        settings |= {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
        }
    return (
        SparkSession.builder.appName("tallyhall")
        .config(map=settings | dict(conf or {}))
        .getOrCreate()
    )
