"""Top-N selection and row numbering that avoid shuffling a large group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc_nulls_last,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tallyhall.workspace import materialise


def get_top_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``rank``.

    Spark also applies a small rank limit before the shuffle, so a hot key shuffles ``limit`` rows per input partition.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``order_cols`` values. Nulls rank lowest."""
    return get_top_rows(
        df, keys, [desc_nulls_last(name) for name in order_cols], 1
    ).drop("rank")


def with_global_row_number(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add ``position``, a 1-based global row number ordered by ``order_by``.

    Each range partition is numbered independently, then offset by the row counts of the preceding partitions.
    Ties are broken by input partition ID, so large runs of equal rows are also spread across partitions.
    """
    sorted_df = materialise(
        df.withColumn("split", spark_partition_id())
        .orderBy(*order_by, "split")
        .select(
            *df.columns,
            spark_partition_id().alias("range"),
            monotonically_increasing_id().alias("serial")
        )
    )
    # One row per shuffle partition, so the window and the broadcast do not grow with the data.
    partition_sizes = sorted_df.groupBy("range").agg(
        count("*").alias("size"), F.max("serial").alias("last_serial")
    )
    offset = F.sum("size").over(Window.orderBy("range")) - col("last_serial")
    return sorted_df.join(
        broadcast(partition_sizes.select("range", offset.alias("shift"))), "range"
    ).select((col("serial") + col("shift")).alias("position"), *df.columns)
