"""Lookup joins that handle skewed join keys."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# Only the most frequent keys are salted, which bounds the broadcast size. Any other key has under 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_ROWS_PER_SALT_BUCKET = 500
_MAX_SALT_BUCKETS = 4096


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: Column | str,
    how: Literal["inner", "left"] = "inner",
    demand: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a large ``lookup_df`` with few rows per key, salting hot keys to spread them across tasks.

    A hot key's rows are hashed into salt buckets by ``salt_by``, which should vary within the key, and its lookup rows
    are replicated to every bucket. Unlike Spark's skew join optimisation, this works for any downstream operation.
    ``demand`` holds the join keys followed by an approximate row count per key. If omitted, it is computed from ``df``.
    """
    join_keys = list(join_keys)
    demand = (df.groupBy(*join_keys).count() if demand is None else demand).toDF(
        *join_keys, "_rows"
    )
    hot_key_salt_count = least(
        ceil(col("_rows") / _ROWS_PER_SALT_BUCKET), lit(_MAX_SALT_BUCKETS)
    ).alias("_lanes")
    hot_keys = (
        demand.filter(col("_rows") > _ROWS_PER_SALT_BUCKET)
        .orderBy(desc("_rows"), *join_keys)
        .limit(_MAX_HOT_KEYS)
    )
    salt_counts = broadcast(hot_keys.select(*join_keys, hot_key_salt_count))
    num_salts = coalesce("_lanes", lit(1))
    salted_df = df.join(salt_counts, join_keys, "left").withColumn(
        "_lane", pmod(xxhash64(salt_by), num_salts)
    )
    replicated_df = lookup_df.join(salt_counts, join_keys, "left").withColumn(
        "_lane", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_lanes")
        .join(replicated_df.drop("_lanes"), [*join_keys, "_lane"], how)
        .drop("_lane")
    )


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's auto-broadcast join threshold."""
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: Column | str,
    how: Literal["inner", "left"] = "inner",
    demand: DataFrame | None = None,
) -> DataFrame:
    """Use a plain join if ``lookup_df`` is small enough for Spark to broadcast, otherwise use ``salted_join``."""
    if can_broadcast(lookup_df):
        return df.join(lookup_df, list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, salt_by, how, demand)
