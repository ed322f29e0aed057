"""Shared row-level helpers for corpus operators: row keys, sampling, deduplication and prefix sums.

A ``doc_id`` may be null or duplicated, so decisions are computed on narrow tables keyed by a 128-bit digest of the
whole row, then applied to the texts once.
"""

import json
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    from_json,
    get,
    lit,
    sha2,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    substring,
    unhex,
    xxhash64,
)

from tallyhall.llm.batches import Batches
from tallyhall.operators.ranking import get_top_rows
from tallyhall.workspace import materialise, materialise_with_aggregates

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Maximum number of row keys (16 bytes each) to broadcast.
_BROADCAST_KEYS = 500_000


def digest(value: Column) -> Column:
    """Return the first 16 bytes of the SHA-256 of a string or binary value."""
    return unhex(substring(sha2(value, 256), 1, 32))


def row_key(df: DataFrame) -> Column:
    """Return a digest that two rows of ``df`` share only if they are equal in every column."""
    string_columns = (
        col("`" + name.replace("`", "``") + "`").cast("string") for name in df.columns
    )
    return digest(
        concat_ws(
            ":", *(coalesce(sha2(column, 256), lit("")) for column in string_columns)
        )
    ).alias("row_key")


def wrap_with_row_key(df: DataFrame) -> DataFrame:
    """Return a ``row_key`` and a ``row`` struct per row, so input column names cannot collide with an operator's."""
    return df.select(row_key(df), struct("*").alias("row"))


def filter_and_deduplicate(df: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` flagged as ``kept``. ``keep_flags`` has ``row_key`` and ``kept`` for every row.

    Only rejected and duplicate rows need handling. If their keys are few enough to broadcast, the other rows are not
    shuffled. Otherwise the join uses a single shuffle, with duplicates reduced on the map side.
    """

    def deduplicate(keyed_rows: DataFrame) -> DataFrame:
        return get_top_rows(keyed_rows, ["row_key"], [col("row_key")], 1).drop("rank")

    keyed_rows = wrap_with_row_key(df)
    is_kept = col("kept")
    rejected_or_duplicate = (
        keep_flags.groupBy("row_key", "kept")
        .count()
        .filter(~is_kept | (col("count") > 1))
    )
    affected_keys, stats = materialise_with_aggregates(
        rejected_or_duplicate, keys=count("*"), repeated=count_if(is_kept)
    )
    if stats["keys"] > _BROADCAST_KEYS:
        return (
            deduplicate(keyed_rows)
            .join(affected_keys.filter(~is_kept), "row_key", "left_anti")
            .select("row.*")
        )
    result = keyed_rows.join(broadcast(affected_keys), "row_key", "left_anti")
    if stats["repeated"]:
        result = result.union(
            deduplicate(
                keyed_rows.join(
                    broadcast(affected_keys.filter(is_kept)), "row_key", "left_semi"
                )
            )
        )
    return result.select("row.*")


def uniform(key: Column, seed: int) -> Column:
    """Return a uniform value strictly between 0 and 1. It depends only on ``key`` and ``seed``, so it is reproducible."""
    return (shiftrightunsigned(xxhash64(lit(seed), key), 12) + 0.5) / 2.0**52


def collection_literal(value: Any, data_type: str) -> Column:
    """Embed a list or mapping in the query plan as a single literal."""
    return from_json(lit(json.dumps(value)), data_type)


def sample_labels(labels: DataFrame, label_column: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by hash, returning ``doc_id`` and ``label`` with a broadcast hint.

    Labels other than 0 and 1 are ignored. A document with both gets label 1.
    """
    valid_labels = labels.select(
        "doc_id", col(label_column).cast("int").alias("label")
    ).filter(col("label").isin(0, 1))
    sample_key = uniform(col("doc_id"), 0)
    # Downsample to about twice the sample size first, to bound the number of rows in the final selection.
    downsampled = valid_labels.filter(
        sample_key < 2 * max_rows / max(valid_labels.count(), 1)
    )
    deduplicated = downsampled.groupBy("doc_id").agg(F.max("label").alias("label"))
    return broadcast(
        materialise(deduplicated.orderBy(sample_key, "doc_id").limit(max_rows))
    )


def _compute_partition_prefix_sums(
    batches: Batches, names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    running_totals = dict.fromkeys(names, 0)
    for batch in batches:
        for name in names:
            values = batch[name].to_numpy()
            batch = batch.append_column(
                f"{name}_before",
                pa.array(running_totals[name] + np.cumsum(values) - values),
            )
            running_totals[name] += int(values.sum())
        yield batch


def compute_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], *names: str
) -> tuple[DataFrame, dict[str, int]]:
    """Add an exclusive prefix sum ``<name>_before`` for each named column, which must be a bigint without nulls.

    Also returns the grand totals. Each range partition is summed by its own task, and only one row per partition is
    collected to the driver. Ties are broken by input partition, so a skewed sort key is spread across partitions.
    """
    sorted_df = df.withColumn("range", spark_partition_id()).orderBy(*order_by, "range")
    partitioned_df = sorted_df.withColumn("range", spark_partition_id())
    schema = ", ".join(
        [partitioned_df.schema.toDDL(), *(f"{name}_before bigint" for name in names)]
    )
    result = materialise(
        partitioned_df.mapInArrow(
            partial(_compute_partition_prefix_sums, names=names), schema
        )
    )
    partition_sums = {
        row.range: row
        for row in result.groupBy("range")
        .agg(*(F.sum(n).alias(n) for n in names))
        .collect()
    }
    totals = {}
    for name in names:
        subtotals = (
            partition_sums[i][name] if i in partition_sums else 0
            for i in range(max(partition_sums, default=0) + 1)
        )
        *partition_offsets, totals[name] = accumulate(subtotals, initial=0)
        offset = get(collection_literal(partition_offsets, "array<bigint>"), "range")
        result = result.withColumn(f"{name}_before", col(f"{name}_before") + offset)
    return result.drop("range"), totals
