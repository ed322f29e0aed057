"""Size-balanced sharding using minimax contiguous partitioning.

Identical texts form one group that is never split. Groups are assigned consecutive byte ranges in digest order, which
shuffles the corpus reproducibly. A binary search finds the minimum capacity at which greedy packing fits in the
requested number of shards, and shard boundaries are then chosen within that capacity.

The byte ranges stay in a DataFrame, and feasibility is checked by *scans* (see ``_GroupExtents.walk``) that run on the
executors. A scan only needs the group at each candidate boundary, so its task receives just the pages (fixed-size byte
ranges) around the predicted boundaries. Each job advances many scans by a bounded amount, and so tests the capacities
for several levels of the search at once.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    crc32,
    explode,
    floor,
    get,
    lit,
    octet_length,
    percentile_approx,
    sequence,
    struct,
    when,
)

from tallyhall.llm.batches import concat_ranges
from tallyhall.llm.rows import collection_literal, digest, compute_prefix_sums
from tallyhall.workspace import materialise_with_aggregates

# Page size as a number of median-sized groups, followed by the limits on pages and predicted steps per task.
_PAGE_GROUPS = 128
_PAGES_AT_ONCE = 1 << 15
_STEPS_AT_ONCE = 4096
# Number of scans per search round, and number of consecutive capacities tested by each scan.
_WALKS = 16
_WALK_CAPACITIES = 256


@dataclass
class _BoundaryScan:
    """Candidate shard boundaries that advance in lockstep ``steps`` times.

    ``places`` holds their current byte offsets, and ``trail`` records the first candidate's offset after each step.
    Both callbacks take the number of remaining steps and the current offsets. ``reach`` returns the distance to each
    target offset, and ``pick`` chooses between the group boundaries before and after that target. ``lag`` is the
    average distance by which a greedy step falls short of its target.
    """

    places: np.ndarray
    steps: int
    reach: Callable[[int, np.ndarray], np.ndarray | int]
    pick: Callable[[int, np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    lag: float = 0.0
    trail: list[int] = field(default_factory=list)

    def advance(self, groups: pa.Table, total: int) -> dict[str, list[int]]:
        """Step until finished or a target falls outside ``groups``, and return the resulting offsets and trail."""
        starts, ends = (np.sort(groups[name].to_numpy()) for name in ("start", "end"))
        offsets, history = self.places, []
        for remaining_steps in range(self.steps, 0, -1):
            targets = np.clip(offsets + self.reach(remaining_steps, offsets), 0, total)
            group_indices = np.searchsorted(starts, targets, "right") - 1
            start = starts[group_indices]
            end = ends[group_indices]
            if ((targets < start) | (targets > end)).any():
                break
            offsets = self.pick(
                remaining_steps,
                offsets,
                np.where(targets == end, end, start),
                np.where(targets == start, start, end),
            )
            history.append(int(offsets[0]))
        return {"places": offsets.tolist(), "trail": history}


class _GroupExtents:
    """The byte range, ``start`` to ``end``, of each group in the ordered corpus."""

    def __init__(self, groups: DataFrame, total: int, median: int) -> None:
        self.total = total
        self._groups = groups
        self._page = _PAGE_GROUPS * median
        # A target hits a group with probability proportional to its size. Exclude rare, very large groups, which would
        # skew the estimate.
        size = (col("end") - col("start")).cast("double")
        moments = (
            groups.filter(size <= 4 * self._page)
            .agg(*(F.sum(size**power) for power in (1, 2, 3)))
            .first()
        )
        self.lag = moments[1] / moments[0] / 2
        self._jitter = math.sqrt(moments[2] / moments[0] / 3)

    def walk(self, *scans: _BoundaryScan) -> None:
        """Run the scans to completion, in place. A scan that moves outside its prefetched pages resumes in the next job."""
        total, page_size = self.total, self._page
        group_pages = sequence(
            floor(col("start") / page_size), floor(col("end") / page_size)
        )
        while pending_scans := [scan for scan in scans if scan.steps]:

            def advance_scan(key: tuple, groups: pa.Table) -> pa.Table:
                scan_id = key[0].as_py()
                result = {"walk": scan_id} | pending_scans[scan_id].advance(
                    groups, total
                )
                return pa.Table.from_pylist([result])

            pages_per_scan = [self._expected_pages(scan) for scan in pending_scans]
            scan_ids = np.repeat(
                np.arange(len(pages_per_scan)), list(map(len, pages_per_scan))
            )
            page_ids = np.concatenate(pages_per_scan)
            page_requests = self._groups.sparkSession.createDataFrame(
                pa.table({"walk": scan_ids, "page": page_ids})
            )
            in_range = (col("end") >= int(page_ids.min()) * page_size) & (
                col("start") < int(page_ids.max() + 1) * page_size
            )
            prefetched = (
                self._groups.filter(in_range)
                .withColumn("page", explode(group_pages))
                .join(broadcast(page_requests), "page")
            )
            scan_inputs = (
                prefetched.select("walk", "start", "end")
                .repartition(len(pages_per_scan), "walk")
                .groupBy("walk")
            )
            schema = "walk bigint, places array<bigint>, trail array<bigint>"
            for scan_id, offsets, history in scan_inputs.applyInArrow(
                advance_scan, schema
            ).collect():
                scan = pending_scans[scan_id]
                scan.places, scan.steps, scan.trail = (
                    np.array(offsets),
                    scan.steps - len(history),
                    scan.trail + history,
                )

    def _expected_pages(self, walk: _BoundaryScan) -> np.ndarray:
        """Return the pages to prefetch for a scan.

        The next step's pages are always included. Later steps are predicted with a widening error margin, and earlier
        ones take priority.
        """
        stride = walk.reach(walk.steps, walk.places)
        steps = np.arange(min(walk.steps, _STEPS_AT_ONCE))
        targets = walk.places + stride
        predicted = targets + steps[:, None] * (stride - walk.lag)
        margins = 3 * self._jitter * np.sqrt(steps) + self._page
        bounds = np.clip(
            [predicted.min(axis=1) - margins, predicted.max(axis=1) + margins],
            0,
            self.total,
        )
        first_pages, last_pages = (bounds // self._page).astype(np.int64)
        # Trim overlapping ranges so that each step only adds pages beyond those of the previous step.
        if np.min(stride) >= 0:
            first_pages[1:] = np.maximum(first_pages[1:], last_pages[:-1] + 1)
        else:
            last_pages[1:] = np.minimum(last_pages[1:], first_pages[:-1] - 1)
        counts = np.diff(
            np.minimum(
                np.cumsum(np.maximum(last_pages - first_pages + 1, 0)), _PAGES_AT_ONCE
            ),
            prepend=0,
        )
        return np.union1d(
            np.clip(targets, 0, self.total) // self._page,
            concat_ranges(first_pages, counts),
        )


def _build_greedy_scan(
    extents: _GroupExtents, capacities: np.ndarray, shards: int, backwards: bool = False
) -> _BoundaryScan:
    """Build a scan that greedily fills ``shards`` shards at each capacity, from the start or end of the corpus."""
    sign = -1 if backwards else 1
    initial_offsets = np.full_like(capacities, extents.total if backwards else 0)

    def pick_within_capacity(
        remaining_steps: int, offsets: np.ndarray, before: np.ndarray, after: np.ndarray
    ) -> np.ndarray:
        return after if backwards else before

    return _BoundaryScan(
        initial_offsets,
        shards,
        lambda remaining_steps, offsets: sign * capacities,
        pick_within_capacity,
        sign * extents.lag,
    )


def _find_min_capacity(extents: _GroupExtents, shards: int, max_group_size: int) -> int:
    mean_shard_size = -(-extents.total // shards)
    low, high = max(mean_shard_size, max_group_size), mean_shard_size + max_group_size
    while low < high:
        spacing = max(-(-(high - low) // _WALKS), _WALK_CAPACITIES)
        capacity_batches = [
            np.arange(start, min(start + _WALK_CAPACITIES, high))
            for start in range(low, high, spacing)
        ]
        scans = [
            _build_greedy_scan(extents, capacities, shards)
            for capacities in capacity_batches
        ]
        extents.walk(*scans)
        capacities, is_feasible = (
            np.concatenate(capacity_batches),
            np.concatenate([scan.places for scan in scans]) == extents.total,
        )
        low, high = int(capacities[~is_feasible].max(initial=low - 1)) + 1, int(
            capacities[is_feasible].min(initial=high)
        )
    return high


def _compute_shard_starts(
    extents: _GroupExtents, shards: int, capacity: int
) -> list[int]:
    """Compute shard start offsets within ``capacity``, spreading any slack so the last shards are not underfilled."""
    backward_scan = _build_greedy_scan(
        extents, np.array([capacity]), shards - 1, backwards=True
    )
    extents.walk(backward_scan)
    total = extents.total
    min_starts = backward_scan.trail

    def get_target_size(remaining_shards: int, start: np.ndarray) -> np.ndarray:
        return -(-(total - start) // (remaining_shards + 1))

    def pick_nearest_boundary(
        remaining_shards: int, start: np.ndarray, before: np.ndarray, after: np.ndarray
    ) -> np.ndarray:
        prefer_before = (before > start) & (
            2 * (start + get_target_size(remaining_shards, start)) <= before + after
        )
        return np.maximum(
            np.where(prefer_before | (after > start + capacity), before, after),
            min_starts[remaining_shards - 1],
        )

    forward_scan = _BoundaryScan(
        np.array([0]), shards - 1, get_target_size, pick_nearest_boundary
    )
    extents.walk(forward_scan)
    return [0, *forward_scan.trail]


def compute_minimax_starts(
    extents_df: DataFrame, shards: int
) -> tuple[DataFrame, list[int]]:
    """Materialise the groups (contiguous ``start`` to ``end`` ranges) and return them with each shard's start offset."""
    size = col("end") - col("start")
    aggregates = {
        "total": F.max("end"),
        "largest": F.max(size),
        "median": percentile_approx(size, 0.5, 100),
    }
    groups, stats = materialise_with_aggregates(
        extents_df.orderBy("start"), **aggregates
    )
    if not stats["total"]:
        return groups, [0] * shards
    extents = _GroupExtents(groups, stats["total"], stats["median"])
    return groups, _compute_shard_starts(
        extents, shards, _find_min_capacity(extents, shards, stats["largest"])
    )


def _floor_index(values: list[int], limit: Column) -> Column:
    """Binary search the ascending ``values`` for the index of the last element that is at most ``limit``."""
    values_array = collection_literal(values, "array<bigint>")

    def advance_index(index: Column, stride: Column) -> Column:
        return when(
            get(values_array, index + stride) <= limit, index + stride
        ).otherwise(index)

    return aggregate(
        lit([1 << bit for bit in reversed(range(len(values).bit_length()))]),
        lit(0),
        advance_index,
    )


def shard_documents(
    docs: DataFrame, shards: int = 8, payload: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``size`` (UTF-8 bytes plus a separator), ``shard`` and ``slot`` within the shard.

    Shards and slots are zero-based. The largest shard is as small as any contiguous partitioning allows. ``payload``
    defines the columns to pass through, by default ``text``. A null text is treated as empty. Identical texts,
    including duplicate rows, get adjacent slots in one shard, ordered by ``doc_id`` with nulls first. A text or group
    larger than the mean shard size sets the capacity. With fewer groups than shards, some shards are empty. Other
    columns are ignored, and empty input gives an empty result.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    text = coalesce("text", lit(""))
    sized_docs = docs.select(
        "doc_id",
        digest(text).alias("group"),
        (octet_length(text).cast("bigint") + 1).alias("size"),
        lit(1).cast("bigint").alias("rows"),
        struct(
            *(
                value.alias(name)
                for name, value in (payload or {"text": col("text")}).items()
            )
        ).alias("payload"),
    )
    docs_with_offsets, totals = compute_prefix_sums(
        sized_docs, ["group", "doc_id"], "size", "rows"
    )
    extents_df = docs_with_offsets.groupBy("group").agg(
        F.min("size_before").alias("start"),
        F.max(col("size_before") + col("size")).alias("end"),
        F.min("rows_before").alias("first_row"),
    )
    groups, starts = compute_minimax_starts(extents_df.drop("group"), shards)
    is_shard_start = get(
        collection_literal(starts, "array<bigint>"), _floor_index(starts, col("start"))
    ) == col("start")
    first_rows = dict(
        groups.filter(is_shard_start).select("start", "first_row").collect()
    )
    shard = _floor_index(starts, col("size_before"))
    first_row = get(
        collection_literal(
            [first_rows.get(start) for start in starts], "array<bigint>"
        ),
        "shard",
    )
    slot = (col("rows_before") - first_row).alias("slot")
    return docs_with_offsets.withColumn("shard", shard).select(
        "doc_id", "size", "payload.*", "shard", slot
    )


# --- Jobs ---


def run_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest of eight shards balanced by bytes, with a checksum in place of each text.

    ``grown_shard`` is null because size-based partitioning does not guarantee stable assignments when a shard is added.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sharded_docs = shard_documents(
        docs, 8, {"text_crc32": crc32(coalesce("text", lit("")).cast("binary"))}
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_docs.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def write_shards(
    spark: SparkSession, data_dir: str, path: str, shards: int = 8
) -> None:
    """Write a new table partitioned by shard. Reading a shard's files in name order yields its rows in slot order.

    All document columns are preserved, except that any existing ``size``, ``shard`` and ``slot`` are replaced.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").drop(
        "size", "shard", "slot"
    )
    sharded_docs = shard_documents(docs, shards, {"row": struct("*")}).orderBy(
        "shard", "slot"
    )
    sharded_docs.select("row.*", "size", "shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
