"""Exact substring deduplication of a corpus using suffix arrays (Lee et al., 2022).

A *window* is a byte substring of the minimum match length.

1. Winnowing (Schleimer, Wilkerson and Aiken, 2003) filters out text that cannot be repeated, with no false negatives.
   A window's *anchor* is the minimum hash of its n-grams, so identical windows have the same anchor. The remaining
   candidates are *segments* (the ``stretch`` column): consecutive windows whose anchors are selected more than once.
   Identical segments are counted and deduplicated.
2. Segments are sorted by minimum anchor and split into shards. This usually co-locates segments that share text, and
   bounds the shard size however frequent a passage is. Each shard gets a suffix array and a longest common prefix
   (LCP) array.
3. A shard that contains every occurrence of an anchor resolves that anchor's windows locally. For other anchors, it
   emits each distinct window once, with its suffix rank, to a cross-shard merge that uses binary search. Only steps 2
   and 3 confirm matches, and they do so by comparing bytes.
4. Repeated windows are mapped back to their documents and merged into spans.
"""

import hashlib
import math
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    lit,
    make_valid_utf8,
    pmod,
    sha2,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhall.llm.batches import (
    HASH_MULTIPLIER,
    Batches,
    to_binary_array,
    to_list_array,
    changes,
    get_bytes_and_offsets,
    concat_ranges,
    slice_text_batches,
)
from tallyhall.llm.rows import wrap_with_row_key, row_key
from tallyhall.workspace import (
    materialise,
    materialise_with_aggregates,
    repartition_small_scan,
    temporary_stages,
)

# Runs are split at every multiple of this byte offset in a text, which bounds the size of everything built from them.
PIECE_WINDOWS = 8192
_RUNS_SCHEMA = "row_key binary, first int, windows int, anchor bigint, places int"
_SEGMENTS_SCHEMA = """
    row_key binary, start int, stretch binary, text binary,
    runs array<struct<windows: int, anchor: bigint, places: int, all_places: bigint>>"""
_WINDOW_BATCH_SIZE = 1 << 15

# A group, a rank and a suffix are packed into one 63-bit sort key, which bounds the size of a shard.
_POSITION_BITS = 21
_INITIAL_PREFIX_BYTES = 5
MAX_SHARD_BYTES = (1 << _POSITION_BITS) - _INITIAL_PREFIX_BYTES - 1
_LANE_BYTES = 127

# Hot anchors are salted by window content to limit skew, with one merge key per this many occurrences.
_POSITIONS_PER_KEY = 256
_WINDOWS_PER_MERGE = 50_000

_REPEATS_SCHEMA = pa.schema(
    {"stretch": pa.binary(), "first": pa.int64(), "windows": pa.int64()}
)
_MERGE_INPUT_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "shard": pa.int64(),
        "text": pa.binary(),
        "starts": pa.list_(pa.int32()),
        "ranks": pa.list_(pa.int32()),
    }
)
_SHARD_OUTPUT_SCHEMA = pa.unify_schemas([_REPEATS_SCHEMA, _MERGE_INPUT_SCHEMA])

SHARD_BYTES = 1 << 19


# --- Anchors ---


def _hash_ngrams(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of ``width`` bytes in ``data``. ``width`` must be a power of two."""
    current_width = min(width, 8)
    hashes = np.ndarray(
        len(data) - current_width + 1, f"<u{current_width}", data, strides=(1,)
    ).astype(np.uint64)
    while current_width < width:
        hashes = (
            hashes[:-current_width] * (HASH_MULTIPLIER + np.uint64(2 * current_width))
            + hashes[current_width:]
        )
        current_width *= 2
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _select_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and anchors of the windows whose anchor position differs from the previous window's."""
    ngram_size = 1 << (max(length // 2, 1).bit_length() - 1)
    # Replace the low bits of each hash with its position, so the minimum carries its position and the leftmost wins ties.
    position_mask = np.uint64((1 << (_WINDOW_BATCH_SIZE + length).bit_length()) - 1)
    indices = np.arange(_WINDOW_BATCH_SIZE + length, dtype=np.uint64)
    results = []
    for batch_start in range(0, len(data) - length + 1, _WINDOW_BATCH_SIZE):
        hashes = _hash_ngrams(
            data[batch_start : batch_start + _WINDOW_BATCH_SIZE + length - 1],
            ngram_size,
        )
        minima = _sliding_minima(
            hashes & ~position_mask | indices[: len(hashes)], length - ngram_size + 1
        )
        window_starts = np.flatnonzero(changes(minima))
        positions = (minima[window_starts] & position_mask).view(np.int64)
        results.append(
            (
                batch_start + window_starts,
                batch_start + positions,
                hashes[positions].view(np.int64),
            )
        )
    window_starts, positions, anchors = map(np.concatenate, zip(*results))
    position_changed = changes(positions)
    return window_starts[position_changed], anchors[position_changed]


def anchor_runs(batches: Batches, length: int) -> Iterator[pa.RecordBatch]:
    """Run-length encode the windows of each ``text`` by ``anchor``. ``places`` counts a run's anchor positions."""
    for batch in slice_text_batches(batches):
        data, offsets = get_bytes_and_offsets(batch["text"])
        window_counts = np.maximum(np.diff(offsets) - length + 1, 0)
        if not window_counts.any():
            continue
        piece_counts = -(-window_counts // PIECE_WINDOWS)
        piece_starts = (
            np.repeat(offsets[:-1], piece_counts)
            + concat_ranges(np.zeros_like(piece_counts), piece_counts) * PIECE_WINDOWS
        )
        ends = offsets[:-1] + window_counts
        change_points, selected_anchors = _select_anchors(data, length)

        boundaries = np.sort(np.concatenate([change_points, piece_starts, ends]))
        boundaries = boundaries[changes(boundaries)]
        row_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] < ends[row_indices]
        starts = boundaries[:-1][in_bounds]
        sizes = np.diff(boundaries)[in_bounds]
        row_indices = row_indices[in_bounds]
        anchors = selected_anchors[np.searchsorted(change_points, starts, "right") - 1]
        relative_starts = starts - offsets[row_indices]

        run_starts = np.flatnonzero(
            changes(anchors) | (relative_starts % PIECE_WINDOWS == 0)
        )
        yield pa.record_batch(
            {
                "row_key": batch["row_key"].take(row_indices[run_starts]),
                "first": relative_starts[run_starts].astype(np.int32),
                "windows": np.add.reduceat(sizes, run_starts).astype(np.int32),
                "anchor": anchors[run_starts],
                "places": np.diff(run_starts, append=len(starts)).astype(np.int32),
            }
        )


# --- Suffix array construction and merging ---


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the suffix offsets of ``data`` in byte order, using prefix doubling (Larsson and Sadakane, 2007).

    Suffixes with the same prefix up to the current depth form a group, identified by its first slot. Each pass sorts
    the unsorted groups by the rank of the suffix ``depth`` bytes ahead, which doubles the depth. Fully sorted groups
    are skipped in later passes.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"A shard holds at most {MAX_SHARD_BYTES} bytes.")
    padded = np.pad(data, (0, _INITIAL_PREFIX_BYTES))
    keys = np.zeros(size, np.int64)
    for offset in range(_INITIAL_PREFIX_BYTES):
        keys = keys << 8 | padded[offset : offset + size]
    # Positions past the end rank below all suffixes, in descending order, so that a shorter suffix sorts first.
    ranks = np.arange(size + _INITIAL_PREFIX_BYTES, -1, -1, dtype=np.int32)
    suffix_array = np.empty(size, np.int64)
    slots = np.arange(size)
    suffixes = np.arange(size)
    depth = _INITIAL_PREFIX_BYTES
    while len(slots):
        keys <<= _POSITION_BITS
        keys |= suffixes
        keys.sort()
        suffix_array[slots] = suffixes = keys & ((1 << _POSITION_BITS) - 1)
        is_group_start = changes(keys >> _POSITION_BITS)
        groups = np.maximum.accumulate(slots * is_group_start)
        ranks[suffixes] = groups + (_INITIAL_PREFIX_BYTES + 1)
        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        keys = groups[unsorted] << _POSITION_BITS | ranks[suffixes + depth]
        depth *= 2
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``limit`` (Kasai et al., 2001).

    In text order, the LCP drops by at most one from one suffix to the next, so comparison resumes from there.
    The text is split into lanes that advance in lockstep, which vectorises the loop.
    """
    size = len(data)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    padded = np.pad(data, (0, limit + 16))
    views = [sliding_window_view(padded, width) for width in (16, limit)]
    lcp = np.empty(size, np.int64)
    matched = np.zeros(size // _LANE_BYTES + 1, np.int64)
    for step in range(min(size, _LANE_BYTES)):
        current = np.arange(step, size, _LANE_BYTES)
        previous = predecessors[current]
        max_lcp = np.minimum(limit, size - np.maximum(current, previous))
        matched = np.clip(matched[: len(current)] - 1, 0, max_lcp)
        is_match = (padded[current + matched] == padded[previous + matched]) & (
            matched < max_lcp
        )
        matched += is_match
        active = np.flatnonzero(is_match & (matched < max_lcp))
        for view in views:
            mismatches = (
                view[current[active] + matched[active]]
                != view[previous[active] + matched[active]]
            )
            has_mismatch = mismatches.any(axis=1)
            newly_matched = np.where(
                has_mismatch, mismatches.argmax(axis=1), view.shape[1]
            )
            matched[active] = np.minimum(
                matched[active] + newly_matched, max_lcp[active]
            )
            active = active[~has_mismatch & (matched[active] < max_lcp[active])]
        lcp[current] = matched
    return lcp[suffix_array]


def mark_shared_substrings(
    data: np.ndarray, suffix_arrays: Iterable[np.ndarray], length: int
) -> np.ndarray:
    """Return a mask of the offsets whose ``length``-byte substring appears in more than one of ``suffix_arrays``.

    Each array holds the offsets in ``data`` of distinct substrings, in byte order. Arrays are merged pairwise: a binary
    search finds each substring's insertion point in the other array, and whether it is already present.
    """
    substrings = sliding_window_view(data, length).view(f"S{length}")[:, 0]
    is_shared = np.zeros(len(data), bool)
    queue = deque(suffix_arrays)
    while len(queue) > 1:
        smaller, larger = sorted([queue.popleft(), queue.popleft()], key=len)
        queries = substrings[smaller]
        targets = substrings[larger]
        insertion_points = np.searchsorted(targets, queries)
        candidates = np.minimum(insertion_points, len(larger) - 1)
        is_match = targets[candidates] == queries
        is_shared[smaller[is_match]] = is_shared[larger[candidates[is_match]]] = True
        queue.append(np.insert(larger, insertion_points[~is_match], smaller[~is_match]))
    return is_shared


# --- Shards ---


def _build_repeat_runs(
    segment_ids: pa.Array,
    offsets: np.ndarray,
    segment_offsets: np.ndarray,
    is_repeated: np.ndarray,
) -> dict:
    """Group consecutive repeated windows into runs, positioned relative to their segments.

    The texts start at ``offsets`` in the ``is_repeated`` mask and at ``segment_offsets`` within their segments.
    """
    starts = np.flatnonzero(is_repeated)
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    run_starts = np.flatnonzero(
        changes(starts - np.arange(len(starts))) | changes(row_indices)
    )
    row_indices = row_indices[run_starts]
    return {
        "stretch": segment_ids.take(row_indices),
        "first": segment_offsets[row_indices]
        + starts[run_starts]
        - offsets[row_indices],
        "windows": np.diff(run_starts, append=len(starts)),
    }


def _has_external_anchor(
    shard: pa.RecordBatch, runs: dict[str, np.ndarray]
) -> np.ndarray:
    """Return a mask of the runs whose anchor is also selected outside this shard."""
    copies = shard["copies"].to_numpy()[
        np.repeat(np.arange(len(shard)), shard["runs"].value_lengths().to_numpy())
    ]
    _, anchor_ids = np.unique(runs["anchor"], return_inverse=True)
    return (
        np.bincount(anchor_ids, runs["places"] * copies)[anchor_ids]
        < runs["all_places"]
    )


def _compute_merge_keys(
    data: np.ndarray,
    starts: np.ndarray,
    length: int,
    anchors: np.ndarray,
    anchor_counts: np.ndarray,
):
    """Compute merge keys, salting hot anchors by content. Identical windows get the same key in every shard."""
    salt_buckets = -(-anchor_counts // _POSITIONS_PER_KEY)
    hot_indices = np.flatnonzero(salt_buckets > 1)
    step = 8 if length >= 8 else 1
    values = np.ndarray(len(data) - step + 1, f"<u{step}", data, strides=(1,))
    content_hashes = np.zeros(len(hot_indices), np.uint64)
    hot_starts = starts[hot_indices]
    for offset in [*range(0, length - step, step), length - step]:
        content_hashes = (
            content_hashes ^ (content_hashes >> 29) ^ values[hot_starts + offset]
        ) * HASH_MULTIPLIER
    keys = anchors.copy()
    keys[hot_indices] += (content_hashes >> 32).view(np.int64) % salt_buckets[
        hot_indices
    ]
    return keys


def _build_merge_rows(
    shard: pa.RecordBatch,
    starts: np.ndarray,
    ranks: np.ndarray,
    run_ids: np.ndarray,
    keys: np.ndarray,
    length: int,
) -> dict:
    """Build one merge input row per key and run. Its windows overlap, so they share a single slice of text."""
    data, offsets = get_bytes_and_offsets(shard["text"])
    order = np.lexsort((starts, keys))
    starts, keys = starts[order], keys[order]
    group_starts = np.flatnonzero(changes(keys) | changes(run_ids[order]))
    counts = np.diff(group_starts, append=len(starts))
    slice_starts = starts[group_starts]
    sizes = starts[group_starts + counts - 1] - slice_starts + length
    row_indices = np.searchsorted(offsets, slice_starts, "right") - 1
    return {
        "stretch": shard["stretch"].take(row_indices),
        "first": slice_starts - offsets[row_indices],
        "windows": counts,
        "key": keys[group_starts],
        "text": to_binary_array(data[concat_ranges(slice_starts, sizes)], sizes),
        "starts": to_list_array(
            (starts - np.repeat(slice_starts, counts)).astype(np.int32), counts
        ),
        "ranks": to_list_array(ranks[order].astype(np.int32), counts),
    }


def _search_shard(shard: pa.RecordBatch, length: int) -> Iterator[dict]:
    """Yield the windows repeated within ``shard``, followed by its input rows for the cross-shard merge."""
    data, offsets = get_bytes_and_offsets(shard["text"])
    suffix_array = build_suffix_array(data)
    # A suffix that shares a full window with its predecessor gets the same rank, giving a dense rank in byte order.
    ranks = np.empty(len(data), np.int64)
    ranks[suffix_array] = np.cumsum(
        build_lcp_array(data, suffix_array, length) < length
    )

    window_counts = np.diff(offsets) - length + 1
    starts = concat_ranges(offsets[:-1], window_counts)
    ranks = ranks[starts]
    is_repeated = np.zeros(len(data), bool)
    is_repeated[starts] = (
        np.bincount(ranks, np.repeat(shard["copies"].to_numpy(), window_counts))[ranks]
        > 1
    )
    yield _build_repeat_runs(
        shard["stretch"], offsets, np.zeros_like(offsets), is_repeated
    )

    flat_runs = shard["runs"].flatten()
    runs = {
        field.name: values.to_numpy()
        for field, values in zip(flat_runs.type, flat_runs.flatten())
    }
    window_to_run = np.repeat(np.arange(len(flat_runs)), runs["windows"])
    unresolved = np.flatnonzero(_has_external_anchor(shard, runs)[window_to_run])
    distinct_windows = np.sort(
        unresolved[np.unique(ranks[unresolved], return_index=True)[1]]
    )
    batch_size = max(4 * len(data) // length, 1)
    for batch_start in range(0, len(distinct_windows), batch_size):
        batch_windows = distinct_windows[batch_start : batch_start + batch_size]
        run_ids = window_to_run[batch_windows]
        keys = _compute_merge_keys(
            data,
            starts[batch_windows],
            length,
            runs["anchor"][run_ids],
            runs["all_places"][run_ids],
        )
        yield _build_merge_rows(
            shard, starts[batch_windows], ranks[batch_windows], run_ids, keys, length
        )


def _search_shards(
    batches: Batches, length: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    for shard_id, shard in enumerate(
        slice_text_batches(batches, shard_bytes), TaskContext.get().partitionId() << 32
    ):
        for columns in _search_shard(shard, length):
            num_rows = len(columns["first"])
            null_columns = {
                field.name: pa.nulls(num_rows, field.type)
                for field in _MERGE_INPUT_SCHEMA
            }
            yield pa.RecordBatch.from_pydict(
                null_columns | columns | {"shard": np.full(num_rows, shard_id)},
                _SHARD_OUTPUT_SCHEMA,
            )


def _merge_shards(table: pa.Table, length: int) -> pa.Table:
    """Return runs of the windows that occur in more than one shard."""
    batch = table.combine_chunks().to_batches()[0]
    data, offsets = get_bytes_and_offsets(batch["text"])
    row_indices = pc.list_parent_indices(batch["starts"]).to_numpy()
    starts = offsets[row_indices] + batch["starts"].flatten().to_numpy()
    shard_ids = batch["shard"].to_numpy()[row_indices]
    order = np.lexsort((batch["ranks"].flatten().to_numpy(), shard_ids))
    suffix_arrays = np.split(
        starts[order], np.flatnonzero(changes(shard_ids[order]))[1:]
    )
    is_shared = mark_shared_substrings(data, suffix_arrays, length)
    return pa.table(
        _build_repeat_runs(
            batch["stretch"], offsets, batch["first"].to_numpy(), is_shared
        ),
        _REPEATS_SCHEMA,
    )


def find_repeated_windows(
    segments: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Find runs of repeated windows as segment (``stretch``), offset (``first``) and count (``windows``).

    Runs may overlap.
    """
    sorted_segments = segments.orderBy(array_min("runs.anchor"), "stretch")
    search = partial(_search_shards, length=length, shard_bytes=shard_bytes)
    needs_merge = isnotnull("key")
    shard_results, merge_stats = materialise_with_aggregates(
        sorted_segments.mapInArrow(search, from_arrow_schema(_SHARD_OUTPUT_SCHEMA)),
        windows=F.sum(when(needs_merge, col("windows"))),
    )
    local_repeats = shard_results.where(~needs_merge).select(*_REPEATS_SCHEMA.names)
    if not merge_stats["windows"]:
        return local_repeats
    merge_bucket = pmod(
        xxhash64("key"), lit(math.ceil(merge_stats["windows"] / _WINDOWS_PER_MERGE))
    )
    merge_groups = (
        shard_results.where(needs_merge)
        .withColumn("merge", merge_bucket)
        .groupBy("merge")
    )
    return local_repeats.union(
        merge_groups.applyInArrow(
            lambda table: _merge_shards(table, length),
            from_arrow_schema(_REPEATS_SCHEMA),
        )
    )


# --- Documents ---


def _extract_segments(batches: Batches, length: int) -> Iterator[pa.RecordBatch]:
    """Merge adjacent entries of each text's sorted ``runs`` into segments and extract their bytes."""
    for batch in slice_text_batches(batches):
        data, offsets = get_bytes_and_offsets(batch["text"])
        runs, row_indices = (
            batch["runs"].flatten(),
            pc.list_parent_indices(batch["runs"]).to_numpy(),
        )
        run_starts, window_counts = (
            runs.field(name).to_numpy() for name in ("first", "windows")
        )
        is_contiguous = ~changes(row_indices) & (
            run_starts == np.roll(run_starts + window_counts, 1)
        )
        first_runs = np.flatnonzero(~is_contiguous | (run_starts % PIECE_WINDOWS == 0))
        starts, sizes = (
            offsets[row_indices[first_runs]] + run_starts[first_runs],
            np.add.reduceat(window_counts, first_runs) + length - 1,
        )
        texts = [
            data[start : start + size].tobytes() for start, size in zip(starts, sizes)
        ]
        # Drop the document offsets so that identical segments also have identical runs.
        normalised_runs = (
            pa.RecordBatch.from_struct_array(runs)
            .drop_columns("first")
            .to_struct_array()
        )
        yield pa.record_batch(
            {
                "row_key": batch["row_key"].take(row_indices[first_runs]),
                "start": run_starts[first_runs],
                "stretch": pa.array(
                    hashlib.sha256(text).digest()[:16] for text in texts
                ),
                "text": pa.array(texts),
                "runs": to_list_array(
                    normalised_runs, np.diff(first_runs, append=len(runs))
                ),
            }
        )


def _build_candidate_segments(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return each row's candidate segments with their ``start`` offset, digest (``stretch``), ``text`` and ``runs``."""
    runs = materialise(
        texts.mapInArrow(partial(anchor_runs, length=min_bytes), _RUNS_SCHEMA)
    )
    anchor_counts = runs.groupBy("anchor").agg(F.sum("places").alias("all_places"))
    repeated_anchors = materialise(anchor_counts.where(col("all_places") > 1))
    run_struct = struct("first", "windows", "anchor", "places", "all_places")
    candidate_runs = materialise(
        runs.join(repeated_anchors.hint("shuffle_hash"), "anchor")
        .distinct()
        .groupBy("row_key")
        .agg(sort_array(collect_list(run_struct)).alias("runs"))
    )
    candidate_texts = texts.join(candidate_runs.hint("shuffle_hash"), "row_key")
    return candidate_texts.mapInArrow(
        partial(_extract_segments, length=min_bytes), _SEGMENTS_SCHEMA
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each row's overlapping or adjacent byte ranges."""
    window_spec = Window.partitionBy("row_key").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.distinct()
        .withColumn(
            "opening",
            when(col("start") > coalesce(previous_max_end, lit(-1)), col("start")),
        )
        .select("row_key", F.max("opening").over(window_spec).alias("start"), "end")
        .groupBy("row_key", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("row_key")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _find_repeated_spans(
    docs: DataFrame, min_bytes: int, shard_bytes: int
) -> DataFrame:
    if (
        min_bytes < 1
        or not 0 < shard_bytes <= MAX_SHARD_BYTES - PIECE_WINDOWS - min_bytes
    ):
        raise ValueError(
            f"min_bytes and shard_bytes must be positive, and a shard within {MAX_SHARD_BYTES} bytes."
        )
    with temporary_stages(docs.sparkSession, free_shuffles=True) as keep_result:
        texts = docs.select(
            row_key(docs), coalesce("text", lit("")).cast("binary").alias("text")
        )
        segments = materialise(_build_candidate_segments(texts, min_bytes))
        distinct_segments = segments.groupBy("stretch", "text", "runs").agg(
            count("*").alias("copies")
        )
        repeats = find_repeated_windows(distinct_segments, min_bytes, shard_bytes)
        start = (col("start") + col("first")).cast("int")
        end = (start + col("windows") + min_bytes - 1).cast("int")
        doc_repeats = repeats.join(
            segments.select("stretch", "row_key", "start"), "stretch"
        )
        return keep_result(
            _merge_spans(
                doc_repeats.select("row_key", start.alias("start"), end.alias("end"))
            )
        )


def _with_spans(docs: DataFrame, min_bytes: int, shard_bytes: int) -> DataFrame:
    spans = _find_repeated_spans(docs, min_bytes, shard_bytes).hint("shuffle_hash")
    data = coalesce("row.text", lit("")).cast("binary")
    joined = wrap_with_row_key(docs).join(spans, "row_key", "left")
    return joined.select(
        "row", data.alias("data"), coalesce("spans", array()).alias("spans")
    )


def _remove_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    """Remove the sorted byte ``spans`` from ``text``. With ``whole_characters``, also drop characters a span splits."""

    def remove_from_text(data: bytes, starts: list[int], ends: list[int]) -> bytes:
        parts = (data[low:high] for low, high in zip([0, *ends], [*starts, None]))
        return b"".join(
            part.decode(errors="ignore").encode() if whole_characters else part
            for part in parts
        )

    def remove_from_batch(
        texts: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(
                remove_from_text,
                texts.to_pylist(),
                starts.to_pylist(),
                ends.to_pylist(),
            ),
            pa.binary(),
        )

    # Texts without spans stay in the JVM instead of being serialised to Python.
    has_spans = F.size(spans) > 0
    cleaned_text = arrow_udf(remove_from_batch, "binary")(
        when(has_spans, text).otherwise(b""), spans["start"], spans["end"]
    )
    return when(has_spans, cleaned_text).otherwise(text)


def find_repeats(
    docs: DataFrame, min_bytes: int = 400, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, repeated ``spans`` (``start``, exclusive ``end``) and ``kept`` bytes.

    A byte is repeated if it lies in a substring of ``min_bytes`` UTF-8 bytes that also occurs at another position, in
    the same text or another. All occurrences are removed. Substrings never cross text boundaries. A null text is
    treated as empty, and texts of any length are searched in full. Every row counts as an occurrence regardless of its
    id, so a duplicate row of at least ``min_bytes`` has all of its text removed. Other columns are ignored, and empty
    input gives an empty result. ``shard_bytes`` controls memory use per task and does not affect the result.
    """
    return _with_spans(docs.select("doc_id", "text"), min_bytes, shard_bytes).select(
        "row.doc_id",
        F.length("data").cast("bigint").alias("n_bytes"),
        "spans",
        _remove_spans(col("data"), col("spans"), whole_characters=False).alias("kept"),
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove the spans reported by ``find_repeats`` from ``text``, preserving all rows and columns.

    A character split by a span boundary is removed entirely. Texts without spans, including nulls, are unchanged.
    """
    text = _remove_spans(
        col("row.text").cast("binary"), col("spans"), whole_characters=True
    ).cast("string")
    cleaned_docs = _with_spans(docs, min_bytes, shard_bytes).select(
        col("row").withField("text", text).alias("row")
    )
    return cleaned_docs.select("row.*")


# --- Jobs ---


def run_repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what remains of each document after removing all repeated substrings of at least 400 bytes.

    Sizes are in bytes. In the remaining ``text``, a character split by a span boundary appears as U+FFFD.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_repeats(repartition_small_scan(docs, "doc_id"), 400).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        make_valid_utf8(col("kept").cast("string")).alias("text"),
        "spans",
    )


def write_without_repeats(
    spark: SparkSession, data_dir: str, path: str, min_bytes: int = 400
) -> None:
    """Write the documents to a new table with all repeated spans removed."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    cleaned_docs = remove_repeats(repartition_small_scan(docs, "doc_id"), min_bytes)
    cleaned_docs.withColumn("n_chars", F.length("text").cast("bigint")).write.parquet(
        path
    )
