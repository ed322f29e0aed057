"""An exact Jaccard self-join of word n-gram sets, using size-banded tiles and hashed bitmap signatures.

Two sets are *linked* if they meet the similarity threshold. Linked sets have similar sizes, so a pair is compared only
in the size *band* of its smaller set. Each band is hash-partitioned into blocks, and a *tile* compares two blocks. Each
set has a bitmap in which every shingle flips one hashed bit. The Hamming distance between two bitmaps is a lower bound
on the sets' symmetric difference, so one popcount gives an upper bound on their overlap (Sandes, Teodoro and Melo,
2020). The remaining candidate pairs are verified by intersecting their sorted shingles.

Four optimisations reduce the number and size of tiles without introducing false negatives:

1. Identical sets are deduplicated into a single *node*.
2. Each band is tiled per *neighbourhood*. The hash range is split into more partitions (*parts*) than linked sets can
   differ in, so they match exactly on at least one (Arasu, Ganti and Kaushik, 2006). Neighbourhoods are the connected
   components of sets that share rare parts. A set that shares only boilerplate belongs to none.
3. The bitmap filter runs first. Shingles are shuffled only to tiles in which their set has a candidate pair.
4. A neighbourhood larger than one block is first compared with its *centre*, the shingles found in most of its sets.
   Sets within half the allowed difference of the centre form its *core*. By the triangle inequality they all link to
   each other, so they are assigned to separate blocks and tiles of two core blocks are skipped.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhall.llm.batches import (
    HASH_MULTIPLIER,
    Batches,
    to_binary_array,
    to_list_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_key,
    compute_shingle_sets,
    slice_text_batches,
)
from tallyhall.llm.rows import row_key
from tallyhall.operators.components import connected_components, find_component_roots
from tallyhall.operators.ranking import get_top_rows
from tallyhall.operators.skew import salted_join, broadcast_or_salted_join
from tallyhall.workspace import (
    materialise,
    materialise_with_aggregates,
    repartition_small_scan,
    get_parallelism,
    temporary_stages,
)

# Target number of sets per block, reduced where needed to stay within the shingle limit.
_BLOCK_SETS = 256
_BLOCK_SHINGLES = 1 << 20
# Bitmaps are much smaller than sets, so the bitmap filter processes this many blocks as one block group.
_SCREEN_BLOCKS = 16
_LEAST_SCREENS = 8
_PAIRS_AT_ONCE = 1 << 20
# Number of sets sampled to compute a centre. Any centre gives the same links; a good one gives a larger core.
_VOTERS = 15
# Number of low bits in a part's key that store its band index.
_BAND_BITS = 7

_SIGNED = """
    row_key binary, doc_id bigint, digest binary, size bigint, bands array<int>, bitmap binary, parts array<bigint>"""
_SURVIVORS = "node bigint, neighbourhood bigint, band int, guest boolean, block bigint, partner_block bigint"
_CORE = "node bigint, neighbourhood bigint, copies bigint"
_LINKED = "node bigint, root bigint, links bigint"


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Texts link if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``min_percent``."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 50 <= self.min_percent <= 100:
            raise ValueError(
                f"A shingle needs a word, and the similarity must be from 50 to 100 percent: {self}"
            )

    def links(self, overlap: Any, size: Any, other_size: Any) -> Any:
        return 100 * overlap >= self.min_percent * (size + other_size - overlap)

    @property
    def band_ends(self) -> np.ndarray:
        """Exclusive upper size bound of each band, spaced so that linked sets fall in the same or adjacent bands."""
        ends = [8]
        growth = max(1.4, 100 / self.min_percent)
        while ends[-1] < 2**32:
            ends.append(math.ceil(ends[-1] * growth) + 1)
        return np.array(ends)

    @property
    def part_counts(self) -> np.ndarray:
        """Number of parts per band: about 1.5 times the maximum difference, so the most frequent can be skipped."""
        return (
            3 * (self.band_ends * (100 - self.min_percent) // self.min_percent) // 2 + 2
        )


# --- Signatures ---


def _build_bitmaps(
    shingles: np.ndarray, sizes: np.ndarray, join: JaccardJoinConfig
) -> pa.Array:
    """Build each set's bitmap. Its width is a power of two, with at least four bits per allowed shingle difference."""
    min_widths = np.maximum(
        4 * sizes * (100 - join.min_percent) // join.min_percent, 64
    )
    widths = 1 << np.ceil(np.log2(min_widths)).astype(np.int64)
    offsets = lengths_to_offsets(widths)
    bits = np.repeat(offsets[:-1], sizes) + (
        (shingles >> 32).astype(np.int64) & np.repeat(widths - 1, sizes)
    )
    return to_binary_array(
        np.packbits(np.bincount(bits, minlength=offsets[-1]) & 1), widths // 8
    )


def _hash_set_partitions(
    shingles: np.ndarray,
    sizes: np.ndarray,
    set_indices: np.ndarray,
    part_counts: np.ndarray,
) -> np.ndarray:
    """Split the sets at ``set_indices`` into ``part_counts`` parts and hash each part's index and shingles."""
    offsets = lengths_to_offsets(part_counts)
    lengths = sizes[set_indices]
    selected = shingles[concat_ranges(lengths_to_offsets(sizes)[set_indices], lengths)]
    part_indices = (
        (selected & 0xFFFFFFFF) * np.repeat(part_counts, lengths).astype(np.uint64)
        >> 32
    ).astype(np.int64)
    part_hashes = (
        concat_ranges(np.ones_like(part_counts), part_counts).astype(np.uint64)
        * HASH_MULTIPLIER
    )
    np.add.at(part_hashes, np.repeat(offsets[:-1], lengths) + part_indices, selected)
    return part_hashes


def _compute_signatures(
    batches: Batches, join: JaccardJoinConfig
) -> Iterator[pa.RecordBatch]:
    """Compute each text's digest, size, bitmap, parts and bands.

    ``bands`` lists the set's own band, then any lower band that may contain a match, where the set is a ``guest``.
    """
    for batch in slice_text_batches(batches):
        sets = compute_shingle_sets(batch["text"], join.shingle_words)
        sizes = np.fromiter(map(len, sets), np.int64)
        shingles = np.concatenate(sets)
        shingles = (shingles ^ shingles >> 29) * HASH_MULTIPLIER
        shingles ^= shingles >> 32
        min_match_sizes = -(-sizes * join.min_percent // 100)
        candidate_bands = np.searchsorted(
            join.band_ends, np.column_stack([sizes, min_match_sizes]), "right"
        )
        # If one extra shingle would drop the similarity below the threshold, the set only matches exact duplicates.
        can_match = 100 * sizes >= join.min_percent * (sizes + 1)
        band_mask = np.column_stack(
            [can_match, candidate_bands[:, 0] != candidate_bands[:, 1]]
        )
        set_indices = np.nonzero(band_mask)[0]
        bands = candidate_bands[band_mask]
        counts = join.part_counts[bands]
        parts = (
            _hash_set_partitions(shingles, sizes, set_indices, counts) << _BAND_BITS
        ).view(np.int64) | np.repeat(bands, counts)
        signatures = {
            "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "size": sizes,
            "bands": to_list_array(bands.astype(np.int32), band_mask.sum(axis=1)),
            "bitmap": _build_bitmaps(shingles, sizes, join),
            "parts": to_list_array(
                parts, np.bincount(set_indices, counts, len(sets)).astype(np.int64)
            ),
        }
        yield pa.record_batch(
            {"row_key": batch["row_key"], "doc_id": batch["doc_id"]} | signatures
        )


# --- Neighbourhoods and tiles ---


def _assign_neighbourhoods(nodes: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Assign a ``neighbourhood`` to each ``node`` that may have a match, using prefix filtering.

    Sets that differ in d shingles differ in at most d parts. With parts sorted by ascending frequency, their first
    shared part is therefore among the first d + 1 of both. Parts unique to one set sort first.
    """
    node_parts = nodes.select("node", "size", explode("parts").alias("part"))
    part_frequencies = node_parts.groupBy("part").agg(
        F.min("node").alias("hub"), F.count("*").alias("holders")
    )
    shared_parts = materialise(part_frequencies.filter(col("holders") > 1))
    band = col("part").bitwiseAND((1 << _BAND_BITS) - 1).cast("int")
    max_difference = floor(col("size") * (100 - join.min_percent) / join.min_percent)
    part_count = get(lit(join.part_counts.tolist()), band)
    reverse_rank = row_number().over(
        Window.partitionBy("node", band).orderBy(desc("holders"), "part")
    )
    edges = (
        salted_join(
            node_parts, shared_parts, ["part"], "node", demand=shared_parts.drop("hub")
        )
        .withColumn("place", part_count - reverse_rank)
        .filter(col("place") <= max_difference)
        .select("node", "hub")
    )
    return connected_components(edges.distinct()).toDF("node", "neighbourhood")


def _tile_key(one: Column | str, other: Column | str) -> Column:
    return concat_ws(
        " ", "neighbourhood", "band", least(one, other), greatest(one, other)
    ).alias("tile")


def _repartition_by_tile(members: DataFrame) -> DataFrame:
    """Repartition and sort by tile. Tiles are small but CPU-heavy, so a fixed count prevents AQE coalescing."""
    spark = members.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), get_parallelism(spark)
    )
    return members.repartition(num_partitions, "tile").sortWithinPartitions(
        "tile", "side", "node"
    )


def _dealt(members: DataFrame) -> DataFrame:
    """Assign each set a ``block`` per band and replicate its bitmap for every block group it must be compared with.

    Core blocks and groups are numbered after the non-core (loose) ones, and are compared only with those.
    """

    def count_blocks(condition: Column) -> Column:
        num_sets = count_if(condition)
        num_shingles = F.sum(when(condition, col("size")))
        return least(
            greatest(
                ceil(num_sets / _BLOCK_SETS), ceil(num_shingles / _BLOCK_SHINGLES)
            ),
            num_sets,
        )

    def count_block_groups(num_blocks: Column) -> Column:
        return greatest(
            ceil(num_blocks / _SCREEN_BLOCKS), least(num_blocks, lit(_LEAST_SCREENS))
        )

    is_core = col("core")
    loose_blocks = col("loose_blocks")
    core_blocks = col("core_blocks")
    loose_groups = count_block_groups(loose_blocks)
    core_groups = count_block_groups(core_blocks)
    band_members = members.select("*", posexplode("bands").alias("place", "band"))
    block_counts = band_members.groupBy("neighbourhood", "band").agg(
        count_blocks(~is_core).alias("loose_blocks"),
        count_blocks(is_core).alias("core_blocks"),
    )
    large_bands = materialise(
        block_counts.filter((loose_blocks > 1) | (core_blocks > 0))
    )
    estimated_rows = large_bands.select(
        "neighbourhood", "band", (loose_blocks + core_blocks) * _BLOCK_SETS
    )
    bucket = pmod(xxhash64("node"), when(is_core, core_blocks).otherwise(loose_blocks))
    block = when(is_core, loose_blocks + bucket).otherwise(bucket)
    side = when(is_core, loose_groups + bucket % core_groups).otherwise(
        bucket % loose_groups
    )
    num_replicas = when(is_core, loose_groups).otherwise(loose_groups + core_groups)
    return (
        broadcast_or_salted_join(
            band_members,
            large_bands,
            ["neighbourhood", "band"],
            "node",
            "left",
            estimated_rows,
        )
        .fillna({"loose_blocks": 1, "core_blocks": 0})
        .filter(loose_blocks > 0)
        .withColumns({"block": block, "side": side, "guest": col("place") > 0})
        .withColumn("opposite", explode(sequence(lit(0), num_replicas - 1)))
        .withColumn("diagonal", col("side") == col("opposite"))
        .withColumn("tile", _tile_key("side", "opposite"))
        .select(
            "tile",
            "side",
            "diagonal",
            "node",
            "neighbourhood",
            "band",
            "guest",
            "block",
            "size",
            "bitmap",
        )
    )


# --- Per-tile filtering and verification ---


def _fold_bitmaps(bitmaps: pa.Array) -> np.ndarray:
    """XOR-fold bitmaps to the shortest width, as rows of uint64. This is equivalent to building them at that width."""
    data, offsets = get_bytes_and_offsets(bitmaps)
    width = np.diff(offsets).min()
    return np.bitwise_xor.reduceat(data.reshape(-1, width), offsets[:-1] // width).view(
        np.uint64
    )


def _generate_candidate_pairs(
    tile: pa.RecordBatch, join: JaccardJoinConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs of row indices, one from each side, that pass the bitmap filter.

    Pairs of two ``guest`` rows are skipped because they are compared in their own band.
    """
    bitmaps = _fold_bitmaps(tile["bitmap"])
    sizes = tile["size"].to_numpy()
    sides = tile["side"].to_numpy()
    is_guest = tile["guest"].to_numpy(zero_copy_only=False)
    right = slice(
        0 if tile["diagonal"][0].as_py() else np.searchsorted(sides, sides[0], "right"),
        len(tile),
    )
    left_end = right.start or len(tile)
    chunk_size = max(_PAIRS_AT_ONCE // bitmaps.size, 1)
    for start in range(0, left_end, chunk_size):
        left = slice(start, min(start + chunk_size, left_end))
        hamming_distance = np.bitwise_count(bitmaps[left, None] ^ bitmaps[right]).sum(
            axis=2, dtype=np.int64
        )
        left_size = sizes[left, None]
        right_size = sizes[right]
        max_overlap = np.minimum(
            (left_size + right_size - hamming_distance) // 2,
            np.minimum(left_size, right_size),
        )
        left_idx, right_idx = np.nonzero(
            join.links(max_overlap, left_size, right_size)
            & ~(is_guest[left, None] & is_guest[right])
        )
        left_idx = left_idx + left.start
        right_idx = right_idx + right.start
        yield left_idx[left_idx < right_idx], right_idx[left_idx < right_idx]


def _filter_by_bitmap(
    batches: Batches, join: JaccardJoinConfig
) -> Iterator[pa.RecordBatch]:
    """Emit each set once per block that contains a candidate match according to the bitmap filter."""
    for batch, tiles in rebatch_by_key(batches, "tile"):
        blocks = batch["block"].to_numpy()
        candidate_keys = [np.zeros(0, np.int64)]
        for start, tile in tiles:
            for left_idx, right_idx in _generate_candidate_pairs(tile, join):
                rows = np.concatenate([left_idx, right_idx]) + start
                partners = np.concatenate([right_idx, left_idx]) + start
                candidate_keys.append(np.unique(blocks[partners] * len(batch) + rows))
        partner_blocks, rows = np.divmod(
            np.unique(np.concatenate(candidate_keys)), len(batch)
        )
        candidates = batch.select(
            ["node", "neighbourhood", "band", "guest", "block"]
        ).take(rows)
        yield candidates.append_column("partner_block", pa.array(partner_blocks))


def _find_majority_shingles(shingles: np.ndarray, num_sets: int) -> np.ndarray:
    vocabulary, frequencies = np.unique(shingles, return_counts=True)
    return vocabulary[2 * frequencies > num_sets]


def symmetric_difference_sizes(
    shingles: np.ndarray, sizes: np.ndarray, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Return the symmetric difference size for pairs of sorted sets in ``shingles``. Pairs must be sorted by ``one``.

    Each set is first reduced to its symmetric difference from the majority shingles. This preserves pairwise
    differences and leaves little to intersect when the sets are near-duplicates.
    """
    majority = _find_majority_shingles(shingles, len(sizes))
    residuals = [
        np.setxor1d(shingle_set, majority, assume_unique=True)
        for shingle_set in np.split(shingles, lengths_to_offsets(sizes)[1:-1])
    ]
    lengths = np.fromiter(map(len, residuals), np.int64)
    flat_residuals = np.concatenate(residuals)
    offsets = lengths_to_offsets(lengths)
    differences = lengths[one] + lengths[other]
    for row, start, count in zip(
        *np.unique(one, return_index=True, return_counts=True)
    ):
        partners = other[start : start + count]
        if lengths[row]:
            probes = flat_residuals[concat_ranges(offsets[partners], lengths[partners])]
            hits = (
                residuals[row].take(
                    np.searchsorted(residuals[row], probes), mode="clip"
                )
                == probes
            )
            differences[start : start + count] -= 2 * np.diff(
                lengths_to_offsets(hits)[lengths_to_offsets(lengths[partners])]
            )
    return differences


def _verify_candidates(
    batches: Batches, join: JaccardJoinConfig
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs by exact Jaccard similarity and emit one row per tile and linked set.

    ``links`` counts the documents it matches in that tile, and ``root`` is the minimum node of its component there.
    """
    for batch, tiles in rebatch_by_key(batches, "tile"):
        copies = batch["copies"].to_numpy()
        link_counts = np.zeros(len(batch), np.int64)
        roots = np.arange(len(batch))
        for start, tile in tiles:
            left_idx, right_idx = map(
                np.concatenate, zip(*_generate_candidate_pairs(tile, join))
            )
            shingles = get_bytes_and_offsets(tile["shingles"])[0].view(np.uint64)
            sizes = tile["size"].to_numpy()
            overlap = (
                sizes[left_idx]
                + sizes[right_idx]
                - symmetric_difference_sizes(shingles, sizes, left_idx, right_idx)
            ) // 2
            is_linked = join.links(overlap, sizes[left_idx], sizes[right_idx])
            left_idx = left_idx[is_linked]
            right_idx = right_idx[is_linked]
            np.add.at(
                link_counts,
                np.concatenate([left_idx, right_idx]) + start,
                copies[np.concatenate([right_idx, left_idx]) + start],
            )
            roots[start : start + len(tile)] = (
                find_component_roots(len(tile), left_idx, right_idx) + start
            )
        verified = pa.record_batch(
            {
                "node": batch["node"],
                "root": batch["node"].take(roots),
                "links": link_counts,
            }
        )
        yield verified.filter(link_counts > 0)


def _with_shingles(
    batches: Batches, join: JaccardJoinConfig
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        shingles = np.concatenate(
            compute_shingle_sets(batch["text"], join.shingle_words)
        )
        yield batch.drop_columns("text").append_column(
            "shingles", to_binary_array(shingles, batch["size"].to_numpy())
        )


# --- Cores ---


def _compute_centres(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Compute each neighbourhood's centre: the sorted shingles found in a majority of its sampled sets."""
    for _, neighbourhoods in rebatch_by_key(batches, "neighbourhood"):
        for _, sample in neighbourhoods:
            centre = _find_majority_shingles(
                get_bytes_and_offsets(sample["shingles"])[0].view(np.uint64),
                len(sample),
            )
            yield sample.select(["neighbourhood"])[:1].append_column(
                "centre", pa.array([centre.tobytes()])
            )


def _select_core_members(
    batches: Batches, join: JaccardJoinConfig
) -> Iterator[pa.RecordBatch]:
    """Select the sets close enough to their neighbourhood's centre to belong to its core.

    At a threshold of p percent, two sets link if they differ by at most (100 - p) / (100 + p) of their combined size.
    """
    for batch in batches:
        pairs = zip(batch["shingles"], batch["centre"])
        decoded_pairs = (
            [np.frombuffer(value.as_buffer(), np.uint64) for value in pair]
            for pair in pairs
        )
        differences = np.fromiter(
            (len(np.setxor1d(*pair, assume_unique=True)) for pair in decoded_pairs),
            np.int64,
        )
        is_core = (100 + join.min_percent) * differences <= (
            100 - join.min_percent
        ) * batch["size"].to_numpy()
        yield batch.select(["node", "neighbourhood", "copies"]).filter(is_core)


def _compute_core_links(members: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Return each core ``node`` with its core's minimum node as ``root`` and its ``links`` to the rest of the core."""
    node_counts = members.groupBy("neighbourhood").count()
    large_neighbourhoods, stats = materialise_with_aggregates(
        node_counts.filter(col("count") > _BLOCK_SETS), crowds=F.count("*")
    )
    if not stats["crowds"]:
        return members.select(
            "node", col("node").alias("root"), col("copies").alias("links")
        ).limit(0)
    sets = members.select("node", "neighbourhood", "size", "copies", "shingles")
    eligible_sets = broadcast_or_salted_join(
        sets,
        large_neighbourhoods,
        ["neighbourhood"],
        "node",
        demand=large_neighbourhoods,
    )
    sample = get_top_rows(
        eligible_sets, ["neighbourhood"], [xxhash64("shingles"), col("node")], _VOTERS
    )
    centres = sample.sortWithinPartitions("neighbourhood").mapInArrow(
        _compute_centres, "neighbourhood bigint, centre binary"
    )
    sets_with_centres = broadcast_or_salted_join(
        sets,
        materialise(centres),
        ["neighbourhood"],
        "node",
        demand=large_neighbourhoods,
    )
    core = materialise(
        sets_with_centres.mapInArrow(partial(_select_core_members, join=join), _CORE)
    )
    totals = core.groupBy("neighbourhood").agg(
        F.min("node").alias("root"), F.sum("copies").alias("all_copies")
    )
    core_with_totals = broadcast_or_salted_join(
        core,
        materialise(totals),
        ["neighbourhood"],
        "node",
        demand=large_neighbourhoods,
    )
    return core_with_totals.select(
        "node", "root", (col("all_copies") - col("copies")).alias("links")
    )


# --- Similarity join ---


def _build_candidate_nodes(
    texts: DataFrame, nodes: DataFrame, join: JaccardJoinConfig
) -> DataFrame:
    """Return the nodes that may have a match, each with its ``neighbourhood`` and sorted ``shingles``."""
    candidates = materialise(
        nodes.drop("digest", "parts", "first_id").join(
            _assign_neighbourhoods(nodes, join), "node"
        )
    )
    # Candidates grow with the corpus, so they are never broadcast. Deduplicate rows before the shuffle.
    unique_texts = get_top_rows(texts, ["row_key"], [col("row_key")], 1)
    candidate_texts = unique_texts.join(
        candidates.hint("shuffle_hash"), "row_key"
    ).drop("row_key", "rank")
    schema = candidate_texts.drop("text").schema.add("shingles", "binary")
    return materialise(
        candidate_texts.mapInArrow(partial(_with_shingles, join=join), schema)
    )


def _compute_links(members: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Union the ``_verify_candidates`` output for all tiles with the core links. Pair lists stay local to each task."""
    core_links = _compute_core_links(members, join)
    flagged_members = (
        members.drop("shingles")
        .join(core_links, "node", "left")
        .withColumn("core", isnotnull("root"))
    )
    diagonal = (col("block") == col("partner_block")).alias("diagonal")
    tile_assignment = struct(
        _tile_key("block", "partner_block"),
        col("block").alias("side"),
        diagonal,
        "guest",
    )
    candidates = materialise(
        _repartition_by_tile(_dealt(flagged_members))
        .mapInArrow(partial(_filter_by_bitmap, join=join), _SURVIVORS)
        .groupBy("node")
        .agg(collect_list(tile_assignment).alias("visits"))
    )
    sets = members.join(candidates.hint("shuffle_hash"), "node")
    tiles = _repartition_by_tile(
        sets.select("node", "size", "copies", "bitmap", "shingles", inline("visits"))
    )
    return tiles.mapInArrow(partial(_verify_candidates, join=join), _LINKED).union(
        core_links
    )


def find_similar_documents(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (minimum ID in its component) and ``n_links``.

    ``n_links`` counts the other rows that meet the similarity threshold, including duplicates. There are no false
    negatives; shingles are compared by 64-bit hash after ASCII lowercasing. A text shorter than a shingle counts as one
    shingle; a null, empty or blank text has no shingles or links. Texts are never truncated. Duplicate rows link to
    each other and get identical results. ``component_id`` is null only if every ``doc_id`` in the component is null.
    Other columns are ignored, and empty input produces an empty result.
    """
    with temporary_stages(docs.sparkSession, free_shuffles=True) as keep_result:
        docs = docs.select(
            col("doc_id").cast("bigint"), coalesce("text", lit("")).alias("text")
        )
        texts = docs.select(row_key(docs), "doc_id", "text")
        signatures = materialise(
            texts.mapInArrow(partial(_compute_signatures, join=join), _SIGNED)
        )
        non_empty_df = signatures.filter(col("size") > 0)
        nodes = materialise(
            non_empty_df.groupBy("digest", "size", "bands", "bitmap", "parts")
            .agg(
                F.count("*").alias("copies"),
                F.min("doc_id").alias("first_id"),
                F.min("row_key").alias("row_key"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        links = materialise(
            _compute_links(
                _build_candidate_nodes(texts.drop("doc_id"), nodes, join), join
            )
        )
        linked_nodes = materialise(
            nodes.select("node", "digest", "copies", "first_id")
            .join(
                links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
            )
            .join(connected_components(links.select("node", "root")), "node", "left")
            .filter(isnotnull("component") | (col("copies") > 1))
            .withColumn("component", coalesce("component", "node"))
        )
        component_ids = linked_nodes.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        n_links = (zeroifnull("links") + col("copies") - 1).alias("n_links")
        digest_lookup = broadcast_or_salted_join(
            linked_nodes, component_ids, ["component"], "node"
        ).select("digest", "component_id", n_links)
        doc_cols = ["doc_id", col("size").alias("n_shingles")]
        joined_df = broadcast_or_salted_join(
            non_empty_df,
            digest_lookup,
            ["digest"],
            "row_key",
            "left",
            linked_nodes.select("digest", "copies"),
        )
        component_id = when(isnull("n_links"), col("doc_id")).otherwise(
            col("component_id")
        )
        result = joined_df.select(
            *doc_cols,
            component_id.alias("component_id"),
            zeroifnull("n_links").alias("n_links"),
        )
        return keep_result(
            result.union(
                signatures.filter(col("size") == 0).select(*doc_cols, "doc_id", lit(0))
            )
        )


# --- Jobs ---


def run_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count, using three-word shingles and a similarity threshold of 0.9."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_similar_documents(
        repartition_small_scan(docs, "doc_id"),
        JaccardJoinConfig(shingle_words=3, min_percent=90),
    )


def write_similar_documents(
    spark: SparkSession,
    data_dir: str,
    path: str,
    join: JaccardJoinConfig = JaccardJoinConfig(),
) -> None:
    """Write every document's component and link count to a new Parquet table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    find_similar_documents(repartition_small_scan(docs, "doc_id"), join).write.parquet(
        path
    )
