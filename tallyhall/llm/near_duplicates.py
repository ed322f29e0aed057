"""Cluster near-duplicate documents using a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Every distinct shingle set has one label of MinHash digits per tree, and each tree is represented by its sorted labels.
Documents that share the first ``region_digits`` digits of a label form an LSH *bucket* (the ``region`` column). Within
a bucket, each document's prefix is extended until at most ``leaf_size`` documents share it. Its candidates are its
longest-common-prefix neighbours: those documents and the next one in sort order. Depth therefore adapts to bucket
density, and a document has few candidates no matter how many duplicates it has.

Every match is verified on the full shingle sets, in three steps that each reduce the work for the next:

1. Each document is shuffled once, to the partition of its largest bucket. The trees of each partition's documents are
   searched in memory, merging matches into local components called *fragments*. This completes most clusters.
2. Buckets that span several fragments are searched across partitions. Oversized buckets (more than ``leaf_size``
   documents) use one representative per fragment.
3. A leaf covers only part of an oversized bucket, so those documents get an exact similarity join with prefix filtering.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    floor,
    get,
    greatest,
    inline,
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
)

from tallyhall.llm.batches import (
    HASH_MULTIPLIER,
    Batches,
    to_list_array,
    lengths_to_offsets,
    compute_shingle_sets,
    slice_text_batches,
)
from tallyhall.llm.rows import filter_and_deduplicate, row_key
from tallyhall.operators.components import connected_components
from tallyhall.operators.ranking import get_top_rows
from tallyhall.operators.skew import broadcast_or_salted_join
from tallyhall.workspace import materialise, repartition_small_scan, temporary_stages

_SHINGLES_AT_ONCE = 2048
# Larger buckets are salted into groups of about this many documents to spread them across tasks.
_LANE_TEXTS = 128
# Skip verifying candidates whose estimated similarity is this far below the threshold (seven standard errors).
_ESTIMATE_MARGIN = 0.3
# Each block of a tile (a pair of blocks) holds about this many documents, or fewer to stay within the shingle limit.
_TILE_TEXTS = 256
_TILE_SHINGLES = 1 << 20
_MASKS = [f"mask_{index}" for index in range(16)]
_SIGNED = (
    "row_key binary, doc_id bigint, digest binary, size bigint, signature array<bigint>"
)
_MEMBERS = """
    node bigint, signature array<bigint>, fragment bigint, crowded boolean, size bigint, shingles array<bigint>,
    open_places array<struct<tree: int, population: bigint>>"""


@dataclass(frozen=True)
class LSHForestConfig:
    """Near-duplicate criteria and LSH index parameters.

    A pair with Jaccard similarity ``s`` shares no bucket with probability ``(1 - s ** region_digits) ** trees``:
    by default 3 in a million at 0.8, and 2 in 100 million at 0.85.
    """

    shingle_words: int = 5
    min_percent: int = 80
    trees: int = 24
    region_digits: int = 4
    leaf_size: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        has_valid_shape = (
            self.trees > 1
            and 2 <= self.region_digits <= 8
            and 2 <= self.leaf_size <= _LANE_TEXTS
        )
        if not has_valid_shape or not 0 < self.min_percent <= 100:
            raise ValueError(f"Not a usable forest: {self}")

    @property
    def digit_masks(self) -> np.ndarray:
        """Bitmask for each digit of a 64-bit bucket key, most significant first."""
        digit_bits = 64 // self.region_digits
        return np.array(
            [
                (1 << digit_bits) - 1 << position * digit_bits
                for position in reversed(range(self.region_digits))
            ],
            np.uint64,
        )

    def links(self, overlap: Any, size: Any, other_size: Any) -> Any:
        """Check whether sets with these sizes and overlap meet the Jaccard threshold. Accepts columns and arrays."""
        return 100 * overlap >= self.min_percent * (size + other_size - overlap)


# --- Signatures and trees ---


def _compute_signatures(
    batches: Batches, forest: LSHForestConfig
) -> Iterator[pa.RecordBatch]:
    """Compute each shingle set's ``digest``, ``size`` and MinHash ``signature`` (one packed bucket key per tree)."""
    shape = (forest.trees, forest.region_digits)
    masks = forest.digit_masks
    multipliers = (
        np.random.default_rng(forest.seed).integers(
            0, 2**32, (math.prod(shape), 1), np.uint32
        )
        | 1
    )
    for batch in slice_text_batches(batches):
        shingle_sets = compute_shingle_sets(batch["text"], forest.shingle_words)
        minhashes = np.full(
            (len(shingle_sets), len(multipliers)), 0xFFFFFFFF, np.uint32
        )
        for doc_minhashes, shingles in zip(minhashes, shingle_sets):
            hashes = (shingles >> 16).astype(np.uint32) | 1
            for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
                np.minimum(
                    doc_minhashes,
                    (multipliers * hashes[start : start + _SHINGLES_AT_ONCE]).min(
                        axis=1
                    ),
                    out=doc_minhashes,
                )
        mixed_hashes = minhashes.reshape(-1, *shape) * HASH_MULTIPLIER
        buckets = (
            ((mixed_hashes ^ mixed_hashes >> 32) & masks).sum(axis=2).view(np.int64)
        )
        digests = (
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in shingle_sets
        )
        yield (
            batch.drop_columns("text")
            .append_column("digest", pa.array(digests, pa.binary()))
            .append_column("size", pa.array(map(len, shingle_sets), pa.int64()))
            .append_column(
                "signature",
                to_list_array(
                    buckets.ravel(), np.full(len(shingle_sets), forest.trees)
                ),
            )
        )


def _get_signature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["signature"].flatten().to_numpy().reshape(len(batch), -1)


def _find_candidate_pairs(
    signatures: np.ndarray,
    doc_indices: np.ndarray,
    tree_indices: np.ndarray,
    forest: LSHForestConfig,
) -> np.ndarray:
    """Return the distinct candidate pairs among the given entries, by descending estimated similarity.

    Each entry identifies a row of ``signatures`` and a tree. Its label is the bucket key in that tree, with the bucket
    key in the next tree as a suffix.
    """
    buckets, suffixes = (
        signatures[doc_indices, tree_indices],
        signatures[doc_indices, (tree_indices + 1) % forest.trees],
    )
    order = np.lexsort((suffixes, buckets))
    doc_indices, buckets, suffixes, masks = (
        doc_indices[order],
        buckets[order],
        suffixes[order].view(np.uint64),
        forest.digit_masks,
    )

    def get_common_prefix_lengths(offset: int) -> np.ndarray:
        """Count the leading suffix digits each entry shares with the one ``offset`` ahead; -1 if their buckets differ."""
        digit_matches = (suffixes[offset:] ^ suffixes[:-offset])[:, None] & masks == 0
        return np.where(
            buckets[offset:] == buckets[:-offset],
            digit_matches.cumprod(axis=1).sum(axis=1),
            -1,
        )

    # A prefix shared by entries leaf_size apart overflows a leaf, so every entry in that range needs a deeper leaf.
    overflow_depth = get_common_prefix_lengths(forest.leaf_size)
    leaf_depth = np.zeros(len(doc_indices), np.int64)
    for offset in range(forest.leaf_size + 1):
        depth_slice = leaf_depth[offset : offset + len(overflow_depth)]
        np.maximum(depth_slice, overflow_depth + 1, out=depth_slice)
    encoded_pairs = []
    for offset in range(1, forest.leaf_size):
        left_positions = np.flatnonzero(
            get_common_prefix_lengths(offset)
            >= (leaf_depth[:-offset] if offset > 1 else 0)
        )
        endpoints = doc_indices[left_positions], doc_indices[left_positions + offset]
        encoded_pairs.append(
            np.minimum(*endpoints) * len(signatures) + np.maximum(*endpoints)
        )
    pairs = np.column_stack(
        np.divmod(np.unique(np.concatenate(encoded_pairs)), len(signatures))
    )

    match_counts = np.zeros(len(pairs), np.int64)
    for tree_buckets in signatures.view(np.uint64).T:
        match_counts += (
            (tree_buckets[pairs[:, 0]] ^ tree_buckets[pairs[:, 1]])[:, None] & masks
            == 0
        ).sum(axis=1)
    is_candidate = (
        match_counts
        >= (forest.min_percent / 100 - _ESTIMATE_MARGIN)
        * forest.trees
        * forest.region_digits
    )
    return pairs[is_candidate][np.argsort(-match_counts[is_candidate], kind="stable")]


def _lane(bucket_size: Column) -> Column:
    return pmod(xxhash64("node"), ceil(bucket_size / _LANE_TEXTS))


# --- Step 1: matches within a partition ---


def _link_in_memory(
    batches: Batches, forest: LSHForestConfig
) -> Iterator[pa.RecordBatch]:
    """Merge the near duplicates in each batch using union-find.

    Yields each document's shingle set, its ``fragment`` and the trees that step 2 must still search (``open_places``).
    """
    for batch in slice_text_batches(batches):
        shingle_sets = compute_shingle_sets(batch["text"], forest.shingle_words)
        signatures = _get_signature_matrix(batch)
        bucket_entries, doc_indices = (
            batch["places"].flatten(),
            pc.list_parent_indices(batch["places"]).to_numpy(),
        )
        tree_indices, bucket_sizes = (
            values.to_numpy() for values in bucket_entries.flatten()
        )

        parents = list(range(len(batch)))

        def find_root(index: int) -> int:
            while parents[index] != index:
                parents[index] = parents[parents[index]]
                index = parents[index]
            return index

        for left, right in _find_candidate_pairs(
            signatures, doc_indices, tree_indices, forest
        ).tolist():
            if find_root(left) != find_root(right):
                overlap = len(
                    np.intersect1d(
                        shingle_sets[left], shingle_sets[right], assume_unique=True
                    )
                )
                if forest.links(
                    overlap, len(shingle_sets[left]), len(shingle_sets[right])
                ):
                    parents[find_root(left)] = find_root(right)
        roots = np.fromiter(map(find_root, range(len(batch))), np.int64)

        bucket_fragment_keys = (
            signatures[doc_indices, tree_indices].view(np.uint64)
            + roots[doc_indices].view(np.uint64) * HASH_MULTIPLIER
        )
        _, first_indices, group_ids, group_sizes = np.unique(
            bucket_fragment_keys,
            return_index=True,
            return_inverse=True,
            return_counts=True,
        )
        is_oversized = bucket_sizes > forest.leaf_size
        is_unresolved = (group_sizes[group_ids] < bucket_sizes) & (
            ~is_oversized
            | (first_indices[group_ids] == np.arange(len(bucket_fragment_keys)))
        )
        sizes = np.fromiter(map(len, shingle_sets), np.int64)
        yield pa.record_batch(
            {
                "node": batch["node"],
                "signature": batch["signature"],
                "fragment": batch["node"].take(roots),
                "crowded": np.bincount(doc_indices[is_oversized], minlength=len(batch))
                > 0,
                "size": sizes,
                "shingles": to_list_array(
                    np.concatenate(shingle_sets).view(np.int64), sizes
                ),
                "open_places": to_list_array(
                    bucket_entries.filter(is_unresolved),
                    np.bincount(doc_indices[is_unresolved], minlength=len(batch)),
                ),
            }
        )


def _build_fragments(
    docs: DataFrame, nodes: DataFrame, forest: LSHForestConfig
) -> DataFrame:
    """Group distinct documents into fragments, skipping those that share no bucket with another."""
    bucket_entries = nodes.select(
        "node", posexplode("signature").alias("tree", "region")
    )
    bucket_sizes = bucket_entries.groupBy("region").agg(count("*").alias("population"))
    bucket_assignments = (
        bucket_entries.join(
            materialise(bucket_sizes.filter(col("population") > 1)).hint(
                "shuffle_hash"
            ),
            "region",
        )
        .groupBy("node")
        .agg(
            collect_list(struct("tree", "population")).alias("places"),
            F.max(struct("population", "region")).alias("home"),
        )
        .join(nodes.select("node", "signature", "first.row_key"), "node")
    )
    return (
        get_top_rows(
            docs.select(row_key(docs), "text"), ["row_key"], [col("row_key")], 1
        )
        .join(bucket_assignments, "row_key")
        .repartition("home.region", _lane(col("home.population")))
        .sortWithinPartitions("home.region")
        .select("node", "signature", "places", "text")
        .mapInArrow(partial(_link_in_memory, forest=forest), _MEMBERS)
    )


# --- Step 2: matches between fragments ---


def _find_cross_fragment_candidates(
    batches: Batches, forest: LSHForestConfig
) -> Iterator[pa.RecordBatch]:
    """Find candidate pairs from different fragments among sorted entries.

    The tail of each batch is carried over to the next so that no leaf is split at a batch boundary.
    """
    carryover = []
    for batch in batches:
        batch = (
            pa.Table.from_batches([*carryover, batch]).combine_chunks().to_batches()[0]
        )
        carryover = [batch[-forest.leaf_size :]]
        pairs = _find_candidate_pairs(
            _get_signature_matrix(batch),
            np.arange(len(batch)),
            batch["tree"].to_numpy(),
            forest,
        )
        fragments = batch["fragment"].to_numpy()[pairs]
        left, right = pairs[fragments[:, 0] != fragments[:, 1]].T
        yield pa.record_batch(
            {"one": batch["node"].take(left), "other": batch["node"].take(right)}
        )


def _find_cross_fragment_links(
    members: DataFrame, forest: LSHForestConfig
) -> DataFrame:
    bucket = get("signature", "tree")
    suffix = get("signature", (col("tree") + 1) % forest.trees)
    candidates = (
        members.select("node", "fragment", "signature", inline("open_places"))
        .repartition(bucket, _lane(col("population")))
        .sortWithinPartitions(bucket, suffix)
        .mapInArrow(
            partial(_find_cross_fragment_candidates, forest=forest),
            "one bigint, other bigint",
        )
    )
    shingle_sets = members.select("node", "fragment", "size", "shingles")
    overlap = F.size(array_intersect("shingles", "other_shingles")).cast("bigint")
    # A document has fewer than 2 * leaf_size neighbours per tree, so neither join has a hot key.
    return (
        candidates.groupBy(least("one", "other").alias("node"))
        .agg(explode(collect_set(greatest("one", "other"))).alias("other"))
        .join(shingle_sets, "node")
        .join(
            shingle_sets.toDF(
                "other", "other_fragment", "other_size", "other_shingles"
            ),
            "other",
        )
        .filter(forest.links(overlap, col("size"), col("other_size")))
        .select("fragment", "other_fragment")
    )


# --- Step 3: exact similarity join for oversized buckets ---


def _build_prefix_index(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """Return each set's prefix shingles, each with the maximum size of a set it could match (``reach``).

    The prefix holds the shingles that could be the first one shared with a match. With shingles ordered rarest first,
    the overlap of two sets is bounded by the number of shingles remaining in either, counting from their first common
    shingle (Xiao, Wang, Lin and Yu, 2008). A shingle found in only one component cannot link two components, so it is
    excluded. A document that merely shares a passage has too few shingles remaining to have a prefix.

    Each row also has its set's count of excluded shingles (``confined``), and bitmasks in which each of the other
    shingles flips one bit.
    """
    postings = shingle_sets.select(
        "node", "component", "size", explode("shingles").alias("shingle")
    )
    spans_components = F.min("component") != F.max("component")
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("holders"), spans_components.alias("crosses")
    )
    shared_shingles = materialise(shingle_stats.filter(col("crosses")).drop("crosses"))
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "shingle")
    full_set_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_count = row_number().over(frequency_window).cast("bigint")
    bit = call_function("shiftleft", lit(1).cast("bigint"), F.hash("shingle"))
    mask_index = pmod(xxhash64("shingle"), lit(len(_MASKS)))
    masks = {
        name: bit_xor(when(mask_index == n, bit).otherwise(0)).over(full_set_window)
        for n, name in enumerate(_MASKS)
    }
    max_match_size = floor((100 + min_percent) * col("left") / min_percent) - col(
        "size"
    )
    return (
        postings.join(shared_shingles.hint("shuffle_hash"), "shingle")
        .withColumns(
            {
                "left": remaining_count,
                "confined": col("size") - count("*").over(full_set_window),
            }
        )
        .filter(100 * col("confined") <= (100 - min_percent) * col("size"))
        .withColumns(masks)
        .filter(100 * col("left") >= min_percent * col("size"))
        .select(
            "shingle",
            "node",
            "component",
            "size",
            max_match_size.alias("reach"),
            "confined",
            *_MASKS,
        )
    )


def _find_candidate_components(prefix_index: DataFrame, min_percent: int) -> DataFrame:
    """Pair each ``node`` with the other components (``target``) that may contain a match.

    Components are joined on one summary row per shingle, and the one with fewer documents containing that shingle
    probes the other. This avoids joining a large cluster with itself or pairing all its documents with each outlier.
    When both sides are single documents, their bitmasks give a lower bound on the number of differing shingles, so
    false positives such as templated documents are pruned in the join.
    """
    aggregates = [
        count("*").alias("holders"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    ]
    bitmap = struct(*(F.max(name).alias(name) for name in ("confined", *_MASKS))).alias(
        "bits"
    )
    summaries = materialise(
        prefix_index.groupBy("shingle", "component").agg(*aggregates, bitmap)
    )
    left_summaries = summaries.select(
        "shingle", struct("holders", "component", "size", "reach").alias("one"), "bits"
    )
    # The smaller set of a pair must be able to match a set of at least its own size.
    right_summaries = left_summaries.filter(col("one.reach") >= col("one.size")).toDF(
        "shingle", "other", "other_bits"
    )
    passes_size_filter = (col("one.size") <= col("other.reach")) & (
        col("other.size") <= col("one.reach")
    )
    min_differences = col("bits.confined") + col("other_bits.confined")
    for name in _MASKS:
        min_differences += bit_count(
            col("bits")[name].bitwiseXOR(col("other_bits")[name])
        )
    passes_bitmap_filter = (100 + min_percent) * min_differences <= (
        100 - min_percent
    ) * (col("one.size") + col("other.size"))
    is_candidate = passes_size_filter & (
        (col("one.holders") > 1) | (col("other.holders") > 1) | passes_bitmap_filter
    )
    return (
        broadcast_or_salted_join(
            left_summaries, right_summaries, ["shingle"], "one.component"
        )
        .filter((col("one.component") != col("other.component")) & is_candidate)
        .withColumns(
            {
                "component": least("one", "other").component,
                "target": greatest("one", "other"),
            }
        )
        .join(prefix_index, ["shingle", "component"])
        .filter(
            (col("size") <= col("target.reach")) & (col("target.size") <= col("reach"))
        )
        .select("node", col("target.component").alias("target"))
    )


def _search_tile(
    probes: pa.Table, members: pa.Table, forest: LSHForestConfig
) -> pa.Table:
    """Return the (component, target) pairs for which a document in ``probes`` matches any of the target's ``members``."""
    matched_components = set()
    if len(probes) and len(members):
        sizes = members["size"].to_numpy()
        vocabulary, codes = np.unique(
            members["shingles"].combine_chunks().flatten().to_numpy(),
            return_inverse=True,
        )
        for component, shingles in zip(
            probes["component"].to_pylist(), probes["shingles"]
        ):
            if component not in matched_components:
                in_probe = np.isin(
                    vocabulary, shingles.values.to_numpy(), assume_unique=True
                )
                overlaps = np.add.reduceat(
                    in_probe[codes], lengths_to_offsets(sizes)[:-1], dtype=np.int64
                )
                if forest.links(overlaps, len(shingles), sizes).any():
                    matched_components.add(component)
    pairs = (
        probes.select(["component", "target"])
        .group_by(["component", "target"])
        .aggregate([])
    )
    return pairs.filter(
        pc.is_in(pairs["component"], pa.array(matched_components, pa.int64()))
    )


def find_cross_component_links(
    shingle_sets: DataFrame, forest: LSHForestConfig
) -> DataFrame:
    """Return every pair of components linked by a near-duplicate match.

    The input needs ``node``, ``component``, ``size`` and distinct ``shingles``. Each target component's members and
    the documents probing it are split into bounded-size blocks and compared one pair of blocks at a time.
    """
    prefix_index = materialise(_build_prefix_index(shingle_sets, forest.min_percent))
    probes = materialise(
        _find_candidate_components(prefix_index, forest.min_percent)
        .repartition("node")
        .distinct()
        .join(shingle_sets, "node")
    )
    members = shingle_sets.withColumn("target", col("component"))
    padded_size = greatest("size", lit(_TILE_SHINGLES // _TILE_TEXTS))
    block_counts = (
        probes.select("target", padded_size.alias("size"), lit(0).alias("member_size"))
        .union(members.select("target", lit(0), padded_size))
        .groupBy("target")
        .agg(
            ceil(F.sum("size") / _TILE_SHINGLES),
            ceil(F.sum("member_size") / _TILE_SHINGLES),
        )
        .toDF("target", "seeker_blocks", "member_blocks")
    )
    targets = materialise(block_counts.filter(col("seeker_blocks") > 0))

    def group_by_tile(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        return (
            df.join(targets, "target")
            .withColumn(block_col, pmod(xxhash64("node"), col(f"{block_col}s")))
            .withColumn(
                other_block_col,
                explode(sequence(lit(0), col(f"{other_block_col}s") - 1)),
            )
            .drop("node", "seeker_blocks", "member_blocks")
            .groupBy("target", "seeker_block", "member_block")
        )

    tiles = group_by_tile(probes, "seeker_block", "member_block").cogroup(
        group_by_tile(members, "member_block", "seeker_block")
    )
    return tiles.applyInArrow(
        lambda left, right: _search_tile(left, right, forest),
        "component bigint, target bigint",
    )


# --- Clusters ---


def _assign_clusters(docs: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Return each row's ``row_key``, ``doc_id``, ``size`` and cluster representative (``first``: lowest ID, nulls last)."""
    with temporary_stages(docs.sparkSession, free_shuffles=True) as keep:
        keyed_docs = docs.select(
            row_key(docs),
            col("doc_id").cast("bigint"),
            coalesce("text", lit("")).alias("text"),
        )
        raw_signatures = keyed_docs.mapInArrow(
            partial(_compute_signatures, forest=forest), _SIGNED
        )
        # Documents without words have no digest. Use the row key so they are not treated as duplicates of each other.
        signatures = materialise(
            raw_signatures.withColumn("digest", coalesce("digest", "row_key"))
        )
        sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
        copy_count = count("*").alias("copies")
        distinct_sets = signatures.groupBy("digest", "size", "signature").agg(
            F.min(sort_key).alias("first"), copy_count
        )
        nodes = materialise(
            distinct_sets.withColumn("node", monotonically_increasing_id())
        )

        members = materialise(
            _build_fragments(docs, nodes.filter(col("size") > 0), forest)
        )
        edges = _find_cross_fragment_links(members, forest)
        components = materialise(
            connected_components(edges).toDF("fragment", "component")
        )
        members = members.join(components, "fragment", "left")
        members = members.withColumn("component", coalesce("component", "fragment"))
        oversized_bucket_members = materialise(
            members.filter(col("crowded")).select(
                "node", "component", "size", "shingles"
            )
        )
        clusters = connected_components(
            find_cross_component_links(oversized_bucket_members, forest)
        ).toDF("component", "class")

        node_clusters = members.join(clusters, "component", "left").select(
            "node", "component", "class"
        )
        digest_clusters = materialise(
            nodes.join(node_clusters, "node", "left")
            .withColumn("class", coalesce("class", "component", "node"))
            .select("digest", "first", "class")
        )
        representatives = materialise(
            digest_clusters.groupBy("class").agg(
                F.min("first").alias("first"), copy_count
            )
        )
        digest_representatives = broadcast_or_salted_join(
            digest_clusters.drop("first"),
            representatives,
            ["class"],
            "digest",
            demand=representatives.select("class", "copies"),
        )
        clustered_docs = broadcast_or_salted_join(
            signatures,
            materialise(digest_representatives),
            ["digest"],
            "row_key",
            demand=nodes.select("digest", "copies"),
        )
        return keep(clustered_docs.select("row_key", "doc_id", "size", "first"))


def cluster_near_duplicates(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the lowest ID in its cluster) and ``kept`` flag.

    Documents are linked if their word shingle sets have a Jaccard similarity of at least ``min_percent``. Text shorter
    than a shingle counts as one shingle; null, empty or blank text has no shingles and matches nothing. Text is never
    truncated. Duplicate rows get identical results. A null ``doc_id`` becomes the cluster ID only if the cluster has no
    other ID. Other columns are ignored, and empty input gives an empty result.
    """
    return _assign_clusters(docs.select("doc_id", "text"), forest).select(
        "doc_id",
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
        col("doc_id").eqNullSafe(col("first.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster found by ``cluster_near_duplicates``.

    The row with the lowest ``doc_id`` is kept, with ties broken by row hash.
    """
    is_representative = col("row_key") == col("first.row_key")
    return filter_and_deduplicate(
        docs,
        _assign_clusters(docs, forest).select(
            "row_key", is_representative.alias("kept")
        ),
    )


# --- Jobs ---


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster, using four-word shingles and a Jaccard threshold of 0.8."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return cluster_near_duplicates(
        repartition_small_scan(docs, "doc_id"), LSHForestConfig(shingle_words=4)
    )


def write_distinct_documents(
    spark: SparkSession,
    data_dir: str,
    path: str,
    forest: LSHForestConfig = LSHForestConfig(),
) -> None:
    """Write one document per near-duplicate cluster to a new Parquet table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    drop_near_duplicates(repartition_small_scan(docs, "doc_id"), forest).write.parquet(
        path
    )
