"""Build a prefix trie of conversations and compute subtree totals with a depth-band rollup.

A node is a distinct prefix of turns. Its id is the XOR of the 128-bit hashes of each turn and its depth (Zobrist,
1970), so a conversation of any length can be hashed in chunks without carrying its text along.

Adding every node to all its ancestors would be quadratic in the depth, and propagating totals level by level would take
one round per level. Instead, depths are split into *bands* of fixed height. A node is exploded only to its ancestors
within its band, up to the *band root* just above the band. The band roots form a tree that is shallower by a factor of
that height. Their totals are computed first, recursively, and each is then propagated to the band above as if it were
the root's own value. With a height of 32, a million turns take four rounds, and no node is exploded to more than 32
ancestors.
"""

import hashlib
from collections.abc import Iterator, Mapping
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    bit_xor,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    floor,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    reverse,
    sha2,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhall.llm.batches import Batches
from tallyhall.operators.skew import broadcast_or_salted_join
from tallyhall.workspace import (
    materialise,
    materialise_with_aggregates,
    temporary_stages,
)

BAND_HEIGHT = 32
# Window partitions and collected lists hold at most 2 ** _PIECE_BITS consecutive turns or ids.
_PIECE_BITS = 10
_DIGESTS_AT_ONCE = 10_000
_HALVES = ("high", "low")
_TOTALS = ("n_leaves", "saved_tokens")


class Trie(NamedTuple):
    """A prefix trie: ``nodes`` has one row per ``node``, and ``endings`` maps each ``conv_id`` to its terminal ``node``."""

    nodes: DataFrame
    endings: DataFrame


def _int128_struct(halves: Mapping[str, Column]) -> Column:
    """Represent a 128-bit value as a struct of two 64-bit halves."""
    return struct(*(halves[half].alias(half) for half in _HALVES))


def _root_node_id() -> Column:
    return _int128_struct(dict.fromkeys(_HALVES, lit(0).cast("bigint")))


# --- Turns ---


def number_turns(conversations: DataFrame) -> DataFrame:
    """Return each turn's ``conv_id``, 1-based ``depth``, ``content`` (a hash of role and text) and ``tokens`` count.

    Turns are ordered by ``turn``, nulls first, then by role and text. A null role or text is treated as empty, and
    duplicate rows count as separate turns. Tokens are the code points of the full text. Rows with a null ``conv_id``
    are dropped, and other columns are ignored. A conversation is spread across tasks even if its sort keys tie.
    """
    message = struct(
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    )
    # Wrap the turn in a struct to make the join key null-safe.
    turns = conversations.filter(isnotnull("conv_id")).select(
        col("conv_id").cast("bigint"),
        struct("turn").alias("turn"),
        message.alias("said"),
    )
    with temporary_stages(turns.sparkSession, free_shuffles=True) as keep:
        ties = materialise(
            turns.groupBy("conv_id", "turn").count().filter(col("count") > 1)
        )
        hashed = broadcast_or_salted_join(
            turns, ties, ["conv_id", "turn"], "said", "left", ties
        ).select(
            "conv_id",
            "turn.turn",
            when(isnotnull("count"), col("said")).alias("tie_breaker"),
            spark_partition_id().alias("split"),
            _int128_struct(
                {half: xxhash64(lit(half), "said") for half in _HALVES}
            ).alias("content"),
            length("said.text").cast("bigint").alias("tokens"),
        )
        position_cols = [
            spark_partition_id().alias("range"),
            monotonically_increasing_id().alias("serial"),
        ]
        ordered = materialise(hashed).orderBy("conv_id", "turn", "tie_breaker", "split")
        indexed = materialise(
            ordered.select("conv_id", "content", "tokens", *position_cols)
        )
        partition_stats = indexed.groupBy("conv_id", "range").agg(
            count("*").alias("turns"), F.max("serial").alias("last")
        )
        offset = F.sum("turns").over(
            Window.partitionBy("conv_id").orderBy("range")
        ) - col("last")
        with_offset = indexed.join(
            partition_stats.withColumn("shift", offset), ["conv_id", "range"]
        )
        return keep(
            with_offset.select(
                "conv_id",
                (col("serial") + col("shift")).alias("depth"),
                "content",
                "tokens",
            )
        )


def _build_edges(turns: DataFrame) -> DataFrame:
    """Return one edge per turn, from ``parent`` to ``node``, with ``last`` flagging the conversation's final turn."""
    hashed = turns.withColumns(
        {half: xxhash64(lit(half), "depth", "content") for half in _HALVES}
    )
    hashed = hashed.withColumn("piece", shiftright("depth", _PIECE_BITS)).repartition(
        "conv_id", "piece"
    )
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_prefixes = (
        hashed.groupBy("conv_id", "piece")
        .agg(
            F.max("depth").alias("end"),
            *(bit_xor(half).alias(half) for half in _HALVES),
        )
        .select(
            "conv_id",
            "piece",
            F.max("end").over(Window.partitionBy("conv_id")).alias("end"),
            _int128_struct(
                {
                    half: zeroifnull(bit_xor(half).over(preceding_window))
                    for half in _HALVES
                }
            ).alias("carried"),
        )
    )
    running_window = (
        Window.partitionBy("conv_id", "piece")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    node = _int128_struct(
        {
            half: bit_xor(half).over(running_window).bitwiseXOR(col("carried")[half])
            for half in _HALVES
        }
    )
    parent = _int128_struct(
        {half: col("node")[half].bitwiseXOR(col(half)) for half in _HALVES}
    )
    return (
        hashed.join(chunk_prefixes, ["conv_id", "piece"])
        .withColumns({"node": node, "last": col("depth") == col("end")})
        .select("conv_id", "depth", "node", parent.alias("parent"), "tokens", "last")
    )


# --- Subtree rollup ---


def _with_ancestors(steps: DataFrame, band_height: int) -> DataFrame:
    """Replace each edge's ``parent`` with an ``ancestors`` array running from the band root down to that parent."""
    band_window = Window.partitionBy(
        "conv_id", floor((col("depth") - 1) / band_height)
    ).orderBy("depth")
    return steps.withColumn("ancestors", collect_list("parent").over(band_window)).drop(
        "parent"
    )


def _sum_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in _TOTALS]


def _compute_subtree_totals(
    nodes: DataFrame, paths: DataFrame, deepest: int, band_height: int
) -> DataFrame:
    """Return the subtree totals and ``n_children`` of each ``node``, including the root.

    ``nodes`` has each node's own values and its ancestors, and ``paths`` has the ancestors along every conversation.
    """
    metrics = {name: col(name) for name in _TOTALS}
    if deepest > band_height:
        band_root = col("ancestors")[0]
        band_edges = paths.filter(col("depth") % band_height == 0).select(
            "conv_id",
            floor(col("depth") / band_height).alias("depth"),
            "node",
            band_root.alias("parent"),
        )
        root_paths = materialise(_with_ancestors(band_edges, band_height))
        band_totals = nodes.groupBy(band_root.alias("node")).agg(*_sum_aggregates())
        roots = materialise(
            root_paths.select("node", "ancestors").distinct().join(band_totals, "node")
        )
        root_totals = _compute_subtree_totals(
            roots, root_paths, deepest // band_height, band_height
        )
        nodes = nodes.join(
            materialise(root_totals.select("node", struct(*_TOTALS).alias("below"))),
            "node",
            "left",
        )
        # A band root already gets its total from its own band, so add the recursive total to its ancestors only.
        propagated = when(col("rise") > 0, col("below"))
        metrics = {
            name: value + zeroifnull(propagated[name])
            for name, value in metrics.items()
        }
    exploded_path = posexplode(reverse(array_append("ancestors", col("node")))).alias(
        "rise", "top"
    )
    n_children = count_if(col("rise") == 1).alias("n_children")
    return (
        nodes.select("*", exploded_path)
        .withColumns(metrics)
        .groupBy(col("top").alias("node"))
        .agg(n_children, *_sum_aggregates())
    )


def build_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None, band_height: int = BAND_HEIGHT
) -> Trie:
    """Build the trie from ``turns`` (the output of ``number_turns``), plus any ``conv_ids`` that have no turns.

    Each node has its ``parent``, ``depth``, smallest member ``conv_id``, ``parent_conv_id``, conversation count
    ``n_convs`` and ``n_children``. Over its subtree, ``n_leaves`` counts the leaves and ``saved_tokens`` the tokens
    saved by processing each node's last turn once for all its conversations. The root has depth 0, no turn and no
    parent. Identical conversations share all their nodes. An input with no conversations gives no nodes.
    ``band_height`` trades the number of rounds against row fan-out and does not affect the result.
    """
    if band_height < 2:
        raise ValueError("A band must be at least two turns high.")
    with temporary_stages(turns.sparkSession, free_shuffles=True) as keep:
        edges = _with_ancestors(
            _build_edges(turns.select("conv_id", "depth", "content", "tokens")),
            band_height,
        )
        paths, stats = materialise_with_aggregates(
            edges, deepest=zeroifnull(F.max("depth"))
        )
        endings = paths.filter(col("last")).select("conv_id", "node")
        if conv_ids is not None:
            all_endings = endings.join(
                conv_ids.select("conv_id").dropna().distinct(), "conv_id", "full"
            )
            endings = all_endings.withColumn("node", coalesce("node", _root_node_id()))
        endings = keep(endings)

        conv_aggs = [F.min("conv_id").alias("conv_id"), count("*").alias("n_convs")]
        saved_tokens = ((count("*") - 1) * F.max("tokens")).alias("saved_tokens")
        is_leaf = bool_and("last").cast("bigint").alias("n_leaves")
        non_root_nodes = materialise(
            paths.groupBy("node", "depth", "ancestors").agg(
                *conv_aggs, is_leaf, saved_tokens
            )
        )
        root = endings.groupBy(
            _root_node_id().alias("node"), lit(0).cast("bigint").alias("depth")
        ).agg(*conv_aggs)
        nodes = materialise(
            non_root_nodes.select(
                "node",
                element_at("ancestors", -1).alias("parent"),
                "depth",
                "conv_id",
                "n_convs",
            )
            .unionByName(root, allowMissingColumns=True)
            .join(
                _compute_subtree_totals(
                    non_root_nodes, paths, stats["deepest"], band_height
                ),
                "node",
                "left",
            )
            .fillna({"n_children": 0, "n_leaves": 1, "saved_tokens": 0})
        )
        parents = nodes.filter(col("n_children") > 0).select(
            "node", "conv_id", "n_children"
        )
        parent_lookup = parents.drop("n_children").toDF("parent", "parent_conv_id")
        return Trie(
            keep(
                broadcast_or_salted_join(
                    nodes,
                    parent_lookup,
                    ["parent"],
                    "node",
                    "left",
                    parents.drop("conv_id"),
                )
            ),
            endings,
        )


# --- Reporting ---


def _hash_id_lists(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Compute a streaming SHA-256 over each node's sorted chunks of ``ids``."""

    def iter_digests() -> Iterator[dict]:
        chunks = (chunk for batch in batches for chunk in batch.to_pylist())
        for node, node_chunks in groupby(chunks, itemgetter("node")):
            hasher = hashlib.sha256(next(node_chunks)["ids"].encode())
            for chunk in node_chunks:
                hasher.update(f",{chunk['ids']}".encode())
            yield {"node": node, "ends_sha256": hasher.hexdigest()}

    rows = iter_digests()
    while batch_rows := list(islice(rows, _DIGESTS_AT_ONCE)):
        yield pa.RecordBatch.from_pylist(batch_rows)


def compute_ending_digests(endings: DataFrame) -> DataFrame:
    """Return ``ends_sha256`` per ``node``: the SHA-256 of the ascending, comma-joined ids of conversations ending there.

    Sorting and formatting the ids is spread across tasks in bounded ranges. Only the hashing, which is sequential,
    runs in one task per node, and it never holds the full list in memory.
    """
    ids = array_join(
        sort_array(collect_list("conv_id")).cast("array<string>"), ","
    ).alias("ids")
    chunks = endings.groupBy(
        "node", shiftright("conv_id", _PIECE_BITS).alias("piece")
    ).agg(ids)
    schema = f"{endings.select('node').schema.toDDL()}, ends_sha256 string"
    return (
        chunks.repartition("node")
        .sortWithinPartitions("node", "piece")
        .mapInArrow(_hash_id_lists, schema)
    )


def build_trie_report(trie: Trie) -> DataFrame:
    """Return each node's metrics and a digest of the conversations ending there (of the empty string if none do)."""
    digest = coalesce("ends_sha256", sha2(lit(""), 256)).alias("ends_sha256")
    return trie.nodes.join(compute_ending_digests(trie.endings), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *_TOTALS, digest
    )


# --- Jobs ---


def write_prefix_trie(
    spark: SparkSession, data_dir: str, path: str, band_height: int = BAND_HEIGHT
) -> None:
    """Write the nodes of the conversations' prefix trie to a new Parquet table."""
    conversations = spark.read.parquet(f"{data_dir}/conversations.parquet")
    build_trie(
        number_turns(conversations), band_height=band_height
    ).nodes.write.parquet(path)
