"""Cosine nearest-neighbour search, implemented as a block matrix join over int8-quantised vectors.

Queries and corpus are quantised once into packed *tiles* of int8 codes with guaranteed error bounds. Tiles are assigned
to blocks of bounded size, and each pair of blocks is one unit of work. The int8 products give a lower and an upper bound
for every cosine. A query's k-th largest lower bound is its pruning threshold (``floor``): tiles whose upper bound falls
below it are skipped. Only the remaining pairs are rescored in double precision and merged with top-k heaps, so the
result is exact. A dense cluster of similar vectors therefore costs one row per query and tile, never one per pair.
"""

import heapq
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    try_element_at,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhall.llm.rows import collection_literal
from tallyhall.operators.ranking import get_top_rows
from tallyhall.operators.skew import broadcast_or_salted_join
from tallyhall.workspace import (
    run_concurrently,
    materialise,
    get_parallelism,
    temporary_stages,
)

_TILE_QUERIES, _TILE_CANDIDATES = 256, 4096
_RESCORE_BATCH_VALUES = 1 << 20
_QUANTISED_DTYPES = {
    "ids": np.int64,
    "codes": np.int8,
    "steps": np.float32,
    "errors": np.float64,
}
_BOUNDS_SCHEMA = pa.schema(
    {
        "vec_id": pa.int64(),
        "tile": pa.int64(),
        "high": pa.float64(),
        "lows": pa.list_(pa.float64()),
    }
)
_SCORES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


class _Tile(NamedTuple):
    """A batch of quantised vectors. ``steps * codes`` approximates the unit vectors within an L2 distance of ``errors``."""

    ids: np.ndarray
    codes: np.ndarray
    steps: np.ndarray
    errors: np.ndarray

    @classmethod
    def unpacked(cls, row: dict) -> "_Tile":
        tile = cls(
            *(
                np.frombuffer(row[name], dtype)
                for name, dtype in _QUANTISED_DTYPES.items()
            )
        )
        return tile._replace(codes=tile.codes.reshape(len(tile.ids), -1))


# --- Executor-side helpers ---


def _read_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["vec_id"].to_numpy(), table[
        "embedding"
    ].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _limit_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, max_copies: float
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the ``max_copies`` smallest ids per distinct vector. Smaller ids win ties, so the rest cannot reach the top k."""
    _, group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )
    order = np.argsort(group_ids, kind="stable")
    selected = order[
        np.arange(len(order)) - np.searchsorted(group_ids[order], group_ids[order])
        < max_copies
    ]
    return ids[selected], vectors[selected]


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return rescaled float64 vectors and their norms. Power-of-two scaling preserves cosines and keeps squares in range."""
    vectors = np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


def _quantise(ids: np.ndarray, vectors: np.ndarray) -> _Tile:
    vectors, norms = _rescale_vectors(vectors)
    unit_vectors = vectors / norms[:, None]
    steps = (np.abs(unit_vectors).max(axis=1) / 127).astype(np.float32)
    codes = np.rint(unit_vectors / steps[:, None]).astype(np.int8)
    return _Tile(
        ids, codes, steps, np.linalg.norm(unit_vectors - codes * steps[:, None], axis=1)
    )


def _pack_tile(table: pa.Table, max_copies: float) -> pa.Table:
    """Serialise a tile to one row. The original vectors go in ``floats``, a column that the block join never reads."""
    ids, vectors = _limit_duplicate_vectors(
        *_read_vectors(table.sort_by("vec_id")), max_copies
    )
    packed = {
        name: [array.tobytes()]
        for name, array in _quantise(ids, vectors)._asdict().items()
    }
    floats = pa.ListArray.from_arrays([0, vectors.size], vectors.ravel())
    return pa.table(
        {
            "width": table["width"][:1],
            "tile": table["tile"][:1],
            **packed,
            "floats": floats,
        }
    )


def _estimate_cosines(
    queries: _Tile, candidates: _Tile
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise cosines estimated from the int8 codes, and an error margin for each query."""
    # BLAS has no int8 kernel, so cast the codes to float32. The last term of the margin covers the rounding error.
    estimates = queries.codes.astype(np.float32) @ candidates.codes.astype(np.float32).T
    estimates *= queries.steps[:, None]
    estimates *= candidates.steps
    estimates[queries.ids[:, None] == candidates.ids] = -np.inf
    margins = (
        queries.errors
        + (1 + queries.errors) * candidates.errors.max()
        + (queries.codes.shape[1] + 8) * 2.0**-22
    )
    return estimates, margins


def _top_k_values(values: np.ndarray, k: int) -> np.ndarray:
    """Return the ``k`` largest values of each row, with the k-th largest first. Short rows are padded with ``-inf``."""
    if values.shape[1] < k:
        values = np.pad(values, ((0, 0), (k, 0)), constant_values=-np.inf)
    return np.partition(values, -k, axis=1)[:, -k:]


def _compute_block_bounds(queries: pa.Table, corpus: pa.Table, k: int) -> pa.Table:
    """Return each query's candidate tiles in this block, with their largest upper bound and top ``k`` lower bounds."""
    tiles = list(map(_Tile.unpacked, corpus.to_pylist()))
    results = [_BOUNDS_SCHEMA.empty_table()]
    for query_tile in map(_Tile.unpacked, queries.to_pylist() if tiles else []):
        upper = np.empty((len(query_tile.ids), len(tiles)))
        lower = np.empty((len(query_tile.ids), len(tiles), k))
        for tile_idx, tile in enumerate(tiles):
            estimates, margins = _estimate_cosines(query_tile, tile)
            top_k = _top_k_values(estimates, k)
            upper[:, tile_idx], lower[:, tile_idx] = (
                top_k.max(axis=1) + margins,
                top_k - margins[:, None],
            )
        rows, cols = np.nonzero(
            upper >= _top_k_values(lower.reshape(len(lower), -1), k)[:, :1]
        )
        arrays = (
            query_tile.ids[rows],
            corpus["tile"].take(cols),
            upper[rows, cols],
            list(lower[rows, cols]),
        )
        results.append(pa.table(list(arrays), schema=_BOUNDS_SCHEMA))
    return pa.concat_tables(results)


def _rescore(queries: pa.Table, packed_tile: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` exact scores in one tile, scoring only the pairs that survive pruning."""
    tile = _Tile.unpacked(packed_tile.drop_columns("floats").to_pylist()[0])
    results = []
    vectors, norms = _rescale_vectors(
        packed_tile["floats"][0].values.to_numpy().reshape(len(tile.ids), -1)
    )
    pairs_per_batch = math.ceil(_RESCORE_BATCH_VALUES / vectors.shape[1])
    for start in range(0, len(queries), _TILE_QUERIES):
        query_batch = queries.slice(start, _TILE_QUERIES)
        query_ids, query_vectors = _read_vectors(query_batch)
        estimates, margins = _estimate_cosines(
            _quantise(query_ids, query_vectors), tile
        )
        candidate_pairs = np.nonzero(
            estimates
            > (query_batch["floor"].to_numpy() - margins).astype(np.float32)[:, None]
        )
        (query_vectors, query_norms), heaps = _rescale_vectors(query_vectors), [
            [] for _ in query_ids
        ]
        for offset in range(0, len(candidate_pairs[0]), pairs_per_batch):
            rows, cols = (
                indices[offset : offset + pairs_per_batch]
                for indices in candidate_pairs
            )
            scores = (query_vectors[rows] * vectors[cols]).sum(axis=1) / (
                query_norms[rows] * norms[cols]
            )
            for row, score, vec_id in zip(
                rows.tolist(), scores.tolist(), tile.ids[cols].tolist()
            ):
                push = heapq.heappush if len(heaps[row]) < k else heapq.heappushpop
                push(heaps[row], (score, -vec_id))
        for query_id, heap in zip(query_ids.tolist(), heaps):
            results += (
                {"query_id": query_id, "vec_id": -negated_id, "score": score}
                for score, negated_id in heap
            )
    return pa.Table.from_pylist(results, _SCORES_SCHEMA)


# --- Block join ---


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid = vectors.where(
        is_finite & exists("embedding", lambda value: value != 0) & isnotnull("vec_id")
    )
    deduplicated = valid.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )
    return materialise(deduplicated.withColumn("width", size("embedding")))


class _JoinSide(NamedTuple):
    """One side of the join: its valid ``vectors``, their packed ``tiles`` and the number of ``blocks`` per ``width``."""

    vectors: DataFrame
    tiles: DataFrame
    blocks: Column


def _build_join_side(
    df: DataFrame, tile_rows: int, block_values: int, min_blocks: int, max_copies: float
) -> _JoinSide:
    """Pack valid vectors into tiles, each with at most ``max_copies`` of a vector. Collects one row per distinct width."""
    vectors = _filter_valid_vectors(df)
    counts = dict(vectors.groupBy("width").count().collect())
    n_blocks = {
        width: max(math.ceil(width * count / block_values), min_blocks)
        for width, count in counts.items()
    }
    n_tiles = {
        width: n_blocks[width] * math.ceil(count / n_blocks[width] / tile_rows)
        for width, count in counts.items()
    }

    def get_by_width(mapping: dict[int, int]) -> Column:
        value = try_element_at(
            collection_literal(mapping, "map<string, bigint>"),
            col("width").cast("string"),
        )
        return coalesce(value, lit(1))

    fields = (f"{name} binary" for name in _QUANTISED_DTYPES)
    floats_type = vectors.schema["embedding"].dataType.simpleString()
    schema = ", ".join(["width int, tile bigint", *fields, f"floats {floats_type}"])
    grouped = _repartition_and_group(
        vectors.withColumn("tile", pmod(F.hash("vec_id"), get_by_width(n_tiles))),
        "width",
        "tile",
    )
    return _JoinSide(
        vectors,
        materialise(
            grouped.applyInArrow(lambda tile: _pack_tile(tile, max_copies), schema)
        ),
        get_by_width(n_blocks),
    )


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` with an explicit partition count, so AQE does not coalesce these small but CPU-heavy groups."""
    n_partitions = max(
        get_parallelism(df.sparkSession),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(n_partitions, *keys).groupBy(*keys)


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))


def _find_candidate_tiles(
    query_side: _JoinSide, corpus_side: _JoinSide, k: int
) -> DataFrame:
    """Run the int8 block join, returning each query's ``vec_id``, its ``floor`` and every ``tile`` that may hold a neighbour."""
    n_blocks = {"query_block": query_side.blocks, "corpus_block": corpus_side.blocks}

    def group_by_blocks(side: _JoinSide, block_col: str, other_col: str) -> GroupedData:
        tiles = side.tiles.drop("floats").withColumn(
            block_col, col("tile") % n_blocks[block_col]
        )
        return _repartition_and_group(
            tiles.withColumn(other_col, _explode_range(n_blocks[other_col])),
            "width",
            *n_blocks,
        )

    pairs = group_by_blocks(query_side, "query_block", "corpus_block").cogroup(
        group_by_blocks(corpus_side, "corpus_block", "query_block")
    )
    bounds = pairs.applyInArrow(
        lambda left, right: _compute_block_bounds(left, right, k),
        from_arrow_schema(_BOUNDS_SCHEMA),
    )
    bounds = materialise(bounds)
    lower_bounds = get_top_rows(
        bounds.select("vec_id", explode("lows").alias("floor")),
        ["vec_id"],
        [desc("floor")],
        k,
    )
    with_threshold = bounds.join(lower_bounds.where(col("rank") == k), "vec_id")
    return with_threshold.where(col("high") >= col("floor")).select(
        "vec_id", "tile", "floor"
    )


def _compute_exact_scores(
    candidates: DataFrame, tiles: DataFrame, k: int, block_values: int
) -> DataFrame:
    """Rescore candidates, salting each tile's queries into block-sized groups (``lane``) and replicating the tile per group."""
    tile_keys = ["width", "tile"]
    salted_keys = ["width", "tile", "lane"]
    salt_counts = materialise(
        candidates.groupBy(*tile_keys).agg(
            ceil(F.sum("width") / block_values).alias("lanes")
        )
    )
    queries = broadcast_or_salted_join(
        candidates, salt_counts, tile_keys, "vec_id"
    ).withColumn("lane", pmod(F.hash("vec_id"), col("lanes")))
    replicas = tiles.join(salt_counts, tile_keys).withColumn(
        "lane", _explode_range(col("lanes"))
    )
    pairs = _repartition_and_group(queries.drop("lanes"), *salted_keys).cogroup(
        _repartition_and_group(replicas.drop("lanes"), *salted_keys)
    )
    return pairs.applyInArrow(
        lambda left, right: _rescore(left, right, k), from_arrow_schema(_SCORES_SCHEMA)
    )


def find_nearest_neighbours(
    queries: DataFrame, corpus: DataFrame, k: int = 5, block_values: int = 1 << 21
) -> DataFrame:
    """Return each query's ``k`` nearest corpus rows as ``query_id``, ``rank``, ``vec_id`` and cosine ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id, and ties
    go to the smaller id. Rows are dropped if the id is null or the vector is null, empty, zero or contains a null or
    non-finite value. Ids are deduplicated by keeping the smallest vector. Only vectors of equal length are compared.
    A query with fewer than ``k`` candidates returns them all, and an empty input gives an empty result. Each block
    holds about ``block_values`` vector elements.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    with temporary_stages(corpus.sparkSession, free_shuffles=True) as keep:
        query_side, corpus_side = run_concurrently(
            corpus.sparkSession,
            lambda: _build_join_side(queries, _TILE_QUERIES, block_values, 1, math.inf),
            lambda: _build_join_side(
                corpus,
                _TILE_CANDIDATES,
                block_values,
                get_parallelism(corpus.sparkSession),
                k + 1,
            ),
        )
        candidates = materialise(
            _find_candidate_tiles(query_side, corpus_side, k).join(
                query_side.vectors, "vec_id"
            )
        )
        scores = _compute_exact_scores(candidates, corpus_side.tiles, k, block_values)
        ranked = get_top_rows(scores, ["query_id"], [desc("score"), col("vec_id")], k)
        return keep(ranked.select("query_id", "rank", "vec_id", "score"))


# --- Jobs ---


def run_nearest_neighbours(
    spark: SparkSession, data_dir: str, every: int = 50, k: int = 5
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each embedding whose id is divisible by ``every``."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return find_nearest_neighbours(
        vectors.where(col("vec_id") % every == 0), vectors, k
    )


def write_neighbours(spark: SparkSession, data_dir: str, path: str, k: int = 5) -> None:
    """Write the ``k`` nearest embeddings for each row of the ``queries`` table to a new Parquet table."""
    queries = spark.read.parquet(f"{data_dir}/queries.parquet")
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    find_nearest_neighbours(queries, vectors, k).write.parquet(path)
