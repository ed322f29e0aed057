import math

import numpy as np
import pyarrow as pa

from tallyhall.llm import sql
from tallyhall.llm.neighbours import find_nearest_neighbours, run_nearest_neighbours
from tests.llm.corpus import run_sql, with_conflicting_columns
from tests.support import assert_same_rows


def make_vectors_df(spark, rows):
    ids = [vec_id for vec_id, _ in rows]
    vectors = [vector for _, vector in rows]
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns))


def test_sample_matches_sql(spark, sample_dir):
    expected = run_sql(sample_dir, "embeddings", sql.NEAREST_NEIGHBOURS)
    assert_same_rows(run_nearest_neighbours(spark, sample_dir), expected)


def test_full_recall_for_duplicates_and_vectors_within_quantization_error(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(20_000, 12))
    vectors[::3] = vectors[0]
    vectors[1:3000:3] = vectors[1] + rng.normal(size=(1000, 12)) * 1e-3
    corpus_df = make_vectors_df(spark, list(enumerate(vectors)))
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    expected = []
    for query_id in range(0, len(vectors), 50):
        scores = (vectors * vectors[query_id]).sum(axis=1) / (norms * norms[query_id])
        neighbour_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[:6].tolist()
            if vec_id != query_id
        ][:5]
        expected += [
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(neighbour_ids, 1)
        ]
    for values_per_block in (1 << 21, 4000):
        assert_same_rows(
            find_nearest_neighbours(
                corpus_df.filter("vec_id % 50 = 0"), corpus_df, 5, values_per_block
            ),
            expected,
        )


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [1e300, 0.0]),
        (2, [1e-300, 0.0]),
        (2, [1e-300, 0.0]),
    ]
    valid_rows += [(3, [-2.0, 0.0]), (3, [5.0, 1.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    corpus_df = with_conflicting_columns(
        make_vectors_df(
            spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
        )
    )
    result_df = find_nearest_neighbours(
        corpus_df.filter("vec_id = 0 OR vec_id >= 10"), corpus_df
    )
    assert_same_rows(result_df, [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, -1.0)])


def test_empty_queries_or_corpus_returns_no_rows(spark):
    empty_df = make_vectors_df(spark, [])
    non_empty_df = make_vectors_df(spark, [(0, [1.0])])
    assert (
        find_nearest_neighbours(empty_df, non_empty_df).collect()
        == find_nearest_neighbours(non_empty_df, empty_df).collect()
        == []
    )
