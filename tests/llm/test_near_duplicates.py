import random
from itertools import combinations

import pytest

from tallyhall.llm import near_duplicates, sql
from tallyhall.llm.near_duplicates import (
    LSHForestConfig,
    drop_near_duplicates,
    find_cross_component_links,
    cluster_near_duplicates,
    run_near_duplicates,
)
from tests.llm.corpus import (
    NO_BROADCAST,
    documents,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    replace_random_words,
    read_sample_rows,
    run_sql,
    with_conflicting_columns,
)
from tests.llm.plain import shingles
from tests.support import assert_same_rows, session_settings


def brute_force_clusters(rows, width=5):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    cluster_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        if shingle_sets[left] and 100 * len(
            shingle_sets[left] & shingle_sets[right]
        ) >= 80 * len(shingle_sets[left] | shingle_sets[right]):
            low, high = sorted([cluster_ids[left], cluster_ids[right]])
            cluster_ids = {
                doc_id: low if root == high else root
                for doc_id, root in cluster_ids.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in cluster_ids.items()
    ]


def test_sample_matches_sql_and_brute_force(spark, sample_dir):
    actual = run_near_duplicates(spark, sample_dir).collect()
    assert_same_rows(
        actual, run_sql(sample_dir, "documents", sql.NEAR_DUPLICATE_CLUSTERS)
    )
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_sample_rows(sample_dir, "documents")
    ]
    assert_same_rows(actual, brute_force_clusters(rows, width=4))


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    words = [f"w{i}" for i in range(200)]
    other_words = [f"v{i}" for i in range(200)]
    word_lists = [
        words[:84],
        words[:104],
        words[:129],
        other_words[:83],
        other_words[:104],
    ]
    rows = [
        (doc_id, " ".join(doc_words)) for doc_id, doc_words in enumerate(word_lists)
    ]
    rows += [(5, "Short\tTEXT É"), (6, " short text É\n"), (7, "short text é")]
    expected = [
        (0, 80, 0),
        (1, 100, 0),
        (2, 125, 0),
        (3, 79, 3),
        (4, 100, 4),
        (5, 1, 5),
        (6, 1, 5),
        (7, 1, 7),
    ]
    assert_same_rows(
        cluster_near_duplicates(documents(spark, rows)).drop("kept"), expected
    )


def test_finds_all_clusters_in_dense_regions(spark):
    base_text = generate_text("base", 150)
    passage = generate_text("passage", 100)
    texts = [
        replace_random_words(base_text, seed, 1 + seed % 4) for seed in range(400)
    ] + [generate_text("copied", 50)] * 50
    texts += [f"{passage} {generate_text(seed, 6 + seed % 30)}" for seed in range(300)]
    rows = list(enumerate(texts))
    expected = brute_force_clusters(rows)
    assert 100 < sum(is_representative for *_, is_representative in expected) < 600
    assert_same_rows(
        cluster_near_duplicates(documents(spark, rows), LSHForestConfig(leaf_size=2)),
        expected,
    )


def make_shingle_sets_df(spark, rows):
    rows_with_size = [
        (node, component, len(shingles), shingles) for node, component, shingles in rows
    ]
    return spark.createDataFrame(
        rows_with_size,
        "node bigint, component bigint, size bigint, shingles array<bigint>",
    )


def test_shared_passage_alone_produces_no_candidate_pairs(spark):
    rows = [
        (node, node, [*range(85), *range(1000 * node, 1000 * node + 15)])
        for node in range(1, 200)
    ]
    sets_df = make_shingle_sets_df(spark, [*rows, (500, 500, rows[0][2][:-1])])
    assert_same_rows(
        near_duplicates._find_candidate_components(
            near_duplicates._build_prefix_index(sets_df, 80), 80
        ).distinct(),
        [(1, 500)],
    )


def test_templated_documents_below_threshold_are_not_candidates(spark):
    rng = random.Random(1)

    def generate_templated_shingles():
        slot_offsets = (1000 * slot + 10 * rng.randrange(12) for slot in range(1, 21))
        return [*range(100), *(offset + i for offset in slot_offsets for i in range(4))]

    rows = [(node, node, generate_templated_shingles()) for node in range(1000)]
    sets_df = make_shingle_sets_df(spark, [*rows, (5000, 5000, rows[7][2][:-20])])
    assert_same_rows(
        near_duplicates._find_candidate_components(
            near_duplicates._build_prefix_index(sets_df, 80), 80
        ).distinct(),
        [(7, 5000)],
    )


def test_outlier_finds_single_match_in_large_cluster_with_few_candidates(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_TILE_SHINGLES", 3000)
    cluster_rows = [
        (node, 0, [*range(5, 100), *range(1000 * node, 1000 * node + 5)])
        for node in range(1, 300)
    ]
    above_threshold = [*range(89), *range(-11, 0)]
    below_threshold = [*range(88), 1000, *range(-31, -20)]
    sets_df = make_shingle_sets_df(
        spark,
        [
            (0, 0, list(range(100))),
            *cluster_rows,
            (500, 500, above_threshold),
            (600, 600, below_threshold),
        ],
    )
    assert (
        near_duplicates._find_candidate_components(
            near_duplicates._build_prefix_index(sets_df, 80), 80
        ).count()
        < 10
    )
    assert {
        frozenset(link)
        for link in find_cross_component_links(sets_df, LSHForestConfig()).collect()
    } == {frozenset([0, 500])}


def test_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                *make_edge_case_rows(),
                (950, generate_text("nameless", 80), "a"),
                (951, "", "a"),
            ],
        )
    )
    expected = [
        (doc_id, doc_id, True)
        for doc_id in (900, 901, 902, 903, 904, 905, 905, 906, 906, 950, 951, None)
    ]
    assert_same_rows(
        cluster_near_duplicates(docs_df).drop("n_shingles"),
        [*expected, (None, 950, False)],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(n,) for n in (900, 901, 902, 903, 904, 905, 906, 906, 950, 951, None)],
    )


@pytest.mark.parametrize(
    "broadcast_keys", [0, 1000], ids=["exceptions shuffled", "exceptions broadcast"]
)
def test_keeps_one_row_per_cluster_with_shuffle_or_broadcast_join(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr("tallyhall.llm.rows._BROADCAST_KEYS", broadcast_keys)
    duplicate_text = generate_text("copied", 30)
    duplicate_row = (700, generate_text("repeated", 30))
    rows = [
        *((doc_id, duplicate_text) for doc_id in [*range(600), 5]),
        *[duplicate_row] * 5,
        (701, None),
        (None, "alone"),
    ]
    with session_settings(spark, NO_BROADCAST):
        actual = (
            drop_near_duplicates(with_conflicting_columns(documents(spark, rows)))
            .select("doc_id", "text")
            .collect()
        )
    assert_same_rows(
        actual, [(0, duplicate_text), duplicate_row, (701, None), (None, "alone")]
    )


def test_deduplicates_without_shuffling_text(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert "hashpartitioning" not in get_executed_plan(drop_near_duplicates(docs_df))


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_invalid_lsh_forest_config():
    with pytest.raises(ValueError):
        LSHForestConfig(region_digits=9)
