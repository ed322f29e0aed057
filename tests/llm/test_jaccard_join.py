import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhall.llm import jaccard_join, sql
from tallyhall.llm.jaccard_join import (
    JaccardJoinConfig,
    symmetric_difference_sizes,
    run_jaccard_join,
    find_similar_documents,
)
from tests.llm import plain
from tests.llm.corpus import (
    NO_BROADCAST,
    documents,
    make_edge_case_rows,
    generate_text,
    replace_random_words,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, losing_the_executor, session_settings

STRICT_JOIN = JaccardJoinConfig(shingle_words=3, min_percent=90)


def assert_matches_brute_force(docs_df, rows, join):
    expected = list(plain.similar_documents(rows, join.shingle_words, join.min_percent))
    assert_same_rows(find_similar_documents(docs_df, join), expected)
    return expected


def compute_signatures(texts, join):
    batch = pa.record_batch(
        {"row_key": [b""] * len(texts), "doc_id": range(len(texts)), "text": texts}
    )
    return next(jaccard_join._compute_signatures([batch], join))


def get_candidate_pairs(texts, join):
    """Return the pairs that pass the bitmap filter when all texts are in a single tile."""
    flags = {
        "side": [0] * len(texts),
        "diagonal": [True] * len(texts),
        "guest": [False] * len(texts),
    }
    tile = pa.record_batch(compute_signatures(texts, join).to_pydict() | flags)
    return {
        pair
        for pair_indices in jaccard_join._generate_candidate_pairs(tile, join)
        for pair in zip(*pair_indices)
    }


def test_sample_matches_sql_without_cross_join(spark, sample_dir, written_plans):
    assert_same_rows(
        run_jaccard_join(spark, sample_dir),
        run_sql(sample_dir, "documents", sql.SIMILAR_DOCUMENTS),
    )
    assert not re.search("Cartesian|NestedLoop", "".join(written_plans))


@pytest.mark.parametrize(
    "join",
    [
        STRICT_JOIN,
        JaccardJoinConfig(),
        JaccardJoinConfig(1, 50),
        JaccardJoinConfig(2, 100),
    ],
    ids=str,
)
def test_matches_across_size_bands_are_counted_once(spark, join):
    words = [f"w{i}" for i in range(160)]
    texts = [" ".join(words[start:end]) for end in range(160) for start in (0, 2)]
    rows = list(enumerate(texts))
    assert_matches_brute_force(documents(spark, rows), rows, join)


def test_splitting_large_cluster_into_tiles_preserves_all_matches(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_BLOCK_SETS", 16)
    base_text = generate_text("base", 200)
    passage = generate_text("passage", 100)
    texts = [
        replace_random_words(base_text, seed, 1 + seed % 4) for seed in range(650)
    ] + [generate_text("copied", 50)] * 600
    texts += [f"{passage} {generate_text(seed, 3 + seed % 20)}" for seed in range(100)]
    rows = list(enumerate(texts))
    with losing_the_executor(spark), session_settings(spark, NO_BROADCAST):
        expected = assert_matches_brute_force(documents(spark, rows), rows, STRICT_JOIN)
    assert 100 < len({component for _, _, component, _ in expected}) < 600


@pytest.fixture
def screened_rows(monkeypatch):
    """Record how many rows each join in the test sends to the bitmap filter."""
    counts, assign_tiles = [], jaccard_join._dealt

    def assign_tiles_and_count(members_df):
        tiled_df = assign_tiles(members_df)
        counts.append(tiled_df.count())
        return tiled_df

    monkeypatch.setattr(jaccard_join, "_dealt", assign_tiles_and_count)
    return counts


def test_tile_rows_scale_linearly_with_dense_cluster_size(spark, screened_rows):
    base_text = generate_text("base", 300)
    for num_copies in (1000, 4000):
        texts = [
            replace_random_words(base_text, seed, 1) for seed in range(num_copies)
        ] + [replace_random_words(base_text, "outlier", 4)]
        result_df = find_similar_documents(
            documents(spark, list(enumerate(texts))), STRICT_JOIN
        )
        assert_same_rows(
            result_df.groupBy("component_id", "n_links").count(),
            [(0, num_copies, num_copies + 1)],
        )
        assert screened_rows[-1] < 1.01 * num_copies


def test_cluster_core_respects_similarity_threshold(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_BLOCK_SETS", 8)
    # Two sets with 90 shared words and 5 unique words each have a Jaccard similarity of exactly 0.9.
    shared_words = [f"w{i}" for i in range(95)]
    rows = [
        (n, " ".join(shared_words[n % 7 :] + [f"own{n}_{k}" for k in range(n % 9)]))
        for n in range(126)
    ]
    assert_matches_brute_force(
        documents(spark, rows * 2), rows * 2, JaccardJoinConfig(1, 90)
    )


@settings(max_examples=200, deadline=None)
@given(
    st.integers(1, 700),
    st.lists(st.sets(st.integers(0, 800), max_size=60), min_size=2),
    st.integers(50, 99),
)
def test_bitmap_and_partition_filters_have_no_false_negatives(size, diffs, min_percent):
    sets = [set(range(size)) ^ diff for diff in diffs]
    join = JaccardJoinConfig(1, min_percent)
    texts = [" ".join(map(str, words)) for words in sets]
    part_signatures = compute_signatures(texts, join)["parts"].to_pylist()
    candidates = get_candidate_pairs(texts, join)
    for (left, left_words), (right, right_words) in combinations(enumerate(sets), 2):
        if left_words != right_words and join.links(
            len(left_words & right_words), len(left_words), len(right_words)
        ):
            assert (left, right) in candidates and set(part_signatures[left]) & set(
                part_signatures[right]
            )


def test_bitmap_filter_prunes_nearly_all_pairs_below_threshold():
    templated_texts = [
        replace_random_words(generate_text("form", 300), seed, 8) for seed in range(200)
    ]
    assert len(get_candidate_pairs(templated_texts, STRICT_JOIN)) < 0.01 * 200 * 199 / 2


def test_shared_boilerplate_alone_does_not_create_neighbourhood(spark):
    pages = [
        f"{generate_text('frame', 300)} {generate_text(seed, 150)}"
        for seed in range(300)
    ]
    signatures_df = spark.createDataFrame(
        pa.table(compute_signatures([*pages, pages[7] + " more"], STRICT_JOIN))
    )
    result_df = jaccard_join._assign_neighbourhoods(
        signatures_df.withColumnRenamed("doc_id", "node"), STRICT_JOIN
    )
    assert_same_rows(result_df.select("node"), [(7,), (300,)])


def test_symmetric_difference_sizes_match_python_sets():
    rng = random.Random(1)
    sets = [
        set(range(40)) ^ set(rng.sample(range(60), rng.randrange(50)))
        for _ in range(30)
    ] + [set(range(40))]
    left, right = np.triu_indices(len(sets), 1)
    shingles = np.array(
        [value for shingle_set in sets for value in sorted(shingle_set)], np.uint64
    )
    actual = symmetric_difference_sizes(
        shingles, np.array(list(map(len, sets))), left, right
    )
    assert actual.tolist() == [len(sets[a] ^ sets[b]) for a, b in zip(left, right)]


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (950, generate_text("nameless", 80)),
        (951, ""),
        (952, "ONE"),
        (953, generate_text("long", 60_000) + " more"),
    ]
    rows += [(None, generate_text("only nameless", 30))] * 2
    assert_matches_brute_force(
        with_conflicting_columns(documents(spark, rows)), rows, STRICT_JOIN
    )


def test_empty_input_returns_no_rows(spark):
    assert find_similar_documents(documents(spark, [])).collect() == []


def test_rejects_similarity_threshold_below_50_percent():
    with pytest.raises(ValueError):
        JaccardJoinConfig(min_percent=40)
