import hashlib
import random
from collections import Counter, defaultdict
from itertools import compress, product

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhall.llm.mixing import (
    MixConfig,
    fill_margin,
    mix_sources,
    plan_mix,
    run_source_mix,
)
from tests.llm import plain
from tests.llm.corpus import (
    make_documents_table,
    documents,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, session_settings


def validate_and_get_targets(rows):
    """Return each source's target, asserting its sampled word count is within 1% of it or as close as possible."""
    rows_by_source = defaultdict(list)
    for row in rows:
        assert 0 <= row.copies <= 3 and row.taken == row.copies * row.size
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        subset_sums, remainder = {0}, source_rows[0].target % (
            source_rows[0].source_size or 1
        )
        for row in source_rows:
            subset_sums |= {total + row.size for total in subset_sums}
        error = abs(sum(row.taken for row in source_rows) - source_rows[0].target)
        assert error <= max(row.size for row in source_rows) / 2
        assert (
            error
            <= max(
                0.01 * remainder, min(abs(total - remainder) for total in subset_sums)
            )
            + 1
        )
    return {
        source: source_rows[0].target for source, source_rows in rows_by_source.items()
    }


def test_redistributes_excess_until_no_target_exceeds_cap(spark):
    counts = {"B": 2, "a": 7, "b": 50, "é": 31, None: 10}
    sources = [source for source, count in counts.items() for _ in range(count)]
    plan_df = plan_mix(
        documents(
            spark,
            [(n, generate_text(n, 10), source) for n, source in enumerate(sources)],
        ),
        MixConfig(volume=1.1),
    )
    # Weights are 5, 2, 1, 5, 2. "B" is capped at 60 words, leaving 1,040 words, or 104 per unit of weight.
    assert validate_and_get_targets(plan_df.collect()) == pytest.approx(
        {"B": 60, "a": 208, "b": 104, "é": 520, None: 208}
    )
    plan_df = plan_mix(
        documents(
            spark,
            [(n, generate_text(n, 10), source) for n, source in enumerate(sources)],
        ),
        MixConfig(volume=1.23),
    )
    # The excess from "B" now pushes "a" to its cap of 210 too, leaving 960 words for eight units of weight.
    assert validate_and_get_targets(plan_df.collect()) == pytest.approx(
        {"B": 60, "a": 210, "b": 120, "é": 600, None: 240}
    )


def test_sample_mix_is_deterministic_across_partition_counts(spark, sample_dir):
    rows = run_source_mix(spark, sample_dir).collect()
    word_counts = {
        doc["doc_id"]: len((doc["text"] or "").encode().split())
        for doc in read_sample_rows(sample_dir, "documents")
    }
    assert {row.doc_id: row.size for row in rows} == word_counts
    assert sum(validate_and_get_targets(rows).values()) == pytest.approx(
        sum(word_counts.values())
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_conf):
        assert_same_rows(run_source_mix(spark, sample_dir), rows)


@given(
    st.lists(st.integers(1, 500), max_size=9), st.integers(0, 2000), st.integers(0, 30)
)
def test_fill_margin_is_optimal_or_within_tolerance(costs, target, tolerance):
    min_error = min(
        abs(sum(compress(costs, mask)) - target)
        for mask in product([0, 1], repeat=len(costs))
    )
    assert abs(
        sum(compress(costs, fill_margin(costs, target, tolerance))) - target
    ) <= max(min_error, tolerance)


def test_samples_in_pareto_order_and_skips_documents_exceeding_budget(spark):
    rng = random.Random(7)
    texts = dict(enumerate("w " * rng.randint(1, 40) for _ in range(600)))
    sizes = {doc_id: len(text) // 2 for doc_id, text in texts.items()}
    remaining_budget = round(0.3 * sum(sizes.values()))
    scale = 0.3 * sum(sizes.values()) / sum(size**1.5 for size in sizes.values())
    expected = []

    def odds_ratio(doc_id):
        column_hashes = ":".join(
            hashlib.sha256(str(value).encode()).hexdigest()
            for value in (doc_id, texts[doc_id], "s")
        )
        draw = plain.uniform(hashlib.sha256(column_hashes.encode()).digest()[:16])
        inclusion_prob = scale * sizes[doc_id] ** 0.5
        return draw / (1 - draw) / (inclusion_prob / (1 - inclusion_prob))

    for doc_id in sorted(texts, key=odds_ratio):
        expected.append(
            (
                doc_id,
                sizes[doc_id] * (sizes[doc_id] <= remaining_budget),
                scale * sizes[doc_id] ** 0.5,
            )
        )
        remaining_budget -= expected[-1][1]
    plan_df = plan_mix(
        documents(spark, [(*row, "s") for row in texts.items()]), MixConfig(volume=0.3)
    )
    assert_same_rows(plan_df.select("doc_id", "taken", "chance"), expected)


@pytest.mark.parametrize(
    "equal_rows", [0, 900], ids=["distinct rows", "equal rows across the cut"]
)
def test_mix_matches_plan_and_shuffles_only_for_duplicate_rows(
    spark, tmp_path, equal_rows
):
    rows = [(n, generate_text(n, 5 + n % 40), "abc"[n % 7 % 3]) for n in range(900)] + [
        (7, "same row", "d")
    ] * equal_rows
    pq.write_table(
        make_documents_table(rows).select(["doc_id", "text", "source"]),
        tmp_path / "documents.parquet",
    )
    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    config = MixConfig((5, 2, 1, 1))
    mixed_df = mix_sources(docs_df, config)
    assert ("Exchange hash" in get_executed_plan(mixed_df)) == bool(equal_rows)
    expected = [
        (row.doc_id, row.source)
        for row in plan_mix(docs_df, config).collect()
        for _ in range(row.copies)
    ]
    assert_same_rows(mixed_df.select("doc_id", "source"), expected)


def test_fixed_size_sample_respects_unequal_inclusion_probabilities(spark):
    rows = [
        (doc_id, "w " * size, "only")
        for doc_id, size in enumerate([1] * 3000 + [3] * 3000 + [50] * 20)
    ]
    config = MixConfig(
        {"only": 1}, volume=7 / 13, length_preference=1, fixed="documents"
    )
    plan_rows = plan_mix(documents(spark, rows), config).collect()
    # The 20 long documents have inclusion probability 1, leaving an expected 6,000 words from the rest.
    assert {row.size: row.chance for row in plan_rows} == pytest.approx(
        {1: 0.2, 3: 0.6, 50: 1}
    )
    sampled_counts = Counter(row.size for row in plan_rows if row.copies)
    assert sampled_counts.total() == 2420 and sampled_counts[50] == 20
    assert sampled_counts[1] == pytest.approx(600, abs=60)


def test_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    plan_rows = plan_mix(docs_df).collect()
    assert len(plan_rows) == len(make_edge_case_rows())
    assert validate_and_get_targets(plan_rows) == pytest.approx(
        {"a": 480, None: 720, "b": 60_481 - 1200}
    )
    mixed_df = mix_sources(docs_df)
    assert mixed_df.columns == docs_df.columns
    copy_counts = Counter(row.doc_id for row in mixed_df.select("doc_id").collect())
    assert [copy_counts[doc_id] for doc_id in (900, 901, 904, 905, 906)] == [
        3,
        3,
        1,
        6,
        6,
    ]


def test_source_without_weight_or_words_has_zero_target(spark):
    docs_df = documents(
        spark, [(1, "one two", "wanted"), (2, "three", "other"), (3, None, "blank")]
    )
    plan_rows = plan_mix(docs_df, MixConfig({"wanted": 1, "blank": 1})).collect()
    assert validate_and_get_targets(plan_rows) == {"wanted": 3, "other": 0, "blank": 0}


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(documents(spark, [])).collect() == []
