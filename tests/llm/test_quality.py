import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
import xxhash

from tallyhall.llm.batches import HASH_MULTIPLIER
from tallyhall.llm.quality import (
    ResamplingConfig,
    filter_by_importance,
    resample_by_importance,
)
from tests.llm import plain
from tests.llm.corpus import (
    make_documents_table,
    documents,
    make_labels_df,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def generate_corrupted_text(seed):
    """Generate synthetic, deliberately corrupted text."""
    return " ".join(f"{word.upper()}!!" for word in generate_text(seed, 100).split())


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [
        (
            doc_id,
            (
                generate_corrupted_text(doc_id)
                if doc_id % 5 == 0
                else generate_text(doc_id, 100)
            ),
        )
        for doc_id in range(100)
    ]
    labels = [(doc_id, int(doc_id % 5 != 0)) for doc_id in range(40)] + [
        (1, 1),
        (41, None),
        (None, 1),
        (5000, 1),
    ]
    return rows, make_labels_df(spark, "quality", labels)


def test_held_out_accuracy_on_sample(spark, sample_dir):
    docs, labels = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    held_out_df = resample_by_importance(docs, labels.filter("doc_id % 2 = 0")).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    rows = held_out_df.dropna().collect()
    for quality in (0, 1):
        is_correct = [
            row.kept == bool(quality) for row in rows if row.quality == quality
        ]
        assert sum(is_correct) >= 0.95 * len(is_correct) > 0


def reference_buckets(text):
    """Yield the feature kind and hash bucket of each word and word-shape unigram and bigram."""
    words = text.split()
    case_patterns = (
        "".join("a" if c.islower() else "A" if c.isupper() else c for c in word)
        for word in words
    )
    shapes = [re.sub(r"([aA])\1+", r"\1", pattern) for pattern in case_patterns]
    hashes = [
        [xxhash.xxh3_64_intdigest(token.encode()) for token in tokens]
        for tokens in (words, shapes)
    ]
    hashes[1] = [
        shape + (word == prev_word)
        for shape, word, prev_word in zip(hashes[1], words, [None, *words])
    ]
    for kind, tokens in enumerate(hashes):
        for prev_token, token in zip([1, *tokens], tokens):
            for size, ngram in enumerate(
                [token, prev_token * int(HASH_MULTIPLIER) + token]
            ):
                yield kind, size, ngram * int(HASH_MULTIPLIER) % 2**64 >> 51


def test_weights_and_top_k_match_reference(spark, corpus):
    rows, labels = corpus
    ngrams = {doc_id: list(reference_buckets(text)) for doc_id, text in rows}
    raw_counts = Counter(
        ngram for doc_ngrams in ngrams.values() for ngram in doc_ngrams
    )
    target_counts = Counter(
        ngram for doc_id in range(40) if doc_id % 5 for ngram in ngrams[doc_id]
    )
    ratios = {
        ngram: (target_counts[ngram] + 5)
        / (count * target_counts.total() / raw_counts.total() + 5)
        for ngram, count in raw_counts.items()
    }
    weights = {
        doc_id: sum(math.log(0.98 * ratios[ngram] + 0.02) for ngram in doc_ngrams)
        * 128
        / 104
        for doc_id, doc_ngrams in ngrams.items()
    }
    priorities = {
        doc_id: weights[doc_id]
        - math.log(-math.log(plain.uniform(doc_id, text.encode())))
        for doc_id, text in rows
    }
    top_ids = sorted(priorities, key=priorities.get)[-30:]
    expected = [
        (doc_id, weights[doc_id], priority, doc_id in top_ids)
        for doc_id, priority in priorities.items()
    ]
    assert_same_rows(
        resample_by_importance(documents(spark, rows), labels, ResamplingConfig(30)),
        expected,
    )


def test_samples_exactly_k_rows_regardless_of_partitioning(spark, corpus):
    rows, labels = corpus
    docs = documents(spark, rows)
    result, coalesced_result = (
        resample_by_importance(df, labels, ResamplingConfig(30)).collect()
        for df in (docs, docs.coalesce(1))
    )
    assert sorted(result) == sorted(coalesced_result)
    assert [row.kept for row in sorted(result, key=lambda row: -row.priority)] == [
        True
    ] * 30 + [False] * 70
    assert not any(row.kept for row in result if row.doc_id % 5 == 0)


@pytest.mark.parametrize("size, drawn", [(0, 0), (1, 1), (99, 99), (500, 100)])
def test_filter_samples_without_shuffle(spark, corpus, tmp_path, size, drawn):
    pq.write_table(make_documents_table(corpus[0]), tmp_path / "documents.parquet")
    filtered_df = filter_by_importance(
        spark.read.parquet(f"{tmp_path}/documents.parquet"),
        corpus[1],
        ResamplingConfig(size),
    )
    assert filtered_df.count() == drawn and "Exchange" not in get_executed_plan(
        filtered_df
    )


def test_documents_are_sampled_in_proportion_to_weight(spark):
    rows = [
        (doc_id, "aa bb cc dd" if doc_id % 2 else "ee ff gg hh")
        for doc_id in range(20_000)
    ]
    labels = make_labels_df(
        spark,
        "quality",
        [(doc_id, 1) for doc_id in range(4000) if doc_id % 2 or doc_id < 1300],
    )
    result = resample_by_importance(
        documents(spark, rows), labels, ResamplingConfig(1000, passage_words=1)
    ).collect()
    weights = {row.doc_id % 2: math.exp(row.log_weight) for row in result}
    assert weights[1] > 2 * weights[0]
    odd_id_fraction = sum(row.doc_id % 2 for row in result if row.kept) / 1000
    assert odd_id_fraction == pytest.approx(
        weights[1] / sum(weights.values()), abs=0.05
    )


def test_edge_case_rows(spark, corpus):
    rows, labels = corpus
    docs = with_conflicting_columns(documents(spark, rows + make_edge_case_rows()))
    filtered_df = filter_by_importance(docs, labels)
    assert filtered_df.columns == docs.columns
    expected = [doc_id for doc_id in range(100) if doc_id % 5] + [
        903,
        904,
        905,
        905,
        906,
        906,
        None,
    ]
    assert sorted(
        (row.doc_id for row in filtered_df.select("doc_id").collect()), key=str
    ) == sorted(expected, key=str)


def test_keeps_all_non_empty_documents_when_labels_are_empty(spark, corpus):
    result = resample_by_importance(
        documents(spark, [*corpus[0], (100, None)]),
        make_labels_df(spark, "quality", []),
    )
    assert {(row.log_weight, row.kept) for row in result.collect()} == {
        (0, True),
        (None, False),
    }


def test_empty_input(spark, corpus):
    assert resample_by_importance(documents(spark, []), corpus[1]).collect() == []
