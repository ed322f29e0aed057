import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from tallyhall.llm.fingerprints import (
    Sketcher,
    compare_versions,
    containment,
    compute_corpus_containment,
    fingerprint_documents,
    resemblance,
)
from tests.llm import plain
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def sketches(spark, texts, sketcher=Sketcher()):
    docs_df = documents(spark, list(enumerate(texts)))
    sketch_by_id = dict(
        fingerprint_documents(docs_df, sketcher).select("doc_id", "sketch").collect()
    )
    return [sketch_by_id[doc_id] for doc_id in range(len(texts))]


def apply(spark, func, left, right):
    pair_df = spark.createDataFrame(
        [(left, right)], "one array<bigint>, other array<bigint>"
    )
    return pair_df.select(func(col("one"), col("other"))).first()[0]


def test_sketch_contains_all_shingle_hashes_up_to_threshold(spark):
    text = generate_text(1, 3000)
    words = text.split()
    (all_hashes,), (sampled_hashes,) = sketches(
        spark, [text], Sketcher(scale=1)
    ), sketches(spark, [text])
    assert len(all_hashes) == len(
        {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
    )
    assert sampled_hashes == [
        value for value in all_hashes if value <= Sketcher().max_hash
    ]
    assert len(sampled_hashes) == pytest.approx(len(all_hashes) / 8, rel=0.15)


def reference_sketch(text):
    shingles = plain.shingles(text.lower(), 5)
    return {
        value
        for shingle in shingles
        if (value := plain.spark_hash(*map(plain.spark_hash, shingle)) >> 1) < 2**60
    }


def test_sketches_and_containment_match_reference_across_text_lengths(spark):
    text_pairs = [
        (
            generate_text(n, n),
            f"{generate_text(n, n - n // 3)} {generate_text(-n, 600)}",
        )
        for n in [*range(1, 60), 700]
    ]
    pairs_df = spark.createDataFrame(
        pa.table(dict(zip(["text", "book"], map(list, zip(*text_pairs)))))
    )
    row_by_text = {
        row.text: row for row in compare_versions(pairs_df, ["book"]).collect()
    }
    for text, book in text_pairs:
        expected, row = reference_sketch(text), row_by_text[text]
        assert row.fingerprint[16:] == "".join(
            f"{value:016X}" for value in sorted(expected)
        ) and row.sketch_size == len(expected)
        assert row.near_book == (
            len(expected & reference_sketch(book)) / len(expected) if expected else None
        )
    assert 0 in {row.sketch_size for row in row_by_text.values()}


def test_containment_handles_very_different_text_lengths(spark):
    quoted_text = generate_text("quoted", 600)
    unrelated_text = generate_text("own", 600)
    book, paragraph, half_quoted, unrelated = sketches(
        spark,
        [
            f"{generate_text(1, 50_000)} {quoted_text}",
            quoted_text,
            f"{quoted_text} {unrelated_text}",
            unrelated_text,
        ],
    )
    assert apply(spark, containment, paragraph, book) == 1
    assert apply(spark, containment, half_quoted, book) == pytest.approx(0.5, abs=0.12)
    assert apply(spark, containment, unrelated, book) == 0
    assert apply(spark, resemblance, paragraph, book) == pytest.approx(
        600 / 50_600, rel=0.35
    )


def test_merged_sketches_of_overlapping_chunks_equal_full_sketch(spark):
    for length in (40, 900):
        words = generate_text(length, length).split()
        split_index = length // 4
        full, head, tail = sketches(
            spark,
            [
                " ".join(chunk)
                for chunk in (words, words[: split_index + 4], words[split_index:])
            ],
        )
        assert apply(spark, Sketcher().merge, head, tail) == full != []


def test_computes_containment_against_entire_corpus(spark):
    corpus_df = fingerprint_documents(
        documents(
            spark,
            [
                (1, generate_text(1, 900)),
                (2, generate_text(2, 900)),
                (3, generate_text(2, 900)),
            ],
        )
    )
    queries_df = documents(
        spark,
        [
            (10, f"{generate_text(1, 900)} {generate_text(2, 900)}"),
            (11, generate_text(3, 900)),
            (12, None),
        ],
    )
    containment_by_id = dict(
        compute_corpus_containment(
            fingerprint_documents(queries_df), corpus_df
        ).collect()
    )
    assert containment_by_id == {10: pytest.approx(1, abs=0.02), 11: 0, 12: None}


def test_compare_versions_sketches_each_version_once(spark):
    text = generate_text(1, 900)
    docs_df = with_conflicting_columns(documents(spark, [(1, text), (2, None)]))
    docs_df = docs_df.withColumns(
        {
            "longer": concat("text", lit(f" {generate_text(2, 900)}")),
            "other": F.hex("doc_id"),
        }
    )
    result_df = compare_versions(
        docs_df.withColumn("near_other", lit("stale")), ["longer", "other"]
    )
    assert_same_rows(
        result_df.select("doc_id", "near_longer", "near_other"),
        [(1, 1.0, 0.0), (2, 1.0, None)],
    )
    assert get_executed_plan(result_df).count("regexp_extract_all") == 3


def test_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), (950, "ONE"), (951, "two")])
    )
    rows = fingerprint_documents(docs_df).collect()
    fingerprints = {row.doc_id: row.fingerprint for row in rows}
    assert len(rows) == len(make_edge_case_rows()) + 2
    assert fingerprints[900] == fingerprints[901] == fingerprints[902] == ""
    assert "" != fingerprints[903] == fingerprints[950] != fingerprints[951]
    assert len(fingerprints[904]) / 16 == pytest.approx(60_000 / 8, rel=0.05)
    assert [apply(spark, containment, [], other) for other in ([], [1])] == [None, None]


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_plan_tokenizes_once_without_python_udfs_or_shuffles(spark, sample_dir):
    plan = get_executed_plan(
        fingerprint_documents(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)
    assert plan.count("regexp_extract_all") == 1
