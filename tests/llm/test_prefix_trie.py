"""Tests for the prefix trie. All chat turns are synthetic."""

import hashlib
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tallyhall.llm import prefix_trie
from tallyhall.llm.prefix_trie import build_trie, number_turns, build_trie_report
from tests.llm import plain
from tests.llm.corpus import (
    NO_BROADCAST,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, losing_the_executor, session_settings

TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def conversations(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(TURNS_SCHEMA.names, row)) for row in rows], TURNS_SCHEMA
        )
    )


def make_conversations(texts):
    """Build rows for one conversation per text, with one turn per character."""
    return [
        (conv_id, turn, "user", letter * 3)
        for conv_id, text in texts.items()
        for turn, letter in enumerate(text)
    ]


def assert_matches_reference_trie(df, rows, **options):
    actual = build_trie_report(build_trie(number_turns(df), **options))
    assert_same_rows(actual, plain.trie_report(plain.group_ordered_turns(rows)))


def test_trie_matches_hand_computed_example(spark):
    turns = number_turns(
        conversations(
            spark, make_conversations({10: "ab", 9: "ab", 5: "ac", 7: "a", 2: "ba"})
        )
    )
    expected_nodes = [
        (1, 0, None, 6, 2, 3, 12, "1"),
        (5, 1, 1, 4, 2, 2, 12, "7"),
        (9, 2, 5, 2, 0, 1, 3, "9,10"),
        (5, 2, 5, 1, 0, 1, 0, "5"),
        (2, 1, 1, 1, 1, 1, 0, ""),
        (2, 2, 2, 1, 0, 1, 0, "2"),
    ]
    trie = build_trie(turns, spark.range(1, 3).toDF("conv_id"))
    assert_same_rows(
        build_trie_report(trie),
        [
            (*row, hashlib.sha256(ending_ids.encode()).hexdigest())
            for *row, ending_ids in expected_nodes
        ],
    )
    depths = trie.endings.join(trie.nodes.select("node", "depth"), "node").drop("node")
    assert_same_rows(depths, [(1, 0), (2, 2), (5, 2), (7, 1), (9, 2), (10, 2)])


def test_sample_matches_reference_trie(spark, sample_dir):
    rows = [
        tuple(turn[name] for name in TURNS_SCHEMA.names)
        for turn in read_sample_rows(sample_dir, "conversations")
    ]
    assert_matches_reference_trie(
        spark.read.parquet(f"{sample_dir}/conversations.parquet"), rows
    )


@pytest.mark.parametrize("band_height", [3, 8, 64])
def test_branching_at_every_depth_matches_reference_across_band_heights(
    spark, band_height, monkeypatch
):
    monkeypatch.setattr(prefix_trie, "_PIECE_BITS", 4)
    rng, texts = random.Random(4), ["a" * 64]
    for _ in range(150):
        prefix = rng.choice(texts)[: rng.randrange(60)]
        texts.append(prefix + "".join(rng.choices("ab", k=rng.randrange(5))))
    rows = make_conversations(
        dict(zip(rng.sample(range(-200, 2000), 700), texts + ["abba"] * 549))
    )
    with losing_the_executor(spark), session_settings(spark, NO_BROADCAST):
        assert_matches_reference_trie(
            conversations(spark, rows), rows, band_height=band_height
        )


def test_long_conversation_needs_few_iterations(spark, written_plans):
    rows = make_conversations({1: "ab" * 10_000, 2: "ab" * 7000 + "c", 3: "ab" * 512})
    assert_matches_reference_trie(conversations(spark, rows), rows)
    assert len(written_plans) < 20


def test_edge_case_rows(spark):
    long_text = generate_text("long", 60_000) + "🎪"
    rows = [
        (1, None, None, None),
        (1, -5, "user", long_text),
        (2, 0, "", ""),
        (2, 7, "user", long_text),
        (2, 7, "user", long_text),
    ]
    rows += [
        (3, 0, "b", "x"),
        (3, 0, "a", "y"),
        (3, 0, "a", "x"),
        (4, 1, "a", "x"),
        (4, 2, "a", "y"),
    ]
    rows += [
        (5, 0, "ax", ""),
        (None, 0, "a", "x"),
        *((6, None, "user", str(n % 9)) for n in range(1500)),
    ]
    df = with_conflicting_columns(conversations(spark, rows).repartition(5)).withColumn(
        "depth", lit("depth")
    )
    with losing_the_executor(spark), session_settings(spark, NO_BROADCAST):
        assert_matches_reference_trie(df, rows)


def test_empty_input_has_no_nodes_and_empty_conversations_have_only_root(spark):
    turns = number_turns(conversations(spark, []))
    assert build_trie_report(build_trie(turns)).collect() == []
    assert_same_rows(
        build_trie_report(build_trie(turns, spark.range(2).toDF("conv_id"))),
        plain.trie_report({0: [], 1: []}),
    )
