import random
import re
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyhall.llm import spelling
from tallyhall.llm.spelling import (
    SpellingConfig,
    group_variants,
    extract_word_occurrences,
)
from tests.llm import plain
from tests.llm.corpus import (
    NO_BROADCAST,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, losing_the_executor, session_settings


def make_words_df(spark, words):
    return spark.createDataFrame(pa.table({"word": pa.array(words, pa.string())}))


def repeated(counts):
    return [word for word, n in counts.items() for _ in range(n)]


def test_variants_match_hand_computed_example(spark, written_plans):
    counts = {
        "colour": 24,
        "color": 12,
        "colors": 6,
        "dolors": 3,
        "colouz": 13,
        "kolor": 2,
        "colo": 9,
    }
    counts |= {"mañana": 8, "manana": 8, "maana": 4, "ocolur": 3}
    expected = [
        ("colour", None, "colour", 24, 2, None),
        ("color", "colour", "colour", 12, 2, 24),
        ("colors", "color", "colour", 6, 2, 12),
        ("dolors", "colors", "colour", 3, 1, 6),
        ("colouz", None, "colouz", 13, 1, None),
        ("ocolur", None, "ocolur", 3, 0, None),
        ("mañana", None, "mañana", 8, 2, None),
        ("manana", None, "manana", 8, 2, None),
        ("maana", "manana", "manana", 4, 2, 8),
    ]
    assert_same_rows(group_variants(make_words_df(spark, repeated(counts))), expected)
    assert not re.search("Cartesian|NestedLoop|Python|InArrow", "".join(written_plans))


@pytest.mark.parametrize(
    "crowd", [1, 10_000], ids=["every chunk cut further", "two chunks only"]
)
def test_dense_vocabulary_matches_all_pairs_reference(spark, crowd):
    rng = random.Random(2)
    words = ("".join(rng.choices("abé", k=rng.randint(4, 9))) for _ in range(1200))
    occurrences = repeated({word: int(2 ** rng.uniform(1, 7)) for word in words})
    with losing_the_executor(spark), session_settings(spark, NO_BROADCAST):
        actual = group_variants(
            make_words_df(spark, occurrences), SpellingConfig(crowd=crowd)
        ).collect()
    assert_same_rows(actual, plain.find_spelling_variants(occurrences))


def test_long_variant_chain_resolves_to_root(spark):
    counts = {"a" * (5 + step): 3 << step for step in range(12)}
    actual = group_variants(make_words_df(spark, repeated(counts)))
    assert_same_rows(
        actual.select("word", "root"), [(word, "a" * 16) for word in counts]
    )


def test_block_sizes_are_bounded_when_all_words_share_a_chunk(spark):
    words = ["".join(letters) + "ation" for letters in product("bcdfgh", repeat=5)]
    entries = spelling._build_keyed_entries(
        make_words_df(spark, words).withColumn("n", lit(3)), 64
    )
    assert (
        entries.filter("owns").groupBy("key").count().agg(F.max("count")).first()[0]
        <= 64
    )
    assert entries.groupBy("key").count().agg(F.max("count")).first()[0] <= 16 * 64


def test_tokenization_extracts_whole_letter_runs_and_lowercases_only_ascii(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "ÉCOLE, école's 12Straße×two σοφία fourāfive FIVES"),
    ]
    expected = [
        (row[0], word)
        for row in rows
        for word in plain.tokenize_words(row[1])
        if len(word) >= 5
    ]
    assert expected[-4:] == [
        (1, "École"),
        (1, "école"),
        (1, "straße×two"),
        (1, "fives"),
    ]
    assert_same_rows(
        extract_word_occurrences(with_conflicting_columns(documents(spark, rows))),
        expected,
    )


def test_edge_case_words(spark):
    long_word = "ab" * 20_000
    variants = [
        long_word + "c",
        "é" + long_word[1:],
        long_word[:999] + long_word[1000:],
        long_word[::-1],
        "",
    ]
    words = repeated({long_word: 6} | dict.fromkeys(variants, 3))
    df = with_conflicting_columns(
        make_words_df(spark, [*words, None, None, None])
    ).withColumn("n", lit("n"))
    assert_same_rows(group_variants(df), plain.find_spelling_variants(words))


def test_empty_input(spark):
    assert (
        group_variants(extract_word_occurrences(documents(spark, []))).collect() == []
    )


def test_rejects_form_ratio_that_allows_cycles():
    with pytest.raises(ValueError):
        SpellingConfig(form_ratio=1)
