import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhall.llm.repeats import (
    build_lcp_array,
    find_repeats,
    remove_repeats,
    run_repeat_removal,
    mark_shared_substrings,
    build_suffix_array,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    replace_random_words,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

repetitive_fragments = st.sampled_from(
    [b"\0", b"a", b"ab", b"\xff", b"\0" * 9, b"abc" * 30]
)
repetitive_bytes = st.lists(repetitive_fragments, max_size=40).map(b"".join)


def brute_force_repeats(rows, length):
    """Yield each row's ID, byte length, repeated spans and retained bytes by counting every sliding window."""
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    window_counts = Counter(
        hash(text[start : start + length])
        for _, text in texts
        for start in range(len(text) - length + 1)
    )
    for doc_id, text in texts:
        removal_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if window_counts[hash(text[start : start + length])] > 1:
                removal_mask[start : start + length] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        retained = np.frombuffer(text, np.uint8)[~removal_mask].tobytes()
        yield doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], retained


def assert_finds_all_repeats(docs, rows, length, **options):
    result = find_repeats(docs, length, **options).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result
    ]
    assert_same_rows(actual, brute_force_repeats(rows, length))


@settings(max_examples=150, deadline=None)
@given(repetitive_bytes | st.binary(), st.sampled_from([1, 7, 400]))
def test_suffix_and_lcp_arrays_match_naive_sort(text, limit):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    suffixes = [text[start : start + limit] for start in suffix_array]
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert build_lcp_array(data, suffix_array, limit).tolist() == expected


def test_marks_substrings_shared_across_suffix_arrays():
    data = np.frombuffer(b"a\0bb" b"a\0cc" b"bbb\0" b"a\0\xff\xff", np.uint8)
    suffix_arrays = [np.array([start, start + 2]) for start in (0, 4)] + [
        np.array([10, 8]),
        np.array([12, 14]),
    ]
    assert np.flatnonzero(mark_shared_substrings(data, suffix_arrays, 2)).tolist() == [
        0,
        2,
        4,
        8,
        12,
    ]


def test_sample_matches_brute_force(spark, sample_dir):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_sample_rows(sample_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
            retained.decode(errors="replace"),
        )
        for doc_id, size, spans, retained in brute_force_repeats(rows, 400)
    ]
    assert_same_rows(run_repeat_removal(spark, sample_dir).drop("spans"), expected)


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(5, 20_000), (60, 3000), (400, 3000)]
)
def test_frequent_substrings_across_many_small_shards(spark, length, shard_bytes):
    rng = random.Random(length)
    base_text = generate_text("base", 400)
    short_passage = (
        generate_text("almost", 200).encode()[: length - 2].decode(errors="ignore")
    )
    texts = [
        f"{generate_text(n, 5)} {short_passage}{generate_text(-n, 5)}"
        for n in range(600)
    ]
    texts += [
        replace_random_words(base_text, seed, rng.randint(0, 6)) for seed in range(20)
    ]
    texts += [
        "ab" * 10_000,
        "z" * (length + 1),
        "y" * length,
        generate_text("inner", 90) * 2,
        "\0" * (2 * length),
    ]
    rows = list(enumerate(texts))
    assert_finds_all_repeats(
        documents(spark, rows), rows, length, shard_bytes=shard_bytes
    )


def test_minimum_repeat_length_is_measured_in_bytes_not_words(spark, tmp_path):
    # Two synthetic 80-word passages: one is a byte below the minimum repeat length, the other exactly at it.
    short, long = (
        " ".join(f"{letter}{n:03}" for n in range(80)) + suffix
        for letter, suffix in [("s", ""), ("l", ".")]
    )
    rows = [(1, f"<{short}>"), (2, f"[{short}]"), (3, f"<{long}>"), (4, f"[{long}]")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = run_repeat_removal(spark, str(tmp_path)).select(
        "doc_id", "n_bytes", "n_removed"
    )
    assert_same_rows(actual, [(1, 401, 0), (2, 401, 0), (3, 402, 400), (4, 402, 400)])


def test_matches_do_not_cross_document_boundaries(spark):
    rows = [
        (1, "abcde"),
        (2, "fghij"),
        (3, "abcdefghij"),
        (4, "0123456789"),
        (5, "x0123456789y"),
    ]
    actual = find_repeats(
        documents(spark, rows).orderBy("doc_id").coalesce(1), 10
    ).select("doc_id", "kept")
    assert dict(actual.collect()) == {
        1: b"abcde",
        2: b"fghij",
        3: b"abcdefghij",
        4: b"",
        5: b"xy",
    }


def test_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (950, "start " + generate_text("long", 60_000)[1000:30_000], None),
    ]
    assert_finds_all_repeats(
        with_conflicting_columns(documents(spark, rows)), rows, 400
    )


def test_removal_drops_whole_characters_and_preserves_columns(spark):
    docs = with_conflicting_columns(
        documents(
            spark, [(1, "a shared passageé!"), (2, "b shared passageè?"), (3, None)]
        )
    )
    deduplicated_df = remove_repeats(docs, 10)
    assert deduplicated_df.columns == docs.columns
    expected = [(1, "a!", "spans"), (2, "b?", "spans"), (3, None, "spans")]
    assert_same_rows(deduplicated_df.select("doc_id", "text", "spans"), expected)


def test_empty_input(spark):
    assert find_repeats(documents(spark, [])).collect() == []
