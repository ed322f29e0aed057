import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhall.llm.packing import (
    TextEncoder,
    bucket_sequences,
    decompose_documents,
    read_tokenizer,
    run_packing,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, session_settings

EDGE_CASE_FRAGMENTS = [
    *"aZsSİΣJ'.,!1é \t\n\v\x1c\x85\xa0\u0301\u030c\u2003\0中😀",
    "'ll",
    "Word",
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>"]
edge_case_texts = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map(
    "".join
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(read_tokenizer())


def reference_chunks(tokenizer, doc_id, text, max_length=2048):
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    start = 0
    while start < len(ids):
        length = min(max_length, 1 << (len(ids) - start).bit_length() - 1)
        yield doc_id, start, length, len(ids), np.array(
            ids[start : start + length], "<u4"
        ).tobytes()
        start += length


@settings(max_examples=400, deadline=None)
@given(st.lists(edge_case_texts | st.text(), min_size=1, max_size=8))
def test_per_word_encoding_matches_tokenizer(tokenizer, encoder, texts):
    assert encoder.by_word
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_encoding_matches_tokenizer_for_characters_before_punctuation(
    tokenizer, encoder
):
    texts = [
        f"{chr(code_point)}, A{chr(code_point)}'?" for code_point in range(1, 0x1000)
    ]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_sample_is_split_into_power_of_two_chunks_ordered_by_bucket(
    spark, sample_dir, tokenizer
):
    rows = sorted(
        run_packing(spark, sample_dir).collect(), key=lambda row: row.sequence_id
    )
    docs = read_sample_rows(sample_dir, "documents")
    expected = [
        chunk
        for doc in docs
        for chunk in reference_chunks(tokenizer, doc["doc_id"], doc["text"])
    ]
    actual = [
        (row.doc_id, row.start, row.length, row.doc_tokens, row.ids_crc32)
        for row in rows
    ]
    assert sorted(actual) == sorted(
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected
    )
    assert [(row.sequence_id, row.offset) for row in rows] == [
        (sequence_id, 0) for sequence_id in range(len(rows))
    ]
    assert [2**row.bucket for row in rows] == sorted(
        (row.length for row in rows), reverse=True
    )


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_rows(spark, vocabulary):
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    packed = bucket_sequences(
        decompose_documents(
            with_conflicting_columns(documents(spark, make_edge_case_rows())), 256, path
        )
    ).collect()
    tokenizer = Tokenizer.from_file(path)
    expected = Counter(
        chunk
        for doc_id, text, _ in make_edge_case_rows()
        for chunk in reference_chunks(tokenizer, doc_id, text, 256)
    )
    assert Counter((*row[:4], bytes(row.ids)) for row in packed) == expected
    assert len({row.sequence_id for row in packed}) == len(packed)


def test_sequence_order_is_independent_of_partitioning(spark):
    docs = documents(
        spark, [(doc_id, generate_text(doc_id, 30)) for doc_id in range(50)]
    )
    expected = bucket_sequences(decompose_documents(docs)).drop("ids").collect()
    with session_settings(spark, {"spark.sql.shuffle.partitions": "17"}):
        assert_same_rows(
            bucket_sequences(decompose_documents(docs.coalesce(1))).drop("ids"),
            expected,
        )


def test_empty_input(spark):
    assert bucket_sequences(decompose_documents(documents(spark, []))).collect() == []


def test_max_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError):
        decompose_documents(documents(spark, []), 1000)
