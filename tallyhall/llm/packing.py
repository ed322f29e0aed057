"""Build training sequences by power-of-two decomposition (Pouransari et al., 2024).

A document of n tokens is split according to the binary representation of n, longest chunk first: 2,605 tokens give
2048, 512, 32, 8, 4 and 1. Each chunk becomes one sequence and is bucketed by length. Sequences never cross document
boundaries or need padding, and all sequences in a batch from one bucket have the same length.
"""

import os
import string
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    col,
    crc32,
    desc,
    floor,
    lit,
    make_valid_utf8,
    row_number,
    struct,
)
from tokenizers import Tokenizer

from tallyhall.llm.batches import (
    Batches,
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    split_words,
    slice_text_batches,
)
from tallyhall.llm.rows import uniform
from tallyhall.workspace import repartition_small_scan, temporary_stages

DEFAULT_VOCABULARY = "word_bpe_49k.json"
_WORD_CACHE_SIZE = 2_000_000
_LOWERCASE_LETTERS = string.ascii_lowercase + "".join(
    filter(str.isalpha, map(chr, range(ord("ß"), ord("ÿ") + 1)))
)
# Latin-1 letters, whose case folding and Unicode composition are context-independent, then optional ASCII punctuation.
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[[:punct:]]*$"
_PROBE_TEXT = "Two Words,  it's\n\tdone.\n\nÉté 12, (a)b!. ÜBER naïve,"

_CHUNKS_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, salt bigint"
_RANGES_PER_TASK, _MOST_RANGES = 16, 1 << 16


# --- Tokenisation ---


def read_tokenizer(path: str | None = None) -> str:
    """Read a ``tokenizers`` JSON definition, defaulting to the word vocabulary in ``$TOKENIZER_DIR``."""
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text("utf-8")


class TextEncoder:
    """Encodes texts to the same token ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    If the tokenizer marks word ends, drops whitespace and folds case, texts are encoded word by word and the ids of
    up to two million words are cached. Otherwise each text is encoded whole.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._symbols = {
            ord(letter): pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in _LOWERCASE_LETTERS
            if pre_tokenizer
        }
        probe = pa.array([_PROBE_TEXT])
        marks_word_ends = bool(
            getattr(self._tokenizer.model, "end_of_word_suffix", None)
        )
        self.by_word = marks_word_ends and self._encode_by_word(probe).equals(
            self._encode_whole(probe)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return (
            self._encode_by_word(texts) if self.by_word else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        ids = (
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        )
        return pa.array(ids, pa.list_(pa.uint32()))

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        words = split_words(texts.cast(pa.string()))
        # Encode "Word?!" as "word" and "?!", which halves the number of distinct strings to tokenise.
        is_plain = pc.match_substring_regex(words.vocabulary, _PLAIN_WORD_PATTERN)
        normalised = pc.if_else(
            is_plain, pc.utf8_lower(words.vocabulary), words.vocabulary
        )
        word_lengths = pc.binary_length(
            pc.if_else(
                is_plain, pc.ascii_rtrim(normalised, string.punctuation), normalised
            )
        ).to_numpy()
        data, offsets = get_bytes_and_offsets(normalised)
        segments = to_binary_array(
            data,
            np.column_stack([word_lengths, np.diff(offsets) - word_lengths]).ravel(),
        ).dictionary_encode()
        segment_tokens = self._look_up(segments.dictionary.cast(pa.string())).take(
            segments.indices
        )
        word_tokens = pa.ListArray.from_arrays(
            segment_tokens.offsets[::2], segment_tokens.values
        ).take(words.codes)
        return pa.ListArray.from_arrays(
            word_tokens.offsets.take(lengths_to_offsets(words.counts)),
            word_tokens.values,
        )

    def _look_up(self, vocabulary: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, using the cache where possible."""
        vocab_indices = pc.index_in(self._known, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        new_words = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(new_words))
        new_ids = pa.array(
            map(self._ask, new_words.to_numpy(zero_copy_only=False)),
            self._known_ids.type,
        )
        words = pa.concat_arrays([self._known, new_words])
        ids = pa.concat_arrays([self._known_ids, new_ids])
        self._known, self._known_ids = words[:_WORD_CACHE_SIZE], ids[:_WORD_CACHE_SIZE]
        return ids.take(cache_indices)

    def _ask(self, word: str) -> list[int]:
        if word.strip(_LOWERCASE_LETTERS):
            return self._tokenizer.encode(word, add_special_tokens=False).ids
        # Words of only lowercase letters can skip normalisation and pre-tokenisation, which dominate the tokenizer's time.
        return [
            token.id
            for token in self._tokenizer.model.tokenize(word.translate(self._symbols))
        ]


# --- Chunking and bucketing ---


def _power_of_two_chunk_lengths(
    token_counts: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of every chunk, in text order."""
    powers = max_length >> np.arange(max_length.bit_length())
    chunk_counts = token_counts[:, None] // powers
    chunk_counts[:, 1:] %= 2
    doc_indices = np.repeat(np.arange(len(token_counts)), chunk_counts.sum(axis=1))
    return doc_indices, np.repeat(
        np.tile(powers, len(token_counts)), chunk_counts.ravel()
    )


def _count_prior_occurrences(ids: np.ndarray) -> np.ndarray:
    """For each position, count the earlier occurrences of the same id."""
    order = np.argsort(ids, kind="stable")
    return (np.arange(len(ids)) - np.searchsorted(ids[order], ids[order]))[
        np.argsort(order)
    ]


def _tokenise_and_chunk(
    batches: Batches, tokenizer: Broadcast, max_length: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    # Python workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
    worker_state = tokenizer.value
    if "encoder" not in worker_state:
        worker_state["encoder"] = TextEncoder(worker_state["definition"])
    for batch in slice_text_batches(batches):
        encoded = worker_state["encoder"].encode(batch["text"])
        encoded_lengths = encoded.value_lengths().to_numpy().astype(np.int64)
        ids = np.insert(
            encoded.flatten().to_numpy(), np.cumsum(encoded_lengths), end_id
        ).astype("<u4", copy=False)
        token_counts = encoded_lengths + 1
        doc_indices, lengths = _power_of_two_chunk_lengths(token_counts, max_length)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": lengths_to_offsets(lengths)[:-1]
                - lengths_to_offsets(token_counts)[doc_indices],
                "length": lengths,
                "doc_tokens": token_counts[doc_indices],
                "ids": to_binary_array(ids, lengths),
                "salt": _count_prior_occurrences(
                    batch["doc_id"].fill_null(-1).to_numpy()
                )[doc_indices],
            }
        )


def decompose_documents(
    docs: DataFrame,
    max_length: int = 2048,
    tokenizer_path: str | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Tokenise each text, append ``end_id`` and split the ids into chunks whose lengths are powers of two.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian uint32), without a shuffle.
    A null or empty text yields only the end id. A long text yields as many ``max_length`` chunks as fit. Every row
    is a document, so duplicate rows are kept and null ids pass through. Other columns are ignored, and an empty
    input gives an empty result. The tokenizer file only needs to exist on the driver.
    A ``salt`` column distinguishes duplicate ids within a batch, so that random ordering can spread them out.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two.")
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        {"definition": read_tokenizer(tokenizer_path)}
    )
    texts = docs.select(
        col("doc_id").cast("bigint"),
        make_valid_utf8(coalesce("text", lit(""))).alias("text"),
    )
    return texts.mapInArrow(
        partial(
            _tokenise_and_chunk,
            tokenizer=tokenizer,
            max_length=max_length,
            end_id=end_id,
        ),
        _CHUNKS_SCHEMA,
    )


def bucket_sequences(chunks: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``bucket`` (log2 of the length), ``sequence_id`` and ``offset`` to each chunk from ``decompose_documents``.

    Ids are contiguous from 0, longest bucket first and in a reproducible random order within it, so consecutive ids in
    a bucket form a batch. Each chunk is a whole sequence, so its offset is 0. The random sort keys are uniform, so
    equal-width ranges partition even the largest bucket evenly, without the sampling pass of a global sort.
    """
    spark = chunks.sparkSession
    n_ranges = min(
        _RANGES_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions")),
        _MOST_RANGES,
    )
    range_window = Window.partitionBy("length", "range").orderBy(
        "draw", "doc_id", "start"
    )
    with temporary_stages(spark, free_shuffles=True) as keep:
        numbered = keep(
            chunks.withColumn("draw", uniform(struct("*"), seed))
            .withColumn("range", floor(col("draw") * n_ranges))
            .select(
                *chunks.drop("salt").columns,
                "range",
                row_number().over(range_window).alias("place"),
            )
        )
    # One row per bucket and range, so neither the window nor the broadcast grows with the data.
    preceding_count = F.sum("count").over(
        Window.orderBy(desc("length"), "range")
    ) - col("count")
    range_offsets = (
        numbered.groupBy("length", "range")
        .count()
        .withColumn("earlier", preceding_count)
    )
    return numbered.join(broadcast(range_offsets), ["length", "range"]).select(
        *chunks.drop("salt").columns,
        bit_count(col("length") - 1).alias("bucket"),
        (col("earlier") + col("place") - 1).alias("sequence_id"),
        lit(0).cast("bigint").alias("offset"),
    )


# --- Jobs ---


def run_packing(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return training sequences of up to 2,048 tokens, with a checksum in place of each chunk's token ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    chunks = decompose_documents(
        repartition_small_scan(docs, "doc_id"), 2048, tokenizer_path
    )
    checksum = crc32("ids").alias("ids_crc32")
    return bucket_sequences(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens", "salt")
    )


def write_sequences(
    spark: SparkSession,
    data_dir: str,
    path: str,
    max_length: int = 2048,
    tokenizer_path: str | None = None,
) -> None:
    """Write the training sequences and their token ids to a new Parquet table, partitioned by bucket."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sequences = bucket_sequences(
        decompose_documents(
            repartition_small_scan(docs, "doc_id"), max_length, tokenizer_path
        )
    )
    sequences.write.partitionBy("bucket").parquet(path)
