"""Helpers for processing Arrow batches within a task: size-bounded slicing, ragged arrays and tokenisation."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Batches = Iterable[pa.RecordBatch]
# 2**64 divided by the golden ratio: an odd multiplier with good bit mixing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slice_text_batches(
    batches: Batches, max_bytes: int = 1 << 22
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with less than ``max_bytes`` of ``text``, excluding each slice's last row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        starts = np.flatnonzero(changes(lengths_to_offsets(sizes)[:-1] // max_bytes))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
    # The worker is reused across tasks and would otherwise retain its peak memory allocation.
    pa.default_memory_pool().release_unused()


def rebatch_by_key(
    batches: Batches, key: str
) -> Iterator[tuple[pa.RecordBatch, list[tuple[int, pa.RecordBatch]]]]:
    """Rebatch sorted input so no ``key`` group spans batches. Yield each batch with its (start row, group) pairs."""

    def with_groups(batch: pa.RecordBatch, ends: list[int]) -> tuple:
        return batch[: ends[-1]], [
            (start, batch[start:end]) for start, end in pairwise([0, *ends])
        ]

    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        ends = pc.run_end_encode(batch[key]).run_ends.to_pylist()[:-1]
        pending = [batch[ends[-1] if ends else 0 :]]
        if ends:
            yield with_groups(batch, ends)
    for batch in pending:
        yield with_groups(batch, [len(batch)])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true for the first value and each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``values`` into consecutive segments of the given ``lengths`` and return one binary value per segment."""
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of ``texts`` and the offsets that delimit each value."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


class TokenisedTexts(NamedTuple):
    """Flattened, dictionary-encoded words. Expensive work runs once per ``vocabulary`` entry and is then gathered."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.owners, values, len(self.counts))


def split_words(texts: pa.Array) -> TokenisedTexts:
    """Tokenise on ASCII whitespace. ``codes`` holds each word's vocabulary index and ``owners`` its text index."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    non_empty = pc.binary_length(tokens.flatten()).to_numpy() > 0
    text_indices = pc.list_parent_indices(tokens).to_numpy()[non_empty]
    codes = encoded.indices.to_numpy()[non_empty]
    return TokenisedTexts(
        encoded.dictionary,
        codes,
        text_indices,
        np.bincount(text_indices, minlength=len(texts)),
    )


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words has one shingle, and a text without words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    offsets = lengths_to_offsets(words.counts + width)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[np.arange(len(words.codes)) + words.owners * width] = hash_strings(
        words.vocabulary
    )[words.codes]
    hashes = np.zeros(offsets[-1], np.uint64)
    for position in range(width):
        hashes = (hashes ^ (hashes >> 31)) * HASH_MULTIPLIER + padded[
            position : position + len(hashes)
        ]
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    sorted_hashes = (
        np.sort(hashes[start : start + count]) for start, count in zip(offsets, counts)
    )
    return [shingles[changes(shingles)] for shingles in sorted_hashes]
