"""Edit-distance and weighted-ratio name similarity scores, from 0 to 100. Inputs must be ``text.match_key`` values."""

import string
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    call_function,
    greatest,
    levenshtein,
    octet_length,
    size,
    split,
    substring_index,
    when,
)

from tallyhall.functions import ColumnOrName, as_column

# Minimum score when one name's words are a subset of the other's.
NESTED_WORDS_SCORE = 95

ALPHABET = string.ascii_lowercase + string.digits + " "
# Tolerance for floating-point error in score upper bounds.
SLACK = 1e-9
_KEYS_AT_ONCE = 128
# Up to this many candidates, scoring each one is faster than refining their upper bounds.
_FEW_NAMES = 12
# Percentage weights for token sort/set ratios, and for partial ratios at the two length-ratio thresholds below.
REARRANGED, PARTIAL, FAR_PARTIAL = 95, 90, 60
MUCH_LONGER, FAR_LONGER = 1.5, 8


# --- Edit-distance scoring, using native Spark functions ---


def word_set(key: ColumnOrName) -> Column:
    return array_distinct(split(key, " "))


def _max_length(key: Column, other: Column) -> Column:
    """Return the length of the longer key. Match keys are ASCII, so counting bytes avoids decoding them."""
    return greatest(octet_length(key), octet_length(other))


def _is_word_subset(key: Column, other: Column) -> Column:
    """Check whether one key contains all the other's words. A first-word check short-circuits most pairs."""

    def contains_all_words(outer: Column, inner: Column) -> Column:
        missing_words = array_except(split(inner, " "), split(outer, " "))
        return outer.contains(substring_index(inner, " ", 1)) & (
            size(missing_words) == 0
        )

    return contains_all_words(key, other) | contains_all_words(other, key)


def meets_edit_threshold(
    key: ColumnOrName, other: ColumnOrName, min_score: float
) -> Column:
    """Check whether the keys reach ``min_score`` on edit distance alone, using bounded Levenshtein to exit early."""
    key, other = as_column(key), as_column(other)
    max_distance = (_max_length(key, other) * (100 - min_score) / 100).cast("int")
    return call_function("levenshtein", key, other, max_distance) >= 0


def meets_score_threshold(
    key: ColumnOrName, other: ColumnOrName, min_score: float
) -> Column:
    """Check whether ``name_score`` reaches a positive ``min_score``. Much cheaper than computing the score."""
    key, other = as_column(key), as_column(other)
    is_match = meets_edit_threshold(key, other, min_score)
    if min_score <= NESTED_WORDS_SCORE:
        is_match |= _is_word_subset(key, other)
    return (key != "") & is_match


def name_score(key: ColumnOrName, other: ColumnOrName) -> Column:
    """Return the Levenshtein similarity normalised by the longer key's length, or 0 if either key is empty.

    Word subsets score at least ``NESTED_WORDS_SCORE``, which lets "Ash & Elm" match "Ash and Elm".
    """
    key, other = as_column(key), as_column(other)
    edit_score = 100 * (1 - levenshtein(key, other) / _max_length(key, other))
    subset_score = when(_is_word_subset(key, other), float(NESTED_WORDS_SCORE))
    return when((key == "") | (other == ""), 0.0).otherwise(
        greatest(edit_score, subset_score)
    )


# --- Weighted-ratio scoring, in Python because Spark has no longest common subsequence (LCS) function ---


def _ratio(text: str, other: str, weight: int = 100, extra_weight: int = 100) -> float:
    """Return the weighted ratio of twice the LCS length to the combined length (bit-parallel LCS, Hyyrö 2004).

    The result is a single division of integers, so mathematically equal scores compare equal without a tolerance.
    """
    if not text or not other:
        return 0.0
    char_masks: dict[str, int] = {}
    for position, char in enumerate(text):
        char_masks[char] = char_masks.get(char, 0) | 1 << position
    unmatched = full_mask = (1 << len(text)) - 1
    for char in other:
        matches = unmatched & char_masks.get(char, 0)
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return (
        2
        * (len(text) - unmatched.bit_count())
        * weight
        * extra_weight
        / (100 * (len(text) + len(other)))
    )


def _partial_ratio(short: str, long: str, *weights: int) -> float:
    return max(
        _ratio(short, long[start : start + len(short)], *weights)
        for start in range(len(long) - len(short) + 1)
    )


def weighted_score(key: str, other: str) -> float:
    """Return the best weighted ratio of two match keys among the simple, token sort, token set and partial ratios."""
    short, long = sorted((key, other), key=len)
    if not short:
        return 0.0
    word_lists = short.split(), long.split()
    token_sort_pair = [" ".join(sorted(words)) for words in word_lists]
    shared_words = sorted(set(word_lists[0]) & set(word_lists[1]))
    if len(long) < MUCH_LONGER * len(short):
        token_set_pair = [
            " ".join(shared_words + sorted(set(words).difference(shared_words)))
            for words in word_lists
        ]
        pairs = [
            token_sort_pair,
            token_set_pair,
            *([" ".join(shared_words), text] for text in token_set_pair),
        ]
        return max(_ratio(short, long), *(_ratio(*pair, REARRANGED) for pair in pairs))
    weight = FAR_PARTIAL if len(long) > FAR_LONGER * len(short) else PARTIAL
    token_score = (
        REARRANGED * weight / 100
        if shared_words
        else _partial_ratio(*token_sort_pair, REARRANGED, weight)
    )
    return max(_ratio(short, long), _partial_ratio(short, long, weight), token_score)


# --- Score upper bounds, for a single name or a block of names ---


def compute_envelopes(keys: Sequence[str]) -> np.ndarray:
    """Compute the *envelope* (bounding statistics) of each key, treated as a single-key block.

    An envelope holds the min and max length, the min length after deduplicating words, and each character's max count.
    """
    rows = [
        [len(key), len(key), len(" ".join(set(key.split()))), *map(key.count, ALPHABET)]
        for key in keys
    ]
    return np.array(rows, np.int32).reshape(len(keys), len(ALPHABET) + 3)


def _compute_overlap_stats(
    keys: Sequence[str], envelopes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each key's length with and without duplicate words, and its max character overlap with each envelope."""
    key_envelopes = compute_envelopes(keys)[:, None]
    overlap = np.minimum(
        np.minimum(key_envelopes[..., 3:], envelopes[:, 3:]).sum(axis=2),
        envelopes[:, 1],
    )
    return key_envelopes[..., 0], key_envelopes[..., 2], overlap


def _capped_ratio(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return np.minimum(part / np.maximum(whole, 1), 1)


def edit_score_upper_bounds(
    keys: Sequence[str], envelopes: np.ndarray, may_nest: bool = True
) -> np.ndarray:
    """Return an upper bound on the edit score between each key and any name within each envelope."""
    (key_len, dedup_len, overlap), (min_len, _, min_dedup_len) = (
        _compute_overlap_stats(keys, envelopes),
        envelopes.T[:3],
    )
    may_be_subset = may_nest & (overlap >= np.minimum(dedup_len, min_dedup_len))
    return (
        np.maximum(
            100 * _capped_ratio(overlap, np.maximum(key_len, min_len)),
            NESTED_WORDS_SCORE * may_be_subset,
        )
        + SLACK
    )


def weighted_score_upper_bounds(
    keys: Sequence[str], envelopes: np.ndarray, share_word: np.ndarray | bool = True
) -> np.ndarray:
    """Return an upper bound on the weighted score for each key and envelope, tighter where ``share_word`` is false."""
    (key_len, dedup_len, overlap), (min_len, max_len, min_dedup_len) = (
        _compute_overlap_stats(keys, envelopes),
        envelopes.T[:3],
    )
    share_word = share_word & (overlap > 0)
    simple_bound = 100 * _capped_ratio(
        2 * overlap, key_len + np.maximum(min_len, overlap)
    )
    total_len = np.where(
        share_word,
        overlap + np.minimum(dedup_len, min_dedup_len),
        dedup_len + min_dedup_len,
    )
    use_token = (min_len < MUCH_LONGER * key_len) & (key_len < MUCH_LONGER * max_len)
    use_partial = (max_len >= MUCH_LONGER * key_len) | (
        key_len >= MUCH_LONGER * min_len
    )
    weight = np.where(
        (min_len <= FAR_LONGER * key_len) & (key_len <= FAR_LONGER * max_len),
        PARTIAL,
        FAR_PARTIAL,
    )
    partial_bound = weight * np.maximum(
        REARRANGED / 100 * share_word,
        _capped_ratio(overlap, np.minimum(key_len, min_len)),
    )
    return (
        np.maximum.reduce(
            [
                simple_bound,
                use_token * REARRANGED * _capped_ratio(2 * overlap, total_len),
                use_partial * partial_bound,
            ]
        )
        + SLACK
    )


class _BitParallelLCS:
    """Vectorised 64-bit version of the LCS in ``_ratio`` for pairs of ``texts``. Characters past the 64th count as matched."""

    def __init__(self, texts: Sequence[str]):
        self.lengths = np.array(list(map(len, texts)), np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer("".join(texts).encode(), np.uint8)
        self.masks, text_ids = np.zeros((len(texts), 128), np.uint64), np.repeat(
            np.arange(len(texts)), self.lengths
        )
        positions = (np.arange(len(text_ids)) - self.starts[text_ids]).astype(np.uint64)
        np.bitwise_or.at(
            self.masks, (text_ids, self.letters), np.uint64(1) << positions
        )

    def longest(
        self, short: np.ndarray, long: np.ndarray, by_substring: np.ndarray | bool
    ) -> np.ndarray:
        """Return each pair's LCS length. With ``by_substring``, use the long text's best window of the short text's length."""
        widths = np.where(by_substring, self.lengths[short], self.lengths[long])
        window_counts = self.lengths[long] - widths + 1
        pair_offsets = np.cumsum(window_counts) - window_counts
        pair_ids = np.repeat(np.arange(len(short)), window_counts)
        starts = np.arange(len(pair_ids)) + (self.starts[long] - pair_offsets)[pair_ids]
        mask_offsets = 128 * short[pair_ids]
        unmatched = ~np.zeros(len(pair_ids), np.uint64)
        widths = widths[pair_ids]
        for step in range(widths.max()):
            matches = unmatched & self.masks.take(
                mask_offsets
                + self.letters.take(starts + step, mode="clip") * (step < widths)
            )
            unmatched = (unmatched + matches) | (unmatched - matches)
        return np.maximum.reduceat(
            np.bitwise_count(~unmatched), pair_offsets
        ) + np.maximum(self.lengths[short] - 64, 0)


class SubsequenceUpperBounds:
    """Tighter upper bounds on the weighted score for pairs of ``texts``, taking character order into account."""

    def __init__(self, texts: Sequence[str]):
        self.typed = _BitParallelLCS(texts)
        self.sorted = _BitParallelLCS(
            [" ".join(sorted(text.split())) for text in texts]
        )
        self.distinct = np.array([len(" ".join(set(text.split()))) for text in texts])

    def of(
        self, text: int, candidates: np.ndarray, share_word: np.ndarray
    ) -> np.ndarray:
        lengths = self.typed.lengths
        short = np.where(lengths[candidates] < lengths[text], candidates, text)
        long = candidates + text - short
        use_partial = lengths[long] >= MUCH_LONGER * lengths[short]
        is_far_longer = lengths[long] > FAR_LONGER * lengths[short]
        raw_lcs, sorted_lcs = (
            lcs.longest(short, long, use_partial & ~is_far_longer)
            for lcs in (self.typed, self.sorted)
        )
        total_len = np.where(
            use_partial, 2 * lengths[short], self.distinct[short] + self.distinct[long]
        )
        token_bound = (
            REARRANGED
            / 100
            * np.maximum(share_word, _capped_ratio(2 * sorted_lcs, total_len))
        )
        partial_bound = np.where(is_far_longer, FAR_PARTIAL, PARTIAL) * np.maximum(
            _capped_ratio(raw_lcs, lengths[short]), token_bound
        )
        simple_bound = _capped_ratio(
            2 * self.typed.longest(short, long, False), lengths[short] + lengths[long]
        )
        return (
            np.maximum(
                100 * simple_bound,
                np.where(use_partial, partial_bound, 100 * token_bound),
            )
            + SLACK
        )


def _score_best_first(
    key: str,
    names: Sequence[str],
    upper_bounds: np.ndarray,
    refine_bounds: Callable,
    threshold: float,
    best_only: bool,
) -> dict[int, float]:
    """Score names in descending order of upper bound, stopping once no remaining candidate can qualify.

    If many candidates remain after the first is scored, tighten their bounds with ``refine_bounds``.
    """
    scores = {}
    candidates = np.flatnonzero(upper_bounds >= threshold)
    for batch_size in (1, len(names)):
        candidates = candidates[upper_bounds[candidates] >= threshold]
        if batch_size > 1 and len(candidates) > _FEW_NAMES:
            upper_bounds[candidates] = np.minimum(
                upper_bounds[candidates], refine_bounds(candidates)
            )
        batch, candidates = np.split(
            candidates[np.lexsort((candidates, -upper_bounds[candidates]))],
            [batch_size],
        )
        for name_idx in batch:
            if upper_bounds[name_idx] < threshold:
                break
            loses_ties = best_only and name_idx > min(scores, default=name_idx)
            if loses_ties and upper_bounds[name_idx] < threshold + 2 * SLACK:
                continue
            score = weighted_score(key, names[name_idx])
            if score > threshold or (score == threshold and not loses_ties):
                scores, threshold = ({}, score) if best_only else (scores, threshold)
                scores[name_idx] = score
    return scores


def weighted_matches(
    keys: Sequence[str],
    names: Sequence[str],
    min_scores: np.ndarray | float,
    best_only: bool,
) -> Iterator[tuple[int, int, float]]:
    """Yield (key index, name index, score) for each pair that reaches the key's minimum score.

    With ``best_only``, yield only each key's best match, breaking ties by the lowest name index.
    """
    envelopes = compute_envelopes(names)
    min_scores = np.broadcast_to(min_scores, len(keys))
    inverted_index = defaultdict(list)
    for name_idx, name in enumerate(names):
        for word in name.split():
            inverted_index[word].append(name_idx)
    for offset in range(0, len(keys), _KEYS_AT_ONCE):
        batch = keys[offset : offset + _KEYS_AT_ONCE]
        share_word, lcs_bounds = np.zeros(
            (len(batch), len(names)), bool
        ), SubsequenceUpperBounds([*names, *batch])
        for row_mask, key in zip(share_word, batch):
            row_mask[
                [
                    name_idx
                    for word in key.split()
                    for name_idx in inverted_index.get(word, ())
                ]
            ] = True
        for row, upper_bounds in enumerate(
            weighted_score_upper_bounds(batch, envelopes, share_word)
        ):

            def refine_bounds(candidates: np.ndarray) -> np.ndarray:
                return lcs_bounds.of(
                    len(names) + row, candidates, share_word[row, candidates]
                )

            scores = _score_best_first(
                batch[row],
                names,
                upper_bounds,
                refine_bounds,
                min_scores[offset + row],
                best_only,
            )
            yield from (
                (offset + row, name_idx, score) for name_idx, score in scores.items()
            )
