"""Exact similarity joins between two large sets of match keys.

``probes`` and ``targets`` hold distinct keys in the columns ``probe`` and ``target``. Both are read several times, so
they should be cheap to recompute or materialised. Candidates come from equi-joins on signatures that every similar
pair must share, so no pair is missed and no cross join is needed. Each key joins on its rarest signatures.

Signature rows include the key text, so candidates are verified in the task that generates them, and only the required
columns of matching pairs are shuffled. This takes space quadratic in the key length, so candidates with very long keys
are verified after the shuffle instead.
"""

import math
from collections.abc import Sequence
from itertools import permutations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_first,
    bit_count,
    bitwise_not,
    call_function,
    coalesce,
    col,
    concat,
    desc,
    explode,
    flatten,
    floor,
    isnotnull,
    isnull,
    lit,
    overlay,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tallyhall.functions.similarity import (
    NESTED_WORDS_SCORE,
    meets_edit_threshold,
    name_score,
    meets_score_threshold,
    word_set,
)
from tallyhall.operators.ranking import get_top_rows
from tallyhall.workspace import materialise

# At or below this score, matching keys are not guaranteed to share a chunk.
MIN_INDEXED_SCORE = 50
_CHUNK_LENGTH = 4
# Longer keys are not stored in their signature rows and get no deletion signatures.
_MAX_SHORT_KEY_LENGTH = 200
# Keys with more words use single-word signatures instead of word pairs.
_MAX_PAIRED_WORDS = 10


class _SignatureSearch(NamedTuple):
    """The query signatures (``sought``) and index signatures (``offered``) of a signature join."""

    sought: DataFrame
    offered: DataFrame


def _id(key_col: str, by: Sequence[str] = ()) -> Column:
    return xxhash64(*by, key_col)


def _short_key_or_null(key_col: str) -> Column:
    return when(F.length(key_col) <= _MAX_SHORT_KEY_LENGTH, col(key_col)).alias("text")


def _chunk_length(min_score: float) -> int:
    """Return a chunk length that gives every key more chunks than allowed edits."""
    if not MIN_INDEXED_SCORE < min_score <= 100:
        raise ValueError(
            f"An indexed similarity join needs a minimum score above {MIN_INDEXED_SCORE}."
        )
    return (
        _CHUNK_LENGTH
        if min_score > 80
        else math.ceil(min_score / (100 - min_score)) - 1
    )


def _with_max_edits(probes: DataFrame, min_score: Column) -> DataFrame:
    """Add ``edits``, the maximum edit distance from the probe at which a key can still reach ``min_score``."""
    return probes.withColumn(
        "edits", floor(F.length("probe") * (100 - min_score) / min_score + 1e-9)
    )


def _hash_bitmask(tokens: Column) -> Column:
    """Hash a key's tokens into a 64-bit Bloom filter. An unset bit proves that a token is absent."""
    one = lit(1).cast("bigint")

    def set_token_bit(mask: Column, token: Column) -> Column:
        return mask.bitwiseOR(call_function("shiftleft", one, F.hash(token)))

    return aggregate(tokens, lit(0).cast("bigint"), set_token_bit).alias("mask")


def _extract_chunks(
    df: DataFrame, key_col: str, length: int, stride: int, by: Sequence[str]
) -> DataFrame:
    bigrams = regexp_extract_all(key_col, lit("(?=(..))"), 1)
    return (
        df.filter(col(key_col) != "")
        .select(
            "*",
            _id(key_col, by).alias("id"),
            F.length(key_col).alias("length"),
            _hash_bitmask(bigrams),
            _short_key_or_null(key_col),
        )
        .withColumn("padded", concat(key_col, lit("$" * length)).cast("binary"))
        .withColumn("start", explode(sequence(lit(1), "length", lit(stride))))
        .withColumn(
            "signature", xxhash64(*by, substring("padded", col("start"), length))
        )
        .drop(*by, key_col, "padded")
    )


def _build_chunk_search(
    probes: DataFrame, targets: DataFrame, min_score: float, by: Sequence[str] = ()
) -> _SignatureSearch:
    """Build a signature search that finds all pairs within edit distance ``probes.edits``.

    That many edits leave at least one of any ``edits + 1`` disjoint probe chunks intact and near its original position
    (Qin et al., "Efficient exact edit similarity query processing with the asymmetric signature scheme", 2011).
    """
    length = _chunk_length(min_score)
    probe_chunks = _extract_chunks(
        probes.select(*by, "probe", "edits"), "probe", length, length, by
    )
    return _SignatureSearch(
        probe_chunks.withColumn("seeker", lit("probe")),
        _extract_chunks(targets, "target", length, 1, by),
    )


def _build_word_searches(
    probes: DataFrame, targets: DataFrame
) -> list[_SignatureSearch]:
    """Build signature searches that find all pairs where one key's words are a subset of the other's.

    The superset must contain the subset's rarest word pair, and pairs are selective even when every word is common.
    Each word is also paired with itself to support single-word keys.
    """
    sides = {"probe": probes.select("probe"), "target": targets}
    words = col("words")
    has_few_words = size("words") <= _MAX_PAIRED_WORDS

    def hash_word_pairs(word: Column, index: Column) -> Column:
        return transform(
            F.slice(words, index + 1, _MAX_PAIRED_WORDS),
            lambda other: xxhash64(word, other),
        )

    pair_hashes = when(has_few_words, flatten(transform(words, hash_word_pairs)))
    word_hashes = transform(words, lambda word: xxhash64(word))

    def build_signatures(
        key_col: str, query_side: str, include_single_words: Column
    ) -> DataFrame:
        return (
            sides[key_col]
            .filter(col(key_col) != "")
            .withColumns(
                {
                    "seeker": lit(query_side),
                    "edits": lit(0),
                    "words": sort_array(word_set(key_col)),
                }
            )
            .select(
                "*",
                _id(key_col).alias("id"),
                _hash_bitmask(words),
                _short_key_or_null(key_col),
            )
            .select(
                "*",
                posexplode(
                    array(pair_hashes, when(include_single_words, word_hashes))
                ).alias("part", "signs"),
            )
            .withColumn("sign", explode("signs"))
            .withColumn("signature", xxhash64("seeker", "sign"))
            .drop(key_col, "words", "signs", "sign")
        )

    return [
        _SignatureSearch(
            build_signatures(subset, subset, lit(True)),
            build_signatures(superset, subset, ~has_few_words),
        )
        for subset, superset in permutations(sides)
    ]


def _find_signature_candidates(*searches: _SignatureSearch) -> DataFrame:
    """Generate candidate pairs for all searches in one join, using each query key's ``edits + 1`` rarest signatures.

    Returns ``probe_id``, ``target_id``, ``probe`` and ``target`` (null for long keys), and the target's ``place``.
    """
    query_df = searches[0].sought.withColumn("part", lit(-1))
    index_df = searches[0].offered
    for search in searches[1:]:
        query_df = query_df.unionByName(search.sought, allowMissingColumns=True)
        index_df = index_df.unionByName(search.offered, allowMissingColumns=True)

    def build_key_struct(signatures: DataFrame) -> Column:
        tie_breaker = (
            col("place") if "place" in signatures.columns else lit(None).cast("bigint")
        )
        return struct("id", "text", tie_breaker.alias("place"))

    postings = index_df.select(
        "signature", build_key_struct(index_df), "start", "length", "mask"
    )
    postings = postings.toDF(
        "signature", "found", "found_start", "found_length", "found_mask"
    )
    rarity_window = Window.partitionBy("seeker", "part", "id").orderBy(
        asc_nulls_first("count"), "signature", "start"
    )
    # Spark estimates the size of exploded rows from their source, so without merge hints it could broadcast signatures.
    rarest_signatures = (
        query_df.join(
            postings.groupBy("signature").count().hint("merge"), "signature", "left"
        )
        .withColumn("rarity", row_number().over(rarity_window))
        .filter((col("rarity") <= col("edits") + 1) & isnotnull("count"))
    )
    shift = col("found_start") - col("start")
    min_edits = F.abs(shift) + F.abs(col("found_length") - col("length") - shift)
    # Each edit removes at most two bigrams, and word searches allow no edits.
    passes_mask_filter = bit_count(
        col("mask").bitwiseAND(bitwise_not("found_mask"))
    ) <= 2 * col("edits")
    probe = when(col("seeker") == "probe", build_key_struct(query_df)).otherwise(
        col("found")
    )
    target = when(col("seeker") == "probe", col("found")).otherwise(
        build_key_struct(query_df)
    )
    return (
        rarest_signatures.join(postings.hint("merge"), "signature")
        .filter(passes_mask_filter & (isnull("start") | (min_edits <= col("edits"))))
        .select(probe.id, target.id, probe.text, target.text, target.place)
        .toDF("probe_id", "target_id", "probe", "target", "place")
    )


def _has_long_key() -> Column:
    return isnull("probe") | isnull("target")


def _find_deletion_candidates(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find pairs that are equal after deleting at most one character from each, covering one edit or transposition."""

    def build_deletion_signatures(df: DataFrame, key_col: str) -> DataFrame:
        return (
            df.filter(F.length(key_col).between(1, _MAX_SHORT_KEY_LENGTH))
            .select(
                key_col, explode(sequence(lit(1), F.length(key_col) + 1)).alias("place")
            )
            .select(
                _id(key_col).alias(f"{key_col}_id"),
                xxhash64(overlay(key_col, lit(""), "place", 1)).alias("signature"),
            )
        )

    return (
        build_deletion_signatures(probes, "probe")
        .join(build_deletion_signatures(targets, "target").hint("merge"), "signature")
        .drop("signature")
    )


def _with_keys(
    candidates: DataFrame, probes: DataFrame, targets: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    return (
        candidates.select("probe_id", "target_id")
        .distinct()
        .join(
            targets.select("target", _id("target", by).alias("target_id")), "target_id"
        )
        .join(
            probes.select(*by, "probe", _id("probe", by).alias("probe_id")), "probe_id"
        )
        .select(*by, "probe", "target")
    )


def _score_candidates(
    candidates: DataFrame, probes: DataFrame, targets: DataFrame, min_score: float
) -> DataFrame:
    pairs = _with_keys(candidates, probes, targets).filter(
        meets_score_threshold("probe", "target", min_score)
    )
    return pairs.withColumn("score", name_score("probe", "target"))


def find_edit_distance_links(
    keys: DataFrame, min_score: float, by: Sequence[str] = ()
) -> DataFrame:
    """Find pairs of distinct ``key`` values within each ``by`` group that reach ``min_score`` on edit distance alone."""
    probes = keys.withColumnRenamed("key", "probe")
    targets = keys.withColumnRenamed("key", "target")
    search = _build_chunk_search(
        _with_max_edits(probes, lit(min_score)), targets, min_score, by
    )
    is_match = meets_edit_threshold("probe", "target", min_score)
    candidates = _find_signature_candidates(search).filter(
        col("probe_id") < col("target_id")
    )
    return _with_keys(
        candidates.filter(_has_long_key() | is_match), probes, targets, by
    ).filter(is_match)


def find_similar_pairs(
    probes: DataFrame, targets: DataFrame, min_score: float
) -> DataFrame:
    """Return all pairs with a ``score`` of at least ``min_score``."""
    chunk_search = _build_chunk_search(
        _with_max_edits(probes, lit(min_score)), targets, min_score
    )
    candidates = _find_signature_candidates(
        chunk_search, *_build_word_searches(probes, targets)
    )
    filtered_candidates = candidates.filter(
        _has_long_key() | meets_score_threshold("probe", "target", min_score)
    )
    return _score_candidates(filtered_candidates, probes, targets, min_score)


def find_best_matches(
    probes: DataFrame, targets: DataFrame, min_score: float
) -> DataFrame:
    """Return each probe's best target, if it scores at least ``min_score``. Ties go to the lowest ``place``.

    Most misspellings are one typo from their target, so a highly selective join finds those first. The wider search
    then looks only for targets that could tie or beat the current best, and each task emits one match per probe.
    """
    typo_matches = _score_candidates(
        _find_deletion_candidates(probes, targets), probes, targets, min_score
    )
    initial_matches = materialise(probes.join(typo_matches, "probe", "left"))
    probe_thresholds = initial_matches.groupBy("probe").agg(
        coalesce(F.max("score"), lit(float(min_score))).alias("score")
    )
    edits_searched = when(F.length("probe") < _MAX_SHORT_KEY_LENGTH, 1).otherwise(-1)
    remaining_probes = _with_max_edits(probe_thresholds, col("score")).filter(
        col("edits") > edits_searched
    )
    candidates = _find_signature_candidates(
        _build_chunk_search(remaining_probes, targets, min_score),
        *_build_word_searches(
            probe_thresholds.filter(col("score") <= NESTED_WORDS_SCORE), targets
        ),
    )
    top_candidates = (
        candidates.filter(
            _has_long_key() | meets_score_threshold("probe", "target", min_score)
        )
        .groupBy(
            "probe_id", when(_has_long_key(), col("target_id")).alias("unverified")
        )
        .agg(
            F.min(
                struct(-name_score("probe", "target"), "place", "target_id")
            ).target_id.alias("target_id")
        )
    )
    pairs = initial_matches.filter(isnotnull("target")).unionByName(
        _score_candidates(top_candidates, probes, targets, min_score)
    )
    best_matches = get_top_rows(
        pairs.join(targets, "target"), ["probe"], [desc("score"), col("place")], 1
    )
    return best_matches.select("probe", "target", "score")
