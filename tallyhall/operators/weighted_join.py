"""Exact similarity join of two large sets of match keys on weighted score, using an inverted index of word trigrams.

The score compares keys verbatim, with their words sorted, by their shared words and by substrings. The trigrams of a
key's space-padded words do not depend on word order, and an edit changes only the trigrams that overlap it. So when a
pair meets a high threshold, at most ``allowance`` trigrams of one key are missing from the other, and at least one of
its ``allowance + 1`` rarest trigrams is shared (Gravano et al., 2001; Chaudhuri, Ganti and Kaushik, 2006).

Each key therefore looks up only its rarest trigrams in the other side's index (prefix filtering). Matches are pruned
with length, trigram count and letter count bounds using bitmasks, and only the remaining pairs are shuffled and scored.
"""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    arrow_udf,
    bit_count,
    bitwise_not,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    pmod,
    regexp_extract_all,
    replace,
    row_number,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhall.functions import once
from tallyhall.functions.similarity import (
    ALPHABET,
    FAR_LONGER,
    MUCH_LONGER,
    PARTIAL,
    REARRANGED,
    SLACK,
    weighted_score,
    word_set,
)
from tallyhall.operators.skew import broadcast_or_salted_join
from tallyhall.workspace import materialise, get_parallelism

# Keys of dissimilar length get this score from a single shared word, so only higher thresholds are supported.
SHARED_WORD_SCORE = REARRANGED * PARTIAL / 100
_NUM_TRIGRAM_MASKS = 4
_NUM_LETTER_MASKS = 4
_POSTINGS_PER_BLOCK = 1000


class WeightedJoinResult(NamedTuple):
    """The ``pairs`` found through the index, and each side's keys that are too short or repetitive for index lookup.

    Every pair that meets the threshold is either in ``pairs`` or includes one of these keys.
    """

    pairs: DataFrame
    loose_probes: DataFrame
    loose_targets: DataFrame


def _bitmask(bits: Column) -> Column:
    """Build a 64-bit mask with the given bit positions set, ignoring nulls."""

    def set_bit(mask: Column, bit: Column) -> Column:
        return mask.bitwiseOR(call_function("shiftleft", lit(1).cast("bigint"), bit))

    return aggregate(array_compact(bits), lit(0).cast("bigint"), set_bit)


def _max_missing_trigrams(min_score: float) -> dict[str, Column]:
    """Return how many of a key's trigrams can be missing from the other key in a verbatim, reordered or partial match.

    A deletion changes three trigrams and an insertion two. The shorter key needs at least as many insertions as
    deletions. In a partial match it needs equally many, and also loses its first and last trigrams.
    """

    def edit_budget(weight: int) -> Column:
        return (1 - min_score / weight) * length("key") + SLACK

    def full_match_allowance(weight: int) -> Column:
        budget = edit_budget(weight)
        ratio = min_score / weight

        def count_lost(deletions: Column) -> Column:
            return 3 * deletions + 2 * floor(
                (2 * budget - (2 - ratio) * deletions) / ratio
            )

        return when(
            budget >= 0,
            array_max(transform(sequence(lit(0), floor(budget)), count_lost)),
        ).otherwise(-1)

    return {
        "as_typed": full_match_allowance(100),
        "rearranged": full_match_allowance(REARRANGED),
        "inside": 5 * floor(edit_budget(PARTIAL)) + 2,
    }


def _extract_trigrams(key: Column | str) -> Column:
    return array_distinct(
        regexp_extract_all(concat(lit(" "), key, lit(" ")), lit("(?=(.[^ ].))"), 1)
    )


def _build_key_features(keys: DataFrame, min_score: float) -> DataFrame:
    """Return each key's distinct trigrams as ``grams``, and the features used for pruning as an ``entry`` struct."""
    allowances = _max_missing_trigrams(min_score)
    letter_counts = transform(
        lit(list(ALPHABET)),
        lambda letter: length("key") - length(replace("key", letter)),
    )
    masked_letter_count = aggregate(
        "counts", lit(0), lambda acc, count: acc + least(count, lit(_NUM_LETTER_MASKS))
    )

    def trigram_mask(mask_index: int) -> Column:
        bit_positions = transform(
            "grams", lambda gram: pmod(F.hash(gram), lit(64 * _NUM_TRIGRAM_MASKS))
        )
        return _bitmask(
            F.filter(bit_positions, lambda bit: shiftright(bit, 6) == mask_index)
        ).alias(f"grams_{mask_index}")

    def letter_mask(level: int) -> Column:
        bit_positions = transform(
            "counts", lambda count, letter_index: when(count > level, letter_index)
        )
        return _bitmask(bit_positions).alias(f"letters_{level}")

    entry = struct(
        "key",
        length("key").alias("length"),
        length(array_join(word_set("key"), " ")).alias("distinct_length"),
        *allowances,
        greatest(*allowances).alias("allowance"),
        *map(trigram_mask, range(_NUM_TRIGRAM_MASKS)),
        *map(letter_mask, range(_NUM_LETTER_MASKS)),
        (length("key") - masked_letter_count).alias("more_letters"),
    )
    features = (
        keys.filter(col("key") != "")
        .withColumn("grams", once(_extract_trigrams("key")))
        .withColumn("counts", once(letter_counts))
    )
    return features.withColumns(allowances).select(
        "is_probe", "grams", entry.alias("entry")
    )


def _may_reach_min_score(query: Column, posting: Column, min_score: float) -> Column:
    """Check whether length, letter and trigram bounds allow the pair to reach ``min_score``. Cheap checks run first."""
    shared_letters = least(query.more_letters, posting.more_letters) + SLACK
    for level in range(_NUM_LETTER_MASKS):
        shared_letters += bit_count(
            query[f"letters_{level}"].bitwiseAND(posting[f"letters_{level}"])
        )
    min_missing = lit(0)
    for mask_index in range(_NUM_TRIGRAM_MASKS):
        min_missing += bit_count(
            query[f"grams_{mask_index}"].bitwiseAND(
                bitwise_not(posting[f"grams_{mask_index}"])
            )
        )

    min_length = least(query["length"], posting["length"])
    max_length = greatest(query["length"], posting["length"])
    max_edits = ((1 - min_score / 100) * (min_length + max_length) + SLACK).cast("int")
    within_max_edits = (
        call_function("levenshtein", query.key, posting.key, max_edits) >= 0
    )
    verbatim_limit = when(
        (shared_letters >= min_score / 200 * (min_length + max_length))
        & within_max_edits,
        query.as_typed,
    )
    min_distinct_length = least(query.distinct_length, posting.distinct_length)
    reordered_limit = when(
        shared_letters
        >= min_score / (2 * REARRANGED - min_score) * min_distinct_length,
        query.rearranged,
    )
    partial_limit = when(
        (max_length <= FAR_LONGER * min_length)
        & (shared_letters >= min_score / PARTIAL * min_length),
        query.inside,
    )
    max_missing = when(
        max_length < MUCH_LONGER * min_length, greatest(verbatim_limit, reordered_limit)
    ).otherwise(partial_limit)
    exact_missing = size(
        array_except(_extract_trigrams(query.key), _extract_trigrams(posting.key))
    )
    return when(
        min_missing <= query.allowance,
        when(min_missing <= max_missing, exact_missing <= max_missing),
    )


def find_candidate_pairs(features: DataFrame, min_score: float) -> DataFrame:
    """Return the distinct ``probe`` and ``target`` pairs that match in the index and pass all pruning bounds.

    Posting lists are split into blocks and their lookups are salted, so a common trigram does not become a hot key.
    """
    postings = features.select("is_probe", "entry", explode("grams").alias("gram"))
    index_keys = ["gram", "is_probe"]
    frequencies = materialise(
        postings.groupBy(*index_keys).agg(F.count("*").alias("holders"))
    )
    num_blocks = ceil(col("holders") / _POSTINGS_PER_BLOCK)
    index = (
        broadcast_or_salted_join(
            postings, frequencies, index_keys, "entry.key", demand=frequencies
        )
        .groupBy(
            *index_keys,
            pmod(xxhash64(lit("block"), "entry.key"), num_blocks).alias("block"),
        )
        .agg(collect_list("entry").alias("postings"))
    )
    query_trigrams = broadcast_or_salted_join(
        postings.withColumn("is_probe", ~col("is_probe")),
        frequencies,
        index_keys,
        "entry.key",
        "left",
    )
    rarity_rank = row_number().over(
        Window.partitionBy("is_probe", "entry.key").orderBy("holders", "gram")
    )
    lookups = materialise(
        query_trigrams.withColumn("rarity", rarity_rank)
        .filter((col("rarity") <= col("entry.allowance") + 1) & isnotnull("holders"))
        .select(
            *index_keys,
            "entry",
            explode(sequence(lit(0), num_blocks - 1)).alias("block"),
        )
    )
    query_key = col("entry.key")
    posting_key = col("posting.key")
    return (
        broadcast_or_salted_join(lookups, index, [*index_keys, "block"], "entry.key")
        .select("is_probe", "entry", explode("postings").alias("posting"))
        .filter(_may_reach_min_score(col("entry"), col("posting"), min_score))
        .select(
            when(col("is_probe"), posting_key).otherwise(query_key).alias("probe"),
            when(col("is_probe"), query_key).otherwise(posting_key).alias("target"),
        )
        .distinct()
    )


def _score_pairs(probes: pa.Array, targets: pa.Array) -> pa.Array:
    return pa.array(
        map(weighted_score, probes.to_pylist(), targets.to_pylist()), pa.float64()
    )


def build_join_features(
    probes: DataFrame, targets: DataFrame, min_score: float
) -> DataFrame:
    """Build one feature table from the distinct ``key`` values of both sides, as input to ``find_candidate_pairs``."""
    if not SHARED_WORD_SCORE < min_score <= 100:
        raise ValueError(
            f"The index serves cutoffs above {SHARED_WORD_SCORE} and up to 100."
        )
    all_keys = probes.select("key", lit(True).alias("is_probe")).union(
        targets.select("key", lit(False))
    )
    return materialise(
        _build_key_features(
            all_keys.distinct().repartition(get_parallelism(probes.sparkSession)),
            min_score,
        )
    )


def weighted_join(
    probes: DataFrame, targets: DataFrame, min_score: float
) -> WeightedJoinResult:
    """Join two tables on the similarity of their ``key`` columns. Each pair has a ``probe``, ``target`` and ``score``."""
    features = build_join_features(probes, targets, min_score)
    # Pairs are small but expensive to score, so repartition explicitly to stop AQE from coalescing them by size.
    candidates = find_candidate_pairs(features, min_score).repartition(
        get_parallelism(probes.sparkSession), "probe", "target"
    )
    scored = candidates.withColumn(
        "score", once(arrow_udf(_score_pairs, "double")("probe", "target"))
    )
    unsearchable_keys = features.filter(size("grams") <= col("entry.allowance"))
    return WeightedJoinResult(
        scored.filter(col("score") >= min_score),
        unsearchable_keys.filter(col("is_probe")).select("entry.key"),
        unsearchable_keys.filter(~col("is_probe")).select("entry.key"),
    )
