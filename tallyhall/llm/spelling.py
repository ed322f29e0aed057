"""Group spelling variants using an asymmetric q-chunk similarity join (Qin, Wang, Lu, Xiao and Lin, 2011).

One word of a pair is split into two disjoint chunks (its halves) and the other into positional q-grams. A single edit
leaves one chunk intact and shifts it by at most one position, so candidate pairs are found by joining q-grams to chunks
within that shift. The word lengths determine the shift, so only q-grams that can match a chunk are generated. Every
candidate pair is then verified.

A very frequent chunk, such as a common suffix, is a hot key that would pair all of its words. Since the edit must be in
the rest of the word, that remainder is split recursively until few words share a join key or only one letter remains.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_size,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    shiftright,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tallyhall.functions.text import ascii_lower
from tallyhall.operators.skew import broadcast_or_salted_join
from tallyhall.workspace import (
    materialise,
    materialise_with_aggregates,
    repartition_small_scan,
    temporary_stages,
)

# ASCII letters and the upper quarter of Latin-1.
LETTERS = "A-Za-zÀ-ÿ"
_LONG_WORD_BYTES = 100
# A key with few chunk entries is still split if its total row count exceeds this multiple of ``SpellingConfig.crowd``.
_LOAD_PER_OWNER = 16


@dataclass(frozen=True)
class SpellingConfig:
    """Settings for building the vocabulary and detecting spelling variants.

    A word is a maximal run of ``letters``, with A-Z lowercased, that has at least ``min_length`` code points and occurs
    at least ``min_count`` times. Its preferred form must be at least ``form_ratio`` times as frequent. Chunks shared by
    more than ``crowd`` words are split further to limit skew, which never changes the result.
    """

    letters: str = LETTERS
    min_length: int = 5
    min_count: int = 3
    form_ratio: float = 2
    crowd: int = 64

    def __post_init__(self) -> None:
        if self.min_length < 2 or self.form_ratio <= 1:
            raise ValueError(
                f"A word needs two chunks, and a form must be more frequent than its variant: {self}"
            )


def extract_word_occurrences(
    docs: DataFrame, spelling: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Return one (``doc_id``, ``word``) row per occurrence of a word that meets the minimum length. Does not shuffle.

    Texts are tokenised in full. Null or empty texts produce no rows, duplicate input rows produce duplicate words, and
    other columns are ignored.
    """
    tokens = regexp_extract_all(
        "text", lit(f"[{spelling.letters}]{{{spelling.min_length},}}"), 0
    )
    # Spark's lower() is much faster than translate() on ASCII, and most words are ASCII.
    lowercased = when(octet_length("run") == F.length("run"), lower("run")).otherwise(
        ascii_lower("run")
    )
    return docs.select("doc_id", explode(tokens).alias("run")).select(
        "doc_id", lowercased.alias("word")
    )


# --- Similarity join ---


def _build_index_entries(vocabulary: DataFrame) -> DataFrame:
    """Expand each word into one chunk entry (``owns``) and three q-gram entries for words ``shift`` letters shorter.

    ``start`` and ``end`` delimit the unmatched span of the chunk-side word, which is initially the whole word.
    """
    roles = [(True, 0), (False, -1), (False, 0), (False, 1)]
    role = inline(
        array(
            *(
                struct(lit(is_chunk).alias("owns"), lit(shift).alias("shift"))
                for is_chunk, shift in roles
            )
        )
    )
    entries = vocabulary.select("word", "n", role)
    return entries.withColumns(
        {"start": lit(0), "end": F.length("word") - col("shift")}
    )


def _bisect_entries(entries: DataFrame) -> DataFrame:
    """Split each entry's unmatched span in two, emitting one row per half keyed by a hash of the text outside it."""
    midpoint = shiftright(col("start") + col("end"), 1)
    halves = array(
        struct("start", midpoint.alias("end")), struct(midpoint.alias("start"), "end")
    )
    prefix = F.left("word", "start")
    suffix = substr("word", col("end") + col("shift") + 1)
    join_key = xxhash64(F.length("word") - col("shift"), "start", "end", prefix, suffix)
    return entries.select("word", "n", "owns", "shift", inline(halves)).withColumn(
        "key", join_key
    )


def _build_keyed_entries(vocabulary: DataFrame, hot_key_threshold: int) -> DataFrame:
    """Assign join keys to chunks and q-grams, splitting hot keys until they are small or leave one letter unmatched."""
    entries = _bisect_entries(_build_index_entries(vocabulary))
    completed = []
    while True:
        is_splittable = col("end") - col("start") > 1
        by_key = entries.filter(is_splittable).groupBy("key")
        key_counts = by_key.agg(
            count_if("owns").alias("owners"), count("*").alias("load")
        )
        is_hot_key = (col("owners") > hot_key_threshold) | (
            col("load") > _LOAD_PER_OWNER * hot_key_threshold
        )
        hot_keys, stats = materialise_with_aggregates(
            key_counts.filter(is_hot_key).drop("owners"), keys=count("*")
        )
        if not stats["keys"]:
            return reduce(DataFrame.unionByName, completed, entries)
        joined = materialise(
            broadcast_or_salted_join(
                entries, hot_keys, ["key"], "word", "left", hot_keys
            )
        )
        needs_split = isnotnull("load") & is_splittable
        completed.append(joined.filter(~needs_split).drop("load"))
        entries = _bisect_entries(joined.filter(needs_split))


def _is_one_edit_apart(word: Column, other: Column) -> Column:
    """Check for an edit distance of 1. Levenshtein is quadratic, so long words compare suffixes after the first mismatch."""
    char_matches = zip_with(
        split(word, ""), split(other, ""), lambda left, right: left.eqNullSafe(right)
    )
    first_mismatch = array_position(char_matches, False)
    length = F.length(word)
    other_length = F.length(other)
    suffix_length = (greatest(length, other_length) - first_mismatch).cast("int")
    suffix_check = (F.abs(length - other_length) <= 1) & (
        F.right(word, suffix_length) == F.right(other, suffix_length)
    )
    levenshtein_check = call_function("levenshtein", word, other, lit(1)) == 1
    return (word != other) & when(
        octet_length(word) <= _LONG_WORD_BYTES, levenshtein_check
    ).otherwise(suffix_check)


def find_similar_words(
    vocabulary: DataFrame, hot_key_threshold: int = SpellingConfig.crowd
) -> DataFrame:
    """Return each ``word`` that has neighbours at edit distance 1, with those neighbours in the array ``near``.

    ``vocabulary`` holds distinct words and their counts ``n``. Neighbours differ by exactly one inserted, deleted or
    substituted code point, so the array size is bounded by the word length and the alphabet size.
    """
    entries = _build_keyed_entries(vocabulary, hot_key_threshold)
    chunks = (
        entries.filter(col("owns"))
        .groupBy("key")
        .agg(collect_list(struct("word", "n")).alias("owners"))
    )
    return (
        entries.filter(~col("owns"))
        .select("key", "word")
        .join(chunks.hint("shuffle_hash"), "key")
        .select("word", explode("owners").alias("owner"))
        .filter(_is_one_edit_apart(col("word"), col("owner.word")))
        .groupBy("word")
        .agg(collect_set("owner").alias("near"))
    )


# --- Preferred forms and roots ---


def _with_roots(words: DataFrame) -> DataFrame:
    """Resolve each ``form`` chain to its ``root`` by pointer doubling. Counts rise along a chain, so it converges fast."""
    chains = words.filter(isnotnull("form")).select(
        "word", col("form").alias("root"), lit(True).alias("moved")
    )
    while True:
        next_hops = chains.select(
            col("word").alias("root"), col("root").alias("further")
        )
        updated = broadcast_or_salted_join(
            chains.filter(col("moved")), next_hops, ["root"], "word", "left"
        )
        updated = updated.select(
            "word", coalesce("further", "root"), isnotnull("further")
        )
        chains, stats = materialise_with_aggregates(
            chains.filter(~col("moved")).union(updated), moved=count_if("moved")
        )
        if not stats["moved"]:
            return words.join(chains.drop("moved"), "word", "left").withColumn(
                "root", coalesce("root", "word")
            )


def group_variants(
    occurrences: DataFrame, spelling: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Group spelling variants, returning ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` per word.

    The input has one row per occurrence of a ``word``. A word's preferred ``form`` is its most frequent neighbour at
    edit distance 1, with ties broken by code point order. If no neighbour is frequent enough, ``form`` and ``form_n``
    are null. The ``root`` is the end of the chain of forms and identifies the group.

    Null, short and rare words are filtered out, and words of any length are compared in full. Duplicate rows are all
    counted. Other columns are ignored, and empty input gives an empty result.
    """
    with temporary_stages(occurrences.sparkSession, free_shuffles=True) as keep_result:
        counts = occurrences.groupBy("word").agg(count("*").alias("n"))
        meets_thresholds = (
            when(col("n") >= spelling.min_count, F.length("word"))
            >= spelling.min_length
        )
        vocabulary = materialise(counts.filter(meets_thresholds))

        def build_sort_key(neighbour: Column) -> Column:
            return struct(-neighbour["n"], neighbour.alias("near"))

        top_neighbour = array_min(transform("near", build_sort_key))["near"]
        form = when(col("best.n") >= spelling.form_ratio * col("n"), col("best"))
        words = materialise(
            vocabulary.join(
                find_similar_words(
                    repartition_small_scan(vocabulary, "word"), spelling.crowd
                ),
                "word",
                "left",
            )
            .select(
                "word",
                "n",
                zeroifnull(array_size("near")).cast("bigint").alias("n_near"),
                top_neighbour.alias("best"),
            )
            .select(
                "word",
                "n",
                "n_near",
                form["word"].alias("form"),
                form["n"].alias("form_n"),
            )
        )
        return keep_result(
            _with_roots(words).select("word", "form", "root", "n", "n_near", "form_n")
        )


# --- Jobs ---


def write_spelling_variants(
    spark: SparkSession,
    data_dir: str,
    path: str,
    spelling: SpellingConfig = SpellingConfig(),
) -> None:
    """Write the corpus vocabulary to a new table, with each word's preferred form and root."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    group_variants(
        extract_word_occurrences(repartition_small_scan(docs, "doc_id"), spelling),
        spelling,
    ).write.parquet(path)
