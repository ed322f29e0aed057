"""Quality filtering by importance resampling (Xie, Santurkar, Ma and Liang, 2023).

Two hashed bag-of-n-grams models are fitted: a target model on the documents labelled good, and a raw model on the whole
corpus. A document's weight is its likelihood ratio. Adding Gumbel noise to the log weights and taking the top k samples
k documents without replacement, in proportion to their weights. Only the k-th value is needed, so there is no global
sort and no text is shuffled.

The features are unigrams and bigrams of both words and word shapes (``Aa,`` for ``Hello,``; a word that repeats the
previous one gets a distinct shape). Shapes generalise to words and languages absent from the labelled documents.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    floor,
    lit,
    log,
    make_valid_utf8,
    struct,
)

from tallyhall.llm.batches import (
    HASH_MULTIPLIER,
    Batches,
    TokenisedTexts,
    changes,
    hash_strings,
    split_words,
    slice_text_batches,
)
from tallyhall.llm.rows import sample_labels, uniform
from tallyhall.workspace import (
    materialise_with_aggregates,
    repartition_small_scan,
    temporary_stages,
)

# Word unigrams, word bigrams, shape unigrams and shape bigrams each have their own table of hash buckets.
_NUM_NGRAM_TYPES = 4
_PSEUDO_COUNT = 5
# Share of the raw model interpolated into the target model, which bounds the penalty from any single n-gram.
_RAW_SHARE = 0.02
# Added to each text's word count to shrink the weights of very short texts towards 1.
_NEUTRAL_WORDS = 4
_NUM_BINS = 4096


@dataclass(frozen=True)
class ResamplingConfig:
    """Settings for document weighting and sample size.

    Weights are normalised to a passage of ``passage_words`` words to avoid length bias. ``sample_size`` is k. It
    defaults to the number of documents at least as likely under the target model as under the raw one, within
    ``tolerance`` nats per n-gram, so a clean corpus is kept in full. The target model is fitted on the good documents
    among at most ``max_labelled`` labelled ones; the raw model is fitted on every document.
    """

    sample_size: int | None = None
    tolerance: float = 0.25
    passage_words: int = 128
    bucket_bits: int = 13
    max_labelled: int = 200_000
    seed: int = 0


def _hash_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    partial_shapes = pc.replace_substring_regex(
        vocabulary, r"[\p{Ll}\p{Lo}\pM]+", "a"
    ).dictionary_encode()
    shapes = pc.replace_substring_regex(
        pc.replace_substring_regex(partial_shapes.dictionary, r"\p{Lu}+", "A"),
        r"\pN+",
        "0",
    )
    return hash_strings(shapes)[partial_shapes.indices.to_numpy()]


def _compute_ngram_buckets(words: TokenisedTexts, bits: int) -> Iterator[np.ndarray]:
    """For each n-gram type, yield the hash bucket of the n-gram ending at each word."""
    is_first_word = changes(words.owners)
    is_repeat = ~(changes(words.codes) | is_first_word)
    for unigrams in (
        hash_strings(words.vocabulary)[words.codes],
        _hash_word_shapes(words.vocabulary)[words.codes] + is_repeat,
    ):
        previous = np.roll(unigrams, 1)
        previous[is_first_word] = 1
        for ngrams in (unigrams, previous * HASH_MULTIPLIER + unigrams):
            yield ((ngrams * HASH_MULTIPLIER) >> (64 - bits)).view(np.int64)


def _count_ngrams(batches: Batches, bits: int) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros((2, _NUM_NGRAM_TYPES, 1 << bits), np.int64)
    for batch in slice_text_batches(batches):
        words = split_words(batch["text"])
        is_target = batch["is_target"].to_numpy(zero_copy_only=False)[words.owners]
        for ngram_type, buckets in enumerate(_compute_ngram_buckets(words, bits)):
            raw[ngram_type] += np.bincount(buckets, minlength=1 << bits)
            target[ngram_type] += np.bincount(buckets[is_target], minlength=1 << bits)
    used_buckets = np.flatnonzero(raw)
    yield pa.record_batch(
        {
            "bucket": used_buckets,
            "raw": raw.ravel()[used_buckets],
            "target": target.ravel()[used_buckets],
        }
    )


def _compute_log_ratios(
    docs: DataFrame, labels: DataFrame, settings: ResamplingConfig
) -> np.ndarray:
    """Return the target-to-raw log probability ratio per n-gram type and bucket. Collects one row per bucket."""
    texts = docs.select(
        "doc_id", make_valid_utf8(coalesce("text", lit(""))).alias("text")
    )
    with_labels = texts.join(
        sample_labels(labels, "quality", settings.max_labelled), "doc_id", "left"
    )
    counts = (
        with_labels.select("text", col("label").eqNullSafe(1).alias("is_target"))
        .mapInArrow(
            partial(_count_ngrams, bits=settings.bucket_bits),
            "bucket bigint, raw bigint, target bigint",
        )
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    buckets, raw, target = (column.to_numpy() for column in counts.columns)
    expected = raw * (target.sum() / max(raw.sum(), 1))
    ratios = np.ones(_NUM_NGRAM_TYPES << settings.bucket_bits)
    ratios[buckets] = (target + _PSEUDO_COUNT) / (expected + _PSEUDO_COUNT)
    return np.log((1 - _RAW_SHARE) * ratios + _RAW_SHARE).reshape(_NUM_NGRAM_TYPES, -1)


def _log_weight(log_ratios: np.ndarray, settings: ResamplingConfig) -> Column:
    """Return the log weight of the full ``text``, normalised to the passage length, or null if it has no words."""

    def compute_log_weights(texts: pa.Array) -> pa.Array:
        weights = [pa.array([], pa.float64())]
        for batch in slice_text_batches([pa.record_batch({"text": texts})]):
            words = split_words(batch["text"])
            ratios = (
                table[buckets]
                for table, buckets in zip(
                    log_ratios, _compute_ngram_buckets(words, settings.bucket_bits)
                )
            )
            mean_log_ratio = words.totals(sum(ratios)) / (words.counts + _NEUTRAL_WORDS)
            weights.append(
                pa.array(
                    mean_log_ratio * settings.passage_words, mask=words.counts == 0
                )
            )
        return pa.concat_arrays(weights)

    return arrow_udf(compute_log_weights, "double")(
        make_valid_utf8(coalesce("text", lit("")))
    )


def _gumbel_noise(seed: int) -> Column:
    return -log(-log(uniform(struct("doc_id", "text"), seed)))


def _gumbel_top_k(
    docs: DataFrame, log_weight: Column, settings: ResamplingConfig
) -> tuple[DataFrame, float]:
    """Return each row's ``log_weight`` and Gumbel-perturbed ``priority``, and the k-th largest priority.

    This threshold is found exactly, by repeatedly narrowing a histogram of the priorities to the bin that contains it.
    """
    weighted = docs.select(
        "doc_id",
        log_weight.alias("log_weight"),
        _gumbel_noise(settings.seed).alias("noise"),
    )
    priority = col("priority")
    scores, stats = materialise_with_aggregates(
        weighted.withColumn("priority", col("log_weight") + col("noise")).drop("noise"),
        plausible=count_if(
            col("log_weight")
            >= -settings.tolerance * _NUM_NGRAM_TYPES * settings.passage_words
        ),
        low=F.min(priority),
        high=F.max(priority),
    )
    remaining = (
        stats["plausible"] if settings.sample_size is None else settings.sample_size
    )
    low, high = stats["low"], stats["high"]
    if remaining < 1 or low is None:
        return scores, math.inf
    while low < high:
        bins = scores.filter(priority.between(low, high)).groupBy(
            floor((priority - low) / (high - low) * _NUM_BINS)
        )
        for _, low, high, count in sorted(
            bins.agg(F.min(priority), F.max(priority), F.count("*")).collect()
        )[::-1]:
            if remaining <= count:
                break
            remaining -= count
        else:
            break
    return scores, low


def resample_by_importance(
    docs: DataFrame, labels: DataFrame, settings: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``log_weight``, sampling ``priority`` and ``kept`` flag.

    The target set is the documents whose ``quality`` in ``labels`` is 1; if it is empty, all weights are equal. A null,
    empty or blank text has a null weight and is never kept. Texts are not truncated. The noise depends only on id, text
    and seed, so results are deterministic and null ids are sampled like any other. Only duplicate rows tie: they are
    sampled together, even if that exceeds k. Other columns are ignored, and an empty input gives an empty result.
    """
    scores, threshold = _gumbel_top_k(
        docs,
        _log_weight(_compute_log_ratios(docs, labels, settings), settings),
        settings,
    )
    return scores.withColumn("kept", coalesce(col("priority") >= threshold, lit(False)))


def filter_by_importance(
    docs: DataFrame, labels: DataFrame, settings: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return the rows that ``resample_by_importance`` would keep, with all their columns.

    Recomputing the weights in the filter is cheaper than shuffling the corpus to join it to the stored weights.
    """
    with temporary_stages(docs.sparkSession):
        log_weight = _log_weight(_compute_log_ratios(docs, labels, settings), settings)
        _, threshold = _gumbel_top_k(docs, log_weight, settings)
    return docs.filter(log_weight + _gumbel_noise(settings.seed) >= threshold)


# --- Jobs ---


def run_quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether it is sampled, targeting the documents labelled good."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return resample_by_importance(repartition_small_scan(docs, "doc_id"), labels)


def write_resampled(
    spark: SparkSession,
    data_dir: str,
    path: str,
    settings: ResamplingConfig = ResamplingConfig(),
) -> None:
    """Resample the documents, targeting those labelled good, and write the sample to a new Parquet table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    filter_by_importance(
        repartition_small_scan(docs, "doc_id"), labels, settings
    ).write.parquet(path)
