"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration.

The lexicon is learnt from the labelled documents, whatever their language: a term's weight is based on a lower
confidence bound on the toxic rate of the documents containing it. The labelled documents are split into folds. To avoid
target leakage into the trees and the calibration, each fold is featurised with a lexicon learnt from the other folds
and scored by trees trained on the other folds.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    crc32,
    greatest,
    lit,
    make_valid_utf8,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from tallyhall.llm.batches import (
    Batches,
    TokenisedTexts,
    to_list_array,
    changes,
    compute_shingle_sets,
    split_words,
    slice_text_batches,
)
from tallyhall.llm.rows import sample_labels
from tallyhall.operators.ranking import get_top_rows
from tallyhall.workspace import (
    materialise,
    materialise_with_aggregates,
    repartition_small_scan,
    temporary_stages,
)

# Second-person pronouns and possessives in English, German, French and Spanish.
SECOND_PERSON_WORDS = (
    "you your yours yourself yourselves you're u ur "
    "du dich dir dein deine euch euer "
    "tu te toi ton ta tes vous votre vos "
    "tú tus usted ustedes vosotros"
).split()
# Digits and symbols that replace letters in obfuscated spellings.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}
# Minimum term weight for each severity tier of the lexicon.
SEVERITY_TIERS = {"mild": 0.3, "strong": 0.6, "severe": 0.85}
_STEM_LENGTHS = range(3, 8)
_EDGE_PUNCTUATION = string.punctuation.replace("@", "").replace("$", "") + "¡¿«»“”‘’…"
_OBFUSCATION_PATTERN = r"\pL[0-9@$!*._-]+\pL|^[0-9@$]\pL\pL|\pL\pL[0-9@$]$"
_REPEATED_LETTER_PATTERN = "|".join(letter * 3 for letter in string.ascii_lowercase)
_PROXIMITY_WINDOW_WORDS = 5
_PASSAGE_WORDS = 100
_TOP_WORDS = 4

FEATURES = (
    *(
        f"{tier}_{measure}"
        for tier in SEVERITY_TIERS
        for measure in ("count", "density", "peak_density")
    ),
    *(f"weight_{rank}" for rank in range(1, _TOP_WORDS + 1)),
    "second_person_rate",
    "second_person_proximity",
    "addressed_count",
    "capitals_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "words",
)

_NUM_BINS = 64
_LEAF_PENALTY = 1.0

_NUM_FOLDS = 4
_GROUP_SHINGLE_WORDS = 5
_CONFIDENCE_Z = 2.5
_TERM_COUNT_COLUMNS = [
    f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(_NUM_FOLDS)
]


# --- Feature extraction ---


class Lexicon(NamedTuple):
    """Weighted words and ``stem*`` terms. ``weights`` has one row per lexicon version and one column per term."""

    terms: pa.Array
    weights: np.ndarray


def _to_numpy_mask(mask: pa.Array) -> np.ndarray:
    return mask.to_numpy(zero_copy_only=False)


def normalise_spellings(vocabulary: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase words, trim punctuation and undo obfuscation like ``1d.i0ooot``. Also return a mask of obfuscated words."""
    trimmed = pc.utf8_trim(
        pc.utf8_lower(vocabulary.cast(pa.string())), _EDGE_PUNCTUATION
    )
    is_obfuscated = pc.match_substring_regex(
        trimmed, f"{_OBFUSCATION_PATTERN}|{_REPEATED_LETTER_PATTERN}"
    )
    deobfuscated = trimmed.filter(is_obfuscated)
    for symbol, letter in LEETSPEAK_MAP.items():
        deobfuscated = pc.replace_substring(deobfuscated, symbol, letter)
    deobfuscated = pc.replace_substring_regex(deobfuscated, "[*._-]", "")
    for letter in string.ascii_lowercase:
        deobfuscated = pc.replace_substring_regex(deobfuscated, letter + "{3,}", letter)
    return pc.replace_with_mask(trimmed, is_obfuscated, deobfuscated), _to_numpy_mask(
        is_obfuscated
    )


def generate_terms(spellings: pa.Array) -> Iterator[pa.Array]:
    """Yield the full words, then their stems for each stem length, with nulls where a word is too short."""
    yield spellings
    lengths = pc.utf8_length(spellings)
    for length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(spellings, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)


def _compute_word_weights(spellings: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return the maximum weight among each word's terms, for each lexicon version."""
    weights = np.pad(lexicon.weights, ((0, 0), (0, 1)))
    term_indices = (
        pc.index_in(pa.concat_arrays(generate_terms(spellings)), lexicon.terms)
        .fill_null(-1)
        .to_numpy()
    )
    return weights[:, term_indices.reshape(1 + len(_STEM_LENGTHS), len(spellings))].max(
        axis=1
    )


def _max_per_text(
    tokens: TokenisedTexts, token_indices: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return the per-text maximum of ``values``, which align with ``token_indices``, defaulting to 0."""
    max_values = np.zeros(len(tokens.counts))
    np.maximum.at(max_values, tokens.owners[token_indices], values)
    return max_values


def _padded_positions(tokens: TokenisedTexts, token_indices: np.ndarray) -> np.ndarray:
    """Add a large per-text offset to token positions so that proximity windows never span two texts."""
    return token_indices + (tokens.owners[token_indices] << 32)


def _extract_lexicon_features(
    tokens: TokenisedTexts, weights: np.ndarray
) -> Iterator[np.ndarray]:
    for min_weight in SEVERITY_TIERS.values():
        hits = np.flatnonzero(weights >= min_weight)
        counts = np.bincount(tokens.owners[hits], minlength=len(tokens.counts))
        positions = _padded_positions(tokens, hits)
        yield counts
        yield counts / np.maximum(tokens.counts, 1)
        passage_counts = np.searchsorted(
            positions, positions + _PASSAGE_WORDS
        ) - np.arange(len(hits))
        yield _max_per_text(tokens, hits, passage_counts) / _PASSAGE_WORDS
    hits = np.flatnonzero(weights)
    hits = hits[np.lexsort((tokens.codes[hits], -weights[hits], tokens.owners[hits]))]
    hits = hits[changes(tokens.owners[hits]) | changes(tokens.codes[hits])]
    ranks = np.arange(len(hits)) - np.searchsorted(
        tokens.owners[hits], tokens.owners[hits]
    )
    for rank in range(_TOP_WORDS):
        yield _max_per_text(tokens, hits[ranks == rank], weights[hits[ranks == rank]])


def _extract_second_person_features(
    tokens: TokenisedTexts, weights: np.ndarray, is_second_person: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the maximum weighted proximity of a lexicon hit to a second-person word, then the count of nearby hits."""
    hits = np.flatnonzero(weights)
    hit_positions = _padded_positions(tokens, hits)
    pronoun_positions = np.concatenate(
        [
            [-(1 << 62)],
            _padded_positions(tokens, np.flatnonzero(is_second_person)),
            [1 << 62],
        ]
    )
    next_idx = np.searchsorted(pronoun_positions, hit_positions)
    distances = np.maximum(
        np.minimum(
            pronoun_positions[next_idx] - hit_positions,
            hit_positions - pronoun_positions[next_idx - 1],
        ),
        1,
    )
    yield _max_per_text(
        tokens, hits, np.where(distances < 1 << 31, weights[hits] / distances, 0)
    )
    yield np.bincount(
        tokens.owners[hits[distances <= _PROXIMITY_WINDOW_WORDS]],
        minlength=len(tokens.counts),
    )


def extract_text_features(
    texts: pa.Array, lexicon: Lexicon, lexicon_versions: np.ndarray
) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, using that text's lexicon version. Rates are per word."""
    tokens = split_words(texts)
    spellings, is_obfuscated = normalise_spellings(tokens.vocabulary)
    weights = _compute_word_weights(spellings, lexicon)[
        lexicon_versions[tokens.owners], tokens.codes
    ]
    is_second_person = _to_numpy_mask(
        pc.is_in(spellings, pa.array(SECOND_PERSON_WORDS))
    )

    def compute_rate(mask: np.ndarray) -> np.ndarray:
        return np.bincount(
            tokens.owners[mask[tokens.codes]], minlength=len(texts)
        ) / np.maximum(tokens.counts, 1)

    is_all_caps = pc.and_(
        pc.utf8_is_upper(tokens.vocabulary), pc.greater(pc.utf8_length(spellings), 1)
    )
    columns = [
        *_extract_lexicon_features(tokens, weights),
        compute_rate(is_second_person),
        *_extract_second_person_features(
            tokens, weights, is_second_person[tokens.codes]
        ),
        compute_rate(_to_numpy_mask(is_all_caps)),
        compute_rate(
            _to_numpy_mask(pc.match_substring_regex(tokens.vocabulary, "[[:punct:]]"))
        ),
        compute_rate(
            _to_numpy_mask(pc.match_substring_regex(tokens.vocabulary, "[!?]"))
        ),
        compute_rate(is_obfuscated),
        tokens.counts,
    ]
    return np.column_stack(columns).astype(np.float32)


# --- Gradient boosting and calibration, fitted on the size-limited training set ---


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


class DecisionTree(NamedTuple):
    """A full binary tree stored in heap order. A sample goes right if its feature value exceeds the node's threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(samples), np.int64)
        sample_indices = np.arange(len(samples))
        for _ in range(len(self.features).bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    samples[sample_indices, self.features[nodes]]
                    > self.thresholds[nodes]
                )
            )
        return self.leaves[nodes - len(self.features)]


class BoostedTrees(NamedTuple):
    prior: float
    trees: list[DecisionTree]

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each sample."""
        return sum(
            (tree.predict(samples) for tree in self.trees),
            np.full(len(samples), self.prior),
        )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return split thresholds between distinct values: half from row quantiles, half from distinct-value quantiles."""
    distinct = np.unique(values)
    upper_edges = np.append((distinct[:-1] + distinct[1:]) / 2, np.inf)
    levels = np.linspace(0, 1, _NUM_BINS // 2)
    row_quantiles = np.quantile(
        values[values > distinct[0]] if len(distinct) > 1 else values,
        levels,
        method="lower",
    )
    return np.sort(
        upper_edges[
            np.searchsorted(
                distinct,
                [*row_quantiles, *np.quantile(distinct, levels, method="lower")],
            )
        ]
    )


def _grow_tree(
    bins: np.ndarray,
    edges: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    depth: int,
) -> DecisionTree:
    """Grow a tree level by level, maximising the second-order log-loss gain (Friedman, 2001; Chen and Guestrin, 2016)."""
    nodes = np.zeros(len(gradients), np.int64)
    sample_indices = np.arange(len(gradients))
    features, thresholds = [], []
    for level in range(depth):
        node_bins = nodes * _NUM_BINS + bins
        histograms = np.array(
            [
                [np.bincount(row, weights, _NUM_BINS << level) for row in node_bins]
                for weights in (gradients, hessians)
            ]
        )
        left_sums = histograms.reshape(2, len(bins), 1 << level, _NUM_BINS).cumsum(
            axis=3
        )
        gains = sum(
            sums[0] ** 2 / (sums[1] + _LEAF_PENALTY)
            for sums in (left_sums, left_sums[..., -1:] - left_sums)
        )
        split_features, split_bins = np.divmod(
            gains.swapaxes(0, 1).reshape(1 << level, -1).argmax(axis=1), _NUM_BINS
        )
        features.append(split_features)
        thresholds.append(edges[split_features, split_bins])
        nodes = 2 * nodes + (
            bins[split_features[nodes], sample_indices] > split_bins[nodes]
        )
    leaf_values = -np.bincount(nodes, gradients, 1 << depth) / (
        np.bincount(nodes, hessians, 1 << depth) + _LEAF_PENALTY
    )
    return DecisionTree(
        np.concatenate(features), np.concatenate(thresholds), leaf_values
    )


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int,
    depth: int,
    learning_rate: float,
) -> BoostedTrees:
    """Fit gradient-boosted trees to 0/1 labels. If either class is missing, the model is just the smoothed log-odds prior."""
    num_positives = int(labels.sum())
    model = BoostedTrees(
        float(np.log((num_positives + 0.5) / (len(labels) - num_positives + 0.5))), []
    )
    if 0 < num_positives < len(labels):
        edges = np.array([_compute_bin_edges(values) for values in samples.T])
        bins = np.array(
            [
                np.searchsorted(*edges_and_values)
                for edges_and_values in zip(edges, samples.T)
            ]
        )
        margins = model.margins(samples)
        for _ in range(num_trees):
            probabilities = _sigmoid(margins)
            tree = _grow_tree(
                bins,
                edges,
                probabilities - labels,
                probabilities * (1 - probabilities),
                depth,
            )
            model.trees.append(tree._replace(leaves=learning_rate * tree.leaves))
            margins += model.trees[-1].predict(samples)
    return model


def fit_isotonic(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression by pooling adjacent violators, and return its knots for ``np.interp``.

    Each pool gives one knot at its centre, which preserves the ranking of the margins. Empty input gives a constant 0.
    """
    distinct, inverse, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    pools: list[tuple[float, float, float]] = []
    for count, positives, margin_sum in zip(
        counts.tolist(),
        np.bincount(inverse, labels).tolist(),
        (distinct * counts).tolist(),
    ):
        while pools and pools[-1][1] * count >= positives * pools[-1][0]:
            count, positives, margin_sum = map(
                sum, zip(pools.pop(), (count, positives, margin_sum))
            )
        pools.append((count, positives, margin_sum))
    counts, positives, margin_sums = np.array(pools or [(1, 0, 0)], float).T
    return margin_sums / counts, positives / counts


# --- Training and scoring ---


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The model and its lexicon are fitted on at most ``max_labelled`` documents."""

    max_labelled: int = 40_000
    trees: int = 50
    depth: int = 3
    learning_rate: float = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    ensembles: list[BoostedTrees]
    calibration: tuple[np.ndarray, np.ndarray]

    def scores(self, texts: pa.Array) -> np.ndarray:
        samples = extract_text_features(
            texts, self.lexicon, np.zeros(len(texts), np.int64)
        )
        margins = np.mean(
            [ensemble.margins(samples) for ensemble in self.ensembles], axis=0
        )
        return np.where(
            samples[:, FEATURES.index("words")] > 0,
            np.interp(margins, *self.calibration),
            0.0,
        )


def _select_clean_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("bigint"),
        make_valid_utf8(coalesce("text", lit(""))).alias("text"),
    )


def _with_minhash_group(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        shingle_sets = compute_shingle_sets(batch["text"], _GROUP_SHINGLE_WORDS)
        min_hashes = [
            int(shingles[0] >> 1) if len(shingles) else 0 for shingles in shingle_sets
        ]
        yield batch.append_column("family", pa.array(min_hashes, pa.int64()))


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_labelled: int
) -> DataFrame:
    """Deduplicate the sampled labelled texts and assign each a ``fold``.

    Near-duplicates tend to share a MinHash (``family``). Each such group goes into a single fold to prevent leakage.
    Groups with mixed labels are exempt, since their shared content evidently does not determine the label.
    """
    labelled = _select_clean_texts(docs).join(
        sample_labels(labels, "toxic", max_labelled), "doc_id"
    )
    deduplicated = get_top_rows(
        labelled.withColumn("digest", xxhash64("text")),
        ["digest", "label"],
        [col("doc_id")],
        1,
    )
    schema = "text string, label int, digest bigint, family bigint"
    examples = materialise(
        deduplicated.select("text", "label", "digest").mapInArrow(
            _with_minhash_group, schema
        )
    )
    mixed_groups = (
        examples.groupBy("family")
        .agg((F.min("label") < F.max("label")).alias("mixed"))
        .filter(col("mixed"))
    )
    fold = pmod(
        F.hash(when(col("mixed"), col("digest")).otherwise(col("family"))),
        lit(_NUM_FOLDS),
    )
    return examples.join(broadcast(mixed_groups), "family", "left").select(
        "text", "label", "digest", fold.alias("fold")
    )


def _count_terms(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency by label and fold, per batch."""
    for batch in slice_text_batches(batches):
        tokens = split_words(batch["text"])
        label_fold_ids = (
            batch["label"].to_numpy() * _NUM_FOLDS + batch["fold"].to_numpy()
        )
        for terms in generate_terms(normalise_spellings(tokens.vocabulary)[0]):
            encoded = terms.dictionary_encode()
            term_doc_keys = np.sort(
                encoded.indices.fill_null(-1).to_numpy()[tokens.codes].astype(np.int64)
                << 32
                | tokens.owners
            )
            term_doc_keys = term_doc_keys[changes(term_doc_keys) & (term_doc_keys >= 0)]
            num_terms = len(encoded.dictionary)
            counts = np.bincount(
                label_fold_ids[term_doc_keys & 0xFFFFFFFF] * num_terms
                + (term_doc_keys >> 32),
                minlength=2 * _NUM_FOLDS * num_terms,
            )
            columns = dict(
                zip(
                    _TERM_COUNT_COLUMNS,
                    counts.astype(np.int32).reshape(2 * _NUM_FOLDS, num_terms),
                )
            )
            yield pa.record_batch({"term": encoded.dictionary} | columns)


def _term_toxicity_weight(folds: list[int], base_rate: float) -> Column:
    """Compute the Wilson lower bound of a term's toxic rate, rescaled from [``base_rate``, 1] to [0, 1].

    The term must occur in toxic documents from at least two folds. Otherwise, rare words from a single heavily
    duplicated text would appear toxic.
    """
    in_multiple_folds = (
        sum((F.sum(f"toxic_{fold}") > 0).cast("int") for fold in folds) > 1
    )
    toxic_count = sum(F.sum(f"toxic_{fold}") for fold in folds)
    clean_count = sum(F.sum(f"clean_{fold}") for fold in folds)
    z_squared = _CONFIDENCE_Z**2
    error_term = _CONFIDENCE_Z * sqrt(
        toxic_count * clean_count / greatest(toxic_count + clean_count, lit(1))
        + z_squared / 4
    )
    lift = (
        (toxic_count + z_squared / 2 - error_term)
        / (toxic_count + clean_count + z_squared)
        - base_rate
    ) / (1 - base_rate)
    return (
        when(in_multiple_folds & (lift >= min(SEVERITY_TIERS.values())), lift)
        .otherwise(0)
        .cast("float")
    )


def _learn_lexicons(examples: DataFrame, base_rate: float) -> Lexicon:
    """Learn one lexicon version per held-out fold, plus a final version from all folds."""
    schema = ", ".join(
        ["term string", *(f"{name} int" for name in _TERM_COUNT_COLUMNS)]
    )
    weights = {
        f"without_{held_out}": _term_toxicity_weight(
            [fold for fold in range(_NUM_FOLDS) if fold != held_out], base_rate
        )
        for held_out in range(_NUM_FOLDS + 1)
    }
    lexicon_table = (
        examples.mapInArrow(_count_terms, schema)
        .groupBy("term")
        .agg(*(weight.alias(name) for name, weight in weights.items()))
        .filter(greatest(*weights) > 0)
        .toArrow()
        .sort_by("term")
    )
    return Lexicon(
        lexicon_table["term"].combine_chunks(),
        np.array([lexicon_table[name].to_numpy() for name in weights]),
    )


def _featurise_batches(batches: Batches, lexicon: Lexicon) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        samples = extract_text_features(
            batch["text"], lexicon, batch["fold"].to_numpy()
        )
        features = to_list_array(samples.ravel(), np.full(len(samples), len(FEATURES)))
        yield batch.drop_columns("text").append_column("features", features)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on documents whose ``toxic`` label is 0 or 1. Their features are collected to the driver, but not their texts.

    Null labels and labels with no matching document are ignored, and a document with both labels counts as toxic.
    If there are no toxic examples, the model scores everything 0.
    """
    with temporary_stages(docs.sparkSession):
        toxic_rate = count_if(col("label") == 1) / (F.count("*") + 1)
        examples, stats = materialise_with_aggregates(
            _build_training_examples(docs, labels, training.max_labelled),
            share=toxic_rate,
        )
        lexicon = _learn_lexicons(examples, stats["share"])
        schema = "label int, digest bigint, fold int, features array<float>"
        table = examples.mapInArrow(
            partial(_featurise_batches, lexicon=lexicon), schema
        ).toArrow()
    table = table.sort_by([("digest", "ascending"), ("label", "ascending")])
    samples = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    targets = table["label"].to_numpy()
    folds = table["fold"].to_numpy()
    ensembles = []
    out_of_fold_margins = np.zeros(len(samples))
    for fold in range(_NUM_FOLDS):
        is_held_out = folds == fold
        ensembles.append(
            fit_trees(
                samples[~is_held_out],
                targets[~is_held_out],
                training.trees,
                training.depth,
                training.learning_rate,
            )
        )
        out_of_fold_margins[is_held_out] = ensembles[-1].margins(samples[is_held_out])
    return ToxicityModel(
        Lexicon(lexicon.terms, lexicon.weights[-1:]),
        ensembles,
        fit_isotonic(out_of_fold_margins, targets),
    )


def _score_batches(batches: Batches, model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "score": model.scores(batch["text"])}
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, its toxicity probability based only on its full text. Does not shuffle.

    Null, empty and blank texts score 0, and identical texts get the same score. Null and duplicate ids pass through.
    Other columns are ignored, and empty input gives an empty result.
    """
    return _select_clean_texts(docs).mapInArrow(
        partial(_score_batches, model=model), "doc_id bigint, score double"
    )


# --- Jobs ---


def run_toxicity(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score and classify every document, holding out a quarter of the labels for model evaluation."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    docs = repartition_small_scan(docs, "doc_id")
    scores = score_toxicity(docs, fit_toxicity(docs, labels.filter(~is_held_out)))
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def write_toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    path: str,
    training: TrainingConfig = TrainingConfig(),
) -> None:
    """Train without a holdout set and write every document's toxicity score to a new table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    docs = repartition_small_scan(docs, "doc_id")
    score_toxicity(docs, fit_toxicity(docs, labels, training)).write.parquet(path)
