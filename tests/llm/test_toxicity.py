import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhall.llm import toxicity
from tallyhall.llm.toxicity import (
    FEATURES,
    Lexicon,
    TrainingConfig,
    fit_isotonic,
    fit_toxicity,
    fit_trees,
    run_toxicity,
    score_toxicity,
    extract_text_features,
)
from tests.llm.corpus import (
    documents,
    make_labels_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

# Synthetic insults used as test data.
INSULTS = ["zorblat", "xixwit", "quozzle", "wazzojib"]


def generate_toxic_text(seed):
    return f"{generate_text(seed, 30)} you {' '.join(random.Random(seed).sample(INSULTS, 2))} {generate_text(-seed, 30)}"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            doc_id,
            (
                generate_toxic_text(doc_id)
                if doc_id % 5 == 0
                else generate_text(doc_id, 63)
            ),
        )
        for doc_id in range(600)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)]
    labels += [(0, 0), (900, 0), (903, None), (904, 0), (905, 0), (None, 1), (5000, 1)]
    docs = with_conflicting_columns(documents(spark, rows + make_edge_case_rows()))
    return fit_toxicity(
        docs,
        with_conflicting_columns(make_labels_df(spark, "toxic", labels)),
        TrainingConfig(max_labelled=500),
    )


def test_held_out_accuracy(spark, sample_dir):
    data_dir = os.path.join(os.path.dirname(sample_dir), "sf0.1")
    labels = {
        label["doc_id"]: label["toxic"]
        for label in read_sample_rows(data_dir, "labels")
    }
    held_out_rows = [
        row
        for row in run_toxicity(spark, data_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    true_positives = sum(row.predicted and labels[row.doc_id] for row in held_out_rows)
    assert true_positives >= 0.9 * sum(labels[row.doc_id] for row in held_out_rows)
    assert true_positives >= 0.9 * sum(row.predicted for row in held_out_rows)
    assert np.mean(
        [row.score - labels[row.doc_id] for row in held_out_rows]
    ) == pytest.approx(0, abs=0.02)


def test_held_out_labels_do_not_affect_scores(spark, sample_dir, tmp_path):
    rows = run_toxicity(spark, sample_dir).collect()
    held_out_ids = {row.doc_id for row in rows if row.held_out}
    assert held_out_ids == {
        row.doc_id for row in rows if zlib.crc32(str(row.doc_id).encode()) % 4 == 2
    }
    labels = pq.read_table(f"{sample_dir}/labels.parquet")
    modified_labels = [
        label | {"toxic": 1} if label["doc_id"] in held_out_ids else label
        for label in labels.to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(modified_labels, labels.schema),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pq.read_table(f"{sample_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert_same_rows(run_toxicity(spark, str(tmp_path)), rows)


def test_features_match_hand_computed_example():
    lexicon = Lexicon(pa.array(["zorblat", "xix*"]), np.array([[0.9, 0.5]], np.float32))
    texts = pa.array(["You are a Z0RBLAT! Such xixery, so saaaad", "zorblat", ""])
    first, second, empty = (
        dict(zip(FEATURES, row))
        for row in extract_text_features(texts, lexicon, np.zeros(3, int))
    )
    expected = {
        "mild_count": 2,
        "severe_density": 1 / 8,
        "weight_2": 0.5,
        "second_person_proximity": 0.9 / 3,
        "addressed_count": 2,
        "capitals_rate": 1 / 8,
        "punctuation_rate": 2 / 8,
        "obfuscation_rate": 2 / 8,
    }
    assert {name: first[name] for name in expected} == pytest.approx(expected)
    assert second["second_person_proximity"] == 0 and not any(empty.values())


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 3))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)).astype(int)
    margins = fit_trees(features[:2000], labels[:2000], 30, 3, 0.3).margins(
        features[2000:]
    )
    assert np.mean((margins > 0) == labels[2000:]) > 0.95


def test_decision_stump_selects_best_split():
    rng = np.random.default_rng(1)
    features = rng.integers(0, 12, (400, 5)).astype(float)
    labels = (rng.random(400) < (features[:, 3] + features[:, 1] / 2) / 20).astype(int)
    model = fit_trees(features, labels, 1, 1, 1.0)
    base_rate = 1 / (1 + np.exp(-model.prior))

    def compute_leaf_stats(feature, threshold):
        leaves = (
            labels[features[:, feature] <= threshold],
            labels[features[:, feature] > threshold],
        )
        return [
            ((leaf - base_rate).sum(), len(leaf) * base_rate * (1 - base_rate) + 1)
            for leaf in leaves
        ]

    splits = [(feature, value + 0.5) for feature in range(5) for value in range(11)]
    best_split = max(
        splits,
        key=lambda split: sum(
            residual**2 / hessian for residual, hessian in compute_leaf_stats(*split)
        ),
    )
    (stump,) = model.trees
    assert (*stump.features, *stump.thresholds) == best_split
    assert stump.leaves.tolist() == pytest.approx(
        [residual / hessian for residual, hessian in compute_leaf_stats(*best_split)]
    )


def test_isotonic_calibration_matches_max_min_formula():
    labels = (np.random.default_rng(2).random(60) < np.linspace(0, 1, 60)).astype(int)
    means = {
        (low, high): labels[low : high + 1].mean()
        for low in range(60)
        for high in range(low, 60)
    }
    expected = [
        max(min(means[low, high] for high in range(i, 60)) for low in range(i + 1))
        for i in range(60)
    ]
    assert fit_isotonic(np.arange(60.0), labels)[1].tolist() == pytest.approx(
        sorted(set(expected))
    )


def test_documents_with_shared_footer_are_all_used_for_training(spark):
    footer = generate_text("footer", 300)

    def generate_comment(doc_id):
        words = (
            generate_toxic_text(doc_id)
            if doc_id % 5 == 0
            else generate_text(doc_id, 63)
        ).split()
        return " ".join([*words[25:38], footer])

    docs = documents(
        spark, [(doc_id, generate_comment(doc_id)) for doc_id in range(1000)]
    )
    labels = make_labels_df(
        spark, "toxic", [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(800)]
    )
    assert (
        toxicity._build_training_examples(docs.union(docs), labels, 40_000).count()
        == 800
    )
    held_out_rows = score_toxicity(
        docs.filter("doc_id >= 800"), fit_toxicity(docs, labels)
    ).collect()
    assert {row.doc_id for row in held_out_rows if row.score >= 0.3} == set(
        range(800, 1000, 5)
    )


def test_lexicon_keeps_all_toxic_terms_except_those_only_in_near_duplicates(spark):
    slurs = [f"zq{number}" for number in range(100_000, 121_000)]
    duplicated_text = generate_text("copied", 300) + " quaintword"
    rows = [
        (doc_id, " ".join(random.Random(doc_id).sample(slurs, len(slurs))))
        for doc_id in range(10)
    ]
    rows += [(doc_id, f"{duplicated_text} {doc_id}") for doc_id in range(10, 30)]
    rows += [(doc_id, generate_text(doc_id, 60)) for doc_id in range(30, 400)]
    labels = make_labels_df(
        spark, "toxic", [(doc_id, int(doc_id < 30)) for doc_id in range(400)]
    )
    terms = set(fit_toxicity(documents(spark, rows), labels).lexicon.terms.to_pylist())
    assert terms >= set(slurs) and "quaintword" not in terms


def test_isotonic_calibration_pools_adjacent_violators():
    knots, probabilities = fit_isotonic(
        np.array([1.0, 2, 3, 4, 5, 5]), np.array([0, 1, 0, 0, 1, 1])
    )
    assert knots.tolist() == [1, 3, 5] and probabilities.tolist() == pytest.approx(
        [0, 1 / 3, 1]
    )


def test_detects_insults_when_obfuscated_or_at_end_of_long_text(spark, model):
    rows = [
        (1, f"{generate_text('a', 60)} you Z0rbl@t x.i.x.w.i.t!"),
        (2, f"{generate_text('b', 30_000)} {generate_toxic_text(7)}"),
    ]
    assert all(
        row.score > 0.5
        for row in score_toxicity(documents(spark, rows), model).collect()
    )


def test_edge_case_rows(spark, model):
    rows = score_toxicity(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), model
    ).collect()
    assert sorted(str(row.doc_id) for row in rows) == sorted(
        str(row[0]) for row in make_edge_case_rows()
    )
    assert all(
        row.score == 0 if row.doc_id in (900, 901, 902) else 0 <= row.score < 0.3
        for row in rows
    )


def test_empty_inputs(spark, model):
    assert score_toxicity(documents(spark, []), model).collect() == []
    docs = documents(spark, [(1, generate_toxic_text(1))])
    assert_same_rows(
        score_toxicity(docs, fit_toxicity(docs, make_labels_df(spark, "toxic", []))),
        [(1, 0.0)],
    )
