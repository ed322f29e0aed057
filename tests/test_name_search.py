"""Tests for fuzzy matching against large name lists using the weighted index and block search."""

import random
import string

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, upper

from tallyhall.functions import similarity
from tallyhall.functions.similarity import (
    SubsequenceUpperBounds,
    edit_score_upper_bounds,
    compute_envelopes,
    weighted_score_upper_bounds,
)
from tallyhall.operators import block_search
from tallyhall.operators.block_search import KeyBlockIndex
from tallyhall.operators.name_matching import OfficialNames
from tallyhall.operators.weighted_join import find_candidate_pairs, build_join_features
from tests import brute_force
from tests.support import assert_same_rows

keys = st.lists(st.text("abc1", min_size=1, max_size=12), max_size=9).map(" ".join)


def make_distinct_values_df(spark, name, values):
    return spark.createDataFrame(pa.table({name: sorted(set(values))}))


def generate_names(rng, count, alphabet=string.ascii_lowercase):
    def generate_word():
        return "".join(rng.choices(alphabet, k=rng.randint(4, 9)))

    return [
        f"{generate_word()} {generate_word()} {rng.choice(['park', 'north', 'primary school'])}"
        for _ in range(count)
    ]


def perturb_name(rng, name):
    """Return a normalized variant of the name: a typo, a substring, or reordered, repeated, dropped or added words."""
    words = name.split()
    position = rng.randrange(len(name))
    variants = [
        name[:position]
        + rng.choice(["", "a", "x ", "xy"])
        + name[position + rng.randrange(3) :],
        " ".join(rng.sample(words, len(words)))[rng.randrange(2) :],
        " ".join(rng.choices(words, k=len(words) + rng.randint(0, 1))),
        name[position : position + rng.randint(1, 12)],
        f"visit to the {name}{rng.choice(['s', ' and others'])}",
    ]
    return brute_force.match_key(rng.choice(variants))


@pytest.fixture(scope="module")
def weighted_scores():
    rng = random.Random(8)
    names = {
        *generate_names(rng, 30, "abcde"),
        "a",
        "ab",
        "abab" * 5,
        "a b c d e",
        "park park park",
        "school",
    }
    probes = {perturb_name(rng, name) for name in sorted(names) * 6} | {""}
    return [
        (probe, name, brute_force.weighted_score(probe, name))
        for probe in probes
        for name in [*names, ""]
    ]


@pytest.mark.parametrize("min_score", [70, 86, 90, 96])
def test_large_list_returns_all_pairs_meeting_weighted_threshold(
    spark, weighted_scores, min_score
):
    probes, targets, _ = zip(*weighted_scores)
    names_df = make_distinct_values_df(spark, "name", targets).withColumns(
        {"code": upper("name"), "rank": lit(0)}
    )
    matches_df = OfficialNames(names_df, "weighted", block_names=8).close_to(
        make_distinct_values_df(spark, "key", probes), min_score
    )
    expected = [pair for pair in weighted_scores if pair[2] > min_score - 1e-9]
    assert len(expected) > 20
    assert_same_rows(matches_df.select("key", "name", "score"), expected)


def test_candidate_pairs_scale_linearly_when_both_inputs_grow(spark):
    def build_candidate_pairs(count):
        rng = random.Random(count)
        names = generate_names(rng, count)
        probes = [name[:3] + name[4:] for name in names]
        return find_candidate_pairs(
            build_join_features(
                make_distinct_values_df(spark, "key", probes),
                make_distinct_values_df(spark, "key", names),
                90,
            ),
            90,
        )

    small_count = build_candidate_pairs(500).count()
    large_count = build_candidate_pairs(4000).count()
    assert 500 <= small_count and large_count < 10 * small_count


@settings(max_examples=400, deadline=None)
@given(keys, st.lists(keys, min_size=1, max_size=3))
def test_scores_never_exceed_name_or_block_upper_bounds(key, names):
    envelopes = compute_envelopes(names)
    block_envelope = np.array(
        [
            [
                envelopes[:, 0].min(),
                envelopes[:, 1].max(),
                envelopes[:, 2].min(),
                *envelopes[:, 3:].max(axis=0),
            ]
        ]
    )
    shares_token = np.array(
        [[bool(set(key.split()) & set(name.split())) for name in names]]
    )
    weighted = np.array([brute_force.weighted_score(key, name) for name in names])
    edit_scores = np.array([brute_force.name_score(key, name) for name in names])
    assert (
        weighted
        <= np.minimum(
            weighted_score_upper_bounds([key], envelopes, shares_token),
            weighted_score_upper_bounds([key], block_envelope),
        )
    ).all()
    assert (
        weighted
        <= SubsequenceUpperBounds([*names, key]).of(
            len(names), np.arange(len(names)), shares_token[0]
        )
    ).all()
    assert (
        edit_scores
        <= np.minimum(
            edit_score_upper_bounds([key], envelopes),
            edit_score_upper_bounds([key], block_envelope),
        )
    ).all()


def test_dissimilar_probes_get_first_best_match_with_few_comparisons(monkeypatch):
    rng = random.Random(4)
    score = similarity.weighted_score
    scored_pairs = []
    names = [*generate_names(rng, 300, "etaoinsh"), "ash " * 19 + "elm", ""]
    probes = [
        name[: rng.randint(0, 12)].strip()
        for name in generate_names(rng, 40, "etaoinsh")
    ]
    probes += ["oak park", "elm " + "as h" * 18]
    expected = [
        max(range(len(names)), key=lambda index: score(probe, names[index]))
        for probe in probes
    ]
    monkeypatch.setattr(
        similarity,
        "weighted_score",
        lambda *pair: scored_pairs.append(pair) or score(*pair),
    )
    assert [
        index
        for _, index, _ in similarity.weighted_matches(probes, names, 0, best_only=True)
    ] == expected
    assert len(scored_pairs) < 0.05 * len(probes) * len(names)


@pytest.mark.parametrize(
    "scorer, score, shelves",
    [
        ("edits", brute_force.name_score, 6),
        ("weighted", brute_force.weighted_score, 12),
    ],
)
def test_search_prunes_blocks_that_cannot_improve_best_match(
    spark, monkeypatch, scorer, score, shelves
):
    rng = random.Random(3)
    visit_dfs = []
    original_visits = KeyBlockIndex.visits
    alphabet_by_length = {8: "abcdef", 9: "ghijkl", 10: "012345"}
    names = [
        "".join(rng.choices(alphabet, k=length))
        for length, alphabet in alphabet_by_length.items()
        for _ in range(40)
    ]
    probes = {f"{name[:2]}z{name[3:6]}z{name[7:]}" for name in names[::4]}
    monkeypatch.setattr(block_search, "_MAX_SHELVES", shelves)
    monkeypatch.setattr(
        KeyBlockIndex,
        "visits",
        lambda *args: visit_dfs.append(original_visits(*args)) or visit_dfs[-1],
    )
    block_index = KeyBlockIndex(
        spark.createDataFrame(pa.table({"target": names, "precedence": range(120)})),
        scorer,
        10,
    )
    matches_df = block_index.nearest(make_distinct_values_df(spark, "probe", probes))
    best_matches = {
        probe: max(names, key=lambda name: round(score(probe, name), 9))
        for probe in probes
    }
    assert_same_rows(
        matches_df,
        [(probe, name, score(probe, name)) for probe, name in best_matches.items()],
    )
    assert sum(df.count() for df in visit_dfs) <= len(probes) * 12 / 3
