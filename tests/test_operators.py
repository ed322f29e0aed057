"""Tests for the general-purpose operators, including code paths used only for large inputs."""

import random
from datetime import date
from itertools import permutations, product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    collect_list,
    explode,
    lit,
    posexplode,
    spark_partition_id,
    upper,
)

from tallyhall.operators.components import connected_components
from tallyhall.operators.name_matching import OfficialNames
from tallyhall.operators.ranking import with_global_row_number
from tallyhall.operators.reshape import (
    drop_empty,
    explode_tags,
    build_report_grid,
    resample_weekly,
    with_running_totals,
)
from tallyhall.operators.similarity_join import find_best_matches, find_similar_pairs
from tallyhall.operators.skew import broadcast_or_salted_join
from tallyhall.plans.media import TotalsMismatchError, validate_totals
from tallyhall.plans.site import compute_distance_to_active
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_rows,
    session_settings,
    count_shuffled_rows,
)

NO_COALESCE = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
NO_BROADCAST = NO_COALESCE | {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "8",
}


def add_typos(rng, key):
    for _ in range(rng.randrange(5)):
        position = rng.randrange(len(key) + 1)
        key = (
            key[:position]
            + rng.choice(["", "a", "b", " "])
            + key[position + rng.randrange(2) :]
        )
    return brute_force.match_key(key)


@pytest.fixture(scope="module")
def crowded_keys():
    """Return probe and target keys drawn from a small vocabulary to produce many near matches and ties."""
    rng = random.Random(5)
    words = ["a", "ab", "abba", "baaba", "cabbage", "baccab", "school"]
    base_keys = [
        " ".join(rng.choices(words, k=rng.randint(1, 7))) for _ in range(25)
    ] + ["abc" * 67, "cab" * 66]
    targets = {add_typos(rng, base_key) for base_key in base_keys * 3} | {""}
    probes = {add_typos(rng, target) for target in sorted(targets)} | {"", "zzz"}
    return sorted(probes), sorted(targets)


def make_keys_df(spark, column, keys):
    return spark.range(1).select(explode(lit(keys)).alias(column))


@pytest.fixture(scope="module")
def all_scores(crowded_keys):
    probes, targets = crowded_keys
    return [
        (probe, target, brute_force.name_score(probe, target))
        for probe in probes
        for target in targets
    ]


@pytest.mark.parametrize("min_score", [60, 80, 90, 97])
def test_similarity_join_returns_all_pairs_meeting_threshold(
    spark, crowded_keys, all_scores, min_score
):
    probes, targets = crowded_keys
    pairs_df = find_similar_pairs(
        make_keys_df(spark, "probe", probes),
        make_keys_df(spark, "target", targets),
        min_score,
    )
    assert_same_rows(pairs_df, [pair for pair in all_scores if pair[2] >= min_score])


def make_indexed_targets_df(spark, keys):
    return spark.createDataFrame(pa.table({"target": keys, "place": range(len(keys))}))


def test_each_probe_matches_highest_scoring_target(spark, crowded_keys, all_scores):
    probes, targets = crowded_keys
    ascending_pairs = sorted(
        all_scores, key=lambda pair: (-pair[2], pair[1]), reverse=True
    )
    best_matches = {pair[0]: pair for pair in ascending_pairs if pair[2] >= 90}
    assert_same_rows(
        find_best_matches(
            make_keys_df(spark, "probe", probes),
            make_indexed_targets_df(spark, targets),
            90,
        ),
        best_matches.values(),
    )


def test_shuffled_rows_scale_linearly_for_names_with_common_tokens(spark):
    words = [
        stem + suffix
        for stem in ("ash", "elm", "oak", "yew")
        for suffix in ("field", "bourne", "wick", "ley")
    ]
    names = [" ".join(tokens) for tokens in permutations(words, 4)]

    def measure_shuffle(size):
        targets = random.Random(size).sample(names, size)
        probes = pa.table(
            {
                "probe": sorted(
                    {name.rpartition(" ")[0] for name in targets[: size // 4]}
                )
            }
        )
        return count_shuffled_rows(
            find_best_matches(
                spark.createDataFrame(probes),
                make_indexed_targets_df(spark, targets),
                90,
            )
        )

    assert measure_shuffle(4000) < 9 * measure_shuffle(500)


@pytest.mark.parametrize("block_names", [1000, 20], ids=["short list", "long list"])
@pytest.mark.parametrize(
    "scorer, score",
    [("edits", brute_force.name_score), ("weighted", brute_force.weighted_score)],
)
def test_best_match_is_independent_of_block_size(
    spark, crowded_keys, block_names, scorer, score
):
    probes, targets = ([key for key in keys if len(key) < 60] for keys in crowded_keys)
    names_df = spark.range(1).select(posexplode(lit(targets)).alias("rank", "name"))
    names_df = names_df.withColumn("code", upper("name"))
    best_matches = [
        (probe, max(targets, key=lambda name: round(score(probe, name), 9)))
        for probe in probes
    ]
    result_df = OfficialNames(names_df, scorer, block_names).canonicalize(
        make_keys_df(spark, "text", [*probes, None]), "text"
    )
    assert_same_rows(
        result_df,
        [
            (probe, name.upper(), name, score(probe, name))
            for probe, name in best_matches
        ]
        + [(None,) * 4],
    )


def test_match_below_threshold_keeps_score_with_null_code_and_name(spark):
    names_df = spark.sql("VALUES ('N', 'Mill North', 1) AS (code, name, rank)")
    probes_df = make_keys_df(spark, "text", ["Mill South", "mill norh"])
    result_df = OfficialNames(names_df).canonicalize(probes_df, "text", min_score=90)
    assert_same_rows(
        result_df,
        [("Mill South", None, None, 80.0), ("mill norh", "N", "Mill North", 90.0)],
    )
    assert (
        OfficialNames(names_df.limit(0))
        .canonicalize(probes_df, "text")
        .filter("code IS NULL")
        .count()
        == 2
    )


def test_connected_components_handles_chain_star_and_sparse_edges_across_partitions(
    spark,
):
    sparse_edge_expr = "if(id % 2 = 0, id, 2000 + id * id % 997)"
    edges_df = spark.range(3000).selectExpr(
        "id", f"if(id < 1499, id + 1, if(id < 2000, 1700, {sparse_edge_expr}))"
    )
    expected = {
        group
        for group in brute_force.merge_overlapping_groups(collect_rows(edges_df))
        if len(group) > 1
    }
    with session_settings(spark, NO_COALESCE):
        components_df = connected_components(edges_df.toDF("one", "other"))
    actual = components_df.groupBy("component").agg(collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in actual) == sorted(map(sorted, expected))
    assert all(component in nodes for component, nodes in actual)


def test_global_row_numbers_are_consecutive_across_partitions_and_ties(spark):
    values_df = spark.range(0, 900, 1, 6).selectExpr(
        "CASE WHEN id % 9 = 0 THEN NULL WHEN id % 3 = 0 THEN -id ELSE -5 END AS v"
    )
    with session_settings(spark, NO_COALESCE):
        actual = sorted(
            collect_rows(with_global_row_number(values_df, [asc_nulls_last("v")]))
        )
    assert actual == list(
        enumerate(
            sorted((v for (v,) in values_df.collect()), key=lambda v: (v is None, v)), 1
        )
    )


def largest_partition_share(df):
    counts = [count for _, count in df.groupBy(spark_partition_id()).count().collect()]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("tile_side", [3, 40], ids=["tiled", "in the plan"])
def test_report_grid_is_full_cross_join_without_partition_skew(spark, tile_side):
    requests = ["a", "a", None, 'b"\\', *"cdefgh"]
    with session_settings(spark, NO_BROADCAST):
        grid_df = build_report_grid(
            spark.range(0, 40, 1, 4),
            make_keys_df(spark, "request", requests),
            tile_side,
        )
        assert_same_rows(grid_df, product(range(40), requests))
        assert largest_partition_share(grid_df) <= 0.25
    assert build_report_grid(
        spark.range(3), make_keys_df(spark, "request", requests).limit(0)
    ).isEmpty()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_across_partitions(spark, how):
    skewed_df = spark.range(0, 40_000, 1, 4).selectExpr(
        "id", "if(id % 3 = 0, nullif(id % 100, 5), 7) AS key"
    )
    lookup_df = spark.range(50).selectExpr("id % 40 AS key", "string(id) AS name")
    with session_settings(spark, NO_BROADCAST):
        joined_df = broadcast_or_salted_join(skewed_df, lookup_df, ["key"], "id", how)
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
        assert largest_partition_share(joined_df) < 0.3


def test_resample_weekly_supports_custom_week_end_day(spark):
    daily_df = spark.sql(
        "VALUES (date'2023-01-01', 1), (date'2023-01-09', 2), (date'2023-01-15', 3), (NULL, 9) AS (day, n)"
    )
    weekly_df = with_running_totals(
        resample_weekly(daily_df, "day", {"n": F.sum("n")}, last_day="SUN"),
        ["n"],
        "week_ending",
    )
    assert sorted(collect_rows(weekly_df)) == [
        (date(2023, 1, 1), 1, 1),
        (date(2023, 1, 8), 0, 1),
        (date(2023, 1, 15), 5, 6),
    ]


def test_hex_distance_has_no_upper_limit(spark):
    hexes_df = spark.range(2001).selectExpr(
        "1L AS file_id",
        "string(id) AS ward_code",
        "id AS q",
        "-1 AS r",
        "id % 2000 = 0 AS active",
    )
    assert collect_rows(
        compute_distance_to_active(hexes_df).filter("ward_code = '1000'")
    ) == [(1, "1000", 1000, "0")]


def test_drop_empty_removes_all_null_columns_and_rows(spark):
    result_df = drop_empty(
        spark.sql(
            "VALUES ('', NULL, 1), (NULL, NULL, NULL), (NULL, NULL, 2) AS (a, b, c)"
        )
    )
    assert (result_df.columns, collect_rows(result_df)) == (
        ["a", "c"],
        [("", 1), (None, 2)],
    )


def test_explode_tags_supports_custom_separator(spark):
    tags_df = explode_tags(
        make_keys_df(spark, "cell", ["a | b|", None]),
        "cell",
        "tag",
        "|",
        untagged="none",
    )
    assert [row.tag for row in tags_df.collect()] == ["a", "b", "", "none"]


def test_validate_totals_raises_on_mismatch(spark):
    with pytest.raises(TotalsMismatchError):
        validate_totals(spark.range(4), expected=F.count("*"), actual=F.sum("id"))
