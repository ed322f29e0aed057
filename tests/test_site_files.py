"""Tests that each site file is built by a single aggregation, regardless of sheet contents."""

import re
from dataclasses import replace

import pytest

from tallyhall import workspace
from tallyhall.plans.grant_site import WARD_FILE_HEADER, site_files
from tallyhall.settings import GRANTS
from tests.support import assert_same_rows, session_settings

METRICS_SCHEMA = "workbook_id bigint, scheme string, row_no bigint, theme string, metric string, total double"
WARDS = "wd21cd string, wd21nm string, line_no bigint"
FUNDED = "WARDS - FUNDED"


def build_site_files(
    spark, rows, wards=(("W1", "Mill", 2), ("W2", "Orchard", 1)), grants=GRANTS
):
    metrics = spark.createDataFrame(
        [(workbook_id, "ember", *row) for workbook_id, *row in rows], METRICS_SCHEMA
    )
    materialised_dfs = map(
        workspace.materialise, (metrics, spark.createDataFrame(list(wards), WARDS))
    )
    return site_files(*materialised_dfs, grants)


def format_ward_file(*rows):
    return "".join(
        [
            f"{WARD_FILE_HEADER}\n",
            *(f"{code},{FUNDED},{name},{value}\n" for code, name, value in rows),
        ]
    )


def test_rows_and_files_shuffle_once_with_partitions_scaled_to_row_count(
    spark, monkeypatch
):
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 2)
    rows = [
        (workbook_id, n, theme, "Mill", 1.0)
        for workbook_id in range(7)
        for n, theme in enumerate(["BIDS", FUNDED])
    ]
    plan = build_site_files(spark, rows)._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), ", plan) == ["7"] * 3
    assert len(re.findall(r"FileScan parquet \[workbook_id", plan)) == 2
    assert "SortMergeJoin" not in plan and "Window [sum" not in plan


@pytest.mark.parametrize("threshold", ["10m", "-1"], ids=["broadcast", "shuffled"])
def test_unmatched_ward_rows_still_produce_files_and_resolve_path_collisions(
    spark, threshold
):
    rows = [
        (1, 2, FUNDED, "Nowhere", 1e30),
        (1, 3, "wards funded", "a", 1.0),
        (1, 4, FUNDED, "Mill", 2.0),
    ]
    rows += [
        (2, 2, "wards funded", "a", 1.0),
        (2, 3, FUNDED, "Nowhere", 1e30),
        (2, 4, "wards funded", "a", 1.0),
    ]
    rows += [
        (3, 2, FUNDED, "Mill", 1.0),
        (3, 3, FUNDED, "MILL", 1e30),
        (3, 4, FUNDED, "Orchard", 2.5),
    ]
    expected = [
        (1, "1/ember/wards_funded.csv", "THEME,a,total\nwards funded,1,1\n"),
        (2, "2/ember/wards_funded.csv", format_ward_file()),
        (
            3,
            "3/ember/wards_funded.csv",
            format_ward_file(("W2", "Orchard", 2), ("W1", "Mill", 1)),
        ),
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert_same_rows(build_site_files(spark, rows), expected)


def test_files_are_built_for_null_keys_duplicate_rows_and_empty_labels(spark):
    rows = [
        (None, 2, "BIDS", "a", 1.0),
        (None, 3, FUNDED, "Mill", 1.0),
        (1, 4, None, "a", 1.0),
        (1, None, "", "", 0.0),
    ]
    rows += [(1, 2, "BIDS", "a", 3.0), (1, 3, FUNDED, "Mill", 5.0)] * 2 + [
        (2, 2, FUNDED, "Orchard", 7.0)
    ]
    wards = [
        ("W1", "Mill", None),
        (None, "Mill", 1),
        ("W2", "Orchard", 2),
        ("W2", "Orchard", 2),
    ]
    expected = [
        (None, "null/ember/bids.csv", ""),
        (None, "null/ember/wards_funded.csv", format_ward_file()),
        (1, "1/ember/.csv", "THEME,,total\n,0,0\n"),
        (1, "1/ember/bids.csv", "THEME,a,total\nBIDS,3,3\n"),
        (1, "1/ember/wards_funded.csv", format_ward_file(*[("W1", "Mill", 5)] * 2)),
        (2, "2/ember/wards_funded.csv", format_ward_file(*[("W2", "Orchard", 7)] * 4)),
    ]
    assert_same_rows(build_site_files(spark, rows, wards), expected)


def test_diversity_themes_are_skipped_and_excluded_metrics_are_not_summed(spark):
    grants = replace(
        GRANTS, ward_themes=("AGE - FUNDED",), exclude_from_total=("Total",)
    )
    rows = [
        (1, 2, "AGE - FUNDED", "Mill", 1.0),
        (1, 3, "BIDS", "a", 2.0),
        (1, 4, "BIDS", "Total", 2.0),
    ]
    expected = [(1, "1/ember/bids.csv", "THEME,Total,a,total\nBIDS,2,2,2\n")]
    assert_same_rows(build_site_files(spark, rows, grants=grants), expected)
