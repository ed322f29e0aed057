"""Tests that a multi-report run cleans the sheets once and each report reads only the themes it needs."""

import json
import re

from pyspark.sql.functions import col

from tallyhall.catalogue import jobs
from tallyhall.workspace import materialise_partitioned
from tests.support import assert_same_rows, write_tables


def write_sheet(folder, *records):
    columns = ("workbook_id", "row_no", "theme", "metric", "period_1")
    rows = [{"sheet": "Ember 2024", **dict(zip(columns, record))} for record in records]
    wards = [{"wd21cd": "W1", "wd21nm": "Mill", "line_no": 1}]
    return write_tables(
        folder, grant_rows=rows, wards=wards, schools=[], school_events=[]
    )


def test_configured_reports_scan_sheets_once_without_count_actions(
    spark, tmp_path, written_plans, monkeypatch
):
    count_calls = []
    monkeypatch.setattr(
        type(spark.range(0)), "count", lambda df: count_calls.append(df) or 0
    )
    jobs()["configured_reports"](spark, write_sheet(tmp_path, (1, 2, "BIDS", "a", "1")))
    plans = "".join(written_plans)
    assert (
        len(re.findall(r"FileScan parquet \[[^\]]*sheet#", plans)) == 1
        and not count_calls
    )
    assert (
        len(re.findall(r"PartitionFilters: \[[^\]]*is_(?:ward|diversity)", plans)) == 4
    )


def test_configured_reports_preserve_null_ids_duplicate_rows_and_empty_labels(
    spark, tmp_path
):
    duplicated_rows = [
        (1, 2, "BIDS", "a", "3"),
        (1, 3, "AGE (APPLIED)", "Old", "4"),
        (1, 4, "WARDS - FUNDED", "Mill", "5"),
    ]
    edge_case_rows = [
        (1, 5, None, "a", "9"),
        (1, 6, "BIDS", None, "9"),
        (1, 7, "", "", "n/a"),
        (None, None, "BIDS", "a", "7"),
    ]
    expected = [
        ("theme_tables", "1", 2, 3.0),
        ("theme_tables", "all", 1, 7.0),
        ("area_metrics", "1", 2, 10.0),
        ("strand_summary", "1", 4, 24.0),
        ("strand_summary", "all", 1, 7.0),
        ("applied_vs_funded", "1", 1, 8.0),
        ("area_coverage", "all", 1, 0.0),
    ]
    assert_same_rows(
        jobs()["configured_reports"](
            spark,
            write_sheet(tmp_path, *duplicated_rows, *duplicated_rows, *edge_case_rows),
        ),
        expected,
    )


def test_theme_configured_as_ward_and_diversity_appears_in_both_reports(
    spark, tmp_path
):
    (tmp_path / "settings.json").write_text(
        json.dumps({"grants": {"ward_themes": ["AGE - FUNDED"]}})
    )
    data_dir = write_sheet(
        tmp_path,
        (1, 2, "AGE (APPLIED)", "Mill", "4"),
        (1, 3, "AGE (FUNDED)", "Mill", "1"),
    )
    checks = jobs()["configured_reports"](
        spark, data_dir, settings_path=f"{tmp_path}/settings.json"
    )
    expected = [
        ("area_metrics", 1.0),
        ("applied_vs_funded", 5.0),
        ("strand_summary", 5.0),
        ("area_coverage", 0.0),
    ]
    assert_same_rows(checks.select("report", "check_sum"), expected)


def test_rows_are_partitioned_by_flags_without_changing_session_config(spark):
    materialised_df, row_count = materialise_partitioned(
        spark.range(0, 10, 1, 1), odd=col("id") % 2 == 1
    )
    assert_same_rows(materialised_df, [(n, n % 2 == 1) for n in range(10)])
    assert row_count == 10
    assert sorted(path.split("/")[-2] for path in materialised_df.inputFiles()) == [
        "odd=false",
        "odd=true",
    ]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
