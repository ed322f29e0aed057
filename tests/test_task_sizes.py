"""Test that partition counts scale with the number of workbooks, bounding task size without changing results."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_count, spark_partition_id

from tallyhall import workspace
from tallyhall.catalogue import jobs
from tallyhall.plans import sql
from tallyhall.plans.scorecards import KPI_DEFINITIONS
from tallyhall.settings import GRANTS
from tests.support import assert_same_rows, query, write_tables

WORKBOOKS, TASK_ROWS = 80, 100
CELL_COUNT = WORKBOOKS * len(KPI_DEFINITIONS)


@pytest.fixture
def many_workbooks(tmp_path, monkeypatch):
    """Write synthetic single-sheet workbooks totalling ten times the per-task row limit."""
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", TASK_ROWS, raising=False)
    labels = [(kpi.theme, kpi.metric) for kpi in KPI_DEFINITIONS] + [
        (GRANTS.activity_theme, "Northgate")
    ]
    sheet = GRANTS.schemes[0].sheet
    rows = [
        {
            "workbook_id": wb_id,
            "sheet": sheet,
            "row_no": n,
            "theme": theme,
            "metric": metric,
            "period_1": str(wb_id + n),
        }
        for wb_id in range(WORKBOOKS)
        for n, (theme, metric) in enumerate(labels)
    ]
    wards = [{"wd21cd": "W1", "wd21nm": "Northgate", "line_no": 1}]
    return write_tables(
        tmp_path, grant_rows=rows, wards=wards, schools=[], school_events=[]
    )


def get_shuffle_partition_count(plans, *keys):
    """Return the explicit partition count of the shuffle on exactly ``keys``, or 0 if Spark chooses the count."""
    keys_pattern = "".join(rf"{key}#\d+L?, " for key in keys)
    match = re.search(
        rf"hashpartitioning\({keys_pattern}(\d+)\), REPARTITION_BY_NUM", "".join(plans)
    )
    return int(match[1]) if match else 0


@pytest.mark.parametrize(
    ("rows", "tasks"), [(0, 4), (10**7, 40), (4 * 10**8, 200), (10**10, 5000)]
)
def test_partition_count_scales_with_rows_and_exceeds_200_only_at_row_limit(
    spark, rows, tasks
):
    assert (
        workspace.repartition_by_rows(
            spark.range(10), rows, "id"
        ).rdd.getNumPartitions()
        == tasks
    )


@pytest.mark.parametrize("job", ["strand_scorecard", "scheme_scorecard"])
def test_scorecard_partition_size_is_bounded(spark, many_workbooks, written_plans, job):
    scorecard_df = workspace.materialise(jobs()[job](spark, many_workbooks))
    assert_same_rows(
        scorecard_df, query(many_workbooks, getattr(sql, job.upper())).fetchall()
    )
    assert (
        get_shuffle_partition_count(written_plans, "workbook_id") * TASK_ROWS
        >= CELL_COUNT + scorecard_df.count()
    )


def test_configured_reports_partition_size_is_bounded(
    spark, many_workbooks, written_plans
):
    checks_df = jobs()["configured_reports"](spark, many_workbooks)
    assert_same_rows(
        checks_df, query(many_workbooks, sql.CORRECTED_REPORT_CHECKS).fetchall()
    )
    assert (
        get_shuffle_partition_count(written_plans, "workbook_id", "scheme", "theme")
        * TASK_ROWS
        >= CELL_COUNT
    )
    assert (
        get_shuffle_partition_count(written_plans, "workbook_id", "theme") * TASK_ROWS
        >= CELL_COUNT
    )


def test_theme_csv_export_cells_per_partition_are_bounded(spark, many_workbooks):
    lines_df = jobs()["theme_csv_export"](spark, many_workbooks)
    assert_same_rows(lines_df, query(many_workbooks, sql.THEME_CSV_LINES).fetchall())
    cell_count = F.sum(regexp_count("data_line", lit(",")) - 1)
    partition_sizes = (
        lines_df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(cell_count)
        .collect()
    )
    assert max(count for _, count in partition_sizes) <= 1.5 * TASK_ROWS


def test_theme_tables_bound_partition_size_and_write_one_file_per_directory(
    spark, many_workbooks, written_plans
):
    tables_df = jobs()["theme_tables"](spark, many_workbooks)
    assert_same_rows(tables_df, query(many_workbooks, sql.THEME_TABLES).fetchall())
    assert (
        get_shuffle_partition_count(written_plans, "workbook_id", "scheme", "theme")
        * TASK_ROWS
        >= CELL_COUNT
    )
    assert len(tables_df.inputFiles()) == len({kpi.theme for kpi in KPI_DEFINITIONS})


def test_site_data_build_partition_size_is_bounded(
    spark, many_workbooks, written_plans
):
    panels_df = workspace.materialise(jobs()["site_data_build"](spark, many_workbooks))
    assert_same_rows(panels_df, query(many_workbooks, sql.SCHEME_PANELS).fetchall())
    assert (
        get_shuffle_partition_count(written_plans, "workbook_id", "scheme", "theme")
        * TASK_ROWS
        >= CELL_COUNT
    )
    assert (
        get_shuffle_partition_count(written_plans, "workbook_id") * TASK_ROWS
        >= CELL_COUNT
    )
