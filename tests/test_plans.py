"""Tests for the physical plan properties that determine whether a job scales."""

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar

import pytest
from pyspark.sql import DataFrameWriter

from tallyhall.catalogue import jobs
from tallyhall.plans.grants import theme_tables
from tallyhall.plans.media import (
    count_articles_by_medium,
    union_feeds,
    filter_reporting_period,
)

# Only workbook parsing, layout parsing, weighted fuzzy matching and connected components run in Python.
USES_PYTHON = """
    workbook_scan grant_report diversity_report grant_site_files grant_site_release
    layout_scan area_map_table school_engagement_map grant_ward_maps hex_distance_to_activity
    fuzzy_canonicalize_weighted ward_scorer_impact metric_alias_groups school_networks""".split()
PLANNED_JOBS = [name for name in jobs() if name not in ("csv_intake", "lookup_repair")]


def get_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def plans_by_job(spark, awkward_dir):
    """The physical plans of each job's result and of every table it writes. Those of stream batches are pooled."""
    current_job = ContextVar("job", default="stream batches")
    plans = defaultdict(list)
    original_init = DataFrameWriter.__init__

    def record_plan(df):
        plans[current_job.get()].append(
            df._jdf.queryExecution().executedPlan().toString()
        )

    def run_job(job):
        current_job.set(job)
        record_plan(jobs()[job](spark, awkward_dir))

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(
            DataFrameWriter,
            "__init__",
            lambda writer, df: record_plan(df) or original_init(writer, df),
        )
        list(pool.map(run_job, PLANNED_JOBS))
    return plans


@pytest.mark.parametrize("job", [*PLANNED_JOBS, "stream batches"])
def test_no_cross_joins_or_unexpected_python_operators(plans_by_job, job):
    plans = "".join(plans_by_job[job])
    assert plans and not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", plans
    )
    assert bool(re.search("Python|InArrow|InPandas", plans)) == (job in USES_PYTHON)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir, capsys):
    feeds = union_feeds(
        *(
            spark.read.parquet(f"{sample_dir}/media_{feed}.parquet")
            for feed in ("current", "historic")
        )
    )
    media_plan = get_plan(
        count_articles_by_medium(filter_reporting_period(feeds)), capsys
    )
    assert (
        len(re.findall(r"PushedFilters: .*GreaterThanOrEqual\(news_date", media_plan))
        == 2
    )
    assert "custom_tags" not in media_plan
    assert "In(sheet" in get_plan(
        jobs()["clean_metric_sheets"](spark, sample_dir), capsys
    )
    assert "period_1" not in get_plan(
        jobs()["theme_catalogue"](spark, sample_dir), capsys
    )


def test_partial_window_limit_reduces_skew_before_shuffle(spark, sample_dir, capsys):
    assert re.search(
        r"row_number\(\), 1, Partial",
        get_plan(jobs()["social_audience_trend"](spark, sample_dir), capsys),
    )


@pytest.mark.parametrize(
    "job", ["clean_metric_sheets", "decode_list_column", "ticket_extracts"]
)
def test_row_level_jobs_do_not_shuffle(spark, sample_dir, capsys, job):
    assert "Exchange" not in get_plan(jobs()[job](spark, sample_dir), capsys)


@pytest.mark.parametrize(
    "job", ["fuzzy_canonicalize", "school_engagement_map", "strand_scorecard"]
)
def test_fuzzy_scoring_is_not_duplicated_by_filter_pushdown(
    spark, sample_dir, capsys, written_plans, job
):
    plans = get_plan(jobs()[job](spark, sample_dir), capsys) + "".join(written_plans)
    lines = [line for line in plans.splitlines() if "levenshtein" in line]
    assert len(lines) == 1 and not re.match(r"Condition|\W*Filter", lines[0])


@pytest.mark.parametrize("job", ["scheme_scorecard", "strand_scorecard"])
def test_scorecard_scans_cells_and_sheet_list_once_each(plans_by_job, job):
    scans = re.findall(
        r"FileScan parquet \[[^\]]*sheet#[^\]]*", "".join(plans_by_job[job])
    )
    assert sorted("period_1" in scan for scan in scans) == [False, True]


def test_layout_is_parsed_once(spark, sample_dir, capsys):
    assert (
        get_plan(jobs()["area_map_table"](spark, sample_dir), capsys).count(
            "_read_layouts"
        )
        == 1
    )


def test_theme_tables_use_single_shuffle(spark, sample_dir, capsys):
    tables = theme_tables(jobs()["clean_metric_sheets"](spark, sample_dir))
    assert get_plan(tables, capsys).count(") Exchange") == 1
