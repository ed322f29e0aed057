"""Tests for the CLI, its settings file and the shared checkpoint directory."""

import json
import re
import threading
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyhall.__main__ import main
from tallyhall.catalogue import get_job_arguments, jobs
from tallyhall.settings import MediaSettings, Scheme, Term
from tallyhall.workspace import run_concurrently, get_shared_folder, temporary_stages
from tests.support import read_current_tree, write_tables, xlsx

SHEET_LINES = [
    ["BIDS", "Eligible", "2"],
    ["BIDS", "Total", "2"],
    ["WARDS - FUNDED", "Mill North", "5"],
    ["WARDS - FUNDED", "Mill North", "6"],
    ["AGE (APPLIED)", "Young", "9"],
    ["AGE (FUNDED)", "Young", "1"],
    ["AGE (APPLIED)", "Old", "30"],
]
WARDS = [{"wd21cd": "W1", "wd21nm": "Mill North", "line_no": 1}]
DEFAULT_CHECKS = {
    "theme_tables": (3, 108),
    "area_metrics": (2, 11),
    "strand_summary": (7, 155),
    "applied_vs_funded": (1, 10),
    "area_coverage": (1, 40),
}


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr("tallyhall.__main__.build_session", lambda cores, conf: spark)
    return lambda *args: main([str(arg) for arg in args])


def test_list_command_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(jobs())
    assert all(line.endswith(".") for line in lines)


def test_jobs_write_under_output_directory(spark, command, awkward_dir, tmp_path):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(
        json.dumps({"hand_set": {"total_events": 77}, "as_of": "2030-01-01"})
    )
    for job in ("event_headlines", "volunteer_funnel"):
        command(
            "run", job, awkward_dir, "--output", tmp_path, "--settings", settings_path
        )
    assert (
        spark.read.csv(f"{tmp_path}/event_headlines", header=True).first().total_events
        == "77"
    )
    assert spark.read.parquet(f"{tmp_path}/volunteer_funnel").count() == 20
    assert settings_path.exists()


@pytest.mark.parametrize(
    "settings, changed",
    [
        ({}, {}),
        ({"grants": {"exclude_from_total": ["Total"]}}, {"theme_tables": (3, 104)}),
        ({"grants": {"one_row_per_ward": True}}, {"area_metrics": (1, 5)}),
        ({"grants": {"summary_labels_from": "ember"}}, {"strand_summary": (6, 55)}),
        ({"grants": {"nonzero_counts": "either"}}, {"applied_vs_funded": (2, 40)}),
        ({"log_wards": {"min_score": 90}}, {"area_coverage": (1, 20)}),
    ],
)
def test_each_setting_affects_only_its_own_report(
    command, tmp_path, capsys, settings, changed
):
    sheet_rows = [("Ember 2024", *record) for record in SHEET_LINES] + [
        ("Harvest 2024", "BIDS", "Other", "100")
    ]
    columns = ("workbook_id", "row_no", "sheet", "theme", "metric", "period_1")
    rows = [
        dict(zip(columns, (1, row_no, *record)))
        for row_no, record in enumerate(sheet_rows)
    ]
    events = [{"ward_list": "['Mill North', 'Online']", "pupil_count": 20.0}]
    data_dir = write_tables(
        tmp_path / "data",
        grant_rows=rows,
        wards=WARDS,
        schools=[],
        school_events=events,
    )
    (tmp_path / "settings.json").write_text(json.dumps(settings))
    command(
        "run",
        "configured_reports",
        data_dir,
        "--output",
        tmp_path,
        "--settings",
        tmp_path / "settings.json",
    )
    printed_rows = re.findall(
        r"\| *(\w+)\| *\w+\| *(\d+)\| *([\d.]+)\|", capsys.readouterr().out
    )
    assert {
        report: (int(row_count), float(check_sum))
        for report, row_count, check_sum in printed_rows
    } == DEFAULT_CHECKS | changed


def test_workbook_directory_is_exported_as_wide_csv_files(command, tmp_path):
    data_dir = write_tables(tmp_path / "data", wards=WARDS)
    Path(data_dir, "source_files").mkdir()
    workbook = xlsx({"Ember 2024": [["THEME", "METRIC", "PERIOD"], *SHEET_LINES]})
    Path(data_dir, "source_files", "chosen.xlsx").write_bytes(workbook)
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(
        json.dumps(
            {"grants": {"exclude_from_total": ["Total"], "ward_scorer": "weighted"}}
        )
    )
    command(
        "run",
        "grant_site_files",
        data_dir,
        "--output",
        tmp_path,
        "--settings",
        settings_path,
    )
    tree = {
        path.partition("/")[2]: text
        for path, text in read_current_tree(tmp_path).items()
    }
    assert tree.keys() == {"ember/bids.csv", "ember/wards_funded.csv"}
    assert tree["ember/bids.csv"] == "THEME,Eligible,Total,total\nBIDS,2,2,2\n"


def test_each_job_receives_only_relevant_settings():
    settings = {
        "media": {"end": "2030-01-31"},
        "grants": {"schemes": [{"sheet": "Seed 2030", "strand": "capital"}]},
        "definitions": [{"kpi": "k", "theme": "T", "metric": "m", "aliases": ["M"]}],
    }
    assert get_job_arguments(jobs()["media_by_medium"], settings) == {
        "media": MediaSettings(end=datetime(2030, 1, 31))
    }
    scorecard_args = get_job_arguments(jobs()["scheme_scorecard"], settings)
    assert scorecard_args["grants"].schemes == (Scheme("Seed 2030", "capital"),)
    assert scorecard_args["definitions"] == (Term("k", "T", "m", ("M",)),)
    with pytest.raises(ValueError, match="medai"):
        get_job_arguments(jobs()["media_by_medium"], {"medai": {}})


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_folder(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "hdfs:/c/"}, sparkContext=context
            )
        )
        == "hdfs:/c"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_raises_after_remaining_steps_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_session_config_is_restored_after_last_concurrent_job(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    barrier = threading.Barrier(2, timeout=30)

    def run_first_job():
        with temporary_stages(spark, free_shuffles=True):
            barrier.wait(), barrier.wait()
        barrier.wait()

    def run_second_job():
        barrier.wait()
        with temporary_stages(spark, free_shuffles=True):
            barrier.wait(), barrier.wait()
            return spark.conf.get(config_key)

    assert (
        run_concurrently(spark, run_first_job, run_second_job)[1] == "true"
        and spark.conf.get(config_key) == "false"
    )
