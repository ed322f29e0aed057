"""Tests for the on-disk format of published tables and their behaviour on reruns."""

import csv
from datetime import datetime
from itertools import count
from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, posexplode

from tallyhall import files
from tallyhall.__main__ import main
from tallyhall.catalogue import jobs
from tallyhall.plans import media
from tallyhall.plans.grants import publish_by_theme, read_theme_tables
from tallyhall.plans.media import TotalsMismatchError
from tallyhall.plans.reports import CHECK_COLUMNS
from tallyhall.sinks.published import (
    CSV_READ_OPTIONS,
    CSV_WRITE_OPTIONS,
    SUPERSEDED_DIR,
    IncompleteTableError,
    Publication,
    recover_pending_swaps,
    resolve_readable_path,
)
from tests.support import (
    assert_same_rows,
    read_current_tree,
    read_files,
    read_rows,
    collect_rows,
    session_settings,
    write_files,
    write_tables,
    xlsx,
)

TEXTS = [
    "",
    " a ",
    "a\rb",
    "a\r\nb",
    "\n",
    '"',
    '""',
    'a"b',
    "\\",
    '\\"',
    "#x",
    "\0",
    "\ufeffa",
    ",",
    "007",
    "🎪",
    "a/b=%2F",
]


def read_csv_files(folder):
    """Return the records of each CSV file under ``folder``, one list per file, ordered by path."""
    records_per_file = []
    for path in sorted(Path(folder).rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records_per_file.append(list(csv.reader(file)))
    return records_per_file


def folders(root):
    return {str(path.parent.relative_to(root)) for path in Path(root).rglob("part-*")}


def test_csv_part_files_preserve_special_characters_headers_and_sort_order(
    spark, tmp_path
):
    df = (
        spark.range(1)
        .select(posexplode(lit([*TEXTS, None])).alias("n", "text"))
        .select("text", "n")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        df.orderBy("n").write.options(**CSV_WRITE_OPTIONS).csv(f"{tmp_path}/t")
    assert_same_rows(
        spark.read.schema(df.schema).options(**CSV_READ_OPTIONS).csv(f"{tmp_path}/t"),
        df,
    )
    part_files = read_csv_files(tmp_path)
    assert len(part_files) > 1 and all(
        records[0] == ["text", "n"] for records in part_files
    )
    assert [record[0] for records in part_files for record in records[1:]] == [
        *TEXTS,
        "",
    ]


def test_partitions_use_theme_names_and_invalid_names_are_logged(
    spark, tmp_path, caplog
):
    valid_names = ["T" * 200, "t" * 249, "/" * 83]
    invalid_names = ["t" * 250, "/" * 84, "é" * 300, "__HIVE_DEFAULT_PARTITION__"]
    themes = {
        text.rstrip()
        for text in [*TEXTS, "Age", "AGE", "..", *valid_names, *invalid_names]
    }
    rows = [
        {"workbook_id": 1, "sheet": "Ember 2024", "theme": theme, "metric": "m"}
        for theme in themes
    ]
    data_dir = write_tables(tmp_path / "data", grant_rows=rows)
    assert {
        row.theme
        for row in jobs()["metrics_dataset"](spark, data_dir, str(tmp_path)).collect()
    } == themes
    partition_values = {
        unquote(Path(folder).name.removeprefix("theme="))
        for folder in folders(tmp_path / "metrics")
    }
    assert themes - partition_values == {"", "\0", *invalid_names}
    assert len([record for record in caplog.records if "digest" in record.message]) == 6
    jobs()["theme_tables"](spark, data_dir, str(tmp_path))
    assert f"scheme=ember/theme_slug={'t' * 200}" in folders(tmp_path / "theme_tables")


def test_rerun_removes_stale_partitions(spark, tmp_path):
    tables = spark.sql(
        "VALUES ('ember', 'WEB/PORTAL USE', 1), ('lantern', 'AGE - FUNDED', 2) AS (scheme, theme, value)"
    )
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        publish_by_theme(tables, str(tmp_path))
        assert folders(tmp_path) == {
            "scheme=ember/theme_slug=web_portal_use",
            "scheme=lantern/theme_slug=age_funded",
        }
        assert collect_rows(
            publish_by_theme(tables.filter("value = 2"), str(tmp_path))
        ) == [("lantern", "AGE - FUNDED", 2)]
        assert folders(tmp_path) == {"scheme=lantern/theme_slug=age_funded"}


def test_overflow_on_rerun_preserves_previous_output(spark, tmp_path):
    def publish(cell):
        row = {
            "workbook_id": 1,
            "sheet": "Ember 2024",
            "theme": "BIDS",
            "metric": "m",
            "period_1": cell,
        }
        jobs()["theme_tables"](
            spark, write_tables(tmp_path / cell, grant_rows=[row]), f"{tmp_path}/out"
        )

    publish("7")
    before = read_files(tmp_path / "out")
    with pytest.raises(PySparkException, match="64 bits"):
        publish("1e19")
    assert read_files(tmp_path / "out") == before
    assert collect_rows(
        read_theme_tables(spark, f"{tmp_path}/out/theme_tables").select("value")
    ) == [(7,)]


def test_failure_in_one_report_table_leaves_other_tables_unchanged(spark, tmp_path):
    def publish(cell):
        workbook = xlsx(
            {"Ember 2024": [["THEME", "METRIC", "PERIOD"], ["BIDS", "m", cell]]}
        )
        inbox = [{"file_id": 7, "file_path": "a.xlsx", "file_bytes": workbook}]
        data_dir = write_tables(
            tmp_path / cell,
            source_files=inbox,
            wards=[{"wd21cd": "W", "wd21nm": "Ash"}],
        )
        jobs()["grant_report"](spark, data_dir, f"{tmp_path}/out")

    publish("7")
    before = read_files(tmp_path / "out/project_summary")
    with pytest.raises(PySparkException, match="64 bits"):
        publish("1e19")
    assert read_files(tmp_path / "out/project_summary") == before != {}


@pytest.mark.parametrize(
    "job, source",
    [("media_export", "media_current"), ("metrics_dataset", "grant_rows")],
)
def test_rerun_on_corrupt_input_preserves_previous_table(
    spark, awkward_dir, tmp_path, job, source
):
    published_df = jobs()[job](spark, awkward_dir, f"{tmp_path}/out")
    rows = published_df.collect()
    before = read_files(tmp_path / "out")
    write_files(tmp_path, {f"{source}.parquet": "cut off"})
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        jobs()[job](spark, str(tmp_path), f"{tmp_path}/out")
    assert read_files(tmp_path / "out") == before
    assert_same_rows(published_df, rows)


def publish_texts(spark, folder, **texts):
    with Publication(spark, str(folder)) as publication:
        for name, text in texts.items():
            write_files(Path(publication.draft(name)), {"part-0": text, "_SUCCESS": ""})


def read_published_texts(folder):
    return {path.parent.name: path.read_text() for path in folder.glob("*/part-0")}


def inject_rename_failures(patch, failing_indices):
    """Patch ``files.move`` to fail on calls whose zero-based index is in ``failing_indices``."""
    call_counter, original_move = count(), files.move

    def move_or_fail(*args):
        if next(call_counter) in failing_indices:
            raise OSError("stopped")
        original_move(*args)

    patch.setattr(files, "move", move_or_fail)


@pytest.mark.parametrize("step", range(4))
def test_swap_rolls_back_on_any_rename_failure(spark, tmp_path, monkeypatch, step):
    publish_texts(spark, tmp_path, a="old", b="old")
    before = read_files(tmp_path)
    inject_rename_failures(monkeypatch, [step])
    with pytest.raises(OSError, match="stopped"):
        publish_texts(spark, tmp_path, a="new", b="new")
    assert read_files(tmp_path) == before


@pytest.mark.parametrize("step", range(1, 4))
def test_next_run_completes_interrupted_swap(spark, tmp_path, monkeypatch, step):
    publish_texts(spark, tmp_path, a="old", b="old")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        inject_rename_failures(patch, range(step, 99))
        publish_texts(spark, tmp_path, a="new", b="new")
    publish_texts(spark, tmp_path, a="newest")
    assert read_published_texts(tmp_path) == {"a": "newest", "b": "new"}
    history = [
        read_published_texts(version)
        for version in sorted((tmp_path / SUPERSEDED_DIR).iterdir())
    ]
    assert history == [{"a": "old", "b": "old"}, {"a": "new"}]


def simulate_crash_during_swap(spark, folder, step):
    """Publish two tables, then simulate a crash at rename index ``step`` while publishing new versions of both."""
    publish_texts(spark, folder, a="old", b="old")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        inject_rename_failures(patch, range(step, 99))
        publish_texts(spark, folder, a="new", b="new")


@pytest.mark.parametrize("step", range(1, 4))
def test_reads_are_consistent_across_tables_after_interrupted_swap(
    spark, tmp_path, step
):
    simulate_crash_during_swap(spark, tmp_path, step)
    before = read_files(tmp_path)
    assert read_published_texts(tmp_path) != {"a": "new", "b": "new"}
    contents = [
        files.read_text(
            spark, resolve_readable_path(spark, f"{tmp_path}/{name}") + "/part-0"
        )
        for name in "ab"
    ]
    assert contents == ["new", "new"] and read_files(tmp_path) == before


@pytest.mark.parametrize("step, waiting", [(1, "a, b"), (2, "b"), (3, "b")])
def test_recover_command_completes_interrupted_swap(
    spark, tmp_path, monkeypatch, capsys, step, waiting
):
    monkeypatch.setattr("tallyhall.__main__.build_session", lambda cores, conf: spark)
    simulate_crash_during_swap(spark, tmp_path, step)
    for recovered in (waiting, "nothing"):
        main(["recover", f"{tmp_path}/"])
        assert capsys.readouterr().out == f"Put in place: {recovered}\n"
    assert read_published_texts(tmp_path) == {"a": "new", "b": "new"}
    assert [
        read_published_texts(version)
        for version in (tmp_path / SUPERSEDED_DIR).iterdir()
    ] == [{"a": "old", "b": "old"}]


def test_uncommitted_staged_tables_are_ignored(spark, tmp_path):
    publish_texts(spark, tmp_path, a="old")
    write_files(
        Path(Publication(spark, str(tmp_path)).draft("a")),
        {"part-0": "early", "_SUCCESS": ""},
    )
    assert resolve_readable_path(spark, f"{tmp_path}/a") == f"{tmp_path}/a"
    assert recover_pending_swaps(spark, str(tmp_path)) == [] and read_published_texts(
        tmp_path
    ) == {"a": "old"}


def test_theme_tables_are_readable_when_interrupted_swap_leaves_target_missing(
    spark, tmp_path, monkeypatch
):
    def publish(cell):
        row = {
            "workbook_id": 1,
            "sheet": "Ember 2024",
            "theme": "BIDS",
            "metric": "m",
            "period_1": cell,
        }
        jobs()["theme_tables"](
            spark, write_tables(tmp_path / cell, grant_rows=[row]), f"{tmp_path}/out"
        )

    publish("7")
    inject_rename_failures(monkeypatch, range(1, 99))
    with pytest.raises(OSError, match="stopped"):
        publish("8")
    assert not (tmp_path / "out/theme_tables").exists()
    assert collect_rows(
        read_theme_tables(spark, f"{tmp_path}/out/theme_tables").select(
            "scheme", "value"
        )
    ) == [("ember", 8)]


def test_non_table_directory_is_not_overwritten(spark, awkward_dir, tmp_path):
    unrelated_file = tmp_path / "event_headlines" / "minutes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep")
    with pytest.raises(FileExistsError, match="minutes.txt"):
        jobs()["event_headlines"](spark, awkward_dir, str(tmp_path))
    assert unrelated_file.exists()


def test_site_rerun_completes_partial_output_and_excludes_stale_files(spark, tmp_path):
    def publish(*rows):
        workbook = xlsx({"Ember 2024": [["THEME", "METRIC", "PERIOD"], *rows]})
        inbox = [{"file_id": 7, "file_path": "a.xlsx", "file_bytes": workbook}]
        data_dir = write_tables(
            tmp_path / "data",
            source_files=inbox,
            wards=[{"wd21cd": "W", "wd21nm": "Ash, Elm"}],
        )
        jobs()["grant_site_files"](spark, data_dir, f"{tmp_path}/my site")
        return read_current_tree(tmp_path / "my site")

    rows = [
        ["BIDS", "a,b", "2"],
        ["BIDS", "Total", "3"],
        [" X: Y", "c", "1"],
        [" x: y", "d", "4"],
    ]
    rows += [
        ["WARDS - FUNDED", "Ash, Elm", "5"],
        ["WARDS - APPLICANT BASED", "Nowhere", "6"],
    ]
    rows += [["AGE (FUNDED)", "e", "1"]]
    expected = {
        "7/ember/bids.csv": "THEME,Total,a b,total\nBIDS,3,2,5\n",
        "7/ember/_x:_y.csv": "THEME,d,total\n x: y,4,4\n",
        "7/ember/wards_funded.csv": 'ward_code,metric,ward_name,value\nW,WARDS - FUNDED,"Ash, Elm",5\n',
        "7/ember/wards_applicant_based.csv": "ward_code,metric,ward_name,value\n",
    }
    assert publish(*rows) == expected
    for missing_file in ("CURRENT", "bids.csv"):
        next(tmp_path.rglob(missing_file)).unlink()
    assert publish(*rows) == expected
    assert len(list((tmp_path / "my site" / "site_files").iterdir())) == 2
    assert publish(["NEW", "n", "1"]) == {"7/ember/new.csv": "THEME,n,total\nNEW,1,1\n"}


def test_programme_report_replaces_partial_output_from_interrupted_run(
    spark, sample_dir, tmp_path
):
    for name in CHECK_COLUMNS:
        (tmp_path / name / "_temporary").mkdir(parents=True)
        (tmp_path / name / "part-00000.csv").write_text("title\nstale\n")
    with pytest.raises(IncompleteTableError):
        read_theme_tables(spark, f"{tmp_path}/social_headlines")
    report = jobs()["programme_report"](spark, sample_dir, str(tmp_path)).collect()
    assert {path.name for path in tmp_path.iterdir()} == {
        *CHECK_COLUMNS,
        SUPERSEDED_DIR,
    }
    superseded_tables = {path.name for path in tmp_path.glob(f"{SUPERSEDED_DIR}/*/*")}
    assert superseded_tables == {row.report for row in report} == set(CHECK_COLUMNS)
    for name, row_count, check_sum in report:
        rows = [
            dict(zip(records[0], record))
            for records in read_csv_files(tmp_path / name)
            for record in records[1:]
        ]
        assert (len(rows), sum(int(row[CHECK_COLUMNS[name]] or 0) for row in rows)) == (
            row_count,
            check_sum,
        )
    counts = [
        int(record[1])
        for records in read_csv_files(tmp_path / "entity_engagement_counts")
        for record in records[1:]
    ]
    assert counts == sorted(counts, reverse=True)


def test_monthly_tag_totals_mismatch_preserves_previous_output(
    spark, awkward_dir, tmp_path, monkeypatch
):
    media.run_media_monthly_tags(spark, awkward_dir, str(tmp_path))
    before = read_csv_files(tmp_path)
    monkeypatch.setattr(media, "row_total", lambda regions: col("local"))
    with pytest.raises(TotalsMismatchError):
        media.run_media_monthly_tags(spark, awkward_dir, str(tmp_path))
    assert read_csv_files(tmp_path) == before


def test_media_export_is_sorted_by_date_with_nulls_last(spark, awkward_dir, tmp_path):
    jobs()["media_export"](spark, awkward_dir, str(tmp_path))
    dates = [
        datetime.fromisoformat(record[1] or "9999-01-01")
        for records in read_csv_files(tmp_path)
        for record in records[1:]
    ]
    assert dates == sorted(dates)


def test_each_strand_summary_has_only_its_own_schemes(spark, awkward_dir, tmp_path):
    jobs()["strand_summary"](spark, awkward_dir, str(tmp_path))
    assert {
        path.name: read_csv_files(path)[0][0][3:] for path in tmp_path.iterdir()
    } == {
        "project_summary": [
            "total_ember",
            "total_bridge_project",
            "total_lantern",
            "total_project",
        ],
        "revenue_summary": [
            "total_bridge_revenue",
            "total_harvest",
            "total_civic_pillars",
            "total_revenue",
        ],
    }


def test_every_school_event_is_either_accepted_or_quarantined(
    spark, sample_dir, tmp_path
):
    jobs()["school_event_validation"](spark, sample_dir, str(tmp_path))
    ids = [
        collect_rows(
            spark.read.parquet(f"{tmp_path}/{name}/school_events").select("entry_id")
        )
        for name in ("accepted", "quarantine")
    ]
    assert all(ids)
    assert_same_rows(
        ids[0] + ids[1],
        [(entry["entry_id"],) for entry in read_rows(sample_dir, "school_events")],
    )
