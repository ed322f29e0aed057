"""Tests that incremental tables and streams are independent of batch boundaries and recover after a failure."""

import os
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from tallyhall.catalogue import jobs
from tallyhall.plans.grant_reviews import CurrentMetricsTable
from tallyhall.plans.media import MonthlyCoverage
from tallyhall.plans.social import SocialWeeksTable
from tallyhall.plans.sql import CURRENT_METRICS, CURRENT_WEEKS
from tallyhall.settings import TriggerSettings
from tallyhall.sinks import stored
from tallyhall.sources.tables import SCHEMAS
from tallyhall.streaming.jobs import ReplacedInputError, build_source_options
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    query,
    collect_rows,
    session_settings,
    table,
    write_tables,
    xlsx,
)
from tests.test_against_sql import STATEMENTS


@contextmanager
def stopped_after_writing(part_of_path, marked=True):
    """Fail the job after it writes Parquet files to a matching path, but before the write is committed."""
    original_write = DataFrameWriter.parquet

    def write_then_fail(writer, path):
        original_write(writer, path)
        if part_of_path in path or any(Path(path).glob(f"*/batch{part_of_path}")):
            if not marked:
                Path(path, "_SUCCESS").unlink()
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_then_fail)
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match="stopped by the test"
        ):
            yield


def test_keyed_table_compacts_and_ignores_uncommitted_batches(spark, tmp_path):
    keyed_table = stored.KeyedTable(
        spark, str(tmp_path), "id bigint, value int", ["id"], compact_after=2
    )
    for batch_id in (0, 1, 1, 2, 2, 3):
        keyed_table.upsert(
            spark.range(batch_id, batch_id + 2).selectExpr(
                "id", f"{batch_id} AS value"
            ),
            batch_id,
        )
    (tmp_path / "whole=4").mkdir()
    assert keyed_table.folders_in_use() == ["changes=3", "whole=2"]
    assert_same_rows(keyed_table.read(), [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)])
    assert_same_rows(keyed_table.read(before=2), [(0, 0), (1, 1), (2, 1)])


def test_small_batch_lookup_prunes_pages_of_sorted_table(spark, tmp_path):
    keyed_table = stored.KeyedTable(
        spark, str(tmp_path), "id bigint, value bigint", ["id"], sorted_by="id"
    )
    keyed_table.upsert(
        spark.range(0, 400_000, 1, 1).selectExpr(
            "id * 7919 % 400000 AS id", "id AS value"
        ),
        0,
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = keyed_table.read(matching=spark.range(7919, 7920))
        assert collect_rows(matched_df) == [(7919, 1)]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 40_000
    assert keyed_table.read(matching=spark.range(5000)).count() == 5000


def test_partitioned_table_rejects_rows_outside_target_partitions(spark, tmp_path):
    partitioned_table = stored.PartitionedTable(
        spark, str(tmp_path), "id bigint, part string", "part"
    )
    df = spark.range(2).selectExpr("id", "string(id) AS part")
    with pytest.raises(ValueError, match="outside"):
        partitioned_table.replace({"0"}, df)
    assert partitioned_table.read().isEmpty()


def test_workbook_merge_handles_late_data_replays_and_failures(
    spark, awkward_dir, tmp_path
):
    grants_df = spark.read.parquet(f"{awkward_dir}/grant_rows.parquet")
    first_df = grants_df.filter("workbook_id IN (0, 5, 7)")
    second_df = grants_df.filter("workbook_id NOT IN (0, 5, 7)")
    metrics_table = CurrentMetricsTable(spark, str(tmp_path))
    metrics_table.merge(first_df)
    rows_before = collect_rows(metrics_table.read())
    with stopped_after_writing("changes=1", marked=False):
        metrics_table.merge(second_df)
    assert_same_rows(metrics_table.read(), rows_before)
    for batch_df in (second_df, first_df):
        metrics_table.merge(batch_df)
    assert metrics_table.table.folders_in_use() == ["changes=1", "changes=0"]
    assert_same_rows(
        metrics_table.read(), query(awkward_dir, CURRENT_METRICS).fetchall()
    )


def test_social_merge_handles_out_of_order_exports_and_failures(
    spark, awkward_dir, tmp_path
):
    social_df = spark.read.parquet(f"{awkward_dir}/social_weekly.parquet")
    weeks_table = SocialWeeksTable(spark, str(tmp_path))
    weeks_table.merge(social_df.filter("year(loaded_at) > 2020"))
    with stopped_after_writing("version=2"):
        weeks_table.merge(social_df.filter("year(loaded_at) = 2020"))
    for _ in range(2):
        weeks_table.merge(social_df.filter("year(loaded_at) = 2020"))
    assert_same_rows(weeks_table.read(), query(awkward_dir, CURRENT_WEEKS).fetchall())
    assert_same_rows(
        weeks_table.quarantine.read(), social_df.filter("week_ending IS NULL")
    )


@pytest.mark.parametrize("stop", ["articles/version=2", "summary/version=2"])
def test_refresh_rewrites_only_affected_month_partitions(spark, tmp_path, stop):
    def make_articles_df(*versions):
        rows = [
            {
                "article_id": article_id,
                "news_date": month and datetime(2023, month, 9),
                "loaded_at": datetime(2024, 1, load_day),
            }
            for article_id, month, load_day in versions
        ]
        return table(
            spark,
            "media_current",
            *(row | {"programme_id": 1, "uv": 1.5} for row in rows),
        )

    coverage = MonthlyCoverage(spark, str(tmp_path))
    coverage.refresh(make_articles_df((1, 1, 5), (2, 2, 5), (3, 3, 5), (4, 4, 5)))
    corrections_df = make_articles_df((1, 6, 4), (2, 3, 6), (4, None, 6))
    with stopped_after_writing(stop):
        coverage.refresh(corrections_df)
    for _ in range(2):
        coverage.refresh(corrections_df)
    assert coverage.summary.folders_in_use() == [
        "version=1/month=2023-01",
        "version=2/month=2023-03",
    ]
    assert_same_rows(
        coverage.read(), [(1, "2023-01", 1, 0, 1), (1, "2023-03", 2, 0, 3)]
    )


@pytest.mark.parametrize(
    "job", [job for job in STATEMENTS if job.startswith("stream_")]
)
def test_stream_resumes_without_losing_or_duplicating_batches(
    spark, awkward_dir, tmp_path, job
):
    with stopped_after_writing("=1"):
        jobs()[job](spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        jobs()[job](spark, awkward_dir, str(tmp_path)),
        query(awkward_dir, STATEMENTS[job]).fetchall(),
    )


def test_inbox_stream_writes_each_workbook_exactly_once_after_restart(
    spark, awkward_dir, tmp_path
):
    with stopped_after_writing("quarantine/batch=1"):
        jobs()["stream_workbook_inbox"](spark, awkward_dir, str(tmp_path))
    log_df = jobs()["stream_workbook_inbox"](spark, awkward_dir, str(tmp_path))
    metrics_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/stream_workbook_inbox/{name}")
        for name in ("metrics", "quarantine")
    )
    assert log_df.count() == 6
    assert_same_rows(
        metrics_df.groupBy("workbook_id").count(),
        log_df.filter("row_count > 0").select("file_id", "row_count"),
    )
    assert (
        quarantine_df.filter("outcome = 'unreadable'").count()
        == log_df.filter("status = 'unreadable'").count()
        == 2
    )


def test_inbox_stream_ingests_workbooks_regardless_of_modification_time(
    spark, tmp_path
):
    (tmp_path / "source_files").mkdir()
    for file_count, mtime in enumerate([1_700_000_000, 1_000_000_000], 1):
        file = tmp_path / "source_files" / f"return {file_count}.xlsx"
        file.write_bytes(
            xlsx({"Ember 2024": [["THEME", "METRIC", "PERIOD"], ["BIDS", "All", "3"]]})
        )
        os.utime(file, (mtime, mtime))
        log_df = jobs()["stream_workbook_inbox"](
            spark, str(tmp_path), f"{tmp_path}/out"
        )
        assert (
            collect_rows(log_df.select("status", "total_sum"))
            == [("loaded", 3.0)] * file_count
        )


def test_late_arriving_file_merges_two_spells(spark, tmp_path):
    input_dir = tmp_path / "school_events.parquet"
    input_dir.mkdir()

    def ingest_and_collect_spells(name, *days):
        pq.write_table(
            make_arrow_table(
                "school_events",
                ({"event_date": day, "school_list": "A"} for day in days),
            ),
            input_dir / name,
        )
        return collect_rows(
            jobs()["stream_school_spells"](spark, str(tmp_path), f"{tmp_path}/out")
        )

    assert (
        len(
            ingest_and_collect_spells(
                "first.parquet", date(2023, 1, 1), date(2023, 2, 26)
            )
        )
        == 2
    )
    assert ingest_and_collect_spells("late.parquet", date(2023, 1, 29)) == [
        ("A", date(2023, 1, 1), date(2023, 2, 26), 3)
    ]


def test_quarantine_persists_across_runs_and_replay_is_idempotent(spark, tmp_path):
    for account_id in (1, 2, 2, 1):
        export = [
            {
                "account_id": account_id,
                "platform": "twitter",
                "loaded_at": datetime(2024, 1, 1),
            }
        ]
        jobs()["social_weekly_upsert"](
            spark, write_tables(tmp_path / "data", social_weekly=export), str(tmp_path)
        )
    quarantine_df = SocialWeeksTable(
        spark, f"{tmp_path}/social_weeks"
    ).quarantine.read()
    assert_same_rows(quarantine_df.select("account_id"), [(1,), (2,)])


def test_merge_writes_only_the_revised_return(spark, tmp_path):
    def make_workbooks_df(day, return_ids):
        base_row = {
            "saved_at": datetime(2024, 1, day),
            "sheet": "Ember 2024",
            "theme": "T",
            "metric": f"m{day}",
        }
        return table(
            spark,
            "grant_rows",
            *(
                base_row | {"return_id": n, "workbook_id": 100 * day + n}
                for n in return_ids
            ),
        )

    metrics_table = CurrentMetricsTable(spark, str(tmp_path))
    metrics_table.merge(make_workbooks_df(1, range(50)))
    metrics_table.merge(make_workbooks_df(2, [7]))
    assert set(pq.read_table(tmp_path / "changes=1")["return_id"].to_pylist()) == {7}
    assert_same_rows(
        metrics_table.read().select("return_id", "metric"),
        [(n, "m2" if n == 7 else "m1") for n in range(50)],
    )


def append_input_file(data_dir, name, *rows):
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def make_article(article_id, month, day=1):
    timestamp = datetime(2023, month, day, 9)
    return {
        "article_id": article_id,
        "programme_id": 1,
        "news_date": timestamp,
        "loaded_at": timestamp,
    }


def test_late_coverage_is_deduplicated_and_writes_only_affected_dates(spark, tmp_path):
    days = [date(2023, 1, 1), date(2023, 1, 1), date(2023, 1, 8), date(2023, 9, 1)]
    append_input_file(
        tmp_path,
        "school_events",
        *({"programme_id": 1, "event_date": day} for day in days),
    )
    append_input_file(
        tmp_path, "media_current", make_article(1, 1, 7), make_article(2, 9, 8)
    )
    jobs()["stream_event_coverage"](spark, str(tmp_path), f"{tmp_path}/out")
    append_input_file(
        tmp_path, "media_current", make_article(1, 1, 2), make_article(1, 1, 8)
    )
    expected = [
        (1, days[0], 2, 1, datetime(2023, 1, 2, 9)),
        (1, days[2], 1, 1, datetime(2023, 1, 8, 9)),
    ]
    expected += [(1, days[3], 1, 0, None)]
    assert_same_rows(
        jobs()["stream_event_coverage"](spark, str(tmp_path), f"{tmp_path}/out"),
        expected,
    )
    output_dir = tmp_path / "out" / "stream_event_coverage"
    assert max(
        pq.read_table(output_dir / "table" / "changes=1")["event_date"].to_pylist()
    ) == date(2023, 1, 8)
    assert pq.read_table(output_dir / "sightings" / "changes=1")[
        "article_id"
    ].to_pylist() == [1]


def test_article_batch_reads_only_matching_month_partitions(spark, tmp_path):
    append_input_file(tmp_path, "media_current", make_article(1, 1), make_article(2, 2))
    jobs()["stream_media_distinct_articles"](spark, str(tmp_path), f"{tmp_path}/out")
    january_file = next(tmp_path.glob("out/*/table/load_month=2023-01/*/part-*"))
    original_bytes = january_file.read_bytes()
    # Corrupt the file so that the stream fails if it reads this partition.
    january_file.write_bytes(b"junk")
    append_input_file(tmp_path, "media_current", make_article(2, 2), make_article(3, 2))
    jobs()["stream_media_distinct_articles"](spark, str(tmp_path), f"{tmp_path}/out")
    january_file.write_bytes(original_bytes)
    articles_df = spark.read.parquet(
        f"{tmp_path}/out/stream_media_distinct_articles/table"
    )
    assert_same_rows(articles_df.select("article_id"), [(1,), (2,), (3,)])


def test_stream_started_on_empty_directory_reads_fifty_files_in_one_batch(
    spark, tmp_path
):
    (tmp_path / "school_events.parquet").mkdir()
    options = build_source_options(
        spark,
        f"{tmp_path}/school_events.parquet",
        f"{tmp_path}/out",
        TriggerSettings(every="1 second"),
    )
    events_df = spark.readStream.schema(SCHEMAS["school_events"]).load(**options)
    for entry_id in range(50):
        append_input_file(tmp_path, "school_events", {"entry_id": entry_id})
    batch_sizes = []
    writer = events_df.writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    streaming_query = writer.start(checkpointLocation=f"{tmp_path}/checkpoint")
    streaming_query.processAllAvailable()
    streaming_query.stop()
    assert batch_sizes == [50]


def test_stream_raises_when_single_input_file_is_replaced(spark, tmp_path):
    jobs()["stream_social_latest"](
        spark, write_tables(tmp_path, social_weekly=[]), f"{tmp_path}/out"
    )
    write_tables(tmp_path, social_weekly=[{"account_id": 1}])
    with pytest.raises(ReplacedInputError):
        jobs()["stream_social_latest"](spark, str(tmp_path), f"{tmp_path}/out")
