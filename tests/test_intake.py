"""Tests for ingesting source files into tables. The corrupt files used here are synthetic."""

import csv
import gzip
import io
import math
import random
import re
from collections import defaultdict
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.classic.dataframe import DataFrame

from tallyhall import files
from tallyhall.catalogue import get_job_arguments, jobs
from tallyhall.plans.intake import PROGRAMME_INPUTS, LoadRejectedError, load_csv_tables
from tallyhall.plans.sql import PROGRAMME_REPORT_CHECKS
from tallyhall.settings import Feed, PathTemplate
from tallyhall.sources import folders
from tallyhall.sources.deliveries import build_feed_schema, load_folder_deliveries
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_files,
    query,
    read_rows,
    collect_rows,
    write_files,
    write_tables,
)

WARDS = "wd21cd,wd21nm,line_no\n"
TICKETS_HEADER = "ward_code,orders,tickets\n"
SOCIAL_HEADER = "week_ending,audience_last,engagements_total,audience_gained_total,impressions_total"


def read_manifest(spark, output, name="csv_intake"):
    return {
        row.file_path: row
        for row in spark.read.parquet(f"{output}/manifests/{name}").collect()
    }


# --- Splitting files into records ---


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.text('a,"\r\né', max_size=5), min_size=2, max_size=3), min_size=1
    ),
    st.integers(1, 30),
)
def test_blocks_end_on_record_boundaries_without_data_loss(records, block_bytes):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    content = buffer.getvalue().encode()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(folders, "BLOCK_BYTES", block_bytes)
        blocks = list(folders.iter_record_blocks(io.BytesIO(content), ",", 0, math.inf))
    assert all(content[offset:].startswith(block) for offset, block in blocks)
    assert [
        record
        for _, block in blocks
        for record in csv.reader(io.StringIO(block.decode(), newline=""))
    ] == records


@pytest.mark.parametrize(
    "content", [b'a,b,"note\n1,2,3\n', b"a,b,note\r1,2,3\r", b"a,b\r\r\n1,2\r\r\n"]
)
def test_unclosed_quote_or_bare_carriage_return_raises_corrupt_file_error(content):
    with pytest.raises(folders.CorruptFileError):
        folders.read_first_record(io.BytesIO(content), ",")
    with pytest.raises(folders.CorruptFileError, match="after byte 4"):
        list(
            folders.iter_record_blocks(io.BytesIO(b"1,2\n" + content), ",", 0, math.inf)
        )


def test_header_is_read_without_scanning_entire_file():
    header = '\ufeff\r\n"a\nb",c\r\n'.encode()
    stream = io.BytesIO(header + b"1,2\n" * 100_000)
    assert folders.read_first_record(stream, ",") == header and stream.tell() <= 4096


@pytest.mark.parametrize("multi_line", [True, False])
def test_large_file_loads_each_row_once_across_blocks_and_splits(
    spark, tmp_path, monkeypatch, multi_line
):
    monkeypatch.setattr(folders, "BLOCK_BYTES", 700)
    monkeypatch.setattr(folders, "SPLIT_BYTES", 4000)
    # 20-byte records align the first file's split boundaries exactly with record boundaries.
    rows = [
        (f"W{n:04}", "Mill\n" if multi_line else "Mill,", 10_000 + n)
        for n in range(900)
    ]
    text = WARDS + "".join(f'{code},"{name}",{n}\n' for code, name, n in rows)
    input_files = {
        "a.csv": text,
        "b.csv": text.replace("W0000", "\nW0000"),
        "c.csv.gz": gzip.compress(text.encode()),
    }
    write_files(tmp_path / "wards", input_files)
    tables = load_csv_tables(
        spark, {"wards": f"{tmp_path}/wards"}, str(tmp_path), multi_line
    )
    assert_same_rows(tables["wards"], rows * 3)


def collect_blocks(spark, input_dir, multi_line=True):
    feed = Feed(
        "notes", paths=(PathTemplate("*.{format}"),), columns="one string, other string"
    )
    blocks_df = load_folder_deliveries(
        folders.list_files(spark, {"": str(input_dir)}), [feed], multi_line
    ).blocks
    return blocks_df.withColumn("task", spark_partition_id()).collect()


def parse_csv_records(content):
    return list(csv.reader(io.StringIO(content.decode(), newline="")))[1:]


@settings(max_examples=500, deadline=None)
@given(st.text('a,"\n', max_size=40), st.integers(1, 12))
def test_quote_scan_matches_csv_reader_from_either_initial_state(text, block_bytes):
    def find_record_ends(prefix):
        stream = io.StringIO(f"{prefix}{text}\nbeyond", newline="")
        return [stream.tell() - len(prefix) - 1 for _ in csv.reader(stream)][:-1]

    unquoted_ends = find_record_ends("")
    quoted_ends = find_record_ends('"begun earlier\n')
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(folders, "BLOCK_BYTES", block_bytes)
        state = folders.scan_quote_state(
            io.BytesIO(f"{text}\n".encode()), ",", 0, math.inf
        )
    assert (state["opens"], state["stays_open"]) == (
        len(text) not in unquoted_ends,
        len(text) not in quoted_ends,
    )
    assert state["closing"] == min(quoted_ends, default=None)


def test_multiline_files_split_only_on_record_boundaries(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "SPLIT_BYTES", 101)
    bodies = {
        "noise.csv": "".join(random.Random(3).choices('a,"\n', k=1500)) + '\n"a"\n',
        # Any byte range of this file parses as valid CSV whether it starts inside or outside quotes.
        "ambiguous.csv": '"\n","\n"\n' * 150,
        "pasted_table.csv": '1,"'
        + "7,8\r\n" * 90
        + '"\r\n'
        + "2,3\r\n" * 60
        + '4,"no\nline end"',
        "long_line.csv": "1,"
        + "x" * 350
        + '\n2,"'
        + "y" * 250
        + '\nz"\n'
        + '3,5" nail\n' * 30,
    }
    write_files(tmp_path, {name: f"one,other\n{body}" for name, body in bodies.items()})
    blocks = collect_blocks(spark, tmp_path)
    for name in bodies:
        file_blocks = sorted(
            (block for block in blocks if block.file_path == name),
            key=lambda block: block.block_start,
        )
        records = [
            record
            for block in file_blocks
            for record in parse_csv_records(block.file_bytes)
        ]
        assert records == parse_csv_records((tmp_path / name).read_bytes())
        assert len({block.task for block in file_blocks}) > 2


def test_unclosed_quote_is_reported_as_corrupt_in_both_split_modes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "SPLIT_BYTES", 101)
    write_files(
        tmp_path, {"open.csv": "one,other\n" + "1,2\n" * 40 + '3,"4\n' + "5,6\n" * 80}
    )
    for multi_line in (True, False):
        (error,) = (
            block.damage
            for block in collect_blocks(spark, tmp_path, multi_line)
            if block.damage
        )
        assert error.endswith("after byte 170")


def test_large_compressed_file_blocks_are_distributed_across_partitions(
    spark, tmp_path, monkeypatch
):
    content = b"one,other\n" + b"".join(
        b"%d,%b\n" % (n, b"x" * 10_000) for n in range(900)
    )
    write_files(
        tmp_path,
        {"large.csv.gz": gzip.compress(content), "small.csv": "one,other\n1,2\n"},
    )
    monkeypatch.setattr(
        folders, "SPLIT_BYTES", (tmp_path / "large.csv.gz").stat().st_size
    )
    blocks = sorted(
        collect_blocks(spark, tmp_path),
        key=lambda block: (block.file_path, block.block_start),
    )
    assert [
        record for block in blocks for record in parse_csv_records(block.file_bytes)
    ] == [*parse_csv_records(content), ["1", "2"]]
    assert len({block.task for block in blocks[:-1]}) > 2


# --- Full table loads ---


def test_each_csv_file_is_parsed_using_its_own_header(spark, tmp_path):
    social_csv = "account_id,programme_id,week_ending,audience_last,engagements_total,audience_gained_total,"
    social_csv += (
        "impressions_total,loaded_at\n1,2,2023-01-01,3,,,,2023-01-02 03:04:05.000006\n"
    )
    input_files = {
        "wards/a [1].csv": '\ufeffline_no,note,wd21nm,wd21cd\r\n1,x," Mill\r\n""North"" ",W1\r\n\r\n',
        "wards/late/b.csv": '\nwd21cd,wd21nm,line_no\nW2,"",2\n',
        "wards/b.csv.bak": "not,a,table\n",
        "social_weekly/twitter_weekly.csv": social_csv,
        "social_weekly/2024/platform=a%2Fb+c/part.csv": social_csv,
    }
    write_files(tmp_path / "in box", input_files)
    csv_dirs = {
        name: f"{tmp_path}/in box/{name}" for name in ("wards", "social_weekly")
    }
    tables = load_csv_tables(spark, csv_dirs, f"{tmp_path}/out")
    assert_same_rows(tables["wards"], [("W1", ' Mill\r\n"North" ', 1), ("W2", None, 2)])
    loaded_at = datetime(2023, 1, 2, 3, 4, 5, 6)
    assert_same_rows(
        tables["social_weekly"].select("platform", "loaded_at"),
        [("twitter", loaded_at), ("a/b+c", loaded_at)],
    )


@pytest.mark.parametrize(
    "text",
    [
        "wd21cd,line_no\nW1,1\n",
        "wd21cd,wd21nm,line_no\nW1,Mill,first\n",
        'line_no,wd21cd,wd21nm\n1,W1,"Mill\n2,W2,Elm',
    ],
)
def test_missing_column_or_malformed_data_raises_error_with_file_name(
    spark, tmp_path, text
):
    write_files(tmp_path, {"wards/sent.csv": text})
    with pytest.raises(LoadRejectedError, match="sent.csv"):
        jobs()["csv_intake"](spark, str(tmp_path), f"{tmp_path}/out", ["wards"])


def test_programme_report_from_csv_matches_parquet_despite_reordered_and_extra_columns(
    spark, sample_dir, tmp_path
):
    for name in PROGRAMME_INPUTS:
        # CSV cannot distinguish empty strings from nulls, so convert them to null in the Parquet baseline too.
        normalized_rows = [
            {key: value for key, value in row.items() if value != ""}
            for row in read_rows(sample_dir, name)
        ]
        write_tables(tmp_path / "parquet", **{name: normalized_rows})
        rows_by_file = defaultdict(list)
        for index, row in enumerate(read_rows(sample_dir, name)):
            rows_by_file[
                f"{name}/{row.pop('platform', 'part')}_{index % 2}.csv"
            ].append(row | {"remark": "seen, ok"})
        for path, rows in rows_by_file.items():
            buffer = io.StringIO()
            writer = csv.DictWriter(
                buffer, random.Random(path).sample(list(rows[0]), len(rows[0]))
            )
            writer.writeheader()
            writer.writerows(rows)
            write_files(tmp_path, {path: buffer.getvalue()})
    jobs()["csv_intake"](spark, str(tmp_path), f"{tmp_path}/data")
    expected = query(tmp_path / "parquet", PROGRAMME_REPORT_CHECKS).fetchall()
    assert_same_rows(jobs()["programme_report"](spark, f"{tmp_path}/data"), expected)


def test_mixed_line_endings_are_stripped_and_manifest_lists_every_file(
    spark, tmp_path, monkeypatch, caplog
):
    input_files = {
        "wards/lf_first.Csv": "line_no,wd21cd,wd21nm\n1,W1,Alpha\r\n2,W2,Beta\r",
        "wards/crlf_first.csv": "line_no,wd21cd,wd21nm\r\n3,W3,Gamma\n",
        "wards/tall header.tsv": '"a\nnote"\twd21cd\twd21nm\tline_no\nx\tW4\tDelta, East\t4\n',
        "wards/nothing.csv": "",
        "wards/a.txt": WARDS + "W5,Left out,5\n",
        "wards/_temporary/part.csv": WARDS + "W6,Unfinished,6\n",
    }
    write_files(tmp_path, input_files)
    collected = []
    original_collect = DataFrame.collect
    with monkeypatch.context() as patch:
        patch.setattr(
            DataFrame,
            "collect",
            lambda df: collected.append(original_collect(df)) or collected[-1],
        )
        tables = load_csv_tables(
            spark, {"wards": f"{tmp_path}/wards"}, f"{tmp_path}/out"
        )
    assert "_first" not in repr(collected)
    assert_same_rows(
        tables["wards"].select("wd21nm"),
        [("Alpha",), ("Beta",), ("Gamma",), ("Delta, East",)],
    )
    manifest = read_manifest(spark, f"{tmp_path}/out")
    outcomes = [
        (manifest[path].outcome, manifest[path].stored_rows) for path in input_files
    ]
    assert outcomes == [
        ("loaded", 2),
        ("loaded", 1),
        ("loaded", 1),
        ("empty", 0),
        ("skipped", 0),
        ("skipped", 0),
    ]
    assert manifest["wards/tall header.tsv"].header == [
        "a\nnote",
        "wd21cd",
        "wd21nm",
        "line_no",
    ]
    assert manifest["wards/a.txt"].reason == "'txt' in its path is not a valid format"
    assert "1 files in the folder of wards were skipped" in caplog.text


def test_platform_inference_requires_exactly_one_platform_in_path(spark, tmp_path):
    def make_export_csv(account_id):
        return f"account_id,programme_id,loaded_at,{SOCIAL_HEADER}\n{account_id},1,,2023-01-01,1,2,3,4\n"

    platform_by_path = {
        "2024/twitter_weekly.csv": "twitter",
        "Twitter-weekly.csv": "twitter",
        "linkedin/2024/a.csv": "linkedin",
    }
    write_files(
        tmp_path / "in",
        {
            path: make_export_csv(account_id)
            for account_id, path in enumerate(platform_by_path)
        },
    )
    social_df = load_csv_tables(
        spark, {"social_weekly": f"{tmp_path}/in"}, str(tmp_path)
    )["social_weekly"]
    assert_same_rows(
        social_df.select("account_id", "platform"), enumerate(platform_by_path.values())
    )

    error_by_path = {
        "2024/weekly.csv": "invalid_path",
        "facebook/twitter.csv": "ambiguous_path",
    }
    error_by_path["twitter/facebook/a.csv"] = "ambiguous_path"
    write_files(tmp_path / "in", dict.fromkeys(error_by_path, make_export_csv(9)))
    with pytest.raises(
        LoadRejectedError, match="'weekly' in its path is not a valid platform"
    ):
        load_csv_tables(spark, {"social_weekly": f"{tmp_path}/in"}, str(tmp_path))
    manifest = read_manifest(spark, f"{tmp_path}/refused")
    assert {
        path: manifest[f"social_weekly/{path}"].problem for path in error_by_path
    } == error_by_path


def test_rejected_load_leaves_existing_table_unchanged(spark, tmp_path):
    record_by_path = {
        "good/a.csv": "W1,Mill,1\n",
        "junk/a.csv": "W2,Elm,x\n",
        "text/a.txt": "W3,Ash,3\n",
    }
    write_files(
        tmp_path, {path: WARDS + record for path, record in record_by_path.items()}
    )
    wards_df = load_csv_tables(
        spark, {"wards": f"{tmp_path}/good/a.csv"}, f"{tmp_path}/out"
    )["wards"]
    for subdir, message in {
        "junk": "bad value: 'W2,Elm,x'",
        "text": "no file that can be loaded; 1 were",
    }.items():
        with pytest.raises(LoadRejectedError, match=message):
            load_csv_tables(spark, {"wards": f"{tmp_path}/{subdir}"}, f"{tmp_path}/out")
    with pytest.raises(FileNotFoundError):
        load_csv_tables(spark, {"wards": f"{tmp_path}/missing"}, f"{tmp_path}/out")
    assert collect_rows(wards_df) == [("W1", "Mill", 1)]


def test_feed_config_maps_header_aliases_and_supplies_missing_ids(spark, tmp_path):
    input_files = {
        "events_by_ward/events_by_ward.csv": "ward_code,events,in_person,online\nW1,4,60,0\n",
        "events_by_ward/other.csv": "programme,ward_code,event_count,in_person,online\n8,W2,1,2,3\n",
        "social_weekly/programme=7/twitter_weekly.csv": f"{SOCIAL_HEADER}\n2023-01-01,1,2,3,4\n",
        "tickets_by_date/venue 12.txt": "event_date;orders;tickets\n2023-03-31;5;9\n",
    }
    write_files(tmp_path, input_files)
    events = {
        "headers": {
            "event_count": ["events", "event_count"],
            "programme_id": ["programme"],
        }
    }
    social = {
        "from_delivery": {"programme_id": "programme_id", "loaded_at": "modified_at"}
    }
    tickets = {
        "paths": ["venue {venue}.txt"],
        "from_path": {"venue_id": "venue"},
        "separator": ";",
    }
    tickets["headers"] = {"order_count": ["orders"], "ticket_count": ["tickets"]}
    feeds = [
        {"kind": "events_by_ward", "constants": {"programme_id": 7}, **events},
        {"kind": "social_weekly", "constants": {"account_id": 1}, **social},
        {"kind": "tickets_by_date", "constants": {"programme_id": 7}, **tickets},
    ]
    config = {"tables": [feed["kind"] for feed in feeds], "csv_feeds": feeds}
    jobs()["csv_intake"](
        spark,
        str(tmp_path),
        str(tmp_path),
        **get_job_arguments(jobs()["csv_intake"], config),
    )
    events, ((*social, loaded_at),), tickets = (
        query(tmp_path, f"FROM {name}").fetchall() for name in config["tables"]
    )
    assert sorted(events) == [(7, "W1", 4, 60, 0), (8, "W2", 1, 2, 3)]
    assert (
        social == [1, 7, "twitter", date(2023, 1, 1), 1, 2, 3, 4]
        and loaded_at.year >= 2024
    )
    assert tickets == [(12, 7, date(2023, 3, 31), 5, 9)]


@pytest.mark.parametrize(
    "mistake",
    [
        {"headers": {"name": ["Name"]}},
        {"headers": {"wd21nm": "Name"}},
        {"from_delivery": {"line_no": "size"}},
        {"from_path": {"line_no": "line"}},
        {"separator": "ab"},
    ],
    ids=str,
)
def test_invalid_feed_config_is_rejected(spark, mistake):
    with pytest.raises(ValueError):
        build_feed_schema(Feed("wards", (PathTemplate("{number}.csv"),), **mistake))


# --- Provider extracts ---


def reference_manifest_entry(file):
    path_match = re.fullmatch(
        r"extracts/\d{4}-(?:0[1-9]|1[012])/[^/]+/(tickets_by_ward|events_by_date)\.(csv|tsv|dat)",
        file["file_path"],
    )
    if not path_match:
        return None, "skipped", None, 0, 0, 0
    kind = path_match[1]
    separator = "," if path_match[2] == "csv" else "\t"
    text = file["file_bytes"].decode("utf-8-sig")
    header = next(
        filter(None, csv.reader(io.StringIO(text, newline=""), delimiter=separator)),
        None,
    )
    required_columns = (
        TICKETS_HEADER.strip().split(",")
        if kind == "tickets_by_ward"
        else ["date", "events", "attendances"]
    )
    if not header or any(header.count(name) != 1 for name in required_columns):
        return kind, "refused" if header else "empty", None, 0, 0, 0
    row_totals = []
    for fields, has_valid_width in brute_force.records(
        file["file_bytes"], required_columns, separator
    ):
        numbers = list(map(brute_force.integer, fields[1:]))
        values = [
            fields[0] if kind == "tickets_by_ward" else brute_force.iso_date(fields[0]),
            *numbers,
        ]
        is_valid = has_valid_width and not any(
            text.strip(" ") and value is None for text, value in zip(fields, values)
        )
        row_totals.append(sum(filter(None, numbers)) if is_valid else None)
    invalid_count = row_totals.count(None)
    control_total = sum(filter(None, row_totals))
    return (
        kind,
        "loaded",
        header,
        len(row_totals) - invalid_count,
        invalid_count,
        brute_force.integer(str(control_total)),
    )


def test_extract_manifest_matches_reference_for_every_file(spark, data_dir):
    input_files = [
        file
        for file in read_rows(data_dir, "source_files")
        if file["file_path"].startswith("extracts/")
    ]
    expected = [
        (file["file_id"], file["programme_id"], *reference_manifest_entry(file))
        for file in input_files
    ]
    assert_same_rows(jobs()["extract_inbox_load"](spark, data_dir), expected)


@pytest.mark.parametrize("as_table", [True, False], ids=["inbox table", "folder"])
def test_invalid_extracts_are_rejected_or_quarantined_with_reasons(
    spark, tmp_path, monkeypatch, as_table
):
    monkeypatch.setattr(folders, "BLOCK_BYTES", 50)
    contents = {
        "sound": (TICKETS_HEADER + "W1,1,2\nW1,1,2\nW2,n/a,3\nW3,4\n,,-1\n").encode(),
        "short": b"ward_code,orders\nW1,1\n",
        "twice": b"ward_code,orders,tickets,orders\nW1,1,2,3\n",
        "latin": (TICKETS_HEADER + "W1,1,2\n" * 40 + "Café,1,2\n").encode("latin-1"),
        "blank": "\ufeff\r\n\n".encode(),
    }
    input_files = {
        f"extracts/2024-07/{batch}/tickets_by_ward.csv": content
        for batch, content in contents.items()
    }
    input_files["extracts/2024-13/late/tickets_by_ward.csv"] = contents["sound"]
    if as_table:
        rows = [
            {"file_id": n, "file_path": path, "file_bytes": content}
            for n, (path, content) in enumerate(input_files.items())
        ]
        write_tables(tmp_path, source_files=rows)
    else:
        write_files(tmp_path / "source_files", input_files)
    summary_df = jobs()["extract_inbox_load"](spark, str(tmp_path), f"{tmp_path}/out")
    expected = [
        ("loaded", 3, 2, 5),
        *[("refused", 0, 0, 0)] * 3,
        ("empty", 0, 0, 0),
        ("skipped", 0, 0, 0),
    ]
    assert_same_rows(
        summary_df.select(
            "outcome", "stored_rows", "quarantined_rows", "control_total"
        ),
        expected,
    )
    manifest = read_manifest(spark, f"{tmp_path}/out", "extracts")
    assert [manifest[path].reason for path in input_files] == [
        None,
        "its header lacks tickets",
        "its header repeats orders",
        "it is not UTF-8",
        "it has no header",
        "'2024-13' in its path is not a valid month",
    ]
    tickets_df = spark.read.parquet(f"{tmp_path}/out/tickets_by_ward.parquet")
    valid_rows = [
        ("W1", 2, "2024-07", "sound"),
        ("W1", 2, "2024-07", "sound"),
        (None, -1, "2024-07", "sound"),
    ]
    assert_same_rows(
        tickets_df.select("ward_code", "ticket_count", "month", "batch"), valid_rows
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine/extracts").select(
        "record_no", "status", "raw_record"
    )
    assert_same_rows(
        quarantine_df, [(3, "bad_value", "W2,n/a,3"), (4, "bad_width", "W3,4")]
    )


def test_corrupt_gzip_or_oversized_record_rejects_entire_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "LONGEST_RECORD_BYTES", 5000)
    text = TICKETS_HEADER + "".join(f"W{n},{n},{n}\n" for n in range(3000))
    input_files = {
        "a/tickets_by_ward.csv.gz": gzip.compress(text.encode())[:-200],
        "b/tickets_by_ward.csv.gz": text,
    }
    write_files(
        tmp_path / "source_files/extracts/2024-07",
        input_files | {"c/tickets_by_ward.csv": text.replace("W9,", '"')},
    )
    summary_df = jobs()["extract_inbox_load"](spark, str(tmp_path), str(tmp_path))
    assert (
        collect_rows(summary_df.select("outcome", "stored_rows"))
        == [("refused", 0)] * 3
    )


def test_failure_during_commit_rolls_back_all_tables(
    spark, awkward_dir, empty_dir, tmp_path
):
    jobs()["extract_inbox_load"](spark, awkward_dir, str(tmp_path))
    files_before = read_files(tmp_path)
    original_move = files.move

    def fail_on_manifest_move(spark, source, target):
        if "_draft" in source and source.endswith("manifests/extracts"):
            raise OSError("stopped")
        original_move(spark, source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "move", fail_on_manifest_move)
        jobs()["extract_inbox_load"](spark, empty_dir, str(tmp_path))
    assert read_files(tmp_path) == files_before
