"""Tests for reading tables and raw files. The corrupt files used here are synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import array, col, isnotnull, when

from tallyhall.catalogue import jobs
from tallyhall.plans.inbox import (
    extract_layout_hexes,
    scan_layouts,
    read_ticket_records,
)
from tallyhall.plans.programme import read_overrides
from tallyhall.plans.reports import publish_diversity_report
from tallyhall.settings import PathTemplate
from tallyhall.sources.delimited import Field, read_records
from tallyhall.sources.paths import PathPattern
from tallyhall.sources.tables import read_inbox
from tallyhall.sources.workbooks import (
    explode_period_cells,
    get_read_errors,
    scan_workbooks,
)
from tests.support import (
    assert_same_rows,
    evaluate,
    collect_rows,
    table,
    write_files,
    xlsx,
    xlsx_from_xml,
)


def inbox(spark, name, contents):
    files = [
        {"file_id": n, "file_path": f"{n}/{name}", "file_bytes": content}
        for n, content in enumerate(contents)
    ]
    return table(spark, "source_files", *files)


@pytest.mark.parametrize("padding", [0, 9_000_000], ids=["small sheet", "large sheet"])
def test_all_workbook_cell_types_are_read_as_stored_text(spark, padding):
    shared_strings = "".join(
        f"<si><t>{text}</t></si>"
        for text in ["METRIC", "PERIOD 1", "THEME", "PERIOD 2", "period 3"]
    )
    shared_strings += '<si><r><t xml:space="preserve">Bold </t></r><r><t>move </t></r><rPh><t>hint</t></rPh></si>'
    header = "".join(
        f'<c r="{column}1" t="s"><v>{n}</v></c>'
        for column, n in {"A": 0, "B": 1, "C": 2, "D": 1, "E": 4, "AB": 3}.items()
    )
    rows = f"""<row r="1">{header}</row>
        <row r="4"><c t="s"><v>5</v></c><c><f>1+1</f><v>2.0</v></c><c t="str"><v>T</v></c><c><v>9</v></c></row>
        <row><c r="AB5" t="e"><v>#REF!</v></c></row>
        <row r="6"><c r="A6" s="1"/><c r="B6" t="inlineStr"><is><t/></is></c></row>
        <row r="9"><c r="Z9"><v>1</v></c></row>"""
    scan = scan_workbooks(
        inbox(
            spark,
            "a.xlsx",
            [xlsx_from_xml({"S": rows + " " * padding}, shared_strings)],
        ),
        ["S"],
    )
    expected = [
        (4, "PERIOD 1", "T", "Bold move ", "2.0"),
        (4, "PERIOD 2", "T", "Bold move ", None),
    ]
    expected += [
        (5, "PERIOD 1", None, None, None),
        (5, "PERIOD 2", None, None, "#REF!"),
    ]
    expected += [(9, "PERIOD 1", None, None, None), (9, "PERIOD 2", None, None, None)]
    assert_same_rows(explode_period_cells(scan).drop("file_id", "sheet"), expected)


def test_workbook_with_one_corrupt_sheet_yields_no_rows(spark):
    corrupt_workbooks = [
        xlsx_from_xml({"A": "", "B": rows})
        for rows in ("<row>", '<row><c t="s"><v>7</v></c></row>')
    ]
    scan = scan_workbooks(
        inbox(
            spark,
            "a.xlsx",
            [*corrupt_workbooks, xlsx({"A": [[None], ["THEME", "METRIC"]]})],
        ),
        ["A", "B"],
    )
    expected = [
        (0, None, "unreadable"),
        (1, None, "unreadable"),
        (2, "A", "missing_headers"),
        (2, "B", "missing_sheet"),
    ]
    assert_same_rows(
        get_read_errors(scan).select("file_id", "sheet", "outcome"), expected
    )
    assert explode_period_cells(scan).isEmpty()


def test_delimited_files_round_trip(spark):
    rng = random.Random(3)
    records = [
        ["".join(rng.choices('a ,"\n\r\t\\é🎪', k=rng.randrange(6))) for _ in "ab"]
        for _ in range(400)
    ]
    records.append(['"\n' * 50_000, "x" * 100_000])
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["a", "b"], *records])
    parsed_df = read_records(
        inbox(spark, "a.csv", [buffer.getvalue().encode()]),
        [Field("a", "a"), Field("b", "b")],
    )
    expected = [
        (record_no, a or None, b or None, "ok")
        for record_no, (a, b) in enumerate(records, 1)
    ]
    assert_same_rows(parsed_df.select("record_no", "a", "b", "status"), expected)


@pytest.mark.parametrize(
    "template, parts_by_path",
    [
        (
            PathTemplate(
                "in (1)/{month}/{batch}/a.{format}",
                {"month": "([0-9]{4})-(0[1-9]|1[0-2])"},
            ),
            {
                "in (1)/2024-07/_b 1/a.tsv": ["2024-07", "_b 1", "tsv"],
                **dict.fromkeys(
                    [
                        "in (1)/2024-13/b/a.csv",
                        "in (1)/2024-07/b/c/a.csv",
                        "in (1)/2024-07//a.csv",
                    ]
                ),
                **dict.fromkeys(
                    [
                        "in (1)/2024-07/b/a.CSV",
                        "in (1)/2024-07/b/a.csv\n",
                        "in (1)/2024-07/b/axcsv",
                    ]
                ),
            },
        ),
        (
            PathTemplate(
                "**/{site}_*.csv", {"site": ["North", "n+1"]}, ignore_case=True
            ),
            {
                "a/b/NORTH_1.Csv": ["North"],
                "n+1_.csv": ["n+1"],
                "_old/north_1.csv": None,
                "nn1_1.csv": None,
            },
        ),
        (
            PathTemplate("site={site}/*"),
            {
                "site=a%2Fb+c/x": ["a/b+c"],
                "site=100%/x": ["100%"],
                "site=__HIVE_DEFAULT_PARTITION__/x": [None],
            },
        ),
    ],
)
def test_path_parts_are_extracted_only_on_full_template_match(
    spark, template, parts_by_path
):
    pattern, path = PathPattern(template), col("x")
    parts = when(
        pattern.fits(path),
        array(*(pattern.part(name, path) for name in pattern.groups)),
    )
    assert evaluate(spark, parts, parts_by_path) == list(parts_by_path.values())


def test_reads_ticket_records_with_custom_path_template(spark):
    contents_by_path = {
        "north/2024/sales.tsv": b"tickets\tward_code\n5\tW1",
        "north/old/sales.csv": b"tickets\n6",
    }
    files = table(
        spark,
        "source_files",
        *(
            {"file_path": path, "file_bytes": content}
            for path, content in contents_by_path.items()
        ),
    )
    tickets = read_ticket_records(
        files, PathTemplate("{venue}/{year}/sales.{format}", {"year": "[0-9]{4}"})
    )
    assert collect_rows(
        tickets.select("venue", "year", "ward_code", "ticket_count")
    ) == [("north", "2024", "W1", 5)]


def test_malformed_layouts_yield_no_rows(spark):
    entries = [
        '{"q": 1.5}',
        '{"q": "1"}',
        '{"r": 9999999999}',
        "3",
        "null",
        "[]",
        "{'q': 1}",
        '{"q": 1,}',
    ]
    entries += ['{"q": true}', '{"n": 5}', '{"other": NaN}']
    documents = [
        '{"layout": "odd-r", "hexes": {"A": {"q": 0, "r": 0}, "B": ' + entry + "}}"
        for entry in entries
    ]
    documents += [
        '{"hexes": {"A": {}}}',
        '{"layout": "odd-r"}',
        '{"layout": "odd-r", "hexes": []}',
        "null",
        "[]",
    ]
    documents += [
        '{"layout": 5, "hexes": {"A": {}}}',
        '{"layout": {"a": 1}, "hexes": {"A": {"n": [1, 2]}}}',
    ]
    documents += [
        '{"layout": "odd-r", "hexes": {"A": {}}}' + suffix
        for suffix in (',"x":1', "{}", "]")
    ]
    scan = scan_layouts(
        inbox(spark, "a.hexjson", [document.encode() for document in documents])
    )
    assert extract_layout_hexes(scan).isEmpty()
    assert scan.filter(isnotnull("fault")).count() == len(documents)


def test_duplicate_layout_keys_use_last_value(spark):
    document = '{"layout": 1, "layout": "odd-r", "hexes": {"A": {"q": "x"}, "A": {"q": [], "q": -2, "n": "Caf\\u00e9"}}}'
    hexes = extract_layout_hexes(
        scan_layouts(inbox(spark, "a.hexjson", [document.encode()]))
    )
    assert collect_rows(hexes.select("ward_code", "layout", "name", "q", "r")) == [
        ("A", "odd-r", "Café", -2, None)
    ]


def test_unreadable_inputs_are_quarantined(spark, awkward_dir, tmp_path):
    for job in ("workbook_scan", "layout_scan", "event_extracts"):
        jobs()[job](spark, awkward_dir, str(tmp_path))
    workbooks = spark.read.csv(f"{tmp_path}/quarantine/workbooks", header=True)
    assert dict(collect_rows(workbooks.groupBy("outcome").count())) == {
        "unreadable": 2,
        "missing_headers": 1,
        "missing_sheet": 8,
    }
    assert spark.read.csv(f"{tmp_path}/quarantine/layouts", header=True).count() == 5
    records = spark.read.parquet(f"{tmp_path}/quarantine/event_records").select(
        "file_path", "status", "raw_record"
    )
    assert (
        "extracts/2024-07/b2/events_by_date.csv",
        "bad_value",
        "1,2023-02-30,2",
    ) in collect_rows(records)


def test_directory_inbox_derives_programme_id_from_path(spark, tmp_path):
    event_counts_by_dir = {
        "programme=4/2024": 40,
        "settings/programme=5": 50,
        "unsorted": 60,
    }
    write_files(
        tmp_path,
        {
            f"{path}/overrides.csv": f"title,value\nEvents,{n}\n"
            for path, n in event_counts_by_dir.items()
        },
    )
    overrides = read_overrides(read_inbox(spark, str(tmp_path)))
    assert_same_rows(
        overrides, [(4, "Events", 40), (5, "Events", 50), (None, "Events", 60)]
    )


def test_inbox_supports_directory_of_raw_files(spark, tmp_path):
    folder = tmp_path / "in box" / "source_files"
    (folder / "2024").mkdir(parents=True)
    rows = [
        ["THEME", "METRIC", "PERIOD"],
        ["SEX (APPLIED)", "Any", "9"],
        ["SEX (FUNDED)", "Any", "4"],
    ]
    (folder / "2024" / "grant stats.xlsx").write_bytes(
        xlsx({"Ember 2024": rows, "Lantern 2024": rows})
    )
    assert read_inbox(spark, str(folder)).first().file_path == "2024/grant stats.xlsx"
    report = publish_diversity_report(spark, str(folder), f"{tmp_path}/out")
    assert collect_rows(report.drop("file_id")) == [
        ("project", "SEX", "Any", "sex", 18, 8)
    ]
