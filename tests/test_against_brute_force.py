"""Compare jobs that cannot be expressed in SQL with plain Python reference implementations."""

import csv
import hashlib
import io
import math
import re
from collections import Counter, defaultdict
from functools import cache

import pytest

from tallyhall.catalogue import jobs
from tallyhall.plans import sql
from tallyhall.plans.programme import HEADLINE_TITLES
from tallyhall.settings import GRANTS
from tests import brute_force
from tests.support import assert_same_rows, query, read_rows, write_tables


def inbox(data_dir, suffix):
    return [
        file
        for file in read_rows(data_dir, "source_files")
        if file["file_path"].endswith(suffix)
    ]


@cache
def workbooks(data_dir):
    return [
        (file, brute_force.read_workbook_cells(file["file_bytes"], GRANTS.sheets))
        for file in inbox(data_dir, ".xlsx")
    ]


@pytest.fixture
def workbooks_as_rows(data_dir, tmp_path):
    """Create a data directory with grant rows from the inbox workbooks, summing all periods into ``period_1``."""
    totals = defaultdict(float)
    for file, cells in workbooks(data_dir):
        for sheet, row_no, _, theme, metric, text in cells or ():
            is_number = re.fullmatch(
                r"[ \t]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d\d?)?[ \t]*",
                text or "",
                re.ASCII,
            )
            totals[file["file_id"], sheet, row_no, theme, metric] += (
                float(text) if is_number else 0
            )
    columns = ("workbook_id", "sheet", "row_no", "theme", "metric", "period_1")
    rows = [dict(zip(columns, (*key, repr(total)))) for key, total in totals.items()]
    return write_tables(tmp_path, grant_rows=rows, wards=read_rows(data_dir, "wards"))


def test_workbook_scan(spark, data_dir):
    expected = [
        (file["file_id"], *cell)
        for file, cells in workbooks(data_dir)
        for cell in cells or ()
    ]
    assert_same_rows(jobs()["workbook_scan"](spark, data_dir), expected)


def test_grant_report(spark, data_dir, workbooks_as_rows):
    statement = " UNION ALL ".join(
        f"SELECT workbook_id, '{report}', count(*), sum({value_expr})::DOUBLE FROM ({subquery}) GROUP BY ALL"
        for report, value_expr, subquery in [
            ("theme_tables", "value", sql.THEME_TABLES),
            ("area_metrics", "value", sql.AREA_METRICS),
            ("strand_summary", "total_project + total_revenue", sql.STRAND_SUMMARY),
        ]
    )
    assert_same_rows(
        jobs()["grant_report"](spark, data_dir),
        query(workbooks_as_rows, statement).fetchall(),
    )


def test_diversity_report(spark, data_dir, workbooks_as_rows):
    counts = query(workbooks_as_rows, sql.APPLIED_VS_FUNDED).fetchall()
    expected = [
        (*row[:4], row[2].lower().replace(" ", "_"), *row[4:]) for row in counts
    ]
    assert_same_rows(jobs()["diversity_report"](spark, data_dir), expected)


def format_csv_line(*fields):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def build_scheme_files(workbooks_as_rows):
    """Return the expected contents of each scheme's CSV files, keyed by workbook ID and path."""
    lines = {
        row[:3]: list(row[4:])
        for row in query(workbooks_as_rows, sql.THEME_CSV_LINES).fetchall()
    }
    wards_sql = f"SELECT a.* FROM ({sql.AREA_METRICS}) a JOIN wards ON ward_code = wd21cd ORDER BY line_no, 4, row_no"
    for workbook_id, scheme, _, code, theme, name, value in query(
        workbooks_as_rows, wards_sql
    ).fetchall():
        lines.setdefault((workbook_id, scheme, theme), []).append(
            format_csv_line(code, theme, name, value)
        )
    themes_sql = f"""SELECT workbook_id, scheme, theme, {sql.slug("theme")} FROM ({sql.CLEAN_METRICS})
        GROUP BY workbook_id, scheme, theme ORDER BY min(row_no)"""
    expected = {}
    for workbook_id, scheme, theme, slug in query(
        workbooks_as_rows, themes_sql
    ).fetchall():
        if theme not in GRANTS.staged_diversity_themes:
            header = (
                ["ward_code,metric,ward_name,value"]
                if theme in GRANTS.ward_themes
                else []
            )
            content = "".join(
                f"{line}\n"
                for line in header + lines.get((workbook_id, scheme, theme), [])
            )
            name = (
                slug
                if len(f"{slug}.csv".encode()) <= 255
                else f"sha256-{hashlib.sha256(slug.encode()).hexdigest()}"
            )
            expected[workbook_id, f"{scheme}/{name}.csv"] = content
    return expected


def test_site_files(spark, data_dir, workbooks_as_rows):
    expected = [
        (file, f"{file}/{path}", text)
        for (file, path), text in build_scheme_files(workbooks_as_rows).items()
    ]
    assert_same_rows(jobs()["grant_site_files"](spark, data_dir), expected)


def test_site_release(spark, data_dir, workbooks_as_rows):
    valid = [
        file
        for file, cells in workbooks(data_dir)
        if {cell[0] for cell in cells or ()} == set(GRANTS.sheets)
    ]
    valid.sort(key=lambda file: (file["modified_at"], file["file_id"]))
    latest = {
        file_id: programme
        for programme, file_id in {
            file["programme_id"]: file["file_id"] for file in valid
        }.items()
    }
    scheme_files = build_scheme_files(workbooks_as_rows).items()
    tables = {
        key: list(csv.reader(io.StringIO(text, newline="")))
        for key, text in scheme_files
    }
    for workbook_id, strand, *row in query(
        workbooks_as_rows, sql.APPLIED_VS_FUNDED
    ).fetchall():
        header = ["THEME", "METRIC", "APPLIED", "FUNDED"]
        tables.setdefault(
            (workbook_id, f"diversity/{strand}/{row[0]}.csv"), [header]
        ).append(row)
    for strand, schemes in GRANTS.strands.items():
        header = [
            "THEME",
            "METRIC",
            *(f"TOTAL_{name.upper()}" for name in [*schemes, strand]),
        ]
        tables |= {
            (workbook_id, f"{strand}_summary.csv"): [header] for workbook_id in latest
        }
        summary_sql = (
            f"SELECT workbook_id, {','.join(header)} FROM ({sql.STRAND_SUMMARY})"
        )
        for workbook_id, *row in query(workbooks_as_rows, summary_sql).fetchall():
            tables.get((workbook_id, f"{strand}_summary.csv"), []).append(row)
    expected = [
        (
            f"{latest[file]}/{path}",
            latest[file],
            file,
            format_csv_line(*header),
            len(rows),
            math.fsum(float(r[-1]) for r in rows),
        )
        for (file, path), (header, *rows) in tables.items()
        if file in latest
    ]
    assert_same_rows(jobs()["grant_site_release"](spark, data_dir), expected)


def test_stream_workbook_inbox(spark, data_dir, workbooks_as_rows):
    statement = f"""
        SELECT workbook_id, count(DISTINCT scheme), count(*), sum(total) FROM ({sql.CLEAN_METRICS}) GROUP BY ALL"""
    aggregates = {
        row[0]: row[1:] for row in query(workbooks_as_rows, statement).fetchall()
    }
    expected = [
        (
            file["file_id"],
            file["programme_id"],
            "unreadable" if cells is None else "loaded",
        )
        + aggregates.get(file["file_id"], (0, 0, 0.0))
        for file, cells in workbooks(data_dir)
    ]
    assert_same_rows(jobs()["stream_workbook_inbox"](spark, data_dir), expected)


def test_event_extracts(spark, data_dir):
    expected = []
    for file in inbox(data_dir, "/events_by_date.csv"):
        records = brute_force.records(
            file["file_bytes"], ["date", "events", "attendances"]
        )
        for record_no, (fields, has_valid_width) in enumerate(records, 1):
            values = [
                brute_force.iso_date(fields[0]),
                *map(brute_force.integer, fields[1:]),
            ]
            has_parse_error = any(
                text.strip(" ") and value is None for text, value in zip(fields, values)
            )
            status = (
                "bad_width"
                if not has_valid_width
                else "bad_value" if has_parse_error else "ok"
            )
            expected.append((file["file_id"], record_no, *values, status))
    assert_same_rows(jobs()["event_extracts"](spark, data_dir), expected)


def test_ticket_extracts(spark, data_dir):
    expected = []
    for extension, delimiter in {"csv": ",", "tsv": "\t", "dat": "\t"}.items():
        for file in inbox(data_dir, f"/tickets_by_ward.{extension}"):
            root, *folders, _ = file["file_path"].split("/")
            if root == "extracts" and len(folders) == 2:
                for fields, _ in brute_force.records(
                    file["file_bytes"], ["ward_code", "orders", "tickets"], delimiter
                ):
                    expected.append(
                        (
                            file["file_id"],
                            *folders,
                            extension,
                            fields[0] or None,
                            *map(brute_force.integer, fields[1:]),
                        )
                    )
    assert_same_rows(jobs()["ticket_extracts"](spark, data_dir), expected)


def test_apply_overrides_and_transpose_kpis(spark, data_dir):
    computed, overrides = Counter(), {}
    for title, table_name, column in [
        ("Total events", "events_by_ward", "event_count"),
        ("Total confirmed volunteers", "volunteers_by_ward", "confirmed"),
        ("Total school engagements", "school_events", "school_count"),
    ]:
        for row in read_rows(data_dir, table_name):
            computed[row["programme_id"], title] += row[column] or 0
    for file in sorted(
        inbox(data_dir, "/overrides.csv"),
        key=lambda file: (file["modified_at"], file["file_id"]),
    ):
        for (title, text), _ in brute_force.records(
            file["file_bytes"], ["title", "value"]
        ):
            if title and brute_force.integer(text) is not None:
                overrides[file["programme_id"], title] = int(text)
    values = {**computed, **overrides}
    expected = [
        (*key, computed.get(key), overrides.get(key), value)
        for key, value in values.items()
    ]
    assert_same_rows(jobs()["apply_overrides"](spark, data_dir), expected)
    pivoted = {
        (programme, *(values.get((programme, title)) for title in HEADLINE_TITLES))
        for programme, _ in values
    }
    assert_same_rows(jobs()["transpose_kpis"](spark, data_dir), pivoted)


def test_headline_cross_check(spark, data_dir):
    programme_by_file = {
        file["file_id"]: file["programme_id"]
        for file in read_rows(data_dir, "source_files")
    }
    tickets, events, pages = (
        jobs()[job](spark, data_dir).collect()
        for job in ("ticket_extracts", "event_extracts", "programme_page_build")
    )
    valid = [
        row
        for row in events
        if row.status == "ok" and row.event_date and row.event_count is not None
    ]
    latest = {
        row.file_id: row.event_count
        for row in sorted(valid, key=lambda row: (row.event_date, row.record_no))
    }
    values = [
        (programme_by_file[row.file_id], "tickets_sold", row.ticket_count)
        for row in tickets
    ]
    values += [
        (programme_by_file[file_id], "total_events", count)
        for file_id, count in latest.items()
    ]
    values += [
        (row["programme_id"], f"social_{measure}", row[f"{measure}_total"])
        for row in read_rows(data_dir, "social_weekly")
        for measure in ("engagements", "audience_gained", "impressions")
        if row["platform"] == "all"
    ]
    control_totals = Counter()
    published = {row[:2]: row.value for row in pages}
    expected = []
    for programme, panel, value in values:
        if value is not None:
            control_totals[programme, panel] += value
    for key, total in control_totals.items():
        if published[key] is None:
            expected.append((*key, None, total, None, "unpublished"))
        else:
            difference = int(published[key]) - total
            expected.append(
                (
                    *key,
                    int(published[key]),
                    total,
                    difference,
                    "differs" if difference else "agrees",
                )
            )
    assert_same_rows(jobs()["headline_cross_check"](spark, data_dir), expected)


def test_weighted_ward_matches(spark, data_dir):
    wards = sorted(
        read_rows(data_dir, "wards"), key=lambda ward: (ward["line_no"], ward["wd21cd"])
    )

    @cache
    def find_best_match(key):
        scores = [
            brute_force.weighted_score(key, brute_force.match_key(ward["wd21nm"]))
            for ward in wards
        ]
        return next(
            (ward["wd21cd"], ward["wd21nm"], s)
            for ward, s in zip(wards, scores)
            if s > max(scores) - 1e-9
        )

    raw_names = {
        item
        for entry in read_rows(data_dir, "school_events")
        for item in brute_force.parse_list_items(entry["ward_list"])
    }
    expected = [
        (name, *find_best_match(brute_force.match_key(name))) for name in raw_names
    ]
    assert_same_rows(jobs()["fuzzy_canonicalize_weighted"](spark, data_dir), expected)


def test_school_networks(spark, data_dir):
    ward_by_school = {
        school["school_name"]: school["ward_code"]
        for school in read_rows(data_dir, "schools")
    }
    school_lists = (
        brute_force.parse_list_items(entry["school_list"])
        for entry in read_rows(data_dir, "school_events")
    )
    expected = []
    for network in brute_force.merge_overlapping_groups(
        ward_by_school.keys() & names for names in school_lists
    ):
        summary = (
            min(network),
            len(network),
            len({ward_by_school[school] for school in network} - {None}),
        )
        expected += [(school, *summary) for school in network]
    assert_same_rows(jobs()["school_networks"](spark, data_dir), expected)


def test_hex_distance_to_activity(spark, data_dir):
    events = read_rows(data_dir, "events_by_ward")
    active_wards = {
        (row["programme_id"], row["ward_code"])
        for row in events
        if (row["event_count"] or 0) > 0
    }
    hex_maps = defaultdict(dict)
    hexes_sql = f"SELECT file_id, programme_id, ward_code, q, r FROM ({sql.HEXES}) WHERE q IS NOT NULL AND r IS NOT NULL"
    for file_id, programme, code, q, r in query(data_dir, hexes_sql).fetchall():
        hex_maps[file_id, programme][code] = (2 * q + r % 2, r)
    expected = []
    for (file_id, programme), centres in hex_maps.items():
        edges = [
            (code, other)
            for code, (x, y) in centres.items()
            for other, (other_x, other_y) in centres.items()
            if (abs(x - other_x), abs(y - other_y)) in {(2, 0), (1, 1)}
        ]
        nearest = {
            code: (0, code) for code in centres if (programme, code) in active_wards
        }
        for code, neighbour in edges * len(centres):
            if neighbour in nearest:
                candidate = (nearest[neighbour][0] + 1, nearest[neighbour][1])
                nearest[code] = min(nearest.get(code, candidate), candidate)
        expected += [
            (file_id, code, *nearest.get(code, (None, None))) for code in centres
        ]
    assert_same_rows(jobs()["hex_distance_to_activity"](spark, data_dir), expected)
