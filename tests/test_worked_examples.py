"""Test jobs on small inputs against results calculated by hand from each report's definition."""

import json
from collections import Counter
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhall.catalogue import jobs
from tallyhall.settings import GRANTS
from tallyhall.sources.tables import SCHEMAS
from tests.support import assert_same_rows, collect_rows, write_tables

SHEETS = {scheme.key: scheme.sheet for scheme in GRANTS.schemes}
WARDS = [
    {"wd21cd": f"W{n}", "wd21nm": name, "line_no": n}
    for n, name in enumerate(["Ash and Elm", "Mill North"], 1)
]
HEXES = {
    "W1": {"n": "Ash and Elm", "q": 0, "r": 0},
    "W2": {"n": "Mi", "q": 1, "r": -1},
    "X": {"label": "Out"},
}
MAP_ROWS = [
    (9, "W1", "Ash and Elm", 0, 0, "Ash"),
    (9, "W2", "Mi", 1, -1, "Mi"),
    (9, "X", None, None, None, None),
]
LAYOUT = json.dumps({"layout": "odd-r", "hexes": HEXES}).encode()
INBOX = [
    {
        "file_id": 9,
        "programme_id": 1,
        "file_path": "a/wards.hexjson",
        "file_bytes": LAYOUT,
    }
]


def records(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def workbook(*lines, number=1, saved_on=1):
    """Build grant rows, numbered from 1, from ``(scheme, theme, metric, *periods)`` tuples."""
    metadata = {
        "workbook_id": number,
        "return_id": 1,
        "programme_id": 1,
        "saved_at": datetime(2024, 1, saved_on),
    }
    rows = (
        (row_no, SHEETS[scheme], *cells)
        for row_no, (scheme, *cells) in enumerate(lines, 1)
    )
    return [
        metadata | row
        for row in records(
            "row_no sheet theme metric period_1 period_2 period_3", *rows
        )
    ]


SCHOOLS = records(
    "school_name ward_code ward_name",
    *((name, "W1", "Ash and Elm") for name in "ABC"),
    ("D",),
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: jobs()[job](
        spark, write_tables(tmp_path, **dict.fromkeys(SCHEMAS, ()) | tables)
    )


def test_school_engagement_map(run):
    rows = [("['A', 'A']", "['Ash & Elm', 'mil north']", 10.5), ("B", "Ash", 2)]
    events = records("school_list ward_list pupil_count", *rows)
    map_df = run(
        "school_engagement_map",
        source_files=INBOX,
        wards=WARDS,
        schools=SCHOOLS,
        school_events=events,
    )
    assert_same_rows(
        map_df,
        [
            (*MAP_ROWS[0], 3, 12, 66),
            (*MAP_ROWS[1], 0, 10, None),
            (*MAP_ROWS[2], None, None, None),
        ],
    )


def test_grant_ward_maps_use_latest_workbooks_and_deduplicate_wards(run):
    old = workbook(("ember", "WARDS - FUNDED", "Mill North", "99"), number=2)
    duplicates = [
        ("ember", "WARDS - FUNDED", "Ash & Elm", value) for value in ("3", "50")
    ]
    new = workbook(
        *duplicates,
        ("harvest", "WARDS - RECEIVING ACTIVITY", "Mill North", "4"),
        saved_on=2,
    )
    metrics = {("ember", "W1"): (None, 3, None), ("harvest", "W2"): (None, None, 4)}
    expected = [
        (scheme, *cell, *metrics.get((scheme, cell[1]), [None] * 3))
        for scheme in SHEETS
        for cell in MAP_ROWS
    ]
    assert_same_rows(
        run("grant_ward_maps", source_files=INBOX, wards=WARDS, grant_rows=old + new),
        expected,
    )


def test_area_map_table_sums_volunteers_by_ward(run):
    rows = [
        (1, "W1", 2),
        (1, "W1", 2),
        (1, "w1", 7),
        (2, "W2", 7),
        (1, "W2", None),
        (1, "X", 0),
        (1, "Y", 7),
    ]
    volunteers = records("programme_id ward_code confirmed", *rows)
    map_df = run("area_map_table", source_files=INBOX, volunteers_by_ward=volunteers)
    assert_same_rows(
        map_df, [(*MAP_ROWS[0], 4), (*MAP_ROWS[1], None), (*MAP_ROWS[2], 0)]
    )


def test_social_headlines(run):
    columns = "platform audience_last engagements_total impressions_total"
    social = records(
        columns,
        ("twitter", 10, 1),
        ("twitter", 10, 1),
        ("linkedin", 5, None, 7),
        ("all", 99, 99, 99),
    )
    expected = [
        ("Audience last", 20, 0, 0, 5, 25),
        ("Total engagements", 2, 0, 0, 0, 2),
    ]
    expected += [
        ("Total audience gained", 0, 0, 0, 0, 0),
        ("Total impressions", 0, 0, 0, 7, 7),
    ]
    assert_same_rows(run("social_headlines", social_weekly=social), expected)


def test_volunteer_headlines(run):
    shifts = records(
        "volunteer_shifts volunteer_hours cumulative_volunteer_hours",
        (2, 7, 500),
        (2, 7, 500),
        (1,),
    )
    assert dict(run("volunteer_headlines", volunteer_shifts=shifts).collect()) == {
        "Total confirmed volunteers": 1008,
        "Total volunteer shifts completed": 5,
        "Total volunteer hours completed": 14,
    }


def test_volunteer_cumulative_audit(run):
    week_1, week_2, week_3 = (date(2023, 1, day) for day in (6, 13, 20))
    rows = [
        (1, week_1, 2, 2),
        (1, week_1, 2, 2),
        (1, week_2, None, 5),
        (1, week_3, 4, 7),
        (1, None, 50, 1),
    ]
    shifts = records(
        "team_id week_ending volunteer_hours cumulative_volunteer_hours", *rows
    )
    expected = [
        (1, f"volunteer_{name}", 0, 0, None, 0)
        for name in ("shifts", "event_shifts", "event_hours")
    ]
    expected += [(1, "volunteer_hours", 3, 2, week_2, 3)]
    assert_same_rows(
        run("volunteer_cumulative_audit", volunteer_shifts=shifts), expected
    )


def test_unassigned_residual_and_ward_profile(run):
    events = records(
        "programme_id ward_code event_count in_person",
        (1, "W1", 3, 30),
        (1, "w1", 1, 5),
        (1, None, 0, 5),
    )
    expected = [
        (1, "event_count", 4, 3, 1, 0.25),
        (1, "in_person", 40, 30, 10, 0.25),
        (1, "online", 0, 0, 0, None),
    ]
    assert_same_rows(
        run("unassigned_residual", events_by_ward=events, wards=WARDS), expected
    )
    profile_df = run(
        "ward_profile",
        events_by_ward=events,
        volunteers_by_ward=records("programme_id ward_code confirmed", (2, "W2", 6)),
        school_events=records(
            "programme_id school_list", (1, "['A', 'A', 'B', 'D', 'Z']")
        ),
        schools=SCHOOLS,
        wards=WARDS,
    )
    expected = [
        (1, "W1", "Ash and Elm", 3, 30, 0, 3, 2),
        (1, "w1", None, 1, 5, 0, 0, 0),
    ]
    assert_same_rows(profile_df, [*expected, (2, "W2", "Mill North", 0, 0, 6, 0, 0)])


def test_unengaged_schools_and_unique_schools_by_week(run):
    friday = date(2023, 8, 25)
    saturday = date(2023, 8, 26)
    rows = [
        (1, friday, "['A', 'A']"),
        (1, saturday, "['A', 'Z']"),
        (1, date(2023, 9, 1), "B"),
        (1, None, "C"),
    ]
    tables = {
        "school_events": records("programme_id event_date school_list", *rows),
        "schools": SCHOOLS,
    }
    expected = [
        ("A", "W1", "lapsed", 2, saturday),
        ("C", "W1", "lapsed", 1, None),
        ("D", None, "never", 0, None),
    ]
    assert_same_rows(run("unengaged_schools", **tables), expected)
    assert_same_rows(
        run("unique_schools_by_week", **tables),
        [(1, friday, 1, 1, 1), (1, date(2023, 9, 1), 2, 1, 2)],
    )


def test_media_feed_overlap_and_top_outlets(run):
    columns = "programme_id news_date outlet news_headline audience_reach"
    noon = datetime(2022, 3, 1, 12)
    current = [(1, noon, "Post", " Big  SHOW", 10.5)] * 2 + [
        (1, datetime(2024, 1, 31, 1), "Late", "x", 900)
    ]
    historic = [
        (1, noon.replace(hour=0), "Post", "big show", 9),
        *((1, noon, name, None, 4) for name in "abcd"),
    ]
    historic += [(1, noon, "e", "big show", 4)]
    feeds = {
        "media_current": records(columns, *current),
        "media_historic": records(columns, *historic),
    }
    assert_same_rows(
        run("media_feed_overlap", **feeds), [(1, noon.date(), "Post", "big show", 2, 1)]
    )
    expected = [(1, 1, "Post", 3, 30, 0.6), (1, 2, "e", 1, 4, 0.08)]
    expected += [(1, rank, name, 0, 4, 0.08) for rank, name in enumerate("abc", 3)]
    assert_same_rows(run("media_top_outlets", **feeds), expected)


def test_strand_scorecard_and_site_data_build(run):
    rows = workbook(
        ("ember", "INVESTMENT", "Council money", "12000"),
        ("ember", "INVESTMENT", "Other money", "-24500"),
        ("ember", "OUTPUTS (FUNDED)", "Shows", "1200"),
        ("lantern", "INVESTMENT", "Council money", "7"),
        ("harvest", "WARDS - RECEIVING ACTIVITY", "Ash & Elm", "2"),
        ("harvest", "WARDS - RECEIVING ACTIVITY", "Ash & Elm", "3"),
    )
    strands = collect_rows(run("strand_scorecard", grant_rows=rows, wards=WARDS))
    assert len(strands) == 14
    expected_nonzero = [
        (1, "project", "funding", -12500),
        (1, "revenue", "ward_activities", 5),
    ]
    assert_same_rows([row for row in strands if row[3] != 0], expected_nonzero)
    panels = collect_rows(run("site_data_build", grant_rows=rows))
    assert len(panels) == 20
    expected_non_null = [
        (1, "ember", "funding", -12500, "£-12,500"),
        (1, "ember", "outputs", 1200, "1,200"),
    ]
    assert_same_rows(
        [row for row in panels if row[3:] != (None, None)], expected_non_null
    )


def test_funded_art_forms_theme_catalogue_and_reconcile_totals(run):
    rows = workbook(
        ("ember", "ART FORM (FUNDED)", "Song", "2"),
        ("ember", "ART FORM - FUNDED", "Song", "3"),
        ("ember", "ART FORM (FUNDED)", "song", "1.5"),
        ("ember", "ART FORM (FUNDED)", "Total", "9"),
        ("ember", "Art form/funded", "Song", "0.1"),
        ("lantern", "BIDS", "All", "0.1", "0.2"),
    )
    assert_same_rows(
        run("funded_art_forms", grant_rows=rows),
        [(1, "ember", None, None, None, None, 2, None, 9, 13)],
    )
    expected_catalogue = [
        (
            "ember",
            "ART FORM - FUNDED",
            "FUNDED",
            "ART FORM",
            "art_form_funded",
            1,
            3,
            True,
        ),
        (
            "ember",
            "Art form/funded",
            None,
            "Art form/funded",
            "art_form_funded",
            1,
            1,
            True,
        ),
        ("lantern", "BIDS", None, "BIDS", "bids", 1, 1, False),
    ]
    assert_same_rows(run("theme_catalogue", grant_rows=rows), expected_catalogue)
    expected_totals = [
        (1, "ember", 5, 4, 15.6, 13, -2.6, False),
        (1, "lantern", 1, 1, 0.3, 0, -0.3, True),
    ]
    assert (
        sorted(collect_rows(run("reconcile_totals", grant_rows=rows)))
        == expected_totals
    )


def test_spine_label_and_paired_inner_joins(run):
    rows = workbook(
        ("ember", "T (APPLIED)", "m", "2.5"),
        ("ember", "T (FUNDED)", "m", "0"),
        ("lantern", "Other", "m", "10"),
        ("harvest", "T (FUNDED)", "m", "3"),
        ("harvest", "T (FUNDED)", "m", "4"),
        ("harvest", "T (APPLIED)", "n", "9"),
    )
    applied = (1, 1, "T - APPLIED", "m")
    funded = (1, 2, "T - FUNDED", "m")
    expected_revenue = [
        (*applied, None, None, None, 0.0),
        (*funded, None, 7.0, None, 7.0),
    ]
    assert_same_rows(run("spine_join", grant_rows=rows), expected_revenue)
    expected_pairs = [
        (*spine, ember, 0.0, 10.0, ember + 10)
        for spine in (applied, funded)
        for ember in (2.5, 0.0)
    ]
    assert_same_rows(run("label_join", grant_rows=rows), expected_pairs)
    assert_same_rows(
        run("paired_inner_join", grant_rows=rows), [(1, "ember", 1, 2, "T", "m", 2, 0)]
    )


def test_grant_cell_validation_reports_invalid_cells(run):
    rows = workbook(
        ("ember", "T", None, "1,000", "-2", " \t"),
        ("ember", None, None, "n/a"),
        ("ember", None, None),
    )
    errors = [(1, "metric", "no_label", None), (1, "period_1", "not_number", "1,000")]
    errors += [(1, "period_2", "negative", "-2"), (2, "period_1", "not_number", "n/a")]
    assert_same_rows(
        run("grant_cell_validation", grant_rows=rows),
        [(1, "Ember 2024", *error) for error in errors],
    )


def test_accrual_and_success_rates_use_only_latest_workbook(run):
    rows = workbook(
        ("harvest", "INVESTMENT", "Other money", "500"),
        ("ember", "AGE (APPLIED)", "Old", "500"),
        number=2,
    )
    rows += workbook(
        ("ember", "INVESTMENT", "Council money", "0.1", "n/a", "1e-13"),
        ("lantern", "INVESTMENT", "Other money", "0.2"),
        ("ember", "AGE (APPLIED)", "Young", "4.9"),
        ("lantern", "AGE (FUNDED)", "Young", "2"),
        ("ember", "AGE (APPLIED)", "Old", "4"),
        saved_on=2,
    )
    periods = [
        (1, 2, 0.3, 0.3),
        (2, 0, 0.0, 0.3),
        (3, 1, 1e-13, 0.3000000000001),
        (4, 0, 0.0, 0.3000000000001),
    ]
    assert sorted(collect_rows(run("grant_quarterly_accrual", grant_rows=rows))) == [
        (1, "project", *row) for row in periods
    ]
    rates = [
        ("project", "AGE", "Young", 4, 2, 0.5, 0.25, 2.0),
        ("project", "AGE", "Old", 4, 0, 0.0, 0.25, 0.0),
    ]
    assert_same_rows(run("diversity_success_rates", grant_rows=rows), rates)


def test_metric_aliases_are_grouped_transitively_by_edit_distance(run):
    labels = [
        "Spectators",
        "Spectaters",
        "Spectaters",
        "Spektaters",
        "Learners",
        "Lerners",
    ]
    expected = [
        ("T", label, labels.count(label), "Spectaters", 3) for label in set(labels[:4])
    ]
    expected += [("T", label, 1, label, 1) for label in labels[4:]]
    rows = workbook(*(("ember", "T", label) for label in labels))
    assert_same_rows(run("metric_alias_groups", grant_rows=rows), expected)


def test_lookup_repair_suggests_closest_unrequested_label(run, tmp_path):
    keys = [
        ("T", "Group awards (£)"),
        ("T", "Spectators"),
        ("T", "Spectaters"),
        ("U", "Rent"),
    ]
    requests = records(
        "workbook_id scheme theme metric", *((1, "ember", *key) for key in keys)
    )
    pq.write_table(pa.Table.from_pylist(requests), tmp_path / "page_requests.parquet")
    cells = {
        "Group awards(£)": "1",
        "Group awards": "2",
        "All group awards": "3",
        "Spectators": "4",
    }
    repairs_df = run(
        "lookup_repair",
        grant_rows=workbook(*(("ember", "T", *cell) for cell in cells.items())),
    )
    expected = [
        (*keys[0], "drifted", "Group awards", 100.0, 2),
        (*keys[2], "no_metric", None, None, None),
    ]
    assert_same_rows(
        repairs_df.drop("workbook_id", "scheme"),
        [*expected, (*keys[3], "no_theme", None, None, None)],
    )


def test_weighted_scorer_reassigns_values_between_wards(run):
    # A transposition costs two edits (score 80) but only one subsequence character (90). Omitting "and" leaves a token
    # subset (95) but a much shorter string (85.5). By edit distance, the event's reordered tokens are closer to W1.
    rows = workbook(
        ("ember", "WARDS - FUNDED", "Mill Notrh", "7"),
        ("ember", "WARDS - FUNDED", "Ash & Elm", "2"),
    )
    events = records("ward_list pupil_count", ("nrth mil", 30))
    impact = collect_rows(
        run("ward_scorer_impact", grant_rows=rows, wards=WARDS, school_events=events)
    )
    expected = [
        ("W1", "WARDS - FUNDED", 1, 0, 2, 0, -2),
        ("W2", "WARDS - FUNDED", 0, 1, 0, 7, 7),
    ]
    expected += [
        ("W1", "pupil_engagements", 1, 0, 30, 0, -30),
        ("W2", "pupil_engagements", 0, 1, 0, 30, 30),
    ]
    assert len(impact) == 8
    assert_same_rows([row for row in impact if any(row[2:])], expected)


def test_programme_page_build_emits_all_panels_for_each_programme(run):
    overrides = b"title,value\nUnique schools,1\nTotal events,1200\n"
    files = records(
        "file_id programme_id file_path file_bytes",
        (1, 1, "a/overrides.csv", overrides),
        (2, 3, "b"),
    )
    panels = run(
        "programme_page_build",
        source_files=files,
        schools=SCHOOLS[:3],
        events_by_ward=records("programme_id event_count in_person", (1, 5, 40)),
        school_events=records(
            "programme_id pupil_count school_count", (1, 10.5, 2), (1, 0.25, None)
        ),
        social_weekly=records(
            "programme_id platform impressions_total",
            (1, "twitter", 9),
            (1, "all", 900),
        ),
        media_historic=records(
            "programme_id news_date news_headline",
            (2, datetime(2020, 1, 1), "Too early"),
        ),
    ).collect()
    assert Counter(row.programme_id for row in panels) == {1: 14, 2: 14, 3: 14}
    assert {
        (row.programme_id, row.panel): (row.value, row.label)
        for row in panels
        if row.value
    } == {
        (1, "total_events"): (1200, "1,200"),
        (1, "in_person_attendances"): (40, "40"),
        (1, "total_school_engagements"): (2, "2"),
        (1, "unique_schools"): (1, "1"),
        (1, "percent_engaged"): (33.33, "33.33%"),
        (1, "pupil_engagements"): (10, "10"),
        (1, "social_impressions"): (9, "9"),
    }
    assert Counter(
        (row.value, row.label) for row in panels if row.programme_id == 3
    ) == {(0, "0"): 8, (None, None): 6}
