"""Tests for the programme, school, media and social report rules, using datasets small enough to verify by hand."""

import math
from datetime import date, datetime

from tallyhall.plans.media import (
    count_articles_by_medium,
    union_feeds,
    media_headlines,
    count_monthly_tags,
    filter_reporting_period,
)
from tallyhall.plans.programme import (
    event_headlines,
    latest_value_headlines,
    ticket_monthly_flows,
)
from tallyhall.plans.schools import (
    area_coverage,
    engagement_headlines,
    count_engagements_by_school,
    aggregate_pupils_by_ward,
    weekly_engagement,
)
from tallyhall.plans.social import fit_audience_trends, combine_weekly_series
from tallyhall.settings import ManualFigures, LogWardSettings
from tests.support import assert_same_rows, collect_rows, table


def rows(spark, name, columns, *values, **defaults):
    return table(
        spark,
        name,
        *(
            {"programme_id": 1, **defaults, **dict(zip(columns.split(), row))}
            for row in values
        )
    )


def test_weekly_engagement_truncates_pupil_counts_and_fills_missing_weeks(spark):
    entries = [
        (date(2022, 11, 1), 1.5),
        (date(2022, 11, 4), 1.25),
        (date(2022, 11, 12), 0.5),
        (None, 99.0),
    ]
    events = rows(
        spark, "school_events", "event_date pupil_count", *entries, school_count=1
    )
    expected = [
        (date(2022, 11, 4), 2, 2, 2, 2),
        (date(2022, 11, 11), 0, 2, 0, 2),
        (date(2022, 11, 18), 0, 2, 1, 3),
    ]
    assert_same_rows(weekly_engagement(events), expected)


def test_full_pupil_count_is_attributed_to_each_listed_ward(spark):
    wards = rows(
        spark,
        "wards",
        "wd21cd wd21nm line_no",
        ("A", "Ash and Elm", 1),
        ("B", "Mill", 2),
        ("C", "Idle", 3),
    )
    school_rows = [
        ("Oak", "A", "Ash and Elm"),
        ("Pine", "A", "Ash & Elm"),
        ("Fir", None, None),
    ]
    schools = rows(spark, "schools", "school_name ward_code ward_name", *school_rows)
    entry = ("['Oak', 'Oak', 'Fir']", "['ash & elm', 'Mil']", 10.0)
    events = rows(spark, "school_events", "school_list ward_list pupil_count", entry)
    by_school = count_engagements_by_school(events, schools)
    pupils = aggregate_pupils_by_ward(events, wards)
    expected = [
        ("A", "Ash and Elm", 1, 2, 1, 10, 100),
        ("A", "Ash & Elm", 0, 0, 1, 0, 0),
        ("B", "Mill", 0, 0, 0, 10, None),
        ("C", "Idle", 0, 0, 0, 0, None),
    ]
    assert_same_rows(area_coverage(by_school, pupils, schools, wards), expected)
    headlines = engagement_headlines(
        events, schools, by_school, pupils, ManualFigures(unique_schools=2)
    ).first()
    assert (headlines.pupils_without_ward, headlines.engagements_without_ward) == (
        -10,
        1,
    )
    assert headlines.percent_engaged == "66.67%"
    assert collect_rows(
        aggregate_pupils_by_ward(events, wards, LogWardSettings(min_score=90))
    ) == [("A", "Ash and Elm", 1, 10)]


def test_cumulative_ticket_counts_yield_sum_latest_value_and_monthly_deltas(spark):
    snapshots = [
        (date(2023, 1, 31), 10),
        (date(2023, 3, 31), 7),
        (date(2023, 3, 31), 8),
    ]
    tickets = rows(
        spark, "tickets_by_date", "event_date ticket_count", *snapshots, venue_id=5
    )
    assert collect_rows(event_headlines(table(spark, "events_by_ward"), tickets)) == [
        (1069, 0, 0, 3, 25)
    ]
    assert collect_rows(
        latest_value_headlines(tickets, table(spark, "social_weekly"))
    ) == [(1, 0, 8, 0)]
    flows = ticket_monthly_flows(tickets).orderBy("month").drop("venue_id", "month")
    assert collect_rows(flows) == [(True, 10, 10), (False, 10, 0), (True, 8, -2)]


def test_media_reporting_period_ends_at_start_of_last_day(spark):
    columns = "news_date medium custom_tags audience_reach"
    last_day_rows = [
        (datetime(2024, 1, 31), "Pdf", "Local; Local;Art", 3e9),
        (datetime(2024, 1, 31, 12), "Pdf", None, 1.0),
    ]
    current = rows(spark, "media_current", columns, *last_day_rows, news_headline="")
    historic = rows(
        spark,
        "media_historic",
        columns,
        (datetime(2021, 1, 1), "Magazine", None, math.nan),
    )
    articles = filter_reporting_period(union_feeds(current, historic))
    monthly_tags = count_monthly_tags(articles)
    assert_same_rows(count_articles_by_medium(articles), [("Online", 1), ("Print", 0)])
    assert_same_rows(
        monthly_tags.select("month", "local", "unknown"),
        [("2021-01", 0, 1), ("2024-01", 2, 0)],
    )
    headlines = dict(collect_rows(media_headlines(articles, monthly_tags)))
    assert (
        headlines["UV Max"],
        headlines["Reach"],
        headlines["Total estimated circulation"],
    ) == (None, 3 * 10**9, 3 * 10**9)


def test_account_audience_is_forward_filled_for_missing_weeks(spark):
    snapshots = [
        (1, date(2023, 1, 1), 100),
        (2, date(2023, 1, 8), 5),
        (1, date(2023, 1, 15), 120),
    ]
    weekly_df = rows(
        spark,
        "social_weekly",
        "account_id week_ending audience_last",
        *snapshots,
        platform="twitter"
    )
    assert [
        row.audience
        for row in combine_weekly_series(weekly_df).orderBy("week_ending").collect()
    ] == [100, 105, 125]
    assert_same_rows(
        fit_audience_trends(weekly_df).drop("last_week"),
        [(1, 2, 10.0, 250.0), (2, 1, None, None)],
    )
