"""Tests that revision diffs run in tasks of bounded size, regardless of sheet contents."""

import re
from datetime import datetime

import pytest

from tallyhall import workspace
from tallyhall.plans.grant_reviews import diff_revisions
from tests.support import assert_same_rows, session_settings, table


def workbook(workbook_id, day, *records, return_id=1):
    version = {
        "return_id": return_id,
        "workbook_id": workbook_id,
        "saved_at": datetime(2024, 1, day),
    }
    columns = ("metric", "period_1", "period_2")
    return [
        {
            **version,
            "sheet": "Ember 2024",
            "theme": "BIDS",
            **dict(zip(columns, record)),
        }
        for record in records
    ]


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "shuffled"])
def either_join(spark, request):
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}
    ):
        yield


def test_repartitions_by_revised_row_count_before_aggregating(
    spark, either_join, monkeypatch
):
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 10)
    records = [(f"m{n}", "1") for n in range(30)]
    rows = [
        row
        for workbook_id in (1, 2, 3)
        for row in workbook(workbook_id, workbook_id, *records)
    ] + workbook(4, 1, *records, return_id=2)
    changes = diff_revisions(table(spark, "grant_rows", *rows))
    plan = changes._jdf.queryExecution().executedPlan().toString()
    # Expect 12 partitions for 120 rows: the middle workbook is in two diffs and the unrevised one is in none.
    _, pre_shuffle_plan = re.split(r", 12\), REPARTITION_BY_NUM", plan)
    assert not re.search("Aggregate|Sort", pre_shuffle_plan)
    assert changes.isEmpty()


def test_window_sort_does_not_duplicate_value_columns(spark, either_join):
    rows = workbook(1, 1, ("a", "1")) + workbook(2, 2, ("a", "2"))
    plan = (
        diff_revisions(table(spark, "grant_rows", *rows))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    # Spark names the columns it generates for window function arguments _w0, _w1 and so on.
    assert "Window" in plan and not re.search(r"\b_w\d+#", plan)


def test_label_in_only_one_workbook_is_not_compared_with_itself(spark):
    old_rows = [
        ("once", "1"),
        ("twice", "2"),
        ("twice", "2"),
        ("blank",),
        ("blank",),
        ("late",),
        ("late", "3"),
    ]
    new_rows = [("added", "1"), ("added twice", "1"), ("added twice", "2")]
    changes = diff_revisions(
        table(
            spark, "grant_rows", *workbook(1, 1, *old_rows), *workbook(2, 2, *new_rows)
        )
    )
    expected = [
        ("once", 1.0, "removed"),
        ("twice", 4.0, "removed"),
        ("late", 3.0, "removed"),
    ]
    assert_same_rows(changes.select("metric", "old_value", "change"), expected)


def test_diff_sums_duplicate_labels_and_handles_missing_values_and_null_keys(
    spark, either_join
):
    old_rows = [
        ("doubled", "2"),
        ("halved", "3"),
        ("halved", "3"),
        ("split", "5"),
        ("respelt", "1.0"),
        ("filled", "1"),
    ]
    new_rows = [
        ("doubled", "2"),
        ("doubled", "2"),
        ("halved", "3"),
        ("split", "2"),
        ("split", "3"),
        ("respelt", " 1"),
    ]
    old_rows += [
        ("gone", "0"),
        ("blanked", "1", "4"),
        ("junk", "n/a"),
        (None, "1"),
        ("", "1"),
    ]
    new_rows += [
        ("filled", "1", "9"),
        ("blanked", "1", ""),
        ("added", "1"),
        ("added", "1"),
        (None, "2"),
        ("", "2"),
    ]
    rows = workbook(1, 1, *old_rows) + workbook(2, 2, *new_rows)
    rows += workbook(3, 1, ("a", "1"), return_id=None) + workbook(
        4, 2, ("a", "2"), return_id=None
    )
    for day, workbook_id in enumerate([5, None, 6], start=1):
        rows += workbook(workbook_id, day, ("a", str(day)), return_id=2)
    expected = [
        (1, 2, "doubled", 1, 2.0, 4.0),
        (1, 2, "halved", 1, 6.0, 3.0),
        (1, 2, "gone", 1, 0.0, None),
        (1, 2, "blanked", 2, 4.0, None),
        (1, 2, "", 1, 1.0, 2.0),
        (5, None, "a", 1, 1.0, None),
    ]
    columns = [
        "previous_workbook_id",
        "workbook_id",
        "metric",
        "period",
        "old_value",
        "new_value",
    ]
    assert_same_rows(
        diff_revisions(table(spark, "grant_rows", *rows)).select(*columns), expected
    )
