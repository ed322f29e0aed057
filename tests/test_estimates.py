"""Test that estimates stay within their error bounds and models beat a naive baseline on held-out data."""

import math
import os
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest

from tallyhall.catalogue import jobs
from tallyhall.plans.grant_reviews import cluster_by_art_form
from tallyhall.plans.grants import ART_FORMS
from tallyhall.plans.media import (
    find_frequent_tags,
    predict_regions,
    estimate_reach_quantiles,
)
from tallyhall.plans.schools import estimate_unique_schools, monthly_school_sketches
from tallyhall.plans.sql import (
    ART_FORM_APPLICATIONS,
    EXACT_TAG_COUNTS,
    EXACT_UNIQUE_SCHOOLS,
    REACH_VALUES,
)
from tallyhall.settings import MEDIA
from tests.support import query, read_rows, collect_rows, table

REGIONS = {"International", "National", "Regional", "Local"}


@pytest.fixture(params=["realistic", "awkward", "empty"])
def model_data(request):
    """Return a data directory and whether its data contains learnable patterns."""
    if request.param == "realistic":
        return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), True
    return request.getfixturevalue(f"{request.param}_dir"), False


def test_unique_school_estimates(spark, data_dir):
    exact = {
        row[:2]: row[2:] for row in query(data_dir, EXACT_UNIQUE_SCHOOLS).fetchall()
    }
    estimates = collect_rows(jobs()["approx_unique_schools"](spark, data_dir))
    assert sorted(row[:2] for row in estimates) == sorted(exact)
    for programme, period, mentions, estimate in estimates:
        assert mentions == exact[programme, period][0]
        assert estimate == pytest.approx(exact[programme, period][1], rel=0.05, abs=1)


def test_unique_school_estimates_are_accurate_at_high_cardinality(spark):
    events_df = spark.range(90_000).selectExpr(
        "1 AS programme_id",
        "date_add('2023-11-01', int(id % 89)) AS event_date",
        "concat('S', id % 50000) AS school_list",
    )
    overall = (
        estimate_unique_schools(monthly_school_sketches(events_df))
        .filter("period = 'all'")
        .first()
    )
    assert (overall.mentions, overall.unique_schools) == (
        90_000,
        pytest.approx(50_000, rel=0.03),
    )


def test_reach_quantiles(spark, data_dir):
    groups = {row[:2]: row[2] for row in query(data_dir, REACH_VALUES).fetchall()}
    actual = collect_rows(jobs()["approx_reach_quantiles"](spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(groups)
    for medium, month, count, max_reach, *quantiles in actual:
        values = np.array(groups[medium, month])
        assert (count, max_reach) == (len(values), values.max())
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert quantile in values
            assert (
                (values < quantile).mean() - 0.005
                <= probability
                <= (values <= quantile).mean() + 0.005
            )


def test_reach_quantiles_are_accurate_across_many_partitions(spark):
    articles_df = spark.range(0, 200_000, 1, 16).selectExpr(
        "'Print' AS medium",
        "date'2023-01-01' AS news_date",
        "double(id) AS audience_reach",
    )
    actual = estimate_reach_quantiles(articles_df).first()
    assert [actual.p50, actual.p90, actual.p99] == pytest.approx(
        [100_000, 180_000, 198_000], abs=1000
    )


def test_frequent_tags(spark, data_dir):
    exact = Counter(dict(query(data_dir, EXACT_TAG_COUNTS).fetchall()))
    actual = collect_rows(jobs()["approx_frequent_tags"](spark, data_dir))
    assert {tag for tag, count in exact.items() if count >= 0.005 * exact.total()} <= {
        row[0] for row in actual
    }
    for tag, count, is_region in actual:
        assert exact[tag] >= 0.004 * exact.total()
        assert abs(count - exact[tag]) <= 0.001 * exact.total()
        assert is_region == (tag in MEDIA.regions)


def test_frequent_tags_are_found_when_cardinality_exceeds_sketch_size(spark):
    tags = "CASE WHEN id % 200 = 0 THEN 'half a percent' WHEN id % 260 = 1 THEN 'too rare' ELSE string(id) END"
    ((tag, count, _),) = find_frequent_tags(
        spark.range(0, 200_000, 1, 5).selectExpr(f"{tags} custom_tags")
    ).collect()
    assert (tag, count) == ("half a percent", pytest.approx(1000, abs=200))


def test_region_predictions(spark, model_data):
    data_dir, has_patterns = model_data
    versions = sorted(
        read_rows(data_dir, "media_current"), key=lambda row: row["loaded_at"]
    )
    train_label_counts, held_out = Counter(), {}
    for article_id, article in {row["article_id"]: row for row in versions}.items():
        regions = REGIONS & {
            tag.strip() for tag in (article["custom_tags"] or "").split(";")
        }
        label = regions.pop() if len(regions) == 1 else None
        if label and (article["news_date"] or datetime.max) < datetime(2023, 7, 1):
            train_label_counts[label] += 1
        else:
            held_out[article_id] = label
    actual = collect_rows(jobs()["media_region_classifier"](spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(held_out.items())
    assert all(
        predicted in REGIONS and 0 <= confidence <= 1
        for _, _, predicted, confidence in actual
    )
    if has_patterns:
        majority_class = train_label_counts.most_common(1)[0][0]
        gains = [
            (predicted == label) - (majority_class == label)
            for _, label, predicted, _ in actual
            if label
        ]
        assert statistics.mean(gains) >= 0.2


def test_predicts_region_from_single_training_example(spark):
    articles_df = table(
        spark,
        "media_current",
        {"article_id": 1, "news_date": datetime(2022, 1, 1), "custom_tags": "Regional"},
        {"article_id": 2, "uv": math.inf, "audience_reach": -1.0},
    )
    assert collect_rows(predict_regions(articles_df)) == [(2, None, "Regional", 1.0)]


def test_pupil_count_estimates(spark, model_data):
    data_dir, has_patterns = model_data
    train_counts, held_out = [], {}
    for entry in read_rows(data_dir, "school_events"):
        count = entry["pupil_count"]
        observed = count if count is not None and 0 <= count < math.inf else None
        if observed is not None and (entry["event_date"] or date.max) < date(
            2023, 10, 1
        ):
            train_counts.append(observed)
        else:
            held_out[entry["entry_id"]] = observed
    actual = collect_rows(jobs()["pupil_count_imputation"](spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(held_out.items())
    assert all(0 <= estimate < math.inf for _, _, estimate in actual)
    if has_patterns:
        observed, estimates = np.array(
            [row[1:] for row in actual if row[1] is not None]
        ).T
        assert (
            np.abs(observed - estimates).mean()
            <= 0.7 * np.abs(observed - np.median(train_counts)).mean()
        )


def test_art_form_segments(spark, model_data):
    data_dir, has_patterns = model_data
    counts = defaultdict(lambda: np.zeros(len(ART_FORMS)))
    for workbook_id, scheme, art_form, applications in query(
        data_dir, ART_FORM_APPLICATIONS
    ).fetchall():
        counts[workbook_id, scheme][
            list(ART_FORMS.values()).index(art_form)
        ] = applications
    actual = collect_rows(jobs()["scheme_art_form_segments"](spark, data_dir))
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, form_counts.sum()) for key, form_counts in counts.items()
    )
    features = np.array([counts[row[:2]] / row[2] for row in actual])
    segments = np.array([row[3] for row in actual])
    for vector, (*_, segment, distance) in zip(features, actual):
        assert segment in range(4)
        assert distance == pytest.approx(
            np.linalg.norm(vector - features[segments == segment].mean(axis=0)),
            abs=1e-9,
        )
    if has_patterns:
        assert (
            sum(row[4] ** 2 for row in actual)
            <= 0.5 * ((features - features.mean(axis=0)) ** 2).sum()
        )


def test_identical_art_form_proportions_get_same_segment(spark):
    metrics_df = spark.range(1, 4).selectExpr(
        "id AS workbook_id",
        "'ember' AS scheme",
        "'ART FORM - APPLIED' AS theme",
        "'Song' AS metric",
        "double(id) AS total",
    )
    assert {
        (row.segment, row.distance) for row in cluster_by_art_form(metrics_df).collect()
    } == {(0, 0.0)}
