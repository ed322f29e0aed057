import random
import re
from collections import defaultdict
from math import sqrt
from operator import itemgetter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tallyhall.llm.url_filter import (
    ALLOWED_URLS,
    BLOCKED_URLS,
    classify_urls,
    build_rule_table,
    run_url_filter,
)
from tests.llm.corpus import read_sample_rows, with_conflicting_columns
from tests.support import assert_same_rows, session_settings


def make_pages_df(spark, rows):
    """Create a pages DataFrame from ``(page_id, url)`` rows. The test URLs are synthetic."""
    ids = [page_id for page_id, _ in rows]
    urls = [url for _, url in rows]
    return spark.createDataFrame(
        pa.table(
            {"page_id": pa.array(ids, pa.int64()), "url": pa.array(urls, pa.string())}
        )
    )


def test_applies_longest_matching_rule_and_handles_edge_cases(spark):
    deep_path = "/a" * 20_000
    cases = [
        (
            1,
            "https://WWW.Example.com/en/1?x=/es/",
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        (
            2,
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            3,
            "http://blog.example.com/en/2#top",
            "blog.example.com",
            "/en/2",
            "example.com/en/",
            "block",
        ),
        (4, "http://notexample.com/en/2", "notexample.com", "/en/2", "com/", "allow"),
        (5, "http://example.com/EN/2", "example.com", "/EN/2", "com/", "allow"),
        (6, "http://example.com?to=http://a.net/es/", "example.com", "", None, "allow"),
        (7, "x://É.example.NET/fr/\n", "É.example.net", "/fr/\n", "net/fr/", "block"),
        (8, "http://example.net:80/es/", "example.net:80", "/es/", None, "allow"),
        (9, "example.net/es/", "", "", None, "allow"),
        (9, None, "", "", None, "allow"),
        (None, "", "", "", None, "allow"),
        (10, "http://net/es/", "net", "/es/", "net/es/", "block"),
        (10, "http://net/es/", "net", "/es/", "net/es/", "block"),
        (11, f"http://example.org{deep_path}", "example.org", deep_path, None, "allow"),
    ]
    pages = with_conflicting_columns(make_pages_df(spark, [case[:2] for case in cases]))
    classified_df = classify_urls(
        pages, build_rule_table(spark, ALLOWED_URLS, BLOCKED_URLS)
    ).drop("template", "purity")
    assert_same_rows(
        classified_df, [(page_id, *expected) for page_id, _, *expected in cases]
    )


def test_templates_propagate_labels_to_unlabelled_pages(spark):
    sections = {
        "a.example/news/{n}.html": ("/news/{n}.html", False),
        "a.example/tag/{name}": ("/{search..tag}/*", True),
        "a.example/search/{name}": ("/{search..tag}/*", True),
        "b.example/{name}/posts/{n}": ("/*/posts/{n}", False),
        "b.example/{name}/ads/{id}": ("/*/ads/{id}", True),
        "c.example/tag/{n}": ("/*/{n}", False),
        "c.example/blog/{n}": ("/*/{n}", False),
    }
    rows, labels, expected = [], [], []
    for pattern, (template, is_bad) in sections.items():
        for i in range(40):
            name = chr(ord("g") + i % 20) + chr(ord("g") + i // 20)
            rows.append(
                (
                    len(rows),
                    "http://" + pattern.format(n=i, name=name, id=f"{i:04}beef-0a1b"),
                )
            )
            labels += [(rows[-1][0], is_bad)] * (i % 2)
            expected.append((rows[-1][0], template, "block" if is_bad else "allow"))
    labels = spark.createDataFrame(labels, "page_id bigint, bad boolean")
    classified_df = classify_urls(
        make_pages_df(spark, rows), build_rule_table(spark), labels
    )
    assert_same_rows(classified_df.select("page_id", "template", "verdict"), expected)


def test_blocks_bad_section_at_any_depth_in_few_iterations(spark, written_plans):
    sections = [
        (depth, name)
        for depth in (7, 20, 3000)
        for name in ("ads", "news")
        for _ in range(60)
    ]
    rows = [
        (page_id, f"http://d{depth}.example{'/s' * (depth - 1)}/{name}/{page_id}")
        for page_id, (depth, name) in enumerate(sections)
    ]
    pages = make_pages_df(spark, rows)
    classified_df = classify_urls(
        pages,
        build_rule_table(spark),
        pages.select("page_id", col("url").contains("ads").alias("bad")),
    )
    expected = [
        (page_id, "block" if "ads" in url else "allow") for page_id, url in rows
    ]
    assert_same_rows(classified_df.select("page_id", "verdict"), expected)
    assert len(written_plans) < 20


def reference_templates(pages, template=""):
    """Yield ``(page_id, template)`` for ``(page_id, label, remaining_segments)`` rows, recursing by path level."""
    yield from (
        (page_id, template)
        for page_id, _, remaining_segments in pages
        if not remaining_segments
    )
    branches = defaultdict(list)
    rate_buckets = defaultdict(list)
    merged = defaultdict(list)
    for page_id, is_bad, remaining_segments in filter(itemgetter(2), pages):
        branches[remaining_segments[0]].append(
            (page_id, is_bad, remaining_segments[1:])
        )
    labels_by_segment = {
        segment: [is_bad for _, is_bad, _ in branch_pages if is_bad is not None]
        for segment, branch_pages in branches.items()
    }
    all_labels = sum(labels_by_segment.values(), [])
    for segment, labels in labels_by_segment.items():
        base_rate = sum(all_labels) / max(len(all_labels), 1)
        if len(branches[segment]) >= 5 and not 3 <= len(labels) < len(all_labels):
            merged[segment] += branches[segment]
        elif len(branches[segment]) < 5 or abs(
            sum(labels) - len(labels) * base_rate
        ) <= 2 * sqrt(len(labels) * base_rate * (1 - base_rate)):
            merged["*"] += branches[segment]
        else:
            rate_buckets[min(int(sum(labels) / len(labels) * 5), 4)].append(segment)
    for segments in rate_buckets.values():
        name = (
            f"{{{min(segments)}..{max(segments)}}}"
            if len(segments) > 1
            else segments[0]
        )
        merged[name] = sum(map(branches.get, segments), [])
    for name, branch_pages in merged.items():
        yield from reference_templates(branch_pages, f"{template}/{name}")


def test_random_site_matches_reference_templates(spark):
    rng = random.Random(6)
    paths = [
        rng.choices("abcdef", [20, 9, 4, 3, 2, 1], k=rng.randrange(4))
        for _ in range(1500)
    ]
    paths = [
        path[:1] + ["fixed"] * 2 * (path[:1] == ["b"]) + path[1:] for path in paths
    ]
    explicit_labels = {
        page_id: rng.random()
        < 0.05 + 0.3 * ("b" in paths[page_id]) + 0.9 * ("d" in paths[page_id])
        for page_id in range(900)
    }
    rule_labels = {
        page_id: True for page_id, path in enumerate(paths) if path[:1] == ["c"]
    }
    labels = rule_labels | explicit_labels
    expected = []
    templates = dict(
        reference_templates(
            [(page_id, labels.get(page_id), path) for page_id, path in enumerate(paths)]
        )
    )
    for page_id, template in templates.items():
        template_labels = [
            is_bad
            for other_id, is_bad in labels.items()
            if templates[other_id] == template
        ]
        purity = (sum(template_labels) + 0.4) / (len(template_labels) + 2)
        expected.append(
            (
                page_id,
                "block" if page_id in rule_labels or purity >= 0.8 else "allow",
                template,
                purity,
            )
        )
    pages = make_pages_df(
        spark,
        [
            (page_id, "http://a.example/" + "/".join(path))
            for page_id, path in enumerate(paths)
        ],
    )
    labels_df = spark.createDataFrame(
        pa.table(
            {"page_id": list(explicit_labels), "bad": list(explicit_labels.values())}
        )
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        classified_df = classify_urls(
            pages, build_rule_table(spark, block=["example/c"]), labels_df
        )
    assert_same_rows(
        classified_df.select("page_id", "verdict", "template", "purity"), expected
    )


def test_allows_on_too_few_bad_labels_and_blocks_on_tied_rules(spark):
    pages = make_pages_df(
        spark,
        [
            (1, "http://a.example/x"),
            (2, "http://a.example/y"),
            (3, "http://b.example/z"),
        ],
    )
    rules = build_rule_table(spark, allow=["b.example/"], block=["b.example/"])
    classified_rows = classify_urls(
        pages, rules, pages.select("page_id", lit(True).alias("bad"))
    ).collect()
    expected = {1: ("allow", pytest.approx(0.6)), 2: ("allow", pytest.approx(0.6))}
    expected[3] = ("block", pytest.approx(1.4 / 3))
    assert {
        row.page_id: (row.verdict, row.purity) for row in classified_rows
    } == expected


def test_sample_is_classified_without_python_udfs(spark, sample_dir, written_plans):
    classified_rows = run_url_filter(spark, sample_dir).collect()
    assert sorted(row.page_id for row in classified_rows) == sorted(
        page["page_id"] for page in read_sample_rows(sample_dir, "pages")
    )
    assert written_plans
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "".join(written_plans)
    )


def test_empty_input(spark):
    assert (
        classify_urls(
            make_pages_df(spark, []), build_rule_table(spark, ALLOWED_URLS)
        ).collect()
        == []
    )
