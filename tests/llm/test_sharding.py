import random
import zlib
from collections import Counter
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import GroupedData

from tallyhall.llm import sharding
from tallyhall.llm.sharding import (
    compute_minimax_starts,
    run_sharding,
    shard_documents,
    write_shards,
)
from tests.llm.corpus import (
    make_documents_table,
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import session_settings


def optimal_max_shard_size(sizes, num_shards):
    @cache
    def solve_minimax(start, remaining_shards):
        if remaining_shards == 1:
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:end]), solve_minimax(end, remaining_shards - 1))
            for end in range(start, len(sizes) + 1)
        )

    return solve_minimax(0, num_shards)


def validate_and_get_shard_sizes(rows, num_shards):
    """Return shard sizes in bytes after validating slots, duplicate groups and minimax contiguous partitioning."""
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    shard_sizes = Counter()
    for shard, shard_rows in groupby(rows, lambda row: row.shard):
        for slot, row in enumerate(shard_rows):
            assert (
                0 <= shard < num_shards
                and row.slot == slot
                and row.size == len((row.text or "").encode()) + 1
            )
            shard_sizes[shard] += row.size
    groups = [
        list(group_rows)
        for _, group_rows in groupby(rows, lambda row: (row.shard, row.text or ""))
    ]
    assert len(groups) == len({row.text or "" for row in rows})
    assert max(shard_sizes.values()) == optimal_max_shard_size(
        [sum(row.size for row in group) for group in groups], num_shards
    )
    return shard_sizes


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_minimizes_largest_shard_size(spark, monkeypatch, shards):
    monkeypatch.setattr(sharding, "_PAGE_GROUPS", 1)
    monkeypatch.setattr(sharding, "_STEPS_AT_ONCE", 4)
    rng = random.Random(shards)
    texts = [generate_text(seed, rng.choice([3, 40, 300])) for seed in range(70)]
    docs = documents(spark, list(enumerate(rng.choices(texts, k=120))))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            len(
                validate_and_get_shard_sizes(
                    shard_documents(docs, shards).collect(), shards
                )
            )
            == shards
        )


def test_large_shard_count_needs_few_jobs_and_remains_optimal(spark, monkeypatch):
    ends = np.cumsum(
        np.random.default_rng(0).lognormal(6, 1, 300_000).astype(np.int64) + 1
    )
    jobs = []
    original_apply = GroupedData.applyInArrow
    monkeypatch.setattr(
        GroupedData,
        "applyInArrow",
        lambda *args: jobs.append(1) or original_apply(*args),
    )
    _, starts = compute_minimax_starts(
        spark.createDataFrame(
            pa.table({"start": np.append(0, ends[:-1]), "end": ends})
        ),
        8192,
    )
    assert len(starts) == 8192 and np.isin(starts[1:], ends).all() and len(jobs) <= 24
    smaller_capacity = np.diff([*starts, ends[-1]]).max() - 1
    offset = 0
    for _ in starts:
        offset = ends[np.searchsorted(ends, offset + smaller_capacity, "right") - 1]
    assert offset < ends[-1]


def test_skewed_group_leaves_no_shard_empty(spark):
    rows = [
        (doc_id, generate_text(doc_id if doc_id % 3 else "hot", 30))
        for doc_id in range(150)
    ]
    assert (
        len(
            validate_and_get_shard_sizes(
                shard_documents(documents(spark, rows)).collect(), 8
            )
        )
        == 8
    )


def test_sample_manifest(spark, sample_dir):
    texts = {
        doc["doc_id"]: (doc["text"] or "").encode()
        for doc in read_sample_rows(sample_dir, "documents")
    }
    rows = run_sharding(spark, sample_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert {(row.law, row.shard, row.grown_shard) for row in rows} == {
        ("bytes", shard, None) for shard in range(8)
    }


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    rows = [
        (doc_id, generate_text(doc_id, 20), f"source {doc_id}") for doc_id in range(40)
    ]
    pq.write_table(make_documents_table(rows), tmp_path / "documents.parquet")
    write_shards(spark, str(tmp_path), f"{tmp_path}/shards", 3)
    actual = []
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        shard_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
        assert [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        actual += [(row["doc_id"], row["text"], row["source"]) for row in shard_rows]
    assert sorted(actual) == rows


def test_edge_case_rows(spark):
    rows = shard_documents(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), 12
    ).collect()
    validate_and_get_shard_sizes(rows, 12)
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        row[:2] for row in make_edge_case_rows()
    )


def test_empty_input(spark):
    assert shard_documents(documents(spark, [])).collect() == []
