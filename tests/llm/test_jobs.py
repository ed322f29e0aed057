"""End-to-end tests that run the operators from the command line and under repeated loss of shuffle output."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhall.llm.__main__ import JOBS, main
from tallyhall.llm.mixing import run_source_mix
from tallyhall.llm.near_duplicates import run_near_duplicates
from tallyhall.llm.neighbours import run_nearest_neighbours
from tallyhall.llm.packing import run_packing
from tallyhall.llm.quality import run_quality_resampling
from tallyhall.llm.repeats import run_repeat_removal
from tallyhall.llm.sharding import run_sharding
from tallyhall.llm.toxicity import run_toxicity
from tallyhall.llm.url_filter import run_url_filter
from tests.llm.corpus import make_documents_table, generate_text, replace_random_words
from tests.support import assert_same_rows, losing_the_executor

BASE = generate_text("base", 200)
PASSAGE = generate_text("passage", 120)
TEXTS = [replace_random_words(BASE, seed, seed % 3) for seed in range(30)] + [
    f"{generate_text(n, 90)} {PASSAGE}" for n in range(10)
]


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("corpus")
    ids = list(range(len(TEXTS)))
    vectors = pa.table(
        {"vec_id": ids, "embedding": [[1.0, float(doc_id)] for doc_id in ids]}
    )
    tables = {
        "documents": make_documents_table(zip(ids, TEXTS)),
        "labels": pa.table(
            {"doc_id": ids, "quality": [1] * len(ids), "toxic": [0] * len(ids)}
        ),
        "embeddings": vectors,
        "queries": vectors[:2],
        # Synthetic URLs for testing.
        "pages": pa.table(
            {
                "page_id": ids,
                "url": [f"http://a.example/ads/{doc_id}" for doc_id in ids],
            }
        ),
        "page_labels": pa.table({"page_id": ids[:20], "bad": [True] * 20}),
        "conversations": pa.table(
            {"conv_id": ids, "turn": ids, "role": list(map(str, ids)), "text": TEXTS}
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)


@pytest.mark.parametrize("job", JOBS)
def test_cli_job_writes_output_table(spark, corpus_dir, tmp_path, monkeypatch, job):
    monkeypatch.setattr("tallyhall.llm.__main__.build_session", lambda cores: spark)
    main([job, corpus_dir, f"{tmp_path}/table"])
    output = pq.read_table(tmp_path / "table").to_pydict()
    if job == "packing":
        assert [2**bucket for bucket in output["bucket"]] == output["length"] != []
    elif job == "urls":
        assert output["verdict"] == ["block"] * len(TEXTS)
    elif job == "spelling":
        assert set(output["word"]) >= {
            word for word in PASSAGE.split() if len(word) >= 5
        }
    else:
        expected_row_counts = {
            "near-duplicates": 11,
            "neighbours": 10,
            "prefix-trie": len(TEXTS) + 1,
        }
        assert len(next(iter(output.values()))) == expected_row_counts.get(
            job, len(TEXTS)
        )


@pytest.mark.parametrize(
    "report",
    [
        run_near_duplicates,
        run_nearest_neighbours,
        run_packing,
        run_quality_resampling,
        run_repeat_removal,
        run_sharding,
        run_source_mix,
        run_toxicity,
        run_url_filter,
    ],
)
def test_report_is_deterministic_when_shuffle_output_is_lost(spark, corpus_dir, report):
    with losing_the_executor(spark):
        rows = report(spark, corpus_dir).collect()
    assert_same_rows(rows, report(spark, corpus_dir))
