"""Helpers for building small test corpora from synthetic words."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names the operators use internally, which could collide with input columns.
CONFLICTING_COLUMNS = """
    row_key row size node component kept copies rank position range split serial label score spans start end first
    data group shard slot sketch weight target count width ids length host path template purity bad""".split()
# Disable automatic broadcast joins so small tables use the same join strategies as large ones.
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
_SYLLABLES = "ka lo mi ne su ta ri ve po du é ßa ño fi gu he".split()


def generate_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text, seed, num_replacements):
    """Replace ``num_replacements`` randomly chosen words in ``text`` with new tokens."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = f"new{rng.getrandbits(40):x}"
    return " ".join(words)


def make_documents_table(rows):
    """Build an Arrow documents table from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    records = [dict(zip(("doc_id", "text", "source"), row)) for row in rows]
    records_with_length = [
        row | {"n_chars": len(row["text"]) if row["text"] else None} for row in records
    ]
    return pa.Table.from_pylist(records_with_length, DOCUMENTS_SCHEMA)


def documents(spark, rows):
    return spark.createDataFrame(make_documents_table(rows)).repartition(3)


def make_labels_df(spark, column, labels):
    ids = [doc_id for doc_id, _ in labels]
    values = [value for _, value in labels]
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), column: pa.array(values, pa.int32())}
        )
    )


def make_edge_case_rows():
    """Return rows with null ids, texts and sources, blank and very long texts, a duplicate row and a duplicate id."""
    return [
        (900, None, "a"),
        (901, "", None),
        (902, " \t\n", "a"),
        (903, "one", "b"),
        (904, generate_text("long", 60_000), "b"),
        (905, generate_text("twice", 120), None),
        (905, generate_text("twice", 120), None),
        (906, generate_text("first version", 90), "a"),
        (906, generate_text("second version", 70), "a"),
        (None, generate_text("nameless", 80), "b"),
        (None, None, None),
    ]


def with_conflicting_columns(df):
    extra_columns = {
        name: lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.withColumns(extra_columns).withColumn(
        "odd.name", create_map(lit(1), lit(2))
    )


def read_sample_rows(sample_dir, name):
    return pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()


def run_sql(sample_dir, table_name, query):
    connection = duckdb.connect(config={"threads": 2})
    connection.register(table_name, pq.read_table(f"{sample_dir}/{table_name}.parquet"))
    return connection.sql(query).fetchall()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
