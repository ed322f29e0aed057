"""Build training sequences from raw documents: filter, deduplicate documents and passages, mix and pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables, and processes the full
output of the previous stage. All but the last preserve the input columns, regardless of their names. In every stage,
empty input produces empty output, long texts are processed without truncation, and ties are broken by content.

The stages run sequentially on the same executors, so each limits buffer sizes to avoid accumulating memory. A stage
called on its own leaves ``workspace.SMALL_BUFFERS`` set on the session because its result is evaluated lazily.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyhall.llm.mixing import mix_sources
from tallyhall.llm.near_duplicates import drop_near_duplicates
from tallyhall.llm.packing import bucket_sequences, decompose_documents
from tallyhall.llm.quality import filter_by_importance
from tallyhall.llm.repeats import remove_repeats
from tallyhall.workspace import (
    limit_buffers,
    materialise,
    repartition_small_scan,
    temporary_stages,
)

# Minimum size in UTF-8 bytes of a repeated passage to remove: fifty three-letter words, or fewer longer ones.
MIN_PASSAGE_BYTES = 200


def _repartition_documents(docs: DataFrame) -> DataFrame:
    limit_buffers(docs.sparkSession)
    return repartition_small_scan(docs, "doc_id")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, targeting those labelled high quality.

    Texts without words are dropped. Duplicate rows share one random draw.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return filter_by_importance(_repartition_documents(docs), labels)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id. A text without words is its own cluster."""
    return drop_near_duplicates(_repartition_documents(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages and recompute ``n_chars``. Rows are kept even if emptied; null text stays null."""
    deduplicated_df = remove_repeats(_repartition_documents(docs), MIN_PASSAGE_BYTES)
    return deduplicated_df.withColumn("n_chars", length("text").cast("bigint"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole rows to source weights cycling through 5, 2 and 1. Null counts as a source."""
    return mix_sources(_repartition_documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of token ids per training sequence. Duplicates are all packed; null text yields only EOS."""
    return bucket_sequences(decompose_documents(_repartition_documents(docs)))


STAGES = [
    ("quality", filter_by_quality),
    ("near_dedup", drop_near_copies),
    ("suffix_dedup", cut_repeated_passages),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising intermediate results as Parquet in the shared directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *upstream_stages, (_, last_stage) = STAGES
    added_settings = limit_buffers(spark)
    try:
        with temporary_stages(spark, free_shuffles=True) as retain_result:
            for _, stage in upstream_stages:
                docs = materialise(stage(spark, docs, sf_dir))
            return retain_result(last_stage(spark, docs, sf_dir))
    finally:
        for name in added_settings:
            spark.conf.unset(name)
