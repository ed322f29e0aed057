"""Document fingerprints from FracMinHash sketches (Broder, 1997; Irber et al., 2022), using built-in Spark functions.

A sketch keeps every shingle hash below a fixed fraction of the hash range, so it grows with its text and shingles are
sampled consistently across texts. Sketches merge by union, and the fraction of one sketch found in another is an
unbiased estimate of containment, even for texts of very different lengths.

A short text may have no hash below the threshold. Its sketch is then empty, and estimates from it are null because
there is nothing to compare. A fingerprint combines the sketch with a digest of the text to keep such texts distinct.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_prepend,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyhall.functions import evaluate_once
from tallyhall.llm.rows import WORD_PATTERN
from tallyhall.operators.skew import broadcast_or_salted_join
from tallyhall.workspace import materialise, repartition_small_scan


@dataclass(frozen=True)
class Sketcher:
    """Builds sketches of lowercased ``shingle_words``-word shingles, sampling one in ``scale`` hashes."""

    shingle_words: int = 5
    scale: int = 8

    @property
    def max_hash(self) -> int:
        return (2**63 - 1) // self.scale

    def sketch(self, text: Column) -> Column:
        """Return the sorted, sampled shingle hashes of the full text.

        A text shorter than a shingle counts as one shingle. A null, empty or blank text has an empty sketch.
        """
        words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD_PATTERN), 0)
        return self._retained(
            evaluate_once(
                transform(words, lambda word: xxhash64(word)), self._shingle_hashes
            )
        )

    def merge(self, *sketches: Column) -> Column:
        """Return the union of ``sketches`` at this scale. The inputs may have been built at any finer scale."""
        return self._retained(concat(*sketches))

    def _shingle_hashes(self, word_hashes: Column) -> Column:
        def hash_shingle(first_hash: Column, index: Column) -> Column:
            next_hashes = (
                get(word_hashes, index + offset)
                for offset in range(1, self.shingle_words)
            )
            return shiftrightunsigned(xxhash64(first_hash, *next_hashes), 1)

        return transform(
            F.slice(
                word_hashes,
                1,
                greatest(size(word_hashes) - self.shingle_words + 1, lit(1)),
            ),
            hash_shingle,
        )

    def _retained(self, hashes: Column) -> Column:
        return sort_array(
            array_distinct(F.filter(hashes, lambda value: value <= self.max_hash))
        )


def containment(part: Column, whole: Column) -> Column:
    """Estimate the fraction of shingles in ``part`` that also occur in ``whole``; null if ``part`` is empty."""
    return try_divide(size(array_intersect(part, whole)), size(part))


def resemblance(one: Column, other: Column) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches; null if both sketches are empty."""
    return try_divide(size(array_intersect(one, other)), size(array_union(one, other)))


def fingerprint(text: Column, sketch: Column) -> Column:
    """Encode the lowercased text's digest (omitted if it has no words) and its sketch hashes, 16 hex digits each."""
    digest = when(text.rlike(WORD_PATTERN), xxhash64(lower(text)))
    return array_join(
        transform(
            array_prepend(sketch, digest), lambda value: lpad(F.hex(value), 16, "0")
        ),
        "",
    )


def fingerprint_documents(
    docs: DataFrame, sketcher: Sketcher = Sketcher()
) -> DataFrame:
    """Return ``doc_id``, ``sketch``, ``fingerprint`` and ``sketch_size`` for each row, without a shuffle.

    Identical texts get identical fingerprints, and a text without words gets an empty one. Texts are never truncated.
    Null and duplicate IDs are preserved. Other columns are ignored, and empty input produces an empty result.
    """
    sketched_df = docs.select(
        "doc_id", "text", sketcher.sketch(col("text")).alias("sketch")
    )
    fingerprint_col = fingerprint(col("text"), col("sketch"))
    return sketched_df.withColumns(
        {"fingerprint": fingerprint_col, "sketch_size": size("sketch")}
    ).drop("text")


def compare_versions(
    docs: DataFrame, version_cols: Sequence[str], sketcher: Sketcher = Sketcher()
) -> DataFrame:
    """Compare ``text`` with other text columns in the same row, such as later crawls of a page, without a shuffle.

    Adds ``fingerprint``, ``sketch_size`` and, for each column in ``version_cols``, ``<version>_fingerprint`` and
    ``near_<version>``: the containment of the text in that version. Containment is 1 for equal fingerprints, and
    otherwise null if the sketch is empty. Existing columns with these names are overwritten. Null text counts as empty.
    """
    text_cols = ["text", *version_cols]
    sketches = array(*(sketcher.sketch(col(name)) for name in text_cols))
    # Unlike a projection, a generator prevents the optimiser from recomputing a sketch for each reference.
    sketched_df = docs.select(
        struct("*").alias("row"), explode_outer(array(sketches)).alias("sketches")
    )
    base_sketch, *version_sketches = (
        get("sketches", index) for index in range(len(text_cols))
    )
    base_fingerprint = fingerprint(col("row.text"), base_sketch)
    row = (
        col("row")
        .withField("fingerprint", base_fingerprint)
        .withField("sketch_size", size(base_sketch))
    )
    for version, version_sketch in zip(version_cols, version_sketches):
        version_fingerprint = fingerprint(col("row")[version], version_sketch)
        score = coalesce(
            containment(base_sketch, version_sketch),
            when(base_fingerprint == version_fingerprint, 1.0),
        )
        row = row.withField(f"{version}_fingerprint", version_fingerprint).withField(
            f"near_{version}", score
        )
    return sketched_df.select(row.alias("row")).select("row.*")


def compute_corpus_containment(sketches: DataFrame, corpus: DataFrame) -> DataFrame:
    """Estimate the ``containment`` of each ``doc_id`` in ``sketches`` within the union of all ``corpus`` documents.

    Both inputs come from ``fingerprint_documents``. The merged corpus sketch stays a DataFrame of distinct hashes, so
    it scales to any size. Rows with the same ID count as one document, and a document with an empty sketch gets null.
    """
    corpus_hashes = materialise(
        corpus.select(
            explode("sketch").alias("hash"), lit(True).alias("held")
        ).distinct()
    )
    doc_hashes = materialise(
        sketches.select("doc_id", explode_outer("sketch").alias("hash")).distinct()
    )
    containment_col = try_divide(count("held"), count("hash")).alias("containment")
    return (
        broadcast_or_salted_join(doc_hashes, corpus_hashes, ["hash"], "doc_id", "left")
        .groupBy("doc_id")
        .agg(containment_col)
    )


# --- Jobs ---


def write_fingerprints(
    spark: SparkSession, data_dir: str, path: str, sketcher: Sketcher = Sketcher()
) -> None:
    """Write every document's sketch and fingerprint to a new Parquet table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    fingerprint_documents(
        repartition_small_scan(docs, "doc_id"), sketcher
    ).write.parquet(path)
