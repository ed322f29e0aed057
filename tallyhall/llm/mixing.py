"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each source's target is filled in two steps. First, the source is repeated in full as many times as fit. The remainder
is then sampled: each document gets an inclusion probability proportional to a measure of its size, and documents whose
probability reaches 1 are always included. The others are ranked by their random odds divided by their inclusion odds,
and the first in that order form a fixed-size sample.

Documents are never split, so the sample size is matched within the *margin*, a bounded range of rows around the cutoff.
There, a document that would exceed the sample size is skipped in favour of later ones, and this greedy choice is
reversed only if the size could not be met otherwise. Selecting a row therefore needs only a few statistics per source,
which avoids shuffling the text.
"""

from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_repeat,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    get,
    isnotnull,
    least,
    lit,
    regexp_count,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from tallyhall.functions import once
from tallyhall.llm.rows import (
    WORD_PATTERN,
    collection_literal,
    wrap_with_row_key,
    row_key,
    compute_prefix_sums,
    uniform,
)
from tallyhall.operators.ranking import get_top_rows, with_global_row_number
from tallyhall.operators.skew import broadcast_or_salted_join
from tallyhall.workspace import (
    materialise,
    materialise_with_aggregates,
    repartition_small_scan,
    temporary_stages,
)

# The margin extends this many documents on each side of the cutoff, and its word counts are quantised to this many units.
_MARGIN = 64
_MARGIN_UNITS = 1 << 20


@dataclass(frozen=True)
class MixConfig:
    """Configuration of the target mixture, measured in words.

    ``weights`` is either a mapping from source name to weight, where unlisted sources get 0, or a sequence cycled over
    the sources in code point order, nulls last. The total word budget is ``volume`` times the corpus word count. Each
    target is capped at ``max_copies`` times its source's size; the excess is redistributed to other sources by weight.

    Inclusion probabilities scale with size to the power ``length_preference``; 0 makes them uniform. A source's sample
    size is fixed either in ``words``, which meets its target within the relative ``tolerance`` if document sizes allow,
    or in ``documents``, which meets it in expectation.
    """

    weights: Sequence[float] | Mapping[str, float] = (5, 2, 1)
    volume: float = 1.0
    max_copies: int = 3
    length_preference: float = 0.5
    fixed: Literal["words", "documents"] = "words"
    tolerance: float = 0.01
    seed: int = 0


def _with_source_weights(
    sources: DataFrame, weights: Sequence[float] | Mapping[str, float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight = try_element_at(
            collection_literal(dict(weights), "map<string, double>"), col("source.name")
        )
    else:
        sources = with_global_row_number(
            materialise(sources), [asc_nulls_last("source.name")]
        )
        weight = get(
            collection_literal(list(weights), "array<double>"),
            ((col("position") - 1) % len(weights)).cast("int"),
        )
    return sources.select(
        "source", "source_size", coalesce(weight, lit(0.0)).alias("weight")
    )


def _targets(doc_sizes: DataFrame, mix: MixConfig) -> DataFrame:
    """Compute each source's ``source_size``, ``target``, full copies (``whole``) and remaining words (``rest``)."""
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources, corpus_stats = materialise_with_aggregates(
        _with_source_weights(source_sizes, mix.weights),
        words=zeroifnull(F.sum("source_size")),
    )
    max_words = col("source_size") * mix.max_copies
    # Water-filling: the words per unit of weight increase as more sources hit their cap and their excess is redistributed.
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= max_words
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, max_words)), F.sum(when(~is_capped, col("weight")))
        ).first()
        next_words_per_weight = (
            (mix.volume * corpus_stats["words"] - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    targets = sources.withColumn(
        "target", least(max_words.cast("double"), col("weight") * words_per_weight)
    )
    full_copies = zeroifnull(floor(try_divide("target", "source_size")))
    return targets.withColumns(
        {"whole": full_copies, "rest": col("target") - full_copies * col("source_size")}
    )


def _source_join_key(name: str) -> Column:
    """Wrap the source name in a struct to make a null-safe join key."""
    return struct(col(name).cast("string").alias("name"))


def _word_count(text_col: str) -> Column:
    return regexp_count(coalesce(text_col, lit("")), lit(WORD_PATTERN)).cast("bigint")


def _sampling_cost(mix: MixConfig) -> Column:
    """Return how much a document counts towards its source's sample size."""
    return col("size") if mix.fixed == "words" else lit(1).cast("bigint")


def _inclusion_probability(mix: MixConfig) -> Column:
    probability = least(col("scale") * F.pow("size", mix.length_preference), lit(1.0))
    return when(col("size") > 0, probability).otherwise(0.0)


def _pareto_sort_key(mix: MixConfig) -> Column:
    """Return a row's Pareto sort key within its source, or null if its inclusion probability is 0."""
    random_value = uniform(col("row_key"), mix.seed)
    probability = _inclusion_probability(mix)
    return when(
        probability > 0,
        struct(
            try_divide(
                random_value / (1 - random_value) * (1 - probability), probability
            ).alias("odds"),
            "row_key",
        ),
    )


def _compute_sampling_scales(
    doc_sizes: DataFrame, targets: DataFrame, mix: MixConfig
) -> DataFrame:
    """Return each source's target statistics, row count (``rows``), probability ``scale`` and ``sample_size``.

    Inclusion probabilities are ``min(1, scale * size_measure)``, with the scale chosen so that the expected word count
    equals the source's ``rest``. This is the maximum of the scales obtained by always including progressively more of
    the longest documents. Window partitions hold one row per distinct size: at most sqrt(2n) + 1 for a source of n words.
    """
    source_window = Window.partitionBy("source")
    longer_docs_window = source_window.orderBy(desc("size")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    words = col("count") * col("size")
    size_measure = F.pow("size", mix.length_preference)
    uncapped_weighted_words = F.sum(words * size_measure).over(
        source_window.orderBy("size")
    )
    scale = try_divide(
        col("rest") - coalesce(F.sum(words).over(longer_docs_window), lit(0)),
        uncapped_weighted_words,
    )
    sample_size = F.round(
        F.sum(col("count") * _inclusion_probability(mix) * _sampling_cost(mix))
    ).cast("bigint")
    return (
        doc_sizes.groupBy("source", "size")
        .count()
        .join(targets, "source")
        .withColumn("scale", scale)
        .withColumn("scale", F.max("scale").over(source_window))
        .groupBy("source", "source_size", "target", "whole", "scale")
        .agg(F.sum("count").alias("rows"), sample_size.alias("sample_size"))
    )


def fill_margin(costs: Sequence[int], wanted: int, slack: float) -> list[bool]:
    """Return a mask selecting documents whose total cost is within ``slack`` of ``wanted``, or as close as possible.

    Documents are selected greedily, in order, if they fit the remaining budget. A choice is reversed only if such a
    total would otherwise be unreachable with the remaining documents.
    """
    unit = sum(costs) // _MARGIN_UNITS + 1
    costs, wanted = [round(cost / unit) for cost in costs], round(wanted / unit)
    # Bit n of subset_sums[i] is set if some subset of costs[i:] sums to n.
    subset_sums = [1]
    for cost in reversed(costs):
        subset_sums.insert(0, subset_sums[0] | subset_sums[0] << cost)

    def is_reachable(start: int, wanted: int, max_error: int) -> bool:
        low = max(wanted - max_error, 0)
        high = wanted + max_error
        return high >= 0 and subset_sums[start] >> low & (2 << high - low) - 1 != 0

    min_error = bisect_left(
        range(abs(wanted) + 1), True, key=lambda error: is_reachable(0, wanted, error)
    )
    max_error = max(min_error, int(slack / unit))
    selected = []
    for next_index, cost in enumerate(costs, 1):
        fits = cost <= wanted
        selected.append(
            fits == is_reachable(next_index, wanted - cost * fits, max_error)
        )
        wanted -= cost * selected[-1]
    return selected


def _join_source_stats(df: DataFrame, source_stats: DataFrame) -> DataFrame:
    return broadcast_or_salted_join(
        df,
        source_stats,
        ["source"],
        "row_key",
        demand=source_stats.select("source", "rows"),
    )


def _rank_within_source(
    doc_sizes: DataFrame, scales: DataFrame, mix: MixConfig
) -> DataFrame:
    """Rank rows by source and Pareto sort key (``place``), adding the row ``number`` and prefix sum ``cost_before``."""
    ranking_cols = {
        "place": _pareto_sort_key(mix),
        "cost": _sampling_cost(mix),
        "one": lit(1).cast("bigint"),
    }
    keyed_docs = (
        _join_source_stats(doc_sizes, scales)
        .withColumns(ranking_cols)
        .select(*doc_sizes.columns, *ranking_cols)
    )
    ranked_docs, _ = compute_prefix_sums(
        keyed_docs, ["source", asc_nulls_last("place")], "cost", "one"
    )
    return ranked_docs.withColumnRenamed("one_before", "number")


def _resolve_sample_margins(
    ranked_docs: DataFrame, scales: DataFrame, mix: MixConfig
) -> DataFrame:
    """Add each source's ``first`` margin row, margin selection mask (``drawn``) and selected keys (``drawn_keys``)."""
    cost_limits = (
        ranked_docs.groupBy("source")
        .agg(F.min("cost_before").alias("end"))
        .join(scales, "source")
    )
    cost_limits = materialise(
        cost_limits.withColumn("end", col("end") + col("sample_size"))
    )
    eligible_docs = ranked_docs.filter(isnotnull("place"))
    docs_up_to_cutoff = _join_source_stats(eligible_docs, cost_limits).filter(
        col("cost_before") <= col("end")
    )
    cutoffs = materialise(
        docs_up_to_cutoff.groupBy("source", "rows", "end", "sample_size").agg(
            F.max("number").alias("cut")
        )
    )

    def fill_margin_batch(
        costs: pa.Array, wanted: pa.Array, slack: pa.Array
    ) -> pa.Array:
        selection_masks = map(
            fill_margin, costs.to_pylist(), wanted.to_pylist(), slack.to_pylist()
        )
        return pa.array(selection_masks, pa.list_(pa.bool_()))

    remaining_budget = col("end") - col("first.cost_before")
    slack = mix.tolerance * col("sample_size")
    margins = (
        _join_source_stats(eligible_docs, cutoffs)
        .filter(F.abs(col("number") - col("cut")) <= _MARGIN)
        .groupBy("source", "end", "sample_size")
        .agg(
            sort_array(
                collect_list(struct("number", "place", "cost", "cost_before"))
            ).alias("margin")
        )
        .withColumn("first", get("margin", 0))
        .withColumn(
            "drawn",
            arrow_udf(fill_margin_batch, "array<boolean>")(
                "margin.cost", remaining_budget, slack
            ),
        )
        .withColumn(
            "drawn_keys",
            F.filter("margin.place.row_key", lambda _, index: get("drawn", index)),
        )
    )
    return scales.join(
        margins.select("source", "first", "drawn", "drawn_keys"), "source", "left"
    )


def _sample_documents(
    docs: DataFrame, mix: MixConfig, keep: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their ``copies`` and source statistics, and the statistics table materialised by ``keep``."""
    doc_sizes = docs.select(
        row_key(docs),
        "doc_id",
        _source_join_key("source").alias("source"),
        _word_count("text").alias("size"),
    )
    doc_sizes = materialise(doc_sizes)
    scales = materialise(
        _compute_sampling_scales(doc_sizes, _targets(doc_sizes, mix), mix)
    )
    ranked_docs = _rank_within_source(doc_sizes, scales, mix)
    source_stats = keep(_resolve_sample_margins(ranked_docs, scales, mix))
    margin_offset = col("number") - col("first.number")
    is_sampled = (margin_offset < 0) | get("drawn", margin_offset.try_cast("int"))
    return (
        _join_source_stats(ranked_docs, source_stats).withColumn(
            "copies", _copy_count(is_sampled)
        ),
        source_stats,
    )


def _copy_count(is_sampled: Column) -> Column:
    return col("whole") + when(is_sampled, 1).otherwise(0)


def plan_mix(docs: DataFrame, mix: MixConfig = MixConfig()) -> DataFrame:
    """Return the sampling plan, with one row per input row.

    The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words included), ``copies``,
    ``chance`` and ``source``. ``chance`` is the probability of one extra copy beyond the source's full copies.

    Documents are never truncated. A null source is treated as its own source. Null, empty or blank text has size 0 and
    gets only the full copies. Rows with null or duplicate IDs are handled like any other, and ties are broken by row
    hash, so results are deterministic. Other columns are ignored, and empty input gives an empty result.
    """
    with temporary_stages(docs.sparkSession, free_shuffles=True) as keep:
        sampling_plan, _ = _sample_documents(
            docs.select("doc_id", "text", "source"), mix, materialise
        )
        included_words = (col("copies") * col("size")).alias("taken")
        probability = _inclusion_probability(mix).alias("chance")
        source = col("source.name").alias("source")
        return keep(
            sampling_plan.select(
                "doc_id",
                "size",
                "source_size",
                "target",
                included_words,
                "copies",
                probability,
                source,
            )
        )


def mix_sources(docs: DataFrame, mix: MixConfig = MixConfig()) -> DataFrame:
    """Build the mixture using the rules of ``plan_mix``, emitting each row with all its columns once per copy.

    Copy counts are recomputed from the per-source statistics. This is not possible for identical rows of which only
    some were sampled, so only those rows are shuffled.
    """
    with temporary_stages(docs.sparkSession, free_shuffles=True) as keep:
        sampling_plan, source_stats = _sample_documents(docs, mix, keep)
        is_partially_sampled = (F.min("copies") < F.max("copies")).alias("divided")
        copies_by_key = sampling_plan.groupBy("row_key").agg(
            F.sum("copies").alias("copies"), is_partially_sampled
        )
        partially_sampled_keys = keep(copies_by_key.filter(col("divided")))
    keyed_docs = wrap_with_row_key(docs).withColumns(
        {
            "source": _source_join_key("row.source"),
            "size": once(_word_count("row.text")),
        }
    )
    is_sampled = (_pareto_sort_key(mix) < col("first.place")) | array_contains(
        "drawn_keys", col("row_key")
    )
    docs_with_copies = _join_source_stats(keyed_docs, source_stats).select(
        "row_key", "row", _copy_count(is_sampled).alias("copies")
    )
    if not partially_sampled_keys.isEmpty():
        deduplicated_docs = get_top_rows(
            wrap_with_row_key(docs).join(partially_sampled_keys, "row_key"),
            ["row_key"],
            [col("copies")],
            1,
        )
        docs_with_copies = docs_with_copies.join(
            partially_sampled_keys, "row_key", "left_anti"
        ).union(deduplicated_docs.select(*docs_with_copies.columns))
    return docs_with_copies.select(
        "row", explode(array_repeat(lit(0), col("copies").cast("int")))
    ).select("row.*")


# --- Jobs ---


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the mixture, with source weights cycling through 5, 2 and 1."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return plan_mix(repartition_small_scan(docs, "doc_id"))


def write_mixture(
    spark: SparkSession, data_dir: str, path: str, mix: MixConfig = MixConfig()
) -> None:
    """Write the mixture to a new Parquet table, with one row per document copy."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    mix_sources(repartition_small_scan(docs, "doc_id"), mix).write.parquet(path)
