"""Fuzzy matching of manually entered spellings against an official list of names.

Callers deduplicate spellings first, so each is scored only once. The size of the list affects only the execution
strategy, never the accepted settings or the results:

* A list that fits in one block is embedded in the query plan as a literal.
* A longer list is searched with an exact index: ``similarity_join`` for edit scores, ``weighted_join`` for weighted.
* Cases the indexes cannot handle fall back to ``block_search``: low thresholds, keys with too few distinct trigrams,
  and spellings that have no close match but still need the nearest name.
"""

import json
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    from_json,
    get,
    inline,
    isnull,
    lit,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType

from tallyhall.functions import once
from tallyhall.functions.similarity import (
    name_score,
    meets_score_threshold,
    weighted_matches,
)
from tallyhall.functions.text import match_key
from tallyhall.operators.block_search import KeyBlockIndex
from tallyhall.operators.ranking import get_top_rows, with_global_row_number
from tallyhall.operators.similarity_join import MIN_INDEXED_SCORE, find_similar_pairs
from tallyhall.operators.skew import broadcast_or_salted_join
from tallyhall.operators.weighted_join import SHARED_WORD_SCORE, weighted_join
from tallyhall.settings import Scorer
from tallyhall.workspace import materialise, get_parallelism

# Most spellings have a match at or above this threshold, and both indexes support it.
_SHORTLIST_SCORE = 86
_INDEX_SCORE_THRESHOLDS = {"edits": MIN_INDEXED_SCORE, "weighted": SHARED_WORD_SCORE}
_MATCH_FIELDS = ("rank", "code", "name")
_POSITION_SCORES_TYPE = pa.list_(
    pa.struct({"place": pa.int32(), "score": pa.float64()})
)


def _filter_by_edit_score(entries: Column, min_score: float) -> Column:
    """Return ``entries`` whose edit score against ``key`` is at least ``min_score``, as structs that sort best first."""
    if min_score > 0:
        entries = F.filter(
            entries, lambda entry: meets_score_threshold("key", entry.key, min_score)
        )

    def score_entry(entry: Column) -> Column:
        return struct(
            (-name_score("key", entry.key)).alias("cost"),
            *(entry[name].alias(name) for name in _MATCH_FIELDS),
        )

    return transform(entries, score_entry)


def _match_by_edit_score(
    df: DataFrame, entries: Column, min_score: float, best_only: bool
) -> DataFrame:
    """Match each row against an array of names. With ``best_only``, all are scored only if the shortlist is empty."""
    match = explode(_filter_by_edit_score(entries, min_score))
    if best_only:
        match = once(
            coalesce(
                array_min(_filter_by_edit_score(entries, _SHORTLIST_SCORE)),
                array_min(_filter_by_edit_score(entries, 0)),
            )
        )
    matched_df = df.withColumn("match", match)
    return matched_df.select(
        *df.columns,
        "match.rank",
        "match.code",
        "match.name",
        F.abs("match.cost").alias("score"),
    )


def _match_by_weighted_score(
    df: DataFrame,
    entries: Column,
    target_keys: list[str],
    min_score: float,
    best_only: bool,
) -> DataFrame:
    """Match each row against an array of names sorted by rank. ``target_keys`` holds their keys in the same order."""

    def score_batch(probe_keys: pa.Array) -> pa.Array:
        matches = [[] for _ in range(len(probe_keys))]
        for probe_idx, target_idx, score in weighted_matches(
            probe_keys.to_pylist(), target_keys, min_score, best_only
        ):
            matches[probe_idx].append((target_idx, score))
        return pa.array(matches, _POSITION_SCORES_TYPE)

    matched_df = df.select(
        "*",
        inline(arrow_udf(score_batch, from_arrow_type(_POSITION_SCORES_TYPE))("key")),
    )
    return matched_df.select(
        *df.columns,
        *(get(entries, "place")[name].alias(name) for name in _MATCH_FIELDS),
        "score",
    )


class OfficialNames:
    """Fuzzy matcher for a list of official names, each with a ``code`` and a ``rank`` used to break ties."""

    def __init__(
        self, names: DataFrame, scorer: Scorer = "edits", block_names: int = 1000
    ):
        if scorer not in _INDEX_SCORE_THRESHOLDS:
            raise ValueError(
                f"There is no scorer {scorer!r}; choose 'edits' or 'weighted'."
            )
        self.scorer = scorer
        self.block_names = block_names
        self.entries = names.select(
            *_MATCH_FIELDS, coalesce(match_key("name"), lit("")).alias("key")
        )
        ranked_json = self.entries.orderBy(*_MATCH_FIELDS).select(to_json(struct("*")))
        head = [entry_json for (entry_json,) in ranked_json.take(block_names + 1)]
        self.short_list = (
            f"[{','.join(head)}]" if 0 < len(head) <= block_names else None
        )

    def close_to(self, spellings: DataFrame, min_score: float) -> DataFrame:
        """Pair each of the distinct rows with every name that scores at least ``min_score`` against its ``key``."""
        if self.short_list:
            return self._against_constant(spellings, min_score, best_only=False)
        spellings = materialise(spellings)
        pairs = self._pairs(_select_probe_keys(spellings), min_score)
        return _join_official_names(
            spellings, pairs, self.entries.withColumnRenamed("key", "target")
        )

    def nearest(self, spellings: DataFrame) -> DataFrame:
        """Pair each of the distinct rows with the name that best fits its ``key``, however low that scores."""
        if self.short_list:
            return self._against_constant(spellings, 0, best_only=True).drop("rank")
        spellings = materialise(spellings)
        close_matches = self._pairs(
            _select_probe_keys(spellings), _SHORTLIST_SCORE
        ).join(self._targets, "target")
        best_matches = get_top_rows(
            close_matches, ["probe"], [desc("score"), col("precedence")], 1
        )
        best_matches = materialise(best_matches.select("probe", "target", "score"))
        unmatched_probes = materialise(
            _select_probe_keys(spellings).join(best_matches, "probe", "left_anti")
        )
        if not unmatched_probes.isEmpty():
            best_matches = best_matches.union(
                self._blocks.nearest(unmatched_probes, below=_SHORTLIST_SCORE)
            )
        return _join_official_names(spellings, best_matches, self._targets).drop("rank")

    def canonicalize(
        self, df: DataFrame, text_col: str, min_score: float = 0
    ) -> DataFrame:
        """Add the ``code``, ``name`` and ``score`` of the best match for ``text_col``, preserving all input rows.

        All three are null for null text. If the score is below ``min_score``, only the code and name are null.
        """
        best_matches = self.nearest(
            df.select(text_col)
            .dropna()
            .distinct()
            .withColumn("key", match_key(text_col))
        )
        if min_score > 0:
            best_matches = best_matches.withColumns(
                {c: when(col("score") >= min_score, col(c)) for c in ("code", "name")}
            )
        # Materialise so the broadcast decision uses the actual size. Salt rows with null text to avoid skew.
        matches = materialise(best_matches.drop("key").withColumn("salt", lit(0)))
        salted_df = df.withColumn(
            "salt", when(isnull(text_col), F.hash(*df.columns)).otherwise(0)
        )
        matched_df = broadcast_or_salted_join(
            salted_df, matches, [text_col, "salt"], F.hash(*df.columns), "left"
        )
        return matched_df.select(*df.columns, "code", "name", "score")

    def _against_constant(
        self, spellings: DataFrame, min_score: float, best_only: bool
    ) -> DataFrame:
        # Distinct spellings are small but expensive to score, so repartition to prevent size-based coalescing.
        df = spellings.repartition(get_parallelism(spellings.sparkSession), "key")
        entries = from_json(lit(self.short_list), ArrayType(self.entries.schema))
        if self.scorer == "edits":
            return _match_by_edit_score(df, entries, min_score, best_only)
        target_keys = [entry["key"] for entry in json.loads(self.short_list)]
        return _match_by_weighted_score(df, entries, target_keys, min_score, best_only)

    @cached_property
    def _targets(self) -> DataFrame:
        """One row per distinct key (``target``), with its top-ranked name and that name's ``precedence``."""
        first_per_key = self.entries.groupBy(col("key").alias("target")).agg(
            F.min(struct(*_MATCH_FIELDS)).alias("first")
        )
        numbered_df = with_global_row_number(materialise(first_per_key), [col("first")])
        return materialise(
            numbered_df.select("target", "first.*", col("position").alias("precedence"))
        )

    @cached_property
    def _blocks(self) -> KeyBlockIndex:
        return KeyBlockIndex(self._targets, self.scorer, self.block_names)

    def _pairs(self, probes: DataFrame, min_score: float) -> DataFrame:
        """Return the distinct (``probe``, ``target``) pairs with a ``score`` of at least ``min_score``."""
        if not _INDEX_SCORE_THRESHOLDS[self.scorer] < min_score <= 100:
            return self._blocks.reaching(probes, min_score)
        targets = self._targets.select("target")
        if self.scorer == "edits":
            return find_similar_pairs(probes, targets, min_score)
        pairs, unindexed_probes, unindexed_targets = weighted_join(
            probes.toDF("key"), targets.toDF("key"), min_score
        )
        if not unindexed_probes.isEmpty():
            pairs = pairs.union(
                self._blocks.reaching(unindexed_probes.toDF("probe"), min_score)
            ).distinct()
        if not unindexed_targets.isEmpty():
            fallback_index = KeyBlockIndex(
                self._targets.join(unindexed_targets.toDF("target"), "target"),
                self.scorer,
                self.block_names,
            )
            pairs = pairs.union(fallback_index.reaching(probes, min_score)).distinct()
        return pairs


def _select_probe_keys(spellings: DataFrame) -> DataFrame:
    return spellings.select(col("key").alias("probe")).distinct()


def _join_official_names(
    spellings: DataFrame, pairs: DataFrame, names: DataFrame
) -> DataFrame:
    matched_df = spellings.join(pairs.withColumnRenamed("probe", "key"), "key").join(
        names, "target"
    )
    return matched_df.select(*spellings.columns, *_MATCH_FIELDS, "score")


def build_official_ward_names(
    wards: DataFrame, scorer: Scorer = "edits"
) -> OfficialNames:
    """Build a name matcher from the ``wards`` table. Ties go to the ward listed first."""
    names = wards.select(
        col("wd21cd").alias("code"),
        col("wd21nm").alias("name"),
        col("line_no").alias("rank"),
    )
    return OfficialNames(names, scorer)
