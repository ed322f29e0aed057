"""Best-first search over a large list of match keys, for spellings and thresholds that the indexes cannot handle.

Keys are sorted by length, then alphabetically, and split into *blocks* of similar keys. A block's key lengths and
letter counts give an upper bound on the score of any of its keys against a probe. Each probe searches blocks in
descending order of that bound, more of them in each round, and prunes those that cannot beat its current best match.

Pruning is only effective when blocks differ. If a probe resembles no key and every block contains every letter, most
blocks are still searched, and the same upper bounds are then applied key by key.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    inline,
    lit,
    pmod,
    replace,
    sequence,
    sort_array,
    struct,
    transform,
)

from tallyhall.functions.similarity import (
    ALPHABET,
    NESTED_WORDS_SCORE,
    edit_score_upper_bounds,
    name_score,
    weighted_score_upper_bounds,
    weighted_matches,
    word_set,
)
from tallyhall.operators.ranking import get_top_rows, with_global_row_number
from tallyhall.operators.skew import broadcast_or_salted_join
from tallyhall.settings import Scorer
from tallyhall.workspace import (
    materialise,
    materialise_with_aggregates,
    get_parallelism,
)

# Above this many blocks, adjacent blocks form a group (a "shelf") with one upper bound, limiting the driver collect.
_MAX_SHELVES = 4096
_VISITS_PER_TILE = 5000
_WIDENING = 8


def _score_weighted_tile(
    probes: pa.Table, block: pa.Table, best_only: bool
) -> pa.Table:
    block = block.sort_by("precedence")
    keys = probes["probe"].to_pylist(), block["target"].to_pylist()
    probe_idx, target_idx, scores = (
        np.array(list(weighted_matches(*keys, probes["needed"].to_numpy(), best_only)))
        .reshape(-1, 3)
        .T
    )
    matched = block.select(["target", "precedence"]).take(target_idx.astype(np.int64))
    return matched.append_column(
        "probe", probes["probe"].take(probe_idx.astype(np.int64))
    ).append_column("score", [scores])


class KeyBlockIndex:
    """Block index over distinct ``target`` keys, each with an integer ``precedence`` used to break ties."""

    def __init__(self, targets: DataFrame, scorer: Scorer, block_size: int):
        self.scorer = scorer
        targets, stats = materialise_with_aggregates(
            targets.select("target", "precedence"), keys=count("*")
        )
        self.shelf_blocks = max(math.ceil(stats["keys"] / block_size / _MAX_SHELVES), 1)
        length = F.length("target")
        block = floor((col("position") - 1) / block_size)
        ordered = with_global_row_number(targets, [length, col("target")])
        self.blocks = materialise(
            ordered.select(*targets.columns, block.alias("block"))
        )
        max_letter_counts = (
            F.max(length - F.length(replace("target", lit(letter))))
            for letter in ALPHABET
        )
        shelf_stats = self.blocks.groupBy(floor(col("block") / self.shelf_blocks)).agg(
            F.min(length),
            F.max(length),
            F.min(F.length(array_join(word_set("target"), " "))),
            *max_letter_counts
        )
        self.envelopes = np.array(sorted(shelf_stats.collect()), np.int32).reshape(
            -1, len(shelf_stats.columns)
        )[:, 1:]

    def reaching(self, probes: DataFrame, min_score: float) -> DataFrame:
        """Match each distinct ``probe`` to every ``target`` with a ``score`` of at least ``min_score``."""
        probe_blocks = self.visits(
            probes.withColumn("needed", lit(float(min_score))), slice(None)
        )
        return self._matches(probe_blocks, best_only=False).select(
            "probe", "target", "score"
        )

    def nearest(self, probes: DataFrame, below: float = math.inf) -> DataFrame:
        """Return the best ``target`` and ``score`` per distinct ``probe``. Scores are assumed to be under ``below``."""
        round_matches, ranks = [], slice(0, 1)
        probe_thresholds = probes.withColumn("needed", lit(0.0))
        while not round_matches or ranks.start < len(self.envelopes):
            round_matches.append(
                materialise(
                    self._matches(
                        self.visits(probe_thresholds, ranks, below), best_only=True
                    )
                )
            )
            probe_thresholds = (
                reduce(DataFrame.union, round_matches)
                .groupBy("probe")
                .agg(F.max("score").alias("needed"))
            )
            ranks = slice(ranks.stop, ranks.stop * _WIDENING)
        best_matches = get_top_rows(
            reduce(DataFrame.union, round_matches),
            ["probe"],
            [desc("score"), col("precedence")],
            1,
        )
        return best_matches.select("probe", "target", "score")

    def visits(
        self, probe_thresholds: DataFrame, ranks: slice, below: float = math.inf
    ) -> DataFrame:
        """Pair each ``probe`` with every ``block`` whose upper bound ranks in ``ranks`` and is at least ``needed``."""
        envelopes, scorer = self.envelopes, self.scorer

        def select_shelves(probe: str, min_score: float) -> np.ndarray:
            if scorer == "edits":
                (upper_bounds,) = edit_score_upper_bounds(
                    [probe], envelopes, may_nest=below > NESTED_WORDS_SCORE
                )
            else:
                (upper_bounds,) = weighted_score_upper_bounds([probe], envelopes)
            order = np.lexsort((abs(envelopes[:, 0] - len(probe)), -upper_bounds))[
                ranks
            ]
            return order[upper_bounds[order] >= min_score]

        def select_shelves_batch(probes: pa.Array, min_scores: pa.Array) -> pa.Array:
            return pa.array(
                map(select_shelves, probes.to_pylist(), min_scores.to_pylist()),
                pa.list_(pa.int64()),
            )

        first_block = col("shelf") * self.shelf_blocks
        return (
            probe_thresholds.repartition(
                get_parallelism(probe_thresholds.sparkSession), "probe"
            )
            .withColumn(
                "shelf",
                explode(
                    arrow_udf(select_shelves_batch, "array<bigint>")("probe", "needed")
                ),
            )
            .select(
                "probe",
                "needed",
                explode(
                    sequence(first_block, first_block + self.shelf_blocks - 1)
                ).alias("block"),
            )
        )

    def _matches(self, probe_blocks: DataFrame, best_only: bool) -> DataFrame:
        """Score each block's probes in salt buckets (``lane``) of bounded size, replicating the block per bucket."""
        probe_blocks, stats = materialise_with_aggregates(probe_blocks, rows=count("*"))
        num_tasks = max(
            get_parallelism(probe_blocks.sparkSession),
            math.ceil(stats["rows"] / _VISITS_PER_TILE),
        )
        num_salts = ceil(count("*") * num_tasks / max(stats["rows"], 1)).alias("lanes")
        salt_counts = materialise(probe_blocks.groupBy("block").agg(num_salts))
        salted_probes = broadcast_or_salted_join(
            probe_blocks, salt_counts, ["block"], "probe"
        ).withColumn("lane", pmod(F.hash("probe"), col("lanes")))
        all_salts = explode(sequence(lit(0), col("lanes") - 1))
        replicated_targets = self.blocks.join(salt_counts, "block").withColumn(
            "lane", all_salts
        )
        salted_probes, replicated_targets = (
            df.drop("lanes").repartition(2 * num_tasks, "block", "lane")
            for df in (salted_probes, replicated_targets)
        )
        if self.scorer == "weighted":
            tiles = salted_probes.groupBy("block", "lane").cogroup(
                replicated_targets.groupBy("block", "lane")
            )
            schema = "target string, precedence bigint, probe string, score double"
            return tiles.applyInArrow(
                lambda probes, block: _score_weighted_tile(probes, block, best_only),
                schema,
            )

        def score_entry(entry: Column) -> Column:
            return struct(
                (-name_score("probe", entry.target)).alias("cost"), entry.alias("entry")
            )

        block_entries = replicated_targets.groupBy("block", "lane").agg(
            collect_list(struct("precedence", "target")).alias("entries")
        )
        qualifying_matches = F.filter(
            transform("entries", score_entry),
            lambda scored: -scored.cost >= col("needed"),
        )
        matches = (
            F.slice(sort_array(qualifying_matches), 1, 1)
            if best_only
            else qualifying_matches
        )
        matched_df = salted_probes.join(block_entries, ["block", "lane"]).select(
            "probe", inline(matches)
        )
        return matched_df.select(
            "entry.target", "entry.precedence", "probe", F.abs("cost").alias("score")
        )
