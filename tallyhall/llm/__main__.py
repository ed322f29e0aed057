"""Run one corpus operator on a data folder and write its result as a new Parquet table."""

import argparse
from collections.abc import Sequence

from tallyhall.llm.fingerprints import write_fingerprints
from tallyhall.llm.jaccard_join import write_similar_documents
from tallyhall.llm.mixing import write_mixture
from tallyhall.llm.near_duplicates import write_distinct_documents
from tallyhall.llm.neighbours import write_neighbours
from tallyhall.llm.packing import write_sequences
from tallyhall.llm.prefix_trie import write_prefix_trie
from tallyhall.llm.quality import write_resampled
from tallyhall.llm.repeats import write_without_repeats
from tallyhall.llm.sharding import write_shards
from tallyhall.llm.spelling import write_spelling_variants
from tallyhall.llm.toxicity import write_toxicity_scores
from tallyhall.llm.url_filter import write_url_verdicts
from tallyhall.session import build_session

JOBS = {
    "near-duplicates": write_distinct_documents,
    "neighbours": write_neighbours,
    "fingerprints": write_fingerprints,
    "quality": write_resampled,
    "packing": write_sequences,
    "sharding": write_shards,
    "mixing": write_mixture,
    "repeats": write_without_repeats,
    "toxicity": write_toxicity_scores,
    "urls": write_url_verdicts,
    "jaccard-join": write_similar_documents,
    "spelling": write_spelling_variants,
    "prefix-trie": write_prefix_trie,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallyhall.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="folder that holds the corpus tables"
    )
    parser.add_argument(
        "output",
        metavar="OUTPUT",
        help="path of the table to write; it must not exist yet",
    )
    parser.add_argument(
        "--local-cores",
        metavar="N",
        type=int,
        help="run on this machine instead of a cluster",
    )
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(args.local_cores), args.data_dir, args.output)


if __name__ == "__main__":
    main()
