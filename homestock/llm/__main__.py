"""Command-line interface for the corpus jobs."""

import sys
from collections.abc import Sequence

from homestock import cli
from homestock.llm import queries

JOBS = (
    queries.predicted_languages,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.text_likelihoods,
    queries.deduplicated_lines,
    queries.repeated_substrings,
    queries.near_duplicate_groups,
    queries.benchmark_overlaps,
    queries.source_mix,
    queries.stored_tokens,
    queries.top_collocations,
    queries.nearest_vectors,
    queries.hard_negatives,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    return cli.run(
        cli.build_parser(
            "homestock.llm", "Training data for language models, on Spark.", JOBS
        ),
        argv,
    )


if __name__ == "__main__":
    sys.exit(main())
