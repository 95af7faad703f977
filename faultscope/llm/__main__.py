"""Entry point for ``python -m faultscope.llm``, which exposes the corpus jobs as subcommands."""

import sys

from faultscope.cli import build_parser, main
from faultscope.llm import jobs

COMMANDS = {
    job.__name__: job
    for job in (
        jobs.quality_verdicts,
        jobs.quality_scores,
        jobs.toxicity_scores,
        jobs.license_findings,
        jobs.near_duplicates,
        jobs.benchmark_overlaps,
        jobs.bpe_round_trip,
        jobs.packed_tokens,
        jobs.shuffled_shards,
        jobs.fixity_audit,
    )
}

if __name__ == "__main__":
    sys.exit(
        main(
            parser=build_parser(
                COMMANDS, "Prepare a text corpus for training a language model."
            )
        )
    )
