"""Command-line interface for the training data jobs: ``python -m starweave.llm --help``."""

from collections.abc import Sequence

from starweave import cli
from starweave.llm import jobs, queries

REPORTS = (
    queries.archived_pages,
    queries.page_main_texts,
    queries.toxicity_scores,
    queries.exact_duplicate_groups,
    queries.near_duplicate_groups,
    queries.repeated_passage_report,
    queries.source_mix,
    queries.token_shard_contents,
    queries.packed_pieces,
    queries.closest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    description = "Jobs that prepare training data for language models, on Spark."
    parser = cli.build_parser(
        "starweave.llm", description, cli.public_functions([jobs]), REPORTS
    )
    cli.run_command(parser.parse_args(argv))


if __name__ == "__main__":
    main()
