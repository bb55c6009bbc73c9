"""Command-line interface that runs a corpus operator on a dataset directory and writes the result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickloom.llm import plans
from tickloom.session import build_session

COMMANDS = {
    "secrets": plans.secret_scan,
    "toxicity": plans.toxicity_scores,
    "quality": plans.quality_verdicts,
    "passages": plans.deduplicated_passages,
    "chats": plans.formatted_conversations,
    "languages": plans.language_predictions,
    "contamination": plans.benchmark_contamination,
    "near-duplicates": plans.near_duplicate_components,
    "likelihood": plans.likelihood_scores,
    "pieces": plans.packed_pieces,
    "sequences": plans.training_sequences,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. If the output directory already exists, fail without modifying it."""
    parser = argparse.ArgumentParser(
        prog="tickloom.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, plan in COMMANDS.items():
        summary = plan.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "dataset",
            help="folder with documents.parquet and the other tables that are needed",
        )
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(plan=plan)
    args = parser.parse_args(argv)
    args.plan(spark or build_session(), args.dataset).write.parquet(args.output)
