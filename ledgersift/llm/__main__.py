"""CLI for the text operators: run a predefined query on a corpus directory and write the result to Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ledgersift.llm import queries
from ledgersift.session import build_session

_QUERIES = (
    queries.quality_verdicts,
    queries.perplexity_verdicts,
    queries.personal_data,
    queries.encoded_documents,
    queries.near_duplicates,
    queries.benchmark_overlap,
    queries.toxicity_scores,
    queries.predicted_languages,
    queries.license_notices,
    queries.training_sequences,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser(
        "python -m ledgersift.llm", description="Prepares a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "corpus",
            help="folder of documents.parquet, labels.parquet and benchmark.parquet",
        )
        subparser.add_argument(
            "output", help="new folder to write the result to, as Parquet"
        )
    args = parser.parse_args(argv)
    args.query(spark or build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
