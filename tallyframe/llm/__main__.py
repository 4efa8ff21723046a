"""Run one corpus query over a data directory and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyframe.llm import queries
from tallyframe.session import build_session
from tallyframe.sinks.parquet import ERROR, WRITE_MODES, write_table

QUERIES = (
    queries.boilerplate_lines,
    queries.personal_data,
    queries.benchmark_overlap,
    queries.packed_sequences,
    queries.packed_conversations,
    queries.near_duplicate_groups,
    queries.repeated_passages,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.similar_embedding_groups,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(prog="tallyframe.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.set_defaults(query=query)
        subparser.add_argument("data", help="folder of the Parquet corpus tables")
        subparser.add_argument("target", help="folder to write the result to")
        subparser.add_argument(
            "--mode", choices=WRITE_MODES, default=ERROR, help="if it exists"
        )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.query.__name__)
    print(
        write_table(args.query(spark, args.data), args.target, args.mode), args.target
    )


if __name__ == "__main__":
    main()
