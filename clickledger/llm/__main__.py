"""Apply one corpus operator to a data folder and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from clickledger.llm import queries
from clickledger.session import build_session

QUERIES = (
    queries.quality_verdicts,
    queries.near_duplicates,
    queries.benchmark_contamination,
    queries.repeated_passages,
    queries.personal_data_spans,
    queries.license_labels,
    queries.temperature_mixture,
    queries.shard_placement,
    queries.archive_round_trip,
    queries.chat_perspectives,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected query."""
    parser = argparse.ArgumentParser(
        prog="python -m clickledger.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0]
        )
        subparser.add_argument(
            "--data", required=True, help="folder of the corpus tables"
        )
        subparser.add_argument(
            "--output", required=True, help="write the result to this new folder"
        )
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    options.query(spark, options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
