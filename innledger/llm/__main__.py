"""Command-line interface: ``python -m innledger.llm <job> <tables dir> <new output dir>``."""

from argparse import ArgumentParser
from collections.abc import Sequence
from inspect import getmembers, isfunction

from pyspark.sql import SparkSession

from innledger.llm import queries
from innledger.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="innledger.llm", description="Prepare text for language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, function in getmembers(queries, isfunction):
        if function.__module__ == queries.__name__ and not name.startswith("_"):
            job_parser = subparsers.add_parser(
                name, help=function.__doc__, description=function.__doc__
            )
            job_parser.set_defaults(function=function)
            job_parser.add_argument("tables", help="folder of <table>.parquet files")
            job_parser.add_argument(
                "output", help="new folder for the result, as Parquet"
            )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.function(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
