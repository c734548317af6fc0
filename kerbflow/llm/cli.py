"""Run a corpus job from the command line and write its result to Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbflow.session import build_session


def main(
    jobs: Mapping[str, Callable[[SparkSession, str], DataFrame]],
    argv: Sequence[str] | None = None,
) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("--cores", type=int, help="run locally on this many cores")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        job_parser = subparsers.add_parser(name, help=inspect.getdoc(job))
        job_parser.add_argument("data_dir", help="the folder with the input tables")
        job_parser.add_argument("out", help="a new Parquet folder for the result")
    args = parser.parse_args(argv)
    jobs[args.job](build_session(args.cores), args.data_dir).write.parquet(args.out)
