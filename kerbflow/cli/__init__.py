"""Command-line interface to publish traces, run streaming jobs, load data and run queries."""

from argparse import ArgumentParser
from collections.abc import Sequence

from kerbflow.cli import batches, streams
from kerbflow.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. For a streaming job, block until it terminates or is interrupted."""
    parser = ArgumentParser(prog="kerbflow", description=__doc__)
    parser.add_argument("--cores", type=int, help="run locally on this many cores")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (*streams.COMMANDS, *batches.COMMANDS):
        command.add_to(subparsers)
    args = parser.parse_args(argv)
    if job := args.command(build_session(args.cores), args):
        job.wait()
