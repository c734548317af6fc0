"""Helpers for declaring CLI commands, and their shared options."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import SparkSession

from kerbflow.functions.grid import CITY_GRID, Grid
from kerbflow.functions.times import Encoding
from kerbflow.operators.summaries import ZONE_MEANS, Summary, build_lane_count_summary
from kerbflow.operators.windows import Windows
from kerbflow.sources.feeds import EMS, FCD, FEEDS
from kerbflow.sources.topics import Topic, open_topic
from kerbflow.sources.traces import TraceFolder
from kerbflow.streaming.runner import Job, Run
from kerbflow.streaming.sinks import Output

Option = Callable[[ArgumentParser], object]
Action = Callable[[SparkSession, Namespace], Job | None]

# Default output topics. Each holds one feed's messages in a single format.
SNAPSHOT_TOPIC = "{feed}_snapshots"
ARRIVAL_TOPIC = "{feed}_arrival_windows"
FUNCTION_TOPIC = "{feed}_function_results"


@dataclass(frozen=True)
class Command:
    """A subcommand that takes its name and help text from its function's name and docstring."""

    action: Action
    options: tuple[Option, ...]

    def add_to(self, subparsers: Any) -> None:
        """Register this command as a subparser."""
        name = self.action.__name__.replace("_", "-")
        help_text = self.action.__doc__
        parser = subparsers.add_parser(name, help=help_text, description=help_text)
        parser.set_defaults(command=self.action)
        option_group(*self.options)(parser)


def command(*options: Option) -> Callable[[Action], Command]:
    """Return a decorator that turns a function into a command with the given options."""
    return lambda action: Command(action, options)


def option(name: str, help_text: str, **settings: Any) -> Option:
    """Define a CLI argument, passing ``settings`` through to ``add_argument``."""
    return lambda parser: parser.add_argument(name, help=help_text, **settings)


def flag_option(name: str, help_text: str) -> Option:
    """Define a boolean flag that is true when passed."""
    return option(name, help_text, action="store_true")


def option_group(*options: Option) -> Option:
    """Combine several options into one."""
    return lambda parser: [add_option(parser) for add_option in options]


def topic(name: str) -> Option:
    """Define an argument that takes a topic address."""
    return option(
        name, "kafka://host:port[/topic], or a folder that stands in for a topic"
    )


def encoding_option(default: Encoding) -> Option:
    """Define ``--time``, the encoding of message timestamps."""
    settings = dict(type=Encoding, choices=list(Encoding), default=default)
    return option("--time", "how messages state their time", **settings)


def start(required: bool) -> Option:
    """Define ``--start``, the trace start time."""
    help_text = "the time of elapsed second 0, in UTC unless it names a zone"
    return option("--start", help_text, type=datetime.fromisoformat, required=required)


def allowance(default: int) -> Option:
    """Define ``--allowance``, the allowed lateness in seconds."""
    return option(
        "--allowance", "seconds to wait for stragglers", type=int, default=default
    )


def window_options(default: Windows | None) -> Option:
    """Define the window and grid options. If ``default`` is None, the job's defaults apply."""
    size, slide = (default.size, default.slide) if default else (None, None)
    return option_group(
        option("--window", "length in seconds", type=int, default=size),
        option(
            "--slide", "seconds between two windows' starts", type=int, default=slide
        ),
        GRID_OPTIONS,
    )


FEED_OPTION = option("feed", "emissions (ems) or positions (fcd)", choices=FEEDS)
FOLDER_OPTION = option(
    "--folder", "where the job keeps its tables and checkpoint", required=True
)
KAFKA_OPTION = option(
    "--kafka-option",
    "for the connector",
    nargs=2,
    action="append",
    metavar=("NAME", "VALUE"),
)
SOURCE_OPTIONS = option_group(topic("source"), KAFKA_OPTION)
TRACE_OPTIONS = option_group(
    option("traces", "a trace text file, or a folder of them"),
    option(
        "--recording", "for files outside recording_id=<n> folders", type=int, default=0
    ),
)
RUN_OPTIONS = option_group(
    FOLDER_OPTION,
    option("--every", "keep running, such as every '1 second'", metavar="INTERVAL"),
    option("--batch-limit", "files or Kafka messages per batch", type=int),
    flag_option("--final", "no more input will follow"),
    flag_option("--accept-loss", "go on if reports come too late to be counted"),
)
GRID_OPTIONS = option_group(
    option(
        "--zones", "the grid's size", type=int, nargs=2, metavar=("COLUMNS", "ROWS")
    ),
    option(
        "--box",
        "the map",
        type=float,
        nargs=4,
        metavar=("MIN_X", "MAX_X", "MIN_Y", "MAX_Y"),
    ),
)
LANE_FIELD_OPTION = option(
    "--lane-field", "the field to take as lane", type=int, default=FCD.road.index
)
OUTPUT_OPTIONS = option_group(
    topic("--out"),
    option("--console-rows", "lines to show per batch", type=int, default=20),
    flag_option("--strict", "stop at a malformed message"),
)


def build_topic(address: str, default_name: str, args: Namespace) -> Topic:
    """Open the topic at ``address`` with the Kafka connector options from ``args``."""
    return open_topic(address, default_name, dict(args.kafka_option or ()))


def source_from_args(args: Namespace) -> Topic:
    """Return the source topic for the selected feed."""
    return build_topic(args.source, FEEDS[args.feed].topic, args)


def output_from_args(args: Namespace, topic_template: str) -> Output:
    """Build the output sink; ``topic_template`` is one of the default output topics above."""
    topic_name = topic_template.format(feed=args.feed)
    return Output(
        build_topic(args.out, topic_name, args) if args.out else None, args.console_rows
    )


def traces_from_args(args: Namespace) -> TraceFolder:
    """Build the trace file source."""
    return TraceFolder(args.traces, args.recording)


def run_config_from_args(args: Namespace) -> Run:
    """Build the run configuration for a streaming job."""
    return Run(args.folder, args.every, args.batch_limit, args.final, args.accept_loss)


def summary_from_args(args: Namespace) -> Summary:
    """Return the feed's aggregation: zone means for emissions, lane counts for positions."""
    return (
        ZONE_MEANS
        if args.feed == EMS.name
        else build_lane_count_summary(args.lane_field)
    )


def grid_from_args(args: Namespace) -> Grid:
    """Build the grid, falling back to the city grid for unset options."""
    return Grid(
        *(args.zones or (CITY_GRID.x_zones, CITY_GRID.y_zones)), *(args.box or ())
    )


def windowing_from_args(
    args: Namespace, default: Windows | None = None
) -> dict[str, Windows | Grid]:
    """Build a job's ``windows`` and ``grid`` kwargs, using ``default`` if ``--window`` is unset."""
    if args.window is None:
        slide = default.slide if args.slide is None else args.slide
        return {"windows": Windows(default.size, slide), "grid": grid_from_args(args)}
    return {"windows": Windows(args.window, args.slide), "grid": grid_from_args(args)}
