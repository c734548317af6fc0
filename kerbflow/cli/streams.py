"""CLI commands that start streaming jobs."""

from argparse import Namespace
from pkgutil import resolve_name

from pyspark.sql import SparkSession

from kerbflow.cli import options
from kerbflow.cli.options import (
    FEED_OPTION,
    GRID_OPTIONS,
    KAFKA_OPTION,
    LANE_FIELD_OPTION,
    OUTPUT_OPTIONS,
    RUN_OPTIONS,
    SOURCE_OPTIONS,
    TRACE_OPTIONS,
    command,
    flag_option,
    grid_from_args,
    option,
    output_from_args,
    run_config_from_args,
    source_from_args,
    summary_from_args,
    build_topic,
    traces_from_args,
    windowing_from_args,
)
from kerbflow.functions.times import Encoding
from kerbflow.operators.windows import SLIDING, TUMBLING
from kerbflow.sources.feeds import EMS, FCD, FEEDS
from kerbflow.streaming import event_time, serving, vehicles
from kerbflow.streaming.alerts import (
    ALERT_WINDOWS,
    compute_nox_baselines,
    start_nox_alerts,
)
from kerbflow.streaming.arrival_time import start_arrival_windows
from kerbflow.streaming.custom import start_window_function
from kerbflow.streaming.landing import start_landing
from kerbflow.streaming.publishing import start_publishing
from kerbflow.streaming.runner import Job
from kerbflow.streaming.snapshots import start_snapshots
from kerbflow.streaming.trace_watch import TRACE_WINDOWS, start_trace_counts

_CONSUMER_OPTIONS = options.option_group(FEED_OPTION, SOURCE_OPTIONS, RUN_OPTIONS)

# Live table name -> (feed, job start function, default windows or None).
_LIVE_TABLES = {
    "lane-counts": (FCD, serving.start_lane_count_table, TUMBLING),
    "lane-vehicles": (
        FCD,
        serving.start_lane_vehicle_table,
        serving.HALF_OVERLAPPING_MINUTES,
    ),
    "on-time-counts": (FCD, event_time.start_on_time_counts, TUMBLING),
    "last-positions": (FCD, vehicles.start_last_positions, None),
    "deduplicated-means": (EMS, serving.start_deduplicated_means, TUMBLING),
    "sessions": (EMS, vehicles.start_sessions, None),
}


@command(
    FEED_OPTION,
    TRACE_OPTIONS,
    options.topic("destination"),
    KAFKA_OPTION,
    RUN_OPTIONS,
    options.encoding_option(Encoding.CLOCK),
    options.start(required=False),
)
def publish(spark: SparkSession, given: Namespace) -> Job:
    """Publish trace files to a feed's topic."""
    feed = FEEDS[given.feed]
    destination = build_topic(given.destination, feed.topic, given)
    return start_publishing(
        spark,
        traces_from_args(given),
        run_config_from_args(given),
        feed,
        given.time,
        destination,
        given.start,
    )


@command(
    _CONSUMER_OPTIONS,
    options.window_options(SLIDING),
    LANE_FIELD_OPTION,
    OUTPUT_OPTIONS,
)
def snapshots(spark: SparkSession, given: Namespace) -> Job:
    """Republish all event-time windows after every micro-batch."""
    return start_snapshots(
        spark,
        source_from_args(given),
        run_config_from_args(given),
        summary_from_args(given),
        output=output_from_args(given, options.SNAPSHOT_TOPIC),
        strict=given.strict,
        **windowing_from_args(given),
    )


@command(
    _CONSUMER_OPTIONS,
    options.window_options(TUMBLING),
    LANE_FIELD_OPTION,
    OUTPUT_OPTIONS,
    options.allowance(0),
    flag_option(
        "--live-clock", "time reports by the cluster's clock and not the broker's"
    ),
)
def arrivals(spark: SparkSession, given: Namespace) -> Job:
    """Publish each arrival-time window once, when it closes."""
    return start_arrival_windows(
        spark,
        source_from_args(given),
        run_config_from_args(given),
        summary_from_args(given),
        output=output_from_args(given, options.ARRIVAL_TOPIC),
        strict=given.strict,
        live_clock=given.live_clock,
        allowance_s=given.allowance,
        **windowing_from_args(given),
    )


@command(
    _CONSUMER_OPTIONS,
    options.window_options(TUMBLING),
    LANE_FIELD_OPTION,
    options.encoding_option(Encoding.MILLIS),
    options.allowance(event_time.ALLOWED_LATENESS_S),
)
def closed_windows(spark: SparkSession, given: Namespace) -> Job:
    """Append each event-time window to a table once, with bounded state."""
    return event_time.start_closed_windows(
        spark,
        source_from_args(given),
        run_config_from_args(given),
        summary_from_args(given),
        encoding=given.time,
        allowance_s=given.allowance,
        **windowing_from_args(given),
    )


@command(
    _CONSUMER_OPTIONS,
    option(
        "--function",
        "a window function, as module:name",
        type=resolve_name,
        required=True,
    ),
    option("--key", "zone or field names to group by", nargs="+", default=["zone"]),
    options.window_options(TUMBLING),
    OUTPUT_OPTIONS,
    options.allowance(0),
)
def apply(spark: SparkSession, given: Namespace) -> Job:
    """Apply a custom function to each arrival-time window when it closes and publish the result."""
    return start_window_function(
        spark,
        source_from_args(given),
        run_config_from_args(given),
        FEEDS[given.feed],
        given.key,
        given.function,
        output=output_from_args(given, options.FUNCTION_TOPIC),
        strict=given.strict,
        allowance_s=given.allowance,
        **windowing_from_args(given),
    )


@command(_CONSUMER_OPTIONS, GRID_OPTIONS)
def land(spark: SparkSession, given: Namespace) -> Job:
    """Ingest a topic into a typed table with zones, quarantining invalid messages."""
    feed = FEEDS[given.feed]
    return start_landing(
        spark,
        source_from_args(given),
        run_config_from_args(given),
        feed,
        grid=grid_from_args(given),
    )


@command(TRACE_OPTIONS, RUN_OPTIONS, options.window_options(TRACE_WINDOWS))
def watch(spark: SparkSession, given: Namespace) -> Job:
    """Watch a directory of position traces and keep its lane counts up to date."""
    return start_trace_counts(
        spark,
        traces_from_args(given),
        run_config_from_args(given),
        **windowing_from_args(given),
    )


@command(
    option("table", "what to serve", choices=_LIVE_TABLES),
    SOURCE_OPTIONS,
    RUN_OPTIONS,
    options.window_options(None),
)
def serve(spark: SparkSession, given: Namespace) -> Job:
    """Update a live table incrementally, writing only the changes from each micro-batch."""
    feed, start_job, default_windows = _LIVE_TABLES[given.table]
    if not default_windows and any([given.window, given.slide, given.zones, given.box]):
        raise SystemExit(f"{given.table} takes no window or grid options")
    window_kwargs = (
        windowing_from_args(given, default_windows) if default_windows else {}
    )
    return start_job(
        spark,
        build_topic(given.source, feed.topic, given),
        run_config_from_args(given),
        **window_kwargs,
    )


@command(
    options.topic("emissions"),
    options.topic("positions"),
    KAFKA_OPTION,
    RUN_OPTIONS,
    options.allowance(1),
    option(
        "--salts",
        "ways to split a resent report",
        type=int,
        default=vehicles.JOIN_SALTS,
    ),
)
def join(spark: SparkSession, given: Namespace) -> Job:
    """Join emission reports to their matching position reports."""
    emissions_topic = build_topic(given.emissions, EMS.topic, given)
    positions_topic = build_topic(given.positions, FCD.topic, given)
    return vehicles.start_feed_join(
        spark,
        emissions_topic,
        positions_topic,
        run_config_from_args(given),
        allowance_s=given.allowance,
        salts=given.salts,
    )


@command(
    SOURCE_OPTIONS,
    option("history", "the emission history, as Parquet"),
    RUN_OPTIONS,
    options.window_options(ALERT_WINDOWS),
    options.allowance(0),
)
def alerts(spark: SparkSession, given: Namespace) -> Job:
    """Record the windows in which a zone's NOx is well above its historical mean."""
    source = build_topic(given.source, EMS.topic, given)
    baselines = compute_nox_baselines(
        spark.read.parquet(given.history), grid_from_args(given)
    )
    return start_nox_alerts(
        spark,
        source,
        run_config_from_args(given),
        baselines,
        allowance_s=given.allowance,
        **windowing_from_args(given),
    )


COMMANDS = (
    publish,
    snapshots,
    arrivals,
    closed_windows,
    apply,
    land,
    watch,
    serve,
    join,
    alerts,
)
