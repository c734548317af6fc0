"""Alerts for zones whose live NOx level is well above their historical baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr

from kerbflow.functions.grid import CITY_GRID, Grid
from kerbflow.operators.history import get_located_rows
from kerbflow.operators.measures import mean_totals
from kerbflow.operators.reports import read_reports
from kerbflow.operators.windows import Windows
from kerbflow.sources.batch_log import BatchLog
from kerbflow.sources.feeds import EMS
from kerbflow.sources.tables import read_table
from kerbflow.sources.topics import Source, retained_topic
from kerbflow.streaming.backlog import replay
from kerbflow.streaming.closing import EndOfInput, sum_closed_windows
from kerbflow.streaming.runner import Job, Run

ALERT_WINDOWS = Windows(30, 10)


def compute_nox_baselines(history: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Compute each zone's historical mean NOx, keeping only positive means."""
    by_zone = get_located_rows(history, "nox", grid=grid).groupBy("zone")
    return by_zone.agg(avg("nox").alias("baseline_nox")).where("baseline_nox > 0")


def start_nox_alerts(
    spark: SparkSession,
    source: Source,
    run: Run,
    baselines: DataFrame,
    *,
    windows: Windows = ALERT_WINDOWS,
    grid: Grid = CITY_GRID,
    min_readings: int = 10,
    max_ratio: float = 1.25,
    allowance_s: int = 0,
) -> Job:
    """Append an alert for each closed arrival-time window above ``max_ratio`` times its baseline.

    The first run stores ``baselines`` so that the same values are used after a restart.
    """
    baseline_log = BatchLog(spark, run.path("baselines"), baselines.schema)
    baselines = next(baseline_log.newest_first(), None) or baseline_log.append(
        baselines, 0
    )
    messages = source.stream(spark, run.batch_limit)
    end_of_input = EndOfInput(spark, run)
    reports = read_reports(messages, EMS, None, EMS.fields("nox"), grid=grid)
    closed_df = sum_closed_windows(
        reports,
        ["zone"],
        "arrived_at",
        windows,
        mean_totals(["nox"]),
        allowance_s,
        [end_of_input.tick],
    )
    nox_levels = closed_df.selectExpr(
        "zone",
        "window_start",
        "nox_count AS readings",
        "try_divide(nox_sum, nox_count) AS avg_nox",
    )
    alerts = (
        nox_levels.join(baselines, "zone")
        .withColumn("ratio", expr("avg_nox / baseline_nox"))
        .where((col("readings") >= min_readings) & (col("ratio") > max_ratio))
    )
    results = BatchLog(spark, run.path("results"), alerts.schema)
    return end_of_input.start(alerts, results.append, results.read)


def zone_nox_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 s windows in which a zone's NOx is more than 25% above its historical mean."""
    baselines = compute_nox_baselines(read_table(spark, data_dir, "ems_history"))
    run, (source,) = replay(spark, retained_topic(data_dir, EMS))
    return start_nox_alerts(spark, source, run, baselines).finish()
