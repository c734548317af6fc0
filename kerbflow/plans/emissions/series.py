"""Per-zone emission time series: peaks, episodes, gap filling and anomaly detection.

Rows are pre-aggregated by zone and period, so all later steps scale with the time range rather
than with traffic volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, session_window

from kerbflow.functions.times import MINUTE, add_seconds, utc_date
from kerbflow.operators.history import get_located_rows
from kerbflow.operators.measures import TOLERANCE, unpivot_pollutants, mean_totals
from kerbflow.operators.quantiles import medians
from kerbflow.operators.windows import TUMBLING, Windows, sum_windows
from kerbflow.sources.feeds import POLLUTANTS
from kerbflow.sources.scratch import materialize
from kerbflow.sources.tables import read_table

# Scales a median absolute deviation (MAD) to a standard deviation, assuming a normal distribution.
_MAD_TO_SIGMA = 1.4826
_SLIDING_MINUTES = Windows(MINUTE, 1)


def _zone_totals(history: DataFrame, windows: Windows, *pollutants: str) -> DataFrame:
    rows = get_located_rows(history, *pollutants).dropna(how="all", subset=pollutants)
    return sum_windows(rows, ["zone"], "reported_at", windows, mean_totals(pollutants))


def find_peak_windows(
    history: DataFrame, windows: Windows = _SLIDING_MINUTES, min_readings: int = 10
) -> DataFrame:
    """Find the window with the highest mean per zone, day and pollutant (the earliest on ties)."""
    group_keys = ["zone", "report_date", "pollutant"]
    candidates = (
        unpivot_pollutants(
            _zone_totals(history, windows, *POLLUTANTS), "zone", "window_start"
        )
        .where(col("readings") >= min_readings)
        .withColumn("report_date", utc_date("window_start"))
        .withColumn("highest", F.max("mean").over(Window.partitionBy(*group_keys)))
    )
    return (
        candidates.where(f"mean >= highest - {TOLERANCE} * abs(highest)")
        .groupBy(*group_keys)
        .agg(
            expr("min(window_start) AS window_start"),
            expr("min_by(readings, window_start) AS readings"),
            expr("min_by(mean, window_start) AS peak_mean"),
        )
    )


def find_nox_episodes(
    history: DataFrame, threshold: float = 20.0, min_minutes: int = 3
) -> DataFrame:
    """Find maximal runs of consecutive minutes in which a zone's mean NOx exceeds ``threshold``."""
    minute_totals = _zone_totals(history, Windows(MINUTE), "nox")
    exceedances = minute_totals.where(
        expr("nox_sum / nox_count") - threshold > TOLERANCE
    )
    episodes = exceedances.groupBy(
        "zone", session_window("window_start", "1 minute")
    ).agg(
        expr("session_window.start AS episode_start"),
        expr("session_window.end AS episode_end"),
        expr("count(*) AS minutes"),
        expr("sum(nox_count) AS readings"),
        expr("sum(nox_sum) / sum(nox_count) AS avg_nox"),
        expr("max(nox_sum / nox_count) AS peak_nox"),
    )
    return episodes.where(col("minutes") >= min_minutes).drop("session_window")


def fill_co2_series(
    history: DataFrame, window_s: int = 5, trend_windows: int = 12
) -> DataFrame:
    """Resample each zone's mean CO2 and add a moving average over the last ``trend_windows``.

    Empty windows are forward-filled with the latest mean while the moving average has any readings.
    """
    ages = expr(f"explode(sequence(0, {window_s * (trend_windows - 1)}, {window_s}))")
    return (
        _zone_totals(history, Windows(window_s), "co2")
        .withColumn("age_s", ages)
        .groupBy(
            "zone", add_seconds("window_start", col("age_s")).alias("window_start")
        )
        .agg(
            expr("sum(if(age_s = 0, co2_count, 0)) AS readings"),
            expr("min_by(co2_sum / co2_count, age_s) AS avg_co2"),
            expr("min(age_s) AS age_s"),
            expr("sum(co2_sum) / sum(co2_count) AS trend_co2"),
        )
    )


def find_anomalous_windows(
    history: DataFrame,
    windows: Windows = TUMBLING,
    max_score: float = 3.5,
    min_windows: int = 20,
) -> DataFrame:
    """Find windows whose mean has an absolute robust z-score above ``max_score`` in its zone."""
    keys = ["zone", "pollutant"]
    means = unpivot_pollutants(
        _zone_totals(history, windows, *POLLUTANTS), "zone", "window_start"
    )
    series = materialize(
        means.selectExpr(*keys, "window_start", "mean AS window_mean").dropna()
    )
    baselines = medians(series, keys, "window_mean", "usual").where(
        col("n") >= min_windows
    )
    with_baseline = series.join(materialize(baselines.drop("n")), keys)
    deviations = with_baseline.withColumn("distance", expr("abs(window_mean - usual)"))
    mad = (
        medians(deviations, keys, "distance", "spread")
        .where("spread >= 1e-6")
        .drop("n")
    )
    score = expr(f"try_divide(window_mean - usual, {_MAD_TO_SIGMA}D * spread)")
    return (
        with_baseline.join(mad, keys)
        .withColumn("score", score)
        .where(F.abs("score") > max_score)
    )


def zone_peak_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak one-minute sliding window per day, zone and pollutant."""
    return find_peak_windows(read_table(spark, data_dir, "ems_history"))


def zone_nox_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of three minutes or more in which a zone's mean NOx stays above 20 mg/s."""
    return find_nox_episodes(read_table(spark, data_dir, "ems_history"))


def zone_series_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample zone CO2 to 5 s for charts, filling short gaps and adding a one-minute trend."""
    return fill_co2_series(read_table(spark, data_dir, "ems_history"))


def zone_emission_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 5 s windows whose pollutant mean is an outlier for their zone."""
    return find_anomalous_windows(read_table(spark, data_dir, "ems_history"))
