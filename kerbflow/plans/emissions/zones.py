"""Emission means per zone: multi-grid aggregates, rollups and scenario comparisons."""

from collections.abc import Iterator, Sequence
from dataclasses import fields
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    expr,
    grouping_id,
    inline,
    lit,
    pmod,
    struct,
    when,
)

from kerbflow.functions.grid import CITY_GRID, Grid
from kerbflow.functions.times import HOUR, MINUTE, period_index, period_start, utc_date
from kerbflow.operators.history import get_located_rows, nullify_invalid_doubles
from kerbflow.operators.measures import (
    REPORT_TOTALS,
    roll_up_totals,
    to_named_columns,
    unpivot_pollutants,
    mean_totals,
    mean_columns,
    means_from_totals,
)
from kerbflow.operators.trace_lines import IS_DATA_LINE, parse_lines
from kerbflow.sources.feeds import EMS, POLLUTANTS
from kerbflow.sources.tables import read_table

_GRAINS = {
    "zone_hour": ("zone", "report_date", "report_hour"),
    "zone_day": ("zone", "report_date"),
    "zone": ("zone",),
    "day": ("report_date",),
    "all": (),
}


def compute_means_per_grid(
    history: DataFrame, settings: DataFrame, grids_per_pass: int = 16
) -> DataFrame:
    """Compute pollutant means per zone and minute for every valid grid in a settings table.

    Grids are inlined as column expressions, at most ``grids_per_pass`` at a time, to avoid a join.
    """
    rows = get_located_rows(history, *POLLUTANTS)
    minute = period_start("reported_at", MINUTE).alias("minute_start")

    def compute_means(grids: dict[int, Grid]) -> DataFrame:
        zones = [
            struct(
                expr(f"{grid_id}L AS grid_id"), grid.zone.cast("bigint").alias("zone")
            )
            for grid_id, grid in grids.items()
        ]
        zoned = rows.select(inline(array(*zones)), minute, *POLLUTANTS)
        return zoned.groupBy("grid_id", "zone", "minute_start").agg(
            *to_named_columns(REPORT_TOTALS), *mean_columns()
        )

    results = [
        compute_means(grids)
        for grids in _paginate_valid_grids(settings, grids_per_pass)
    ]
    return (
        reduce(DataFrame.unionByName, results)
        if results
        else compute_means({0: CITY_GRID}).limit(0)
    )


def _paginate_valid_grids(
    settings: DataFrame, page_size: int
) -> Iterator[dict[int, Grid]]:
    remaining = nullify_invalid_doubles(settings).where(
        "min_x < max_x AND min_y < max_y"
    )
    remaining = remaining.where("x_zones >= 1 AND y_zones >= 1")
    while page := remaining.orderBy("grid_id").take(page_size):
        yield {
            row.grid_id: Grid(*(row[field.name] for field in fields(Grid)))
            for row in page
        }
        if len(page) < page_size:
            return
        remaining = remaining.where(col("grid_id") > page[-1].grid_id)


def roll_up_means(history: DataFrame) -> DataFrame:
    """Compute report counts, vehicle counts and pollutant means at each ``grain``."""
    finest_grain = _GRAINS["zone_hour"]
    totals = {**REPORT_TOTALS, **mean_totals()}
    hour = pmod(period_index("reported_at", HOUR), lit(24)).cast("int")
    # Each grouping set replicates its input, so pre-aggregate by zone, hour and vehicle first.
    per_vehicle = (
        get_located_rows(history, *POLLUTANTS)
        .withColumns({"report_date": utc_date("reported_at"), "report_hour": hour})
        .groupBy(*finest_grain, "vehicle_id")
        .agg(*to_named_columns(totals))
    )
    rollup = per_vehicle.groupingSets(list(_GRAINS.values()), *finest_grain).agg(
        _grain_name(finest_grain).alias("grain"),
        count_distinct("vehicle_id").alias("vehicles"),
        *roll_up_totals(totals),
    )
    return rollup.select(
        "grain", *finest_grain, "reports", "vehicles", *means_from_totals()
    )


def _grain_name(columns: Sequence[str]) -> Column:
    """Map ``grouping_id()`` to a grain name.

    The id has a bit set for each column the grouping set omits; the last column is the lowest bit.
    """
    cases = []
    for grain, keys in _GRAINS.items():
        bitmask = sum(
            1 << bit for bit, name in enumerate(reversed(columns)) if name not in keys
        )
        cases.append(when(grouping_id() == bitmask, grain))
    return coalesce(*cases)


def hourly_quantiles(history: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate each pollutant's p50, p95 and p99 per zone and hour using bounded-size sketches.

    Every estimate is an observed value, with a relative rank error of at most about 1/``accuracy``.
    """
    hour = period_start("reported_at", HOUR).alias("hour_start")
    stats_sql = ", ".join(
        f"('{name}', count({name}), max({name}), "
        f"percentile_approx({name}, array(0.5, 0.95, 0.99), {accuracy}))"
        for name in POLLUTANTS
    )
    quantile_exprs = [
        "quantiles[0] AS p50",
        "quantiles[1] AS p95",
        "quantiles[2] AS p99",
    ]
    return (
        get_located_rows(history, *POLLUTANTS)
        .groupBy("zone", hour)
        .agg(
            expr(
                f"inline(array({stats_sql})) AS (pollutant, readings, max_value, quantiles)"
            )
        )
        .where("readings > 0")
        .selectExpr(
            "zone", "hour_start", "pollutant", "readings", *quantile_exprs, "max_value"
        )
    )


def correlate_with_traffic(emissions: DataFrame, positions: DataFrame) -> DataFrame:
    """Compute per-zone Pearson correlations of per-minute mean CO2 with volume and mean speed."""
    keys = ["zone", period_start("reported_at", MINUTE).alias("minute")]
    co2 = get_located_rows(emissions, "co2").groupBy(*keys).agg(*mean_columns(["co2"]))
    vehicle_count = count_distinct("vehicle_id").alias("vehicles")
    traffic = (
        get_located_rows(positions, "speed")
        .groupBy(*keys)
        .agg(vehicle_count, *mean_columns(["speed"]))
    )

    def build_corr_sql(column: str) -> str:
        has_variance = " AND ".join(
            f"max({name}) - min({name}) >= 1e-6" for name in (column, "avg_co2")
        )
        # The built-in corr() would raise on a constant series in ANSI mode.
        stddev_product = f"stddev_pop({column}) * stddev_pop(avg_co2)"
        coefficient = f"try_divide(covar_pop({column}, avg_co2), {stddev_product})"
        return f"if(count(*) >= 3 AND {has_variance}, {coefficient}, NULL)"

    aggregations = {
        "minutes": "count(*)",
        "volume_corr": build_corr_sql("vehicles"),
        "speed_corr": build_corr_sql("avg_speed"),
    }
    per_minute = co2.join(traffic, ["zone", "minute"]).dropna()
    return per_minute.groupBy("zone").agg(*to_named_columns(aggregations))


def compare_scenarios(lines: DataFrame, recordings: DataFrame) -> DataFrame:
    """Compare each recording's pollutant means per zone with those of its baseline recording."""
    records = parse_lines(lines.where(IS_DATA_LINE), EMS, EMS.pollutants).where(
        "is_record"
    )
    measured_id = col("recording_id").alias("measured_id")
    totals = records.groupBy(measured_id, "zone").agg(*to_named_columns(mean_totals()))
    recording_roles = recordings.dropna(subset="baseline_id").selectExpr(
        "*",
        "stack(2, recording_id, false, baseline_id, true) AS (measured_id, is_baseline)",
    )
    comparison = (
        unpivot_pollutants(totals, "measured_id", "zone")
        .join(recording_roles, "measured_id")
        .groupBy("recording_id", "zone", "pollutant", "scenario", "baseline_id")
        .agg(
            expr("sum(if(is_baseline, 0, readings)) AS readings"),
            expr("sum(if(is_baseline, readings, 0)) AS baseline_readings"),
            expr("max(if(is_baseline, NULL, mean)) AS scenario_mean"),
            expr("max(if(is_baseline, mean, NULL)) AS baseline_mean"),
        )
    )
    ratio = "if(abs(baseline_mean) >= 1e-9, scenario_mean / baseline_mean, NULL)"
    return comparison.withColumn("ratio", expr(ratio))


def zone_means_all_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pollutant means per zone and minute on every configured grid."""
    history = read_table(spark, data_dir, "ems_history")
    return compute_means_per_grid(history, read_table(spark, data_dir, "zone_grids"))


def zone_emission_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pollutant means by zone and hour, with daily, per-zone and citywide rollups."""
    return roll_up_means(read_table(spark, data_dir, "ems_history"))


def zone_pollutant_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pollutant quantiles per zone and hour to show the upper tail that means hide."""
    return hourly_quantiles(read_table(spark, data_dir, "ems_history"))


def traffic_emission_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each zone's mean CO2 with its traffic volume and speed."""
    emissions = read_table(spark, data_dir, "ems_history")
    return correlate_with_traffic(emissions, read_table(spark, data_dir, "fcd_history"))


def scenario_zone_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each recorded scenario's emissions with its baseline, per zone."""
    lines = read_table(spark, data_dir, "ems_trace")
    return compare_scenarios(lines, read_table(spark, data_dir, "recordings"))
