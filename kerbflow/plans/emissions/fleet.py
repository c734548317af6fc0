"""Aggregate fleet emissions from reported rates, by emission class, vehicle, stop and road."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from kerbflow.functions.grid import CITY_GRID
from kerbflow.functions.times import HOUR, period_start, seconds_between, utc_date
from kerbflow.operators.history import (
    STATIONARY_SPEED_THRESHOLD,
    get_current_rows,
    assign_zones,
    get_street_rows,
    build_timelines,
)
from kerbflow.operators.measures import (
    to_named_columns,
    mean_columns,
    report_and_vehicle_counts,
)
from kerbflow.operators.ordered import range_blocks, running_sums
from kerbflow.operators.timelines import summarise_runs, as_of_join, with_neighbours
from kerbflow.sources.feeds import POLLUTANTS
from kerbflow.sources.tables import read_table


def with_duration(history: DataFrame, *columns: str) -> DataFrame:
    """Return current rows with the ``seconds`` until the next row, or 0 before a reporting gap."""
    timelines = with_neighbours(
        build_timelines(get_current_rows(history, *columns)), following=[]
    )
    return timelines.withColumn("seconds", expr("nvl(next_s, 0D)"))


def build_emission_inventory(history: DataFrame) -> DataFrame:
    """Aggregate driving time, distance and grams emitted per day, zone and emission class."""
    rate_cols = {"distance_km": "speed", **{f"{name}_g": name for name in POLLUTANTS}}
    totals = {
        name: f"nvl(sum({rate} * seconds), 0D) / 1000"
        for name, rate in rate_cols.items()
    }
    return (
        assign_zones(
            with_duration(history, "x", "y", "emission_class", *rate_cols.values())
        )
        .groupBy(utc_date("reported_at").alias("report_date"), "zone", "emission_class")
        .agg(F.sum("seconds").alias("driven_s"), *to_named_columns(totals))
        .withColumn(
            "co2_g_per_km", expr("if(distance_km > 0, co2_g / distance_km, NULL)")
        )
    )


def top_nox_emitters(history: DataFrame, percent: int = 5) -> DataFrame:
    """Return the top ``percent`` of vehicles by NOx, with their cumulative share of fleet NOx."""
    vehicle_totals = (
        with_duration(history, "nox")
        .groupBy("vehicle_id")
        .agg(
            expr("round(nvl(sum(nox * seconds), 0D), 3) AS nox_mg"),
            expr("sum(seconds) AS driven_s"),
        )
    )
    sort_cols = [desc("nox_mg"), "vehicle_id"]
    rank_cutoff = f"({percent} * place_total + 99) div 100"
    ranked = running_sums(
        range_blocks(vehicle_totals, *sort_cols),
        keys=[],
        order=sort_cols,
        weights={"place": "1", "nox": "nox_mg"},
        only_blocks=f"place_before < {rank_cutoff}",
    )
    return ranked.where(f"place_through <= {rank_cutoff}").selectExpr(
        "vehicle_id",
        "place_through AS place",
        "nox_mg",
        "driven_s",
        "if(nox_total > 0, nox_through / nox_total, NULL) AS cumulative_share",
    )


def find_idling_stops(history: DataFrame, min_duration_s: float = 10) -> DataFrame:
    """Return each continuous stop of at least ``min_duration_s`` with its CO2 and NOx totals."""
    timelines = build_timelines(
        get_current_rows(history, "speed", "x", "y", "co2", "nox")
    )
    flagged = timelines.dropna(subset="speed").withColumns(
        {"standing": col("speed") < STATIONARY_SPEED_THRESHOLD, "zone": CITY_GRID.zone}
    )
    measures = {
        "first_located": ("min", "nvl2(zone, struct(reported_at, zone), NULL)"),
        "co2_mg": ("sum", "if(is_last, 0D, nvl(co2 * next_s, 0D))"),
        "nox_mg": ("sum", "if(is_last, 0D, nvl(nox * next_s, 0D))"),
    }
    neighbours_df = with_neighbours(flagged, ["standing"], ["standing"])
    stops = summarise_runs(neighbours_df.where("standing"), "standing", measures)
    return (
        stops.withColumn("duration_s", seconds_between("first_at", "last_at"))
        .where(col("duration_s") >= min_duration_s)
        .selectExpr(
            "vehicle_id",
            "first_at AS stopped_at",
            "duration_s",
            "reports",
            "first_located.zone",
            "co2_mg / 1000 AS co2_g",
            "nox_mg / 1000 AS nox_g",
        )
    )


def emissions_by_road(emissions: DataFrame, positions: DataFrame) -> DataFrame:
    """Compute hourly pollutant means per road, using each vehicle's latest known road or null."""
    timelines = build_timelines(get_current_rows(emissions, *POLLUTANTS))
    return (
        as_of_join(timelines, build_timelines(get_street_rows(positions)), "road")
        .groupBy("road", period_start("reported_at", HOUR).alias("hour_start"))
        .agg(*report_and_vehicle_counts(), *mean_columns())
    )


def emission_class_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily inventory of grams emitted, distance and CO2 per km, by zone and class."""
    return build_emission_inventory(read_table(spark, data_dir, "ems_history"))


def top_emitting_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5% of vehicles by NOx emitted, with their cumulative share of the total."""
    return top_nox_emitters(read_table(spark, data_dir, "ems_history"))


def vehicle_idling_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """List idling stops of at least 10 s, with their zone and emissions."""
    return find_idling_stops(read_table(spark, data_dir, "ems_history"))


def road_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly pollutant means per road from an as-of join of emissions to positions."""
    emissions = read_table(spark, data_dir, "ems_history")
    return emissions_by_road(emissions, read_table(spark, data_dir, "fcd_history"))
