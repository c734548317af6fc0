"""Day-ahead traffic forecast per zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, inline, struct

from kerbflow.functions.times import DAY, MINUTE, period_index
from kerbflow.operators.history import get_located_rows
from kerbflow.sources.scratch import materialize
from kerbflow.sources.tables import read_table

_SLOT_S = 5 * MINUTE

# Prior weight of the citywide daily profile, in equivalent days of zone observations.
_PROFILE_DAYS = 2


def forecast_last_day(history: DataFrame, training_days: int = 7) -> DataFrame:
    """Return the last day's ``actual`` and ``forecast`` report counts per zone and 5-minute slot.

    The forecast is the zone's mean for that slot over the preceding days, shrunk toward the zone's
    share of the citywide mean for the slot. Only zones and slots seen in training are included.
    """
    day = period_index("reported_at", DAY).alias("day")
    slot = expr(f"pmod(unix_seconds(reported_at), {DAY}) div {_SLOT_S} AS slot")
    counts = materialize(get_located_rows(history).groupBy("zone", day, slot).count())
    last_day = counts.agg(F.max("day")).first()[0] or 0
    is_training = f"day BETWEEN {last_day - training_days} AND {last_day - 1}"
    training = counts.where(is_training)

    slot_totals = training.groupBy("slot").agg(
        expr("sum(count) AS city_rows"), expr("count(DISTINCT day) AS days")
    )
    # The collected array is bounded by the 288 slots in a day.
    city_profile = slot_totals.agg(collect_list(struct(*slot_totals.columns))).scalar()
    zone_share = F.sum("count") / training.agg(F.sum("count")).scalar()
    zone_priors = (
        training.groupBy("zone")
        .agg(zone_share.alias("share"))
        .withColumn("profile", city_profile)
    )
    observed = counts.groupBy("zone", "slot").agg(
        expr(f"sum(count) FILTER (WHERE {is_training}) AS own_rows"),
        expr(f"sum(count) FILTER (WHERE day = {last_day}) AS actual"),
    )
    prior_count = f"{_PROFILE_DAYS} * share * city_rows / days"
    return (
        zone_priors.select("zone", "share", inline("profile"))
        .join(observed, ["zone", "slot"], "left")
        .selectExpr(
            "zone",
            f"timestamp_seconds({last_day * DAY} + slot * {_SLOT_S}) AS window_start",
            "nvl(actual, 0) AS actual",
            f"(nvl(own_rows, 0) + {prior_count}) / (days + {_PROFILE_DAYS}) AS forecast",
        )
    )


def zone_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the last day's 5-minute zone traffic against a forecast from the previous week."""
    return forecast_last_day(read_table(spark, data_dir, "fcd_history"))
