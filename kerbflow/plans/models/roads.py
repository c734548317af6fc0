"""Road-level models: missing road imputation and next-road prediction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, floor, lit, nullif, struct

from kerbflow.functions.grid import square_cells
from kerbflow.functions.lanes import road_of
from kerbflow.operators.history import get_located_rows
from kerbflow.operators.learning import HOLDOUT_CONDITION
from kerbflow.operators.routes import get_street_transitions
from kerbflow.sources.tables import read_table

_CELL_KEYS = ("cell_x", "cell_y")
_CELL_M = 50
_SUBCELLS_PER_SIDE = 4
_SECTOR_DEGREES = 45

# Distance penalty, in metres, for an opposite heading.
_REVERSAL_M = 60


def predict_next_roads(history: DataFrame) -> DataFrame:
    """Find each road's most frequent next road in training and count hits on holdout vehicles."""
    turn_counts = (
        get_street_transitions(history, "road")
        .dropna(subset="came_from")
        .groupBy("came_from", expr("road AS next_road"))
        .agg(
            expr(f"count_if(NOT {HOLDOUT_CONDITION}) AS trained"),
            expr(f"count_if({HOLDOUT_CONDITION}) AS tested"),
        )
    )
    most_frequent_turn = (
        "min(struct(-trained, next_road, trained, tested)) FILTER (WHERE trained > 0)"
    )
    road_stats = turn_counts.groupBy(expr("came_from AS road")).agg(
        expr("sum(trained) AS train_turns"),
        expr("sum(tested) AS test_turns"),
        expr(f"{most_frequent_turn} AS best"),
    )
    return road_stats.selectExpr(
        "road",
        "train_turns",
        "test_turns",
        "best.next_road AS predicted_road",
        "best.trained / train_turns AS probability",
        "nvl(best.tested, 0) AS test_hits",
    )


def learn_landmarks(training: DataFrame) -> DataFrame:
    """Build each grid cell's ``landmarks``: the most frequent road per subcell and heading sector.

    A cell has 16 subcells and 9 sectors, including one for null headings, so it holds at most 144
    landmarks regardless of traffic volume.
    """
    subcell_m = _CELL_M / _SUBCELLS_PER_SIDE
    bin_columns = {
        "spot_x": floor(col("x") / subcell_m),
        "spot_y": floor(col("y") / subcell_m),
        "sector": floor(col("angle") / _SECTOR_DEGREES),
    }
    return (
        training.withColumns(bin_columns)
        .groupBy(*_CELL_KEYS, *bin_columns, "stated_road")
        .agg(
            expr(
                "struct(count(*), stated_road, avg(x) x, avg(y) y, avg(angle) angle) AS mark"
            )
        )
        .groupBy(*_CELL_KEYS, *bin_columns)
        .agg(F.max("mark").alias("mark"))
        .groupBy(*_CELL_KEYS)
        .agg(collect_list("mark").alias("landmarks"))
    )


def impute_roads(history: DataFrame) -> DataFrame:
    """Predict the road from the nearest landmark for holdout rows and rows with no road.

    Distance combines position and heading. The prediction is null in cells with no training data.
    """
    label_columns = {
        "held_out": expr(HOLDOUT_CONDITION),
        "stated_road": nullif(road_of("lane"), lit("")),
    }
    positions = get_located_rows(history, "lane", "angle").withColumns(
        {**label_columns, **square_cells(_CELL_M), "angle": expr("pmod(angle, 360)")}
    )
    # A single expression prevents pushdown below the deduplication, so both join sides reuse it.
    is_training = expr("if(held_out, NULL, stated_road) IS NOT NULL")
    heading_penalty = "nvl(abs(sin(radians(angle - mark.angle) / 2)), 0.5D)"
    distance = f"sqrt(pow(x - mark.x, 2) + pow(y - mark.y, 2)) + {_REVERSAL_M} * {heading_penalty}"
    nearest = f"array_min(transform(landmarks, mark -> struct({distance}, mark.stated_road road)))"
    # AQE splits a skewed join partition only if both sides read directly from a shuffle. A
    # dedicated join key forces that shuffle.
    join_key = struct(*_CELL_KEYS).alias("cell")
    landmarks = learn_landmarks(positions.where(is_training)).select(
        join_key, "landmarks"
    )
    joined = (
        positions.where(~is_training)
        .select("*", join_key)
        .join(landmarks, "cell", "left")
    )
    return joined.selectExpr(
        "vehicle_id", "reported_at", *label_columns, f"{nearest}.road AS predicted_road"
    )


def next_road_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each road's most likely next road and evaluate it on holdout vehicles."""
    return predict_next_roads(read_table(spark, data_dir, "fcd_history"))


def missing_road_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the road from position and heading for records with a missing lane."""
    return impute_roads(read_table(spark, data_dir, "fcd_history"))
