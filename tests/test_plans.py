"""Tests for the physical plan properties required to run at scale."""

import re
from datetime import date

import pytest

from kerbflow.catalog import QUERIES
from kerbflow.functions.times import on_utc_dates
from kerbflow.plans.models.roads import impute_roads
from kerbflow.sources.tables import read_table


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    """Provide a function that runs a query with auto-broadcast disabled and returns its final plan."""

    def get_executed_plan(name: str) -> str:
        session = spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        session.conf.set("spark.sql.maxMetadataStringLength", "1000")
        result_df = QUERIES[name](session, sample_dir)
        result_df.collect()
        result_df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_executed_plan


@pytest.mark.parametrize("name", ["fcd_busiest_lanes", "top_roads_per_zone"])
def test_messages_are_split_once_without_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert plan.count("split(") == plan.count("FileScan") == 1
    assert not re.search("Python|Pandas|Arrow", plan)
    first_stage = plan.partition("split(")[0].rpartition("- Exchange ")[2]
    assert "partial_count" in first_stage


@pytest.mark.parametrize(
    "name", ["nox_heatmap", "road_congestion_index", "missing_road_recovery"]
)
def test_history_is_scanned_once_and_deduplicated_before_shuffle(plan_of, name):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1 and "arrived_at" not in plan
    assert "PushedFilters: [IsNotNull(vehicle_id), IsNotNull(reported_at)]" in plan
    assert re.search(r"partial_max_by|WindowGroupLimit .* Partial", plan)
    assert not re.search("Broadcast|CartesianProduct|SinglePartition", plan)


@pytest.mark.parametrize("name", ["position_jumps", "zone_visits", "road_emissions"])
def test_timelines_deduplicate_first_and_never_shuffle_by_vehicle_only(plan_of, name):
    plan = re.sub(r"#\d+L?", "", plan_of(name))
    assert plan.count("hashpartitioning(vehicle_id, time_slice, 8)") == plan.count(
        "FileScan"
    )
    assert re.search(r"partial_max_by|WindowGroupLimit .* Partial", plan)
    assert "hashpartitioning(vehicle_id, 8)" not in plan


def test_date_filter_is_pushed_down_to_scan(spark, sample_dir, capsys):
    messages_df = read_table(spark, sample_dir, "fcd_messages")
    messages_df.where(on_utc_dates("arrived_at", [date(2024, 3, 12)])).explain(
        "formatted"
    )
    assert "GreaterThanOrEqual(arrived_at,2024-03-12" in capsys.readouterr().out


def test_road_imputation_uses_skew_join_for_hot_cell(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(20_000).selectExpr(
        *(
            "id AS report_id",
            "id AS vehicle_id",
            "timestamp_seconds(id) AS reported_at",
        ),
        *(
            "id / 1e4 AS x",
            "id / 1e5 AS y",
            "id / 1e3 AS angle",
            "'main#' || id AS lane",
        ),
    )
    result_df = impute_roads(skewed_df)
    assert {row.predicted_road for row in result_df.collect()} == {"main"}
    result_df.explain()
    assert "skew=true" in capsys.readouterr().out
