"""End-to-end tests for the CLI commands, using synthetic trace files."""

from unittest.mock import patch

import pytest

from kerbflow.cli import main
from kerbflow.sources.feeds import EMS, FCD
from kerbflow.sources.stored_table import StoredTable
from kerbflow.sources.topics import FolderTopic, KafkaTopic
from tests.support import timestamp_at, clock, ems, fcd, history, rows


@pytest.fixture
def run(tmp_path, capsys):
    """Run a CLI command and return its stdout. ``@`` expands to a directory with two traces."""
    (tmp_path / "ems.csv").write_text(
        "\n".join([EMS.header, ems(0.5, co=2), ems(1, co=3, x=7000)])
    )
    fcd_lines = [FCD.header, fcd(1, angle=90), "2;;", fcd(30, angle=90)]
    (tmp_path / "fcd.csv").write_text("\n".join(fcd_lines))

    def run_command(command: str) -> str:
        main([arg.replace("@", str(tmp_path)) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def test_emission_trace_to_snapshots(spark, tmp_path, run):
    run("publish ems @/ems.csv @/topic --folder @/other-publisher --time millis")
    run(
        "publish ems @/ems.csv @/topic --folder @/publisher --start 2024-01-01T01:00:00+01:00"
    )
    window_args = "--window 10 --slide 10 --zones 1 1"
    stdout = run(f"snapshots ems @/topic --folder @/job {window_args} --out @/out")
    assert stdout.startswith(
        f"Zone: 0, Window Start: {clock(0)}, Window End: {clock(10)}"
    )
    (message,) = rows(FolderTopic(str(tmp_path / "out")).read(spark))
    assert (
        message.payload
        == b"0;2024-01-01 00:00:00;2024-01-01 00:00:10;2.5;1.0;1.0;1.0;1.0"
    )


def test_position_trace_to_closed_windows(spark, tmp_path, run):
    run("publish fcd @/fcd.csv @/topic --folder @/publisher --time millis")
    stdout = run(
        "arrivals fcd @/topic --folder @/arrivals --lane-field 1 --strict --final"
    )
    assert stdout.endswith(";\tLane: 90;\tCount: 2|\n")
    run("closed-windows fcd @/topic --folder @/closed")
    assert rows(
        spark.read.parquet(str(tmp_path / "closed/results")).select("reports")
    ) == [(1,)]
    run("land fcd @/topic --folder @/landed")
    assert spark.read.parquet(str(tmp_path / "landed/results")).count() == 2


def test_loading_traces_directly(spark, tmp_path, run):
    recording_args = "--start 2024-01-01 --recording 3"
    run(f"backfill ems @/ems.csv --folder @/filled {recording_args} --box 0 8000 0 8")
    backfilled_rows = rows(StoredTable(spark, str(tmp_path / "filled/results")).read())
    assert sorted(row[:3] for row in backfilled_rows) == [
        (3, 0, timestamp_at(0)),
        (3, 3, timestamp_at(0)),
    ]
    run("watch @/fcd.csv --folder @/watched")
    assert StoredTable(spark, str(tmp_path / "watched/results")).read().count() == 5
    run("load fcd @/fcd.csv @/loaded --fail")
    assert spark.read.parquet(str(tmp_path / "loaded")).count() == 2


def test_jobs_on_ems_and_fcd_topics(spark, tmp_path, sample_dir, run):
    for feed in ("ems", "fcd"):
        run(
            f"publish {feed} @/{feed}.csv @/{feed} --folder @/{feed}-publisher --start 2024-01-01"
        )
    run("serve last-positions @/fcd --folder @/served")
    (last_position,) = rows(StoredTable(spark, str(tmp_path / "served/results")).read())
    assert (last_position.reported_at, last_position.reports) == (timestamp_at(30), 2)
    run("join @/ems @/fcd --folder @/joined")
    run(f"alerts @/ems {sample_dir}/ems_history.parquet --folder @/alerted --final")
    assert (tmp_path / "joined/results").exists() and (
        tmp_path / "alerted/results"
    ).exists()
    run("reload ems @/ems --folder @/reloaded")
    assert StoredTable(spark, str(tmp_path / "reloaded/results")).read().count() == 2
    run("snapshots fcd @/fcd --folder @/counted --out @/counts")
    run("compact @/counts @/compacted")
    assert spark.read.parquet(str(tmp_path / "compacted")).count() == 10


def test_each_line_format_has_its_own_default_topic(run):
    run("publish fcd @/fcd.csv @/topic --folder @/millis --time millis")
    run("publish fcd @/fcd.csv @/topic --folder @/clock --start 2024-01-01")
    function_args = "--function kerbflow.streaming.custom:LANE_SPEEDS --key lane zone"
    prefix_by_topic = {}

    def fake_publish(topic, messages_df, _delivery):
        prefix_by_topic[topic.name] = messages_df.first().message[:6]

    # The broker address is a placeholder; no connection is made.
    with patch.object(KafkaTopic, "publish", fake_publish):
        for command, extra_args in [
            ("snapshots", ""),
            ("arrivals", ""),
            ("apply", function_args),
        ]:
            run(
                f"{command} fcd @/topic --folder @/{command} --final --out kafka://a:1 {extra_args}"
            )
    assert prefix_by_topic == {
        "fcd_snapshots": "0;2023",
        "fcd_arrival_windows": "|Zone:",
        "fcd_function_results": "|lane:",
    }


def test_live_tables_and_alerts_accept_window_and_grid_options(spark, tmp_path, run):
    run("publish fcd @/fcd.csv @/fcd --folder @/fcd-publisher --start 2024-01-01")
    grid_args = "--zones 2 2 --box 0 1.5 0 1.5"
    run(
        f"serve lane-counts @/fcd --folder @/served --window 120 --slide 60 {grid_args}"
    )
    lane_counts = rows(StoredTable(spark, str(tmp_path / "served/results")).read())
    assert sorted(row[1:5] for row in lane_counts) == [
        (3, timestamp_at(-60), timestamp_at(60), 2),
        (3, timestamp_at(0), timestamp_at(120), 2),
    ]
    with pytest.raises(SystemExit, match="takes no window"):
        run("serve sessions @/fcd --folder @/sessions --window 5")

    (tmp_path / "ems.csv").write_text("\n".join([EMS.header, *[ems(0, nox=9)] * 10]))
    history(EMS, dict(reported_at=timestamp_at(0), x=1, y=1, nox=3)).write.parquet(
        str(tmp_path / "past")
    )
    run("publish ems @/ems.csv @/ems --folder @/ems-publisher --time millis")
    run(
        f"alerts @/ems @/past --folder @/alerted --final --window 7 --slide 7 {grid_args}"
    )
    alerts_df = spark.read.parquet(str(tmp_path / "alerted/results"))
    assert rows(alerts_df.select("zone", "ratio")) == [(3, 3)]


def test_merge_command_upserts_daily_records(spark, tmp_path, run):
    record = dict(reported_at=timestamp_at(0), x=1, y=1, co=2)
    history(EMS, record, record | {"co": 4}).write.parquet(str(tmp_path / "day"))
    run("merge ems @/day --folder @/merged")
    (minute_summary,) = rows(
        StoredTable(spark, str(tmp_path / "merged/summary")).read()
    )
    assert (minute_summary.reports, minute_summary.avg_co) == (1, 4)


def test_query_command_prints_or_writes_results(spark, tmp_path, sample_dir, run):
    assert "outside_reports" in run(f"query map_extent_audit {sample_dir}")
    run(f"query map_extent_audit {sample_dir} --out @/result")
    assert spark.read.parquet(str(tmp_path / "result")).count() > 0


@pytest.mark.parametrize("command", ["--help", "query --help", "arrivals --help"])
def test_help(run, command):
    with pytest.raises(SystemExit, match="0"):
        run(command)
