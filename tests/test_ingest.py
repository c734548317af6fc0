"""Ingestion tests covering reruns, out-of-order loads and recovery from partial failures."""

from datetime import date
from unittest.mock import patch

import pytest

from kerbflow.operators.summaries import LANE_COUNTS, ZONE_MEANS
from kerbflow.plans.audits.messages import write_message_faults
from kerbflow.plans.emissions.zones import compute_means_per_grid
from kerbflow.plans.ingest.merges import CurrentRecords, ZoneSummary, merge_daily
from kerbflow.plans.ingest.reload import reload_messages
from kerbflow.plans.ingest.trace_loads import (
    MalformedTraceError,
    backfill,
    load_strictly,
)
from kerbflow.sources.feeds import EMS, FCD
from kerbflow.sources.stored_table import StoredTable
from kerbflow.sources.tables import MESSAGE_SCHEMA, SCHEMAS, TRACE_SCHEMA
from kerbflow.sources.traces import TraceFolder
from tests.support import timestamp_at, ems, fcd, make_df, history, make_messages, rows

DAY = 86_400


def read_quarantine(spark, base_dir, *columns: str) -> list[tuple]:
    return rows(
        StoredTable(spark, str(base_dir / "quarantine")).read().select(*columns)
    )


def test_reload_overwrites_only_reloaded_dates(spark, tmp_path):
    def reload(*messages, **options):
        topic = reload_messages(
            make_df(MESSAGE_SCHEMA, messages), FCD, str(tmp_path), **options
        )
        loaded_ids = sorted(row.message_id for row in rows(topic.reports()))
        return loaded_ids, rows(topic.quarantine().select("reason", "payload"))

    # The malformed payloads are synthetic test data.
    assert reload((1, timestamp_at(0), fcd(0)), (2, timestamp_at(DAY), b"\xff")) == (
        [1],
        [("not_utf8", b"\xff")],
    )
    assert reload(
        (1, timestamp_at(0), b""),
        (2, timestamp_at(DAY), fcd(0)),
        dates=[date(2024, 1, 2)],
    ) == ([1, 2], [])
    assert reload((1, timestamp_at(0), None)) == ([2], [("null_payload", None)])


def test_dead_letters_preserve_raw_payload(spark, tmp_path):
    write_message_faults(
        {EMS: make_messages(ems(0), b"\xff;", ems(0, co=""))}, str(tmp_path / "faults")
    )
    dead_letters_df = spark.read.parquet(str(tmp_path / "faults" / "dropped=true"))
    assert rows(dead_letters_df) == [("ems", 1, "not_utf8", None, b"\xff;")]


def test_backfill_rerun_overwrites_only_its_recording(spark, tmp_path):
    def run_backfill(recording_id, *lines):
        (tmp_path / "trace.csv").write_text("\n".join([EMS.header, *lines]))
        trace = TraceFolder(str(tmp_path / "trace.csv"), recording_id)
        table = backfill(spark, trace, timestamp_at(4.5), str(tmp_path), ZONE_MEANS)
        means = sorted(
            rows(table.read().select("recording_id", "window_start", "avg_co"))
        )
        return means, read_quarantine(spark, tmp_path, "line_no", "reason")

    initial_result = run_backfill(1, ems(0.5, co=2), ems(1, co=4), "cut;")
    assert initial_result == ([(1, timestamp_at(5), 3.0)], [(4, "too_few_fields")])
    run_backfill(2, ems(0, co=7))
    assert run_backfill(1, ems(0.4, co=5)) == (
        [(1, timestamp_at(0), 5.0), (2, timestamp_at(0), 7.0)],
        [],
    )
    assert run_backfill(2) == ([(1, timestamp_at(0), 5.0)], [])


def test_position_backfill_skips_empty_timesteps(spark, tmp_path):
    (tmp_path / "trace.csv").write_text(
        "\n".join([FCD.header, fcd(1), fcd(2, angle="")])
    )
    trace = TraceFolder(str(tmp_path / "trace.csv"))
    table = backfill(spark, trace, timestamp_at(0), str(tmp_path), LANE_COUNTS)
    assert rows(table.read()) == [(0, "1", 0, timestamp_at(0), timestamp_at(5), 1)]


def test_strict_load_rejects_entire_malformed_file(spark, tmp_path):
    files = {
        1: [FCD.header, fcd(1), "2;;;", fcd(3)],
        2: [FCD.header, fcd(1), fcd(2, x="?"), "cut"],
    }
    lines_df = make_df(
        TRACE_SCHEMA,
        [
            (file_id, line_no, 0, line)
            for file_id in files
            for line_no, line in enumerate(files[file_id], 1)
        ],
    )
    path = str(tmp_path / "loaded")
    with pytest.raises(MalformedTraceError, match="fcd file 2, line 3: bad_position"):
        load_strictly(lines_df, FCD, path, fail=True)
    assert sorted(rows(load_strictly(lines_df, FCD, path))) == [
        (1, 2, 0, True, None, None, 2),
        (2, 3, 2, False, 3, "bad_position", 0),
    ]
    loaded_df = spark.read.parquet(path).select("file_id", "seconds")
    assert sorted(rows(loaded_df)) == [(1, 1.0), (1, 3.0)]


@pytest.mark.parametrize("max_broadcast_keys", [100, 0])
def test_merge_is_order_independent_and_idempotent(tmp_path, max_broadcast_keys):
    initial_df = history(
        FCD,
        dict(report_id=1, reported_at=timestamp_at(0), lane="old", speed=1.0),
        dict(report_id=2, reported_at=timestamp_at(1), lane="kept"),
        dict(report_id=3, reported_at=timestamp_at(DAY), lane="next day"),
        dict(report_id=4, reported_at=None),
    )
    correction_df = history(
        FCD, dict(report_id=5, reported_at=timestamp_at(0), lane="new")
    )
    records = CurrentRecords(str(tmp_path), initial_df, max_broadcast_keys)
    records.merge(correction_df, 2)
    records.merge(initial_df, 1)
    records.merge(initial_df, 1)
    files_before = records.table.read({"2024-01-02"}).inputFiles()
    assert records.merge(correction_df, 2) == {"2024-01-01/0"}
    assert records.table.read({"2024-01-02"}).inputFiles() == files_before
    assert sorted(rows(records.table.read().select("report_id", "lane", "speed"))) == [
        (2, "kept", None),
        (3, "next day", None),
        (5, "new", None),
    ]
    assert rows(records.quarantine.read().select("report_id")) == [(4,)]


def test_late_row_does_not_rewrite_other_hourly_partitions(tmp_path):
    def make_record(report_id, hour):
        return dict(
            report_id=report_id,
            reported_at=timestamp_at(hour * 3600),
            x=1,
            y=1,
            co=report_id,
        )

    initial_df = history(EMS, make_record(1, 7), make_record(2, 8))
    summary = ZoneSummary(str(tmp_path), initial_df)
    summary.merge(initial_df, 1)
    tables = summary.table, summary.records.table
    files_before = [table.read({"2024-01-01/8"}).inputFiles() for table in tables]
    assert summary.merge(history(EMS, make_record(3, 7)), 2) == {"2024-01-01/7"}
    assert (
        all(files_before)
        and [t.read({"2024-01-01/8"}).inputFiles() for t in tables] == files_before
    )
    assert sorted(rows(summary.table.read({"2024-01-01"}).select("avg_co"))) == [
        (2,),
        (3,),
    ]


def test_rerun_with_appended_rows_keeps_all_quarantined_rows(tmp_path):
    initial_rows = [dict(reported_at=timestamp_at(0)), dict(reported_at=None)]
    records = CurrentRecords(str(tmp_path), history(FCD))
    records.merge(history(FCD, *initial_rows), 1)
    records.merge(
        history(
            FCD, *initial_rows, dict(reported_at=timestamp_at(1)), dict(vehicle_id=None)
        ),
        1,
    )
    assert sorted(rows(records.table.read().select("report_id"))) == [(0,), (2,)]
    assert sorted(rows(records.quarantine.read().select("report_id"))) == [(1,), (3,)]


def test_newer_version_lookup_pushes_down_report_id_filter(tmp_path, capsys):
    records = CurrentRecords(str(tmp_path), history(FCD))
    records.merge(history(FCD, dict(report_id=1, reported_at=timestamp_at(0))), 1)
    with patch.object(records.table, "replace") as mock_replace:
        records.merge(history(FCD, dict(report_id=7, reported_at=timestamp_at(0))), 2)
    mock_replace.call_args.args[0].explain("formatted")
    assert capsys.readouterr().out.count("GreaterThanOrEqual(report_id,7)") == 1


@pytest.mark.parametrize(
    "late_ids, winners", [((4, 4, 9), (4, 5, 9)), ((None, 6, 7), (3, 6, 8))]
)
def test_late_rows_replace_only_older_versions(tmp_path, late_ids, winners):
    timestamps = timestamp_at(0), timestamp_at(1), timestamp_at(3600)

    def make_batch(report_ids):
        return history(
            FCD,
            *(dict(report_id=n, reported_at=t) for n, t in zip(report_ids, timestamps)),
        )

    records = CurrentRecords(str(tmp_path), history(FCD))
    records.merge(make_batch([3, 5, 8]), 1)
    records.merge(make_batch(late_ids), 2)
    result_df = records.table.read().select("reported_at", "report_id")
    assert sorted(rows(result_df)) == list(zip(timestamps, winners))


def test_merge_into_existing_partition_handles_duplicates_null_keys_and_empty_loads(
    tmp_path,
):
    correction = dict(report_id=1, reported_at=timestamp_at(0), lane=None)
    null_vehicle_record = dict(
        report_id=2, reported_at=timestamp_at(0), vehicle_id=None
    )
    records = CurrentRecords(str(tmp_path), history(FCD))
    records.merge(history(FCD, dict(reported_at=timestamp_at(0), lane="old")), 1)
    assert records.merge(history(FCD, *[correction, null_vehicle_record] * 2), 2) == {
        "2024-01-01/0"
    }
    assert records.merge(history(FCD, null_vehicle_record), 3) == set()
    assert sorted(rows(records.quarantine.read().select("load_id"))) == [
        (2,),
        (2,),
        (3,),
    ]
    assert records.merge(history(FCD), 2) == set()
    assert rows(records.quarantine.read().select("load_id")) == [(3,)]
    assert rows(records.table.read().select("report_id", "lane")) == [(1, None)]


def test_summary_retracts_superseded_records_after_partial_failure(tmp_path):
    def make_record(report_id, second, x, co):
        return dict(
            report_id=report_id, reported_at=timestamp_at(second), x=x, y=1, co=co
        )

    initial_df = history(
        EMS, make_record(1, 0, 1, 2), make_record(2, 1, 1, 4), make_record(3, DAY, 1, 6)
    )
    corrections_df = history(
        EMS, make_record(4, 1, 7000, 8), make_record(5, DAY, None, 6)
    )
    ZoneSummary(str(tmp_path), initial_df).merge(initial_df, 1)
    # Simulate a load that fails after writing its records but before updating the summary.
    ZoneSummary(str(tmp_path), initial_df).records.merge(corrections_df, 2)
    summary = ZoneSummary(str(tmp_path), initial_df)
    summary.merge(corrections_df, 2)
    result_df = summary.table.read().select("zone", "minute_start", "reports", "avg_co")
    assert sorted(rows(result_df)) == [
        (0, timestamp_at(0), 1, 2.0),
        (1, timestamp_at(0), 1, 8.0),
    ]


def test_daily_loads_share_one_scan_for_affected_partitions(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    record = dict(reported_at=timestamp_at(0), x=1, y=1, co=2)
    input_df = history(EMS, record, record | dict(arrived_at=timestamp_at(DAY), co=4))
    result_df = merge_daily(
        ZoneSummary(str(tmp_path), input_df),
        input_df.mapInArrow(count_rows, input_df.schema),
    )
    assert rows(result_df.select("reports", "avg_co")) == [(1, 4)]
    # One scan for all affected hours, two per load (records and quarantine), and one for late keys.
    assert rows_read.value <= (1 + 2 * 2 + 1) * input_df.count()


def test_merge_daily_handles_empty_duplicated_and_fully_quarantined_input(tmp_path):
    record = dict(report_id=1, reported_at=timestamp_at(0), x=1, y=1, co=2)
    null_vehicle_record = record | dict(
        report_id=2, arrived_at=timestamp_at(DAY), vehicle_id=None
    )
    null_time_record = record | dict(
        report_id=3, arrived_at=timestamp_at(2 * DAY), reported_at=None
    )
    summary = ZoneSummary(str(tmp_path), history(EMS))
    assert rows(merge_daily(summary, history(EMS))) == []
    files_before = merge_daily(summary, history(EMS, record, record)).inputFiles()
    result_df = merge_daily(
        summary, history(EMS, null_vehicle_record, null_time_record)
    )
    assert result_df.inputFiles() == files_before
    assert rows(result_df.select("reports", "avg_co")) == [(1, 2)]
    quarantine_df = summary.records.quarantine.read().select("report_id", "load_id")
    assert sorted(rows(quarantine_df)) == [(2, 20240102), (3, 20240103)]


def test_grids_are_processed_across_multiple_passes():
    grids_df = make_df(
        SCHEMAS["zone_grids"], [(n, "", 0, 12, 0, 12, n, 1) for n in range(5)]
    )
    point_df = history(EMS, dict(reported_at=timestamp_at(0), x=11, y=1))
    means_df = compute_means_per_grid(point_df, grids_df, grids_per_pass=2)
    assert sorted(rows(means_df.select("grid_id", "zone"))) == [
        (1, 0),
        (2, 1),
        (3, 2),
        (4, 3),
    ]
