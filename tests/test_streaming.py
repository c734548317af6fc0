"""Tests for streaming jobs across micro-batches, including restarts and batch redelivery."""

import os
from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql.functions import input_file_name

from kerbflow import streaming
from kerbflow.catalog import sql_statements
from kerbflow.functions.times import Encoding
from kerbflow.operators.summaries import LANE_COUNTS, ZONE_MEANS
from kerbflow.operators.windows import (
    SLIDING,
    TUMBLING,
    Windows,
    convert_bounds_to_millis,
)
from kerbflow.plans.ingest.compaction import compact_snapshots
from kerbflow.sources.feeds import EMS, FCD
from kerbflow.sources.stored_table import StoredTable
from kerbflow.sources.tables import MESSAGE_SCHEMA, read_table, table_path
from kerbflow.sources.topics import FolderTopic
from kerbflow.sources.traces import TraceFolder
from kerbflow.streaming.alerts import compute_nox_baselines, start_nox_alerts
from kerbflow.streaming.arrival_time import await_idle, start_arrival_windows
from kerbflow.streaming.backlog import replay
from kerbflow.streaming.event_time import start_closed_windows, start_on_time_counts
from kerbflow.streaming.landing import start_landing
from kerbflow.streaming.publishing import start_publishing
from kerbflow.streaming.runner import Job, LostReportsError, Run
from kerbflow.streaming.serving import (
    start_deduplicated_means,
    start_lane_count_table,
    start_lane_vehicle_table,
)
from kerbflow.streaming.sinks import Output
from kerbflow.streaming.snapshots import start_snapshots
from kerbflow.streaming.trace_watch import start_trace_counts
from kerbflow.streaming.vehicles import (
    start_feed_join,
    start_last_positions,
    start_sessions,
)
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    assert_same_tables,
    timestamp_at,
    clock,
    connect_duckdb,
    ems,
    fcd,
    make_df,
    group_by_key,
    rows,
    select,
)


class Harness:
    """Test harness that manages a job's working directory and its input and output topics."""

    def __init__(self, spark, folder: Path) -> None:
        self.spark, self.folder = spark, folder
        self.topics = {
            feed: FolderTopic(str(folder / feed.name)) for feed in (EMS, FCD)
        }
        self.output = FolderTopic(str(folder / "output"))
        self.deliveries = 0
        (folder / "output").mkdir()

    def deliver(self, feed, table) -> None:
        self.deliveries += 1
        path = Path(self.topics[feed].path, f"{self.deliveries}.parquet")
        path.parent.mkdir(exist_ok=True)
        pq.write_table(table, self.folder / "draft")
        os.utime(self.folder / "draft", (self.deliveries, self.deliveries))
        (self.folder / "draft").rename(path)

    def send(self, feed, *payloads, arrival: float = 0) -> None:
        messages = [
            (1000 * self.deliveries + n, timestamp_at(arrival), p)
            for n, p in enumerate(payloads)
        ]
        self.deliver(feed, make_arrow_table(MESSAGE_SCHEMA, messages))

    def run(self, **options) -> Run:
        return Run(str(self.folder / "job"), **options)

    def in_batches(self, num_batches: int, *feeds):
        """Return a run and sources that replay the feeds in about `num_batches` micro-batches."""
        total_bytes = sum(
            file.stat().st_size for file in self.folder.glob("*/*.parquet")
        )
        num_files = num_batches * int(
            self.spark.conf.get("spark.sql.shuffle.partitions")
        )
        return replay(
            self.spark,
            *map(self.topics.get, feeds),
            bytes_per_file=total_bytes // num_files + 1,
        )

    def forget_last_batch(self) -> None:
        """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
        commits = (self.folder / "job/checkpoint/commits").glob("[0-9]*")
        last_commit = max(commits, key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)

    def replay(self, data_dir: str, start_job: Callable[[Run], Job]):
        """Replay `data_dir` in two parts, restarting the job after each, and return its result."""
        for part in range(2):
            for feed in (EMS, FCD):
                table = pq.read_table(table_path(data_dir, f"{feed.name}_messages"))
                split_index = len(table) // (2 if feed == EMS else 3)
                sorted_table = table.sort_by("message_id")
                self.deliver(
                    feed,
                    sorted_table[split_index:] if part else sorted_table[:split_index],
                )
            start_job(self.run()).finish()
            self.forget_last_batch()
        return start_job(self.run(final=True)).finish()

    def published(self) -> list[list[str]]:
        """Return the output topic's messages, grouped by batch."""
        batches = group_by_key(
            sorted(rows(self.output.read(self.spark))), lambda row: row.arrived_at
        )
        return [
            [message.payload.decode() for message in batch]
            for batch in batches.values()
        ]


@pytest.fixture
def harness(spark, tmp_path):
    return Harness(spark, tmp_path)


def assert_matches_query(query_name: str, result_df, data_dir: str) -> None:
    expected = (
        connect_duckdb(data_dir).sql(sql_statements()[query_name]).to_arrow_table()
    )
    if "window_start_ms" in expected.schema.names:
        result_df = convert_bounds_to_millis(result_df)
    assert_same_tables(result_df.select(expected.schema.names).toArrow(), expected)


def test_lane_count_table_recovers_from_restarts(spark, harness, odd_dir):
    reference_sql = """
        SELECT road, zone, time_bucket(INTERVAL 5 SECOND, clock_time) AS start,
            start + INTERVAL 5 SECOND, count(*), max(message_id)
        FROM fcd_reports WHERE clock_time IS NOT NULL GROUP BY ALL
    """
    result_df = harness.replay(
        odd_dir, partial(start_lane_count_table, spark, harness.topics[FCD])
    )
    assert_same_rows(rows(result_df), select(odd_dir, reference_sql))


def test_alerts_recover_from_restarts(spark, harness, odd_dir):
    baselines_df = compute_nox_baselines(read_table(spark, odd_dir, "ems_history"))
    start_job = partial(
        start_nox_alerts, spark, harness.topics[EMS], baselines=baselines_df
    )
    assert_matches_query(
        "zone_nox_alerts_stream", harness.replay(odd_dir, start_job), odd_dir
    )


def test_final_run_flushes_pending_alerts(spark, harness):
    harness.send(EMS, *[ems(0, nox=30)] * 10, *[ems(0, nox=30, x=7000)] * 9)
    baselines_df = make_df("zone int, baseline_nox double", [(0, 20), (1, 20)])
    job = start_nox_alerts(
        spark, harness.topics[EMS], harness.run(final=True), baselines_df
    )
    alerts = sorted(rows(job.finish()))
    assert alerts == [
        (0, timestamp_at(start), 10, 30, 20, 1.5) for start in (-20, -10, 0)
    ]


def test_salted_join_recovers_from_restarts_with_lagging_feed(spark, harness, odd_dir):
    start_job = partial(
        start_feed_join, spark, harness.topics[EMS], harness.topics[FCD], salts=3
    )
    assert_matches_query(
        "ems_fcd_join_stream", harness.replay(odd_dir, start_job), odd_dir
    )


def test_join_evicts_expired_state(spark, harness):
    for second in (0, 100):
        harness.send(EMS, ems(clock(second)), arrival=second)
        harness.send(FCD, fcd(clock(second)), arrival=second + 30)
    job = start_feed_join(
        spark, harness.topics[EMS], harness.topics[FCD], harness.run(), salts=1
    )
    assert job.finish().count() == 2
    # Only the second pair remains in state; its delayed position report is stored in two time buckets.
    state = job.query.lastProgress.stateOperators[0]
    assert (state.numRowsRemoved, state.numRowsTotal) == (3, 3)


def test_join_state_does_not_grow_with_input_size(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")

    def measure_peak_state_rows(num_batches: int) -> int:
        (tmp_path / str(num_batches)).mkdir()
        harness = Harness(session, tmp_path / str(num_batches))
        seconds = range(200 * num_batches)[::-1]
        for feed, make_payload in ((EMS, ems), (FCD, fcd)):
            messages = [
                (second, timestamp_at(second), make_payload(clock(second)))
                for second in seconds
            ]
            harness.deliver(feed, make_arrow_table(MESSAGE_SCHEMA, messages))
        run, sources = harness.in_batches(num_batches, EMS, FCD)
        job = start_feed_join(session, *sources, run)
        assert job.finish().count() == len(seconds)
        states = (progress.stateOperators[0] for progress in job.query.recentProgress)
        return max(state.numRowsTotal + state.numRowsRemoved for state in states)

    assert measure_peak_state_rows(6) <= 1.1 * measure_peak_state_rows(3)


@pytest.mark.parametrize("emissions, positions", [(60, 1), (1, 60)])
def test_join_distributes_duplicate_reports_across_tasks(harness, emissions, positions):
    harness.send(EMS, *[ems(clock(0))] * emissions)
    harness.send(FCD, *[fcd(clock(0))] * positions)
    joined_df = start_feed_join(
        harness.spark, *harness.topics.values(), harness.run()
    ).finish()
    rows_per_task = [
        count for _, count in rows(joined_df.groupBy(input_file_name()).count())
    ]
    assert sum(rows_per_task) == 60 and max(rows_per_task) < 45


def test_last_positions_write_only_changed_vehicles(spark, harness):
    def ingest_and_count_stored_rows(second, num_vehicles):
        harness.send(
            FCD,
            *(fcd(clock(second), vehicle=vehicle) for vehicle in range(num_vehicles)),
        )
        job = start_last_positions(
            spark, harness.topics[FCD], harness.run(), compact_every=2
        )
        latest_timestamps = [row.reported_at for row in rows(job.finish())]
        assert (
            len(latest_timestamps) == 900
            and latest_timestamps.count(timestamp_at(second)) == num_vehicles
        )
        harness.forget_last_batch()
        return StoredTable(spark, harness.run().path("results")).read().count()

    row_counts = [
        ingest_and_count_stored_rows(*batch) for batch in enumerate([900, 40, 30, 2])
    ]
    assert row_counts == [900, 940, 900, 902]


def test_snapshots_are_complete_ordered_and_compactable(spark, harness, capsys):
    for lanes in ("abb", "caac", "c"):
        harness.send(FCD, *(fcd(clock(1), lane=lane) for lane in lanes), "cut short")
    options = dict(windows=TUMBLING, output=Output(harness.output, console_rows=1))
    run = harness.run(batch_limit=1)
    start_snapshots(spark, harness.topics[FCD], run, LANE_COUNTS, **options).wait()
    window_prefix = f"0;{clock(0)};{clock(5)};"
    assert harness.published() == [
        [window_prefix + count for count in snapshot.split()]
        for snapshot in ("b;2; a;1;", "a;3; b;2; c;2;", "a;3; c;3; b;2;")
    ]
    console_lines = [
        line.partition("Lane: ")[2] for line in capsys.readouterr().out.splitlines()
    ]
    assert console_lines == ["b, Count: 2", "a, Count: 3", "a, Count: 3"]
    assert len(list(harness.folder.glob("job/results/batch=*"))) == 2
    messages_df = harness.output.read(spark)
    first_ts, second_ts, third_ts = sorted(
        {message.arrived_at for message in rows(messages_df)}
    )
    assert sorted(
        rows(compact_snapshots(messages_df, str(harness.folder / "compacted")))
    ) == [
        ("a", 0, timestamp_at(0), 3, first_ts, second_ts, 2),
        ("b", 0, timestamp_at(0), 2, first_ts, first_ts, 1),
        ("c", 0, timestamp_at(0), 3, second_ts, third_ts, 2),
    ]


def test_arrival_window_is_published_once_on_close(spark, harness):
    def run_and_get_published_counts(**options):
        source = harness.topics[FCD]
        output = Output(harness.output)
        run = harness.run(**options)
        start_arrival_windows(spark, source, run, LANE_COUNTS, output=output).wait()
        return [[message[-2] for message in batch] for batch in harness.published()]

    for arrival in (0, 4.999):
        harness.send(FCD, fcd(0), arrival=arrival)
    assert run_and_get_published_counts() == []
    harness.send(FCD, fcd(0), arrival=5)
    assert run_and_get_published_counts() == [["2"]]
    assert (
        run_and_get_published_counts(final=True)
        == run_and_get_published_counts(final=True)
        == [["2"], ["1"]]
    )


def test_dropped_late_report_fails_run_unless_loss_is_accepted(spark, harness):
    for arrival in (0, 6, 7, 4, 8):
        harness.send(FCD, fcd(0), arrival=arrival)
    start_job = partial(
        start_arrival_windows, spark, harness.topics[FCD], summary=LANE_COUNTS
    )
    with pytest.raises(LostReportsError, match="1 rows came too late"):
        start_job(harness.run(batch_limit=1)).wait()
    job = start_job(
        Run(str(harness.folder / "lossy"), batch_limit=1, final=True, accept_loss=True)
    )
    assert sum(row.reports for row in rows(job.finish())) == 4 and job.dropped() == 1


def test_input_after_final_run_raises(spark, harness):
    start_job = partial(
        start_arrival_windows, spark, harness.topics[FCD], summary=LANE_COUNTS
    )
    harness.send(FCD, fcd(0))
    start_job(harness.run(final=True)).wait()
    harness.send(FCD, fcd(0), arrival=60)
    with pytest.raises(LostReportsError, match="a final run has closed"):
        start_job(harness.run(accept_loss=True)).wait()


def test_unordered_files_in_bounded_batches_match_single_batch_result(harness, odd_dir):
    table = pq.read_table(table_path(odd_dir, "fcd_messages"))
    for part in range(5):
        harness.deliver(FCD, table.take(list(range(part, len(table), 5))))
    run, (source,) = harness.in_batches(3, FCD)
    job = start_arrival_windows(
        harness.spark, source, run, LANE_COUNTS, windows=SLIDING
    )
    backlog_query = job.query
    assert_matches_query("fcd_arrival_sliding_stream", job.finish(), odd_dir)
    assert (
        max(progress.numInputRows for progress in backlog_query.recentProgress)
        < len(table) / 2
    )


def test_window_is_published_after_topic_outage(spark, harness):
    class UnavailableTopic:
        def publish(self, messages, delivery):
            raise OSError("the topic is down")

    harness.send(FCD, fcd(0))
    start_job = partial(
        start_arrival_windows, spark, harness.topics[FCD], harness.run(final=True)
    )
    with pytest.raises(StreamingQueryException, match="the topic is down"):
        start_job(LANE_COUNTS, output=Output(UnavailableTopic())).wait()
    assert start_job(LANE_COUNTS, output=Output(harness.output)).finish().count() == 1
    assert [len(batch) for batch in harness.published()] == [1]


@pytest.mark.parametrize("start", [start_arrival_windows, start_snapshots])
@pytest.mark.parametrize(
    "fault, payload", [("bad_time", ems("?")), ("null_payload", None)]
)
def test_strict_stream_fails_on_malformed_message(
    spark, harness, start, fault, payload
):
    harness.send(EMS, ems(0), payload)
    job = start(spark, harness.topics[EMS], harness.run(), ZONE_MEANS, strict=True)
    with pytest.raises(
        StreamingQueryException, match=f"message 1 is malformed: {fault}"
    ):
        job.finish()


def test_live_clock_closes_windows_on_idle_feed(spark, harness):
    harness.send(EMS, ems(0, co=1), ems(0, co=2))
    run = harness.run(interval="100 milliseconds")
    windows = Windows(2)
    job = start_arrival_windows(
        spark, harness.topics[EMS], run, ZONE_MEANS, windows=windows, live_clock=True
    )
    try:
        await_idle(job, windows)
        (closed_window,) = rows(job.result())
        assert job.query.isActive
    finally:
        job.query.stop()
    assert (closed_window.reports, closed_window.avg_co) == (2, 1.5)
    assert 0 <= (datetime.now(UTC) - closed_window.window_end).total_seconds() < 600


def test_live_clock_query_counts_each_report_once(spark, odd_dir):
    result_df = streaming.live_clock_windows_stream(spark, odd_dir)
    reference_sql = """
        SELECT feed, zone, count(*) FROM messages
        WHERE is_report AND elapsed_ms IS NOT NULL GROUP BY ALL
    """
    assert_same_rows(
        rows(result_df.groupBy("feed", "zone").sum("reports")),
        select(odd_dir, reference_sql),
    )


def test_closed_windows_are_evicted_and_never_updated(spark, harness):
    for seconds in ([-7, 1], [-6, 7], [30], [31], [4, 22], [60]):
        harness.send(EMS, *(ems(second * 1000) for second in seconds))
    job = start_closed_windows(
        spark, harness.topics[EMS], harness.run(batch_limit=1), ZONE_MEANS
    )
    closed_df = convert_bounds_to_millis(job.finish()).select(
        "window_start_ms", "reports"
    )
    assert sorted(rows(closed_df)) == [
        (-10_000, 2),
        (0, 1),
        (5000, 1),
        (20_000, 1),
        (30_000, 2),
    ]
    assert job.query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_late_reports_are_written_to_side_table(spark, harness):
    for event_times in ([0, 14_999, 1], ["damaged"], [15_000], [2, 5000]):
        harness.send(FCD, *map(fcd, event_times))
    run = harness.run(batch_limit=1)
    counts_df = convert_bounds_to_millis(
        start_on_time_counts(spark, harness.topics[FCD], run).finish()
    )
    expected = [(0, 2, 1), (5000, 1, 0), (10_000, 1, 0), (15_000, 1, 0)]
    assert sorted(row[2:] for row in rows(counts_df)) == expected
    assert rows(spark.read.parquet(run.path("late_reports")).select("elapsed_ms")) == [
        (2,)
    ]


def test_late_report_merges_two_sessions(spark, harness):
    def ingest_and_get_sessions(*seconds):
        harness.send(EMS, *(ems(clock(second)) for second in seconds))
        sessions_df = start_sessions(spark, harness.topics[EMS], harness.run()).finish()
        return sorted(rows(sessions_df.select("started_at", "ended_at", "reports")))

    assert ingest_and_get_sessions(0, 30, 61) == [
        (timestamp_at(0), timestamp_at(30), 2),
        (timestamp_at(61), timestamp_at(61), 1),
    ]
    assert ingest_and_get_sessions(31) == [(timestamp_at(0), timestamp_at(61), 4)]


def test_vehicle_is_counted_once_across_batches(spark, harness):
    for vehicles in ("aab", "bc"):
        harness.send(FCD, *(fcd(clock(0), vehicle=vehicle) for vehicle in vehicles))
    job = start_lane_vehicle_table(
        spark, harness.topics[FCD], harness.run(batch_limit=1)
    )
    assert sorted(row[2:] for row in rows(job.finish())) == [
        (timestamp_at(-30), 5, 3),
        (timestamp_at(0), 5, 3),
    ]


def test_vehicle_estimates_are_unchanged_by_full_redelivery(spark, harness):
    def ingest_and_get_estimates():
        lane_vehicles = [
            (size, vehicle) for size in (600, 3_000, 30_000) for vehicle in range(size)
        ]
        harness.send(
            FCD,
            *(
                fcd(clock(0), lane=size, vehicle=vehicle)
                for size, vehicle in lane_vehicles
            ),
        )
        estimates_df = start_lane_vehicle_table(
            spark, harness.topics[FCD], harness.run()
        ).finish()
        return sorted(rows(estimates_df.drop("reports")))

    assert ingest_and_get_estimates() == ingest_and_get_estimates()


def test_landing_quarantines_raw_payloads(spark, harness):
    # The malformed payloads are synthetic test data.
    harness.send(FCD, fcd(1500), b"\xfe;", None)
    run = harness.run()
    assert start_landing(spark, harness.topics[FCD], run, FCD).finish().count() == 1
    quarantined_df = spark.read.parquet(run.path("results")).where(
        "outcome = 'quarantined'"
    )
    payload_by_reason = dict(rows(quarantined_df.select("reason", "payload")))
    assert payload_by_reason == {"not_utf8": b"\xfe;", "null_payload": None}


def test_every_trace_line_is_published_or_rejected(spark, harness):
    def publish_file(file_name, *lines):
        (harness.folder / "traces").mkdir(exist_ok=True)
        (harness.folder / "traces" / file_name).write_text(
            "\n".join([FCD.header, *lines])
        )
        source = TraceFolder(str(harness.folder / "traces"))
        job = start_publishing(
            spark, source, harness.run(), FCD, Encoding.MILLIS, harness.output
        )
        return [(Path(row.file_id).name, *row[1:]) for row in rows(job.finish())]

    publish_file("a", "1;x", "2;;", "1;x")
    harness.forget_last_batch()
    assert publish_file("b", "?;y", "3;z\r") == [("b", 2, "?;y", "bad_time")]
    published_rows = rows(
        harness.output.read_published(spark, "file_id string, line_no bigint")
    )
    assert sorted((Path(row.file_id).name, *row[1:]) for row in published_rows) == [
        ("a", 2, "1000;x"),
        ("a", 4, "1000;x"),
        ("b", 3, "3000;z"),
    ]


def test_file_stream_processes_each_file_once(spark, harness):
    def ingest_and_get_counts(relative_path, *lines):
        path = harness.folder / "traces" / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join([fcd(1, lane="header"), *lines]))
        folder = TraceFolder(str(harness.folder / "traces"))
        counts_df = start_trace_counts(
            spark, folder, harness.run(), windows=TUMBLING
        ).finish()
        return sorted(rows(counts_df.select("recording_id", "lane", "reports")))

    assert ingest_and_get_counts("recording_id=1/a.csv", fcd(1, lane='"q')) == [
        (1, '"q', 1)
    ]
    harness.forget_last_batch()
    new_lines = [fcd(2, lane='"q'), fcd(2, angle="")]
    assert ingest_and_get_counts("recording_id=1/b.csv", *new_lines) == [(1, '"q', 2)]
    assert ingest_and_get_counts("recording_id=2/a.csv", fcd(3, lane="")) == [
        (1, '"q', 2),
        (2, "", 1),
    ]


def test_file_stream_handles_blank_header_and_unicode_noncharacters(spark, harness):
    lines = ["", fcd(1), fcd(1, vehicle="a\uffffb"), fcd(1, vehicle="\ufffe")]
    (harness.folder / "trace.csv").write_text("\n".join(lines))
    folder = TraceFolder(str(harness.folder / "trace.csv"))
    counts_df = start_trace_counts(
        spark, folder, harness.run(), windows=TUMBLING
    ).finish()
    assert rows(counts_df.select("reports")) == [(3,)]


def test_framed_messages_contain_rounded_means(spark, data_dir):
    reference_sql = """
        SELECT zone, epoch_ms(time_bucket(INTERVAL 5 SECOND, arrived_at)) AS start, start + 5000,
            avg(co), avg(co2), avg(hc), avg(nox), avg(pmx)
        FROM ems_reports WHERE elapsed_ms IS NOT NULL GROUP BY ALL
    """
    result = rows(streaming.ems_arrival_means_stream(spark, data_dir))
    assert_same_rows((row[:8] for row in result), select(data_dir, reference_sql))
    for row in result:
        field_values = [
            field.partition(": ")[2] for field in row.message.strip("|").split(";\t")
        ]
        assert field_values == [
            "" if value is None else str(round(value, 2)) for value in row[:8]
        ]


def test_job_leaves_session_config_unchanged(spark, harness):
    harness.send(FCD, fcd(clock(0)))
    original_conf = spark.conf.getAll
    start_lane_count_table(spark, harness.topics[FCD], harness.run()).finish()
    assert spark.conf.getAll == original_conf


def test_missing_source_path_raises(spark, harness):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        start_lane_count_table(spark, harness.topics[FCD], harness.run())


def test_final_run_rejects_trigger_interval():
    with pytest.raises(ValueError, match="final"):
        Run("anywhere", interval="1 second", final=True)
