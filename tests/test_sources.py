"""Tests for topics, trace files and stored tables."""

import gzip
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamReader

from kerbflow.plans.audits.messages import late_reports
from kerbflow.plans.ingest.compaction import compact_snapshots
from kerbflow.sources.batch_log import BatchLog
from kerbflow.sources.feeds import FCD
from kerbflow.sources.scratch import Scratch, materialize, get_checkpoint_dir
from kerbflow.sources.stored_table import StoredTable
from kerbflow.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from kerbflow.sources.traces import TraceFolder
from tests.support import timestamp_at, clock, fcd, make_df, rows

PAIR_SCHEMA = "day int, value string"
KAFKA_RECORD_SCHEMA = "partition int, offset long, timestamp timestamp, value binary"


def make_failing_df(pairs):
    return (
        make_df(PAIR_SCHEMA, pairs)
        .repartition(2)
        .where(expr("assert_true(value <> 'bad') IS NULL"))
    )


def test_batch_log_append_is_idempotent_and_atomic(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), PAIR_SCHEMA)
    assert rows(log.read()) == rows(log.latest()) == []
    log.append(make_df(PAIR_SCHEMA, [(1, "a")]), 9)
    assert rows(log.append(make_df(PAIR_SCHEMA, [(1, "again")]), 9)) == [(1, "a")]
    with pytest.raises(PySparkException):
        log.append(make_failing_df([(2, "b"), (2, "bad")]), 10)
    assert rows(log.read()) == [(1, "a")]
    log.append(make_df(PAIR_SCHEMA, [(2, "b")]), 10)
    assert rows(log.latest()) == [(2, "b")]
    assert sorted(rows(spark.read.parquet(str(tmp_path / "log")))) == [
        (1, "a", 9),
        (2, "b", 10),
    ]


def test_stored_table_overwrites_only_specified_partitions(spark, tmp_path):
    initial_df = make_df(PAIR_SCHEMA, [(-1, "a"), (2, "b"), (3, "c")])
    table = StoredTable.create(spark, str(tmp_path), initial_df.schema, "day")
    reader = StoredTable(spark, str(tmp_path))
    assert rows(reader.read()) == []
    assert table.replace(initial_df) == {"-1", "2", "3"}
    old_snapshot_df = reader.read()
    table.replace(make_df(PAIR_SCHEMA, [(2, "new")]), clear={"3"}, load=7)
    assert sorted(rows(reader.read())) == [(-1, "a"), (2, "new")] and reader.notes == {
        "load": 7
    }
    assert rows(reader.read({"-1"})) == [(-1, "a")]
    assert sorted(rows(old_snapshot_df)) == rows(initial_df)
    superseded_rows = [
        row for path in table.superseded() for row in rows(spark.read.parquet(path))
    ]
    assert sorted(superseded_rows) == [(2, "b"), (3, "c")]


def test_writer_deletes_only_its_own_old_versions(spark, tmp_path):
    schema = make_df(PAIR_SCHEMA, []).schema
    StoredTable.create(spark, str(tmp_path), schema, "day").replace(
        make_df(PAIR_SCHEMA, [(1, "earlier")])
    )
    table = StoredTable(spark, str(tmp_path))
    table.replace(make_df(PAIR_SCHEMA, [(1, "first"), (2, "untouched")]))
    for batch in range(20):
        table.replace(make_df(PAIR_SCHEMA, [(1, str(batch))]))
    assert sorted(rows(StoredTable(spark, str(tmp_path)).read())) == [
        (1, "19"),
        (2, "untouched"),
    ]
    superseded_rows = [
        row for path in table.superseded() for row in rows(spark.read.parquet(path))
    ]
    assert sorted(superseded_rows) == [(1, "18"), (1, "earlier")]
    assert (
        len(list(tmp_path.glob("data/*")))
        == len(list(tmp_path.glob("commits/*.json")))
        == 4
    )


def test_failed_write_leaves_stored_table_unchanged(spark, tmp_path):
    initial_df = make_df(PAIR_SCHEMA, [(1, "a"), (2, "b")])
    table = StoredTable.create(spark, str(tmp_path), initial_df.schema, "day")
    table.replace(initial_df)
    with pytest.raises(PySparkException):
        table.replace(make_failing_df([(1, "new"), (2, "bad")]))
    assert sorted(rows(StoredTable(spark, str(tmp_path)).read())) == rows(initial_df)


def test_missing_stored_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path))


def test_intermediate_results_use_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "foreign").write_text("not ours")
    with Scratch(session) as scratch:
        assert scratch.store(session.range(3)).count() == 3
    assert [path.name for path in tmp_path.iterdir()] == ["foreign"]
    assert all(
        str(tmp_path) in file for file in materialize(session.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_folder_topic_assigns_message_ids_in_publish_order(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    for delivery_id, payloads in [
        ("z-11", "ab"),
        ("z-1", ""),
        ("1", "c\xe9"),
        ("z-11", "again"),
    ]:
        topic.publish(make_df("message string", zip(payloads)), delivery_id)
    messages = sorted(rows(topic.read(spark)))
    assert [message.payload.decode() for message in messages] == list("abc\xe9")
    assert len({message.message_id for message in messages}) == 4
    assert messages[0].arrived_at == messages[1].arrived_at < messages[2].arrived_at


def test_kafka_addresses_and_options():
    # The broker addresses are placeholders; no connection is made.
    assert open_topic("/some/folder", "fcdTopic") == FolderTopic("/some/folder")
    assert open_topic("kafka://a:1/own", "fcdTopic") == KafkaTopic("a:1", "own")
    topic = open_topic("kafka://a:1,b:2", "fcdTopic", {"minPartitions": "64"})
    common_options = {"kafka.bootstrap.servers": "a:1,b:2", "minPartitions": "64"}
    read_options = {
        "subscribe": "fcdTopic",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "9",
    }
    read_options["includeHeaders"] = "true"
    write_options = {"topic": "fcdTopic", "kafka.acks": "all", "kafka.linger.ms": "10"}
    assert (
        topic.source_options(9) == common_options | read_options
        and topic.sink_options() == common_options | write_options
    )


def test_kafka_reads_and_writes_use_spark_connector(spark):
    topic = KafkaTopic("a:1", "own")
    records_df = make_df(KAFKA_RECORD_SCHEMA, [(0, 0, timestamp_at(0), b"a")])
    with (
        patch.object(DataFrameReader, "load", return_value=records_df) as mock_load,
        patch.object(
            DataStreamReader, "load", return_value=records_df
        ) as mock_stream_load,
        patch.object(DataFrameWriter, "save") as mock_save,
    ):
        assert rows(topic.read(spark)) == rows(topic.stream(spark, 9))
        assert rows(from_kafka_records(records_df).drop("message_id")) == [
            (timestamp_at(0), b"a")
        ]
        topic.publish(make_df("message string", [("a",)]), "first")
    mock_load.assert_called_once_with(format="kafka", **topic.source_options())
    mock_stream_load.assert_called_once_with(format="kafka", **topic.source_options(9))
    mock_save.assert_called_once_with(format="kafka", **topic.sink_options())


def test_kafka_records_are_unkeyed_and_preserve_order():
    outgoing_df = to_kafka_records(
        make_df("line_no int, message string", [(7, "\xe9")])
    )
    assert rows(outgoing_df) == [(b"\xc3\xa9", [{"key": "line_no", "value": b"7"}])]
    assert to_kafka_records(make_df("message string", [])).dtypes == [
        ("value", "binary")
    ]
    records = [
        (0, 1, timestamp_at(2), b"c"),
        (1, 0, timestamp_at(1), b"b"),
        (0, 0, timestamp_at(0), None),
    ]
    messages_df = from_kafka_records(make_df(KAFKA_RECORD_SCHEMA, records))
    assert [row[1:] for row in sorted(rows(messages_df))] == [
        (timestamp_at(0), None),
        (timestamp_at(1), b"b"),
        (timestamp_at(2), b"c"),
    ]


def test_kafka_records_with_same_timestamp_get_unique_ids():
    partition_offsets = [(0, 2**63 - 2), (0, 2**63 - 1), (1, 0), (1, 1)]
    messages = rows(
        from_kafka_records(
            make_df(
                KAFKA_RECORD_SCHEMA,
                [(*p, timestamp_at(0), b"") for p in partition_offsets],
            )
        )
    )
    assert all(
        first.message_id < second.message_id for first, second in pairwise(messages)
    )


def test_offset_skew_across_kafka_partitions_does_not_mark_reports_late():
    records = [
        (n % 2, n // 2 + n % 2 * 1000, timestamp_at(n), fcd(n * 1000))
        for n in range(120)
    ]
    messages_df = from_kafka_records(
        make_df(
            KAFKA_RECORD_SCHEMA, [*records, (0, 2**63 - 1, timestamp_at(120), fcd(0))]
        )
    )
    assert [row.behind_ms for row in rows(late_reports({FCD: messages_df}))] == [
        119_000
    ]


def test_snapshots_and_line_order_are_recovered_from_kafka_headers(spark, tmp_path):
    topic, sent_records = KafkaTopic("a:1", "own"), []
    with patch.object(
        DataFrameWriter,
        "save",
        lambda writer, **_: sent_records.extend(rows(writer._df)),
    ):
        for delivery_id, counts in [
            ("job-0", ["a;1", "b;1"]),
            ("job-1", ["a;2", "b;1"]),
        ]:
            lines = enumerate(f"0;{clock(0)};{clock(5)};{count};" for count in counts)
            topic.publish(make_df("line_no bigint, message string", lines), delivery_id)
    schema = f"{KAFKA_RECORD_SCHEMA}, headers array<struct<key: string, value: binary>>"
    records_df = make_df(
        schema,
        [
            (n % 2, n // 2, timestamp_at(n), *record)
            for n, record in enumerate(sent_records)
        ],
    )
    with patch.object(DataFrameReader, "load", return_value=records_df):
        published_df = topic.read_published(spark, "delivery string, line_no bigint")
        snapshots_df = topic.read_deliveries(spark)
    assert [row.message[-4:] for row in sorted(rows(published_df))] == [
        "a;1;",
        "b;1;",
        "a;2;",
        "b;1;",
    ]
    assert sorted(
        rows(compact_snapshots(snapshots_df, str(tmp_path / "compacted")))
    ) == [
        ("a", 0, timestamp_at(0), 2, timestamp_at(0), timestamp_at(2), 2),
        ("b", 0, timestamp_at(0), 1, timestamp_at(0), timestamp_at(0), 1),
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = [FCD.header, "", 'a\rb;"\r', *(f"{n};{'x' * (n % 50)}" for n in range(400))]
    (tmp_path / "recording_id=4").mkdir()
    (tmp_path / "recording_id=4" / "long.csv").write_bytes("\n".join(lines).encode())
    (tmp_path / "short.csv.gz").write_bytes(gzip.compress(b"header\n1;2\n"))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    trace_rows = rows(TraceFolder(str(tmp_path), recording_id=8).read(session))
    assert sorted((Path(row.file_id).name, *row[1:]) for row in trace_rows) == [
        *(("long.csv", line_no, 4, line) for line_no, line in enumerate(lines, 1)),
        ("short.csv.gz", 1, 8, "header"),
        ("short.csv.gz", 2, 8, "1;2"),
    ]
