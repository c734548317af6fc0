"""Tests for parsing lines and messages into typed rows and formatting results as lines."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from kerbflow.functions.fields import Field
from kerbflow.functions.times import Encoding
from kerbflow.operators.parsing import extract_fields
from kerbflow.operators.reports import (
    message_error_reason,
    parse_messages,
    read_reports,
)
from kerbflow.operators.summaries import (
    LANE_COUNTS,
    ZONE_MEANS,
    build_lane_count_summary,
    with_busy_rank,
)
from kerbflow.operators.trace_lines import encode_trace_messages
from kerbflow.operators.windows import SLIDING, TUMBLING
from kerbflow.sources.feeds import EMS, FCD, POLLUTANTS
from kerbflow.sources.tables import TRACE_SCHEMA
from tests.support import (
    timestamp_at,
    clock,
    ems,
    fcd,
    make_df,
    group_by_key,
    make_messages,
    rows,
)

# Synthetic test data: one malformed payload per error reason.
MALFORMED_PAYLOADS = {
    "null_payload": None,
    "not_utf8": ems(0).encode() + b"\xff",
    "too_few_fields": "0;1;2",
    "bad_time": ems("soon", x=""),
    "bad_position": ems(0, y="NaN", co=""),
    "bad_pollutant": ems(0, pmx="n/a"),
}


def make_trace(*lines: str):
    return make_df(
        TRACE_SCHEMA, [(1, line_no, 1, line) for line_no, line in enumerate(lines, 1)]
    )


def test_fields_are_extracted_independently_and_verbatim():
    fields = [
        Field("n", 0),
        Field("quoted", 1, "text"),
        Field("part", 2, "integer", cut=True),
    ]
    lines_df = make_df("line string", [('1.5;"a;7#b"',), ("1e9;",), ("",), (None,)])
    assert rows(extract_fields(lines_df, fields).drop("line")) == [
        (3, 1.5, '"a', 7),
        (2, None, "", None),
        (1, None, None, None),
        (None, None, None, None),
    ]


def test_error_reason_is_first_failed_check():
    parsed_df = parse_messages(
        make_messages(*MALFORMED_PAYLOADS.values(), ems(0) + ";extra"),
        EMS,
        EMS.pollutants,
    )
    assert [
        reason for (reason,) in rows(parsed_df.select(message_error_reason(EMS)))
    ] == [*MALFORMED_PAYLOADS, None]


def test_permissive_mode_keeps_report_with_invalid_pollutant():
    reports_df = read_reports(
        make_messages(*MALFORMED_PAYLOADS.values()), EMS, None, EMS.pollutants
    )
    assert rows(reports_df.select("message_id", "co", "pmx")) == [(5, 1.0, None)]


@pytest.mark.parametrize("fault", MALFORMED_PAYLOADS)
def test_strict_mode_raises_with_error_reason(fault):
    reports_df = read_reports(
        make_messages(ems(0), MALFORMED_PAYLOADS[fault]),
        EMS,
        Encoding.MILLIS,
        strict=True,
    )
    with pytest.raises(PySparkException, match=f"ems message 1 is malformed: {fault}"):
        reports_df.count()


@pytest.mark.parametrize("strict", [False, True])
def test_read_reports_filters_by_time_encoding(strict):
    mixed_df = make_messages(fcd(1500), fcd(clock(3)))
    for encoding, expected_ids in {
        Encoding.MILLIS: [0],
        Encoding.CLOCK: [1],
        None: [0, 1],
    }.items():
        reports = rows(read_reports(mixed_df, FCD, encoding, strict=strict))
        assert [report.message_id for report in reports] == expected_ids


def test_trace_encoding_rewrites_only_time_field():
    trace_df = make_trace(
        FCD.header, "0.5;a; b \r", "1.001;;;", "2", "x;1", "1.001;\xe9\xa0"
    )
    clock_df = encode_trace_messages(
        trace_df, FCD, Encoding.CLOCK, datetime(2024, 1, 1, microsecond=600_000)
    )
    assert rows(clock_df.select("line_no", "message", "reason")) == [
        (2, "2024-01-01 00:00:01;a; b", None),
        (4, None, "no_separator"),
        (5, None, "bad_time"),
        (6, "2024-01-01 00:00:01;\xe9", None),
    ]
    millis_df = (
        encode_trace_messages(trace_df, EMS, Encoding.MILLIS).select("message").dropna()
    )
    assert rows(millis_df) == [("500;a; b",), ("1000;;;",), ("1000;\xe9",)]


def test_only_clock_encoding_strips_trailing_separator_control_characters():
    trace_df = make_trace(EMS.header, "0;a\x1c \x1f")
    clock_df, millis_df = (
        encode_trace_messages(trace_df, EMS, encoding, datetime(2024, 1, 1))
        for encoding in Encoding
    )
    assert clock_df.first().message == "2024-01-01 00:00:00;a"
    assert millis_df.first().message == "0;a\x1c \x1f"


def test_clock_encoding_requires_start_time():
    with pytest.raises(ValueError, match="starts"):
        encode_trace_messages(make_trace(), EMS, Encoding.CLOCK)


def test_zone_mean_output_formats():
    readings = [
        (0, 0, (10, 100, 1, 2, 0.5)),
        (1, 100, (20, 300, 2, 4, 0.25)),
        (4, 200, (30, 200, 4, 6, 0)),
        (4, 7000, (8, 80, 0.125, "", 0.375)),
    ]
    messages_df = make_messages(
        *(ems(clock(s), x=x, **dict(zip(POLLUTANTS, v))) for s, x, v in readings)
    )
    means_df = ZONE_MEANS.of_messages(messages_df, TUMBLING).orderBy("zone")
    first, second = rows(ZONE_MEANS.with_messages(means_df))
    window = "2024-01-01 00:00:00;2024-01-01 00:00:05"
    assert first.message == f"0;{window};20.0;200.0;2.3333333333333335;4.0;0.25"
    assert second.message == f"1;{window};8.0;80.0;0.125;;0.375"
    assert second.console_line == (
        "Zone: 1, Window Start: 2024-01-01 00:00:00, Window End: 2024-01-01 00:00:05, "
        "Avg CO: 8.0, Avg CO2: 80.0, Avg HC: 0.125, Avg NOx: , Avg PMx: 0.375"
    )
    assert rows(ZONE_MEANS.with_frames(means_df))[1].message == (
        "|Zone: 1;\tWindowStart: 1704067200000;\tWindowEnd: 1704067205000;"
        "\tCO: 8.0;\tCO2: 80.0;\tHC: 0.12;\tNOx: ;\tPMx: 0.38|"
    )
    sliding_by_zone = group_by_key(
        rows(ZONE_MEANS.of_messages(messages_df, SLIDING)), lambda row: row.zone
    )
    assert {zone: len(windows) for zone, windows in sliding_by_zone.items()} == {
        0: 9,
        1: 5,
    }


def test_lane_count_output_formats():
    messages_df = make_messages(
        fcd(clock(1), lane="-12#3_0", angle="9#0"), fcd(clock(2), lane="-12#4_1")
    )
    counts_df = LANE_COUNTS.of_messages(messages_df, TUMBLING)
    (delimited_row,) = rows(LANE_COUNTS.with_messages(counts_df))
    (framed_row,) = rows(LANE_COUNTS.with_frames(counts_df))
    assert delimited_row.message == "0;2024-01-01 00:00:00;2024-01-01 00:00:05;-12;2;"
    assert framed_row.message == (
        "|Zone: 0;\tWindowStart:1704067200000;\tWindowEnd: 1704067205000;\tLane: -12;\tCount: 2|"
    )
    custom_field_df = build_lane_count_summary(lane_field=1).of_messages(
        messages_df, TUMBLING
    )
    assert sorted(rows(custom_field_df)) == [
        ("1", 0, timestamp_at(0), timestamp_at(5), 1),
        ("9", 0, timestamp_at(0), timestamp_at(5), 1),
    ]


def test_tied_counts_have_same_rank():
    ranked_df = with_busy_rank(make_df("reports bigint", zip([1, 9, 5, 5, 1])))
    assert sorted(rows(ranked_df)) == [(1, 4), (1, 4), (5, 2), (5, 2), (9, 1)]
