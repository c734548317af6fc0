"""Generate small synthetic test tables with ties, boundary values and malformed records."""

import math
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import count
from random import Random

from kerbflow.sources.feeds import EMS, FCD, POLLUTANTS, Feed
from tests.support import timestamp_at, clock, make_line

LANES = [
    *(
        "a#0_0",
        "a#0_1",
        "a#1_0",
        "b#0_0",
        "b_0",
        "B_0",
        "-7#2_10",
        "c",
        "c_",
        "d_1_2",
        "_3",
    ),
    *(
        "",
        "#1",
        ":j_0",
        " a#0_0",
        "a#0_0 ",
        "\xe9#0_0",
        "e\N{COMBINING ACUTE ACCENT}#0_0",
    ),
    *(
        "\N{ONCOMING BUS}_0",
        "\N{FULLWIDTH LATIN SMALL LETTER Z}_0",
        '"q#0_0',
        "100%s",
        "{x}\\",
    ),
]
EDGE_CASE_NUMBERS = [math.nan, math.inf, -math.inf, 1e9, -1e9, None, -0.0, -3.0]
EDGE_CASE_NUMBER_STRINGS = [
    *(
        "",
        " ",
        "n/a",
        "NaN",
        "Infinity",
        "1e9",
        "1e999",
        "12,75",
        "1.2.3",
        "-",
        ".",
        "1e",
        "1d",
    ),
    *("0x10", "1_0", '"1"', "\N{ARABIC-INDIC DIGIT ONE}", "\xa01", "\x011"),
    *("+7.", "-.5", "1.25e1", " 8 ", "\t9\r", "\x0b2\x0c", "-0", "007"),
]
EDGE_CASE_TIME_STRINGS = [
    *(
        "2024-02-30 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
        "2024-1-1 0:00:00",
    ),
    *(
        "1969-12-31 23:59:59",
        "3000-01-01 00:00:00",
        "2024-01-01T00:00:00",
        " 1500",
        "+1500",
        "1.5",
    ),
    *(
        "1970-01-01 00:00:02",
        "2999-12-31 23:59:59",
        "2024-03-10 02:30:00",
        "-999999999999",
        "-0",
    ),
    *("1234567890123", "2024-01-01 00:00:00 ", ""),
]
POSITIONS = [(6380.0, 9100.0), (100.0, 100.0), (13000.0, 19000.0)]
OUTLIER_POSITIONS = [
    (-100.0, 0.0),
    (-7000.0, -9500.0),
    (25447.74, 36412.67),
    (-74.273621, 5.0),
    (9e8, -9e8),
]
DELAYS_S = [0, 0, 0, 0.5, 10, 15, 30, 30.000001]
GAPS_S = [1] * 12 + [
    2,
    5,
    5,
    5,
    10,
    10,
    0.25,
    0.000001,
    4.999999,
    10.000001,
    30,
    31,
    60,
    60.000001,
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Return generated rows for every table, keyed by table name."""
    rng = Random(seed)
    records = list(_records(rng))
    tables = {
        "recordings": [
            (1, "plain", None, timestamp_at(0.6)),
            (2, None, 1, timestamp_at(-0.000001)),
            (
                -3,
                "its own baseline",
                -3,
                datetime(1969, 12, 31, 23, 59, 58, 500000, UTC),
            ),
            (4, "no start, unlisted baseline", 9, None),
            (5, "no lines", 2, timestamp_at(0)),
        ],
        "zone_grids": [
            (1, "default", -74.273621, 25447.74, -1.68, 36412.67, 4, 4),
            (-2, "very fine", 0.0, 200.0, 0.0, 300.0, 1000, 2000),
            (3, "flat", 5.0, 5.0, 0.0, 1.0, 2, 2),
            (4, "no columns", 0.0, 1.0, 0.0, 1.0, 0, 2),
            (5, None, 0.0, math.nan, 0.0, 1.0, 2, 2),
            (6, "overflow", 0.0, 1e9, 0.0, 1.0, 2, None),
        ],
    }
    for feed in (EMS, FCD):
        tables[f"{feed.name}_history"] = _history(rng, records)
        tables[f"{feed.name}_messages"] = _messages(rng, feed, records)
        tables[f"{feed.name}_trace"] = _trace(rng, feed, records)
    return tables


def _records(rng: Random) -> Iterator[dict]:
    """Yield records for three days of trips, each starting just before midnight.

    The data is skewed: vehicle 7 accounts for a third of all rows.
    """
    for vehicle_id in (7, -5, 0, 1, 2, 3, 4, 10, 11, 12, 13):
        for day in range(3):
            second = day * 86_400 - rng.choice([40, 41, 45])
            lane = rng.choice(LANES)
            (x, y), speed = rng.choice(POSITIONS), 0.0
            for _ in range(200 if vehicle_id == 7 else 40):
                second += rng.choice(GAPS_S if vehicle_id % 2 else GAPS_S[:14])
                x = x + rng.choice([0, 0, 5, 70, -70, 71])
                y = y + rng.choice([0, 0, 0, 40])
                if rng.random() < 0.3:
                    lane = rng.choice(LANES[: rng.choice([3, len(LANES)])])
                    speed = rng.choice(
                        [0.0, 0.0, 0.1, 4.0, 70.0, rng.randrange(160) / 8]
                    )
                position = (
                    rng.choice(OUTLIER_POSITIONS) if rng.random() < 0.03 else (x, y)
                )
                yield {
                    **{name: rng.randrange(-4, 220) / 4 for name in POLLUTANTS},
                    "hc": rng.choice([900.0] + [rng.randrange(40) / 8] * 100),
                    **dict(
                        vehicle_id=vehicle_id,
                        second=second,
                        x=position[0],
                        y=position[1],
                        lane=lane,
                    ),
                    "speed": speed if speed < 5 else rng.randrange(600) / 8,
                    "pos": rng.choice([0.0, 20.0, 20.0, 45.5, 300.0]),
                    "angle": rng.choice([0.0, 90.0, 359.5, -10.0]),
                    "vehicle_type": rng.choice(
                        ["bus", "truck", "truck", "Bus", "", None]
                    ),
                    "emission_class": rng.choice(
                        ["car", "car", "van", "CAR", "it's", "", None]
                    ),
                }


def _history(rng: Random, records: list[dict]) -> list[dict]:
    report_ids, rows = count(-50, 3), []
    for record in records:
        for version in range(rng.choice([1] * 15 + [0, 2, 3])):
            row = {
                **record,
                "report_id": next(report_ids),
                "reported_at": timestamp_at(record["second"]),
            }
            row["arrived_at"] = timestamp_at(
                record["second"] + rng.choice([50] * 9 + [90_000])
            )
            for name, value in row.items():
                if isinstance(value, float) and rng.random() < (
                    0.3 if version else 0.03
                ):
                    row[name] = rng.choice(EDGE_CASE_NUMBERS)
                elif (
                    name in ("vehicle_id", "reported_at", "lane")
                    and rng.random() < 0.02
                ):
                    row[name] = None
            rows += [row] * rng.choice([1] * 20 + [2, 30])
    rng.shuffle(rows)
    return rows


def _generate_line(rng: Random, feed: Feed, time: object, record: dict) -> str:
    fields = {name: record[name] for name in feed.layout if name in record}
    fields["vehicle"] = rng.choice(
        [f"v{record['vehicle_id']}"] * 20 + ["", "V7", "v7 "]
    )
    for name, value in fields.items():
        if isinstance(value, float) and rng.random() < 0.04:
            fields[name] = rng.choice(EDGE_CASE_NUMBER_STRINGS)
    line = make_line(feed, time, **fields)
    truncated = line[: rng.randrange(len(line))]
    suffixed = [
        line + suffix
        for suffix in (";extra", "\r", " \t", ";\xa0\N{IDEOGRAPHIC SPACE}")
    ]
    malformed = [truncated, "", feed.header, str(time), f"{time};;;;;;;;;", *suffixed]
    return rng.choice(malformed) if rng.random() < 0.12 else line


def _messages(rng: Random, feed: Feed, records: list[dict]) -> list[tuple]:
    messages = []
    for record in records:
        second = record["second"] % 86_400 % 400
        time = (
            clock(int(second) - 60)
            if record["vehicle_id"] % 3
            else int(second) * 1000 - 20_000
        )
        if rng.random() < 0.04:
            time = rng.choice(EDGE_CASE_TIME_STRINGS)
        payload = _generate_line(rng, feed, time, record).encode()
        invalid_payloads = [
            None,
            payload + b"\xff",
            b"\xc0\x80" + payload,
            payload + b";\xed\xa0\x80",
        ]
        payload = rng.choice(invalid_payloads) if rng.random() < 0.03 else payload
        for _ in range(rng.choice([1] * 12 + [0, 2, 3])):
            messages.append((second - 60 + rng.choice(DELAYS_S), payload))
    messages.sort(key=lambda message: message[0])
    rows = [
        (2**60 + 3 * n, timestamp_at(second), payload)
        for n, (second, payload) in enumerate(messages)
    ]
    rng.shuffle(rows)
    return rows


def _trace(rng: Random, feed: Feed, records: list[dict]) -> list[tuple]:
    rows = [
        (50, 1, 1, feed.header),
        (51, 1, 2, make_line(feed, 1)),
        (51, 2, 2, make_line(feed, 2)),
    ]
    for file_id, recording_id in enumerate([1, 1, 2, -3, 4, 9]):
        line_numbers = count(1, rng.choice([1, 20_000]))
        for step, record in enumerate(rng.sample(records, 120)):
            edge_case_times = [
                f"{step}.001",
                f"{step}.4",
                f"-{step}.0005",
                rng.choice(EDGE_CASE_NUMBER_STRINGS),
            ]
            time = rng.choice([step // 2] * 8 + edge_case_times)
            rows.append(
                (
                    file_id,
                    next(line_numbers),
                    recording_id,
                    _generate_line(rng, feed, time, record),
                )
            )
    rng.shuffle(rows)
    return rows
