"""Helpers for building small test inputs and comparing results."""

import math
from collections import defaultdict, namedtuple
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbflow.catalog import with_shared_ctes
from kerbflow.sources.feeds import EMS, FCD, Feed
from kerbflow.sources.tables import MESSAGE_SCHEMA, SCHEMAS, table_path

START = datetime(2024, 1, 1, tzinfo=UTC)


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after 2024-01-01 00:00:00 UTC."""
    return START + timedelta(seconds=seconds)


def clock(seconds: int) -> str:
    """Format `timestamp_at(seconds)` as it appears in a message payload."""
    return f"{timestamp_at(seconds):%Y-%m-%d %H:%M:%S}"


def make_line(feed: Feed, time: object, **fields: object) -> str:
    """Build a semicolon-delimited feed line. Unspecified fields default to 1."""
    assert fields.keys() <= set(feed.layout)
    return ";".join(str({"time": time, **fields}.get(name, 1)) for name in feed.layout)


def ems(time: object, **fields: object) -> str:
    """Build a line for the emissions (EMS) feed."""
    return make_line(EMS, time, **fields)


def fcd(time: object, **fields: object) -> str:
    """Build a line for the position (FCD) feed."""
    return make_line(FCD, time, **fields)


def make_arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with nulls."""
    fields = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(fields.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, fields)


def make_df(schema: str, rows: Iterable[Sequence | dict]) -> DataFrame:
    """Build a DataFrame from tuples or dicts, filling missing columns with nulls."""
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows))


def make_messages(*payloads: str | bytes | None) -> DataFrame:
    """Build a DataFrame of messages with ids starting at 0, arriving one second apart."""
    return make_df(
        MESSAGE_SCHEMA,
        [(n, timestamp_at(n), payload) for n, payload in enumerate(payloads)],
    )


def history(feed: Feed, *records: dict) -> DataFrame:
    """Build a history DataFrame with sequential report ids.

    Records share a default vehicle id and arrival time unless they override them.
    """
    defaults = {"vehicle_id": 1, "arrived_at": START}
    history_rows = [
        {"report_id": n, **defaults, **record} for n, record in enumerate(records)
    ]
    return make_df(SCHEMAS[f"{feed.name}_history"], history_rows)


def write_tables(data_dir: Path, tables: dict[str, list]) -> str:
    """Write all tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        table = make_arrow_table(schema, tables.get(name, []))
        pq.write_table(table, table_path(str(data_dir), name), row_group_size=500)
    return str(data_dir)


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as named tuples, with timestamps in UTC."""
    table = _with_timezone(
        result.toArrow() if isinstance(result, DataFrame) else result
    )
    row = namedtuple("Row", table.schema.names, rename=True)
    return [
        row(*values)
        for values in zip(*(column.to_pylist() for column in table.columns))
    ]


def group_by_key(items: Iterable, key: Callable) -> dict[object, list]:
    """Group items into lists by the result of the key function."""
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def select(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query with the shared CTEs in scope and return its rows."""
    return rows(connect_duckdb(data_dir).sql(with_shared_ctes(query)).to_arrow_table())


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    return connection


def assert_same_tables(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point error."""
    assert _with_timezone(actual).schema == _with_timezone(expected).schema
    assert_same_rows(rows(actual), rows(expected))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match, ignoring order and floating-point error."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _with_timezone(table: pa.Table) -> pa.Table:
    utc_type = pa.timestamp("us", "UTC")
    types = [
        utc_type if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.schema.names, types)))


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
