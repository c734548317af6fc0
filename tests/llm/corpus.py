"""Small test corpora and pure-Python reference implementations. All texts are synthetic."""

import re
from collections import Counter
from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from kerbflow.llm.queries import get_query_sql
from kerbflow.sources.tables import table_path
from tests.support import assert_same_tables, make_df, rows

# Column names the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = (
    "block copies decoded ids key label lang_pred n_tokens path pre_token row score secrets set_id"
).split()


def random_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate a reproducible text of ``num_words`` random words."""
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


LONG_TEXT = random_text(0, 60_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "?!"),
    (5, "One"),
    (None, "a text without an id, which is kept all the same"),
    (None, None),
    (6, "a row that is there twice, word for word"),
    (6, "a row that is there twice, word for word"),
    (7, "one of two texts under the same id"),
    (7, "Größe, naïveté, 世界 and 😀 under\r\nthe same id \0"),
    (-8, LONG_TEXT),
]


def make_documents(input_rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (ID, text) rows, with extra columns to expose name conflicts."""
    extra_cols = {name: lit("theirs") for name in [*CONFLICTING_COLUMNS, "with.dot"]}
    return (
        make_df("doc_id bigint, text string", input_rows)
        .coalesce(3)
        .withColumns(extra_cols)
    )


def words(text: str | None) -> list[str]:
    """Tokenize text into lowercase words. Assumes the text has no combining marks."""
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(text: str | None) -> set:
    """Return the set of five-word shingles in a text."""
    tokens = words(text)
    return {
        tuple(tokens[start : start + 5]) or text or ""
        for start in range(max(len(tokens) - 4, 1))
    }


def to_multiset(result: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset, for comparisons that ignore order but count duplicates."""
    result_rows = rows(result) if isinstance(result, DataFrame) else result
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row)
        for row in result_rows
    )


def table(data_dir: str, name: str) -> list[tuple]:
    """Read all rows of a generated table."""
    return rows(pq.read_table(table_path(data_dir, name)))


def assert_agrees_with_sql(spark, data_dir: str, query) -> None:
    """Assert that a query and its reference SQL in DuckDB return the same non-empty result."""
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.register(name, pq.read_table(table_path(data_dir, name)))
    expected = connection.sql(get_query_sql(query)).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_tables(query(spark, data_dir).toArrow(), expected)
