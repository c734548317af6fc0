"""Helpers for running vectorised Python inside Spark tasks with bounded memory."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbflow.llm.ragged import slice_by_budget
from kerbflow.session import default_settings, task_count
from kerbflow.sources.scratch import Scratch

# Sized so that arrays with one entry per character fit in the CPU cache.
CHUNK_BYTES = 1 << 17
_OUTPUT_BATCH_BYTES = 1 << 21
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = dict[str, object]


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the sanitized text, to avoid conflicts with other columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def row_key() -> Column:
    """Build a key that identifies documents even when ids are null or duplicated.

    Duplicate rows share a key. Keys sort by id, with nulls last.
    """
    doc_id = col("doc_id").cast("long")
    text_hash = xxhash64(sanitize_text()).alias("text_hash")
    return F.struct(doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"), text_hash)


def uniform_hash(*columns: str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2.0**53


def with_struct_fields(df: DataFrame, struct: Column, *field_names: str) -> DataFrame:
    """Add fields of a struct as columns, computing the struct once."""
    temp_column = field_names[0]
    fields = {name: col(temp_column)[name] for name in field_names}
    return df.withColumn(temp_column, struct).withColumns(fields)


def materialize(df: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Write ``df`` to shared scratch storage, read it back, and clean up its shuffle files.

    The table has the lifetime of ``scratch``, or of the application if none is given.
    """
    with default_settings(df.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true"}):
        return (scratch or Scratch(df.sparkSession)).store(df)


def chunk_slices(values: pa.Array, chunk_size: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of a string, binary or list array of about ``chunk_size`` bytes or elements."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return slice_by_budget(length_func(values).fill_null(0).to_numpy() + 1, chunk_size)


def chunked_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_size: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create a single-column Arrow UDF that applies ``func`` to one bounded chunk at a time."""

    def apply_to_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_slices(batch, chunk_size):
                yield func(batch[chunk])

    return arrow_udf(apply_to_chunks, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dicts of columns, coalescing small batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_buffered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for columns in func(batches):
            buffer.append(pa.RecordBatch.from_pydict(columns, arrow_schema))
            buffered_bytes += buffer[-1].get_total_buffer_size() + 1024
            if buffered_bytes >= _OUTPUT_BATCH_BYTES:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    return df.mapInArrow(apply_buffered, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group of rows. Keys must be integers and groups bounded in size.

    Unlike ``applyInArrow``, this sends many small groups to Python in one batch.
    """

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_values = np.column_stack([batch[name].to_numpy() for name in keys])
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield key_values[start].tolist(), batch[start:end]

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, parts in groupby(split_by_key(batches), itemgetter(0)):
            yield from func(pa.concat_batches([part for _, part in parts]))

    # Set the partition count explicitly: Spark sizes tasks by bytes, but Python time per group
    # matters more here.
    partitioned = df.repartition(task_count(df.sparkSession), *keys)
    return map_batches(partitioned.sortWithinPartitions(*keys), apply_to_groups, schema)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size together with its code.

    Each Python worker loads it once and reuses it across tasks, along with any memoised results.
    """
    return spark.sparkContext.broadcast(_PickledByValue(model))


class _PickledByValue:
    def __init__(self, model: object) -> None:
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
