"""An append-only Parquet table with exactly-once writes per batch ID."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbflow.sources.location import Location, CreatedPaths


class BatchLog:
    """A table with one ``batch=<id>`` directory per batch, readable by any Parquet reader.

    Each batch is staged under a hidden name and then renamed, so readers never see partial writes.
    A batch replayed after a stream restart is detected by its existing directory. If ``keep`` is
    set, a writer retains only its last ``keep`` batches. It never deletes other writers' batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keep: int | None = None,
    ) -> None:
        self._spark = spark
        self._root = Location(spark, path)
        self._schema = schema
        self._keep = keep
        self._own_batches: list[CreatedPaths] = []

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless it already exists, and return its stored rows."""
        batch_name = f"batch={batch_id:012d}"
        if (self._root / batch_name).exists():
            # A stateful stream commits its state only if the batch is computed.
            df.write.format("noop").mode("append").save()
        else:
            self._retire_before(self._root.add_table(batch_name, df))
        return self._read(self._root / batch_name)

    def read(self) -> DataFrame:
        """Read all batches."""
        return self._read(self._root) if self._root.exists() else self._read()

    def latest(self) -> DataFrame:
        """Read the latest batch, or return an empty DataFrame if there are no batches."""
        return next(self.newest_first(), None) or self._read()

    def newest_first(self) -> Iterator[DataFrame]:
        """Yield one DataFrame per batch, from newest to oldest."""
        for batch_name in reversed(self._root.names()):
            yield self._read(self._root / batch_name)

    def _retire_before(self, new_batch_dir: CreatedPaths) -> None:
        if self._keep is not None:
            self._own_batches.append(new_batch_dir)
            while len(self._own_batches) > self._keep:
                self._own_batches.pop(0).remove()

    def _read(self, *directories: Location) -> DataFrame:
        reader = self._spark.read.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(directory.path for directory in directories))
