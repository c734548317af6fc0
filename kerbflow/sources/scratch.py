"""Intermediate results stored in the shared checkpoint directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kerbflow.session import is_local
from kerbflow.sources.location import CreatedPaths

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kerbflow-"))
    return sc.getCheckpointDir()


class Scratch(CreatedPaths):
    """A temporary directory under the checkpoint directory.

    It is deleted when the application ends or, if used as a context manager, when the block exits.
    """

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(
            spark, f"{get_checkpoint_dir(spark)}/kerbflow-{uuid.uuid4().hex}"
        )
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the directory immediately."""
        super().remove()
        self._files.cancelDeleteOnExit(self._path)

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to this directory as Parquet and read them back."""
        path = (self / uuid.uuid4().hex).path
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and return a DataFrame backed by a temporary Parquet table.

    This truncates the lineage and gives the planner accurate size statistics, so a join broadcasts
    the result if it fits under the session's broadcast threshold and shuffles it otherwise.
    """
    return Scratch(rows.sparkSession).store(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions in the block, and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
