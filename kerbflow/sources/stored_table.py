"""A partitioned Parquet table with atomic partition overwrites.

An in-place overwrite deletes the old files before moving in the new ones. A merge that fails
between those steps loses data permanently, and a partition that becomes empty is never cleared.
Instead, each write goes to a new directory under ``data``, and a versioned commit file under
``commits`` then maps each partition to its directory. Concurrent writers are not supported.

A writer deletes its own files once they are two versions old, giving readers a grace period of one
more write to finish. Stale directories from earlier runs are listed by ``superseded``.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr
from pyspark.sql.types import StructType

from kerbflow.sources.location import Location, CreatedPaths


class StoredTable:
    """A handle to an existing table. Use :meth:`create` to create a new one.

    A partition is named by its values, such as ``2024-03-05/7`` for a date and an hour. Partition
    arguments also accept a prefix: ``2024-03-05`` selects all partitions for that date.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._data = Location(spark, path) / "data"
        self._commits = Location(spark, path) / "commits"
        self._own_commits: list[CreatedPaths] = []
        self._own_folders: dict[str, CreatedPaths] = {}
        self._version = -1
        self._current()

    @classmethod
    def create(
        cls, spark: SparkSession, path: str, schema: StructType, *partition_by: str
    ) -> "StoredTable":
        """Open the table at ``path``, creating an empty one if it does not exist.

        Each level of ``partition_by`` is a SQL expression returning a date, number or single word.
        """
        commits_dir = Location(spark, path) / "commits"
        if not commits_dir.names():
            state = dict(
                schema=schema.jsonValue(), by=partition_by, partitions={}, notes={}
            )
            commits_dir.add_text_file(_commit_file_name(0), json.dumps(state))
        return cls(spark, path)

    @property
    def notes(self) -> dict[str, Any]:
        """Metadata stored with the latest commit, such as the writer's source read position."""
        return self._current()["notes"]

    @property
    def partitions(self) -> set[str]:
        """The names of all non-empty partitions."""
        return set(self._current()["partitions"])

    @property
    def partition_name(self) -> Column:
        """A column expression for each row's partition name."""
        return concat_ws("/", *self._levels.values())

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to the given partitions."""
        state = self._current()
        paths = [
            (self._data / directory).path
            for name, directory in state["partitions"].items()
            if partitions is None or _is_in_partitions(name, partitions)
        ]
        reader = self._spark.read.schema(StructType.fromJson(state["schema"]))
        return reader.option("recursiveFileLookup", True).parquet(*paths)

    def partitions_of(
        self, rows: DataFrame, agg_expr: str = "count(*)", per: Sequence[Column] = ()
    ) -> dict[str | tuple, Any]:
        """Map each partition in ``rows`` to the SQL aggregate ``agg_expr`` over its rows.

        If ``per`` is given, also group by those columns and use ``(*values, partition)`` as keys.
        """
        agg_rows = rows.groupBy(*per, self.partition_name).agg(expr(agg_expr)).collect()
        return {(row[:-1] if per else row[0]): row[-1] for row in agg_rows}

    def replace(
        self,
        rows: DataFrame,
        clear: Collection[str] = (),
        *,
        whole: bool = False,
        **notes: Any,
    ) -> set[str]:
        """Overwrite the partitions present in ``rows`` and return their names.

        Partitions in ``clear`` are dropped if they receive no rows. With ``whole``, so are those
        that share a top-level value with a written partition. All others are unchanged.
        """
        write_id = uuid.uuid4().hex
        partition_cols = self._levels
        write_dir = self._data.write_table(
            write_id, rows.withColumns(partition_cols), *partition_cols
        )
        written_partitions = {
            _parse_partition_name(path): f"{write_id}/{path}"
            for path in _list_paths_at_depth(write_dir, len(partition_cols))
        }
        created_dirs = {
            path
            for directory in written_partitions.values()
            for path in _iter_path_and_parents(directory)
        } - {write_id}
        self._own_folders |= {write_id: write_dir} | {
            path: write_dir / path.partition("/")[2] for path in created_dirs
        }

        clear = {
            *clear,
            *(name.partition("/")[0] for name in written_partitions if whole),
        }
        state = self._current()
        old_partitions = state["partitions"]
        new_partitions = {
            name: old_partitions[name]
            for name in old_partitions
            if not _is_in_partitions(name, clear)
        } | written_partitions
        commit_json = json.dumps(state | {"partitions": new_partitions, "notes": notes})
        self._own_commits.append(
            self._commits.add_text_file(
                _commit_file_name(self._version + 1), commit_json
            )
        )
        self._retire_all_but([*old_partitions.values(), *new_partitions.values()])
        return set(written_partitions)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        **notes: Any,
    ) -> None:
        """Rewrite the affected partitions with ``merge_fn(existing_df, changes_df)``.

        Partitions with no rows in ``changes_df`` are neither read nor written.
        """
        if not self.partitions:
            self.replace(merge_fn(self.read().limit(0), changes_df), **notes)
        elif affected_partitions := self.partitions_of(changes_df):
            self.replace(
                merge_fn(self.read(affected_partitions), changes_df),
                affected_partitions,
                **notes,
            )

    def superseded(self) -> list[str]:
        """List stale data directories for a retention job to delete between writes."""
        active_dirs = set(self._current()["partitions"].values())
        all_dirs = _list_paths_at_depth(self._data, 1 + len(self._levels))
        return [
            (self._data / directory).path
            for directory in all_dirs
            if directory not in active_dirs
        ]

    @property
    def _levels(self) -> dict[str, Column]:
        partition_by = self._state["by"]
        return {
            "sub" * depth + "partition": expr(f"cast({expression} AS string)")
            for depth, expression in enumerate(
                [partition_by] if isinstance(partition_by, str) else partition_by
            )
        }

    def _retire_all_but(self, retained_dirs: list[str]) -> None:
        retained_paths = {
            path
            for directory in retained_dirs
            for path in _iter_path_and_parents(directory)
        }
        for directory in self._own_folders.keys() - retained_paths:
            self._own_folders.pop(directory).remove()
        while len(self._own_commits) > 2:
            self._own_commits.pop(0).remove()

    def _current(self) -> dict[str, Any]:
        if not (commit_files := self._commits.names()):
            raise FileNotFoundError(
                f"no stored table has commits at {self._commits.path}"
            )
        if (version := int(commit_files[-1].removesuffix(".json"))) != self._version:
            self._state = json.loads((self._commits / commit_files[-1]).read_text())
            self._version = version
        return self._state


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"


def _list_paths_at_depth(directory: Location, depth: int) -> list[str]:
    """List the relative paths of entries exactly ``depth`` levels below ``directory``."""
    names = directory.names()
    if depth == 1:
        return names
    return [
        f"{name}/{path}"
        for name in names
        for path in _list_paths_at_depth(directory / name, depth - 1)
    ]


def _parse_partition_name(path: str) -> str:
    return "/".join(segment.partition("=")[2] for segment in path.split("/"))


def _iter_path_and_parents(path: str) -> Iterator[str]:
    while path:
        yield path
        path = path.rpartition("/")[0]


def _is_in_partitions(name: str, partitions: Collection[str]) -> bool:
    return any(prefix in partitions for prefix in _iter_path_and_parents(name))
