"""Versioned Parquet tables with atomic overwrites.

Overwriting a directory in place loses the table if the job fails mid-write, and Spark can't
overwrite a path it is reading from. Each version is therefore written to a new directory and
becomes visible only once its commit marker exists. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources import filesystem
from tallyloom.sources.literals import create_small_table

_COMMIT_MARKER = "_COMMITTED"
_UNPARTITIONED = ""


class SnapshotTable:
    """A Parquet table stored as numbered versions.

    With ``partition_by``, a version overwrites only the partitions it contains. The partition
    column is required on write but appears only in directory names, not in ``schema``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._partition_by = partition_by
        self._written: dict[str, filesystem.OwnedFolder] = {}

    def version(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return _latest_version_number(self._committed())

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version() >= 0

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read all or selected partitions of the current snapshot; empty before the first write."""
        current = self._current(self._committed())
        if partitions is not None:
            requested = {f"{self._partition_by}={value}" for value in partitions}
            current = {
                name: version for name, version in current.items() if name in requested
            }
        if not current:
            return create_small_table(self._spark, [], self._schema)
        paths = [
            filesystem.join(self._path, version, name)
            for name, version in current.items()
        ]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def write(self, df: DataFrame, version: int | None = None) -> None:
        """Commit the DataFrame as ``version``, which defaults to the next version number.

        Versions at or below the latest committed one are skipped, so passing a streaming
        batch ID makes replays idempotent.
        """
        committed = self._committed()
        new_version = (
            _latest_version_number(committed) + 1 if version is None else version
        )
        if new_version <= _latest_version_number(committed):
            return
        dir_name = f"{new_version:012d}-{uuid.uuid4().hex}"
        folder = filesystem.OwnedFolder(
            self._spark, filesystem.join(self._path, dir_name)
        )
        self._written[dir_name] = folder
        df.write.parquet(folder.path, mode="append", partitionBy=self._partition_by)
        filesystem.write_text(
            self._spark, filesystem.join(folder.path, _COMMIT_MARKER), ""
        )
        self._remove_own_versions(keep={dir_name, *self._current(committed).values()})

    def _remove_own_versions(self, keep: set[str]) -> None:
        """Delete versions this instance wrote, except ``keep``, which readers may still need."""
        for dir_name in self._written.keys() - keep:
            self._written.pop(dir_name).remove()

    def _committed(self) -> list[str]:
        markers = filesystem.glob(
            self._spark, filesystem.join(self._path, "*", _COMMIT_MARKER)
        )
        return [marker.split("/")[-2] for marker in markers]

    def _current(self, committed: list[str]) -> dict[str, str]:
        """Map each partition to the latest committed version that contains it."""
        if self._partition_by is None or not committed:
            return {_UNPARTITIONED: version for version in committed[-1:]}
        pattern = filesystem.join(self._path, "*", f"{self._partition_by}=*")
        matches = (
            path.split("/")[-2:] for path in filesystem.glob(self._spark, pattern)
        )
        committed_set = set(committed)
        return {
            partition: version
            for version, partition in matches
            if version in committed_set
        }


def _latest_version_number(committed: list[str]) -> int:
    return int(committed[-1].split("-")[0]) if committed else -1
