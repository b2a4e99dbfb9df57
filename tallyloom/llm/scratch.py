"""Operator-scoped temporary tables, written to shared storage so they survive executor loss."""

import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from tallyloom.session import changed_settings
from tallyloom.sources import filesystem
from tallyloom.sources.workspace import get_checkpoint_dir

# Rows can be megabytes in size, so keep row groups small and check their size frequently.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "256",
}


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which each action deletes its shuffle files on completion."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return changed_settings(spark, {config_key: "true"})


def materialize_compressed(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new compressed Parquet table and read it back."""
    with eager_shuffle_cleanup(df.sparkSession):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """A temporary directory for intermediate tables, deleted when the ``with`` block exits.

    Any result returned from the block must therefore be materialized first.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        path = filesystem.join(
            get_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}"
        )
        self._folder = filesystem.OwnedFolder(spark, path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write a DataFrame to the named temporary table and read it back."""
        return materialize_compressed(df, filesystem.join(self._folder.path, name))
