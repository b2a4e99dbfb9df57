"""Broadcast and repartitioning decisions based on Spark's file-based size estimates."""

import math

from pyspark.sql import DataFrame

# Per-row overhead that Spark adds to the column sizes in its estimates.
_ROW_OVERHEAD_BYTES = 8


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame is within the session's broadcast join threshold."""
    return (
        _estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def max_broadcast_rows(df: DataFrame) -> int:
    """Return how many rows with this schema fit within the session's broadcast join threshold."""
    row_bytes = _ROW_OVERHEAD_BYTES + df._jdf.schema().defaultSize()
    return max(0, df.sparkSession._jconf.autoBroadcastJoinThreshold() // row_bytes)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the data might otherwise be read by a single task.

    Use this before expensive text processing.
    """
    spark = df.sparkSession
    if _estimate_size_bytes(df) > spark._jconf.filesMaxPartitionBytes():
        return df
    return df.repartition(spark.sparkContext.defaultParallelism)


def _estimate_size_bytes(df: DataFrame) -> float:
    statistics = df._jdf.queryExecution().optimizedPlan().stats()
    try:
        return int(str(statistics.sizeInBytes()))
    except ValueError:
        # Estimates multiply with every join and can exceed Python's str-to-int digit limit.
        return math.inf
