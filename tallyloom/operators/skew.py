"""Detect data skew: keys too large for one task, or that together dominate a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.session import get_shuffle_partitions
from tallyloom.sources.workspace import materialize

# Sampling fraction for estimating key frequencies, and the minimum sample count of a hot key.
# Both affect only how work is distributed, never which rows are processed.
PROBE_FRACTION = 0.01
MIN_SAMPLE_OCCURRENCES = 5
# Salts are hash-partitioned, so several per partition are needed to balance the load.
SALTS_PER_PARTITION = 8
# Top keys are processed in a separate pass, which is only worthwhile if they cover enough rows.
MIN_TOP_KEYS_SHARE = 0.2


def find_hot_keys(df: DataFrame, key: str) -> DataFrame | None:
    """Return the frequent values of ``key``, including null, or ``None`` if there are none.

    ``_salts`` is the number of salt buckets to split a key's rows into. The number of hot keys
    is bounded by the total salt count, so the result can safely carry a broadcast hint.
    """
    spark = df.sparkSession
    total_salts = SALTS_PER_PARTITION * get_shuffle_partitions(spark)
    counts = df.select(key).sample(PROBE_FRACTION, seed=0).groupBy(key).count()
    share = F.col("count") / counts.agg(F.sum("count")).scalar()
    hot_keys = (
        counts.filter(F.col("count") >= MIN_SAMPLE_OCCURRENCES)
        .select(key, F.floor(share * total_salts).cast("int").alias("_salts"))
        .filter(F.col("_salts") > 1)
    )
    collected = hot_keys.toArrow()
    return (
        F.broadcast(spark.createDataFrame(collected, hot_keys.schema))
        if collected.num_rows
        else None
    )


def sample_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Materialize a sample of ``keys``, so that several frequency estimates share one scan."""
    return materialize(df.select(*keys).sample(PROBE_FRACTION, seed=0))


def find_top_keys(sample: DataFrame, key: str, limit: int) -> DataFrame | None:
    """Return a sample's most frequent ``key`` values, or ``None`` if they cover too few rows.

    The result has at most ``limit`` rows regardless of table size, and carries a broadcast hint.
    """
    repeated_keys = (
        sample.select(key).dropna().groupBy(key).count().filter(F.col("count") > 1)
    )
    top_keys = repeated_keys.orderBy(F.desc("count"), key).limit(limit).toArrow()
    if sum(top_keys["count"].to_pylist()) <= MIN_TOP_KEYS_SHARE * sample.count():
        return None
    return F.broadcast(
        sample.sparkSession.createDataFrame(top_keys, repeated_keys.schema).select(key)
    )
