"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. This module uses a
distributed sort of the value counts and selects only the values at the required ranks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.ranking import running_totals


def rank_value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Prepare per-group value counts (column ``n``) for :func:`quantile`.

    Adds ``at_most``, the group's cumulative count up to and including each value, and
    ``population``, its total count. Rows with a null value are kept but excluded from both counts.
    """
    counts_df = df.withColumn(
        "_known", F.when(F.isnotnull(value_col), F.col("n")).otherwise(0)
    )
    ranked_df = running_totals(counts_df, keys, [value_col], {"at_most": "_known"})
    return ranked_df.withColumnRenamed("at_most_final", "population").drop("_known")


def quantile(value_col: str, probability: float) -> Column:
    """Aggregate a group's ranked value counts into a linearly interpolated quantile."""

    def value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("at_most") > rank, F.col(value_col).cast("double")))

    rank = (F.col("population") - 1) * probability
    lower = value_at(F.floor(rank))
    upper = value_at(F.ceil(rank))
    return lower + (upper - lower) * F.max(rank - F.floor(rank))
