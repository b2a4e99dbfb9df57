"""Pairwise Pearson correlations between DataFrame columns."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numeric import clip, safe_divide

_SUM_COLUMNS = ("n", "sum_a", "sum_b", "squares_a", "squares_b", "products")
_LOWS = ("low_a", "low_b")
_HIGHS = ("high_a", "high_b")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n`` and ``correlation`` per ordered column pair, excluding nulls and NaNs pairwise.

    Hundreds of ``corr`` aggregates would overwhelm code generation, and each fails on a constant
    column. Instead, each task computes partial sums with a few matrix products, and Spark merges
    them. The columns are centred first for numerical stability.
    """
    values = [F.nanvl(name, F.lit(None)) for name in columns]
    means = df.agg(*[F.zeroifnull(F.avg(value)) for value in values]).first()
    centred_df = df.select(*[value - mean for value, mean in zip(values, means)]).toDF(
        *columns
    )
    stats_ddl = ", ".join(f"{name} double" for name in (*_SUM_COLUMNS, *_LOWS, *_HIGHS))
    schema = f"column_a string, column_b string, {stats_ddl}"
    pair_stats_df = (
        centred_df.mapInArrow(_make_pair_aggregator(list(columns)), schema)
        .groupBy("column_a", "column_b")
        .agg(
            *[F.sum(name).alias(name) for name in _SUM_COLUMNS],
            *[F.min(name).alias(name) for name in _LOWS],
            *[F.max(name).alias(name) for name in _HIGHS],
        )
    )

    def moment(products_col: str, left_sum_col: str, right_sum_col: str):
        return F.col(products_col) - safe_divide(
            F.col(left_sum_col) * F.col(right_sum_col), "n"
        )

    denom = F.sqrt(
        moment("squares_a", "sum_a", "sum_a") * moment("squares_b", "sum_b", "sum_b")
    )
    correlation = clip(safe_divide(moment("products", "sum_a", "sum_b"), denom), -1, 1)
    both_vary = (F.col("low_a") < F.col("high_a")) & (F.col("low_b") < F.col("high_b"))
    return pair_stats_df.select(
        "column_a",
        "column_b",
        F.col("n").cast("bigint"),
        F.when(both_vary, correlation).alias("correlation"),
    )


def _make_pair_aggregator(columns: list[str]):
    """Build a function that aggregates a partition into sums, minima and maxima per column pair."""
    n_cols = len(columns)

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Entry [a, b] describes column a over the rows where b is also non-null.
        n, sums, squares, products = np.zeros((4, n_cols, n_cols))
        mins = np.full((n_cols, n_cols), np.inf)
        maxs = np.full((n_cols, n_cols), -np.inf)
        for batch in batches:
            values = np.stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            is_valid = ~np.isnan(values)
            mask = is_valid.astype(float)
            zero_filled = np.where(is_valid, values, 0.0)
            n += mask @ mask.T
            sums += zero_filled @ mask.T
            squares += (zero_filled * zero_filled) @ mask.T
            products += zero_filled @ zero_filled.T
            # Min and max are only used to detect constant columns, so skip pairs known to vary.
            for b in np.flatnonzero((mins >= maxs).any(axis=0)):
                subset = values[:, is_valid[b]]
                mins[:, b] = np.fmin(
                    mins[:, b], np.fmin.reduce(subset, axis=1, initial=np.inf)
                )
                maxs[:, b] = np.fmax(
                    maxs[:, b], np.fmax.reduce(subset, axis=1, initial=-np.inf)
                )
        matrices = (
            n,
            sums,
            sums.T,
            squares,
            squares.T,
            products,
            mins,
            mins.T,
            maxs,
            maxs.T,
        )
        yield pa.record_batch(
            [
                np.repeat(columns, n_cols),
                np.tile(columns, n_cols),
                *map(np.ravel, matrices),
            ],
            ["column_a", "column_b", *_SUM_COLUMNS, *_LOWS, *_HIGHS],
        )

    return reduce_batches
