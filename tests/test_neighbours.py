"""Tests for the neighbour join code paths that only large tables use by default."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tallyloom.operators.sizing import fits_broadcast
from tallyloom.sources.workspace import materialize
from tests.support import rows


def test_fits_broadcast_handles_extremely_large_size_estimate(spark):
    df = spark.range(1)
    for _ in range(7):
        scaled_dfs = [
            df.select((F.col("id") * factor).alias("id")) for factor in (2, 3, 4)
        ]
        df = materialize(
            df.join(scaled_dfs[0], "id")
            .join(scaled_dfs[1], "id")
            .join(scaled_dfs[2], "id")
        )
    assert not fits_broadcast(df)
