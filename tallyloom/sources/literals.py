"""Create DataFrames from in-memory Python values."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as labels or model coefficients.

    Passing the data as Arrow gives Spark size statistics and avoids a Python worker on read.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_single_column_table(
    spark: SparkSession, values: Iterable, column_ddl: str
) -> DataFrame:
    """Create a small DataFrame with one column defined in DDL, e.g. ``segment string``."""
    return create_small_table(spark, [(value,) for value in values], column_ddl)
