"""Wrap user-supplied Python functions as Spark UDFs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyloom.functions.numeric import ColumnOrName


@dataclass(frozen=True)
class Calculation:
    """A single-argument UDF with a declared return type. Null inputs return null.

    ``on_batch`` is an optional vectorised implementation over an Arrow array, which is much faster
    than calling ``on_value`` for each row. All variants transfer data as Arrow batches.
    """

    on_value: Callable
    result_type: str
    on_batch: Callable | None = None

    def register(self, spark: SparkSession, name: str) -> None:
        """Register the UDF as ``name`` for use in Spark SQL."""
        spark.udf.register(name, self._per_value())

    def apply(self, column: ColumnOrName) -> Column:
        """Apply the UDF to a column without registering it."""
        return self._per_value()(column)

    def apply_to_batches(self, column: ColumnOrName) -> Column:
        """Apply the vectorised UDF if there is one, otherwise the row-at-a-time UDF."""
        if self.on_batch is None:
            return self.apply(column)
        on_batch = self.on_batch
        arrow_type = to_arrow_type(DataType.fromDDL(self.result_type))
        batch_udf = F.arrow_udf(
            lambda values: on_batch(values).cast(arrow_type), self.result_type
        )
        return batch_udf(column)

    def _per_value(self):
        on_value = self.on_value
        return F.udf(
            lambda value: None if value is None else on_value(value),
            self.result_type,
            useArrow=True,
        )


def call_registered_udf(spark: SparkSession, name: str, arg_expr: str) -> Column:
    """Call a registered UDF on the SQL expression ``arg_expr``."""
    if not spark.catalog.functionExists(name):
        raise LookupError(f"No calculation is registered under the name {name!r}")
    return F.expr(f"{name}({arg_expr})")
