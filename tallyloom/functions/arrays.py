"""Row-level helpers for array columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.numeric import ColumnOrName, safe_divide


def evaluate_once(value: Column) -> Column:
    """Ensure that an expensive expression is evaluated only once per row.

    Spark inlines ordinary expressions into downstream filters and array lambdas, which then
    re-evaluate them for every element. Generator output is never inlined.
    """
    return F.explode(F.array(value))


def integer_array(values: Iterable[int]) -> Column:
    """Build a bigint array literal in a single call, regardless of its length."""
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")


def array_sum(values: ColumnOrName) -> Column:
    """Return the sum of an array of non-null numbers as a double."""
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def array_mean(values: ColumnOrName) -> Column:
    """Return the mean of an array of non-null numbers, or null if it is empty."""
    return safe_divide(array_sum(values), F.size(values))


def array_stddev(values: ColumnOrName, mean: Column) -> Column:
    """Return the sample standard deviation of non-null numbers, given their ``mean``.

    The result is null if the array has fewer than two elements.
    """
    sum_of_squares = array_sum(F.transform(values, lambda value: (value - mean) ** 2))
    return F.when(F.size(values) > 1, F.sqrt(sum_of_squares / (F.size(values) - 1)))


def dot_product(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the dot product of two arrays of equal length."""
    return array_sum(F.zip_with(left, right, lambda x, y: x * y))


def array_top_n(scores: ColumnOrName, n: int) -> Column:
    """Return the top ``n`` scores as structs with ``index`` and ``score``; ties sort by index."""
    entries = F.transform(
        scores,
        lambda score, index: F.struct(
            (-score).alias("order"), index.alias("index"), score.alias("score")
        ),
    )
    return F.slice(F.sort_array(entries), 1, n)


def array_mode(values: ColumnOrName) -> Column:
    """Return the mode of a short array, breaking ties by first occurrence, or null if empty."""
    n_unequal = F.transform(values, lambda value: F.size(F.array_remove(values, value)))
    return F.get(
        values, F.array_position(n_unequal, F.array_min(n_unequal)).cast("int") - 1
    )
