"""Null-safe arithmetic that avoids ANSI mode errors and rounds exact halves correctly."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

PLAIN_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_PRE_ROUND_SCALE = 10


def as_column(value: ColumnOrName) -> Column:
    """Return ``value`` as a Column, treating a string as a column name."""
    return F.col(value) if isinstance(value, str) else value


def safe_divide(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int | None = None
) -> Column:
    """Divide, returning null for a zero denominator and rounding half up if ``scale`` is given.

    Dividing once, as the last step, keeps a quotient such as 2.345 on its rounding boundary.
    """
    quotient = F.try_divide(as_column(numerator).cast("double"), denominator)
    return quotient if scale is None else F.round(quotient, scale)


def percent(
    part: ColumnOrName, total: ColumnOrName, scale: int | None = None
) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return safe_divide(as_column(part) * 100.0, total, scale)


def round_stable(value: Column, scale: int) -> Column:
    """Round half up after removing accumulated floating-point error."""
    return F.round(F.round(value, _PRE_ROUND_SCALE), scale)


def clip(
    value: ColumnOrName, low: float | None = None, high: float | None = None
) -> Column:
    """Clip a value to the given bounds. Unlike ``greatest`` and ``least``, this preserves nulls."""
    value = as_column(value)
    clipped = value if low is None else F.greatest(value, F.lit(low))
    clipped = clipped if high is None else F.least(clipped, F.lit(high))
    return F.when(value.isNotNull(), clipped)


def is_finite(value: ColumnOrName) -> Column:
    """Return whether a number is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < math.inf


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the true conditions in each row, treating null as false."""
    return reduce(
        operator.add, (cond.eqNullSafe(True).cast("int") for cond in conditions)
    )


def parse_plain_decimal(text: ColumnOrName) -> Column:
    """Parse text like ``-12.50`` as a double; other formats (``1,024``, ``1e3``) return null."""
    text = as_column(text)
    return F.when(text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast("double"))
