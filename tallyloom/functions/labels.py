"""Map values to labels using thresholds, lookup tables and ordered keyword rules."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.numeric import ColumnOrName, as_column

Rules = Sequence[tuple[str, str]]
"""``(label, regex)`` pairs in priority order."""


def case_when(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression from ordered ``(condition, value)`` pairs."""
    expr = None
    for condition, value in cases:
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return F.lit(otherwise) if expr is None else expr.otherwise(otherwise)


@dataclass(frozen=True)
class LabeledBins:
    """Labelled numeric bins, defined by their lower bounds in descending order.

    Nulls and values that satisfy no lower bound get the ``lowest`` label.
    """

    bounds: Mapping[str | None, float]
    lowest: str | None
    inclusive: bool = True

    @property
    def labels(self) -> list[str | None]:
        """All labels, from the highest bin to the lowest."""
        return [*self.bounds, self.lowest]

    def of(self, value: ColumnOrName) -> Column:
        """Return the label of the bin containing ``value``."""
        compare = operator.ge if self.inclusive else operator.gt
        value = as_column(value)
        cases = ((compare(value, bound), label) for label, bound in self.bounds.items())
        return case_when(cases, self.lowest)


def recode(
    code: ColumnOrName, mapping: Mapping[object, object], otherwise: object = None
) -> Column:
    """Map a code to its label using a small lookup table."""
    code = as_column(code)
    return case_when(
        ((code == key, label) for key, label in mapping.items()), otherwise
    )


def custom_sort_key(value: ColumnOrName, order: Sequence[str]) -> Column:
    """Build a sort key that follows ``order`` and puts unlisted values last."""
    return recode(
        value, {label: index for index, label in enumerate(order)}, len(order)
    )


def match_first_rule(text: ColumnOrName, rules: Rules) -> Column:
    """Return the label of the first rule that matches anywhere in the text, or null if none do."""
    text = as_column(text)
    return case_when((text.rlike(pattern), label) for label, pattern in rules).cast(
        "string"
    )
