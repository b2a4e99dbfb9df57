"""Parse free-text pay into a monthly range in thousands. K and 千 mean 1,000, and 万 10,000."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.labels import case_when, recode
from tallyloom.functions.numeric import clip
from tallyloom.functions.text import anchor_pattern

DASH = "[-~至到]"
_NUMBER = "(?<![0-9.])[0-9.]++"
_ZERO = r"(?<![0-9.])(?:0+\.?0*|\.0+)(?![0-9.])"

WORKING_DAYS = 22
DAY_RATE_LOWER_PCT = 70
VALID_PAY_RANGE = (1, 499)

PayBounds = tuple[Column, Column]


@dataclass(frozen=True)
class PayFormat:
    """A pay text pattern and its conversion to numeric bounds.

    ``ends`` computes the bounds in whole thousands from the first and second number of the
    leftmost match, both in hundredths, and from its unit in thousands. The format doesn't apply
    if that match contains the exclusion pattern ``unless``.
    """

    pattern: str
    ends: Callable[[Column, Column, Column], PayBounds]
    unless: str | None = None
    must_be_plausible: bool = False

    def fits(self, text: Column) -> Column:
        """Return whether the text matches this format."""
        if self.unless is None:
            return text.rlike(self.pattern)
        return ~F.regexp_substr(text, F.lit(self.pattern)).rlike(self.unless)


@dataclass(frozen=True)
class PayRules:
    """A pattern to strip from pay text after removing spaces, and the formats to try in order."""

    noise: str
    forms: tuple[PayFormat, ...]


def _to_whole_units(hundredths: Column, divisor: int = 1) -> Column:
    return F.floor(hundredths / (100 * divisor))


def _bounds_from_day_rate(low: Column, high: Column, _unit: Column) -> PayBounds:
    """Estimate monthly pay bounds from the upper day rate."""
    monthly = F.when(low.isNotNull(), _to_whole_units(high) * WORKING_DAYS)
    lower_bound = _to_whole_units(monthly * DAY_RATE_LOWER_PCT, 1000)
    upper_bound = F.floor(monthly / 1000)
    return clip(lower_bound, low=1), F.greatest(upper_bound, F.lit(2))


def _bounds_from_shared_unit(low: Column, high: Column, unit: Column) -> PayBounds:
    return _to_whole_units(low * unit), _to_whole_units(high * unit)


_MIXED_UNITS_FORMAT = PayFormat(
    f"{_NUMBER}千{DASH}{_NUMBER}万",
    lambda low, high, unit: (_to_whole_units(low), _to_whole_units(high * unit)),
)

BASIC_RULES = PayRules(
    noise="·1[3-6]薪|/月",
    forms=(
        _MIXED_UNITS_FORMAT,
        PayFormat(
            f"{_NUMBER}{DASH}{_NUMBER}万?", _bounds_from_shared_unit, unless=_ZERO
        ),
        PayFormat(
            f"{_NUMBER}[万千Kk]以上",
            lambda low, _, unit: (
                _to_whole_units(low * unit),
                _to_whole_units(low * unit * 2),
            ),
        ),
    ),
)

STRICT_RULES = PayRules(
    noise="·[0-9]+薪",
    forms=(
        PayFormat(f"{_NUMBER}-{_NUMBER}元/天", _bounds_from_day_rate),
        PayFormat(
            anchor_pattern(f"[0-9]+{DASH}[0-9]+元"),
            lambda low, high, _: (
                _to_whole_units(low, 1000),
                _to_whole_units(high, 1000),
            ),
            must_be_plausible=True,
        ),
        _MIXED_UNITS_FORMAT,
        PayFormat(
            anchor_pattern(f"{_NUMBER}{DASH}{_NUMBER}[万千Kk]?"),
            _bounds_from_shared_unit,
            must_be_plausible=True,
        ),
        PayFormat(
            f"{_NUMBER}[万Kk]以上",
            lambda low, _, unit: (
                _to_whole_units(low * unit),
                _to_whole_units(low * unit) * 2,
            ),
        ),
    ),
)


def with_pay_range(df: DataFrame, text_column: str, rules: PayRules) -> DataFrame:
    """Add ``salary_lower`` and ``salary_high``: both integers, or both null.

    Each step is its own projection, so that later steps don't repeat the pattern matching.
    """

    def case_by_format(get_value: Callable[[PayFormat], object]) -> Column:
        return recode(
            "_form", {index: get_value(fmt) for index, fmt in enumerate(rules.forms)}
        )

    text, numbers = F.col("_text"), F.col("_numbers")
    format_index = case_when(
        (fmt.fits(text), index) for index, fmt in enumerate(rules.forms)
    )
    unit = F.when(F.col("_match").contains("万"), 10).otherwise(1)
    bounds = case_by_format(
        lambda fmt: F.array(*fmt.ends(F.get(numbers, 0), F.get(numbers, 1), unit))
    )
    is_valid_int = F.forall("_ends", lambda bound: bound.try_cast("int").isNotNull())
    is_in_range = F.forall("_ends", lambda bound: bound.between(*VALID_PAY_RANGE))
    valid_bounds = F.when(
        case_by_format(lambda fmt: fmt.must_be_plausible),
        F.when(is_in_range, F.sort_array("_ends")),
    ).when(is_valid_int, F.col("_ends"))
    steps = {
        "_text": F.regexp_replace(F.replace(text_column, F.lit(" ")), rules.noise, ""),
        "_form": format_index,
        "_match": case_by_format(lambda fmt: F.regexp_extract(text, fmt.pattern, 0)),
        "_numbers": F.transform(
            F.regexp_extract_all("_match", F.lit(_NUMBER), 0), _parse_hundredths
        ),
        "_ends": bounds,
        "_range": valid_bounds.cast("array<int>"),
    }
    for name, step in steps.items():
        df = df.withColumn(name, step)
    pay_columns = {
        "salary_lower": F.get("_range", 0),
        "salary_high": F.get("_range", 1),
    }
    return df.withColumns(pay_columns).drop(*steps)


def midpoint_pay() -> Column:
    """Return the midpoint of a listing's pay range, or null if either bound is null."""
    return (F.col("salary_lower").cast("bigint") + F.col("salary_high")) / 2


def _parse_hundredths(number: Column) -> Column:
    """Parse a number as integer hundredths for exact truncation; null if malformed or too large."""
    truncated = F.regexp_replace(number, r"(\.[0-9]{2})[0-9]+", "$1").try_cast(
        "decimal(13,2)"
    )
    return (truncated * 100).cast("bigint")
