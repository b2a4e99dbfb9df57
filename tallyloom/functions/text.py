"""Text predicates, tokenisation and human-readable number formatting."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.numeric import ColumnOrName, as_column

_NEVER_MATCH_PATTERN = "(?!)"


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def is_non_empty(text: ColumnOrName) -> Column:
    """Return whether the text is neither null nor empty. The result is never null."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def default_if_empty(text: ColumnOrName, fallback: Column | str) -> Column:
    """Replace null or empty text with ``fallback``, which is a column or a string literal."""
    text = as_column(text)
    return F.when(text != "", text).otherwise(fallback)


def build_alternation_pattern(words: Iterable[str]) -> str:
    """Build a regular expression matching any of the literal words, preferring the longest."""
    longest_first = sorted(filter(None, words), key=len, reverse=True)
    return "|".join(map(re.escape, longest_first)) or _NEVER_MATCH_PATTERN


def anchor_pattern(pattern: str) -> str:
    """Anchor a regular expression so that it must match the entire text."""
    return rf"\A(?:{pattern})\z"


def contains_keyword(text: ColumnOrName, keyword: str) -> Column:
    """Return whether the text contains the literal keyword, ignoring ASCII case."""
    return as_column(text).rlike(f"(?i){re.escape(keyword)}")


def pad_words_with_spaces(text: ColumnOrName, words: Iterable[str]) -> Column:
    """Surround the given words with spaces, resolving overlaps by leftmost-longest match."""
    return F.regexp_replace(text, build_alternation_pattern(words), " $0 ")


def tokenize_with_dictionary(
    text: ColumnOrName, dictionary: Iterable[str], separators: str
) -> Column:
    """Split text on whitespace, on ``separators`` and around dictionary words.

    This segments scripts that are written without spaces. The result may contain empty strings.
    """
    boundary = rf"[\s{re.escape(separators)}]"
    words = [word for word in dictionary if not re.search(boundary, word, re.ASCII)]
    return F.split(pad_words_with_spaces(text, words), f"{boundary}+")


def zero_pad(number: Column, width: int) -> Column:
    """Left-pad an integer with zeros to ``width``, without truncating longer numbers."""
    return F.format_string(f"%0{width}d", number)


def format_duration(minutes: ColumnOrName) -> Column:
    """Format minutes as ``2小时5分``, or as ``45分钟`` if under one hour."""
    minutes = as_column(minutes)
    with_hours = F.format_string("%d小时%d分", F.floor(minutes / 60), minutes % 60)
    return F.when(minutes >= 60, with_hours).otherwise(
        F.format_string("%d分钟", minutes)
    )


def format_magnitude(number: ColumnOrName) -> Column:
    """Format a number by magnitude: 亿 (10^8) to two decimals, whole 万 (10^4), or an integer."""
    number = as_column(number)

    def format_in_units(unit: float, scale: int, suffix: str) -> Column:
        return F.format_string(f"%.{scale}f{suffix}", F.round(number / unit, scale))

    return (
        F.when(number >= 1e8, format_in_units(1e8, 2, "亿"))
        .when(number >= 1e4, format_in_units(1e4, 0, "万"))
        .when(number.isNotNull(), format_in_units(1.0, 0, ""))
    )
