"""Helpers for polled market quotes, whose numeric fields arrive as strings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.numeric import (
    ColumnOrName,
    as_column,
    percent,
    parse_plain_decimal,
)
from tallyloom.functions.text import is_non_empty
from tallyloom.sources.tables import read_table

TRACKED_INDEXES = ("idx01", "idx02", "idx03", "idx04", "idx05")

# Grouping keys for each aggregation period.
DAILY_KEYS = ("trade_date",)
SNAPSHOT_KEYS = ()


def read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read quotes from a data root and add a ``trade_date`` column."""
    quotes = read_table(spark, data_dir, "market_quotes")
    return quotes.withColumn("trade_date", F.col("quoted_at").cast("date"))


def quote_order() -> Column:
    """Return the sort key (timestamp, then ID); rows tied on both are redelivered duplicates."""
    return F.struct("quoted_at", "quote_id")


def get_latest_quotes(quotes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest quote for each combination of ``keys`` and symbol.

    Uses an aggregate rather than a window so that hot symbols are reduced before the shuffle.
    """
    group_keys = [*keys, "symbol"]
    fields = F.struct(*[name for name in quotes.columns if name not in group_keys])
    latest = quotes.groupBy(*group_keys).agg(
        F.max_by(fields, quote_order()).alias("last")
    )
    return latest.select(*group_keys, "last.*")


def get_latest_symbol_names(quotes: DataFrame) -> DataFrame:
    """Return each symbol's latest non-empty name and its timestamp, falling back to the symbol."""
    name_struct = F.when(
        is_non_empty("symbol_name"),
        F.struct(quote_order().alias("order"), "symbol_name"),
    )
    latest = quotes.groupBy("kind", "symbol").agg(F.max(name_struct).alias("latest"))
    return latest.select(
        "kind",
        "symbol",
        F.coalesce("latest.symbol_name", "symbol").alias("symbol_name"),
        F.col("latest.order.quoted_at").alias("named_at"),
    )


def with_symbol_names(df: DataFrame, names: DataFrame, kind: str) -> DataFrame:
    """Add ``symbol_name`` for symbols of the given kind without dropping or duplicating rows."""
    name_lookup = names.filter(F.col("kind") == kind).select("symbol", "symbol_name")
    name = F.coalesce("symbol_name", "symbol").alias("symbol_name")
    return df.join(name_lookup, "symbol", "left").select(*df.columns, name)


def compact_quotes(quotes: DataFrame, period_keys: Sequence[str]) -> DataFrame:
    """Keep only the quotes needed to reproduce every indicator for each period.

    Compacting a previous result together with newer quotes is equivalent to compacting all
    quotes at once, so a stream only needs to keep the compacted rows as state.
    """
    flagged = quotes.withColumn(
        "has_pct", parse_plain_decimal("sector_pct").isNotNull()
    )
    return get_latest_quotes(flagged, [*period_keys, "kind", "has_pct"]).select(
        *quotes.columns
    )


def price_difference(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Return ``new`` minus ``old``, rounded to two decimals with ties away from zero."""
    exact = F.round(_to_decimal(new) - _to_decimal(old), 2).cast("double")
    return F.coalesce(exact, F.round(as_column(new) - as_column(old), 2))


def percent_change(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Return the percent change from ``old`` to ``new`` (two decimals, ties away from zero)."""
    change = as_column(new) - as_column(old)
    return percent_of(
        F.coalesce((_to_decimal(new) - _to_decimal(old)).cast("double"), change), old
    )


def percent_of(change: ColumnOrName, base: ColumnOrName) -> Column:
    """Return ``change`` as a percentage of ``base`` (two decimals, ties away from zero)."""
    exact = F.round(F.try_divide(_to_decimal(change) * 100, _to_decimal(base)), 2).cast(
        "double"
    )
    return F.coalesce(exact, percent(change, base, 2))


def _to_decimal(price: ColumnOrName) -> Column:
    """Cast a price to decimal for exact rounding; return null on overflow or precision loss."""
    price = as_column(price)
    decimal = price.try_cast("decimal(18,6)")
    return F.when(decimal.cast("double") == price, decimal)
