"""Daily time series. Quotes are aggregated per symbol and day before applying window functions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.numeric import percent, parse_plain_decimal
from tallyloom.plans.market.quotes import (
    DAILY_KEYS,
    TRACKED_INDEXES,
    get_latest_quotes,
    percent_change,
    quote_order,
)

HISTORY_DAYS = 30
BASELINE_DAYS = 5
SPIKE_FACTOR = 2


def build_daily_bars(quotes: DataFrame) -> DataFrame:
    """Aggregate quotes with a positive price into daily OHLCV bars for each symbol."""
    valid_quotes = quotes.withColumn("price", parse_plain_decimal("price")).filter(
        F.col("price") > 0
    )
    return valid_quotes.groupBy("symbol", "trade_date").agg(
        F.min_by("price", quote_order()).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", quote_order()).alias("close_price"),
        F.zeroifnull(parse_plain_decimal(F.max_by("volume", quote_order()))).alias(
            "volume"
        ),
    )


def build_price_history(quotes: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """Return each symbol's latest ``days`` bars with intraday and close-to-close percent changes."""
    latest_first_window = Window.partitionBy("symbol").orderBy(F.desc("trade_date"))
    bars = build_daily_bars(quotes)
    return (
        bars.withColumn(
            "previous_close", F.lead("close_price").over(latest_first_window)
        )
        .withColumn("age", F.row_number().over(latest_first_window))
        .filter(F.col("age") <= days)
        .select(
            *bars.columns,
            percent_change("close_price", "open_price").alias("change_pct"),
            percent_change("close_price", "previous_close").alias("close_change_pct"),
        )
    )


def build_rebased_series(
    quotes: DataFrame,
    tracked: Sequence[str] = TRACKED_INDEXES,
    days: int = HISTORY_DAYS,
) -> DataFrame:
    """Return percent changes since the first of the latest ``days`` dates, one column per index."""
    close_exprs = [
        F.max(F.when(F.col("symbol") == symbol, F.col("close_price")))
        for symbol in tracked
    ]
    aligned = (
        build_daily_bars(quotes.filter(F.col("symbol").isin(*tracked)))
        .groupBy("trade_date")
        .agg(F.array(*close_exprs).alias("closes"))
        .orderBy(F.desc("trade_date"))
        .limit(days)
        .withColumn("bases", F.first("closes").over(Window.orderBy("trade_date")))
    )
    changes = F.zip_with(
        "closes", "bases", lambda close, base: percent(close - base, base)
    )
    return aligned.select(
        "trade_date", *[changes[i].alias(symbol) for i, symbol in enumerate(tracked)]
    )


def turnover_spikes(
    quotes: DataFrame, days: int = BASELINE_DAYS, factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Find days when a symbol's turnover exceeds ``factor`` times its prior ``days``-day average."""
    amounts = quotes.select(
        "symbol",
        "trade_date",
        "quoted_at",
        "quote_id",
        parse_plain_decimal("amount").alias("turnover"),
    )
    baseline_window = (
        Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(-days, -1)
    )
    # Sum as decimals where the values fit, so a day exactly at the threshold is not flagged.
    turnover_decimal = F.col("turnover").try_cast("decimal(26,8)")
    exceeds_threshold = F.when(
        F.count(turnover_decimal).over(baseline_window) == days,
        turnover_decimal * days
        > F.sum(turnover_decimal).over(baseline_window) * factor,
    )
    baseline = F.when(
        F.count("*").over(baseline_window) == days,
        F.avg("turnover").over(baseline_window),
    )
    return (
        get_latest_quotes(amounts.filter(F.isnotnull("turnover")), DAILY_KEYS)
        .withColumns({"baseline": baseline, "exceeds": exceeds_threshold})
        .filter(F.col("baseline") > 0)
        .filter(F.coalesce("exceeds", F.col("turnover") > F.col("baseline") * factor))
        .select("symbol", "trade_date", "turnover", "baseline")
        .withColumn("ratio", F.col("turnover") / F.col("baseline"))
    )
