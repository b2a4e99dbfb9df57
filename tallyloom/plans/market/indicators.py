"""End-of-period market indicators.

Daily reports and streaming jobs share these functions; only ``period_keys`` differs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.labels import LabeledBins, custom_sort_key
from tallyloom.functions.numeric import percent, parse_plain_decimal, safe_divide
from tallyloom.functions.text import is_non_empty, format_magnitude
from tallyloom.plans.market.quotes import (
    TRACKED_INDEXES,
    get_latest_quotes,
    percent_of,
    price_difference,
)

ALERT, WARNING = "alert", "warning"
INDEX_MOVE_LEVELS = LabeledBins({ALERT: 4.0, WARNING: 2.0}, lowest=None)
EXTREME_BREADTH_THRESHOLD = 0.85
BREADTH_COUNTS = ("advancing", "declining", "unchanged", "total")
SECTORS_PER_SIDE = 20


def compute_index_moves(
    quotes: DataFrame,
    period_keys: Sequence[str],
    tracked: Sequence[str] = TRACKED_INDEXES,
) -> DataFrame:
    """Compute each tracked index's price, change and alert level; unparseable numbers become 0."""
    numeric_cols = ("price", "prev_close", "volume", "amount")
    index_quotes = quotes.filter(F.col("symbol").isin(*tracked))
    change = F.when(F.col("prev_close") != 0, price_difference("price", "prev_close"))
    return (
        get_latest_quotes(
            index_quotes.select(
                *period_keys, "symbol", "quoted_at", "quote_id", *numeric_cols
            ),
            period_keys,
        )
        .withColumns(
            {name: F.zeroifnull(parse_plain_decimal(name)) for name in numeric_cols}
        )
        .withColumn("price_change", F.zeroifnull(change))
        .withColumn(
            "change_pct", F.zeroifnull(percent_of("price_change", "prev_close"))
        )
        .withColumn("alert_level", INDEX_MOVE_LEVELS.of(F.abs("change_pct")))
        .withColumn("volume_text", format_magnitude("volume"))
        .drop("quote_id", "prev_close")
    )


def compute_breadth(quotes: DataFrame, period_keys: Sequence[str]) -> DataFrame:
    """Count advancing, declining and unchanged stocks; halted or unparseable ones are unchanged."""
    stocks = quotes.filter(F.col("kind") == "stock").select(
        *period_keys, "symbol", "quoted_at", "quote_id", "price", "prev_close"
    )
    price = parse_plain_decimal("price")
    prev_close = parse_plain_decimal("prev_close")
    direction = F.when((price > 0) & (prev_close > 0), F.signum(price - prev_close))
    return (
        get_latest_quotes(stocks, period_keys)
        .withColumn("direction", direction.when(is_non_empty("price"), 0))
        .groupBy(*period_keys)
        .agg(
            F.count_if(F.col("direction") > 0).alias("advancing"),
            F.count_if(F.col("direction") < 0).alias("declining"),
            F.count_if(F.col("direction") == 0).alias("unchanged"),
            F.count("direction").alias("total"),
        )
    )


def with_breadth_shares(counts: DataFrame) -> DataFrame:
    """Add the advance/decline ratio and the percentages of advancing and declining stocks."""
    return counts.withColumns(
        {
            "adv_decl_ratio": F.zeroifnull(safe_divide("advancing", "declining", 2)),
            "advancing_pct": F.zeroifnull(percent("advancing", "total")),
            "declining_pct": F.zeroifnull(percent("declining", "total")),
        }
    )


def breadth_alert_level() -> Column:
    """Return ``WARNING`` if nearly all stocks rise, ``ALERT`` if nearly all fall, otherwise null."""
    is_broad_advance, is_broad_decline = (
        safe_divide(name, "total") > EXTREME_BREADTH_THRESHOLD
        for name in BREADTH_COUNTS[:2]
    )
    return F.when(is_broad_advance, WARNING).when(is_broad_decline, ALERT)


def rank_sectors(
    quotes: DataFrame, period_keys: Sequence[str], n: int = SECTORS_PER_SIDE
) -> DataFrame:
    """Return the top ``n`` sectors per period, plus the bottom ``n`` if there are at least ``n``."""
    sectors = quotes.filter(F.col("kind") == "sector").select(
        *period_keys,
        "symbol",
        "quoted_at",
        "quote_id",
        parse_plain_decimal("sector_pct").alias("pct"),
    )
    period_window = Window.partitionBy(*period_keys)
    ranked = (
        get_latest_quotes(sectors.filter(F.isnotnull("pct")), period_keys)
        .withColumn("change_pct", F.round("pct", 2))
        .withColumn(
            "day_rank",
            F.row_number().over(period_window.orderBy(F.desc("change_pct"), "symbol")),
        )
        .withColumn("sectors", F.count("*").over(period_window).cast("int"))
    )
    reverse_rank = F.when(
        F.col("sectors") >= n, F.col("sectors") + 1 - F.col("day_rank")
    )
    detail_cols = ["symbol", "change_pct", "day_rank"]
    return (
        ranked.withColumns({"top": F.col("day_rank"), "bottom": reverse_rank})
        .unpivot([*period_keys, *detail_cols], ["top", "bottom"], "side", "position")
        .filter(F.col("position") <= n)
        .select(*period_keys, "side", "position", *detail_cols)
    )


def detect_anomalies(
    moves: DataFrame, counts: DataFrame, period_keys: Sequence[str]
) -> DataFrame:
    """Detect large index moves and extreme market breadth, ranked with the most severe first."""
    direction = F.when(F.col("change_pct") > 0, "rose").otherwise("fell")
    message_args = ("symbol", direction, F.abs("change_pct"))
    index_events = moves.select(
        *period_keys,
        F.lit("index_move").alias("event_type"),
        "symbol",
        "alert_level",
        F.col("change_pct").alias("measure"),
        F.lit(INDEX_MOVE_LEVELS.bounds[WARNING]).alias("threshold"),
        F.format_string("%s %s by %.2f%%", *message_args).alias("message"),
    )
    dominant_count = F.greatest("advancing", "declining")
    direction = F.when(dominant_count == F.col("advancing"), "rose").otherwise("fell")
    message_args = (
        dominant_count,
        "total",
        direction,
        percent(dominant_count, "total", 1),
    )
    breadth_events = counts.select(
        *period_keys,
        F.lit("breadth_extreme").alias("event_type"),
        breadth_alert_level().alias("alert_level"),
        safe_divide(dominant_count, "total", 3).alias("measure"),
        F.lit(EXTREME_BREADTH_THRESHOLD).alias("threshold"),
        F.format_string("%d of %d stocks %s (%.1f%%)", *message_args).alias("message"),
    )
    events = index_events.unionByName(breadth_events, allowMissingColumns=True)
    severity_window = Window.partitionBy(*period_keys).orderBy(
        custom_sort_key("alert_level", (ALERT, WARNING)), F.asc_nulls_last("symbol")
    )
    # Rows with a null alert level sort last, so filtering them out leaves no gaps in the ranking.
    position = F.row_number().over(severity_window).alias("position")
    ranked = events.select(*period_keys, position, *events.drop(*period_keys).columns)
    return ranked.filter(F.isnotnull("alert_level"))
