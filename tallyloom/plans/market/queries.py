"""Market queries over a data root."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.market import history, indicators
from tallyloom.plans.market.quotes import DAILY_KEYS, TRACKED_INDEXES, read_quotes


def daily_index_moves(
    spark: SparkSession, data_dir: str, *, tracked: Sequence[str] = TRACKED_INDEXES
) -> DataFrame:
    """Return each tracked index's closing price, change and alert level per trading day."""
    moves = indicators.compute_index_moves(
        read_quotes(spark, data_dir), DAILY_KEYS, tracked
    )
    return moves.drop("volume_text")


def market_breadth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing, declining and unchanged stocks for each trading day."""
    counts = indicators.compute_breadth(read_quotes(spark, data_dir), DAILY_KEYS)
    return indicators.with_breadth_shares(counts)


def market_anomaly_events(
    spark: SparkSession, data_dir: str, *, tracked: Sequence[str] = TRACKED_INDEXES
) -> DataFrame:
    """Return large index moves and extreme market breadth per trading day, ranked by severity."""
    quotes = read_quotes(spark, data_dir)
    moves = indicators.compute_index_moves(quotes, DAILY_KEYS, tracked)
    return indicators.detect_anomalies(
        moves, indicators.compute_breadth(quotes, DAILY_KEYS), DAILY_KEYS
    )


def sector_leaders_laggards(
    spark: SparkSession, data_dir: str, *, n: int = indicators.SECTORS_PER_SIDE
) -> DataFrame:
    """Return the best- and worst-performing sectors for each trading day."""
    return indicators.rank_sectors(read_quotes(spark, data_dir), DAILY_KEYS, n)


def daily_price_history(
    spark: SparkSession, data_dir: str, *, days: int = history.HISTORY_DAYS
) -> DataFrame:
    """Return daily OHLCV bars for each symbol's most recent trading days."""
    return history.build_price_history(read_quotes(spark, data_dir), days)


def index_rebased_series(
    spark: SparkSession,
    data_dir: str,
    *,
    tracked: Sequence[str] = TRACKED_INDEXES,
    days: int = history.HISTORY_DAYS,
) -> DataFrame:
    """Align the tracked indexes by date and rebase them to a common start date."""
    return history.build_rebased_series(read_quotes(spark, data_dir), tracked, days)


def turnover_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days when a symbol's turnover is more than twice its prior five-day average."""
    return history.turnover_spikes(read_quotes(spark, data_dir))
