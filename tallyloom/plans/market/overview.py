"""Build the nested market overview for each trading day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.ranking import collect_list_ordered
from tallyloom.operators.reshape import union_all
from tallyloom.plans.market import indicators
from tallyloom.plans.market.quotes import DAILY_KEYS, TRACKED_INDEXES, compact_quotes
from tallyloom.sources.workspace import materialize, materialize_all

# Breadth can be null for a day, in which case Arrow requires its fields to be nullable too.
_BREADTH_TYPE = (
    f"struct<{', '.join(f'{name} bigint' for name in indicators.BREADTH_COUNTS)}>"
)


def build_daily_overviews(
    quotes: DataFrame, tracked: Sequence[str] = TRACKED_INDEXES
) -> DataFrame:
    """Build one row per day with indexes, sectors, breadth and anomalies, scanning quotes once.

    Sections are unioned and aggregated once rather than joined; each day has only a few dozen rows.
    """
    closing_quotes = materialize(compact_quotes(quotes.drop("symbol_name"), DAILY_KEYS))
    moves, counts, sectors = materialize_all(
        moves=indicators.compute_index_moves(closing_quotes, DAILY_KEYS, tracked),
        counts=indicators.compute_breadth(closing_quotes, DAILY_KEYS),
        sectors=indicators.rank_sectors(closing_quotes, DAILY_KEYS),
    ).values()
    events = indicators.detect_anomalies(moves, counts, DAILY_KEYS)

    def build_section(df: DataFrame, name: str, *fields: str) -> DataFrame:
        sort_cols = [column for column in df.columns if column == "position"]
        return df.select("trade_date", *sort_cols, F.struct(*fields).alias(name))

    def collect_section(name: str, *sort_cols):
        return F.array_compact(collect_list_ordered(name, *sort_cols, "position"))

    sections = [
        closing_quotes.select("trade_date").distinct(),
        build_section(moves, "index", "symbol", "price", "change_pct"),
        build_section(sectors, "sector", "side", "symbol", "change_pct"),
        build_section(counts, "breadth", *indicators.BREADTH_COUNTS),
        build_section(
            events, "anomaly", "event_type", "symbol", "alert_level", "measure"
        ),
    ]
    by_day = union_all(sections).groupBy("trade_date")
    return by_day.agg(
        collect_section("index").alias("indices"),
        collect_section("sector", F.col("sector.side") == "bottom").alias("sectors"),
        F.max("breadth").cast(_BREADTH_TYPE).alias("breadth"),
        collect_section("anomaly").alias("anomalies"),
        F.count_if(F.col("anomaly.alert_level") == indicators.ALERT).alias(
            "alert_count"
        ),
        F.count_if(F.col("anomaly.alert_level") == indicators.WARNING).alias(
            "warning_count"
        ),
    )
