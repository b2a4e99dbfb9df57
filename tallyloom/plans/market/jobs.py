"""Market jobs that write their results to storage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.concurrency import map_concurrently
from tallyloom.plans.market.indicators import compute_index_moves, rank_sectors
from tallyloom.plans.market.overview import build_daily_overviews
from tallyloom.plans.market.quotes import (
    DAILY_KEYS,
    SNAPSHOT_KEYS,
    TRACKED_INDEXES,
    read_quotes,
    get_latest_symbol_names,
    with_symbol_names,
)
from tallyloom.session import get_shuffle_partitions
from tallyloom.sources.files import JSON_WITH_NULLS, write_partitioned
from tallyloom.sources.workspace import JobFolder, materialize


def market_overview_document(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tracked: Sequence[str] = TRACKED_INDEXES,
) -> DataFrame:
    """Write a nested JSON overview per trading day, overwriting only partitions with new quotes."""
    overviews = materialize(
        build_daily_overviews(read_quotes(spark, data_dir), tracked)
    )
    output_df = overviews.withColumn("day", F.col("trade_date"))
    write_partitioned(
        output_df.repartition(get_shuffle_partitions(spark), "day"),
        JobFolder(spark, "market_overview_document", output_dir).path("overviews"),
        ["day"],
        JSON_WITH_NULLS,
        keep_others=True,
    )
    return overviews


def market_symbol_names(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tracked: Sequence[str] = TRACKED_INDEXES,
) -> DataFrame:
    """Write the latest symbol names, plus index moves and sector ranks enriched with them."""
    quotes = read_quotes(spark, data_dir)
    folder = JobFolder(spark, "market_symbol_names", output_dir)
    names = folder.store("symbol_names", get_latest_symbol_names(quotes))
    enriched_tables = {
        "named_indexes": with_symbol_names(
            compute_index_moves(quotes, SNAPSHOT_KEYS, tracked), names, "index"
        ),
        "named_sector_ranks": with_symbol_names(
            rank_sectors(quotes, DAILY_KEYS), names, "sector"
        ),
    }
    map_concurrently(
        spark,
        lambda table: folder.store(table, enriched_tables[table]),
        enriched_tables,
    )
    return names
