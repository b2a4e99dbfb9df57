"""Streaming market metrics.

Each micro-batch is upserted into a table of the latest quotes per symbol, from which the metrics
are derived. Keeping the latest quote is order-independent and idempotent, so late quotes,
redeliveries and restarts need no special handling.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.concurrency import map_concurrently
from tallyloom.plans.market import indicators
from tallyloom.plans.market.quotes import SNAPSHOT_KEYS, TRACKED_INDEXES, compact_quotes
from tallyloom.sources.snapshots import SnapshotTable
from tallyloom.sources.tables import SCHEMAS
from tallyloom.sources.workspace import JobFolder
from tallyloom.streaming import runner

MetricsBuilder = Callable[[DataFrame], Mapping[str, DataFrame]]


class MarketDashboard:
    """Maintains snapshot tables of the latest quotes and the metrics derived from them."""

    def __init__(self, folder: JobFolder, build_metrics: MetricsBuilder):
        self._folder = folder
        self._figures = build_metrics
        self._latest = self._table("latest_quotes", SCHEMAS["market_quotes"])
        self._tables = {
            name: self._table(name, df.schema.toDDL())
            for name, df in build_metrics(self._latest.read()).items()
        }

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a metrics table."""
        return self._tables[name].read()

    def refresh(self, quotes: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. A replay writes only the tables not yet committed for it."""
        combined_df = quotes.unionByName(self._latest.read())
        self._latest.write(compact_quotes(combined_df, SNAPSHOT_KEYS), batch_id)
        metrics = self._figures(self._latest.read())
        map_concurrently(
            self._folder.spark,
            lambda name: self._tables[name].write(metrics[name], batch_id),
            metrics,
        )

    def start(self, quotes: DataFrame, follow: bool) -> StreamingQuery:
        """Start a query that refreshes the dashboard from a stream of quotes."""
        return runner.start(
            quotes.writeStream.foreachBatch(self.refresh), self._folder, follow
        )

    def _table(self, name: str, schema: str) -> SnapshotTable:
        return SnapshotTable(
            self._folder.spark, self._folder.path(self._folder.job, name), schema
        )


def breadth_figures(latest: DataFrame) -> dict[str, DataFrame]:
    """Compute current market breadth and its alert level as a single-row table."""
    breadth_df = indicators.compute_breadth(latest, SNAPSHOT_KEYS)
    return {
        "breadth": breadth_df.withColumn(
            "alert_level", indicators.breadth_alert_level()
        )
    }


def all_figures(
    latest: DataFrame, tracked: Sequence[str] = TRACKED_INDEXES
) -> dict[str, DataFrame]:
    """Compute current index moves, sector ranks, market breadth and anomalies."""
    index_moves_df = indicators.compute_index_moves(latest, SNAPSHOT_KEYS, tracked)
    breadth_df = breadth_figures(latest)["breadth"]
    return {
        "indexes": index_moves_df,
        "sectors": indicators.rank_sectors(latest, SNAPSHOT_KEYS),
        "breadth": breadth_df,
        "anomalies": indicators.detect_anomalies(
            index_moves_df, breadth_df, SNAPSHOT_KEYS
        ),
    }


def market_refresh_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tracked: Sequence[str] = TRACKED_INDEXES,
    follow: bool = False,
) -> DataFrame:
    """Update the tracked indexes, sector ranks, breadth and anomalies as quotes arrive.

    If a refresh fails, the last committed version of each table stays readable and the batch is
    replayed on restart. Returns the indexes table.
    """
    folder = JobFolder(spark, "market_refresh_stream", output_dir)
    dashboard = MarketDashboard(folder, lambda latest: all_figures(latest, tracked))
    dashboard.start(
        runner.stream_table(spark, data_dir, "market_quotes"), follow
    ).awaitTermination()
    return dashboard.read("indexes")


def market_breadth_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Update the counts of advancing and declining stocks from each stock's latest quote."""
    dashboard = MarketDashboard(
        JobFolder(spark, "market_breadth_stream", output_dir), breadth_figures
    )
    stocks = runner.stream_table(spark, data_dir, "market_quotes").filter(
        F.col("kind") == "stock"
    )
    dashboard.start(stocks, follow).awaitTermination()
    return dashboard.read("breadth")
