"""Tests for streaming queries, covering stops, restarts and late-arriving data."""

import json
from datetime import datetime
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyloom.session import changed_settings, get_shuffle_partitions
from tallyloom.sources.literals import create_small_table
from tallyloom.sources.tables import read_table
from tallyloom.sources.workspace import JobFolder
from tallyloom.streaming import market, runner, studies
from tests.support import rows, write_table


def at(minute: int, second: int = 0, month: int = 3) -> datetime:
    return datetime(2025, month, 9, 2, minute, second)


def quote(
    quote_id: int, symbol: str, minute: int, price: str, kind: str = "stock"
) -> tuple:
    return (quote_id, kind, symbol, None, at(minute), price, "100", None, None, price)


def test_minute_windows_are_emitted_once_and_late_rows_dropped(
    spark, tmp_path, output_dir
):
    def process_batch(*timestamps):
        root = write_table(
            tmp_path, "study_logs", [{"create_time": ts} for ts in timestamps]
        )
        counts_df = studies.study_minute_counts_stream(
            spark, root, output_dir=output_dir
        )
        return rows(counts_df.drop("window_end"))

    assert process_batch(at(2), at(0, 59), None, at(1), at(0)) == [(at(0), 2)]
    assert process_batch(at(0, 30), at(1, 30), at(3, 59)) == [(at(0), 2), (at(1), 2)]


def test_backlog_supports_pre_epoch_timestamps(spark, tmp_path):
    pre_epoch_ts = datetime(1969, 12, 31, 23, 50)
    logs = [{"create_time": ts} for ts in (pre_epoch_ts.replace(second=59), at(0))]
    counts_df = studies.study_minute_counts_stream(
        spark, write_table(tmp_path, "study_logs", logs)
    )
    assert rows(counts_df.drop("window_end")) == [(pre_epoch_ts, 1)]


def test_second_start_returns_active_query(spark, tmp_path, output_dir):
    logs_df = runner.stream_table(
        spark, write_table(tmp_path, "study_logs", []), "study_logs"
    )
    folder = JobFolder(spark, "live", output_dir)
    query = studies.start_minute_counts(logs_df, folder, follow=True)
    try:
        assert (
            studies.start_minute_counts(logs_df, folder, follow=True).runId
            == query.runId
        )
    finally:
        query.stop()


def test_state_partitions_are_capped_with_many_shuffle_partitions(
    spark, tmp_path, output_dir
):
    root = write_table(tmp_path, "study_logs", [{"create_time": at(0)}])
    logs_df = runner.stream_table(spark, root, "study_logs")
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        query = studies.start_minute_counts(
            logs_df, JobFolder(spark, "wide", output_dir), False
        )
        assert get_shuffle_partitions(spark) == 2000
        query.awaitTermination()
    assert (
        query.lastProgress.stateOperators[0].numShufflePartitions
        == studies.STATE_PARTITIONS
    )


def test_late_logs_update_aggregates_and_replays_are_idempotent(
    spark, tmp_path, output_dir
):
    def process_batch(*timestamps):
        logs = [{"create_time": ts, "duration": 5} for ts in timestamps]
        root = write_table(tmp_path, "study_logs", logs)
        return rows(studies.study_analytics_stream(spark, root, output_dir=output_dir))

    process_batch(at(0, month=1), at(0))
    expected = [(at(0, month=1), None, 2, 10, 0), (at(0), None, 1, 5, 0)]
    assert process_batch(at(0, 59, month=1), None) == expected

    table = studies.get_analytics_table(JobFolder(spark, "replay", output_dir))
    studies.add_to_analytics(
        table, read_table(spark, str(tmp_path), "study_logs"), batch_id=1
    )
    assert rows(table.read()) == expected


def test_market_breadth_preserves_state_across_restarts(spark, tmp_path, output_dir):
    def process_batch(*quotes):
        root = write_table(tmp_path, "market_quotes", quotes)
        return rows(market.market_breadth_stream(spark, root, output_dir=output_dir))

    assert process_batch(quote(1, "a", 5, "99"), quote(2, "b", 5, "101")) == [
        (1, 1, 0, 2, None)
    ]
    late_quote = quote(3, "a", 4, "150")
    newer_quote = quote(4, "b", 5, "98")
    assert process_batch(late_quote, newer_quote, newer_quote) == [
        (0, 2, 0, 2, "alert")
    ]


def test_failed_refresh_preserves_snapshot_and_recovers_on_restart(
    spark, tmp_path, output_dir
):
    def refresh():
        indexes_df = market.market_refresh_stream(
            spark, root, output_dir=output_dir, tracked=["top"]
        )
        return rows(indexes_df.select("price", "alert_level"))

    def build_failing_metrics(latest_df):
        indexes_df = market.all_figures(latest_df, ["top"])["indexes"]
        return {
            "indexes": indexes_df.filter(F.assert_true(F.col("price") < 0).isNull())
        }

    first_batch = [
        quote(1, "top", 1, "102", "index"),
        quote(2, "mining", 1, "1.5", "sector"),
    ]
    root = write_table(tmp_path, "market_quotes", first_batch)
    assert refresh() == [(102, "warning")]

    second_batch = [
        quote(3, "top", 2, "95", "index"),
        quote(4, "mining", 2, "--", "sector"),
    ]
    write_table(tmp_path, "market_quotes", second_batch)
    folder = JobFolder(spark, "market_refresh_stream", output_dir)
    quotes_df = runner.stream_table(spark, root, "market_quotes")
    with pytest.raises(StreamingQueryException):
        market.MarketDashboard(folder, build_failing_metrics).start(
            quotes_df, follow=False
        ).awaitTermination()
    dashboard = market.MarketDashboard(folder, market.all_figures)
    assert rows(dashboard.read("indexes").select("price")) == [(102,)]

    assert refresh() == [(95, "alert")]
    assert rows(dashboard.read("sectors")) == [("top", 1, "mining", 1.5, 1)]
    assert rows(dashboard.read("anomalies").select("message")) == [
        ("top fell by 5.00%",)
    ]


def test_messages_decode_into_table_rows(spark):
    message = json.dumps({"study_id": 1, "create_time": "2025-03-09T02:30:00"}).encode()
    logs_df = runner.decode_messages(
        create_small_table(spark, [(message,)], "value binary"), "study_logs"
    )
    assert rows(logs_df.select("study_id", "create_time")) == [(1, at(30))]


def test_follow_mode_triggers_every_30_seconds(spark, output_dir):
    writer = mock.Mock()
    runner.start(writer, JobFolder(spark, "followed", output_dir), follow=True)
    writer.queryName().trigger.assert_called_once_with(processingTime="30 seconds")
