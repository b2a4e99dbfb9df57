"""Streaming metrics from study logs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.functions.times import truncate_to_minute, ntz_to_instant
from tallyloom.sources.snapshots import SnapshotTable
from tallyloom.sources.workspace import JobFolder
from tallyloom.streaming import runner

WATERMARK_DELAY = "1 minute"
# State is one count per open window regardless of volume, and each state partition writes files
# in every micro-batch. Reading and partially aggregating the logs still uses the whole cluster.
STATE_PARTITIONS = 8
MINUTE_COUNTS_SCHEMA = (
    "window_start timestamp_ntz, window_end timestamp_ntz, event_count bigint"
)
ANALYTICS_KEY = ("minute_start", "subject_id")
ANALYTICS_MEASURES = ("study_count", "total_duration", "total_downloads")
ANALYTICS_SCHEMA = """
    minute_start timestamp_ntz, subject_id bigint,
    study_count bigint, total_duration bigint, total_downloads bigint"""


def count_logs_per_minute(logs: DataFrame) -> DataFrame:
    """Count logs in one-minute tumbling windows, emitting each once the watermark passes it."""
    # The watermark starts at the Unix epoch and would drop earlier logs as late, so clamp their
    # event time to the epoch. They are still counted under their original minute.
    event_time = F.greatest(
        ntz_to_instant("create_time"), F.timestamp_seconds(F.lit(0))
    )
    window_end = F.timestamp_add("MINUTE", F.lit(1), "window_start")
    return (
        logs.filter(F.isnotnull("create_time"))
        .select(
            event_time.alias("event_time"),
            truncate_to_minute("create_time").alias("window_start"),
        )
        .withWatermark("event_time", WATERMARK_DELAY)
        .groupBy(F.window("event_time", "1 minute"), "window_start")
        .agg(F.count("*").alias("event_count"))
        .select("window_start", window_end.alias("window_end"), "event_count")
    )


def start_minute_counts(
    logs: DataFrame, folder: JobFolder, follow: bool
) -> StreamingQuery:
    """Start a query that appends each finalized window to ``minute_counts`` exactly once."""
    writer = (
        count_logs_per_minute(logs).writeStream.format("parquet").outputMode("append")
    )
    writer = writer.option("path", folder.path("minute_counts"))
    spark_conf = {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)}
    return runner.start(writer, folder, follow, spark_conf)


def get_analytics_table(folder: JobFolder) -> SnapshotTable:
    """Return the table of metrics per minute and subject, partitioned by week."""
    return SnapshotTable(
        folder.spark, folder.path("study_analytics"), ANALYTICS_SCHEMA, "week"
    )


def add_to_analytics(table: SnapshotTable, logs: DataFrame, batch_id: int) -> None:
    """Merge a micro-batch of logs into the table, rewriting only the affected week partitions.

    The table is the only state, so arbitrarily late logs are handled without growing in-memory
    state. Replayed batches, whose ID is at or below the table's version, are skipped.
    """
    week = F.trunc(F.col("minute_start").cast("date"), "week").alias("week")
    increments_df = logs.filter(F.isnotnull("create_time")).select(
        truncate_to_minute("create_time").alias("minute_start"),
        "subject_id",
        F.lit(1).alias("study_count"),
        F.col("duration").alias("total_duration"),
        F.col("download_count").alias("total_downloads"),
    )
    affected_weeks = [
        row.week for row in increments_df.select(week).distinct().collect()
    ]
    totals_df = (
        increments_df.unionByName(table.read(affected_weeks))
        .groupBy(*ANALYTICS_KEY)
        .agg(*[F.zeroifnull(F.sum(name)).alias(name) for name in ANALYTICS_MEASURES])
    )
    table.write(totals_df.select("*", week).hint("rebalance", "week"), batch_id)


def start_analytics(logs: DataFrame, folder: JobFolder, follow: bool) -> StreamingQuery:
    """Start a query that incrementally updates the ``study_analytics`` table."""
    table = get_analytics_table(folder)
    measures_df = logs.select("create_time", "subject_id", "duration", "download_count")
    writer = measures_df.writeStream.foreachBatch(partial(add_to_analytics, table))
    return runner.start(writer, folder, follow)


def study_minute_counts_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    follow: bool = False
) -> DataFrame:
    """Count study events in one-minute event-time windows, writing each once it is finalized.

    The job processes available files and exits or, with ``follow``, triggers every 30 seconds.
    Late logs for a finalized window are dropped.
    """
    folder = JobFolder(spark, "study_minute_counts_stream", output_dir)
    logs = runner.stream_table(spark, data_dir, "study_logs")
    start_minute_counts(logs, folder, follow).awaitTermination()
    return spark.read.schema(MINUTE_COUNTS_SCHEMA).parquet(folder.path("minute_counts"))


def study_analytics_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    follow: bool = False
) -> DataFrame:
    """Maintain per-minute study metrics by subject, including late-arriving logs."""
    folder = JobFolder(spark, "study_analytics_stream", output_dir)
    logs = runner.stream_table(spark, data_dir, "study_logs")
    start_analytics(logs, folder, follow).awaitTermination()
    return get_analytics_table(folder).read()
