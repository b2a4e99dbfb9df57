"""Shared sources, triggers and query lifecycle management for streaming jobs."""

import hashlib
import threading
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyloom.session import changed_settings
from tallyloom.sources import filesystem
from tallyloom.sources.tables import SCHEMAS, get_table_path
from tallyloom.sources.workspace import JobFolder

REFRESH_INTERVAL = "30 seconds"

_start_lock = threading.Lock()


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a table's existing and new files with its declared schema.

    Each micro-batch reads all available files, so the watermark can't advance partway through
    a backlog and drop the remaining rows as late.
    """
    filesystem.require_paths(spark, [get_table_path(data_dir, table_name)])
    # The file stream source rejects a single-file path but accepts a glob that matches one.
    pattern = filesystem.join(data_dir, f"{{{table_name}.parquet}}")
    return spark.readStream.schema(SCHEMAS[table_name]).parquet(pattern)


def decode_messages(messages: DataFrame, table_name: str) -> DataFrame:
    """Parse JSON messages from a Kafka-style ``value`` column using the table's schema."""
    row = F.from_json(F.col("value").cast("string"), SCHEMAS[table_name])
    return messages.select(row.alias("row")).select("row.*")


def start(
    writer: DataStreamWriter,
    folder: JobFolder,
    follow: bool,
    spark_conf: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a job's query, or return it if it is already running for this output directory.

    With ``follow``, the query runs until stopped; otherwise it processes available data and exits.
    In both modes it resumes from its checkpoint. A query copies the session config at startup,
    so the ``spark_conf`` overrides are applied to the session only while it starts.
    """
    query_name = (
        f"{folder.job}_{hashlib.sha256(folder.path().encode()).hexdigest()[:12]}"
    )
    trigger = {"processingTime": REFRESH_INTERVAL} if follow else {"availableNow": True}
    with _start_lock:
        for query in folder.spark.streams.active:
            if query.name == query_name:
                return query
        writer.option("checkpointLocation", folder.path("_checkpoints", folder.job))
        with changed_settings(folder.spark, spark_conf or {}):
            return writer.queryName(query_name).trigger(**trigger).start()
