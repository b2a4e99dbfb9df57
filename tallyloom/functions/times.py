"""Timestamp conversions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.numeric import ColumnOrName, as_column

# Spark stores timestamps as 64-bit microseconds, which covers slightly more than this many seconds.
_MAX_EPOCH_SECONDS = 9 * 10**12


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def epoch_to_timestamp_ntz(epoch_seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a ``TIMESTAMP_NTZ`` in UTC, or null if out of range."""
    seconds = as_column(epoch_seconds)
    valid_seconds = F.when(
        seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), seconds
    )
    return F.timestamp_add("SECOND", valid_seconds, _epoch())


def ntz_to_instant(timestamp: ColumnOrName) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` in UTC to a ``TIMESTAMP``, as required for watermarks."""
    return F.timestamp_seconds((as_column(timestamp) - _epoch()).cast("decimal(19,6)"))


def truncate_to_minute(timestamp: ColumnOrName) -> Column:
    """Truncate a ``TIMESTAMP_NTZ`` to the minute, avoiding ``date_trunc``'s time zone conversion."""
    midnight = as_column(timestamp).cast("date").cast("timestamp_ntz")
    return F.timestamp_add(
        "MINUTE", F.hour(timestamp) * 60 + F.minute(timestamp), midnight
    )
