"""Expressions for local timestamps, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_SECONDS_LENGTH = len("2025-01-31T09:05:00")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a TIMESTAMP_NTZ literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def format_iso_seconds(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601 (2025-01-31T09:05:00), truncating fractional seconds."""
    return F.translate(
        F.substring(timestamp.cast("string"), 1, ISO_SECONDS_LENGTH), " ", "T"
    )
