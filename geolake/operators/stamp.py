"""Ingestion stamp: one load time on every row of a table."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INGESTED_AT = "_ingested_at"


def load_time(at: datetime | None = None) -> datetime:
    """The stamp to use: ``at`` when given (naive times are read as UTC), else the current time."""
    stamp = at or datetime.now(timezone.utc)
    if stamp.tzinfo is None:
        stamp = stamp.replace(tzinfo=timezone.utc)
    return stamp


def stamp_ingestion(df: DataFrame, at: datetime | None = None, column: str = INGESTED_AT) -> DataFrame:
    """Add ``column`` holding one timestamp for every row.

    The value is read once on the driver and folded in as a literal, so every
    row, partition and retried task carries the same stamp, and the caller can
    report it without reading the table back.
    """
    return df.withColumn(column, F.lit(load_time(at)).cast(T.TimestampType()))
