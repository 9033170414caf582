"""Arithmetic on `timestamp_ntz` values, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import hour, lit, make_dt_interval

from changewright.functions.columns import ColumnOrName, column

TimestampLike = datetime | str


def timestamp_ntz_literal(value: TimestampLike) -> Column:
    """Build a `timestamp_ntz` literal. Timezone-aware values are converted to UTC, as in feeds."""
    timestamp = datetime.fromisoformat(value) if isinstance(value, str) else value
    if timestamp.utcoffset() is not None:
        timestamp = timestamp.replace(tzinfo=None) - timestamp.utcoffset()
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    return column(timestamp).cast("date")


def add_hours(timestamp: ColumnOrName, hours: ColumnOrName) -> Column:
    return column(timestamp) + make_dt_interval(hours=column(hours).cast("int"))


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate to the hour. `date_trunc` would apply the session time zone and its DST gaps."""
    return add_hours(
        truncate_to_day(timestamp).cast("timestamp_ntz"), hour(column(timestamp))
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (column(end) - column(start)).cast("decimal(18,6)").cast("double")
