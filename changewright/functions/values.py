"""Strict type casts for cleansed text. Malformed values become null instead of being coerced."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

from changewright.functions.columns import ColumnOrName, column
from changewright.layout import OPERATIONS

# Accepted formats for feed values.
LOG_POSITION_PATTERN = r"[0-9]{1,18}"
COUNTER_PATTERN = r"[0-9]{1,9}"
AMOUNT_PATTERN = r"-?[0-9]{1,10}(\.[0-9]{1,2})?"
INTEGER_PATTERN = r"-?[0-9]{1,18}"
DECIMAL_PATTERN = r"-?[0-9]{1,18}(\.[0-9]{1,18})?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = DATE_PATTERN + r" ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

OTHER_OPERATION = "other"


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether `text` fully matches `pattern`. Unlike `$`, `\\z` rejects a final newline."""
    return column(text).rlike(rf"\A(?:{pattern})\z")


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    return when(matches(text, pattern), column(text).try_cast(data_type))


def to_log_position(text: ColumnOrName) -> Column:
    return _cast_if_matches(text, LOG_POSITION_PATTERN, "bigint")


def to_counter(text: ColumnOrName) -> Column:
    return _cast_if_matches(text, COUNTER_PATTERN, "int")


def to_amount(text: ColumnOrName) -> Column:
    return _cast_if_matches(text, AMOUNT_PATTERN, "decimal(12,2)")


def to_date(text: ColumnOrName) -> Column:
    return _cast_if_matches(text, DATE_PATTERN, "date")


def to_timestamp(text: ColumnOrName) -> Column:
    return _cast_if_matches(text, TIMESTAMP_PATTERN, "timestamp_ntz")


def classify_operation(op: ColumnOrName) -> Column:
    """Return I, U or D unchanged, and map null and any other operation code to 'other'."""
    return when(column(op).isin(*OPERATIONS), column(op)).otherwise(OTHER_OPERATION)
