"""Cleansing rules for raw text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, nullif, replace

from changewright.functions.columns import ColumnOrName, backquoted, column

# Removed anywhere in a value: double quote and form feed.
REMOVED_CHARACTERS = '"\f'
# Trimmed from both ends by strict cleansing: space and U+0000 to U+001F.
TRIM_CHARACTERS = " " + "".join(chr(code) for code in range(0x20))
# Trimmed from both ends by lenient cleansing: space and U+0009 to U+000D.
ASCII_WHITESPACE = " \t\n\v\f\r"


def strip(value: ColumnOrName, trim_chars: str = TRIM_CHARACTERS) -> Column:
    return btrim(column(value), lit(trim_chars))


def cleanse(value: ColumnOrName, trim_chars: str = TRIM_CHARACTERS) -> Column:
    """Remove quotes and form feeds, then trim `trim_chars`. Null stays null; blank becomes ''."""
    result = column(value)
    for character in REMOVED_CHARACTERS:
        # `replace` operates on bytes and takes half the time of a single `translate`.
        result = replace(result, lit(character))
    return strip(result, trim_chars)


def cleanse_sql(column_name: str, trim_chars: str = TRIM_CHARACTERS) -> str:
    """Return the SQL expression equivalent to `cleanse`, for cleansing whole tables.

    Building each Column takes dozens of JVM calls, which adds up to seconds on a wide table.
    A SQL string needs only one call.
    """
    result = backquoted(column_name)
    for character in REMOVED_CHARACTERS:
        result = f"replace({result}, {_sql_literal(character)})"
    return f"btrim({result}, {_sql_literal(trim_chars)})"


def empty_to_null(value: ColumnOrName) -> Column:
    return nullif(column(value), lit(""))


def cleanse_to_null(value: ColumnOrName) -> Column:
    """Apply `cleanse` and convert an empty result to null."""
    return empty_to_null(cleanse(value))


def _sql_literal(text: str) -> str:
    """Return a hex-encoded SQL string literal, avoiding config-dependent escape sequences."""
    return f"CAST(X'{text.encode().hex()}' AS STRING)"
