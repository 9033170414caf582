"""Column expressions for parsing and encoding file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring_index,
    transform,
    url_decode,
    when,
)

from changewright.functions.columns import ColumnOrName, column

# Spaces, control characters and the symbols that RFC 2396 disallows in a path.
URI_UNSAFE_PATTERN = r"""[\p{Z}\p{Cc}"#%<>?\[\\\]^`{|}]"""


def file_name(path: ColumnOrName) -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(column(path), "/", -1)


def parent_directory(path: ColumnOrName) -> Column:
    """Return the part of the path before the last slash, or '' if there is no slash."""
    return left(column(path), length(column(path)) - length(file_name(path)) - 1)


def decode_uri(uri: ColumnOrName) -> Column:
    """Decode a percent-encoded path reported by Spark. Plus signs are preserved."""
    decoded = url_decode(replace(column(uri), lit("+"), lit("%2B")))
    return when(column(uri).contains("%"), decoded).otherwise(column(uri))


def escaped(name: ColumnOrName) -> Column:
    """Percent-encode characters unsafe in a URI path, as Hadoop does. Unicode letters are kept."""

    def encode_char(character: Column) -> Column:
        encoded_char = regexp_replace(F.hex(character), "..", "%$0")
        return when(character.rlike(URI_UNSAFE_PATTERN), encoded_char).otherwise(
            character
        )

    characters = regexp_extract_all(column(name), lit("(?s)."), 0)
    encoded_name = array_join(transform(characters, encode_char), "")
    return when(column(name).rlike(URI_UNSAFE_PATTERN), encoded_name).otherwise(
        column(name)
    )
