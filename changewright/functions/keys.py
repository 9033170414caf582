"""Composite keys and their hashes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, md5, unhex, when

from changewright.functions.columns import ColumnOrName, column
from changewright.layout import INSERT

# Serialized key format: parts joined by a tilde, with null parts written as "null".
KEY_SEPARATOR = "~"
NULL_KEY_PART = "null"


def key_text(parts: Iterable[ColumnOrName]) -> Column:
    """Serialize a composite key to a string.

    Nothing is escaped, so ("a~b", "c") collides with ("a", "b~c"), and null with the string "null".
    Stored hashes depend on this format; `operators.key_audits` detects the collisions.
    """
    null_part = lit(NULL_KEY_PART)
    return concat_ws(
        KEY_SEPARATOR, *(coalesce(column(part), null_part) for part in parts)
    )


def fingerprint(text: ColumnOrName) -> Column:
    """Return the MD5 hash of UTF-8 text as 32 lowercase hex digits."""
    return md5(column(text))


def key_hash(parts: Iterable[ColumnOrName]) -> Column:
    return fingerprint(key_text(parts))


def content_digest(values: Iterable[ColumnOrName]) -> Column:
    """Return a 16-byte digest of cleansed values, for use in equality comparisons.

    Cleansed values never contain the double quote used as delimiter, so only null and '' collide.
    """
    joined = concat_ws('"', *(coalesce(column(value), lit("")) for value in values))
    return unhex(fingerprint(joined))


def select_key_by_operation(
    op: ColumnOrName,
    insert_key: Iterable[ColumnOrName],
    other_key: Iterable[ColumnOrName],
) -> list[Column]:
    """Return the `insert_key` columns if `op` is exactly I, otherwise the `other_key` columns."""
    is_insert = column(op) == INSERT
    return [
        when(is_insert, column(insert_part)).otherwise(column(other_part))
        for insert_part, other_part in zip(insert_key, other_key, strict=True)
    ]
