"""Row-level transformations: slicing, cleansing, key hashing and flattening. None shuffles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, concat_ws, lit
from pyspark.sql.types import StringType, StructField

from changewright.functions.cleansing import TRIM_CHARACTERS, cleanse_sql
from changewright.functions.columns import backquoted, column
from changewright.functions.keys import (
    fingerprint,
    key_hash,
    select_key_by_operation,
    key_text,
)
from changewright.layout import OP_POSITION, RecordLayout
from changewright.sources.records import FILE_NAME_COLUMN

PK_HASH = "pk_hash"
KEY_TEXT = "key_text"
MONOLITH = "monolith"
DEFAULT_DELIMITER = "|"
PREVIEW_ROWS = 20


def select_by_position(records: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Select the columns at these zero-based positions, in the order given."""
    names = records.columns
    out_of_range = [
        position for position in positions if not 0 <= position < len(names)
    ]
    if out_of_range:
        raise ValueError(
            f"positions {out_of_range} lie outside a record of {len(names)} fields"
        )
    return records.selectExpr(*(backquoted(names[position]) for position in positions))


def post_image(records: DataFrame, layout: RecordLayout) -> DataFrame:
    """Select the metadata fields, the layout's trailing slice and any appended columns."""
    appended_positions = range(layout.width, len(records.columns))
    return select_by_position(records, [*layout.kept_positions, *appended_positions])


def cleanse_table(
    rows: DataFrame,
    padding: str = TRIM_CHARACTERS,
    *,
    empty_as_null: bool = False,
    skip: Sequence[str] = (FILE_NAME_COLUMN,),
) -> DataFrame:
    """Cleanse every string column not in `skip`. Column names and other types are unchanged."""

    def build_select_expr(field: StructField) -> str:
        if not isinstance(field.dataType, StringType) or field.name in skip:
            return backquoted(field.name)
        value = cleanse_sql(field.name, padding)
        if empty_as_null:
            value = f"nullif({value}, '')"
        return f"{value} AS {backquoted(field.name)}"

    return rows.selectExpr(*map(build_select_expr, rows.schema))


def record_key(records: DataFrame, layout: RecordLayout) -> list[Column]:
    """The key parts of whole, unsliced records, chosen by each row's operation code."""
    names = records.columns
    return select_key_by_operation(
        names[OP_POSITION],
        [names[position] for position in layout.insert_key_positions],
        [names[position] for position in layout.other_key_positions],
    )


def with_key(records: DataFrame, layout: RecordLayout) -> DataFrame:
    """Append `key`, an array of the key values that `with_pk_hash` would hash."""
    return records.withColumn("key", array(*record_key(records, layout)))


def with_pk_hash(records: DataFrame, layout: RecordLayout) -> DataFrame:
    """Append `pk_hash`. Call this after cleansing and before dropping the before image."""
    return records.withColumn(PK_HASH, key_hash(record_key(records, layout)))


def with_key_text(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Append `key_text`, the concatenation of the `key` columns."""
    return rows.withColumn(KEY_TEXT, key_text(key))


def with_fingerprint(rows: DataFrame, source: str, name: str = PK_HASH) -> DataFrame:
    """Append the MD5 hash of the `source` column."""
    return rows.withColumn(name, fingerprint(source))


def flatten_record(
    records: DataFrame,
    delimiter: str = DEFAULT_DELIMITER,
    null_marker: str | None = None,
) -> DataFrame:
    """Concatenate all columns into a single `monolith` column using `delimiter`, without escaping.

    Unless `null_marker` is set, nulls are skipped, which shifts subsequent fields left.
    """
    values = [column(name).cast("string") for name in records.columns]
    if null_marker is not None:
        values = [coalesce(value, lit(null_marker)) for value in values]
    return records.select(concat_ws(delimiter, *values).alias(MONOLITH))


def preview(rows: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return up to `num_rows` arbitrary rows. The scan stops once the limit is reached."""
    return rows.limit(num_rows)
