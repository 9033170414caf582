"""Column helpers shared by the document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from changewright.functions.columns import ColumnOrName, column

ORIGINAL_COLUMN = "original"


def sanitize_text(text: ColumnOrName = "text") -> Column:
    return coalesce(make_valid_utf8(column(text).cast("string")), lit(""))


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def row_hash() -> Column:
    """Hash `doc_id` and text to distinguish rows even when `doc_id` is null or duplicated."""
    return xxhash64(col("doc_id").cast("bigint"), sanitize_text())


def nest_original_columns(documents: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest the original columns in a struct next to `working_columns` to avoid name collisions."""
    aliased_columns = (value.alias(name) for name, value in working_columns.items())
    return documents.select(struct("*").alias(ORIGINAL_COLUMN), *aliased_columns)


def restore(df: DataFrame) -> DataFrame:
    """Restore the original columns nested by `nest_original_columns`."""
    return df.select(f"{ORIGINAL_COLUMN}.*")
