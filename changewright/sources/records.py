"""Parse delimited lines into records of nullable strings, without type inference."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, size

from changewright.functions.delimited import (
    PIPE,
    Dialect,
    field_count,
    is_blank,
    parse_csv,
    parse_escaped_fields,
    positional_names,
    split_fields,
)
from changewright.functions.paths import file_name
from changewright.plans.filters import filter_without_pushdown

FILE_NAME_COLUMN = "fileName"


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(~is_blank("line"))


def full_lines(lines: DataFrame, width: int) -> DataFrame:
    """Return the pipe-delimited lines that have exactly `width` fields."""
    return lines.filter(field_count("line") == width)


def split_full_lines(lines: DataFrame, width: int) -> DataFrame:
    """Like `full_lines`, but add a raw `fields` array, which avoids a separate field count."""
    split_df = lines.withColumn("fields", split_fields("line"))
    return filter_without_pushdown(split_df, size("fields") == width)


def with_file_name(lines: DataFrame) -> DataFrame:
    """Add `fileName`, the base name of `path`, to trace each row back to its source file."""
    return lines.withColumn(FILE_NAME_COLUMN, file_name("path"))


def read_records(
    lines: DataFrame,
    columns: int | Sequence[str],
    dialect: Dialect = PIPE,
    keep: Sequence[str] = (FILE_NAME_COLUMN,),
) -> DataFrame:
    """Parse each non-blank line into `columns`, followed by the pass-through `keep` columns.

    An integer `columns` generates that many names: `_c0`, `_c1`, ... Short lines are padded with
    nulls, long lines are truncated, and empty fields become null. Whitespace is preserved, and a
    header is parsed as an ordinary record.
    """
    names = positional_names(columns) if isinstance(columns, int) else list(columns)
    check_reserved_names(names, keep)
    if dialect.quoted and dialect.escape == '"':
        parsed = parse_csv("line", len(names), dialect.separator)
        field_exprs = ["fields.*"]
    else:
        parsed = (
            parse_escaped_fields("line", dialect)
            if dialect.quoted
            else split_fields("line", dialect.separator)
        )
        field_exprs = [
            f"nullif(get(fields, {position}), '')" for position in range(len(names))
        ]
    parsed_df = with_file_name(drop_blank_lines(lines)).withColumn("fields", parsed)
    return parsed_df.selectExpr(*field_exprs, *keep).toDF(*names, *keep)


def check_reserved_names(names: Sequence[str], reserved: Sequence[str]) -> None:
    """Reject field names that collide with the columns a job adds, ignoring case."""
    lowercase_names = {name.lower() for name in names}
    for name in reserved:
        if name.lower() in lowercase_names:
            raise ValueError(f"a field must not be called {name}")


def infer_width(lines: DataFrame) -> int:
    """Return the most common field count of a pipe-delimited feed, preferring the larger on a tie.

    This needs a full scan, since any single line may be ragged. Specify the width to avoid it.
    """
    width_counts = (
        drop_blank_lines(lines).groupBy(field_count("line").alias("width")).count()
    )
    most_common = width_counts.orderBy(desc("count"), desc("width")).first()
    if most_common is None:
        raise ValueError("the input has no records, so its width must be stated")
    return most_common.width
