"""Writers for CSV, text, Parquet and ORC. An existing output directory is never overwritten."""

from __future__ import annotations

import csv
import io
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    concat_ws,
    length,
    lit,
    raise_error,
    replace,
    substr,
    transform,
    when,
)

from changewright.filesystem import require_path_absent
from changewright.functions.columns import column
from changewright.functions.delimited import CSV_PARSING, split_outside_quotes
from changewright.plans.filters import filter_without_pushdown

# CSV follows RFC 4180 and preserves padding. Null is written as an empty field and '' as "". Reads
# use a `nullValue` that no field can contain, because the default would also turn "" into null.
# CSV and text are read back line by line, so their values must not contain line breaks.
WRITE_OPTIONS = {
    "csv": {
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "text": {},
    "parquet": {},
    "orc": {},
}
READ_OPTIONS = {
    "csv": {**CSV_PARSING, "nullValue": "\n"},
    "text": {},
    "parquet": {},
    "orc": {},
}
FORMATS = tuple(WRITE_OPTIONS)
# Only the CSV writer can add a header to each file. With line breaks as the separator, quote and
# escape characters, it writes a single column of preformatted lines, and its name, unchanged.
LINES_WITH_HEADER_OPTIONS = {
    "header": "true",
    "sep": "\n",
    "quote": "\r",
    "escape": "\r",
}

OUTCOME_COLUMN = "outcome"
ACCEPTED, QUARANTINED = "accepted", "quarantined"


def write_table(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    *,
    single_file: bool = False,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
    from_lines: bool = False,
) -> DataFrame:
    """Write `df` to `path` and return a DataFrame that lazily reads the output back.

    Use `single_file` only for downstream consumers that require it. The rows are still computed in
    parallel, but one task has to write them all. `options` are Spark data source options, such as
    `compression`, or `emptyValue` for a consumer that expects '' to be written like null.

    CSV and text store one row per line, so a value with a line break fails the write. Set
    `from_lines` to skip this check for values parsed from lines, which cannot contain one.
    """
    check_format(file_format)
    require_path_absent(df.sparkSession, path)
    if file_format in ("csv", "text") and not from_lines:
        df = _fail_on_line_breaks(df)
    writer = (df.repartition(1) if single_file else df).write.format(file_format)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    options = options or {}
    writer.options(**{**WRITE_OPTIONS[file_format], **options}).save(path)
    reader = df.sparkSession.read.format(file_format).schema(df.schema)
    written_df = reader.options(**{**READ_OPTIONS[file_format], **options}).load(path)
    return written_df.select(*map(column, df.columns)) if partition_by else written_df


def write_by_day(df: DataFrame, path: str, day_col: str) -> DataFrame:
    """Write Parquet partitioned by day, with evenly sized files.

    Rebalancing prevents every task from writing a small file to every partition, and splits skewed
    days that are too large for one task.
    """
    return write_table(df.hint("rebalance", day_col), path, partition_by=[day_col])


def write_with_quarantine(df: DataFrame, path: str, is_rejected: Column) -> DataFrame:
    """Write `outcome=accepted` and `outcome=quarantined` in one pass, committed together."""
    outcome = when(is_rejected, QUARANTINED).otherwise(ACCEPTED)
    return write_table(
        df.withColumn(OUTCOME_COLUMN, outcome), path, partition_by=[OUTCOME_COLUMN]
    )


def write_array_csv(
    records_df: DataFrame, path: str, header: Sequence[str] | None = None
) -> DataFrame:
    """Write the array column `fields` as CSV, one column per element, and read it back.

    The output matches `write_table`, but the query plan has one column instead of thousands.
    """

    def encode_field(field: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        needs_quotes = (field == "") | field.contains(",") | field.contains('"')
        return when(needs_quotes, quoted).otherwise(field)

    def decode_field(field: Column) -> Column:
        unquoted = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unquoted).when(field != "", field)

    lines_df = records_df.select(
        array_join(transform("fields", encode_field), ",", "").alias("line")
    )
    if header is None:
        written_df = write_table(lines_df, path, "text", from_lines=True)
    else:
        header_line = io.StringIO()
        csv.writer(header_line, lineterminator="").writerow(header)
        renamed_df = lines_df.toDF(header_line.getvalue())
        written_df = write_table(
            renamed_df, path, "csv", options=LINES_WITH_HEADER_OPTIONS, from_lines=True
        )
        written_df = written_df.toDF("line")
    return written_df.select(
        transform(split_outside_quotes("line", ","), decode_field).alias("fields")
    )


def write_legacy_csv(
    records_df: DataFrame, path: str, *, single_file: bool = False
) -> DataFrame:
    """Write cleansed records in Spark 2.2's CSV format and read them back as a `line` column.

    Null and '' are both written as an empty field. Only values containing a comma are quoted, and
    backslashes inside the quotes are doubled.
    """

    def encode_field(field: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit("\\"), lit("\\\\")), lit('"'))
        return when(field.contains(","), quoted).otherwise(field)

    lines_df = records_df.select(
        array_join(transform(array("*"), encode_field), ",", "").alias("line")
    )
    return write_table(lines_df, path, "text", single_file=single_file, from_lines=True)


def check_format(file_format: str) -> None:
    if file_format not in FORMATS:
        raise ValueError(
            f"unknown format {file_format!r}; choose one of {', '.join(FORMATS)}"
        )


def _fail_on_line_breaks(df: DataFrame) -> DataFrame:
    row_text = concat_ws(
        "", *(column(name) for name, dtype in df.dtypes if dtype == "string")
    )
    error = raise_error("a value holds a line break; write Parquet or ORC instead")
    return filter_without_pushdown(
        df, when(row_text.rlike("[\r\n]"), error).otherwise(True)
    )
