"""Flatten CSV change files into one delimited line per record."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from typing import TextIO

from pyspark.sql import DataFrame, SparkSession

from changewright.filesystem import require_path_absent
from changewright.functions.delimited import COMMA
from changewright.jobs.report import report_schema_and_preview
from changewright.layout import COMMA_METADATA_WIDTH, Mode, RecordLayout
from changewright.operators.directories import flatten_directories, union_by_names
from changewright.operators.records import (
    DEFAULT_DELIMITER,
    PREVIEW_ROWS,
    flatten_record,
    post_image,
)
from changewright.sinks.files import write_table
from changewright.sources.landing import LINE_SIDECAR, Inputs, open_landing
from changewright.sources.readers import comma_field_names
from changewright.sources.records import read_records
from changewright.sources.sidecars import find_layouts


def flatten_job(
    spark: SparkSession,
    inputs: Inputs,
    sidecar: str | None = None,
    *,
    mode: Mode = Mode.MIDPOINT,
    delimiter: str = DEFAULT_DELIMITER,
    null_marker: str | None = None,
    escape: str = COMMA.escape,
    output: str | None = None,
    file_format: str = "text",
    single_file: bool = False,
    report: TextIO | None = None,
) -> DataFrame:
    """Concatenate each record's metadata, trailing slice and file name into the `monolith` column.

    `inputs` are directories, as a list or one whitespace-separated string. `sidecar` provides the
    field names; without it, the `meta.dat` files next to the data must all match. If `output` is
    set, the lines are written there, read back and returned. `report` receives the schema and a few
    rows. `escape` escapes a quote inside a quoted field, e.g. another quote or a backslash.
    """
    landing = open_landing(spark, inputs, sidecar)
    field_names = comma_field_names(landing, sidecar)
    flattened_df = flatten_lines(
        landing.lines(), field_names, mode, delimiter, null_marker, escape
    )
    report_schema_and_preview(flattened_df, report, PREVIEW_ROWS)
    if output is None:
        return flattened_df
    return write_table(
        flattened_df, output, file_format, single_file=single_file, from_lines=True
    )


def flatten_lines(
    lines: DataFrame,
    field_names: Sequence[str],
    mode: Mode = Mode.MIDPOINT,
    delimiter: str = DEFAULT_DELIMITER,
    null_marker: str | None = None,
    escape: str = COMMA.escape,
) -> DataFrame:
    """Apply the flatten job's transformations to a batch or streaming DataFrame of lines."""
    layout = RecordLayout(len(field_names), COMMA_METADATA_WIDTH, mode)
    return (
        read_records(lines, field_names, replace(COMMA, escape=escape))
        .transform(post_image, layout)
        .transform(flatten_record, delimiter, null_marker)
    )


def flatten_directories_job(
    spark: SparkSession,
    inputs: Inputs,
    output: str,
    *,
    sidecar_name: str = LINE_SIDECAR,
    delimiter: str = DEFAULT_DELIMITER,
    file_format: str = "parquet",
    single_file: bool = False,
) -> DataFrame:
    """Flatten each directory using its own sidecar, and write `directory` and `monolith`.

    Directories without a sidecar are skipped with a logged warning.
    """
    require_path_absent(spark, output)
    landing = open_landing(spark, inputs, sidecar_name=sidecar_name)
    flattened_df = flatten_directories(
        landing.lines(), find_layouts(landing, sidecar_name), delimiter
    )
    return write_table(
        flattened_df, output, file_format, single_file=single_file, from_lines=True
    )


def read_drifted_directories(
    spark: SparkSession,
    inputs: Inputs,
    columns: Sequence[str] | None = None,
    *,
    sidecar_name: str = LINE_SIDECAR,
) -> DataFrame:
    """Read directories with different schemas as one table, matching fields by name."""
    landing = open_landing(spark, inputs, sidecar_name=sidecar_name)
    return union_by_names(landing.lines(), find_layouts(landing, sidecar_name), columns)
