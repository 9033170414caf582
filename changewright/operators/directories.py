"""Read comma-delimited files with per-directory layouts in a single scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    arrays_zip,
    col,
    concat_ws,
    floor,
    get,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from changewright.functions.delimited import parse_csv, positional_names
from changewright.functions.paths import parent_directory
from changewright.layout import COMMA_METADATA_WIDTH, RecordLayout
from changewright.operators.records import DEFAULT_DELIMITER, MONOLITH
from changewright.plans.skew import skew_aware_join
from changewright.sources.records import (
    FILE_NAME_COLUMN,
    drop_blank_lines,
    check_reserved_names,
    with_file_name,
)
from changewright.sources.sidecars import DirectoryLayouts, validate_field_names


def flatten_directories(
    lines: DataFrame, layouts: DirectoryLayouts, delimiter: str = DEFAULT_DELIMITER
) -> DataFrame:
    """Return `directory` and `monolith`, slicing each record at its directory layout's midpoint."""
    for directory, names in layouts.variants.items():
        try:
            RecordLayout(len(names), COMMA_METADATA_WIDTH)
        except ValueError as error:
            raise ValueError(f"{directory}: {error}") from None

    width = col("width")
    start = floor((width - 2) / 2).cast("int")
    widths = layouts.names.select("directory", size("names").alias("width"))
    monolith = concat_ws(
        delimiter,
        F.slice("fields", 1, COMMA_METADATA_WIDTH),
        F.slice("fields", start + 1, width - start),
        FILE_NAME_COLUMN,
    )
    return _parse_with_layouts(lines, layouts, widths).select(
        "directory", monolith.alias(MONOLITH)
    )


def union_by_names(
    lines: DataFrame, layouts: DirectoryLayouts, columns: Sequence[str] | None = None
) -> DataFrame:
    """Union all directories into `columns` plus `fileName`, matching fields by exact name.

    A column is null for directories whose sidecar lacks it. `columns` defaults to every field name
    found in the layouts.
    """
    for directory, names in layouts.variants.items():
        validate_field_names(names, f"in {directory}")
    if columns is None:
        columns = list(
            dict.fromkeys(name for names in layouts.variants.values() for name in names)
        )
    check_reserved_names(columns, [FILE_NAME_COLUMN])

    targets = lit(list(columns)).cast("array<string>")
    positions = transform(
        targets, lambda name: array_position("names", name).cast("int") - 1
    )
    per_directory = layouts.names.select("directory", positions.alias("positions"))
    selected = [get("fields", get("positions", index)) for index in range(len(columns))]
    records = _parse_with_layouts(lines, layouts, per_directory).select(
        *selected, FILE_NAME_COLUMN
    )
    return records.toDF(*columns, FILE_NAME_COLUMN)


def detect_schema_drift(
    lines: DataFrame, names: DataFrame, expected: Sequence[str]
) -> DataFrame:
    """Return the positions where a directory's sidecar `names` differ from the `expected` names.

    `drift` is 'moved' for a name expected at another position, 'new' for an unknown name and
    'missing' past the end of the directory's layout. `records` counts the lines that would be
    misread at that position with the expected schema. Directories without a sidecar cannot be
    compared and are excluded; `find_layouts` warns about them.
    """
    counts = (
        drop_blank_lines(lines)
        .groupBy(parent_directory("path").alias("directory"))
        .count()
    )
    expected_names = lit(list(expected))
    pairs = arrays_zip(
        expected_names.alias("expected_name"), col("names").alias("found_name")
    )
    found_name = col("found_name")
    drift = (
        when(found_name.isNull(), "missing")
        .when(array_contains(expected_names, found_name), "moved")
        .otherwise("new")
    )
    return (
        counts.join(names, "directory")
        .select("directory", posexplode(pairs).alias("position", "pair"), "count")
        .select("directory", "position", "pair.*", "count")
        .filter(~found_name.eqNullSafe(col("expected_name")))
        .withColumns({"drift": drift, "records": col("count")})
        .drop("count")
    )


def _parse_with_layouts(
    lines: DataFrame, layouts: DirectoryLayouts, per_directory: DataFrame
) -> DataFrame:
    """Join lines to their directory's metadata and parse into `fields` at the maximum width."""
    width = max(map(len, layouts.variants.values()), default=1)
    with_directory = with_file_name(drop_blank_lines(lines)).withColumn(
        "directory", parent_directory("path")
    )
    joined = skew_aware_join(
        with_directory.drop("path"), per_directory, ["directory"], "inner"
    )
    fields = array(*(col(f"parsed.{name}") for name in positional_names(width)))
    return joined.withColumn("parsed", parse_csv("line", width)).withColumn(
        "fields", fields
    )
