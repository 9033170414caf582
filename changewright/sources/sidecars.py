"""Read sidecars: small schema files that list a feed's field names in order.

A line sidecar lists all names on its first line, comma-separated. A row sidecar has a header
followed by one pipe-delimited line per field, starting with the name. Both formats ignore blank
lines. A name fully enclosed in double quotes is unquoted, and may contain the separator and
doubled quotes.
"""

from __future__ import annotations

import logging
import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    lit,
    min_by,
    posexplode,
    row_number,
    transform,
    translate,
    when,
)

from changewright.functions.cleansing import empty_to_null, strip
from changewright.functions.columns import ColumnOrName
from changewright.functions.delimited import COMMA, PIPE, is_blank, parse_escaped_fields
from changewright.functions.paths import parent_directory
from changewright.plans.scratch import materialize
from changewright.sources.landing import LINE_SIDECAR, Landing

log = logging.getLogger(__name__)

# Names are collected to the driver to build a schema. A longer file is assumed to be a data file
# mistaken for a sidecar.
MAX_FIELDS = 100_000
# Maximum number of skipped directories to log by name.
MAX_DIRECTORIES_IN_WARNING = 20

LINE_SIDECAR_SUFFIX = ".dat"
ROW_SIDECAR_SUFFIX = ".csv"

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class DirectoryLayouts:
    """The field names of each directory.

    `names` has one row per sidecar. `variants` holds each distinct list of names used by a data
    file, keyed by the first directory that uses it. `undescribed` is the number of directories
    that contain data but no sidecar.
    """

    names: DataFrame
    variants: dict[str, list[str]]
    undescribed: int


def read_line_sidecar(landing: Landing, path: str) -> list[str]:
    """Return a line sidecar's trimmed names. Raise if it is missing or a name is invalid."""
    first_row = (
        _drop_blank_lines(landing.sidecar(path))
        .orderBy("line_no")
        .select(_parse_name_list("line"))
        .first()
    )
    return validate_field_names(first_row[0] if first_row else [], path)


def read_row_sidecar(landing: Landing, path: str) -> list[str]:
    """Return a row sidecar's untrimmed names. Raise if it is missing or a name is invalid."""
    lines = _drop_blank_lines(landing.sidecar(path)).select(
        "line_no", _parse_first_name("line").alias("name")
    )
    fields = lines.orderBy("line_no").take(MAX_FIELDS + 2)[1:]
    return validate_field_names([field.name for field in fields], path)


def validate_field_names(names: Sequence[str], path: str) -> list[str]:
    """Reject names that Spark cannot resolve. Dropping one would shift all subsequent fields."""
    if not names:
        raise FileNotFoundError(f"sidecar {path} is missing or names no field")
    if len(names) > MAX_FIELDS:
        raise ValueError(f"sidecar {path} names more than {MAX_FIELDS} fields")
    seen = set()
    for position, name in enumerate(names):
        if not name:
            raise ValueError(f"sidecar {path} has an empty name at position {position}")
        lowercase_name = name.translate(_ASCII_LOWERCASE_TABLE)
        if lowercase_name in seen:
            raise ValueError(
                f"sidecar {path} repeats the name {name!r} at position {position}"
            )
        seen.add(lowercase_name)
    return list(names)


def parse_directory_field_names(sidecar_lines: DataFrame) -> DataFrame:
    """Return each `directory` and its field `names`, from line sidecars stored with the data."""
    by_directory = _drop_blank_lines(sidecar_lines).groupBy(
        parent_directory("path").alias("directory")
    )
    return by_directory.agg(_parse_name_list(min_by("line", "line_no")).alias("names"))


def find_layouts(
    landing: Landing, sidecar_name: str = LINE_SIDECAR
) -> DirectoryLayouts:
    """Read the sidecar in each data directory, and warn about directories without one.

    Only one row per distinct layout is collected, however many directories share it. The names
    are materialized so the planner does not estimate their size from the surrounding data files.
    """
    names = materialize(
        parse_directory_field_names(landing.sidecars_named(sidecar_name)), "layouts"
    )
    data_dirs = (
        landing.files().select(parent_directory("path").alias("directory")).distinct()
    )
    dirs_with_names = data_dirs.join(names, "directory", "left")
    layout_rows = (
        dirs_with_names.groupBy("names").agg(F.min("directory"), F.count("*")).collect()
    )

    variants = {
        directory: layout for layout, directory, _ in layout_rows if layout is not None
    }
    missing_count = sum(count for layout, _, count in layout_rows if layout is None)
    if missing_count:
        skipped_dirs = dirs_with_names.filter(col("names").isNull()).orderBy(
            "directory"
        )
        for row in skipped_dirs.take(MAX_DIRECTORIES_IN_WARNING):
            log.warning("skipping %s: it has no %s", row.directory, sidecar_name)
        if missing_count > MAX_DIRECTORIES_IN_WARNING:
            log.warning(
                "skipping %d more directories",
                missing_count - MAX_DIRECTORIES_IN_WARNING,
            )
    return DirectoryLayouts(names, dict(sorted(variants.items())), missing_count)


def parse_declared_fields(sidecar_lines: DataFrame) -> DataFrame:
    """Return one row per declared field, flagging empty or duplicate names in `problem`.

    The file suffix determines the sidecar format. No window partition spans more than one
    sidecar, so its size depends on the record width rather than the data volume.
    """
    file_window = Window.partitionBy("path").orderBy("line_no")
    lines = _drop_blank_lines(sidecar_lines).withColumn(
        "index", row_number().over(file_window) - 1
    )
    path, index = col("path"), col("index")
    is_name_list = path.endswith(LINE_SIDECAR_SUFFIX) & (index == 0)
    is_field_row = path.endswith(ROW_SIDECAR_SUFFIX) & (index > 0)
    names = when(is_name_list, _parse_name_list("line")).when(
        is_field_row, array(_parse_first_name("line"))
    )
    fields = lines.select(
        "path", "index", posexplode(names).alias("offset", "name")
    ).select(
        "path",
        (greatest(index - 1, lit(0)) + col("offset")).alias("position"),
        empty_to_null("name").alias("name"),
    )
    name_window = Window.partitionBy("path", _ascii_lower(col("name"))).orderBy(
        "position"
    )
    problem = when(col("name").isNull(), "empty").when(
        row_number().over(name_window) > 1, "repeated"
    )
    return fields.withColumn("problem", problem)


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(~is_blank("line"))


def _parse_name_list(line: ColumnOrName) -> Column:
    return transform(parse_escaped_fields(line, COMMA), lambda name: strip(name))


def _parse_first_name(line: ColumnOrName) -> Column:
    return parse_escaped_fields(line, replace(PIPE, quoted=True))[0]


def _ascii_lower(name: Column) -> Column:
    return translate(name, string.ascii_uppercase, string.ascii_lowercase)
