"""Read delimited files from one or more directories into a DataFrame of raw strings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from changewright.functions.delimited import COMMA, PIPE, positional_names
from changewright.sources.landing import LINE_SIDECAR, Inputs, Landing, open_landing
from changewright.sources.records import infer_width, read_records
from changewright.sources.sidecars import (
    validate_field_names,
    find_layouts,
    read_line_sidecar,
    read_row_sidecar,
)


def read_pipe_files(
    spark: SparkSession,
    inputs: Inputs,
    width: int | None = None,
    sidecar: str | None = None,
) -> DataFrame:
    """Read pipe-delimited files, preserving quotes and padding, and add a `fileName` column.

    `inputs` is a list of directories, a whitespace-separated string of them, or a `Landing`.
    """
    landing = open_landing(spark, inputs, sidecar)
    return read_records(
        landing.lines(), pipe_field_names(landing, width, sidecar), PIPE
    )


def read_comma_files(
    spark: SparkSession,
    inputs: Inputs,
    field_names: Sequence[str] | None = None,
    sidecar: str | None = None,
    escape: str = COMMA.escape,
) -> DataFrame:
    """Read comma-delimited files using `field_names` or a sidecar, and add a `fileName` column."""
    landing = open_landing(spark, inputs, sidecar)
    field_names = field_names or comma_field_names(landing, sidecar)
    return read_records(landing.lines(), field_names, replace(COMMA, escape=escape))


def pipe_field_names(
    landing: Landing, width: int | None, sidecar: str | None
) -> list[str]:
    """Return the field names in `sidecar`, or `_c0`, `_c1`, ... for the given or inferred width."""
    if sidecar is None:
        return positional_names(
            infer_width(landing.lines()) if width is None else width
        )
    field_names = read_row_sidecar(landing, sidecar)
    if width not in (None, len(field_names)):
        raise ValueError(
            f"sidecar {sidecar} names {len(field_names)} fields, not {width}"
        )
    return field_names


def comma_field_names(landing: Landing, sidecar: str | None) -> list[str]:
    """Return the field names in `sidecar`, or from the directories' sidecars, which must match."""
    if sidecar is not None:
        return read_line_sidecar(landing, sidecar)
    layouts = find_layouts(landing)
    if layouts.undescribed or not layouts.variants:
        raise FileNotFoundError(
            f"not every input directory has data files and a {LINE_SIDECAR}"
        )
    if len(layouts.variants) > 1:
        raise ValueError(f"the sidecars in {' and '.join(layouts.variants)} disagree")
    ((directory, field_names),) = layouts.variants.items()
    return validate_field_names(field_names, f"in {directory}")
