"""Queries that read and flatten the comma-delimited roster feed."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from changewright.jobs import flatten as jobs
from changewright.layout import Mode, after
from changewright.operators.directories import detect_schema_drift
from changewright.operators.records import MONOLITH, preview
from changewright.queries.warehouse import ROSTER_SIDECAR, Warehouse
from changewright.sources.landing import LINE_SIDECAR
from changewright.sources.sidecars import (
    parse_declared_fields,
    parse_directory_field_names,
    read_line_sidecar,
)
from changewright.streaming import files as streams

# Union of the columns across all roster schema versions.
ROSTER_COLUMNS = (
    "person_no",
    "full_name",
    "state",
    "country",
    "degree",
    "school",
    "academy",
    "badge",
    "road",
    "house_no",
)


def flatten_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each record to one pipe-delimited line: metadata, midpoint slice and file name."""
    roster_files = Warehouse(spark, data_dir).files("roster")
    return jobs.flatten_job(spark, roster_files, ROSTER_SIDECAR, report=sys.stderr)


def flatten_job_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten metadata and the actual after image, marking nulls to preserve field positions."""
    roster_files = Warehouse(spark, data_dir).files("roster")
    return jobs.flatten_job(
        spark,
        roster_files,
        ROSTER_SIDECAR,
        mode=Mode.IMAGES,
        delimiter="^",
        null_marker="<null>",
    )


def flatten_job_per_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each record using its own directory's sidecar and write the result to Parquet."""
    warehouse = Warehouse(spark, data_dir)
    return jobs.flatten_directories_job(
        spark, warehouse.files("roster"), warehouse.output("flat")
    )


def flatten_to_single_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flattened records to a single text file."""
    return _flatten_to_one_file(Warehouse(spark, data_dir), "text")


def flatten_to_orc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flattened records to a single ORC file."""
    return _flatten_to_one_file(Warehouse(spark, data_dir), "orc")


def preview_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 untruncated flattened records to preview the feed before a full run."""
    roster_files = Warehouse(spark, data_dir).files("roster")
    return preview(jobs.flatten_job(spark, roster_files, ROSTER_SIDECAR))


def stream_flatten_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream flattened records to a directory of text files as input files arrive."""
    warehouse = Warehouse(spark, data_dir)
    roster_files = warehouse.files("roster")
    output_path = warehouse.output("flat-stream")
    streams.stream_flatten_job(
        spark, roster_files, output_path, ROSTER_SIDECAR
    ).awaitTermination()
    return spark.read.text(output_path).toDF(MONOLITH)


def union_by_sidecar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the after images of all roster schema versions by column name."""
    roster_files = Warehouse(spark, data_dir).files("roster")
    return jobs.read_drifted_directories(
        spark, roster_files, ["seq", "op", *after(ROSTER_COLUMNS)]
    )


def roster_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift per directory: fields that would be misread using the main sidecar."""
    roster_files = Warehouse(spark, data_dir).files("roster")
    directory_fields = parse_directory_field_names(
        roster_files.sidecars_named(LINE_SIDECAR)
    )
    return detect_schema_drift(
        roster_files.lines(),
        directory_fields,
        read_line_sidecar(roster_files, ROSTER_SIDECAR),
    )


def sidecar_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields declared in each sidecar, flagging names that would cause a load to fail."""
    return parse_declared_fields(
        Warehouse(spark, data_dir).files("sidecar").numbered_lines()
    )


def _flatten_to_one_file(warehouse: Warehouse, file_format: str) -> DataFrame:
    return jobs.flatten_job(
        warehouse.spark,
        warehouse.files("roster"),
        ROSTER_SIDECAR,
        output=warehouse.output(f"flat-{file_format}"),
        file_format=file_format,
        single_file=True,
    )
