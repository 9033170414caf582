"""Archival of delivered files and change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changewright.filesystem import require_path_absent
from changewright.functions.times import TimestampLike, truncate_to_day
from changewright.layout import SourceTable
from changewright.operators.change_log import compact_log, keyed_after_images
from changewright.operators.records import cleanse_table
from changewright.sinks.files import write_by_day, write_table
from changewright.sinks.versioned import ROWS, VersionedTable
from changewright.sources.landing import Inputs, LineArchive, open_landing


def archive_files_job(spark: SparkSession, inputs: Inputs, output: str) -> LineArchive:
    """Compact small data files into one Parquet table of lines that any job can read."""
    require_path_absent(spark, output)
    write_table(open_landing(spark, inputs).numbered_lines(), output)
    return LineArchive(spark, output)


def export_after_images_job(
    changes_df: DataFrame, table: SourceTable, output: str
) -> DataFrame:
    """Write the cleansed, keyed after image of every raw record, partitioned by day."""
    dated_df = cleanse_table(changes_df).withColumn(
        "change_day", truncate_to_day("changed_at")
    )
    metadata_columns = ["change_day", "seq", "changed_at", "op", "db_user"]
    after_images_df = keyed_after_images(
        dated_df, table, metadata_columns, trailing=["file_id"]
    )
    return write_by_day(after_images_df, output, "change_day")


def compact_log_job(
    spark: SparkSession,
    path: str,
    table: SourceTable,
    horizon: TimestampLike,
    changes_df: DataFrame | None = None,
) -> DataFrame:
    """Compact the log stored at `path`, plus any new raw records in `changes_df`, and return it.

    Retained records keep all their columns and are not cleansed. They are committed as the next
    table version, so readers see the previous log until the run completes.
    """
    log_table = VersionedTable(spark, path)
    if changes_df is None:
        changes_df = log_table.read()
    elif log_table.exists():
        changes_df = log_table.read().unionByName(changes_df)
    log_table.commit(replace={ROWS: compact_log(changes_df, table, horizon)})
    return log_table.read()
