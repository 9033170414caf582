"""Streaming source for Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changewright.filesystem import RemotePath

# Limit the input per micro-batch so that a backlog is committed incrementally.
DEFAULT_BATCH_BYTES = 256 * 1024**3


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Read a Parquet directory, or a single Parquet file, as a file stream."""
    if not RemotePath(spark, path).is_folder():
        # The file source requires a directory or a glob, so match the single file with a glob.
        directory, separator, file_name = path.rpartition("/")
        path = f"{directory}{separator}{{{file_name}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )
