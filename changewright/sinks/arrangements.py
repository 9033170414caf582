"""Bucketed and sorted storage layouts that make a table's layers cheaper to read."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod
from pyspark.sql.types import StructType

from changewright.functions.columns import backquoted, column
from changewright.plans.ranges import MAX_RANGES, compute_covering_ranges, in_ranges

# When the average bucket exceeds this size, the table is rebucketed to a quarter of it per bucket.
MAX_BUCKET_BYTES = 1024**3
# Parquet skips data by page, so looking up one position in one layer reads this many rows.
PAGE_ROWS = 500
# A filter holds a limited number of ranges. Allow one extra scan, with its own ranges, only per
# this many bytes of table data, since each scan is slow to plan and rereads the Parquet footers.
BYTES_PER_SCAN = 16 * 1024**3
MAX_SCANS = 32

_BUCKET, _POSITION = "_bucket", "_position"


@dataclass(frozen=True)
class Bucketed:
    """Layout for full table scans: all layers are bucketed identically by `key`.

    One task reads a key's rows from every layer, so merging them needs no shuffle. Spark only
    supports bucketing through its catalog, so the directories are registered as a temporary
    external table.
    """

    key: tuple[str, ...]

    def write(self, rows: DataFrame, directory: str, buckets: int) -> None:
        spark = rows.sparkSession
        key_cols = list(map(column, self.key))
        if buckets <= self.initial_buckets(spark):
            partitioned_df = rows.repartition(buckets, *key_cols)
        else:
            # Avoid launching one task per bucket when writing a small batch to a large table.
            with_bucket_df = rows.withColumn(_BUCKET, pmod(F.hash(*key_cols), buckets))
            partitioned_df = with_bucket_df.hint("rebalance", _BUCKET).drop(_BUCKET)
        with _temp_table_name(spark) as table_name:
            writer = partitioned_df.write.bucketBy(buckets, *self.key).sortBy(*self.key)
            writer.saveAsTable(table_name, "parquet", path=directory)

    def read(
        self,
        spark: SparkSession,
        folders: Sequence[str],
        schema: StructType,
        buckets: int,
    ) -> DataFrame:
        """Read `folders` as one bucketed table. They must share a parent directory."""
        parent = folders[0].rpartition("/")[0]
        dir_names = ",".join(
            directory.removeprefix(f"{parent}/") for directory in folders
        )
        location = f"{parent}/{{{dir_names}}}".replace("\\", "\\\\").replace("'", "\\'")
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet"
                f" CLUSTERED BY ({', '.join(map(backquoted, self.key))}) INTO {buckets} BUCKETS"
                f" LOCATION '{location}'"
            )
            return spark.table(table_name)

    @staticmethod
    def initial_buckets(spark: SparkSession) -> int:
        """Return the shuffle partition count, so aggregates are written without another shuffle."""
        return int(spark.conf.get("spark.sql.shuffle.partitions"))

    @staticmethod
    def grown_buckets(spark: SparkSession, buckets: int, table_bytes: int) -> int:
        if table_bytes <= buckets * MAX_BUCKET_BYTES:
            return buckets
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        return min(4 * table_bytes // MAX_BUCKET_BYTES, max_buckets)


@dataclass(frozen=True)
class Sorted:
    """Layout for selective lookups: each layer is sorted by an integer `position`.

    Parquet stores min/max statistics for every row group and page, so a filter on positions skips
    those that cannot match. Secondary sort columns in `then` let one position span multiple files.
    """

    position: Column
    then: tuple[str, ...] = ()

    def write(self, rows: DataFrame, directory: str) -> None:
        sorted_df = rows.withColumn(_POSITION, self.position).orderBy(
            _POSITION, *self.then
        )
        sorted_df.write.option("parquet.page.row.count.limit", PAGE_ROWS).parquet(
            directory
        )

    def read_near(
        self,
        rows: DataFrame,
        folders: Sequence[str],
        schema: StructType,
        table_bytes: int,
    ) -> DataFrame:
        reader = rows.sparkSession.read.schema(
            StructType([*schema]).add(_POSITION, "long")
        )
        num_scans = min(1 + table_bytes // BYTES_PER_SCAN, MAX_SCANS)
        ranges = compute_covering_ranges(rows, self.position, num_scans * MAX_RANGES)
        covered_length = sum(last - first for first, last in ranges)
        if ranges and 2 * covered_length > ranges[-1][1] - ranges[0][0]:
            # Use one range: skipping such small gaps saves less than a multi-range filter costs.
            ranges = [(ranges[0][0], ranges[-1][1])]
        stored_df = reader.parquet(*folders)
        range_batches = list(batched(ranges, MAX_RANGES)) or [()]
        scans = (
            stored_df.filter(in_ranges(_POSITION, batch)) for batch in range_batches
        )
        return reduce(DataFrame.union, scans).drop(_POSITION)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, keeping its files."""
    table_name = f"changewright_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
